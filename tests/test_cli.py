"""The command line runs the batch and streaming jobs on given paths."""

from __future__ import annotations

import datetime as dt
import os

from loglens.__main__ import main
from tests.conftest import write_text
from tests.fixtures import GOLDEN


def test_batch_jobs_from_the_command_line(spark, scratch):
    src = write_text(f"{scratch}/in", "a.jsonl", GOLDEN)
    main(["load-logs", "--input", src, "--table", f"{scratch}/logs"], spark)
    assert spark.read.parquet(f"{scratch}/logs").count() == 6
    main(["user-traffic", "--input", src, "--table", f"{scratch}/users"], spark)
    assert spark.read.parquet(f"{scratch}/users").count() == 3
    main(["sql-user-traffic", "--input", src, "--table", f"{scratch}/su", "--raw-table", f"{scratch}/raw"], spark)
    assert spark.read.parquet(f"{scratch}/raw").count() == 6
    main(["minute-traffic", "--input", src, "--table", f"{scratch}/minutes"], spark)
    assert spark.read.parquet(f"{scratch}/minutes").count() == 3
    main(["archive-and-filter", "--input", src, "--archive", f"{scratch}/arch", "--table", f"{scratch}/small"], spark)
    assert spark.read.parquet(f"{scratch}/small").count() == 3


def test_streaming_job_from_the_command_line(spark, scratch):
    # Made-up feed file of two deliveries in one closed minute and one later delivery.
    stamp = dt.datetime(2024, 1, 1)
    times = ["2024-01-01T00:00:01.000000Z", "2024-01-01T00:00:02.000000Z", "2024-01-01T00:05:00.000000Z"]
    rows = [
        (f"c{i}", stamp, stamp, [{"key": "timestamp", "value": "1704067200000"}], GOLDEN[0].replace("2024-01-01T00:00:00.000000Z", t))
        for i, t in enumerate(times)
    ]
    schema = (
        "message_id string, publish_time timestamp, receive_time timestamp, "
        "attributes array<struct<key:string,value:string>>, payload string"
    )
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/staged")
    os.makedirs(f"{scratch}/feed")
    part = [p for p in os.listdir(f"{scratch}/staged") if p.endswith(".parquet")][0]
    os.rename(f"{scratch}/staged/{part}", f"{scratch}/feed/f1.parquet")
    main(
        ["stream-minute-traffic", "--feed", f"{scratch}/feed", "--table", f"{scratch}/minutes",
         "--checkpoint", f"{scratch}/ck", "--once"],
        spark,
    )
    assert [(r.pageviews, r.minute.minute) for r in spark.read.parquet(f"{scratch}/minutes").collect()] == [(2, 0)]


def test_validation_report_from_the_command_line(spark, scratch):
    # Made-up lines: one good, one truncated.
    src = write_text(f"{scratch}/in", "a.jsonl", [GOLDEN[0], GOLDEN[0][:40]])
    main(["validate-lines", "--input", src, "--table", f"{scratch}/report"], spark)
    flags = sorted((r.exact_ok, r.lenient_ok) for r in spark.read.parquet(f"{scratch}/report").collect())
    assert flags == [(False, False), (True, True)]
