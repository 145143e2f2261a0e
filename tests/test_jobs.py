"""End-to-end batch jobs on small text folders built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.plans import batch
from loglens.sources import messages, text
from tests.conftest import lines_frame, write_text
from tests.fixtures import GOLDEN


def test_load_logs_replaces_and_keeps_old_rows_on_failure(spark, scratch):
    src = f"{scratch}/in"
    write_text(src, "a.jsonl", GOLDEN[:3])
    write_text(src, "b.jsonl", GOLDEN[3:])
    table = batch.load_logs(spark, src, f"{scratch}/logs")
    assert table.count() == 6
    bad = f"{scratch}/bad"
    write_text(bad, "a.jsonl", GOLDEN[:2] + ['{"unknown_key":1}'])
    with pytest.raises(Exception, match="log line rejected"):
        batch.load_logs(spark, bad, f"{scratch}/logs")
    assert spark.read.parquet(f"{scratch}/logs").count() == 6
    empty = f"{scratch}/empty"
    write_text(empty, "a.jsonl", [])
    assert batch.load_logs(spark, empty, f"{scratch}/logs").count() == 0


def test_archive_and_filter(spark, scratch):
    src = f"{scratch}/in"
    write_text(src, "a.jsonl", GOLDEN)
    archive, table = batch.archive_and_filter_logs(spark, src, f"{scratch}/archive", f"{scratch}/small")
    assert sorted(r.value for r in archive.collect()) == sorted(GOLDEN)
    assert sorted(r.num_bytes for r in table.collect()) == [0, 0, 119]
    assert "user_agent" not in table.columns


def test_archive_keeps_bad_lines_while_the_table_fails(spark, scratch):
    src = f"{scratch}/in"
    no_agent = GOLDEN[0].replace(',"user_agent":"agent/1"', "")
    write_text(src, "a.jsonl", GOLDEN + ["", no_agent])
    with pytest.raises(Exception, match="log line rejected"):
        batch.archive_and_filter_logs(spark, src, f"{scratch}/archive", f"{scratch}/small")
    assert sorted(r.value for r in text.read_lines(spark, f"{scratch}/archive").collect()) == sorted(GOLDEN + ["", no_agent])


def test_table_needs_the_user_agent_key(spark, scratch):
    src = f"{scratch}/in"
    write_text(src, "a.jsonl", GOLDEN + [GOLDEN[0].replace(',"user_agent":"agent/1"', "")])
    with pytest.raises(Exception, match="no user_agent key"):
        batch.archive_and_filter_logs(spark, src, f"{scratch}/archive", f"{scratch}/small")


def test_sql_user_traffic_writes_both_tables(spark, scratch):
    lines = lines_frame(spark, GOLDEN + [GOLDEN[0].replace('"num_bytes":119', '"num_bytes":"7"')])
    rollup, raw = batch.sql_user_traffic(lines, f"{scratch}/rollup", f"{scratch}/raw")
    assert raw.count() == 7
    assert raw.columns[:2] == ["user_id", "ip"]
    assert {r.user_id: r.pageviews for r in rollup.collect()} == {"alice": 3, "bob": 3, "carol": 1}


def test_fan_out_delivers_the_same_lines(spark, scratch):
    lines = lines_frame(spark, GOLDEN + ["", "{broken"])
    archive, table = batch.fan_out_lines(lines, f"{scratch}/archive", f"{scratch}/lines")
    assert sorted(r.value for r in archive.collect()) == sorted(r.value for r in table.collect())
    assert table.count() == 8


def test_batch_message_jobs(spark, scratch):
    stamp = dt.datetime(2024, 1, 1)
    body = GOLDEN[0].replace('"ip":', '"extra":true,"ip":')
    rows = [
        ("1", stamp, stamp, [{"key": "timestamp", "value": "1704067200000"}], body),
        ("1", stamp, stamp, [{"key": "timestamp", "value": "1704067200000"}], body),
        ("2", stamp, stamp, [{"key": "timestamp", "value": "1704067200000"}], GOLDEN[2]),
    ]
    schema = (
        "message_id string, publish_time timestamp, receive_time timestamp, "
        "attributes array<struct<key:string,value:string>>, payload string"
    )
    deliveries = messages.normalise(spark.createDataFrame(rows, schema))
    loaded = batch.batch_load_messages(deliveries, f"{scratch}/logs")
    assert loaded.count() == 3 and loaded.columns[0] == "message_id"
    minutes = batch.batch_message_minute_traffic(deliveries, f"{scratch}/minutes")
    assert sorted((r.minute.minute, r.pageviews) for r in minutes.collect()) == [(0, 2), (1, 1)]


def _lateness_bruteforce(rows):
    """Per minute (deliveries, late, delay needed) by scanning deliveries in receive order."""
    out = {}
    prior = None
    for _, _, e in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        minute = e - e % 60_000
        late = prior is not None and prior - (minute + 60_000) >= 0
        n, k, need = out.get(minute, (0, 0, 0))
        out[minute] = (n + 1, k + late, max(need, prior - (minute + 60_000) + 1) if late else need)
        prior = e if prior is None else max(prior, e)
    return out


def test_message_lateness_matches_a_sequential_scan(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up deliveries: in order, a late burst, and many copies of one delivery at one receive time.
    events = [(0, 5), (1, 50), (2, 70), (3, 30), (4, 200), (5, 100), (6, 20), (7, 250)]
    events += [(8, 65)] * 40 + [(9, 10), (10, 400)]
    rows, expected_input = [], []
    for i, (recv, sec) in enumerate(events):
        e_ms = int((base + dt.timedelta(seconds=sec)).timestamp() * 1000) + (i % 3)
        ts = dt.datetime.fromtimestamp(e_ms / 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
        payload = GOLDEN[0].replace("2024-01-01T00:00:00.000000Z", ts)
        mid = f"m{recv}"
        rows.append((mid, base, base + dt.timedelta(seconds=recv), [], payload))
        expected_input.append((base + dt.timedelta(seconds=recv), mid, e_ms))
    schema = (
        "message_id string, publish_time timestamp, receive_time timestamp, "
        "attributes array<struct<key:string,value:string>>, payload string"
    )
    deliveries = messages.normalise(spark.createDataFrame(rows, schema))
    got = {
        int(r.minute.replace(tzinfo=dt.timezone.utc).timestamp() * 1000): (r.deliveries, r.late_at_zero_delay, r.delay_needed_ms)
        for r in batch.message_lateness(deliveries, slices=5).collect()
    }
    assert got == _lateness_bruteforce(expected_input)
    assert sum(v[1] for v in got.values()) > 0
