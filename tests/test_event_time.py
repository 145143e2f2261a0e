"""Event time: fixed-width and ISO-8601 rules, windows and labels, in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.event_time import (
    epoch_or_rfc3339,
    fixed_width_seconds,
    iso_instant_millis,
    minute_label,
    utc_date,
)
from loglens.operators import rollups, windows

UTC = dt.timezone.utc

ISO_CASES = {
    "2024-01-01T00:00:59.999999Z": dt.datetime(2024, 1, 1, 0, 0, 59, 999000),
    "2024-01-01T00:00:59.999Z": dt.datetime(2024, 1, 1, 0, 0, 59, 999000),
    "2024-01-01T00:00:59Z": dt.datetime(2024, 1, 1, 0, 0, 59),
    "2024-01-01T09:00:59.999999+09:00": dt.datetime(2024, 1, 1, 0, 0, 59, 999000),
    "2024-01-01T00:00:59.999999": dt.datetime(2024, 1, 1, 0, 0, 59, 999000),
    "2024-01-01T00:00Z": dt.datetime(2024, 1, 1),
    "2024-01-01t05:30:00.25z": dt.datetime(2024, 1, 1, 5, 30, 0, 250000),
    "2024-01-01 05:30:00-0530": dt.datetime(2024, 1, 1, 11),
    "2024-01-01T05:30+05": dt.datetime(2024, 1, 1, 0, 30),
    "2024-01-01": None,
    "12:30:00": None,
    "2024-01-01T12:30.5Z": None,
    "2024-01-01Z": None,
    "2024-13-01T00:00:00Z": None,
    "2024-01-01T25:00:00Z": None,
    "2023-12-31T19:00:59.5-05:00": dt.datetime(2024, 1, 1, 0, 0, 59, 500000),
}

FIXED_CASES = {
    "2024-01-01T00:00:59.999999Z": dt.datetime(2024, 1, 1, 0, 0, 59),
    "2024-01-01T00:00:59.999Z": None,
    "2024-01-01T00:00:59Z": None,
    "2024-01-01T09:00:59.999999+09:00": None,
    "2024-01-01T00:00:59.999999": None,
}


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _instants(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    rows = df.select("ts", F.unix_micros(expr(F.col("ts"))).alias("us")).collect()
    return {r.ts: r.us for r in rows}


def _micros(value: dt.datetime | None):
    if value is None:
        return None
    return int((value.replace(tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000)


def test_iso_rule(spark, zone):
    got = _instants(spark, iso_instant_millis, list(ISO_CASES))
    assert got == {k: _micros(v) for k, v in ISO_CASES.items()}


def test_fixed_width_rule(spark, zone):
    got = _instants(spark, fixed_width_seconds, list(FIXED_CASES))
    assert got == {k: _micros(v) for k, v in FIXED_CASES.items()}


def test_attribute_forms_agree(spark, zone):
    got = _instants(spark, epoch_or_rfc3339, ["1704067210000", "2024-01-01T00:00:10Z", "2024-01-01T00:00:10.000Z"])
    assert len(set(got.values())) == 1 and None not in got.values()


def test_unreadable_time_fails(spark):
    df = spark.createDataFrame([("not a time",)], "timestamp string")
    with pytest.raises(Exception, match="not readable"):
        windows.event_time_iso(df).collect()
    with pytest.raises(Exception, match="not readable"):
        windows.event_time_seconds(spark.createDataFrame([("2024-01-01T00:00:59Z",)], "timestamp string")).collect()


def _history(spark, stamps):
    rows = [("198.51.100.1", "u", None, None, ts, "GET / HTTP/1.1", "ua", 200, 10) for ts in stamps]
    schema = (
        "ip string, user_id string, lat double, lng double, timestamp string, http_request string, "
        "user_agent string, http_response bigint, num_bytes bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_windows_are_half_open_and_labelled_in_utc(spark, zone):
    stamps = [
        "2024-01-01T00:00:00.000000Z",
        "2024-01-01T00:00:59.999999Z",
        "2024-01-01T00:01:00Z",
        "2024-01-01T09:01:30+09:00",
        "2024-01-01T00:03:10.000Z",
    ]
    counts = windows.count_per_window(_history(spark, stamps))
    labels = {r.timestamp: r.page_views for r in windows.label_window_start(counts).collect()}
    assert labels == {"2024-01-01T00:00:00": 2, "2024-01-01T00:01:00": 2, "2024-01-01T00:03:00": 1}
    assigned = windows.assign_tumbling_window(_history(spark, stamps[:3]))
    spans = sorted(
        (r["w"].start_us, r["w"].end_us)
        for r in assigned.select(
            F.struct(F.unix_micros("window.start").alias("start_us"), F.unix_micros("window.end").alias("end_us")).alias("w")
        ).collect()
    )
    minute = 60_000_000
    base = _micros(dt.datetime(2024, 1, 1))
    assert spans == [(base, base + minute), (base, base + minute), (base + minute, base + 2 * minute)]


def test_sql_tumbling_count_matches_api(spark):
    stamps = ["2024-01-01T00:00:01Z", "2024-01-01T00:00:02Z", "2024-01-01T00:05:00Z"]
    timed = windows.add_event_time_column(_history(spark, stamps))
    sql = {(r.minute, r.pageviews) for r in rollups.sql_tumbling_count(timed).collect()}
    api = {(r.window.start, r.page_views) for r in windows.count_per_window(_history(spark, stamps)).collect()}
    assert sql == api and len(sql) == 2


def test_unreadable_time_fails_even_under_count(spark):
    df = _history(spark, ["2024-01-01T00:00:01Z", "not a time"])
    for result in (windows.event_time_iso(df), windows.add_event_time_column(df), windows.assign_tumbling_window(df)):
        with pytest.raises(Exception, match="not readable"):
            result.count()
    fixed = spark.createDataFrame([("2024-01-01T00:00:59Z",)], "timestamp string")
    with pytest.raises(Exception, match="not readable"):
        windows.event_time_seconds(fixed).count()


def test_labels_and_days_across_daylight_saving_changes(spark, zone):
    # Instants inside the hours that New York repeats or skips, and around midnight UTC.
    stamps = ["2024-11-03T05:30:00Z", "2024-11-03T06:30:00Z", "2024-03-10T07:15:00Z", "2024-12-31T23:59:59.999Z"]
    df = spark.createDataFrame([(s,) for s in stamps], "ts string").select(
        "ts", iso_instant_millis(F.col("ts")).alias("t")
    )
    got = {r.ts: (r.label, str(r.day)) for r in df.select("ts", minute_label("t").alias("label"), utc_date("t").alias("day")).collect()}
    assert got == {
        "2024-11-03T05:30:00Z": ("2024-11-03T05:30:00", "2024-11-03"),
        "2024-11-03T06:30:00Z": ("2024-11-03T06:30:00", "2024-11-03"),
        "2024-03-10T07:15:00Z": ("2024-03-10T07:15:00", "2024-03-10"),
        "2024-12-31T23:59:59.999Z": ("2024-12-31T23:59:59", "2024-12-31"),
    }
