"""Rollups: golden answers, exact 64-bit sums, and agreement of the API and SQL forms."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from loglens.operators import parse, rollups
from loglens.plans import batch
from tests.conftest import lines_frame
from tests.fixtures import GOLDEN

GOLDEN_USERS = {
    "alice": (2, 239, 120, 119),
    "bob": (3, 121, 121, 0),
    "carol": (1, 3_000_000_000, 3_000_000_000, 3_000_000_000),
}


def test_user_rollup_golden(spark):
    rows = batch.user_traffic_rows(lines_frame(spark, GOLDEN)).collect()
    assert {r.user_id: tuple(r)[1:] for r in rows} == GOLDEN_USERS
    assert sum(r.page_views for r in rows) == len(GOLDEN)


def test_sql_rollup_matches_api(spark):
    logs = parse.parse_logs_lenient(lines_frame(spark, GOLDEN))
    sql = {tuple(r) for r in rollups.sql_user_rollup(logs).collect()}
    api = {tuple(r) for r in rollups.aggregate_by_user(logs).collect()}
    assert sql == api
    assert rollups.sql_user_rollup(logs).columns == [
        "user_id", "pageviews", "total_bytes", "max_num_bytes", "min_num_bytes",
    ]


def test_minute_traffic_golden(spark):
    rows = batch.minute_traffic_rows(lines_frame(spark, GOLDEN)).collect()
    assert {r.timestamp: r.page_views for r in rows} == {
        "2024-01-01T00:00:00": 2,
        "2024-01-01T00:01:00": 3,
        "2024-01-01T00:03:00": 1,
    }


def test_sql_minute_traffic_matches_minute_traffic(spark):
    lines = lines_frame(spark, GOLDEN)
    sql = {(r.minute.strftime("%Y-%m-%dT%H:%M:%S"), r.pageviews) for r in batch.sql_minute_traffic_rows(lines).collect()}
    api = {(r.timestamp, r.page_views) for r in batch.minute_traffic_rows(lines).collect()}
    assert sql == api


def test_sum_overflow_fails(spark):
    big = GOLDEN[0].replace('"num_bytes":119', '"num_bytes":9223372036854775807')
    with pytest.raises(Exception, match="overflows"):
        batch.user_traffic_rows(lines_frame(spark, [big, big])).collect()
    logs = parse.parse_logs_lenient(lines_frame(spark, [big, big]))
    with pytest.raises(Exception, match="overflows"):
        rollups.sql_user_rollup(logs).collect()


def test_keys_compare_exactly(spark):
    # Made-up user ids differing only in case, spaces and Unicode.
    ids = ["anonymous", "Anonymous", "anonymous ", "anonymoüs"]
    lines = [GOLDEN[0].replace('"alice"', f'"{u}"') for u in ids]
    rows = batch.user_traffic_rows(lines_frame(spark, lines)).collect()
    assert sorted(r.user_id for r in rows) == sorted(ids)


def test_more_rollups_on_golden(spark):
    lines = lines_frame(spark, GOLDEN)
    hours = batch.hourly_traffic(lines).collect()
    assert [(r.page_views, r.total_bytes) for r in hours] == [(6, 3_000_000_360)]
    codes = {r.http_response: r.page_views for r in batch.response_code_traffic(lines).collect()}
    assert codes == {200: 4, 404: 2}
    small = {r.user_id: r.page_views for r in batch.small_response_user_traffic(lines).collect()}
    assert small == {"alice": 1, "bob": 2}
    per_user_minute = {(r.user_id, r.minute.minute): r.page_views for r in batch.user_minute_traffic(lines).collect()}
    assert per_user_minute == {("alice", 0): 2, ("bob", 1): 3, ("carol", 3): 1}
    days = batch.daily_user_traffic(lines).collect()
    assert {(str(r.day), r.user_id) for r in days} == {("2024-01-01", u) for u in ("alice", "bob", "carol")}
    minutes = {r.minute.minute: (r.page_views, r.max_bytes, r.min_bytes) for r in batch.minute_byte_traffic(lines).collect()}
    assert minutes == {0: (2, 120, 119), 1: (3, 121, 0), 3: (1, 3_000_000_000, 3_000_000_000)}


def test_rollup_plan_has_one_shuffle_with_partial_aggregation(spark):
    plan = batch.user_traffic_rows(lines_frame(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate(keys=[user_id") == 2
    assert "partial_try_sum" in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_status_classes_per_minute(spark):
    odd_codes = [GOLDEN[0].replace('"http_response":200', f'"http_response":{c}') for c in (503, 99, 302)]
    rows = batch.status_class_minute_traffic(lines_frame(spark, GOLDEN + odd_codes)).collect()
    got = {(r.minute.minute, r.status_class): (r.page_views, r.total_bytes) for r in rows}
    assert got == {
        (0, "2xx"): (2, 239),
        (0, "5xx"): (1, 119),
        (0, "other"): (1, 119),
        (0, "3xx"): (1, 119),
        (1, "2xx"): (1, 121),
        (1, "4xx"): (2, 0),
        (3, "2xx"): (1, 3_000_000_000),
    }


def test_minute_gaps_on_golden(spark):
    def gaps(lines):
        found = batch.minute_traffic_gaps(lines_frame(spark, lines)).orderBy("gap_start").collect()
        return [(r.gap_start.isoformat(), r.gap_end.isoformat(), r.minutes) for r in found]

    assert gaps(GOLDEN) == [("2024-01-01T00:02:00", "2024-01-01T00:03:00", 1)]
    # A made-up stray time far in the future is one gap.
    stray = [GOLDEN[0].replace("2024-01-01T00:00", t) for t in ("2024-01-01T23:59", "2024-01-02T00:00", "9999-01-01T00:00")]
    quiet_days = dt.date(9999, 1, 1) - dt.date(2024, 1, 2)
    assert [g[2] for g in gaps(stray)] == [quiet_days.days * 1440 - 1]
    assert gaps([]) == []


def _generated_logs(seed: int, count: int):
    rng = random.Random(seed)
    # Made-up users and agents: case, spaces, accents and CJK differ on purpose.
    users = ["anonymous", "Anonymous", " anonymous", "ünïcode", "用户", "u-1", ""]
    rows = []
    for i in range(count):
        user = rng.choice(users) if rng.random() < 0.9 else "anonymous"
        record = {
            "ip": f"10.0.{rng.randrange(3)}.{rng.randrange(3)}",
            "user_id": user,
            "lat": rng.choice([None, 1.5, -33.25]),
            "lng": rng.choice([None, 151.0]),
            "timestamp": f"2024-01-0{rng.randrange(1, 3)}T0{rng.randrange(3)}:{rng.randrange(60):02d}:{rng.randrange(60):02d}.{rng.randrange(10**6):06d}Z",
            "http_request": "GET / HTTP/1.1",
            "http_response": rng.choice([200, 200, 404, 500]),
            "num_bytes": rng.choice([0, 119, 120, 121, rng.randrange(10**6), 2**40]),
            "user_agent": rng.choice(["a", "b\\t", ""]),
        }
        rows.append((json.dumps(record, ensure_ascii=rng.random() < 0.5), record))
    return rows


def test_rollups_match_python_on_generated_logs(spark):
    rows = _generated_logs(11, 3000)
    lines = lines_frame(spark, [line for line, _ in rows])

    def expected(key_of):
        out = {}
        for _, r in rows:
            k = key_of(r)
            n, total, hi, lo = out.get(k, (0, 0, None, None))
            b = r["num_bytes"]
            out[k] = (n + 1, total + b, b if hi is None else max(hi, b), b if lo is None else min(lo, b))
        return out

    got_users = {r.user_id: tuple(r)[1:] for r in batch.user_traffic_rows(lines).collect()}
    assert got_users == expected(lambda r: r["user_id"])
    got_codes = {r.http_response: tuple(r)[1:] for r in batch.response_code_traffic(lines).collect()}
    assert got_codes == expected(lambda r: r["http_response"])
    got_minutes = {
        r.minute.strftime("%Y-%m-%dT%H:%M"): tuple(r)[1:] for r in batch.minute_byte_traffic(lines).collect()
    }
    assert got_minutes == expected(lambda r: r["timestamp"][:16])
    small = {r.user_id: tuple(r)[1:] for r in batch.small_response_user_traffic(lines).collect()}
    small_rows = [(l, r) for l, r in rows if r["num_bytes"] < 120]
    assert sum(v[0] for v in small.values()) == len(small_rows)
