"""Visits, peak rates and pages against plain Python on made-up logs; loads that set bad lines aside."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from loglens.operators import visitors
from loglens.plans import intake
from tests.conftest import lines_frame
from tests.fixtures import BASE, CASES, GOLDEN, variant

START = dt.datetime(2024, 1, 1, 23, 0)
SCHEMA = "user_id string, ip string, event_ts timestamp, num_bytes long"


def _visits(spark, seed: int):
    rng = random.Random(seed)
    # Steps of exactly the gap (1,000 ms) and just below are frequent on purpose.
    at, rows = defaultdict(int), []
    for _ in range(3000):
        who = rng.choice(["a", "a", "a", "b", "B"]), rng.choice(["1", "2"])
        at[who] += rng.choice([0, 1, 400, 999, 1000, 1001, 7000])
        rows.append((*who, START + dt.timedelta(milliseconds=at[who]), rng.randrange(100)))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_sessions_end_after_the_gap(spark):
    rows, logs = _visits(spark, 1)
    want, last = [], {}
    for user, ip, t, size in sorted(rows):
        open_ = last.get((user, ip))
        if open_ is None or t - open_[3] >= dt.timedelta(seconds=1):
            open_ = last[user, ip] = [user, ip, t, t, 0, 0]
            want.append(open_)
        open_[3:] = [t, open_[4] + 1, open_[5] + size]
    got = visitors.user_sessions(logs, gap_seconds=1).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_peak_rate_may_begin_at_any_instant(spark):
    rows, logs = _visits(spark, 2)
    times = defaultdict(list)
    for _, ip, t, _ in rows:
        times[ip].append(t)
    want = {}
    for ip, own in times.items():
        inside = {t: sum(t <= u < t + dt.timedelta(seconds=1) for u in own) for t in set(own)}
        peak = max(inside.values())
        want[ip] = len(own), peak, min(t for t, n in inside.items() if n == peak)
    assert {r[0]: tuple(r[1:]) for r in visitors.client_peak_rate(logs, span_seconds=1).collect()} == want


def test_pages_of_odd_requests(spark):
    requests = {
        "GET /a?x=1?y HTTP/1.1": "/a", "GET /a b c HTTP/1.1": "/a b c", "GET /é/ HTTP/2": "/é/", "GET /": "",
        "": "", "GET  HTTP/1.1": "", "GET ?q HTTP/1.1": "", "GET /x\ny HTTP/1.1": "/x\ny", "GET /A HTTP/1.1": "/A",
    }
    rows = [(r, u, 404 if u == "u" else 200, 5) for r in requests for u in ("u", "v", "v")]
    logs = spark.createDataFrame(rows, "http_request string, user_id string, http_response long, num_bytes long")
    times = Counter(requests.values())
    got = {tuple(r) for r in visitors.page_traffic(logs).collect()}
    assert got == {(page, 3 * n, 2, n, 15 * n) for page, n in times.items()}


def test_bad_lines_are_set_aside(spark, scratch):
    lines = {**{name: case[0] for name, case in CASES.items()}, "bad time": variant("2024-01-01T", "someday"),
             "offset": variant("00:00:00.000000Z", "09:00:00+09:00"), "quoted lat": variant("35.5", '"35.5"')}
    kept = {name for name, case in CASES.items() if case[3]} - {"number for a text field"} | {"offset"}
    kept |= {"absent lat key"}
    rows = spark.createDataFrame([(name, 1, line) for name, line in lines.items()] + [("none", 1, None)],
                                 "file_name string, line_no long, value string")
    for _ in range(2):  # the second run replaces both tables
        good, bad = intake.load_logs_with_quarantine(
            {"own": rows.limit(0), "odd": rows}, f"{scratch}/logs", f"{scratch}/quarantine")
        assert {r.file_name for r in good.collect()} == kept and good.count() == len(kept)
        assert {r.file_name: r.value for r in bad.collect()} == {
            name: line for name, line in [*lines.items(), ("none", None)] if name not in kept}
    assert {r.event_ts for r in good.collect()} == {dt.datetime(2024, 1, 1)}


def test_merged_logs_hold_each_log_once(spark, scratch):
    other_text = variant("00:00:00.000000Z", "01:00:00+01:00")
    history = spark.createDataFrame(
        [("192.0.2.1", "alice", 35.5, 139.5, "2024-01-01T00:00:00Z", "GET /a HTTP/1.0", 200, 119, a) for a in ("agent/1", None, None)],
        "ip string, user_id string, lat double, lng double, timestamp string, http_request string, "
        "http_response long, num_bytes long, user_agent string")
    messages = lines_frame(spark, [BASE, GOLDEN[2]]).withColumnRenamed("value", "payload")
    merged = intake.merge_logs(history, lines_frame(spark, [*GOLDEN, other_text]), messages, f"{scratch}/logs")
    assert Counter(r.copies for r in merged.collect()) == {4: 1, 2: 3, 1: 2}
