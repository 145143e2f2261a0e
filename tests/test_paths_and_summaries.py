"""Funnels, shared devices, daily summaries and incremental loads against plain Python on made-up logs."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens import workspace
from loglens.operators import summaries, visitors
from loglens.plans import refresh
from tests.fixtures import BASE

START = dt.datetime(2024, 1, 1)


def plain_funnel(rows, pages, gap):
    visits, by_key = [], defaultdict(list)
    for user, ip, at, request in rows:
        by_key[user, ip].append((at, request.split(" ")[1].split("?")[0]))
    for requests in by_key.values():
        requests.sort()
        for i, (at, _) in enumerate(requests):
            if i == 0 or at - requests[i - 1][0] >= gap:
                visits.append([])
            visits[-1].append(requests[i])
    reached = [0] * len(pages)
    for visit in visits:
        before = dt.datetime.min
        for step, page in enumerate(pages):
            times = [at for at, asked in visit if asked == page and at > before]
            if not times:
                break
            before = min(times)
            reached[step] += 1
    return len(visits), reached


def test_funnel_matches_plain_search(spark):
    pick = random.Random(1)
    rows, at = [], START
    for _ in range(1500):
        at += dt.timedelta(seconds=pick.choice([0, 0, 1, 5, 9, 10, 30]))
        page = pick.choice(["/", "/cart", "/checkout", "/checkout?x=1", "/other"])
        rows.append((pick.choice("ab"), pick.choice("12"), at, f"GET {page} HTTP/1.1"))
    logs = spark.createDataFrame(rows + rows[:50], "user_id string, ip string, event_ts timestamp, http_request string")
    for pages in (["/", "/cart", "/checkout"], ["/cart", "/cart", "/none"]):
        found = visitors.page_funnel(logs, pages, gap_seconds=10).collect()
        every, reached = plain_funnel(rows, pages, dt.timedelta(seconds=10))
        assert [tuple(r) for r in found] == [(i + 1, p, n, n / every) for i, (p, n) in enumerate(zip(pages, reached))]
    assert [r.share for r in visitors.page_funnel(logs.limit(0)).collect()] == [None] * 3


def test_users_of_shared_devices_are_linked(spark):
    rows = [("b", "1", "x"), ("a", "1", "x"), ("b", "2", "y"), ("é", "2", "y"), ("c", "2", "Y"), ("d", "3", "-"), ("e", "3", "-"),
            ("f", "4", ""), ("g", "4", ""), ("anonymous", "2", "Y"), ("h", "2", "Y"), ("b", "1", "x")]
    found = visitors.linked_users(spark.createDataFrame(rows, "user_id string, ip string, user_agent string")).collect()
    groups = {"a": "a", "b": "a", "é": "a", "c": "c", "h": "c", "d": "d", "e": "e", "f": "f", "g": "g"}
    sizes = {"a": 3, "c": 2}
    assert sorted(map(tuple, found)) == sorted((u, g, sizes.get(g, 1)) for u, g in groups.items())


def test_percentiles_of_any_period(spark):
    pick = random.Random(2)
    rows = [(START + dt.timedelta(hours=pick.randrange(96)), f"GET /{p} HTTP/1.1", int(pick.paretovariate(0.5)))
            for p, n in (("one", 1), ("two", 2), ("few", 11), ("many", 20_000)) for _ in range(n)]
    logs = spark.createDataFrame(rows, "event_ts timestamp, http_request string, num_bytes long")
    days = workspace.stored(summaries.daily_page_sizes(logs), "days")
    for first, last in ((None, None), (dt.date(2024, 1, 2), dt.date(2024, 1, 3))):
        sizes = defaultdict(list)
        for at, request, size in rows:
            if first is None or first <= at.date() <= last:
                sizes[request.split(" ")[1]].append(size)
        found = {r.page: r for r in summaries.page_size_percentiles(days, first, last).collect()}
        assert {p: r.page_views for p, r in found.items()} == {p: len(s) for p, s in sizes.items()}
        for page, own in sizes.items():
            for p in (50, 90, 99):
                value = found[page][f"p{p}"]
                assert value in own
                assert sum(s < value for s in own) <= (p + 0.5) / 100 * len(own)
                assert sum(s <= value for s in own) >= (p - 0.5) / 100 * len(own)


def test_users_common_to_periods(spark):
    users = {1: range(0, 30_000), 2: range(10_000, 30_000), 9: range(25_000, 50_000)}
    rows = [(f"user{u}", START + dt.timedelta(days=day)) for day, some in users.items() for u in some]
    rows += [("anonymous", START + dt.timedelta(days=20))]
    days = workspace.stored(summaries.daily_users(spark.createDataFrame(rows, "user_id string, event_ts timestamp")), "users")
    assert "user1" not in str(days.where("day = '2024-01-02'").first())
    weeks = summaries.period_overlap(days, F.trunc("day", "week")).collect()
    assert [(r["first"], r["second"]) for r in weeks] == [(dt.date(2024, 1, 1), dt.date(2024, 1, 8))]
    for found, exact in zip(tuple(weeks[0])[2:], (30_000, 25_000, 5_000)):
        assert abs(found - exact) <= 0.03 * 50_000


def day_lines(day: int, *users: str) -> list[str]:
    log = json.loads(BASE) | {"timestamp": f"2024-01-{day:02d}T12:00:00.000000Z", "num_bytes": 10}
    return [json.dumps(log | {"user_id": u}) for u in users]


def test_new_files_refresh_only_the_days_they_touch(spark, scratch):
    offered = []

    def run(*new: tuple[str, list[str]]):
        offered.extend((name, i, line) for name, lines in new for i, line in enumerate(lines, 1))
        lines = spark.createDataFrame(offered, "file_name string, line_no long, value string")
        return {r.day.day: tuple(r)[1:] for r in refresh.refresh_daily_traffic(lines, scratch).collect()}

    assert run(("a", day_lines(1, "ann", "ann") + day_lines(2, "ben"))) == {1: (2, 1, 20), 2: (1, 1, 10)}
    assert run() == {1: (2, 1, 20), 2: (1, 1, 10)}
    with pytest.raises(Exception, match="rejected"):
        run(("bad", day_lines(1, "cy") + ["{broken"]))
    assert {r.day.day: r.page_views for r in refresh.daily_traffic(spark, scratch).collect()} == {1: 2, 2: 1}
    del offered[-2:]
    assert run(("b", day_lines(2, "ben", "cy")), ("c", day_lines(3, "cy"))) == {1: (2, 1, 20), 2: (3, 2, 30), 3: (1, 1, 10)}
    assert refresh.stored_logs(spark, scratch).count() == 6
    last = refresh.loaded_files(spark, scratch).orderBy("number", ascending=False).first().load
    written = spark.read.parquet(f"{scratch}/traffic/load={last}")
    assert sorted(r.day.day for r in written.collect()) == [2, 3]


def test_a_run_that_stops_before_its_end_changes_nothing(spark, scratch, monkeypatch):
    lines = [("a", i, line) for i, line in enumerate(day_lines(1, "ann"))]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    refresh.refresh_daily_traffic(frame, scratch)
    more = frame.union(spark.createDataFrame([("b", 1, day_lines(1, "ben")[0])], frame.schema))
    write = type(frame.write).parquet

    def stopping(self, path, *rest, **options):
        if "/files/" in path:
            raise OSError("made up for the test")
        write(self, path, *rest, **options)

    monkeypatch.setattr(type(frame.write), "parquet", stopping)
    with pytest.raises(OSError, match="made up"):
        refresh.refresh_daily_traffic(more, scratch)
    monkeypatch.undo()
    assert [r.page_views for r in refresh.daily_traffic(spark, scratch).collect()] == [1]
    assert refresh.stored_logs(spark, scratch).count() == 1
    assert [r.page_views for r in refresh.refresh_daily_traffic(more, scratch).collect()] == [2]
