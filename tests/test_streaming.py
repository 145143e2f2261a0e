"""Streaming jobs: watermarks and late data, restarts, exactly-once sinks, two clocks, dedup, upserts.

Each test lands message files in a feed folder and drives the query with an
``availableNow`` run per file (or per group of files) on one checkpoint, so
micro-batch boundaries, and with them the watermark, are deterministic.
The messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from loglens.plans import batch
from loglens.sources import messages, tables, text
from loglens.streaming import jobs, sinks
from tests.fixtures import GOLDEN

ONCE = {"availableNow": True}
_COUNTER = {"n": 0}


def payload(ts: str, user="alice", num_bytes=100, code=200, extra=""):
    return (
        f'{{"user_id":"{user}","ip":"192.0.2.1","lat":1.5,"lng":null,"timestamp":"{ts}",'
        f'"http_request":"GET / HTTP/1.1","user_agent":"agent","http_response":{code},'
        f'"num_bytes":{num_bytes}{extra}}}'
    )


def land(spark, feed: str, rows: list[tuple], received: int | None = None):
    """Write one feed file of (message_id, attribute time, payload) rows, newest of the folder.

    ``received`` is the second in which they were received, by default that of the file's number.
    """
    _COUNTER["n"] += 1
    n = _COUNTER["n"]
    stamp = dt.datetime(2024, 1, 1)
    data = [
        (mid, stamp, stamp + dt.timedelta(seconds=n if received is None else received), [{"key": "timestamp", "value": attr}, {"key": "origin", "value": "edge"}], body)
        for mid, attr, body in rows
    ]
    schema = (
        "message_id string, publish_time timestamp, receive_time timestamp, "
        "attributes array<struct<key:string,value:string>>, payload string"
    )
    tmp = f"{feed}.tmp{n}"
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    dst = f"{feed}/f{n:05d}.parquet"
    os.makedirs(feed, exist_ok=True)
    os.rename(f"{tmp}/{part}", dst)
    os.utime(dst, (1_000_000 + n, 1_000_000 + n))


def at(minute: int, second: int) -> str:
    return f"2024-01-01T00:{minute:02d}:{second:02d}.000000Z"


def stream(spark, feed):
    return messages.read_message_stream(spark, feed, files_per_trigger=1)


def rows_by_minute(df, key="minute", value="pageviews"):
    return {(r[key].minute if r[key] else None): r[value] for r in df.collect()}


LATE_FILES = [
    [at(0, 10), at(0, 50), at(1, 5)],
    [at(0, 30), at(2, 10)],
    [at(0, 40), at(2, 5), at(3, 0)],
    [at(10, 0)],
]


def test_late_rows_are_dropped_once_their_minute_closed(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    appended = []
    for i, times in enumerate(LATE_FILES):
        land(spark, feed, [(f"m{i}-{j}", t, payload(t)) for j, t in enumerate(times)])
        jobs.run_minute_traffic(stream(spark, feed), table, ck, trigger=ONCE).awaitTermination()
        appended.append(rows_by_minute(tables.read_table(spark, table)))
    assert appended == [{0: 2}, {0: 2, 1: 1}, {0: 2, 1: 1, 2: 2}, {0: 2, 1: 1, 2: 2, 3: 1}]


def test_restart_neither_loses_nor_repeats(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    times = [at(m, s) for m in range(6) for s in (5, 35)]
    land(spark, feed, [(f"a{i}", t, payload(t)) for i, t in enumerate(times[:6])])
    jobs.run_minute_traffic(stream(spark, feed), table, ck, trigger=ONCE).awaitTermination()
    land(spark, feed, [(f"b{i}", t, payload(t)) for i, t in enumerate(times[6:])])
    jobs.run_minute_traffic(stream(spark, feed), table, ck, trigger=ONCE).awaitTermination()
    jobs.run_minute_traffic(stream(spark, feed), table, ck, trigger=ONCE).awaitTermination()
    assert rows_by_minute(tables.read_table(spark, table)) == {0: 2, 1: 2, 2: 2, 3: 2, 4: 2}


def test_replayed_batch_is_not_appended_twice(spark, scratch):
    table = f"{scratch}/table"
    sinks.ensure_table(spark, table, "n long")
    batch = spark.range(3).withColumnRenamed("id", "n")
    for batch_id in (0, 0, 1):
        sinks.write_batch(batch, batch_id, table, f"{scratch}/ck")
    assert tables.read_table(spark, table).count() == 6


def test_append_keeps_existing_rows(spark, scratch):
    feed, table = f"{scratch}/feed", f"{scratch}/table"
    existing = spark.createDataFrame(
        [("old", dt.datetime(2020, 1, 1), "earlier row")], "message_id string, publish_time timestamp, payload string"
    )
    existing.write.parquet(table)
    land(spark, feed, [("x1", at(0, 1), payload(at(0, 1))), ("x1", at(0, 1), payload(at(0, 1)))])
    jobs.run_to_table(jobs.append_rows_stream(stream(spark, feed)), table, f"{scratch}/ck", ONCE).awaitTermination()
    ids = sorted(r.message_id for r in tables.read_table(spark, table).collect())
    assert ids == ["old", "x1", "x1"]


def test_two_clocks(spark, scratch):
    feed = f"{scratch}/feed"
    pairs = [(at(0, 10), at(0, 10)), (at(1, 5), at(0, 58)), (at(0, 20), at(0, 20)), (at(10, 0), at(10, 0))]
    land(spark, feed, [(f"c{i}", a, payload(p)) for i, (a, p) in enumerate(pairs)])
    table = f"{scratch}/attr"
    jobs.run_to_table(jobs.attribute_clock_stream(stream(spark, feed)), table, f"{scratch}/ck1", ONCE).awaitTermination()
    rows = sorted((r.attr_minute.minute, r.minute.minute, r.pageviews) for r in tables.read_table(spark, table).collect())
    assert rows == [(0, 0, 2), (1, 0, 1)]
    payload_table = f"{scratch}/payload"
    jobs.run_minute_traffic(stream(spark, feed), payload_table, f"{scratch}/ck2", trigger=ONCE).awaitTermination()
    assert rows_by_minute(tables.read_table(spark, payload_table)) == {0: 3}


def test_attribute_time_forms(spark, scratch):
    feed = f"{scratch}/feed"
    land(spark, feed, [("e", "1704067210000", payload(at(0, 10))), ("r", "2024-01-01T00:00:10Z", payload(at(0, 10)))])
    table = f"{scratch}/t"
    jobs.run_to_table(jobs.attribute_time_stream(stream(spark, feed)), table, f"{scratch}/ck", ONCE).awaitTermination()
    assert len({r.attr_ts for r in tables.read_table(spark, table).collect()}) == 1


def test_redeliveries_count_once(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    # d5 comes twice in one file with different payloads: only the first delivery counts.
    land(spark, feed, [
        ("d1", at(0, 10), payload(at(0, 10))),
        ("d2", at(0, 20), payload(at(0, 20))),
        ("d5", at(0, 30), payload(at(0, 30))),
        ("d5", at(2, 0), payload(at(2, 0))),
    ])
    land(spark, feed, [("d1", at(0, 10), payload(at(0, 10))), ("d3", at(1, 30), payload(at(1, 30)))])
    # d2 comes back later with a payload in an open minute: it still does not count.
    land(spark, feed, [("d1", at(0, 10), payload(at(0, 10))), ("d2", at(3, 0), payload(at(3, 0))), ("d4", at(5, 0), payload(at(5, 0)))])
    for _ in range(2):
        jobs.run_to_table(jobs.dedup_minute_counts_stream(stream(spark, feed)), table, ck, ONCE).awaitTermination()
    assert rows_by_minute(tables.read_table(spark, table)) == {0: 3, 1: 1}


def test_the_delivery_received_first_counts_in_any_reading_order(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    # One micro-batch reads the second deliveries before the first ones.
    ids = [f"m{i}" for i in range(30)]
    land(spark, feed, [(m, at(5, 0), payload(at(5, 0))) for m in ids], received=9)
    land(spark, feed, [(m, at(0, 0), payload(at(0, 0))) for m in ids] + [("end", at(9, 0), payload(at(9, 0)))], received=3)
    deliveries = messages.read_message_stream(spark, feed, files_per_trigger=2)
    jobs.run_to_table(jobs.dedup_minute_counts_stream(deliveries), table, ck, ONCE).awaitTermination()
    assert rows_by_minute(tables.read_table(spark, table)) == {0: 30}


def test_visits_are_reported_once_they_are_over(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    visits = [(at(0, 0), "ann", 1), (at(29, 59), "ann", 2), (at(10, 0), "ben", 4), ("2024-01-01T00:59:58.999Z", "ann", 8),
              ("2024-01-01T01:29:59.000Z", "ann", 16), ("2024-01-01T03:00:00Z", "cy", 32)]
    for part in (visits[:3], visits[3:]):
        land(spark, feed, [(f"{u}{t}", at(0, 0), payload(t, u, n)) for t, u, n in part])
        jobs.run_to_table(jobs.user_sessions_stream(stream(spark, feed)), table, ck, ONCE).awaitTermination()
    found = sorted((r.user_id, r.session_start.isoformat()[11:], r.session_end.isoformat()[11:], r.page_views, r.total_bytes)
                   for r in tables.read_table(spark, table).collect())
    assert found == [("ann", "00:00:00", "00:59:58.999000", 3, 11), ("ann", "01:29:59", "01:29:59", 1, 16),
                     ("ben", "00:10:00", "00:10:00", 1, 4)]


def test_first_requests_from_new_addresses(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    known = spark.createDataFrame([("ann", "192.0.2.1"), ("ben", "192.0.2.7")], "user_id string, ip string")

    def request(user, ip, page):
        return payload(at(0, 0), user).replace("192.0.2.1", ip).replace("GET /", f"GET /{page}")

    later = [request("ben", "192.0.2.1", "later"), request("anonymous", "192.0.2.8", "x")]
    earlier = [request("ben", "192.0.2.1", "first"), request("ann", "192.0.2.1", "x"), request("cy", "192.0.2.1", "new")]
    land(spark, feed, [(p, at(0, 0), p) for p in later], received=50)
    land(spark, feed, [(p, at(0, 0), p) for p in earlier], received=40)
    for _ in range(2):
        deliveries = messages.read_message_stream(spark, feed, files_per_trigger=2)
        jobs.run_to_table(jobs.new_addresses_stream(deliveries, known), table, ck, ONCE).awaitTermination()
        land(spark, feed, [("again", at(0, 0), request("cy", "192.0.2.1", "again"))], received=60)
    found = sorted((r.user_id, r.ip, r.first_received.second, r.http_request.split()[1], r.new_user)
                   for r in tables.read_table(spark, table).collect())
    assert found == [("ben", "192.0.2.1", 40, "/first", False), ("cy", "192.0.2.1", 40, "/new", True)]


def test_payloads_with_line_feeds_are_no_lines(spark, scratch):
    feed = f"{scratch}/feed"
    land(spark, feed, [("a", at(0, 0), "two\nlines")])
    with pytest.raises(Exception, match="archived as one line"):
        jobs.run_archive_messages(stream(spark, feed), f"{scratch}/archive", f"{scratch}/ck", ONCE).awaitTermination()


def test_upserted_user_totals(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    land(spark, feed, [("u1", at(0, 1), payload(at(0, 1), "ann", 10)), ("u2", at(0, 2), payload(at(0, 2), "ben", 5))])
    jobs.run_user_traffic(stream(spark, feed), table, ck, ONCE).awaitTermination()
    land(spark, feed, [("u3", at(0, 3), payload(at(0, 3), "ann", 7)), ("u3", at(0, 3), payload(at(0, 3), "ann", 7))])
    jobs.run_user_traffic(stream(spark, feed), table, ck, ONCE).awaitTermination()
    got = {r.user_id: tuple(r)[1:] for r in jobs.read_user_traffic(spark, table).collect()}
    assert got == {"ann": (3, 24, 10, 7), "ben": (1, 5, 5, 5)}


def test_archive_and_filter_once_each(spark, scratch):
    feed, archive, table, ck = f"{scratch}/feed", f"{scratch}/archive", f"{scratch}/table", f"{scratch}/ck"
    bodies = [payload(at(0, 1), num_bytes=119), payload(at(0, 2), num_bytes=120), payload(at(0, 3), num_bytes=0, extra=',"x":1')]
    land(spark, feed, [(f"p{i}", at(0, i), b) for i, b in enumerate(bodies)])
    for _ in range(2):
        jobs.run_archive_and_filter(stream(spark, feed), archive, table, ck, trigger=ONCE).awaitTermination()
    assert sorted(r.value for r in text.read_lines(spark, archive).collect()) == sorted(bodies)
    kept = tables.read_table(spark, table)
    assert "user_agent" not in kept.columns and sorted(r.num_bytes for r in kept.collect()) == [0, 119]


def test_archive_messages_exactly_once(spark, scratch):
    feed, folder, ck = f"{scratch}/feed", f"{scratch}/archive", f"{scratch}/ck"
    land(spark, feed, [("a", at(0, 1), "raw one"), ("a", at(0, 1), "raw one")])
    jobs.run_archive_messages(stream(spark, feed), folder, ck, ONCE).awaitTermination()
    land(spark, feed, [("b", at(0, 2), "raw two")])
    jobs.run_archive_messages(stream(spark, feed), folder, ck, ONCE).awaitTermination()
    jobs.run_archive_messages(stream(spark, feed), folder, ck, ONCE).awaitTermination()
    assert sorted(r.value for r in text.read_lines(spark, folder).collect()) == ["raw one", "raw one", "raw two"]


def test_bad_payload_fails_the_query(spark, scratch):
    feed = f"{scratch}/feed"
    land(spark, feed, [("bad", at(0, 1), '{"user_id":"x"}')])
    query = jobs.run_to_table(jobs.load_logs_stream(stream(spark, feed)), f"{scratch}/t", f"{scratch}/ck", ONCE)
    with pytest.raises(Exception, match="log line rejected"):
        query.awaitTermination()


def test_repeated_attribute_keeps_last_value(spark):
    df = spark.createDataFrame(
        [([{"key": "timestamp", "value": "1"}, {"key": "timestamp", "value": "2"}, {"key": "origin", "value": "e"}],)],
        "attributes array<struct<key:string,value:string>>",
    )
    got = df.select(messages.attributes_map(df.attributes).alias("m")).first().m
    assert got == {"timestamp": "2", "origin": "e"}


def test_windowed_byte_and_code_counts(spark, scratch):
    feed = f"{scratch}/feed"
    land(spark, feed, [
        ("w1", at(0, 1), payload(at(0, 1), num_bytes=5, code=200)),
        ("w2", at(0, 2), payload(at(0, 2), num_bytes=7, code=404)),
        ("w3", at(2, 0), payload(at(2, 0), num_bytes=1, code=200)),
    ])
    t1, t2, t3 = f"{scratch}/b", f"{scratch}/c", f"{scratch}/u"
    jobs.run_to_table(jobs.minute_bytes_stream(stream(spark, feed)), t1, f"{scratch}/k1", ONCE).awaitTermination()
    jobs.run_to_table(jobs.response_code_minute_stream(stream(spark, feed)), t2, f"{scratch}/k2", ONCE).awaitTermination()
    jobs.run_to_table(jobs.user_minute_stream(stream(spark, feed)), t3, f"{scratch}/k3", ONCE).awaitTermination()
    assert [(r.minute.minute, r.pageviews, r.total_bytes) for r in tables.read_table(spark, t1).collect()] == [(0, 2, 12)]
    assert sorted((r.http_response, r.pageviews) for r in tables.read_table(spark, t2).collect()) == [(200, 1), (404, 1)]
    assert [(r.user_id, r.pageviews) for r in tables.read_table(spark, t3).collect()] == [("alice", 2)]
    assert Path(t1).exists()


def test_golden_stream_leaves_the_last_minute_open(spark, scratch):
    feed, table = f"{scratch}/feed", f"{scratch}/table"
    land(spark, feed, [(f"g{i}", at(0, 0), line) for i, line in enumerate(GOLDEN)])
    jobs.run_minute_traffic(stream(spark, feed), table, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    assert rows_by_minute(tables.read_table(spark, table)) == {0: 2, 1: 3}


def test_stream_equals_batch_on_closed_minutes_when_all_count(spark, scratch):
    feed, table = f"{scratch}/feed", f"{scratch}/table"
    files = [
        [at(3, 1), at(0, 5), at(1, 59)],
        [at(0, 1), at(5, 30), at(2, 2)],
        [at(4, 4), at(0, 59), "2024-01-01T02:00:00.000000Z"],
    ]
    for i, times in enumerate(files):
        land(spark, feed, [(f"s{i}-{j}", t, payload(t)) for j, t in enumerate(times)])
        jobs.run_minute_traffic(stream(spark, feed), table, f"{scratch}/ck", delay_seconds=3600, trigger=ONCE).awaitTermination()
    streamed = rows_by_minute(tables.read_table(spark, table))
    everything = messages.read_message_table(spark, feed)
    batched = {
        r.minute.minute: r.pageviews
        for r in batch.batch_message_minute_rows(everything).collect()
        if r.minute.hour == 0
    }
    assert streamed == batched == {0: 3, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}


# Made-up Kafka records in the shape the Kafka source yields with includeHeaders.
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, headers array<struct<key:string,value:binary>>"


def _records(spark):
    headers = [{"key": "timestamp", "value": bytearray(b"1")}, {"key": "none", "value": None},
               {"key": "timestamp", "value": bytearray(b"1704067200000")}]
    rows = [(key, bytearray(b'{"a":1}'), "logs", 3, 17, dt.datetime(2024, 1, 1), headers) for key in (bytearray(b"m-1"), None)]
    return spark.createDataFrame(rows, RECORDS)


def test_kafka_records_become_deliveries(spark):
    keyed, plain = messages.from_kafka(_records(spark)).collect()
    assert (keyed.message_id, plain.message_id) == ("m-1", "logs/3/17")
    assert keyed.payload == '{"a":1}'
    assert keyed.attributes == {"none": None, "timestamp": "1704067200000"}


def test_topic_is_opened_by_brokers_and_name(spark):
    source = Mock()
    source.readStream.format.return_value.options.return_value.load.return_value = _records(spark)
    deliveries = messages.read_topic(source, "b1:9092,b2:9092", "logs", {"maxOffsetsPerTrigger": "1000"})
    source.readStream.format.assert_called_once_with("kafka")
    assert source.readStream.format.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "logs", "includeHeaders": "true",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000",
    }
    assert deliveries.count() == 2


def test_stream_appends_to_a_catalog_table(spark, scratch):
    name = "loglens_test_minutes"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([(99, dt.datetime(2020, 1, 1))], "pageviews long, minute timestamp").write.saveAsTable(name)
    feed = f"{scratch}/feed"
    land(spark, feed, [(f"k{i}", t, payload(t)) for i, t in enumerate([at(0, 1), at(0, 2), at(1, 1), at(3, 0)])])
    for _ in range(2):
        jobs.run_minute_traffic(stream(spark, feed), name, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    got = sorted((r.minute.minute, r.pageviews) for r in spark.table(name).collect())
    assert got == [(0, 2), (0, 99), (1, 1)]
    spark.sql(f"DROP TABLE {name}")


def test_updated_table_shows_the_newest_rows(spark, scratch):
    table, ck = f"{scratch}/users", f"{scratch}/ck"
    sinks.ensure_table(spark, table, "id string, total long, batch_id long")
    for batch_id, rows in enumerate([[("a", 1), ("b", None)], [("b", 5), ("c", 1)], []]):
        changed = spark.createDataFrame([(*r, batch_id) for r in rows], "id string, total long, batch_id long")
        for _ in range(2):  # a replay changes nothing
            sinks.write_batch(changed, batch_id, table, ck)
    assert sorted(tuple(r) for r in sinks.latest_rows(spark, table, ["id"]).collect()) == [("a", 1), ("b", 5), ("c", 1)]


def test_updated_table_belongs_to_one_query(spark, scratch):
    feed, table = f"{scratch}/feed", f"{scratch}/users"
    land(spark, feed, [("m", at(0, 0), payload(at(0, 0)))])
    jobs.run_user_traffic(stream(spark, feed), table, f"{scratch}/ck", ONCE).awaitTermination()
    with pytest.raises(Exception, match="kept by another query"):
        jobs.run_user_traffic(stream(spark, feed), table, f"{scratch}/other", ONCE).awaitTermination()


def test_late_delivery_monitor_reports_what_the_watermark_drops(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/late", f"{scratch}/ck"
    for i, times in enumerate(LATE_FILES):
        land(spark, feed, [(f"m{i}-{j}", t, payload(t)) for j, t in enumerate(times)])
        jobs.run_late_delivery_monitor(stream(spark, feed), table, ck, trigger=ONCE).awaitTermination()
    jobs.run_late_delivery_monitor(stream(spark, feed), table, ck, trigger=ONCE).awaitTermination()
    rows = tables.read_table(spark, table).collect()
    late = {}
    for r in rows:
        late[r.minute.minute] = late.get(r.minute.minute, 0) + r.late
    assert late == {0: 2, 1: 0, 2: 0, 3: 0, 10: 0}
    assert sum(r.deliveries for r in rows) == sum(len(t) for t in LATE_FILES)


def test_a_fresh_checkpoint_at_an_old_path_loses_nothing(spark, scratch):
    from pathlib import Path

    table, ck = f"{scratch}/t", Path(f"{scratch}/ck")
    ck.mkdir()
    sinks.ensure_table(spark, table, "id long")
    for query, ending in (("first", ""), ("first", "/"), ("second", "")):
        (ck / "metadata").write_text(f'{{"id":"{query}"}}')
        sinks.write_batch(spark.range(3), 0, table, f"{ck}{ending}")
    assert tables.read_table(spark, table).count() == 6


def test_delays_keep_their_milliseconds():
    assert jobs._delay(0.5) == "500 milliseconds" and jobs._delay(60) == "60000 milliseconds"
