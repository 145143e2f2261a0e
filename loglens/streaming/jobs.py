"""Streaming jobs over a message subscription.

Each ``*_stream`` function turns a stream of deliveries (see
:mod:`loglens.sources.messages`) into a streaming DataFrame; each ``run_*``
function also starts it against its sink and returns the running query.
Payloads are parsed leniently (unknown keys ignored, quoted integers coerced,
every field but the coordinates required); a bad payload fails the query.

Event-time aggregations use a watermark on the payload's event time ``e``
with delay ``D`` (default 0): a delivery counts unless its window had
already ended before the largest ``e`` of earlier micro-batches minus ``D``;
each window is appended once, when the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.event_time import window_start
from loglens.operators import parse, rollups, windows
from loglens.operators.visitors import ANONYMOUS
from loglens.plans.batch import status_class
from loglens.schemas import SQL_LOG_FIELDS
from loglens.sources import files
from loglens.sources import messages as msg
from loglens.streaming import sinks

_OVERFLOW = "sum of num_bytes overflows a 64-bit integer"


def _delay(seconds: int | float) -> str:
    return f"{round(seconds * 1000)} milliseconds"


def parsed_stream(deliveries: DataFrame, fields=SQL_LOG_FIELDS, keep=("message_id",)) -> DataFrame:
    """Lenient parse of each delivery's payload; ``keep`` delivery columns go in front."""
    return parse.parse_lines(deliveries, "lenient", fields=fields, value_col="payload", keep=tuple(keep))


def timed_stream(deliveries: DataFrame, fields=("num_bytes",), keep=("message_id",)) -> DataFrame:
    """Parsed deliveries with ``event_ts``, the payload time as an ISO-8601 instant to milliseconds."""
    wanted = tuple(dict.fromkeys(tuple(fields) + ("timestamp",)))
    logs = parsed_stream(deliveries, fields=wanted, keep=keep)
    return logs.withColumn("event_ts", windows.iso_event_time(F.col("timestamp")))


def _exact_sum(total: str, counted: str):
    return F.when(F.col(total).isNotNull() | (F.col(counted) == 0), F.col(total)).otherwise(
        F.raise_error(F.lit(_OVERFLOW))
    )


# ---------------------------------------------------------------- pass-through streams


def read_messages_stream(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: message_id, payload and attributes as a map."""
    return deliveries.select("message_id", "payload", "attributes")


def append_rows_stream(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: message_id, publish_time and payload, unchanged."""
    return deliveries.select("message_id", "publish_time", "payload")


def attribute_time_stream(deliveries: DataFrame) -> DataFrame:
    """message_id and attr_ts, the instant of the ``timestamp`` attribute."""
    return msg.attribute_time(deliveries)


def load_logs_stream(deliveries: DataFrame) -> DataFrame:
    """The nine parsed log fields of every delivery, in SQL order."""
    return parsed_stream(deliveries, keep=())


def small_responses_stream(deliveries: DataFrame, limit: int = 120) -> DataFrame:
    """Parsed deliveries with ``num_bytes < limit``, without ``user_agent``."""
    fields = tuple(f for f in SQL_LOG_FIELDS if f != "user_agent")
    return parsed_stream(deliveries, fields=fields, keep=()).where(F.col("num_bytes") < F.lit(int(limit)))


# ---------------------------------------------------------------- windowed counts


def minute_counts_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """pageviews per closed event-time minute (the streaming form of the SQL tumbling count)."""
    timed = timed_stream(deliveries, fields=(), keep=()).withWatermark("event_ts", _delay(delay_seconds))
    return rollups.sql_tumbling_count(timed.select("event_ts"))


def minute_bytes_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """minute, pageviews and total_bytes per closed event-time minute."""
    return _window_traffic(deliveries, 60, "minute", delay_seconds)


def hourly_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """hour, pageviews and total_bytes per closed epoch-aligned event-time hour."""
    return _window_traffic(deliveries, 3600, "hour", delay_seconds)


def _window_traffic(deliveries: DataFrame, width: int, label: str, delay_seconds: int) -> DataFrame:
    timed = timed_stream(deliveries, keep=()).withWatermark("event_ts", _delay(delay_seconds))
    grouped = timed.groupBy(windows.tumbling_window(F.col("event_ts"), width).alias("window")).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.try_sum("num_bytes").alias("_total"),
        F.count("num_bytes").alias("_counted"),
    )
    return grouped.select(
        F.col("window.start").alias(label), "pageviews", _exact_sum("_total", "_counted").alias("total_bytes")
    )


def user_minute_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """user_id, minute and pageviews per user per closed event-time minute."""
    timed = timed_stream(deliveries, fields=("user_id",), keep=()).withWatermark("event_ts", _delay(delay_seconds))
    grouped = timed.groupBy(windows.tumbling_window(F.col("event_ts"), 60).alias("window"), "user_id").agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    return grouped.select("user_id", F.col("window.start").alias("minute"), "pageviews")


def response_code_minute_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """minute, http_response and pageviews per status code per closed minute."""
    timed = timed_stream(deliveries, fields=("http_response",), keep=()).withWatermark(
        "event_ts", _delay(delay_seconds)
    )
    grouped = timed.groupBy(windows.tumbling_window(F.col("event_ts"), 60).alias("window"), "http_response").agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    return grouped.select(F.col("window.start").alias("minute"), "http_response", "pageviews")


def status_class_minute_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """minute, status_class (2xx to 5xx, else other) and pageviews per closed minute, to watch error rates live."""
    timed = timed_stream(deliveries, fields=("http_response",), keep=()).withWatermark(
        "event_ts", _delay(delay_seconds)
    )
    status = status_class(F.col("http_response")).alias("status_class")
    grouped = timed.groupBy(windows.tumbling_window(F.col("event_ts"), 60).alias("window"), status).agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    return grouped.select(F.col("window.start").alias("minute"), "status_class", "pageviews")


def attribute_clock_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """attr_minute, minute and pageviews: watermark and window on the message attribute time.

    The payload minute is a plain grouping key, so one payload minute can
    span several attribute minutes; summing over attr_minute gives its count.
    """
    attrs = msg.epoch_or_rfc3339(F.col("attributes")["timestamp"])
    checked = F.when(attrs.isNotNull(), attrs).otherwise(
        F.raise_error(F.lit("message without a readable timestamp attribute"))
    )
    with_attr = deliveries.withColumn("attr_ts", checked)
    timed = timed_stream(with_attr, fields=(), keep=("attr_ts",)).withWatermark("attr_ts", _delay(delay_seconds))
    grouped = timed.groupBy(
        windows.tumbling_window(F.col("attr_ts"), 60).alias("attr_window"),
        window_start(F.col("event_ts"), 60).alias("minute"),
    ).agg(F.count(F.lit(1)).alias("pageviews"))
    return grouped.select(F.col("attr_window.start").alias("attr_minute"), "minute", "pageviews")


def _with_received(deliveries: DataFrame) -> DataFrame:
    """Append ``received``, the time of receipt in microseconds; a delivery without one comes last."""
    return deliveries.withColumn("received", F.coalesce(F.unix_micros("receive_time"), F.lit(2**63 - 1)))


def first_received(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row that was ``received`` first for each value of ``keys``, over the whole stream.

    ``dropDuplicates`` takes whichever row a micro-batch offers first, so each batch is first brought down to
    its earliest row per key. The state holds every key seen, one row each: give a long-running stream a
    state store that keeps large state on disk (RocksDB).
    """
    def earliest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, waiting = [], 0
        for part in parts:
            kept.append(part)
            waiting += len(part)
            if waiting > len(kept[0]):  # at least doubled since it was last reduced
                kept, waiting = [pd.concat(kept).sort_values("received", kind="stable").drop_duplicates(keys)], 0
        if kept:
            yield pd.concat(kept).sort_values("received", kind="stable").drop_duplicates(keys)

    return rows.repartition(*keys).mapInPandas(earliest, rows.schema).dropDuplicates(keys)


def dedup_minute_counts_stream(deliveries: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """pageviews per closed minute counting only the first delivery of each message_id.

    Every later delivery is dropped, whatever its payload or minute.  The watermark is set after that, so it
    neither evicts ids nor drops late first deliveries, which the windowed count treats like any other row.
    """
    timed = timed_stream(_with_received(deliveries), fields=(), keep=("message_id", "received"))
    rows = timed.select("message_id", "received", F.unix_millis("event_ts").alias("e"))
    first = first_received(rows, ["message_id"]).withColumn("event_ts", F.timestamp_millis("e")).withWatermark(
        "event_ts", _delay(delay_seconds))
    counts = first.groupBy(windows.tumbling_window(F.col("event_ts"), 60).alias("window")).agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    return counts.select("pageviews", F.col("window.start").alias("minute"))


def user_totals_stream(deliveries: DataFrame) -> DataFrame:
    """Running per-user pageviews, total, largest and smallest bytes; no watermark or window."""
    logs = parsed_stream(deliveries, fields=("user_id", "num_bytes"), keep=())
    grouped = logs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.try_sum("num_bytes").alias("_total"),
        F.count("num_bytes").alias("_counted"),
        F.max("num_bytes").alias("max_num_bytes"),
        F.min("num_bytes").alias("min_num_bytes"),
    )
    return grouped.select(
        "user_id",
        "pageviews",
        _exact_sum("_total", "_counted").alias("total_bytes"),
        "max_num_bytes",
        "min_num_bytes",
    )


# ---------------------------------------------------------------- visitors


def user_sessions_stream(deliveries: DataFrame, gap_seconds: int = 1800, delay_seconds: int = 1800) -> DataFrame:
    """One row per visit, once it is over: what a ``user_id`` did from one ``ip`` without a break of the gap.

    Columns: ``user_id, ip, session_start, session_end, page_views, total_bytes``. A visit is over when the
    watermark passes its last request by the gap.
    """
    timed = timed_stream(deliveries, fields=("user_id", "ip", "num_bytes"), keep=())
    visits = timed.withWatermark("event_ts", _delay(delay_seconds)).groupBy(
        F.session_window("event_ts", _delay(gap_seconds)).alias("session"), "user_id", "ip",
    ).agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("page_views"), F.try_sum("num_bytes").alias("_total"),
        F.count("num_bytes").alias("_counted"),
    )
    return visits.select("user_id", "ip", "session_start", "session_end", "page_views",
                         _exact_sum("_total", "_counted").alias("total_bytes"))


def new_addresses_stream(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """The first request of each user from each address that ``known`` doesn't hold, given once.

    ``known`` is a fixed table with the distinct ``user_id, ip`` of earlier visits; every micro-batch is joined
    with it after its own repeats are gone. Columns: ``user_id, ip, first_received, http_request`` and
    ``new_user``, true for a user without any known address. Anonymous traffic is left out.
    """
    logs = parsed_stream(_with_received(deliveries), ("user_id", "ip", "http_request"), ("received",))
    first = first_received(logs.where(F.col("user_id") != ANONYMOUS), ["user_id", "ip"])
    users = known.select("user_id").distinct().withColumn("_known", F.lit(True))
    return first.join(known, ["user_id", "ip"], "left_anti").join(users, "user_id", "left").select(
        "user_id", "ip", F.timestamp_micros("received").alias("first_received"), "http_request",
        F.col("_known").isNull().alias("new_user"))


# ---------------------------------------------------------------- running jobs


def _one_line(payload: Column) -> Column:
    """The payload, which must fit one line of a text file."""
    return F.when(~payload.contains("\n"), payload).otherwise(
        F.raise_error(F.lit("a payload with a line feed can't be archived as one line of text")))


def run_to_table(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a table exactly once, keeping the table's earlier rows."""
    return sinks.append_to_table(stream, table, checkpoint, trigger)


def run_minute_traffic(
    deliveries: DataFrame, table: str, checkpoint: str, delay_seconds: int = 0, trigger: dict | None = None
) -> StreamingQuery:
    """Count page views per event-time minute and append each closed minute to ``table`` once."""
    return sinks.append_to_table(minute_counts_stream(deliveries, delay_seconds), table, checkpoint, trigger)


def run_archive_messages(
    deliveries: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every delivery's payload, unparsed, as a line of the text folder."""
    lines = deliveries.select(_one_line(F.col("payload")).alias("value"))
    return sinks.archive_text(lines, folder, checkpoint, trigger)


def run_user_traffic(
    deliveries: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep running totals per user; each micro-batch adds the users that it changed. See :func:`read_user_traffic`."""
    return sinks.update_table(user_totals_stream(deliveries), table, checkpoint, trigger)


def read_user_traffic(spark: SparkSession, table: str) -> DataFrame:
    """The present totals of every user in a table kept by :func:`run_user_traffic`."""
    return sinks.latest_rows(spark, table, ["user_id"])


def run_archive_and_filter(
    deliveries: DataFrame,
    archive: str,
    table: str,
    checkpoint: str,
    limit: int = 120,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Archive every payload as text and append the small responses, both exactly once.

    One query reads the subscription once; each micro-batch goes to both outputs.
    """
    spark = deliveries.sparkSession
    small = small_responses_stream(deliveries, limit)
    sinks.ensure_table(spark, table, small.schema)
    sinks.ensure_table(spark, archive, "value string", fmt="text")
    fields = [c for c in small.columns]

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            lines = batch.select(_one_line(F.col("payload")).alias("value"))
            sinks.write_batch(lines, batch_id, archive, checkpoint, "text")
            sinks.write_batch(small_responses_stream(batch, limit).select(*fields), batch_id, table, checkpoint)
        finally:
            batch.unpersist()

    return sinks.start_foreach(deliveries, both, checkpoint, "append", trigger)


class LateDeliveryMonitor:
    """``foreachBatch`` function counting, per micro-batch and payload minute, the late deliveries.

    A delivery is late when its minute had ended by ``M - D``, ``M`` being the
    largest event time of all earlier micro-batches.  A watermarked count with
    delay ``D`` may drop these rows and no others (Spark filters with the
    watermark of the batch before, so it keeps some of them).  ``M`` is carried
    from batch to batch in small marker files under the checkpoint, one per
    batch id, so a replayed batch sees the same ``M`` and appends the same rows
    once.
    """

    def __init__(self, table: str, checkpoint: str, delay_seconds: int = 0):
        self.table, self.checkpoint = table, checkpoint
        self.marks = f"{checkpoint.rstrip('/')}/_loglens_max_event"
        self.delay_ms = round(delay_seconds * 1000)

    def _prior_max(self, spark, batch_id: int) -> int | None:
        previous = f"{self.marks}/{batch_id - 1}"
        if not files.exists(spark, previous):
            # Batch ids normally follow each other; look further back only when one is missing.
            earlier = [int(n) for n in files.list_names(spark, self.marks) if n.isdigit() and int(n) < batch_id]
            if not earlier:
                return None
            previous = f"{self.marks}/{max(earlier)}"
        text = files.read_small(spark, previous).strip()
        return int(text) if text else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = self._prior_max(spark, batch_id)
        rows = batch.select(F.unix_millis("event_ts").alias("e")).persist()
        try:
            minute_start = F.col("e") - F.pmod(F.col("e"), F.lit(60_000))
            cutoff = F.lit(None).cast("long") if prior is None else F.lit(prior - self.delay_ms)
            late = F.coalesce(minute_start + F.lit(60_000) <= cutoff, F.lit(False))
            report = rows.groupBy(minute_start.alias("minute_ms")).agg(
                F.count(F.lit(1)).alias("deliveries"), F.count(F.when(late, True)).alias("late")
            )
            sinks.write_batch(
                report.select(
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    F.timestamp_millis("minute_ms").alias("minute"),
                    "deliveries",
                    "late",
                ),
                batch_id, self.table, self.checkpoint,
            )
            batch_max = rows.agg(F.max("e")).first()[0]
        finally:
            rows.unpersist()
        latest = batch_max if prior is None else (prior if batch_max is None else max(prior, batch_max))
        files.touch(spark, f"{self.marks}/{batch_id}", "" if latest is None else str(latest))


def run_late_delivery_monitor(
    deliveries: DataFrame, table: str, checkpoint: str, delay_seconds: int = 0, trigger: dict | None = None
) -> StreamingQuery:
    """Append, per micro-batch and payload minute, the deliveries and how many a delay of ``D`` may drop."""
    timed = timed_stream(deliveries, fields=(), keep=())
    schema = "batch_id long, minute timestamp, deliveries long, late long"
    sinks.ensure_table(deliveries.sparkSession, table, schema)
    monitor = LateDeliveryMonitor(table, checkpoint, delay_seconds)
    return sinks.start_foreach(timed, monitor, checkpoint, "append", trigger)
