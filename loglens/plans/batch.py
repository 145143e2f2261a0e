"""Batch jobs over raw log lines and retained messages.

Each job is a chain of the operators in :mod:`loglens.operators` ending in a
table sink.  Inputs are DataFrames of lines (``value``) or message rows, so a
job runs the same on text folders (:func:`loglens.sources.text.read_lines`),
on a Parquet column of lines or on any other source.  Jobs that write a table
return it read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import workspace
from loglens.operators import parse, rollups, windows
from loglens.schemas import LOG_FIELDS, SQL_LOG_FIELDS
from loglens.sources import tables, text

DEFAULT_BYTE_LIMIT = 120
# Deliveries that one task of the lateness scan sorts.
SLICE_ROWS = 500_000


# ---------------------------------------------------------------- load and archive


def load_logs(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Load the JSON log lines at ``input_path`` into a nine-column table, replacing it.

    Open parse: unknown keys or values of the wrong kind fail the job before
    the table changes; absent keys load as null.
    """
    lines = text.read_lines(spark, input_path)
    return tables.write_table_declared(parse.parse_logs_open(lines), table_path)


def archive_and_filter_logs(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    table_path: str,
    limit: int = DEFAULT_BYTE_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Archive every raw line, then load the small responses without user agents.

    The archive is written first and keeps lines that fail parsing; the table
    needs every line to pass the open parse with a ``user_agent`` key and a
    non-null ``num_bytes``.  The parse reads the written archive, so the input
    is read once.  Returns the archive and the table, read back.
    """
    archive = text.archive_lines(text.read_lines(spark, input_path), archive_path)
    fields = tuple(f for f in LOG_FIELDS if f != "user_agent")
    parsed = parse.parse_lines(
        archive, "open", fields=fields, require_keys=("user_agent",), require_values=("num_bytes",)
    )
    kept = parsed.where(F.col("num_bytes") < F.lit(int(limit)))
    return archive, tables.write_table_derived(kept, table_path)


def fan_out_lines(lines: DataFrame, archive_path: str, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Deliver the same lines to a line table and to a text archive, reading the input once.

    The line table is written from the input; the archive is then written
    from that table, so both hold exactly the same multiset of lines.
    """
    table = tables.write_table_derived(lines.select("value"), table_path)
    archive = text.archive_lines(table, archive_path)
    return archive, table


# ---------------------------------------------------------------- per-user and per-minute traffic


def user_traffic_rows(lines: DataFrame) -> DataFrame:
    """Exact parse, then one row per user: page_views, total/max/min bytes."""
    logs = parse.parse_lines(lines, "exact", fields=("user_id", "num_bytes"))
    return rollups.aggregate_by_user(logs)


def user_traffic(lines: DataFrame, table_path: str) -> DataFrame:
    """Per-user traffic rollup of raw lines, replacing the table at ``table_path``."""
    return tables.write_table_derived(user_traffic_rows(lines), table_path)


def minute_traffic_rows(lines: DataFrame) -> DataFrame:
    """Exact parse, fixed-width event time, page views per minute labelled as text."""
    logs = parse.parse_lines(lines, "exact", fields=("timestamp",))
    return windows.minute_page_views(logs, windows.fixed_width_event_time(F.col("timestamp")))


def minute_traffic(lines: DataFrame, table_path: str) -> DataFrame:
    """Per-minute page views of raw lines, replacing the table at ``table_path``."""
    return tables.write_table_derived(minute_traffic_rows(lines), table_path)


def sql_user_traffic(lines: DataFrame, rollup_path: str, raw_path: str) -> tuple[DataFrame, DataFrame]:
    """Lenient parse once into a raw log table, then the SQL per-user rollup of it.

    The raw table is written first; the rollup reads back only the two
    columns it needs from it, so the input is parsed once.  Returns the
    rollup and the raw table.
    """
    spark = lines.sparkSession
    raw = tables.write_table_derived(parse.parse_logs_lenient(lines), raw_path)
    rollup = rollups.sql_user_rollup(raw)
    return tables.write_table_derived(rollup, rollup_path), tables.read_table(spark, raw_path)


def sql_minute_traffic_rows(lines: DataFrame) -> DataFrame:
    """Lenient parse, ISO event time, SQL one-minute tumbling count."""
    logs = parse.parse_lines(lines, "lenient", fields=("timestamp",))
    return rollups.sql_tumbling_count(windows.event_time_iso(logs))


def sql_minute_traffic(lines: DataFrame, table_path: str) -> DataFrame:
    """SQL per-minute page views of raw lines, replacing the table at ``table_path``."""
    return tables.write_table_derived(sql_minute_traffic_rows(lines), table_path)


# ---------------------------------------------------------------- more rollups of raw lines


def _exact_timed(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    logs = parse.parse_lines(lines, "exact", fields=tuple(dict.fromkeys(fields + ("timestamp",))))
    return logs.withColumn("event_ts", windows.fixed_width_event_time(F.col("timestamp")))


def user_minute_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per (user, UTC minute)."""
    logs = _exact_timed(lines, ("user_id", "num_bytes"))
    return rollups.traffic_rollup(
        logs, [F.col("user_id"), rollups.per_minute(F.col("event_ts"))], measures=("count", "sum")
    )


def minute_byte_traffic(lines: DataFrame) -> DataFrame:
    """Page views and total, largest and smallest bytes per UTC minute."""
    logs = _exact_timed(lines, ("num_bytes",))
    return rollups.traffic_rollup(logs, [rollups.per_minute(F.col("event_ts"))])


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per epoch-aligned UTC hour."""
    logs = _exact_timed(lines, ("num_bytes",))
    return rollups.traffic_rollup(logs, [rollups.per_hour(F.col("event_ts"))], measures=("count", "sum"))


def daily_user_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per (UTC day, user)."""
    logs = _exact_timed(lines, ("user_id", "num_bytes"))
    return rollups.traffic_rollup(logs, [rollups.per_day(F.col("event_ts")), F.col("user_id")])


def _keyed_traffic(lines: DataFrame, key: str) -> DataFrame:
    logs = parse.parse_lines(lines, "exact", fields=(key, "num_bytes"))
    return rollups.traffic_rollup(logs, [F.col(key)])


def response_code_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per HTTP status code."""
    return _keyed_traffic(lines, "http_response")


def ip_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per client address, compared as written."""
    return _keyed_traffic(lines, "ip")


def user_agent_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per user agent string, compared exactly."""
    return _keyed_traffic(lines, "user_agent")


def status_class(code: Column) -> Column:
    """The class of an HTTP status code as text: ``2xx`` to ``5xx``, else ``other``."""
    hundreds = F.floor(code / 100)
    return F.when(hundreds.between(2, 5), F.concat(hundreds.cast("string"), F.lit("xx"))).otherwise(F.lit("other"))


def status_class_minute_traffic(lines: DataFrame) -> DataFrame:
    """Page views and bytes per UTC minute and status class, e.g. the share of 5xx answers each minute."""
    logs = _exact_timed(lines, ("http_response", "num_bytes"))
    keys = [rollups.per_minute(F.col("event_ts")), status_class(F.col("http_response")).alias("status_class")]
    return rollups.traffic_rollup(logs, keys, measures=("count", "sum"))


def minute_traffic_gaps(lines: DataFrame) -> DataFrame:
    """Stretches of UTC minutes without a single line: ``gap_start, gap_end`` (exclusive) and ``minutes``.

    A quiet stretch between the first and the last line points at a collector outage.  The minutes with lines
    are gathered per day, at most 1,440 each, and each day is compared with the next one that has lines; so only
    one row per day is put in order, and a stray time far in the future adds one gap, not millions of minutes.
    """
    logs = parse.parse_lines(lines, "exact", fields=("timestamp",))
    seconds = F.unix_seconds(windows.fixed_width_event_time(F.col("timestamp")))
    minute = ((seconds - F.pmod(seconds, F.lit(60))) / 60).cast("long")
    days = logs.select(minute.alias("minute")).groupBy(F.floor(F.col("minute") / 1440).alias("day")).agg(
        F.sort_array(F.collect_set("minute")).alias("minutes"))
    next_day = F.lead(F.slice("minutes", 1, 1)).over(Window.orderBy("day"))
    present = days.select("minutes", F.concat("minutes", F.coalesce(next_day, F.array().cast("array<bigint>"))).alias("after"))
    pairs = present.select(F.inline(F.arrays_zip("minutes", F.slice("after", 2, 1441).alias("next"))))
    return pairs.where("next - minutes > 1").select(
        F.timestamp_seconds((F.col("minutes") + 1) * 60).alias("gap_start"),
        F.timestamp_seconds(F.col("next") * 60).alias("gap_end"),
        (F.col("next") - F.col("minutes") - 1).alias("minutes"),
    )


def small_response_user_traffic(lines: DataFrame, limit: int = DEFAULT_BYTE_LIMIT) -> DataFrame:
    """Per-user rollup of the responses smaller than ``limit`` bytes only."""
    logs = parse.parse_lines(lines, "exact", fields=("user_id", "num_bytes"))
    return rollups.aggregate_by_user(logs.where(F.col("num_bytes") < F.lit(int(limit))))


# ---------------------------------------------------------------- retained messages


def message_logs(messages: DataFrame) -> DataFrame:
    """Lenient parse of message payloads, keeping ``message_id``."""
    return parse.parse_lines(messages, "lenient", fields=SQL_LOG_FIELDS, value_col="payload", keep=("message_id",))


def batch_load_messages(messages: DataFrame, table_path: str) -> DataFrame:
    """Backfill a typed log table from every retained delivery, replacing it."""
    return tables.write_table_derived(message_logs(messages), table_path)


def batch_message_minute_rows(messages: DataFrame) -> DataFrame:
    """Page views per payload event-time minute over every delivery; no watermark."""
    logs = parse.parse_lines(messages, "lenient", fields=("timestamp",), value_col="payload")
    return rollups.sql_tumbling_count(logs.select(windows.iso_event_time(F.col("timestamp")).alias("event_ts")))


def batch_message_minute_traffic(messages: DataFrame, table_path: str) -> DataFrame:
    """Recount page views per payload minute of all retained messages, replacing the table."""
    return tables.write_table_derived(batch_message_minute_rows(messages), table_path)


# ---------------------------------------------------------------- lateness of a subscription


def message_lateness(messages: DataFrame, slices: int | None = None) -> DataFrame:
    """Per payload minute: deliveries, how many a zero-delay watermark drops, and the delay that keeps all.

    A delivery r is late when its minute had ended by the time it arrived,
    measured against M(r), the largest payload event time among deliveries received
    before it.  ``delay_needed_ms`` is the largest ``M(r) - minute end`` of the
    minute and a millisecond more (0 if none is late), because a window that ends
    at the watermark is closed: the watermark delay that counts every one of
    its deliveries.  Deliveries received at the same time count in the order of
    their message ids.

    M(r) is a running maximum in receive order, computed as a parallel prefix
    scan: deliveries are range-partitioned on (receive_time, message_id, e,
    row id) into ``slices`` balanced slices, so even many copies of one
    delivery spread over several slices; the maximum of each slice is folded
    over the earlier slices in a table of ``slices`` rows, joined back, and
    combined with a running maximum inside each slice.
    """
    spark = messages.sparkSession
    logs = parse.parse_lines(
        messages, "lenient", fields=("timestamp",), value_col="payload", keep=("message_id", "receive_time")
    )
    timed = logs.select(
        "message_id",
        "receive_time",
        F.unix_millis(windows.iso_event_time(F.col("timestamp"))).alias("e"),
        F.monotonically_increasing_id().alias("seq"),
    )
    # Materialise the narrow parsed rows once: the range partitioner samples
    # its input, and sampling must not parse the payloads a second time.
    workspace.shared_folder(spark)
    timed = timed.checkpoint()
    n = slices or 2 + timed.count() // SLICE_ROWS
    order = ["receive_time", "message_id", "e", "seq"]
    # Materialise the slice of every row too, so the slice maxima and the scan
    # inside each slice see the same boundaries even if the range exchange were
    # planned twice.
    sliced = timed.repartitionByRange(n, *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    maxima = sliced.groupBy("slice").agg(F.max("e").alias("slice_max"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("slice", F.max("slice_max").over(before).alias("earlier_max"))
    within = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # The prefix table has one row per slice, so its size is bounded by ``slices``.
    scanned = sliced.join(F.broadcast(prefix), "slice").withColumn(
        "prior_max", F.greatest(F.col("earlier_max"), F.max("e").over(within))
    )
    minute_ms = 60_000
    minute_end = F.col("e") - F.pmod(F.col("e"), F.lit(minute_ms)) + F.lit(minute_ms)
    lateness = F.col("prior_max") - minute_end
    return (
        scanned.groupBy((minute_end - minute_ms).alias("minute_ms"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(lateness >= 0, True)).alias("late_at_zero_delay"),
            F.coalesce(F.max(F.when(lateness >= 0, lateness + 1)), F.lit(0)).alias("delay_needed_ms"),
        )
        .select(
            F.timestamp_millis("minute_ms").alias("minute"),
            "deliveries",
            "late_at_zero_delay",
            "delay_needed_ms",
        )
    )
