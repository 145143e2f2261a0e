"""Event time and tumbling windows over typed log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.event_time import (
    fixed_width_seconds,
    iso_instant_millis,
    minute_label,
)
from loglens.operators import guard
from loglens.schemas import SQL_LOG_FIELDS


def _checked(instant: Column, ts: Column, rule: str) -> Column:
    message = F.concat(F.lit(f"timestamp not readable as {rule}: "), F.coalesce(ts, F.lit("<null>")))
    return F.when(instant.isNotNull(), instant).otherwise(F.raise_error(message))


def iso_event_time(ts: Column) -> Column:
    """ISO-8601 event time to milliseconds; unreadable text fails the job."""
    return _checked(iso_instant_millis(ts), ts, "an ISO-8601 instant")


def fixed_width_event_time(ts: Column) -> Column:
    """Whole-second event time of a 27-character timestamp; any other text fails the job."""
    return _checked(fixed_width_seconds(ts), ts, "YYYY-MM-DDTHH:MM:SS.ffffffZ")


def _with_checked_time(logs: DataFrame, fields, instant: Column, rule: str, name: str) -> DataFrame:
    ts = F.col("timestamp")
    columns = [F.col(f) for f in fields] + [instant.alias(name)]
    return guard.select_checked(logs, columns, instant.isNotNull(), f"timestamp not readable as {rule}: ", ts)


def event_time_seconds(logs: DataFrame) -> DataFrame:
    """``timestamp`` and its whole-second UTC ``event_ts`` (fixed-width rule); other text fails the job."""
    instant = fixed_width_seconds(F.col("timestamp"))
    return _with_checked_time(logs, ("timestamp",), instant, "YYYY-MM-DDTHH:MM:SS.ffffffZ", "event_ts")


def with_event_time(logs: DataFrame, fields, name: str = "event_ts") -> DataFrame:
    """The given fields plus the millisecond UTC event time (ISO-8601 rule); unreadable text fails the job."""
    instant = iso_instant_millis(F.col("timestamp"))
    return _with_checked_time(logs, fields, instant, "an ISO-8601 instant", name)


def event_time_iso(logs: DataFrame) -> DataFrame:
    """``timestamp`` and its ``event_ts``, as in :func:`with_event_time`."""
    return with_event_time(logs, ("timestamp",))


def add_event_time_column(logs: DataFrame, name: str = "event_ts") -> DataFrame:
    """The nine log fields in SQL order plus the ISO-8601 event time; unreadable text fails the job."""
    return with_event_time(logs, SQL_LOG_FIELDS, name)


def tumbling_window(ts: Column, width_seconds: int = 60) -> Column:
    """The epoch-aligned half-open window ``[start, start + width)`` holding ``ts``."""
    return F.window(ts, f"{int(width_seconds)} seconds")


def assign_tumbling_window(logs: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Typed logs with ``event_ts`` and their tumbling ``window``."""
    timed = add_event_time_column(logs)
    return timed.withColumn("window", tumbling_window(F.col("event_ts"), width_seconds))


def count_per_window(logs: DataFrame, width_seconds: int = 60) -> DataFrame:
    """One row per non-empty window: ``window`` and ``page_views``; no gap filling."""
    timed = logs.select(iso_event_time(F.col("timestamp")).alias("event_ts"))
    return timed.groupBy(tumbling_window(F.col("event_ts"), width_seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("page_views")
    )


def label_window_start(counts: DataFrame) -> DataFrame:
    """``page_views`` and the window start as zone-less UTC text, from per-window counts."""
    return counts.select("page_views", minute_label(F.col("window.start")).alias("timestamp"))


def minute_page_views(logs: DataFrame, event_time: Column) -> DataFrame:
    """Per-minute page views labelled by the minute start as text (the minute-traffic output)."""
    timed = logs.select(event_time.alias("event_ts"))
    counts = timed.groupBy(tumbling_window(F.col("event_ts"), 60).alias("window")).agg(
        F.count(F.lit(1)).alias("page_views")
    )
    return label_window_start(counts)
