"""Jobs that bring logs of several origins together: one merged table, or one load that survives bad lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import records
from loglens.functions.event_time import iso_instant_millis
from loglens.operators import parse, windows
from loglens.schemas import LOG_FIELDS
from loglens.sources import tables

_ORIGIN = ("source", "file_name", "line_no")


def all_logs(history: DataFrame, lines: DataFrame, messages: DataFrame, fields=LOG_FIELDS) -> DataFrame:
    """``event_ts`` and the given fields of typed logs, raw lines and message payloads together.

    Lines and payloads are parsed leniently; a bad one, or a timestamp that can't be read, fails the job.
    """
    wanted = tuple(dict.fromkeys((*fields, "timestamp")))
    logs = (
        history.select(*wanted)
        .unionByName(parse.parse_lines(lines, "lenient", fields=wanted))
        .unionByName(parse.parse_lines(messages, "lenient", fields=wanted, value_col="payload"))
    )
    return windows.with_event_time(logs, fields)


def merge_logs(history: DataFrame, lines: DataFrame, messages: DataFrame, table_path: str) -> DataFrame:
    """Merge three origins into one table that holds each log once, replacing the table.

    Logs are the same if their instant and all fields but the timestamp's text are equal, null included;
    ``copies`` counts the rows that a log stands for. Every log is checked before anything is written.
    """
    fields = tuple(f for f in LOG_FIELDS if f != "timestamp")
    merged = all_logs(history, lines, messages, fields).groupBy("event_ts", *fields).agg(
        F.count(F.lit(1)).alias("copies"))
    return tables.write_table_derived(merged, table_path)


def _rows_where(rows: DataFrame, ok: Column, columns: tuple[str, ...]) -> DataFrame:
    # A generator rather than a filter: the optimizer would move a filter below the parse and repeat the parse in it.
    return rows.select(F.inline(F.when(ok, F.array(F.struct(*columns)))))


def load_logs_with_quarantine(
    sources: dict[str, DataFrame], table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load every good line of several line tables; set the others aside, text unchanged. Replaces both tables.

    ``sources`` maps names to rows of ``file_name, line_no, value``. A good line is a JSON object with every log
    key but the coordinates non-null and of its own kind (integers may be quoted) and a readable timestamp. The
    quarantine is written first: if the load fails after it, the typed table still has its earlier rows. Returns
    the typed table and the quarantine, read back.
    """
    lines = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("source"), "file_name", "line_no", "value") for name, rows in sources.items()
    ])
    raw = F.col("_raw")
    parsed = lines.select("*", records.raw_record(F.col("value"), single_quotes=True).alias("_raw"))
    typed = parsed.select(*_ORIGIN, "value", records.loadable(raw).alias("_ok"), *records.typed_fields(raw, "lenient"))
    timed = typed.withColumn("event_ts", F.when(F.col("_ok"), iso_instant_millis(F.col("timestamp"))))
    good = F.col("event_ts").isNotNull()
    quarantine = tables.write_table_derived(_rows_where(timed, ~good, (*_ORIGIN, "value")), quarantine_path)
    return tables.write_table_derived(_rows_where(timed, good, (*_ORIGIN, "event_ts", *LOG_FIELDS)), table_path), quarantine
