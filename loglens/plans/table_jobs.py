"""Jobs run over a folder of the project's Parquet tables.

Each function takes a session and a folder holding ``log_lines``,
``odd_lines``, ``log_history`` and ``log_messages`` (one ``<name>.parquet``
each), runs one job over the whole tables and returns its result.  Jobs that
write tables write them to a new folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import workspace
from loglens.operators import parse, rollups, summaries, validate, visitors, windows
from loglens.plans import batch, intake
from loglens.schemas import SQL_LOG_FIELDS
from loglens.sources import messages, tables, text


def _table(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, data_dir: str, name: str = "log_lines") -> DataFrame:
    """The ``value`` column of a line table: every line, as one line of text."""
    return tables.read_line_table(spark, _table(data_dir, name))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, "log_history"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.read_message_table(spark, _table(data_dir, "log_messages"))


# ---------------------------------------------------------------- parsing operators over log_lines


def parse_logs_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of log_lines, open parse: keys among the nine, absent keys load as null."""
    return parse.parse_logs_open(_lines(spark, data_dir))


def parse_logs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of log_lines, exact parse: exactly the nine keys, only coordinates null."""
    return parse.parse_logs_exact(_lines(spark, data_dir))


def parse_logs_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of log_lines, lenient parse, in the SQL field order."""
    return parse.parse_logs_lenient(_lines(spark, data_dir))


def drop_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of log_lines, open parse requiring the user_agent key, without that field."""
    return parse.drop_user_agent(_lines(spark, data_dir))


def filter_small_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of log_lines whose num_bytes is below 120, all nine fields."""
    return parse.filter_small_responses(_lines(spark, data_dir))


def event_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log_lines timestamp with its whole-second UTC event time."""
    logs = parse.parse_lines(_lines(spark, data_dir), "exact", fields=("timestamp",))
    return windows.event_time_seconds(logs)


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line of odd_lines and log_lines: which parse modes and the fixed-width rule accept it."""
    sources = {name: spark.read.parquet(_table(data_dir, name)) for name in ("odd_lines", "log_lines")}
    return validate.validate_log_tables(sources)


# ---------------------------------------------------------------- operators over log_history


def event_time_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log_history timestamp with its millisecond UTC event time."""
    return windows.event_time_iso(_history(spark, data_dir))


def add_event_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history rows in the SQL field order plus their event time."""
    return windows.add_event_time_column(_history(spark, data_dir))


def assign_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history rows with their event time and one-minute window."""
    return windows.assign_tumbling_window(_history(spark, data_dir))


def count_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history rows per one-minute event-time window."""
    return windows.count_per_window(_history(spark, data_dir))


def label_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history rows per minute, labelled by the minute start as text."""
    return windows.label_window_start(windows.count_per_window(_history(spark, data_dir)))


def aggregate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user page views and byte sum, maximum and minimum over log_history."""
    return rollups.aggregate_by_user(_history(spark, data_dir))


def sql_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user rollup of log_history in Spark SQL."""
    return rollups.sql_user_rollup(_history(spark, data_dir))


def sql_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history rows per one-minute tumbling window in Spark SQL."""
    return rollups.sql_tumbling_count(windows.event_time_iso(_history(spark, data_dir)))


def write_table_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history written to a new table under the declared nine-column schema."""
    target = workspace.run_folder(spark, "write_table_declared")
    return tables.write_table_declared(_history(spark, data_dir), f"{target}/logs")


def write_table_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history in the SQL field order written to a new table with the rows' own schema."""
    target = workspace.run_folder(spark, "write_table_derived")
    rows = _history(spark, data_dir).select(*SQL_LOG_FIELDS)
    return tables.write_table_derived(rows, f"{target}/logs")


# ---------------------------------------------------------------- jobs over log_lines


def user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user traffic of log_lines, written to a table and read back."""
    target = workspace.run_folder(spark, "user_traffic")
    return batch.user_traffic(_lines(spark, data_dir), f"{target}/user_traffic")


def minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per minute of log_lines, labelled as text, written to a table and read back."""
    target = workspace.run_folder(spark, "minute_traffic")
    return batch.minute_traffic(_lines(spark, data_dir), f"{target}/minute_traffic")


def sql_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL per-user traffic of log_lines with a raw parsed copy; returns the rollup table."""
    target = workspace.run_folder(spark, "sql_user_traffic")
    rollup, _raw = batch.sql_user_traffic(
        _lines(spark, data_dir), f"{target}/user_traffic", f"{target}/raw_logs"
    )
    return rollup


def sql_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL page views per minute of log_lines, written to a table and read back."""
    target = workspace.run_folder(spark, "sql_minute_traffic")
    return batch.sql_minute_traffic(_lines(spark, data_dir), f"{target}/minute_traffic")


def user_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per user and minute of log_lines."""
    return batch.user_minute_traffic(_lines(spark, data_dir))


def minute_byte_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and byte sum, maximum and minimum per minute of log_lines."""
    return batch.minute_byte_traffic(_lines(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per hour of log_lines."""
    return batch.hourly_traffic(_lines(spark, data_dir))


def daily_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per UTC day and user of log_lines."""
    return batch.daily_user_traffic(_lines(spark, data_dir))


def response_code_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per status code of log_lines."""
    return batch.response_code_traffic(_lines(spark, data_dir))


def ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per client address of log_lines."""
    return batch.ip_traffic(_lines(spark, data_dir))


def status_class_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per minute and status class (2xx, 3xx, 4xx, 5xx) of log_lines."""
    return batch.status_class_minute_traffic(_lines(spark, data_dir))


def minute_traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of minutes without any log_lines line between the first and the last one."""
    return batch.minute_traffic_gaps(_lines(spark, data_dir))


def small_response_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rollup of the log_lines responses below 120 bytes."""
    return batch.small_response_user_traffic(_lines(spark, data_dir))


def user_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and bytes per user agent of log_lines."""
    return batch.user_agent_traffic(_lines(spark, data_dir))


# ---------------------------------------------------------------- visitors in log_lines


def _timed_lines(spark: SparkSession, data_dir: str, fields: tuple[str, ...]) -> DataFrame:
    logs = parse.parse_lines(_lines(spark, data_dir), "lenient", fields=(*fields, "timestamp"))
    return windows.with_event_time(logs, fields)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits in log_lines: a user at one address without a break of 30 minutes."""
    return visitors.user_sessions(_timed_lines(spark, data_dir, ("user_id", "ip", "num_bytes")))


def client_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 60 seconds of every client address in log_lines."""
    return visitors.client_peak_rate(_timed_lines(spark, data_dir, ("ip",)))


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, users, failed requests and bytes per page in log_lines."""
    fields = ("user_id", "http_request", "http_response", "num_bytes")
    return visitors.page_traffic(parse.parse_lines(_lines(spark, data_dir), "lenient", fields=fields))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits in log_lines go from the front page over the cart to the checkout."""
    return visitors.page_funnel(_timed_lines(spark, data_dir, ("user_id", "ip", "http_request")))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users in log_lines that share a device, directly or through others."""
    fields = ("user_id", "ip", "user_agent")
    return visitors.linked_users(parse.parse_lines(_lines(spark, data_dir), "lenient", fields=fields))


def page_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme response sizes per page of log_lines, from stored daily summaries."""
    logs = _timed_lines(spark, data_dir, ("http_request", "num_bytes"))
    days = workspace.stored(summaries.daily_page_sizes(logs), "daily_page_sizes")
    return summaries.page_size_percentiles(days)


def _timed_history(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = ()) -> DataFrame:
    return windows.with_event_time(_history(spark, data_dir).select(*fields, "timestamp"), fields)


def period_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that any two weeks of log_history have in common, from stored daily summaries."""
    days = workspace.stored(summaries.daily_users(_timed_history(spark, data_dir, ("user_id",))), "daily_users")
    weeks = summaries.period_overlap(days, F.trunc("day", "week"))
    return weeks.withColumnsRenamed({"first": "first_week", "second": "second_week"})


def unusual_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute of log_history beside what is normal for its hour of the week."""
    return visitors.unusual_minutes(_timed_history(spark, data_dir))


# ---------------------------------------------------------------- several tables together


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of the users in log_history, log_lines and log_messages."""
    origins = _history(spark, data_dir), _lines(spark, data_dir), _messages(spark, data_dir)
    return visitors.weekly_retention(intake.all_logs(*origins, fields=("user_id",)))


def merge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_history, log_lines and log_messages merged into a table that holds each log once."""
    target = workspace.run_folder(spark, "merge_logs")
    origins = _history(spark, data_dir), _lines(spark, data_dir), _messages(spark, data_dir)
    return intake.merge_logs(*origins, f"{target}/logs")


def load_logs_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good lines of log_lines and odd_lines as a typed table; the others go to a quarantine table."""
    target = workspace.run_folder(spark, "load_logs_with_quarantine")
    sources = {name: spark.read.parquet(_table(data_dir, name)) for name in ("log_lines", "odd_lines")}
    table, _quarantine = intake.load_logs_with_quarantine(sources, f"{target}/logs", f"{target}/quarantine")
    return table


# ---------------------------------------------------------------- jobs over log_messages


def batch_message_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per payload minute over all of log_messages, written to a table."""
    target = workspace.run_folder(spark, "batch_message_minute_traffic")
    return batch.batch_message_minute_traffic(_messages(spark, data_dir), f"{target}/minute_traffic")


def batch_load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of log_messages parsed into a typed table with its message_id."""
    target = workspace.run_folder(spark, "batch_load_messages")
    return batch.batch_load_messages(_messages(spark, data_dir), f"{target}/logs")


# ---------------------------------------------------------------- text archives of log_lines


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of log_lines written to a text archive and read back."""
    target = workspace.run_folder(spark, "archive_lines")
    return text.archive_lines(_lines(spark, data_dir), f"{target}/archive")


def fan_out_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """log_lines delivered to a line table and a text archive; returns the table."""
    target = workspace.run_folder(spark, "fan_out_lines")
    _archive, table = batch.fan_out_lines(_lines(spark, data_dir), f"{target}/archive", f"{target}/lines")
    return table


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload minute of log_messages: deliveries, late ones and the delay that keeps them."""
    return batch.message_lateness(_messages(spark, data_dir))
