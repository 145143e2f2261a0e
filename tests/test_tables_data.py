"""Jobs over the project's Parquet tables agree with their DuckDB statements."""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest

from loglens.plans import oracles, table_jobs

CASES = {
    "parse_logs_exact": oracles.PARSED_LINES_SQL,
    "parse_logs_lenient": oracles.PARSED_LINES_SQL_ORDER_SQL,
    "drop_user_agent": oracles.TRIMMED_LINES_SQL,
    "filter_small_responses": oracles.SMALL_RESPONSE_LINES_SQL,
    "user_traffic": oracles.USER_TRAFFIC_SQL,
    "sql_user_traffic": oracles.SQL_USER_TRAFFIC_SQL,
    "minute_traffic": oracles.MINUTE_TRAFFIC_SQL,
    "sql_minute_traffic": oracles.SQL_MINUTE_TRAFFIC_SQL,
    "event_time_seconds": oracles.EVENT_TIME_SECONDS_SQL,
    "user_minute_traffic": oracles.USER_MINUTE_TRAFFIC_SQL,
    "minute_byte_traffic": oracles.MINUTE_BYTE_TRAFFIC_SQL,
    "hourly_traffic": oracles.HOURLY_TRAFFIC_SQL,
    "daily_user_traffic": oracles.DAILY_USER_TRAFFIC_SQL,
    "response_code_traffic": oracles.RESPONSE_CODE_TRAFFIC_SQL,
    "ip_traffic": oracles.IP_TRAFFIC_SQL,
    "user_agent_traffic": oracles.USER_AGENT_TRAFFIC_SQL,
    "small_response_user_traffic": oracles.SMALL_RESPONSE_USER_TRAFFIC_SQL,
    "aggregate_by_user": oracles.HISTORY_USER_ROLLUP_SQL,
    "sql_user_rollup": oracles.HISTORY_SQL_USER_ROLLUP_SQL,
    "write_table_declared": oracles.HISTORY_LOG_ORDER_SQL,
    "write_table_derived": oracles.HISTORY_SQL_ORDER_SQL,
    "archive_lines": oracles.LINES_SQL,
    "fan_out_lines": oracles.LINES_SQL,
    "batch_load_messages": oracles.MESSAGE_LOGS_SQL,
    "message_lateness": oracles.MESSAGE_LATENESS_SQL,
    "event_time_iso": oracles.HISTORY_EVENT_TIME_SQL,
    "add_event_time_column": oracles.HISTORY_WITH_EVENT_TIME_SQL,
    "sql_tumbling_count": oracles.HISTORY_MINUTE_COUNT_SQL,
    "label_window_start": oracles.HISTORY_MINUTE_LABEL_SQL,
    "batch_message_minute_traffic": oracles.MESSAGE_MINUTE_COUNT_SQL,
    "status_class_minute_traffic": oracles.STATUS_CLASS_MINUTE_TRAFFIC_SQL,
    "minute_traffic_gaps": oracles.MINUTE_TRAFFIC_GAPS_SQL,
    "user_sessions": oracles.USER_SESSIONS_SQL,
    "client_peak_rate": oracles.CLIENT_PEAK_RATE_SQL,
    "page_traffic": oracles.PAGE_TRAFFIC_SQL,
    "merge_logs": oracles.MERGED_LOGS_SQL,
    "user_retention": oracles.USER_RETENTION_SQL,
    "unusual_minutes": oracles.UNUSUAL_MINUTES_SQL,
}


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("log_lines", "log_history", "log_messages", "odd_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9)
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        out.append(v)
    return repr(tuple(out))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf_dir, duck, name):
    got = sorted(_norm(r) for r in getattr(table_jobs, name)(spark, sf_dir).collect())
    want = sorted(_norm(r) for r in duck.execute(CASES[name]).fetchall())
    assert got == want


def test_validation_report_covers_every_line(spark, sf_dir, duck):
    report = table_jobs.validate_log_lines(spark, sf_dir)
    counts = {r.source: r.n for r in report.groupBy("source").count().withColumnRenamed("count", "n").collect()}
    assert counts == {
        "odd_lines": duck.execute("SELECT count(*) FROM odd_lines").fetchone()[0],
        "log_lines": duck.execute("SELECT count(*) FROM log_lines").fetchone()[0],
    }
    main = report.where("source = 'log_lines'")
    assert main.where("exact_ok AND width_ok AND open_ok AND lenient_ok").count() == main.count()
    odd = report.where("source = 'odd_lines'")
    assert 0 < odd.where("exact_ok").count() < odd.count()


def test_api_and_sql_jobs_agree(spark, sf_dir):
    users = {tuple(r) for r in table_jobs.user_traffic(spark, sf_dir).collect()}
    sql_users = {tuple(r) for r in table_jobs.sql_user_traffic(spark, sf_dir).collect()}
    assert users == sql_users
    minutes = {(r.timestamp, r.page_views) for r in table_jobs.minute_traffic(spark, sf_dir).collect()}
    sql_minutes = {
        (r.minute.strftime("%Y-%m-%dT%H:%M:%S"), r.pageviews) for r in table_jobs.sql_minute_traffic(spark, sf_dir).collect()
    }
    assert minutes == sql_minutes
    lines = spark.read.parquet(f"{sf_dir}/log_lines.parquet").count()
    assert sum(v for _, v in minutes) == lines == sum(u[1] for u in users)


def test_scans_read_only_the_needed_columns(spark, sf_dir):
    plan = table_jobs.parse_logs_exact(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
    assert "hashpartitioning" not in plan
    rollup = table_jobs.aggregate_by_user(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,num_bytes:bigint>" in rollup
    assert rollup.count("Exchange hashpartitioning(user_id") == 1


def test_window_structs_match_duckdb(spark, sf_dir, duck):
    counts = sorted(
        (r.window.start, r.window.end, r.page_views) for r in table_jobs.count_per_window(spark, sf_dir).collect()
    )
    assert counts == sorted(duck.execute(oracles.HISTORY_WINDOW_COUNT_SQL).fetchall())
    rows = sorted(
        (r.timestamp, r.event_ts, r.window.start, r.window.end)
        for r in table_jobs.assign_tumbling_window(spark, sf_dir).collect()
    )
    assert rows == sorted(duck.execute(oracles.HISTORY_WINDOWS_SQL).fetchall())
