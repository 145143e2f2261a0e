"""Run a job from the command line, e.g. under ``spark-submit``.

    python -m loglens load-logs --input /data/logs/raw/ --table /data/warehouse/logs
    spark-submit --py-files loglens.zip loglens/__main__.py user-traffic --input ... --table ...

Each sub-command runs one job on the session that ``spark-submit`` (or a
local ``pyspark``) provides; streaming jobs run until stopped, or until the
input present at start is consumed with ``--once``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loglens.operators import validate
from loglens.plans import batch
from loglens.sources import messages, tables, text
from loglens.streaming import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens", description="Web-server log jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("load-logs", help="load JSON log lines into a typed table")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("archive-and-filter", help="archive raw lines and load small responses")
    p.add_argument("--input", required=True)
    p.add_argument("--archive", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--limit", type=int, default=batch.DEFAULT_BYTE_LIMIT)

    for name, helptext in (
        ("user-traffic", "per-user traffic rollup"),
        ("minute-traffic", "page views per minute, labelled as text"),
        ("sql-minute-traffic", "SQL page views per one-minute window"),
    ):
        p = sub.add_parser(name, help=helptext)
        p.add_argument("--input", required=True)
        p.add_argument("--table", required=True)

    p = sub.add_parser("sql-user-traffic", help="SQL per-user rollup and raw parsed copy")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--raw-table", required=True)

    p = sub.add_parser("validate-lines", help="report which parse modes accept each line")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("message-lateness", help="per-minute lateness of retained messages")
    p.add_argument("--messages", required=True, help="Parquet table of retained deliveries")
    p.add_argument("--table", required=True)

    p = sub.add_parser("stream-minute-traffic", help="streaming page views per closed minute")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="folder of message files")
    source.add_argument("--topic", help="Kafka topic; needs --brokers")
    p.add_argument("--brokers", help="addresses of the topic's brokers, comma-separated")
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--delay-seconds", type=int, default=0)
    p.add_argument("--once", action="store_true", help="stop when the present input is consumed")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if getattr(args, "topic", None) and not args.brokers:
        parser.error("--topic needs --brokers")
    spark = spark or SparkSession.builder.appName(f"loglens {args.job}").getOrCreate()
    if args.job == "load-logs":
        batch.load_logs(spark, args.input, args.table)
    elif args.job == "archive-and-filter":
        batch.archive_and_filter_logs(spark, args.input, args.archive, args.table, args.limit)
    elif args.job == "user-traffic":
        batch.user_traffic(text.read_lines(spark, args.input), args.table)
    elif args.job == "minute-traffic":
        batch.minute_traffic(text.read_lines(spark, args.input), args.table)
    elif args.job == "sql-minute-traffic":
        batch.sql_minute_traffic(text.read_lines(spark, args.input), args.table)
    elif args.job == "sql-user-traffic":
        batch.sql_user_traffic(text.read_lines(spark, args.input), args.table, args.raw_table)
    elif args.job == "validate-lines":
        report = validate.validate_lines(text.read_lines(spark, args.input), keep=("value",))
        tables.replace_table(report, args.table)
    elif args.job == "message-lateness":
        deliveries = messages.read_message_table(spark, args.messages)
        tables.replace_table(batch.message_lateness(deliveries), args.table)
    elif args.job == "stream-minute-traffic":
        trigger = {"availableNow": True} if args.once else None
        if args.feed:
            deliveries = messages.read_message_stream(spark, args.feed)
        else:
            deliveries = messages.read_topic(spark, args.brokers, args.topic)
        jobs.run_minute_traffic(
            deliveries, args.table, args.checkpoint, args.delay_seconds, trigger=trigger
        ).awaitTermination()


if __name__ == "__main__":
    main()
