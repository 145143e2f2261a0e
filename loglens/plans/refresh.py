"""Stored logs and daily traffic kept current as files arrive, loading new files only.

A folder holds three Parquet tables, partitioned by ``load``, the name of a run:

* ``logs``: the typed logs by day;
* ``traffic``: the counts of the days that a run touched, computed anew over all their logs;
* ``files``: the files that a run has loaded and the run's number.

The list of files is written last and as one file. A run that stopped before that isn't in it, and all readers
leave out what it wrote, so a failed run changes nothing and can be repeated. Days without new logs are neither
read nor written. A folder has one run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.event_time import utc_date
from loglens.operators import parse, windows
from loglens.operators.rollups import exact_total
from loglens.schemas import LOG_FIELDS, log_schema
from loglens.sources import files

_FILES = "file_name string, number long, load string"
_TRAFFIC = "day date, page_views long, users long, total_bytes long, load string"


def _table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}"
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name``, ``number`` and ``load`` of every file that a finished run has loaded."""
    return _table(spark, folder, "files", _FILES)


def stored_logs(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded logs: ``event_ts``, the log fields, and the partitions ``day`` and ``load``."""
    schema = f"event_ts timestamp, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in log_schema(LOG_FIELDS))}"
    finished = loaded_files(spark, folder).select("load").distinct()
    return _table(spark, folder, "logs", f"{schema}, load string, day date").join(finished, "load", "left_semi")


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """``day, page_views, users, total_bytes`` of every day with a log, as of the last finished run."""
    finished = loaded_files(spark, folder).select("load", "number").distinct()
    values = ["page_views", "users", "total_bytes"]
    return _table(spark, folder, "traffic", _TRAFFIC).join(finished, "load").groupBy("day").agg(
        F.max_by(F.struct(*values), "number").alias("newest")).select("day", "newest.*")


def refresh_daily_traffic(offered: DataFrame, folder: str) -> DataFrame:
    """Load the offered files that aren't loaded yet and bring the days that they touch up to date.

    ``offered`` holds lines as ``file_name, line_no, value``; a file comes whole, in one run. Lines are parsed
    leniently, and a bad one fails the run. Returns :func:`daily_traffic`.
    """
    spark, folder = offered.sparkSession, folder.rstrip("/")
    known = loaded_files(spark, folder)
    new = offered.join(known.select("file_name"), "file_name", "left_anti")
    names = new.select("file_name").distinct()
    if names.isEmpty():
        return daily_traffic(spark, folder)
    load = uuid.uuid4().hex
    logs = windows.with_event_time(parse.parse_lines(new, "lenient", fields=LOG_FIELDS), LOG_FIELDS)
    target = f"{folder}/logs/load={load}"
    logs.withColumn("day", utc_date(F.col("event_ts"))).write.partitionBy("day").parquet(target)

    added = spark.read.parquet(target)
    touched = [r.day for r in added.select("day").distinct().collect()]  # one value per day
    used = ["day", "user_id", "num_bytes"]
    old = stored_logs(spark, folder).where(F.col("day").isin(touched)).select(*used)
    by_user = old.unionByName(added.select(*used)).groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("views"), exact_total(F.try_sum("num_bytes"), F.count("num_bytes")).alias("bytes"))
    by_user.groupBy("day").agg(
        F.sum("views").alias("page_views"), F.count(F.lit(1)).alias("users"),
        exact_total(F.try_sum("bytes"), F.count("bytes")).alias("total_bytes"),
    ).write.parquet(f"{folder}/traffic/load={load}")

    number = (known.agg(F.max("number")).first()[0] or 0) + 1
    names.withColumn("number", F.lit(number).cast("long")).coalesce(1).write.parquet(f"{folder}/files/load={load}")
    return daily_traffic(spark, folder)
