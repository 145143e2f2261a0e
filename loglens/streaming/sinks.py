"""Streaming sinks that keep a table's earlier rows and hold each micro-batch once.

Every micro-batch is written to a partition of its own, named after the query (``stream``) and the batch (``batch``). A
batch that is replayed after a stop replaces that partition, so nothing is lost or doubled. A plain read of the
folder shows these partitions with both names as columns, but not the rows that an unpartitioned table held before
the stream. :func:`loglens.sources.tables.read_table` shows all rows, without the two columns, and a catalog table
is told to do the same for every reader.

Spark's own file sink would hide the rows that a table held before the stream started.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.sources import files
from loglens.sources.tables import NESTED, is_path, read_table, replace_table, table_location

#: Column that tells from which micro-batch a row of an updated table is.
BATCH = "batch_id"


def sink_id(spark: SparkSession, checkpoint: str) -> str:
    """A short id of the query that owns a checkpoint; of the path while no query has started there."""
    checkpoint = checkpoint.rstrip("/")
    metadata = f"{checkpoint}/metadata"
    owner = json.loads(files.read_small(spark, metadata))["id"] if files.exists(spark, metadata) else checkpoint
    return hashlib.sha1(owner.encode("utf-8")).hexdigest()[:12]


def ensure_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` at ``path`` (or under a catalog name) unless one exists."""
    exists = files.exists(spark, path) if is_path(path) else spark.catalog.tableExists(path)
    if not exists:
        replace_table(spark.createDataFrame([], schema), path, fmt=fmt)
    if not is_path(path):
        spark.sql(f"ALTER TABLE {path} SET SERDEPROPERTIES ('{NESTED}' = 'true')")


def write_batch(batch: DataFrame, batch_id: int, table: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Add a micro-batch to the table at a path, or replace what an earlier attempt at it wrote."""
    query = sink_id(batch.sparkSession, checkpoint)
    batch.write.format(fmt).mode("overwrite").save(f"{table.rstrip('/')}/stream={query}/batch={batch_id}")


def start_foreach(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def append_to_table(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append the stream's rows to the table at ``path`` exactly once, keeping its earlier rows.

    ``path`` may name a catalog table; its files go to the table's location.
    """
    spark = df.sparkSession
    ensure_table(spark, path, df.schema, fmt=fmt)
    location = table_location(spark, path)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, location, checkpoint, fmt)
        if not is_path(path):
            batch.sparkSession.catalog.refreshTable(path)

    return start_foreach(df, append, checkpoint, "append", trigger)


def update_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the rows that each micro-batch changed to the table at ``path``; :func:`latest_rows` reads it.

    The table belongs to one query: numbers of batches of two queries can't be put in order.
    """
    spark = df.sparkSession
    ensure_table(spark, path, df.withColumn(BATCH, F.lit(0).cast("long")).schema)

    def update(batch: DataFrame, batch_id: int) -> None:
        own = f"stream={sink_id(batch.sparkSession, checkpoint)}"
        if any(name.startswith("stream=") and name != own for name in files.list_names(batch.sparkSession, path)):
            raise ValueError(f"{path} is kept by another query; start with a new table")
        write_batch(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id, path, checkpoint)

    return start_foreach(df, update, checkpoint, "update", trigger)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table kept by :func:`update_table`."""
    rows = read_table(spark, path)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_newest")).select(*keys, "_newest.*")


def archive_text(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the stream's single string column as lines of a text folder, exactly once.

    Uses Spark's file sink; read the folder back with ``spark.read.text``.
    """
    writer = df.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(folder)
