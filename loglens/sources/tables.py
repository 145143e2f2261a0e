"""Table sinks: replace a table's rows, with a declared or derived schema.

A table is either a folder of Parquet (or text) files addressed by path, or a
table of the session catalog addressed by name (a target without ``/`` or
``:``).  Replacing an existing table stages the new rows first, so that a
failed run leaves the earlier rows in place: only fully written rows take the
table's place, and the replaced rows are kept beside it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.schemas import LOG
from loglens.sources import files

#: Option to read a folder with its subfolders, which hold the rows that streams have added.
NESTED = "recursiveFileLookup"

_log = logging.getLogger(__name__)


def is_path(target: str) -> bool:
    """Whether a table target is a folder path rather than a catalog table name."""
    return "/" in target or ":" in target


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str | None:
    """Replace the rows (and schema) of the table at ``path`` with ``df``; create it if missing.

    ``path`` may also name a catalog table; see :func:`replace_catalog_table`.

    A new table is written in place; if that fails, Spark's commit protocol
    discards the partial files.  For an existing table the new rows are first
    written to a staging folder beside it, where a bad input line fails the job.
    Then the old folder is moved aside and the staged one takes its place; if
    that fails, the old folder moves back.  If the process ends between the two
    steps, the next run moves it back.  Returns (and logs) where the replaced
    rows now are: the library never deletes them.  Empty input leaves
    an empty table that still carries the schema.
    """
    spark = df.sparkSession
    if not is_path(path):
        return replace_catalog_table(df, path, fmt)
    restore_interrupted(spark, path)
    if not files.exists(spark, path):
        df.write.format(fmt).mode("errorifexists").save(path)
        return None
    parent, name = files.parent_and_name(path)
    run = uuid.uuid4().hex
    staging, replaced = f"{parent}/.{name}.staging-{run}", f"{parent}/.{name}.replaced-{run}"
    try:
        df.write.format(fmt).mode("errorifexists").save(staging)
        files.rename(spark, path, replaced)
        try:
            files.rename(spark, staging, path)
        except BaseException:
            files.rename(spark, replaced, path)
            raise
    finally:
        if files.exists(spark, staging):
            files.delete_own(spark, staging)
    spark.catalog.refreshByPath(path)
    _log.info("the replaced rows of %s are kept in %s", path, replaced)
    return replaced


def restore_interrupted(spark: SparkSession, path: str) -> None:
    """Move a table back that a replacement had moved aside when its process ended.

    Such a table is missing, while both its old and its new folder, named after the same run, lie beside it.
    A replacement under way looks the same for a moment, so only writers call this, and a table has one at a time.
    """
    if files.exists(spark, path):
        return
    parent, name = files.parent_and_name(path)
    beside = set(files.list_names(spark, parent))
    for old in sorted(beside):
        run = old.removeprefix(f".{name}.replaced-")
        if run != old and f".{name}.staging-{run}" in beside:
            files.rename(spark, f"{parent}/{old}", path)
            return


def replace_catalog_table(df: DataFrame, name: str, fmt: str = "parquet") -> str | None:
    """Replace a catalog table's rows and schema with ``df``, keeping them if the run fails.

    A new table is created by ``saveAsTable``.  For an existing one the rows
    first go to a new table beside it, which then takes the old table's name.
    Returns the name under which the replaced table can still be read.
    """
    spark = df.sparkSession
    restore_interrupted_catalog(spark, name)
    if not spark.catalog.tableExists(name):
        df.write.format(fmt).saveAsTable(name)
        return None
    run = uuid.uuid4().hex[:12]
    staging, replaced = f"{name}_staging_{run}", f"{name}_replaced_{run}"
    try:
        df.write.format(fmt).saveAsTable(staging)
        spark.sql(f"ALTER TABLE {name} RENAME TO {replaced}")
        try:
            spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        except BaseException:
            spark.sql(f"ALTER TABLE {replaced} RENAME TO {name}")
            raise
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    _log.info("the replaced rows of %s are kept in %s", name, replaced)
    return replaced


def restore_interrupted_catalog(spark: SparkSession, name: str) -> None:
    """The same as :func:`restore_interrupted` for a table of the catalog."""
    if spark.catalog.tableExists(name):
        return
    space, _, table = name.rpartition(".")
    place = f" IN {space}" if space else ""
    beside = {row["tableName"] for row in spark.sql(f"SHOW TABLES{place} LIKE '{table}_*'").collect()}
    for old in sorted(beside):
        run = old.removeprefix(f"{table.lower()}_replaced_")
        if run != old and f"{table.lower()}_staging_{run}" in beside:
            spark.sql(f"ALTER TABLE {space + '.' if space else ''}{old} RENAME TO {name}")
            return


def table_location(spark: SparkSession, target: str) -> str:
    """The folder holding a table's files: the path itself, or a catalog table's location."""
    if is_path(target):
        return target
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {target} has no location")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table by path or by catalog name, with the rows that streams have added to it."""
    if not is_path(path):
        spark.catalog.refreshTable(path)
        return spark.table(path)
    return spark.read.option(NESTED, "true").parquet(path)


def bind_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks the declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table_declared(df: DataFrame, path: str, schema: T.StructType = LOG) -> DataFrame:
    """Replace a table with ``df`` bound by name to a declared schema; return the table."""
    replace_table(bind_to_schema(df, schema), path)
    return read_table(df.sparkSession, path)


def write_table_derived(df: DataFrame, path: str) -> DataFrame:
    """Replace a table with ``df``, its schema taken from the rows; return the table."""
    replace_table(df, path)
    return read_table(df.sparkSession, path)


def read_line_table(
    spark: SparkSession, path: str, column: str = "value", partitions: int | None = None
) -> DataFrame:
    """The lines held in one column of a Parquet table, as ``value``.

    ``partitions`` spreads them round-robin over so many tasks, which pays when
    a table is stored as a few large row groups that Spark can't split.
    """
    lines = spark.read.parquet(path).select(F.col(column).alias("value"))
    return lines.repartition(partitions) if partitions else lines
