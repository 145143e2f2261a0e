"""Text sources and sinks: folders of line-oriented log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.sources.tables import NESTED, replace_table


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path`` (a folder with its subfolders, a file, a glob or a list).

    ``value`` is the line without its terminator; blank lines give an empty
    value, and tabs, quotes, carriage returns and Unicode are kept as written.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.format("text").option("lineSep", "\n").option(NESTED, "true").load(paths).select("value")


def archive_lines(lines: DataFrame, path: str, value_col: str = "value") -> DataFrame:
    """Write the lines, unparsed and unfiltered, as a text folder replacing earlier contents.

    Returns the archive read back.
    """
    replace_table(lines.select(value_col).withColumnRenamed(value_col, "value"), path, fmt="text")
    return read_lines(lines.sparkSession, path)
