"""Small file-system helpers over Hadoop's FileSystem API.

They work on any file system Spark is configured for (local, HDFS, object
stores) because they go through the JVM's Hadoop client of the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    if not _fs(spark, src).rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging, backups)."""
    _fs(spark, path).delete(_path(spark, path), True)


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file holding ``text``; it appears complete or not at all.

    An existing marker stays as it is.
    """
    parent, name = parent_and_name(path)
    unfinished = f"{parent}/.{name}.{uuid.uuid4().hex}"
    out = _fs(spark, path).create(_path(spark, unfinished), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if exists(spark, path):
        delete_own(spark, unfinished)
    else:
        rename(spark, unfinished, path)


def read_small(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def parent_and_name(path: str) -> tuple[str, str]:
    stripped = path.rstrip("/")
    cut = stripped.rfind("/")
    if cut < 0:
        return ".", stripped
    return stripped[:cut] or "/", stripped[cut + 1:]
