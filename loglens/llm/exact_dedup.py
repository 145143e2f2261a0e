"""Exact deduplication: documents with equal text, found by content hash and confirmed byte by byte.

Texts are equal when they are identical after lower-casing A-Z. Every step is a built-in Spark function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables


def text_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are grouped by their 128-bit hash and then by their bytes, so two texts that share a hash stay
    apart. Copies are merged inside each task before the shuffle: a text that a third of all rows repeat
    crosses the network once per task. ``keep`` is ``smallest`` or ``largest`` and says whose id stays.

    A null text counts as empty. In a group where some ids are null, a row with an id stays; where all are
    null, ``keep_id`` is null and every row is kept. Rows repeated under one id share that id's fate.
    An empty table gives no rows, and further columns of ``docs`` are not read.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    words = tables.ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(doc_id).alias("doc_id"), words.alias("text"))
    rows = rows.select("doc_id", "text", content_hash(F.col("text")).alias("hash"))
    groups = (
        rows.groupBy("hash", "text").agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns; nulls and ties as in :func:`text_groups`."""
    gone = (
        text_groups(docs, doc_id, text, keep).where(~F.col("kept"))
        .select(F.col("doc_id").alias("_gone_id"), F.col("text_sha256").alias("_gone_text")).distinct()
    )
    sha = F.sha2(tables.ascii_lower(F.coalesce(docs[text], F.lit(""))), 256)
    return docs.join(gone, docs[doc_id].eqNullSafe(gone["_gone_id"]) & (sha == gone["_gone_text"]), "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents of a data folder; of equal texts the one with the largest id stays."""
    return text_groups(tables.read(spark, data_dir, "documents"), keep="largest")
