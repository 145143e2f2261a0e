"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are compared exactly, in tiles. A tile holds fingerprints whose four 16-bit quarters have the
same numbers of set bits. Two fingerprints within the radius have counts that differ by at most the radius in
total, so all other pairs of tiles are skipped; the rest are compared with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables
from loglens.operators.components import component_roots

QUARTERS = 4
#: A quarter's count (0 to 16) moved by a radius up to 8 stays within one digit of this base.
BASE = 64
TILE_ROWS = 512
#: Tiles of one cell that a task compares with all tiles around it; a fuller cell is spread over more tasks.
TASK_TILES = 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 when it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65280):
        bits = np.unpackbits(hashes[start:start + 65280].view(np.uint8).reshape(-1, 8), axis=1)
        whole = len(bits) // 255 * 255  # as many rows as a byte can count
        set_bits += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        set_bits += bits[whole:].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * set_bits > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document, over its whole text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For links between nodes 0 to ``size`` - 1, the smallest node that each can reach."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def fingerprint_links(prints: DataFrame, radius: int = 2, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints (column ``fingerprint``) within ``radius`` bits.

    Of each pair of tiles only a spanning forest is returned: it connects what the pairs within the radius
    connect, and stays as small as the tiles even where all their fingerprints are alike.
    """
    if not 0 <= radius <= 8:
        raise ValueError("radius must be 0 to 8")
    value = F.col("fingerprint")
    cell = F.lit(0)
    for i in range(QUARTERS):
        quarter = F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF))
        cell = cell * BASE + F.bit_count(quarter) + 16
    cells = prints.select("fingerprint", cell.cast("int").alias("cell"))
    # At most 17 ** 4 cells exist, however many documents there are.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("tiles"))
    tiles = (
        cells.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    tiles = tables.stored(tiles, "tiles")
    steps = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    codes = [sum(x * BASE ** (QUARTERS - 1 - i) for i, x in enumerate(d)) for d in steps]
    left = tiles.select(
        F.col("cell").alias("home"), F.col("tile").alias("left_tile"), F.col("prints").alias("left"),
        F.explode(F.array(*[F.lit(c) for c in codes if c >= 0])).alias("step"),
    ).withColumn("cell", F.col("home") + F.col("step"))
    # The tiles of a full cell meet in several tasks: each takes some of them, and a copy of every tile around them.
    parts = sizes.select("cell", F.sequence(F.lit(0), F.floor((F.col("tiles") - 1) / TASK_TILES)).alias("parts"))
    left = left.join(F.broadcast(parts), "cell").withColumn("part", F.explode("parts")).drop("parts")
    right = tiles.withColumn("part", F.floor(F.col("tile") / TASK_TILES))
    pairs = left.join(right, ["cell", "part"]).where("step > 0 or left_tile <= tile").select("left", "prints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.offsets.to_numpy(), c.values.to_numpy().view(np.uint64)) for c in batch.columns]
            found = [np.empty((2, 0), np.int64)]
            for i in range(batch.num_rows):
                x, y = (values[at[i]:at[i + 1]] for at, values in sides)
                apart = np.bitwise_count(x[:, None] ^ y[None, :])
                a, b = np.nonzero(apart <= radius)
                if len(a):
                    both = np.concatenate([x, y])
                    root = forest(a, b + len(x), len(both))
                    linked = np.flatnonzero(both != both[root])
                    found.append(np.stack([both[linked], both[root[linked]]]).view(np.int64))
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id reachable over links, the document's own included. Equal fingerprints are compared once.

    A null or empty text has fingerprint 0 and is linked like any other. A null id never names a component,
    unless all ids of one are null. Repeated rows stay repeated. An empty table gives no rows, and further
    columns of ``docs`` are not read.
    """
    prints = tables.stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(classes, radius))
    linked = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    linked = tables.stored(linked, "linked")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2,
) -> DataFrame:
    """The first document of each component, with all its columns; rows without an id stay."""
    found = near_duplicates(docs, doc_id, text, shingle, radius)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs[doc_id] == gone["_gone_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents of a data folder, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(tables.read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
