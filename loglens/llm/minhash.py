"""Near-duplicate documents by MinHash: sets of word shingles whose Jaccard similarity reaches a threshold.

Signatures are circulant (Li and Li, "C-MinHash", 2022): one permutation shuffles the shingles, a second one,
shifted round by one place for each coordinate, ranks them, and the lowest rank is kept. Documents that agree in
all coordinates of a band meet there, and every link is confirmed on the full sets of shingles.

Documents aren't paired one by one. Each is given to one block, a piece of the fullest band value that it shares, and
blocks that meet anywhere are compared as a whole, with a matrix product that counts all common shingles at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables
from loglens.operators.components import component_roots
from loglens.llm.simhash import forest

#: Two documents with a similarity of 0.85 miss each other in all bands twice in a million times.
BANDS, ROWS = 28, 6
#: A block ends at so many documents or shingles, whichever comes first.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 1 << 17


def shingles(text: str | None, size: int = 3) -> np.ndarray:
    """The set of a text's word shingles as sorted 64-bit hashes; all words as one if there are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(7)), np.uint64))


def permuted(places: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers: every step can be undone."""
    for factor in factors:
        places = (places ^ (places >> np.uint32(16))) * np.uint32(factor)
    return places ^ (places >> np.uint32(15))


def signature(found: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """The lowest rank among a set's shingles for each shift of the second permutation."""
    places = permuted((found >> np.uint64(32)).astype(np.uint32), (0x85EBCA6B, 0xC2B2AE35))
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    lowest = np.full(length, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 4096):
        ranks = permuted(places[None, start:start + 4096] - shifts, (0x7FEB352D, 0x846CA68B))
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    return lowest


def band_values(lowest: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit value for each band of a signature."""
    return np.array([xxhash.xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(lowest.reshape(bands, -1))], np.uint64)


def signed_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """For every document ``doc_id``, ``n_shingles``, ``digest`` of its set and ``bands``; a set is hashed whole."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size) for t in batch.column(1)]
            bands = [band_values(signature(s)).view(np.int64) if len(s) else None for s in sets]
            yield pa.record_batch([
                batch.column(0), pa.array(list(map(len, sets)), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "bands"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n_shingles long, digest binary, bands array<long>")


def meeting_blocks(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From sets ``doc_id, n_shingles, bands``: each one's ``block``, and the pairs ``left, right`` of blocks that meet.

    Sets that share no band value with another are left out. The fullest value that a set shares names its block,
    so groups of near-duplicates gather in a few blocks, cut by a hash of the id to a bounded size.
    """
    spread = sets.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    full = (
        spread.groupBy("band").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
        .where("docs > 1")
    )
    shared = tables.stored(spread.select("doc_id", "band").join(full, "band"), "shared-bands")
    home = shared.groupBy("doc_id").agg(F.max(F.struct("docs", "band", "shingles")).alias("home"))
    pieces = F.ceil(F.greatest(F.col("home.docs") / BLOCK_DOCS, F.col("home.shingles") / BLOCK_SHINGLES))
    blocks = tables.stored(
        home.select("doc_id", F.xxhash64("home.band", F.pmod(F.xxhash64("doc_id"), pieces)).alias("block")), "blocks")
    there = tables.stored(shared.select("doc_id", "band").join(blocks, "doc_id").select("band", "block").distinct(), "meetings")
    other = there.withColumnRenamed("block", "right")
    pairs = there.withColumnRenamed("block", "left").join(other, "band").where("left < right")
    return blocks, pairs.select("left", "right").distinct()


def common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    counts = np.zeros((len(left), len(right)))
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(both), 8192):
        part = both[start:start + 8192]
        sides = []
        for side in (left, right):
            has = np.zeros((len(side), len(part)), np.float32)
            for row, found in zip(has, side):
                found = found[np.searchsorted(found, part[0]):np.searchsorted(found, part[-1], "right")]
                at = np.searchsorted(part, found)
                row[at[part[at] == found]] = 1
            sides.append(has)
        counts += sides[0] @ sides[1].T
    return counts


def block_links(blocks: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` inside blocks or between two of them, for rows ``left, right`` (null: the left one with itself).

    A side is a list of ``doc_id, found`` with the sorted hashes of the full set. Sets are linked when their common
    part is at least ``percent`` of their union. Of the links, a spanning forest is returned: it joins the same sets.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((2, 0), np.int64)]
            for i in range(batch.num_rows):
                sides = []
                for column in batch.columns:
                    if column[i].is_valid:
                        ids, found = column[i].values.flatten()
                        sides.append((ids.to_numpy(), [np.frombuffer(s.as_buffer(), np.uint64) for s in found]))
                (ids, left), (others, right) = sides[0], sides[-1]
                same = common(left, right)
                union = np.array([*map(len, left)])[:, None] + np.array([*map(len, right)]) - same
                a, b = np.nonzero(100 * same >= percent * union)
                names = np.concatenate([ids, others])
                first = forest(a, b + len(ids) * (len(sides) - 1), len(names))
                links.append(np.stack([names, names[first]])[:, names != names[first]])
            a, b = np.concatenate(links, axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return blocks.select("left", "right").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the shingles of ``size`` words that both have make up ``percent`` per cent of those
    that either has. ``component_id`` is the smallest id reachable over links, the document's own included, and
    that document is kept. Documents with equal sets are compared once.

    A text that is null or has no words is linked with nothing. So is a row without an id: its ``component_id`` is null,
    and it is kept. Rows with the same id are one document, linked when any of its texts is. An empty table gives no
    rows, further columns aren't read, and ids must be whole numbers.
    """
    signed = tables.stored(signed_sets(docs, doc_id, text, size), "signatures")
    able = signed.where("n_shingles > 0 and doc_id is not null")
    classes = able.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                                         F.first("bands").alias("bands"))
    classes = tables.stored(classes, "classes")
    blocks, pairs = meeting_blocks(classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "bands"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary()), batch.column(2)], ["doc_id", "found", "block"])

    # The list of ids grows with the corpus, so it is never sent to all tasks, however small it seems.
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    texts = texts.hint("merge").join(blocks, "doc_id")
    sets = texts.mapInArrow(read, "doc_id long, found binary, block long")
    filled = tables.stored(
        sets.groupBy("block").agg(F.collect_set(F.struct("doc_id", "found")).alias("sets")), "filled-blocks")
    alone = filled.select(F.col("sets").alias("left"), F.lit(None).cast(filled.schema["sets"].dataType).alias("right"))
    across = (
        pairs.join(filled.select(F.col("block").alias("left"), F.col("sets").alias("a")), "left")
        .join(filled.select(F.col("block").alias("right"), F.col("sets").alias("b")), "right")
        .select(F.col("a").alias("left"), F.col("b").alias("right"))
    )
    roots = component_roots(block_links(alone, percent).union(block_links(across, percent)))
    named = classes.select("digest", "first_id").join(roots, F.col("first_id") == F.col("node"), "left").select(
        F.col("digest").alias("set"), F.coalesce("root", "first_id").alias("first"))
    linked = signed.join(named, (F.col("digest") == F.col("set")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents of a data folder: shingles of three words, 85 per cent in common."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), size=3, percent=85)
