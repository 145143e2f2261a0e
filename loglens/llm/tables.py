"""Small helpers that the corpus operators share: stored intermediates, ASCII lower-casing, numbering, samples."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import workspace

#: Write rows once to the cluster's shared folder and read them back.
stored = workspace.stored
#: Places over which a hash deals out the rows of a stratum.
PLACES = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; text without other alphabets takes the faster built-in."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, buckets: int = 64) -> DataFrame:
    """Append a number without gaps from 0 within each key, as the long column ``name``.

    Each key is split over ``buckets`` hash buckets of the ``order`` columns, so a key that holds most
    rows is still numbered by many tasks. Rows equal in all of ``order`` get neighbouring numbers. Keys must be
    few, such as shards or lengths: a row for each bucket of each key goes to every task, so that the rows
    themselves are shuffled once.
    """
    split = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    groups = [*keys, "_bucket"]
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
        .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(groups)],
                F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(groups)]
    return (
        split.withColumn("_inside", inside)
        .join(F.broadcast(starts), same)
        .withColumn(name, (F.col("_start") + F.col("_inside") - 1).cast("long"))
        .drop("_bucket", "_inside", "_start", *[f"_k{i}" for i in range(len(groups))])
    )


def sampled(rows: DataFrame, stratum: str, doc_id: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, chosen by a hash of the id.

    Strata with fewer rows are taken whole, and no size of a stratum makes its sample larger. The choice doesn't
    depend on how the rows are partitioned.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    place, within = F.pmod(F.xxhash64(doc_id), F.lit(PLACES)), F.pmod(F.xxhash64(doc_id, F.lit("within")), F.lit(PLACES))
    taken = F.lit(False)
    for value, size in sizes.items():
        share = min(PLACES, -(-per_stratum * PLACES // size))
        # So many rows share a place that a second hash has to choose among them.
        part = min(PLACES, -(-per_stratum * PLACES**2 // (share * size)))
        chosen = (place < share) & (within < part) if share < 100 else place < share
        taken = taken | (F.col(stratum).eqNullSafe(F.lit(value)) & chosen)
    return rows.where(taken)
