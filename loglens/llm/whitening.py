"""Whitening of embeddings: uncorrelated components of variance 1, from exact sums.

Entries are rounded down to whole steps, so means and covariances are exact integers whatever the number of
vectors and their order. Tasks send only their sums; the decomposition in ``exact_spectrum`` works on one number
for each pair of dimensions, spread over tasks by prime and by eigenvalue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import exact_spectrum, tables

#: Eigenvalues are found to 2^-64 of the unit of the integer matrix.
BITS = 64
SUMS = "i int, j int, total decimal(38,0)"


@dataclass
class Whitening:
    """What is fitted: steps per unit, number of vectors, sums per dimension, components and their shares."""

    steps: int
    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have a finite number in every place.

    A vector of another length than most lacks entries, or has some too many, and is left out as well.
    """
    value = F.col("embedding")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    whole = rows.where(value.isNotNull() & (F.size(value) > 0) & ~F.exists(
        value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    usual = whole.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(value) == F.lit(usual["size"] if usual else 0))


def _steps(column: pa.Array, steps: int) -> np.ndarray:
    """A batch of vectors as a matrix of whole steps."""
    found = np.floor(column.flatten().to_numpy(zero_copy_only=False) * steps).reshape(len(column), -1)
    if found.size and abs(found).max() > 2**40:
        raise ValueError(f"entries must be under 2^40 / {steps}")
    return found


def _products(found: np.ndarray) -> np.ndarray:
    """Exact sums of products of columns, as Python's integers."""
    if len(found) * float(abs(found).max(initial=0)) ** 2 < 2**53:
        return (found.T @ found).astype(np.int64).astype(object)
    whole = found.astype(np.int64).astype(object)
    return whole.T @ whole


def _sums(vectors: DataFrame, steps: int) -> dict[tuple[int, int], int]:
    """Over all vectors, the sum of each product of two dimensions; a last dimension of ones gives sums and count."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                found = _steps(batch.column(0), steps)
                total = total + _products(np.column_stack([found, np.ones(len(found))]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    rows = vectors.select("embedding").mapInArrow(scan, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r.i, r.j): int(r.total) for r in rows.collect()}


def fit(vectors: DataFrame, steps: int = 64, components: int = 32) -> Whitening:
    """Fit the largest ``components`` to all rows of :func:`usable`; directions without variance are no components."""
    sums = _sums(vectors, steps)
    size = max((j for _, j in sums), default=0)
    n, total = sums.get((size, size), 0), [sums[i, size] for i in range(size)]
    # n^2 times the covariance: each entry is n times the sum of products less the product of the sums.
    scatter = [[n * sums[min(i, j), max(i, j)] - total[i] * total[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return Whitening(steps, n, total, np.empty((0, size)), [])
    spark = vectors.sparkSession

    def residues(parts):
        for part in parts:
            part["residues"] = [exact_spectrum.polynomial_modulo(scatter, p) for p in part["prime"]]
            yield part

    primes = exact_spectrum.primes_over(exact_spectrum.coefficient_bound(scatter))
    spread = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(spread).mapInPandas(
        residues, "prime long, residues array<long>").collect()
    polynomial = exact_spectrum.combined({r.prime: r.residues for r in found})
    roots = list(exact_spectrum.top_roots(polynomial, components, BITS))

    def vectors_of(parts):
        for part in parts:
            part["directions"] = [exact_spectrum.null_vectors(scatter, int(r), BITS, t).tolist()
                                  for r, t in zip(part["root"], part["times"])]
            yield part

    spread = min(len(roots), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(str(r), t) for r, t in roots], "root string, times int").repartition(spread)
    found = rows.mapInPandas(vectors_of, "root string, times int, directions array<array<double>>").collect()
    directions, explained = [], []
    for r in sorted(found, key=lambda r: -int(r.root)):
        variance = int(r.root) / (n * n << BITS)
        directions += [np.array(d) / np.sqrt(variance) for d in r.directions]
        explained += [int(r.root) / (trace << BITS)] * r.times
    return Whitening(steps, n, total, np.array(directions[:components]), explained[:components])


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one number per component) and ``deviation`` of every row of :func:`usable`.

    ``deviation`` is n^2 times the squared distance from the mean, in steps, and exact.
    """
    n, total = fitted.n, np.array(fitted.sums, object)
    mean = np.array([s / n for s in fitted.sums])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _steps(batch.column(1), fitted.steps)
            white = (found - mean) @ fitted.directions.T
            apart = n * int(abs(found).max()) + max(map(abs, fitted.sums))
            kind = np.int64 if apart**2 * len(mean) < 2**63 else object
            off = n * found.astype(np.int64).astype(kind) - total.astype(kind)
            exact = pa.array([Decimal(int(v)) for v in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
            yield pa.record_batch([batch.column(0), lists, exact], ["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(scan, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened``, measured over all rows, and the identity."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                white = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                white = np.column_stack([white, np.ones(len(white))])
                total = total + white.T @ white
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape, np.int32).reshape(2, -1)
            yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    rows = whitened.select("whitened").mapInArrow(scan, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total"))
    sums = {(i, j): t for i, j, t in rows.collect()}
    size = max((j for _, j in sums), default=0)
    n = sums.get((size, size), 1)
    return max((abs(sums[i, j] / n - sums[i, size] * sums[size, j] / n**2 - (i == j))
                for i in range(size) for j in range(size)), default=0.0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings of a data folder, whitened: one row per vector and component, up to 32.

    Entries are taken in steps of 1/64. Repeated rows each count, and rows without an id are whitened like others.
    Without usable vectors, or where all are equal, there are no components and no rows.
    """
    vectors = usable(tables.read(spark, data_dir, "embeddings"))
    fitted = fit(vectors)
    if not len(fitted.directions):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    white = whiten(vectors, fitted)
    error = identity_error(white)
    shares = F.array(*map(F.lit, fitted.explained))
    return white.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
