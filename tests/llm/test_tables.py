"""Bounded samples of strata."""

from pyspark.sql import functions as F

from loglens.llm import tables


def test_samples_stay_near_their_bound(spark, monkeypatch):
    # With few places for a hash, moderate tables behave like very large ones.
    monkeypatch.setattr(tables, "PLACES", 100)
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 > 0, F.col("id") % 2).alias("kind"))
    for bound in (20, 400, 5000):
        sizes = {r.kind: r["count"] for r in tables.sampled(rows, "kind", "doc_id", bound).groupBy("kind").count().collect()}
        assert sizes.pop(None, 0) <= 60
        assert set(sizes) == {0, 1} and all(0.4 * bound < size < 1.7 * bound for size in sizes.values())
