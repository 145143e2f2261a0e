"""Resharding: lowest cost, nearly equal sizes, every document once."""

import random
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from loglens.llm import resharding


def test_flow_is_cheapest_on_small_cases():
    pick = random.Random(9)
    for _ in range(40):
        supply, capacity = [pick.randint(0, 4) for _ in range(3)], [pick.randint(2, 5) for _ in range(3)]
        if sum(supply) > sum(capacity):
            continue
        cost = {(i, j): pick.randint(0, 5) for i in range(3) for j in range(3)}
        flow = resharding.min_cost_flow(supply, capacity, cost)
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        best = min(
            sum(cost[i, j] for i, j in zip(units, places)) for places in product(range(3), repeat=len(units))
            if all(places.count(j) <= capacity[j] for j in range(3))
        ) if len(units) <= 8 else None
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == supply
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= capacity[k] for k in range(3))
        assert best is None or sum(cost[pair] * n for pair, n in flow.items()) == best


def test_documents_are_spread_evenly_and_numbered(spark):
    pick = random.Random(10)
    texts = [None, "", "é" * 100] + ["x" * int(pick.paretovariate(1.2) * 200) for _ in range(3000)]
    rows = [(i, t[:20_000] if t else t, i % 3, "own") for i, t in enumerate(texts)] + [(5, texts[5], 2, "own"), (None, "a", 0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int, _inside string")
    docs = docs.withColumns({name: F.lit("own") for name in ("_start", "_bucket", "size", "shard", "slot")})
    found = resharding.reshard(docs, "old", 7).collect()
    assert {(r._inside, r._start, r._bucket) for r in found} == {("own",) * 3}
    assert Counter((r.doc_id, r.text, r.old) for r in found) == Counter(r[:3] for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.size == len((r.text or "").encode()) + 8
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 7
    moved = sum(r.size for r in found if r.old != r.shard)
    assert moved <= 1.01 * sum(sizes.values()) * 4 / 7
    assert resharding.reshard(docs.limit(0), "old", 7).count() == 0


def test_only_shards_that_change_are_written(spark, scratch):
    placed = spark.range(40).select("id", (F.col("id") % 4).cast("int").alias("old"))
    placed = placed.withColumn("shard", F.when(F.col("id") == 2, 3).otherwise(F.col("old")))
    assert resharding.write_affected(placed, "old", f"{scratch}/shards") == [2, 3]
    written = spark.read.parquet(f"{scratch}/shards")
    assert Counter(r.shard for r in written.collect()) == {2: 9, 3: 11}


def test_documents_of_untouched_shards_are_returned(spark, scratch):
    first = spark.range(500).where("pmod(xxhash64(id), 16) = 0").limit(1)
    for name, ids in {"one": first, "none": first.limit(0), "few": spark.range(6)}.items():
        docs = ids.select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        found = resharding.document_shards(spark, f"{scratch}/{name}").collect()
        assert sorted(r.doc_id for r in found) == sorted(r.id for r in ids.collect())


def test_many_small_documents_are_spread_evenly(spark, scratch):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    sizes = [r[1] for r in resharding.document_shards(spark, scratch).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) < 0.02 * sum(sizes) / 24
