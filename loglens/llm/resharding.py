"""Resharding: from old shards to new capacities with the fewest bytes moved.

A minimum-cost flow decides how many bytes go from each old shard to each new one; staying in the shard of the
same number costs nothing. The flow is filled with blocks: hash buckets of ordinary documents, and every large
document by itself. How many blocks there are depends on the numbers of shards alone, so the plan is made in one
place while Spark measures, places and writes the rows.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables
from loglens.workspace import run_folder

#: Hash buckets of ordinary documents in each old shard.
BUCKETS = 256
#: A document of more than this share of a new shard is a block by itself; at most shards / LARGE of these exist.
LARGE = 1 / 1000


def min_cost_flow(supply: list[int], capacity: list[int], cost: dict[tuple[int, int], int] | None = None) -> dict:
    """Bytes for each (old, new) pair that empty all supplies within the capacities at the lowest cost.

    A byte costs ``cost[old, new]``, by default 0 between shards of one number and 1 otherwise. Successive
    cheapest paths; each one uses up a supply, a capacity or an earlier flow.
    """
    if sum(supply) > sum(capacity):
        raise ValueError("the capacities are too small")
    price = cost or {}
    paid = lambda i, j: price.get((i, j), int(i != j))
    flow: dict[tuple[int, int], int] = defaultdict(int)
    supply, capacity = list(supply), list(capacity)
    while any(supply):
        best = {("old", i): 0 for i, rest in enumerate(supply) if rest}
        came: dict = dict.fromkeys(best)
        queue = deque(best)
        while queue:
            kind, i = node = queue.popleft()
            if kind == "old":
                steps = [(("new", j), paid(i, j)) for j in range(len(capacity))]
            else:
                steps = [(("old", k), -paid(k, i)) for k in range(len(supply)) if flow[k, i]]
            for after, price_of_step in steps:
                if best[node] + price_of_step < best.get(after, float("inf")):
                    best[after], came[after] = best[node] + price_of_step, node
                    queue.append(after)
        end = min((n for n in best if n[0] == "new" and capacity[n[1]]), key=lambda n: (best[n], n[1]))
        path = [end]
        while came[path[-1]]:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        back = [flow[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min([supply[path[0][1]], capacity[end[1]], *back])
        for (kind, i), (_, j) in steps:
            flow[(i, j) if kind == "old" else (j, i)] += amount if kind == "old" else -amount
        supply[path[0][1]] -= amount
        capacity[end[1]] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def plan_blocks(blocks: Iterable[tuple[int, object, int]], capacity: list[int]) -> dict[tuple[int, object], int]:
    """The new shard of each block, given as (old shard, name, bytes); follows the flow of fewest bytes moved.

    Blocks are placed from the largest on, each where its old shard still has most bytes to send.
    """
    blocks = sorted(blocks, key=lambda b: (-b[2], str(b[:2])))
    supply = [0] * (1 + max((old for old, _, _ in blocks), default=-1))
    for old, _, size in blocks:
        supply[old] += size
    due = defaultdict(dict)
    for (old, new), amount in min_cost_flow(supply, capacity).items():
        due[old][new] = amount
    room, places = list(capacity), {}
    for old, name, size in blocks:
        # A block that overfills all its shards' shares goes where most room is left, which evens out the sizes.
        new = max(due[old], key=lambda j: (due[old][j], room[j]), default=None)
        if new is None or due[old][new] < size:
            new = max(range(len(capacity)), key=lambda j: (min(due[old].get(j, 0), size) > size // 2, room[j]))
        due[old][new] = due[old].get(new, 0) - size
        room[new] -= size
        places[old, name] = new
    return places


#: About as many bytes of a shard are put in order by one task.
SORTED_BYTES = 64 << 20


def reshard(
    docs: DataFrame, old_shard: str, shards: int, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Spread documents over ``shards`` new shards of nearly equal bytes, moving as few bytes as possible.

    Appends ``size`` (bytes of the text and 8 for the id; null has none), ``shard`` and ``slot``, which numbers
    a shard's documents from 0 without gaps. ``old_shard`` names a column of small numbers from 0. Equal rows are
    separate documents. No documents give no rows. Further columns stay, but for those named like an appended one.
    """
    added = ["size", "shard", "slot"]
    if clash := {old_shard, doc_id, text}.intersection(added):
        raise ValueError(f"rename {sorted(clash)}: the result has columns of these names")
    own = [c for c in docs.columns if c not in added]
    docs = docs.select(*[F.col(f"`{c}`").alias(f"in_{c}") for c in own])
    old_shard, doc_id, text = (f"in_{c}" for c in (old_shard, doc_id, text))
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long") + 8
    # Old shards are often cut by a hash of the id alone, which would leave each of them only a few of the buckets.
    bucket = F.pmod(F.xxhash64(docs[doc_id], F.lit("bucket")), F.lit(BUCKETS)).cast("int")
    sized = docs.withColumns({"size": size, "_bucket": bucket})
    total = sized.agg(F.sum("size")).first()[0] or 0
    large = F.when(F.col("size") > max(1, int(total / shards * LARGE)), F.xxhash64(docs[doc_id]))
    sized = sized.withColumn("_large", large)
    blocks = [
        (r[0], (r[1], r[2]), r[3])
        for r in sized.groupBy(old_shard, "_bucket", "_large").agg(F.sum("size")).collect()
    ]
    even = -(-total // shards)
    plan = [(old, *name, new) for (old, name), new in plan_blocks(blocks, [even] * shards).items()]
    plan = docs.sparkSession.createDataFrame(plan, "_old int, _b int, _l long, shard int")
    same = [F.col(old_shard) == F.col("_old"), F.col("_bucket") == F.col("_b"), F.col("_large").eqNullSafe(F.col("_l"))]
    # The plan has at most shards / LARGE rows and BUCKETS for each old shard.
    placed = sized.join(F.broadcast(plan), same).drop("_bucket", "_large", "_old", "_b", "_l")
    numbered = tables.numbered(placed, ["shard"], [doc_id], "slot", max(BUCKETS, total // shards // SORTED_BYTES))
    return numbered.select(*[F.col(f"`in_{c}`").alias(c) for c in own], *added)


def write_affected(placed: DataFrame, old_shard: str, folder: str) -> list[int]:
    """Write the shards that gain or lose documents, each as a folder ``shard=N``; returns their numbers.

    Shards that keep exactly their documents aren't written: their old files stay valid.
    """
    moves = placed.where(F.col(old_shard) != F.col("shard")).select(old_shard, "shard").distinct().collect()
    affected = sorted({r["shard"] for r in moves} | {r[old_shard] for r in moves})
    placed.where(F.col("shard").isin(affected)).drop(old_shard).write.partitionBy("shard").parquet(folder)
    return affected


def document_shards(spark: SparkSession, data_dir: str, old_shards: int = 16, shards: int = 24) -> DataFrame:
    """All documents of a data folder moved from 16 shards by hashed id to 24 of equal bytes, as read back.

    The new shards are written to the cluster's shared folder; shards that keep exactly their documents are read
    where they were.
    """
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("old_shard", F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)).cast("int"))
    placed = reshard(docs, "old_shard", shards)
    folder = run_folder(spark, "shards")
    affected = write_affected(placed, "old_shard", folder)
    found = spark.read.schema("doc_id long, text string, size long, slot long, shard int").parquet(folder)
    if untouched := sorted(set(range(shards)) - set(affected)):
        found = found.unionByName(placed.where(F.col("shard").isin(untouched)).drop("old_shard"))
    return found.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
