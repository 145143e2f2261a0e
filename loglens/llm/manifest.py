"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for every single row.

Rows are the leaves of one tree per group; the roots of these trees, in the order of their groups, are the leaves
of a last tree, whose root names the whole dataset. The tree is kept as a content-addressed store: each record
leads from a digest to the digests of its children. A proof is read by walking down from the root: the digits of
a leaf's rank choose the child, and the children passed over are what the proof holds.

All steps are joins and groupings. A level of the tree has an eighth of the rows of the level below.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import tables

#: Children per node.
FAN = 8
#: Siblings before and after the path, in each run from the root down.
PATH = "array<struct<before: string, after: string>>"


@dataclass
class Forest:
    """Trees over ranked leaves: ``levels[h]`` leads from the digests of height ``h + 1`` to their children."""

    levels: list[DataFrame]
    roots: DataFrame


def encoded(value: Column) -> Column:
    """A field as its length in bytes, a colon and its text, so that neighbouring fields can't blend; null as ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column) -> Column:
    """The digest of one row: SHA-256 over its encoded fields, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*[encoded(f) for f in fields]), 256)


def ranked(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """Append each row's place in its tree, from 0 without gaps (``rank``), and the tree's size (``nodes``).

    Rows are dealt out in ranges of (tree, order), so a tree of any size is numbered by many tasks. Only one line
    per range and tree is brought together to find where each range starts.
    """
    placed = tables.stored(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
        .withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)
    whole = Window.partitionBy("_tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(F.col(tree).alias("_tree"), part.alias("_part"))
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("nodes", F.sum("_rows").over(whole))
    )
    return (
        placed.join(starts, F.col(tree).eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
        .withColumn("rank", F.col("_start") + F.col("_place") - F.col("_first"))
        .drop("_place", "_tree", "_part", "_first", "_rows", "_start")
    )


def grow(leaves: DataFrame) -> Forest:
    """Build a tree over each ``tree`` of ``tree, rank, nodes, digest``; a lone leaf is its tree's root."""
    level, levels, roots = leaves.select("tree", "rank", "nodes", "digest"), [], []
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while True:
        lone = level.where("nodes = 1").select("tree", "digest", F.lit(len(levels)).alias("height"))
        roots.append(lone)
        if most <= 1:
            return Forest(levels, tables.stored(reduce(DataFrame.union, roots), "tree-roots"))
        runs = (
            level.where("nodes > 1").groupBy("tree", F.floor(F.col("rank") / FAN).alias("rank"))
            .agg(F.ceil(F.first("nodes") / FAN).alias("nodes"),
                 F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        )
        level = tables.stored(runs.withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)), "tree-level")
        levels.append(level.select("digest", "children"))
        most = -(-most // FAN)


def _passed(children: Column, digit: Column) -> Column:
    """One segment of a path: the children before and after the chosen one."""
    at = digit.cast("int")
    return F.struct(
        F.concat_ws("", F.slice(children, F.lit(1), at)).alias("before"),
        F.concat_ws("", F.slice(children, at + 2, F.lit(FAN))).alias("after"),
    )


def descend(forest: Forest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Walk from the roots to the requested leaves; appends to each request its ``path``, root first.

    ``starts`` holds ``tree, digest, height, path`` of each root, where ``path`` is what was passed on the way to
    it. Requests are ``tree, rank`` and any further columns. Those that share a node pass it together: a level
    is joined with one row per node, not one per request.
    """
    wanted = tables.stored(
        requests.select("tree", F.floor(F.col("rank") / FAN).alias("node")).distinct(), "requests")
    runs = starts.where("height = 0").select(
        "tree", F.lit(0).cast("long").alias("node"), F.lit(None).cast("array<string>").alias("children"), "path")
    front = None
    for height in range(len(forest.levels), 0, -1):
        new = starts.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("node"), "digest", "path")
        # Runs with equal digests are one record.
        records = forest.levels[height - 1].groupBy("digest").agg(F.first("children").alias("children"))
        front = (new if front is None else front.union(new)).join(records, "digest")
        if height == 1:
            return _reached(requests, runs.union(front.select("tree", "node", "children", "path")))
        nodes = wanted.select("tree", F.floor(F.col("node") / FAN ** (height - 2)).alias("node")).distinct()
        front = (
            front.select("tree", "node", "children", "path", F.posexplode("children").alias("digit", "digest"))
            .select("tree", (F.col("node") * FAN + F.col("digit")).alias("node"), "digest",
                    F.concat("path", F.array(_passed(F.col("children"), F.col("digit")))).alias("path"))
            .join(nodes, ["tree", "node"], "left_semi")
        )
    return _reached(requests, runs)


def _reached(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """The last step, from the runs of leaves to the requests; a lone leaf passes nobody."""
    last = F.when(F.col("children").isNull(), F.array().cast(PATH)).otherwise(
        F.array(_passed(F.col("children"), F.col("rank") % FAN)))
    asked = requests.withColumn("node", F.floor(F.col("rank") / FAN))
    return asked.join(runs, ["tree", "node"]).withColumn("path", F.concat("path", last)).drop("node", "children")


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf's digest and its proof lead."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def row_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Build the manifest of ``leaves``, whose column ``leaf`` holds the rows' digests, and prove every row.

    Appends ``subroot`` (the root of the row's group), ``root`` and ``proof``: for each level, leaf first, the
    digests before and after the row's own. Groups stand in the order of their values and rows in that of
    ``order``, null first; rows with equal ``order`` stand in the order of their digests, so the root doesn't
    depend on how the table is stored. An empty table gives no rows.
    """
    mine = leaves.withColumnsRenamed({c: f"in_{c}" for c in leaves.columns})
    mine = tables.stored(mine, "leaves")
    names = mine.select(F.col(f"in_{group}").alias("group"), F.lit(0).cast("long").alias("tree")).distinct()
    groups = ranked(names, "tree", ["group"], "groups").select("group", F.col("rank").alias("tree"))
    rows = mine.join(groups, F.col(f"in_{group}").eqNullSafe(F.col("group"))).drop("group")
    rows = ranked(rows.withColumn("digest", F.col("in_leaf")), "tree", [f"in_{order}", "digest"], "ranked-leaves")
    forest = grow(rows)

    top = F.lit(0).cast("long").alias("tree")
    subroots = forest.roots.select(top, F.col("tree").alias("rank"), "digest", "height")
    crown = grow(subroots.withColumn("nodes", F.lit(subroots.count())))
    start = crown.roots.withColumn("path", F.array().cast(PATH))
    starts = tables.stored(
        descend(crown, start, subroots).select(F.col("rank").alias("tree"), "digest", "height", "path"), "subroots")
    root = crown.roots.first()
    found = descend(forest, starts, rows.drop("nodes", "digest"))
    found = found.join(starts.select("tree", F.col("digest").alias("subroot")), "tree")
    return found.select(
        *[F.col(f"in_{c}").alias(c) for c in leaves.columns], "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), F.reverse("path").alias("proof"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents of a data folder, one tree per language, checked against tampered texts.

    A third of the documents, chosen by checksum, is offered with its text lower-cased. Their proofs must fail
    wherever that changes the text, and all others must lead to the root.
    """
    docs = tables.read(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", leaf_digest(*fields, F.col("text")).alias("leaf"),
        F.when(tampered, leaf_digest(*fields, tables.ascii_lower(F.col("text")))).alias("offered"),
    )
    proofs = row_proofs(leaves, "lang", "doc_id")
    siblings = F.concat_ws("", F.transform("proof", lambda run: F.concat(run["before"], run["after"])))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("offered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
