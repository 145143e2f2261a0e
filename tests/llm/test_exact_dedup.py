"""Exact deduplication against a Python reading of the same rules."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from loglens.llm import exact_dedup

SCHEMA = "doc_id long, text string, hash string, keep_id string"
TEXTS = ["Same", "sAME", "", None, "É x", "é x", "a" * 50_000, "A" * 50_000, "other", "same ", "İK", "i̇k", "Same"]


def lowered(text):
    return (text or "").encode().lower()


def rows(spark):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(TEXTS)], SCHEMA)


def test_groups_match_a_plain_reading(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[lowered(text)].append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    found = exact_dedup.text_groups(rows(spark), keep="largest").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(TEXTS)


def test_texts_that_share_a_hash_stay_apart(spark):
    plain = exact_dedup.text_groups(rows(spark)).collect()
    clashing = exact_dedup.text_groups(rows(spark), content_hash=lambda text: F.lit("x")).collect()
    assert sorted(clashing) == sorted(plain)


def test_dropping_keeps_one_row_of_each_text_and_all_columns(spark):
    docs = rows(spark)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 5, 6, 8, 9, 10, 11]


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.text_groups(docs).groupBy("doc_id", "keep_id", "kept").count().collect()
    assert {tuple(r) for r in found} == {(None, 3, False, 1), (3, 3, True, 2), (None, None, True, 2)}
    assert exact_dedup.drop_copies(docs).count() == 4
    assert exact_dedup.text_groups(docs.limit(0)).count() == 0
