"""The document pipeline from end to end on made-up documents."""

import os
import random
import struct

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, ids string"


def prose(pick, words=80):
    return " ".join(pick.choice("people water often read small books under green trees while rain falls".split()) + pick.choice(["", "", ","])
                    for _ in range(words))


def write(spark, folder, docs, items):
    rows = [(i, t, None, None, None, "own") for i, t in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_copies_and_leaks_go_and_all_else_is_packed(spark, scratch):
    pick = random.Random(6)
    clean = [prose(pick) for _ in range(30)]
    leak = " ".join(f"question{i}" for i in range(12))
    docs = [*enumerate(clean), (50, clean[3].upper()), (51, clean[4]), (60, f"{prose(pick)} {leak}"), (None, prose(pick)), (70, None)]
    write(spark, scratch, docs, [(1, leak), (2, None)])
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert set(range(30)) <= kept and not kept & {50, 51, 60}
    assert all(len(r.ids) == 4 * r.length and struct.unpack("<I", r.ids[-4:])[0] == 2 for r in rows)


def test_no_documents(spark, scratch):
    write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
