"""Labels and languages of held-out documents never reach a prediction. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from loglens.llm import language, tables, toxicity

WORDS = {"en": "the and with from have this people water", "de": "der und mit von haben dieses leute wasser"}


def results(spark, folder, query, mislabel):
    pick, docs, labels = random.Random(1), [], []
    for r in spark.range(240).select("id", tables.held_out(F.col("id")).alias("out")).collect():
        lang, toxic = pick.choice(["en", "de"]), int(pick.random() < 0.3)
        text = " ".join(pick.choices(WORDS[lang].split() + ["vile", "scum"] * toxic, k=30))
        docs.append((r.id, text, "xx" if mislabel and r.out else lang))
        labels.append((r.id, 1 - toxic if mislabel and r.out else toxic))
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return sorted(map(tuple, query(spark, folder).collect()))


@pytest.mark.parametrize("query", [language.document_languages, toxicity.document_toxicity])
def test_held_out_labels_change_nothing(spark, scratch, query):
    found = results(spark, f"{scratch}/right", query, mislabel=False)
    assert len(found) == 240 and found == results(spark, f"{scratch}/wrong", query, mislabel=True)
