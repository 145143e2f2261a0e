"""Toxicity: held-out accuracy on texts made up for the test."""

import random

from loglens.llm import toxicity

PICK = random.Random(12)
WORDS = ["".join(PICK.choices("aeioubdfglmnprst", k=PICK.randint(2, 9))) for _ in range(2000)]
#: Insults of an invented language, which no fixed list has.
UNKNOWN = [f"zorgu{end}" for end in ("", "ba", "li", "mon", "x", "ter", "ka", "no")]


def text(toxic):
    words = PICK.choices(WORDS, k=PICK.randint(20, 300))
    bad = PICK.choice([UNKNOWN, ["idiot", "clown", "worthless", "stupid"]])
    for _ in range(PICK.randint(2, 6) if toxic else 0):
        words.insert(PICK.randrange(len(words)), PICK.choice(bad))
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    truth = [i % 8 == 0 for i in range(1600)]
    rows = [(i, text(toxic), "own") for i, toxic in enumerate(truth)] + [(2000, None, "own"), (2001, "", "own"), (None, "stupid idiot", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(800)] + [(5000, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    scorer = toxicity.fit_scorer(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.toxicity(docs, scorer).collect()}
    caught = [found[i] >= toxicity.TOXIC for i in range(800, 1600)]
    assert sum(c and t for c, t in zip(caught, truth[800:])) >= 0.95 * sum(truth[800:])
    assert sum(c and not t for c, t in zip(caught, truth[800:])) <= 0.02 * len(caught)
    assert found[2000] == found[2001] < toxicity.TOXIC <= found[None]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "stupid idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.toxicity(docs, toxicity.fit_scorer(docs, labels.limit(0))).first().score < toxicity.TOXIC
    none = docs.limit(0)
    assert toxicity.toxicity(none, toxicity.fit_scorer(none, labels)).count() == 0
