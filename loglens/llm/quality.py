"""Text quality without hand-made labels: heuristics vote, a label model weighs them, a linear scorer learns.

Overlapping heuristics each say whether a text looks like junk. Expectation-maximisation over the vote patterns
of all documents estimates how far to trust each heuristic, and the resulting labels train a linear scorer on
hashed character features, which also judges texts that no single heuristic catches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import label_model, tables
from loglens.llm.features import fit_linear, trigrams

#: The look of a text: letters as a or A, digits as 0, other alphabets as letters, everything else as it is.
LOOK = bytes(
    97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit()
    else 32 if chr(b).isspace() else b for b in range(256)
)
#: Marks of ordinary prose.
PROSE = b".,;:!?'\"()-"
VOTERS = ("odd symbols", "shouting", "lone symbols", "runs of marks", "few letters", "markup", "endless words",
          "repeated words", "few distinct words")
#: Documents whose features train the scorer.
SAMPLE_ROWS = 4000
#: A heuristic is taken to fire at least so many times as often on junk as on other texts.
PRECISE = 20
#: A document is rejected when junk is at least this likely.
REJECT = 0.8


def repeats(text: str | None) -> float:
    """The share of words that only repeat the word before them."""
    words = (text or "").split()
    return sum(map(str.__eq__, words, words[1:])) / max(1, len(words))


def features(text: str | None) -> np.ndarray:
    """Hashed character sequences of the text's look, and how much it repeats itself."""
    return np.append(trigrams(text, LOOK), np.float32(repeats(text)))


def votes(text: str | None) -> int:
    """Which heuristics call the text junk, one bit each in the order of ``VOTERS``."""
    look = (text or "").encode("utf-8", "replace").translate(LOOK)
    words = look.split()
    if not words:
        return 0
    lower, upper, digits = look.count(b"a"), look.count(b"A"), look.count(b"0")
    shown = sum(map(len, words))
    marks = shown - lower - upper - digits
    prose = sum(map(look.count, (bytes([b]) for b in PROSE)))
    lone = sum(not w.strip(b"|#*~=_<>+&%$@^\\/") for w in words)
    doubled = sum(look.count(bytes([b, b])) for b in b"!?#*%$&@=~^|")
    fired = (
        marks - prose > 0.03 * shown,
        upper > 0.5 * (lower + upper) and upper > 20,
        lone > 0.1 * len(words),
        doubled > 0.1 * len(words),
        lower + upper < 0.6 * shown,
        look.count(b"<") + look.count(b"{") > 0.05 * len(words),
        shown > 40 * len(words),
        repeats(text) > 0.5 and len(words) > 10,
        len(words) > 30 and len(set(text.split())) < 0.2 * min(len(words), 500),
    )
    return sum(1 << i for i, vote in enumerate(fired) if vote)


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (np.asarray(patterns, np.int64)[:, None] >> np.arange(len(VOTERS))) & 1


def fit_scorer(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """The scorer's weights, from the votes on all documents and the texts of at most about ``sample_rows``.

    The sample takes equally many documents of each vote pattern, or all of a rare pattern.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([votes(t.as_py()) for t in batch.column(1)], pa.int32())
            yield pa.record_batch([batch.column(0), found], ["doc_id", "votes"])

    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    cast = tables.stored(rows.mapInArrow(vote, "doc_id string, votes int"), "votes")
    counts = {r["votes"]: r["count"] for r in cast.groupBy("votes").count().collect()}
    if not counts:
        return np.zeros(4098, np.float32)
    patterns = np.array(list(counts))
    model = label_model.fit(_bits(patterns), np.array(list(counts.values()), float), precise=PRECISE)
    chosen = tables.sampled(cast, "votes", "doc_id", max(1, sample_rows // len(counts)))
    # The sample's size is bounded, so its ids can go to every task.
    sample = rows.join(F.broadcast(chosen.distinct()), "doc_id").select("votes", "text").toArrow()
    junk = model.posterior(_bits(sample["votes"].to_numpy()))
    x = np.array([features(t.as_py()) for t in sample["text"]], np.float32)
    return fit_linear(x, (junk >= 0.5).astype(float)) if len(x) else np.zeros(4098, np.float32)


def junk_score(text: str | None, weights: np.ndarray) -> float:
    """How likely a text is junk, 0 to 1."""
    return float(1 / (1 + np.exp(-np.clip(features(text) @ weights[:-1] + weights[-1], -50, 50))))


def quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``quality`` (0 to 1), ``votes`` against it and ``kept``.

    Null and empty texts have no votes and score like text without features; where no heuristic fires on any
    document, all are kept. Repeated rows are scored alike, and an empty table gives no rows.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs, doc_id, text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            good = [1 - junk_score(t, weights.value) for t in texts]
            rows = [pa.array(good, pa.float64()), pa.array(map(votes, texts), pa.int32()),
                    pa.array([g > 1 - REJECT for g in good], pa.bool_())]
            yield pa.record_batch([batch.column(0), *rows], ["doc_id", "quality", "votes", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, f"doc_id {kind}, quality double, votes int, kept boolean")


def drop_junk(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`quality` keeps, with all their columns."""
    weights = docs.sparkSession.sparkContext.broadcast(fit_scorer(docs, doc_id, text))
    at = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [junk_score(t.as_py(), weights.value) < REJECT for t in batch.column(at)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of a data folder."""
    return quality(tables.read(spark, data_dir, "documents"))
