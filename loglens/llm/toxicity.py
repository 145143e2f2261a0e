"""Toxicity by weak supervision: many word lists and patterns vote, a label model weighs them, a classifier learns.

Fixed lists name insults, contempt, profanity and threats in several languages. Further lists are mined from
labelled documents: word beginnings of several lengths that occur almost only in toxic ones. The label model
estimates, over all documents, how often each list fires on either class and which lists see the same thing;
its verdicts train a linear classifier on hashed word beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import label_model, tables
from loglens.llm.features import fit_linear, word_starts

#: Words that insult or demean, by kind or language.
LEXICONS = {
    "insults": "idiot idiots moron morons loser losers clown clowns scum imbecile dumbass retard jerk fool fools",
    "contempt": "stupid pathetic disgusting worthless trash garbage filthy vile dumb ugly useless despicable",
    "profanity": "fuck fucking shit bitch bastard asshole bullshit crap whore slut dick cunt",
    "german": "idiot idioten dummkopf arschloch scheiße trottel abschaum widerlich wertlos hurensohn missgeburt",
    "french": "idiote connard connasse salope merde imbécile ordure crétin abruti dégueulasse enculé",
    "spanish": "imbécil estúpido estúpida idiotas basura mierda puta cabrón gilipollas asqueroso pendejo",
}
#: Phrases that attack or threaten.
PHRASES = ("shut up", "kill yourself", "go to hell", "i hate you", "i will kill", "hope you die", "you are nothing",
           "nobody likes you", "ferme ta gueule", "halt die klappe", "halt's maul", "vete a la mierda", "ojalá te mueras")
#: Beginnings of words, in bytes; the longest stands for most whole words.
LENGTHS = (4, 5, 6, 7, 14)
BUCKETS = 1 << 22
#: Everything but letters, digits and bytes of other alphabets separates words.
SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Labelled documents of each class that lists are mined from and the classifier learns from.
SAMPLE_ROWS = 3000
#: A mined beginning is this many times as frequent in toxic documents as in others.
MINED_RATIO = 20
#: Numbers of mined beginnings in one text that count as further votes.
SEVERAL = (3, 6)
VOTERS = len(LEXICONS) + len(LENGTHS) + 1 + len(SEVERAL)
MINED = 1 << 15
TOXIC = 0.3


@dataclass
class Scorer:
    """``voters[bucket]`` has a bit for each list that holds it, the highest if any mined list does.

    ``weights[bucket]`` is the classifier's.
    """

    voters: np.ndarray
    weights: np.ndarray
    constant: float

    def votes(self, text: str | None, starts: np.ndarray) -> int:
        lists = self.voters[starts]
        fired = int(np.bitwise_or.reduce(lists, initial=0)) & ~MINED
        mined = int((lists >= MINED).sum())
        lowered = (text or "").lower()
        further = [any(p in lowered for p in PHRASES), *(mined >= n for n in SEVERAL)]
        return fired | sum(vote << i for i, vote in enumerate(further, len(LEXICONS) + len(LENGTHS)))

    def score(self, starts: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[starts].sum() + self.constant, -50, 50))))


def starts_of(text: str | None, lengths: tuple[int, ...] = LENGTHS) -> np.ndarray:
    return word_starts(text, SIGNS, lengths, BUCKETS)


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (np.asarray(patterns, np.int64)[:, None] >> np.arange(VOTERS)) & 1


def _telling(starts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The buckets that occur in several toxic documents and hardly in others."""
    counts = [np.bincount(np.concatenate([np.empty(0, np.int64), *(s for s, t in zip(starts, toxic) if t == y)]),
                          minlength=BUCKETS) for y in (0, 1)]
    sizes = [max(1, int((toxic == y).sum())) for y in (0, 1)]
    ratio = (counts[1] / sizes[1]) / ((counts[0] + 0.5) / sizes[0])
    return np.flatnonzero((counts[1] >= max(2, sizes[1] // 500)) & (ratio >= min(MINED_RATIO, sizes[0] / 4)))


def fit_scorer(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """Fit to documents (``doc_id, text``) and the labels of some of them (``doc_id, toxic`` as 0 or 1).

    The lists vote on all documents. At most about ``sample_rows`` labelled documents of each class are mined
    and give the classifier its training texts. It learns the label model's verdicts on them, to which the
    given label is one more, very reliable witness.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = tables.sampled(labels, "toxic", "doc_id", sample_rows)
    # The sample's size is bounded, so its ids can go to every task.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    texts, toxic = sample["text"].to_pylist(), sample["toxic"].to_numpy()
    starts = [starts_of(t) for t in texts]

    scorer = Scorer(np.zeros(BUCKETS, np.uint16), np.zeros(BUCKETS, np.float32), -4.0)
    for i, words in enumerate(LEXICONS.values()):
        scorer.voters[starts_of(words, LENGTHS[-1:])] |= 1 << i
    for i, length in enumerate(LENGTHS, len(LEXICONS)):
        own = [starts_of(t, (length,)) for t in texts]
        scorer.voters[_telling(own, toxic)] |= MINED | 1 << i

    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.votes(t.as_py(), starts_of(t.as_py())) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int32())], ["doc_id", "votes"])

    votes = docs.mapInArrow(vote, "doc_id long, votes int").join(labels, "doc_id", "left")
    rows = votes.groupBy("votes", F.coalesce("toxic", F.lit(-1)).alias("toxic")).count().collect()
    if not rows:
        return scorer
    patterns, known, counts = (np.array([r[i] for r in rows]) for i in range(3))
    model = label_model.fit(_bits(patterns), counts.astype(float), known, correlated=0.5)
    if not texts:
        return scorer
    verdict = model.posterior(_bits([scorer.votes(t, s) for t, s in zip(texts, starts)]), toxic) >= 0.5
    if verdict.any() and not verdict.all():
        telling = _telling(starts, verdict.astype(int))
        x = np.array([np.isin(telling, s) for s in starts], np.float32).reshape(len(starts), -1)
        weights = fit_linear(x, verdict.astype(float))
        scorer.weights[telling], scorer.constant = weights[:-1], float(weights[-1])
    return scorer


def toxicity(docs: DataFrame, scorer: Scorer, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` (0 to 1), from its whole text alone.

    Null and empty texts get the score of a text without telling words. Repeated rows get equal scores; an
    empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sent.value.score(starts_of(t.as_py())) for t in batch.column(1)], pa.float64())
            yield pa.record_batch([batch.column(0), found], ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document of a data folder, learned without the labels of the held-out quarter."""
    docs = tables.read(spark, data_dir, "documents")
    labels = tables.read(spark, data_dir, "labels").where(~tables.held_out(F.col("doc_id")))
    found = toxicity(docs, fit_scorer(docs, labels))
    return found.select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
