"""Language identification in two steps: the language family first, then the language within the family.

Each step lets linear support vector machines vote, one for every pair of classes. Telling closely related
languages apart is left to machines that have seen only those languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables
from loglens.llm.features import LETTERS, fit_linear, trigrams

#: Language codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "indic": "hi ur bn mr ne pa gu",
    "turkic": "tr az kk uz ky tt",
    "semitic": "ar he mt am",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Labelled documents of each language that the machines learn from.
SAMPLE_ROWS = 1000
UNKNOWN = "und"


@dataclass
class Choice:
    """Machines for every pair of ``names``; column i of ``weights`` decides ``pairs[i]``."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def best(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and how sure its closest pair is."""
        if not self.pairs:
            return self.names[0], 1.0
        margins = x @ self.weights[:-1] + self.weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(3 * margins, -50, 50)))
        sure = np.ones((len(self.names), len(self.names)))
        for (a, b), p in zip(self.pairs, chance):
            sure[a, b], sure[b, a] = 1 - p, p
        winner = int(np.lexsort((sure.sum(1), (sure >= 0.5).sum(1)))[-1])
        return self.names[winner], float(sure[winner].min())


def fit_choice(x: np.ndarray, names: np.ndarray) -> Choice:
    found = sorted(set(names))
    pairs = list(combinations(range(len(found)), 2))
    weights = []
    for a, b in pairs:
        own = np.isin(names, [found[a], found[b]])
        weights.append(fit_linear(x[own], (names[own] == found[b]).astype(float), hinge=True))
    return Choice(found, pairs, np.stack(weights, 1) if pairs else np.empty((0, 0)))


@dataclass
class Identifier:
    families: Choice | None
    languages: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 when the text has no letters."""
        if self.families is None or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        x = trigrams(text, LETTERS)
        family, sure = self.families.best(x)
        language, surer = self.languages[family].best(x)
        return language, sure * surer


def fit_identifier(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Identifier:
    """Learn from ``doc_id``, ``text`` and ``lang``: about ``sample_rows`` documents of each language."""
    sample = tables.sampled(labelled, "lang", "doc_id", sample_rows).select("text", "lang").toArrow()
    if not sample.num_rows:
        return Identifier(None, {})
    x = np.array([trigrams(t.as_py(), LETTERS) for t in sample["text"]], np.float32)
    names = np.array(sample["lang"].to_pylist())
    families = np.array([FAMILY_OF.get(n.lower().split("-")[0], n) for n in names])
    return Identifier(
        fit_choice(x, families),
        {f: fit_choice(x[families == f], names[families == f]) for f in sorted(set(families))},
    )


def identify(docs: DataFrame, identifier: Identifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``, from its whole text alone.

    Texts that are null or have no letters are ``und`` with score 0, and so are all texts if nothing was
    learned. Repeated rows get equal results; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(identifier)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py()) for t in batch.column(1)]
            rows = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.record_batch([batch.column(0), *rows], ["doc_id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a data folder, learned without the held-out quarter."""
    docs = tables.read(spark, data_dir, "documents")
    labelled = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~tables.held_out(F.col("doc_id")))
    found = identify(docs, fit_identifier(labelled))
    return found.select("doc_id", tables.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
