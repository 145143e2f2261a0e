"""Benchmark decontamination: documents that repeat passages of test questions and answers.

One Aho-Corasick automaton over the words of all items finds where a text may repeat one, in a single scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables

#: Digits, lower-cased letters and all bytes of other alphabets stay; everything else separates words.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WINDOW = 10
#: Benchmark text that one automaton takes, which keeps it in a worker's memory. Only larger benchmarks need more scans.
PASS_BYTES = 8 << 20
SCHEMA = ("text string, hits array<struct<first: int, end: int>>, item_ids array<string>, n_words long, "
          "spans array<struct<start: int, end: int>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class Passages:
    """The passages of a benchmark: every ``window`` consecutive words of an item, or all words of a shorter one.

    The automaton reads numbers of words, each as two digits, so that no state has many ways on. It doesn't hold each window, as neighbours have most words in common,
    but blocks of somewhat over half a window, placed so that one lies in every window. Where a block is
    found, the windows around it are looked up in flat arrays and compared word by word.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.items, self.window, self.automaton = items, window, None

    def build(self) -> Passages:
        """Build the automaton, once in each Python worker."""
        if self.automaton is not None:
            return self
        self.block = (self.window + 2) // 2
        self.numbers: dict[bytes, int] = {}
        keys: dict[tuple[int, ...], set] = {}
        sequences, owners = [], []
        for item_id, text in self.items:
            own = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            if 0 < len(own) < self.window:
                keys.setdefault(own, set()).add(item_id)
            for at in range(0, len(own) - self.block + 1, self.window - self.block + 1):
                if len(own) >= self.window:
                    keys.setdefault(own[at:at + self.block], set())
            if len(own) >= self.window:
                sequences.append(np.array(own, np.int64))
                owners.append(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        self.base = isqrt(len(self.numbers)) + 1
        for key, ids in keys.items():
            self.automaton.add_word(self._digits(np.array(key)), (len(key), ids))
        if keys:
            self.automaton.make_automaton()
        self.owners = np.array([*owners, None], object)
        self.words = np.concatenate([np.empty(0, np.int64), *sequences])
        places = [np.arange(len(s) - self.window + 1) for s in sequences]
        before = np.cumsum([0, *map(len, sequences)])
        starts = np.concatenate([np.empty(0, np.int64), *(p + b for p, b in zip(places, before))])
        items = np.repeat(np.arange(len(places)), [len(p) for p in places])
        codes = self._codes(self.words, starts)
        order = np.argsort(codes, kind="stable")
        self.codes, self.starts, self.item = codes[order], starts[order], items[order]
        return self

    def _digits(self, words: np.ndarray) -> tuple[int, ...]:
        """Two digits for each word; first and second ones differ, so a match begins and ends with a word."""
        return tuple(np.column_stack([words // self.base, self.base + 1 + words % self.base]).ravel().tolist())

    def _codes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit code for the window at each start."""
        code = np.zeros(len(starts), np.uint64)
        for i in range(self.window):
            code = (code ^ words[starts + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        return code

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The ranges of words that lie in passages, and the items whose passages they are."""
        hits, ids, near = [], set(), set()
        if not self.numbers or not words:
            return hits, ids
        text = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        for end, (length, short) in self.automaton.iter(self._digits(text)):
            end //= 2
            if short:
                hits.append((end - length + 1, end + 1))
                ids |= short
            if length == self.block:
                near.update(range(max(0, end + 1 - self.window), min(end - length + 1, len(words) - self.window) + 1))
        if near:
            at = np.array(sorted(near))
            codes = self._codes(text, at)
            first, last = (np.searchsorted(self.codes, codes, side) for side in ("left", "right"))
            for start, a, b in zip(at[first < last], first[first < last], last[first < last]):
                own = self.starts[a:b, None] + np.arange(self.window)
                same = (self.words[own] == text[start:start + self.window]).all(axis=1)
                if same.any():
                    hits.append((int(start), int(start) + self.window))
                    ids.update(self.owners[self.item[a:b][same]])
        return hits, ids


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def scan(text: str | None, passages: Passages) -> tuple[int, list[tuple[int, int]], set[str]]:
    """How many words a text has, which word ranges lie in passages, and whose passages they are."""
    words = words_of(text)
    hits, ids = passages.find(words)
    return len(words), merged(hits), ids - {None}


def text_spans(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The character ranges of the original text that hold these word ranges."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    chars = lambda end: len(raw[:end].decode())
    return [(chars(places[first][0]), chars(places[end - 1][1])) for first, end in hits]


def _passes(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[Callable]:
    """For each part of the benchmark, a function that builds its automaton inside a task."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        sent = items.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in own.collect()], window))
        yield lambda sent=sent: sent.value.build()


def contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids, spans``.

    A passage is any ``window`` consecutive words of an item, or all words of a shorter item. ``n_hit`` counts
    the document's words inside passages, ``item_ids`` names their items as sorted strings, and ``spans`` are
    the character ranges of the original text. Words are lower-cased (A-Z) runs of letters, digits and
    characters beyond ASCII.

    Null and empty texts have no words and match nothing. Passages of items without an id are found, but name
    no item. Repeated documents are repeated in the result; an empty benchmark hits nothing.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.expr("array()").cast("array<struct<first: int, end: int>>").alias("hits"),
        F.expr("array()").cast("array<string>").alias("item_ids"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    for number, build in enumerate(_passes(items, item_id, item_text, window)):
        def find(batches: Iterator[pa.RecordBatch], build=build) -> Iterator[pa.RecordBatch]:
            passages = build()
            for batch in batches:
                found = []
                for text, hits, ids in zip(*batch.columns[1:4]):
                    text = text.as_py()
                    n, new, owners = scan(text, passages)
                    hits = merged([(h["first"], h["end"]) for h in hits.as_py()] + new)
                    ids = sorted(owners.union(ids.as_py()))
                    spans = [{"start": a, "end": b} for a, b in text_spans(text or "", hits)] if hits else []
                    found.append((text, [{"first": a, "end": b} for a, b in hits], ids, n, spans))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), KINDS)] if found else [
                    pa.array([], t) for t in KINDS]
                yield pa.record_batch([batch.column(0), *columns], ["doc_id", *NAMES])

        if number:
            rows = tables.stored(rows, "scanned")  # one automaton at a time in a task
        rows = rows.select("doc_id", "text", "hits", "item_ids").mapInArrow(find, f"doc_id {kind}, {SCHEMA}")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["first"])
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans")


_RANGE = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
NAMES = ["text", "hits", "item_ids", "n_words", "spans"]
KINDS = [pa.string(), _RANGE("first", "end"), pa.list_(pa.string()), pa.int64(), _RANGE("start", "end")]


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without any passage of ``items``, with all their columns; matching as in :func:`contamination`."""
    at = docs.columns.index(text)
    for number, build in enumerate(_passes(items, "item_id", "text", window)):
        def clean(batches: Iterator[pa.RecordBatch], build=build) -> Iterator[pa.RecordBatch]:
            passages = build()
            for batch in batches:
                yield batch.filter(pa.array([not scan(t.as_py(), passages)[1] for t in batch.column(at)], pa.bool_()))

        if number:
            docs = tables.stored(docs, "cleaned")  # one automaton at a time in a task
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a data folder, with a checksum of the items found."""
    found = contamination(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
