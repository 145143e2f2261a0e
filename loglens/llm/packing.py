"""Packing token sequences: documents cut into pieces and placed so that few sequences hold them all.

The placement depends only on how many pieces have each length, so it is solved from a table of at most
``capacity`` counts, whatever the size of the corpus. It follows the linear grouping scheme of Fernandez de la
Vega and Lueker: long pieces are rounded up within groups of equal cardinality, configurations of the few
rounded sizes are chosen by their fill, actual pieces take the places of the rounded ones, and short pieces go
to the fullest sequence that still has room. Spark counts, numbers and places the pieces.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import tables

CAPACITY = 1024
#: Groups of equal cardinality that long pieces are rounded up in.
GROUPS = 1024
#: Tokens that a further piece must win for a configuration.
WORTH = 10
#: Pieces up to this share of the capacity are short.
SHORT = 1 / 32


#: How byte-level tokenizers cut a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a tokenizer file writes as themselves; the others are written as U+0100 and on, in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


class Encoder:
    """Token ids of texts as a tokenizer file defines them.

    Where the file describes plain byte-level merging, numbered in the order of the merges, the same merges run
    in ``tiktoken``, which gives equal ids in a quarter of the time. Texts that spell a special token, and all
    texts under other files, go through ``tokenizers``.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        cut, model = parts["pre_tokenizer"] or {}, parts["model"]
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.fast = None
        plain = not parts["normalizer"] and model["type"] == "BPE" and not model.get("dropout") and (
            cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) == ("ByteLevel", False, True)
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
        if plain and [model["vocab"][m] for m in merges] == list(range(256, 256 + len(merges))):
            others = (b for b in range(256) if b not in PRINTABLE)
            written = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
            ranks = {bytes(map(written.get, token)): i for token, i in model["vocab"].items()
                     if token not in self.special}
            self.fast = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids as 32-bit numbers."""
        if self.fast and not any(s in text for s in self.special):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of a worker process, which serves all its tasks."""
    return Encoder(definition)


#: About as many pieces of one length are put in order by one task.
NUMBERED = 50_000


def token_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2,
    capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """Each document's token ids, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``
    (little-endian 32-bit numbers). Only the first piece of a longer document may be shorter than
    ``capacity``. ``tokenizer`` is the path of a byte-level tokenizer file that Spark's driver can read.
    A null or empty text is the end id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = []
                for key, text in zip(*(column.slice(part, 1000) for column in batch.columns)):
                    ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                    size = len(ids)
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[start:stop].tobytes()
                        rows.append((key.as_py(), piece, start, stop - start, zlib.crc32(own), own)[:len(names)])
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, schema)


def _best_fill(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Which sizes, each used at most as often as ``left`` says, fill ``room`` best; their positions.

    Each further piece must win ``WORTH`` tokens, which leaves the short pieces for gaps that nothing else fits.
    """
    pieces, last = np.full(room + 1, -1), np.full(room + 1, -1)
    pieces[0] = 0
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            new = np.flatnonzero((pieces[:room + 1 - size] >= 0) & (pieces[size:] < 0))
            if not len(new):
                break
            pieces[new + size], last[new + size] = pieces[new] + 1, i
        if pieces[room] == 1:
            break
    at, chosen = int(np.where(pieces < 0, -1, np.arange(room + 1) - WORTH * pieces).argmax()), []
    while at:
        chosen.append(int(last[at]))
        at -= sizes[last[at]]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple]:
    """Place ``counts[length]`` pieces of each length: rows ``length, first, last, sequence, offset``.

    The pieces of one length numbered ``first`` to ``last`` go to as many sequences, from ``sequence`` on,
    each at ``offset``. The result has a few thousand rows, however many pieces there are.
    """
    short = int(capacity * SHORT)
    long_pieces = sum(n for length, n in counts.items() if length > short)
    each = max(1, -(-long_pieces // groups))
    sizes: list[int] = []
    members: list[list[list[int]]] = []  # of each group: its lengths and how many pieces have them
    free = 0
    for length in sorted((x for x in counts if x > short), reverse=True):
        n = counts[length]
        while n:
            if not free:
                sizes.append(length)
                members.append([])
                free = each
            taken = min(n, free)
            members[-1].append([length, taken])
            n, free = n - taken, free - taken
    left = [sum(n for _, n in group) for group in members]

    runs: list[tuple[int, int, tuple[int, ...]]] = []  # free tokens, number of sequences, lengths held
    for first in range(len(sizes)):
        while left[first]:
            left[first] -= 1
            chosen = Counter([first, *_best_fill(capacity - sizes[first], sizes[first:], left[first:])])
            left[first] += 1
            chosen = Counter({first: 1}) + Counter(
                {i + first: n for i, n in (chosen - Counter([first])).items()}
            )
            times = min(left[i] // n for i, n in chosen.items())
            for i, n in chosen.items():
                left[i] -= n * times
            slots = [_take(members[i], times) for i in chosen.elements()]
            runs += _substituted(slots, capacity)
    runs.sort()
    for length in sorted((x for x in counts if x <= short), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(runs, (length,))
            if at < len(runs):
                room, sequences, held = runs.pop(at)
                taken = min(n, sequences)
                if taken < sequences:
                    insort(runs, (room, sequences - taken, held))
                insort(runs, (room - length, taken, (*held, length)))
                n -= taken
            else:
                fit = min(n, capacity // length)
                insort(runs, (capacity - fit * length, n // fit, (length,) * fit))
                n %= fit
    return _placements(runs)


def _take(group: list[list[int]], n: int) -> list[tuple[int, int]]:
    """Take ``n`` pieces from a group, longest first: lengths and how many pieces have them."""
    taken = []
    while n:
        now = min(n, group[0][1])
        taken.append((group[0][0], now))
        group[0][1] -= now
        n -= now
        if not group[0][1]:
            group.pop(0)
    return taken


def _substituted(slots: list[list[tuple[int, int]]], capacity: int) -> list[tuple[int, int, tuple[int, ...]]]:
    """Sequences of one configuration with actual pieces in its places, alike ones together."""
    runs = []
    slots = [list(reversed(slot)) for slot in slots]
    while slots[0]:
        n = min(slot[-1][1] for slot in slots)
        held = tuple(slot[-1][0] for slot in slots)
        runs.append((capacity - sum(held), n, held))
        for slot in slots:
            length, rest = slot.pop()
            if rest > n:
                slot.append((length, rest - n))
    return runs


def _placements(runs: list[tuple[int, int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    alike: Counter = Counter()
    for _, n, held in runs:
        alike[tuple(sorted(held, reverse=True))] += n
    rows, used, sequence = [], Counter(), 0
    for held, n in alike.items():
        offset = 0
        for length in held:
            rows.append((length, used[length], used[length] + n - 1, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Within a sequence the offsets leave no gap from 0. Pieces are numbered within their length by many
    tasks. No pieces give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity, groups),
        "_length long, _first long, _last long, _sequence long, offset long",
    )
    # Half of all pieces may have one length; the more there are, the more tasks number them.
    buckets = max(64, sum(counts.values()) // NUMBERED)
    ranked = tables.numbered(pieces, ["length"], ["doc_id", "piece"], "_rank", buckets)
    # The plan's rows are bounded by the capacity and the number of groups, so it can go to every task.
    placed = ranked.join(F.broadcast(plan), F.expr("length = _length and _rank between _first and _last"))
    return placed.select(*pieces.columns, (F.expr("_sequence + _rank - _first")).alias("sequence_id"), "offset")


def packed_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """Tokenize and pack all documents: the columns of :func:`token_pieces` and :func:`pack`.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tables.stored(token_pieces(docs, path, capacity=capacity, with_ids=with_ids), "pieces"), capacity)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder packed into sequences of at most 1024 tokens."""
    return packed_documents(tables.read(spark, data_dir, "documents"))
