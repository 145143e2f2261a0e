"""Packing: exact token ids, full coverage of every document, and few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " a", "a ", "a   b", "a\n b", "x \n\n y", "foo<|endoftext|> bar", "a\0b", "don't I'll", "ééé 漢字 🙂", "-" * 700, "aaaa" * 90]


def test_encoder_gives_the_ids_of_the_tokenizer():
    pick, tokenizer = random.Random(2), Tokenizer.from_file(PATH)
    encoder = packing.Encoder(tokenizer.to_str())
    assert encoder.fast
    signs = ["the", "ing", "a", "b", " ", "  ", "\n", ".", "é", "7", "'s", "ß", "漢"]
    for text in ODD + ["".join(pick.choices(signs, k=pick.randint(1, 60))) for _ in range(2000)]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(counts):
    free, sequences = [0] * 1025, 0
    for length in sorted(counts.elements(), reverse=True):
        room = next((r for r in range(length, 1025) if free[r]), 1024)
        sequences += not free[room]
        free[room] -= bool(free[room])
        free[room - length] += 1
    return sequences


@pytest.mark.parametrize("high", [1024, 300, 40, 700])
def test_every_piece_gets_a_place_and_few_sequences_suffice(high):
    pick = random.Random(high)
    counts = Counter(pick.randint(1, high) for _ in range(5000)) + Counter({1024: 50})
    rows = packing.plan_sequences(counts)
    held, placed = defaultdict(list), Counter()
    for length, first, last, sequence, offset in rows:
        assert first == placed[length]
        placed[length] += last - first + 1
        for i in range(last - first + 1):
            held[sequence + i].append((offset, length))
    assert placed == counts and sorted(held) == list(range(len(held)))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(held) <= 1.002 * best_fit_decreasing(counts)
    assert packing.plan_sequences({}) == []


def test_documents_come_back_from_their_sequences(spark):
    pick, tokenizer = random.Random(4), Tokenizer.from_file(PATH)
    texts = ODD + [None, "w " * 5000] + [" ".join(pick.choices(["some", "words", "Here"], k=pick.randint(1, 1500))) for _ in range(60)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7), (3, texts[3], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = packing.packed_documents(docs, PATH, with_ids=True).collect()
    by_doc, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        by_doc[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    for i, text in enumerate(texts):
        pieces = [by_doc[i][k] for k in range(len(by_doc[i]))]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(p.length == 1024 for p in pieces[1:])
        assert [p.start for p in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    assert sum(r.doc_id == 3 for r in found) == 2
    assert packing.packed_documents(docs.limit(0), PATH).count() == 0
