"""SimHash near-duplicates against brute force over all pairs."""

import random
from collections import Counter

import pytest
import xxhash

from loglens.llm import simhash
from loglens.operators.components import component_roots


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    counts = Counter()
    for s in shingles:
        h = xxhash.xxh64_intdigest(b" ".join(s), 42)
        counts.update(i for i in range(64) if h >> i & 1)
    value = sum(1 << i for i in range(64) if counts[i] * 2 > len(shingles))
    return value - (1 << 64) if value >> 63 else value


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \t", "one", "Two words", "a b c", "É x y\x0bz w", "w " * 70_000, "a b c d " * 300])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(5)
    base = [" ".join(pick.choice("abcdefghij") * pick.randint(1, 3) for _ in range(400)) for _ in range(12)]
    texts = [None, "", " "] + base + base[:3]
    for text in base[:6]:
        for _ in range(12):
            words = text.split()
            words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) & (2**64 - 1) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == roots(range(len(texts)), links)
    assert len(links) > 30 and len(found) == len(texts)
    left = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert left == {r.component_id for r in found}


def test_every_close_pair_is_connected_across_small_tiles(spark):
    pick = random.Random(7)
    prints = set()
    for _ in range(40):
        value = pick.getrandbits(64)
        prints |= {value} | {value ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for _ in range(6)}
    prints |= {0, 2**64 - 1, 1, 3, 7, 2**64 - 2}
    signed = {p - (p >> 63 << 64): p for p in prints}
    links = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 2]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = [tuple(r) for r in simhash.fingerprint_links(frame, tile_rows=2).collect()]
    assert set(map(frozenset, found)) and roots(signed, found) == roots(signed, links)


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    frame = spark.createDataFrame(links + links[:5], "a long, b long")
    nodes = {n for link in links for n in link}
    assert {r.node: r.root for r in component_roots(frame).collect()} == roots(nodes, links)
    assert component_roots(frame.limit(0)).count() == 0


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "x y z w")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}
    assert simhash.drop_near_duplicates(docs).count() == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_full_cells_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_TILES", 2)
    pick = random.Random(8)
    values = {pick.getrandbits(6) << 3 | pick.getrandbits(1) << 40 for _ in range(150)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in component_roots(simhash.fingerprint_links(prints, 1, tile_rows=4)).collect()}
    links = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() == 1]
    assert {v: found.get(v, v) for v in values} == roots(values, links)
