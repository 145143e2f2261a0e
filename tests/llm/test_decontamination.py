"""Benchmark decontamination against a plain search for every window."""

import random
import re

from loglens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, items):
    words, hit, ids = WORD.findall(lowered(text)), set(), set()
    for item_id, item in items:
        own = WORD.findall(lowered(item))
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def test_matches_a_plain_search_and_maps_to_the_original_text(spark):
    pick = random.Random(3)
    make = lambda n: " ".join(pick.choice(["ab", "É", "c3", "AB", "x"]) for _ in range(n))
    items = [(i, make(pick.choice([2, 5, 12, 30]))) for i in range(9)] + [(20, None), (21, " ,."), (22, "ab ab")]
    items.append((23, items[2][1]))
    texts = [None, "", "?!", make(4000)] + [make(20) + "; " + items[i % 9][1].upper() + "!" + make(9) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, bench).collect()}
    for i, text in enumerate(texts):
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == plain(text, items), i
        covered = " ".join((text or "")[s.start:s.end] for s in found[i].spans)
        assert len(WORD.findall(lowered(covered))) == found[i].n_hit
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.n_hit}


def test_a_large_benchmark_is_scanned_for_in_parts(spark, monkeypatch, capsys):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(30)] + [(None, "no id here")]
    docs = spark.createDataFrame(
        [(1, f"a {items[3][1]} b {items[17][1]}"), (2, "clean"), (2, "clean"), (3, "no id here")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.contamination(docs, bench).collect()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 700)
    assert sorted(decontamination.contamination(docs, bench).collect()) == sorted(whole)
    assert {(r.doc_id, r.n_hit, len(r.item_ids)) for r in whole} == {(1, 24, 2), (2, 0, 0), (3, 3, 0)}
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.count() == 2
    capsys.readouterr()
    clean.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # so a task holds one automaton


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), bench).count() == 0
    assert decontamination.contamination(docs, bench.limit(0)).first().n_hit == 0
