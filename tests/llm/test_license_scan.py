"""License scans against a plain reading of phrases and word sets."""

import math
import random
import re

from loglens.llm import license_scan as scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Texts made up for the test.
TEXTS = [
    None, "", " .", "word", "Under the MIT License", "under-the_MIT license under the mit license under the mit license",
    "é\nReleased under the MIT License.\nmore CC BY-NC 4.0 cc by nc", "x Apache License, Version 2.0 y apache license version 21",
    "Licensed under the GNU General Public License, version 3.", "rights all\nreserved", "All rights were reserved", "K é" * 9,
    "w " * 40_000 + "apache license version 2",
]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text):
    words, places, base, noticed, share = WORD.findall(lowered(text)), [], set(), set(), 0.0
    for phrase, label in scan.PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += at
        base |= {label} if at else set()
    for label, notices in scan.TEMPLATES.items():
        for notice in notices:
            sought = set(notice.split())
            for i in range(len(words)):
                run = words[i:i + scan.span(notice)]
                both = sought & set(run) if words[i] in sought else ()
                marked = len(both) >= math.ceil(scan.THRESHOLD * len(sought)) and re.search(
                    scan.MARKS.get(notice, ""), f" {' '.join(run)} ")
                if marked:
                    noticed.add(label)
                    share = max(share, len(both) / len(sought))
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | noticed)), 1.0 if places else share


def test_matches_a_plain_reading(spark):
    pick, vocabulary = random.Random(8), " ".join(n for own in scan.TEMPLATES.values() for n in own).split() + ["other"]
    texts = TEXTS + ["\n".join(" ".join(pick.choices(vocabulary, k=pick.randint(1, 30))) for _ in range(4)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    found = {r[0]: tuple(r)[1:] for r in scan.license_labels(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "all rights reserved"), (1, "cc by nc"), (1, "cc by nc")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.labels) for r in scan.license_labels(docs).collect())
    assert found == [(0, "all-rights-reserved"), (1, "cc-by-nc"), (1, "cc-by-nc")]
    assert scan.license_labels(docs.limit(0)).count() == 0


#: Notices made up for the test, with the only labels they may get.
NOTICES = {
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY 4.0": "",
    "Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "Creative Commons Attribution Non-Commercial License": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "Creative Commons Attribution License": "",
    "Licensed under the GNU General Public License version 3": "gpl-3",
    "Licensed under the GNU General Public License version 2": "",
    "Licensed under the GNU GPL License, version 2.0": "",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Licensed under the Apache License 2.0": "apache-2",
    "Released under the MIT License": "mit",
    "Released under the BSD License": "",
}


def test_similar_notices_are_told_apart(spark):
    notices = NOTICES | {notice: label for label, own in scan.TEMPLATES.items() for notice in own}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan.license_labels(docs).collect()}
    assert {notice: found[i] for i, notice in enumerate(notices)} == notices


#: The usual first sentences of two licenses and a file header made up for the test, wrapped as in source files.
WRAPPED = {
    "mit": """
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights""",
    "bsd": """
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    "gpl-3": """
// Licensed under the GNU General
// Public License, version 3.""",
}


def test_wrapped_notices_are_found_anywhere_in_a_text(spark):
    texts = [("word " * before + notice + "\n" + "word " * 300, label)
             for label, notice in WRAPPED.items() for before in (0, 100, scan.STEP - 10, scan.STEP - 1, 5 * scan.STEP - 20)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan.license_labels(docs).collect()}
    assert found == {i: label for i, (_, label) in enumerate(texts)}


def test_reserved_rights_must_stand_together(spark):
    texts = ["All guests have rights to the reserved seats", "(c) 2020 Somebody. All rights\nreserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan.license_labels(docs).collect()}
    assert found == {0: "", 1: "all-rights-reserved"}
