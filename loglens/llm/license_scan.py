"""License notices in texts, found by an exact set-similarity join of text blocks with notice templates.

A notice is found where a short run of words, wherever its lines end, has at least the threshold's share of a
template's distinct words and the words that tell the notice from similar ones. Texts are cut into overlapping
blocks, so that each such run lies within one. Words are ordered by how many blocks of the corpus have them, rarest
first; a block must share one of the template's first words in that order (prefix filter), have enough known words
at all (length filter) and enough of them left from the first shared one on (positional filter). Only the few pairs
that pass are compared run by run. All steps are built-in Spark functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables

#: Phrases whose words must stand consecutively, anywhere in a text.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices, as lower-case words, by label.
TEMPLATES = {
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction",
    ],
    "apache-2": ["licensed under the apache license version 2 0"],
    "gpl-3": ["licensed under the gnu general public license version 3"],
    "gpl": ["redistribute it and or modify it under the terms of the gnu general public license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "all-rights-reserved": ["all rights reserved"],
}
#: What a run of words must also have to match a notice, as a pattern of words between single spaces: the words that tell
#: it from similar notices of other licenses. Other notices are told apart by their share of words alone.
MARKS = {
    "released under the mit license": " mit (\\S+ ){0,2}licen[cs]e ",
    "licensed under the apache license version 2 0": " apache (\\S+ ){0,3}2 | 2 (\\S+ ){0,3}apache ",
    "licensed under the gnu general public license version 3": " (version|licen[cs]e|or) 3 ",
    "redistribute it and or modify it under the terms of the gnu general public license": " general public ",
    "licensed under cc by nc 4 0": " nc ",
    "licensed under cc by sa 4 0": " sa ",
    "creative commons attribution noncommercial license": " non ?commercial ",
    "creative commons attribution sharealike license": " share ?alike ",
    "all rights reserved": " all rights reserved ",
}
THRESHOLD = 0.8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Blocks begin so many words apart.
STEP = 192


def span(notice: str) -> int:
    """The number of consecutive words within which a notice's words must stand; leaves room for inserted words."""
    return 2 * len(notice.split()) + 4


def _words(text: str) -> Column:
    """The words of a text, lower-cased, with single spaces between them."""
    return F.trim(F.regexp_replace(tables.ascii_lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS, " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(line: Column, phrase: str) -> Column:
    """How often a phrase's words stand in ``line`` (each word between spaces), and the first and last place."""
    sought = f" {phrase} "
    first = F.instr(line, sought)
    last = F.length(line) - F.instr(F.reverse(line), sought[::-1]) - len(sought) + 2
    return F.when(first > 0, F.struct(
        F.regexp_count(line, F.lit(f" {phrase}(?= )")).cast("long").alias("places"),
        (_spaces(F.substring(line, F.lit(1), first)) - 1).cast("long").alias("first"),
        (_spaces(F.substring(line, F.lit(1), last)) - 1).cast("long").alias("last"),
    ))


def phrase_places(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_words, n_base, first_word, last_word`` and ``base`` (labels of its phrases).

    Words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII. Null is empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.concat(F.lit(" "), _words(text), F.lit(" ")).alias("line"))
    found = rows.select("doc_id", F.when(F.col("line") == "  ", 0).otherwise(_spaces(F.col("line")) - 1).cast("long")
                        .alias("n_words"), *[_phrase_places(F.col("line"), p).alias(f"p{i}") for i, p in enumerate(PHRASES)])
    places = [F.col(f"p{i}") for i in range(len(PHRASES))]
    return found.select(
        "doc_id", "n_words",
        reduce(Column.__add__, [F.coalesce(p["places"], F.lit(0)) for p in places]).alias("n_base"),
        F.least(*[p["first"] for p in places]).alias("first_word"),
        F.greatest(*[p["last"] for p in places]).alias("last_word"),
        F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for p, label in zip(places, PHRASES.values())]))
        .alias("base"),
    )


def notice_blocks(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every block with a run of words that matches a template: ``doc_id, block, label, share``.

    ``share`` is the largest share of the template's words in one run. A run belongs to the block in which it begins;
    ``block`` counts from 0. Repeated documents give repeated matches.
    """
    notices = [
        (label, sorted(set(notice.split())), MARKS.get(notice, ""), span(notice))
        for label, own in templates.items() for notice in own]
    known = sorted({word for _, words, _, _ in notices for word in words})
    length = STEP + max(within for *_, within in notices)
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(STEP))
    fewest = min(math.ceil(threshold * len(words)) for _, words, _, _ in notices)
    blocks = (
        docs.select(F.col(doc_id).alias("doc_id"), F.split(_words(text), " ").alias("words"))
        .select("doc_id", F.posexplode(F.transform(starts, lambda at: F.slice("words", at, length))).alias("block", "run"))
        .select("doc_id", "block", "run", F.array_intersect("run", F.lit(known)).alias("words"))
        .where(F.size("words") >= fewest)
    )
    # One count for each word of the templates, however large the corpus.
    counts = {r[0]: r[1] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = {word: i for i, word in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    rows = []
    for label, words, mark, within in notices:
        places = sorted(order[w] for w in words)
        needed = math.ceil(threshold * len(places))
        rows += [
            (label, words, mark, within, places, needed, i, place)
            for i, place in enumerate(places[:len(places) - needed + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        rows, "label string, notice array<string>, mark string, within int, places array<int>, needed int, "
              "notice_at int, place int")
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    first_places = sorted({r[-1] for r in rows})
    first_words = [w for w in known if order[w] in first_places]
    ranked = (
        blocks.where(F.arrays_overlap("words", F.lit(first_words)))
        .select("doc_id", "block", "run", F.array_sort(F.transform("words", lambda w: ranks[w])).alias("own"))
        .select("doc_id", "block", "run", "own", F.explode(F.array_intersect("own", F.lit(first_places))).alias("place"))
        .withColumn("own_at", F.array_position("own", F.col("place")) - 1)
    )
    # The templates are a fixed list, so they can go to every task. Of the words that a pair shares, the first
    # one stands for it, so each pair comes out once.
    pairs = ranked.join(F.broadcast(prefixes), "place").where(
        (F.size("own") >= F.col("needed"))
        & (F.least(F.size("own") - F.col("own_at"), F.size("places") - F.col("notice_at")) >= F.col("needed")))
    shared = F.array_intersect("own", "places")
    pairs = pairs.where((F.size(shared) >= F.col("needed")) & (F.array_min(shared) == F.col("place")))

    def matched(word: Column, at: Column) -> Column:
        """How many of the notice's words stand in the run that begins at ``word``, if it matches."""
        run = F.slice("run", at + 1, F.col("within"))
        found = F.size(F.array_intersect(run, F.col("notice")))
        marked = F.regexp_like(F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" ")), F.col("mark"))
        return F.when(F.array_contains("notice", word), F.when(found >= F.col("needed"), F.when(marked, found)))

    best = F.array_max(F.transform(F.slice("run", 1, STEP), matched))
    return pairs.select("doc_id", "block", "label", (best / F.size("notice")).alias("share")).where("share is not null")


def license_labels(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its phrases and the labels of phrases and notices.

    Columns: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``. The score is 1 for a
    phrase, else the best share of a notice's words in one run, else 0. Null and empty texts have no words and
    no labels. Rows under one id share the labels of all their notices; rows without an id do, too. An empty
    table gives no rows, and further columns of ``docs`` are not read.
    """
    notices = notice_blocks(docs, doc_id=doc_id, text=text).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    base = phrase_places(docs, doc_id, text)
    joined = base.join(notices, base["doc_id"].eqNullSafe(notices["_id"]), "left")
    noticed = F.coalesce("noticed", F.expr("array()").cast("array<string>"))
    comma = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", comma(F.col("base")).alias("base_labels"),
        comma(F.concat("base", noticed)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents of a data folder."""
    return license_labels(tables.read(spark, data_dir, "documents"))
