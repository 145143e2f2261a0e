"""Language identification: held-out accuracy on languages made up for the test."""

import random

from loglens.llm import language

#: Syllables of invented languages; the first two and the last two are close relatives.
SYLLABLES = {
    "en": "the ing and er th wh ou st ly tion", "de": "der und ch sch ung ein th er ge st",
    "fr": "le de eau tion que re eux ai on la", "es": "el de ción que os ar la do ll on",
}


def texts(lang, n, seed):
    pick, parts = random.Random(seed), SYLLABLES[lang].split()
    word = lambda: "".join(pick.choices(parts, k=pick.randint(1, 3)))
    return [" ".join(word() for _ in range(pick.randint(5, 80))).capitalize() + "." for _ in range(n)]


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(lang, t) for lang in SYLLABLES for t in texts(lang, 80, lang)]
    train = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_identifier(train)
    assert set(model.languages) == {"germanic", "romance"}
    asked = [(lang, t) for lang in SYLLABLES for t in texts(lang, 50, lang + "held out")]
    odd = [(None, None), (None, ""), (None, "123 %%"), (None, None)]
    docs = spark.createDataFrame([(i, t, "own") for i, (_, t) in enumerate(asked + odd)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, (lang, _) in enumerate(asked)) >= 0.97 * len(asked)
    assert all((found[len(asked) + i].lang_pred, found[len(asked) + i].score) == ("und", 0.0) for i in range(4))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(docs.limit(0), model).count() == 0


def test_one_language_or_none(spark):
    train = spark.createDataFrame([(1, "some text", "xx")], "doc_id long, text string, lang string")
    assert language.fit_identifier(train).predict("words") == ("xx", 1.0)
    assert language.fit_identifier(train.limit(0)).predict("words") == ("und", 0.0)
