"""Text operators against plain-Python versions on small rows made up for the tests."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from transcripta.llm.languages import fit_languages, identify_languages
from transcripta.llm.licences import TEMPLATES, scan_licences
from transcripta.llm.mixing import mix_sources
from transcripta.llm.near_copies import near_copies
from transcripta.llm.packing import pack_documents, plan_sequences
from transcripta.llm.quality import score_quality
from transcripta.llm.repeated_passages import remove_repeated_passages
from transcripta.llm.search import search

LONG = " ".join(f"w{i}" for i in range(3000))
SAID = " ".join(f"v{i}" for i in range(60))
ROWS = [
    (1, SAID, "a", "en"), (2, SAID, "a", "en"), (3, SAID + " end", None, "en"), (4, None, "b", None), (5, "", "b", "fr"),
    (6, LONG, "b", "en"), (7, "start " + LONG, "a", None), (8, "one two", "a", "fr"), (9, "One, two!", "a", "fr"),
    (10, "123 456", None, "en"), (11, "x y " + " ".join(["again"] * 40), "b", "en"), (11, "x y " + " ".join(["again"] * 40), "b", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators use themselves.
    df = spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, lang string")
    return df.withColumn("score", F.lit("x")).withColumn("n_words", F.lit(0)).withColumn("copy", F.lit(0)).withColumn("label", F.lit(1))


def test_repeated_passages(docs):
    texts = {r[0]: re.findall("[^\x20\x09-\x0D]+", r[1] or "") for r in ROWS}
    least = {}
    for doc, words in texts.items():
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            least[key] = min(least.get(key, doc), doc)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    for doc, words in texts.items():
        gone = {i + j for i in range(len(words) - 12) if least[tuple(words[i:i + 13])] < doc for j in range(13)}
        assert got[doc] == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_near_copies(docs):
    def grams(text):
        words = re.findall("[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: grams(r[1]) for r in ROWS}
    links = Counter()
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert {d: r.n_links for d, r in got.items()} == {d: links[d] for d in sets}
    assert [got[d].class_id for d in (1, 2, 3, 4, 6, 7, 8, 9)] == [1, 1, 1, 4, 6, 6, 8, 8]


def test_packing_is_gapless_and_whole(docs):
    rows = pack_documents(docs).collect()
    places = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.length <= 2048
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.length == 1 for r in rows) == 2  # the null and the empty text


def test_plan_uses_each_length_once():
    histogram = {1: 7, 700: 10, 1348: 9, 2048: 3, 1024: 5}
    used = Counter()
    plan = plan_sequences(histogram)
    for times, filled in plan:
        assert sum(filled) <= 2048
        for length in filled:
            used[length] += times
    assert used == histogram and sum(times for times, _ in plan) == 15
    assert plan_sequences({}) == []


def test_mixing_meets_weights(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                  F.when(F.col("id") < 3000, "big").otherwise("small").alias("source"))
    mixed = mix_sources(df, {"big": 1, "small": 3})
    share = {r["source"]: r["n"] / 4000 for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert share["big"] == pytest.approx(0.25, abs=0.04) and share["small"] == pytest.approx(0.75, abs=0.08)
    assert sorted(mixed.collect()) == sorted(mix_sources(df, {"big": 1, "small": 3}).collect())


def test_licences(spark, docs):
    rows = [(i, f"before {t.text} after") for i, t in enumerate(TEMPLATES)] + [(90, "MIT license, mit License"), (91, None)]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(t.label in got[i].labels for i, t in enumerate(TEMPLATES))
    assert (got[90].n_names, got[90].first_word, got[90].last_word) == (2, 0, 2) and got[91].labels == []
    assert all(r.n_names == 0 for r in scan_licences(docs).collect())


def test_notices_do_not_depend_on_other_texts(spark):
    # Made-up wordings: an older one that shares only its mandatory phrase with the template, and one with a clause put in.
    older = ("Redistribution and use in source and binary forms are permitted provided that the above copyright notice and this "
             "paragraph are duplicated")
    longer = ("modification. Permission to use, copy, modify, and distribute this software for any purpose and in any place, be it "
              "at home, at school or at work, with or without fee is hereby granted")
    rows = [(1, older), (2, longer), (3, "redistribution in binary forms and use in source"), (4, f"{older} {older}")]
    others = [(10 + i, "with or without modification the following conditions are met for any purpose") for i in range(20)]
    for more in ([], others):
        found = scan_licences(spark.createDataFrame(rows + more, "doc_id int, text string")).where("doc_id < 10").collect()
        assert {r.doc_id: [n.label for n in r.notices] for r in found} == {1: ["bsd"], 2: ["isc"], 3: [], 4: ["bsd", "bsd"]}


def test_languages(docs):
    model = fit_languages(docs, least_count=1)
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert [got[d] for d in (4, 5, 10)] == ["und"] * 3 and got[9] == "fr" and got[7] == "en"


def test_every_language_is_learned(spark):
    # Made-up languages, each with an alphabet of its own; the first has nearly all rows.
    def text(i):
        return " ".join(chr(0x4E00 + 8 * i + k) * 3 for k in range(8))

    rows = [(i, text(i % 70), f"l{i % 70:02}") for i in range(210)] + [(i, text(0), "l00") for i in range(210, 3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs, most_rows=100)
    assert len(model.languages) == 70
    assert identify_languages(docs, model).where("lang_pred <> lang").count() == 0


def test_search_equals_scoring_everything(spark, docs):
    got = search(docs, docs.where("doc_id in (1, 4, 8)").withColumnRenamed("doc_id", "query_id")).collect()
    found = {q: [r.doc_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (1, 4, 8)}
    assert found == {1: [1, 2, 3], 4: [], 8: [8, 9]}


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    assert {r.score for r in score_quality(docs, none).collect()} == {None}
    both = spark.createDataFrame([(i, i % 2) for i in range(1, 12)], "doc_id bigint, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, both).collect())


def test_empty_tables(docs):
    none = docs.where("false")
    model = fit_languages(none)
    for df in (remove_repeated_passages(none), near_copies(none), pack_documents(none), mix_sources(none), scan_licences(none),
               identify_languages(none, model), search(none, none.withColumn("query_id", F.col("doc_id")))):
        assert df.collect() == []
