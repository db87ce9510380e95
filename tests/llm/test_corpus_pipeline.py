"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string"


def test_texts_in_no_known_language_go(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(5)] + [(i, "le chat et le chien", "fr") for i in range(5, 10)]
    rows += [(10, "the dog and the cat", None), (11, "кошка и собака", None), (12, "кошка и собака", "en"), (13, "猫と犬", "ja"),
             (14, "12 34", "en"), (15, None, "en")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert got == {**{i: "en" for i in range(5)}, **{i: "fr" for i in range(5, 10)}, 10: "en", 13: "ja"}


def test_repeated_rows_stay_once(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "en"), (1, text, "en"), (2, text, "en"), (3, "other words", "en"), (3, "other words", "en"), (4, None, "en"),
            (None, "no number", "en"), (None, "no number", "en")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = [r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=lambda i: i or 0) == [None, None, 1, 3, 4]
