"""Operators that compare documents with a benchmark, against plain-Python versions on rows made up for the tests."""

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from transcripta.llm import importance
from transcripta.llm.decontamination import find_benchmark_passages
from transcripta.llm.importance import draw_like_target, rank_by_importance

COUNTED = " ".join(f"w{i}" for i in range(40))
ROWS = [
    (1, "a b c d"), (2, None), (3, ""), (4, "The the THE x y"), (5, " ".join(["again"] * 40)), (6, "one two three four five six seven x"),
    (7, "é ü one-two three, four five six seven eight nine ten eleven"), (8, COUNTED), (9, f"{COUNTED} and {COUNTED}"), (9, COUNTED),
    (10, " ".join(f"w{i} w{i + 1}" for i in range(3000))), (11, "w3 w4 w5 w6 w7 w8 w9 w10 w11 other w12 w13 w14 w15 w16 w17"),
    (None, COUNTED),
] + [(100 + i, f"{COUNTED} {'w5 w6 ' * i}") for i in range(60)]
ITEMS = [(10, "the"), (2, "again " * 12), (3, "Two three four five six seven"), (4, "one two three four five six seven eight nine ten eleven"),
         (5, None), (6, "?!"), (7, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16"), (8, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16"),
         (9, "w7 w8 w9 w10 w11 w12 w13 w14")]


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names that the operators use themselves, and several partitions.
    df = spark.createDataFrame(ROWS, "doc_id int, text string").repartition(5)
    return df.withColumn("row", F.lit(0)).withColumn("score", F.lit("x")).withColumn("found", F.lit(1)).withColumn("rank", F.lit(1))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id int, text string").withColumn("size", F.lit("x"))


@pytest.mark.parametrize("window", [10, 4])
def test_benchmark_passages(docs, items, window):
    windows = {}
    for item, text in ITEMS:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    want = []
    for doc, text in ROWS:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        want.append((doc, len(words), sorted(hit), sorted(found)))
    got = []
    for r in find_benchmark_passages(docs, items, window).collect():
        hit = sorted({i for span in r.spans for i in range(span.start, span.stop)})
        assert r.n_hit == len(hit)
        got.append((r.doc_id, r.n_words, hit, r["items"]))
    assert sorted(got, key=str) == sorted(want, key=str)


def literal_ranks(rows, targets, percent, least_words):
    def features(text):
        words = words_of(text)
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    own, wanted = [0] * 10000, [0] * 10000
    for counts, texts in ((own, [text for _, text in rows]), (wanted, targets)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(own) + 10000) / ((s + 1) * (sum(wanted) + 10000)))) for s, t in zip(own, wanted)]
    out = []
    for doc, text in rows:
        n_words, buckets = features(text)
        weight, score = sum(gains[b] for b in buckets), None
        if doc is not None:
            drawn = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        out.append([doc, n_words, len(buckets), weight, score, None])
    able = sorted((r for r in out if r[1] >= least_words and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(able[: percent * len(able) // 100], 1):
        r[5] = rank
    return out


@pytest.mark.parametrize("part", [1 << 20, 7])
def test_importance(docs, items, part, monkeypatch):
    monkeypatch.setattr(importance, "_PART", part)  # a small one cuts every text
    got = [list(r) for r in rank_by_importance(docs, items, percent=30, least_words=12).collect()]
    want = literal_ranks(ROWS, [text for _, text in ITEMS], 30, 12)
    assert sorted(got, key=str) == sorted(want, key=str)
    drawn = {r[0] for r in want if r[5]}
    kept = draw_like_target(docs, items, percent=30, least_words=12)
    assert {r.doc_id for r in kept.collect()} == drawn and kept.columns == docs.columns


def test_empty_tables(docs, items):
    none = docs.where("false")
    assert find_benchmark_passages(none, items).collect() == rank_by_importance(none, items).collect() == []
    assert {r.n_hit for r in find_benchmark_passages(docs, items.where("false")).collect()} == {0}
    assert len(rank_by_importance(docs, items.where("false")).collect()) == len(ROWS)
