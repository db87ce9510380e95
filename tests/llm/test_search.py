"""Search over several shards against BM25 scores of all documents, worked out one by one."""

import math
import random
import re
from collections import Counter

import pytest

from transcripta.llm import search as S


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARD", 150)
    monkeypatch.setattr(S, "BLOCK", 4)
    monkeypatch.setattr(S, "QUERIES", 20)
    rng = random.Random(3)
    names = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(rng.choices(names, [1 / (j + 1) for j in range(300)], k=rng.randint(1, 60))) for i in range(600)}
    texts |= {600: None, 601: "", 602: texts[5], 603: texts[5], 604: "W1 w1, w1!"}
    words = {i: re.findall("[a-z0-9]+", (t or "").lower()) for i, t in texts.items()}
    counts = {i: Counter(w) for i, w in words.items()}
    held = Counter(w for c in counts.values() for w in c)
    mean = sum(map(len, words.values())) / len(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    asked = [*range(0, 605, 15), 601, 602, 604]
    queries = docs.where(docs.doc_id.isin(asked)).withColumnRenamed("doc_id", "query_id")
    got = {}
    for r in sorted(S.search(docs, queries, k=7).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for q in asked:
        scores = {}
        for i, own in counts.items():
            scores[i] = sum(n * math.log1p((len(words) - held[w] + 0.5) / (held[w] + 0.5)) * own[w] * 2.2
                            / (own[w] + 1.2 * (0.25 + 0.75 * len(words[i]) / mean)) for w, n in counts[q].items() if w in own)
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-round(scores[i], 9), i))[:7]
        assert [i for i, _ in got.get(q, [])] == best
        assert [s for _, s in got.get(q, [])] == pytest.approx([scores[i] for i in best])


def test_indexes_and_queries_are_not_copied_for_each_other(spark, monkeypatch, capsys):
    monkeypatch.setattr(S, "SHARD", 20)
    monkeypatch.setattr(S, "QUERIES", 10)
    docs = spark.range(100).selectExpr("id doc_id", "concat('word', id % 7, ' w', id) text")
    S.search(docs, docs.withColumnRenamed("doc_id", "query_id"), k=3).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert len(shuffles) == 2  # the indexes once, and what was found; the queries not at all
    assert not any("block" in line for line in shuffles)
