"""Score the quality of documents with two classifiers that teach each other.

One sees the words of a text, the other its page: source, language, length and
layout.  What one is sure of becomes a label for the other, over some rounds.
Both are naive Bayes models: their counts add up over tasks and have a fixed
size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch
from transcripta.llm.words import NOT_SPACE, byte_class, cut_words, hash_words, mix, slices, text_bytes

SIZE = 1 << 16  # features of a view
VIEWS = ("words", "page")
_BINS = 400
_FEATURES = "doc_id bigint, words binary, page binary"
#: Kinds of bytes whose share of a text is a layout feature.
_KINDS = {
    "capitals": byte_class(range(0x41, 0x5B)), "digits": byte_class(range(0x30, 0x3A)), "spaces": byte_class(b" "),
    "lines": byte_class(b"\n"), "stops": byte_class(b".,;:"), "calls": byte_class(b"!?"), "marks": byte_class(b"#$%&*|<>{}[]=_~@\\/"),
    "beyond": byte_class(range(0x80, 0x100)),
}


def _level(x: np.ndarray) -> np.ndarray:
    """Steps of a factor of about 1.4, so that small shares are told apart."""
    return np.round(2 * np.log2(x + 1e-4)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        data, offsets = text_bytes(batch.column(1))
        begins, ends, first = cut_words(data, offsets, NOT_SPACE)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(first))
        held = np.unique(rows * SIZE + (hash_words(data, begins, ends) % np.uint64(SIZE)).astype(np.int64))
        cuts = np.searchsorted(held, np.arange(batch.num_rows + 1) * SIZE) * 2
        words = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(cuts.astype(np.int32)),
                                                                    pa.py_buffer((held % SIZE).astype(np.uint16))])
        size, count = np.diff(offsets), np.maximum(np.diff(first), 1)
        distinct = np.diff(cuts) / 2
        figures = [_level(size), _level(size / count), _level(distinct / count)]
        for table in _KINDS.values():
            sums = np.concatenate(([0], np.cumsum(table[data])))
            figures.append(_level((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)))
        for column in batch.columns[2:]:
            name, cuts = text_bytes(column)
            figures.append(hash_words(name, cuts[:-1], cuts[1:]).astype(np.int64))
        page = np.stack([mix(f.astype(np.uint64) * np.uint64(64) + np.uint64(i)) % np.uint64(SIZE)
                         for i, f in enumerate(figures)], 1).astype(np.uint16)
        yield pa.record_batch([batch.column(0), words, pa.array([p.tobytes() for p in page], pa.binary())],
                              names=["doc_id", *VIEWS])


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(np.uint16), (offsets - offsets[0]) // 2


class View:
    """Feature counts of bad and good documents, and what they say of a document."""

    def __init__(self, counts: np.ndarray):
        share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * SIZE)
        self.odds = np.log(share[1] / share[0]).astype(np.float32)
        self.slope, self.shift = 1.0, 0.0

    def raw(self, column: pa.Array) -> np.ndarray:
        """Mean log odds of the features, so that long texts aren't surer than short ones."""
        ids, first = _ids(column)
        sums = np.concatenate(([0], np.cumsum(self.odds[ids], dtype=np.float64)))
        return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)

    def calibrate(self, scores: np.ndarray, bad: np.ndarray, good: np.ndarray) -> None:
        """Logistic regression of the label on the score, from counts of labels by score."""
        middle = np.average(scores, weights=bad + good)
        spread = max(1e-6, float(np.sqrt(np.average((scores - middle) ** 2, weights=bad + good))))
        x, n, w = np.stack([(scores - middle) / spread, np.ones(len(scores))], 1), bad + good, np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            change = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (good - n * p) - 0.01 * w)
            w += np.clip(change, -2, 2)
        self.slope, self.shift = w[0] / spread, w[1] - w[0] * middle / spread

    def logit(self, column: pa.Array) -> np.ndarray:
        return np.clip(self.slope * self.raw(column) + self.shift, -20, 20)


def _count(rows: DataFrame, teach: dict[str, View] | None, sure: float) -> dict[str, np.ndarray]:
    """Features of each view by label; with ``teach``, by the labels the other view is ``sure`` of."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 2, SIZE))
        for batch in batches:
            columns = batch.columns[:2]
            for view in range(2):
                if teach is None:
                    label = batch.column(2).to_numpy()
                else:
                    logit = teach[VIEWS[1 - view]].logit(columns[1 - view])
                    label = np.where(np.abs(logit) >= np.log(sure / (1 - sure)), logit > 0, -1)
                ids, first = _ids(columns[view])
                each = np.repeat(label, np.diff(first))
                for value in range(2):
                    found[view, value] += np.bincount(ids[each == value], minlength=SIZE)
        view, value, feature = np.nonzero(found)
        yield pa.record_batch([pa.array(view * 2 + value), pa.array(feature), pa.array(found[view, value, feature])],
                              names=["kind", "feature", "n"])

    sums = (rows.mapInArrow(count, "kind bigint, feature bigint, n double")
            .groupBy("kind", "feature").agg(F.sum("n").alias("n"))).toArrow()
    out = np.zeros((4, SIZE))
    out[sums["kind"].to_numpy(), sums["feature"].to_numpy()] = sums["n"].to_numpy()
    return {name: out[2 * i : 2 * i + 2] for i, name in enumerate(VIEWS)}


def _calibrate(rows: DataFrame, views: dict[str, View]) -> None:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(2)
            for i, name in enumerate(VIEWS):
                at = np.round(np.clip(views[name].raw(batch.column(i)), -10, 10) * (_BINS / 10)).astype(np.int64)
                yield pa.record_batch([pa.array(np.full(len(at), i)), pa.array(at), label], names=["view", "bin", "label"])

    sums = (rows.mapInArrow(score, "view bigint, bin bigint, label int")
            .groupBy("view", "bin").agg(F.sum(1 - F.col("label")).alias("bad"), F.sum("label").alias("good"))).toArrow()
    for i, name in enumerate(VIEWS):
        own = sums.filter(pc.equal(sums["view"], i))
        if own.num_rows:
            views[name].calibrate(own["bin"].to_numpy() * (10 / _BINS), own["bad"].to_numpy().astype(float),
                                  own["good"].to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 0.97) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality), ``words_score``, ``page_score`` and ``keep`` of every document.

    ``docs`` has an integer ``doc_id``, ``text``, ``source`` and ``lang``;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no
    label, and 1 wins where labels differ).  Four fifths of the labels, by a
    hash of ``doc_id``, are counted and the rest calibrate the scores.  In each
    of ``rounds`` both views label all documents without a label; where one is
    ``sure``, it counts for the other.  ``keep`` is a ``score`` of 0.5 or more.

    Null and empty texts are judged by their page.  Without labels of both
    kinds there is nothing to learn: all scores are the share of good labels,
    or null without any.  Repeated rows are scored alike.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max("quality").cast("int").alias("label"))
    rows = scratch.keep(
        docs.select(F.col("doc_id").cast("bigint"), "text", F.col("source").cast("string"), F.col("lang").cast("string"))
        .mapInArrow(_features, _FEATURES).join(known.hint("merge"), "doc_id", "left")  # labels grow with the corpus
        .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5))))
    kinds = {r["label"]: r["n"] for r in rows.where("label is not null").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(kinds) < 2:
        share = F.lit(float(next(iter(kinds))) if kinds else None).cast("double")
        return rows.select("doc_id", share.alias("score"), share.alias("words_score"), share.alias("page_score"),
                           (share >= 0.5).alias("keep"))
    columns = [*VIEWS, "label"]
    held, rest = rows.where("label is not null and fold = 0").select(columns), rows.where("label is null").select(columns)
    taught = _count(rows.where("label is not null and fold > 0").select(columns), None, sure)
    views = {name: View(taught[name]) for name in VIEWS}
    _calibrate(held, views)
    for _ in range(rounds):
        more = _count(rest, views, sure)
        views = {name: View(taught[name] + more[name]) for name in VIEWS}
        _calibrate(held, views)
    prior = np.log(kinds[1] / kinds[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, page = (views[name].logit(batch.column(i + 1)) for i, name in enumerate(VIEWS))
            chances = [1 / (1 + np.exp(-x)) for x in (words + page - prior, words, page)]
            yield pa.record_batch([batch.column(0), *map(pa.array, chances), pa.array(chances[0] >= 0.5)],
                                  names=["doc_id", "score", "words_score", "page_score", "keep"])

    return rows.select("doc_id", *VIEWS).mapInArrow(
        score, "doc_id bigint, score double, words_score double, page_score double, keep boolean")
