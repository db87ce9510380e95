"""Draw the documents that resemble a target corpus most, by hashed n-gram importance.

Each text is one UTF-8 string for Python's own fast byte functions: a table of
256 bytes lower-cases it and blanks separators, ``split`` gives the words, and
``crc32`` of a run of words continues from that of the run without its last
word.  Counters add up buckets, so only sums of a fixed number of buckets leave
a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch
from transcripta.llm.words import LOWER, WORD_BYTES, slices

BUCKETS = 10_000
LONGEST_RUN = 3
_CLEAN = bytes(LOWER[b] if WORD_BYTES[b] else 0x20 for b in range(256))
_PART = 1 << 20  # bytes of a text whose words are held at a time


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text; those of a long one in several lists."""
    at = 0
    while at < len(text):
        stop = text.find(b" ", at + _PART)
        stop = len(text) if stop < 0 else stop
        yield text[at:stop].split()
        at = stop


def _features(text: bytes) -> Iterator[list[int]]:
    """Checksums of all runs of one to three words joined by a space, a list for each length and part of the text."""
    before: list[list[int]] = [[] for _ in range(LONGEST_RUN - 1)]  # of the last run of each length, once there is one
    for words in _word_lists(text.translate(_CLEAN)):
        if not words:
            continue
        runs = list(map(crc32, words))
        yield runs
        spaced = [b" " + word for word in words]
        for shorter in before:
            seeds = shorter + runs[:-1]
            shorter[:] = runs[-1:] or shorter
            runs = list(map(crc32, spaced[len(spaced) - len(seeds):], seeds))
            yield runs


def _texts(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    for batch in slices(batches, text):
        yield batch, batch.column(text).cast(pa.large_binary()).to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many features of all texts of a task fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for _, texts in _texts(batches, 0):
        seen = Counter(chain.from_iterable(chain.from_iterable(_features(text) for text in texts if text)))
        sums = np.fromiter(seen.keys(), np.int64, len(seen)) % BUCKETS
        total += np.bincount(sums, np.fromiter(seen.values(), np.float64, len(seen)), BUCKETS).astype(np.int64)
    yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, texts in _texts(batches, 1):
        rows = []
        for text in texts:
            words = features = weight = 0
            for i, runs in enumerate(_features(text or b"")):
                words += len(runs) if i % LONGEST_RUN == 0 else 0
                features += len(runs)
                weight += int(gains[np.array(runs, np.int64) % BUCKETS].sum())
            rows.append((words, features, weight))
        yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in zip(*rows))],
                              names=["doc_id", "n_words", "n_features", "weight"])


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    counts = np.zeros(BUCKETS)
    for bucket, n in texts.select("text").mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """By how many thousandths (of a natural logarithm, rounded down) a feature of each bucket speaks for the target."""
    own, wanted = _bucket_counts(docs), _bucket_counts(target)
    all_own, all_wanted = float(own.sum()) + BUCKETS, float(wanted.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted)))
                     for s, t in zip(own.tolist(), wanted.tolist())], np.int64)


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                       seed: int = 42) -> DataFrame:
    """Weigh each document by how much its n-grams resemble ``target``, and draw ``percent`` of them.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``target`` has ``text``;
    other columns are ignored.  Words are runs of ASCII letters, digits and all
    characters beyond ASCII, with A-Z lower-cased; features are all runs of one
    to three words.  A document's ``weight`` is the sum of its features' gains.
    Its ``score`` adds Gumbel noise that depends on ``seed`` and ``doc_id``
    alone: the highest scores are then a draw without replacement in proportion
    to the exponential of the weights.

    Returned per row of ``docs``: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (1 for the highest score, ties to the
    smaller ``doc_id``; null if not drawn).  Of all documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, rounded down.  A
    null or empty text has no features and weight 0.  A row without ``doc_id``
    has no score and is never drawn, nor counted.  Repeated rows count each.

    Ranks come from one sort by ranges of the narrow result, so no task sees
    all scores.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "importance")
    gains = spark.sparkContext.broadcast(bucket_gains(docs, target))
    weighed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _weigh(batches, gains.value), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id")]
    # The place of a row: its partition in the high bits, its number there in the low 33.
    placed = scratch.keep(
        scratch.keep(weighed).withColumn("score", F.col("weight") + noise)
        .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part).agg(F.count("*"), F.count_if("eligible")).collect())
    before, at = [], 0
    for number, n, _ in sizes:
        before.append((number, at))
        at += n
    most = sum(eligible for _, _, eligible in sizes) * percent // 100
    starts = F.broadcast(spark.createDataFrame(before, "part bigint, before bigint"))  # a row for each partition
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("part", part).join(starts, "part")
            .select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= most, rank).alias("rank")))


def draw_like_target(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The drawn documents themselves, with all their columns; settings as for :func:`rank_by_importance`.

    Rows that repeat a drawn ``doc_id`` come along.
    """
    drawn = rank_by_importance(docs, target, **settings).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
