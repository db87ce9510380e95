"""Find passages of benchmark items in training documents by winnowing.

A window is a number of consecutive words of an item; a shorter item is one
window as a whole.  Of the short runs of words in every window only the one
with the smallest hash is kept as a fingerprint.  Equal windows keep the same
run, so a document that holds a window of an item always shares a fingerprint
with it.  Where fingerprints meet, the hit is extended word by word to both
sides, and it counts if it is as long as a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch
from transcripta.llm.words import (LOWER, WORD_BYTES, cut_words, hash_words, ragged, row_windows, slices, text_bytes,
                                   window_hashes)

WINDOW = 10
RUN = 6  # words of a fingerprint
_SLOT_BITS = 26  # the filter of known fingerprints takes 8 MB at most, however many there are
_PAGE = 1 << 15  # bits in one of Spark's bitmaps


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the number of each text's first word (one more than texts)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    begins, ends, first = cut_words(data, offsets, WORD_BYTES)
    return hash_words(data, begins, ends), first


def _winnow(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs that are smallest in a window of ``size`` words inside one text."""
    at, _ = row_windows(first, size)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    run = min(size, RUN)
    hashes = window_hashes(words, run, size)
    n = len(words) - size + 1
    whole = np.zeros(n, bool)
    whole[at] = True
    least = hashes[:n].copy()
    for i in range(1, size - run + 1):
        np.minimum(least, hashes[i : i + n], out=least)
    kept = np.zeros(len(hashes), bool)
    for i in range(size - run + 1):
        kept[i : i + n] |= whole & (hashes[i : i + n] == least)
    at = np.flatnonzero(kept)
    return at, hashes[at]


def _around(words: np.ndarray, first: np.ndarray, rows: np.ndarray, at: np.ndarray, size: int, reach: int,
            outside: int) -> np.ndarray:
    """A second hash of each run, then ``reach`` words before it, nearest first, and after it.

    Places beyond the text, or beyond what a window of ``size`` words reaches, hold ``outside``.
    """
    run = min(size, RUN)
    out = np.full((len(at), 1 + 2 * reach), outside, np.uint64)
    out[:, 0] = window_hashes(words, run, size + (1 << 20))[at]
    for i in range(size - run):
        for column, place in ((1 + i, at - 1 - i), (1 + reach + i, at + run + i)):
            inside = np.flatnonzero((place >= first[rows]) & (place < first[rows + 1]))
            out[inside, column] = words[place[inside]]
    return out


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1],
                                    pa.array(values.reshape(-1).view(np.int64)))


def _item_prints(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        words, first = _words(batch.column(1))
        sizes = np.minimum(np.diff(first), window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            at, prints = _winnow(words, first, size)
            rows = np.searchsorted(first, at, "right") - 1
            own = sizes[rows] == size  # longer items have longer windows
            at, prints, rows = at[own], prints[own], rows[own]
            around = _around(words, first, rows, at, size, max(0, window - RUN), 1)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(np.full(len(at), size, np.int32)),
                                   pa.array(prints.view(np.int64)), _lists(around)], names=["item_id", "size", "print", "around"])


def _known_in_documents(batches: Iterator[pa.RecordBatch], sizes: list[int], window: int,
                        known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of words and those of its fingerprints that may be an item's."""
    row = TaskContext.get().partitionId() << 33
    for batch in slices(batches, 1, 4 << 20):
        words, first = _words(batch.column(1))
        parts = []
        for size in sizes:
            at, prints = _winnow(words, first, size)
            slot = prints >> np.uint64(64 - _SLOT_BITS)
            maybe = known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0
            at, prints = at[maybe], prints[maybe]
            rows = np.searchsorted(first, at, "right") - 1
            parts.append((rows, at - first[rows], np.full(len(at), min(size, RUN)), prints.view(np.int64),
                          _around(words, first, rows, at, size, max(0, window - RUN), 0)))
        rows, start, run, prints, around = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(rows, kind="stable")
        found = pa.StructArray.from_arrays([pa.array(prints[order]), pa.array(start[order]), pa.array(run[order]),
                                            _lists(around[order])], names=["print", "start", "run", "around"])
        ends = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.record_batch([batch.column(0), pa.array(np.diff(first)), pa.array(row + np.arange(batch.num_rows)),
                               pa.ListArray.from_arrays(ends, found)], names=["doc_id", "n_words", "row", "found"])
        row += batch.num_rows


def _equal_words(reach: int, before: int) -> Column:
    """How many words equal each other one after the other, from position ``before`` of both lists on."""
    n = F.lit(0)
    for i in reversed(range(before, before + reach)):
        n = F.when(F.get("around", F.lit(i)) == F.get("item_around", F.lit(i)), n + 1).otherwise(0)
    return n


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document stand in passages of ``window`` or more words that a benchmark item has too.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``benchmark`` has
    ``item_id`` (any type) and ``text``; other columns are ignored.  Words are
    runs of ASCII letters, digits and all characters beyond ASCII, with A-Z
    lower-cased.  An item of fewer words is looked for as a whole; one without
    words, or with a null text, is nowhere.

    Returned per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words in
    such passages, each counted once), ``spans`` (start and stop of the
    passages found, counted in words from 0, in order; they may overlap) and
    ``items`` (the distinct ids of their items as strings, sorted).  A null
    text has no words.  Rows that repeat a ``doc_id`` are judged each by its
    own text.  An item without ``item_id`` marks words but is not listed.

    Texts that many documents share meet the benchmark once: distinct
    fingerprints with the words around them are joined first.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark-passages")
    reach = max(0, window - RUN)
    prints = scratch.keep(
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(lambda batches: _item_prints(batches, window), "item_id string, size int, print bigint, around array<bigint>"))
    sizes = sorted(r["size"] for r in prints.select("size").distinct().collect())
    slot = F.shiftrightunsigned("print", 64 - _SLOT_BITS) + 1
    known = np.zeros(1 << _SLOT_BITS - 3, np.uint8)
    for page, bits in prints.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        known[(page - 1) * _PAGE // 8 : page * _PAGE // 8] = np.frombuffer(bits, np.uint8)
    filled = spark.sparkContext.broadcast(known)
    marked = scratch.keep(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(lambda batches: _known_in_documents(batches, sizes or [window], window, filled.value),
                    "doc_id bigint, n_words bigint, row bigint, "
                    "found array<struct<print: bigint, start: bigint, run: bigint, around: array<bigint>>>"))

    found = marked.select("row", F.inline("found"))
    before, after = _equal_words(reach, 1), _equal_words(reach, 1 + reach)
    met = (found.select("print", "run", "around").distinct()
           .join(prints.select("print", "size", F.col("around").alias("item_around")).distinct(), "print")
           .where(F.get("around", F.lit(0)) == F.get("item_around", F.lit(0)))
           .withColumns({"before": before, "after": after})
           .where(F.col("before") + F.col("run") + F.col("after") >= F.col("size")))
    met = scratch.keep(met.select("print", "around", "item_around", "before", "after"))
    # All passages around one fingerprint share its words, so the longest reach to each side covers them.
    spans = (found.join(met.groupBy("print", "around").agg(F.max("before").alias("before"), F.max("after").alias("after")),
                        ["print", "around"])
             .select("row", (F.col("start") - F.col("before")).alias("start"),
                     (F.col("start") + F.col("run") + F.col("after")).alias("stop"))
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    whose = (met.join(prints.select("print", F.col("around").alias("item_around"), "item_id"), ["print", "item_around"])
             .select("print", "around", "item_id").distinct())
    items = (found.select("row", "print", "around").distinct().join(whose, ["print", "around"])
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("stop")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], so_far["stop"]))).alias("n"),
            F.greatest(so_far["stop"], span["stop"]).alias("stop")))["n"]
    return (marked.select("doc_id", "n_words", "row").join(spans.join(items, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start: bigint, stop: bigint>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
