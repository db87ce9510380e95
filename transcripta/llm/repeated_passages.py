"""Remove passages that already stand in an earlier document.

Every window of ``size`` consecutive words is compared with those of all other
documents.  Windows travel as super-k-mers: consecutive windows with the same
minimiser (the smallest hash among their three-word runs) are one packed
string, sent to the bucket of that minimiser.  Equal windows have equal
minimisers, so each bucket sorts its own windows and finds every repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from transcripta.llm.words import (NOT_SPACE, cut_words, hash_words, mix, row_windows, slices, text_bytes,
                                   window_hashes)
from transcripta.functions.tasks import ship_package

RUN = 3  # words of a minimiser
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
_PARTS = pa.schema([("bucket", pa.int32()), *_SPANS, ("heads", pa.binary()), ("packed", pa.binary())])
_OWN = ("n_words", "n_removed", "kept_text")


def _repeats(windows: np.ndarray, check: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also occur in a smaller document; equal windows agree in both hashes."""
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if (same & (check[order][1:] != check[order][:-1])).any():
        order = np.lexsort((check, windows))
        same = (windows[order][1:] == windows[order][:-1]) & (check[order][1:] == check[order][:-1])
    groups = np.flatnonzero(np.concatenate(([True], ~same)))
    least = np.repeat(np.minimum.reduceat(docs[order], groups), np.diff(np.append(groups, len(order))))
    out = np.empty(len(order), bool)
    out[order] = least < docs[order]
    return out


def _spans(docs: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the windows of ascending ``starts`` per document into spans of covered words."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + size) | (starts[1:] < starts[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(docs))[: len(first)] - 1
    return docs[first], starts[first], starts[last] + size


def _pack(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, 4 << 20):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(batch.column(1))
        begins, ends, first = cut_words(data, offsets, NOT_SPACE)
        at, rows = row_windows(first, size)
        if not len(at):
            continue
        words = hash_words(data, begins, ends)
        docs = ids[rows]
        # Within the batch only the smallest document that has a window needs to travel.
        gone = _repeats(window_hashes(words, size)[at], window_hashes(words, size, 2)[at], docs)
        if gone.any():
            doc, start, stop = _spans(docs[gone], (at - first[rows])[gone], size)
            n = len(doc)
            yield pa.record_batch([pa.array((mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)),
                                   pa.array(doc), pa.array(start), pa.array(stop), *[pa.nulls(n, pa.binary())] * 2],
                                  schema=_PARTS)
        at, rows, docs = at[~gone], rows[~gone], docs[~gone]
        if not len(at):
            continue
        least = window_hashes(words, RUN)
        span = 1
        while span < size - RUN + 1:  # the smallest of the runs in a window, by doubling
            step = min(span, size - RUN + 1 - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        least = least[at]
        new = np.ones(len(at), bool)
        new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (rows[1:] != rows[:-1])
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(at)) - 1
        bucket = (mix(least[head]) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        head, tail, bucket = head[order], tail[order], bucket[order]
        low, high = begins[at[head]].tolist(), ends[at[tail] + size - 1].tolist()
        raw = data.tobytes()
        doc, start = docs[head], (at - first[rows])[head]
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        heads, packed = [], []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            texts = [raw[x:y] for x, y in zip(low[a:b], high[a:b])]
            heads.append(_squeeze(np.concatenate(
                [np.diff(doc[a:b], prepend=0), start[a:b], np.fromiter(map(len, texts), np.int64, b - a)]).tobytes()))
            packed.append(_squeeze(b"".join(texts)))
        yield pa.record_batch([pa.array(bucket[cuts[:-1]]), *[pa.nulls(len(heads), pa.int64())] * 3,
                               pa.array(heads, pa.binary()), pa.array(packed, pa.binary())], schema=_PARTS)


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restore(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _bucket_spans(group: pa.Table, size: int) -> pa.Table:
    """The repeated windows of one bucket as spans; spans found before pass through."""
    known = group.filter(pc.is_valid(group["doc_id"])).select(_SPANS.names)
    sent = group.filter(pc.is_valid(group["packed"]))
    if not sent.num_rows:
        return known
    heads = [np.frombuffer(_restore(h), np.int64).reshape(3, -1) for h in sent["heads"].to_pylist()]
    docs = np.concatenate([np.cumsum(h[0]) for h in heads])
    starts, lengths = np.concatenate([h[1] for h in heads]), np.concatenate([h[2] for h in heads])
    data = np.frombuffer(b"".join(map(_restore, sent["packed"].to_pylist())), np.uint8)
    begins, ends, first = cut_words(data, np.concatenate(([0], np.cumsum(lengths))), NOT_SPACE)
    words = hash_words(data, begins, ends)
    at, rows = row_windows(first, size)
    gone = _repeats(window_hashes(words, size)[at], window_hashes(words, size, 2)[at], docs[rows])
    found = _spans(docs[rows][gone], (at - first[rows] + starts[rows])[gone], size)
    return pa.concat_tables([known, pa.table([pa.array(x) for x in found], schema=_SPANS)])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put word counts and the words kept in the place of the last column, spans; the text stands before it."""
    for batch in batches:
        counts, removed, kept = [], [], []
        texts, spans = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
        for text, cover in zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()):
            words = (text or b"").split()  # of bytes: splits at the six ASCII spaces only
            n = len(words)
            if cover:
                stay = np.ones(n, bool)
                for span in cover:
                    stay[span["start"] : span["stop"]] = False
                words = [words[i] for i in np.flatnonzero(stay).tolist()]
            counts.append(n)
            removed.append(n - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=[*batch.schema.names[:-1], *_OWN])


def remove_repeated_passages(docs: DataFrame, size: int = 13, buckets: int | None = None) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts in a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (integer) and ``text``.  Words are runs of anything
    but ASCII white space, compared unchanged; windows are judged on the input,
    not on what is left.  All input columns come back, with ``n_words``,
    ``n_removed`` and ``kept_text`` (kept words joined by one space); input
    columns of these names are replaced.  A null or empty text has no words, a
    text of fewer than ``size`` words loses none.  Rows that repeat a
    ``doc_id`` with the same text are treated alike and never lose words to
    each other; a row without ``doc_id`` keeps all its words.

    ``buckets`` (four for each shuffle partition unless given) bounds what one
    task holds: a bucket is read whole.  A passage that very many documents
    share is reduced to its smallest document in each input batch first.
    """
    ship_package()
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop(*_OWN)
    spans = (
        docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(lambda batches: _pack(batches, size, buckets),
                    "bucket int, doc_id bigint, start bigint, stop bigint, heads binary, packed binary")
        .groupBy("bucket").applyInArrow(lambda group: _bucket_spans(group, size), "doc_id bigint, start bigint, stop bigint")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))
    others = [c for c in docs.columns if c != "text"]
    both = docs.join(spans, "doc_id", "left").select(*others, "text", "_spans")
    schema = StructType([*(docs.schema[c] for c in [*others, "text"]), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return both.mapInArrow(_strip, schema)
