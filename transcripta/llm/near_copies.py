"""Documents whose sets of word n-grams are alike (Jaccard similarity), by MinHash banding.

Documents with equal n-gram sets are first reduced to one, so copies cost
nothing later.  Banded MinHash signatures bring together what may be alike:
documents meeting in a band form a candidate group.  A group's full texts then
travel once, and all its pairs are verified on their whole n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.components import connected_components
from transcripta.llm.scratch import Scratch
from transcripta.llm.words import (LOWER, WORD_BYTES, cut_words, hash_words, mix, row_windows, slices, text_bytes,
                                   window_hashes)

BLOCK = 1500  # documents compared with each other in one task
_COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows) meeting ``recall`` at ``similarity`` with the fewest chance meetings.

    A pair of similarity s meets in some band with probability
    1 - (1 - s**rows)**bands; more rows keep unlike documents apart, and need
    more bands for the same recall.
    """
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        hit = similarity**rows
        bands = 1 if hit >= recall else int(np.ceil(np.log1p(-recall) / np.log1p(-hit)))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _gram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, end to end and ascending in a row, and where each row starts.

    A text of fewer than ``size`` words has one n-gram: all its words.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = cut_words(data, offsets, WORD_BYTES)
    words = hash_words(data, starts, ends)
    at, rows = row_windows(first, size)
    grams = window_hashes(words, size)[at]
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([window_hashes(words[first[r] : first[r + 1]], int(counts[r]), 3)[0] for r in short], np.uint64)
        grams, rows = np.concatenate([grams, whole]), np.concatenate([rows, short])
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    keys = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for batch in slices(batches, 1, 4 << 20):
        grams, first = _gram_sets(batch.column(1), size)
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            continue
        at = first[full]
        small = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.empty((len(full), bands * rows), np.uint64)
        scratch = np.empty_like(small)
        for k, key in enumerate(keys.tolist()):
            np.bitwise_xor(small, np.uint32(key & 0xFFFFFFFF), out=scratch)
            np.multiply(scratch, np.uint32(key >> 32 | 1), out=scratch)
            least[:, k] = np.minimum.reduceat(scratch, at)
        held = np.zeros((len(full), bands), np.uint64)
        for i in range(rows):
            held = mix(held * np.uint64(3) + least[:, i::rows][:, :bands])
        held = mix(held + np.arange(bands, dtype=np.uint64))  # a band meets itself only
        set_key = np.stack([np.add.reduceat(mix(grams ^ np.uint64(s)), at) for s in (11, 12)], 1)
        yield pa.record_batch(
            [batch.column(0).take(pa.array(full)),
             pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(full), [None, pa.py_buffer(set_key.tobytes())])
             .cast(pa.binary()),
             pa.array(np.diff(first)[full].astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, held.size + 1, bands, dtype=np.int32)),
                                      pa.array(held.view(np.int64).ravel()))],
            names=["doc_id", "set_key", "n_grams", "bands"])


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set in ``a`` with each in ``b``."""
    if len(a) == len(b) == 1:
        return np.array([[len(np.intersect1d(a[0], b[0], assume_unique=True))]], float)
    members, sets = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in a + b]), np.concatenate(a + b)
    _, column, counts = np.unique(sets, return_inverse=True, return_counts=True)
    members, column = members[counts[column] > 1], column[counts[column] > 1]
    order = np.argsort(column, kind="stable")
    members, column = members[order], column[order]
    out = np.zeros((len(a), len(b)))
    low = 0
    while low < len(column):
        high = int(np.searchsorted(column, column[low] + _COLUMNS))
        block = np.zeros((len(a) + len(b), int(column[high - 1] - column[low]) + 1), np.float32)
        block[members[low:high], column[low:high] - column[low]] = 1
        out += block[: len(a)] @ block[len(a) :].T
        low = high
    return out


def _verify(group: pa.Table, size: int, similarity: float) -> pa.Table:
    """Links found between two blocks of a candidate group (or inside one), and a forest that spans them."""
    _, once = np.unique(np.stack([group["doc_id"].to_numpy(), group["side"].to_numpy()]), axis=1, return_index=True)
    group = group.take(pa.array(once))  # repeated rows
    ids, copies = group["doc_id"].to_numpy(), group["copies"].to_numpy()
    left = group["side"].to_numpy() == 0
    inside = bool(left.all())
    grams, first = _gram_sets(pa.concat_arrays(group["text"].chunks), size)
    sets = [grams[a:b] for a, b in zip(first[:-1], first[1:])]
    a = np.flatnonzero(left)
    b = a if inside else np.flatnonzero(~left)
    sizes = np.diff(first)
    both = _common([sets[i] for i in a], [sets[i] for i in b])
    alike = both >= similarity * (sizes[a][:, None] + sizes[b][None, :] - both) - 1e-9
    if inside:
        np.fill_diagonal(alike, False)
    links = np.zeros(len(ids), np.int64)
    links[a] += alike @ copies[b]
    if not inside:
        links[b] += alike.T @ copies[a]
    # The smallest id spreads along links until nothing changes.
    root = ids.copy()
    while len(a) and len(b):
        near = np.where(alike, root[b][None, :], np.iinfo(np.int64).max).min(1)
        new = root.copy()
        new[a] = np.minimum(new[a], near)
        new[b] = np.minimum(new[b], np.where(alike, new[a][:, None], np.iinfo(np.int64).max).min(0))
        if (new == root).all():
            break
        root = new
    return pa.table({"doc_id": ids, "root": root, "links": links})


def near_copies(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """One row per document: its class of near copies and how many documents it is linked with.

    ``docs`` has a unique integer ``doc_id`` and ``text``; other columns are
    ignored.  Words are runs of ASCII letters and digits and all characters
    beyond ASCII, with A-Z in lower case.  Two documents are linked if the
    Jaccard similarity of their sets of ``size``-word n-grams is at least
    ``similarity``; texts of fewer words have one n-gram, the whole text.
    Returned are ``doc_id``, ``copy_of`` (smallest document with the same
    n-grams), ``class_id`` (smallest document reachable by links) and
    ``n_links``.  A text without words (null, empty) links with nothing and is
    its own class.  Repeated rows of one document count once; rows without
    ``doc_id`` are left out.

    A pair at the threshold is missed with probability 1 - ``recall``; no pair
    below it is ever linked.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    bands, rows = choose_bands(similarity, recall)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    signed = scratch.keep(docs.mapInArrow(
        lambda batches: _signatures(batches, size, bands, rows),
        "doc_id bigint, set_key binary, n_grams bigint, bands array<bigint>"))
    sets = scratch.keep(signed.groupBy("set_key").agg(
        F.min("doc_id").alias("copy_of"), F.count_distinct("doc_id").alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")))
    meets = sets.select("copy_of", F.explode("bands").alias("band"))
    shared = (meets.groupBy("band").agg(F.min("copy_of").alias("least"), F.max("copy_of").alias("most"))
              .where("least < most").select("band", "least"))
    groups = connected_components(
        meets.join(shared, "band").select(F.col("copy_of").alias("a"), F.col("least").alias("b")), scratch)
    found = scratch.keep(_links(docs, sets, groups, size, similarity))
    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links")).withColumnRenamed("doc_id", "copy_of")
    known = (sets.select("set_key", "copy_of", "copies").join(links, "copy_of", "left")
             .join(classes.withColumnRenamed("node", "copy_of"), "copy_of", "left"))
    return (
        docs.select("doc_id").distinct()
        .join(signed.select("doc_id", "set_key").dropDuplicates(["doc_id"]), "doc_id", "left")
        .join(known, "set_key", "left")
        .select("doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of"),
                F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))


def _links(docs: DataFrame, sets: DataFrame, groups: DataFrame, size: int, similarity: float) -> DataFrame:
    """Verify all pairs within each candidate group, large groups as pairs of blocks in separate tasks."""
    members = groups.withColumnRenamed("node", "copy_of").join(sets.select("copy_of", "copies"), "copy_of")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("copy_of"), "blocks"))
    tasks = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    texts = docs.withColumnRenamed("doc_id", "copy_of")
    return (
        texts.join(tasks, "copy_of")
        .select(F.col("copy_of").alias("doc_id"), "copies", "text", "component",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                (F.col("block") > F.col("other")).cast("int").alias("side"))
        .groupBy("component", "low", "high")
        .applyInArrow(lambda group: _verify(group, size, similarity), "doc_id bigint, root bigint, links bigint"))
