"""Exact BM25 search with an inverted index of each shard and block-max pruning."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch
from transcripta.llm.words import LOWER, WORD_BYTES, cut_words, hash_words, ragged, slices, text_bytes

SHARD = 6_000  # documents of one index, on average; what a task holds in memory grows with it
BLOCK = 64  # documents that share an upper bound
_FIRST = 4  # blocks opened to find a score that others must reach
_AT_ONCE = 64  # blocks opened together after that, which bounds what a long query holds in memory
QUERIES = 2_000  # queries of one task
_TERMS = "doc_id bigint, length bigint, terms binary"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words (hashes, ascending) and then how often it has them."""
    for batch in slices(batches, 1):
        data, offsets = text_bytes(batch.column(1))
        data = LOWER[data]
        begins, ends, first = cut_words(data, offsets, WORD_BYTES)
        words = hash_words(data, begins, ends)
        rows = [np.unique(words[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        yield pa.record_batch([batch.column(0), pa.array(np.diff(first).astype(np.int64)),
                               pa.array([w.tobytes() + n.astype(np.uint32).tobytes() for w, n in rows], pa.binary())],
                              names=["doc_id", "length", "terms"])


def _read(terms: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(terms) // 12
    return np.frombuffer(terms, np.uint64, n), np.frombuffer(terms, np.uint32, n, 8 * n)


class ShardIndex:
    """Postings by word, in blocks of documents, each with the largest weight in it."""

    @staticmethod
    def pack(ids: np.ndarray, lengths: np.ndarray, terms: list[bytes]) -> bytes:
        """The postings of a shard in few bytes: sorted by word, with counts in place of weights."""
        order = np.lexsort((ids, lengths))  # texts of like length have like weights
        rows = [_read(terms[i]) for i in order.tolist()]
        docs = np.repeat(np.arange(len(rows), dtype=np.int32), [len(w) for w, _ in rows])
        words, counts = np.concatenate([w for w, _ in rows]), np.concatenate([n for _, n in rows])
        by_word = np.argsort(words, kind="stable")
        words, each = np.unique(words, return_counts=True)
        packed = pickle.dumps((ids[order], lengths[order], words, each, docs[by_word], counts[by_word]))
        return len(packed).to_bytes(8, "little") + pa.compress(packed, "zstd", asbytes=True)

    def __init__(self, packed: bytes, mean_length: float, k1: float, b: float):
        self.ids, lengths, self.words, each, self.docs, counts = pickle.loads(
            pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8], "little"), "zstd"))
        damp = k1 * (1 - b + b * lengths / mean_length)
        self.weights = damp[self.docs]
        self.weights += counts
        np.divide(counts, self.weights, out=self.weights)
        self.weights *= k1 + 1
        block = self.docs // BLOCK
        begins = np.cumsum(each) - each
        new = np.zeros(len(block), bool)
        new[begins] = True
        new[1:] |= block[1:] != block[:-1]
        self.starts = np.flatnonzero(new)
        self.counts = np.diff(np.append(self.starts, len(block)))
        self.blocks = block[self.starts]
        self.most = np.maximum.reduceat(self.weights, self.starts) if len(block) else np.zeros(0)
        self.first = np.append(np.searchsorted(self.starts, begins), len(self.starts))

    def top(self, words: np.ndarray, worth: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents (of equal ones the smallest ids) and their scores.

        Blocks are opened in order of their upper bounds, until no bound left
        reaches the k-th best score.
        """
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        at, worth = at[held], worth[held]
        lists = self.first[at + 1] - self.first[at]
        entry, worth = ragged(self.first[at], lists), np.repeat(worth, lists)
        blocks = self.blocks[entry]
        bound = np.bincount(blocks, worth * self.most[entry], -(-len(self.ids) // BLOCK))
        ids, scores, done = np.zeros(0, np.int64), np.zeros(0), np.zeros(len(bound), bool)
        while True:
            least = scores[k - 1] if len(scores) >= k else 0.0
            left = np.flatnonzero(~done & (bound > 0) & (bound >= least * (1 - 1e-9)))
            if not len(left):
                return ids, scores
            chosen = np.zeros(len(bound), bool)
            chosen[left[np.argsort(-bound[left])[: _AT_ONCE if done.any() else _FIRST]]] = True
            opened = np.flatnonzero(chosen[blocks])
            counts = self.counts[entry[opened]]
            posting = ragged(self.starts[entry[opened]], counts)
            found = np.bincount(self.docs[posting], np.repeat(worth[opened], counts) * self.weights[posting], len(self.ids))
            docs = np.flatnonzero((found > 0) & (found >= least))
            ids, scores = np.concatenate([ids, self.ids[docs]]), np.concatenate([scores, found[docs]])
            if len(scores) > k:
                able = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[able], scores[able]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            done |= chosen


def _index(group: pa.Table) -> pa.Table:
    packed = ShardIndex.pack(group["doc_id"].to_numpy(), group["length"].to_numpy(), group["terms"].to_pylist())
    return pa.table({"shard": group["shard"][:1], "index": pa.array([packed], pa.binary())})


def _search(batches: Iterator[pa.RecordBatch], k: int, mean_length: float, k1: float, b: float) -> Iterator[pa.RecordBatch]:
    """Answer blocks of queries, each beside the index to search; an index is read once for the blocks that follow it."""
    shard, index = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            if batch["shard"][row].as_py() != shard:
                index = None  # let go of the last one first
                index = ShardIndex(batch["index"][row].as_py(), mean_length, k1, b)
                shard = batch["shard"][row].as_py()
            out: dict[str, list] = {"query_id": [], "doc_id": [], "score": []}
            for query in batch["queries"][row]:
                words, counts = _read(query["terms"].as_py())
                ids, scores = index.top(words, counts * np.frombuffer(query["idf"].as_py(), np.float64), k)
                out["query_id"] += [query["query_id"].as_py()] * len(ids)
                out["doc_id"] += ids.tolist()
                out["score"] += scores.tolist()
            yield pa.record_batch({n: pa.array(v, pa.float64() if n == "score" else pa.int64()) for n, v in out.items()})


def search(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` documents of highest BM25 score for each query: ``query_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has a unique integer ``doc_id`` and ``text``, ``queries`` an integer ``query_id``
    and ``text``; other columns are ignored.  All words of a query count, as
    often as it has them.  Words are runs of ASCII letters and digits and all
    characters beyond ASCII, with A-Z in lower case.  Ties go to the smaller
    ``doc_id``; documents that share no word with a query are no result, so a
    null or empty query has none.  Rows without an id are left out, repeated
    documents and queries count once.

    Each shard is searched with an index of its own, and all with the same
    document frequencies and mean length, so that the merged result is exact.
    """
    scratch = Scratch(docs.sparkSession, "search")

    def terms(df: DataFrame, key: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("doc_id"), "text")
                .mapInArrow(_terms, _TERMS).dropDuplicates(["doc_id"]))

    indexed = scratch.keep(terms(docs, "doc_id"))
    total = indexed.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    asked = scratch.keep(terms(queries, "query_id").withColumnRenamed("doc_id", "query_id"))
    weighted = scratch.keep(_with_idf(indexed, asked, total["n"]))
    shards, blocks = max(1, -(-total["n"] // SHARD)), max(1, -(-asked.count() // QUERIES))
    mean = total["mean"] or 1.0

    indexes = scratch.keep(
        indexed.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
        .groupBy("shard").applyInArrow(_index, "shard bigint, index binary"))
    asked_together = scratch.keep(
        weighted.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query_id", "terms", "idf")).alias("queries")).select("queries"))
    # Every index meets every block of queries.  Tasks read both where they are stored: a shuffle would write a copy of
    # each index for every block and of each query for every shard.
    found = (indexes.repartitionByRange(shards, "shard").crossJoin(asked_together.hint("shuffle_replicate_nl"))
             .mapInArrow(lambda pairs: _search(pairs, k, mean, k1, b), "query_id bigint, doc_id bigint, score double"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def _with_idf(indexed: DataFrame, asked: DataFrame, n: int) -> DataFrame:
    """Queries with the inverse document frequency of each of their words, in the words' order."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of_rows(batches):
            each, counts = np.unique(np.concatenate([_read(t)[0] for t in batch.column(0).to_pylist()]), return_counts=True)
            yield pa.record_batch([pa.array(each.view(np.int64)), pa.array(counts)], names=["word", "n"])

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of_rows(batches):
            rows = [_read(t)[0] for t in batch.column(1).to_pylist()]
            query = np.repeat(batch.column(0).to_numpy(), [len(r) for r in rows])
            yield pa.record_batch([pa.array(query), pa.array(np.concatenate(rows).view(np.int64))], names=["query_id", "word"])

    def join_up(group: pa.Table) -> pa.Table:
        order = np.argsort(group["word"].to_numpy().view(np.uint64))
        idf = np.log1p((n - group["n"].to_numpy() + 0.5) / (group["n"].to_numpy() + 0.5))[order]
        return pa.table({"query_id": group["query_id"][:1], "idf": pa.array([idf.tobytes()], pa.binary())})

    frequency = indexed.select("terms").mapInArrow(words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    needed = asked.select("query_id", "terms").mapInArrow(apart, "query_id bigint, word bigint")
    idf = (needed.join(frequency, "word", "left").fillna(0, ["n"]).groupBy("query_id")
           .applyInArrow(join_up, "query_id bigint, idf binary"))
    return asked.join(idf, "query_id").select("query_id", "terms", "idf")


def slices_of_rows(batches: Iterator[pa.RecordBatch], most: int = 5_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            yield batch.slice(at, most)
