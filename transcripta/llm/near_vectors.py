"""Near-duplicate embeddings through small-world graphs, one for each shard of the vectors."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transcripta.llm.components import connected_components
from transcripta.llm.scratch import Scratch
from transcripta.llm.small_world import SmallWorld

SHARD = 20_000  # vectors of one graph, at most on average
LEAST_SHARDS = 6
BLOCK = 40_000  # queries of one task
AUDITED = 200
_MARGIN = 1e-4  # single precision finds, double precision decides


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow, no underflow
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _cosines(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """Cosines of pairs of unit vectors, some at a time: dense groups have very many pairs."""
    parts = [(a[of_a[low : low + step]] * b[of_b[low : low + step]]).sum(1) for low in range(0, len(of_a), step)]
    return np.concatenate([*parts, np.zeros(0)])


def _near(unit: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector another one, in a random direction from it, at ``cosine`` to 1."""
    away = np.random.default_rng(7).normal(size=unit.shape)
    away -= (away * unit).sum(1, keepdims=True) * unit
    away /= np.maximum(np.sqrt((away * away).sum(1, keepdims=True)), 1e-12)
    to = np.linspace(cosine, 1, len(unit))[:, None]
    return _unit(to * unit + np.sqrt(np.maximum(0, 1 - to * to)) * away)


def _breadth(graph: SmallWorld, queries: np.ndarray, least: float, recall: float, breadth: int) -> int:
    """The first of ``breadth`` and its doubles at which the graph finds ``recall`` of the queries' links."""
    queries = queries.astype(np.float32)
    there = int((queries @ graph.vectors.T >= least).sum())
    while breadth < len(graph.vectors) and len(graph.search(queries, least, breadth)[0]) < recall * there:
        breadth *= 2
    return breadth


def _build(group: pa.Table, others: pa.Table, cosine: float, recall: float) -> pa.Table:
    """One shard's graph with the breadth at which it finds ``recall`` of the links of vectors that it does not hold.

    These are vectors of other shards and, as they may have few links or none,
    near copies made of some of its own.
    """
    if not group.num_rows:
        return pa.table({"dims": pa.array([], pa.int32()), "shard": pa.array([], pa.int64()), "graph": pa.array([], pa.binary())})
    group = group.sort_by("id")  # the same graph again if a task is repeated
    dims, shard = group["dims"][0].as_py(), group["shard"][0].as_py()
    unit = _unit(_matrix(group["embedding"], dims))
    graph = SmallWorld(unit)
    some = unit[np.linspace(0, len(unit) - 1, min(len(unit), AUDITED)).astype(int)]
    breadth = _breadth(graph, _near(some, cosine), cosine - _MARGIN, recall, 16)
    if others.num_rows:
        breadth = _breadth(graph, _unit(_matrix(others["embedding"], dims)), cosine - _MARGIN, recall, breadth)
    state = {name: value for name, value in vars(graph).items() if name != "vectors"}
    blob = pickle.dumps((state, unit, group["id"].to_numpy(), group["copies"].to_numpy(), breadth))
    return pa.table({"dims": pa.array([dims], pa.int32()), "shard": pa.array([shard], pa.int64()), "graph": pa.array([blob], pa.binary())})


def _query(graphs: pa.Table, queries: pa.Table, cosine: float) -> pa.Table:
    """Links of a block of vectors into one shard: (id, root, links), where roots join what is linked."""
    if not graphs.num_rows or not queries.num_rows:
        return pa.table({k: pa.array([], pa.int64()) for k in ("id", "root", "links")})
    state, unit, ids, copies, breadth = pickle.loads(graphs["graph"][0].as_py())
    graph = SmallWorld.restore(unit, state)
    own, vectors = queries["id"].to_numpy(), _unit(_matrix(queries["embedding"], queries["dims"][0].as_py()))
    query, point = graph.search(vectors.astype(np.float32), cosine - _MARGIN, breadth)
    near = (_cosines(vectors, query, unit, point) >= cosine) & (own[query] != ids[point])
    query, point = query[near], point[near]
    links = np.bincount(query, copies[point], len(own)).astype(np.int64)
    nodes, at = np.unique(np.concatenate([own, ids[point]]), return_inverse=True)
    a, b, root = at[: len(own)][query], at[len(own) :], np.arange(len(nodes))
    while True:  # the smallest id spreads along the links
        least, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == root).all():
            break
        root = new
    counted = np.zeros(len(nodes), np.int64)
    counted[at[: len(own)]] = links
    return pa.table({"id": nodes, "root": nodes[root], "links": counted})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995) -> DataFrame:
    """One row per vector: how many others are at ``cosine`` or more, and its component of such links.

    ``vectors`` has a unique integer ``vec_id`` and ``embedding`` (an array of
    numbers); other columns are ignored.  Returned are ``vec_id``, ``n_links``,
    ``component_id`` (smallest vector reachable by links, itself included) and
    ``kept`` (it is that smallest one).  Vectors that are null, empty or zero,
    or hold a null or a non-finite number, link with nothing; nor do vectors of
    different lengths.  Repeated rows count once; rows without ``vec_id`` are
    left out.

    Equal vectors are reduced to one first.  The others are dealt to shards by
    a hash, each with a graph of its own, and every vector searches every
    shard.  Each shard widens its beam until it finds ``recall`` of the links
    of audited vectors, none of which it holds; candidates are verified in double precision, so no
    pair below ``cosine`` is linked.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("bigint"), "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = scratch.keep(
        vectors.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
        .withColumn("dims", F.size("embedding")))
    rows = distinct.count()
    shards, blocks = max(LEAST_SHARDS, -(-rows // SHARD)), max(1, -(-rows // BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    audited = (dealt.where(F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(max(1, rows // AUDITED))) == 0)
               .withColumnRenamed("shard", "own").withColumn("shard", every(shards)).where("shard <> own"))
    graphs = scratch.keep(
        dealt.groupBy("dims", "shard").cogroup(audited.groupBy("dims", "shard"))
        .applyInArrow(lambda group, others: _build(group, others, cosine, recall), "dims int, shard bigint, graph binary"))
    queries = distinct.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks))).withColumn("shard", every(shards))
    found = scratch.keep(
        graphs.withColumn("block", every(blocks)).groupBy("dims", "shard", "block")
        .cogroup(queries.groupBy("dims", "shard", "block"))
        .applyInArrow(lambda graph, block: _query(graph, block, cosine), "id bigint, root bigint, links bigint"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.select("embedding", "id", "copies").join(links, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left"))
    component = F.coalesce("component", "id", "vec_id")
    return (vectors.dropDuplicates(["vec_id"]).join(known, "embedding", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
