"""Mix the sources of a corpus to target weights by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch


def _poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson distribution, until what is left is below 1e-15."""
    last = F.ceil(rate + 9 * F.sqrt(rate) + 20)
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.ln(rate) - F.ln(k.cast("double"))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(so_far["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), last), start, add, lambda so_far: so_far["steps"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5,
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat each document so that sources hold their target share of the text, in random order.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``weights`` names the
    target share of each source, in any unit; sources not named are left out.
    Without it a source's weight is its characters to the power of 1 -
    ``evenness``: 0 keeps the mix as it is, 1 makes all sources equal.  The
    result has about ``size`` times the characters of the input.

    A source's documents are repeated at its target rate on average: a hash of
    seed and ``doc_id`` picks each document's count from the Poisson
    distribution of that rate, so a rerun gives the same mix.  All input
    columns come back, with ``copy`` (from 1; an input column of that name is
    replaced).  A null source is a source of its own, without a weight unless
    weights are left out.  Sources whose texts are all null or empty have
    nothing to weigh and are left out.  Repeated rows are repeated alike.
    """
    docs = docs.drop("copy")
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size")).where("size > 0")
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", 1 - F.lit(evenness)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        sizes = sizes.withColumn("weight", F.when(F.col("source").isNotNull(), named[F.col("source")])).where("weight > 0")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(size) * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    # Written, so that its size is known: a short list of sources is broadcast, a long one joined by a shuffle.
    steps = Scratch(docs.sparkSession, "mixing").keep(
        sizes.join(total).select(F.col("source").alias("_source"), _poisson_steps(rate).alias("_steps")))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) * F.lit(2.0**-53)
    count = F.size(F.filter("_steps", lambda step: step <= F.col("_chance")))
    return (
        docs.withColumn("_chance", chance).join(steps, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_count", count).where("_count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "_count")))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
        .repartition("_place").sortWithinPartitions("_place")
        .drop("_chance", "_source", "_steps", "_count", "_place"))
