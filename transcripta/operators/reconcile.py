"""Compare stored term results with those that their source gives now."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from transcripta.functions import grades as G
from transcripta.operators import loads as L

_KEY = ["student_number", "term_code"]


def term_reconciliation(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Units and average of each term's latest staged copy beside those of the stored ``facts``.

    ``outcome`` says which side lacks the term, or what differs first.
    Ungraded rows and rows without a subject number don't count; exact repeats
    count once.
    """
    latest = (L.latest_load_per_term(rows).where("subject_number IS NOT NULL AND equivalent_grade IS NOT NULL")
              .dropDuplicates())
    source = (latest.groupBy(*_KEY)
              .agg(G.weighted_sum(F.col("equivalent_grade"), F.col("units")).alias("weighted"),
                   G.units_sum(F.col("units")).alias("source_units"))
              .select(*_KEY, "source_units",
                      G.thousandths_to_double(G.average_thousandths(F.col("weighted"), F.col("source_units")))
                      .alias("source_average"), F.lit(True).alias("in_source")))
    stored = facts.select(*_KEY, F.col("total_units").cast("long").alias("stored_units"),
                          F.col("general_weighted_average").alias("stored_average"), F.lit(True).alias("in_store"))
    outcome = (F.when(F.col("in_store").isNull(), "not_stored").when(F.col("in_source").isNull(), "not_in_source")
               .when(~F.col("source_units").eqNullSafe(F.col("stored_units")), "units_differ")
               .when(~F.col("source_average").eqNullSafe(F.col("stored_average")), "average_differs")
               .otherwise("equal"))
    return source.join(stored, _KEY, "full").select(
        *_KEY, "source_units", "stored_units", "source_average", "stored_average", outcome.alias("outcome"))


def outdated_terms(current: DataFrame, stored: DataFrame, accounts: DataFrame) -> DataFrame:
    """``current`` term metrics that ``stored`` ones lack ('missing') or give another average ('outdated').

    Terms up to a student's last one in ``accounts`` were loaded before, so
    they are not missing.  All three tables grow with the students and are
    joined by merging, so that none is sent to the driver.
    """
    def side(metrics: DataFrame, name: str) -> DataFrame:
        return metrics.select(*_KEY, F.col("general_weighted_average").alias(f"{name}_average"),
                              F.col("academic_honors").alias(f"{name}_honors"))

    both = (side(current, "current").join(side(stored, "stored").withColumn("held", F.lit(True)).hint("merge"), _KEY, "left")
            .join(accounts.select("student_number", "last_term").hint("merge"), "student_number", "left"))
    missing = F.col("held").isNull()
    loaded_before = F.coalesce(F.col("term_code") <= F.col("last_term"), F.lit(False))
    differs = ~F.col("stored_average").eqNullSafe(F.col("current_average"))
    return both.where(F.when(missing, ~loaded_before).otherwise(differs)).select(
        *_KEY, F.when(missing, "missing").otherwise("outdated").alias("problem"),
        "stored_average", "current_average", "stored_honors", "current_honors",
        F.coalesce(F.col("stored_honors") != F.col("current_honors"), F.lit(False)).alias("honors_differ"))
