"""The delta variant: write-once subject rows, term metrics and yearly history.

Every table of this variant only ever inserts new keys, so its replay has a
closed form:

* a subject row (student, term, subject number) is the one from the first load
  that carried it;
* a term metric is built from the subject rows stored by the first load that
  carried the term (no earlier load had rows for it);
* a yearly history row is built from the metrics stored by the first load
  whose metrics reach that school year.

Each is found with partial aggregations over a load key, so no load-by-load
loop and no per-student collection is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from transcripta import schemas
from transcripta.functions import grades as G
from transcripta.operators import loads as L
from transcripta.operators import metrics as M

INVERTED_YEARS = (2024, 2025)

DETAIL_COLUMNS = [c for c in schemas.RECORD_COLUMNS if c != "entry_number"]


def detail_rows(rows: DataFrame) -> DataFrame:
    """First stored row per (student, term, subject number), with the load that stored it.

    Rows carry their level from their own load.  Returns DETAIL_COLUMNS plus
    ``landed_at`` and ``request_id`` of the storing load.
    """
    r = (L.standard_year_levels(rows).filter(F.col("subject_number").isNotNull()))
    payload = F.struct(*[F.col(c) for c in DETAIL_COLUMNS if c not in
                         ("student_number", "term_code", "subject_number")],
                       F.col("landed_at"), F.col("request_id"))
    # First load wins; within it, the best (lowest) grade, as a repeated
    # subject row in one load carries the worse grade second.
    order = F.struct(F.col("landed_at"), F.col("request_id"),
                     F.col("equivalent_grade").isNull(), F.col("equivalent_grade"),
                     F.coalesce(F.isnan("final_average"), F.lit(True)), F.col("final_average"),
                     F.col("code"), F.col("descriptive"), F.col("units"), F.col("remarks"))
    first = (r.groupBy("student_number", "term_code", "subject_number")
             .agg(F.min_by(payload, order).alias("d")))
    return first.select(*[F.col(c) if c in ("student_number", "term_code", "subject_number")
                          else F.col(f"d.{c}").alias(c) for c in DETAIL_COLUMNS],
                        F.col("d.landed_at").alias("landed_at"),
                        F.col("d.request_id").alias("request_id"))


def term_metrics(detail: DataFrame) -> DataFrame:
    """Write-once term metrics on raw final averages, with the load that wrote them.

    Columns: TERM_FACT_COLUMNS plus ``landed_at`` and ``request_id``.
    """
    per_load = (detail.groupBy("student_number", "term_code", "landed_at", "request_id")
                .agg(G.weighted_sum(F.col("final_average"), F.col("units")).alias("w"),
                     G.units_sum(F.col("units")).alias("u"),
                     F.max("academic_level").alias("year_level"), F.max("program").alias("program"),
                     F.max("remarks").alias("remarks"), F.max("semester").alias("semester"),
                     F.max("school_year").alias("school_year")))
    cols = ["w", "u", "year_level", "program", "remarks", "semester", "school_year",
            "landed_at", "request_id"]
    first = (per_load.groupBy("student_number", "term_code")
             .agg(F.min_by(F.struct(*cols), L.load_key()).alias("m"))
             .select("student_number", "term_code", *[F.col(f"m.{c}").alias(c) for c in cols]))
    f = M.with_average(first, "w", "u")
    return f.select("student_number", "program", "year_level", "general_weighted_average",
                    F.col("u").cast("int").alias("total_units"),
                    G.honors_label(F.col("gwa_t")).alias("academic_honors"),
                    "term_code", "remarks", "semester", "school_year", "landed_at", "request_id")


def _term_struct() -> F.Column:
    label = F.concat_ws(" - ", F.col("school_year").cast("string"),
                        (F.col("school_year") + 1).cast("string"))
    return F.struct(
        F.col("year_level").alias("academic_level"), F.col("semester"),
        label.alias("school_year"), G.round2(F.col("general_weighted_average")).alias("general_weighted_average"),
        F.col("total_units").cast("int").alias("total_units"), F.col("academic_honors"),
        F.col("remarks"))


def term_history_arrays(metrics: DataFrame, part=("student_number",)) -> DataFrame:
    """Running array of a student's term summaries up to and including each term."""
    w = (Window.partitionBy(*part).orderBy("term_code")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return metrics.withColumn(
        "student_stats",
        F.collect_list(_term_struct()).over(w).cast(F.ArrayType(schemas.TERM_STATS)))


def student_term_history(metrics: DataFrame, years=INVERTED_YEARS,
                         part=("student_number",)) -> DataFrame:
    """Yearly history rows: running term array, yearly and cumulative means, status, standing.

    ``part`` names the columns that identify one student's build; an extra
    snapshot column lets several builds of one student run side by side.
    """
    lo, hi = years
    part = list(part)
    first = metrics.groupBy(*part).agg(F.min("school_year").alias("first_year"))
    kept = metrics.filter(F.col("school_year").between(lo, hi))
    arr = term_history_arrays(kept, part)
    groups = (arr.groupBy(*part, "year_level", "program", "school_year")
              .agg(F.avg("general_weighted_average").alias("general_weighted_average"),
                   F.max_by("student_stats", "term_code").alias("student_stats")))
    w = (Window.partitionBy(*part).orderBy("school_year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (groups.withColumn("cumulative_average", F.avg("general_weighted_average").over(w))
           .join(first.hint("merge"), part))
    status = F.when(F.size("student_stats") % 2 == 1, "On-going").otherwise("Finished")
    standing = M.inverted_standing(F.col("school_year") - F.col("first_year"))
    extra = [c for c in part if c != "student_number"]
    return out.select(*extra, "student_number", "program", "year_level", "school_year",
                      "general_weighted_average", "cumulative_average", status.alias("semester_status"),
                      "student_stats", standing.alias("academic_level"))


def written_once_history(metrics: DataFrame, years=INVERTED_YEARS) -> DataFrame:
    """History rows as stored when every load rebuilds and inserts only new years.

    The row of (student, school_year) comes from the build right after the
    first load whose metrics reach that year; that build sees the metrics
    written by then.  Each student has at most one such build per year in
    range, so the metrics are copied at most that many times.
    """
    lo, hi = years
    births = (metrics.filter(F.col("school_year").between(lo, hi))
              .groupBy("student_number", "school_year")
              .agg(F.min(L.load_key()).alias("snap_key"))
              .select("student_number", F.col("school_year").alias("snap_year"), "snap_key"))
    m = metrics.withColumn("_k", L.load_key())
    snaps = (m.join(births.hint("merge"), "student_number")
             .filter(F.col("_k") <= F.col("snap_key"))
             .drop("_k"))
    built = student_term_history(snaps, years, part=("student_number", "snap_year"))
    built = built.filter(F.col("school_year") == F.col("snap_year"))
    pick = Window.partitionBy("student_number", "school_year").orderBy(
        F.col("year_level").asc_nulls_first(), F.col("program").asc_nulls_first())
    return (built.withColumn("_n", F.row_number().over(pick)).filter(F.col("_n") == 1)
            .select(*schemas.HISTORY_COLUMNS))
