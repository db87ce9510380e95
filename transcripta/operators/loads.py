"""Loads of the staging feed: ordering, year levels and the latest copy of a term.

A load is every row landed by one request: its rows share ``request_id``,
``student_number`` and ``landed_at``.  Loads apply in load order, which is
``landed_at`` and then ``request_id``; ``load_key`` makes that order a single
comparable struct so ``min``/``max``/``max_by`` can pick loads inside ordinary
partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def load_key(landed_at: str = "landed_at", request_id: str = "request_id") -> Column:
    return F.struct(F.col(landed_at).alias("landed_at"), F.col(request_id).alias("request_id"))


def level_from_first_year(school_year: Column, first_year: Column) -> Column:
    """Year level 1-4 counted from the first school year; NULL outside that span."""
    level = school_year - first_year + 1
    return F.when(level.between(1, 4), level).cast("int")


def standard_year_levels(rows: DataFrame) -> DataFrame:
    """Each row's year level counted from the earliest school year of its own load.

    A load holding only later terms restarts at level 1, as the transform that
    reads one staging batch at a time does.  The window is partitioned by the
    load, whose size is bounded by one student's term pages.
    """
    w = Window.partitionBy("request_id", "student_number")
    return (rows
            .withColumn("first_year", F.min("school_year").over(w))
            .withColumn("academic_level", level_from_first_year(F.col("school_year"), F.col("first_year"))))


def student_first_year(rows: DataFrame) -> DataFrame:
    """Earliest school year per student over every load (partial aggregation)."""
    return rows.groupBy("student_number").agg(F.min("school_year").cast("int").alias("first_year"))


def anchored_year_levels(rows: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """Year levels counted from each student's first year over all loads.

    ``anchors`` (student_number, first_year) may come from stored state; by
    default it is computed from ``rows``.  The join is on student_number; AQE
    splits the partition of a heavily refreshed student.
    """
    if anchors is None:
        anchors = student_first_year(rows)
    return (rows.join(anchors, "student_number", "inner")
            .withColumn("academic_level", level_from_first_year(F.col("school_year"), F.col("first_year"))))


def latest_load_per_term_key(rows: DataFrame) -> DataFrame:
    """(student_number, term_code, request_id) of the latest load carrying each term."""
    return (rows.groupBy("student_number", "term_code")
            .agg(F.max(load_key()).alias("_latest"))
            .select("student_number", "term_code", F.col("_latest.request_id").alias("request_id")))


def latest_load_per_term(rows: DataFrame) -> DataFrame:
    """All rows of the most recent load that carried each (student, term).

    The latest load is found by a partial aggregation, then rows are kept by an
    equi-join on (student, term, request_id); that key is bounded by one load's
    page, so a heavily refreshed student does not concentrate in one task.  The
    keys grow with the students; merging keeps them away from the driver.
    """
    keys = latest_load_per_term_key(rows)
    return (rows.join(keys.hint("merge"), ["student_number", "term_code", "request_id"], "left_semi")
            .select(*rows.columns))


def load_summaries(rows: DataFrame) -> DataFrame:
    """One row per load: its greatest program and greatest term code."""
    return (rows.groupBy("student_number", "request_id", "landed_at")
            .agg(F.max("program").alias("program"), F.max("term_code").alias("last_term")))
