"""Constraint checks: staged rows the target tables' keys and widths would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

PROGRAM_WIDTH = 50


def staging_constraint_violations(rows: DataFrame, program_width: int = PROGRAM_WIDTH) -> DataFrame:
    """NULL key parts, duplicate keys within a load and over-long programs, per load."""
    load = ["request_id", "student_number"]
    nulls = (rows.groupBy(*load, "term_code")
             .agg(F.count(F.when(F.col("subject_number").isNull(), 1)).alias("null_subject_number"),
                  F.count(F.when(F.col("equivalent_grade").isNull(), 1)).alias("null_equivalent_grade")))
    null_rows = nulls.select(
        *load, F.explode(F.array(
            F.struct(F.lit("null_subject_number").alias("kind"), F.col("null_subject_number").alias("rows")),
            F.struct(F.lit("null_equivalent_grade").alias("kind"), F.col("null_equivalent_grade").alias("rows")),
        )).alias("v"), "term_code").select(*load, "v.kind", "term_code",
                                            F.lit(None).cast("int").alias("subject_number"), "v.rows")
    dups = (rows.filter(F.col("subject_number").isNotNull())
            .groupBy(*load, "term_code", "subject_number")
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2)
            .select(*load, F.lit("duplicate_key").alias("kind"), "term_code", "subject_number", "rows"))
    long_programs = (rows.groupBy(*load)
                     .agg(F.count(F.when(F.char_length("program") > program_width, 1)).alias("rows"))
                     .select(*load, F.lit("program_too_long").alias("kind"),
                             F.lit(None).cast("int").alias("term_code"),
                             F.lit(None).cast("int").alias("subject_number"), "rows"))
    return (null_rows.unionByName(dups).unionByName(long_programs)
            .filter(F.col("rows") > 0)
            .select("request_id", "student_number", "kind", "term_code", "subject_number",
                    F.col("rows").cast("long").alias("rows")))
