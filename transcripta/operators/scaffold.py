"""Year scaffolds: each student with every year of a fixed range from their first year on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

VARIANT_YEARS = {"standard": (2022, 2026), "inverted": (2024, 2025)}


def student_year_scaffold(first_years: DataFrame, rows: DataFrame, ranges=None) -> DataFrame:
    """(student, variant, year, has_rows); years come from ``sequence``, not a cross join."""
    ranges = ranges or VARIANT_YEARS
    present = (rows.select("student_number", F.col("school_year").alias("year")).distinct()
               .withColumn("has_rows", F.lit(True)))
    parts = []
    for variant, (lo, hi) in ranges.items():
        start = F.greatest(F.col("first_year"), F.lit(lo))
        years = F.when(start <= hi, F.sequence(start, F.lit(hi))).otherwise(F.array().cast("array<int>"))
        parts.append(first_years.select("student_number", F.lit(variant).alias("variant"),
                                        F.explode(years).alias("year")))
    s = parts[0]
    for p in parts[1:]:
        s = s.unionByName(p)
    return (s.join(present, ["student_number", "year"], "left")
            .select("student_number", "variant", F.col("year").cast("int"),
                    F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows")))
