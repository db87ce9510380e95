"""Term and year reports over the staging feed (``grade_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transcripta.operators import loads as L
from transcripta.operators import metrics as M
from transcripta.sources import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grade_rows")


def term_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """General weighted average per student and term from the latest load of the term."""
    return M.term_weighted_average(_rows(spark, data_dir))


def term_honors(spark: SparkSession, data_dir: str) -> DataFrame:
    """President's list, Dean's list or none for every term average."""
    return M.term_honors(_rows(spark, data_dir))


def honor_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who made the honors lists each term, with program, level and term attributes."""
    return M.honor_roll(_rows(spark, data_dir))


def variant_gwa_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equivalent-grade against final-average term averages and honors."""
    return M.variant_gwa_comparison(_rows(spark, data_dir))


def honors_gap_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that fall in the gap between the two honors bands."""
    return M.honors_gap_terms(_rows(spark, data_dir))


def honors_by_program_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per program, term and honors label."""
    return M.honors_by_program_term(_rows(spark, data_dir))


def cohort_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entry cohort and term: students, graded, mean average and honors counts."""
    return M.cohort_term_summary(_rows(spark, data_dir))


def student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested transcript row per student."""
    return M.student_transcript(_rows(spark, data_dir))


def term_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and term, the maxima the fact tables carry."""
    return M.term_attributes(_rows(spark, data_dir))


def retake_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects taken in more than one term under the same code."""
    return M.retake_subjects(_rows(spark, data_dir))


def year_status_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished or ongoing per student and school year from the semesters present."""
    return M.year_status_by_semester(_rows(spark, data_dir))


def latest_load_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the most recent load that carried each student's term."""
    return L.latest_load_per_term(_rows(spark, data_dir))


def standard_year_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year level per staged row, counted within its own load."""
    return L.standard_year_levels(_rows(spark, data_dir))


def anchored_year_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year level per staged row, counted from the first year over all loads."""
    return L.anchored_year_levels(_rows(spark, data_dir))


def student_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's first school year over everything staged."""
    return L.student_first_year(_rows(spark, data_dir))
