"""The medallion variant: versioned record, nested history, term facts and years.

The record is written once per run and read back, which cuts lineage and lets
every later layer reuse it without replaying the loads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transcripta import schemas
from transcripta.operators import history as H
from transcripta.operators import loads as L
from transcripta.operators import metrics as M
from transcripta.operators import scaffold
from transcripta.operators import versioning as V
from transcripta.session import checkpoint_root
from transcripta.sources import TableStore, read_table

RECORD = "base_student_grades"
RECORD_BY_TERM = "base_student_grades_by_term"
FACTS = "fct_semestral_grades"
RECORD_TRACKED = "base_student_grades_tracked"


def build_record(spark: SparkSession, data_dir: str, by_term: bool = False,
                 store: TableStore | None = None) -> DataFrame:
    """Replay every load into the versioned record, write it, and read it back."""
    store = store or TableStore.fresh(spark, checkpoint_root(spark), "record")
    name = RECORD_BY_TERM if by_term else RECORD
    rows = read_table(spark, data_dir, "grade_rows")
    store.write_version(name, V.bronze_versions(rows, by_term=by_term), 0)
    return store.read(name, schema=V.VERSION_SCHEMA)


def bronze_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only versioned grade record after every load."""
    return V.record_columns(build_record(spark, data_dir))


def bronze_versions_term_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned record with versions keyed by student, code and term."""
    return V.record_columns(build_record(spark, data_dir, by_term=True))


def bronze_versions_tracked(spark: SparkSession, data_dir: str, tracked=("units", "remarks")) -> DataFrame:
    """Versioned record keyed by student, code and term that also keeps corrections to the ``tracked`` columns."""
    store = TableStore.fresh(spark, checkpoint_root(spark), "record")
    rows = read_table(spark, data_dir, "grade_rows")
    store.write_version(RECORD_TRACKED, V.bronze_versions(rows, by_term=True, tracked=tracked), 0)
    return V.record_columns(store.read(RECORD_TRACKED, schema=V.VERSION_SCHEMA))


def grade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every correction the record captured, with the load that stored it."""
    return V.grade_corrections(build_record(spark, data_dir))


def current_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at the highest entry number of their student and code."""
    return V.record_columns(V.current_versions(build_record(spark, data_dir)))


def subject_max_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest entry number per student and code."""
    return V.subject_max_versions(build_record(spark, data_dir))


def student_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest program string per student over the current record."""
    return V.student_program(V.current_versions(build_record(spark, data_dir)))


def _history(record: DataFrame) -> DataFrame:
    return H.subject_history(V.current_versions(record))


def subject_history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative nested subject history per student, level, semester and year."""
    return _history(build_record(spark, data_dir))


def current_term_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """History snapshots unnested to their own level and semester."""
    return H.current_term_subjects(_history(build_record(spark, data_dir)))


def _facts(record: DataFrame) -> DataFrame:
    return H.current_term_facts(record)


def _record_and_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The record and its term facts, both written, for jobs that read the facts more than once."""
    store = TableStore.fresh(spark, checkpoint_root(spark), "facts")
    record = build_record(spark, data_dir, store=store)
    store.write_version(FACTS, _facts(record), 0)
    return record, store.read(FACTS)


def standard_term_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term averages and honors as the nested history gives them."""
    return _facts(build_record(spark, data_dir))


def yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of term averages per student and year level."""
    return M.yearly_rollup(_facts(build_record(spark, data_dir)))


def running_cumulative_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean of yearly averages per student."""
    years = M.yearly_rollup(_facts(build_record(spark, data_dir)))
    return (M.running_cumulative_average(years, order_cols=("school_year", "year_level"))
            .select("student_number", "year_level", "school_year", "general_weighted_average",
                    "cumulative_average"))


def semester_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's semester-1 facts paired with its semester-2 facts."""
    return M.semester_pairs(_record_and_facts(spark, data_dir)[1])


def academic_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing per student-year under both variants' rules."""
    rows = read_table(spark, data_dir, "grade_rows")
    years = M.yearly_rollup(_facts(build_record(spark, data_dir)))
    return M.academic_standing(years, L.student_first_year(rows))


def standard_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gold rows of the medallion variant."""
    record, facts = _record_and_facts(spark, data_dir)
    return H.year_summary(facts, record)


def student_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term results for every successful request."""
    record = build_record(spark, data_dir)
    return H.term_report(_facts(record), read_table(spark, data_dir, "portal_requests"))


def student_subject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored subject version for every successful request."""
    record = build_record(spark, data_dir)
    return H.subject_report(record, read_table(spark, data_dir, "portal_requests"))


def student_year_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students paired with each variant's fixed year range from their first year."""
    rows = read_table(spark, data_dir, "grade_rows")
    return scaffold.student_year_scaffold(L.student_first_year(rows), rows)
