"""The delta variant: write-once subject rows, term metrics and yearly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transcripta import schemas
from transcripta.operators import inverted as INV
from transcripta.operators import state
from transcripta.session import checkpoint_root
from transcripta.sources import TableStore, read_table

DETAIL = "stg_student_grades"
METRICS = "fct_student_metrics"
HISTORY = "dim_student_history"
STATE = "account_state"


def build_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> TableStore:
    """Write the four tables of the delta variant as they stand after every load."""
    store = store or TableStore.fresh(spark, checkpoint_root(spark), "inverted")
    rows = read_table(spark, data_dir, "grade_rows")
    accounts = read_table(spark, data_dir, "account_state")
    store.write_version(DETAIL, INV.detail_rows(rows), 0)
    detail = store.read(DETAIL)
    store.write_version(METRICS, INV.term_metrics(detail), 0)
    metrics = store.read(METRICS)
    store.write_version(HISTORY, INV.written_once_history(metrics), 0)
    store.write_version(STATE, state.load_state_upsert(accounts, rows), 0)
    return store


def inverted_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject table of the delta variant after every load."""
    rows = read_table(spark, data_dir, "grade_rows")
    store = TableStore.fresh(spark, checkpoint_root(spark), "inverted")
    store.write_version(DETAIL, INV.detail_rows(rows), 0)
    return store.read(DETAIL).select(*INV.DETAIL_COLUMNS)


def _metrics(spark, data_dir) -> DataFrame:
    rows = read_table(spark, data_dir, "grade_rows")
    store = TableStore.fresh(spark, checkpoint_root(spark), "inverted")
    store.write_version(METRICS, INV.term_metrics(INV.detail_rows(rows)), 0)
    return store.read(METRICS)


def inverted_term_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-once term metrics on raw final averages."""
    return _metrics(spark, data_dir).select(*schemas.TERM_FACT_COLUMNS)


def term_history_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running array of term summaries for every stored term."""
    return INV.term_history_arrays(_metrics(spark, data_dir)).select(
        "student_number", "term_code", "student_stats")


def student_term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly history rows built from the final term metrics."""
    return INV.student_term_history(_metrics(spark, data_dir)).select(*schemas.HISTORY_COLUMNS)


def inverted_transform_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored yearly history after running the delta transform after every load."""
    store = build_tables(spark, data_dir)
    return store.read(HISTORY)
