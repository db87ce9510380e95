"""Ingest reports and the batch ingest job over landed payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transcripta.operators import ingest as I
from transcripta.session import checkpoint_root
from transcripta.sources import TableStore, read_table

STAGING = "staging"
REJECTS = "payload_rejects"
ERRORS = "payload_error_log"
TYPED = "graded_rows_typed"
DECODED = "payloads_decoded"


def _payloads(spark, data_dir):
    return read_table(spark, data_dir, "grade_payloads")


def _calendar(spark, data_dir):
    return read_table(spark, data_dir, "term_calendar")


def payload_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded HTML of each response, or a failure flag."""
    return I.payload_html(_payloads(spark, data_dir)).select(
        "payload_id", "request_id", "student_number", "term", "html", "failed")


def payload_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of every decoded page with headers and cell texts."""
    html = I.payload_html(_payloads(spark, data_dir))
    return I.payload_table_rows(html).select("payload_id", "row_index", "headers", "cells")


def payload_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject rows of every page."""
    html = I.payload_html(_payloads(spark, data_dir))
    return I.payload_data_rows(I.payload_table_rows(html)).select("payload_id", "row_index", "headers", "cells")


def payload_named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject rows bound to their page's header names."""
    html = I.payload_html(_payloads(spark, data_dir))
    rows = I.payload_named_rows(I.payload_data_rows(I.payload_table_rows(html)))
    return rows.select("payload_id", "row_index", "request_id", "student_number", "term", *I.CELL_COLUMNS)


def payload_row_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject rows with repeats within a load removed."""
    html = I.payload_html(_payloads(spark, data_dir))
    rows = I.payload_row_dedupe(I.payload_named_rows(I.payload_data_rows(I.payload_table_rows(html))))
    return rows.select("request_id", "student_number", "term", *I.CELL_COLUMNS)


def payload_graded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject rows that carry a final average."""
    graded, _ = I.graded_rows(_payloads(spark, data_dir))
    return graded.select("request_id", "student_number", "term", *I.CELL_COLUMNS)


def payload_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each payload's term label."""
    return I.payload_terms(_payloads(spark, data_dir), _calendar(spark, data_dir))


def payload_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load's degree program from its oldest page's program box."""
    html = I.payload_html(_payloads(spark, data_dir))
    return I.payload_programs(html, _calendar(spark, data_dir))


def payload_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that could not be decoded, appended to the error log."""
    store = TableStore.fresh(spark, checkpoint_root(spark), "ingest-errors")
    log = I.payload_error_log(_payloads(spark, data_dir))
    store.append(ERRORS, log, batch_id=0)
    return store.read_log(ERRORS, log.schema)


def only_pages(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of the ``wanted`` pages (request_id, term), which grow with the feed.

    Files hold them in a small part of the memory that they take, so Spark
    would take them for a small table and send all of them to the driver.
    """
    return rows.join(wanted.hint("merge"), ["request_id", "term"], "left_semi")


def run_ingest(spark: SparkSession, payloads: DataFrame, calendar: DataFrame,
               store: TableStore, batch_id: int = 0,
               choose: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write staging rows, the rejects quarantine and the error log for whole loads.

    Bodies are decoded once and written, and typed rows are written once, so
    staging, rejects and the error log each read a materialized input instead
    of re-parsing the pages.
    """
    parse_pages(payloads, calendar, store, batch_id)
    stage_pages(store, calendar, store, batch_id, choose)


def parse_pages(payloads: DataFrame, calendar: DataFrame, store: TableStore, batch_id: int = 0) -> None:
    """Write the decoded bodies and the typed rows of whole loads."""
    store.write_version(DECODED, I.decode_payloads(payloads), batch_id)
    decoded = store.read(DECODED, version=batch_id)
    store.write_version(TYPED, I.typed_rows(I.graded_of(I.html_of(decoded)), calendar), batch_id)


def stage_pages(parsed: TableStore, calendar: DataFrame, store: TableStore, batch_id: int = 0,
                choose: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write staging rows, rejects and errors of the pages that ``parsed`` holds.

    ``choose`` may pick the pages to ingest, now that it is known what they
    hold: it gets the rows fit for staging, and returns the (request_id, term)
    of the pages wanted.
    """
    decoded, typed = (parsed.read(name, version=batch_id) for name in (DECODED, TYPED))
    if choose is not None:
        wanted = choose(typed.filter("reason is null"))
        decoded, typed = only_pages(decoded, wanted), only_pages(typed, wanted)
    staged, rejects = I.stage(typed, I.html_of(decoded), calendar)
    errors = I.errors_of(decoded)
    store.write_version(STAGING, staged, batch_id)
    store.write_version(REJECTS, rejects, batch_id)
    store.append(ERRORS, errors, batch_id)


def ingest_grade_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of every landed payload, as written by the ingest job."""
    store = TableStore.fresh(spark, checkpoint_root(spark), "ingest")
    run_ingest(spark, _payloads(spark, data_dir), _calendar(spark, data_dir), store)
    return store.read(STAGING)


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded rows the ingest quarantines, with the reason."""
    store = TableStore.fresh(spark, checkpoint_root(spark), "ingest")
    run_ingest(spark, _payloads(spark, data_dir), _calendar(spark, data_dir), store)
    return store.read(REJECTS)


def payload_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: failed, list-less and unknown-term responses, staged and rejected rows."""
    return I.payload_load_quality(_payloads(spark, data_dir), _calendar(spark, data_dir))
