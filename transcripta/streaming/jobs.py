"""Streaming jobs: each micro-batch of whole loads runs the batch transform's step.

Append-only tables (the versioned record, write-once tables, logs) gain one
batch directory per step; upserted tables (load state, medallion layers) are
dealt into buckets of students, of which a step writes only those it touches.
Either way a retried step replaces only its own output, so every load is
applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transcripta import schemas
from transcripta.operators import by_load, delta, ingest as I, inverted as INV
from transcripta.operators import state, versioning as V
from transcripta.sources import TableStore
from transcripta.sources.store import COMMITS
from transcripta.streaming.runner import LoadStream, read_stream

RECORD = "base_student_grades"
STATE = "account_state"
DETAIL = "stg_student_grades"
METRICS = "fct_student_metrics"
HISTORY = "dim_student_history"
STAGING = "staging"
REJECTS = "payload_rejects"
ERRORS = "payload_error_log"
AUDIT = "audit_logs_session"
SEEN_REQUESTS = "_requests"
SILVER = "int_student_history"
FACTS = "fct_semestral_grades"
YEARS = "dim_academic_years"
TERM_VERSIONS = "fct_semestral_grades_versions"
DECODED = "payloads_decoded"
TYPED = "graded_rows_typed"
LANDED = "_landed"
LANDED_SCHEMA = "request_id long, term string, landed_at timestamp_ntz"


def _log(store: TableStore, name: str, schema, prev: int | None) -> DataFrame:
    if prev is None:
        return store.spark.createDataFrame([], schema)
    return store.read_log(name, schema, at_most=prev)


def _upsert_state(store: TableStore, ready: DataFrame, accounts: DataFrame, version: int, prev: int | None) -> None:
    """Bring the load state of the students in ``ready`` up to date; the first step stores all accounts."""
    students = ready.select("student_number").distinct()
    if prev is None or not store.bucket_paths(STATE, prev):
        before = accounts
        everyone = accounts.select("student_number").union(students).distinct()
    else:
        before = store.read_students(STATE, students, prev)
        before = store.spark.createDataFrame([], schemas.ACCOUNT_STATE) if before is None else before
        everyone = students
    store.replace_students(STATE, state.load_state_upsert(before, ready), everyone, version, prev)


# -- load state ------------------------------------------------------------------

def load_state_step(accounts: DataFrame):
    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        _upsert_state(store, ready, accounts, version, prev)
    return step


# -- versioned record --------------------------------------------------------------

def record_step(by_term: bool = False):
    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        record = _log(store, RECORD, V.VERSION_SCHEMA, prev)
        store.append(RECORD, V.apply_loads(record, V.load_rows(ready), by_term), version)
    return step


# -- delta variant -----------------------------------------------------------------

def inverted_step(accounts: DataFrame):
    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        new_detail = INV.detail_rows(ready)
        old_detail = _log(store, DETAIL, new_detail.schema, prev)
        key = ["student_number", "term_code", "subject_number"]
        store.append(DETAIL, new_detail.join(old_detail.select(*key), key, "left_anti"), version)
        added = store.read_batch(DETAIL, version, new_detail.schema)
        new_metrics = INV.term_metrics(added)
        old_metrics = _log(store, METRICS, new_metrics.schema, prev)
        mkey = ["student_number", "term_code"]
        store.append(METRICS, new_metrics.join(old_metrics.select(*mkey), mkey, "left_anti"), version)
        metrics = store.read_log(METRICS, new_metrics.schema, at_most=version)
        touched = ready.select("student_number").distinct()
        built = INV.written_once_history(metrics.join(touched.hint("merge"), "student_number", "left_semi"))
        old_hist = _log(store, HISTORY, built.schema, prev)
        hkey = ["student_number", "school_year"]
        store.append(HISTORY, built.join(old_hist.select(*hkey), hkey, "left_anti"), version)
        _upsert_state(store, ready, accounts, version, prev)
    return step


# -- ingest --------------------------------------------------------------------------

def ingest_step(calendar: DataFrame):
    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        store.write_version(DECODED, I.decode_payloads(ready), version)
        decoded = store.read(DECODED, version=version)
        store.write_version(TYPED, I.typed_rows(I.graded_of(I.html_of(decoded)), calendar), version)
        staged, rejects = I.stage(store.read(TYPED, version=version), I.html_of(decoded), calendar)
        store.append(STAGING, staged, version)
        store.append(REJECTS, rejects, version)
        store.append(ERRORS, I.errors_of(decoded), version)
    return step


# -- session audit ----------------------------------------------------------------------

def audit_step(accounts: DataFrame, rows: DataFrame, payloads: DataFrame, calendar: DataFrame):
    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        seen = _log(store, SEEN_REQUESTS, schemas.PORTAL_REQUESTS, prev)
        store.append(SEEN_REQUESTS, ready, version)
        so_far = seen.unionByName(ready)
        log = delta.session_audit_log(so_far, accounts, rows, payloads, calendar)
        store.append(AUDIT, log.join(ready.select("request_id"), "request_id", "left_semi"), version)
    return step


# -- medallion layers ------------------------------------------------------------------

def layers(record: DataFrame, terms: DataFrame) -> dict[str, DataFrame]:
    """The layers above the record as a transform after every load leaves them; ``terms`` is every state of its term facts."""
    return {SILVER: by_load.stored_history(record), FACTS: by_load.stored_terms(terms),
            YEARS: by_load.stored_years(terms, record)}


def write_layers(store: TableStore, record: DataFrame, students: DataFrame, version: int, prev: int | None) -> DataFrame:
    """Replace the layers' rows of ``students``, whose whole record is given; returns every state of their term facts."""
    store.write_version(TERM_VERSIONS, by_load.term_versions(record), version)
    terms = store.read(TERM_VERSIONS, version=version)
    for name, rows in layers(record, terms).items():
        store.replace_students(name, rows, students, version, prev)
    return terms


def standard_step():
    """Version the new loads, then bring the layers of their students to where a transform per load leaves them."""
    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        record = _log(store, RECORD, V.VERSION_SCHEMA, prev)
        store.append(RECORD, V.apply_loads(record, V.load_rows(ready)), version)
        touched = ready.select("student_number").distinct()
        record = (store.read_log(RECORD, V.VERSION_SCHEMA, at_most=version)
                  .join(touched, "student_number", "left_semi"))
        write_layers(store, record, touched, version, prev)
    return step


# -- payloads to every table of the medallion variant ------------------------------------

def load_payloads_step(accounts: DataFrame, calendar: DataFrame):
    """Ingest whole loads, then transform what they staged and keep the load state."""
    steps = [standard_step(), load_state_step(accounts)]

    def step(ready: DataFrame, store: TableStore, version: int, prev: int | None) -> None:
        if ready.isEmpty():
            return
        store.append(LANDED, ready.select("request_id", "term", "landed_at"), version)
        ingest_step(calendar)(ready, store, version, prev)
        staged = store.read_batch(STAGING, version).select(*schemas.GRADE_ROWS.names)
        for then in steps:
            then(staged, store, version, prev)
    return step


def log_sessions(store: TableStore, requests: DataFrame, accounts: DataFrame, calendar: DataFrame,
                 settle: str = "1 DAY", complete: bool = False) -> None:
    """Append the audit rows of requests not logged yet whose loads have settled, or of all if the feed is complete.

    The batch is named by the last committed step: logging again after a crash replaces it.
    """
    last = store.latest_version(COMMITS)
    if last is None:
        return
    landed = store.read_log(LANDED, LANDED_SCHEMA, at_most=last)
    if not complete:
        top = landed.agg(F.max("landed_at")).scalar()
        requests = requests.filter(F.col("requested_at") < top - F.expr(f"INTERVAL {settle}"))
    rows = store.spark.createDataFrame([], schemas.GRADE_ROWS)
    log = delta.session_audit_log(requests, accounts, rows, landed, calendar)
    logged = _log(store, AUDIT, log.schema, last - 1)
    store.append(AUDIT, log.join(logged, "request_id", "left_anti"), last)


def run(spark: SparkSession, store: TableStore, stream: DataFrame, schema, step, order_col: str,
        settle: str | None = None, complete: bool = False) -> None:
    LoadStream(spark, store, schema, step, order_col=order_col, settle=settle).run(
        stream, f"{store.root}/_checkpoint", complete)
