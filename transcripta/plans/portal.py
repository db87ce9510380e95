"""Portal requests: routing, audit log, usage and the per-student load state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transcripta.operators import checks, delta, state, usage
from transcripta.session import checkpoint_root
from transcripta.sources import TableStore, read_table

AUDIT = "audit_logs_session"
ACCOUNTS = "account_state"


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def request_user_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or returning student at each portal request."""
    req, acc, rows, pay = _t(spark, data_dir, "portal_requests", "account_state", "grade_rows", "grade_payloads")
    return delta.request_user_category(req, acc, rows, pay).select("request_id", "student_number", "user_category")


def delta_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms the delta variant fetches per request, or CACHED_USER when served from storage."""
    req, acc, rows, pay, cal = _t(spark, data_dir, "portal_requests", "account_state", "grade_rows",
                                  "grade_payloads", "term_calendar")
    return delta.fetch_plan(req, acc, rows, pay, cal).select(
        "request_id", "student_number", "user_category", "high_water_term", "terms_to_fetch")


def delta_fetch_plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch plan that refills every missing term and never serves from storage alone."""
    req, acc, rows, pay, cal = _t(spark, data_dir, "portal_requests", "account_state", "grade_rows",
                                  "grade_payloads", "term_calendar")
    return delta.fetch_plan(req, acc, rows, pay, cal, refresh=True).select(
        "request_id", "student_number", "user_category", "high_water_term", "terms_to_fetch")


def portal_pages_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal pages per month when every term is requested each time, versus only the missing ones."""
    requests, calendar = _t(spark, data_dir, "portal_requests", "term_calendar")
    return usage.portal_pages_saved(requests, delta_fetch_plan(spark, data_dir), calendar)


def session_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per portal request, appended to the session audit table."""
    req, acc, rows, pay, cal = _t(spark, data_dir, "portal_requests", "account_state", "grade_rows",
                                  "grade_payloads", "term_calendar")
    log = delta.session_audit_log(req, acc, rows, pay, cal)
    store = TableStore.fresh(spark, checkpoint_root(spark), "audit")
    store.append(AUDIT, log, batch_id=0)
    return store.read_log(AUDIT, log.schema)


def monthly_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, active, successful and first-time students per month."""
    (req,) = _t(spark, data_dir, "portal_requests")
    return usage.monthly_active_students(req)


def portal_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of successful login latency per month."""
    (req,) = _t(spark, data_dir, "portal_requests")
    return usage.portal_latency_quantiles(req)


def account_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account state with students first seen in the feed added."""
    acc, rows = _t(spark, data_dir, "account_state", "grade_rows")
    return state.account_registration(acc, rows)


def account_state_refresh_if_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account state refreshed only where the high-water term moved."""
    acc, rows = _t(spark, data_dir, "account_state", "grade_rows")
    return state.refresh_if_changed(acc, rows)


def load_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state after every load, written as the state table."""
    acc, rows = _t(spark, data_dir, "account_state", "grade_rows")
    out = state.load_state_upsert(acc, rows)
    store = TableStore.fresh(spark, checkpoint_root(spark), "state")
    store.write_version(ACCOUNTS, out, 0)
    return store.read(ACCOUNTS)


def staging_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows the target keys and widths would reject, per load."""
    (rows,) = _t(spark, data_dir, "grade_rows")
    return checks.staging_constraint_violations(rows)
