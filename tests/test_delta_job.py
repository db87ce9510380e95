"""The delta job's fetch plan and reports against a literal replay of each student's requests."""

import datetime
import random

from pyspark.sql import functions as F
from transcripta.operators import loads, reconcile
from transcripta.plans import payloads

CALENDAR = [(f"t{c}", 1 + c % 2, 2020 + c // 2, c) for c in (1, 2, 3, 4)]


def _replay(requests, accounts, landed):
    """Plans of one student's requests in order; only what a request fetched is known to the next."""
    codes = [c for *_, c in CALENDAR]
    known, last = accounts is not None, (accounts or 0)
    for request in requests:
        missing = [c for c in codes if c > last] if known else codes
        cached = known and missing == codes[-1:]
        fetch = [] if cached else missing
        yield request, "CACHED_USER" if cached else "RETURNING_USER" if known else "NEW_USER", last, [f"t{c}" for c in fetch]
        got = [c for c in landed[request] if c in fetch]
        known, last = known or bool(got), max([last, *got])


def test_fetched_pages_are_not_sent_to_the_driver(spark, tmp_path):
    """However small their file is."""
    spark.sql("SELECT id AS request_id, 'term' AS term FROM range(100)").write.parquet(f"{tmp_path}/pages")
    pages = spark.read.parquet(f"{tmp_path}/pages")
    kept = payloads.only_pages(pages, pages.where("request_id < 50"))
    assert kept.count() == 50
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_comparing_terms_sends_no_table_to_the_driver(spark, tmp_path):
    """However small their files are."""
    spark.sql("SELECT id AS student_number, 1 AS term_code, 1 AS last_term, id AS request_id, now()::timestamp_ntz AS landed_at,"
              " 1.5D AS general_weighted_average, 'none' AS academic_honors FROM range(50)").write.parquet(f"{tmp_path}/terms")
    terms = spark.read.parquet(f"{tmp_path}/terms")
    compared = reconcile.outdated_terms(loads.latest_load_per_term(terms), terms.where("student_number < 20"),
                                        terms.withColumn("last_term", F.lit(0)))
    assert {r.problem for r in compared.collect()} == {"missing"} and compared.count() == 30
    assert "Broadcast" not in compared._jdf.queryExecution().executedPlan().toString()
