"""Medallion layers over the versioned record equal a literal computation."""

from collections import Counter

import duckdb
import pytest

import brute_medallion as BM
import brute_replay as B
import compare
from transcripta.operators import history as H
from transcripta.operators import versioning as V
from transcripta.sources import read_table


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    rel = duckdb.sql(f"select * from '{data_dir}/grade_rows.parquet'")
    rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    record = B.bronze(rows)
    hist = BM.history(BM.current(record))
    facts = BM.facts(BM.term_subjects(hist), record)
    return record, hist, facts, BM.years(facts, record)


@pytest.fixture(scope="module")
def spark_record(spark, data_dir):
    return V.bronze_versions(read_table(spark, data_dir, "grade_rows")).cache()


def _c(rows, cols):
    return Counter(tuple(compare.norm(r[c]) for c in cols) for r in rows)


def test_history_snapshots(spark_record, layers):
    got = H.subject_history(V.current_versions(spark_record)).collect()
    # arrays compared on their deciding fields; ties between equal keys are open
    cols = ["student_number", "year_level", "semester", "school_year", "program"]
    assert _c(got, cols) == _c(layers[1], cols)
    size = lambda rs: Counter((r["student_number"], r["year_level"], r["semester"], r["school_year"],
                               len(r["student_stats"])) for r in rs)
    assert size(got) == size(layers[1])


def test_term_facts(spark_record, layers):
    cur = V.current_versions(spark_record)
    got = H.term_facts(H.current_term_subjects(H.subject_history(cur)), spark_record).collect()
    cols = ["student_number", "term_code", "general_weighted_average", "total_units", "academic_honors",
            "year_level", "semester", "school_year"]
    assert _c(got, cols) == _c(layers[2], cols)


def test_term_facts_without_arrays_are_those_of_the_unnested_history(spark_record):
    cur = V.current_versions(spark_record)
    nested = H.term_facts(H.current_term_subjects(H.subject_history(cur)), spark_record)
    plain = H.current_term_facts(spark_record)
    assert plain.columns == nested.columns
    assert _c(plain.collect(), plain.columns) == _c(nested.collect(), plain.columns)
    assert "collect_list" not in plain._jdf.queryExecution().executedPlan().toString()


def test_year_summary(spark_record, layers):
    cur = V.current_versions(spark_record)
    facts = H.term_facts(H.current_term_subjects(H.subject_history(cur)), spark_record)
    got = H.year_summary(facts, spark_record).collect()
    cols = ["student_number", "year_level", "general_weighted_average", "total_units", "academic_awards",
            "school_year_status", "school_year", "academic_level"]
    assert _c(got, cols) == _c(layers[3], cols)
    # the running mean depends on the order of equal school years only
    key = lambda rs: Counter((r["student_number"], r["school_year"]) for r in rs)
    assert key(got) == key(layers[3])
