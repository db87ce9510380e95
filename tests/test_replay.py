"""Closed-form and per-student replays equal literal load-by-load replays."""

from collections import Counter

import duckdb
import pandas as pd
import pytest

import brute_replay as B
import compare
from transcripta.operators import inverted as INV
from transcripta.operators import versioning as V
from transcripta.sources import read_table

RECORD = ["student_number", "program", "academic_level", "subject_number", "code", "descriptive", "units",
          "final_average", "equivalent_grade", "remarks", "semester", "school_year", "term_code",
          "entry_number"]


@pytest.fixture(scope="module")
def rows(data_dir):
    rel = duckdb.sql(f"select * from '{data_dir}/grade_rows.parquet'")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _counter(rs, cols):
    return Counter(tuple(compare.norm(r[c]) for c in cols) for r in rs)


@pytest.mark.parametrize("by_term, tracked", [(False, ()), (True, ()), (True, ("units", "remarks"))])
def test_record(spark, data_dir, rows, by_term, tracked):
    got = V.bronze_versions(read_table(spark, data_dir, "grade_rows"), by_term, tracked).collect()
    exp = B.bronze(rows, by_term, tracked)
    assert _counter(got, [*RECORD, "is_correction"]) == _counter(exp, [*RECORD, "is_correction"])


def test_delta_variant(spark, data_dir, rows):
    detail, metrics, history = B.inverted(rows)
    d = INV.detail_rows(read_table(spark, data_dir, "grade_rows")).cache()
    key = ["student_number", "term_code", "subject_number"]
    assert _counter(d.collect(), key) == _counter(detail, key)
    m = INV.term_metrics(d).cache()
    mcols = ["student_number", "term_code", "general_weighted_average", "total_units", "academic_honors",
             "year_level", "semester", "school_year"]
    assert _counter(m.collect(), mcols) == _counter(metrics, mcols)
    h = INV.written_once_history(m).collect()
    hcols = ["student_number", "school_year", "year_level", "general_weighted_average", "cumulative_average",
             "semester_status", "student_stats", "academic_level"]
    assert _counter(h, hcols) == _counter(history, hcols)


@pytest.mark.parametrize("by_code", [True, False])
def test_replay_holds_no_more_than_a_load(by_code):
    """A student's first versions come out before the last loads have been read."""
    read = []

    def batches():
        for n in range(50):
            read.append(n)
            yield pd.DataFrame([(False, 1, pd.Timestamp(2024, 1, 1) + pd.Timedelta(days=n), n, 20231, 1, "MATH1", 1.0 + n % 2,
                                 "", 1, None, "MATH1")], columns=V._FOLD_INPUT.names)

    added = V._fold_partitions(False, by_code)(batches())
    assert next(added)["entry_number"].tolist() == [1]
    assert len(read) < 5
    assert pd.concat(added)["entry_number"].tolist() == list(range(2, 51))
