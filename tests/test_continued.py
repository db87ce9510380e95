"""A job that continues from its stored tables ends with those of one run over everything."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare
from transcripta import schemas
from transcripta.operators import history as H
from transcripta.operators import versioning as V
from transcripta.plans import continued
from transcripta.sources import read_table
from transcripta.streaming import jobs


def _rows(df):
    return Counter(tuple(compare.norm(r[c]) for c in sorted(df.columns)) for r in df.collect())


@pytest.fixture(scope="module")
def runs(spark, root):
    """(tables of one run, those after a second run with ten more loads, the files between the runs, students of the ten)."""
    rows = read_table(spark, f"{root}/sf0.001", "grade_rows")
    whole = continued.apply_new_loads(spark, rows, tempfile.mkdtemp(prefix="continued-"), buckets=64)
    loads = sorted((r.student_number, r.landed_at, r.request_id)
                   for r in rows.select("student_number", "landed_at", "request_id").distinct().collect())
    by_student = Counter(student for student, _, _ in loads)
    two = [student for student, n in by_student.most_common(2)]
    # The last five loads of one student, and five from the middle of another's: these arrive after later ones were applied.
    later = [at[2] for at in loads if at[0] == two[0]][-5:] + [at[2] for at in loads if at[0] == two[1]][3:8]
    folder = tempfile.mkdtemp(prefix="continued-")
    store = continued.apply_new_loads(spark, rows.where(~F.col("request_id").isin(later)), folder, buckets=64)
    before = {name: store.bucket_paths(name) for name in (jobs.RECORD, jobs.FACTS, jobs.YEARS, jobs.SILVER)}
    return whole, continued.apply_new_loads(spark, rows, folder, buckets=64), before, two


def test_second_run_ends_with_the_tables_of_one_run(runs):
    whole, store, _, _ = runs
    for name in (jobs.RECORD, jobs.SILVER, jobs.FACTS, jobs.YEARS, continued.CHANGES):
        assert _rows(store.read(name)) == _rows(whole.read(name)), name


def test_only_buckets_of_students_with_new_loads_are_written(spark, runs):
    _, store, before, students = runs
    own = spark.createDataFrame([(s,) for s in students], "student_number bigint").select(store._bucket())
    touched = {r[0] for r in own.collect()}
    for name, paths in before.items():
        after = store.bucket_paths(name)
        assert {bucket for bucket in after if after[bucket] != paths.get(bucket)} == touched & set(after), name
        assert len(after) > len(touched)


def test_changes_add_up_to_the_stored_rows(runs):
    store = runs[1]
    changes = continued.load_changes(store)
    sums = changes.agg(*[F.sum(f"{c}_added") for c in ("record", "history", "facts", "years")]).first()
    history = store.read(jobs.SILVER).select("student_number", "year_level", "semester").distinct().count()
    assert sums[0] == store.read(jobs.RECORD).count() and sums[1] == history
    assert (sums[2], sums[3]) == (store.read(jobs.FACTS).count(), store.read(jobs.YEARS).count())


def test_reports_read_the_stored_tables(spark, root, runs):
    store, requests = runs[1], read_table(spark, f"{root}/sf0.001", "portal_requests")
    record = V.bronze_versions(read_table(spark, f"{root}/sf0.001", "grade_rows"))
    assert _rows(continued.stored_subject_report(store, requests)) == _rows(H.subject_report(record, requests))
    assert continued.stored_term_report(store, requests).count() > 0


def test_feed_without_rows(spark):
    store = continued.apply_new_loads(spark, spark.createDataFrame([], schemas.GRADE_ROWS), tempfile.mkdtemp(prefix="continued-"))
    assert continued.load_changes(store).collect() == []
