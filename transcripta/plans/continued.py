"""The medallion tables as a job that continues where its last run stopped.

A folder keeps the versioned record, the layers above it and what each applied
load changed in them.  A run looks for loads of the feed that are not among
these, applies them, and writes only the buckets of their students; reports
read the stored tables and replay nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transcripta.operators import by_load, history as H, versioning as V
from transcripta.session import checkpoint_root
from transcripta.sources import TableStore, read_table
from transcripta.sources.store import COMMITS
from transcripta.streaming import jobs

CHANGES = "load_changes"
_NEW = "_new_loads"
_LOAD = ["request_id", "student_number"]
_COUNTS = [f"{table}_{what}" for table in ("history", "facts", "years") for what in ("added", "changed")]
CHANGE_COLUMNS = [*_LOAD, "landed_at", "record_added", *_COUNTS]


def _record(store: TableStore, rows: DataFrame, new: DataFrame, applied: DataFrame | None, last: int | None) -> DataFrame:
    """The whole record of the students with new loads.

    A load that landed before one already applied changes what the later ones
    stored, so its student's loads are replayed from the first.  All other
    students go on from their stored record.
    """
    if applied is None:
        return V.bronze_versions(rows)
    at = F.struct("landed_at", "request_id")
    reached = applied.groupBy("student_number").agg(F.max(at).alias("reached"))
    late = new.join(reached, "student_number").where(at < F.col("reached")).select("student_number").distinct()
    in_order = new.select("student_number").distinct().join(late, "student_number", "left_anti")
    stored = store.read_students(jobs.RECORD, in_order, last)
    stored = store.spark.createDataFrame([], V.VERSION_SCHEMA) if stored is None else stored.select(*V.VERSION_SCHEMA.names)
    more = rows.join(new.join(in_order, "student_number", "left_semi"), _LOAD, "left_semi")
    record = stored.unionByName(V.apply_loads(stored, V.load_rows(more)))
    if late.isEmpty():
        return record
    return record.unionByName(V.bronze_versions(rows.join(late, "student_number", "left_semi")))


def apply_new_loads(spark: SparkSession, rows: DataFrame, folder: str, buckets: int = 16) -> TableStore:
    """Bring the medallion tables under ``folder`` up to date with the staging feed ``rows``.

    The tables end as if every load had been transformed in load order,
    whenever it arrived.  A load must be complete when it is first seen.  A run
    that dies leaves the tables of the run before it in force.  Buckets written
    anew leave their old files behind, so that running reports can go on;
    remove those of versions nobody reads any more from time to time.
    """
    store = TableStore(spark, folder, buckets)
    store.begin()
    last = store.latest_version(COMMITS)
    version = 0 if last is None else last + 1
    applied = None if last is None else store.read(CHANGES, at_most=last)
    new = rows.groupBy(*_LOAD).agg(F.min("landed_at").alias("landed_at"))
    if applied is not None:
        new = new.join(applied, _LOAD, "left_anti")
    store.write_version(_NEW, new, version)
    new = store.read(_NEW, version=version)
    if new.isEmpty():
        return store
    students = new.select("student_number").distinct()
    store.replace_students(jobs.RECORD, _record(store, rows, new, applied, last), students, version, last)
    record = store.read_students(jobs.RECORD, students, version)
    record = spark.createDataFrame([], V.VERSION_SCHEMA) if record is None else record.select(*V.VERSION_SCHEMA.names)
    terms = jobs.write_layers(store, record, students, version, last)
    loads = new if applied is None else new.unionByName(
        applied.join(students, "student_number", "left_semi").select(*new.columns))
    changes = loads.join(by_load.load_changes(record, terms), _LOAD, "left").fillna(0, ["record_added", *_COUNTS])
    store.replace_students(CHANGES, changes.select(*CHANGE_COLUMNS), students, version, last)
    store.commit(version)
    return store


def load_changes(store: TableStore) -> DataFrame:
    """What each applied load added to and changed in the stored tables, one row per load."""
    found = store.read(CHANGES)
    if found is None:
        found = store.spark.createDataFrame([], "request_id long, student_number long, landed_at timestamp_ntz, "
                                            + ", ".join(f"{c} long" for c in CHANGE_COLUMNS[3:]))
    return found.select(*CHANGE_COLUMNS)


def stored_term_report(store: TableStore, requests: DataFrame) -> DataFrame:
    """Term results for every successful request, from the stored term facts."""
    return H.term_report(store.read(jobs.FACTS), requests)


def stored_subject_report(store: TableStore, requests: DataFrame) -> DataFrame:
    """Every stored subject version for every successful request, from the stored record."""
    return H.subject_report(store.read(jobs.RECORD), requests)


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load of the staging feed added to and changed in every medallion table."""
    folder = TableStore.fresh(spark, checkpoint_root(spark), "continued").root
    return load_changes(apply_new_loads(spark, read_table(spark, data_dir, "grade_rows"), folder))
