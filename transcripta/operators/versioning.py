"""The versioned grade record: a changed grade becomes a new entry number.

Loads apply one after another in load order.  For each load row, the stored
rows holding the highest entry number of the same student and subject code
(optionally also the same term) decide its entry: a different grade is a
correction stored at ``max + 1``; an equal grade keeps the stored entry; a
subject never seen starts at 1.  A candidate whose (student, term, subject
number, grade, entry) is already stored is skipped, and nothing stored is ever
changed or deleted.  Of several rows of one load with that key the smallest is
stored, compared column by column.  Other columns can be tracked besides the
grade; a row then differs when any of them does.

Whether a load stores a row depends on everything stored before it, so the
replay is a fold, not a join.  Every step only looks at one student's rows,
and different subject codes of a student only meet through a shared storage
key, so the fold runs per (student, code) in ``mapInPandas`` -- Spark
hash-partitions rows by that group, sorts them by group and load, and each
task replays them as they come, holding one load at a time -- and falls back to
whole students only where codes did meet.  The record
is append-only, so an incremental run only needs the stored rows of the
students in the new loads and returns just the rows it adds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from transcripta import schemas
from transcripta.functions.tasks import ship_package
from transcripta.operators import loads as L
from transcripta.session import checkpoint_root

ship_package()

VERSION_SCHEMA = T.StructType(
    [f for f in schemas.GRADE_ROWS.fields if f.name in schemas.RECORD_COLUMNS]
    + [T.StructField("academic_level", T.IntegerType()),
       T.StructField("entry_number", T.IntegerType()),
       T.StructField("request_id", T.LongType()),
       T.StructField("landed_at", T.TimestampNTZType()),
       T.StructField("is_correction", T.BooleanType())])
# Keep the record's natural column order.
VERSION_SCHEMA = T.StructType(
    [VERSION_SCHEMA[c] for c in schemas.RECORD_COLUMNS]
    + [VERSION_SCHEMA["request_id"], VERSION_SCHEMA["landed_at"], VERSION_SCHEMA["is_correction"]])

_LOAD_COLUMNS = [c for c in schemas.RECORD_COLUMNS if c != "entry_number"] + ["request_id", "landed_at"]

# The fold only sees what decides an entry number; all other columns are joined
# back by the row's number in its load, which keeps the Arrow batches narrow.
_KEY_COLUMNS = ["student_number", "landed_at", "request_id", "term_code", "subject_number", "code",
                "equivalent_grade"]
STORED_KEYS = T.StructType(
    [schemas.GRADE_ROWS[c] for c in ["student_number", "request_id", "term_code", "subject_number",
                                      "code", "equivalent_grade"]]
    + [T.StructField("entry_number", T.IntegerType()), T.StructField("is_correction", T.BooleanType()),
       T.StructField("_row", T.IntegerType())])


def load_rows(rows: DataFrame) -> DataFrame:
    """Staging rows ready to version: year level from their own load, keys present."""
    return (L.standard_year_levels(rows)
            .filter(F.col("subject_number").isNotNull() & F.col("equivalent_grade").isNotNull())
            .select(*_LOAD_COLUMNS))


def _none(v):
    return None if v is None or v is pd.NA or (isinstance(v, float) and v != v) else v


# Positions in a fold row: (_stored, student, landed_at, request_id, term, subject, code, grade, tracked, row, entry, group).
_S, _STU, _AT, _REQ, _TERM, _SUBJ, _CODE, _GRADE, _TRACKED, _ROW, _ENTRY, _GROUP = range(12)


class StudentReplay:
    """Applies incoming loads, one after another, on top of what is stored.

    Only what decides later loads is kept: the values at the highest entry of
    each version key, and a bit for each entry number under which a term,
    subject and grade is stored.  ``by_term`` keys versions by (code, term)
    instead of code, so a retaken subject is versioned per attempt.
    """

    def __init__(self, by_term: bool):
        self.by_term = by_term
        self.stored: dict = {}  # (term, subject, grade) -> bits of its entry numbers
        self.state: dict = {}  # version key -> [max entry, set of tracked values (grade first) at that entry]

    def _version_key(self, code, term):
        return (code, term) if self.by_term else code

    def _store(self, term, subj, grade, entry) -> bool:
        """Note the key as stored; False if it was before."""
        bits = self.stored.setdefault((term, subj, grade), bytearray())
        byte, bit = entry >> 3, 1 << (entry & 7)
        if byte >= len(bits):
            bits.extend(bytes(byte + 1 - len(bits)))
        new = not bits[byte] & bit
        bits[byte] |= bit
        return new

    def _remember(self, code, term, values, entry) -> None:
        if code is None:
            return
        cur = self.state.get(self._version_key(code, term))
        if cur is None or entry > cur[0]:
            self.state[self._version_key(code, term)] = [entry, {values}]
        elif entry == cur[0]:
            cur[1].add(values)

    def add_stored(self, r: tuple) -> None:
        """Take in a row that the record already holds."""
        values, entry = (float(r[_GRADE]), r[_TRACKED]), int(r[_ENTRY])
        self._store(int(r[_TERM]), int(r[_SUBJ]), values[0], entry)
        self._remember(_none(r[_CODE]), int(r[_TERM]), values, entry)

    def apply(self, load: list) -> list:
        """The keys that one load's rows (one per distinct key, in the order of their numbers) add.

        Each is (student, request_id, term, subject, code, grade, entry, is_correction, row).
        """
        candidates = []
        changed = set()
        for r in load:
            code = _none(r[_CODE])
            term, subj, values = int(r[_TERM]), int(r[_SUBJ]), (float(r[_GRADE]), r[_TRACKED])
            row = (int(r[_STU]), int(r[_REQ]), int(r[_ROW]))
            cur = self.state.get(self._version_key(code, term)) if code is not None else None
            if cur is None:
                candidates.append((code, term, subj, values, 1, False, row))
                continue
            top, latest = cur
            if any(v != values for v in latest):
                candidates.append((code, term, subj, values, top + 1, True, row))
                changed.add((code, term))
            if values in latest:
                candidates.append((code, term, subj, values, top, False, row))
        added, stored_now = [], []
        for code, term, subj, values, entry, is_change, row in candidates:
            if not is_change and code is not None and (code, term) in changed:
                continue
            if not self._store(term, subj, values[0], entry):
                continue
            stored_now.append((code, term, values, entry))
            student, request, at = row
            added.append((student, request, term, subj, code, values[0], entry, is_change, at))
        for stored in stored_now:
            self._remember(*stored)
        return added


_FOLD_INPUT = T.StructType(
    [T.StructField("_stored", T.BooleanType())]
    + [schemas.GRADE_ROWS[c] for c in _KEY_COLUMNS]
    + [T.StructField("_tracked", T.StringType()), T.StructField("_row", T.IntegerType()),
       T.StructField("entry_number", T.IntegerType()), T.StructField("_group", T.StringType())])


def subject_group(code) -> "F.Column":
    """Codes that differ only in case or surrounding spaces fold together."""
    return F.upper(F.trim(code))


def _fold_partitions(by_term: bool, by_code: bool):
    """mapInPandas body: rows arrive sorted by group, stored ones first and then load by load.

    A group is a student, or a student's subject code when ``by_code``.  Only
    the current load's rows and the group's state are held, however many loads
    a group has.  Each Arrow batch becomes plain tuples once.
    """
    names = list(_FOLD_INPUT.names)
    out_cols = list(STORED_KEYS.names)

    def run(batches):
        group, at, replay, load = None, None, None, []
        for pdf in batches:
            out = []
            for row in zip(*[pdf[c].tolist() for c in names]):
                its_group = (row[_STU], _none(row[_GROUP])) if by_code else row[_STU]
                its_load = None if row[_S] else (row[_AT], row[_REQ])
                if load and (its_group != group or its_load != at):
                    out.extend(replay.apply(load))
                    load = []
                if replay is None or its_group != group:
                    replay = StudentReplay(by_term)
                group, at = its_group, its_load
                if row[_S]:
                    replay.add_stored(row)
                else:
                    load.append(row)
            if out:
                yield pd.DataFrame(out, columns=out_cols)
        if load and (out := replay.apply(load)):
            yield pd.DataFrame(out, columns=out_cols)
    return run


_NULL_GROUP = "\u0000"  # group label of rows without a code


def _fold_by(fold_in: DataFrame, by_term: bool, by_code: bool) -> DataFrame:
    group = ["student_number", "_group"] if by_code else ["student_number"]
    return (fold_in.select(*_FOLD_INPUT.names)
            .repartition(*group)
            .sortWithinPartitions(*group, F.desc("_stored"), "landed_at", "request_id", "_row")
            .mapInPandas(_fold_partitions(by_term, by_code), STORED_KEYS))


_KEY = ["student_number", "term_code", "subject_number", "equivalent_grade", "entry_number"]


def _clashes(added: DataFrame) -> DataFrame:
    """(student_number, groups): subject groups that stored the same key in separate folds."""
    g = F.coalesce(subject_group(F.col("code")), F.lit(_NULL_GROUP))
    return (added.groupBy(*_KEY).agg(F.sort_array(F.collect_set(g)).alias("groups"))
            .filter(F.size("groups") > 1).select("student_number", "groups").distinct())


_COMPONENTS = T.StructType([T.StructField("student_number", T.LongType()),
                            T.StructField("_group", T.StringType()),
                            T.StructField("_component", T.StringType())])


def _components(batches):
    """mapInPandas body: union-find over each student's clashing groups; each group maps to its smallest member."""
    def find(parent, x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pdf in batches:
        out = []
        for student, clashes in zip(pdf["student_number"].tolist(), pdf["clashes"]):
            parent: dict = {}
            for groups in clashes:
                for other in groups[1:]:
                    a, b = find(parent, groups[0]), find(parent, other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
            out += [(student, g, find(parent, g)) for g in list(parent)]
        yield pd.DataFrame(out, columns=list(_COMPONENTS.names))


def _fold(fold_in: DataFrame, record: DataFrame | None, by_term: bool) -> DataFrame:
    """Stored keys the incoming loads add, folding per subject group where that is exact.

    Versions of different codes interact only when two of them would store the
    same (student, term, subject, grade, entry) key.  The loads are first
    folded per (student, subject group) -- codes equal up to case and spaces
    share a group -- which splits a heavily refreshed student into one group
    per subject.  If no added key then appears in two groups (or repeats a
    key stored before), no cross-group block can have happened and the result
    is exact.  Groups that did meet are merged into connected components and
    folded again; students still clashing after that are folded whole.
    """
    checkpoint_root(fold_in.sparkSession)  # the checkpoints below go to the shared folder
    fold_in = fold_in.withColumn("_group", F.coalesce(subject_group(F.col("code")), F.lit(_NULL_GROUP)))
    first = _fold_by(fold_in, by_term, by_code=True).checkpoint()
    whole = None
    if record is not None:
        whole = (first.select(*_KEY).join(record.select(*_KEY), _KEY, "left_semi")
                 .select("student_number").distinct())
    clashes = _clashes(first)
    mapping = (clashes.groupBy("student_number").agg(F.collect_list("groups").alias("clashes"))
               .mapInPandas(_components, _COMPONENTS).checkpoint())
    if whole is not None:
        mapping = mapping.join(whole, "student_number", "left_anti")
    redo_students = mapping.select("student_number").distinct()
    exact = first.join(clashes.select("student_number").distinct(), "student_number", "left_anti")
    if whole is not None:
        exact = exact.join(whole, "student_number", "left_anti")
    merged_in = (fold_in.join(redo_students, "student_number", "left_semi")
                 .join(mapping, ["student_number", "_group"], "left")
                 .withColumn("_group", F.coalesce(F.col("_component"), F.col("_group"))))
    second = _fold_by(merged_in, by_term, by_code=True).checkpoint()
    still = (second.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
             .select("student_number").distinct())
    if whole is not None:
        still = still.unionByName(whole).distinct()
    settled = second.join(still, "student_number", "left_anti")
    redo = _fold_by(fold_in.join(still, "student_number", "left_semi"), by_term, by_code=False)
    return exact.unionByName(settled).unionByName(redo)


def _tracked_values(columns) -> "F.Column":
    """The tracked columns besides the grade as one exact text; a null is left out, so it differs from any value."""
    return F.to_json(F.struct(*columns)) if columns else F.lit("")


def apply_loads(record: DataFrame | None, loads: DataFrame, by_term: bool = False, tracked=()) -> DataFrame:
    """Rows that ``loads`` (output of ``load_rows``) add to ``record`` (VERSION_SCHEMA).

    ``tracked`` names columns whose change makes a new version, besides the
    grade.  Only the deciding columns go through the fold, and only stored rows
    of students present in ``loads`` are shuffled to it.  Rows are numbered
    within their load from the smallest; what the fold stores takes its other
    columns from the row of that number.  The new record is ``record`` plus the
    returned rows.
    """
    in_load = Window.partitionBy("request_id", "student_number").orderBy(*_LOAD_COLUMNS)
    loads = loads.withColumn("_row", F.row_number().over(in_load))
    keys_in = (loads.withColumn("_tracked", _tracked_values(tracked))
               .groupBy(*_KEY_COLUMNS, "_tracked").agg(F.min("_row").alias("_row"))
               .select(F.lit(False).alias("_stored"), *_KEY_COLUMNS, "_tracked", "_row",
                       F.lit(None).cast("int").alias("entry_number")))
    if record is None:
        fold_in = keys_in
    else:
        touched = loads.select("student_number").distinct()
        relevant = record.join(touched, "student_number", "left_semi")
        fold_in = keys_in.unionByName(relevant.select(
            F.lit(True).alias("_stored"), "student_number",
            F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(None).cast("long").alias("request_id"),
            "term_code", "subject_number", "code", "equivalent_grade", _tracked_values(tracked).alias("_tracked"),
            F.lit(None).cast("int").alias("_row"), "entry_number"))
    place = ["student_number", "request_id", "_row"]
    stored = _fold(fold_in, record, by_term).select(*place, "entry_number", "is_correction")
    return loads.join(stored, place).select(*VERSION_SCHEMA.names)


def bronze_versions(rows: DataFrame, by_term: bool = False, tracked=()) -> DataFrame:
    """The whole record built from an empty start by every load of ``rows``."""
    return apply_loads(None, load_rows(rows), by_term, tracked)


def record_columns(record: DataFrame) -> DataFrame:
    return record.select(*schemas.RECORD_COLUMNS)


def grade_corrections(record: DataFrame) -> DataFrame:
    """Stored rows that were new versions of an already stored subject."""
    return (record.filter(F.col("is_correction"))
            .select("student_number", "code", "term_code", "subject_number", "equivalent_grade",
                    "entry_number", "request_id"))


def subject_max_versions(record: DataFrame) -> DataFrame:
    """Highest entry number per student and exact code (NULL code is its own group)."""
    return record.groupBy("student_number", "code").agg(F.max("entry_number").alias("max_entry"))


def current_versions(record: DataFrame, key=("student_number", "code")) -> DataFrame:
    """Every row at the highest entry number of its key; ties all kept, NULL code never.

    The maxima come from a partial aggregation and rows are kept by a semi-join
    on (key, entry_number) rather than a window over a possibly hot student.
    """
    r = record.filter(F.col("code").isNotNull())
    top = r.groupBy(*key).agg(F.max("entry_number").alias("entry_number"))
    return r.join(top, [*key, "entry_number"], "left_semi").select(*record.columns)


def student_program(current: DataFrame) -> DataFrame:
    """One program per student: the greatest program string (binary order)."""
    return current.groupBy("student_number").agg(F.max("program").alias("program"))
