"""Medallion layers over the versioned record: nested history, term facts, years.

The subject history keeps, per student, level and semester, an array of every
current subject up to and including that term.  Arrays are built per term
first (bounded by one term's subjects) and then concatenated along a running
window over the student's terms, so no step collects a student's whole record
into one row before it has to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from transcripta import schemas
from transcripta.functions import grades as G
from transcripta.operators import metrics as M
from transcripta.operators import versioning as V

STANDARD_YEARS = (2022, 2026)


def ordered_subject() -> Column:
    """A record row as an array element (``e``), behind the fields that arrays are sorted by."""
    return F.struct(
        F.col("term_code").alias("k_term"), F.col("subject_number").alias("k_subject"),
        F.col("code").alias("k_code"), F.col("equivalent_grade").alias("k_grade"),
        F.col("entry_number").alias("k_entry"),
        F.struct(
            F.col("academic_level").alias("year_level"), "semester", "school_year", "subject_number",
            "code", "descriptive", G.grade_decimal2(F.col("equivalent_grade")).alias("equivalent_grade"),
            "units", "remarks", "term_code", "entry_number").alias("e"))


def subject_history(current: DataFrame, years=STANDARD_YEARS) -> DataFrame:
    """Cumulative subject arrays per (student, year_level, semester, school_year).

    ``current`` holds the current versions (``versioning.current_versions``).
    Rows outside ``years`` are left out; elements are ordered by term_code,
    subject_number, code, equivalent_grade and entry_number.
    """
    lo, hi = years
    rows = current.filter(F.col("school_year").between(lo, hi))
    per_term = (rows.groupBy("student_number", "term_code")
                .agg(F.sort_array(F.collect_list(ordered_subject())).alias("items"))
                .withColumn("items", F.transform("items", lambda x: x["e"])))
    running = (Window.partitionBy("student_number").orderBy("term_code")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = per_term.select(
        "student_number", "term_code",
        F.flatten(F.collect_list("items").over(running)).alias("student_stats"))
    groups = (rows.filter(F.col("academic_level").isNotNull())
              .select("student_number", F.col("academic_level").alias("year_level"), "semester",
                      "school_year", "term_code").distinct())
    program = V.student_program(current)
    return (groups.join(cumulative, ["student_number", "term_code"])
            .join(program, "student_number", "left")
            .select("student_number", "program", "year_level", "semester", "school_year",
                    F.col("student_stats").cast(F.ArrayType(schemas.SUBJECT_STATS)).alias("student_stats")))


def current_term_subjects(history: DataFrame) -> DataFrame:
    """Unnest each snapshot to the elements of its own level and semester."""
    own = F.filter("student_stats", lambda x: (x["year_level"] == F.col("year_level"))
                   & (x["semester"] == F.col("semester")))
    return (history.select("student_number", "program", F.explode(own).alias("s"))
            .select("student_number", "program", F.col("s.year_level"), F.col("s.semester"),
                    F.col("s.school_year"), F.col("s.subject_number"), F.col("s.code"),
                    F.col("s.descriptive"), F.col("s.equivalent_grade"), F.col("s.units"),
                    F.col("s.remarks"), F.col("s.term_code"), F.col("s.entry_number")))


def term_facts(subjects: DataFrame, record: DataFrame) -> DataFrame:
    """Term averages and honors from unnested history, attributes from the whole record.

    Subjects keep the highest entry per (student, code) among themselves;
    attributes are the independent maxima over every stored version, so a
    'Passed' remark hides a 'Failed' one.
    """
    s = subjects.filter(F.col("code").isNotNull())
    top = s.groupBy("student_number", "code").agg(F.max("entry_number").alias("entry_number"))
    return _averages(s.join(top, ["student_number", "code", "entry_number"], "left_semi"), record)


def current_term_facts(record: DataFrame, years=STANDARD_YEARS) -> DataFrame:
    """``term_facts`` of a fresh history of the whole record, without building its arrays.

    Each snapshot of a level and semester shows the subjects of its own and all
    earlier terms with that level and semester, so a subject counts once for
    every such snapshot from its term on.
    """
    rows = V.current_versions(record).filter(F.col("school_year").between(*years) & F.col("academic_level").isNotNull())
    key = ["student_number", "academic_level", "semester", "term_code"]
    from_here_on = (Window.partitionBy(*key[:3]).orderBy(F.desc("term_code"))
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    snapshots = (rows.select(*key, "school_year").distinct()
                 .select(*key, F.count("*").over(from_here_on).alias("snapshots")).distinct())
    shown = rows.join(snapshots, key).select(
        "student_number", "term_code", G.grade_decimal2(F.col("equivalent_grade")).alias("equivalent_grade"),
        (F.col("units") * F.col("snapshots")).alias("units"))
    return _averages(shown, record)


def _averages(subjects: DataFrame, record: DataFrame) -> DataFrame:
    """Term facts of exactly these subjects."""
    sums = (subjects.groupBy("student_number", "term_code")
            .agg(G.weighted_sum(F.col("equivalent_grade").cast("double"), F.col("units")).alias("w"),
                 G.units_sum(F.col("units")).alias("u")))
    attrs = (record.groupBy("student_number", "term_code")
             .agg(F.max("academic_level").alias("year_level"), F.max("program").alias("program"),
                  F.max("remarks").alias("remarks"), F.max("semester").alias("semester"),
                  F.max("school_year").alias("school_year")))
    f = M.with_average(sums.join(attrs, ["student_number", "term_code"]), "w", "u")
    return f.select("student_number", "program", "year_level", "general_weighted_average",
                    F.col("u").cast("int").alias("total_units"),
                    G.honors_label(F.col("gwa_t")).alias("academic_honors"),
                    "term_code", "remarks", "semester", "school_year")


def year_summary(facts: DataFrame, record: DataFrame) -> DataFrame:
    """Yearly gold rows: yearly mean, running mean, awards pair, status and standing."""
    per_level = M.yearly_rollup(facts)
    pairs = M.semester_pairs(facts).drop("s1_term_code", "s2_term_code")
    joined = per_level.join(pairs, ["student_number", "year_level"], "inner")
    with_cum = M.running_cumulative_average(joined, order_cols=("school_year",))
    first = record.groupBy("student_number").agg(F.min("school_year").alias("first_year"))
    out = with_cum.join(first, "student_number")
    years = F.col("school_year") - F.col("first_year")
    return out.select("student_number", "program", "year_level", "general_weighted_average",
                      "cumulative_average", F.col("total_units").cast("int").alias("total_units"),
                      "academic_awards", "school_year_status", "school_year",
                      M.standard_standing(years).alias("academic_level"))


def term_report(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Term results for every successful request of a student with facts."""
    ok = requests.filter(F.col("portal_error").isNull()).select("request_id", "student_number")
    return ok.join(facts, "student_number").select(
        "request_id", "student_number", "term_code", "year_level", "semester",
        "general_weighted_average", "academic_honors")


def subject_report(record: DataFrame, requests: DataFrame) -> DataFrame:
    """Every stored version of a student's subjects, once per successful request."""
    ok = requests.filter(F.col("portal_error").isNull()).select("request_id", "student_number")
    versions = record.select("student_number", "term_code", "subject_number", "entry_number",
                             "descriptive", "equivalent_grade", "units", "remarks", "academic_level",
                             "semester")
    return ok.join(versions, "student_number").select(
        "request_id", "student_number", "term_code", "subject_number", "entry_number",
        "descriptive", "equivalent_grade", "units", "remarks", "academic_level", "semester")
