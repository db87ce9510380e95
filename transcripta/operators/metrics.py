"""Term averages, honors and yearly summaries.

Term figures come from the latest load that carried a term.  They are computed
with two partial aggregations: first per (student, term, load), which bounds
every group by one load's page, then a ``max_by`` over the load key per
(student, term).  No join back to the detail rows is needed, and a heavily
refreshed student is spread over many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from transcripta.functions import grades as G
from transcripta.operators import loads as L


ATTRIBUTES = ("program", "year_level", "semester", "school_year", "remarks")
_SOURCE = {"year_level": "academic_level"}


def _per_load_term(rows: DataFrame, attrs, final: bool) -> DataFrame:
    sums = [G.weighted_sum(F.col("equivalent_grade"), F.col("units")).alias("s_eq"),
            G.units_sum(F.col("units")).alias("u")]
    if final:
        sums.append(G.weighted_sum(F.col("final_average"), F.col("units")).alias("s_fin"))
    return (rows.groupBy("student_number", "term_code", "landed_at", "request_id")
            .agg(*sums, *[F.max(_SOURCE.get(a, a)).alias(a) for a in attrs]))


def latest_term_figures(rows: DataFrame, with_levels: bool = True, attrs=ATTRIBUTES,
                        final: bool = False) -> DataFrame:
    """Per (student, term): exact sums and attribute maxima over the latest load's rows.

    Columns: student_number, term_code, s_eq, u (and s_fin with ``final``)
    plus the requested ``attrs``; only the columns asked for are scanned.
    """
    attrs = list(attrs)
    if "year_level" in attrs:
        rows = L.standard_year_levels(rows) if with_levels else rows.withColumn(
            "academic_level", F.lit(None).cast("int"))
    per_load = _per_load_term(rows, attrs, final)
    cols = ["s_eq", "u"] + (["s_fin"] if final else []) + attrs
    latest = (per_load.groupBy("student_number", "term_code")
              .agg(F.max_by(F.struct(*cols), L.load_key()).alias("t")))
    return latest.select("student_number", "term_code", *[F.col(f"t.{c}").alias(c) for c in cols])


def with_average(df: DataFrame, weighted: str, units: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}gwa_t`` (thousandths) and ``{prefix}general_weighted_average``."""
    t = G.average_thousandths(F.col(weighted), F.col(units))
    return (df.withColumn(f"{prefix}gwa_t", t)
            .withColumn(f"{prefix}general_weighted_average", G.thousandths_to_double(F.col(f"{prefix}gwa_t"))))


def term_weighted_average(rows: DataFrame) -> DataFrame:
    """Unit-weighted mean of equivalent grades per student and term, half up to 3 places."""
    f = with_average(latest_term_figures(rows, attrs=()), "s_eq", "u")
    return f.select("student_number", "term_code", "general_weighted_average",
                    F.col("u").alias("total_units"))


def term_honors(rows: DataFrame, bands=G.HONORS_BANDS) -> DataFrame:
    f = with_average(latest_term_figures(rows, attrs=()), "s_eq", "u")
    return f.select("student_number", "term_code", "general_weighted_average",
                    G.honors_label(F.col("gwa_t"), bands).alias("academic_honors"))


def honor_roll(rows: DataFrame) -> DataFrame:
    """Every student and term on the President's or Dean's list, with term attributes."""
    f = with_average(latest_term_figures(rows), "s_eq", "u")
    f = f.withColumn("academic_honors", G.honors_label(F.col("gwa_t")))
    return (f.filter(F.col("academic_honors") != G.NO_HONORS)
            .select("student_number", "term_code", "program", F.col("year_level").cast("int"),
                    "semester", "school_year", "general_weighted_average", "academic_honors"))


def variant_gwa_comparison(rows: DataFrame) -> DataFrame:
    """Average of equivalent grades against average of raw final averages, per term."""
    f = latest_term_figures(rows, attrs=(), final=True)
    f = with_average(f, "s_eq", "u", "eq_")
    f = with_average(f, "s_fin", "u", "fin_")
    eq_h = G.honors_label(F.col("eq_gwa_t"))
    fin_h = G.honors_label(F.col("fin_gwa_t"))
    diff = G.thousandths_to_double(F.col("fin_gwa_t") - F.col("eq_gwa_t"))
    return f.select(
        "student_number", "term_code",
        F.col("eq_general_weighted_average").alias("equivalent_gwa"),
        eq_h.alias("equivalent_honors"),
        F.col("fin_general_weighted_average").alias("final_gwa"),
        fin_h.alias("final_honors"),
        diff.alias("difference"),
        (eq_h != fin_h).alias("honors_differ"))


def honors_gap_terms(rows: DataFrame) -> DataFrame:
    """Terms averaging 1.251-1.259: no honors, though a worse 1.260 would earn some."""
    f = with_average(latest_term_figures(rows, attrs=()), "s_eq", "u")
    return (f.filter(F.col("gwa_t").between(1251, 1259))
            .select("student_number", "term_code", "general_weighted_average",
                    G.honors_label(F.col("gwa_t")).alias("academic_honors"),
                    G.honors_label(F.col("gwa_t"), G.CONTIGUOUS_BANDS).alias("contiguous_honors")))


def honors_by_program_term(rows: DataFrame) -> DataFrame:
    """Students per program, term and honors label across the population."""
    f = with_average(latest_term_figures(rows, attrs=("program",)), "s_eq", "u")
    f = f.withColumn("academic_honors", G.honors_label(F.col("gwa_t")))
    return (f.groupBy("program", "term_code", "academic_honors")
            .agg(F.count(F.lit(1)).alias("students")))


def cohort_term_summary(rows: DataFrame) -> DataFrame:
    """Per entry cohort and term: students, graded students, mean average, honors counts.

    A term in which no row has both units and a grade has no average and
    doesn't lower the mean.
    """
    figures = with_average(latest_term_figures(rows, attrs=()), "s_eq", "u")
    honors = figures.select(
        "student_number", "term_code", G.honors_label(F.col("gwa_t")).alias("academic_honors"),
        F.when(F.col("s_eq").isNotNull(), F.col("general_weighted_average")).alias("general_weighted_average"))
    first = L.student_first_year(rows)
    j = honors.join(first, "student_number")
    return (j.groupBy("first_year", "term_code")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.count("general_weighted_average").alias("graded"),
                 F.avg("general_weighted_average").alias("mean_gwa"),
                 F.count(F.when(F.col("academic_honors") == G.PRESIDENTS, 1)).alias("presidents"),
                 F.count(F.when(F.col("academic_honors") == G.DEANS, 1)).alias("deans")))


def student_transcript(rows: DataFrame) -> DataFrame:
    """One nested row per student: every term's average, units and honors in term order."""
    f = with_average(latest_term_figures(rows, attrs=()), "s_eq", "u")
    elem = F.struct(F.col("term_code"), F.col("general_weighted_average"),
                    F.col("u").alias("total_units"),
                    G.honors_label(F.col("gwa_t")).alias("academic_honors"))
    t = (f.groupBy("student_number")
         .agg(F.sort_array(F.collect_list(elem)).alias("terms")))
    return t.select("student_number",
                    F.size("terms").alias("term_count"),
                    F.size(F.filter("terms", lambda x: x["academic_honors"] != G.NO_HONORS)).alias("honors_terms"),
                    "terms")


def term_attributes(rows: DataFrame) -> DataFrame:
    """Independent maxima of level, program, remarks, semester and year per student and term."""
    r = L.standard_year_levels(rows)
    return (r.groupBy("student_number", "term_code")
            .agg(F.max("academic_level").alias("year_level"),
                 F.max("program").alias("program"),
                 F.max("remarks").alias("remarks"),
                 F.max("semester").alias("semester"),
                 F.max("school_year").alias("school_year")))


def retake_subjects(rows: DataFrame) -> DataFrame:
    """Subjects taken in two or more terms under one code (exact code comparison)."""
    latest = L.latest_load_per_term(rows).filter(F.col("code").isNotNull())
    per_term = (latest.groupBy("student_number", "code", "term_code")
                .agg(F.min("equivalent_grade").alias("g")))
    return (per_term.groupBy("student_number", "code")
            .agg(F.count(F.lit(1)).alias("terms"),
                 F.min("term_code").alias("first_term"),
                 F.max("term_code").alias("last_term"),
                 F.min_by("g", "term_code").alias("first_grade"),
                 F.max_by("g", "term_code").alias("last_grade"))
            .filter(F.col("terms") >= 2))


def year_status_by_semester(rows: DataFrame) -> DataFrame:
    """Finished when a second semester exists, from the terms actually present."""
    twa = term_weighted_average(rows)
    t = (twa.withColumn("school_year", (F.col("term_code") / 10).cast("int"))
         .withColumn("semester", F.col("term_code") % 10))
    y = (t.groupBy("student_number", "school_year")
         .agg(F.max((F.col("semester") == 1)).alias("has_semester_1"),
              F.max((F.col("semester") == 2)).alias("has_semester_2"),
              F.avg("general_weighted_average").alias("yearly_mean")))
    return y.select("student_number", "school_year", "has_semester_1", "has_semester_2",
                    F.when(F.col("has_semester_2"), "Finished").otherwise("On-going").alias("status"),
                    "yearly_mean")


# -- yearly figures over term facts ---------------------------------------------

def yearly_rollup(facts: DataFrame) -> DataFrame:
    """Per student and year level: plain mean of term averages, summed units."""
    return (facts.groupBy("student_number", "year_level")
            .agg(F.avg("general_weighted_average").alias("general_weighted_average"),
                 F.sum(F.col("total_units").cast("long")).alias("total_units"),
                 F.max("program").alias("program"),
                 F.max("school_year").alias("school_year"),
                 F.count(F.lit(1)).alias("terms")))


def running_cumulative_average(years: DataFrame, order_cols=("school_year",)) -> DataFrame:
    """Running plain mean of the yearly averages, year after year, per student."""
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    w = (Window.partitionBy("student_number").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return years.withColumn("cumulative_average", F.avg("general_weighted_average").over(w))


def semester_pairs(facts: DataFrame) -> DataFrame:
    """Semester-1 facts left-joined to semester-2 facts of the same student and level."""
    s1 = facts.filter(F.col("semester") == 1).select(
        "student_number", "year_level", F.col("term_code").alias("s1_term_code"),
        F.col("academic_honors").alias("s1_honors"))
    s2 = facts.filter(F.col("semester") == 2).select(
        "student_number", F.col("year_level").alias("s2_year_level"),
        F.col("term_code").alias("s2_term_code"), F.col("academic_honors").alias("s2_honors"))
    j = s1.join(s2, (s1.student_number == s2.student_number) & (s1.year_level == s2.s2_year_level), "left")
    matched = F.col("s2_term_code").isNotNull()
    return j.select(
        s1.student_number, "year_level", "s1_term_code", "s2_term_code",
        F.concat_ws("", F.col("s1_honors"), F.lit(" : "),
                    F.when(matched, F.col("s2_honors")).otherwise("On-going")).alias("academic_awards"),
        F.when(matched, "Finished").otherwise("On-going").alias("school_year_status"))


def standard_standing(years_since_first) -> "F.Column":
    return (F.when(years_since_first.between(0, 2), "Undergraduate")
            .when(years_since_first == 3, "Graduate"))


def inverted_standing(years_since_first) -> "F.Column":
    return F.when(years_since_first == 4, "Graduate").otherwise("Undergraduate")


def academic_standing(rollup: DataFrame, first_years: DataFrame) -> DataFrame:
    """Undergraduate or graduate standing per student-year under both variants' rules."""
    j = rollup.filter(F.col("school_year").isNotNull()).join(first_years, "student_number")
    years = (F.col("school_year") - F.col("first_year")).cast("int")
    return j.select("student_number", "year_level", "school_year", years.alias("years"),
                    standard_standing(years).alias("standard_level"),
                    inverted_standing(years).alias("inverted_level"))
