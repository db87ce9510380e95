"""Hand-derived cases for rounding, honors, versioning, history and merges.

All rows are invented for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transcripta import schemas
from transcripta.functions import grades as G
from transcripta.operators import history as H
from transcripta.operators import inverted as INV
from transcripta.operators import metrics as M
from transcripta.operators import versioning as V

F2 = [  # term_code, subject_number, code, units, final_average, equivalent_grade
    (20231, 1, "MATH1", 3, 1.10, 1.00),
    (20231, 2, "ENG1", 3, 1.40, 1.50),
    (20232, 1, "MATH2", 4, 1.60, 1.50),
    (20232, 2, "ENG2", 2, 2.10, 2.00),
    (20241, 1, "STAT1", 3, 2.10, 2.00),
    (20241, 2, "PHYS1", 2, 2.40, 2.50),
]


def grade_rows(spark, loads, student=1001, program="Bachelor of Science in Statistics"):
    """loads: list of lists of (term_code, subject_number, code, units, final, equivalent)."""
    out = []
    for i, load in enumerate(loads):
        landed = dt.datetime(2025, 1, 1) + dt.timedelta(days=i)
        for term, subj, code, units, fin, eq in load:
            out.append((student, program, subj, code, code, units, fin, eq, "Passed", term % 10, term // 10,
                        term, 500 + i, landed))
    return spark.createDataFrame(out, schemas.GRADE_ROWS)


def record_of(spark, loads, by_term=False):
    return V.bronze_versions(grade_rows(spark, loads), by_term).cache()


def facts_of(record):
    return H.term_facts(H.current_term_subjects(H.subject_history(V.current_versions(record))), record)


def test_rounding_and_bands(spark):
    rows = [(1, 1000), (2, 1250), (3, 1260), (4, 1750), (5, 999), (6, 1251), (7, 1259), (8, 1751), (9, None)]
    df = spark.createDataFrame(rows, "id int, t long")
    got = {r.id: r.h for r in df.select("id", G.honors_label(F.col("t")).alias("h")).collect()}
    assert got == {1: G.PRESIDENTS, 2: G.PRESIDENTS, 3: G.DEANS, 4: G.DEANS, 5: "None", 6: "None",
                   7: "None", 8: "None", 9: "None"}


@pytest.mark.parametrize("units,grades,expected,label", [
    ([29, 1], [1.25, 1.50], 1.258, "None"),
    ([3, 1], [1.25, 1.50], 1.313, G.DEANS),
    ([0, 0], [1.25, 1.50], None, "None"),
])
def test_weighted_average_half_up(spark, units, grades, expected, label):
    df = spark.createDataFrame(list(zip(units, grades)), "units int, g double")
    agg = df.agg(G.weighted_sum(F.col("g"), F.col("units")).alias("w"), G.units_sum(F.col("units")).alias("u"))
    r = M.with_average(agg, "w", "u").select("general_weighted_average", G.honors_label(F.col("gwa_t")).alias("h")).first()
    assert r.general_weighted_average == expected and r.h == label


def test_first_load_standard(spark):
    record = record_of(spark, [F2])
    assert record.count() == 6 and {r.entry_number for r in record.collect()} == {1}
    facts = {r.term_code: (r.general_weighted_average, r.academic_honors, r.year_level, r.total_units)
             for r in facts_of(record).collect()}
    assert facts == {20231: (1.25, G.PRESIDENTS, 1, 6), 20232: (1.667, G.DEANS, 1, 6), 20241: (2.2, "None", 2, 5)}
    years = {r.year_level: r for r in H.year_summary(facts_of(record), record).collect()}
    assert years[1].general_weighted_average == pytest.approx(1.4585)
    assert years[1].cumulative_average == pytest.approx(1.4585)
    assert years[1].academic_awards == "President's lister : Dean's lister"
    assert years[1].school_year_status == "Finished" and years[1].total_units == 12
    assert years[2].cumulative_average == pytest.approx(1.82925)
    assert years[2].academic_awards == "None : On-going" and years[2].school_year_status == "On-going"
    assert {r.academic_level for r in years.values()} == {"Undergraduate"}


def test_history_arrays_grow(spark):
    snaps = H.subject_history(V.current_versions(record_of(spark, [F2]))).collect()
    sizes = {(r.year_level, r.semester): len(r.student_stats) for r in snaps}
    assert sizes == {(1, 1): 2, (1, 2): 4, (2, 1): 6}


def test_first_load_inverted(spark):
    metrics = INV.term_metrics(INV.detail_rows(grade_rows(spark, [F2]))).cache()
    got = {r.term_code: (r.general_weighted_average, r.academic_honors) for r in metrics.collect()}
    assert got == {20231: (1.25, G.PRESIDENTS), 20232: (1.767, "None"), 20241: (2.22, "None")}
    hist = INV.student_term_history(metrics).collect()
    assert len(hist) == 1
    h = hist[0]
    assert (h.school_year, h.general_weighted_average, h.cumulative_average, len(h.student_stats),
            h.semester_status) == (2024, pytest.approx(2.22), pytest.approx(2.22), 1, "On-going")
    wide = {r.school_year: r for r in INV.student_term_history(metrics, years=(2023, 2025)).collect()}
    assert wide[2023].general_weighted_average == pytest.approx(1.5085)
    assert len(wide[2023].student_stats) == 2 and wide[2023].semester_status == "Finished"
    assert wide[2024].cumulative_average == pytest.approx(1.86425) and len(wide[2024].student_stats) == 3
    assert wide[2024].student_stats[0].school_year == "2023 - 2024"


def test_correction_adds_a_version(spark):
    corrected = [r if r[2] != "ENG1" else (20231, 2, "ENG1", 3, 1.40, 2.00) for r in F2]
    record = record_of(spark, [F2, corrected])
    assert record.count() == 7
    eng = V.current_versions(record).filter(F.col("code") == "ENG1").collect()
    assert [(r.entry_number, r.equivalent_grade) for r in eng] == [(2, 2.0)]
    facts = {r.term_code: (r.general_weighted_average, r.academic_honors) for r in facts_of(record).collect()}
    assert facts[20231] == (1.5, G.DEANS)
    years = {r.year_level: r for r in H.year_summary(facts_of(record), record).collect()}
    assert years[1].general_weighted_average == pytest.approx(1.5835)
    assert years[2].cumulative_average == pytest.approx(1.89175)
    again = record_of(spark, [F2, corrected, F2])
    assert again.count() == 8
    assert V.grade_corrections(again).count() == 2


RETAKE_A = (20231, 1, "CHEM1", 3, 5.0, 5.0)
RETAKE_B = (20232, 1, "CHEM1", 3, 2.0, 2.0)


def _added_per_load(record):
    return sorted((r.request_id, r.term_code, r.entry_number) for r in record.collect())


def test_retake_flip_flops(spark):
    both = record_of(spark, [[RETAKE_A, RETAKE_B]] * 4)
    assert _added_per_load(both) == [(500, 20231, 1), (500, 20232, 1), (501, 20231, 2), (501, 20232, 2),
                                     (502, 20231, 3), (502, 20232, 3), (503, 20231, 4), (503, 20232, 4)]
    later = record_of(spark, [[RETAKE_A], [RETAKE_A, RETAKE_B], [RETAKE_A, RETAKE_B], [RETAKE_A, RETAKE_B]])
    assert _added_per_load(later) == [(500, 20231, 1), (501, 20232, 2), (502, 20231, 3), (503, 20232, 4)]
    keyed = record_of(spark, [[RETAKE_A], [RETAKE_A, RETAKE_B], [RETAKE_A, RETAKE_B]], by_term=True)
    assert _added_per_load(keyed) == [(500, 20231, 1), (501, 20232, 1)]


def test_missing_first_semester(spark):
    rows = [(20242, 1, "A", 1, 2.0, 2.0), (20251, 1, "B", 1, 1.5, 1.5), (20252, 1, "C", 1, 1.0, 1.0)]
    record = record_of(spark, [rows])
    years = H.year_summary(facts_of(record), record).collect()
    assert len(years) == 1
    y = years[0]
    assert (y.year_level, y.general_weighted_average, y.cumulative_average, y.school_year_status) == \
        (2, 1.25, 1.25, "Finished")
    metrics = INV.term_metrics(INV.detail_rows(grade_rows(spark, [rows])))
    hist = {r.school_year: r for r in INV.student_term_history(metrics).collect()}
    assert len(hist[2024].student_stats) == 1 and hist[2024].cumulative_average == pytest.approx(2.0)
    assert len(hist[2025].student_stats) == 3 and hist[2025].cumulative_average == pytest.approx(1.625)
    assert hist[2024].semester_status == hist[2025].semester_status == "On-going"


def test_renumbered_subjects_match_literal_replay(spark):
    """Swapped subject numbers make codes share storage keys; the split fold must stay exact."""
    import brute_replay as B

    loads = [
        [(20231, 1, "MATH1", 3, 1.5, 1.5), (20231, 2, "ENG1", 3, 1.5, 1.5), (20231, 3, "pe1 ", 2, 2.0, 2.0)],
        [(20231, 1, "ENG1", 3, 1.5, 1.5), (20231, 2, "MATH1", 3, 1.5, 1.5), (20231, 3, "PE1", 2, 2.0, 2.0)],
        [(20231, 1, "ENG1", 3, 1.5, 1.5), (20231, 2, "MATH1", 3, 2.0, 2.0), (20231, 3, None, 2, 2.0, 2.0)],
        [(20231, 1, "MATH1", 3, 2.0, 2.0), (20231, 2, "ENG1", 3, 1.5, 1.5), (20231, 3, "PE1", 2, 2.5, 2.5)],
    ]
    df = grade_rows(spark, loads)
    rows = [r.asDict() for r in df.collect()]
    key = lambda r: (r["term_code"], r["subject_number"], r["code"], r["equivalent_grade"], r["entry_number"],
                     r["is_correction"])
    for by_term in (False, True):
        got = sorted(key(r.asDict()) for r in V.bronze_versions(df, by_term).collect())
        exp = sorted(key(r) for r in B.bronze(rows, by_term))
        assert got == exp
