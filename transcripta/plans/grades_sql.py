"""Reference SQL (DuckDB dialect) stating what the grade reports return.

Each constant is an independent, declarative statement of one report over the
input tables registered as views; the tests compare the Spark jobs with it.
Averages are exact: grades as integer ten-thousandths, the quotient rounded
half up in integers.
"""

_LATEST_TERMS = """
WITH lv AS (
  SELECT *, min(school_year) OVER (PARTITION BY request_id, student_number) AS first_year
  FROM grade_rows),
lvl AS (
  SELECT *, CASE WHEN school_year - first_year + 1 BETWEEN 1 AND 4
                 THEN school_year - first_year + 1 END AS academic_level
  FROM lv),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY student_number, term_code
                         ORDER BY landed_at DESC, request_id DESC) AS rk
  FROM lvl),
latest AS (SELECT * FROM ranked WHERE rk = 1),
agg AS (
  SELECT student_number, term_code,
    CAST(sum(CASE WHEN units IS NOT NULL AND equivalent_grade IS NOT NULL
                  THEN units * CAST(round(equivalent_grade * 10000) AS BIGINT) END) AS BIGINT) AS s_eq,
    CAST(sum(CASE WHEN units IS NOT NULL AND final_average IS NOT NULL AND NOT isnan(final_average)
                  THEN units * CAST(round(final_average * 10000) AS BIGINT) END) AS BIGINT) AS s_fin,
    CAST(sum(units) AS BIGINT) AS u,
    max(program) AS program, max(academic_level) AS year_level, max(semester) AS semester,
    max(school_year) AS school_year
  FROM latest GROUP BY student_number, term_code),
g AS (
  SELECT *,
    CASE WHEN u <> 0 THEN (2 * coalesce(s_eq, 0) + 10 * u) // (20 * u) END AS t_eq,
    CASE WHEN u <> 0 THEN (2 * coalesce(s_fin, 0) + 10 * u) // (20 * u) END AS t_fin
  FROM agg)
"""

_HONORS = """CASE WHEN {t} BETWEEN 1000 AND 1250 THEN 'President''s lister'
     WHEN {t} BETWEEN 1260 AND 1750 THEN 'Dean''s lister' ELSE 'None' END"""

TERM_WEIGHTED_AVERAGE_SQL = _LATEST_TERMS + """
SELECT student_number, term_code, t_eq / 1000.0 AS general_weighted_average, u AS total_units FROM g
"""

TERM_HONORS_SQL = _LATEST_TERMS + f"""
SELECT student_number, term_code, t_eq / 1000.0 AS general_weighted_average,
       {_HONORS.format(t='t_eq')} AS academic_honors FROM g
"""

HONOR_ROLL_SQL = _LATEST_TERMS + f"""
SELECT student_number, term_code, program, year_level, semester, school_year,
       t_eq / 1000.0 AS general_weighted_average, {_HONORS.format(t='t_eq')} AS academic_honors
FROM g WHERE {_HONORS.format(t='t_eq')} <> 'None'
"""

VARIANT_GWA_COMPARISON_SQL = _LATEST_TERMS + f"""
SELECT student_number, term_code, t_eq / 1000.0 AS equivalent_gwa,
       {_HONORS.format(t='t_eq')} AS equivalent_honors,
       t_fin / 1000.0 AS final_gwa, {_HONORS.format(t='t_fin')} AS final_honors,
       (t_fin - t_eq) / 1000.0 AS difference,
       {_HONORS.format(t='t_eq')} <> {_HONORS.format(t='t_fin')} AS honors_differ
FROM g
"""

HONORS_GAP_TERMS_SQL = _LATEST_TERMS + f"""
SELECT student_number, term_code, t_eq / 1000.0 AS general_weighted_average,
       {_HONORS.format(t='t_eq')} AS academic_honors, 'Dean''s lister' AS contiguous_honors
FROM g WHERE t_eq BETWEEN 1251 AND 1259
"""

HONORS_BY_PROGRAM_TERM_SQL = _LATEST_TERMS + f"""
SELECT program, term_code, {_HONORS.format(t='t_eq')} AS academic_honors, count(*) AS students
FROM g GROUP BY ALL
"""

COHORT_TERM_SUMMARY_SQL = _LATEST_TERMS + f""",
fy AS (SELECT student_number, min(school_year) AS first_year FROM grade_rows GROUP BY student_number)
SELECT first_year, term_code, count(*) AS students, count(t_eq) FILTER (WHERE s_eq IS NOT NULL) AS graded,
       avg(t_eq / 1000.0) FILTER (WHERE s_eq IS NOT NULL) AS mean_gwa,
       count(*) FILTER (WHERE {_HONORS.format(t='t_eq')} = 'President''s lister') AS presidents,
       count(*) FILTER (WHERE {_HONORS.format(t='t_eq')} = 'Dean''s lister') AS deans
FROM g JOIN fy USING (student_number) GROUP BY first_year, term_code
"""

STUDENT_TRANSCRIPT_SQL = _LATEST_TERMS + f"""
SELECT student_number, CAST(count(*) AS INTEGER) AS term_count,
       CAST(count(*) FILTER (WHERE {_HONORS.format(t='t_eq')} <> 'None') AS INTEGER) AS honors_terms,
       list({{'term_code': term_code, 'general_weighted_average': t_eq / 1000.0,
              'total_units': u, 'academic_honors': {_HONORS.format(t='t_eq')}}} ORDER BY term_code) AS terms
FROM g GROUP BY student_number
"""

YEAR_STATUS_BY_SEMESTER_SQL = _LATEST_TERMS + """
SELECT student_number, term_code // 10 AS school_year,
       bool_or(term_code % 10 = 1) AS has_semester_1, bool_or(term_code % 10 = 2) AS has_semester_2,
       CASE WHEN bool_or(term_code % 10 = 2) THEN 'Finished' ELSE 'On-going' END AS status,
       avg(t_eq / 1000.0) AS yearly_mean
FROM g GROUP BY student_number, term_code // 10
"""

LATEST_LOAD_PER_TERM_SQL = """
SELECT student_number, program, subject_number, code, descriptive, units, final_average,
       equivalent_grade, remarks, semester, school_year, term_code, request_id, landed_at
FROM (SELECT *, rank() OVER (PARTITION BY student_number, term_code
                             ORDER BY landed_at DESC, request_id DESC) AS rk FROM grade_rows)
WHERE rk = 1
"""

STANDARD_YEAR_LEVELS_SQL = """
SELECT *, CASE WHEN school_year - first_year + 1 BETWEEN 1 AND 4
               THEN school_year - first_year + 1 END AS academic_level
FROM (SELECT *, min(school_year) OVER (PARTITION BY request_id, student_number) AS first_year
      FROM grade_rows)
"""

ANCHORED_YEAR_LEVELS_SQL = """
SELECT *, CASE WHEN school_year - first_year + 1 BETWEEN 1 AND 4
               THEN school_year - first_year + 1 END AS academic_level
FROM (SELECT *, min(school_year) OVER (PARTITION BY student_number) AS first_year FROM grade_rows)
"""

STUDENT_FIRST_YEAR_SQL = """
SELECT student_number, min(school_year) AS first_year FROM grade_rows GROUP BY student_number
"""

TERM_ATTRIBUTES_SQL = """
WITH lvl AS (
  SELECT *, CASE WHEN school_year - min(school_year) OVER (PARTITION BY request_id, student_number) + 1
                      BETWEEN 1 AND 4
                 THEN school_year - min(school_year) OVER (PARTITION BY request_id, student_number) + 1
            END AS academic_level
  FROM grade_rows)
SELECT student_number, term_code, max(academic_level) AS year_level, max(program) AS program,
       max(remarks) AS remarks, max(semester) AS semester, max(school_year) AS school_year
FROM lvl GROUP BY student_number, term_code
"""

RETAKE_SUBJECTS_SQL = """
WITH latest AS (""" + LATEST_LOAD_PER_TERM_SQL + """),
per_term AS (
  SELECT student_number, code, term_code, min(equivalent_grade) AS g
  FROM latest WHERE code IS NOT NULL GROUP BY ALL),
per_code AS (
  SELECT student_number, code, count(*) AS terms, min(term_code) AS first_term, max(term_code) AS last_term
  FROM per_term GROUP BY ALL HAVING count(*) >= 2)
SELECT c.student_number, c.code, c.terms, c.first_term, c.last_term, f.g AS first_grade, l.g AS last_grade
FROM per_code c
JOIN per_term f ON f.student_number = c.student_number AND f.code = c.code AND f.term_code = c.first_term
JOIN per_term l ON l.student_number = c.student_number AND l.code = c.code AND l.term_code = c.last_term
"""

STUDENT_YEAR_SCAFFOLD_SQL = """
WITH fy AS (SELECT student_number, min(school_year) AS first_year FROM grade_rows GROUP BY student_number),
ranges AS (SELECT * FROM (VALUES ('standard', 2022, 2026), ('inverted', 2024, 2025)) r(variant, lo, hi)),
yrs AS (
  SELECT fy.student_number, r.variant, y.year
  FROM fy, ranges r, range(2000, 2100) y(year)
  WHERE y.year BETWEEN r.lo AND r.hi AND y.year >= fy.first_year)
SELECT student_number, variant, CAST(year AS INTEGER) AS year,
       EXISTS (SELECT 1 FROM grade_rows g WHERE g.student_number = yrs.student_number
               AND g.school_year = yrs.year) AS has_rows
FROM yrs
"""
