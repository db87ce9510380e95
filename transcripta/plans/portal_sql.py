"""Reference SQL (DuckDB dialect) for the portal, state and constraint reports."""

MONTHLY_ACTIVE_STUDENTS_SQL = """
WITH firsts AS (SELECT student_number, strftime(min(requested_at), '%Y-%m') AS month
                FROM portal_requests GROUP BY student_number)
SELECT m.month, m.requests, m.students, m.successful_students,
       (SELECT count(*) FROM firsts f WHERE f.month = m.month) AS first_time_students
FROM (SELECT strftime(requested_at, '%Y-%m') AS month, count(*) AS requests,
             count(DISTINCT student_number) AS students,
             count(DISTINCT CASE WHEN portal_error IS NULL THEN student_number END) AS successful_students
      FROM portal_requests GROUP BY 1) m
"""

_FEED = """(SELECT student_number, max(program) AS program, max(term_code) AS last_term
            FROM grade_rows GROUP BY student_number)"""

ACCOUNT_REGISTRATION_SQL = f"""
SELECT student_number, program, last_term FROM account_state
UNION ALL
SELECT f.student_number, f.program, f.last_term FROM {_FEED} f
WHERE f.student_number NOT IN (SELECT student_number FROM account_state)
"""

ACCOUNT_STATE_REFRESH_IF_CHANGED_SQL = f"""
SELECT coalesce(a.student_number, f.student_number) AS student_number,
       CASE WHEN a.student_number IS NULL THEN f.program
            WHEN f.student_number IS NOT NULL AND a.last_term IS DISTINCT FROM f.last_term THEN f.program
            ELSE a.program END AS program,
       CASE WHEN a.student_number IS NULL THEN f.last_term
            WHEN f.student_number IS NOT NULL AND a.last_term IS DISTINCT FROM f.last_term THEN f.last_term
            ELSE a.last_term END AS last_term
FROM account_state a FULL OUTER JOIN {_FEED} f ON a.student_number = f.student_number
"""

LOAD_STATE_UPSERT_SQL = """
WITH loads AS (
  SELECT student_number, request_id, landed_at, max(program) AS program, max(term_code) AS last_term
  FROM grade_rows GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY student_number ORDER BY landed_at, request_id) AS first_rank,
            row_number() OVER (PARTITION BY student_number ORDER BY landed_at DESC, request_id DESC) AS last_rank
  FROM loads),
feed AS (
  SELECT student_number,
         max(CASE WHEN first_rank = 1 THEN program END) AS program,
         max(CASE WHEN last_rank = 1 THEN last_term END) AS last_term
  FROM ordered GROUP BY student_number)
SELECT coalesce(a.student_number, f.student_number) AS student_number,
       CASE WHEN a.student_number IS NULL THEN f.program ELSE a.program END AS program,
       CASE WHEN f.student_number IS NULL THEN a.last_term ELSE f.last_term END AS last_term
FROM account_state a FULL OUTER JOIN feed f ON a.student_number = f.student_number
"""

STAGING_CONSTRAINT_VIOLATIONS_SQL = """
SELECT request_id, student_number, 'null_subject_number' AS kind, term_code,
       CAST(NULL AS INTEGER) AS subject_number, count(*) AS rows
FROM grade_rows WHERE subject_number IS NULL GROUP BY request_id, student_number, term_code
UNION ALL
SELECT request_id, student_number, 'null_equivalent_grade', term_code, NULL, count(*)
FROM grade_rows WHERE equivalent_grade IS NULL GROUP BY request_id, student_number, term_code
UNION ALL
SELECT request_id, student_number, 'duplicate_key', term_code, subject_number, count(*)
FROM grade_rows WHERE subject_number IS NOT NULL
GROUP BY request_id, student_number, term_code, subject_number HAVING count(*) >= 2
UNION ALL
SELECT request_id, student_number, 'program_too_long', NULL, NULL, count(*)
FROM grade_rows WHERE length(program) > 50 GROUP BY request_id, student_number
"""

_LANDED = """
landed AS (
  SELECT request_id FROM grade_rows UNION SELECT request_id FROM grade_payloads),
landed_terms AS (
  SELECT request_id, term_code FROM grade_rows
  UNION
  SELECT p.request_id, c.term_code FROM grade_payloads p JOIN term_calendar c ON c.term = p.term),
known AS (
  SELECT r.request_id,
         r.student_number IN (SELECT student_number FROM account_state)
         OR EXISTS (SELECT 1 FROM portal_requests e JOIN landed l ON l.request_id = e.request_id
                    WHERE e.student_number = r.student_number AND e.portal_error IS NULL
                      AND (e.requested_at < r.requested_at
                           OR (e.requested_at = r.requested_at AND e.request_id < r.request_id))) AS known
  FROM portal_requests r)
"""

REQUEST_USER_CATEGORY_SQL = "WITH " + _LANDED + """
SELECT r.request_id, r.student_number,
       CASE WHEN k.known THEN 'RETURNING_USER' ELSE 'NEW_USER' END AS user_category
FROM portal_requests r JOIN known k USING (request_id)
"""

_PLAN = "WITH " + _LANDED + """,
loaded AS (
  SELECT r.request_id, lt.term_code
  FROM portal_requests r
  JOIN portal_requests e ON e.student_number = r.student_number AND e.portal_error IS NULL
       AND (e.requested_at < r.requested_at OR (e.requested_at = r.requested_at AND e.request_id < r.request_id))
  JOIN landed_terms lt ON lt.request_id = e.request_id),
hw AS (
  SELECT r.request_id, r.student_number, k.known,
         coalesce(greatest(a.last_term, (SELECT max(term_code) FROM loaded l WHERE l.request_id = r.request_id)),
                  a.last_term, (SELECT max(term_code) FROM loaded l WHERE l.request_id = r.request_id), 0)
           AS high_water_term
  FROM portal_requests r JOIN known k USING (request_id)
  LEFT JOIN account_state a ON a.student_number = r.student_number),
missing AS (
  SELECT h.request_id, c.term, c.term_code
  FROM hw h JOIN term_calendar c ON
     NOT h.known
     OR (c.term_code NOT IN (SELECT term_code FROM loaded l WHERE l.request_id = h.request_id)
         AND {hole_rule}))
"""

_PLAN_SELECT = """
SELECT h.request_id, h.student_number,
       CASE WHEN {cached} THEN 'CACHED_USER'
            WHEN h.known THEN 'RETURNING_USER' ELSE 'NEW_USER' END AS user_category,
       CAST(h.high_water_term AS INTEGER) AS high_water_term,
       CASE WHEN {cached} THEN []
            ELSE coalesce((SELECT list(m.term ORDER BY m.term_code) FROM missing m
                           WHERE m.request_id = h.request_id), []) END AS terms_to_fetch
FROM hw h
"""

_CACHED = """(h.known AND (SELECT count(*) FROM missing m WHERE m.request_id = h.request_id) = 1
             AND (SELECT max(term_code) FROM missing m WHERE m.request_id = h.request_id)
                 = (SELECT max(term_code) FROM term_calendar))"""

DELTA_FETCH_PLAN_SQL = (_PLAN.format(hole_rule="c.term_code > h.high_water_term")
                        + _PLAN_SELECT.format(cached=_CACHED))

DELTA_FETCH_PLAN_REFRESH_SQL = (_PLAN.format(hole_rule="TRUE") + _PLAN_SELECT.format(cached="FALSE"))

PORTAL_PAGES_SAVED_SQL = "WITH plan AS (" + DELTA_FETCH_PLAN_SQL + """),
per AS (
  SELECT strftime(r.requested_at, '%Y-%m') AS month, count(*) AS requests,
         count(*) * (SELECT count(*) FROM term_calendar) AS full_pages,
         CAST(sum(coalesce(len(p.terms_to_fetch), 0)) AS BIGINT) AS delta_pages,
         count(*) FILTER (WHERE p.user_category = 'CACHED_USER') AS cached_requests
  FROM portal_requests r JOIN plan p USING (request_id) WHERE r.portal_error IS NULL GROUP BY 1)
SELECT *, 1 - delta_pages / nullif(full_pages, 0) AS saved_share FROM per
"""

SESSION_AUDIT_LOG_SQL = "WITH plan AS (" + DELTA_FETCH_PLAN_SQL + """),
landed2 AS (
  SELECT request_id, term_code FROM grade_rows
  UNION
  SELECT p.request_id, c.term_code FROM grade_payloads p JOIN term_calendar c ON c.term = p.term),
per AS (SELECT request_id, count(*) AS n, max(term_code) AS mx FROM landed2 GROUP BY request_id)
SELECT r.request_id AS log_id, r.request_id, r.student_number,
       CASE WHEN r.portal_error IS NOT NULL THEN 'PORTAL_ERROR' ELSE p.user_category END AS user_category,
       CASE WHEN r.portal_error IS NOT NULL OR p.user_category = 'CACHED_USER' THEN 0.0
            ELSE r.portal_latency_sec END AS portal_latency_sec,
       CASE WHEN r.portal_error IS NOT NULL THEN 0.0 ELSE r.total_session_sec END AS total_session_sec,
       CAST(CASE WHEN r.portal_error IS NOT NULL THEN 0 ELSE coalesce(per.n, 0) END AS INTEGER) AS rows_processed,
       CAST(CASE WHEN r.portal_error IS NOT NULL THEN 0 ELSE per.mx END AS INTEGER) AS last_term,
       CASE WHEN r.portal_error IS NOT NULL THEN substr(r.portal_error, 1, 50) ELSE 'SUCCESS' END AS status
FROM portal_requests r JOIN plan p USING (request_id) LEFT JOIN per USING (request_id)
"""

PAYLOAD_TERMS_SQL = """
SELECT p.payload_id, p.term, c.term IS NOT NULL AS matched, c.semester, c.school_year, c.term_code
FROM grade_payloads p LEFT JOIN term_calendar c ON c.term = p.term
"""
