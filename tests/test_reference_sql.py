"""Each report equals its reference SQL run by DuckDB over the same tables."""

import pytest

import compare
from transcripta.plans import grades, grades_sql, portal, portal_sql, payloads, standard

CASES = [
    (grades.term_weighted_average, grades_sql.TERM_WEIGHTED_AVERAGE_SQL),
    (grades.term_honors, grades_sql.TERM_HONORS_SQL),
    (grades.honor_roll, grades_sql.HONOR_ROLL_SQL),
    (grades.variant_gwa_comparison, grades_sql.VARIANT_GWA_COMPARISON_SQL),
    (grades.honors_gap_terms, grades_sql.HONORS_GAP_TERMS_SQL),
    (grades.honors_by_program_term, grades_sql.HONORS_BY_PROGRAM_TERM_SQL),
    (grades.cohort_term_summary, grades_sql.COHORT_TERM_SUMMARY_SQL),
    (grades.student_transcript, grades_sql.STUDENT_TRANSCRIPT_SQL),
    (grades.year_status_by_semester, grades_sql.YEAR_STATUS_BY_SEMESTER_SQL),
    (grades.latest_load_per_term, grades_sql.LATEST_LOAD_PER_TERM_SQL),
    (grades.standard_year_levels, grades_sql.STANDARD_YEAR_LEVELS_SQL),
    (grades.anchored_year_levels, grades_sql.ANCHORED_YEAR_LEVELS_SQL),
    (grades.student_first_year, grades_sql.STUDENT_FIRST_YEAR_SQL),
    (grades.term_attributes, grades_sql.TERM_ATTRIBUTES_SQL),
    (grades.retake_subjects, grades_sql.RETAKE_SUBJECTS_SQL),
    (standard.student_year_scaffold, grades_sql.STUDENT_YEAR_SCAFFOLD_SQL),
    (portal.monthly_active_students, portal_sql.MONTHLY_ACTIVE_STUDENTS_SQL),
    (portal.account_registration, portal_sql.ACCOUNT_REGISTRATION_SQL),
    (portal.account_state_refresh_if_changed, portal_sql.ACCOUNT_STATE_REFRESH_IF_CHANGED_SQL),
    (portal.load_state_upsert, portal_sql.LOAD_STATE_UPSERT_SQL),
    (portal.staging_constraint_violations, portal_sql.STAGING_CONSTRAINT_VIOLATIONS_SQL),
    (portal.request_user_category, portal_sql.REQUEST_USER_CATEGORY_SQL),
    (portal.delta_fetch_plan, portal_sql.DELTA_FETCH_PLAN_SQL),
    (portal.delta_fetch_plan_refresh, portal_sql.DELTA_FETCH_PLAN_REFRESH_SQL),
    (portal.portal_pages_saved, portal_sql.PORTAL_PAGES_SAVED_SQL),
    (portal.session_audit_log, portal_sql.SESSION_AUDIT_LOG_SQL),
    (payloads.payload_terms, portal_sql.PAYLOAD_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    con = compare.duck(data_dir)
    missing, extra = compare.diff(job(spark, data_dir), con, sql)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
