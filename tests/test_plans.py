"""Plan properties: no row-at-a-time Python, no cross products, pruned scans."""

import pytest

from transcripta.plans import grades, payloads, portal


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [grades.honor_roll, grades.term_weighted_average, grades.variant_gwa_comparison,
           grades.cohort_term_summary, grades.student_transcript, grades.retake_subjects,
           grades.latest_load_per_term, grades.term_attributes, portal.delta_fetch_plan,
           portal.request_user_category, portal.monthly_active_students, portal.load_state_upsert,
           portal.staging_constraint_violations, payloads.payload_load_quality, payloads.payload_programs]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_cross_products_or_python_rows(spark, root, job):
    plan = _plan(job(spark, f"{root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def _read_schemas(spark, df) -> list:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return [line.split("ReadSchema: ", 1)[1] for line in text.splitlines() if line.startswith("ReadSchema: ")]


def test_scan_reads_only_needed_columns(spark, root):
    for schema in _read_schemas(spark, grades.term_weighted_average(spark, f"{root}/sf0.001")):
        fields = {f.split(":")[0] for f in schema[len("struct<"):-1].split(",")}
        assert fields <= {"student_number", "term_code", "request_id", "landed_at", "units",
                          "equivalent_grade"}, fields


def test_every_window_is_partitioned(spark, root):
    for job in REPORTS:
        plan = _plan(job(spark, f"{root}/sf0.001"))
        for line in plan.splitlines():
            if "windowspecdefinition(" in line:
                assert "windowspecdefinition(specifiedwindowframe" not in line, job.__name__
