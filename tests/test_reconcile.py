"""Stored term results compared with what their source gives now."""

import compare
from transcripta.operators import reconcile

SOURCE_SQL = """
WITH latest AS (
  SELECT DISTINCT * FROM (
    SELECT *, rank() OVER (PARTITION BY student_number, term_code ORDER BY landed_at DESC, request_id DESC) AS place
    FROM grade_rows)
  WHERE place = 1 AND subject_number IS NOT NULL AND equivalent_grade IS NOT NULL)
SELECT student_number, term_code, sum(units)::BIGINT AS source_units,
       floor(sum(units * equivalent_grade::DECIMAL(18,4)) * 1000 / nullif(sum(units), 0) + 0.5) / 1000 AS source_average
FROM latest GROUP BY ALL
"""


def test_missing_and_outdated_terms(spark):
    def metrics(*rows):
        return spark.createDataFrame(rows, "student_number long, term_code int, general_weighted_average double, academic_honors string")

    current = metrics((1, 20231, 1.2, "P"), (1, 20232, 2.0, "None"), (1, 20241, None, "None"), (2, 20231, 1.5, "D"),
                      (2, 20232, 1.5, "D"), (3, 20231, 3.0, "None"))
    stored = metrics((1, 20231, 1.5, "D"), (1, 20232, 2.5, "None"), (1, 20241, None, "None"), (3, 20232, 1.0, "P"))
    accounts = spark.createDataFrame([(2, 20231), (3, None)], "student_number long, last_term int")
    assert sorted(tuple(r) for r in reconcile.outdated_terms(current, stored, accounts).collect()) == [
        (1, 20231, "outdated", 1.5, 1.2, "D", "P", True),
        (1, 20232, "outdated", 2.5, 2.0, "None", "None", False),
        (2, 20232, "missing", None, 1.5, None, "D", False),
        (3, 20231, "missing", None, 3.0, None, "None", False),
    ]
