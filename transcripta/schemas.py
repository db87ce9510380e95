"""Explicit schemas of the input feeds and of the tables the jobs write.

Reading with a declared schema avoids inference scans over large inputs and
makes a drifting upstream fail loudly instead of silently changing types.
"""

from pyspark.sql import types as T

GRADE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("student_number", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

GRADE_ROWS = T.StructType([
    T.StructField("student_number", T.LongType()),
    T.StructField("program", T.StringType()),
    T.StructField("subject_number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("descriptive", T.StringType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("final_average", T.DoubleType()),
    T.StructField("equivalent_grade", T.DoubleType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("school_year", T.IntegerType()),
    T.StructField("term_code", T.IntegerType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

PORTAL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("student_number", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("portal_latency_sec", T.DoubleType()),
    T.StructField("total_session_sec", T.DoubleType()),
    T.StructField("portal_error", T.StringType()),
])

ACCOUNT_STATE = T.StructType([
    T.StructField("student_number", T.LongType()),
    T.StructField("program", T.StringType()),
    T.StructField("last_term", T.IntegerType()),
])

TERM_CALENDAR = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("school_year", T.IntegerType()),
    T.StructField("term_code", T.IntegerType()),
])

INPUTS = {
    "grade_payloads": GRADE_PAYLOADS,
    "grade_rows": GRADE_ROWS,
    "portal_requests": PORTAL_REQUESTS,
    "account_state": ACCOUNT_STATE,
    "term_calendar": TERM_CALENDAR,
}

# The twelve typed staging columns a load carries into the transforms.
STAGING_COLUMNS = [
    "student_number", "program", "subject_number", "code", "descriptive", "units",
    "final_average", "equivalent_grade", "remarks", "semester", "school_year", "term_code",
]

# Versioned grade record (bronze): one row per stored version of a subject.
RECORD_COLUMNS = [
    "student_number", "program", "academic_level", "subject_number", "code", "descriptive",
    "units", "final_average", "equivalent_grade", "remarks", "semester", "school_year",
    "term_code", "entry_number",
]

# Element of a cumulative subject history array.
SUBJECT_STATS = T.StructType([
    T.StructField("year_level", T.IntegerType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("school_year", T.IntegerType()),
    T.StructField("subject_number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("descriptive", T.StringType()),
    T.StructField("equivalent_grade", T.DecimalType(9, 2)),
    T.StructField("units", T.IntegerType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("term_code", T.IntegerType()),
    T.StructField("entry_number", T.IntegerType()),
])

# Element of a running term-summary array.
TERM_STATS = T.StructType([
    T.StructField("academic_level", T.IntegerType()),
    T.StructField("semester", T.IntegerType()),
    T.StructField("school_year", T.StringType()),
    T.StructField("general_weighted_average", T.DecimalType(9, 2)),
    T.StructField("total_units", T.IntegerType()),
    T.StructField("academic_honors", T.StringType()),
    T.StructField("remarks", T.StringType()),
])

TERM_FACT_COLUMNS = [
    "student_number", "program", "year_level", "general_weighted_average", "total_units",
    "academic_honors", "term_code", "remarks", "semester", "school_year",
]

HISTORY_COLUMNS = [
    "student_number", "program", "year_level", "school_year", "general_weighted_average",
    "cumulative_average", "semester_status", "student_stats", "academic_level",
]
