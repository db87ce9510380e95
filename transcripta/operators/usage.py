"""Portal usage: monthly active students, login latency quantiles, and pages saved by fetching missing terms only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _month(col: str = "requested_at") -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def monthly_active_students(requests: DataFrame) -> DataFrame:
    """Requests, students, successful students and first-time students per month."""
    first = (requests.groupBy("student_number").agg(F.min("requested_at").alias("_first"))
             .groupBy(_month("_first").alias("month"))
             .agg(F.count(F.lit(1)).alias("first_time_students")))
    per_month = (requests.groupBy(_month().alias("month"))
                 .agg(F.count(F.lit(1)).alias("requests"),
                      F.count_distinct("student_number").alias("students"),
                      F.count_distinct(F.when(F.col("portal_error").isNull(), F.col("student_number")))
                      .alias("successful_students")))
    return (per_month.join(first, "month", "left")
            .select("month", "requests", "students", "successful_students",
                    F.coalesce(F.col("first_time_students"), F.lit(0)).cast("long").alias("first_time_students")))


def portal_latency_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful login latency per month.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the cost
    is one partial aggregation whatever a month's size; ``accuracy`` bounds the
    rank error at 1/accuracy of the month's count.
    """
    ok = requests.filter(F.col("portal_error").isNull() & F.col("portal_latency_sec").isNotNull())
    q = F.percentile_approx("portal_latency_sec", [0.5, 0.9, 0.99], accuracy)
    return (ok.groupBy(_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def portal_pages_saved(requests: DataFrame, plan: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pages per month if every term is fetched each time, and by ``plan`` (a row for each request), for successful requests."""
    ok = requests.where("portal_error IS NULL").select("request_id", _month().alias("month"))
    terms = calendar.agg(F.count("*").alias("terms"))  # one row
    per_month = (ok.join(plan.select("request_id", "user_category", "terms_to_fetch"), "request_id")
                 .groupBy("month").agg(
                     F.count("*").alias("requests"),
                     F.sum(F.coalesce(F.array_size("terms_to_fetch"), F.lit(0))).alias("delta_pages"),
                     F.count_if(F.col("user_category") == "CACHED_USER").alias("cached_requests")))
    full = F.col("requests") * F.col("terms")
    return per_month.crossJoin(F.broadcast(terms)).select(
        "month", "requests", full.alias("full_pages"), "delta_pages", "cached_requests",
        (1 - F.try_divide(F.col("delta_pages").cast("double"), full)).alias("saved_share"))
