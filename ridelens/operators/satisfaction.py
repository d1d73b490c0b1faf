"""Satisfaction features: trip-rating CSAT and Net Promoter Score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import rules
from ridelens.functions.scores import nps_columns
from ridelens.functions.times import DEFAULT_TZ, in_date_window, local_month
from ridelens.operators.relational import feature_scope, enrich, restrict_to_cohort
from ridelens.operators.rides import RIDE_WINDOW


def csat_per_user(trip_ratings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
                  tz: str = DEFAULT_TZ, users: DataFrame | None = None) -> DataFrame:
    """Per user, mean and count of non-null live ratings created in the window.

    Every row counts, identical rows included: a rating log has no row id, so
    repeats are indistinguishable from real repeat ratings.
    """
    rows = (trip_ratings.where(rules.live_filter())
            .where(in_date_window("created_time", from_date, to_date, tz))
            .select("user_id", "rating"))
    if users is not None:
        rows = restrict_to_cohort(rows, users)
    return rows.groupBy("user_id").agg(
        F.avg("rating").alias("csat"), F.count("rating").alias("rated_rides"))


def csat(cohort: DataFrame, trip_ratings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
         tz: str = DEFAULT_TZ, key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``csat`` and ``rated_rides``; both null without a rating row,
    (null, 0) when the user only left null ratings."""
    return enrich(cohort, csat_per_user(trip_ratings, from_date, to_date, tz, feature_scope(cohort, key, within)), key)


def nps(responses: DataFrame, score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Net Promoter Score of ``responses``, overall or per group of ``by`` columns.

    Returns ``by`` columns, ``responses`` and ``nps``. With no groups an empty
    input yields one row with a null score.
    """
    return responses.groupBy(*by).agg(*nps_columns(score))


def nps_by_month(nps_responses: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly NPS by the local month of ``submitted_time``."""
    return nps(nps_responses.withColumn("month", local_month("submitted_time", tz)), by=["month"])


def nps_by_segment(nps_responses: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """NPS per distinct (cohort_id, segment) group; a response counts once per group."""
    groups = cohort_members.where(F.col("user_id").isNotNull()).select(
        "cohort_id", "segment", "user_id").distinct()
    scored = nps_responses.where(F.col("user_id").isNotNull()).select("response_id", "user_id", "score")
    joined = scored.join(groups, "user_id")
    return nps(joined, by=["cohort_id", "segment"])


def csat_by_month(trip_ratings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly mean live rating, rated rides and distinct raters.

    Aggregated per (month, user) first, so distinct raters are a plain count.
    """
    rows = trip_ratings.where(rules.live_filter()).select(
        local_month("created_time", tz).alias("month"), "user_id", "rating")
    per_user = rows.groupBy("month", "user_id").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"))
    monthly = per_user.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("rated_rides"),
        F.sum("total").alias("total"),
        F.count_if(F.col("n") > 0).alias("raters"),
    )
    return monthly.select("month", "rated_rides",
                          F.try_divide(F.col("total").cast("double"), F.col("rated_rides").cast("double")).alias("csat"),
                          "raters")


# Reference SQL (DuckDB): mean and count of non-null live ratings in the first half of 2024.
CSAT_SQL = """
WITH r AS (
  SELECT user_id, avg(rating) AS csat, count(rating) AS rated_rides FROM trip_ratings
  WHERE is_delete = false AND CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)
        BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  GROUP BY user_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, r.csat, r.rated_rides
FROM cohort_members m LEFT JOIN r ON m.user_id = r.user_id
"""

_NPS_EXPR = """count(*) AS responses,
  CAST(100.0 * (count(*) FILTER (WHERE score >= 9 AND NOT isnan(score))
               - count(*) FILTER (WHERE score <= 6)) AS DOUBLE) / count(*) AS nps"""

# Reference SQL (DuckDB): NPS over all responses.
NPS_SQL = f"SELECT {_NPS_EXPR} FROM nps_responses"

# Reference SQL (DuckDB): NPS per local month of submission.
NPS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', timezone('Asia/Kolkata', timezone('UTC', epoch_ms(submitted_time)))) AS DATE) AS month,
       {_NPS_EXPR}
FROM nps_responses GROUP BY 1
"""

# Reference SQL (DuckDB): NPS per cohort and segment; a response counts once per group.
NPS_BY_SEGMENT_SQL = f"""
WITH g AS (SELECT DISTINCT cohort_id, segment, user_id FROM cohort_members WHERE user_id IS NOT NULL),
x AS (SELECT DISTINCT g.cohort_id, g.segment, r.response_id, r.score FROM nps_responses r JOIN g ON r.user_id = g.user_id)
SELECT cohort_id, segment, {_NPS_EXPR} FROM x GROUP BY cohort_id, segment
"""

# Reference SQL (DuckDB): monthly live rating statistics.
CSAT_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time)))) AS DATE) AS month,
       count(rating) AS rated_rides, avg(rating) AS csat,
       count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_id END) AS raters
FROM trip_ratings WHERE is_delete = false GROUP BY 1
"""
