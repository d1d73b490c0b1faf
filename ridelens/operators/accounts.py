"""Account features: signup dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, local_date
from ridelens.operators.relational import feature_scope, enrich, restrict_to_cohort


def signup_date_per_user(user_accounts: DataFrame, tz: str = DEFAULT_TZ,
                         users: DataFrame | None = None) -> DataFrame:
    """Per live account, the local date of its earliest creation instant."""
    live = user_accounts.where(rules.live_filter()).select("user_id", "created_time")
    if users is not None:
        live = restrict_to_cohort(live, users)
    first = live.groupBy("user_id").agg(F.min("created_time").alias("t"))
    return first.select("user_id", local_date("t", tz).alias("signup_date"))


def signup_date(cohort: DataFrame, user_accounts: DataFrame, tz: str = DEFAULT_TZ,
                key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``signup_date``; null for deleted or unknown accounts."""
    return enrich(cohort, signup_date_per_user(user_accounts, tz, feature_scope(cohort, key, within)), key)


# Reference SQL (DuckDB): local signup date of live accounts.
SIGNUP_DATE_SQL = """
WITH a AS (
  SELECT user_id, min(CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)) AS d
  FROM user_accounts WHERE is_delete = false GROUP BY user_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, a.d AS signup_date
FROM cohort_members m LEFT JOIN a ON m.user_id = a.user_id
"""
