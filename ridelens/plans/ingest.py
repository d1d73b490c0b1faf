"""Ingestion of the raw extracts into typed, de-duplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.rules import clean_double
from ridelens.functions.times import DEFAULT_TZ, local_date
from ridelens.operators.relational import unique_rows
from ridelens.sources.tables import conform


def typed_bookings(raw: DataFrame) -> DataFrame:
    """Bookings with the declared schema, each booking once, with UTC timestamps and a suspect flag.

    ``suspect`` marks boarding before booking, or a NaN or negative fare;
    null values are not suspect.
    """
    rows = unique_rows(conform(raw, "bookings"), "booking_id")
    fare = F.col("discounted_fare")
    suspect = (F.coalesce(F.col("boarding_time") < F.col("created_time"), F.lit(False))
               | F.coalesce(F.isnan(fare), F.lit(False))
               | F.coalesce(clean_double(fare) < 0, F.lit(False)))
    return rows.select(
        "*",
        F.timestamp_millis("created_time").alias("created_at"),
        F.timestamp_millis("boarding_time").alias("boarding_at"),
        suspect.alias("suspect"),
    )


def load_bookings(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed bookings table and a quarantine table of suspect rows.

    Rows are sorted by ``created_time`` within files so that time-window
    filters skip row groups by their min/max statistics.
    """
    typed = typed_bookings(raw)
    typed.sortWithinPartitions("created_time").write.mode("errorifexists").parquet(table_path)
    table = raw.sparkSession.read.parquet(table_path)
    table.where(F.col("suspect")).write.mode("errorifexists").parquet(quarantine_path)
    return table


def typed_accounts(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One typed row per account with its local signup date and upper-cased referral key."""
    rows = unique_rows(conform(raw, "user_accounts"), "user_id")
    return rows.select("*", local_date("created_time", tz).alias("signup_date"),
                       F.upper("referred_by").alias("referred_by_key"))


def load_user_accounts(raw: DataFrame, table_path: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write the typed accounts table and return it as read back."""
    typed_accounts(raw, tz).write.mode("errorifexists").parquet(table_path)
    return raw.sparkSession.read.parquet(table_path)


# Reference SQL (DuckDB): one typed row per account with its local signup date and referral key.
LOAD_USER_ACCOUNTS_SQL = """
SELECT DISTINCT *, CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE) AS signup_date,
       upper(referred_by) AS referred_by_key
FROM user_accounts
"""
