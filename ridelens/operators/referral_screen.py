"""Referral-screen activity from the daily "option selected" and "code copied" exports.

The exports are wide: one row per day, one column per phone number, plus
``undefined`` and blank columns for sessions without a phone. Operators here
work on the long form (kind, day, header, tally); ``sources.wide_csv`` turns
the raw CSV files into that form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.phones import whole_number
from ridelens.operators.relational import enrich

# Export kinds: the referral option was selected; a referral code was copied.
KINDS = ("option_selected", "code_copied")

# Headers of export columns that carry no phone number.
NON_PHONE_HEADERS = ("undefined", "")

_DIGITS = "^[0-9]+$"


def check_headers(cells: DataFrame, header: str = "header") -> None:
    """Raise ``ValueError`` naming any header that is neither digits, blank nor 'undefined'.

    Only distinct offending headers reach the driver, at most 20 of them.
    """
    bad = (cells.select(header).where(~F.col(header).rlike(_DIGITS))
           .where(~F.col(header).isin(*NON_PHONE_HEADERS)).distinct().limit(20).collect())
    if bad:
        raise ValueError(f"non-numeric export headers: {sorted(r[0] for r in bad)}")


def refer_tallies_clean(refer_tallies: DataFrame, validate: bool = True) -> DataFrame:
    """Typed long table (kind, event_date, phone_number, n) of positive daily counts.

    Cells under blank or 'undefined' headers and null or zero cells are
    dropped; cells of one phone and day are summed.
    """
    if validate:
        check_headers(refer_tallies)
    tally = F.nanvl(F.col("tally"), F.lit(None).cast("double"))
    cells = refer_tallies.where(F.col("header").rlike(_DIGITS) & (tally > 0)).select(
        "kind",
        F.to_date("day", "yyyy/M/d").alias("event_date"),
        F.col("header").cast("bigint").alias("phone_number"),
        tally.alias("tally"),
    )
    return cells.groupBy("kind", "event_date", "phone_number").agg(
        F.sum("tally").cast("bigint").alias("n"))


def monthly_counts(counts: DataFrame) -> DataFrame:
    """Sum long counts per kind, phone and calendar month (year included)."""
    return counts.groupBy("kind", "phone_number", F.trunc("event_date", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("n"))


def attempts_per_phone(refer_tallies: DataFrame, validate: bool = True) -> DataFrame:
    """(phone_number, refer_attempts): both kinds over every export day.

    Each kind's sum is truncated to a whole number before adding.
    """
    if validate:
        check_headers(refer_tallies)
    tally = F.nanvl(F.col("tally"), F.lit(None).cast("double"))
    cells = refer_tallies.where(F.col("header").rlike(_DIGITS) & (tally > 0)).select(
        "kind", F.col("header").cast("bigint").alias("phone_number"), tally.alias("tally"))
    per_kind = cells.groupBy("phone_number", "kind").agg(F.sum("tally").cast("bigint").alias("n"))
    return per_kind.groupBy("phone_number").agg(F.sum("n").cast("bigint").alias("refer_attempts"))


def refer_attempts(cohort: DataFrame, refer_tallies: DataFrame, phone: str = "phone") -> DataFrame:
    """Attach ``refer_attempts`` by the cohort's phone text read as a whole number; 0 when none."""
    attempts = attempts_per_phone(refer_tallies).withColumnRenamed("phone_number", "__phone")
    keyed = cohort.withColumn("__phone_key", whole_number(phone))
    out = enrich(keyed, attempts, key="__phone_key", feature_key="__phone",
                 defaults={"refer_attempts": 0})
    return out.drop("__phone_key")


_CLEAN_CTE = """
WITH c AS (
  SELECT kind, strptime(day, '%Y/%-m/%-d')::DATE AS event_date, CAST(header AS BIGINT) AS phone_number, tally
  FROM refer_tallies WHERE regexp_matches(header, '^[0-9]+$') AND tally > 0 AND NOT isnan(tally)
)
"""

# Reference SQL (DuckDB): positive daily counts per kind, day and phone.
REFER_TALLIES_CLEAN_SQL = _CLEAN_CTE + """
SELECT kind, event_date, phone_number, CAST(sum(tally) AS BIGINT) AS n FROM c GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): monthly counts per kind and phone.
MONTHLY_REFER_COUNTS_SQL = _CLEAN_CTE + """
SELECT kind, phone_number, CAST(date_trunc('month', event_date) AS DATE) AS month, CAST(sum(tally) AS BIGINT) AS n
FROM c GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): attempts per cohort row by phone.
REFER_ATTEMPTS_SQL = _CLEAN_CTE + """
, k AS (SELECT phone_number, kind, CAST(trunc(sum(tally)) AS BIGINT) AS n FROM c GROUP BY 1, 2),
p AS (SELECT phone_number, sum(n) AS n FROM k GROUP BY 1)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, CAST(coalesce(p.n, 0) AS BIGINT) AS refer_attempts
FROM cohort_members m
LEFT JOIN p ON TRY_CAST(regexp_extract(m.phone, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) = p.phone_number
"""
