"""Accounts that a mistyped phone number in a campaign list may have meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.phones import whole_number
from ridelens.operators.identity import live_phone_accounts


def one_digit_off(numbers: DataFrame, number: str, near: str) -> DataFrame:
    """Every number one digit changed, missing or added away from each of ``numbers``, as ``near``.

    Numbers are written without leading zeros, so a digit is never put before
    or left at the start as a zero. About 200 rows per number of ten digits.
    """
    text = F.col(number).cast("string")
    places = numbers.withColumn("__text", text).withColumn(
        "__at", F.explode(F.sequence(F.lit(0), F.length("__text"))))
    head, rest = F.expr("left(__text, __at)"), F.expr("substr(__text, __at + 1)")
    after = F.expr("substr(__text, __at + 2)")
    digits = F.array(*[F.lit(str(d)) for d in range(10)])
    changed = F.when(rest != "", F.transform(digits, lambda d: F.concat(head, d, after)))
    added = F.transform(digits, lambda d: F.concat(head, d, rest))
    missing = F.when(rest != "", F.array(F.concat(head, after)))
    empty = F.array().cast("array<string>")
    spelt = F.concat(F.coalesce(changed, empty), added, F.coalesce(missing, empty))
    return (places.select(*numbers.columns, F.explode(spelt).alias("__near"))
            .where((F.col("__near") != "") & ~F.col("__near").startswith("0"))
            .select(*numbers.columns, F.expr("try_cast(__near AS BIGINT)").alias(near))
            .where(F.col(near).isNotNull() & (F.col(near) != F.col(number))).distinct())


def phone_near_matches(cohort_members: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """Live accounts whose number is one digit off a listed phone that no account holds.

    All numbers near a listed one are written out and looked up among the
    accounts, so the work grows with the list and never compares it with
    every account.
    """
    listed = cohort_members.select(whole_number("phone").alias("listed_phone")).where("listed_phone > 0").distinct()
    held = user_accounts.select(F.col("phone_number").alias("listed_phone"))
    near = one_digit_off(listed.join(held, "listed_phone", "left_anti"), "listed_phone", "phone_number")
    return (live_phone_accounts(user_accounts).join(near, "phone_number")
            .select("listed_phone", "user_id", "phone_number"))


# Reference SQL (DuckDB): edit distance between every listed phone that nobody holds and every live account's.
PHONE_NEAR_MATCHES_SQL = """
WITH l AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(phone, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS p FROM cohort_members
), a AS (SELECT DISTINCT user_id, phone_number FROM user_accounts WHERE is_delete = false AND phone_number > 0)
SELECT l.p AS listed_phone, a.user_id, a.phone_number FROM l JOIN a
  ON levenshtein(CAST(l.p AS VARCHAR), CAST(a.phone_number AS VARCHAR)) = 1
WHERE l.p > 0 AND l.p NOT IN (SELECT phone_number FROM user_accounts WHERE phone_number IS NOT NULL)
"""
