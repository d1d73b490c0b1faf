"""Row counts, repeats and unknown users of the raw tables, to read before a profiling run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_audit(tables: Mapping[str, DataFrame], user_accounts: DataFrame) -> DataFrame:
    """One row per table: its rows, how many repeat another, and how many name no or no known user.

    Rows repeat if all columns are equal, nulls and NaNs included. Rows are
    added up per user before users are looked up, so a user with very many
    rows is one row there.
    """
    known = user_accounts.select(F.col("user_id").alias("known")).where("known is not null").distinct()
    count = lambda column, when=F.lit(True): F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    reports = []
    for name, table in tables.items():
        users = (table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
                 .groupBy("user_id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("different")))
        unnamed = F.col("user_id").isNull()
        reports.append(users.join(known, F.col("user_id") == F.col("known"), "left").agg(
            F.lit(name).alias("table_name"), count("rows").alias("row_count"),
            (count("rows") - count("different")).alias("repeated_rows"), count("rows", unnamed).alias("no_user"),
            count("rows", ~unnamed & F.col("known").isNull()).alias("unknown_user")))
    return reduce(DataFrame.unionByName, reports)


#: Tables that name users.
USER_TABLES = ("user_accounts", "user_attributes", "gender_data", "salary_archive", "salary_current", "bookings",
               "trip_ratings", "user_devices", "nps_responses", "cohort_members", "coupon_issues")

# Reference SQL (DuckDB): the same counts, table by table.
SOURCE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN
                        (SELECT user_id FROM user_accounts WHERE user_id IS NOT NULL)) AS unknown_user
FROM {name}""" for name in USER_TABLES)
