"""Demographic features: age, gender, salary and their marketing bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.bands import age_band, salary_band
from ridelens.functions.rules import clean_double
from ridelens.functions.times import utc_year
from ridelens.operators.relational import feature_scope, enrich, restrict_to_cohort

# Year ages are computed against; the job defaults pin it so results are reproducible.
DEFAULT_AS_OF_YEAR = 2024


def _restrict(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else restrict_to_cohort(df, users)


def age_per_user(user_attributes: DataFrame, as_of_year: int | None = None,
                 users: DataFrame | None = None) -> DataFrame:
    """Per user, ``as_of_year`` minus the UTC birth year of the highest non-null dob.

    Month and day are ignored on purpose: the age is a coarse marketing band
    input. Junk birth dates are not cleaned.
    """
    year = as_of_year if as_of_year is not None else dt.date.today().year
    attrs = _restrict(user_attributes.where(F.col("dob").isNotNull()).select("user_id", "dob"), users)
    dob = attrs.groupBy("user_id").agg(F.max("dob").alias("dob"))
    return dob.select("user_id", (F.lit(year) - utc_year("dob")).cast("int").alias("age"))


def age(cohort: DataFrame, user_attributes: DataFrame, as_of_year: int | None = DEFAULT_AS_OF_YEAR,
        key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``age`` (INT); 0 when the birth date is unknown."""
    feats = age_per_user(user_attributes, as_of_year, feature_scope(cohort, key, within))
    return enrich(cohort, feats, key, defaults={"age": 0})


def age_bucket(cohort: DataFrame, user_attributes: DataFrame,
               as_of_year: int | None = DEFAULT_AS_OF_YEAR, key: str = "user_id",
               within: DataFrame | None = None) -> DataFrame:
    """Attach ``age`` and its five-year ``age_bucket``."""
    return add_age_bucket(age(cohort, user_attributes, as_of_year, key, within))


def add_age_bucket(df: DataFrame, age_col: str = "age") -> DataFrame:
    """Band an existing age column into ``age_bucket``."""
    return df.withColumn("age_bucket", age_band(age_col))


def gender_per_user(gender_data: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per user, the lower-cased gender declared at the latest ``created`` instant.

    Rows with a null ``created`` never count. Several rows at the latest
    instant resolve to the smallest non-null lower-cased value; a latest row
    with a null gender does not fall back to older declarations.
    """
    rows = _restrict(gender_data.where(F.col("created").isNotNull()), users)
    per_instant = rows.groupBy("user_id", "created").agg(F.min(F.lower("gender")).alias("gender"))
    latest = per_instant.groupBy("user_id").agg(F.max_by("gender", "created").alias("gender"))
    return latest.select("user_id", F.coalesce("gender", F.lit("na")).alias("gender"))


def gender(cohort: DataFrame, gender_data: DataFrame, key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``gender``: lower-cased latest declaration, or 'na'."""
    feats = gender_per_user(gender_data, feature_scope(cohort, key, within))
    return enrich(cohort, feats, key, defaults={"gender": "na"})


def latest_salary_record(salary: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per user, the ctc of the record with the latest ``last_modified_cv``.

    Null dates sort last; ties go to the highest ctc, null and NaN last.
    """
    rows = _restrict(salary.select("user_id", clean_double("ctc").alias("ctc"), "last_modified_cv"), users)
    order = F.struct(
        F.col("last_modified_cv").isNotNull(), F.coalesce("last_modified_cv", F.lit("0001-01-01").cast("date")),
        F.col("ctc").isNotNull(), F.coalesce("ctc", F.lit(0.0)),
    )
    return rows.groupBy("user_id").agg(F.max_by("ctc", order).alias("ctc"))


def salary_per_user(salary_archive: DataFrame, salary_current: DataFrame,
                    users: DataFrame | None = None) -> DataFrame:
    """Per user with an archived record: the current salary if set and non-zero,
    else the archived one, else 0. Users found only in the current table are
    not listed (their salary is 0)."""
    old = latest_salary_record(salary_archive, users).withColumnRenamed("ctc", "old")
    new = latest_salary_record(salary_current, users).withColumnRenamed("ctc", "new")
    both = old.join(new, "user_id", "left")
    value = F.coalesce(F.when(F.col("new") != 0, F.col("new")), F.col("old"), F.lit(0.0))
    return both.select("user_id", value.alias("salary"))


def salary(cohort: DataFrame, salary_archive: DataFrame, salary_current: DataFrame,
           key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``salary`` (DOUBLE); 0 without an archived record."""
    feats = salary_per_user(salary_archive, salary_current, feature_scope(cohort, key, within))
    return enrich(cohort, feats, key, defaults={"salary": 0.0})


def add_salary_bucket(df: DataFrame, salary_col: str = "salary") -> DataFrame:
    """Band an existing salary column into ``salary_bucket``."""
    return df.withColumn("salary_bucket", salary_band(salary_col))


def salary_bucket(cohort: DataFrame, salary_archive: DataFrame, salary_current: DataFrame,
                  key: str = "user_id", within: DataFrame | None = None) -> DataFrame:
    """Attach ``salary`` and its five-lakh ``salary_bucket``."""
    return add_salary_bucket(salary(cohort, salary_archive, salary_current, key, within))


# Reference SQL (DuckDB): age from the UTC birth year of the highest dob, 0 when unknown.
AGE_SQL = """
WITH a AS (SELECT user_id, max(dob) AS dob FROM user_attributes WHERE dob IS NOT NULL GROUP BY user_id)
SELECT m.cohort_id, m.user_id, m.phone, m.segment,
       CAST(coalesce(2024 - year(epoch_ms(a.dob)), 0) AS INTEGER) AS age
FROM cohort_members m LEFT JOIN a ON m.user_id = a.user_id
"""

# Reference SQL (DuckDB): age and its left-closed five-year band.
AGE_BUCKET_SQL = """
WITH a AS (SELECT user_id, max(dob) AS dob FROM user_attributes WHERE dob IS NOT NULL GROUP BY user_id),
x AS (
  SELECT m.cohort_id, m.user_id, m.phone, m.segment,
         CAST(coalesce(2024 - year(epoch_ms(a.dob)), 0) AS INTEGER) AS age
  FROM cohort_members m LEFT JOIN a ON m.user_id = a.user_id
)
SELECT *, CASE WHEN age >= 50 THEN '50+' WHEN age >= 45 THEN '45to50' WHEN age >= 40 THEN '40to45'
               WHEN age >= 35 THEN '35to40' WHEN age >= 30 THEN '30to35' WHEN age >= 25 THEN '25to30'
               WHEN age >= 20 THEN '20to25' ELSE 'Other' END AS age_bucket
FROM x
"""

# Reference SQL (DuckDB): latest declaration joined back to the table, smallest value on ties.
GENDER_SQL = """
WITH latest AS (
  SELECT user_id, max(created) AS created FROM gender_data WHERE created IS NOT NULL GROUP BY user_id
), g AS (
  SELECT l.user_id, min(lower(d.gender)) AS gender
  FROM latest l JOIN gender_data d ON d.user_id = l.user_id AND d.created = l.created
  GROUP BY l.user_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, coalesce(g.gender, 'na') AS gender
FROM cohort_members m LEFT JOIN g ON m.user_id = g.user_id
"""

_SALARY_CTE = """
WITH a AS (
  SELECT user_id, CASE WHEN isnan(ctc) THEN NULL ELSE ctc END AS ctc, last_modified_cv,
         row_number() OVER (PARTITION BY user_id ORDER BY last_modified_cv DESC NULLS LAST,
                            CASE WHEN isnan(ctc) THEN NULL ELSE ctc END DESC NULLS LAST) AS rn
  FROM salary_archive
), c AS (
  SELECT user_id, CASE WHEN isnan(ctc) THEN NULL ELSE ctc END AS ctc,
         row_number() OVER (PARTITION BY user_id ORDER BY last_modified_cv DESC NULLS LAST,
                            CASE WHEN isnan(ctc) THEN NULL ELSE ctc END DESC NULLS LAST) AS rn
  FROM salary_current
), s AS (
  SELECT a.user_id, CAST(CASE WHEN c.ctc IS NOT NULL AND c.ctc <> 0 THEN c.ctc
                              WHEN a.ctc IS NOT NULL THEN a.ctc ELSE 0 END AS DOUBLE) AS salary
  FROM a LEFT JOIN c ON a.user_id = c.user_id AND c.rn = 1 WHERE a.rn = 1
), x AS (
  SELECT m.cohort_id, m.user_id, m.phone, m.segment, coalesce(s.salary, 0.0) AS salary
  FROM cohort_members m LEFT JOIN s ON m.user_id = s.user_id
)
"""

# Reference SQL (DuckDB): current salary if set and non-zero, else archived, else 0.
SALARY_SQL = _SALARY_CTE + "SELECT * FROM x"

# Reference SQL (DuckDB): salary and its right-closed five-lakh band on the truncated value.
SALARY_BUCKET_SQL = _SALARY_CTE + """
SELECT *, CASE WHEN trunc(salary) <= 0 THEN 'Other'
               WHEN trunc(salary) <= 500000 THEN '0to5lac' WHEN trunc(salary) <= 1000000 THEN '5to10lac'
               WHEN trunc(salary) <= 1500000 THEN '10to15lac' WHEN trunc(salary) <= 2000000 THEN '15to20lac'
               WHEN trunc(salary) <= 2500000 THEN '20to25lac' ELSE '25lac+' END AS salary_bucket
FROM x
"""
