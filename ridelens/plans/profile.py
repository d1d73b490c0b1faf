"""The whole profiling job: every per-user feature in one table.

Features are computed once per user and joined on ``user_id``. Every
per-user frame comes out of an aggregate hash-partitioned on ``user_id``, so
the chain of joins reuses that partitioning instead of reshuffling. All
booking features come from one scan and one de-duplication of ``bookings``
(:func:`ridelens.operators.rides.booking_features`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import rules
from ridelens.functions.bands import age_band, salary_band
from ridelens.functions.phones import whole_number
from ridelens.functions.times import DEFAULT_TZ, local_midnight_ms
from ridelens.operators.accounts import signup_date_per_user
from ridelens.operators.demographics import (
    DEFAULT_AS_OF_YEAR,
    age_per_user,
    gender_per_user,
    salary_per_user,
)
from ridelens.operators.identity import device_list_per_user
from ridelens.operators.referral_screen import attempts_per_phone
from ridelens.operators.referrals import (
    SIGNUP_WINDOW,
    channel_of,
    referral_stats_per_user,
    unique_accounts,
)
from ridelens.operators.relational import cohort_keys, enrich, restrict_to_cohort
from ridelens.operators.rides import RIDE_WINDOW, booking_features
from ridelens.operators.satisfaction import csat_per_user
from ridelens.sources.tables import Tables

# Per-user feature columns, in table order.
FEATURE_COLUMNS = [
    "age", "age_bucket", "gender", "salary", "salary_bucket", "route_id_morn", "rides_morn",
    "route_id_eve", "rides_eve", "csat", "rated_rides", "signup_date", "first_ride_date",
    "first_paid_date", "first_sub_date", "signups_generated", "total_rides",
    "first_signup_gen_date", "aqu_channel", "user_devices_user_id",
]

# Feature columns derived from bookings; a refresh recomputes only these.
BOOKING_COLUMNS = [
    "route_id_morn", "rides_morn", "route_id_eve", "rides_eve", "first_ride_date",
    "first_paid_date", "first_sub_date", "total_rides", "aqu_channel",
]

_DEFAULTS = {"age": 0, "gender": "na", "salary": 0.0, "signups_generated": 0}


def booking_columns(t: Tables, bookings: DataFrame, users: DataFrame | None, tz: str = DEFAULT_TZ,
                    ride_window=RIDE_WINDOW) -> DataFrame:
    """Per user, the booking-derived profile columns (including the channel).

    Live accounts are joined into the booking features once, so the
    bookings are scanned a single time for all of these columns.
    """
    feats = booking_features(bookings, ride_window[0], ride_window[1], tz, users)
    live = (unique_accounts(t.user_accounts).where(rules.live_filter())
            .select("user_id", "referred_by", F.lit(True).alias("__live")))
    if users is not None:
        live = restrict_to_cohort(live, users)
    joined = feats.join(live, "user_id", "full")
    channel = F.when(F.col("__live"), channel_of(F.col("first_booking_btl"), F.col("referred_by")))
    keep = [c for c in feats.columns if c not in ("user_id", "first_booking_btl")]
    return joined.select("user_id", *keep, channel.alias("aqu_channel"))


def user_features(t: Tables, users: DataFrame, bookings: DataFrame | None = None,
                  tz: str = DEFAULT_TZ, as_of_year: int = DEFAULT_AS_OF_YEAR,
                  ride_window=RIDE_WINDOW, signup_window=SIGNUP_WINDOW,
                  restrict: bool = True) -> DataFrame:
    """Every per-user feature for the distinct ``users`` (a frame with ``user_id``).

    With ``restrict`` the source tables are semi-joined to ``users`` before
    aggregating, which pays off for a cohort much smaller than the user base.
    """
    bookings = t.bookings if bookings is None else bookings
    scope = users if restrict else None
    frames = [
        age_per_user(t.user_attributes, as_of_year, scope),
        gender_per_user(t.gender_data, scope),
        salary_per_user(t.salary_archive, t.salary_current, scope),
        booking_columns(t, bookings, scope, tz, ride_window),
        csat_per_user(t.trip_ratings, ride_window[0], ride_window[1], tz, scope),
        signup_date_per_user(t.user_accounts, tz, scope),
        referral_stats_per_user(t.user_accounts, signup_window[0], signup_window[1], tz, scope),
        device_list_per_user(t.user_devices, scope),
    ]
    out = users.select("user_id")
    for frame in frames:
        out = out.join(frame, "user_id", "left")
    return finish_features(out)


def finish_features(df: DataFrame) -> DataFrame:
    """Fill no-match defaults, add the bands and order the feature columns."""
    filled = df
    for name, value in _DEFAULTS.items():
        filled = filled.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    filled = (filled.withColumn("age", F.col("age").cast("int"))
              .withColumn("signups_generated", F.col("signups_generated").cast("bigint"))
              .withColumn("age_bucket", age_band("age"))
              .withColumn("salary_bucket", salary_band("salary")))
    others = [c for c in df.columns if c not in FEATURE_COLUMNS]
    return filled.select(*others, *FEATURE_COLUMNS)


def cohort_profile(t: Tables, cohort: DataFrame, key: str = "user_id", phone: str = "phone",
                   **params) -> DataFrame:
    """Attach every per-user feature and ``refer_attempts`` to each cohort row.

    Cohort rows are kept as they are, repeated rows included; features of a
    user do not depend on who else is in the cohort.
    """
    feats = user_features(t, cohort_keys(cohort, key), **params)
    enriched = enrich(cohort, feats, key)
    for name, value in _DEFAULTS.items():
        enriched = enriched.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    enriched = enriched.withColumn("age_bucket", age_band("age")).withColumn("salary_bucket", salary_band("salary"))
    attempts = attempts_per_phone(t.refer_tallies).withColumnRenamed("phone_number", "__phone")
    keyed = enriched.withColumn("__phone_key", whole_number(phone))
    out = enrich(keyed, attempts, key="__phone_key", feature_key="__phone",
                 defaults={"refer_attempts": 0}).drop("__phone_key")
    return out.select(*cohort.columns, *FEATURE_COLUMNS, "refer_attempts")


def user_base_profile(t: Tables, bookings: DataFrame | None = None, users: DataFrame | None = None,
                      **params) -> DataFrame:
    """One row per account (deleted included) with every feature; ``refer_attempts``
    matches the account's own phone number. ``users`` limits the profile to
    those accounts and restricts the sources to them first."""
    accounts = unique_accounts(t.user_accounts).select("user_id", "phone_number")
    if users is not None:
        accounts = restrict_to_cohort(accounts, users)
    feats = user_features(t, accounts.select("user_id"), bookings, restrict=users is not None, **params)
    attempts = attempts_per_phone(t.refer_tallies)
    phones = accounts.join(attempts, "phone_number", "left").select(
        "user_id", F.coalesce("refer_attempts", F.lit(0)).cast("bigint").alias("refer_attempts"))
    return feats.join(phones, "user_id", "left").select("user_id", *FEATURE_COLUMNS, "refer_attempts")


def write_table(df: DataFrame, path: str, sort_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as read back.

    ``sort_by`` orders rows within each file (no shuffle), so lookups on that
    key skip row groups by their min/max statistics.
    """
    if sort_by:
        df = df.sortWithinPartitions(sort_by)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_profile(t: Tables, current_path: str, new_path: str, all_bookings: DataFrame,
                    new_bookings: DataFrame, **params) -> DataFrame:
    """Merge users whose bookings arrived since the last run into the profile table.

    Users with a booking in ``new_bookings`` get their booking-derived
    columns recomputed over ``all_bookings``; other users keep their rows;
    accounts missing from the table are inserted. The merged table is written
    as a new version at ``new_path``; running the same merge again yields the
    same rows.
    """
    spark = all_bookings.sparkSession
    current = spark.read.parquet(current_path)
    accounts = unique_accounts(t.user_accounts).select("user_id")
    changed = new_bookings.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    changed = changed.join(accounts, "user_id", "left_semi")
    known = changed.join(current.select("user_id"), "user_id", "left_semi")
    inserted_ids = changed.join(current.select("user_id"), "user_id", "left_anti")
    tz = params.get("tz", DEFAULT_TZ)
    ride_window = params.get("ride_window", RIDE_WINDOW)
    fresh = booking_columns(t, all_bookings, known, tz, ride_window)
    kept = current.join(known, "user_id", "left_semi").drop(*BOOKING_COLUMNS)
    updated = kept.join(fresh, "user_id", "left").select(*current.columns)
    untouched = current.join(changed, "user_id", "left_anti")
    merged = untouched.unionByName(updated)
    if not inserted_ids.isEmpty():
        inserted = user_base_profile(t, all_bookings, users=inserted_ids, **params)
        merged = merged.unionByName(inserted.select(*current.columns))
    return write_table(merged, new_path, sort_by="user_id")


def split_bookings_at(bookings: DataFrame, cutoff_local: str, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Bookings created before local midnight of ``cutoff_local``, and the rest."""
    cutoff = local_midnight_ms(dt.date.fromisoformat(cutoff_local), tz)
    return (bookings.where(F.col("created_time") < cutoff),
            bookings.where(F.col("created_time") >= cutoff))


_LOCAL_TS = "timezone('Asia/Kolkata', timezone('UTC', epoch_ms({c})))"
_LOCAL_DATE = "CAST(" + _LOCAL_TS + " AS DATE)"
_RETAIL = ("booking_type IS NOT NULL AND upper(booking_type) NOT IN "
           "('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING')")
_COUNTED = "upper(status) IN ('CONFIRMED', 'RESCHEDULED')"

# Per-user feature tables in DuckDB SQL, keyed by user_id, with the job defaults.
_FEATURE_CTES = f"""
attr AS (SELECT user_id, max(dob) AS dob FROM user_attributes WHERE dob IS NOT NULL GROUP BY 1),
age AS (SELECT user_id, 2024 - year(epoch_ms(dob)) AS age FROM attr),
gl AS (SELECT user_id, max(created) AS created FROM gender_data WHERE created IS NOT NULL GROUP BY 1),
gen AS (SELECT l.user_id, min(lower(d.gender)) AS gender FROM gl l
        JOIN gender_data d ON d.user_id = l.user_id AND d.created = l.created GROUP BY l.user_id),
sa AS (SELECT user_id, CASE WHEN isnan(ctc) THEN NULL ELSE ctc END AS ctc,
              row_number() OVER (PARTITION BY user_id ORDER BY last_modified_cv DESC NULLS LAST,
                                 CASE WHEN isnan(ctc) THEN NULL ELSE ctc END DESC NULLS LAST) AS rn
       FROM salary_archive),
sc AS (SELECT user_id, CASE WHEN isnan(ctc) THEN NULL ELSE ctc END AS ctc,
              row_number() OVER (PARTITION BY user_id ORDER BY last_modified_cv DESC NULLS LAST,
                                 CASE WHEN isnan(ctc) THEN NULL ELSE ctc END DESC NULLS LAST) AS rn
       FROM salary_current),
sal AS (SELECT sa.user_id, CAST(CASE WHEN sc.ctc IS NOT NULL AND sc.ctc <> 0 THEN sc.ctc
                                     WHEN sa.ctc IS NOT NULL THEN sa.ctc ELSE 0 END AS DOUBLE) AS salary
        FROM sa LEFT JOIN sc ON sa.user_id = sc.user_id AND sc.rn = 1 WHERE sa.rn = 1),
bk AS (SELECT DISTINCT * FROM bookings WHERE is_delete = false),
board AS (SELECT user_id, route_id, hour({_LOCAL_TS.format(c='boarding_time')}) < 13 AS morning, count(*) AS n
          FROM bk WHERE {_COUNTED} AND {_RETAIL} AND boarding_time IS NOT NULL
            AND {_LOCAL_DATE.format(c='boarding_time')} BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
          GROUP BY 1, 2, 3),
br AS (SELECT *, row_number() OVER (PARTITION BY user_id, morning ORDER BY n DESC, route_id NULLS LAST) AS rn FROM board),
morn AS (SELECT user_id, route_id, n FROM br WHERE rn = 1 AND morning),
eve AS (SELECT user_id, route_id, n FROM br WHERE rn = 1 AND NOT morning),
tot AS (SELECT user_id, count(*) AS total_rides FROM bk WHERE {_COUNTED}
          AND {_LOCAL_DATE.format(c='created_time')} BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY 1),
firsts AS (
  SELECT user_id, min({_LOCAL_DATE.format(c='created_time')}) AS first_ride_date,
         min({_LOCAL_DATE.format(c='created_time')}) FILTER (
           WHERE discounted_fare > 0 AND NOT isnan(discounted_fare) AND coupon_code IS NOT NULL
             AND NOT upper(coupon_code) LIKE 'SUBS%') AS first_paid_date,
         min({_LOCAL_DATE.format(c='created_time')}) FILTER (
           WHERE discounted_fare = 0 AND upper(coupon_code) LIKE 'SUBS%') AS first_sub_date
  FROM bk WHERE {_COUNTED} AND {_RETAIL} GROUP BY 1),
fb0 AS (SELECT user_id, min(booking_id) AS bid FROM bk GROUP BY 1),
fb AS (SELECT DISTINCT fb0.user_id, b.coupon_code AS coupon FROM fb0 JOIN bk b ON b.booking_id = fb0.bid),
rat AS (SELECT user_id, avg(rating) AS csat, count(rating) AS rated_rides FROM trip_ratings
        WHERE is_delete = false AND {_LOCAL_DATE.format(c='created_time')} BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
        GROUP BY 1),
acc AS (SELECT DISTINCT * FROM user_accounts),
sd AS (SELECT user_id, min({_LOCAL_DATE.format(c='created_time')}) AS signup_date FROM acc WHERE is_delete = false GROUP BY 1),
codes AS (
  SELECT DISTINCT user_id AS referrer_id, upper(refer_id) AS code FROM acc WHERE refer_id IS NOT NULL AND refer_id <> ''
  UNION
  SELECT DISTINCT user_id, upper(old_refer_id) FROM acc WHERE old_refer_id IS NOT NULL AND old_refer_id <> ''),
ref AS (
  SELECT c.referrer_id AS user_id,
         count(DISTINCT r.user_id) FILTER (WHERE {_LOCAL_DATE.format(c='r.created_time')}
                                           BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS signups_generated,
         min({_LOCAL_DATE.format(c='r.created_time')}) AS first_signup_gen_date
  FROM acc r JOIN codes c ON upper(r.referred_by) = c.code GROUP BY 1),
ch AS (
  SELECT a.user_id,
         CASE WHEN regexp_matches(fb.coupon, '^[0-9]{{10}}') OR upper(fb.coupon) LIKE 'BTL%' THEN 'btl'
              WHEN a.referred_by IS NOT NULL THEN 'ref' ELSE 'org' END AS aqu_channel
  FROM acc a LEFT JOIN fb ON a.user_id = fb.user_id WHERE a.is_delete = false),
dd AS (SELECT user_id, device_id, min(created_time) AS t FROM user_devices
       WHERE is_delete = false AND device_id IS NOT NULL GROUP BY 1, 2),
dev AS (SELECT user_id, string_agg(device_id, ',' ORDER BY t, device_id) AS user_devices_user_id FROM dd GROUP BY 1),
cells AS (SELECT kind, CAST(header AS BIGINT) AS phone_number, tally FROM refer_tallies
          WHERE regexp_matches(header, '^[0-9]+$') AND tally > 0 AND NOT isnan(tally)),
kk AS (SELECT phone_number, kind, CAST(trunc(sum(tally)) AS BIGINT) AS n FROM cells GROUP BY 1, 2),
att AS (SELECT phone_number, sum(n) AS refer_attempts FROM kk GROUP BY 1)"""

_FEATURE_SELECT = """
  CAST(coalesce(age.age, 0) AS INTEGER) AS age,
  CASE WHEN coalesce(age.age, 0) >= 50 THEN '50+' WHEN age.age >= 45 THEN '45to50' WHEN age.age >= 40 THEN '40to45'
       WHEN age.age >= 35 THEN '35to40' WHEN age.age >= 30 THEN '30to35' WHEN age.age >= 25 THEN '25to30'
       WHEN age.age >= 20 THEN '20to25' ELSE 'Other' END AS age_bucket,
  coalesce(gen.gender, 'na') AS gender,
  coalesce(sal.salary, 0.0) AS salary,
  CASE WHEN trunc(coalesce(sal.salary, 0)) <= 0 THEN 'Other'
       WHEN trunc(sal.salary) <= 500000 THEN '0to5lac' WHEN trunc(sal.salary) <= 1000000 THEN '5to10lac'
       WHEN trunc(sal.salary) <= 1500000 THEN '10to15lac' WHEN trunc(sal.salary) <= 2000000 THEN '15to20lac'
       WHEN trunc(sal.salary) <= 2500000 THEN '20to25lac' ELSE '25lac+' END AS salary_bucket,
  morn.route_id AS route_id_morn, morn.n AS rides_morn, eve.route_id AS route_id_eve, eve.n AS rides_eve,
  rat.csat, rat.rated_rides, sd.signup_date, firsts.first_ride_date, firsts.first_paid_date, firsts.first_sub_date,
  CAST(coalesce(ref.signups_generated, 0) AS BIGINT) AS signups_generated, tot.total_rides,
  ref.first_signup_gen_date, ch.aqu_channel, dev.user_devices_user_id,
  CAST(coalesce(att.refer_attempts, 0) AS BIGINT) AS refer_attempts"""

_FEATURE_JOINS = """
LEFT JOIN age ON age.user_id = {u} LEFT JOIN gen ON gen.user_id = {u} LEFT JOIN sal ON sal.user_id = {u}
LEFT JOIN morn ON morn.user_id = {u} LEFT JOIN eve ON eve.user_id = {u} LEFT JOIN rat ON rat.user_id = {u}
LEFT JOIN sd ON sd.user_id = {u} LEFT JOIN firsts ON firsts.user_id = {u} LEFT JOIN ref ON ref.user_id = {u}
LEFT JOIN tot ON tot.user_id = {u} LEFT JOIN ch ON ch.user_id = {u} LEFT JOIN dev ON dev.user_id = {u}
LEFT JOIN att ON att.phone_number = {p}"""

# Reference SQL (DuckDB): every feature for every account.
USER_BASE_PROFILE_SQL = (
    "WITH" + _FEATURE_CTES + ",\nbase AS (SELECT DISTINCT user_id, phone_number FROM acc)\n"
    "SELECT base.user_id," + _FEATURE_SELECT + "\nFROM base"
    + _FEATURE_JOINS.format(u="base.user_id", p="base.phone_number"))

# Reference SQL (DuckDB): every feature for every cohort row, attempts by the cohort's phone.
COHORT_PROFILE_SQL = (
    "WITH" + _FEATURE_CTES + ",\ncm AS (SELECT *, TRY_CAST(regexp_extract(phone, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)"
    " AS phone_key FROM cohort_members)\n"
    "SELECT cm.cohort_id, cm.user_id, cm.phone, cm.segment," + _FEATURE_SELECT + "\nFROM cm"
    + _FEATURE_JOINS.format(u="cm.user_id", p="cm.phone_key"))

# Reference SQL (DuckDB): after the merge the table equals a rebuild over all bookings.
PROFILE_TABLE_REFRESH_SQL = (
    "SELECT user_id, " + ", ".join(BOOKING_COLUMNS) + " FROM (" + USER_BASE_PROFILE_SQL + ")")
