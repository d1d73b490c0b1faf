"""Aggregate reports over the whole user base: activity, retention, revenue,
operations and segment-level scores.

Reports group by low-cardinality keys (month, route, status, channel), so the
final shuffle is small; every aggregate here is decomposable and Spark
combines it map-side before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import rules
from ridelens.functions.bands import age_band, salary_band
from ridelens.functions.scores import nps_columns
from ridelens.functions.times import DEFAULT_TZ, local_date, local_hour, local_month
from ridelens.operators.demographics import (
    DEFAULT_AS_OF_YEAR,
    age_per_user,
    gender_per_user,
    salary_per_user,
)
from ridelens.operators.referral_screen import attempts_per_phone
from ridelens.operators.referrals import (
    acquisition_channel_per_user,
    signups_generated_per_user,
    unique_accounts,
)
from ridelens.operators.relational import unique_bookings
from ridelens.operators.rides import RIDE_WINDOW, milestone_dates, preferred_routes


def counted_bookings(bookings: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Live CONFIRMED or RESCHEDULED bookings, each booking_id once."""
    rows = bookings.where(rules.live_filter()).where(rules.is_counted_status())
    return unique_bookings(rows, assume_unique)


def monthly_active_riders(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Riders, rides and retail rides per local month of booking.

    Aggregated per (month, user) first, then per month: distinct riders
    become a plain count, with no row expansion for the distinct aggregate.
    """
    rows = counted_bookings(bookings.select("booking_id", "user_id", "created_time", "status",
                                            "booking_type", "is_delete"))
    per_user = rows.groupBy(local_month("created_time", tz).alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(rules.is_retail_type()).alias("retail"))
    return per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("riders"),
        F.sum("n").cast("bigint").alias("rides"),
        F.sum("retail").cast("bigint").alias("retail_rides"),
    )


def rider_retention(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Of users whose first counted ride fell in a month, how many rode each later month.

    Activity is reduced to distinct (user, month) pairs first, so the hot
    corporate account contributes one row per month.
    """
    rows = counted_bookings(bookings.select("booking_id", "user_id", "created_time", "status", "is_delete"))
    active = rows.select("user_id", local_month("created_time", tz).alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("first_month"))
    cohort_sizes = first.groupBy("first_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = active.join(first, "user_id").select(
        "first_month", F.months_between("month", "first_month").cast("int").alias("months_after"))
    counts = grid.groupBy("first_month", "months_after").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(cohort_sizes, "first_month").select(
        "first_month", "months_after", "active_users", "cohort_users")


def coupon_family_usage(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Counted rides, riders and revenue per local month and coupon family."""
    rows = counted_bookings(bookings.select("booking_id", "user_id", "created_time", "status",
                                            "coupon_code", "discounted_fare", "is_delete"))
    per_user = rows.groupBy(local_month("created_time", tz).alias("month"),
                            rules.coupon_family().alias("family"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rules.clean_double("discounted_fare")).alias("revenue"))
    return per_user.groupBy("month", "family").agg(
        F.sum("n").cast("bigint").alias("rides"),
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def fare_by_route_month(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Retail rides and fare revenue per route and local month of boarding."""
    rows = counted_bookings(
        bookings.where(F.col("boarding_time").isNotNull()).where(rules.is_retail_type())
        .select("booking_id", "route_id", "boarding_time", "status", "booking_type",
                "discounted_fare", "is_delete"))
    fare = rules.clean_double("discounted_fare")
    return rows.groupBy("route_id", local_month("boarding_time", tz).alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum(fare), F.lit(0.0)).alias("revenue"),
        F.avg(fare).alias("avg_fare"),
    )


def booking_status_daily(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Live bookings and distinct bookers per local day and upper-cased status."""
    rows = unique_bookings(bookings.where(rules.live_filter()).select(
        "booking_id", "user_id", "created_time", "status"))
    per_user = rows.groupBy(local_date("created_time", tz).alias("day"),
                            F.upper("status").alias("status_key"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "status_key").agg(
        F.sum("n").cast("bigint").alias("bookings"), F.count(F.lit(1)).alias("users"))


def route_hourly_load(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Counted rides per route, local boarding day and hour, with the corporate share."""
    rows = counted_bookings(bookings.where(F.col("boarding_time").isNotNull()).select(
        "booking_id", "route_id", "boarding_time", "status", "booking_type", "is_delete"))
    return rows.groupBy("route_id", local_date("boarding_time", tz).alias("day"),
                        local_hour("boarding_time", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(rules.is_b2b_type()).alias("b2b_rides"))


def route_preference_share(bookings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
                           tz: str = DEFAULT_TZ) -> DataFrame:
    """Per route, how many users prefer it in the morning and in the evening."""
    prefs = preferred_routes(bookings, from_date, to_date, tz)
    both = prefs.select(
        F.explode(F.array(
            F.struct(F.col("route_id_morn").alias("route_id"), F.lit(1).alias("m"), F.lit(0).alias("e"),
                     F.col("rides_morn").alias("n")),
            F.struct(F.col("route_id_eve").alias("route_id"), F.lit(0).alias("m"), F.lit(1).alias("e"),
                     F.col("rides_eve").alias("n")),
        )).alias("p")).where(F.col("p.n").isNotNull())
    return both.groupBy(F.col("p.route_id").alias("route_id")).agg(
        F.sum("p.m").cast("bigint").alias("morning_users"),
        F.sum("p.e").cast("bigint").alias("evening_users"))


def commute_route_pairs(bookings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """Users per (preferred morning route, preferred evening route) pair."""
    prefs = preferred_routes(bookings, from_date, to_date, tz)
    both = prefs.where(F.col("rides_morn").isNotNull() & F.col("rides_eve").isNotNull())
    return both.groupBy("route_id_morn", "route_id_eve").agg(F.count(F.lit(1)).alias("users"))


def live_accounts(user_accounts: DataFrame) -> DataFrame:
    return unique_accounts(user_accounts).where(rules.live_filter())


def signups_by_channel_month(user_accounts: DataFrame, bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """New live accounts per local signup month and acquisition channel."""
    live = live_accounts(user_accounts).select("user_id", local_month("created_time", tz).alias("month"))
    channels = acquisition_channel_per_user(user_accounts, bookings)
    return live.join(channels, "user_id", "left").groupBy("month", "aqu_channel").agg(
        F.count(F.lit(1)).alias("signups"))


def signup_to_first_ride(user_accounts: DataFrame, bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per signup month, users whose first retail ride came within 7 or 30 days, or ever."""
    live = live_accounts(user_accounts).select(
        "user_id", local_date("created_time", tz).alias("signup_date"))
    firsts = milestone_dates(bookings, tz, which=("first_ride_date",))
    joined = live.join(firsts, "user_id", "left")
    gap = F.datediff("first_ride_date", "signup_date")
    return joined.groupBy(F.trunc("signup_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if((gap >= 0) & (gap <= 7)).alias("rode_7d"),
        F.count_if((gap >= 0) & (gap <= 30)).alias("rode_30d"),
        F.count("first_ride_date").alias("rode_ever"),
    )


def milestone_funnel(user_accounts: DataFrame, bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per signup month, live users who reached a first ride, paid ride and subscription ride."""
    live = live_accounts(user_accounts).select("user_id", local_month("created_time", tz).alias("month"))
    joined = live.join(milestone_dates(bookings, tz), "user_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count("first_ride_date").alias("with_ride"),
        F.count("first_paid_date").alias("with_paid"),
        F.count("first_sub_date").alias("with_sub"),
    )


def btl_coupon_attribution(user_accounts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Users acquired below the line per first-booking coupon (phone codes pooled)."""
    live = live_accounts(user_accounts).select("user_id")
    first = bookings.where(rules.live_filter()).groupBy("user_id").agg(
        F.min_by("coupon_code", "booking_id").alias("coupon_code"))
    btl = live.join(first, "user_id").where(rules.is_btl_coupon())
    key = F.when(F.col("coupon_code").rlike(rules.PHONE_CODE_PATTERN), F.lit("PHONE_CODE")).otherwise(
        F.upper("coupon_code"))
    return btl.groupBy(key.alias("coupon_key")).agg(F.count(F.lit(1)).alias("users"))


def demographic_mix(user_accounts: DataFrame, user_attributes: DataFrame, gender_data: DataFrame,
                    salary_archive: DataFrame, salary_current: DataFrame,
                    as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Live users per (age band, gender, salary band) over the whole user base."""
    live = live_accounts(user_accounts).select("user_id")
    feats = (live.join(age_per_user(user_attributes, as_of_year), "user_id", "left")
             .join(gender_per_user(gender_data), "user_id", "left")
             .join(salary_per_user(salary_archive, salary_current), "user_id", "left"))
    return feats.groupBy(
        age_band(F.coalesce("age", F.lit(0))).alias("age_bucket"),
        F.coalesce("gender", F.lit("na")).alias("gender"),
        salary_band(F.coalesce("salary", F.lit(0.0))).alias("salary_bucket"),
    ).agg(F.count(F.lit(1)).alias("users"))


def nps_by_acquisition_channel(nps_responses: DataFrame, user_accounts: DataFrame,
                               bookings: DataFrame) -> DataFrame:
    """NPS per responder acquisition channel; unknown or deleted responders form a null group."""
    channels = acquisition_channel_per_user(user_accounts, bookings)
    joined = nps_responses.select("user_id", "score").join(channels, "user_id", "left")
    return joined.groupBy("aqu_channel").agg(*nps_columns("score"))


def nps_by_demographic(nps_responses: DataFrame, user_attributes: DataFrame, gender_data: DataFrame,
                       as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """NPS per responder age band and gender."""
    joined = (nps_responses.select("user_id", "score")
              .join(age_per_user(user_attributes, as_of_year), "user_id", "left")
              .join(gender_per_user(gender_data), "user_id", "left"))
    return joined.groupBy(
        age_band(F.coalesce("age", F.lit(0))).alias("age_bucket"),
        F.coalesce("gender", F.lit("na")).alias("gender"),
    ).agg(*nps_columns("score"))


def referral_funnel(user_accounts: DataFrame, refer_tallies: DataFrame,
                    from_date="2024-11-01", to_date="2024-12-31", tz: str = DEFAULT_TZ) -> DataFrame:
    """Per live user, referral-screen attempts next to signups generated in the window."""
    live = live_accounts(user_accounts).select("user_id", "phone_number")
    attempts = attempts_per_phone(refer_tallies)
    signups = signups_generated_per_user(user_accounts, from_date, to_date, tz)
    joined = (live.join(attempts, "phone_number", "left").join(signups, "user_id", "left")
              .select("user_id",
                      F.coalesce("refer_attempts", F.lit(0)).cast("bigint").alias("refer_attempts"),
                      F.coalesce("signups_generated", F.lit(0)).cast("bigint").alias("signups_generated")))
    return joined.where((F.col("refer_attempts") > 0) | (F.col("signups_generated") > 0))


_COUNTED = """
counted AS (
  SELECT DISTINCT * FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
)"""
_LOCAL = "timezone('Asia/Kolkata', timezone('UTC', epoch_ms({c})))"
_MONTH = "CAST(date_trunc('month', " + _LOCAL + ") AS DATE)"
_RETAIL = ("(booking_type IS NOT NULL AND upper(booking_type) NOT IN "
           "('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING'))")

# Reference SQL (DuckDB): monthly riders, rides and retail rides.
MONTHLY_ACTIVE_RIDERS_SQL = f"""
WITH {_COUNTED}
SELECT {_MONTH.format(c='created_time')} AS month, count(DISTINCT user_id) AS riders, count(*) AS rides,
       count(*) FILTER (WHERE {_RETAIL}) AS retail_rides
FROM counted GROUP BY 1
"""

# Reference SQL (DuckDB): retention grid by month of first counted ride.
RIDER_RETENTION_SQL = f"""
WITH {_COUNTED},
act AS (SELECT DISTINCT user_id, {_MONTH.format(c='created_time')} AS month FROM counted),
f AS (SELECT user_id, min(month) AS first_month FROM act GROUP BY 1),
sz AS (SELECT first_month, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT f.first_month,
       CAST(date_diff('month', f.first_month, act.month) AS INTEGER) AS months_after,
       count(*) AS active_users, any_value(sz.cohort_users) AS cohort_users
FROM act JOIN f USING (user_id) JOIN sz USING (first_month)
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): monthly rides, riders and revenue per coupon family.
COUPON_FAMILY_USAGE_SQL = f"""
WITH {_COUNTED}
SELECT {_MONTH.format(c='created_time')} AS month,
       CASE WHEN upper(coupon_code) LIKE 'SUBS%' THEN 'subs'
            WHEN regexp_matches(coupon_code, '^[0-9]{{10}}') OR upper(coupon_code) LIKE 'BTL%' THEN 'btl'
            WHEN coupon_code IS NULL OR coupon_code = '' THEN 'none' ELSE 'other' END AS family,
       count(*) AS rides, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(discounted_fare) FILTER (WHERE NOT isnan(discounted_fare)), 0) AS DOUBLE) AS revenue
FROM counted GROUP BY 1, 2
"""

# Reference SQL (DuckDB): retail rides and revenue per route and boarding month.
FARE_BY_ROUTE_MONTH_SQL = f"""
WITH {_COUNTED}
SELECT route_id, {_MONTH.format(c='boarding_time')} AS month, count(*) AS rides,
       CAST(coalesce(sum(discounted_fare) FILTER (WHERE NOT isnan(discounted_fare)), 0) AS DOUBLE) AS revenue,
       avg(discounted_fare) FILTER (WHERE NOT isnan(discounted_fare)) AS avg_fare
FROM counted WHERE {_RETAIL} AND boarding_time IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB): daily live bookings per upper-cased status.
BOOKING_STATUS_DAILY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings WHERE is_delete = false)
SELECT CAST({_LOCAL.format(c='created_time')} AS DATE) AS day, upper(status) AS status_key,
       count(*) AS bookings, count(DISTINCT user_id) AS users
FROM b GROUP BY 1, 2
"""

# Reference SQL (DuckDB): counted rides per route, boarding day and hour.
ROUTE_HOURLY_LOAD_SQL = f"""
WITH {_COUNTED}
SELECT route_id, CAST({_LOCAL.format(c='boarding_time')} AS DATE) AS day,
       CAST(hour({_LOCAL.format(c='boarding_time')}) AS INTEGER) AS hour, count(*) AS rides,
       count(*) FILTER (WHERE upper(booking_type) = 'B2B_JOB_BOOKING') AS b2b_rides
FROM counted WHERE boarding_time IS NOT NULL GROUP BY 1, 2, 3
"""

_PREFS = f"""
b AS (
  SELECT DISTINCT booking_id, user_id, route_id, boarding_time FROM bookings
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED') AND {_RETAIL}
    AND boarding_time IS NOT NULL
), l AS (SELECT *, {_LOCAL.format(c='boarding_time')} AS lt FROM b
         WHERE CAST({_LOCAL.format(c='boarding_time')} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
c AS (SELECT user_id, route_id, hour(lt) < 13 AS morning, count(*) AS n FROM l GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, morning ORDER BY n DESC, route_id NULLS LAST) AS rn FROM c),
p AS (SELECT user_id, route_id, morning FROM r WHERE rn = 1)"""

# Reference SQL (DuckDB): users preferring each route in the morning and the evening.
ROUTE_PREFERENCE_SHARE_SQL = f"""
WITH {_PREFS}
SELECT route_id, count(*) FILTER (WHERE morning) AS morning_users,
       count(*) FILTER (WHERE NOT morning) AS evening_users
FROM p GROUP BY route_id
"""

# Reference SQL (DuckDB): users per pair of preferred morning and evening routes.
COMMUTE_ROUTE_PAIRS_SQL = f"""
WITH {_PREFS}
SELECT m.route_id AS route_id_morn, e.route_id AS route_id_eve, count(*) AS users
FROM p m JOIN p e ON m.user_id = e.user_id AND m.morning AND NOT e.morning
GROUP BY 1, 2
"""

_CHANNEL = """
acc AS (SELECT DISTINCT * FROM user_accounts WHERE is_delete = false),
fb AS (SELECT user_id, min(booking_id) AS bid FROM bookings WHERE is_delete = false GROUP BY user_id),
fc AS (SELECT DISTINCT fb.user_id, b.coupon_code FROM fb JOIN bookings b ON b.booking_id = fb.bid),
ch AS (
  SELECT a.user_id, a.created_time, fc.coupon_code,
         CASE WHEN regexp_matches(fc.coupon_code, '^[0-9]{10}') OR upper(fc.coupon_code) LIKE 'BTL%' THEN 'btl'
              WHEN a.referred_by IS NOT NULL THEN 'ref' ELSE 'org' END AS aqu_channel
  FROM acc a LEFT JOIN fc ON a.user_id = fc.user_id
)"""

# Reference SQL (DuckDB): live signups per month and channel.
SIGNUPS_BY_CHANNEL_MONTH_SQL = f"""
WITH {_CHANNEL}
SELECT {_MONTH.format(c='created_time')} AS month, aqu_channel, count(*) AS signups FROM ch GROUP BY 1, 2
"""

# Reference SQL (DuckDB): below-the-line users per first coupon.
BTL_COUPON_ATTRIBUTION_SQL = f"""
WITH {_CHANNEL}
SELECT CASE WHEN regexp_matches(coupon_code, '^[0-9]{{10}}') THEN 'PHONE_CODE' ELSE upper(coupon_code) END AS coupon_key,
       count(DISTINCT user_id) AS users
FROM ch WHERE aqu_channel = 'btl' GROUP BY 1
"""

# Reference SQL (DuckDB): NPS per responder channel.
NPS_BY_ACQUISITION_CHANNEL_SQL = f"""
WITH {_CHANNEL}
SELECT ch.aqu_channel, count(*) AS responses,
       CAST(100.0 * (count(*) FILTER (WHERE score >= 9 AND NOT isnan(score)) - count(*) FILTER (WHERE score <= 6))
            AS DOUBLE) / count(*) AS nps
FROM nps_responses r LEFT JOIN ch ON r.user_id = ch.user_id GROUP BY 1
"""

_FIRSTS = f"""
acc AS (SELECT DISTINCT * FROM user_accounts WHERE is_delete = false),
rt AS (SELECT user_id, created_time, discounted_fare, coupon_code FROM bookings
       WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED') AND {_RETAIL}),
f AS (
  SELECT user_id, min(CAST({_LOCAL.format(c='created_time')} AS DATE)) AS first_ride,
         min(CAST({_LOCAL.format(c='created_time')} AS DATE)) FILTER (
           WHERE discounted_fare > 0 AND NOT isnan(discounted_fare) AND coupon_code IS NOT NULL
             AND NOT upper(coupon_code) LIKE 'SUBS%') AS first_paid,
         min(CAST({_LOCAL.format(c='created_time')} AS DATE)) FILTER (
           WHERE discounted_fare = 0 AND upper(coupon_code) LIKE 'SUBS%') AS first_sub
  FROM rt GROUP BY 1
),
u AS (SELECT acc.user_id, CAST({_LOCAL.format(c='acc.created_time')} AS DATE) AS signup_date,
             f.first_ride, f.first_paid, f.first_sub
      FROM acc LEFT JOIN f ON acc.user_id = f.user_id)"""

# Reference SQL (DuckDB): first retail ride within 7 and 30 days of signup, or ever.
SIGNUP_TO_FIRST_RIDE_SQL = f"""
WITH {_FIRSTS}
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS signups,
       count(*) FILTER (WHERE first_ride - signup_date BETWEEN 0 AND 7) AS rode_7d,
       count(*) FILTER (WHERE first_ride - signup_date BETWEEN 0 AND 30) AS rode_30d,
       count(first_ride) AS rode_ever
FROM u GROUP BY 1
"""

# Reference SQL (DuckDB): lifecycle milestones reached per signup month.
MILESTONE_FUNNEL_SQL = f"""
WITH {_FIRSTS}
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS signups,
       count(first_ride) AS with_ride, count(first_paid) AS with_paid, count(first_sub) AS with_sub
FROM u GROUP BY 1
"""

_PERSON = """
attr AS (SELECT user_id, max(dob) AS dob FROM user_attributes WHERE dob IS NOT NULL GROUP BY user_id),
age AS (SELECT user_id, 2024 - year(epoch_ms(dob)) AS age FROM attr),
gl AS (SELECT user_id, max(created) AS created FROM gender_data WHERE created IS NOT NULL GROUP BY user_id),
gen AS (SELECT l.user_id, min(lower(d.gender)) AS gender FROM gl l
        JOIN gender_data d ON d.user_id = l.user_id AND d.created = l.created GROUP BY l.user_id)"""

_AGE_BAND = """CASE WHEN coalesce(age.age, 0) >= 50 THEN '50+' WHEN age.age >= 45 THEN '45to50'
  WHEN age.age >= 40 THEN '40to45' WHEN age.age >= 35 THEN '35to40' WHEN age.age >= 30 THEN '30to35'
  WHEN age.age >= 25 THEN '25to30' WHEN age.age >= 20 THEN '20to25' ELSE 'Other' END"""

# Reference SQL (DuckDB): live users by age band, gender and salary band.
DEMOGRAPHIC_MIX_SQL = f"""
WITH {_PERSON},
sa AS (
  SELECT user_id, CASE WHEN isnan(ctc) THEN NULL ELSE ctc END AS ctc,
         row_number() OVER (PARTITION BY user_id ORDER BY last_modified_cv DESC NULLS LAST,
                            CASE WHEN isnan(ctc) THEN NULL ELSE ctc END DESC NULLS LAST) AS rn
  FROM salary_archive
), sc AS (
  SELECT user_id, CASE WHEN isnan(ctc) THEN NULL ELSE ctc END AS ctc,
         row_number() OVER (PARTITION BY user_id ORDER BY last_modified_cv DESC NULLS LAST,
                            CASE WHEN isnan(ctc) THEN NULL ELSE ctc END DESC NULLS LAST) AS rn
  FROM salary_current
), sal AS (
  SELECT sa.user_id, CASE WHEN sc.ctc IS NOT NULL AND sc.ctc <> 0 THEN sc.ctc
                          WHEN sa.ctc IS NOT NULL THEN sa.ctc ELSE 0 END AS salary
  FROM sa LEFT JOIN sc ON sa.user_id = sc.user_id AND sc.rn = 1 WHERE sa.rn = 1
), live AS (SELECT DISTINCT user_id FROM user_accounts WHERE is_delete = false)
SELECT {_AGE_BAND} AS age_bucket, coalesce(gen.gender, 'na') AS gender,
       CASE WHEN trunc(coalesce(sal.salary, 0)) <= 0 THEN 'Other'
            WHEN trunc(sal.salary) <= 500000 THEN '0to5lac' WHEN trunc(sal.salary) <= 1000000 THEN '5to10lac'
            WHEN trunc(sal.salary) <= 1500000 THEN '10to15lac' WHEN trunc(sal.salary) <= 2000000 THEN '15to20lac'
            WHEN trunc(sal.salary) <= 2500000 THEN '20to25lac' ELSE '25lac+' END AS salary_bucket,
       count(*) AS users
FROM live LEFT JOIN age ON live.user_id = age.user_id LEFT JOIN gen ON live.user_id = gen.user_id
LEFT JOIN sal ON live.user_id = sal.user_id
GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): NPS by responder age band and gender.
NPS_BY_DEMOGRAPHIC_SQL = f"""
WITH {_PERSON}
SELECT {_AGE_BAND} AS age_bucket, coalesce(gen.gender, 'na') AS gender, count(*) AS responses,
       CAST(100.0 * (count(*) FILTER (WHERE score >= 9 AND NOT isnan(score)) - count(*) FILTER (WHERE score <= 6))
            AS DOUBLE) / count(*) AS nps
FROM nps_responses r LEFT JOIN age ON r.user_id = age.user_id LEFT JOIN gen ON r.user_id = gen.user_id
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): referral-screen attempts next to signups generated in Nov-Dec 2024.
REFERRAL_FUNNEL_SQL = """
WITH acc AS (SELECT DISTINCT * FROM user_accounts),
live AS (SELECT user_id, phone_number FROM acc WHERE is_delete = false),
cells AS (SELECT kind, CAST(header AS BIGINT) AS phone_number, tally FROM refer_tallies
          WHERE regexp_matches(header, '^[0-9]+$') AND tally > 0 AND NOT isnan(tally)),
k AS (SELECT phone_number, kind, CAST(trunc(sum(tally)) AS BIGINT) AS n FROM cells GROUP BY 1, 2),
att AS (SELECT phone_number, sum(n) AS n FROM k GROUP BY 1),
codes AS (
  SELECT DISTINCT user_id AS referrer_id, upper(refer_id) AS code FROM acc WHERE refer_id IS NOT NULL AND refer_id <> ''
  UNION
  SELECT DISTINCT user_id, upper(old_refer_id) FROM acc WHERE old_refer_id IS NOT NULL AND old_refer_id <> ''
),
sg AS (
  SELECT c.referrer_id, count(DISTINCT r.user_id) AS n FROM acc r JOIN codes c ON upper(r.referred_by) = c.code
  WHERE CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(r.created_time))) AS DATE)
        BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
  GROUP BY 1
)
SELECT live.user_id, CAST(coalesce(att.n, 0) AS BIGINT) AS refer_attempts,
       CAST(coalesce(sg.n, 0) AS BIGINT) AS signups_generated
FROM live LEFT JOIN att ON live.phone_number = att.phone_number LEFT JOIN sg ON live.user_id = sg.referrer_id
WHERE coalesce(att.n, 0) > 0 OR coalesce(sg.n, 0) > 0
"""


def lapsed_riders(bookings: DataFrame, as_of: str = "2025-01-01", min_rides: int = 3, lapse_days: int = 60,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Regular riders who stopped: at least ``min_rides`` counted bookings over all
    time, the latest more than ``lapse_days`` local days before ``as_of``.

    A win-back campaign's target list: (user_id, lifetime_rides,
    last_ride_date, days_since_last_ride).
    """
    rides = counted_bookings(bookings.select("booking_id", "user_id", "created_time", "status", "is_delete"))
    per_user = rides.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lifetime_rides"), F.max("created_time").alias("last_ms"))
    last = local_date("last_ms", tz)
    days = F.datediff(F.lit(as_of).cast("date"), last)
    return per_user.where(F.col("lifetime_rides") >= min_rides).select(
        "user_id", "lifetime_rides", last.alias("last_ride_date"), days.alias("days_since_last_ride"),
    ).where(F.col("days_since_last_ride") > lapse_days)


def route_cancellation_rate(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per route and local month of booking: live bookings, how many were cancelled
    or no-shows, and that share — an operations reliability signal."""
    rows = unique_bookings(bookings.where(rules.live_filter()).select(
        "booking_id", "route_id", "created_time", "status"))
    lost = F.coalesce(F.upper("status").isin("CANCELLED", "NO_SHOW"), F.lit(False))
    counts = rows.groupBy("route_id", local_month("created_time", tz).alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(lost).alias("cancelled"))
    return counts.withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))


# Reference SQL (DuckDB): regular riders whose last counted booking is over 60 days before 2025-01-01.
LAPSED_RIDERS_SQL = f"""
WITH {_COUNTED},
u AS (SELECT user_id, count(*) AS lifetime_rides, max(CAST({_LOCAL.format(c='created_time')} AS DATE)) AS last_ride_date
      FROM counted GROUP BY 1)
SELECT user_id, lifetime_rides, last_ride_date, CAST(DATE '2025-01-01' - last_ride_date AS INTEGER) AS days_since_last_ride
FROM u WHERE lifetime_rides >= 3 AND DATE '2025-01-01' - last_ride_date > 60
"""

# Reference SQL (DuckDB): cancellations and no-shows per route and booking month.
ROUTE_CANCELLATION_RATE_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings WHERE is_delete = false)
SELECT route_id, {_MONTH.format(c='created_time')} AS month, count(*) AS bookings,
       count(*) FILTER (WHERE upper(status) IN ('CANCELLED', 'NO_SHOW')) AS cancelled,
       CAST(count(*) FILTER (WHERE upper(status) IN ('CANCELLED', 'NO_SHOW')) AS DOUBLE) / count(*) AS cancel_rate
FROM b GROUP BY 1, 2
"""
