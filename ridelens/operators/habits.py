"""How soon users start to ride, and how steadily they keep riding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, as_date, local_date
from ridelens.operators.accounts import signup_date_per_user
from ridelens.operators.referrals import acquisition_channel_per_user
from ridelens.operators.rides import milestone_dates


def riding_streaks(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each rider's longest run of weeks, Monday to Sunday, with a counted booking in every one.

    Of equally long runs the latest counts. ``first_week`` is the Monday it begins
    on. A rider's bookings shrink to one row per week before they meet.
    """
    rides = bookings.where(rules.live_filter()).where(rules.is_counted_status())
    # Weeks since the one of 1970-01-01, a Thursday.
    week = F.floor((F.unix_date(local_date("created_time", tz)) + 3) / 7)
    weeks = rides.select("user_id", week.alias("week")).distinct()
    # In a run, the week and its rank grow alike, so their difference names the run.
    run = F.col("week") - F.row_number().over(Window.partitionBy("user_id").orderBy("week"))
    runs = weeks.withColumn("run", run).groupBy("user_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("streak_weeks"), F.min("week").alias("week"))
    longest = runs.groupBy("user_id").agg(F.max(F.struct("streak_weeks", "week")).alias("r"))
    return longest.select("user_id", "r.streak_weeks",
                          F.date_from_unix_date((F.col("r.week") * 7 - 3).cast("int")).alias("first_week"))


def time_to_first_ride_curve(user_accounts: DataFrame, bookings: DataFrame, as_of="2024-12-31",
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """Per acquisition channel and day after signup, the share of users still without a first ride.

    A Kaplan-Meier estimate: users who have not ridden by ``as_of`` count as
    waiting for as long as they have been signed up, and then drop out without
    counting as riders. Accounts whose first ride is dated before their signup are
    left out. Only days on which someone took a first ride have a row.
    """
    end = F.lit(as_date(as_of))
    users = (signup_date_per_user(user_accounts, tz).where(F.col("signup_date") <= end)
             .join(acquisition_channel_per_user(user_accounts, bookings), "user_id")
             .join(milestone_dates(bookings, tz, which=("first_ride_date",)), "user_id", "left"))
    ride = F.when(F.col("first_ride_date") <= end, F.col("first_ride_date"))
    waits = users.select("aqu_channel", F.date_diff(F.coalesce(ride, end), "signup_date").alias("day"),
                         ride.isNotNull().alias("rode")).where("day >= 0")
    days = waits.groupBy("aqu_channel", "day").agg(
        F.count(F.lit(1)).alias("left"), F.count_if("rode").alias("first_rides"))
    by_day = Window.partitionBy("aqu_channel").orderBy("day")
    at_risk = F.sum("left").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stayed = 1 - F.col("first_rides") / F.col("at_risk")
    return (days.withColumn("at_risk", at_risk).where("first_rides > 0")
            .select("aqu_channel", "day", "at_risk", "first_rides",
                    F.product(stayed).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("waiting_share")))


# Reference SQL (DuckDB): weeks with a ride, numbered against the calendar.
RIDING_STREAKS_SQL = """
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time)))) AS DATE) AS w
  FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
), s AS (
  SELECT a.user_id, a.w AS first_week,
         (SELECT min(b.w) FROM w b WHERE b.user_id = a.user_id AND b.w >= a.w
            AND NOT EXISTS (SELECT 1 FROM w c WHERE c.user_id = b.user_id AND c.w = b.w + 7)) AS last_week
  FROM w a
)
SELECT user_id, CAST((last_week - first_week) / 7 + 1 AS INTEGER) AS streak_weeks, first_week FROM s
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_week - first_week DESC, first_week DESC) = 1
"""

# Reference SQL (DuckDB): every user compared with every day on which someone of the channel first rode.
TIME_TO_FIRST_RIDE_CURVE_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_accounts WHERE is_delete = false),
f AS (SELECT user_id, coupon_code FROM (SELECT DISTINCT * FROM bookings WHERE is_delete = false)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY booking_id) = 1),
r AS (SELECT user_id, min(CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)) AS d FROM bookings
      WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED') AND booking_type IS NOT NULL
        AND upper(booking_type) NOT IN ('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING')
      GROUP BY user_id),
u AS (
  SELECT CASE WHEN regexp_matches(f.coupon_code, '^[0-9]{10}') OR upper(f.coupon_code) LIKE 'BTL%' THEN 'btl'
              WHEN a.referred_by IS NOT NULL THEN 'ref' ELSE 'org' END AS aqu_channel,
         CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(a.created_time))) AS DATE) AS s,
         CASE WHEN r.d <= DATE '2024-12-31' THEN r.d END AS d
  FROM a LEFT JOIN f USING (user_id) LEFT JOIN r USING (user_id)
), w AS (
  SELECT aqu_channel, coalesce(d, DATE '2024-12-31') - s AS wait, d IS NOT NULL AS rode FROM u
  WHERE s <= DATE '2024-12-31' AND (d IS NULL OR d >= s)
), k AS (
  SELECT e.aqu_channel, e.day, (SELECT count(*) FROM w WHERE w.aqu_channel = e.aqu_channel AND w.wait >= e.day) AS at_risk,
         e.first_rides
  FROM (SELECT aqu_channel, wait AS day, count(*) AS first_rides FROM w WHERE rode GROUP BY 1, 2) e
)
SELECT k.aqu_channel, CAST(k.day AS INTEGER) AS day, k.at_risk, k.first_rides,
       (SELECT product(1 - j.first_rides / j.at_risk) FROM k j WHERE j.aqu_channel = k.aqu_channel AND j.day <= k.day)
         AS waiting_share
FROM k
"""
