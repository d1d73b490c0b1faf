"""Who is worth writing to: latest rides, rider value, coupon campaigns and referral rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.checkpoints import cut_lineage
from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, local_date
from ridelens.operators.referrals import referee_codes, referrer_codes, unique_accounts
from ridelens.operators.relational import unique_bookings


def latest_ride(bookings: DataFrame) -> DataFrame:
    """Each rider's counted booking made last, with its route, times, fare and coupon as stored.

    Ties go to the highest ``booking_id``. Repeated rows can't change a
    maximum, so nothing is de-duplicated, and each task sends one row per rider.
    """
    details = ["created_time", "booking_id", "route_id", "boarding_time", "discounted_fare", "coupon_code"]
    rides = bookings.where(rules.live_filter()).where(rules.is_counted_status())
    return (rides.groupBy("user_id").agg(F.max(F.struct(*details)).alias("last"))
            .select("user_id", "last.booking_id", "last.route_id", "last.created_time", "last.boarding_time",
                    "last.discounted_fare", "last.coupon_code"))


def share_scores(rows: DataFrame, column: str, total: int, top: int = 5) -> DataFrame:
    """A score from 1 to ``top`` for each value of a whole-number column.

    It is ``top`` times the share of all ``total`` rows whose value is no
    higher, rounded up. Running counts are taken within blocks of 4,096 values
    and over the blocks' sums, so no task sees every value.
    """
    counts = (rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("block", F.shiftright(F.col(column).cast("long"), 12)))
    blocks = counts.groupBy("block").agg(F.sum("n").alias("held"))
    blocks = blocks.select("block", (F.sum("held").over(Window.orderBy("block")) - F.col("held")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("block").orderBy(column))
    return (counts.withColumn("within", within).join(blocks, "block")
            .withColumn("at_most", F.col("before") + F.col("within"))
            .select(column, F.expr(f"({top} * at_most + {total} - 1) div {total}").cast("int").alias("score")))


def rider_value_scores(bookings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every rider's recency, frequency and spend, each with a score from 1 to 5 among all riders.

    Spend adds up fares in whole rupees; null, NaN and negative fares are left out.
    """
    rides = unique_bookings(bookings.where(rules.live_filter()).where(rules.is_counted_status())
                            .select("booking_id", "user_id", "created_time", "discounted_fare"))
    fare = rules.clean_double("discounted_fare")
    riders = cut_lineage(
        rides.groupBy("user_id").agg(
            F.max("created_time").alias("last_ms"), F.count(F.lit(1)).alias("total_rides"),
            F.coalesce(F.sum(F.when(fare >= 0, F.round(fare).cast("long"))), F.lit(0)).alias("spend"))
        .select("user_id", local_date("last_ms", tz).alias("last_ride_date"), "total_rides", "spend")
        .withColumn("last_day", F.unix_date("last_ride_date")))
    total = max(1, riders.count())
    scored = riders
    for column, name in (("last_day", "recency_score"), ("total_rides", "frequency_score"), ("spend", "spend_score")):
        scored = scored.join(share_scores(riders, column, total).withColumnRenamed("score", name), column)
    return scored.select("user_id", "last_ride_date", "total_rides", "spend",
                         "recency_score", "frequency_score", "spend_score")


def coupon_redemption_funnel(coupon_issues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per coupon code, how many users received it, then booked with it, then rode with it.

    Codes are compared ignoring case. Only a user's bookings from the first
    issue of the code on count, which the latest of them shows, so bookings
    shrink to a row per user and code before the join.
    """
    code = F.upper("coupon_code").alias("coupon_key")
    issued = (coupon_issues.where(F.col("user_id").isNotNull() & (F.col("coupon_code") != ""))
              .groupBy("user_id", code).agg(F.min("issued_time").alias("first_issue")))
    used = (bookings.where(rules.live_filter()).where(F.col("coupon_code") != "")
            .groupBy("user_id", code)
            .agg(F.max("created_time").alias("last_use"),
                 F.max(F.when(rules.is_counted_status(), F.col("created_time"))).alias("last_ride")))
    return (issued.join(used, ["user_id", "coupon_key"], "left").groupBy("coupon_key")
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(F.col("last_use") >= F.col("first_issue")).alias("applied"),
                 F.count_if(F.col("last_ride") >= F.col("first_issue")).alias("rode")))


def referral_value(user_accounts: DataFrame, bookings: DataFrame) -> DataFrame:
    """What the accounts that each referrer brought turned out to be worth.

    Deleted accounts and self-referrals count. Referees are added up per code
    before codes meet their owners, so a code used by millions is one row.
    """
    accounts = unique_accounts(user_accounts)
    retail = unique_bookings(
        bookings.where(rules.live_filter()).where(rules.is_counted_status()).where(rules.is_retail_type())
        .select("booking_id", F.col("user_id").alias("referee_id"), "discounted_fare", "coupon_code"))
    worth = retail.groupBy("referee_id").agg(
        F.max(rules.is_paid_ride().cast("int")).alias("paid"),
        F.sum(rules.clean_double("discounted_fare")).alias("fares"), F.lit(1).alias("rode"))
    per_code = (referee_codes(accounts).join(worth, "referee_id", "left").groupBy("code")
                .agg(F.count(F.lit(1)).alias("signups"), F.count("rode").alias("riders"),
                     F.sum("paid").alias("payers"), F.sum("fares").alias("revenue")))
    return (referrer_codes(accounts).join(per_code, "code").groupBy("referrer_id")
            .agg(F.sum("signups").alias("signups"), F.sum("riders").alias("riders"),
                 F.coalesce(F.sum("payers"), F.lit(0)).alias("payers"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


# Reference SQL (DuckDB): each rider's last made counted booking.
LATEST_RIDE_SQL = """
SELECT user_id, booking_id, route_id, created_time, boarding_time, discounted_fare, coupon_code
FROM (SELECT DISTINCT * FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED'))
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_time DESC NULLS LAST, booking_id DESC) = 1
"""

# Reference SQL (DuckDB): recency, frequency and spend with their scores among all riders.
RIDER_VALUE_SCORES_SQL = """
WITH r AS (
  SELECT user_id,
         CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(max(created_time)))) AS DATE) AS last_ride_date,
         count(*) AS total_rides,
         CAST(coalesce(sum(CASE WHEN discounted_fare >= 0 AND NOT isnan(discounted_fare)
                                THEN CAST(round(discounted_fare) AS BIGINT) END), 0) AS BIGINT) AS spend
  FROM (SELECT DISTINCT * FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED'))
  GROUP BY user_id
)
SELECT user_id, last_ride_date, total_rides, spend,
       CAST((5 * count(*) OVER (ORDER BY last_ride_date) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY total_rides) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST((5 * count(*) OVER (ORDER BY spend) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM r
"""

# Reference SQL (DuckDB): users who received, booked with and rode with each code.
COUPON_REDEMPTION_FUNNEL_SQL = """
WITH i AS (
  SELECT user_id, upper(coupon_code) AS coupon_key, min(issued_time) AS first_issue FROM coupon_issues
  WHERE user_id IS NOT NULL AND coupon_code <> '' GROUP BY ALL
)
SELECT i.coupon_key, count(DISTINCT i.user_id) AS received, count(DISTINCT b.user_id) AS applied,
       count(DISTINCT b.user_id) FILTER (upper(b.status) IN ('CONFIRMED', 'RESCHEDULED')) AS rode
FROM i LEFT JOIN bookings b ON b.user_id = i.user_id AND upper(b.coupon_code) = i.coupon_key
  AND b.is_delete = false AND b.created_time >= i.first_issue
GROUP BY i.coupon_key
"""

# Reference SQL (DuckDB): signups, riders, payers and fares of each referrer's referees.
REFERRAL_VALUE_SQL = """
WITH acc AS (SELECT DISTINCT * FROM user_accounts),
e AS (
  SELECT DISTINCT u.user_id AS referrer_id, r.user_id AS referee_id
  FROM acc r JOIN acc u
    ON r.referred_by <> '' AND (upper(r.referred_by) = upper(u.refer_id) OR upper(r.referred_by) = upper(u.old_refer_id))
),
w AS (
  SELECT user_id, coalesce(sum(discounted_fare) FILTER (NOT isnan(discounted_fare)), 0) AS fares,
         max(CASE WHEN discounted_fare > 0 AND NOT isnan(discounted_fare) AND coupon_code IS NOT NULL
                       AND upper(coupon_code) NOT LIKE 'SUBS%' THEN 1 ELSE 0 END) AS paid
  FROM (SELECT DISTINCT * FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
        AND upper(booking_type) NOT IN ('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING'))
  GROUP BY user_id
)
SELECT referrer_id, count(*) AS signups, count(w.user_id) AS riders,
       CAST(coalesce(sum(paid), 0) AS BIGINT) AS payers, coalesce(sum(fares), 0.0) AS revenue
FROM e LEFT JOIN w ON e.referee_id = w.user_id GROUP BY referrer_id
"""
