"""Ride features: preferred commute routes, ride counts and lifecycle dates.

All of them read ``bookings``. Filters go first (and reach the Parquet scan),
then the surviving rows are de-duplicated on ``booking_id`` (a shuffle on a
high-cardinality key, immune to hot users), then aggregated per user with
map-side partial aggregation before the shuffle on ``user_id``. The corporate
account that holds a tenth of all bookings therefore reaches the user-level
shuffle as a handful of partial rows, not as its raw bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, in_date_window, local_date, local_hour
from ridelens.operators.relational import (
    feature_scope,
    enrich,
    restrict_to_cohort,
    top_value_struct,
    unique_bookings,
)

# Default window of ride and rating features: the first half of 2024.
RIDE_WINDOW = ("2024-01-01", "2024-06-30")


def _for_users(bookings: DataFrame, users: DataFrame | None, spread: str = "booking_id") -> DataFrame:
    return bookings if users is None else restrict_to_cohort(bookings, users, spread=spread)


def preferred_routes(bookings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
                     tz: str = DEFAULT_TZ, periods=("morn", "eve"), users: DataFrame | None = None,
                     assume_unique: bool = False) -> DataFrame:
    """Per user, the most-used retail route in the morning and/or evening.

    A ride qualifies when its boarding instant falls on a local date in the
    window; it is a morning ride when the local hour is below 13. The count is
    for the winning route only; ties go to the lowest route, null route last.
    """
    rides = (
        bookings.where(rules.live_filter())
        .where(in_date_window("boarding_time", from_date, to_date, tz))
        .where(rules.is_counted_status() & rules.is_retail_type())
        .select("booking_id", "user_id", "route_id", "boarding_time")
    )
    hour = local_hour("boarding_time", tz)
    if tuple(periods) == ("morn",):
        rides = rides.where(hour < rules.EVENING_START_HOUR)
    elif tuple(periods) == ("eve",):
        rides = rides.where(hour >= rules.EVENING_START_HOUR)
    rides = unique_bookings(_for_users(rides, users), assume_unique)
    morning = local_hour("boarding_time", tz) < rules.EVENING_START_HOUR
    per_route = rides.groupBy("user_id", "route_id").agg(
        F.count_if(morning).alias("morn"), F.count_if(~morning).alias("eve"))
    aggs = [F.max(F.when(F.col(p) > 0, top_value_struct(F.col(p), F.col("route_id")))).alias(p)
            for p in periods]
    top = per_route.groupBy("user_id").agg(*aggs)
    out = [F.col("user_id")]
    for p in periods:
        out += [F.col(f"{p}.value").alias(f"route_id_{p}"), F.col(f"{p}.n").alias(f"rides_{p}")]
    return top.select(*out)


def preferred_route_morning(cohort: DataFrame, bookings: DataFrame, from_date=RIDE_WINDOW[0],
                            to_date=RIDE_WINDOW[1], tz: str = DEFAULT_TZ, key: str = "user_id",
                            assume_unique: bool = False,
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``route_id_morn`` and ``rides_morn``; both null without a morning ride."""
    users = feature_scope(cohort, key, within)
    feats = preferred_routes(bookings, from_date, to_date, tz, ("morn",), users, assume_unique)
    return enrich(cohort, feats, key)


def preferred_route_evening(cohort: DataFrame, bookings: DataFrame, from_date=RIDE_WINDOW[0],
                            to_date=RIDE_WINDOW[1], tz: str = DEFAULT_TZ, key: str = "user_id",
                            assume_unique: bool = False,
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``route_id_eve`` and ``rides_eve``; both null without an evening ride."""
    users = feature_scope(cohort, key, within)
    feats = preferred_routes(bookings, from_date, to_date, tz, ("eve",), users, assume_unique)
    return enrich(cohort, feats, key)


def total_rides_per_user(bookings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
                         tz: str = DEFAULT_TZ, users: DataFrame | None = None,
                         assume_unique: bool = False) -> DataFrame:
    rides = (
        bookings.where(rules.live_filter())
        .where(in_date_window("created_time", from_date, to_date, tz))
        .where(rules.is_counted_status())
        .select("booking_id", "user_id")
    )
    rides = unique_bookings(_for_users(rides, users), assume_unique)
    return rides.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_rides"))


def total_rides(cohort: DataFrame, bookings: DataFrame, from_date=RIDE_WINDOW[0],
                to_date=RIDE_WINDOW[1], tz: str = DEFAULT_TZ, key: str = "user_id",
                assume_unique: bool = False,
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``total_rides``: counted bookings of any type created in the window.

    Null, not 0, when the user has none.
    """
    feats = total_rides_per_user(bookings, from_date, to_date, tz, feature_scope(cohort, key, within), assume_unique)
    return enrich(cohort, feats, key)


def milestone_dates(bookings: DataFrame, tz: str = DEFAULT_TZ, users: DataFrame | None = None,
                    which=("first_ride_date", "first_paid_date", "first_sub_date")) -> DataFrame:
    """Per user, local dates of the first retail, first paid and first subscription ride.

    "First" is by booking (created) time over all time. Duplicated bookings
    cannot change a minimum, so no de-duplication is needed.
    """
    rides = (
        bookings.where(rules.live_filter())
        .where(rules.is_counted_status() & rules.is_retail_type())
        .select("user_id", "created_time", "discounted_fare", "coupon_code")
    )
    rides = _for_users(rides, users, spread="created_time")
    conditions = {
        "first_ride_date": F.lit(True),
        "first_paid_date": rules.is_paid_ride(),
        "first_sub_date": rules.is_subscription_ride(),
    }
    aggs = [F.min(F.when(conditions[name], F.col("created_time"))).alias(name) for name in which]
    firsts = rides.groupBy("user_id").agg(*aggs)
    return firsts.select("user_id", *[local_date(name, tz).alias(name) for name in which])


def first_ride_date(cohort: DataFrame, bookings: DataFrame, tz: str = DEFAULT_TZ,
                    key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach the local date of the user's first confirmed or rescheduled retail booking."""
    feats = milestone_dates(bookings, tz, feature_scope(cohort, key, within), ("first_ride_date",))
    return enrich(cohort, feats, key)


def first_paid_date(cohort: DataFrame, bookings: DataFrame, tz: str = DEFAULT_TZ,
                    key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach the local date of the first retail ride with a positive fare and a
    non-null coupon that is not a subscription code."""
    feats = milestone_dates(bookings, tz, feature_scope(cohort, key, within), ("first_paid_date",))
    return enrich(cohort, feats, key)


def first_sub_date(cohort: DataFrame, bookings: DataFrame, tz: str = DEFAULT_TZ,
                   key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach the local date of the first zero-fare retail ride with a SUBS coupon."""
    feats = milestone_dates(bookings, tz, feature_scope(cohort, key, within), ("first_sub_date",))
    return enrich(cohort, feats, key)


def first_booking_btl(bookings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per user, whether the live booking with the lowest id carries a below-the-line coupon.

    Any status or type counts. ``min_by`` on a boolean plans a hash aggregate
    with partial aggregation, and repeated copies of a booking agree.
    """
    live = bookings.where(rules.live_filter()).select("user_id", "booking_id", "coupon_code")
    live = _for_users(live, users)
    return live.groupBy("user_id").agg(
        F.min_by(rules.is_btl_coupon(), F.col("booking_id")).alias("first_booking_btl"))


def booking_features(bookings: DataFrame, from_date=RIDE_WINDOW[0], to_date=RIDE_WINDOW[1],
                     tz: str = DEFAULT_TZ, users: DataFrame | None = None,
                     assume_unique: bool = False) -> DataFrame:
    """Every booking-derived per-user feature from one scan and one de-duplication.

    Columns: route_id_morn, rides_morn, route_id_eve, rides_eve,
    first_ride_date, first_paid_date, first_sub_date, total_rides and
    first_booking_btl (input to the acquisition channel). Conditional
    aggregates per (user, route) feed a second aggregate per user, so both
    shuffles carry partially aggregated rows.
    """
    live = bookings.where(rules.live_filter()).select(
        "booking_id", "user_id", "route_id", "created_time", "boarding_time", "status",
        "booking_type", "discounted_fare", "coupon_code")
    live = unique_bookings(_for_users(live, users), assume_unique)
    counted = rules.is_counted_status()
    retail = counted & rules.is_retail_type()
    boarding_ok = retail & in_date_window("boarding_time", from_date, to_date, tz)
    morning = local_hour("boarding_time", tz) < rules.EVENING_START_HOUR
    created = F.col("created_time")
    per_route = live.groupBy("user_id", "route_id").agg(
        F.count_if(boarding_ok & morning).alias("morn"),
        F.count_if(boarding_ok & ~morning).alias("eve"),
        F.count_if(counted & in_date_window("created_time", from_date, to_date, tz)).alias("total"),
        F.min(F.when(retail, created)).alias("first_ride"),
        F.min(F.when(retail & rules.is_paid_ride(), created)).alias("first_paid"),
        F.min(F.when(retail & rules.is_subscription_ride(), created)).alias("first_sub"),
        F.min("booking_id").alias("first_bid"),
        F.min_by(rules.is_btl_coupon(), F.col("booking_id")).alias("first_btl"),
    )
    per_user = per_route.groupBy("user_id").agg(
        F.max(F.when(F.col("morn") > 0, top_value_struct(F.col("morn"), F.col("route_id")))).alias("m"),
        F.max(F.when(F.col("eve") > 0, top_value_struct(F.col("eve"), F.col("route_id")))).alias("e"),
        F.sum("total").alias("total"),
        F.min("first_ride").alias("first_ride"),
        F.min("first_paid").alias("first_paid"),
        F.min("first_sub").alias("first_sub"),
        F.min_by(F.col("first_btl"), F.col("first_bid")).alias("first_booking_btl"),
    )
    return per_user.select(
        "user_id",
        F.col("m.value").alias("route_id_morn"), F.col("m.n").alias("rides_morn"),
        F.col("e.value").alias("route_id_eve"), F.col("e.n").alias("rides_eve"),
        local_date("first_ride", tz).alias("first_ride_date"),
        local_date("first_paid", tz).alias("first_paid_date"),
        local_date("first_sub", tz).alias("first_sub_date"),
        F.when(F.col("total") > 0, F.col("total")).alias("total_rides"),
        "first_booking_btl",
    )


# Reference SQL (DuckDB) for the preferred-route enrichers over the source tables.
PREFERRED_ROUTE_SQL = """
WITH b AS (
  SELECT DISTINCT booking_id, user_id, route_id, boarding_time FROM bookings
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
    AND booking_type IS NOT NULL
    AND upper(booking_type) NOT IN ('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING')
    AND boarding_time IS NOT NULL
), l AS (
  SELECT *, timezone('Asia/Kolkata', timezone('UTC', epoch_ms(boarding_time))) AS lt FROM b
), c AS (
  SELECT user_id, route_id, count(*) AS n FROM l
  WHERE CAST(lt AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND hour(lt) {cmp} 13
  GROUP BY user_id, route_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, route_id ASC NULLS LAST) AS rn FROM c
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, r.route_id AS route_id_{p}, r.n AS rides_{p}
FROM cohort_members m LEFT JOIN r ON m.user_id = r.user_id AND r.rn = 1
"""
PREFERRED_ROUTE_MORNING_SQL = PREFERRED_ROUTE_SQL.format(cmp="<", p="morn")
PREFERRED_ROUTE_EVENING_SQL = PREFERRED_ROUTE_SQL.format(cmp=">=", p="eve")

# Reference SQL (DuckDB): counted bookings created in the window, null when none.
TOTAL_RIDES_SQL = """
WITH b AS (
  SELECT DISTINCT booking_id, user_id FROM bookings
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
    AND CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)
        BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
), c AS (SELECT user_id, count(*) AS total_rides FROM b GROUP BY user_id)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, c.total_rides
FROM cohort_members m LEFT JOIN c ON m.user_id = c.user_id
"""

# Reference SQL (DuckDB) for the milestone dates; {cond} narrows the retail rides.
MILESTONE_SQL = """
WITH b AS (
  SELECT user_id, CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE) AS d
  FROM bookings
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
    AND booking_type IS NOT NULL
    AND upper(booking_type) NOT IN ('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING')
    AND {cond}
), c AS (SELECT user_id, min(d) AS d FROM b GROUP BY user_id)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, c.d AS {name}
FROM cohort_members m LEFT JOIN c ON m.user_id = c.user_id
"""
FIRST_RIDE_DATE_SQL = MILESTONE_SQL.format(cond="true", name="first_ride_date")
FIRST_PAID_DATE_SQL = MILESTONE_SQL.format(
    cond="discounted_fare > 0 AND NOT isnan(discounted_fare) AND coupon_code IS NOT NULL "
         "AND NOT upper(coupon_code) LIKE 'SUBS%'",
    name="first_paid_date")
FIRST_SUB_DATE_SQL = MILESTONE_SQL.format(
    cond="discounted_fare = 0 AND upper(coupon_code) LIKE 'SUBS%'", name="first_sub_date")
