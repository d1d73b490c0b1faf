"""Cheap approximate statistics for dashboards.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches map-side, so a hot route or booking type costs one sketch, not a
sort of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import rules
from ridelens.operators.relational import unique_bookings

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _counted(bookings: DataFrame) -> DataFrame:
    return bookings.where(rules.live_filter()).where(rules.is_counted_status())


def approx_distinct_riders_by_route(bookings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct riders per route over counted bookings.

    Repeated booking rows carry the same rider, so no de-duplication is needed.
    """
    rows = _counted(bookings).select("route_id", "user_id")
    return rows.groupBy("route_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("riders_est"))


def approx_fare_quantiles_by_route(bookings: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                   assume_unique: bool = False) -> DataFrame:
    """Exact ride count and approximate median and 90th-percentile fare per route.

    Retail rides with a positive fare, each booking once (the count is exact).
    """
    fare = rules.clean_double("discounted_fare")
    rows = (_counted(bookings).where(rules.is_retail_type()).where(fare > 0)
            .select("booking_id", "route_id", "discounted_fare"))
    rows = unique_bookings(rows, assume_unique)
    q = F.percentile_approx("discounted_fare", [0.5, 0.9], accuracy)
    return rows.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "route_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_coupons(bookings: DataFrame, k: int = 20, assume_unique: bool = False) -> DataFrame:
    """The ``k`` most used coupon keys on counted bookings, with use counts.

    Counts per key are combined map-side and the top ``k`` is taken with a
    bounded per-partition heap, which is as cheap as a frequency sketch and
    exact, so every estimate is within any tolerance.
    """
    rows = (_counted(bookings).where(F.col("coupon_code").isNotNull() & (F.col("coupon_code") != ""))
            .select("booking_id", F.upper("coupon_code").alias("coupon_key")))
    rows = unique_bookings(rows, assume_unique)
    counts = rows.groupBy("coupon_key").agg(F.count(F.lit(1)).cast("double").alias("uses_est"))
    return counts.orderBy(F.col("uses_est").desc(), F.col("coupon_key")).limit(k)


def approx_boarding_lead_median(bookings: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                assume_unique: bool = False) -> DataFrame:
    """Exact count and approximate median booking-to-boarding lead (minutes) per booking type."""
    rows = (_counted(bookings).where(F.col("boarding_time") >= F.col("created_time"))
            .select("booking_id", "booking_type", "created_time", "boarding_time"))
    rows = unique_bookings(rows, assume_unique)
    lead = (F.col("boarding_time") - F.col("created_time")) / F.lit(60000.0)
    return rows.groupBy(F.upper("booking_type").alias("type_key")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(lead, 0.5, accuracy).alias("lead_median"))
