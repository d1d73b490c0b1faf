"""Business rules of the booking service, as column predicates.

The constants are the service's vocabulary. Status, type and coupon tests
ignore case (the operational database compared them case-insensitively) but
keep white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Booking statuses that mean the ride happened or will happen.
COUNTED_STATUSES = ("CONFIRMED", "RESCHEDULED")

# Booking types that are not retail rides: pre-bookings and corporate jobs.
NON_RETAIL_TYPES = ("PRE_BOOK_ONLINE_BOOKING", "PRE_BOOK_ONLINE_BOOKING_V2", "B2B_JOB_BOOKING")

# Corporate (business-to-business) booking type.
B2B_TYPE = "B2B_JOB_BOOKING"

# Coupon prefixes: subscription rides and below-the-line campaigns.
SUBSCRIPTION_PREFIX = "SUBS"
BTL_PREFIX = "BTL"
# A coupon starting with ten digits is a phone-number code handed out below the line.
PHONE_CODE_PATTERN = "^[0-9]{10}"

# Local hour at which the evening commute starts; earlier hours are morning.
EVENING_START_HOUR = 13


def is_live(is_delete: str | Column = "is_delete") -> Column:
    """Row is not soft-deleted; a null flag is not live. Never null."""
    c = F.col(is_delete) if isinstance(is_delete, str) else is_delete
    return c.eqNullSafe(F.lit(False))


def live_filter(is_delete: str = "is_delete") -> Column:
    """Filter form of :func:`is_live` that Parquet can push down."""
    return F.col(is_delete) == F.lit(False)


def is_counted_status(status: str | Column = "status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.upper(c).isin(*COUNTED_STATUSES), F.lit(False))


def is_retail_type(booking_type: str | Column = "booking_type") -> Column:
    """Non-null type outside the non-retail list. Never null."""
    c = F.col(booking_type) if isinstance(booking_type, str) else booking_type
    return F.coalesce(~F.upper(c).isin(*NON_RETAIL_TYPES), F.lit(False))


def is_b2b_type(booking_type: str | Column = "booking_type") -> Column:
    c = F.col(booking_type) if isinstance(booking_type, str) else booking_type
    return F.coalesce(F.upper(c) == F.lit(B2B_TYPE), F.lit(False))


def is_subscription_coupon(coupon: str | Column = "coupon_code") -> Column:
    c = F.col(coupon) if isinstance(coupon, str) else coupon
    return F.coalesce(F.upper(c).startswith(SUBSCRIPTION_PREFIX), F.lit(False))


def is_btl_coupon(coupon: str | Column = "coupon_code") -> Column:
    """Below-the-line coupon: starts with ten digits or with BTL. Never null."""
    c = F.col(coupon) if isinstance(coupon, str) else coupon
    return F.coalesce(c.rlike(PHONE_CODE_PATTERN) | F.upper(c).startswith(BTL_PREFIX), F.lit(False))


def clean_double(c: str | Column) -> Column:
    """A double with NaN read as null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_paid_ride(fare: str | Column = "discounted_fare", coupon: str | Column = "coupon_code") -> Column:
    """Positive fare and a non-null coupon that is not a subscription code."""
    f = clean_double(fare)
    c = F.col(coupon) if isinstance(coupon, str) else coupon
    return F.coalesce((f > 0) & c.isNotNull() & ~is_subscription_coupon(c), F.lit(False))


def is_subscription_ride(fare: str | Column = "discounted_fare", coupon: str | Column = "coupon_code") -> Column:
    """Zero fare with a coupon starting SUBS."""
    f = clean_double(fare)
    return F.coalesce((f == 0) & is_subscription_coupon(coupon), F.lit(False))


def coupon_family(coupon: str | Column = "coupon_code") -> Column:
    """'subs', 'btl', 'none' (null or empty) or 'other'."""
    c = F.col(coupon) if isinstance(coupon, str) else coupon
    return (
        F.when(is_subscription_coupon(c), F.lit("subs"))
        .when(is_btl_coupon(c), F.lit("btl"))
        .when(c.isNull() | (c == F.lit("")), F.lit("none"))
        .otherwise(F.lit("other"))
    )
