"""One declared schema per source table.

Readers select and cast to these types, so operators see stable types however
the extract was written (for example a 0/1 integer ``is_delete``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_ACCOUNTS = _schema(
    ("user_id", LongType()), ("phone_number", LongType()), ("created_time", LongType()),
    ("is_delete", BooleanType()), ("refer_id", StringType()), ("old_refer_id", StringType()),
    ("referred_by", StringType()),
)
USER_ATTRIBUTES = _schema(("user_id", LongType()), ("dob", LongType()))
GENDER_DATA = _schema(("user_id", LongType()), ("created", LongType()), ("gender", StringType()))
SALARY = _schema(("user_id", LongType()), ("ctc", DoubleType()), ("last_modified_cv", DateType()))
BOOKINGS = _schema(
    ("booking_id", LongType()), ("user_id", LongType()), ("route_id", LongType()),
    ("created_time", LongType()), ("boarding_time", LongType()), ("status", StringType()),
    ("booking_type", StringType()), ("discounted_fare", DoubleType()), ("coupon_code", StringType()),
    ("is_delete", BooleanType()),
)
TRIP_RATINGS = _schema(
    ("user_id", LongType()), ("rating", IntegerType()), ("created_time", LongType()),
    ("is_delete", BooleanType()),
)
USER_DEVICES = _schema(
    ("user_id", LongType()), ("device_id", StringType()), ("created_time", LongType()),
    ("is_delete", BooleanType()),
)
NPS_RESPONSES = _schema(
    ("response_id", LongType()), ("user_id", LongType()), ("score", DoubleType()),
    ("submitted_time", LongType()), ("channel", StringType()),
)
REFER_TALLIES = _schema(
    ("kind", StringType()), ("day", StringType()), ("header", StringType()), ("tally", DoubleType()),
)
COHORT_MEMBERS = _schema(
    ("cohort_id", StringType()), ("user_id", LongType()), ("phone", StringType()),
    ("segment", StringType()),
)
TRIPS = _schema(
    ("trip_id", LongType()), ("route_id", LongType()), ("departure_time", LongType()), ("capacity", IntegerType()),
)
COUPON_ISSUES = _schema(
    ("issue_id", LongType()), ("user_id", LongType()), ("coupon_code", StringType()), ("issued_time", LongType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "user_accounts": USER_ACCOUNTS,
    "user_attributes": USER_ATTRIBUTES,
    "gender_data": GENDER_DATA,
    "salary_archive": SALARY,
    "salary_current": SALARY,
    "bookings": BOOKINGS,
    "trip_ratings": TRIP_RATINGS,
    "user_devices": USER_DEVICES,
    "nps_responses": NPS_RESPONSES,
    "refer_tallies": REFER_TALLIES,
    "cohort_members": COHORT_MEMBERS,
    "trips": TRIPS,
    "coupon_issues": COUPON_ISSUES,
}
