"""Tiny typed frames for hand-worked cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from ridelens.sources.schemas import TABLE_SCHEMAS

IST = ZoneInfo("Asia/Kolkata")


def ms(y, mo, d, h=0, mi=0, s=0, tz=IST) -> int:
    """Epoch milliseconds of a wall time in ``tz`` (India by default)."""
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=tz).timestamp() * 1000)


def utc_ms(y, mo, d, h=0, mi=0, s=0) -> int:
    return ms(y, mo, d, h, mi, s, tz=dt.timezone.utc)


def frame(spark, name: str, rows: list[dict]):
    """A frame of table ``name`` with unspecified columns left null."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def booking(booking_id, user_id, route_id=1, created=None, boarding=None, status="CONFIRMED",
            booking_type="REGULAR", fare=50.0, coupon=None, is_delete=False):
    created = created if created is not None else ms(2024, 1, 1, 8)
    boarding = boarding if boarding is not None else created
    return dict(booking_id=booking_id, user_id=user_id, route_id=route_id, created_time=created,
                boarding_time=boarding, status=status, booking_type=booking_type,
                discounted_fare=fare, coupon_code=coupon, is_delete=is_delete)


def cohort(spark, user_ids, phones=None):
    phones = phones or [None] * len(user_ids)
    rows = [dict(cohort_id="c", user_id=u, phone=p, segment="s") for u, p in zip(user_ids, phones)]
    return frame(spark, "cohort_members", rows)


def as_dict(df, key="user_id", cols=None):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out.setdefault(d[key], []).append(tuple(d[c] for c in cols) if cols else d)
    return out
