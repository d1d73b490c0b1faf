"""Hand-worked cases for the per-user features, on tiny frames."""

import datetime as dt
import math

import pytest

from ridelens.functions.bands import age_band, salary_band
from ridelens.operators import (
    accounts,
    demographics,
    identity,
    referral_screen,
    referrals,
    rides,
    satisfaction,
)
from tests.builders import as_dict, booking, cohort, frame, ms, utc_ms


def one(df, key, col):
    values = as_dict(df, cols=[col])[key]
    assert len(values) == 1, values
    return values[0][0]


def test_age_uses_birth_year_only_and_zero_when_unknown(spark):
    attrs = frame(spark, "user_attributes", [
        dict(user_id=1, dob=utc_ms(1990, 12, 31)), dict(user_id=2, dob=-1),
        dict(user_id=3, dob=None), dict(user_id=5, dob=utc_ms(2000, 1, 1)), dict(user_id=5, dob=utc_ms(2001, 1, 1)),
    ])
    out = demographics.age(cohort(spark, [1, 2, 3, 4, None, 5]), attrs, 2024)
    got = {r.user_id: r.age for r in out.collect()}
    assert got == {1: 34, 2: 55, 3: 0, 4: 0, None: 0, 5: 23}
    assert out.count() == 6


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 19, 20, 25, 49, 50, float("nan")]], "age double")
    assert [r[0] for r in df.select(age_band("age")).collect()] == [
        "Other", "Other", "20to25", "25to30", "45to50", "50+", "Other"]
    s = spark.createDataFrame([(float(v),) for v in [0, 0.5, 1, 500000.9, 500001, 1000000.5, 2500000,
                                                     2500001, float("nan"), 6.5]], "salary double")
    assert [r[0] for r in s.select(salary_band("salary")).collect()] == [
        "Other", "Other", "0to5lac", "0to5lac", "5to10lac", "5to10lac", "20to25lac", "25lac+", "Other", "0to5lac"]


def test_gender_latest_declaration_lower_cased(spark):
    g = frame(spark, "gender_data", [
        dict(user_id=1, created=1, gender="Male"), dict(user_id=1, created=2, gender="FEMALE"),
        dict(user_id=2, created=1, gender="Male"), dict(user_id=2, created=2, gender=None),
        dict(user_id=3, created=None, gender="Male"),
        dict(user_id=4, created=2, gender="Male"), dict(user_id=4, created=2, gender="Female"),
        dict(user_id=5, created=3, gender=" male"), dict(user_id=5, created=3, gender=None),
    ])
    got = {r.user_id: r.gender for r in demographics.gender(cohort(spark, [1, 2, 3, 4, 5, 6]), g).collect()}
    assert got == {1: "female", 2: "na", 3: "na", 4: "female", 5: " male", 6: "na"}


def test_salary_prefers_current_then_archive(spark):
    archive = frame(spark, "salary_archive", [
        dict(user_id=1, ctc=400000.0, last_modified_cv=dt.date(2020, 1, 1)),
        dict(user_id=2, ctc=400000.0, last_modified_cv=dt.date(2020, 1, 1)),
        dict(user_id=3, ctc=400000.0, last_modified_cv=dt.date(2020, 1, 1)),
        dict(user_id=5, ctc=100.0, last_modified_cv=dt.date(2019, 1, 1)),
        dict(user_id=5, ctc=200.0, last_modified_cv=None),
        dict(user_id=5, ctc=300.0, last_modified_cv=dt.date(2019, 1, 1)),
        dict(user_id=6, ctc=float("nan"), last_modified_cv=dt.date(2019, 1, 1)),
    ])
    current = frame(spark, "salary_current", [
        dict(user_id=1, ctc=900000.0, last_modified_cv=dt.date(2021, 1, 1)),
        dict(user_id=2, ctc=0.0, last_modified_cv=dt.date(2021, 1, 1)),
        dict(user_id=4, ctc=900000.0, last_modified_cv=dt.date(2021, 1, 1)),
        dict(user_id=6, ctc=float("nan"), last_modified_cv=dt.date(2021, 1, 1)),
    ])
    got = {r.user_id: r.salary for r in demographics.salary(cohort(spark, [1, 2, 3, 4, 5, 6, 7]), archive, current).collect()}
    assert got == {1: 900000.0, 2: 400000.0, 3: 400000.0, 4: 0.0, 5: 300.0, 6: 0.0, 7: 0.0}


def test_preferred_routes_split_at_one_pm_local(spark):
    b = frame(spark, "bookings", [
        booking(1, 1, 7, boarding=ms(2024, 2, 1, 8)), booking(2, 1, 7, boarding=ms(2024, 2, 1, 12, 59, 59)),
        booking(3, 1, 3, boarding=ms(2024, 2, 1, 9)), booking(4, 1, 3, boarding=ms(2024, 2, 1, 13)),
        booking(4, 1, 3, boarding=ms(2024, 2, 1, 13)),
        booking(5, 2, 7, boarding=ms(2024, 2, 1, 8)), booking(6, 2, 3, boarding=ms(2024, 2, 1, 8)),
        booking(7, 2, None, boarding=ms(2024, 2, 1, 9)),
        booking(8, 3, 9, boarding=ms(2024, 2, 1, 8), booking_type=None),
        booking(9, 3, 9, boarding=ms(2024, 2, 1, 8), status="cancelled"),
        booking(10, 3, 9, boarding=ms(2024, 7, 1, 8)),
    ])
    c = cohort(spark, [1, 2, 3])
    morn = as_dict(rides.preferred_route_morning(c, b), cols=["route_id_morn", "rides_morn"])
    eve = as_dict(rides.preferred_route_evening(c, b), cols=["route_id_eve", "rides_eve"])
    assert morn == {1: [(7, 2)], 2: [(3, 1)], 3: [(None, None)]}
    assert eve == {1: [(3, 1)], 2: [(None, None)], 3: [(None, None)]}


def test_total_rides_counts_any_type_and_is_null_without_rides(spark):
    b = frame(spark, "bookings", [
        booking(1, 1, created=ms(2024, 1, 1)), booking(2, 1, booking_type="B2B_JOB_BOOKING"),
        booking(3, 1, status="CANCELLED"), booking(1, 1, created=ms(2024, 1, 1)),
        booking(4, 1, created=ms(2023, 12, 31, 23, 59)), booking(5, 1, is_delete=None),
    ])
    got = {r.user_id: r.total_rides for r in rides.total_rides(cohort(spark, [1, 2]), b).collect()}
    assert got == {1: 2, 2: None}


def test_signup_date_is_local_and_live_only(spark):
    a = frame(spark, "user_accounts", [
        dict(user_id=1, created_time=utc_ms(2024, 1, 1, 18, 30), is_delete=False),
        dict(user_id=2, created_time=utc_ms(2024, 1, 1), is_delete=True),
        dict(user_id=3, created_time=utc_ms(2024, 1, 1), is_delete=None),
    ])
    got = {r.user_id: r.signup_date for r in accounts.signup_date(cohort(spark, [1, 2, 3]), a).collect()}
    assert got == {1: dt.date(2024, 1, 2), 2: None, 3: None}


def test_milestone_dates(spark):
    b = frame(spark, "bookings", [
        booking(1, 1, created=ms(2024, 1, 1), boarding=ms(2024, 1, 5), fare=50.0, coupon=None),
        booking(2, 1, created=ms(2024, 1, 2), fare=50.0, coupon="SUBS1"),
        booking(3, 1, created=ms(2024, 1, 3), fare=50.0, coupon=""),
        booking(4, 1, created=ms(2024, 1, 4), fare=0.0, coupon="subs90"),
        booking(5, 2, created=ms(2024, 1, 1), booking_type=None),
    ])
    c = cohort(spark, [1, 2])
    assert one(rides.first_ride_date(c, b), 1, "first_ride_date") == dt.date(2024, 1, 1)
    assert one(rides.first_ride_date(c, b), 2, "first_ride_date") is None
    assert one(rides.first_paid_date(c, b), 1, "first_paid_date") == dt.date(2024, 1, 3)
    assert one(rides.first_sub_date(c, b), 1, "first_sub_date") == dt.date(2024, 1, 4)


def test_referral_counts_match_either_code_ignoring_case(spark):
    a = frame(spark, "user_accounts", [
        dict(user_id=1, created_time=ms(2023, 1, 1), refer_id="AAA1111", old_refer_id="BBB22222"),
        dict(user_id=2, created_time=ms(2023, 1, 1), refer_id="CCC3333", old_refer_id="CCC3333"),
        dict(user_id=3, created_time=ms(2023, 1, 1), refer_id="DDD4444", old_refer_id="DDD4444"),
        dict(user_id=10, created_time=ms(2024, 3, 1), referred_by="aaa1111", is_delete=True),
        dict(user_id=11, created_time=ms(2024, 1, 9), referred_by="BBB22222"),
        dict(user_id=12, created_time=ms(2024, 3, 1), referred_by="CCC3333"),
        dict(user_id=13, created_time=ms(2024, 3, 1), referred_by="CCC3333 "),
        dict(user_id=14, created_time=ms(2023, 6, 1), referred_by="AAA1111"),
        dict(user_id=15, created_time=ms(2024, 3, 1), referred_by=""),
    ])
    c = cohort(spark, [1, 2, 3, 99])
    got = {r.user_id: r.signups_generated for r in referrals.signups_generated(c, a).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 99: 0}
    first = {r.user_id: r.first_signup_gen_date for r in referrals.first_signup_gen_date(c, a).collect()}
    assert first == {1: dt.date(2023, 6, 1), 2: dt.date(2024, 3, 1), 3: None, 99: None}
    orphans = {r.user_id: r.referred_by for r in referrals.orphan_referrals(a).collect()}
    assert orphans == {13: "CCC3333 ", 15: ""}


def test_acquisition_channel(spark):
    a = frame(spark, "user_accounts", [
        dict(user_id=1, created_time=1, is_delete=False, referred_by="X"),
        dict(user_id=2, created_time=1, is_delete=False),
        dict(user_id=3, created_time=1, is_delete=False),
        dict(user_id=4, created_time=1, is_delete=False, referred_by=""),
        dict(user_id=5, created_time=1, is_delete=True),
        dict(user_id=6, created_time=1, is_delete=False),
    ])
    b = frame(spark, "bookings", [
        booking(10, 1, status="CANCELLED", coupon="BTL5"), booking(11, 1, coupon=None),
        booking(20, 2, coupon="5550000001X"), booking(30, 3, coupon="555000000"),
        booking(5, 6, coupon="btl_fest", is_delete=True), booking(60, 6, coupon="SAVE10"),
    ])
    got = {r.user_id: r.aqu_channel for r in referrals.acquisition_channel(cohort(spark, [1, 2, 3, 4, 5, 6, 7]), a, b).collect()}
    assert got == {1: "btl", 2: "btl", 3: "org", 4: "ref", 5: None, 6: "org", 7: None}


def test_csat_and_nps(spark):
    r = frame(spark, "trip_ratings", [
        dict(user_id=1, rating=5, created_time=ms(2024, 1, 10), is_delete=False),
        dict(user_id=1, rating=4, created_time=ms(2024, 1, 10), is_delete=False),
        dict(user_id=1, rating=None, created_time=ms(2024, 1, 10), is_delete=False),
        dict(user_id=1, rating=1, created_time=ms(2024, 1, 10), is_delete=True),
        dict(user_id=2, rating=None, created_time=ms(2024, 1, 10), is_delete=False),
    ])
    got = as_dict(satisfaction.csat(cohort(spark, [1, 2, 3]), r), cols=["csat", "rated_rides"])
    assert got == {1: [(4.5, 2)], 2: [(None, 0)], 3: [(None, None)]}
    scores = [10.0, 9.0, 8.0, 6.0, None, float("nan"), 11.0, -1.0, 8.5]
    resp = frame(spark, "nps_responses", [dict(response_id=i, score=s, submitted_time=0, channel="app")
                                          for i, s in enumerate(scores)])
    row = satisfaction.nps(resp).first()
    assert row.responses == 9 and math.isclose(row.nps, 100.0 * (3 - 2) / 9)
    empty = satisfaction.nps(resp.limit(0)).first()
    assert empty.responses == 0 and empty.nps is None


def test_device_list_order_and_phone_resolution(spark):
    d = frame(spark, "user_devices", [
        dict(user_id=1, device_id="B", created_time=1, is_delete=False),
        dict(user_id=1, device_id="A", created_time=2, is_delete=False),
        dict(user_id=1, device_id="B", created_time=3, is_delete=False),
        dict(user_id=1, device_id=None, created_time=4, is_delete=False),
        dict(user_id=1, device_id="C", created_time=5, is_delete=True),
        dict(user_id=1, device_id="a", created_time=2, is_delete=False),
    ])
    got = {r.user_id: r.user_devices_user_id for r in identity.device_list(cohort(spark, [1, 2]), d).collect()}
    assert got == {1: "B,A,a", 2: None}
    a = frame(spark, "user_accounts", [
        dict(user_id=1, phone_number=5550000001, created_time=1, is_delete=False),
        dict(user_id=2, phone_number=5550000001, created_time=1, is_delete=False),
        dict(user_id=3, phone_number=5550000001, created_time=1, is_delete=True),
        dict(user_id=4, phone_number=5550000002, created_time=1, is_delete=False),
    ])
    c = cohort(spark, [None] * 5, [" 5550000001", "+915550000002", None, "+5550000002", "abc"]).drop("user_id")
    rows = sorted((r.phone or "", r.user_id or 0) for r in identity.user_id_from_phone(c, a).collect())
    assert rows == [("", 0), (" 5550000001", 1), (" 5550000001", 2), ("+5550000002", 4),
                    ("+915550000002", 0), ("abc", 0)]


def test_refer_attempts_and_header_rejection(spark):
    cells = [("option_selected", "2024/01/30", "5550000001", 2.0), ("option_selected", "2024/01/31", "5550000001", 1.0),
             ("option_selected", "2024/2/1", "5550000001", 4.0), ("option_selected", "2024/2/1", "undefined", 9.0),
             ("option_selected", "2024/01/30", "5550000002", 0.0), ("option_selected", "2024/01/31", "5550000002", None),
             ("code_copied", "2024/01/31", "", 7.0), ("code_copied", "2024/01/31", "5550000001", 10.0),
             ("code_copied", "2024/02/01", "5550000001", 20.0), ("code_copied", "2024/01/31", "5550000002", 5.0)]
    t = spark.createDataFrame(cells, "kind string, day string, header string, tally double")
    c = cohort(spark, [1, 2, 3], ["5550000001", "5550000002", "5559999999"])
    got = {r.user_id: r.refer_attempts for r in referral_screen.refer_attempts(c, t).collect()}
    assert got == {1: 37, 2: 5, 3: 0}
    monthly = {(r.kind, r.month): r.n for r in referral_screen.monthly_counts(
        referral_screen.refer_tallies_clean(t)).where("phone_number = 5550000001").collect()}
    assert monthly[("option_selected", dt.date(2024, 1, 1))] == 3
    assert monthly[("option_selected", dt.date(2024, 2, 1))] == 4
    bad = t.unionByName(spark.createDataFrame([("code_copied", "2024/2/1", "Total", 1.0)], t.schema))
    with pytest.raises(ValueError, match="Total"):
        referral_screen.refer_tallies_clean(bad)


def test_enrichers_keep_cohort_rows_and_handle_empty_cohort(spark, sf001):
    from ridelens.sources.tables import Tables
    t = Tables(spark, sf001)
    c = t.cohort_members
    n = c.count()
    for out in [rides.preferred_route_morning(c, t.bookings), demographics.gender(c, t.gender_data),
                referrals.signups_generated(c, t.user_accounts), identity.device_list(c, t.user_devices)]:
        assert out.count() == n
    empty = c.limit(0)
    assert demographics.salary(empty, t.salary_archive, t.salary_current).count() == 0
