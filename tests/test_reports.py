"""Hand-worked cases for the funnel and retention reports, on tiny frames."""

import datetime as dt

from ridelens.operators import reports
from tests.builders import booking, frame, ms


def test_signup_to_first_ride_windows(spark):
    accounts = frame(spark, "user_accounts", [
        dict(user_id=1, created_time=ms(2024, 1, 1), is_delete=False),
        dict(user_id=2, created_time=ms(2024, 1, 10), is_delete=False),
        dict(user_id=3, created_time=ms(2024, 1, 20), is_delete=False),
        dict(user_id=4, created_time=ms(2024, 1, 25), is_delete=False),
        dict(user_id=5, created_time=ms(2024, 1, 25), is_delete=True),
    ])
    bookings = frame(spark, "bookings", [
        booking(1, 1, created=ms(2024, 1, 8)),          # day 7: within 7 days
        booking(2, 2, created=ms(2024, 2, 9)),          # day 30
        booking(3, 3, created=ms(2024, 1, 19)),         # before signup: only "ever"
        booking(4, 5, created=ms(2024, 1, 26)),
    ])
    row = reports.signup_to_first_ride(accounts, bookings).collect()
    assert [(r.month, r.signups, r.rode_7d, r.rode_30d, r.rode_ever) for r in row] == [
        (dt.date(2024, 1, 1), 4, 1, 2, 3)]


def test_rider_retention_grid(spark):
    bookings = frame(spark, "bookings", [
        booking(1, 1, created=ms(2024, 1, 5)), booking(2, 1, created=ms(2024, 3, 5)),
        booking(3, 2, created=ms(2024, 1, 9)), booking(4, 2, created=ms(2024, 2, 9)),
        booking(5, 2, created=ms(2024, 2, 10)), booking(6, 3, created=ms(2024, 2, 1), status="CANCELLED"),
        booking(7, 3, created=ms(2024, 2, 2)),
    ])
    got = {(r.first_month, r.months_after): (r.active_users, r.cohort_users)
           for r in reports.rider_retention(bookings).collect()}
    assert got == {(dt.date(2024, 1, 1), 0): (2, 2), (dt.date(2024, 1, 1), 1): (1, 2),
                   (dt.date(2024, 1, 1), 2): (1, 2), (dt.date(2024, 2, 1), 0): (1, 1)}


def test_nps_by_segment_counts_a_response_once_per_group(spark):
    from ridelens.operators import satisfaction
    members = frame(spark, "cohort_members", [
        dict(cohort_id="a", user_id=1, segment="x"), dict(cohort_id="a", user_id=1, segment="x"),
        dict(cohort_id="a", user_id=2, segment=None), dict(cohort_id="b", user_id=1, segment="x"),
        dict(cohort_id="b", user_id=None, segment="x"),
    ])
    responses = frame(spark, "nps_responses", [
        dict(response_id=1, user_id=1, score=10.0, submitted_time=0, channel="app"),
        dict(response_id=2, user_id=1, score=3.0, submitted_time=0, channel="app"),
        dict(response_id=3, user_id=2, score=float("nan"), submitted_time=0, channel="sms"),
        dict(response_id=4, user_id=None, score=10.0, submitted_time=0, channel="sms"),
    ])
    got = {(r.cohort_id, r.segment): (r.responses, r.nps)
           for r in satisfaction.nps_by_segment(responses, members).collect()}
    assert got == {("a", "x"): (2, 0.0), ("a", None): (1, 0.0), ("b", "x"): (2, 0.0)}
