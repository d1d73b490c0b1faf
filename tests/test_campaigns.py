"""Hand-worked cases for campaign lists, departures and survey history, on tiny made-up frames."""

from ridelens.operators import campaigns, response_history, timetable
from ridelens.sources.audit import source_audit
from tests.builders import as_dict, booking, frame, ms

MINUTE = 60_000


def test_latest_ride_is_one_booking_unchanged(spark):
    bookings = frame(spark, "bookings", [
        booking(1, 1, route_id=7, created=ms(2024, 1, 1), coupon="A"),
        booking(2, 1, route_id=None, created=ms(2024, 2, 1)), booking(3, 1, created=ms(2024, 2, 1), route_id=None),
        booking(4, 1, created=ms(2024, 3, 1), status="CANCELLED"),
    ])
    row, = campaigns.latest_ride(bookings).collect()
    assert (row.booking_id, row.route_id, row.coupon_code) == (3, None, None)


def test_rider_scores_are_shares_of_all_riders(spark):
    # Ten riders with 1, 1, 2, 3 ... 9 rides of 10,000 rupees, so spend reaches over several blocks.
    rides = [1, 1, *range(2, 10)]
    rows = [booking(100 * user + i, user, created=ms(2024, 1, 1 + user), fare=10_000.0)
            for user, count in enumerate(rides) for i in range(count)]
    got = as_dict(campaigns.rider_value_scores(frame(spark, "bookings", rows + rows[:5])),
                  cols=["total_rides", "recency_score", "frequency_score", "spend_score"])
    assert [got[user][0] for user in range(10)] == [
        (1, 1, 1, 1), (1, 1, 1, 1), (2, 2, 2, 2), (3, 2, 2, 2), (4, 3, 3, 3),
        (5, 3, 3, 3), (6, 4, 4, 4), (7, 4, 4, 4), (8, 5, 5, 5), (9, 5, 5, 5)]


def test_bookings_take_the_latest_departure_in_reach(spark):
    start = ms(2024, 1, 1, 8)
    trips = frame(spark, "trips", [
        dict(trip_id=1, route_id=1, departure_time=start, capacity=2),
        dict(trip_id=2, route_id=1, departure_time=start, capacity=2),
        dict(trip_id=3, route_id=1, departure_time=start + 30 * MINUTE, capacity=None),
        dict(trip_id=4, route_id=2, departure_time=start, capacity=0),
    ])
    bookings = frame(spark, "bookings", [
        booking(1, 1, boarding=start), booking(2, 2, boarding=start + 29 * MINUTE),
        booking(3, 3, boarding=start + 30 * MINUTE), booking(4, 4, boarding=start + 150 * MINUTE),
        booking(5, 5, boarding=start + 150 * MINUTE + 1), booking(6, 6, boarding=start - 1),
        booking(7, 7, route_id=None, boarding=start),
    ])
    got = {(r.route_id, (r.departure_time - start) // MINUTE): (r.capacity, r.seats_booked, r.occupancy)
           for r in timetable.route_trip_occupancy(trips, bookings).collect()}
    assert got == {(1, 0): (4, 2, 0.5), (1, 30): (None, 2, None), (2, 0): (0, 0, None)}


def test_answers_see_only_what_came_before(spark):
    answers = frame(spark, "nps_responses", [
        dict(response_id=1, user_id=1, score=9.0, submitted_time=100, channel="app"),
        dict(response_id=2, user_id=1, score=3.0, submitted_time=200, channel="app"),
        dict(response_id=3, user_id=1, score=11.0, submitted_time=300, channel="app"),
        dict(response_id=4, user_id=2, score=0.0, submitted_time=100, channel="app"),
    ])
    bookings = frame(spark, "bookings", [booking(1, 1, created=50), booking(1, 1, created=50), booking(2, 1, created=100)])
    ratings = frame(spark, "trip_ratings", [dict(user_id=1, rating=None, created_time=10, is_delete=False),
                                            dict(user_id=1, rating=4, created_time=150, is_delete=False)])
    accounts = frame(spark, "user_accounts", [dict(user_id=1, refer_id="ABC", created_time=0),
                                              dict(user_id=5, referred_by="abc", created_time=199)])
    rows = response_history.nps_response_features(answers, bookings, ratings, accounts).collect()
    assert {r.response_id: tuple(r)[3:] for r in rows} == {
        1: (True, 1, 50, None, 0, 0), 2: (False, 2, 100, 4.0, 1, 1), 4: (False, None, None, None, None, 0)}


def test_audit_counts_repeats_and_unknown_users(spark):
    accounts = frame(spark, "user_accounts", [dict(user_id=1)])
    nan = float("nan")
    salaries = frame(spark, "salary_current", [dict(user_id=1, ctc=nan), dict(user_id=1, ctc=nan),
                                               dict(user_id=2, ctc=1.0), dict(user_id=None), dict(user_id=None)])
    got = source_audit({"a": salaries, "b": salaries.limit(0)}, accounts).collect()
    assert sorted(map(tuple, got)) == [("a", 5, 2, 2, 1), ("b", 0, 0, 0, 0)]
