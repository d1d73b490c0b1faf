"""Streaks, waiting curves, phone repair, the referral network and control groups, on made-up rows."""

import itertools
import random

import pytest

from ridelens.operators import experiments, habits, phone_repair, referral_network
from tests.builders import as_dict, booking, frame, ms


def test_streaks_go_on_over_the_turn_of_a_year(spark):
    # 2023-12-25 and 2024-01-01 are Mondays. Sunday 23:00 and Monday 01:00 fall in two weeks.
    days = [(2023, 12, 24, 23), (2023, 12, 25, 1), (2024, 1, 7, 23), (2024, 3, 4), (2024, 3, 12), (2024, 3, 18)]
    rows = [booking(i, 1, created=ms(*day)) for i, day in enumerate(days)]
    rows += [booking(10, 2, created=ms(2024, 5, 1)), booking(11, 2, created=ms(2024, 5, 8), status="CANCELLED"),
             booking(12, 3, created=ms(2024, 5, 8), is_delete=None)]
    got = as_dict(habits.riding_streaks(frame(spark, "bookings", rows + rows[:3])), cols=["streak_weeks", "first_week"])
    assert {u: [(n, str(d)) for n, d in r] for u, r in got.items()} == {1: [(3, "2024-03-04")], 2: [(1, "2024-04-29")]}


def test_waiting_curve_with_users_who_have_not_ridden(spark):
    # Five users: rides after 2, 2 and 5 days; two are still waiting after 3 and 9 days.
    accounts = [dict(user_id=u, created_time=ms(2024, 12, day), is_delete=False, refer_id=f"R{u}")
                for u, day in enumerate([1, 2, 3, 28, 22])]
    accounts += [dict(user_id=9, created_time=ms(2025, 1, 2), is_delete=False),
                 dict(user_id=10, created_time=ms(2024, 12, 9), is_delete=False)]
    rides = [booking(1, 0, created=ms(2024, 12, 3)), booking(2, 1, created=ms(2024, 12, 4)),
             booking(3, 2, created=ms(2024, 12, 8)), booking(4, 3, created=ms(2025, 1, 1)),
             booking(5, 10, created=ms(2024, 12, 8))]
    got = habits.time_to_first_ride_curve(frame(spark, "user_accounts", accounts), frame(spark, "bookings", rides))
    rows = sorted(map(tuple, got.collect()))
    assert [r[:4] for r in rows] == [("org", 2, 5, 2), ("org", 5, 2, 1)]
    assert [r[4] for r in rows] == pytest.approx([0.6, 0.3])


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_phones_one_digit_apart(spark):
    pick = random.Random(3)
    held = sorted({int("".join(pick.choices("0129", k=pick.randrange(1, 6)))) for _ in range(150)} - {0})
    listed = sorted({int("".join(pick.choices("0129", k=pick.randrange(1, 6)))) for _ in range(150)})
    accounts = frame(spark, "user_accounts", [dict(user_id=p, phone_number=p, is_delete=p % 7 == 0) for p in held])
    cohort = frame(spark, "cohort_members", [dict(cohort_id="c", phone=str(p)) for p in [*listed, *listed[:5]]]
                   + [dict(cohort_id="c", phone=t) for t in (None, "+91 5", "9223372036854775807")])
    got = {(r.listed_phone, r.user_id) for r in phone_repair.phone_near_matches(cohort, accounts).collect()}
    want = {(a, b) for a in listed if a > 0 and a not in held for b in held if b % 7 and one_edit_apart(str(a), str(b))}
    assert got == want


def made_up_network(spark, seed, size=40):
    """Accounts with few codes, phones and devices, so that circles of all kinds arise."""
    pick = random.Random(seed)
    codes = [f"C{i}" for i in range(size)]
    accounts = [dict(user_id=u, phone_number=pick.choice([None, *range(1, 9)]), refer_id=codes[u],
                     old_refer_id=pick.choice([None, codes[u], f"O{u}"]),
                     referred_by=pick.choice([None, "", "nobody", *pick.choices(codes, k=9)]), created_time=0)
                for u in range(size)]
    devices = [dict(user_id=pick.randrange(size + 3), device_id=pick.choice([None, *"abcdefgh"]),
                    is_delete=pick.choice([False, False, None, True]), created_time=0) for _ in range(size)]
    referrals = {(a["user_id"], b["user_id"]) for a in accounts for b in accounts
                 if b["referred_by"] and b["referred_by"] == a["refer_id"] and a is not b}
    held = {(a["user_id"], ("p", a["phone_number"])) for a in accounts if a["phone_number"]}
    held |= {(d["user_id"], d["device_id"]) for d in devices if d["device_id"] and d["is_delete"] is False
             and d["user_id"] < size}
    return (frame(spark, "user_accounts", accounts + accounts[:4]), frame(spark, "user_devices", devices),
            referrals, held)


@pytest.mark.parametrize("seed", range(3))
def test_rings_equal_all_threes_tried(spark, seed):
    accounts, devices, referrals, held = made_up_network(spark, seed)
    referred = {frozenset(p) for p in referrals}
    tied = {frozenset((a, b)) for a, x in held for b, y in held if x == y and a != b}
    want = set()
    for three in itertools.combinations(range(40), 3):
        pairs = [frozenset(p) for p in itertools.combinations(three, 2)]
        counts = sum(p in referred for p in pairs), sum(p in tied for p in pairs)
        if all(p in referred or p in tied for p in pairs) and all(counts):
            want.add((*three, *counts))
    got = [tuple(r) for r in referral_network.referral_rings(accounts, devices).collect()]
    assert want and sorted(got) == sorted(want)


@pytest.mark.parametrize("seed", range(2))
def test_influence_solves_its_equations(spark, seed):
    accounts, _, referrals, _ = made_up_network(spark, seed)
    got = {r.user_id: r.influence for r in referral_network.referral_influence(accounts).collect()}
    assert sorted(got) == list(range(40)) and sum(got.values()) == pytest.approx(1)
    referrers = {b: sum(y == b for _, y in referrals) for b in got}
    free = sum(got[u] for u in got if not referrers[u])
    for user, value in got.items():
        received = sum(got[b] / referrers[b] for a, b in referrals if a == user)
        assert value == pytest.approx(0.15 / 40 + 0.85 * (received + free / 40), rel=1e-7)


def test_each_receiver_gets_a_control_of_its_own(spark):
    created = ms(2024, 1, 1)
    accounts = frame(spark, "user_accounts", [dict(user_id=u, created_time=created, is_delete=False) for u in range(9)])
    # Users 0 to 3 have 2 or 3 rides before, the others none; 6 and 7 had the coupon earlier.
    rides = [booking(10 * u + i, u, created=ms(2024, 2, 1)) for u in range(4) for i in range(2 + u % 2)]
    rides += [booking(90, 2, created=ms(2024, 11, 1)), booking(91, 5, created=ms(2024, 11, 1))]
    issues = frame(spark, "coupon_issues", [
        dict(issue_id=i, user_id=u, coupon_code=code, issued_time=when) for i, (u, code, when) in enumerate([
            (0, "go", ms(2024, 7, 1)), (1, "GO", ms(2024, 9, 30, 23)), (1, "GO", ms(2024, 8, 1)), (4, "Go", ms(2024, 8, 1)),
            (6, "GO", ms(2024, 6, 30, 23)), (6, "GO", ms(2024, 8, 1)), (7, "GO", ms(2024, 1, 1)), (None, "GO", created),
            (8, "", created), (3, "GO ", created)])])
    got = {r.user_id: r for r in experiments.coupon_control_group(issues, accounts, frame(spark, "bookings", rides)).collect()}
    assert sorted(got) == [0, 1, 4] and {r.coupon_key for r in got.values()} == {"GO"}
    assert {got[0].control_id, got[1].control_id} == {2, 3}
    assert got[4].control_id in (5, 8) and got[4].control_before == 0
    assert {got[u].control_id: got[u].control_after for u in (0, 1)} == {2: 1, 3: 0}


def test_receivers_without_a_similar_user_have_none(spark):
    accounts = frame(spark, "user_accounts", [dict(user_id=1, created_time=0, is_delete=False)])
    issues = frame(spark, "coupon_issues", [dict(issue_id=1, user_id=1, coupon_code="A", issued_time=ms(2024, 8, 1))])
    row, = experiments.coupon_control_group(issues, accounts, frame(spark, "bookings", [])).collect()
    assert tuple(row) == ("A", 1, "org", 0, 0, None, None, None)
