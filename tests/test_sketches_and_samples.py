"""Approximate statistics within their stated tolerance of exact DuckDB answers,
and the survey sample's guarantees."""

import math

import duckdb

from ridelens.operators import approx, sampling
from ridelens.operators.referrals import acquisition_channel_per_user
from ridelens.sources.tables import Tables

COUNTED = """(SELECT DISTINCT * FROM '{d}/bookings.parquet'
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED'))"""
RETAIL = ("booking_type IS NOT NULL AND upper(booking_type) NOT IN "
          "('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING')")


def _exact(sql):
    return duckdb.connect().execute(sql).fetchall()


def test_distinct_riders_within_tolerance(spark, sf001):
    got = {r.route_id: r.riders_est for r in approx.approx_distinct_riders_by_route(Tables(spark, sf001).bookings).collect()}
    exact = dict(_exact(f"SELECT route_id, count(DISTINCT user_id) FROM {COUNTED.format(d=sf001)} GROUP BY 1"))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and any(abs(r - target) <= tol for r in ranks)


def test_fare_quantiles_and_lead_median_ranks(spark, sf001):
    t = Tables(spark, sf001)
    fares = {}
    for route, fare in _exact(f"SELECT route_id, discounted_fare FROM {COUNTED.format(d=sf001)} "
                              f"WHERE {RETAIL} AND discounted_fare > 0 AND NOT isnan(discounted_fare)"):
        fares.setdefault(route, []).append(fare)
    got = approx.approx_fare_quantiles_by_route(t.bookings).collect()
    assert {r.route_id for r in got} == set(fares)
    for r in got:
        assert r.n == len(fares[r.route_id])
        assert _rank_ok(fares[r.route_id], r.p50, 0.5) and _rank_ok(fares[r.route_id], r.p90, 0.9)
    leads = {}
    for k, lead in _exact(f"SELECT upper(booking_type), (boarding_time - created_time) / 60000.0 FROM "
                          f"{COUNTED.format(d=sf001)} WHERE boarding_time >= created_time"):
        leads.setdefault(k, []).append(lead)
    got = approx.approx_boarding_lead_median(t.bookings).collect()
    assert {r.type_key for r in got} == set(leads)
    for r in got:
        assert r.n == len(leads[r.type_key])
        assert any(abs(r.lead_median - x) < 1e-6 for x in leads[r.type_key])


def test_top_coupons(spark, sf001):
    exact = _exact(f"SELECT upper(coupon_code), count(*) FROM {COUNTED.format(d=sf001)} "
                   "WHERE coupon_code IS NOT NULL AND coupon_code <> '' GROUP BY 1 ORDER BY 2 DESC")
    n = sum(c for _, c in exact)
    got = {r.coupon_key: r.uses_est for r in approx.approx_top_coupons(Tables(spark, sf001).bookings).collect()}
    assert len(got) <= 20
    counts = dict(exact)
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n
    twentieth = exact[19][1] if len(exact) >= 20 else 0
    for k, c in exact:
        if c > twentieth + 0.002 * n:
            assert k in got


def test_survey_sample_exact_stratum_sizes(spark, sf001):
    t = Tables(spark, sf001)
    population = {r.user_id: r.aqu_channel for r in acquisition_channel_per_user(t.user_accounts, t.bookings).collect()}
    sizes = {}
    for c in population.values():
        sizes[c] = sizes.get(c, 0) + 1
    first = sampling.survey_sample(t.user_accounts, t.bookings, 0.01, seed=3).collect()
    again = sampling.survey_sample(t.user_accounts, t.bookings, 0.01, seed=3).collect()
    other = sampling.survey_sample(t.user_accounts, t.bookings, 0.05, seed=4).collect()
    assert sorted(first) == sorted(again)
    for rows, frac in [(first, 0.01), (other, 0.05)]:
        ids = [r.user_id for r in rows]
        assert len(ids) == len(set(ids))
        per = {}
        for r in rows:
            assert population[r.user_id] == r.aqu_channel
            per[r.aqu_channel] = per.get(r.aqu_channel, 0) + 1
        assert per == {c: math.ceil(frac * n) for c, n in sizes.items()}
