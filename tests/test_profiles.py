"""Whole-profile jobs equal the single-feature operators, and the refresh equals a rebuild."""

import tempfile

from pyspark.sql import functions as F

from ridelens.operators import (
    accounts,
    demographics,
    identity,
    referral_screen,
    referrals,
    rides,
    satisfaction,
)
from ridelens.plans import ingest, profile
from ridelens.sources.tables import Tables
from tests.compare import normalise


def _chained(t, c):
    w = c.select("user_id")
    out = demographics.age_bucket(c, t.user_attributes, 2024, within=w)
    out = demographics.gender(out, t.gender_data, within=w)
    out = demographics.salary_bucket(out, t.salary_archive, t.salary_current, within=w)
    out = rides.preferred_route_morning(out, t.bookings, within=w)
    out = rides.preferred_route_evening(out, t.bookings, within=w)
    out = satisfaction.csat(out, t.trip_ratings, within=w)
    out = accounts.signup_date(out, t.user_accounts, within=w)
    out = rides.first_ride_date(out, t.bookings, within=w)
    out = rides.first_paid_date(out, t.bookings, within=w)
    out = rides.first_sub_date(out, t.bookings, within=w)
    out = referrals.signups_generated(out, t.user_accounts, within=w)
    out = rides.total_rides(out, t.bookings, within=w)
    out = referrals.first_signup_gen_date(out, t.user_accounts, within=w)
    out = referrals.acquisition_channel(out, t.user_accounts, t.bookings, within=w)
    out = identity.device_list(out, t.user_devices, within=w)
    return referral_screen.refer_attempts(out, t.refer_tallies)


def test_cohort_profile_equals_chained_operators(spark, odd):
    t = Tables(spark, odd)
    c = t.cohort_members.withColumn("__row", F.monotonically_increasing_id())
    whole = profile.cohort_profile(t, c)
    chained = _chained(t, c).select(*whole.columns)
    assert normalise(whole.collect()) == normalise(chained.collect())
    assert whole.count() == t.cohort_members.count()


def test_user_base_profile_rows_and_cohort_independence(spark, sf001):
    t = Tables(spark, sf001)
    base = profile.user_base_profile(t)
    n = t.user_accounts.select("user_id").distinct().count()
    assert base.count() == n and base.select("user_id").distinct().count() == n
    ids = [r.user_id for r in t.cohort_members.where("user_id IS NOT NULL").select("user_id").distinct().limit(40).collect()]
    small = profile.cohort_profile(t, t.cohort_members.where(F.col("user_id").isin(ids)))
    cols = [c for c in profile.FEATURE_COLUMNS if c not in ("signups_generated", "first_signup_gen_date")]
    got = normalise(small.select("user_id", *cols).distinct().collect())
    want = normalise(base.where(F.col("user_id").isin(ids)).select("user_id", *cols).collect())
    assert got == want


def test_refresh_equals_rebuild_and_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    before, after = profile.split_bookings_at(t.bookings, "2024-07-01")
    base = tempfile.mkdtemp(prefix="profile-")
    profile.write_table(profile.user_base_profile(t, before), f"{base}/v0")
    once = profile.refresh_profile(t, f"{base}/v0", f"{base}/v1", t.bookings, after)
    twice = profile.refresh_profile(t, f"{base}/v1", f"{base}/v2", t.bookings, after)
    rebuilt = profile.user_base_profile(t)
    assert normalise(once.collect()) == normalise(rebuilt.select(*once.columns).collect())
    assert normalise(twice.collect()) == normalise(once.collect())


def test_ingestion(spark, odd):
    t = Tables(spark, odd)
    out = tempfile.mkdtemp(prefix="ingest-")
    table = ingest.load_bookings(t.bookings, f"{out}/b", f"{out}/q")
    assert table.count() == t.bookings.select("booking_id").distinct().count()
    q = spark.read.parquet(f"{out}/q")
    assert q.count() == table.where("suspect").count()
    bad = table.where("boarding_time < created_time OR isnan(discounted_fare) OR discounted_fare < 0").count()
    assert bad == q.count()
    acc = ingest.load_user_accounts(t.user_accounts, f"{out}/a")
    assert acc.count() == t.user_accounts.select("user_id").distinct().count()
    assert acc.where("referred_by IS NOT NULL AND referred_by_key <> upper(referred_by)").count() == 0
