"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from ridelens.operators import (
    accounts,
    campaigns,
    demographics,
    habits,
    identity,
    phone_repair,
    referral_screen,
    referrals,
    relational,
    reports,
    response_history,
    rides,
    satisfaction,
    timetable,
)
from ridelens.operators import referral_graph, referral_network
from ridelens.plans import ingest, jobs, profile
from ridelens.sources import audit
from ridelens.streaming import coupon_uses, lapse_alerts
from ridelens.streaming import jobs as streams
from tests.compare import assert_same

ADDED = [
    (jobs.latest_ride, campaigns.LATEST_RIDE_SQL),
    (jobs.rider_value_scores, campaigns.RIDER_VALUE_SCORES_SQL),
    (jobs.coupon_redemption_funnel, campaigns.COUPON_REDEMPTION_FUNNEL_SQL),
    (jobs.referral_value, campaigns.REFERRAL_VALUE_SQL),
    (jobs.route_trip_occupancy, timetable.ROUTE_TRIP_OCCUPANCY_SQL),
    (jobs.nps_response_features, response_history.NPS_RESPONSE_FEATURES_SQL),
    (jobs.source_audit, audit.SOURCE_AUDIT_SQL),
    (jobs.riding_streaks, habits.RIDING_STREAKS_SQL),
    (jobs.time_to_first_ride_curve, habits.TIME_TO_FIRST_RIDE_CURVE_SQL),
    (jobs.phone_near_matches, phone_repair.PHONE_NEAR_MATCHES_SQL),
    (jobs.referral_rings, referral_network.REFERRAL_RINGS_SQL),
    (jobs.coupon_use_stream, coupon_uses.COUPON_USE_STREAM_SQL),
    (jobs.lapse_alerts_stream, lapse_alerts.LAPSE_ALERTS_STREAM_SQL),
]

CASES = [
    *ADDED,
    (jobs.preferred_route_morning, rides.PREFERRED_ROUTE_MORNING_SQL),
    (jobs.preferred_route_evening, rides.PREFERRED_ROUTE_EVENING_SQL),
    (jobs.total_rides, rides.TOTAL_RIDES_SQL),
    (jobs.first_ride_date, rides.FIRST_RIDE_DATE_SQL),
    (jobs.first_paid_date, rides.FIRST_PAID_DATE_SQL),
    (jobs.first_sub_date, rides.FIRST_SUB_DATE_SQL),
    (jobs.age, demographics.AGE_SQL),
    (jobs.age_bucket, demographics.AGE_BUCKET_SQL),
    (jobs.gender, demographics.GENDER_SQL),
    (jobs.salary, demographics.SALARY_SQL),
    (jobs.salary_bucket, demographics.SALARY_BUCKET_SQL),
    (jobs.signup_date, accounts.SIGNUP_DATE_SQL),
    (jobs.signups_generated, referrals.SIGNUPS_GENERATED_SQL),
    (jobs.first_signup_gen_date, referrals.FIRST_SIGNUP_GEN_DATE_SQL),
    (jobs.acquisition_channel, referrals.ACQUISITION_CHANNEL_SQL),
    (jobs.referral_edges, referrals.REFERRAL_EDGES_SQL),
    (jobs.orphan_referrals, referrals.ORPHAN_REFERRALS_SQL),
    (jobs.csat, satisfaction.CSAT_SQL),
    (jobs.nps, satisfaction.NPS_SQL),
    (jobs.nps_by_month, satisfaction.NPS_BY_MONTH_SQL),
    (jobs.nps_by_segment, satisfaction.NPS_BY_SEGMENT_SQL),
    (jobs.csat_by_month, satisfaction.CSAT_BY_MONTH_SQL),
    (jobs.device_list, identity.DEVICE_LIST_SQL),
    (jobs.user_id_from_phone, identity.USER_ID_FROM_PHONE_SQL),
    (jobs.shared_phone_users, identity.SHARED_PHONE_USERS_SQL),
    (jobs.shared_devices, identity.SHARED_DEVICES_SQL),
    (jobs.refer_tallies_clean, referral_screen.REFER_TALLIES_CLEAN_SQL),
    (jobs.monthly_refer_counts, referral_screen.MONTHLY_REFER_COUNTS_SQL),
    (jobs.refer_attempts, referral_screen.REFER_ATTEMPTS_SQL),
    (jobs.valid_rides, relational.VALID_RIDES_SQL),
    (jobs.bookings_in_window, relational.BOOKINGS_IN_WINDOW_SQL),
    (jobs.restrict_to_cohort, relational.RESTRICT_TO_COHORT_SQL),
    (jobs.monthly_active_riders, reports.MONTHLY_ACTIVE_RIDERS_SQL),
    (jobs.rider_retention, reports.RIDER_RETENTION_SQL),
    (jobs.coupon_family_usage, reports.COUPON_FAMILY_USAGE_SQL),
    (jobs.fare_by_route_month, reports.FARE_BY_ROUTE_MONTH_SQL),
    (jobs.booking_status_daily, reports.BOOKING_STATUS_DAILY_SQL),
    (jobs.route_hourly_load, reports.ROUTE_HOURLY_LOAD_SQL),
    (jobs.route_preference_share, reports.ROUTE_PREFERENCE_SHARE_SQL),
    (jobs.commute_route_pairs, reports.COMMUTE_ROUTE_PAIRS_SQL),
    (jobs.signups_by_channel_month, reports.SIGNUPS_BY_CHANNEL_MONTH_SQL),
    (jobs.signup_to_first_ride, reports.SIGNUP_TO_FIRST_RIDE_SQL),
    (jobs.milestone_funnel, reports.MILESTONE_FUNNEL_SQL),
    (jobs.btl_coupon_attribution, reports.BTL_COUPON_ATTRIBUTION_SQL),
    (jobs.nps_by_acquisition_channel, reports.NPS_BY_ACQUISITION_CHANNEL_SQL),
    (jobs.referral_tree, referral_graph.REFERRAL_TREE_SQL),
    (jobs.referral_descendants, referral_graph.REFERRAL_DESCENDANTS_SQL),
    (jobs.demographic_mix, reports.DEMOGRAPHIC_MIX_SQL),
    (jobs.nps_by_demographic, reports.NPS_BY_DEMOGRAPHIC_SQL),
    (jobs.referral_funnel, reports.REFERRAL_FUNNEL_SQL),
    (jobs.dedupe_bookings_stream, streams.DEDUPE_BOOKINGS_STREAM_SQL),
    (jobs.route_daily_rides_stream, streams.ROUTE_DAILY_RIDES_STREAM_SQL),
    (jobs.user_ride_totals_stream, streams.USER_RIDE_TOTALS_STREAM_SQL),
    (jobs.csat_stream, streams.CSAT_STREAM_SQL),
    (jobs.device_list_stream, streams.DEVICE_LIST_STREAM_SQL),
    (jobs.signups_daily_stream, streams.SIGNUPS_DAILY_STREAM_SQL),
    (jobs.load_user_accounts, ingest.LOAD_USER_ACCOUNTS_SQL),
    (jobs.lapsed_riders, reports.LAPSED_RIDERS_SQL),
    (jobs.route_cancellation_rate, reports.ROUTE_CANCELLATION_RATE_SQL),
    (jobs.cohort_profile, profile.COHORT_PROFILE_SQL),
    (jobs.user_base_profile, profile.USER_BASE_PROFILE_SQL),
    (jobs.profile_table_refresh, profile.PROFILE_TABLE_REFRESH_SQL),
    (jobs.identity_clusters, identity.IDENTITY_CLUSTERS_SQL),
]

ORDERED = [(jobs.referral_leaderboard, referrals.REFERRAL_LEADERBOARD_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ranked_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001).orderBy("rank"), sql, sf001, ordered=True)


ODD = CASES[:25] + [(jobs.cohort_profile, profile.COHORT_PROFILE_SQL)]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
