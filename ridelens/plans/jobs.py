"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the source tables as ``<name>.parquet``. Each job reads
what it needs with the declared schemas and applies the library's operators
with the service's default parameters: zone Asia/Kolkata, age as of 2024,
ride and rating window 2024-01-01..2024-06-30, signup window
2024-01-01..2024-12-31. Cohort enrichers run over every ``cohort_members`` row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ridelens.operators import (
    accounts,
    approx,
    campaigns,
    demographics,
    experiments,
    habits,
    identity,
    phone_repair,
    propensity,
    referral_graph,
    referral_network,
    referral_screen,
    referrals,
    relational,
    reports,
    response_history,
    rides,
    sampling,
    satisfaction,
    timetable,
)
from ridelens.operators.demographics import DEFAULT_AS_OF_YEAR
from ridelens.checkpoints import scratch_path
from ridelens.functions.times import local_midnight_ms
from ridelens.plans import ingest, profile
from ridelens.sources.audit import USER_TABLES, source_audit as audit_tables
from ridelens.sources.tables import Tables, read_table, table_files
from ridelens.streaming import coupon_uses, lapse_alerts
from ridelens.streaming import jobs as streams


def preferred_route_morning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-used morning route per cohort row, first half of 2024."""
    t = Tables(spark, data_dir)
    return rides.preferred_route_morning(t.cohort_members, t.bookings)


def preferred_route_evening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-used evening route per cohort row, first half of 2024."""
    t = Tables(spark, data_dir)
    return rides.preferred_route_evening(t.cohort_members, t.bookings)


def total_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted bookings created in the first half of 2024, per cohort row."""
    t = Tables(spark, data_dir)
    return rides.total_rides(t.cohort_members, t.bookings)


def first_ride_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rides.first_ride_date(t.cohort_members, t.bookings)


def first_paid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rides.first_paid_date(t.cohort_members, t.bookings)


def first_sub_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rides.first_sub_date(t.cohort_members, t.bookings)


# ---- demographics -------------------------------------------------------

def age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years (as of 2024, birth year only) per cohort row."""
    t = Tables(spark, data_dir)
    return demographics.age(t.cohort_members, t.user_attributes, DEFAULT_AS_OF_YEAR)


def age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demographics.age_bucket(t.cohort_members, t.user_attributes, DEFAULT_AS_OF_YEAR)


def gender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demographics.gender(t.cohort_members, t.gender_data)


def salary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demographics.salary(t.cohort_members, t.salary_archive, t.salary_current)


def salary_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return demographics.salary_bucket(t.cohort_members, t.salary_archive, t.salary_current)


# ---- accounts and referrals ---------------------------------------------

def signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local signup date of live accounts per cohort row."""
    t = Tables(spark, data_dir)
    return accounts.signup_date(t.cohort_members, t.user_accounts)


def signups_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referrals.signups_generated(t.cohort_members, t.user_accounts)


def first_signup_gen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referrals.first_signup_gen_date(t.cohort_members, t.user_accounts)


def acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referrals.acquisition_channel(t.cohort_members, t.user_accounts, t.bookings)


def referral_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referrals.referral_edges(t.user_accounts)


def referral_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referrals.referral_leaderboard(t.user_accounts)


def orphan_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referrals.orphan_referrals(t.user_accounts)


# ---- satisfaction -------------------------------------------------------

def csat(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return satisfaction.csat(t.cohort_members, t.trip_ratings)


def nps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return satisfaction.nps(t.nps_responses)


def nps_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return satisfaction.nps_by_month(t.nps_responses)


def nps_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return satisfaction.nps_by_segment(t.nps_responses, t.cohort_members)


def csat_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return satisfaction.csat_by_month(t.trip_ratings)


# ---- identity -----------------------------------------------------------

def device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identity.device_list(t.cohort_members, t.user_devices)


def user_id_from_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort phones (without the cohort's own user ids) resolved to live accounts."""
    t = Tables(spark, data_dir)
    return identity.user_id_from_phone(t.cohort_members.drop("user_id"), t.user_accounts)


def shared_phone_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identity.shared_phone_users(t.user_accounts)


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identity.shared_devices(t.user_devices)


# ---- referral screen ----------------------------------------------------

def refer_tallies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referral_screen.refer_tallies_clean(t.refer_tallies)


def monthly_refer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referral_screen.monthly_counts(referral_screen.refer_tallies_clean(t.refer_tallies))


def refer_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return referral_screen.refer_attempts(t.cohort_members, t.refer_tallies)


# ---- booking selections -------------------------------------------------

def valid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return relational.valid_rides(t.bookings)


def bookings_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings created on local dates in March 2024."""
    t = Tables(spark, data_dir)
    return relational.bookings_in_window(t.bookings, "2024-03-01", "2024-03-31")


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of the members of the 'winback_q3' campaign cohort."""
    t = Tables(spark, data_dir)
    members = t.cohort_members.where(F.col("cohort_id") == "winback_q3")
    return relational.unique_bookings(relational.restrict_to_cohort(t.bookings, members, spread="booking_id"))


# ---- reports ------------------------------------------------------------

def monthly_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_active_riders(Tables(spark, data_dir).bookings)


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rider_retention(Tables(spark, data_dir).bookings)


def coupon_family_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coupon_family_usage(Tables(spark, data_dir).bookings)


def fare_by_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_by_route_month(Tables(spark, data_dir).bookings)


def booking_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.booking_status_daily(Tables(spark, data_dir).bookings)


def route_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_hourly_load(Tables(spark, data_dir).bookings)


def route_preference_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_preference_share(Tables(spark, data_dir).bookings)


def commute_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.commute_route_pairs(Tables(spark, data_dir).bookings)


def signups_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.signups_by_channel_month(t.user_accounts, t.bookings)


def signup_to_first_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.signup_to_first_ride(t.user_accounts, t.bookings)


def milestone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.milestone_funnel(t.user_accounts, t.bookings)


def btl_coupon_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.btl_coupon_attribution(t.user_accounts, t.bookings)


def demographic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.demographic_mix(t.user_accounts, t.user_attributes, t.gender_data,
                                   t.salary_archive, t.salary_current)


def nps_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.nps_by_acquisition_channel(t.nps_responses, t.user_accounts, t.bookings)


def nps_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.nps_by_demographic(t.nps_responses, t.user_attributes, t.gender_data)


def referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.referral_funnel(t.user_accounts, t.refer_tallies)


# ---- sketches, samples and graphs ---------------------------------------

def approx_distinct_riders_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_riders_by_route(Tables(spark, data_dir).bookings)


def approx_fare_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles_by_route(Tables(spark, data_dir).bookings)


def approx_top_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_coupons(Tables(spark, data_dir).bookings)


def approx_boarding_lead_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_boarding_lead_median(Tables(spark, data_dir).bookings)


def survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One percent of live users per acquisition channel (seed 7)."""
    t = Tables(spark, data_dir)
    return sampling.survey_sample(t.user_accounts, t.bookings)


def referral_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_graph.referral_tree(Tables(spark, data_dir).user_accounts)


def referral_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_graph.referral_descendants(Tables(spark, data_dir).user_accounts)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identity.identity_clusters(t.user_accounts, t.user_devices)


# ---- whole profiles and ingestion ---------------------------------------

def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature for every campaign cohort row, written as a table."""
    t = Tables(spark, data_dir)
    return profile.write_table(profile.cohort_profile(t, t.cohort_members),
                               scratch_path(spark, "cohort_profile"))


def user_base_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature for every account, written as a table."""
    t = Tables(spark, data_dir)
    return profile.write_table(profile.user_base_profile(t), scratch_path(spark, "user_base_profile"),
                               sort_by="user_id")


def profile_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile from bookings before 2024-07-01 (local), then merge the rest in."""
    t = Tables(spark, data_dir)
    before, after = profile.split_bookings_at(t.bookings, "2024-07-01")
    base = scratch_path(spark, "user_profile")
    profile.write_table(profile.user_base_profile(t, before), f"{base}/version=0", sort_by="user_id")
    merged = profile.refresh_profile(t, f"{base}/version=0", f"{base}/version=1", t.bookings, after)
    return merged.select("user_id", *profile.BOOKING_COLUMNS)


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "bookings_table")
    table = ingest.load_bookings(read_table(spark, data_dir, "bookings"), f"{base}/bookings",
                                 f"{base}/quarantine")
    return table


def load_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.load_user_accounts(read_table(spark, data_dir, "user_accounts"),
                                     scratch_path(spark, "accounts_table"))


# ---- streams ------------------------------------------------------------

def dedupe_bookings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bookings extract into a table holding each booking once."""
    return streams.dedupe_bookings_stream(spark, table_files(data_dir, "bookings"), scratch_path(spark, "bookings_stream"))


def route_daily_rides_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.route_daily_rides_stream(spark, table_files(data_dir, "bookings"), scratch_path(spark, "route_daily_rides"))


def user_ride_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.user_ride_totals_stream(spark, table_files(data_dir, "bookings"), scratch_path(spark, "user_ride_totals"))


def csat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.csat_stream(spark, table_files(data_dir, "trip_ratings"), scratch_path(spark, "csat"))


def device_list_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.device_list_stream(spark, table_files(data_dir, "user_devices"), scratch_path(spark, "device_lists"))


def signups_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.signups_daily_stream(spark, table_files(data_dir, "user_accounts"), scratch_path(spark, "signups_daily"))


def coupon_use_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream coupon issues and bookings, so that campaigns see at once who used their codes."""
    return coupon_uses.coupon_use_stream(spark, table_files(data_dir, "coupon_issues"), table_files(data_dir, "bookings"),
                                         scratch_path(spark, "coupon_uses"))


def lapse_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bookings and raise an alert for every rider who stays away for 60 days."""
    return lapse_alerts.lapse_alerts_stream(spark, table_files(data_dir, "bookings"), scratch_path(spark, "lapse_alerts"))


def promoter_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoter likelihood of every live user, trained on survey answers (as of 2025-01-01)."""
    t = Tables(spark, data_dir)
    base = profile.user_base_profile(t)
    as_of = local_midnight_ms("2025-01-01")
    return propensity.promoter_propensity(base, t.bookings, t.user_accounts, t.nps_responses, as_of)


def lapsed_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win-back list: riders with 3+ counted bookings, none in the 60 days before 2025-01-01."""
    return reports.lapsed_riders(Tables(spark, data_dir).bookings)


def route_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and no-shows per route and month."""
    return reports.route_cancellation_rate(Tables(spark, data_dir).bookings)


def latest_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's latest ride, for support agents and win-back messages."""
    return campaigns.latest_ride(Tables(spark, data_dir).bookings)


def rider_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of all riders, to find valuable and fading ones."""
    return campaigns.rider_value_scores(Tables(spark, data_dir).bookings)


def coupon_redemption_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who received, applied and rode with each campaign's code."""
    t = Tables(spark, data_dir)
    return campaigns.coupon_redemption_funnel(t.coupon_issues, t.bookings)


def referral_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders, paying riders and fares that each referrer brought, to judge referral rewards."""
    t = Tables(spark, data_dir)
    return campaigns.referral_value(t.user_accounts, t.bookings)


def route_trip_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats booked on every departure against its capacity."""
    t = Tables(spark, data_dir)
    return timetable.route_trip_occupancy(t.trips, t.bookings)


def nps_response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table of promoter models: answers with features as of then."""
    t = Tables(spark, data_dir)
    rows = response_history.nps_response_features(t.nps_responses, t.bookings, t.trip_ratings, t.user_accounts)
    return profile.write_table(rows, scratch_path(spark, "nps_response_features"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats and unknown users of every table that names users."""
    t = Tables(spark, data_dir)
    return audit_tables({name: getattr(t, name) for name in USER_TABLES}, t.user_accounts)


def riding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of weeks with a ride per rider, to reward loyal commuters."""
    return habits.riding_streaks(Tables(spark, data_dir).bookings)


def time_to_first_ride_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast users of each channel take their first ride, those who have not yet included."""
    t = Tables(spark, data_dir)
    return habits.time_to_first_ride_curve(t.user_accounts, t.bookings)


def phone_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that mistyped phones in campaign lists may have meant."""
    t = Tables(spark, data_dir)
    return phone_repair.phone_near_matches(t.cohort_members, t.user_accounts)


def referral_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's weight in the referral network, to choose ambassadors."""
    return referral_network.referral_influence(Tables(spark, data_dir).user_accounts)


def referral_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threes of accounts that refer each other and share phones or devices, a sign of invented referees."""
    t = Tables(spark, data_dir)
    return referral_network.referral_rings(t.user_accounts, t.user_devices)


def coupon_control_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who received a coupon next to similar ones who did not, to see whether it brought rides."""
    t = Tables(spark, data_dir)
    return experiments.coupon_control_group(t.coupon_issues, t.user_accounts, t.bookings)
