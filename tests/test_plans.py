"""Plan shape: native expressions only, no nested-loop or cartesian joins, pushed filters."""

import pytest

from ridelens.plans import jobs

FEATURE_JOBS = [jobs.preferred_route_morning, jobs.total_rides, jobs.signups_generated,
                jobs.acquisition_channel, jobs.referral_edges, jobs.device_list, jobs.csat,
                jobs.salary, jobs.gender, jobs.monthly_active_riders, jobs.refer_attempts]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FEATURE_JOBS, ids=[j.__name__ for j in FEATURE_JOBS])
def test_no_python_or_nested_loop(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_window_bounds_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.preferred_route_morning(spark, sf001))
        assert "GreaterThanOrEqual(boarding_time" in plan and "LessThan(boarding_time" in plan
        plan = _plan(jobs.total_rides(spark, sf001))
        assert "GreaterThanOrEqual(created_time" in plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_results_do_not_depend_on_session_zone(spark, sf001):
    from tests.compare import normalise
    before = normalise(jobs.signup_date(spark, sf001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = normalise(jobs.signup_date(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_whole_profile_plans_stay_native(spark, sf001):
    from ridelens.plans import profile
    from ridelens.sources.tables import Tables
    t = Tables(spark, sf001)
    for df in (profile.user_base_profile(t), profile.cohort_profile(t, t.cohort_members)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan
        # One scan of bookings serves every booking feature.
        assert plan.count("bookings.parquet") == 1
