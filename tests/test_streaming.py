"""Streaming jobs: stopped and restarted mid-stream, they equal the batch answer."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.operators import identity, satisfaction
from ridelens.operators.relational import valid_rides
from ridelens.sources.tables import Tables
from ridelens.streaming import jobs as streams
from tests.compare import normalise


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, in arrival order, into ``folder``."""
    df = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_two_halves(spark, table, job, parts=4):
    """Feed the stream half its files, stop, add the rest and resume from the checkpoint."""
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    paths = _split(table, staged, parts)

    def land(i):
        spark.read.parquet(paths[i]).coalesce(1).write.mode("append").parquet(landing)

    for i in range(parts // 2):
        land(i)
    job(spark, landing, work, max_files=1)
    for i in range(parts // 2, parts):
        land(i)
    return job(spark, landing, work, max_files=1)


@pytest.fixture(scope="module")
def t(spark, odd):
    return Tables(spark, odd)


def test_dedupe_stream_keeps_each_booking_once(spark, t):
    # Resend some rows so that repeats arrive in different files.
    resent = t.bookings.unionByName(t.bookings.where("booking_id % 3 = 0"))
    out = _run_in_two_halves(spark, resent, streams.dedupe_bookings_stream)
    assert out.count() == t.bookings.select("booking_id").distinct().count()
    assert normalise(out.collect()) == normalise(t.bookings.dropDuplicates(["booking_id"]).collect())


def test_route_daily_and_user_totals_streams(spark, t):
    from ridelens.functions.times import local_date, local_hour
    rides = valid_rides(t.bookings).where("is_retail AND boarding_time IS NOT NULL")
    expect = rides.groupBy("route_id", local_date("boarding_time", "Asia/Kolkata").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(local_hour("boarding_time", "Asia/Kolkata") < 13).alias("morning_rides"))
    got = _run_in_two_halves(spark, t.bookings, streams.route_daily_rides_stream)
    assert normalise(got.collect()) == normalise(expect.collect())
    totals = valid_rides(t.bookings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_rides"), F.max("created_time").alias("last_booked_time"))
    got = _run_in_two_halves(spark, t.bookings, streams.user_ride_totals_stream)
    assert normalise(got.collect()) == normalise(totals.collect())


def test_csat_and_device_list_streams(spark, t):
    expect = satisfaction.csat_per_user(t.trip_ratings, "1900-01-01", "2100-12-31")
    got = _run_in_two_halves(spark, t.trip_ratings, streams.csat_stream)
    assert normalise(got.collect()) == normalise(expect.select("user_id", "csat", "rated_rides").collect())
    expect = identity.device_list_per_user(t.user_devices)
    got = _run_in_two_halves(spark, t.user_devices, streams.device_list_stream)
    assert normalise(got.collect()) == normalise(expect.collect())


def test_signups_daily_stream(spark, t):
    from ridelens.functions.times import local_date
    live = t.user_accounts.where("is_delete = false").dropDuplicates(["user_id"])
    expect = live.groupBy(local_date("created_time", "Asia/Kolkata").alias("day")).agg(
        F.count(F.lit(1)).alias("signups"), F.count("referred_by").alias("referred"))
    got = _run_in_two_halves(spark, t.user_accounts, streams.signups_daily_stream)
    assert normalise(got.collect()) == normalise(expect.collect())


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_stored_as_files_in_a_folder(spark, t, files):
    from ridelens.plans import jobs
    folder = tempfile.mkdtemp(prefix="stream-tables-")
    t.trip_ratings.repartition(files).write.parquet(f"{folder}/trip_ratings.parquet")
    expect = satisfaction.csat_per_user(t.trip_ratings, "1900-01-01", "2100-12-31")
    assert normalise(jobs.csat_stream(spark, folder).collect()) == normalise(
        expect.select("user_id", "csat", "rated_rides").collect())


def test_streams_read_a_table_stored_as_one_file(spark, t, odd):
    from ridelens.plans import jobs
    expect = identity.device_list_per_user(t.user_devices)
    assert normalise(jobs.device_list_stream(spark, odd).collect()) == normalise(expect.collect())
