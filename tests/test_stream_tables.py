"""Compaction of stream tables, and the streams of coupon uses and lapse alerts, stopped and resumed."""

import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from ridelens.sources.tables import Tables
from ridelens.streaming import coupon_uses, jobs, lapse_alerts, sinks
from tests.builders import booking, frame, ms
from tests.compare import duck_rows, normalise

TOTALS = StructType().add("k", "long").add("v", "long")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="stream-table-")


def write(spark, path, batch_id, rows):
    sinks.ChangelogSink(path)(spark.createDataFrame(rows, TOTALS), batch_id)


def read(spark, path, **options):
    return sorted(map(tuple, sinks.read_latest(spark, path, ["k"], TOTALS, **options).collect()))


def test_compaction_changes_no_row_and_leaves_one_per_key(spark, folder):
    path = f"{folder}/table"
    assert sinks.compact(spark, path, ["k"], TOTALS) == -1 and read(spark, path) == []
    write(spark, path, 0, [(1, 10), (2, 20)])
    write(spark, path, 1, [(1, 11)])
    assert sinks.compact(spark, path, ["k"], TOTALS) == 1
    assert read(spark, path) == [(1, 11), (2, 20)]
    assert sinks.read_log(spark, path, TOTALS).count() == 2
    write(spark, path, 2, [(2, 21), (3, 30)])
    assert read(spark, path) == [(1, 11), (2, 21), (3, 30)]
    assert sinks.compact(spark, path, ["k"], TOTALS) == 2 == sinks.compact(spark, path, ["k"], TOTALS)
    assert read(spark, path) == [(1, 11), (2, 21), (3, 30)] and sinks.read_log(spark, path, TOTALS).count() == 3
    # The earlier compaction and three batches are of no more use.
    assert len(sinks.unused_folders(spark, path)) == 4


def test_a_crash_before_the_manifest_is_written_loses_nothing(spark, folder, monkeypatch):
    path = f"{folder}/table"
    write(spark, path, 0, [(1, 10)])
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "_manifest_path", lambda _: f"{folder}/file/manifest")
        with open(f"{folder}/file", "w"):
            pass
        with pytest.raises(Exception):
            sinks.compact(spark, path, ["k"], TOTALS)
    assert read(spark, path) == [(1, 10)]
    write(spark, path, 1, [(2, 20)])
    sinks.compact(spark, path, ["k"], TOTALS)
    assert read(spark, path) == [(1, 10), (2, 20)]


def test_batches_still_being_written_and_replayed_ones(spark, folder):
    path = f"{folder}/table"
    write(spark, path, 0, [(1, 10)])
    write(spark, path, 1, [(1, 11)])
    os.rename(f"{path}/batch_id=1/_SUCCESS", f"{path}/batch_id=1/_unfinished")
    assert sinks.compact(spark, path, ["k"], TOTALS) == 0
    write(spark, path, 1, [(1, 12)])
    write(spark, path, 0, [(1, 10)])
    assert read(spark, path) == [(1, 12)] and read(spark, path, through=0) == [(1, 10)]


def deliver(spark, table, folder, parts=3):
    """Split a table by the hash of its rows; each call of the result adds one part to ``folder``."""
    for i in range(parts):
        part = table.where(f"pmod(xxhash64(struct(*)), {parts}) = {i}")
        yield part.coalesce(1).write.mode("append").parquet(folder)


def test_ride_totals_are_compacted_between_runs(spark, odd, folder):
    bookings = Tables(spark, odd).bookings
    for _ in deliver(spark, bookings.unionByName(bookings.limit(500)), f"{folder}/in"):
        streamed = jobs.user_ride_totals_stream(spark, f"{folder}/in", folder, max_files=1)
        want = normalise(streamed.collect())
        assert normalise(jobs.compact_ride_totals(spark, folder).collect()) == want
        assert sinks.read_log(spark, f"{folder}/table", jobs._RIDE_TOTALS).count() == len(want)
    assert want == normalise(duck_rows(jobs.USER_RIDE_TOTALS_STREAM_SQL, odd)[1])


def test_lapse_alerts_in_any_order(spark, odd, folder, monkeypatch):
    monkeypatch.setattr(lapse_alerts._LapseSink, "compact_every", 2)
    bookings = Tables(spark, odd).bookings
    for _ in deliver(spark, bookings.unionByName(bookings.limit(300)), f"{folder}/in", parts=4):
        alerts = lapse_alerts.lapse_alerts_stream(spark, f"{folder}/in", folder, max_files=1)
    assert normalise(alerts.collect()) == normalise(duck_rows(lapse_alerts.LAPSE_ALERTS_STREAM_SQL, odd)[1])


def test_a_late_booking_withdraws_an_alert(spark, folder):
    day = lapse_alerts.DAY_MS
    start = ms(2024, 1, 1)

    def after(*rows):
        frame(spark, "bookings", list(rows)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        found = lapse_alerts.lapse_alerts_stream(spark, f"{folder}/in", folder)
        return sorted((r.user_id, (r.last_booked_time - start) / day, (r.alert_time - start) / day) for r in found.collect())

    assert after(booking(1, 1, created=start), booking(2, 2, created=start + 60 * day)) == []
    # Another rider's cancelled booking moves the clock.
    assert after(booking(3, 3, created=start + 61 * day, status="CANCELLED")) == [(1, 0, 60)]
    assert after(booking(4, 1, created=start + 100 * day)) == [(1, 0, 60)]
    assert after(booking(5, 1, created=start + 60 * day)) == []
    assert after(booking(6, 3, created=start + 200 * day)) == [(1, 100, 160), (2, 60, 120)]


@pytest.mark.parametrize("ahead", ["issues", "bookings"])
def test_coupon_uses_whichever_stream_is_ahead(spark, odd, folder, ahead):
    t = Tables(spark, odd)
    feeds = {"issues": t.coupon_issues, "bookings": t.bookings}
    late = ({*feeds} - {ahead}).pop()
    feeds[ahead].write.parquet(f"{folder}/{ahead}")
    for _ in deliver(spark, feeds[late].unionByName(feeds[late].limit(200)), f"{folder}/{late}", parts=2):
        uses = coupon_uses.coupon_use_stream(spark, f"{folder}/issues", f"{folder}/bookings", folder, max_files=1)
    assert normalise(uses.collect()) == normalise(duck_rows(coupon_uses.COUPON_USE_STREAM_SQL, odd)[1])
