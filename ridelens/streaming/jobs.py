"""Streaming jobs over booking, rating, device and account extracts.

Each job reads its source folder as a file stream with the declared schema,
keeps its state in ``<work_dir>/checkpoint`` and its result table in
``<work_dir>/table``. Restarting with the same ``work_dir`` resumes from the
last committed micro-batch: files already processed are not read again and
no row is lost or counted twice. Late rows are counted however late they
are, so aggregation state has no watermark; its size is bounded by the number
of keys (routes x days, users), and de-duplication state by booking ids.
Run ``spark.sql.streaming.stateStore.providerClass`` with RocksDB on a
cluster so that state lives off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, local_date, local_hour
from ridelens.sources.schemas import BOOKINGS, TRIP_RATINGS, USER_ACCOUNTS, USER_DEVICES
from ridelens.streaming.sinks import ChangelogSink, compact, read_latest, read_log, run_to_end


def _read(spark: SparkSession, source: str, schema: StructType, max_files: int | None) -> DataFrame:
    """File stream over the Parquet files landing in ``source``, a folder or a pattern of paths."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def dedupe_bookings_stream(spark: SparkSession, source: str, work_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Append each booking exactly once to a Parquet table, despite resent rows.

    Streaming ``dropDuplicates`` remembers every booking id seen; the file sink
    commits each micro-batch atomically through its metadata log.
    """
    stream = _read(spark, source, BOOKINGS, max_files).dropDuplicates(["booking_id"])
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", f"{work_dir}/table")
    run_to_end(writer, f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/table")


def route_daily_rides_stream(spark: SparkSession, source: str, work_dir: str, tz: str = DEFAULT_TZ,
                             max_files: int | None = None) -> DataFrame:
    """Per route and local boarding day: retail rides and morning rides, kept current."""
    rides = (_read(spark, source, BOOKINGS, max_files)
             .where(rules.live_filter()).where(rules.is_counted_status() & rules.is_retail_type())
             .where(F.col("boarding_time").isNotNull())
             .select("booking_id", "route_id", "boarding_time")
             .dropDuplicates(["booking_id"]))
    counts = rides.groupBy("route_id", local_date("boarding_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(local_hour("boarding_time", tz) < rules.EVENING_START_HOUR).alias("morning_rides"))
    writer = counts.writeStream.outputMode("update").foreachBatch(ChangelogSink(f"{work_dir}/table"))
    run_to_end(writer, f"{work_dir}/checkpoint")
    schema = StructType.fromDDL("route_id long, day date, rides long, morning_rides long")
    return read_latest(spark, f"{work_dir}/table", ["route_id", "day"], schema)


_RIDE_TOTALS = StructType().add("user_id", "long").add("total_rides", "long").add("last_booked_time", "long")


def user_ride_totals_stream(spark: SparkSession, source: str, work_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Per user: lifetime counted rides and latest booking time, upserted per micro-batch."""
    rides = (_read(spark, source, BOOKINGS, max_files)
             .where(rules.live_filter()).where(rules.is_counted_status())
             .select("booking_id", "user_id", "created_time")
             .dropDuplicates(["booking_id"]))
    totals = rides.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_rides"), F.max("created_time").alias("last_booked_time"))
    writer = totals.writeStream.outputMode("update").foreachBatch(ChangelogSink(f"{work_dir}/table"))
    run_to_end(writer, f"{work_dir}/checkpoint")
    return read_latest(spark, f"{work_dir}/table", ["user_id"], _RIDE_TOTALS)


def compact_ride_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Compact the table that ``user_ride_totals_stream`` keeps in ``work_dir``, and return its rows.

    The stream goes on from its own checkpoint and may run in the meantime.
    """
    compact(spark, f"{work_dir}/table", ["user_id"], _RIDE_TOTALS)
    return read_latest(spark, f"{work_dir}/table", ["user_id"], _RIDE_TOTALS)


def csat_stream(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Per user: lifetime mean of live ratings and count of rated rides."""
    ratings = _read(spark, source, TRIP_RATINGS, max_files).where(rules.live_filter())
    scores = ratings.groupBy("user_id").agg(
        F.avg("rating").alias("csat"), F.count("rating").alias("rated_rides"))
    writer = scores.writeStream.outputMode("update").foreachBatch(ChangelogSink(f"{work_dir}/table"))
    run_to_end(writer, f"{work_dir}/checkpoint")
    schema = StructType.fromDDL("user_id long, csat double, rated_rides long")
    return read_latest(spark, f"{work_dir}/table", ["user_id"], schema)


_DEVICE_OUT = StructType([StructField("user_id", LongType()), StructField("user_devices_user_id", StringType())])


_DEVICE_PAIRS = StructType().add("user_id", "long").add("device_id", "string").add("first_seen", "long")


class _DeviceListUpserter:
    """``foreachBatch`` writer for the device-list stream.

    The streaming aggregate keeps each (user, device) pair's earliest live
    registration in the state store and emits the pairs a micro-batch
    changed. This writer appends them to a changelog of pairs, then rebuilds
    the lists of just the changed users from it (all batches up to this one,
    so a replayed batch rebuilds the same rows) and appends those rows to the
    result. Every ``compact_every`` batches what earlier ones wrote is
    compacted, so a batch reads one stored row per pair and the few batches since.
    """

    compact_every = 20

    def __init__(self, work_dir: str):
        self.pairs = f"{work_dir}/pairs"
        self.users = f"{work_dir}/table"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % self.compact_every == 0:
            compact(spark, self.pairs, ["user_id", "device_id"], _DEVICE_PAIRS, through=batch_id - 1)
            compact(spark, self.users, ["user_id"], _DEVICE_OUT, through=batch_id - 1)
        # The batch is evaluated once; all else reads what was written.
        batch.write.mode("overwrite").parquet(f"{self.pairs}/batch_id={batch_id}")
        changed = spark.read.schema(_DEVICE_PAIRS).parquet(f"{self.pairs}/batch_id={batch_id}").select("user_id")
        pairs = (read_log(spark, self.pairs, _DEVICE_PAIRS, batch_id)
                 .join(changed.distinct(), "user_id", "left_semi")
                 .groupBy("user_id", "device_id").agg(F.min("first_seen").alias("t")))
        lists = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("t", "device_id"))).alias("d"))
        lists.select("user_id", F.array_join(F.col("d.device_id"), ",").alias("user_devices_user_id")) \
            .write.mode("overwrite").parquet(f"{self.users}/batch_id={batch_id}")


def device_list_stream(spark: SparkSession, source: str, work_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Per user: live device ids ordered by first registration, upserted as registrations arrive.

    The state keeps each device's earliest registration per user, so a late
    registration with an earlier time moves its device forward.
    """
    regs = (_read(spark, source, USER_DEVICES, max_files)
            .where(rules.live_filter() & F.col("device_id").isNotNull()))
    first_seen = regs.groupBy("user_id", "device_id").agg(F.min("created_time").alias("first_seen"))
    writer = first_seen.writeStream.outputMode("update").foreachBatch(_DeviceListUpserter(work_dir))
    run_to_end(writer, f"{work_dir}/checkpoint")
    return read_latest(spark, f"{work_dir}/table", ["user_id"], _DEVICE_OUT)


def signups_daily_stream(spark: SparkSession, source: str, work_dir: str, tz: str = DEFAULT_TZ,
                         max_files: int | None = None) -> DataFrame:
    """Per local signup day: live accounts and referred live accounts, each account once."""
    accounts = (_read(spark, source, USER_ACCOUNTS, max_files).where(rules.live_filter())
                .select("user_id", "created_time", "referred_by").dropDuplicates(["user_id"]))
    daily = accounts.groupBy(local_date("created_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("signups"), F.count("referred_by").alias("referred"))
    writer = daily.writeStream.outputMode("update").foreachBatch(ChangelogSink(f"{work_dir}/table"))
    run_to_end(writer, f"{work_dir}/checkpoint")
    schema = StructType.fromDDL("day date, signups long, referred long")
    return read_latest(spark, f"{work_dir}/table", ["day"], schema)


_LOCAL = "timezone('Asia/Kolkata', timezone('UTC', epoch_ms({c})))"

# Reference SQL (DuckDB) for the final tables once the whole input has streamed in.
DEDUPE_BOOKINGS_STREAM_SQL = "SELECT DISTINCT * FROM bookings"

ROUTE_DAILY_RIDES_STREAM_SQL = f"""
WITH b AS (
  SELECT DISTINCT * FROM bookings
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED') AND booking_type IS NOT NULL
    AND upper(booking_type) NOT IN ('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING')
    AND boarding_time IS NOT NULL
)
SELECT route_id, CAST({_LOCAL.format(c='boarding_time')} AS DATE) AS day, count(*) AS rides,
       count(*) FILTER (WHERE hour({_LOCAL.format(c='boarding_time')}) < 13) AS morning_rides
FROM b GROUP BY 1, 2
"""

USER_RIDE_TOTALS_STREAM_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED'))
SELECT user_id, count(*) AS total_rides, max(created_time) AS last_booked_time FROM b GROUP BY 1
"""

CSAT_STREAM_SQL = """
SELECT user_id, avg(rating) AS csat, count(rating) AS rated_rides FROM trip_ratings WHERE is_delete = false GROUP BY 1
"""

DEVICE_LIST_STREAM_SQL = """
WITH d AS (
  SELECT user_id, device_id, min(created_time) AS t FROM user_devices
  WHERE is_delete = false AND device_id IS NOT NULL GROUP BY user_id, device_id
)
SELECT user_id, string_agg(device_id, ',' ORDER BY t, device_id) AS user_devices_user_id FROM d GROUP BY user_id
"""

SIGNUPS_DAILY_STREAM_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM user_accounts WHERE is_delete = false)
SELECT CAST({_LOCAL.format(c='created_time')} AS DATE) AS day, count(*) AS signups, count(referred_by) AS referred
FROM a GROUP BY 1
"""
