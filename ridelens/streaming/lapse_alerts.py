"""Alerts for riders who stopped booking, raised and withdrawn while bookings stream in.

What is kept per rider is a list of spells: stretches of time without a gap
between bookings that is long enough for an alert. A booking starts a spell,
makes one longer, joins two, or falls inside one and changes nothing. So
repeated and late rows need no memory of their own, and a rider's list is as
short as the number of breaks they took. An alert belongs to the end of each
spell that the newest booking of any rider has left far enough behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ridelens.functions import rules
from ridelens.sources.schemas import BOOKINGS
from ridelens.streaming.sinks import compact, read_latest, run_to_end

DAY_MS = 86_400_000

SPELLS = StructType().add("user_id", "long").add(
    "spells", ArrayType(StructType().add("start", "long").add("end", "long")))
ALERTS = (StructType().add("user_id", "long").add("last_booked_time", "long").add("alert_time", "long")
          .add("holds", "boolean"))
CLOCK = StructType().add("stream", "string").add("now", "long")


def join_spells(spells: DataFrame, gap: int) -> DataFrame:
    """One row per user with all ``start`` to ``end`` stretches, those at most ``gap`` apart joined."""
    by_start = Window.partitionBy("user_id").orderBy("start", "end")
    so_far = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= so_far + gap, F.lit(0)).otherwise(F.lit(1))
    numbered = spells.withColumn("opens", opens).withColumn("spell", F.sum("opens").over(by_start))
    joined = numbered.groupBy("user_id", "spell").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spells"))


class _LapseSink:
    """``foreachBatch`` writer that keeps riders' spells, the clock and the alerts.

    A batch reads only what earlier batches wrote, so a replayed one writes
    the same rows again.
    """

    compact_every = 20

    def __init__(self, work_dir: str, gap: int):
        self.spells, self.clock, self.alerts = (f"{work_dir}/{name}" for name in ("spells", "clock", "table"))
        self.gap = gap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, gap, before = batch.sparkSession, self.gap, batch_id - 1
        if batch_id and batch_id % self.compact_every == 0:
            compact(spark, self.spells, ["user_id"], SPELLS, through=before)
            compact(spark, self.clock, ["stream"], CLOCK, through=before)
            compact(spark, self.alerts, ["user_id", "last_booked_time"], ALERTS, through=before)
        then = read_latest(spark, self.clock, ["stream"], CLOCK, through=before).agg(F.max("now")).first()[0]
        newest = batch.agg(F.max("created_time")).first()[0]
        now = max((t for t in (then, newest) if t is not None), default=None)
        spark.createDataFrame([("bookings", now)], CLOCK).write.mode("overwrite").parquet(
            f"{self.clock}/batch_id={batch_id}")

        # A day's bookings make one spell, so a rider with very many of them arrives as a few rows.
        days = (batch.where(rules.live_filter()).where(rules.is_counted_status())
                .groupBy("user_id", F.floor(F.col("created_time") / DAY_MS).alias("day"))
                .agg(F.min("created_time").alias("start"), F.max("created_time").alias("end"))
                .select("user_id", "start", "end"))
        known = read_latest(spark, self.spells, ["user_id"], SPELLS, through=before)
        stored = known.join(days.select("user_id").distinct(), "user_id", "left_semi")
        join_spells(days.unionByName(stored.select("user_id", F.inline("spells"))), gap).write.mode(
            "overwrite").parquet(f"{self.spells}/batch_id={batch_id}")

        changed = spark.read.schema(SPELLS).parquet(f"{self.spells}/batch_id={batch_id}")
        held = self._lapses(known, then)
        due = (self._lapses(known, now).where(F.col("last_booked_time") + gap >= (then if then is not None else 0))
               .join(changed, "user_id", "left_anti"))
        alerts = self._lapses(changed, now)
        gone = held.join(changed, "user_id", "left_semi").join(alerts, ["user_id", "last_booked_time"], "left_anti")
        rows = due.unionByName(alerts).withColumn("holds", F.lit(True)).unionByName(gone.withColumn("holds", F.lit(False)))
        (rows.select("user_id", "last_booked_time", (F.col("last_booked_time") + gap).alias("alert_time"), "holds")
         .write.mode("overwrite").parquet(f"{self.alerts}/batch_id={batch_id}"))

    def _lapses(self, spells: DataFrame, now: int | None) -> DataFrame:
        """Ends of spells that lie more than the gap before ``now``."""
        ends = spells.select("user_id", F.explode("spells.end").alias("last_booked_time"))
        return ends.where(F.col("last_booked_time") + self.gap < F.lit(now).cast("long"))


def lapse_alerts_stream(spark: SparkSession, source: str, work_dir: str, days: int = 60,
                        max_files: int | None = None) -> DataFrame:
    """One row per break of more than ``days`` between a rider's counted bookings, an unended one included.

    The clock is the newest ``created_time`` of all bookings. ``last_booked_time``
    is the booking before the break and ``alert_time`` the moment the alert was
    due. A late booking that disproves an alert withdraws it.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    rows = (reader.schema(BOOKINGS).parquet(source)
            .select("user_id", "created_time", "status", "is_delete"))
    run_to_end(rows.writeStream.foreachBatch(_LapseSink(work_dir, days * DAY_MS)), f"{work_dir}/checkpoint")
    alerts = read_latest(spark, f"{work_dir}/table", ["user_id", "last_booked_time"], ALERTS)
    return alerts.where("holds").drop("holds")


# Reference SQL (DuckDB): bookings that no other of the rider follows within 60 days, seen from the newest booking.
LAPSE_ALERTS_STREAM_SQL = """
WITH b AS (SELECT DISTINCT user_id, created_time AS t FROM bookings
           WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')),
n AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS later FROM b)
SELECT user_id, t AS last_booked_time, t + 5184000000 AS alert_time FROM n
WHERE (later IS NULL OR later > t + 5184000000) AND (SELECT max(created_time) FROM bookings) > t + 5184000000
"""
