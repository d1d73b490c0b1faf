"""Bookings held against the timetable: which departure each one takes and how full it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions import rules
from ridelens.operators.relational import unique_bookings, unique_rows

#: A pick-up is at most this long after the vehicle left its first stop.
LONGEST_WAIT_MS = 120 * 60 * 1000


def booked_seats(trips: DataFrame, bookings: DataFrame, longest_wait_ms: int = LONGEST_WAIT_MS) -> DataFrame:
    """(route_id, departure_time, seats): counted bookings on the latest departure at or before their pick-up.

    Time is cut into blocks as long as the longest wait. A departure goes to
    its own block and the next, so a booking finds it within its block, and a
    popular route is spread over as many groups as it has blocks.
    """
    block = lambda ms: F.floor(ms / F.lit(longest_wait_ms))
    departures = (trips.where(F.col("route_id").isNotNull() & F.col("departure_time").isNotNull())
                  .select("route_id", F.col("departure_time").alias("at")).distinct()
                  .select("route_id", "at", F.explode(F.array(block(F.col("at")), block(F.col("at")) + 1)).alias("block"),
                          F.col("at").alias("departure_time"), F.lit(0).cast("long").alias("seats")))
    rides = unique_bookings(bookings.where(rules.live_filter()).where(rules.is_counted_status())
                            .where(F.col("route_id").isNotNull() & F.col("boarding_time").isNotNull())
                            .select("booking_id", "route_id", F.col("boarding_time").alias("at")))
    taken = (rides.groupBy("route_id", "at").agg(F.count(F.lit(1)).alias("seats"))
             .select("route_id", "at", block(F.col("at")).alias("block"),
                     F.lit(None).cast("long").alias("departure_time"), "seats"))
    # At equal times the window's range holds the departure too.
    before = Window.partitionBy("route_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return (departures.unionByName(taken).withColumn("departure", F.max("departure_time").over(before))
            .where((F.col("seats") > 0) & (F.col("at") - F.col("departure") <= longest_wait_ms))
            .groupBy("route_id", F.col("departure").alias("departure_time")).agg(F.sum("seats").alias("seats")))


def route_trip_occupancy(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Seats booked per scheduled departure against the capacity of its vehicles.

    Every departure has a row, booked or not. Capacity is null where that of
    one of its vehicles is, and so is ``occupancy`` there and at capacity 0.
    """
    vehicles = unique_rows(trips.select("trip_id", "route_id", "departure_time", "capacity"), "trip_id")
    planned = vehicles.select("route_id", "departure_time", F.col("capacity").cast("long").alias("capacity"),
                              F.lit(1).alias("vehicle"), F.lit(0).cast("long").alias("seats"))
    rows = planned.unionByName(booked_seats(trips, bookings), allowMissingColumns=True)
    full = F.count("capacity") == F.count("vehicle")
    found = rows.groupBy("route_id", "departure_time").agg(
        F.when(full, F.sum("capacity")).alias("capacity"), F.sum("seats").alias("seats_booked"))
    return found.withColumn("occupancy", F.when(F.col("capacity") > 0, F.col("seats_booked") / F.col("capacity")))


# Reference SQL (DuckDB): an as-of join of bookings to departures.
ROUTE_TRIP_OCCUPANCY_SQL = """
WITH d AS (
  SELECT route_id, departure_time,
         CASE WHEN count(capacity) = count(*) THEN CAST(sum(capacity) AS BIGINT) END AS capacity
  FROM (SELECT DISTINCT * FROM trips) GROUP BY ALL
),
b AS (
  SELECT DISTINCT booking_id, route_id, boarding_time FROM bookings
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
    AND route_id IS NOT NULL AND boarding_time IS NOT NULL
),
s AS (
  SELECT d.route_id, d.departure_time, count(*) AS seats
  FROM b ASOF JOIN d ON b.route_id = d.route_id AND b.boarding_time >= d.departure_time
  WHERE b.boarding_time - d.departure_time <= 7200000 GROUP BY ALL
)
SELECT d.route_id, d.departure_time, d.capacity, coalesce(s.seats, 0) AS seats_booked,
       CASE WHEN d.capacity > 0 THEN coalesce(s.seats, 0) / d.capacity END AS occupancy
FROM d LEFT JOIN s ON d.route_id = s.route_id AND d.departure_time = s.departure_time
"""
