"""Bookings matched to the message that issued their coupon, while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.functions import rules
from ridelens.sources.schemas import BOOKINGS, COUPON_ISSUES
from ridelens.streaming.sinks import ChangelogSink, read_latest, run_to_end

DAY_MS = 86_400_000

COUPON_USES = (StructType().add("booking_id", "long").add("user_id", "long").add("coupon_key", "string")
               .add("created_time", "long").add("issue_id", "long").add("issued_time", "long"))

#: The issue that counts for a booking, whichever batch it came in.
LATEST_ISSUE = ("issued_time", "issue_id")


class _BestIssueSink(ChangelogSink):
    """Appends, per micro-batch, the latest of each booking's newly found issues."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        details = [c for c in COUPON_USES.fieldNames() if c != "booking_id"]
        best = batch.groupBy("booking_id").agg(F.max_by(F.struct(*details), F.struct(*LATEST_ISSUE)).alias("v"))
        super().__call__(best.select("booking_id", "v.*"), batch_id)


def coupon_use_stream(spark: SparkSession, issues: str, bookings: str, work_dir: str, valid_days: int = 30,
                      max_files: int | None = None) -> DataFrame:
    """Per live booking with a coupon, the latest issue of the code to the user in the ``valid_days`` before it.

    Codes are compared ignoring case but not white space; bookings without such
    an issue are left out. The join keeps both streams in its state, so either
    may be ahead and rows count however late they come: an issue found later
    replaces an earlier one. The state grows with the coupons issued and used.

    Rows meet by user, code and span of ``valid_days``. An issue stands in its
    own span and the next, a booking in one, so the rows of a user with very
    many bookings are dealt to as many tasks as there are spans.
    """
    span = valid_days * DAY_MS
    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream

    def keyed(source: str, schema: StructType, key: str, time: str) -> DataFrame:
        rows = reader.schema(schema).parquet(source)
        rows = rows.where(rules.live_filter()) if "is_delete" in rows.columns else rows
        return (rows.where(F.col("user_id").isNotNull() & (F.col("coupon_code") != ""))
                .select(key, "user_id", F.upper("coupon_code").alias("coupon_key"), time).dropDuplicates([key]))

    first = F.floor(F.col("issued_time") / span)
    issued = (keyed(issues, COUPON_ISSUES, "issue_id", "issued_time")
              .withColumn("span", F.explode(F.array(first, first + 1))))
    used = (keyed(bookings, BOOKINGS, "booking_id", "created_time")
            .withColumn("span", F.floor(F.col("created_time") / span)))
    pairs = (used.join(issued, ["user_id", "coupon_key", "span"])
             .where((F.col("created_time") >= F.col("issued_time"))
                    & (F.col("created_time") <= F.col("issued_time") + span)))
    writer = pairs.writeStream.outputMode("append").foreachBatch(_BestIssueSink(f"{work_dir}/table"))
    run_to_end(writer, f"{work_dir}/checkpoint")
    return read_latest(spark, f"{work_dir}/table", ["booking_id"], COUPON_USES, order=LATEST_ISSUE)


# Reference SQL (DuckDB): each live booking's latest issue of its code in the 30 days before.
COUPON_USE_STREAM_SQL = """
WITH b AS (
  SELECT DISTINCT booking_id, user_id, upper(coupon_code) AS coupon_key, created_time FROM bookings
  WHERE is_delete = false AND coupon_code <> ''
), i AS (SELECT DISTINCT issue_id, user_id, upper(coupon_code) AS coupon_key, issued_time FROM coupon_issues
         WHERE coupon_code <> '')
SELECT b.booking_id, b.user_id, b.coupon_key, b.created_time, i.issue_id, i.issued_time
FROM b JOIN i ON b.user_id = i.user_id AND b.coupon_key = i.coupon_key
             AND b.created_time BETWEEN i.issued_time AND i.issued_time + 2592000000
QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY i.issued_time DESC, i.issue_id DESC) = 1
"""
