"""Judging campaigns by users who were left out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage
from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, in_date_window, local_midnight_ms
from ridelens.operators.referrals import acquisition_channel_per_user, unique_accounts
from ridelens.operators.relational import numbered, unique_bookings


def coupon_control_group(coupon_issues: DataFrame, user_accounts: DataFrame, bookings: DataFrame,
                         issued=("2024-07-01", "2024-09-30"), before=("2024-01-01", "2024-06-30"),
                         after=("2024-10-01", "2024-12-31"), tz: str = DEFAULT_TZ) -> DataFrame:
    """Pair each user who first received a coupon in a window with a similar one who never did.

    Similar users came by the same acquisition channel and had about as many
    rides before: 0, 1, 2-3, 4-7 and so on. Only live accounts created before
    the window take part. As many receivers as possible get a control, nobody
    serves twice for one coupon, and reruns choose the same.

    Receivers and candidates of a group are numbered, and equal numbers make a
    pair. Of a group's users, numbered once for all coupons, the first ones are
    enough as candidates: as many as there are receivers to serve and users
    with the coupon to pass over. So the work grows with the coupons issued,
    not with users times coupons.
    """
    live = (unique_accounts(user_accounts).where(rules.live_filter())
            .where(F.col("created_time") < local_midnight_ms(issued[0], tz)).select("user_id").distinct())
    counted = unique_bookings(bookings.where(rules.live_filter()).where(rules.is_counted_status())
                              .select("booking_id", "user_id", "created_time"))
    in_before, in_after = (in_date_window("created_time", *window, tz) for window in (before, after))
    rides = counted.where(in_before | in_after).groupBy("user_id").agg(
        F.count_if(in_before).alias("rides_before"), F.count_if(in_after).alias("rides_after"))
    zero = F.lit(0).cast("long")
    users = (live.join(acquisition_channel_per_user(user_accounts, bookings), "user_id")
             .join(rides, "user_id", "left")
             .select("user_id", "aqu_channel", F.coalesce("rides_before", zero).alias("rides_before"),
                     F.coalesce("rides_after", zero).alias("rides_after"))
             # The number of binary digits: 0, 1, 2-3, 4-7 and so on.
             .withColumn("level", F.when(F.col("rides_before") == 0, 0).otherwise(F.length(F.bin("rides_before")))))
    group = ["aqu_channel", "level"]
    users = cut_lineage(numbered(users, group, "user_id", "place"))

    codes = (coupon_issues.where(F.col("user_id").isNotNull() & (F.col("coupon_code") != ""))
             .groupBy(F.upper("coupon_code").alias("coupon_key"), "user_id").agg(F.min("issued_time").alias("first_issue")))
    holders = cut_lineage(codes.join(users, "user_id"))
    received = cut_lineage(numbered(holders.where(in_date_window("first_issue", *issued, tz)).drop("first_issue", "place"),
                                    ["coupon_key", *group], "user_id", "pair"))

    needed = (holders.groupBy("coupon_key", *group)
              .agg((F.count(F.lit(1)) + F.count_if(in_date_window("first_issue", *issued, tz))).alias("enough"),
                   F.count_if(in_date_window("first_issue", *issued, tz)).alias("receivers")).where("receivers > 0"))
    # Long groups of places are dealt out in blocks before they become rows.
    blocks = needed.select("coupon_key", *group, "enough",
                           F.explode(F.expr("sequence(0L, (enough - 1) div 1024)")).alias("block"))
    places = blocks.repartition("coupon_key", *group, "block").select(
        "coupon_key", *group,
        F.explode(F.expr("sequence(block * 1024 + 1, least(enough, block * 1024 + 1024))")).alias("place"))
    free = (places.join(users, [*group, "place"])
            .join(holders.select("coupon_key", "user_id"), ["coupon_key", "user_id"], "left_anti"))
    controls = numbered(free, ["coupon_key", *group], "user_id", "pair").select(
        "coupon_key", *group, "pair", F.col("user_id").alias("control_id"),
        F.col("rides_before").alias("control_before"), F.col("rides_after").alias("control_after"))
    return (received.join(controls, ["coupon_key", *group, "pair"], "left")
            .select("coupon_key", "user_id", "aqu_channel", "rides_before", "rides_after",
                    "control_id", "control_before", "control_after"))
