"""Weight and closed circles in the referral network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage
from ridelens.operators.identity import identity_links
from ridelens.operators.referrals import referral_edges, unique_accounts
from ridelens.operators.relational import skew_safe_join


def _referrals(user_accounts: DataFrame) -> DataFrame:
    """Distinct (referrer_id, referee_id) pairs without self-referrals."""
    return (referral_edges(user_accounts).select("referrer_id", "referee_id")
            .where("referrer_id <> referee_id").distinct())


def referral_influence(user_accounts: DataFrame, damping: float = 0.85, precision: float = 1e-9,
                       steps: int = 4) -> DataFrame:
    """Every account's share of influence, where referees who refer others pass more on.

    An account passes ``damping`` of its influence on, in equal parts to those who
    referred it, or to everybody if nobody did. Everybody gets the same from
    that and from the remainder, so influence is first computed with 1 in its
    place and then scaled to add up to 1 (PageRank without the usual rounds over
    all accounts). Influence travels one referral further per step; only
    accounts that still receive some take part, which after the longest chain
    are those in circles of referrals. It ends when no account receives more
    than ``precision`` of what it has. ``steps`` are taken per checkpoint.
    """
    accounts = unique_accounts(user_accounts).select("user_id").distinct()
    pairs = _referrals(user_accounts)
    parts = pairs.groupBy("referee_id").agg(F.count(F.lit(1)).alias("referrers"))
    passed = cut_lineage(pairs.join(parts, "referee_id").select(
        "referee_id", "referrer_id", (F.lit(damping) / F.col("referrers")).alias("part")))

    def step(arriving: DataFrame, number: int) -> DataFrame:
        return (passed.join(arriving, F.col("referee_id") == F.col("user_id"))
                .groupBy(F.col("referrer_id").alias("user_id"))
                .agg(F.sum(F.col("part") * F.col("amount")).alias("amount"))
                .withColumn("step", F.lit(number)))

    total = accounts.withColumn("amount", F.lit(1.0))
    arriving = total
    while True:
        taken = []
        for number in range(steps):
            taken.append(step(taken[-1] if taken else arriving, number))
        taken = cut_lineage(reduce(DataFrame.unionByName, taken))
        total = cut_lineage(total.select("user_id", "amount").unionByName(taken.select("user_id", "amount"))
                            .groupBy("user_id").agg(F.sum("amount").alias("amount")))
        arriving = taken.where(F.col("step") == steps - 1).select("user_id", "amount")
        most = (arriving.withColumnRenamed("amount", "new").join(total, "user_id")
                .agg(F.max(F.col("new") / F.col("amount"))).first()[0])
        if most is None or most < precision:
            break
    whole = total.agg(F.sum("amount")).first()[0]
    return total.select("user_id", (F.col("amount") / F.lit(whole)).alias("influence"))


def referral_rings(user_accounts: DataFrame, user_devices: DataFrame) -> DataFrame:
    """Threes of accounts of which every two are linked, some by referral and some by a phone or device.

    Any such three has a referral between two of them. Either the third shares
    a phone or device with both, or one account has referrals with two others that share
    one. So only accounts next to a referral are looked at: the pairs within a
    phone or device that many accounts share are never listed.
    """
    links = cut_lineage(identity_links(user_accounts, user_devices))
    pairs = _referrals(user_accounts)
    known = cut_lineage(pairs.select(F.least("referrer_id", "referee_id").alias("low"),
                                     F.greatest("referrer_id", "referee_id").alias("high")).distinct())
    both = known.select(F.col("low").alias("user_id"), F.col("high").alias("other")).unionByName(
        known.select(F.col("high").alias("user_id"), F.col("low").alias("other")))

    # One account's referrals who share a phone or device.
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    tied = cut_lineage(links.join(shared, "link"))
    next_to = skew_safe_join(both, tied.select("user_id", "link", "holders"), "user_id")
    by_link = next_to.select(F.col("other").alias("hub"), "link", F.col("user_id").alias("x"))
    referred = (by_link.join(by_link.withColumnRenamed("x", "y"), ["hub", "link"]).where("x < y")
                .select("hub", "x", "y"))

    # A third account that shares a phone or device with both ends of a referral: looked for among
    # those who share with the end that shares with fewer.
    sizes = tied.groupBy("user_id").agg(F.sum("holders").alias("reach"))
    ends = (known.join(sizes.toDF("low", "low_reach"), "low").join(sizes.toDF("high", "high_reach"), "high")
            .select(F.when(F.col("low_reach") <= F.col("high_reach"), F.col("low")).otherwise(F.col("high")).alias("user_id"),
                    F.when(F.col("low_reach") <= F.col("high_reach"), F.col("high")).otherwise(F.col("low")).alias("y")))
    near = ends.join(tied.select("user_id", "link"), "user_id").withColumnRenamed("user_id", "x")
    third = near.join(tied.select("link", F.col("user_id").alias("hub")), "link").where("hub <> x AND hub <> y")
    held = tied.select("user_id", "link")
    third = (third.select("hub", "x", "y").distinct()
             .join(held.toDF("hub", "common"), "hub").join(held.toDF("y", "common"), ["y", "common"])
             .select("hub", "x", "y"))

    sides = F.sort_array(F.array("hub", "x", "y"))
    threes = cut_lineage(referred.unionByName(third).select(sides.alias("s")).distinct()
                         .select(*[F.col("s")[i].alias(name) for i, name in enumerate(("user_a", "user_b", "user_c"))]))
    names = ["user_a", "user_b", "user_c"]
    each = threes.select(*names, F.inline(F.array(*[
        F.struct(F.col(a).alias("low"), F.col(b).alias("high"))
        for a, b in (("user_a", "user_b"), ("user_a", "user_c"), ("user_b", "user_c"))])))
    wanted = each.select("low", "high").distinct()
    same = (wanted.join(held.toDF("low", "link"), "low").join(held.toDF("high", "link"), ["high", "link"])
            .select("low", "high", F.lit(1).alias("identity")).distinct())
    kinds = each.join(known.withColumn("referral", F.lit(1)), ["low", "high"], "left").join(same, ["low", "high"], "left")
    return kinds.groupBy(*names).agg(F.count("referral").cast("int").alias("referral_pairs"),
                                     F.count("identity").cast("int").alias("identity_pairs"))


# Reference SQL (DuckDB): all threes with every two linked, from the full list of pairs.
REFERRAL_RINGS_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_accounts),
c AS (SELECT user_id, upper(refer_id) AS code FROM a UNION SELECT user_id, upper(old_refer_id) FROM a),
r AS (SELECT DISTINCT least(c.user_id, b.user_id) AS x, greatest(c.user_id, b.user_id) AS y
      FROM c JOIN a b ON c.code = upper(b.referred_by) AND c.code <> '' AND c.user_id <> b.user_id),
d AS (SELECT DISTINCT user_id, device_id FROM user_devices
      WHERE is_delete = false AND device_id IS NOT NULL AND user_id IN (SELECT user_id FROM a)),
i AS (SELECT p.user_id AS x, q.user_id AS y FROM a p JOIN a q ON p.phone_number = q.phone_number AND p.user_id < q.user_id
      UNION SELECT p.user_id, q.user_id FROM d p JOIN d q ON p.device_id = q.device_id AND p.user_id < q.user_id),
e AS (SELECT x, y, max(r) AS r, max(i) AS i FROM (SELECT x, y, 1 AS r, 0 AS i FROM r UNION ALL SELECT x, y, 0, 1 FROM i)
      GROUP BY x, y)
SELECT p.x AS user_a, p.y AS user_b, q.y AS user_c, CAST(p.r + q.r + s.r AS INTEGER) AS referral_pairs,
       CAST(p.i + q.i + s.i AS INTEGER) AS identity_pairs
FROM e p JOIN e q ON p.x = q.x AND p.y < q.y JOIN e s ON s.x = p.y AND s.y = q.y
WHERE p.r + q.r + s.r > 0 AND p.i + q.i + s.i > 0
"""
