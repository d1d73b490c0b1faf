"""Stratified survey samples drawn without collecting the population."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.operators.referrals import acquisition_channel_per_user

# Hash range used to turn a 64-bit hash into a uniform number in [0, 1).
_UNIT = float(2**53)


def _uniform(key: str, seed: int):
    """A reproducible pseudo-random number in [0, 1) per key and seed."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def stratified_sample(population: DataFrame, stratum: str, key: str, fraction: float,
                      seed: int) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` distinct keys from each stratum of size n.

    Each key gets a seeded uniform draw; the sample of a stratum is its keys
    with the smallest draws. Only per-stratum sizes reach the driver. A
    threshold a few standard deviations above the target keeps the candidate
    set near ``fraction`` of the population, so the final ranking window sees
    only those candidates; if a stratum falls short, the threshold widens.
    """
    keyed = population.select(key, stratum).distinct().withColumn("__u", _uniform(key, seed))
    sizes = {r[0]: r[1] for r in keyed.groupBy(stratum).count().collect()}
    need = {s: math.ceil(fraction * n) for s, n in sizes.items()}
    slack = 6.0
    while True:
        limits = {s: min(1.0, (k + slack * math.sqrt(k) + 10) / sizes[s]) if sizes[s] else 1.0
                  for s, k in need.items()}
        spark = population.sparkSession
        limit_df = spark.createDataFrame(
            [(s, float(t)) for s, t in limits.items()],
            f"{stratum} {population.schema[stratum].dataType.simpleString()}, __t double")
        candidates = keyed.join(F.broadcast(limit_df), keyed[stratum].eqNullSafe(limit_df[stratum]))
        candidates = candidates.where(F.col("__u") < F.col("__t")).drop(limit_df[stratum])
        found = {r[0]: r[1] for r in candidates.groupBy(stratum).count().collect()}
        if all(found.get(s, 0) >= k for s, k in need.items()):
            break
        slack *= 2
    need_df = spark.createDataFrame(
        [(s, int(k)) for s, k in need.items()],
        f"{stratum} {population.schema[stratum].dataType.simpleString()}, __k int")
    w = Window.partitionBy(stratum).orderBy("__u", key)
    ranked = candidates.withColumn("__r", F.row_number().over(w))
    picked = ranked.join(F.broadcast(need_df), ranked[stratum].eqNullSafe(need_df[stratum]))
    return picked.where(F.col("__r") <= F.col("__k")).select(ranked[key], ranked[stratum])


def survey_sample(user_accounts: DataFrame, bookings: DataFrame, fraction: float = 0.01,
                  seed: int = 7) -> DataFrame:
    """One percent of live users from each acquisition channel, for an NPS survey wave."""
    population = acquisition_channel_per_user(user_accounts, bookings)
    return stratified_sample(population, "aqu_channel", "user_id", fraction, seed)
