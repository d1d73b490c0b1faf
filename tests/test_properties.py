"""Properties checked on many generated values in one Spark job each."""

import math
import random

from pyspark.sql import functions as F

from ridelens.functions.bands import age_band, salary_band
from ridelens.functions.phones import whole_number
from ridelens.plans import profile
from ridelens.sources.tables import Tables
from tests.compare import normalise


def _age_band(a):
    if a is None or math.isnan(a) or a < 20:
        return "Other"
    if a >= 50:
        return "50+"
    lo = int(a // 5 * 5)
    return f"{lo}to{lo + 5}"


def _salary_band(s):
    if s is None or math.isnan(s):
        return "Other"
    t = math.floor(s)
    if t <= 0:
        return "Other"
    if t > 2500000:
        return "25lac+"
    k = math.ceil(t / 500000)
    return f"{(k - 1) * 5}to{k * 5}lac"


def test_bands_match_their_definition(spark):
    rng = random.Random(5)
    ages = [rng.choice([None, float("nan"), rng.uniform(-10, 90), float(rng.randint(0, 80))]) for _ in range(2000)]
    sal = [rng.choice([None, float("nan"), rng.uniform(-1e5, 4e6), float(rng.randint(0, 6) * 500000),
                       rng.randint(0, 6) * 500000 + rng.choice([-0.5, 0.5, 1.0])]) for _ in range(2000)]
    df = spark.createDataFrame(list(zip(ages, sal)), "age double, salary double")
    for r in df.select("age", "salary", age_band("age").alias("ab"), salary_band("salary").alias("sb")).collect():
        assert r.ab == _age_band(r.age), r
        assert r.sb == _salary_band(r.salary), r


def test_whole_number_parsing(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "+", "-5", "+91 9876543210", "1.0", "12a", " 42 ", "\t7\n"]
    texts += [rng.choice(["", " ", "+", "-"]) + str(rng.randint(0, 10**12)) + rng.choice(["", " ", "x"])
              for _ in range(500)]

    def expect(t):
        if t is None:
            return None
        s = t.strip()
        body = s[1:] if s[:1] in "+-" else s
        return int(s) if body.isdigit() and body.isascii() else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", whole_number("t").alias("n")).collect():
        assert r.n == expect(r.t), r


def test_features_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    first = normalise(profile.cohort_profile(t, t.cohort_members).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = normalise(profile.cohort_profile(t, t.cohort_members.repartition(7)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == again


def test_lifecycle_laws(spark, sf001):
    t = Tables(spark, sf001)
    base = profile.user_base_profile(t)
    assert base.where("first_paid_date < first_ride_date OR first_sub_date < first_ride_date").count() == 0
    assert base.where("rated_rides = 0 AND csat IS NOT NULL").count() == 0
    assert base.where(F.col("aqu_channel").isNotNull() & ~F.col("aqu_channel").isin("btl", "ref", "org")).count() == 0
