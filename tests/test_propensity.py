"""The promoter model learns a planted signal, measured on held-out users."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelens.operators import propensity


def test_model_ranks_held_out_promoters(spark):
    # Made-up users: promoters ride more and rate higher.
    n = 4000
    users = spark.range(n).select(F.col("id").alias("user_id"))
    noise = F.rand(11)
    features = users.select(
        "user_id",
        (20 + F.col("user_id") % 30).cast("double").alias("age"),
        F.lit(12.0).alias("log_salary"),
        F.floor(F.rand(1) * 40).alias("lifetime_rides"),
        F.lit(1.0).alias("retail_rides"), F.lit(0.0).alias("b2b_share"), F.rand(2).alias("paid_share"),
        F.rand(3) * 100, F.rand(4) * 5, F.lit(1.0), F.lit(3.0), F.lit(1.0), F.lit(0.0), F.rand(5) * 900,
        F.when(F.col("user_id") % 2 == 0, "male").otherwise("female").alias("gender"),
        F.lit("org").alias("aqu_channel"),
    ).toDF("user_id", "age", "log_salary", "lifetime_rides", "retail_rides", "b2b_share", "paid_share",
           "days_since_last_ride", "csat_filled", "has_csat", "rated_rides", "devices", "signups_generated",
           "account_age_days", "gender", "aqu_channel")
    signal = F.col("lifetime_rides") / 40 + F.col("csat_filled") / 5 + noise * 0.3
    labels = features.select("user_id", (signal > 1.0).cast("double").alias("label"))
    train_ids = users.where(F.col("user_id") % 4 != 0)
    test_ids = users.where(F.col("user_id") % 4 == 0)
    model = propensity.fit_propensity(features.join(train_ids, "user_id"), labels)
    scored = propensity.score_propensity(model, features.join(test_ids, "user_id")).join(labels, "user_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="promoter_probability", labelCol="label").evaluate(scored)
    assert auc > 0.9
    assert scored.where("promoter_probability < 0 OR promoter_probability > 1").count() == 0


def test_labels_use_latest_valid_answer(spark):
    rows = [(1, 1, 10.0, 1), (2, 1, 3.0, 2), (3, 2, 9.0, 1), (4, 2, float("nan"), 5), (5, None, 10.0, 1)]
    resp = spark.createDataFrame(rows, "response_id long, user_id long, score double, submitted_time long")
    got = {r.user_id: r.label for r in propensity.promoter_labels(resp).collect()}
    assert got == {1: 0.0, 2: 1.0}
