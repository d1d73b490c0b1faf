"""Promoter propensity: how likely a live user is to answer the NPS survey with 9 or 10.

Each live user is described by profile features (age, salary, gender,
acquisition channel, ride counts and recency, satisfaction, devices,
referrals). Users who answered the survey are labelled by their latest
valid answer; a logistic regression trained with Spark ML on them scores
everyone. Training and scoring are distributed; only model coefficients
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage
from ridelens.functions import rules
from ridelens.functions.scores import PROMOTER_MIN
from ridelens.operators.referrals import unique_accounts
from ridelens.operators.relational import unique_bookings

NUMERIC_FEATURES = [
    "age", "log_salary", "lifetime_rides", "retail_rides", "b2b_share", "paid_share",
    "days_since_last_ride", "csat_filled", "has_csat", "rated_rides", "devices",
    "signups_generated", "account_age_days",
]
CATEGORICAL_FEATURES = ["gender", "aqu_channel"]


def promoter_labels(nps_responses: DataFrame) -> DataFrame:
    """(user_id, label): 1.0 when the user's latest valid answer (0 to 10) is 9 or more."""
    valid = nps_responses.where(F.col("user_id").isNotNull()).select(
        "user_id", "submitted_time", rules.clean_double("score").alias("score")).where(F.col("score").between(0, 10))
    latest = valid.groupBy("user_id").agg(F.max_by("score", F.struct("submitted_time", "score")).alias("score"))
    return latest.select("user_id", (F.col("score") >= PROMOTER_MIN).cast("double").alias("label"))


def propensity_features(profile: DataFrame, bookings: DataFrame, user_accounts: DataFrame,
                        as_of_ms: int) -> DataFrame:
    """Numeric and categorical model inputs per live user.

    ``profile`` is a user-base profile (one row per account with the
    per-user features); booking activity over all time adds lifetime counts
    and recency relative to ``as_of_ms``.
    """
    live = unique_accounts(user_accounts).where(rules.live_filter()).select("user_id", "created_time")
    counted = unique_bookings(bookings.where(rules.live_filter()).where(rules.is_counted_status())
                              .select("booking_id", "user_id", "created_time", "booking_type",
                                      "discounted_fare", "coupon_code"))
    activity = counted.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lifetime_rides"),
        F.count_if(rules.is_retail_type()).alias("retail_rides"),
        F.count_if(rules.is_b2b_type()).alias("b2b_rides"),
        F.count_if(rules.is_paid_ride()).alias("paid_rides"),
        F.max("created_time").alias("last_ride"),
    )
    day_ms = 86400000.0
    joined = (live.join(profile.drop("created_time"), "user_id", "left").join(activity, "user_id", "left"))
    rides = F.coalesce("lifetime_rides", F.lit(0)).cast("double")
    return joined.select(
        "user_id",
        F.col("age").cast("double").alias("age"),
        F.log1p(F.greatest(F.coalesce("salary", F.lit(0.0)), F.lit(0.0))).alias("log_salary"),
        rides.alias("lifetime_rides"),
        F.coalesce("retail_rides", F.lit(0)).cast("double").alias("retail_rides"),
        F.when(rides > 0, F.col("b2b_rides") / rides).otherwise(0.0).alias("b2b_share"),
        F.when(rides > 0, F.col("paid_rides") / rides).otherwise(0.0).alias("paid_share"),
        F.coalesce((F.lit(as_of_ms) - F.col("last_ride")) / F.lit(day_ms), F.lit(3650.0)).alias("days_since_last_ride"),
        F.coalesce("csat", F.lit(0.0)).alias("csat_filled"),
        F.col("csat").isNotNull().cast("double").alias("has_csat"),
        F.coalesce("rated_rides", F.lit(0)).cast("double").alias("rated_rides"),
        F.coalesce(F.size(F.split("user_devices_user_id", ",")), F.lit(0)).cast("double").alias("devices"),
        F.coalesce("signups_generated", F.lit(0)).cast("double").alias("signups_generated"),
        ((F.lit(as_of_ms) - F.col("created_time")) / F.lit(day_ms)).alias("account_age_days"),
        F.coalesce("gender", F.lit("na")).alias("gender"),
        F.coalesce("aqu_channel", F.lit("org")).alias("aqu_channel"),
    ).withColumn("devices", F.greatest(F.col("devices"), F.lit(0.0)))


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_vec" for c in CATEGORICAL_FEATURES]],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=25, tol=1e-5)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, features, model])


def fit_propensity(features: DataFrame, labels: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Train on users with a label."""
    train = features.join(labels, "user_id")
    return propensity_pipeline(reg_param).fit(train)


def score_propensity(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(user_id, promoter_probability) for every featured user."""
    scored = model.transform(features)
    return scored.select("user_id", vector_to_array("probability")[1].alias("promoter_probability"))


def promoter_propensity(profile: DataFrame, bookings: DataFrame, user_accounts: DataFrame,
                        nps_responses: DataFrame, as_of_ms: int) -> DataFrame:
    """Train on survey responders and score every live user.

    The features are checkpointed once: model fitting makes several passes
    over them, and each pass would otherwise recompute the whole profile.
    """
    features = cut_lineage(propensity_features(profile, bookings, user_accounts, as_of_ms))
    model = fit_propensity(features, promoter_labels(nps_responses))
    return score_propensity(model, features)
