"""Survey answers with their users' features as they stood at the time.

A model of promoters must not see what users did after they answered. So each
record counts from the first answer after it on: it is given to that answer,
and running sums over a user's answers do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions import rules
from ridelens.functions.scores import PROMOTER_MIN
from ridelens.operators.referrals import referee_codes, referrer_codes, unique_accounts
from ridelens.operators.relational import skew_safe_join, unique_bookings

_SUMS = ("rides", "ratings", "stars", "rated", "signups")


def _records(bookings: DataFrame, trip_ratings: DataFrame, user_accounts: DataFrame) -> DataFrame:
    """``user_id``, ``at`` and what a booking, a rating or a referee's signup adds to each sum."""
    zero = {name: F.lit(0).cast("long") for name in _SUMS} | {"booked": F.lit(None).cast("long")}
    columns = lambda **own: [c.alias(name) for name, c in (zero | own).items()]
    rides = unique_bookings(bookings.where(rules.live_filter()).where(rules.is_counted_status())
                            .select("booking_id", "user_id", "created_time"))
    ratings = trip_ratings.where(rules.live_filter())
    accounts = unique_accounts(user_accounts)
    signups = skew_safe_join(referee_codes(accounts), referrer_codes(accounts), "code")
    one = F.lit(1).cast("long")
    return (rides.select("user_id", F.col("created_time").alias("at"), *columns(rides=one, booked=F.col("created_time")))
            .unionByName(ratings.select("user_id", F.col("created_time").alias("at"), *columns(
                ratings=one, stars=F.coalesce("rating", F.lit(0)).cast("long"),
                rated=F.col("rating").isNotNull().cast("long"))))
            .unionByName(signups.select(F.col("referrer_id").alias("user_id"), F.col("created_time").alias("at"),
                                        *columns(signups=one))))


def nps_response_features(nps_responses: DataFrame, bookings: DataFrame, trip_ratings: DataFrame,
                          user_accounts: DataFrame) -> DataFrame:
    """One row per valid answer (0 to 10): whether it is a promoter's, and the user's features before it.

    Rides, ratings and referees count if they were created before the answer,
    however long. A user's answers are one row when records look for theirs,
    and users with very many records are dealt to several tasks.
    """
    score = rules.clean_double("score")
    answers = (nps_responses.where(F.col("user_id").isNotNull() & score.between(0, 10))
               .select("response_id", "user_id", "submitted_time", (score >= PROMOTER_MIN).alias("promoter")))
    moments = answers.where("submitted_time is not null").select("user_id", "submitted_time").distinct()
    per_user = moments.groupBy("user_id").agg(F.array_sort(F.collect_list("submitted_time")).alias("moments"))

    records = skew_safe_join(_records(bookings, trip_ratings, user_accounts).where("at is not null"), per_user, "user_id")
    following = F.try_element_at(F.filter("moments", lambda moment: moment > F.col("at")), F.lit(1))
    sums = (records.withColumn("submitted_time", following).where("submitted_time is not null")
            .groupBy("user_id", "submitted_time")
            .agg(*(F.sum(name).alias(name) for name in _SUMS), F.max("booked").alias("booked")))
    so_far = Window.partitionBy("user_id").orderBy("submitted_time")
    known = moments.join(sums, ["user_id", "submitted_time"], "left").select(
        "user_id", "submitted_time", *(F.sum(name).over(so_far).alias(name) for name in _SUMS),
        F.max("booked").over(so_far).alias("booked"))
    return answers.join(known, ["user_id", "submitted_time"], "left").select(
        "response_id", "user_id", "submitted_time", "promoter",
        F.when(F.col("rides") > 0, F.col("rides")).alias("total_rides"), F.col("booked").alias("last_booked_time"),
        F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("csat"),
        F.when(F.col("ratings") > 0, F.col("rated")).alias("rated_rides"),
        F.coalesce("signups", F.lit(0)).alias("signups_generated"))


# Reference SQL (DuckDB): each answer's features from the records before it.
NPS_RESPONSE_FEATURES_SQL = """
WITH n AS (
  SELECT response_id, user_id, submitted_time, score >= 9 AS promoter FROM nps_responses
  WHERE user_id IS NOT NULL AND score BETWEEN 0 AND 10 AND NOT isnan(score)
),
acc AS (SELECT DISTINCT * FROM user_accounts),
b AS (
  SELECT n.response_id, count(DISTINCT booking_id) AS total_rides, max(created_time) AS last_booked_time
  FROM n JOIN bookings b ON b.user_id = n.user_id AND b.created_time < n.submitted_time
  WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED') GROUP BY 1
),
r AS (
  SELECT n.response_id, avg(rating) AS csat, count(rating) AS rated_rides
  FROM n JOIN trip_ratings r ON r.user_id = n.user_id AND r.created_time < n.submitted_time
  WHERE is_delete = false GROUP BY 1
),
codes AS (
  SELECT user_id, upper(refer_id) AS code FROM acc WHERE refer_id <> ''
  UNION SELECT user_id, upper(old_refer_id) FROM acc WHERE old_refer_id <> ''
),
s AS (
  SELECT n.response_id, count(DISTINCT a.user_id) AS signups_generated
  FROM n JOIN codes c ON c.user_id = n.user_id JOIN acc a ON upper(a.referred_by) = c.code
  WHERE a.created_time < n.submitted_time GROUP BY 1
)
SELECT n.response_id, n.user_id, n.submitted_time, n.promoter, b.total_rides, b.last_booked_time, r.csat, r.rated_rides,
       coalesce(s.signups_generated, 0) AS signups_generated
FROM n LEFT JOIN b USING (response_id) LEFT JOIN r USING (response_id) LEFT JOIN s USING (response_id)
"""
