"""Referral features built on the one-hop referral graph.

An account R was referred by account U when R's ``referred_by`` equals U's
current ``refer_id`` or earlier ``old_refer_id``, compared ignoring case but
not white space; empty codes match nothing. The ``OR`` of two code columns is
rewritten as an equi-join on an exploded list of each referrer's distinct
codes, so Spark plans a hash join instead of a nested loop. Counts are
aggregated per code *before* the join: one influencer's code is used by
millions of referees, and pre-aggregation turns that hot key into one row.
Where every pair is needed (the edge list), hot codes are salted instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, in_date_window, local_date
from ridelens.operators.relational import (
    enrich,
    feature_scope,
    restrict_to_cohort,
    skew_safe_join,
    unique_rows,
)
from ridelens.operators.rides import first_booking_btl

# Default window for counting signups a referrer generated: calendar 2024.
SIGNUP_WINDOW = ("2024-01-01", "2024-12-31")


def unique_accounts(user_accounts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """One row per ``user_id`` (rows equal in user_id are copies)."""
    return user_accounts if assume_unique else unique_rows(user_accounts, "user_id")


def referrer_codes(accounts: DataFrame) -> DataFrame:
    """(referrer_id, code, is_current): each account's distinct upper-cased codes.

    ``is_current`` marks the code that came from ``refer_id``.
    """
    codes = accounts.select(
        F.col("user_id").alias("referrer_id"),
        F.explode(F.array(
            F.struct(F.upper("refer_id").alias("code"), F.lit(True).alias("is_current")),
            F.struct(F.upper("old_refer_id").alias("code"), F.lit(False).alias("is_current")),
        )).alias("c"),
    ).select("referrer_id", "c.code", "c.is_current")
    codes = codes.where(F.col("code").isNotNull() & (F.col("code") != ""))
    return codes.groupBy("referrer_id", "code").agg(F.max("is_current").alias("is_current"))


def referee_codes(accounts: DataFrame) -> DataFrame:
    """(referee_id, code, created_time) for accounts that used a non-empty code."""
    return accounts.select(
        F.col("user_id").alias("referee_id"), F.upper("referred_by").alias("code"), "created_time",
    ).where(F.col("code").isNotNull() & (F.col("code") != ""))


def referral_edges(user_accounts: DataFrame, tz: str = DEFAULT_TZ, assume_unique: bool = False) -> DataFrame:
    """Every (referrer_id, referee_id) pair linked by a current or old code.

    ``matched_code`` is the referrer's upper-cased code that matched and
    ``referee_signup_date`` the referee's local signup date. Deleted accounts
    are included on both sides and self-referrals are kept. Codes used by
    more than 0.1% of referees are salted across tasks, so an influencer's
    code does not land all its referees in one task.
    """
    accounts = unique_accounts(user_accounts, assume_unique)
    codes = referrer_codes(accounts)
    referees = referee_codes(accounts)
    edges = skew_safe_join(referees, codes, "code")
    return edges.select(
        "referrer_id", "referee_id", F.col("code").alias("matched_code"),
        local_date("created_time", tz).alias("referee_signup_date"),
    )


def _per_referrer(accounts: DataFrame, referees: DataFrame, aggs: dict, users: DataFrame | None) -> DataFrame:
    """Aggregate referees per code, then roll the per-code rows up to referrers.

    A referee's single code matches at most one of a referrer's distinct codes,
    so summing per-code counts never counts a referee twice for one referrer.
    """
    per_code = referees.groupBy("code").agg(*[expr.alias(name) for name, (expr, _) in aggs.items()])
    codes = referrer_codes(accounts if users is None else restrict_to_cohort(accounts, users))
    joined = codes.join(per_code, "code")
    return joined.groupBy(F.col("referrer_id").alias("user_id")).agg(
        *[roll(F.col(name)).alias(name) for name, (_, roll) in aggs.items()])


def signups_generated_per_user(user_accounts: DataFrame, from_date=SIGNUP_WINDOW[0],
                               to_date=SIGNUP_WINDOW[1], tz: str = DEFAULT_TZ,
                               users: DataFrame | None = None, assume_unique: bool = False) -> DataFrame:
    """Per referrer, distinct referees whose signup falls on a local date in the window."""
    accounts = unique_accounts(user_accounts, assume_unique)
    referees = referee_codes(accounts).where(in_date_window("created_time", from_date, to_date, tz))
    return _per_referrer(accounts, referees,
                         {"signups_generated": (F.count(F.lit(1)), F.sum)}, users)


def signups_generated(cohort: DataFrame, user_accounts: DataFrame, from_date=SIGNUP_WINDOW[0],
                      to_date=SIGNUP_WINDOW[1], tz: str = DEFAULT_TZ, key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``signups_generated``: accounts that signed up in the window with one of the user's codes."""
    feats = signups_generated_per_user(user_accounts, from_date, to_date, tz, feature_scope(cohort, key, within))
    return enrich(cohort, feats, key, defaults={"signups_generated": 0})


def first_signup_gen_per_user(user_accounts: DataFrame, tz: str = DEFAULT_TZ,
                              users: DataFrame | None = None, assume_unique: bool = False) -> DataFrame:
    """Per referrer, the local date of the earliest referee signup over all time."""
    accounts = unique_accounts(user_accounts, assume_unique)
    referees = referee_codes(accounts)
    first = _per_referrer(accounts, referees, {"first_ms": (F.min("created_time"), F.min)}, users)
    return first.select("user_id", local_date("first_ms", tz).alias("first_signup_gen_date"))


def first_signup_gen_date(cohort: DataFrame, user_accounts: DataFrame, tz: str = DEFAULT_TZ,
                          key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``first_signup_gen_date``; deleted referees count."""
    feats = first_signup_gen_per_user(user_accounts, tz, feature_scope(cohort, key, within))
    return enrich(cohort, feats, key)


def referral_stats_per_user(user_accounts: DataFrame, from_date=SIGNUP_WINDOW[0], to_date=SIGNUP_WINDOW[1],
                            tz: str = DEFAULT_TZ, users: DataFrame | None = None,
                            assume_unique: bool = False) -> DataFrame:
    """``signups_generated`` (in the window) and ``first_signup_gen_date`` (all time)
    per referrer, from one per-code aggregate and one join."""
    accounts = unique_accounts(user_accounts, assume_unique)
    in_window = in_date_window("created_time", from_date, to_date, tz)
    stats = _per_referrer(accounts, referee_codes(accounts), {
        "signups_generated": (F.count_if(in_window), F.sum),
        "first_ms": (F.min("created_time"), F.min),
    }, users)
    return stats.select("user_id", F.col("signups_generated").cast("bigint").alias("signups_generated"),
                        local_date("first_ms", tz).alias("first_signup_gen_date"))


def channel_of(first_btl, referred_by) -> F.Column:
    """'btl' for a below-the-line first booking, else 'ref' if referred, else 'org'."""
    return (F.when(F.coalesce(first_btl, F.lit(False)), F.lit("btl"))
            .when(referred_by.isNotNull(), F.lit("ref"))
            .otherwise(F.lit("org")))


def acquisition_channel_per_user(user_accounts: DataFrame, bookings: DataFrame,
                                 users: DataFrame | None = None, assume_unique: bool = False) -> DataFrame:
    """(user_id, aqu_channel) for live accounts.

    The first booking is the live booking with the lowest id, of any status
    or type; a referral with an empty code still counts as referred.
    """
    accounts = unique_accounts(user_accounts, assume_unique).where(rules.live_filter())
    if users is not None:
        accounts = restrict_to_cohort(accounts, users)
    flags = first_booking_btl(bookings, users)
    joined = accounts.select("user_id", "referred_by").join(flags, "user_id", "left")
    return joined.select("user_id", channel_of(F.col("first_booking_btl"), F.col("referred_by")).alias("aqu_channel"))


def acquisition_channel(cohort: DataFrame, user_accounts: DataFrame, bookings: DataFrame,
                        key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``aqu_channel`` ('btl', 'ref' or 'org'); null for deleted or unknown users."""
    feats = acquisition_channel_per_user(user_accounts, bookings, feature_scope(cohort, key, within))
    return enrich(cohort, feats, key)


def referral_leaderboard(user_accounts: DataFrame, from_date=SIGNUP_WINDOW[0], to_date=SIGNUP_WINDOW[1],
                         tz: str = DEFAULT_TZ, k: int = 100) -> DataFrame:
    """Top ``k`` referrers by signups generated in the window, ranked 1..k.

    The top-k is the feature: Spark keeps a k-row heap per partition and
    merges them, so no task ever sorts all referrers.
    """
    counts = signups_generated_per_user(user_accounts, from_date, to_date, tz)
    top = counts.where(F.col("signups_generated") > 0).orderBy(
        F.col("signups_generated").desc(), F.col("user_id").asc()).limit(k)
    # The window ranks only the k rows kept.
    w = Window.orderBy(F.col("signups_generated").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("user_id").alias("referrer_id"),
        F.col("signups_generated").alias("signups"),
    )


def orphan_referrals(user_accounts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Accounts whose ``referred_by`` matches no account's current or old code.

    Empty codes and codes with stray white space are orphans; the code is
    returned as stored. Written as an anti join on the upper-cased code.
    """
    accounts = unique_accounts(user_accounts, assume_unique)
    codes = referrer_codes(accounts).select("code").distinct()
    referred = accounts.where(F.col("referred_by").isNotNull()).select(
        "user_id", "referred_by", F.upper("referred_by").alias("code"))
    return referred.join(codes, "code", "left_anti").select("user_id", "referred_by")


_CODES_CTE = """
WITH acc AS (SELECT DISTINCT * FROM user_accounts),
codes AS (
  SELECT DISTINCT user_id AS referrer_id, upper(refer_id) AS code FROM acc WHERE refer_id IS NOT NULL AND refer_id <> ''
  UNION
  SELECT DISTINCT user_id, upper(old_refer_id) FROM acc WHERE old_refer_id IS NOT NULL AND old_refer_id <> ''
),
edges AS (
  SELECT DISTINCT c.referrer_id, r.user_id AS referee_id, r.created_time
  FROM acc r JOIN codes c ON upper(r.referred_by) = c.code
)
"""

# Reference SQL (DuckDB): distinct referees per cohort user signed up in 2024 (local dates).
SIGNUPS_GENERATED_SQL = _CODES_CTE + """
, s AS (
  SELECT referrer_id, count(DISTINCT referee_id) AS n FROM edges
  WHERE CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)
        BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY referrer_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, CAST(coalesce(s.n, 0) AS BIGINT) AS signups_generated
FROM cohort_members m LEFT JOIN s ON m.user_id = s.referrer_id
"""

# Reference SQL (DuckDB): earliest local signup date among each cohort user's referees.
FIRST_SIGNUP_GEN_DATE_SQL = _CODES_CTE + """
, s AS (
  SELECT referrer_id,
         min(CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)) AS d
  FROM edges GROUP BY referrer_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, s.d AS first_signup_gen_date
FROM cohort_members m LEFT JOIN s ON m.user_id = s.referrer_id
"""

# Reference SQL (DuckDB): each referrer/referee pair with the referrer's matching code.
REFERRAL_EDGES_SQL = """
WITH acc AS (SELECT DISTINCT * FROM user_accounts)
SELECT DISTINCT u.user_id AS referrer_id, r.user_id AS referee_id, upper(r.referred_by) AS matched_code,
       CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(r.created_time))) AS DATE) AS referee_signup_date
FROM acc r JOIN acc u
  ON r.referred_by <> '' AND (upper(r.referred_by) = upper(u.refer_id) OR upper(r.referred_by) = upper(u.old_refer_id))
"""

# Reference SQL (DuckDB): top 100 referrers by signups in 2024.
REFERRAL_LEADERBOARD_SQL = _CODES_CTE + """
, s AS (
  SELECT referrer_id, count(DISTINCT referee_id) AS signups FROM edges
  WHERE CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE)
        BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY referrer_id
)
SELECT CAST(row_number() OVER (ORDER BY signups DESC, referrer_id) AS INTEGER) AS rank, referrer_id, signups
FROM s ORDER BY signups DESC, referrer_id LIMIT 100
"""

# Reference SQL (DuckDB): accounts whose code matches nobody's current or old code.
ORPHAN_REFERRALS_SQL = """
WITH acc AS (SELECT DISTINCT * FROM user_accounts)
SELECT DISTINCT r.user_id, r.referred_by FROM acc r
WHERE r.referred_by IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM acc u WHERE upper(u.refer_id) = upper(r.referred_by) OR upper(u.old_refer_id) = upper(r.referred_by))
"""

# Reference SQL (DuckDB): channel of the first live booking's coupon, else referral, else organic.
ACQUISITION_CHANNEL_SQL = """
WITH acc AS (SELECT DISTINCT * FROM user_accounts WHERE is_delete = false),
fb AS (SELECT user_id, min(booking_id) AS bid FROM bookings WHERE is_delete = false GROUP BY user_id),
fc AS (
  SELECT DISTINCT fb.user_id, b.coupon_code FROM fb JOIN bookings b ON b.booking_id = fb.bid
),
ch AS (
  SELECT a.user_id,
         CASE WHEN regexp_matches(fc.coupon_code, '^[0-9]{10}') OR upper(fc.coupon_code) LIKE 'BTL%' THEN 'btl'
              WHEN a.referred_by IS NOT NULL THEN 'ref' ELSE 'org' END AS aqu_channel
  FROM acc a LEFT JOIN fc ON a.user_id = fc.user_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, ch.aqu_channel
FROM cohort_members m LEFT JOIN ch ON m.user_id = ch.user_id
"""
