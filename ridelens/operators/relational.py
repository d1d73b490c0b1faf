"""Relational building blocks shared by the feature operators.

An *enricher* takes a cohort (any DataFrame with a user key) and returns it
with feature columns attached: every cohort row and column is kept, repeated
rows included, and feature columns of users without a match take a stated
default. Features are computed as one row per user first and attached with a
single left join, so the join never multiplies cohort rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelens.functions import rules
from ridelens.functions.times import DEFAULT_TZ, in_date_window, local_date


def enrich(cohort: DataFrame, features: DataFrame, key: str = "user_id",
           feature_key: str = "user_id", defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Left-join one-row-per-user ``features`` onto ``cohort`` by ``key``.

    ``defaults`` fills the no-match value of the named feature columns only.
    A null key matches nothing. A feature column whose name already exists in
    the cohort raises ``ValueError`` instead of silently renaming.
    """
    defaults = dict(defaults or {})
    feature_cols = [c for c in features.columns if c != feature_key]
    clash = [c for c in feature_cols if c in cohort.columns]
    if clash:
        raise ValueError(f"cohort already has column(s) {clash}")
    f = features.withColumnRenamed(feature_key, "__feature_key")
    joined = cohort.join(f, cohort[key] == f["__feature_key"], "left").drop("__feature_key")
    if defaults:
        joined = joined.select(
            *[F.col(c) for c in cohort.columns],
            *[(F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c))
              for c in feature_cols],
        )
    return joined


def cohort_keys(cohort: DataFrame, key: str = "user_id") -> DataFrame:
    """Distinct non-null keys of a cohort, named ``user_id``."""
    return cohort.select(F.col(key).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def feature_scope(cohort: DataFrame, key: str = "user_id", within: DataFrame | None = None) -> DataFrame:
    """Users an enricher computes features for: ``within``'s ``user_id`` values when
    given, else the cohort's own keys.

    Restricting the sources to these keys first means a small cohort never
    shuffles the whole of a large table. When chaining enrichers, pass the
    original cohort (or its keys) as ``within``: each step then plans its
    features once, instead of re-planning every previous step for its keys.
    """
    return cohort_keys(cohort, key) if within is None else cohort_keys(within, "user_id")


def restrict_to_cohort(table: DataFrame, cohort: DataFrame, key: str = "user_id",
                       table_key: str = "user_id", spread: str | None = None, salts: int = 16) -> DataFrame:
    """Rows of ``table`` whose key appears in ``cohort`` (a left semi join).

    A cohort listing a user several times does not repeat rows. Spark plans a
    broadcast semi join when the cohort's keys are small and a shuffled one
    otherwise. ``spread`` names a column of ``table`` with many values: by its
    hash, a shuffled join deals the rows of each key to ``salts`` tasks, so one
    user with a tenth of all rows does not hold up the job.
    """
    keys = cohort.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    if spread is None:
        return table.join(keys, table[table_key] == keys["__k"], "left_semi")
    keys = keys.select("__k", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("__salt"))
    salt = F.pmod(F.xxhash64(table[spread]), F.lit(salts)).cast("int")
    return table.join(keys, (table[table_key] == keys["__k"]) & (salt == keys["__salt"]), "left_semi")


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables whose rows equal in the key are whole copies.

    Because copies are identical, a row-level ``distinct`` is the same as
    keeping one row per key, and it plans a hash aggregate on the row with
    map-side de-duplication; keeping "any" row per key would need a
    sort-based aggregate as soon as a string column is carried along. The
    shuffle hashes whole rows, so a hot user or route does not concentrate
    rows in one task.
    """
    return df.distinct()


def unique_bookings(bookings: DataFrame, assume_unique: bool = False) -> DataFrame:
    """Each ``booking_id`` once; skipped when the table is already de-duplicated."""
    return bookings if assume_unique else unique_rows(bookings, "booking_id")


def valid_rides(bookings: DataFrame, retail_only: bool = False, assume_unique: bool = False) -> DataFrame:
    """Bookings that count as rides: live and CONFIRMED or RESCHEDULED.

    Adds ``is_retail``; with ``retail_only`` keeps only retail rides.
    """
    rides = bookings.where(rules.live_filter()).where(rules.is_counted_status())
    if retail_only:
        rides = rides.where(rules.is_retail_type())
    return unique_bookings(rides, assume_unique).withColumn("is_retail", rules.is_retail_type())


def bookings_in_window(bookings: DataFrame, from_date, to_date, tz: str = DEFAULT_TZ,
                       column: str = "created_time", assume_unique: bool = False) -> DataFrame:
    """Bookings whose ``column`` instant falls on a local date in the window, with ``local_date``."""
    rows = bookings.where(in_date_window(column, from_date, to_date, tz))
    return unique_bookings(rows, assume_unique).withColumn("local_date", local_date(column, tz))


def hot_keys(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can qualify, so the result has a proven size
    bound and may be broadcast.
    """
    threshold = df.count() * share
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > F.lit(threshold)).select(key)


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, salts: int = 64,
                   share: float = 0.001, hot: DataFrame | None = None) -> DataFrame:
    """Inner equi-join of ``big`` (many rows per key) and ``small`` (few rows per key)
    that splits hot keys across ``salts`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of the row; the
    matching ``small`` rows are copied once per salt. Other keys join
    unsalted, so only hot keys pay for the copies. The set of hot keys is
    bounded (see :func:`hot_keys`) and broadcast; pass ``hot`` to reuse a set
    computed once, for example across the rounds of an iterative job.
    """
    hot = hot_keys(big, key, share) if hot is None else hot
    hot = F.broadcast(hot.select(key).distinct().withColumn("__hot", F.lit(True)))
    b = big.join(hot, key, "left").withColumn(
        "__salt", F.when(F.col("__hot"), F.pmod(F.xxhash64(*big.columns), F.lit(salts))).otherwise(F.lit(0)))
    s_ = small.join(hot, key, "left").withColumn(
        "__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0)))))
    return b.drop("__hot").join(s_.drop("__hot"), [key, "__salt"]).drop("__salt")


def numbered(df: DataFrame, groups: Sequence[str], key: str, number: str = "number", parts: int = 64) -> DataFrame:
    """Number the rows of each group from 1, in an order that ``key`` (unique in its group) alone decides.

    Each group is dealt to ``parts`` parts by the key's hash. Rows are numbered
    within their part, and go on from the parts before, so a group with a
    third of all rows is shared by many tasks.
    """
    dealt = df.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sizes = dealt.groupBy(*groups, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(*groups).orderBy("__part")) - F.col("__n")
    starts = sizes.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("__part").alias("__p"),
                          before.alias("__before"))
    within = dealt.withColumn(number, F.row_number().over(Window.partitionBy(*groups, "__part").orderBy(key)))
    same = F.col("__part") == F.col("__p")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    return within.join(starts, same).select(*df.columns, (F.col(number) + F.col("__before")).alias(number))


def top_value_struct(count: Column, value: Column) -> Column:
    """Sort key for "highest count, ties to the lowest value, null value last".

    ``max`` over this struct picks the winning (count, value) of a group in a
    hash aggregate, without a sort-based window.
    """
    return F.struct(
        count.alias("n"),
        value.isNotNull().alias("has_value"),
        (-F.coalesce(value, F.lit(0))).alias("neg_value"),
        value.alias("value"),
    )


def most_frequent_per_key(df: DataFrame, key: str, value: str,
                          value_alias: str | None = None, count_alias: str = "n") -> DataFrame:
    """Most frequent ``value`` per ``key`` with its count; null is a value and can win."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    top = counts.groupBy(key).agg(F.max(top_value_struct(F.col("__n"), F.col(value))).alias("__t"))
    return top.select(key, F.col("__t.value").alias(value_alias or value), F.col("__t.n").alias(count_alias))


def extreme_per_key(df: DataFrame, key: str, order: str, value: str, latest: bool = True) -> DataFrame:
    """The ``value`` on the row with the greatest (or least) non-null ``order`` per key.

    Of rows that tie in ``order``, the greatest (or least) value counts.
    """
    rows = df.where(F.col(order).isNotNull())
    pick = F.max_by if latest else F.min_by
    return rows.groupBy(key).agg(pick(F.col(value), F.struct(order, value)).alias(value))


# Reference SQL (DuckDB): counted bookings with the retail flag.
VALID_RIDES_SQL = """
SELECT DISTINCT *, coalesce(booking_type IS NOT NULL AND upper(booking_type) NOT IN
       ('PRE_BOOK_ONLINE_BOOKING', 'PRE_BOOK_ONLINE_BOOKING_V2', 'B2B_JOB_BOOKING'), false) AS is_retail
FROM bookings WHERE is_delete = false AND upper(status) IN ('CONFIRMED', 'RESCHEDULED')
"""

# Reference SQL (DuckDB): bookings created on local dates in March 2024.
BOOKINGS_IN_WINDOW_SQL = """
SELECT * FROM (
  SELECT DISTINCT *, CAST(timezone('Asia/Kolkata', timezone('UTC', epoch_ms(created_time))) AS DATE) AS local_date
  FROM bookings
) WHERE local_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

# Reference SQL (DuckDB): bookings of the winback_q3 cohort's users.
RESTRICT_TO_COHORT_SQL = """
SELECT DISTINCT * FROM bookings
WHERE user_id IN (SELECT user_id FROM cohort_members WHERE cohort_id = 'winback_q3' AND user_id IS NOT NULL)
"""
