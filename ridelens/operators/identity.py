"""Identity features: device lists, phone resolution and shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage
from ridelens.functions import rules
from ridelens.functions.phones import whole_number
from ridelens.operators.components import connected_components
from ridelens.operators.referrals import unique_accounts
from ridelens.operators.relational import (
    enrich,
    feature_scope,
    restrict_to_cohort,
    skew_safe_join,
)


def device_list_per_user(user_devices: DataFrame, users: DataFrame | None = None,
                         column: str = "user_devices_user_id") -> DataFrame:
    """Per user, distinct live device ids joined with ',' in order of first registration.

    Ties in first registration order by device id (code-point order). The list
    is exactly the output, so its size is that of the result.
    """
    rows = user_devices.where(rules.live_filter() & F.col("device_id").isNotNull())
    if users is not None:
        rows = restrict_to_cohort(rows, users)
    first_seen = rows.groupBy("user_id", "device_id").agg(F.min("created_time").alias("t"))
    ordered = first_seen.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("t", "device_id"))).alias("d"))
    return ordered.select("user_id", F.array_join(F.col("d.device_id"), ",").alias(column))


def device_list(cohort: DataFrame, user_devices: DataFrame, key: str = "user_id",
        within: DataFrame | None = None) -> DataFrame:
    """Attach ``user_devices_<key>``: the user's live devices, comma-joined."""
    feats = device_list_per_user(user_devices, feature_scope(cohort, key, within), f"user_devices_{key}")
    return enrich(cohort, feats, key)


def live_phone_accounts(user_accounts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """(user_id, phone_number) of live accounts with a phone."""
    return (unique_accounts(user_accounts, assume_unique).where(rules.live_filter())
            .where(F.col("phone_number").isNotNull()).select("user_id", "phone_number"))


def user_id_from_phone(cohort: DataFrame, user_accounts: DataFrame, phone: str = "phone",
                       user_col: str = "user_id") -> DataFrame:
    """Resolve each cohort row's phone text to the live accounts holding that number.

    A number shared by several accounts yields one row per account; no match
    yields one row with a null id. Only text that is a whole number matches.
    """
    if user_col in cohort.columns:
        raise ValueError(f"cohort already has column {user_col!r}; drop it first")
    accounts = live_phone_accounts(user_accounts).select(
        F.col("phone_number").alias("__phone"), F.col("user_id").alias(user_col))
    keyed = cohort.withColumn("__phone", whole_number(phone))
    return keyed.join(accounts, "__phone", "left").drop("__phone")


def shared_phone_users(user_accounts: DataFrame) -> DataFrame:
    """Phone numbers held by at least two live accounts, with the accounts."""
    accounts = live_phone_accounts(user_accounts)
    grouped = accounts.groupBy("phone_number").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("user_id").alias("first_user_id"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
    )
    return grouped.where(F.col("users") >= 2)


def shared_devices(user_devices: DataFrame) -> DataFrame:
    """Devices registered live by at least two accounts, with first sighting."""
    rows = user_devices.where(rules.live_filter() & F.col("device_id").isNotNull())
    per_user = rows.groupBy("device_id", "user_id").agg(F.min("created_time").alias("t"))
    grouped = per_user.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("users"), F.min("t").alias("first_seen"))
    return grouped.where(F.col("users") >= 2)


# Reference SQL (DuckDB): live devices ordered by first registration, then id.
DEVICE_LIST_SQL = """
WITH d AS (
  SELECT user_id, device_id, min(created_time) AS t FROM user_devices
  WHERE is_delete = false AND device_id IS NOT NULL GROUP BY user_id, device_id
), l AS (
  SELECT user_id, string_agg(device_id, ',' ORDER BY t, device_id) AS user_devices_user_id FROM d GROUP BY user_id
)
SELECT m.cohort_id, m.user_id, m.phone, m.segment, l.user_devices_user_id
FROM cohort_members m LEFT JOIN l ON m.user_id = l.user_id
"""

# Reference SQL (DuckDB): cohort phones resolved to live accounts.
USER_ID_FROM_PHONE_SQL = """
WITH a AS (SELECT DISTINCT user_id, phone_number FROM user_accounts WHERE is_delete = false AND phone_number IS NOT NULL),
c AS (
  SELECT cohort_id, phone, segment,
         TRY_CAST(regexp_extract(phone, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS p FROM cohort_members
)
SELECT c.cohort_id, c.phone, c.segment, a.user_id FROM c LEFT JOIN a ON c.p = a.phone_number
"""

# Reference SQL (DuckDB): phones shared by live accounts.
SHARED_PHONE_USERS_SQL = """
WITH a AS (SELECT DISTINCT user_id, phone_number FROM user_accounts WHERE is_delete = false AND phone_number IS NOT NULL)
SELECT phone_number, count(*) AS users, min(user_id) AS first_user_id, list_sort(list(user_id)) AS user_ids
FROM a GROUP BY phone_number HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): devices registered live by several accounts.
SHARED_DEVICES_SQL = """
SELECT device_id, count(DISTINCT user_id) AS users, min(created_time) AS first_seen FROM user_devices
WHERE is_delete = false AND device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
"""


def identity_links(user_accounts: DataFrame, user_devices: DataFrame) -> DataFrame:
    """(user_id, link) pairs: an account's phone number and its live devices.

    Deleted accounts keep their phone; registrations of unknown accounts are
    ignored. Phones and devices live in separate namespaces of ``link``.
    """
    accounts = unique_accounts(user_accounts).select("user_id", "phone_number")
    phones = accounts.where(F.col("phone_number").isNotNull()).select(
        "user_id", F.concat(F.lit("p:"), F.col("phone_number").cast("string")).alias("link"))
    devices = (user_devices.where(rules.live_filter() & F.col("device_id").isNotNull())
               .select("user_id", F.concat(F.lit("d:"), F.col("device_id")).alias("link"))
               .join(accounts.select("user_id"), "user_id", "left_semi"))
    return phones.unionByName(devices).distinct()


def identity_clusters(user_accounts: DataFrame, user_devices: DataFrame) -> DataFrame:
    """Connected groups of accounts sharing a phone number or a live device.

    Each account is tied to the smallest account of each of its phones and
    devices, and the groups these ties form are found in rounds that grow with
    the logarithm of the longest chain. Accounts of a phone shared by very
    many are dealt to several tasks. Returns (user_id, cluster_id,
    cluster_size), cluster_id being the smallest id in the group.
    """
    nodes = unique_accounts(user_accounts).select("user_id")
    links = cut_lineage(identity_links(user_accounts, user_devices))
    smallest = links.groupBy("link").agg(F.min("user_id").alias("smallest"))
    groups = connected_components(skew_safe_join(links, smallest, "link"), "user_id", "smallest")
    labels = cut_lineage(nodes.join(groups, F.col("user_id") == F.col("node"), "left")
                         .select("user_id", F.coalesce("component", "user_id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")


# Reference SQL (DuckDB): reachability over links to each shared identifier's smallest account.
IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE acc AS (SELECT DISTINCT user_id, phone_number FROM user_accounts),
links AS (
  SELECT user_id, 'p:' || CAST(phone_number AS VARCHAR) AS link FROM acc WHERE phone_number IS NOT NULL
  UNION
  SELECT user_id, 'd:' || device_id FROM user_devices
  WHERE is_delete = false AND device_id IS NOT NULL AND user_id IN (SELECT user_id FROM acc)
),
hub AS (SELECT link, min(user_id) AS m FROM links GROUP BY link),
edges AS (
  SELECT l.user_id AS u, h.m AS v FROM links l JOIN hub h ON l.link = h.link
  UNION
  SELECT h.m, l.user_id FROM links l JOIN hub h ON l.link = h.link
),
reach(u, v) AS (SELECT u, v FROM edges UNION SELECT r.u, e.v FROM reach r JOIN edges e ON e.u = r.v),
lab AS (
  SELECT a.user_id, least(a.user_id, coalesce(min(r.v), a.user_id)) AS cluster_id
  FROM (SELECT DISTINCT user_id FROM acc) a LEFT JOIN reach r ON r.u = a.user_id GROUP BY a.user_id
)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""
