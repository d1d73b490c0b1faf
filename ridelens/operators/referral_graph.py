"""Multi-generation referral graph: chains to the original referrer, and downlines.

Each account has at most one parent: the lowest-id account whose current or
old code it signed up with (self-referrals ignored). The parent links form a
forest, possibly with cycles of mutual referrals.

* ``referral_tree`` resolves every account's root and depth by pointer
  jumping: each round, an unresolved account jumps to its pointer's pointer,
  doubling the distance covered, so a chain of depth d resolves in about
  log2(d) rounds. A round that resolves nobody proves that the accounts left
  lead into a cycle.
* ``referral_descendants`` rolls subtree sizes and heights up one depth level
  per round, from the deepest level to the roots. Each account is aggregated
  exactly once, in the round of its depth. Accounts on a cycle reach their
  whole component; they are finished per cycle at the end.

Every round's state is checkpointed to the shared checkpoint folder, so the
plan stays short and a lost executor only re-runs the current round.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelens.checkpoints import cut_lineage
from ridelens.operators.referrals import referee_codes, referrer_codes, unique_accounts
from ridelens.operators.relational import skew_safe_join


def referral_parents(user_accounts: DataFrame, assume_unique: bool = False) -> DataFrame:
    """(user_id, parent_id): the lowest-id referrer of each referred account, self excluded."""
    accounts = unique_accounts(user_accounts, assume_unique)
    edges = skew_safe_join(referee_codes(accounts), referrer_codes(accounts), "code")
    edges = edges.where(F.col("referrer_id") != F.col("referee_id"))
    return edges.groupBy(F.col("referee_id").alias("user_id")).agg(F.min("referrer_id").alias("parent_id"))


def resolve_roots(links: DataFrame) -> DataFrame:
    """Root and distance of every node by pointer jumping.

    ``links`` has one row per node: (user_id, parent_id) with a null parent
    for roots. Returns (user_id, parent_id, root_id, depth); nodes whose
    chain never reaches a root (it enters a cycle) get null root and depth.
    """
    state = links.select(
        "user_id", "parent_id",
        F.col("parent_id").isNull().alias("resolved"),
        F.when(F.col("parent_id").isNull(), F.col("user_id")).alias("root_id"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).cast("long").alias("depth"),
        F.col("parent_id").alias("ptr"),
        F.when(F.col("parent_id").isNotNull(), F.lit(1)).cast("long").alias("dist"),
    )
    state = cut_lineage(state)
    resolved_before = state.where("resolved").count()
    while True:
        pending = state.where(~F.col("resolved"))
        look = state.select(
            F.col("user_id").alias("p_id"), F.col("resolved").alias("p_res"),
            F.col("root_id").alias("p_root"), F.col("depth").alias("p_depth"),
            F.col("ptr").alias("p_ptr"), F.col("dist").alias("p_dist"))
        # Many accounts may point at one popular ancestor: salt those pointers.
        stepped = skew_safe_join(pending.withColumnRenamed("ptr", "p_id"), look, "p_id").select(
            "user_id", "parent_id",
            F.col("p_res").alias("resolved"),
            F.when(F.col("p_res"), F.col("p_root")).alias("root_id"),
            F.when(F.col("p_res"), F.col("dist") + F.col("p_depth")).alias("depth"),
            F.when(~F.col("p_res"), F.col("p_ptr")).alias("ptr"),
            F.when(~F.col("p_res"), F.col("dist") + F.col("p_dist")).alias("dist"),
        )
        state = cut_lineage(state.where("resolved").unionByName(stepped))
        resolved_now = state.where("resolved").count()
        if resolved_now == resolved_before or resolved_now == 0:
            break
        resolved_before = resolved_now
        if state.where(~F.col("resolved")).isEmpty():
            break
    return state.select("user_id", "parent_id", "root_id", F.col("depth").cast("int").alias("depth"))


def _account_links(user_accounts: DataFrame) -> DataFrame:
    nodes = unique_accounts(user_accounts).select("user_id")
    return nodes.join(referral_parents(user_accounts), "user_id", "left")


def referral_tree(user_accounts: DataFrame) -> DataFrame:
    """(user_id, root_id, depth) for every account; null for chains entering a cycle."""
    return resolve_roots(_account_links(user_accounts)).select("user_id", "root_id", "depth")


def _roll_up_levels(forest: DataFrame) -> DataFrame:
    """Per node with children: direct, descendants and generations of its subtree.

    ``forest`` holds (user_id, parent_id, depth) of tree nodes, depth counted
    from each node's root. One round per depth level, deepest first.
    """
    forest = cut_lineage(forest.where(F.col("depth") > 0).select("user_id", "parent_id", "depth"))
    max_depth = forest.agg(F.max("depth")).first()[0]
    spark = forest.sparkSession
    schema = "user_id long, direct long, descendants long, generations int"
    carry = spark.createDataFrame([], schema)
    levels = []
    for d in range(max_depth or 0, 0, -1):
        level = forest.where(F.col("depth") == d).join(carry, "user_id", "left")
        up = level.groupBy(F.col("parent_id").alias("user_id")).agg(
            F.count(F.lit(1)).alias("direct"),
            F.sum(F.lit(1) + F.coalesce("descendants", F.lit(0))).cast("long").alias("descendants"),
            F.max(F.lit(1) + F.coalesce("generations", F.lit(0))).cast("int").alias("generations"),
        )
        up = cut_lineage(up)
        levels.append(up)
        carry = up
    out = spark.createDataFrame([], schema)
    for up in levels:
        out = out.unionByName(up)
    return out


_CYCLE_OUT = StructType([
    StructField("user_id", LongType()), StructField("direct", LongType()),
    StructField("descendants", LongType()), StructField("generations", LongType()),
])


def _cycle_finisher():
    """Build the per-cycle function (a closure, so it ships to Python workers by value)."""

    def _finish_cycle(rows: pd.DataFrame) -> pd.DataFrame:
        """Downline of the accounts on one referral cycle.

        ``rows`` are the cycle's accounts with their parent on the cycle and the
        statistics of the trees hanging off them. Going down from an account
        passes every other account on the cycle, so its downline is the whole
        component; its longest path goes some steps round the cycle, then down
        the highest hanging tree.
        """
        parent = dict(zip(rows.user_id, rows.parent_id))
        child = {p: c for c, p in parent.items()}
        hang_direct = dict(zip(rows.user_id, rows.h_direct))
        hang_size = dict(zip(rows.user_id, rows.h_desc))
        hang_height = dict(zip(rows.user_id, rows.h_gen))
        component = sum(1 + int(hang_size[u]) for u in parent)
        out = []
        for u in parent:
            best, step, v = int(hang_height[u]), 0, u
            while True:
                v = child[v]
                step += 1
                if v == u:
                    break
                best = max(best, step + int(hang_height[v]))
            out.append((u, int(hang_direct[u]) + 1, component - 1, best))
        return pd.DataFrame(out, columns=["user_id", "direct", "descendants", "generations"])

    return _finish_cycle


def referral_descendants(user_accounts: DataFrame) -> DataFrame:
    """(user_id, direct, descendants, generations) for every account with a child."""
    tree = cut_lineage(resolve_roots(_account_links(user_accounts)))
    acyclic = tree.where(F.col("depth").isNotNull())
    stats = _roll_up_levels(acyclic)
    cyclic = tree.where(F.col("depth").isNull() & F.col("parent_id").isNotNull())
    if cyclic.isEmpty():
        return stats
    # Accounts on a cycle: after 2^R >= n jumps every pointer sits on a cycle,
    # and the cycle's accounts are exactly the pointer targets.
    n = cyclic.count()
    ptr = cut_lineage(cyclic.select("user_id", F.col("parent_id").alias("anc")))
    reach = 1
    while reach < n:
        nxt = ptr.select(F.col("user_id").alias("a"), F.col("anc").alias("a2"))
        ptr = cut_lineage(ptr.join(nxt, ptr["anc"] == nxt["a"]).select("user_id", F.col("a2").alias("anc")))
        reach *= 2
    on_cycle = ptr.select(F.col("anc").alias("user_id")).distinct().withColumn("on_cycle", F.lit(True))
    marked = cyclic.join(on_cycle, "user_id", "left")
    hanging_links = marked.select(
        "user_id", F.when(F.col("on_cycle").isNull(), F.col("parent_id")).alias("parent_id"))
    hanging = resolve_roots(hanging_links)
    hang_stats = _roll_up_levels(hanging)
    stats = stats.unionByName(
        hang_stats.join(on_cycle, "user_id", "left_anti"))
    cycle_rows = (marked.where(F.col("on_cycle")).select("user_id", "parent_id")
                  .join(hanging.select("user_id", F.col("root_id").alias("cycle_node")), "user_id")
                  .join(hang_stats, "user_id", "left")
                  .select("user_id", "parent_id",
                          F.coalesce("direct", F.lit(0)).alias("h_direct"),
                          F.coalesce("descendants", F.lit(0)).alias("h_desc"),
                          F.coalesce("generations", F.lit(0)).alias("h_gen")))
    # Label each cycle by its smallest account, found by doubling along the cycle.
    label = cycle_rows.select("user_id", F.col("parent_id").alias("anc"),
                              F.least("user_id", "parent_id").alias("mn"))
    reach = 1
    while reach < n:
        nxt = label.select(F.col("user_id").alias("a"), F.col("anc").alias("a2"), F.col("mn").alias("m2"))
        label = cut_lineage(label.join(nxt, label["anc"] == nxt["a"]).select(
            "user_id", F.col("a2").alias("anc"), F.least("mn", "m2").alias("mn")))
        reach *= 2
    cycles = cycle_rows.join(label.select("user_id", F.col("mn").alias("cycle_id")), "user_id")
    finished = cycles.groupBy("cycle_id").applyInPandas(
        _cycle_finisher(), _CYCLE_OUT)
    return stats.unionByName(finished.select(
        "user_id", "direct", "descendants", F.col("generations").cast("int").alias("generations")))


_WALK = """
WITH RECURSIVE acc AS (SELECT DISTINCT * FROM user_accounts),
codes AS (
  SELECT DISTINCT user_id AS referrer_id, upper(refer_id) AS code FROM acc WHERE refer_id IS NOT NULL AND refer_id <> ''
  UNION
  SELECT DISTINCT user_id, upper(old_refer_id) FROM acc WHERE old_refer_id IS NOT NULL AND old_refer_id <> ''
),
par AS (
  SELECT r.user_id, min(c.referrer_id) AS parent_id FROM acc r JOIN codes c ON upper(r.referred_by) = c.code
  WHERE c.referrer_id <> r.user_id GROUP BY r.user_id
),
nodes AS (SELECT DISTINCT user_id FROM acc),
walk(user_id, cur, steps) AS (
  SELECT user_id, user_id, 0 FROM nodes
  UNION ALL
  SELECT w.user_id, p.parent_id, w.steps + 1 FROM walk w JOIN par p ON p.user_id = w.cur
  WHERE w.steps < (SELECT count(*) FROM nodes)
)"""

# Reference SQL (DuckDB): walk every chain upwards; the root is the first account without a parent.
REFERRAL_TREE_SQL = _WALK + """
SELECT n.user_id, r.cur AS root_id, CAST(r.steps AS INTEGER) AS depth
FROM nodes n LEFT JOIN (SELECT * FROM walk WHERE cur NOT IN (SELECT user_id FROM par)) r ON r.user_id = n.user_id
"""

# Reference SQL (DuckDB): every (ancestor, descendant) pair from the walks, with its shortest distance.
REFERRAL_DESCENDANTS_SQL = _WALK + """,
pairs AS (SELECT cur AS anc, user_id AS d, min(steps) AS s FROM walk WHERE steps >= 1 AND cur <> user_id GROUP BY 1, 2),
kids AS (SELECT parent_id AS anc, count(*) AS direct FROM par GROUP BY 1)
SELECT k.anc AS user_id, k.direct, count(*) AS descendants, CAST(max(p.s) AS INTEGER) AS generations
FROM kids k JOIN pairs p ON p.anc = k.anc GROUP BY k.anc, k.direct
"""
