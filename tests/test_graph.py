"""Graph jobs against brute force on small built graphs and on the sf0.01 tables."""

from collections import defaultdict

import duckdb
import pandas as pd

from ridelens.operators import identity, referral_graph
from ridelens.sources.tables import Tables
from tests.builders import frame


def _accounts(spark, parents: dict[int, int | None], extra: list[int] = ()):
    """Accounts whose referral code is 'C<id>' and who signed up with their parent's code."""
    rows = []
    for u in sorted(set(parents) | set(extra) | {p for p in parents.values() if p}):
        p = parents.get(u)
        rows.append(dict(user_id=u, created_time=u, refer_id=f"C{u}", old_refer_id=f"C{u}",
                         referred_by=f"c{p}" if p else None, is_delete=u % 2 == 0))
    return frame(spark, "user_accounts", rows)


def _brute(parents: dict[int, int | None], nodes):
    tree = {}
    for u in nodes:
        seen, x, d = {u}, u, 0
        while parents.get(x) is not None:
            x = parents[x]
            d += 1
            if x in seen:
                x = d = None
                break
            seen.add(x)
        tree[u] = (x, d)
    children = defaultdict(list)
    for c, p in parents.items():
        if p is not None:
            children[p].append(c)

    def longest(u, visited):
        best = 0
        for c in children[u]:
            if c not in visited:
                best = max(best, 1 + longest(c, visited | {c}))
        return best

    desc = {}
    for u in nodes:
        if not children[u]:
            continue
        stack, reach = list(children[u]), set()
        while stack:
            x = stack.pop()
            if x in reach:
                continue
            reach.add(x)
            stack.extend(children[x])
        reach.discard(u)
        desc[u] = (len(children[u]), len(reach), longest(u, {u}))
    return tree, desc


def test_tree_and_descendants_with_chains_and_cycles(spark):
    parents = {2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9,
               # a three-cycle 20 -> 21 -> 22 -> 20 with trees hanging off it
               20: 22, 21: 20, 22: 21, 23: 20, 24: 23, 25: 21,
               # a two-cycle and a self-referral
               30: 31, 31: 30, 40: 40}
    nodes = sorted(set(parents) | {1, 50})
    a = _accounts(spark, parents, [50])
    tree, desc = _brute({k: (None if v == k else v) for k, v in parents.items()}, nodes)
    got_tree = {r.user_id: (r.root_id, r.depth) for r in referral_graph.referral_tree(a).collect()}
    assert got_tree == tree
    got_desc = {r.user_id: (r.direct, r.descendants, r.generations)
                for r in referral_graph.referral_descendants(a).collect()}
    assert got_desc == desc


def test_referral_tree_law_on_tables(spark, sf001):
    t = Tables(spark, sf001)
    tree = referral_graph.referral_tree(t.user_accounts).toPandas()
    parents = referral_graph.referral_parents(t.user_accounts).toPandas()
    m = parents.merge(tree, on="user_id").merge(tree, left_on="parent_id", right_on="user_id", suffixes=("", "_p"))
    ok = m.dropna(subset=["depth"])
    assert (ok["depth"] == ok["depth_p"] + 1).all()
    assert tree["user_id"].is_unique and len(tree) == t.user_accounts.select("user_id").distinct().count()


def test_identity_clusters_match_union_find(spark, sf001):
    t = Tables(spark, sf001)
    got = identity.identity_clusters(t.user_accounts, t.user_devices).toPandas()
    con = duckdb.connect()
    acc = con.execute(f"SELECT DISTINCT user_id, phone_number FROM '{sf001}/user_accounts.parquet'").df()
    dev = con.execute(f"SELECT DISTINCT user_id, device_id FROM '{sf001}/user_devices.parquet' "
                      "WHERE is_delete = false AND device_id IS NOT NULL").df()
    users = set(acc.user_id)
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union_groups(pairs):
        first = {}
        for u, k in pairs:
            if u not in users or pd.isna(k):
                continue
            if k in first:
                a, b = find(u), find(first[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = u

    union_groups(zip(acc.user_id, acc.phone_number))
    union_groups(zip(dev.user_id, dev.device_id))
    members = defaultdict(list)
    for u in users:
        members[find(u)].append(u)
    expect = {u: (min(g), len(g)) for g in members.values() for u in g}
    assert {r.user_id: (r.cluster_id, r.cluster_size) for r in got.itertuples()} == expect


def test_identity_clusters_link_transitively(spark):
    a = frame(spark, "user_accounts", [dict(user_id=u, phone_number=p, created_time=0)
                                       for u, p in [(1, 100), (2, 100), (3, 200), (4, None), (5, 300)]])
    d = frame(spark, "user_devices", [
        dict(user_id=2, device_id="x", created_time=0, is_delete=False),
        dict(user_id=3, device_id="x", created_time=0, is_delete=False),
        dict(user_id=4, device_id="y", created_time=0, is_delete=True),
        dict(user_id=5, device_id="y", created_time=0, is_delete=False),
        dict(user_id=9, device_id="x", created_time=0, is_delete=False),
    ])
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(a, d).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_a_long_chain_of_accounts_is_one_cluster(spark):
    # Each account shares a device with the next; the smallest id comes last.
    chain = [*range(2, 201), 1]
    a = frame(spark, "user_accounts", [{"user_id": u, "is_delete": False} for u in chain])
    d = frame(spark, "user_devices", [{"user_id": u, "device_id": f"d{i}", "is_delete": False}
                                      for i, pair in enumerate(zip(chain, chain[1:])) for u in pair])
    got = identity.identity_clusters(a, d).collect()
    assert len(got) == 200 and {(r.cluster_id, r.cluster_size) for r in got} == {(1, 200)}
