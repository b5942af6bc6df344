"""Connected components against a brute-force union-find on small built rows."""

from __future__ import annotations

from starloom.operators.graph import bipartite_components, connected_components
from starloom.plans import quality


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("L", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_match_union_find(spark):
    # A chain 1-x-2-y-3, a pair 10-z, a node sharing two numbers, and a repeated edge.
    edges = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (10, "z"), (20, "p"), (20, "q"), (21, "q"), (1, "x")]
    df = spark.createDataFrame(edges, "id long, num string")
    got = {r["id"]: r["component"] for r in bipartite_components(df, "id", "num").collect()}
    assert got == _union_find(edges)


def test_long_chain_folds_up(spark):
    edges = [(i, i + 1) for i in range(1000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(1001), 0)


def test_components_ignore_empty_null_and_self_links(spark):
    odd = spark.createDataFrame([(5, 5), (None, 1), (2, None)], "a long, b long")
    assert connected_components(odd, "a", "b").count() == 0
    assert connected_components(odd.limit(0), "a", "b").count() == 0


def test_identity_components_cover_every_linked_id(spark, odd_dir):
    out = quality.customer_identity_components(spark, odd_dir)
    rows = out.collect()
    ids = [r["cst_id"] for r in rows]
    assert len(ids) == len(set(ids))
    raw = spark.read.parquet(f"{odd_dir}/crm_cust_info.parquet").where("cst_id IS NOT NULL AND cst_key IS NOT NULL")
    edges = [(r[0], r[1].strip().upper()) for r in raw.select("cst_id", "cst_key").collect()]
    expected = _union_find(edges)
    assert {r["cst_id"]: r["component"] for r in rows} == expected
    for r in rows:
        members = [i for i, c in expected.items() if c == r["component"]]
        assert r["ids"] == len(members)
        assert r["numbers"] == len({n for i, n in edges if i in members})
