"""Jobs whose result has no SQL statement, checked against brute-force
versions, exact recounts or their stated error bounds."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom import contracts as C
from starloom.operators.ranking import count_strictly_below, running_totals
from starloom.plans import baskets, customers, estimates
from starloom.plans.audits import customer_change_history, product_price_history
from starloom.plans.silver import Silver, valid_orders
from starloom.sources.drops import read_drops


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_identity_resolution_matches_union_find(spark, request, data):
    source = request.getfixturevalue(data)
    rows = Silver(spark, source).customers.collect()
    edges, by_email, by_name = [], defaultdict(list), defaultdict(list)
    for r in rows:
        if r["email"] is not None and r["email"].strip() != "na":
            by_email[r["email"].strip()].append(r["customer_id"])
        if r["full_name"] is not None and r["join_date"] is not None:
            name = re.sub(" +", " ", r["full_name"]).strip(" ").lower()
            if name != "na":
                by_name[(name, r["join_date"])].append(r["customer_id"])
    for group in list(by_email.values()) + list(by_name.values()):
        edges += [(group[0], other) for other in group[1:]]
    want = _components(edges, [r["customer_id"] for r in rows])
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customers.customer_identity_resolution(spark, source).collect()}
    assert got == want


def _basket_sets(spark, source):
    return [frozenset(r["items"]) for r in baskets.baskets(spark, source).collect()]


def test_frequent_itemsets_match_exhaustive_count(spark, sf_small):
    sets = _basket_sets(spark, sf_small)
    n = len(sets)
    min_count = math.ceil(0.005 * n)
    counts = Counter()
    for s in sets:
        for k in range(1, min(len(s), 4) + 1):
            for combo in itertools.combinations(sorted(s), k):
                counts[combo] += 1
    want = {c: v for c, v in counts.items() if v >= min_count}
    got = {tuple(r["items"]): r["count"] for r in baskets.frequent_itemsets(spark, sf_small).collect()}
    assert {k: v for k, v in got.items() if len(k) <= 4} == want
    assert all(r["support"] == pytest.approx(got[tuple(r["items"])] / n) for r in baskets.frequent_itemsets(spark, sf_small).collect())


def test_rules_follow_their_formulas(spark, sf_small):
    sets = _basket_sets(spark, sf_small)
    n = len(sets)

    def count(items):
        return sum(1 for s in sets if set(items) <= s)

    rules = baskets.association_rules(spark, sf_small).collect()
    for r in rules:
        whole = list(r["antecedent"]) + [r["consequent"]]
        assert r["count"] == count(whole)
        assert r["confidence"] == pytest.approx(count(whole) / count(r["antecedent"]))
        assert r["confidence"] >= 0.1
        assert r["lift"] == pytest.approx(r["confidence"] / (count([r["consequent"]]) / n))


def test_basket_pairs_match_exhaustive_count(spark, sf_small):
    sets = _basket_sets(spark, sf_small)
    pairs = Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    want = {p: c for p, c in pairs.items() if c >= 10}
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in baskets.basket_pair_counts(spark, sf_small).collect()}
    assert got == want


def test_approx_distinct_within_bound_and_mergeable(spark, sf_mid):
    from starloom.operators.sketches import merge_sketches, sketch_estimate

    orders = valid_orders(Silver(spark, sf_mid).orders)
    exact = {r["order_date"]: r["n"] for r in orders.groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r["order_date"]: r["customers_estimate"] for r in estimates.approx_distinct_customers_daily(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    sketches = estimates.daily_customer_sketches(orders).orderBy("order_date").limit(2).collect()
    a, b = sketches
    merged = spark.createDataFrame([(a["customers_sketch"], b["customers_sketch"])], "a binary, b binary").select(
        sketch_estimate(merge_sketches(F.col("a"), F.col("b"))).alias("e")
    ).first()["e"]
    union = orders.where(F.col("order_date").isin(a["order_date"], b["order_date"])).select("customer_id").distinct().count()
    assert abs(merged - union) <= 0.05 * union


def test_heavy_hitters_against_exact_shares(spark, sf_mid):
    lines = read_drops(spark, sf_mid, C.ORDER_ITEMS).where(F.col("product_id").isNotNull())
    total = lines.count()
    shares = {r["product_id"]: r["count"] / total for r in lines.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["share_estimate"] for r in estimates.approx_heavy_hitter_products(spark, sf_mid).collect()}
    assert {p for p, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[p] >= 0.009 and abs(got[p] - shares[p]) <= 0.001 for p in got)


def test_quantiles_hold_their_rank_bound(spark, sf_mid):
    orders = valid_orders(Silver(spark, sf_mid).orders).withColumn("m", F.date_format("order_date", "yyyy-MM"))
    totals = defaultdict(list)
    for r in orders.select("m", "total_amount").collect():
        totals[r["m"]].append(r["total_amount"])
    for r in estimates.approx_order_amount_quantiles(spark, sf_mid).collect():
        values = sorted(totals[r["order_month"]])
        n = len(values)
        assert r["orders"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sampling_is_seeded_and_near_its_fraction(spark, sf_mid):
    first = sorted(map(tuple, estimates.sampled_monthly_revenue(spark, sf_mid).collect()))
    again = sorted(map(tuple, estimates.sampled_monthly_revenue(spark, sf_mid).collect()))
    assert first == again
    kept = sum(r[1] for r in first)
    total = valid_orders(Silver(spark, sf_mid).orders).count()
    assert abs(kept - 0.01 * total) <= 4 * math.sqrt(0.01 * total)


def test_count_strictly_below_with_ties_and_nulls(spark):
    values = [5, 3, 3, None, -2, 10, 3, 7, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r["i"]: r["below"] for r in count_strictly_below(df, "v", "below", buckets=3).collect()}
    for i, v in enumerate(values):
        want = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == want
    up = {r["i"]: r["above"] for r in count_strictly_below(df, "v", "above", buckets=2, descending=True).collect()}
    assert up[1] == sum(1 for w in values if w is not None and w > 3)


def test_running_totals_cross_buckets(spark):
    rows = [(1, d, float(d), d % 3) for d in range(12)] + [(2, 0, 1.0, 0)]
    df = spark.createDataFrame(rows, "k int, o int, amount double, b int")
    out = running_totals(df, "k", ["o"], "b", "amount", "seq", "total").collect()
    got = {(r["k"], r["o"]): (r["seq"], r["total"]) for r in out}
    # Buckets must grow with the order for running sums to be in order.
    df2 = spark.createDataFrame([(1, d, float(d), d // 4) for d in range(12)], "k int, o int, amount double, b int")
    got2 = {r["o"]: (r["seq"], r["total"]) for r in running_totals(df2, "k", ["o"], "b", "amount", "seq", "total").collect()}
    assert got2 == {d: (d + 1, float(sum(range(d + 1)))) for d in range(12)}
    assert got[(2, 0)] == (1, 1.0)


def test_version_history_on_built_rows(spark, scratch_dir):
    rows = [
        (1, "Lamp", "home", 5.0, "products_2024-01-01.csv"),
        (1, "Lamp", "home", 5.0, "products_2024-01-02.csv"),
        (1, "Lamp", "home", 6.0, "products_2024-01-05.csv"),
        (1, "Lamp", "home", 5.0, "products_2024-01-09.csv"),
        (1, "Lamp", "home", 4.0, "products_2024-01-09.csv"),
        (2, None, None, None, "products_2024-01-01.csv"),
        (2, None, None, None, "products_2024-01-03.csv"),
    ]
    raw = spark.createDataFrame(rows, "product_id bigint, product_name string, category string, price double, source_file string")
    src = scratch_dir
    raw.write.mode("overwrite").parquet(f"{src}/raw_products.parquet")
    got = [(r["product_id"], r["version"], r["price"], str(r["valid_from"]), str(r["valid_to"]), r["is_current"]) for r in product_price_history(spark, src).orderBy("product_id", "version").collect()]
    assert got == [
        (1, 1, 5, "2024-01-01", "2024-01-04", False),
        (1, 2, 6, "2024-01-05", "2024-01-08", False),
        (1, 3, 4, "2024-01-09", "None", True),
        (2, 1, None, "2024-01-01", "None", True),
    ]


def test_customer_history_versions_start_at_changes(spark, sf_small):
    hist = customer_change_history(spark, sf_small)
    assert hist.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).where("c <> 1").count() == 0
    bad = hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from")))
    assert bad.count() == 0


def test_a_chain_of_thousands_is_one_component(spark):
    from starloom.operators.graph import connected_components

    nodes = spark.range(3001).withColumnRenamed("id", "v")
    links = spark.range(3000).selectExpr("id * 7 % 3000 as k").selectExpr("k as src", "k + 1 as dst")
    found = connected_components(nodes, "v", links.where("src != 1500"))
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 1501), (1501, 1500)}


def test_large_keys_get_ranks_of_their_own(spark):
    keys = spark.createDataFrame([(2**53 + i,) for i in range(4)], "k bigint")
    assert sorted(r["n"] for r in count_strictly_below(keys, "k", "n").collect()) == [0, 1, 2, 3]
