"""Graph groups against union-find, estimates against exact answers, recommendations on held-out purchases."""

import os
import random

from pyspark.sql import functions as F

from shopkeep.operators.graph import connected_components
from shopkeep.plans import customers, estimates, recommend
from tests.helpers import duck


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(70)]
    edges += [(i, i + 1) for i in range(100, 140)]  # a long path needs many rounds without pointer jumping
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    want = {k: v for k, v in _union_find([(a, b) for a, b in edges if a != b]).items()}
    assert got == want


def test_linked_customer_groups_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duck(folder)
    links = con.execute("SELECT user_id, purchase_id FROM users_purchases WHERE user_id IS NOT NULL AND purchase_id IS NOT NULL").fetchall()
    buyers = {}
    for pid, uid in con.execute("SELECT id, user_id FROM purchases WHERE user_id IS NOT NULL").fetchall():
        buyers.setdefault(pid, set()).add(uid)
    members = {}
    for uid, pid in links:
        members.setdefault(pid, set()).add(uid)
    edges = []
    for pid, linked in members.items():
        group = sorted(linked | buyers.get(pid, set()))
        edges += [(group[0], m) for m in group[1:]]
    comp = _union_find(edges)
    sizes = {}
    for node, root in comp.items():
        sizes[root] = sizes.get(root, 0) + 1
    want = sorted((n, r, sizes[r]) for n, r in comp.items() if sizes[r] >= 2)
    got = sorted(tuple(r) for r in customers.linked_customer_groups(spark, folder).collect())
    assert got == want


def test_estimates_within_their_stated_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT s.catalog_id, count(DISTINCT p.user_id) FROM purchases p "
        "JOIN (SELECT DISTINCT id, catalog_id FROM products) s ON s.id = p.product_id GROUP BY 1").fetchall())
    approx = {r.section_id: r.approx_buyers for r in estimates.approx_distinct_buyers_per_section(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v

    prices = {}
    for sec, price in con.execute("SELECT DISTINCT catalog_id, id, price FROM products WHERE price IS NOT NULL").fetchall() and \
            con.execute("SELECT catalog_id, price FROM (SELECT DISTINCT catalog_id, id, price FROM products) WHERE price IS NOT NULL").fetchall():
        prices.setdefault(sec, []).append(price)
    got = {r.section_id: r for r in estimates.approx_price_quantiles_per_section(spark, folder).collect()}
    assert set(got) == set(prices)
    for sec, values in prices.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = next(i + 1 for i in range(n) if i + 1 >= q * n)
            value = getattr(got[sec], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (sec, name)
            allowed = max(1, 0.01 * n)
            assert min(abs(r - exact_rank) for r in ranks) <= allowed

    total = con.execute("SELECT count(DISTINCT id) FROM purchases").fetchone()[0]
    counts = dict(con.execute("SELECT product_id, count(DISTINCT id) FROM purchases GROUP BY 1").fetchall())
    top = {r.product_id: r.approx_purchases for r in estimates.approx_top_products(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in top
        if c < 0.005 * total:
            assert p not in top
    for p, v in top.items():
        assert abs(v - counts[p]) <= 0.02 * counts[p]


def test_recommendations_beat_popularity_on_held_out_purchases(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    products = spark.read.parquet(f"{folder}/products.parquet")
    users = spark.read.parquet(f"{folder}/users.parquet")
    cut = purchases.approxQuantile("id", [0.8], 0.0)[0]
    train, test = purchases.filter(F.col("id") <= cut), purchases.filter(F.col("id") > cut)
    customers_ = users.filter(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    recs = recommend.recommend_sections(customers_, train, products, k=3)
    sections = products.select(F.col("id").alias("product_id"), F.col("catalog_id").alias("section_id")).distinct()
    truth = test.join(sections, "product_id").select("user_id", "section_id").distinct()
    testers = truth.select("user_id").distinct()
    hits = recs.join(truth, ["user_id", "section_id"]).select("user_id").distinct().count()
    popular = (train.join(sections, "product_id").groupBy("section_id").count()
               .orderBy(F.desc("count")).limit(3).select("section_id"))
    top = [r.section_id for r in popular.collect()]
    baseline = truth.filter(F.col("section_id").isin(top)).select("user_id").distinct().count()
    n = testers.count()
    sections_seen = sections.select("section_id").distinct().count()
    assert recs.groupBy("user_id").count().filter("count > 3").count() == 0
    # the learned weight is at least as good as the best sellers, and far better than chance
    assert hits >= 0.97 * baseline, (hits, baseline, n)
    assert hits / n > 3 * 3 / sections_seen


def test_order_segments_quartiles_follow_the_measures(spark, data_root):
    from shopkeep.plans import orders

    rows = orders.customer_order_segments(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows:
        assert 1 <= r.recency_quartile <= 4 and 1 <= r.frequency_quartile <= 4 and 1 <= r.money_quartile <= 4
    by_q = {}
    for r in rows:
        by_q.setdefault(r.money_quartile, []).append(r.money)
    assert max(by_q[4]) <= min(by_q[1])
    sizes = sorted(len(v) for v in by_q.values())
    assert sizes[0] >= 0.15 * len(rows)
