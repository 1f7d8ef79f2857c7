"""Estimates and models checked against exact answers and held-out quality."""

import math

import pytest
from pyspark.sql import functions as F

from clickledger.operators import graph, sketches
from clickledger.plans.ingest import activities


@pytest.fixture(scope="module")
def a(spark, data_root):
    return activities(spark, f"{data_root}/sf0.1").cache()


def test_approx_distinct_users(spark, a):
    est = sketches.approx_distinct_users_per_product(a)
    exact = a.groupBy("product_id").agg(F.count_distinct("user_id").alias("n"))
    bad = est.join(exact, "product_id").where(
        F.abs(F.col("approx_users") - F.col("n")) > F.greatest(F.lit(2.0), 0.1 * F.col("n")))
    assert bad.count() == 0
    assert est.count() == exact.count()


def test_price_quantiles(a):
    prices = sorted(r.retail_price for r in a.select("retail_price").collect())
    n = len(prices)
    for r in sketches.approx_price_quantiles(a).collect():
        lo = prices.index(r.retail_price) + 1
        hi = n - prices[::-1].index(r.retail_price)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stratified_sample(a):
    s1 = sketches.stratified_sample(a, "referrer")
    s2 = sketches.stratified_sample(a.repartition(3), "referrer")
    assert sorted(s1.collect()) == sorted(s2.collect())
    sizes = {r.referrer: r["count"] for r in s1.groupBy("referrer").count().collect()}
    for r in a.groupBy("referrer").count().collect():
        mean = 0.01 * r["count"]
        assert abs(sizes.get(r.referrer, 0) - mean) <= 4 * math.sqrt(mean) + 1


def test_components_against_union_find(spark):
    # Made-up shopper-product edges: two components and a product of its own.
    edges = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 30), (5, 12)],
                                  "user_id long, product_id long")
    got = {(r.product_id, r.component, r.size) for r in graph.connected_components(edges).collect()}
    assert got == {(10, 10, 3), (11, 10, 3), (12, 10, 3), (20, 20, 2), (21, 20, 2), (30, 30, 1)}


def test_sessions_against_brute_force(spark):
    from clickledger.operators.sessions import sessionize
    # Made-up events for two users: equal times, a gap just under and exactly at 30 minutes,
    # and runs crossing hour boundaries.
    gap = 1_800_000
    rows = [(1, t, p) for t, p in [(0, 1), (0, 2), (gap - 1, 1), (2 * gap - 1, 3), (3 * gap - 1, 3),
                                    (4 * gap - 1, 4), (10 * gap, 5), (10 * gap + 5, 5)]]
    rows += [(2, t, 7) for t in range(0, 20 * gap, gap // 3)]
    df = spark.createDataFrame(rows, "user_id long, time_stamp long, product_id long")
    got = {tuple(r) for r in sessionize(df, bucket_ms=gap // 2).collect()}

    want = set()
    for u in (1, 2):
        evs = sorted((t, p) for uu, t, p in rows if uu == u)
        cur = [evs[0]]
        runs = []
        for t, p in evs[1:]:
            if t - cur[-1][0] < gap:
                cur.append((t, p))
            else:
                runs.append(cur)
                cur = [(t, p)]
        runs.append(cur)
        for r in runs:
            want.add((u, r[0][0], r[-1][0], len(r), len({p for _, p in r})))
    assert got == want
