"""Attribution, certainty of a lift, audiences and the discount plan, on activities made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.operators import analytics, audience, discounts, journeys, sessions

DAY = 86_400_000
START = 1_772_409_600_000


def table(spark, rows):
    """(time_stamp, product_id, user_id, referrer, product discount, cart discount, action_code) as an activity table."""
    return spark.createDataFrame([(t, p, u, r, 10, d, c, a, 40) for t, p, u, r, d, c, a in rows], schemas.ACTIVITY_STORE)


def plain_attribution(rows):
    """Removal effects by following the chain step by step until nothing is left on the way."""
    paths, by_user = [], defaultdict(list)
    for r in sorted(rows):
        by_user[r[2]].append(r)
    for own in by_user.values():
        path = []
        for r in own:
            path.append(r[3])
            if r[6] == 2:
                paths.append((path, "converted"))
                path = []
        if path:
            paths.append((path, "lost"))
    steps = Counter(s for path, end in paths for s in zip(["start", *path], [*path, end]))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def converts(removed=object()):
        at, done = {"start": 1.0}, 0.0
        while sum(at.values()) > 1e-13:
            after = defaultdict(float)
            for (a, b), n in steps.items():
                if a in at and b not in ("lost", removed):
                    after[b] += at[a] * n / leaving[a]
            done += after.pop("converted", 0.0)
            at = after
        return done
    whole = converts()
    effect = {r: 1 - converts(r) / whole for r in {x[3] for x in rows}}
    total = sum(end == "converted" for _, end in paths)
    return {r: (sum(x[3] == r and x[6] == 2 for x in rows), e, total * e / sum(effect.values())) for r, e in effect.items()}


def test_credit_of_referrers_equals_following_the_chain(spark):
    rng = random.Random(4)
    rows = [(START + rng.randrange(5 * DAY), 1000 + i, rng.choice([1, 1, *range(2, 40)]), rng.choice(["a", "b", "B", None, "site"]), 0, 0,
             rng.choice([0, 0, 1, 2])) for i in range(500)]
    want = plain_attribution(rows)
    got = {r["referrer"]: tuple(r)[1:] for r in journeys.referrer_attribution(table(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for r, values in want.items():
        assert got[r] == pytest.approx(values, abs=1e-9)
    lost = journeys.referrer_attribution(table(spark, [r[:6] + (0,) for r in rows[:20]])).collect()
    assert {(r["last_touch"], r["removal_effect"], r["credit"]) for r in lost} == {(0, None, 0.0)}


def test_range_of_a_lift_equals_redraws_of_the_shoppers(spark):
    rng, draw = random.Random(5), np.random.default_rng(5)
    habit = {u: rng.choice([0.1, 0.5]) for u in range(150)}
    rows = [(START + i, 1000, u, "r", d, 0, 2 if rng.random() < habit[u] + d / 50 else 0)
            for i, (u, d) in enumerate((rng.choice([0, *range(150)]), rng.choice([0, 10])) for _ in range(900))]
    rows += [(START + i, 1001, i, "r", 10 * (i % 2), 0, 2 * (i % 2)) for i in range(10)] + [(START, 1002, 1, "r", 0, 0, 2)]
    got = {r["product_id"]: tuple(r)[1:] for r in analytics.promo_lift_certainty(table(spark, rows)).collect()}
    assert got[1001] == (1.0, 1.0, 1.0) and got[1002] == (None, None, None)
    counts = np.zeros((150, 4))
    for _, p, u, _, d, _, a in rows:
        if p == 1000:
            counts[u] += [d > 0, d > 0 and a == 2, d == 0, d == 0 and a == 2]
    sums = draw.multinomial(150, np.full(150, 1 / 150), 20_000) @ counts
    low, high = np.percentile(sums[:, 1] / sums[:, 0] - sums[:, 3] / sums[:, 2], [2.5, 97.5])
    assert got[1000][1:] == pytest.approx((low, high), abs=0.1 * (high - low))


def test_audiences_are_exact_for_few_shoppers(spark):
    rng = random.Random(6)
    rows = [(START + rng.randrange(4) * DAY + i, 1000 + i % 7, rng.randrange(60), rng.choice(["a", "b", "c", None]), 0, 0, 0) for i in range(300)]
    seen = defaultdict(set)
    for t, _, u, r, *_ in rows:
        seen[(t - START) // DAY, r].add(u)
    want = {(day, r): (len(s), len(s & set().union(*[x for (d, q), x in seen.items() if q == r and d < day])),
                       len(s & set().union(*[x for (d, q), x in seen.items() if q != r and d == day]))) for (day, r), s in seen.items()}
    found = audience.referrer_audience(audience.daily_shoppers(table(spark, rows))).collect()
    first = min(r["activity_date"] for r in found)
    assert {((r["activity_date"] - first).days, r["referrer"]): (r["shoppers"], r["returning"], r["shared"]) for r in found} == want


def planted(rng, days):
    """A discount of 10 triples the rate of products below 1050 and does nothing for the others; 20 never pays."""
    rows = []
    for i in range(50_000):
        p, d = 1000 + rng.randrange(100), rng.choice([0, 10, 20])
        rate = 0.1 if d == 0 or p >= 1050 else 0.3
        rows.append((START + rng.choice(days) * DAY + i, p, i, "r", d, 0, 2 if rng.random() < rate else 0))
    return rows


def test_plan_finds_the_discounts_that_pay(spark):
    rng = random.Random(7)
    past = table(spark, planted(rng, range(7))).cache()
    plan = discounts.promo_discount_plan(past, budget=1.0).collect()
    chosen = {r["product_id"]: r["product_discount_pct"] for r in plan}
    assert len(chosen) == 100
    assert sum(chosen[p] == (10 if p < 1050 else 0) for p in chosen) >= 90
    # On later days the plan earns more than giving every discount equally often, as before.
    earned, n, before = 0.0, 0, 0.0
    later = planted(rng, range(7, 14))
    for _, p, _, _, d, _, a in later:
        margin = 10 * (40 - d) / 100 * (a == 2)
        before += margin / len(later)
        if d == chosen[p]:
            earned, n = earned + margin, n + 1
    assert earned / n > 1.2 * before
    none = discounts.promo_discount_plan(past, budget=0.0).collect()
    assert {r["product_discount_pct"] for r in none} == {0}
    tight = discounts.promo_discount_plan(past, budget=0.03).collect()
    sales = sum(r["activities"] * 10 * r["expected_rate"] for r in tight)
    assert 0 < sum(r["activities"] * 10 * r["expected_rate"] * r["product_discount_pct"] / 100 for r in tight) <= 0.03 * sales
    assert discounts.promo_discount_plan(table(spark, [])).count() == 0


def test_products_of_a_large_session_are_paired_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(journeys, "SQUARE", 7)
    rng = random.Random(3)
    # Made-up visits: one long session with most products, short ones, single products, repeats.
    rows = [(START + p * 1000, p, 1, "a", 0, 0, 0) for p in range(1, 41)]
    rows += [(START + u * DAY + i, rng.randrange(1, 45), u, None, 0, 0, 0) for u in range(2, 30) for i in range(rng.randrange(1, 6))]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    sessions = defaultdict(set)
    for r in rows:
        sessions[r[2]].add(r[1])
    together = Counter((p, q) for s in sessions.values() for p in s for q in s if p != q)
    alone = Counter(p for s in sessions.values() for p in s)
    want = {}
    for p in alone:
        others = sorted((q for x, q in together if x == p), key=lambda q: (-together[p, q], q))[:5]
        want |= {(p, i): (q, together[p, q], together[p, q] * len(sessions) / (alone[p] * alone[q])) for i, q in enumerate(others, 1)}
    got = {(r.product_id, r["rank"]): (r.other_product_id, r.together, r.lift) for r in journeys.products_used_together(table(spark, rows)).collect()}
    assert got == {k: (q, n, pytest.approx(lift)) for k, (q, n, lift) in want.items()}
    assert journeys.products_used_together(table(spark, rows).limit(0)).count() == 0

    used = spark.createDataFrame([(1, START, p) for p in range(40)], "user_id long, session_start long, product_id long")
    pairs = journeys.session_pairs(used, ["user_id", "session_start"], tasks=8)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 40 * 39 // 2 and max(per_task) < sum(per_task) / 2


def test_sessions_over_several_hours(spark):
    rng = random.Random(8)
    # Made-up events: quiet and busy shoppers, equal rows, events without a shopper or a time, which are left out.
    rows = [(u, START + rng.randrange(12 * u * 3_600_000), rng.choice([None, 1, 2, 3])) for u in range(1, 9) for _ in range(60)]
    events = spark.createDataFrame([*rows, *rows[:9], (None, START, 1), (3, None, 1)], "user_id long, time_stamp long, product_id long")
    own = defaultdict(list)
    for u, t, p in [*rows, *rows[:9]]:
        own[u].append((t, p))
    want = []
    for u, seen in own.items():
        runs = []
        for t, p in sorted(seen, key=lambda x: x[0]):
            if not runs or t - runs[-1][-1][0] >= sessions.DEFAULT_GAP_MS:
                runs.append([])
            runs[-1].append((t, p))
        want += [(u, r[0][0], r[-1][0], len(r), len({p for _, p in r})) for r in runs]
    for bucket in (600_000, sessions.DEFAULT_BUCKET_MS, DAY):
        assert sorted(tuple(r) for r in sessions.sessionize(events, bucket_ms=bucket).collect()) == sorted(want)


def test_events_are_dealt_once_to_find_their_sessions(spark):
    events = spark.range(100).selectExpr("id % 7 AS user_id", "id * 1000 AS time_stamp", "id AS product_id", "'text' || id AS referrer")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sessions.assign_sessions(events)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    # The events, their buckets' times, the buckets of each shopper, and the buckets that go on from the one before.
    assert plan.count("Exchange hashpartitioning") == 4
