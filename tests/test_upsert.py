"""Keyed resolution of activities: newest offset wins, independent of batch cuts."""

import json

from clickledger import schemas
from clickledger.operators import upsert
from clickledger.operators.lines import resolve_lines

SCHEMA = ("offset long, partition int, time_stamp long, product_id long, user_id long, referrer string, "
          "retail_price long, product_discount_pct long, cart_discount_pct long, action_code long, margin_pct long")


def _rows(spark, rows):
    # Made-up activity rows: (offset, product, time, user) on partition 0.
    return spark.createDataFrame([(o, 0, ts, p, u, "site", 1, 0, 0, 0, 10) for o, p, ts, u in rows], SCHEMA)


def test_collisions_and_late_rows(spark):
    df = _rows(spark, [(0, 1000, 200, 1), (1, 1000, 200, 2), (2, 1001, 200, 3), (3, 1000, 100, 4)])
    got = {(r.product_id, r.time_stamp, r.user_id) for r in upsert.resolve_activities(df).collect()}
    assert got == {(1000, 200, 2), (1000, 100, 4), (1001, 200, 3)}


def test_batch_cuts_and_replays_change_nothing(spark):
    base = [(0, 1000, 200, 1), (1, 1000, 200, 2), (2, 1001, 200, 3), (3, 1000, 100, 4)]
    whole = upsert.resolve_activities(_rows(spark, base))
    # Resolve per batch, then across batches, with the second batch replayed.
    b1 = upsert.resolve_latest(_rows(spark, base[:2]), schemas.ACTIVITY_KEY, ["offset", "partition"])
    b2 = upsert.resolve_latest(_rows(spark, base[2:]), schemas.ACTIVITY_KEY, ["offset", "partition"])
    cut = upsert.resolve_activities(b1.unionByName(b2).unionByName(b2))
    assert sorted(whole.collect()) == sorted(cut.collect())


def test_merge_into_store(spark):
    store = _rows(spark, [(0, 1000, 200, 9), (0, 1002, 50, 8)]).select(*schemas.STORE_COLUMNS)
    new = upsert.resolve_activities(_rows(spark, [(5, 1000, 200, 2), (6, 1003, 1, 3)]))
    merged = upsert.merge_into_store(store, new)
    got = {(r.product_id, r.time_stamp, r.user_id) for r in merged.collect()}
    assert got == {(1000, 200, 2), (1002, 50, 8), (1003, 1, 3)}
    again = upsert.merge_into_store(merged, new)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_lines_of_one_key_keep_the_latest_file_then_the_greatest_text(spark):
    # Made-up export lines: repeats, a null referrer, keys whose lines differ within and across files, a broken line.
    def line(product, user, referrer="site"):
        return json.dumps({"timeStamp": 5, "productId": product, "userId": user, "referrer": referrer, "retailPrice": 1,
                           "productDiscountPct": 0, "cartDiscountPct": 0, "actionCode": 1, "marginPct": 10})
    rows = [("a", line(1, 7, None)), ("b", line(1, 7, None)), ("a", line(1, 7, None)),
            ("a", line(2, 9)), ("b", line(2, 8)), ("b", line(2, 7)),
            ("a", line(3, 1)), ("b", line(3, 1, None)), ("a", line(4, 1)), ("a", "{broken")]
    lines = spark.createDataFrame(rows, schemas.ACTIVITY_LINES)
    got = resolve_lines(lines)
    assert sorted((r.product_id, r.user_id, r.referrer) for r in got.collect()) == [
        (1, 7, None), (2, 8, "site"), (3, 1, None), (4, 1, "site")]
    assert got.columns == schemas.STORE_COLUMNS
    assert resolve_lines(lines.limit(0)).count() == 0
    # Paths and texts are sorted for keys with differing lines only.
    ordered = got._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)[1]
    assert "LeftSemi" in ordered
