"""Pricing and promotion rules on hand-picked product ids reaching every branch."""

import pytest
from pyspark.sql import functions as F

from clickledger.functions import rules
from clickledger.operators import promotions as promo

# product: (price cap, product discount, margin, cart without coupon, cart with coupon, forced rule)
TABLE = {
    1000: (50, 20, 30, 10, 10, "always"),
    1001: (100, 25, 10, 0, 5, "with coupon"),
    1002: (100, 10, 30, 0, 5, "never"),
    1003: (100, 0, 10, 0, 5, "never"),
    1005: (20, 20, 25, 10, 10, "always"),
    1011: (100, 10, 15, 0, 5, "never"),
    1020: (10, 20, 30, 10, 10, "always"),
    1050: (10, 25, 30, 10, 10, "always"),
}


def test_rule_table(spark):
    df = spark.createDataFrame([(p,) for p in TABLE], "product_id long")
    pid = F.col("product_id")
    out = df.select(
        "product_id", rules.price_cap(pid).alias("cap"), rules.product_discount(pid).alias("pd"),
        rules.product_margin(pid).alias("m"),
        rules.cart_discount(pid, F.lit(False)).alias("c0"), rules.cart_discount(pid, F.lit(True)).alias("c1"),
        rules.cart_discount(pid, F.lit(None).cast("boolean")).alias("cnull"),
        rules.is_forced(rules.product_discount(pid), rules.cart_discount(pid, F.lit(False))).alias("f0"),
        rules.is_forced(rules.product_discount(pid), rules.cart_discount(pid, F.lit(True))).alias("f1"),
    ).collect()
    for r in out:
        cap, pd, m, c0, c1, forced = TABLE[r.product_id]
        assert (r.cap, r.pd, r.m, r.c0, r.c1, r.cnull) == (cap, pd, m, c0, c1, c0)
        want = {"always": (True, True), "with coupon": (False, True), "never": (False, False)}[forced]
        assert (r.f0, r.f1) == want


def test_price_in_range(spark):
    # Made-up seeds for the hand-picked products.
    df = spark.createDataFrame([(p, s) for p in TABLE for s in (0, 1, 9, 10, 49, 99, 12345)],
                               "product_id long, price_seed long")
    for r in promo.price_catalog(df).join(df, "product_id").select(
            "retail_price", rules.price_cap(F.col("product_id")).alias("cap")).collect():
        assert 1 <= r.retail_price <= r.cap


def test_promotion_groups(spark):
    # Made-up shopper actions: seq 1 and 3 are promoted (seq % 2 > 0), 2 and 4 are not.
    actions = spark.createDataFrame(
        [(1, 5, 1050, 10, " Seekora", True, 0), (2, 6, 1050, 11, "lookvio", True, 1),
         (3, 7, 1003, 12, None, None, None), (4, 8, 1003, 13, "site", False, 1),
         (4, 8, 1003, 13, "site", False, 1)],
        "seq long, time_stamp long, product_id long, user_id long, seen_referrer string, has_coupon boolean, seen_action int")
    catalog = spark.createDataFrame([(1050, 7, "a"), (1003, 3, None)], "product_id long, price_seed long, product_name string")
    out = {r.seq: r for r in promo.promo_assignment(actions, catalog).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].is_promo and out[1].referrer == " Seekora" and out[1].product_discount_pct == 25
    assert out[1].cart_discount_pct == 10 and out[1].action_code == 2
    assert not out[2].is_promo and out[2].referrer == "site" and out[2].product_discount_pct == 0
    assert out[2].action_code == 1 and out[2].margin_pct == 30
    assert out[3].referrer is None and out[3].action_code is None and out[3].cart_discount_pct == 0
    assert out[4].retail_price == 1 + 3 % 100


def test_missing_product_fails(spark):
    # A made-up action naming a product the made-up catalog lacks.
    actions = spark.createDataFrame([(1, 5, 999, 10, "site", True, 0)],
                                    "seq long, time_stamp long, product_id long, user_id long, seen_referrer string, has_coupon boolean, seen_action int")
    catalog = spark.createDataFrame([(1050, 7, "a")], "product_id long, price_seed long, product_name string")
    assert promo.missing_products(actions, catalog).collect()[0].product_id == 999
    with pytest.raises(Exception, match="missing from catalog"):
        promo.price_lookup(actions, catalog).collect()


def test_factor_must_be_positive():
    with pytest.raises(ValueError):
        rules.is_promo(F.lit(1), 0)
