"""Pricing and promotion of shopper actions into priced activities.

A shopper action (seq, time, product, user, seen referrer, coupon flag, seen
action) becomes an activity: the catalog price and margin always apply; a
promoted action keeps its referrer and gets the product and cart discounts, any
other action gets referrer ``site`` and no discounts.  Combined discounts above
25 percent force action code 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions import rules


def click_dedup(actions: DataFrame) -> DataFrame:
    """One row per seq.

    Repeated rows of a seq are identical copies, so a distinct over all columns
    removes them; it plans as a hash aggregation with map-side de-duplication.
    """
    return actions.distinct()


def price_catalog(catalog: DataFrame) -> DataFrame:
    """Retail price of each catalog product from its seed by the capped tier rule."""
    return catalog.select("product_id", rules.retail_price(F.col("product_id"), F.col("price_seed")).alias("retail_price"))


def product_discount(catalog: DataFrame) -> DataFrame:
    """Promotional product discount of each catalog product."""
    return catalog.select("product_id", rules.product_discount(F.col("product_id")).alias("product_discount_pct"))


def product_margin(catalog: DataFrame) -> DataFrame:
    """Margin of each catalog product."""
    return catalog.select("product_id", rules.product_margin(F.col("product_id")).alias("margin_pct"))


def cart_discount(actions: DataFrame) -> DataFrame:
    """Cart discount of each distinct action before promotion assignment."""
    return click_dedup(actions).select(
        "seq", rules.cart_discount(F.col("product_id"), F.col("has_coupon")).alias("cart_discount_pct"))


def missing_products(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products of distinct actions with no catalog row, and how many actions name them."""
    return (click_dedup(actions).select("seq", "product_id")
            .join(catalog.select("product_id"), "product_id", "left_anti")
            .groupBy("product_id").agg(F.count("*").alias("actions")))


def price_lookup(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each action (repeats kept) with its catalog price.

    An action whose product has no catalog row fails the job with an error
    naming the product, also when the price itself is not read: the check is a
    filter, which no plan leaves out.
    """
    prices = price_catalog(catalog).withColumn("_hit", F.lit(True))
    joined = actions.join(prices, "product_id", "left")
    missing = F.raise_error(F.concat(F.lit("product missing from catalog: "), F.col("product_id").cast("string")))
    priced = joined.where(F.when(F.col("_hit").isNull(), missing.cast("boolean")).otherwise(True))
    return priced.withColumn("retail_price", F.col("retail_price").cast("int")).drop("_hit")


def action_override(actions: DataFrame, factor: int = rules.DEFAULT_PROMO_FACTOR) -> DataFrame:
    """Action code after the forced-purchase rule, per distinct action."""
    d = click_dedup(actions)
    promo = rules.is_promo(F.col("seq"), factor)
    pid = F.col("product_id")
    pd_ = F.when(promo, rules.product_discount(pid)).otherwise(F.lit(0))
    cd = F.when(promo, rules.cart_discount(pid, F.col("has_coupon"))).otherwise(F.lit(0))
    forced = rules.is_forced(pd_, cd)
    return d.select("seq", F.when(forced, F.lit(rules.FORCED_ACTION_CODE)).otherwise(F.col("seen_action")).cast("int").alias("action_code"),
                    forced.alias("forced"))


def promo_assignment(actions: DataFrame, catalog: DataFrame,
                     factor: int = rules.DEFAULT_PROMO_FACTOR) -> DataFrame:
    """The full priced activity of each distinct action, and whether it was promoted."""
    priced = price_lookup(click_dedup(actions), catalog)
    pid = F.col("product_id")
    promo = rules.is_promo(F.col("seq"), factor)
    pd_ = F.when(promo, rules.product_discount(pid)).otherwise(F.lit(0))
    cd = F.when(promo, rules.cart_discount(pid, F.col("has_coupon"))).otherwise(F.lit(0))
    staged = priced.select(
        "seq", "time_stamp", "product_id", "user_id",
        F.when(promo, F.col("seen_referrer")).otherwise(F.lit(rules.NON_PROMO_REFERRER)).alias("referrer"),
        "retail_price",
        pd_.cast("int").alias("product_discount_pct"),
        cd.cast("int").alias("cart_discount_pct"),
        "seen_action",
        rules.product_margin(pid).cast("int").alias("margin_pct"),
        promo.alias("is_promo"),
    )
    return staged.select(
        "seq", "time_stamp", "product_id", "user_id", "referrer", "retail_price",
        "product_discount_pct", "cart_discount_pct",
        rules.action_override(F.col("product_discount_pct"), F.col("cart_discount_pct"),
                              F.col("seen_action")).cast("int").alias("action_code"),
        "margin_pct", "is_promo")
