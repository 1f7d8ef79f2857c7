"""Choosing each product's discounts from what past ones achieved.

A product has seen few activities under most discounts.  Its rate of action 2 under a discount is
therefore drawn towards the rate of all products under that discount, the more so the fewer activities
it has and the less products differ.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import stored

OFFER = ["product_discount_pct", "cart_discount_pct"]
PRICES_OF_BUDGET = [0.0] + [2.0 ** k for k in range(-10, 11)]


def offer_rates(a: DataFrame) -> DataFrame:
    """Per pair of discounts: activities, their rate of action 2, and ``weight``, the activities this rate counts for.

    The weight follows from how much products differ beyond chance (a beta-binomial fit by moments).
    """
    per = a.groupBy(*OFFER, "product_id").agg(F.count("*").alias("n"), F.count_if(F.col("action_code") == 2).alias("k"))
    o = per.groupBy(*OFFER).agg(F.sum("n").alias("seen"), F.sum("k").alias("acted"), F.count("*").alias("products"),
                                F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"), F.sum(F.col("k").cast("double") * F.col("k") / F.col("n")).alias("kk"))
    rate = (F.col("acted") + 0.5) / (F.col("seen") + 1)
    chance = rate * (1 - rate)
    between = (F.col("kk") - F.col("acted") * F.col("acted") / F.col("seen") - (F.col("products") - 1) * chance) / (F.col("seen") - F.col("nn") / F.col("seen"))
    weight = F.when((F.col("products") > 1) & (between > chance / 1e4), chance / between - 1).otherwise(1e4)
    return o.select(*OFFER, "seen", rate.alias("rate"), F.greatest(weight, F.lit(1.0)).alias("weight"))


def promo_discount_plan(a: DataFrame, budget: float = 0.1, least_seen: int = 30) -> DataFrame:
    """Per product: the pair of discounts with the most expected margin, at a total cost within the budget.

    ``budget`` is the largest share of the expected sales at full price that all discounts together may cost.
    Pairs with fewer than ``least_seen`` activities over all products are not offered; no discount
    always is.  ``expected_margin`` is the margin an activity should earn under the plan, after the discount;
    ``past_margin`` is what the product's activities earned on average.  Ties go to the smaller discount.
    """
    rates = offer_rates(a).where((F.col("seen") >= least_seen) | (F.col(OFFER[0]) + F.col(OFFER[1]) == 0))
    offers = [tuple(r) for r in rates.collect()]  # a shop has few different pairs of discounts
    if not any(o[0] == o[1] == 0 for o in offers):
        offers.append((0, 0, 0, 0.5, 1.0))
    pair = F.struct(*OFFER)
    total = F.col(OFFER[0]) + F.col(OFFER[1])
    acted = F.when(F.col("action_code") == 2, F.col("retail_price") * (F.col("margin_pct") - total) / 100).otherwise(0.0)
    per = a.groupBy("product_id", pair.alias("offer")).agg(
        F.count("*").alias("n"), F.count_if(F.col("action_code") == 2).alias("k"), F.sum("retail_price").cast("double").alias("price"),
        F.sum("margin_pct").cast("double").alias("margin"), F.sum(acted).alias("earned"))
    product = per.groupBy("product_id").agg(
        F.sum("n").alias("activities"), (F.sum("price") / F.sum("n")).alias("price"), (F.sum("margin") / F.sum("n")).alias("margin"),
        (F.sum("earned") / F.sum("n")).alias("past_margin"), F.map_from_entries(F.collect_list(F.struct("offer", F.struct("n", "k")))).alias("own"))

    def option(p: int, c: int, _: int, rate: float, weight: float):
        own = F.try_element_at("own", F.struct(F.lit(p).cast("long").alias(OFFER[0]), F.lit(c).cast("long").alias(OFFER[1])))
        expected = (F.coalesce(own["k"], F.lit(0)) + rate * weight) / (F.coalesce(own["n"], F.lit(0)) + weight)
        sales = F.col("price") * expected
        return F.struct((sales * (F.col("margin") - (p + c)) / 100).alias("expected_margin"), F.lit(-(p + c)).alias("less"), F.lit(p).cast("long").alias(OFFER[0]),
                        F.lit(c).cast("long").alias(OFFER[1]), expected.alias("expected_rate"), (sales * ((p + c) / 100 - budget)).alias("over"))
    choices = stored(product.withColumn("options", F.array(*[option(*o) for o in offers])).drop("own"), "discount-options")
    # Discounts cost more the higher the price put on going over the budget; the lowest price that keeps to it is taken.
    best = lambda price: F.array_max(F.transform("options", lambda o: F.struct((o["expected_margin"] - F.lit(price) * o["over"]).alias("worth"),
                                                                              o["less"].alias("less"), o.alias("option"))))["option"]
    prices = PRICES_OF_BUDGET
    for _ in range(2):  # first by factors of two, then finely between the last price that goes over and the first that does not
        over = choices.select(*[F.sum(F.col("activities") * best(x)["over"]).alias(str(i)) for i, x in enumerate(prices)]).first()
        at = next((i for i, total_over in enumerate(over) if total_over is None or total_over <= 1e-9), len(prices) - 1)
        price, prices = prices[at], np.linspace(prices[max(at - 1, 0)], prices[at], 21).tolist()
    return choices.withColumn("best", best(price)).select(
        "product_id", *[f"best.{c}" for c in (*OFFER, "expected_rate", "expected_margin")], "past_margin", "activities")
