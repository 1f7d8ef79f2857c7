"""Reports over the activity table: activity by referrer, promotion efficiency,
action mix, shopper summaries and point reads of the clustered store.

All of them are hash aggregations with map-side partial aggregation, so a hot
product or shopper is reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions.times import utc_date_of_millis

# White space for folding referrer text: ASCII white space and the no-break spaces.
WHITE_SPACE_RUN = r"[\s\x{00A0}\x{2007}\x{202F}]+"


def _action2():
    """Number of rows with action code 2."""
    return F.sum(F.when(F.col("action_code") == 2, 1).otherwise(0)).cast("bigint")


def activity_by_referrer(a: DataFrame) -> DataFrame:
    """Activities, distinct shoppers and action-2 count per product and exact referrer."""
    return a.groupBy("product_id", "referrer").agg(
        F.count("*").alias("activities"),
        F.count_distinct("user_id").alias("users"),
        _action2().alias("action2"))


def referrer_daily_counts(a: DataFrame) -> DataFrame:
    """Activities and action-2 count per UTC day of the activity time and referrer."""
    day = utc_date_of_millis(F.col("time_stamp"))
    return a.groupBy(day.alias("activity_date"), "referrer").agg(
        F.count("*").alias("activities"), _action2().alias("action2"))


def promo_efficiency(a: DataFrame) -> DataFrame:
    """Per product, action-2 rates of discounted against full-price activities."""
    disc = (F.col("product_discount_pct") + F.col("cart_discount_pct")) > 0
    a2 = F.col("action_code") == 2
    agg = a.groupBy("product_id").agg(
        F.sum(F.when(disc, 1).otherwise(0)).cast("bigint").alias("discounted"),
        F.sum(F.when(~disc, 1).otherwise(0)).cast("bigint").alias("full_price"),
        F.sum(F.when(disc & a2, 1).otherwise(0)).cast("bigint").alias("discounted_action2"),
        F.sum(F.when(~disc & a2, 1).otherwise(0)).cast("bigint").alias("full_price_action2"))
    d_rate = F.when(F.col("discounted") > 0, F.col("discounted_action2") / F.col("discounted"))
    f_rate = F.when(F.col("full_price") > 0, F.col("full_price_action2") / F.col("full_price"))
    return (agg.withColumn("discounted_rate", d_rate.cast("double"))
            .withColumn("full_price_rate", f_rate.cast("double"))
            .withColumn("lift", F.col("discounted_rate") - F.col("full_price_rate")))


def promo_lift_certainty(a: DataFrame, deviations: float = 1.959964) -> DataFrame:
    """Per product: the lift of action-2 rates by discounts, and the range that holds it in 95% of redraws of the shoppers.

    Activities of one shopper are not independent, so each shopper's part in the lift counts as one
    draw.  The range follows from the variance of those parts; all sums are taken in one pass.  It is null
    where the product lacks discounted or full-price activities.
    """
    disc, a2 = (F.col("product_discount_pct") + F.col("cart_discount_pct")) > 0, F.col("action_code") == 2
    of = {"d": F.count_if(disc), "da": F.count_if(disc & a2), "f": F.count_if(~disc), "fa": F.count_if(~disc & a2)}
    per = a.groupBy("product_id", "user_id").agg(*[v.cast("double").alias(k) for k, v in of.items()])
    names = list(of)
    sums = per.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in names],
                                         *[F.sum(F.col(x) * F.col(y)).alias(f"{x}_{y}") for i, x in enumerate(names) for y in names[i:]])
    c = F.col
    rate = {g: c(f"{g}a") / F.nullif(c(g), F.lit(0.0)) for g in "df"}
    square = lambda g: (c(f"{g}a_{g}a") - 2 * rate[g] * c(f"{g}_{g}a") + rate[g] ** 2 * c(f"{g}_{g}")) / c(g) ** 2
    cross = (c("da_fa") - rate["f"] * c("da_f") - rate["d"] * c("d_fa") + rate["d"] * rate["f"] * c("d_f")) / (c("d") * c("f"))
    both = (c("d") > 0) & (c("f") > 0)
    lift = F.when(both, rate["d"] - rate["f"])
    away = F.when(both, deviations * F.sqrt(F.greatest(square("d") + square("f") - 2 * cross, F.lit(0.0))))
    return sums.select("product_id", lift.alias("lift"), away.alias("_away")).select(
        "product_id", "lift", F.when(c("lift").isNotNull(), F.greatest(c("lift") - c("_away"), F.lit(-1.0))).alias("low"),
        F.when(c("lift").isNotNull(), F.least(c("lift") + c("_away"), F.lit(1.0))).alias("high"))


def promo_margin_impact(a: DataFrame) -> DataFrame:
    """Per product, what its action-2 activities earn with and without discounts, and what the discounts cost.

    Margins are taken of the price before discounts.  Amounts are added as exact decimals, so that
    neither their order nor extreme values change a sum.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    discount = F.col("product_discount_pct") + F.col("cart_discount_pct")
    amounts = a.select("product_id", (F.col("action_code") == 2).alias("a2"), (discount > 0).alias("cut"),
                       (exact("retail_price") * exact("margin_pct")).cast("decimal(38,0)").alias("margin"),
                       (exact("retail_price") * discount.cast("decimal(19,0)")).cast("decimal(38,0)").alias("cost"))
    total = lambda amount, rows: F.coalesce(F.sum(F.when(rows, F.col(amount))).cast("double") / 100, F.lit(0.0))
    cut, full = F.col("a2") & F.col("cut"), F.col("a2") & ~F.col("cut")
    return amounts.groupBy("product_id").agg(
        F.count_if(cut).alias("discounted_action2"), F.count_if(full).alias("full_price_action2"),
        total("margin", cut).alias("discounted_margin"), total("margin", full).alias("full_price_margin"),
        total("cost", cut).alias("discount_cost"))


def action_mix_by_product(a: DataFrame) -> DataFrame:
    """Share of each action code within each product's activities."""
    counts = a.groupBy("product_id", "action_code").agg(F.count("*").alias("activities"))
    # A product has a handful of action codes: the window runs over that small table.
    total = F.sum("activities").over(Window.partitionBy("product_id"))
    return counts.select("product_id", "action_code", "activities", (F.col("activities") / total).alias("share"))


def discount_tier_summary(a: DataFrame) -> DataFrame:
    """Activities, action-2 count and price totals per discount pair."""
    return (a.groupBy("product_discount_pct", "cart_discount_pct")
            .agg(F.count("*").alias("activities"), _action2().alias("action2"),
                 F.sum("retail_price").cast("bigint").alias("total_retail_price"))
            .withColumn("avg_retail_price", F.col("total_retail_price") / F.col("activities")))


def forced_action_audit(a: DataFrame, threshold: int = 25) -> DataFrame:
    """Activities whose discounts sum above the threshold but whose action is not 2."""
    return (a.where(((F.col("product_discount_pct") + F.col("cart_discount_pct")) > threshold)
                    & ~F.col("action_code").eqNullSafe(2))
            .select("product_id", "time_stamp", "product_discount_pct", "cart_discount_pct", "action_code"))


def user_activity_summary(a: DataFrame) -> DataFrame:
    """Per shopper: activities, distinct products, first and last time, action-2 count."""
    return a.groupBy("user_id").agg(
        F.count("*").alias("activities"),
        F.count_distinct("product_id").alias("products"),
        F.min("time_stamp").alias("first_time_stamp"),
        F.max("time_stamp").alias("last_time_stamp"),
        _action2().alias("action2"))


def top_products_by_activity(a: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most activities; ties go to the smaller product id.

    Counting is a partial aggregation; the top-k is taken with a global limit,
    which Spark runs as a per-task top-k followed by one small merge.
    """
    counts = a.groupBy("product_id").agg(F.count("*").alias("activities"))
    top = counts.orderBy(F.col("activities").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("activities").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "activities")


def latest_activity_per_product(a: DataFrame) -> DataFrame:
    """Each product's row with the largest time (time is part of the key: no ties)."""
    w = Window.partitionBy("product_id").orderBy(F.col("time_stamp").desc())
    return (a.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*schemas.STORE_COLUMNS))


def product_recent_activity(a: DataFrame, n: int = 5) -> DataFrame:
    """Each product's ``n`` newest rows with recency 1 (newest) to ``n``."""
    w = Window.partitionBy("product_id").orderBy(F.col("time_stamp").desc())
    return (a.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
            .select(*schemas.STORE_COLUMNS, F.col("recency").cast("int")))


def product_time_range_scan(a: DataFrame, product_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """One product's rows with ``start_ms <= time_stamp < end_ms``, newest first.

    On the clustered table the predicates reach the Parquet scan, so row groups
    of other products and times are skipped by their statistics.
    """
    return (a.where((F.col("product_id") == product_id)
                    & (F.col("time_stamp") >= start_ms) & (F.col("time_stamp") < end_ms))
            .orderBy(F.col("time_stamp").desc()))


def referrer_mix_by_promo(promoted: DataFrame) -> DataFrame:
    """Activities per promotion group and exact referrer."""
    disc = (F.col("product_discount_pct") + F.col("cart_discount_pct")) > 0
    return promoted.groupBy("is_promo", "referrer").agg(
        F.count("*").alias("activities"), _action2().alias("action2"),
        F.sum(F.when(disc, 1).otherwise(0)).cast("bigint").alias("discounted"))


def promo_lift_by_referrer(a: DataFrame) -> DataFrame:
    """Promotion efficiency per exact referrer: action-2 rates of discounted
    against full-price activities, and their difference."""
    disc = (F.col("product_discount_pct") + F.col("cart_discount_pct")) > 0
    a2 = F.col("action_code") == 2

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    agg = a.groupBy("referrer").agg(
        count_if(disc).alias("discounted"), count_if(~disc).alias("full_price"),
        count_if(disc & a2).alias("discounted_action2"), count_if(~disc & a2).alias("full_price_action2"))
    d_rate = F.when(F.col("discounted") > 0, F.col("discounted_action2") / F.col("discounted"))
    f_rate = F.when(F.col("full_price") > 0, F.col("full_price_action2") / F.col("full_price"))
    return (agg.withColumn("discounted_rate", d_rate).withColumn("full_price_rate", f_rate)
            .withColumn("lift", F.col("discounted_rate") - F.col("full_price_rate")))


def referrer_spellings(a: DataFrame) -> DataFrame:
    """Referrer texts that differ only in case or white space, grouped by a folded form.

    The folded form is lower case, with every run of white space (no-break
    spaces included) made one space and leading and trailing spaces removed.  One row per folded form with more than one spelling: how many
    spellings and activities it has, and its most frequent spelling.
    """
    spaced = F.regexp_replace(F.col("referrer"), WHITE_SPACE_RUN, " ")
    folded = F.lower(F.regexp_replace(spaced, "^ | $", ""))
    per_spelling = (a.where(F.col("referrer").isNotNull())
                    .groupBy(folded.alias("folded"), "referrer").agg(F.count("*").alias("n")))
    return (per_spelling.groupBy("folded")
            .agg(F.count("*").alias("spellings"), F.sum("n").cast("bigint").alias("activities"),
                 F.max_by("referrer", F.struct("n", "referrer")).alias("main_spelling"))
            .where(F.col("spellings") > 1))
