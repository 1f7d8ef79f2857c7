"""Cheap estimates at scale: distinct shoppers, heavy hitters, quantiles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from clickledger.session import checkpoint_dir


def approx_distinct_users_per_product(a: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct shoppers per product.

    Sketches merge map-side, so a hot product costs one small sketch per task.
    """
    return a.groupBy("product_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_top_products(a: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all activities, with their share.

    Per-product counts come from one partial aggregation and are checkpointed
    (one row per product).  The grand total is then a single number summed from
    them, so the activity table is read once and the shares are exact.
    """

    checkpoint_dir(a.sparkSession)
    counts = a.groupBy("product_id").agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("product_id", F.lit(0.0).alias("est_share")).limit(0)
    return (counts.select("product_id", (F.col("n") / F.lit(float(total))).alias("est_share"))
            .where(F.col("est_share") >= min_share))


def approx_price_quantiles(a: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna estimates of retail price quantiles (rank error about 1/accuracy)."""
    est = a.agg(F.percentile_approx("retail_price", list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("retail_price"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("retail_price").cast("bigint"))


def stratified_sample(a: DataFrame, stratum: str, fractions: dict | None = None,
                      default_fraction: float = 0.01, seed: int = 17,
                      row_key: list[str] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    The draw is a hash of the row key and the seed, so a rerun returns the same
    rows however the data is partitioned.  ``fractions`` maps stratum values to
    probabilities; other strata (null included) use ``default_fraction``.
    """
    row_key = row_key or ["product_id", "time_stamp"]
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key]), F.lit(1 << 53))
         / F.lit(float(1 << 53)))
    p = F.lit(default_fraction)
    for value, frac in (fractions or {}).items():
        p = F.when(F.col(stratum) == value, F.lit(frac)).otherwise(p)
    return a.where(u < p)
