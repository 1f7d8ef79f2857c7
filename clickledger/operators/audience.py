"""Referrers' shoppers from small daily summaries.

A theta sketch holds a sample of shoppers by hash.  Sketches can be united and intersected, so the daily
ones answer who is new, returns or also comes another way, without a look at the activities again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.times import utc_date_of_millis

LG_ENTRIES = 14  # up to 16,384 shoppers are exact; beyond, errors are about 0.8%


def daily_shoppers(a: DataFrame) -> DataFrame:
    """``activity_date, referrer, sketch``: one mergeable summary of the shoppers of each UTC date and exact referrer."""
    return a.groupBy(utc_date_of_millis(F.col("time_stamp")).alias("activity_date"), "referrer").agg(
        F.theta_sketch_agg("user_id", LG_ENTRIES).alias("sketch"))


def referrer_audience(daily: DataFrame) -> DataFrame:
    """From daily summaries: each referrer's shoppers, those seen on an earlier date, and those with another referrer that day.

    Estimates; neither part exceeds the whole.
    """
    union = lambda over: F.theta_union_agg("sketch", LG_ENTRIES).over(over)
    dates = Window.partitionBy("referrer").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, -1)
    day = Window.partitionBy("activity_date").orderBy("referrer")
    with_others = (daily.withColumn("_earlier", union(dates)).withColumn("_above", union(day.rowsBetween(Window.unboundedPreceding, -1)))
                   .withColumn("_below", union(day.rowsBetween(1, Window.unboundedFollowing))))
    size = lambda s: F.coalesce(F.theta_sketch_estimate(s), F.lit(0)).cast("bigint")
    others = F.when(F.col("_above").isNull(), F.col("_below")).when(F.col("_below").isNull(), F.col("_above")).otherwise(
        F.theta_union("_above", "_below", LG_ENTRIES))
    shared = lambda s: F.least(F.when(s.isNull(), 0).otherwise(size(F.theta_intersection("sketch", s))), F.col("shoppers"))
    return with_others.withColumn("shoppers", size("sketch")).select(
        "activity_date", "referrer", "shoppers", shared(F.col("_earlier")).alias("returning"), shared(others).alias("shared"))
