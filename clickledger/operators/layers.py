"""Activity by product and referrer from a stored batch view and a view of newer messages.

The batch view is counted once.  Newer activities may replace rows that it counted, so they are served
as corrections: one more for the group of the new row, one less for that of the row it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger import schemas

GROUP = ["product_id", "referrer"]
ROWS = [*schemas.ACTIVITY_KEY, "referrer", "action_code", "partition", "offset"]


def referrer_view(rows: DataFrame) -> DataFrame:
    """Activities and action-2 activities by product and exact referrer."""
    return rows.groupBy(*GROUP).agg(F.count("*").alias("activities"), F.count_if(F.col("action_code") == 2).alias("action2"))


def serve(view: DataFrame, batch_rows: DataFrame, speed_rows: DataFrame) -> DataFrame:
    """The view with newer rows merged in; ``speed_activities`` counts those.

    Both tables of rows hold one row per product and millisecond, with its position.  Where both have one,
    the higher offset, then partition, stays.  Only keys that the newer rows touch are looked up.
    """
    old = batch_rows.select(*ROWS).alias("b")
    new = speed_rows.select(*ROWS).alias("s")
    both = new.join(old, [F.col(f"s.{c}") == F.col(f"b.{c}") for c in schemas.ACTIVITY_KEY], "left")
    place = lambda t: F.struct(f"{t}.offset", f"{t}.partition")
    known = F.col("b.product_id").isNotNull()
    change = lambda t, n, speed: F.struct(F.col(f"{t}.referrer").alias("referrer"), F.lit(n).cast("long").alias("activities"), (
        F.when(F.col(f"{t}.action_code") == 2, n).otherwise(0)).cast("long").alias("action2"), F.lit(speed).cast("long").alias("speed_activities"))
    changes = F.when(known, F.array(change("s", 1, 1), change("b", -1, 0))).otherwise(F.array(change("s", 1, 1)))
    corrections = both.where(~known | (place("s") > place("b"))).select(F.col("s.product_id").alias("product_id"), F.inline(changes))
    served = view.withColumn("speed_activities", F.lit(0).cast("long")).unionByName(corrections)
    return served.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("activities", "action2", "speed_activities")]).where("activities > 0")
