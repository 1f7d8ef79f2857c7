"""What shoppers do over time: credit of referrers, time until action 2, products used together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.sessions import DEFAULT_GAP_MS, assign_sessions
from clickledger.session import stored

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
ORDER = ["time_stamp", "product_id"]
SQUARE = 500
PAIRS_PER_TASK = 1_000_000


def path_steps(a: DataFrame) -> DataFrame:
    """``source, referrer, steps``: how often each referrer follows another on shoppers' paths.

    A path ends with its action-2 row.  ``source`` is null for a path's first row, else a struct with the
    referrer before.  Days of a shopper are ordered apart and linked by their last rows, so that a very
    active shopper does not load one task.
    """
    row = F.struct(*ORDER, "referrer", "action_code")
    rows = a.select("user_id", *ORDER, "referrer", "action_code", F.floor(F.col("time_stamp") / DAY_MS).alias("_day"), row.alias("_row"))
    before = F.lag("_row").over(Window.partitionBy("user_id", "_day").orderBy(*ORDER))
    last = rows.groupBy("user_id", "_day").agg(F.max("_row").alias("_last"))
    earlier = last.select("user_id", "_day", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day")).alias("_earlier"))
    linked = rows.withColumn("_before", before).join(earlier, ["user_id", "_day"])
    previous = F.coalesce("_before", "_earlier")
    source = F.when(previous.isNotNull() & (previous["action_code"] != 2), F.struct(previous["referrer"].alias("referrer")))
    return linked.select(source.alias("source"), "referrer").groupBy("source", "referrer").agg(F.count("*").alias("steps"))


def referrer_attribution(a: DataFrame) -> DataFrame:
    """Per referrer: ``last_touch, removal_effect, credit`` for the action-2 activities at the end of shoppers' paths.

    The paths' steps form a Markov chain.  A referrer's removal effect is the share of conversions that are lost if
    every step into it leads nowhere.  The chain's steps between referrers are solved on the driver, so
    different referrers must number in the thousands at most.
    """
    spark = a.sparkSession
    ends = F.max(F.struct(*ORDER, "referrer", "action_code"))
    lost = (a.groupBy("user_id").agg(ends.alias("last")).where("last.action_code <> 2").groupBy("last.referrer").agg(F.count("*").alias("lost")))
    out = {r["referrer"]: (r["n"], r["converted"]) for r in a.groupBy("referrer").agg(
        F.count("*").alias("n"), F.count_if(F.col("action_code") == 2).alias("converted")).collect()}
    gone = {r["referrer"]: r["lost"] for r in lost.collect()}
    names = {referrer: i for i, referrer in enumerate(out)}
    steps, start = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in path_steps(a).collect():
        if r["source"] is None:
            start[names[r["referrer"]]] += r["steps"]
        else:
            steps[names[r["source"]["referrer"]], names[r["referrer"]]] += r["steps"]
    converted = np.array([c for _, c in out.values()], float)
    schema = "referrer string, last_touch long, removal_effect double, credit double"
    if not converted.sum():
        return spark.createDataFrame([(r, 0, None, 0.0) for r in names], schema)
    leaving = steps.sum(axis=1) + converted + np.array([gone.get(r, 0) for r in names], float)
    visits = np.linalg.inv(np.eye(len(names)) - steps / leaving[:, None])
    chance = visits @ (converted / leaving)
    first = start / start.sum()
    # A path that converts and meets a referrer reaches it first and then converts from there.
    effect = (first @ visits) / np.diag(visits) * chance / (first @ chance)
    credit = converted.sum() * effect / effect.sum()
    return spark.createDataFrame([(r, out[r][1], float(effect[i]), float(credit[i])) for r, i in names.items()], schema)


def time_to_action2(a: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of shoppers still without action 2, by hours since their first activity.

    Shoppers without action 2 count as observed until the last activity of all.  Those whose first activity had a
    discount are a group of their own.
    """
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    shoppers = a.groupBy("user_id").agg(
        F.min(F.struct(*ORDER, (F.col("product_discount_pct") + F.col("cart_discount_pct") > 0).alias("discounted"))).alias("first"),
        F.min(F.when(F.col("action_code") == 2, F.col("time_stamp"))).alias("acted"))
    end = a.agg(F.max("time_stamp")).first()[0]
    hours = F.expr(f"(until - since) div {HOUR_MS}").cast("bigint")
    seen = shoppers.select(F.col("first.discounted").alias("discounted_first"), F.col("acted").isNotNull().alias("event"),
                           F.coalesce(exact("acted"), F.lit(end).cast("decimal(38,0)")).alias("until"), exact("first.time_stamp").alias("since"))
    by_hour = seen.groupBy("discounted_first", hours.alias("elapsed_hours")).agg(F.count("*").alias("n"), F.count_if("event").alias("events"))
    # One row per group and hour: the windows grow with the time covered, not with the shoppers.
    hour = Window.partitionBy("discounted_first").orderBy("elapsed_hours")
    at_risk = F.sum("n").over(hour.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (by_hour.withColumn("at_risk", at_risk).where("events > 0").withColumn("survival", survival)
            .select("discounted_first", "elapsed_hours", "at_risk", "events", "survival"))


def session_pairs(used: DataFrame, session: list[str], tasks: int, k: int = 5) -> DataFrame:
    """``product_id, other_product_id, limit`` once for each session with both, the smaller id first.

    ``limit`` is the session's product number ``k + 1`` by id, null if it has fewer.

    ``used`` has each product of a session once.  Pairs grow with the square of a session's products, so those of
    a large session are cut into squares of about ``SQUARE`` by ``SQUARE`` products, which are dealt to ``tasks`` tasks.
    """
    whole = Window.partitionBy(*session).orderBy("product_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (used.withColumn("_size", F.count("*").over(whole)).withColumn("limit", F.nth_value("product_id", k + 1).over(whole))
              .where("_size > 1").withColumn("_parts", F.ceil(F.col("_size") / SQUARE)))
    own = F.pmod(F.xxhash64("product_id"), F.col("_parts"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))
    square = [*session, "_row", "_column"]
    one = shared.select(*session, "product_id", "limit", own.alias("_row"), each.alias("_column")).repartition(tasks, *square)
    other = shared.select(*session, F.col("product_id").alias("other_product_id"), each.alias("_row"), own.alias("_column")).repartition(tasks, *square)
    return one.join(other, square).where("product_id < other_product_id").select("product_id", "other_product_id", "limit")


def products_used_together(a: DataFrame, k: int = 5, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """For each product, the ``k`` others that share the most sessions with it, with support, confidence and lift."""
    session = ["user_id", "session_start"]
    used = stored(assign_sessions(a.select("user_id", "time_stamp", "product_id"), gap_ms).select(*session, "product_id").distinct(), "used-products")
    sizes = used.groupBy(*session).agg(F.count("*").alias("size"))
    sessions, meetings = sizes.agg(F.count("*"), F.sum(F.expr("size * (size - 1) div 2"))).first()
    alone = used.groupBy("product_id").agg(F.count("*").alias("sessions"))
    # Pairs shrink so much when packed that Spark would give one task far too many of them; their number sets the tasks.
    tasks = 1 + (meetings or 0) // PAIRS_PER_TASK
    pairs = (session_pairs(used, session, tasks, k).repartition(tasks, "product_id", "other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("together"), F.max("limit").alias("limit")))
    either = F.stack(F.lit(2), *[F.col(c) for c in ("product_id", "other_product_id", "other_product_id", "product_id")])
    # Two products that met once: if the other lies beyond the limit, k products of that session come before it.
    both = (pairs.select(either.alias("product_id", "other_product_id"), "together", "limit")
            .where("together > 1 or limit is null or other_product_id <= limit").drop("limit"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("together"), "other_product_id"))
    top = both.withColumn("rank", rank).where(F.col("rank") <= k)
    others = alone.select(F.col("product_id").alias("other_product_id"), F.col("sessions").alias("_others"))
    return top.join(alone, "product_id").join(others, "other_product_id").select(
        "product_id", "rank", "other_product_id", "together", (F.col("together") / sessions).alias("support"),
        (F.col("together") / F.col("sessions")).alias("confidence"),
        # Both products enter alike, so that a pair has one lift from either side.
        (F.col("together") * F.lit(float(sessions)) / (F.col("sessions") * F.col("_others"))).alias("lift"))
