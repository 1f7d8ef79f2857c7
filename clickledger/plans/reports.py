"""Reports over the activity table the topic resolves to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import analytics as an
from clickledger.operators import audience, discounts, journeys, sessions
from clickledger.operators import sketches as sk
from clickledger.plans.ingest import activities
from clickledger.session import stored
from clickledger.sql import with_activity

# Point read of one product's day on the clustered table: product 1085 on
# 2026-03-05 UTC, [1772668800000, 1772755200000) in epoch milliseconds.
SCAN_PRODUCT = 1085
SCAN_FROM_MS = 1772668800000
SCAN_UNTIL_MS = 1772755200000


def activity_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Activities, shoppers and action-2 count per product and exact referrer."""
    return an.activity_by_referrer(activities(spark, folder))


def referrer_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activities and action-2 count per UTC day and referrer."""
    return an.referrer_daily_counts(activities(spark, folder))


def promo_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, action-2 rates of discounted against full-price activities."""
    return an.promo_efficiency(activities(spark, folder))


def promo_margin_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, margin of discounted and full-price action-2 activities and the discounts' cost."""
    return an.promo_margin_impact(activities(spark, folder))


def action_mix_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each action code within each product."""
    return an.action_mix_by_product(activities(spark, folder))


def discount_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Activities, action-2 count and price totals per discount pair."""
    return an.discount_tier_summary(activities(spark, folder))


def forced_action_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Activities whose discounts exceed 25 percent but whose action is not 2."""
    return an.forced_action_audit(activities(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shopper: volume, distinct products, time span, action-2 count."""
    return an.user_activity_summary(activities(spark, folder))


def top_products_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most activities."""
    return an.top_products_by_activity(activities(spark, folder))


def latest_activity_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's newest activity."""
    return an.latest_activity_per_product(activities(spark, folder))


def product_recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's five newest activities, ranked."""
    return an.product_recent_activity(activities(spark, folder))


def product_time_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One product's activities in a time range, newest first."""
    return an.product_time_range_scan(activities(spark, folder), SCAN_PRODUCT, SCAN_FROM_MS, SCAN_UNTIL_MS)


def approx_distinct_users_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of shoppers per product."""
    return sk.approx_distinct_users_per_product(activities(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least one percent of activities, with their share."""
    return sk.approx_top_products(activities(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of retail price."""
    return sk.approx_price_quantiles(activities(spark, folder))


def stratified_activity_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One-percent sample per referrer, reproducible by a keyed hash."""
    return sk.stratified_sample(activities(spark, folder), "referrer")


def promo_lift_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """The same rates and lift per referrer."""
    return an.promo_lift_by_referrer(activities(spark, folder))


def referrer_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Referrer texts differing only in case or white space."""
    return an.referrer_spellings(activities(spark, folder))


def session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per first referrer and the share that include an action-2 activity."""
    return sessions.session_conversion(activities(spark, folder))


def promo_lift_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the lift of action-2 rates by discounts and the range it lies in with 95% certainty."""
    return an.promo_lift_certainty(activities(spark, folder))


def promo_discount_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the discounts that should earn the most margin within the discount budget."""
    return discounts.promo_discount_plan(stored(activities(spark, folder), "activities"))


def referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per referrer, its share of the action-2 activities along shoppers' paths."""
    return journeys.referrer_attribution(stored(activities(spark, folder), "activities"))


def time_to_action2(spark: SparkSession, folder: str) -> DataFrame:
    """Share of shoppers still without action 2, by hours since their first activity."""
    return journeys.time_to_action2(stored(activities(spark, folder), "activities"))


def products_used_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others that share the most sessions with it."""
    return journeys.products_used_together(stored(activities(spark, folder), "activities"))


def referrer_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date and referrer: shoppers, returning ones and those who also came another way, from stored summaries."""
    return audience.referrer_audience(stored(audience.daily_shoppers(activities(spark, folder)), "daily-shoppers"))


# SQL statements (DuckDB) of what the exact reports above return, used to check them.

ACTION2 = "CAST(sum(CASE WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT)"

ACTIVITY_BY_REFERRER_SQL = with_activity(f"""
SELECT product_id, referrer, count(*) AS activities, count(DISTINCT user_id) AS users, {ACTION2} AS action2
FROM activity GROUP BY product_id, referrer""")

REFERRER_DAILY_COUNTS_SQL = with_activity(f"""
SELECT CAST(make_timestamp(time_stamp * 1000) AS DATE) AS activity_date, referrer,
       count(*) AS activities, {ACTION2} AS action2
FROM activity GROUP BY ALL""")

PROMO_MARGIN_IMPACT_SQL = with_activity("""
SELECT product_id, count(*) FILTER (a2 AND cut) AS discounted_action2, count(*) FILTER (a2 AND NOT cut) AS full_price_action2,
       coalesce(CAST(sum(price * margin_pct) FILTER (a2 AND cut) AS DOUBLE) / 100, 0) AS discounted_margin,
       coalesce(CAST(sum(price * margin_pct) FILTER (a2 AND NOT cut) AS DOUBLE) / 100, 0) AS full_price_margin,
       coalesce(CAST(sum(price * pct) FILTER (a2 AND cut) AS DOUBLE) / 100, 0) AS discount_cost
FROM (SELECT product_id, action_code = 2 AS a2, product_discount_pct + cart_discount_pct AS pct, pct > 0 AS cut,
             CAST(retail_price AS HUGEINT) AS price, margin_pct
      FROM activity)
GROUP BY product_id""")

PROMO_EFFICIENCY_SQL = with_activity("""
SELECT product_id, discounted, full_price, discounted_action2, full_price_action2,
       discounted_rate, full_price_rate, discounted_rate - full_price_rate AS lift
FROM (
    SELECT *, CASE WHEN discounted > 0 THEN discounted_action2 / discounted END AS discounted_rate,
              CASE WHEN full_price > 0 THEN full_price_action2 / full_price END AS full_price_rate
    FROM (
        SELECT product_id,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 1 ELSE 0 END) AS BIGINT) AS discounted,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 0 ELSE 1 END) AS BIGINT) AS full_price,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 AND action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS discounted_action2,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 0 WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS full_price_action2
        FROM activity GROUP BY product_id))""")

ACTION_MIX_BY_PRODUCT_SQL = with_activity("""
SELECT product_id, action_code, activities,
       activities / sum(activities) OVER (PARTITION BY product_id) AS share
FROM (SELECT product_id, action_code, count(*) AS activities FROM activity GROUP BY ALL)""")

DISCOUNT_TIER_SUMMARY_SQL = with_activity(f"""
SELECT product_discount_pct, cart_discount_pct, count(*) AS activities, {ACTION2} AS action2,
       CAST(sum(retail_price) AS BIGINT) AS total_retail_price, sum(retail_price) / count(*) AS avg_retail_price
FROM activity GROUP BY ALL""")

FORCED_ACTION_AUDIT_SQL = with_activity("""
SELECT product_id, time_stamp, product_discount_pct, cart_discount_pct, action_code
FROM activity WHERE product_discount_pct + cart_discount_pct > 25 AND action_code IS DISTINCT FROM 2""")

USER_ACTIVITY_SUMMARY_SQL = with_activity(f"""
SELECT user_id, count(*) AS activities, count(DISTINCT product_id) AS products,
       min(time_stamp) AS first_time_stamp, max(time_stamp) AS last_time_stamp, {ACTION2} AS action2
FROM activity GROUP BY user_id""")

TOP_PRODUCTS_BY_ACTIVITY_SQL = with_activity("""
SELECT CAST(row_number() OVER (ORDER BY activities DESC, product_id) AS INTEGER) AS rank, product_id, activities
FROM (SELECT product_id, count(*) AS activities FROM activity GROUP BY product_id)
ORDER BY activities DESC, product_id LIMIT 10""")

LATEST_ACTIVITY_PER_PRODUCT_SQL = with_activity("""
SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY time_stamp DESC) AS r FROM activity)
WHERE r = 1""")

PRODUCT_RECENT_ACTIVITY_SQL = with_activity("""
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY time_stamp DESC) AS INTEGER) AS recency
    FROM activity)
WHERE recency <= 5""")

PRODUCT_TIME_RANGE_SCAN_SQL = with_activity(f"""
SELECT * FROM activity
WHERE product_id = {SCAN_PRODUCT} AND time_stamp >= {SCAN_FROM_MS} AND time_stamp < {SCAN_UNTIL_MS}
ORDER BY time_stamp DESC""")

APPROX_TOP_PRODUCTS_SQL = with_activity("""
SELECT product_id, est_share FROM (
    SELECT product_id, count(*) / sum(count(*)) OVER () AS est_share FROM activity GROUP BY product_id)
WHERE est_share >= 0.01""")

PROMO_LIFT_BY_REFERRER_SQL = with_activity("""
SELECT referrer, discounted, full_price, discounted_action2, full_price_action2,
       discounted_rate, full_price_rate, discounted_rate - full_price_rate AS lift
FROM (
    SELECT *, CASE WHEN discounted > 0 THEN discounted_action2 / discounted END AS discounted_rate,
              CASE WHEN full_price > 0 THEN full_price_action2 / full_price END AS full_price_rate
    FROM (
        SELECT referrer,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 1 ELSE 0 END) AS BIGINT) AS discounted,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 0 ELSE 1 END) AS BIGINT) AS full_price,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 AND action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS discounted_action2,
               CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 0 WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS full_price_action2
        FROM activity GROUP BY referrer))""")

REFERRER_SPELLINGS_SQL = with_activity(r"""
SELECT folded, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS activities,
       arg_max(referrer, (n, referrer)) AS main_spelling
FROM (SELECT lower(regexp_replace(regexp_replace(referrer, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'), '^ | $', '', 'g')) AS folded,
             referrer, count(*) AS n
      FROM activity WHERE referrer IS NOT NULL GROUP BY ALL)
GROUP BY folded HAVING count(*) > 1""")

SESSION_CONVERSION_SQL = with_activity("""
SELECT first_referrer, count(*) AS sessions, CAST(sum(converted) AS BIGINT) AS converted,
       sum(converted) / count(*) AS conversion_rate
FROM (
    SELECT user_id, session,
           arg_min(referrer, (time_stamp, product_id)) AS first_referrer,
           max(CASE WHEN action_code = 2 THEN 1 ELSE 0 END) AS converted
    FROM (
        SELECT *, sum(CASE WHEN prev IS NULL OR time_stamp - prev >= 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY time_stamp ROWS UNBOUNDED PRECEDING) AS session
        FROM (SELECT *, lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp) AS prev FROM activity))
    GROUP BY user_id, session)
GROUP BY first_referrer""")

TIME_TO_ACTION2_SQL = with_activity("""
, firsts AS (SELECT user_id, min(time_stamp) AS since, arg_min(product_discount_pct + cart_discount_pct > 0, (time_stamp, product_id)) AS discounted_first,
                    min(time_stamp) FILTER (action_code = 2) AS acted FROM activity GROUP BY user_id),
hours AS (SELECT discounted_first, acted IS NOT NULL AS event,
                 CAST((coalesce(acted, (SELECT max(time_stamp) FROM activity))::HUGEINT - since) // 3600000 AS BIGINT) AS elapsed_hours FROM firsts),
counts AS (SELECT discounted_first, elapsed_hours, count(*) AS n, count(*) FILTER (event) AS events FROM hours GROUP BY ALL),
risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY discounted_first ORDER BY elapsed_hours DESC) AS BIGINT) AS at_risk FROM counts)
SELECT discounted_first, elapsed_hours, at_risk, events,
       product(1 - events / at_risk) OVER (PARTITION BY discounted_first ORDER BY elapsed_hours) AS survival
FROM risk WHERE events > 0""")

PRODUCTS_USED_TOGETHER_SQL = with_activity("""
, gaps AS (SELECT *, lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp) AS prev FROM activity),
numbered AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_stamp - prev >= 1800000 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY time_stamp ROWS UNBOUNDED PRECEDING) AS session FROM gaps),
used AS (SELECT DISTINCT user_id, session, product_id FROM numbered),
total AS (SELECT count(*) AS sessions FROM (SELECT DISTINCT user_id, session FROM used)),
alone AS (SELECT product_id, count(*) AS sessions FROM used GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
          FROM used a JOIN used b USING (user_id, session) WHERE a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_product_id) AS INTEGER) AS rank FROM pairs)
SELECT r.product_id, r.rank, r.other_product_id, r.together, r.together / t.sessions AS support, r.together / p.sessions AS confidence,
       r.together * t.sessions / (p.sessions * o.sessions) AS lift
FROM ranked r CROSS JOIN total t JOIN alone p ON p.product_id = r.product_id JOIN alone o ON o.product_id = r.other_product_id
WHERE r.rank <= 5""")
