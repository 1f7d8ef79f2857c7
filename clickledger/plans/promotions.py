"""Pricing and promotion of shopper actions; publishing and exporting activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions.encode import activity_json
from clickledger.operators import analytics, quality
from clickledger.operators import promotions as promo
from clickledger.operators.lines import read_export_files
from clickledger.plans.ingest import load_lines
from clickledger.session import work_dir
from clickledger.sinks import files, topic
from clickledger.sources import tables
from clickledger.sql import activity_json as activity_json_sql

MAIN = schemas.MAIN_TOPIC


def _actions(spark, folder):
    return tables.read_table(spark, folder, "shopper_actions")


def _catalog(spark, folder):
    return tables.read_table(spark, folder, "product_catalog")


def price_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Retail price of every catalog product from its seed by the capped tier rule."""
    return promo.price_catalog(_catalog(spark, folder))


def product_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Promotional product discount per product by the id tier rule."""
    return promo.product_discount(_catalog(spark, folder))


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Margin per product by the id tier rule."""
    return promo.product_margin(_catalog(spark, folder))


def cart_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Cart discount per action from the product and the coupon flag."""
    return promo.cart_discount(_actions(spark, folder))


def action_override(spark: SparkSession, folder: str) -> DataFrame:
    """Action code after the forced-purchase rule, and whether it was forced."""
    return promo.action_override(_actions(spark, folder))


def price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper action with its catalog price; a missing product fails the job."""
    return promo.price_lookup(_actions(spark, folder), _catalog(spark, folder)).select(
        "seq", "product_id", "retail_price")


def promo_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The full priced activity of each action and whether it was promoted."""
    return promo.promo_assignment(_actions(spark, folder), _catalog(spark, folder))


def click_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The shopper action log without repeated rows."""
    return promo.click_dedup(_actions(spark, folder))


def catalog_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Products of shopper actions missing from the catalog (empty lets enrichment run)."""
    return promo.missing_products(_actions(spark, folder), _catalog(spark, folder))


def shopper_action_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the action log: repeats, nulls, odd referrers, late rows."""
    return quality.shopper_action_quality(_actions(spark, folder))


def activity_messages(promoted: DataFrame, topic_name: str = MAIN) -> DataFrame:
    """One unkeyed JSON message per priced activity."""
    fields = {n: F.col(schemas.STORE_COLUMN[n]) for n in schemas.WIRE_NAMES}
    return promoted.select("seq", F.lit(topic_name).alias("topic"), F.lit(None).cast("binary").alias("key"),
                           activity_json(fields).alias("value"))


def activity_stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Price, promote and encode every distinct action, publish it, read the topic back.

    Offline the topic is a folder of Parquet message files; with a broker,
    ``sinks.topic.kafka_publish`` sends the same rows with ``acks=all``.
    """
    named = _actions(spark, folder).select("product_id").distinct()
    if missing := sorted(r.product_id for r in named.join(_catalog(spark, folder), "product_id", "left_anti").collect()):
        raise ValueError(f"products missing from the catalog: {missing}")
    messages = activity_messages(promo.promo_assignment(_actions(spark, folder), _catalog(spark, folder)))
    out = work_dir(spark, "topic")
    topic.file_publish(messages, out)
    return spark.read.parquet(out).select("seq", "topic", "key", "value")


def activity_file_export(spark: SparkSession, folder: str, target: str | None = None, returned: bool = True) -> DataFrame | None:
    """Append priced activities as JSON lines to an export folder; return this run's lines.

    The lines of the run are materialised once (with their seq) and the text
    files are written from that copy, so the returned rows are the written ones.
    ``target`` is the export folder that runs add to; without one, the run has its own.
    Callers that read the folder itself pass False as ``returned``: the lines then go straight to the text files.
    """
    messages = activity_messages(promo.promo_assignment(_actions(spark, folder), _catalog(spark, folder)))
    root = work_dir(spark, "export")
    if not returned:
        files.append_text(messages.select("value"), target or f"{root}/lines")
        return None
    staged = f"{root}/_run"
    messages.select("seq", F.col("value").alias("line")).write.parquet(staged)
    written = spark.read.parquet(staged)
    files.append_text(written.select("line"), target or f"{root}/lines")
    return written


def export_folder_reload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export priced activities twice to one folder of text files and load that folder into an activity table.

    Both runs add their lines; the keyed table holds each activity once.  ``target`` holds the
    folder ``lines`` and the table, so that later exports and loads add to them.
    """
    root = target or work_dir(spark, "reload")
    for _ in range(2):
        activity_file_export(spark, folder, f"{root}/lines", returned=False)
    return load_lines(read_export_files(spark, f"{root}/lines"), root)


def referrer_mix_by_promo(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per promotion group and referrer."""
    return analytics.referrer_mix_by_promo(promo.promo_assignment(_actions(spark, folder), _catalog(spark, folder)))


# SQL statements (DuckDB) of what the jobs above return, used to check them.

PRICE_CAP_SQL = ("CASE WHEN product_id % 5 > 0 THEN 100 WHEN product_id % 3 > 0 THEN 50 "
                 "WHEN product_id % 2 > 0 THEN 20 ELSE 10 END")
PRODUCT_DISCOUNT_RULE_SQL = ("CASE WHEN product_id % 7 = 0 THEN 25 WHEN product_id % 5 = 0 THEN 20 "
                             "WHEN product_id % 3 = 0 THEN 10 ELSE 0 END")
MARGIN_RULE_SQL = ("CASE WHEN product_id % 2 = 0 THEN 30 WHEN product_id % 5 = 0 THEN 25 "
                   "WHEN product_id % 3 = 0 THEN 15 ELSE 10 END")
CART_RULE_SQL = "CASE WHEN product_id % 5 = 0 THEN 10 WHEN coalesce(has_coupon, false) THEN 5 ELSE 0 END"

PRICE_CATALOG_SQL = f"""
SELECT product_id, CAST(1 + price_seed % ({PRICE_CAP_SQL}) AS INTEGER) AS retail_price FROM product_catalog"""

PRODUCT_DISCOUNT_SQL = f"""
SELECT product_id, CAST({PRODUCT_DISCOUNT_RULE_SQL} AS INTEGER) AS product_discount_pct FROM product_catalog"""

PRODUCT_MARGIN_SQL = f"""
SELECT product_id, CAST({MARGIN_RULE_SQL} AS INTEGER) AS margin_pct FROM product_catalog"""

CLICK_DEDUP_SQL = "SELECT DISTINCT * FROM shopper_actions"

CART_DISCOUNT_SQL = f"""
SELECT seq, CAST({CART_RULE_SQL} AS INTEGER) AS cart_discount_pct FROM (SELECT DISTINCT * FROM shopper_actions)"""

PROMOTED_SQL = f"""
WITH actions AS (SELECT DISTINCT * FROM shopper_actions),
priced AS (
    SELECT a.*, CAST(1 + c.price_seed % ({PRICE_CAP_SQL.replace('product_id', 'a.product_id')}) AS INTEGER) AS retail_price,
           a.seq % 2 > 0 AS is_promo
    FROM actions a JOIN product_catalog c USING (product_id)
),
rated AS (
    SELECT *, CASE WHEN is_promo THEN seen_referrer ELSE 'site' END AS referrer,
           CAST(CASE WHEN is_promo THEN {PRODUCT_DISCOUNT_RULE_SQL} ELSE 0 END AS INTEGER) AS product_discount_pct,
           CAST(CASE WHEN is_promo THEN {CART_RULE_SQL} ELSE 0 END AS INTEGER) AS cart_discount_pct,
           CAST({MARGIN_RULE_SQL} AS INTEGER) AS margin_pct
    FROM priced
),
promoted AS (
    SELECT seq, time_stamp, product_id, user_id, referrer, retail_price, product_discount_pct, cart_discount_pct,
           CAST(CASE WHEN product_discount_pct + cart_discount_pct > 25 THEN 2 ELSE seen_action END AS INTEGER) AS action_code,
           margin_pct, is_promo
    FROM rated
)
"""

PROMO_ASSIGNMENT_SQL = PROMOTED_SQL + "SELECT * FROM promoted"

ACTION_OVERRIDE_SQL = PROMOTED_SQL + """
SELECT seq, action_code, product_discount_pct + cart_discount_pct > 25 AS forced FROM promoted"""

PRICE_LOOKUP_SQL = f"""
SELECT a.seq, a.product_id, CAST(1 + c.price_seed % ({PRICE_CAP_SQL.replace('product_id', 'a.product_id')}) AS INTEGER) AS retail_price
FROM shopper_actions a JOIN product_catalog c USING (product_id)"""

CATALOG_COVERAGE_CHECK_SQL = """
SELECT product_id, count(DISTINCT seq) AS actions FROM shopper_actions a
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = a.product_id)
GROUP BY product_id"""

REFERRER_MIX_BY_PROMO_SQL = PROMOTED_SQL + """
SELECT is_promo, referrer, count(*) AS activities,
       CAST(sum(CASE WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS action2,
       CAST(sum(CASE WHEN product_discount_pct + cart_discount_pct > 0 THEN 1 ELSE 0 END) AS BIGINT) AS discounted
FROM promoted GROUP BY ALL"""

SHOPPER_ACTION_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM shopper_actions),
p AS (SELECT *, lag(time_stamp) OVER (ORDER BY seq) AS prev FROM d)
SELECT (SELECT count(*) FROM shopper_actions) AS rows,
       count(*) AS distinct_seq,
       (SELECT count(*) FROM shopper_actions) - count(*) AS repeated_rows,
       CAST(sum(CASE WHEN seen_referrer IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_referrer,
       CAST(sum(CASE WHEN has_coupon IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_coupon,
       CAST(sum(CASE WHEN seen_action IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_action,
       CAST(sum(CASE WHEN seen_referrer IS NOT NULL
                      AND seen_referrer NOT IN ('seekora', 'frendio', 'lookvio', 'askberry', 'site') THEN 1 ELSE 0 END) AS BIGINT) AS odd_referrer,
       CAST(sum(CASE WHEN time_stamp < prev THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM p"""

ACTIVITY_STREAM_PUBLISH_SQL = PROMOTED_SQL + f"""
SELECT seq, 'retail.activity' AS topic, CAST(NULL AS BLOB) AS key, {activity_json_sql()} AS value FROM promoted"""

ACTIVITY_FILE_EXPORT_SQL = PROMOTED_SQL + f"""
SELECT seq, {activity_json_sql()} AS line FROM promoted"""
