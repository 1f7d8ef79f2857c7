"""Published and exported activities, subscriptions and the JSON-lines stream."""

import json

from pyspark.sql import functions as F

from clickledger import fs, schemas
from clickledger.plans import ingest, promotions, streams
from clickledger.session import checkpoint_dir
from compare import duck

WIRE = ["timeStamp", "productId", "userId", "referrer", "retailPrice", "productDiscountPct",
        "cartDiscountPct", "actionCode", "marginPct"]
STORE = ["time_stamp", "product_id", "user_id", "referrer", "retail_price", "product_discount_pct",
         "cart_discount_pct", "action_code", "margin_pct"]


def test_published_values_are_the_promoted_activities(spark, sf001):
    sent = {r.seq: (r.topic, r.key, json.loads(r.value)) for r in promotions.activity_stream_publish(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.sql(promotions.PROMO_ASSIGNMENT_SQL).fetchall()
    cols = [c.lower() for c in con.sql(promotions.PROMO_ASSIGNMENT_SQL).columns]
    assert len(sent) == len(rows)
    for r in rows:
        rec = dict(zip(cols, r))
        topic, key, obj = sent[rec["seq"]]
        assert topic == "retail.activity" and key is None
        assert list(obj) == WIRE
        assert [obj[w] for w in WIRE] == [rec[s] for s in STORE]


def test_exported_lines_keep_null_referrers(spark, sf001):
    from clickledger.plans import layouts
    lines = layouts.jsonl_export(spark, sf001)
    nulls = [json.loads(r.line) for r in lines.collect() if '"referrer":null' in r.line]
    store_nulls = spark.read.parquet(f"{sf001}/activity_store.parquet").where(F.col("referrer").isNull()).count()
    assert len(nulls) == store_nulls and all("referrer" in o for o in nulls)


def test_a_reload_writes_its_lines_once_per_export(spark, tmp_path):
    spark.createDataFrame([(i, 1000 + i, i % 3, 7, "site", i % 2 == 0, 1) for i in range(20)], schemas.TABLES["shopper_actions"]).write.parquet(
        str(tmp_path / "shopper_actions.parquet"))
    spark.range(3).select(F.col("id").alias("product_id"), (F.col("id") * 11).alias("price_seed")).write.parquet(str(tmp_path / "product_catalog.parquet"))
    copies = lambda: {d for d in fs.list_dirs(spark, checkpoint_dir(spark)) if d.startswith("export-")}
    before = copies()
    assert promotions.export_folder_reload(spark, str(tmp_path), str(tmp_path / "out")).count() == 20
    assert copies() == before
    assert spark.read.text(str(tmp_path / "out" / "lines")).count() == 2 * 20


def test_latest_subscription_skips_existing_rows(spark, sf0001):
    assert streams.stream_subscribe(spark, sf0001, start="latest").count() == 0


def test_jsonl_stream_matches_backfill_keys(spark, sf001):
    a = streams.jsonl_stream_ingest(spark, sf001).select("product_id", "time_stamp")
    b = ingest.jsonl_backfill_ingest(spark, sf001).select("product_id", "time_stamp")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_price_lookup_broadcasts_the_checked_catalog(spark, sf001):
    plan = promotions.price_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    """A table written by Spark is a folder of part files; streams must read it too."""
    folder = str(tmp_path / "tables")
    for name in ("activity_messages", "activity_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = streams.stream_subscribe(spark, folder).count()
    want = spark.read.parquet(f"{sf0001}/activity_messages.parquet").where(F.col("topic") == "retail.activity").count()
    assert got == want > 0
    assert streams.jsonl_stream_ingest(spark, folder).count() == ingest.jsonl_backfill_ingest(spark, sf0001).count()
