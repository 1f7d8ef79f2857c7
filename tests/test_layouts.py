"""Written layouts: clustered order inside files, append-only exports, archive reruns."""

import glob
import json

import pyarrow.parquet as pq

from clickledger import schemas
from clickledger.plans import layouts, ledger, promotions
from clickledger.sinks import files
from clickledger.sources import tables


def test_clustered_files(spark, sf001, tmp_path):
    out = str(tmp_path / "clustered")
    files.write_clustered_activities(tables.read_table(spark, sf001, "activity_store"), out, partitions=4)
    seen = set()
    for path in glob.glob(f"{out}/*.parquet"):
        t = pq.read_table(path, columns=["product_id", "time_stamp"]).to_pylist()
        products = [r["product_id"] for r in t]
        blocks = [p for i, p in enumerate(products) if i == 0 or products[i - 1] != p]
        assert len(blocks) == len(set(blocks)), "a product's rows are not contiguous"
        assert not (set(blocks) & seen), "a product spans two files"
        seen |= set(blocks)
        for i in range(1, len(t)):
            if t[i]["product_id"] == t[i - 1]["product_id"]:
                assert t[i]["time_stamp"] < t[i - 1]["time_stamp"]


def test_ledger_layout_order(spark, sf001, tmp_path):
    out = str(tmp_path / "ledger")
    files.write_ordered_ledger(tables.ledger_scan(spark, sf001), out, partitions=2)
    for path in glob.glob(f"{out}/*.parquet"):
        rows = pq.read_table(path).to_pylist()
        keys = [(r["topic"], -r["partition"], -r["from_offset"], -r["until_offset"]) for r in rows]
        topics = [k[0] for i, k in enumerate(keys) if i == 0 or keys[i - 1][0] != k[0]]
        assert len(topics) == len(set(topics))
        for a, b in zip(keys, keys[1:]):
            if a[0] == b[0]:
                assert a[1:] <= b[1:]


def test_export_appends(spark, sf0001, tmp_path):
    lines = promotions.activity_file_export(spark, sf0001)
    out = str(tmp_path / "export")
    files.append_text(lines.select("line"), out)
    files.append_text(lines.select("line"), out)
    written = spark.read.text(out).count()
    assert written == 2 * lines.count()
    for r in lines.limit(50).collect():
        obj = json.loads(r.line)
        assert list(obj) == ["timeStamp", "productId", "userId", "referrer", "retailPrice",
                             "productDiscountPct", "cartDiscountPct", "actionCode", "marginPct"]


def test_exported_files_load_into_one_row_per_activity(spark, sf0001, tmp_path):
    actions = promotions.promo_assignment(spark, sf0001).select(*schemas.STORE_COLUMNS).where("action_code is not null").collect()
    for runs in (1, 2):
        loaded = promotions.export_folder_reload(spark, sf0001, str(tmp_path)).select(*schemas.STORE_COLUMNS).collect()
        assert {tuple(r) for r in loaded} <= {tuple(r) for r in actions}
        assert sorted((r.product_id, r.time_stamp) for r in loaded) == sorted({(r.product_id, r.time_stamp) for r in actions})
        lines = spark.read.text(f"{tmp_path}/lines").groupBy("value").count()
        assert lines.where(f"count < {2 * runs}").count() == 0


def test_ledger_upsert_is_idempotent(spark, sf0001, tmp_path):
    table = files.VersionedTable(spark, str(tmp_path / "ledger"))
    ranges = tables.ledger_scan(spark, sf0001)
    ledger.upsert_ranges(table, ranges)
    first = sorted(table.read(schemas.LEDGER).collect())
    ledger.upsert_ranges(table, ranges)
    assert sorted(table.read(schemas.LEDGER).collect()) == first and None not in first[0]
    assert len(first) == ranges.distinct().count()
