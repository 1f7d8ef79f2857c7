"""The decode rule: hand cases, agreement with a brute-force decoder, plan shape."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute_decode import FIELDS, decode as brute
from clickledger.operators import messages as msg

# A made-up activity record for the hand cases.
GOOD = ('{"timeStamp":1704067200000,"productId":1050,"userId":10001,"referrer":"bing","retailPrice":7,'
        '"productDiscountPct":25,"cartDiscountPct":10,"actionCode":2,"marginPct":30}')

CASES = {
    "good": (GOOD, None),
    "extra": (GOOD[:-1] + ',"zzz":1}', None),
    "neg": (GOOD.replace('"retailPrice":7', '"retailPrice":-7'), None),
    "nullref": (GOOD.replace('"bing"', "null"), None),
    "numref": (GOOD.replace('"bing"', "5"), None),
    "objref": (GOOD.replace('"bing"', '{"a": [1, 2]}'), None),
    "trail": (GOOD + " #12", None),
    "dup": (GOOD[:-1] + ',"productId":2000}', None),
    "spaces": (" \n" + GOOD.replace(",", ", "), None),
    "empty": ("", "empty"),
    "blank": (" \t\r\n", "empty"),
    "null": (None, "empty"),
    "text": ("hello", "not_object"),
    "trunc": (GOOD[:40], "not_object"),
    "nobrace": (GOOD[:-1], "not_object"),
    "arr": ("[" + GOOD + "]", "not_object"),
    "scalar": ("42", "not_object"),
    "single": (GOOD.replace('"', "'"), "bad_type"),
    "quoted": (GOOD.replace("1050", '"1050"'), "bad_type"),
    "frac": (GOOD.replace('"retailPrice":7', '"retailPrice":7.9'), "bad_type"),
    "over": (GOOD.replace("10001", "3000000000"), "bad_type"),
    "noprod": (GOOD.replace('"productId":1050,', ""), "missing_field"),
    "nullprod": (GOOD.replace("1050", "null"), "missing_field"),
    "noref": (GOOD.replace('"referrer":"bing",', ""), "missing_field"),
    "lower": (GOOD.replace("timeStamp", "timestamp"), "missing_field"),
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(name, None if text is None else bytearray(text.encode())) for name, (text, _) in CASES.items()]
    env = (spark.createDataFrame(rows, "case string, value binary")
           .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
           .withColumn("offset", F.monotonically_increasing_id()))
    out = msg.decode_messages(env, keep=["case"]).collect()
    return {r["case"]: r for r in out}


@pytest.mark.parametrize("case", list(CASES))
def test_hand_case_reason(decoded, case):
    assert decoded[case]["reason"] == CASES[case][1]


def test_accepted_values(decoded):
    assert decoded["good"]["productId"] == 1050 and decoded["good"]["timeStamp"] == 1704067200000
    assert decoded["dup"]["productId"] == 2000
    assert decoded["numref"]["referrer"] == "5"
    assert json.loads(decoded["objref"]["referrer"]) == {"a": [1, 2]}
    assert decoded["nullref"]["referrer"] is None
    assert decoded["neg"]["retailPrice"] == -7
    assert decoded["text"]["productId"] is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_agrees_with_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/activity_messages.parquet"
    expected = {}
    for r in pq.read_table(path).to_pylist():
        v = r["value"]
        reason, f = brute(None if v is None else v.decode("utf-8", errors="replace"))
        expected[(r["topic"], r["partition"], r["offset"])] = (reason, None if f is None else tuple(f[n] for n in FIELDS))
    env = spark.read.parquet(path)
    got = msg.decode_messages(env).collect()
    assert len(got) == pq.ParquetFile(path).metadata.num_rows
    for r in got:
        g = (r["reason"], None if r["reason"] else tuple(r[n] for n in FIELDS))
        assert g == expected[(r["topic"], r["partition"], r["offset"])]


def test_accepted_plus_rejected_is_everything(spark, sf001):
    from clickledger.sources import tables
    env = tables.messages(spark, sf001)
    ids = env.select("topic", "partition", "offset").distinct()
    acc = msg.drop_invalid(msg.decode_messages(env)).select("topic", "partition", "offset").distinct()
    rej = msg.reject_report(env).select("topic", "partition", "offset")
    assert acc.join(rej, ["topic", "partition", "offset"]).count() == 0
    assert acc.unionByName(rej).distinct().count() == ids.count()


def test_parse_once_and_no_python(spark, sf001):
    from clickledger.plans import ingest
    plan = ingest.activities(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_encode_round_trip(spark, sf001):
    """Encoding a stored row and decoding it again gives the row back."""
    from clickledger import schemas
    from clickledger.functions import decode as dec
    from clickledger.functions.encode import activity_json_from_store
    from clickledger.sources import tables
    store = tables.read_table(spark, sf001, "activity_store")
    enc = store.select("*", activity_json_from_store().alias("json"))
    back = dec.to_store_columns(dec.decode(enc, F.col("json"), keep=["json"]), keep=[])
    assert back.where(F.col("time_stamp").isNull()).count() == 0
    assert back.select(*schemas.STORE_COLUMNS).exceptAll(store.select(*schemas.STORE_COLUMNS)).count() == 0
    assert store.select(*schemas.STORE_COLUMNS).exceptAll(back.select(*schemas.STORE_COLUMNS)).count() == 0
