"""Repair of skipped messages, erasure, the layered view and de-duplication state.  Messages are made up for the tests."""

import datetime
import json

from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.operators import messages as msg
from clickledger.plans import reports, serving
from clickledger.sinks import topic
from clickledger.sources import streams
from clickledger.streaming import erasure, ingest, repair

TIME = datetime.datetime(2026, 3, 2)


def message(partition, offset, time_stamp, user=10001, key=None, value=None):
    record = {"timeStamp": time_stamp, "productId": 1000, "userId": user, "referrer": "r", "retailPrice": 1, "productDiscountPct": 0,
              "cartDiscountPct": 0, "actionCode": 0, "marginPct": 1}
    value = json.dumps(record) if value is None else value
    return key, bytearray(value.encode()), schemas.MAIN_TOPIC, partition, offset, TIME, 0


def envelopes(spark, rows):
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_repair_keeps_newer_activities_and_runs_once(spark, tmp_path):
    env = envelopes(spark, [message(0, 3, 1), message(0, 4, 2), message(0, 5, 1), message(0, 6, 3), message(0, 7, 4, value="oops"), message(0, 7, 4, value="oops"),
                            message(0, 8, 5), message(0, 9, 2), message(1, 0, 9)])
    taken = env.where("partition = 0 and offset in (5, 8)")
    root = str(tmp_path)
    job = ingest.IngestJob(spark, root, f"{root}/_ckpt")
    job.write_batch(taken, 0)
    found = {(r["time_stamp"], r["offset"]) for r in repair.repair_skipped(spark, root, env).collect()}
    assert found == {(2, 4), (3, 6)}  # 3 lost to 5; 9 lies above the position; partition 1 was never read
    assert {r["time_stamp"] for r in ingest.read_activities(spark, root).collect()} == {1, 2, 3, 5}
    assert [(r["offset"], r["reason"]) for r in ingest.read_rejects(spark, root).collect()] == [(7, "not_object")]
    assert ingest.own_positions(spark, root) == {0: 9}
    assert repair.repair_skipped(spark, root, env).count() == 0


def test_erasure_brings_back_what_was_replaced(spark, tmp_path):
    env = envelopes(spark, [message(0, 1, 1, user=5), message(0, 2, 1, user=77), message(0, 3, 2, key=b"u:77"), message(0, 4, 3, value="user 77!"),
                            message(0, 5, 4, value="177"), message(0, 6, 5, user=777)])
    store = spark.createDataFrame([(9, 1000, 77, "r", 1, 0, 0, 0, 1), (2, 1000, 6, "r", 1, 0, 0, 0, 1)], schemas.ACTIVITY_STORE)
    root = str(tmp_path)
    table = erasure.erase(env, store, [77], root)
    assert {(r["time_stamp"], r["user_id"]) for r in table.collect()} == {(1, 5), (2, 6), (5, 777)}
    archive = erasure.VersionedTable(spark, f"{root}/archive").current()
    assert {r["offset"] for r in spark.read.parquet(archive).collect()} == {1, 5, 6}
    rejects = spark.read.parquet(erasure.VersionedTable(spark, f"{root}/rejects").current())
    assert {r["offset"] for r in rejects.collect()} == {5}
    again = erasure.erase(spark.read.parquet(archive), table, [77, 12345], f"{root}/again")
    assert sorted(again.collect()) == sorted(table.collect())


def test_layered_view_equals_the_plain_count_at_any_cutoff(spark, sf0001):
    want = sorted(map(str, reports.activity_by_referrer(spark, sf0001).select("product_id", "referrer", "activities", "action2").collect()))
    for day in (1, 9, 30):
        cutoff = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=day)
        got = serving.lambda_referrer_view(spark, sf0001, cutoff)
        assert sorted(map(str, got.drop("speed_activities").collect())) == want


def test_keys_and_values_as_text(spark):
    rows = [(None, None), (bytearray(b""), bytearray(b"")), (bytearray(b"u:1"), bytearray("é".encode())), (None, bytearray(b"\xff\x41"))]
    env = envelopes(spark, [(k, v, "t", 1, i, TIME, 0) for i, (k, v) in enumerate(rows)])
    got = [tuple(r) for r in msg.message_project(env).orderBy("offset").select("key", F.hex("value"), "topic", "partition", "offset").collect()]
    assert got[:3] == [(None, None, "t", 1, 0), ("", "", "t", 1, 1), ("u:1", "C3A9", "t", 1, 2)]
    assert got[3][0] is None and got[3][1].endswith("41")


class Writer:
    """Stands in for a frame and its writer, and remembers what it is asked for."""

    def __init__(self):
        self.options, self.write, self.saved = {}, self, False

    def select(self, *columns):
        self.columns = columns
        return self

    def format(self, name):
        self.name = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def save(self):
        self.saved = True


def test_topic_writer_waits_for_all_replicas():
    frame = Writer()
    topic.kafka_publish(frame, "broker:9092", "shop")
    assert frame.saved and frame.name == "kafka"
    assert frame.options["kafka.acks"] == "all" and frame.options["kafka.bootstrap.servers"] == "broker:9092"
