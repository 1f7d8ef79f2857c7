"""Nothing is lost or hidden when jobs overlap, restart, or meet rows at the edge of what is allowed."""

import datetime
import os
import random

import pytest

from clickledger import schemas
from clickledger.operators import graph, offsets, promotions
from clickledger.sinks import files
from clickledger.sources import streams
from clickledger.streaming import ingest


def test_long_chain_of_nodes_is_one_component(spark):
    order = list(range(1000, 1300))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([(u, p) for u, pair in enumerate(zip(order, order[1:])) for p in pair] + [(9999, 5), (None, 6), (7, None)],
                                  "user_id long, product_id long")
    got = {(r.component, r["size"]) for r in graph.connected_components(edges).collect()}
    assert got == {(1000, 300), (5, 1)}


def test_missing_product_fails_even_when_the_price_is_not_read(spark):
    actions = spark.createDataFrame([(1, 1000), (2, 7777)], "seq long, product_id long")
    catalog = spark.createDataFrame([(1000, 5)], "product_id long, price_seed long")
    assert promotions.price_lookup(actions.where("seq = 1"), catalog).count() == 1
    with pytest.raises(Exception, match="7777"):
        promotions.price_lookup(actions, catalog).count()


def test_a_version_built_on_an_old_one_is_refused(spark, tmp_path):
    one, two = (files.VersionedTable(spark, f"{tmp_path}/t") for _ in range(2))
    row = lambda k: spark.createDataFrame([("t", 0, k, k + 1)], schemas.LEDGER)
    write = lambda df, path: df.write.parquet(path)
    mine, other = one.read(schemas.LEDGER), two.read(schemas.LEDGER)
    one.publish(mine.unionByName(row(1)), write)
    with pytest.raises(files.ConcurrentPublishError):
        two.publish(other.unionByName(row(2)), write)
    two.publish(two.read(schemas.LEDGER).unionByName(row(2)), write)
    assert one.read(schemas.LEDGER).count() == 2


def test_copies_in_later_batches_are_not_covered_again(spark):
    batch = lambda *o: spark.createDataFrame([("t", 0, x) for x in o], "topic string, partition int, offset long")
    first = offsets.new_ranges(batch(1, 2, 3, 7), spark.createDataFrame([], schemas.LEDGER))
    assert {(r.from_offset, r.until_offset) for r in first.collect()} == {(1, 4), (7, 8)}
    second = offsets.new_ranges(batch(3, 4, 5, 7, 8), first)
    assert {(r.from_offset, r.until_offset) for r in second.collect()} == {(4, 6), (8, 9)}


def envelopes(spark, folder, products):
    """Writes made-up activities, one message each, as a landing folder."""
    value = '{"timeStamp":%d,"productId":%d,"userId":1,"referrer":"r","retailPrice":1,"productDiscountPct":0,"cartDiscountPct":0,"actionCode":0,"marginPct":1}'
    rows = [(None, bytearray((value % (1772409600000 + i, p)).encode()), schemas.MAIN_TOPIC, 0, i, datetime.datetime(2026, 3, 2), 0)
            for i, p in enumerate(products)]
    spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(folder)
    return streams.file_envelopes(spark, folder, schemas.MAIN_TOPIC)


def test_two_ingests_run_side_by_side_and_compaction_skips_unfinished_batches(spark, tmp_path):
    jobs = [ingest.IngestJob(spark, f"{tmp_path}/{n}", f"{tmp_path}/{n}/_ckpt") for n in "ab"]
    running = [job.start(envelopes(spark, f"{tmp_path}/in{i}", range(1000, 1003 + i)), trigger="1 second") for i, job in enumerate(jobs)]
    for query in running:
        ingest.run_until_caught_up(query)
    assert [ingest.read_activities(spark, job.root).count() for job in jobs] == [3, 4]
    assert ingest.own_positions(spark, jobs[1].root) == {0: 4}
    # A batch whose write has not finished has no success marker yet.
    batch = f"{tmp_path}/b/activities/run={jobs[1].run_id}/batch=0000000000"
    os.rename(f"{batch}/_SUCCESS", f"{tmp_path}/later")
    ingest.compact_activities(spark, jobs[1].root)
    assert ingest.read_activities(spark, jobs[1].root).count() == 0
    os.rename(f"{tmp_path}/later", f"{batch}/_SUCCESS")
    assert ingest.read_activities(spark, jobs[1].root).count() == 4
    # With the progress gone, the run must not start again over its own batches.
    os.rename(f"{tmp_path}/b/_ckpt/offsets", f"{tmp_path}/offsets")
    with pytest.raises(ingest.CheckpointError):
        ingest.IngestJob(spark, jobs[1].root, f"{tmp_path}/b/_ckpt")


class Recorder:
    """Stands in for a reader and remembers its options."""

    def __init__(self):
        self.options, self.readStream = {}, self

    def format(self, name):
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def select(self, *columns):
        return self


def test_topic_reader_subscribes_so_that_new_partitions_are_read():
    assert streams.kafka_envelopes(Recorder(), "b:1", "t", start="earliest").options["startingOffsets"] == "earliest"
    options = streams.kafka_envelopes(Recorder(), "b:1", "t", positions={1: 5, 0: -2}).options
    assert options["subscribe"] == "t" and options["startingOffsets"] == '{"t": {"0": -2, "1": 5}}' and "assign" not in options
