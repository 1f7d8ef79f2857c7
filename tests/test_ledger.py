"""Ledger operators on a hand-made ledger."""

from clickledger import schemas
from clickledger.operators import offsets as off

# Made-up ledger rows: a repeated range, an empty range, a second partition, another topic.
ROWS = [("a", 0, 0, 5), ("a", 0, 5, 9), ("a", 0, 5, 9), ("a", 0, 9, 9), ("a", 1, 0, 3), ("b", 0, 0, 70)]
SCHEMA = "topic string, partition long, from_offset long, until_offset long"


def test_dedup_keeps_five(spark):
    assert off.dedup_ledger(spark.createDataFrame(ROWS, SCHEMA)).count() == 5


def test_latest_offsets(spark):
    got = {tuple(r) for r in off.latest_offsets(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {("a", 0, 9), ("a", 1, 3), ("b", 0, 70)}


def test_resume_positions(spark):
    ledger = spark.createDataFrame(ROWS, SCHEMA)
    env = spark.createDataFrame([("a", p, 0) for p in (0, 1, 2)] + [("b", 0, 1)],
                                "topic string, partition int, offset long")
    got = {(r.partition, r.next_offset) for r in off.resume_positions(ledger, env, "a").collect()}
    assert got == {(0, 9), (1, 3), (2, -2)}
    empty = spark.createDataFrame([], SCHEMA)
    env_none = spark.createDataFrame([], "topic string, partition int, offset long")
    assert off.resume_positions(empty, env_none, "a").count() == 0


def test_gaps_and_overlaps(spark):
    rows = [("a", 0, 0, 5), ("a", 0, 6, 10), ("a", 0, 8, 12), ("a", 0, 12, 12), ("a", 0, 12, 15)]
    got = {(r.kind, r.from_offset, r.until_offset, r.size)
           for r in off.ledger_gap_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("gap", 5, 6, 1), ("overlap", 8, 10, 2)}
    runs = {(r.from_offset, r.until_offset, r.ranges)
            for r in off.ledger_coverage_intervals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert runs == {(0, 5, 1), (6, 15, 3)}


def test_new_ranges_follow_consecutive_offsets(spark):
    batch = spark.createDataFrame([("a", 0, 7), ("a", 0, 8), ("a", 0, 10), ("a", 1, 3)],
                                  "topic string, partition int, offset long")
    got = {(r.partition, r.from_offset, r.until_offset) for r in off.new_ranges(batch, spark.createDataFrame([], schemas.LEDGER)).collect()}
    assert got == {(0, 7, 9), (0, 10, 11), (1, 3, 4)}


def test_audits_agree_across_bucket_sizes(spark, sf001):
    """Bucketing the ledger by offset must not change gaps, overlaps or runs."""
    from clickledger.sources import tables
    led = tables.ledger_scan(spark, sf001)
    ref = sorted(off._ordered_ranges(led, bucket_offsets=1 << 40).select(
        "topic", "partition", "from_offset", "until_offset", "reach", "_run").collect())
    for width in (7, 100, 5000):
        got = sorted(off._ordered_ranges(led, bucket_offsets=width).select(
            "topic", "partition", "from_offset", "until_offset", "reach", "_run").collect())
        assert got == ref


def test_kafka_start_offsets_json():
    import json
    from clickledger.sources.streams import kafka_start_offsets
    assert json.loads(kafka_start_offsets("retail.activity", {1: 30, 0: -2})) == {
        "retail.activity": {"0": -2, "1": 30}}


def test_position_filter(spark):
    from clickledger.sources.streams import at_or_above
    df = spark.createDataFrame([(0, 5), (0, 9), (1, 0), (2, 7)], "partition int, offset long")
    keep = {(r.partition, r.offset) for r in df.where(at_or_above({0: 9, 1: -2})).collect()}
    assert keep == {(0, 9), (1, 0)}
    keep_default = {(r.partition, r.offset) for r in df.where(at_or_above({0: 9}, default=0)).collect()}
    assert keep_default == {(0, 9), (1, 0), (2, 7)}
