"""Streaming ingest: equals the batch result, survives restarts, keeps the ledger exact."""

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.operators import messages as msg
from clickledger.operators import upsert
from clickledger.sources import streams as srcs
from clickledger.streaming import ingest


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The envelope table landed as four files, so the stream runs four batches."""
    folder = str(tmp_path_factory.mktemp("landing"))
    env = spark.read.schema(schemas.ENVELOPE).parquet(f"{sf0001}/activity_messages.parquet")
    cuts = env.approxQuantile("offset", [0.25, 0.5, 0.75], 0.0)
    bounds = [-1] + cuts + [1 << 62]
    for i in range(4):
        (env.where((F.col("offset") > bounds[i]) & (F.col("offset") <= bounds[i + 1]))
         .coalesce(1).write.parquet(f"{folder}/part={i}"))
    return folder, env


def _stream(spark, folder):
    return srcs.file_envelopes(spark, folder, schemas.MAIN_TOPIC, max_files_per_trigger=1)


def _expected(env):
    rows = msg.accepted_store_rows(env.where(F.col("topic") == schemas.MAIN_TOPIC), keep=["partition", "offset"])
    return upsert.resolve_activities(rows)


def _check_ledger(spark, root, env):
    ledger = ingest.read_ledger(spark, root).collect()
    consumed = env.where(F.col("topic") == schemas.MAIN_TOPIC).select("partition", "offset").distinct().collect()
    for r in consumed:
        covering = [x for x in ledger if x.partition == r.partition and x.from_offset <= r.offset < x.until_offset]
        assert len(covering) == 1, (r, covering)


def test_stream_equals_batch(spark, landing, tmp_path):
    folder, env = landing
    root = str(tmp_path / "out")
    job = ingest.IngestJob(spark, root, f"{root}/_ckpt")
    ingest.run_until_caught_up(job.start(_stream(spark, folder), trigger="1 second"))
    got = ingest.read_activities(spark, root)
    want = _expected(env)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    _check_ledger(spark, root, env)
    rejects = ingest.read_rejects(spark, root)
    assert rejects.count() == rejects.select("topic", "partition", "offset").distinct().count() > 0


def test_a_kept_batch_is_without_the_text_of_accepted_messages(spark, tmp_path):
    # Made-up messages with a long extra field, which the decoder ignores; every tenth is cut off and so rejected.
    texts = [json.dumps({**dict.fromkeys(schemas.WIRE_NAMES, 1), "timeStamp": i, "extra": random.Random(i).randbytes(2000).hex()}) for i in range(100)]
    texts = [t[:50] if i % 10 == 0 else t for i, t in enumerate(texts)]
    now = datetime.datetime(2026, 1, 1)
    rows = [{"value": t.encode(), "topic": schemas.MAIN_TOPIC, "partition": 0, "offset": i, "timestamp": now, "timestampType": 0} for i, t in enumerate(texts)]
    held = lambda: sum(x.memSize() + x.diskSize() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, sizes = held(), []
    job = ingest.IngestJob(spark, str(tmp_path / "out"), str(tmp_path / "ckpt"), hook=lambda step, batch: sizes.append(held() - before))
    job.write_batch(spark.createDataFrame(rows, schemas.ENVELOPE), 0)
    assert 0 < max(sizes) < sum(map(len, texts)) / 5
    assert ingest.read_activities(spark, job.root).count() == 90
    assert {(r.offset, r.value) for r in ingest.read_rejects(spark, job.root).collect()} == {(i, texts[i]) for i in range(0, 100, 10)}


class StopAt:
    def __init__(self, step, batch):
        self.step, self.batch, self.fired = step, batch, False

    def __call__(self, step, batch_id):
        if not self.fired and step == self.step and batch_id == self.batch:
            self.fired = True
            raise RuntimeError("stopped for the test")


@pytest.mark.parametrize("step", ["activities", "rejects"])
def test_restart_from_checkpoint(spark, landing, tmp_path, step):
    folder, env = landing
    root = str(tmp_path / "out")
    ckpt = f"{root}/_ckpt"
    first = ingest.IngestJob(spark, root, ckpt, hook=StopAt(step, 1))
    with pytest.raises(Exception):
        ingest.run_until_caught_up(first.start(_stream(spark, folder), trigger="1 second"))
    again = ingest.IngestJob(spark, root, ckpt)
    assert again.run_id == first.run_id
    ingest.run_until_caught_up(again.start(_stream(spark, folder), trigger="1 second"))
    got = ingest.read_activities(spark, root)
    want = _expected(env)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    _check_ledger(spark, root, env)


def test_restart_from_ledger_with_new_checkpoint(spark, landing, tmp_path):
    folder, env = landing
    root = str(tmp_path / "out")
    first = ingest.IngestJob(spark, root, f"{root}/_ckpt1", hook=StopAt("ledger", 1))
    with pytest.raises(Exception):
        ingest.run_until_caught_up(first.start(_stream(spark, folder), trigger="1 second"))
    # Checkpoint lost: resume every partition from the ledger instead.
    from clickledger.operators import offsets as off
    positions = {int(r.partition): int(r.until_offset)
                 for r in off.latest_offsets(ingest.read_ledger(spark, root)).collect()}
    resumed = _stream(spark, folder).where(srcs.at_or_above(positions, default=-(1 << 62)))
    second = ingest.IngestJob(spark, root, f"{root}/_ckpt2")
    assert second.run_id != first.run_id
    ingest.run_until_caught_up(second.start(resumed, trigger="1 second"))
    got = ingest.read_activities(spark, root)
    want = _expected(env)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_damaged_checkpoint_is_refused(spark, tmp_path):
    ckpt = tmp_path / "ckpt"
    (ckpt / "offsets").mkdir(parents=True)
    with pytest.raises(ingest.CheckpointError):
        ingest.IngestJob(spark, str(tmp_path / "out"), str(ckpt))


def test_active_query_is_reused(spark, landing, tmp_path):
    folder, _ = landing
    root = str(tmp_path / "out")
    job = ingest.IngestJob(spark, root, f"{root}/_ckpt", query_name="reuse-check")
    q1 = job.start(_stream(spark, folder), trigger="1 second")
    try:
        q2 = job.start(_stream(spark, folder), trigger="1 second")
        assert q1.id == q2.id
    finally:
        q1.stop()


def test_compaction_keeps_the_table(spark, landing, tmp_path):
    folder, env = landing
    root = str(tmp_path / "out")
    ckpt = f"{root}/_ckpt"
    first = ingest.IngestJob(spark, root, ckpt, hook=StopAt("ledger", 1))
    with pytest.raises(Exception):
        ingest.run_until_caught_up(first.start(_stream(spark, folder), trigger="1 second"))
    before = ingest.read_activities(spark, root)
    version = ingest.compact_activities(spark, root)
    assert sorted(ingest.read_activities(spark, root).collect()) == sorted(before.collect())
    again = ingest.IngestJob(spark, root, ckpt)
    ingest.run_until_caught_up(again.start(_stream(spark, folder), trigger="1 second"))
    got = ingest.read_activities(spark, root)
    want = _expected(env)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    ingest.compact_activities(spark, root)
    got2 = ingest.read_activities(spark, root)
    assert got2.exceptAll(want).count() == 0 and want.exceptAll(got2).count() == 0
    assert version.rsplit("/", 1)[0].endswith("base")


def test_a_batch_reads_only_what_the_last_one_left(spark, tmp_path, monkeypatch):
    """The cost of a batch must not grow with the batches before it.  The messages are made up and all rejected."""
    job = ingest.IngestJob(spark, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    rows = lambda offsets: spark.createDataFrame([(None, bytearray(b"x"), schemas.MAIN_TOPIC, p, o, None, 0) for o in offsets for p in (0, 1)],
                                                 schemas.ENVELOPE)
    job.write_batch(rows([5, 6]), 0)
    monkeypatch.setattr(ingest, "_batch_folders", lambda *_: pytest.fail("listed all earlier batches"))
    for batch, offsets in enumerate(([7, 8], [8, 9, 9], [12, 10], [11, 3]), start=1):
        job.write_batch(rows(offsets), batch)
        covered = spark.read.parquet(job._folder("coverage", batch)).collect()
        assert len(covered) <= 4
    assert {tuple(r)[1:] for r in covered} == {(p, a, b) for p in (0, 1) for a, b in ((3, 4), (5, 13))}
    monkeypatch.undo()
    ledger = ingest.read_ledger(spark, job.root)
    assert ledger.selectExpr("sum(until_offset - from_offset)").first()[0] == 2 * 9
