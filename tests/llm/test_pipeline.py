"""All stages of the corpus pipeline together, and columns whose names operators use inside.  Texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from clickledger.llm import jobs

CLASHING = ["size", "copies", "target", "_id", "_key", "row", "measures", "kept", "spans", "_measures"]


def corpus(rng):
    prose = lambda n=80: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n)) + "."
    good = [(i, prose()) for i in range(60)]
    passage = prose(30)
    shared = [(70, prose() + " " + passage), (71, prose() + " " + passage)]
    copies = [(i, good[3][1]) for i in range(80, 90)]
    junk = [(i, prose().replace(" ", "%%% ")) for i in range(90, 96)]
    return good + shared + copies + junk, passage


def test_stages_together(spark, tmp_path):
    rows, passage = corpus(random.Random(3))
    docs = spark.createDataFrame([(i, t, "en", "s%d" % (i % 2), len(t or "")) for i, t in rows + [(200, None), (201, "")]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for c in CLASHING:
        docs = docs.withColumn(c, F.concat(F.lit(c), F.col("doc_id").cast("string")))
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = jobs.stored(stage(spark, docs, str(tmp_path)), name)
        after[name] = docs.collect()
        if name != "tokens":
            assert all(r[c] == f"{c}{r['doc_id']}" for r in after[name] for c in CLASHING)
    ids = {name: {r["doc_id"] for r in found} for name, found in after.items()}
    assert ids["quality"] == {i for i, _ in rows if i < 90}
    assert ids["near_duplicates"] == {i for i, _ in rows if i < 80}
    texts = {r["doc_id"]: r["text"] for r in after["repeated_passages"]}
    assert passage in texts[70] and passage not in texts[71]
    assert ids["tokens"] == ids["source_mix"] <= ids["repeated_passages"]
    assert all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in after["tokens"])


def test_any_page_number_can_be_archived(spark, tmp_path):
    rows = [(2 ** 63 - 1, "http://a.example/", "x"), (10 ** 13, "http://a.example/", "x"), (-5, None, None), (3, "http://b.example/", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in jobs.capture_index(spark, str(tmp_path)).collect()}
    assert found == {2 ** 63 - 1: ("response", None, 1), 10 ** 13: ("revisit", 2 ** 63 - 1, 1), -5: ("revisit", 3, 0), 3: ("response", None, 0)}
