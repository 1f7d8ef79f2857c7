"""Archives, page text and neighbours over small made-up rows."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from clickledger.llm import html_layout, nearest, warc


def test_archives_round_trip_in_global_order(spark, tmp_path):
    page = "<p>shared\r\n\r\nWARC/1.1\r\n é</p>"
    rows = [(1, "http://b.example.com/x", page), (2, "http://a.example.com/", page), (3, "http://a.example.com/", "own"), (4, None, None),
            (5, "http://[bad", ""), (None, "http://a.example.com/\nx", page), (3, "http://a.example.com/", "own"), (None, "u", "alone")]
    rows += [(i, f"http://h{i % 7}.example.com/{i % 3}", f"page {i}") for i in range(10, 80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string").withColumn(
        "captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))).repartition(3)
    warc.write_archives(pages, f"{tmp_path}/w", records_per_file=10)
    got = warc.capture_index(spark, f"{tmp_path}/w").collect()
    keys = [(r.url_key, r.captured_at, r.file, r.offset) for r in got]
    assert keys == sorted(keys) and len(got) == len(rows)
    keeper = {page: 2, "": 5, "own": 3}
    want = []
    for i, _, payload in rows:
        b, k = (payload or "").encode(), keeper.get(payload or "")
        other = k is not None and k != i
        want.append((i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "revisit" if other else "response", k if other else None))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(12):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_page_layout():
    page = """<html><head><title>t</title><style>p{}</style></head><body><h1>Head &amp; line</h1><p>One<p>Two<br>three <b>bold</b>
      <div style="display: none">gone</div><span hidden>gone</span><ul><li>a<li>b<ol><li>x<li>y</ol></ul>
      <table><tr><th>Name<th>N<tr><td>long name<td>1</table><script>var a = "<p>no</p>"</script>end"""
    assert html_layout.lay_out(html_layout.build(page)) == "\n".join([
        "Head & line", "", "One", "", "Two", "three bold", "", "- a", "- b", "1. x", "2. y", "", "Name       N", "long name  1", "", "end"])
    deep = "<div>" * 20_000 + "x"
    assert html_layout.lay_out(html_layout.build(deep)) == "x"
    assert html_layout.lay_out(html_layout.build("<table><tr><td>" * 2_000 + "x")) == "x"


def test_page_text_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (None, None, ""), (2, "u", "a < b <"), (2, "u", "a < b <")], "page_id long, url string, html string")
    assert sorted(r.text for r in html_layout.extract(pages).collect()) == ["", "", "a < b <", "a < b <"]


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 16)) + rng.normal(size=(10, 16))[rng.integers(10, size=3000)]
    points[100] = points[7]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), share=0.4).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        own = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and q not in [i for _, i, _ in own]
        score = unit @ unit[q]
        assert np.allclose([s for _, _, s in own], [score[i] for _, i, _ in own])
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5]) & {i for _, i, _ in own})
    assert hits >= 0.9 * 300


def test_many_copies_do_not_hide_other_neighbours(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 32))
    points[2000:] = points[1999]
    vectors = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0 and vec_id < 2000 or vec_id = 2500")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2000, 20):
        score = (unit @ unit[q]).round(9)
        score[q] = -2
        hits += len(set(np.argsort(-score, kind="stable")[:5]) & {r["id"] for r in found if r["query_id"] == q})
    assert hits >= 0.9 * 500
    assert sorted((r["rank"], r["id"]) for r in found if r["query_id"] == 2500) == [(i + 1, 1999 + i) for i in range(5)]


def test_queries_and_vectors_of_a_large_leaf_meet_once_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    side = lambda n, name: spark.range(n).select(F.col("id").alias(name), F.array(F.col("id").cast("double")).alias("vector"), F.lit(0).cast("long").alias("shelf"))
    asked, filed = nearest.deal(side(300, "query_id"), side(200, "vec_id"), {0: 4})
    keys = ["shelf", "block", "part"]
    for rows in (asked, filed):
        assert rows.groupBy(*keys).count().agg(F.max("count")).first()[0] <= 100
    met = asked.drop("vector").join(filed, keys)
    assert met.count() == met.select("query_id", "vec_id").distinct().count() == 300 * 200


def test_few_vectors_are_all_found(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in found] == [(1, 1), (2, 2)]
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
