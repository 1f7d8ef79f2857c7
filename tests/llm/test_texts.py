"""Operators on texts, against plain Python versions over small rows.  All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from clickledger.llm import bpe, license_scan, mixing, quality, repeats, simhash, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [(None, "no id at all"), (1, None), (2, ""), (3, "same"), (3, "same"), (4, " \t\n "), (5, "é漢字 \U0001f600 𝒳y 12x"), (6, "a" * 3000)]


def test_tokens_match_the_library_and_decode_to_the_text(spark, docs, rank_file):
    rows = ODD + [(7, "It's  two   spaces\n\nand we'll see 'quoted'　x y "), (8, "ab" * 900), (9, "the cat the cat thecatsat")]
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    coded = bpe.encode(docs(rows), rank_file, most_words=5)
    assert coded.columns == ["doc_id", "text", "n_words", "source", "token_ids"]
    got = coded.withColumn("bytes", bpe.decode(F.col("token_ids"), rank_file)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()
    assert bpe.encode(docs([]), rank_file).count() == 0


def test_fold_in_spark_and_merges_in_python_agree(spark, rank_file):
    ranks = bpe.read_ranks(rank_file)
    words = ["hello", " wörld", "zzzqqx", "x", "antidisestablishmentarianism", " 漢字漢字", "aaaaaaaaab"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    for word, ids in df.select("word", bpe.encode_word(F.col("word"), bpe.rank_map(ranks)).alias("ids")).collect():
        assert ids == bpe.merge(word, ranks)
        if len(ids) > 1:
            assert ids == bpe.merge_queue(word.encode(), ranks)


def brute_repeats(rows, length=50):
    rank = lambda i: repeats.LAST if i is None else i
    first, out = {}, []
    for i, t in rows:
        b = (t or "").encode()
        for a in range(len(b) - length + 1):
            first[b[a:a + length]] = min(first.get(b[a:a + length], repeats.LAST), rank(i))
    for i, t in rows:
        b = (t or "").encode()
        gone = set()
        for a in range(len(b) - length + 1):
            if first[b[a:a + length]] < rank(i):
                gone |= set(range(a, a + length))
        out.append((str(i), bytes(c for a, c in enumerate(b) if a not in gone), sum(a - 1 not in gone for a in gone)))
    return sorted(out)


def test_repeated_passages_against_brute_force(docs):
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcd é", k=k)) for k in (49, 50, 51, 90, 400)]
    rows = [(i, "".join(rng.choice(passages)[rng.randrange(3):] + "".join(rng.choices("xyz ", k=rng.randrange(60)))
                        for _ in range(rng.randrange(5)))) for i in range(60)]
    rows += ODD + [(None, rows[5][1]), (9, rows[8][1]), (70, "b" * 49), (71, "a" * 200 + "b")]
    cut = repeats.repeated_spans(docs(rows).repartition(4))
    assert cut.columns == ["doc_id", "text", "n_words", "source", "kept", "spans"]
    assert sorted((str(r.doc_id), bytes(r.kept), len(r.spans)) for r in cut.collect()) == brute_repeats(rows)
    assert repeats.repeated_spans(docs([])).count() == 0


def test_texts_that_share_nothing_or_little_over_many_buckets(docs, monkeypatch):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    apart = [(1, text(300)), (2, text(400)), (3, None)]
    monkeypatch.setattr(repeats, "BUCKET", 200)
    passage = text(70)
    for rows in (apart, [(i, text(80)) for i in range(20)] + [(30, passage), (31, text(9) + passage + text(5))]):
        cut = repeats.repeated_spans(docs(rows).repartition(2))
        assert sorted((str(r.doc_id), bytes(r.kept), len(r.spans)) for r in cut.collect()) == brute_repeats(rows)


def test_suffixes_sorted_in_parts_give_the_same(monkeypatch):
    data = np.frombuffer(("".join(random.Random(1).choices("ab", k=300)) * 4).encode(), np.uint8)
    items, _ = repeats.phrases(data, repeats.parse(data, np.zeros(len(data), np.int64), 50), 50)
    least = np.arange(len(items))[::-1]
    whole = repeats.first_documents(items, least, 50)
    monkeypatch.setattr(repeats, "SUFFIXES", 16)
    assert all((a == b).all() for a, b in zip(whole, repeats.first_documents(items, least, 50), strict=True))


def test_cuts_drop_halves_of_characters_and_nothing_else(spark, docs):
    # The second text has a replacement character of its own; the cut ends inside its last letter.
    rows = [(1, "a" * 60 + "é"), (2, "x\ufffd " + "a" * 60 + "è, y"), (3, None)]
    cut = corpus_pipeline.cut_repeats(spark, docs(rows).withColumn("n_chars", F.lit(0)), "")
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "x\ufffd , y", 3: None}


def test_long_texts_are_parsed_in_segments(monkeypatch):
    text = np.frombuffer("".join(random.Random(1).choices("abcdefgh ", k=5000)).encode(), np.uint8)
    doc = np.zeros(len(text), np.int64)
    whole = repeats.parse(text, doc, 50)
    monkeypatch.setattr(repeats, "SEGMENT", 512)
    cut = repeats.parse(text, doc, 50)
    by_start = lambda p: {s: t for t, a, b in zip(p.trigger.tolist(), p.first.tolist(), p.last.tolist()) for s in range(a, b + 1)}
    assert by_start(whole) == by_start(cut) and len(by_start(whole)) == len(text) - 49


def test_notices_exact_and_edited(docs):
    rows = ODD + [(10, "Released CC BY, all rights reserved. cc by"), (11, "the Genral Public Licence applies"), (12, "ccc byte overall rights reserved"),
                  (13, "Permission is hereby granted, free of charge")]
    found = {(r.doc_id, s.label, s.first_word, s.edits) for r in license_scan.scan(docs(rows)).collect() for s in r.spans}
    assert {(10, "cc-by", 1, 0), (10, "reserved", 3, 0), (10, "cc-by", 6, 0), (11, "gpl", 1, 2), (13, "mit", 0, 0)} <= found
    assert not [x for x in found if x[0] == 12 and x[3] == 0] and {x[0] for x in found} <= {10, 11, 12, 13}
    assert license_scan.scan(docs([])).count() == 0


def test_a_near_notice_beside_an_exact_one_is_found():
    scanner = license_scan.Scanner(license_scan.NOTICES)
    line = "all rights reserved all rights reservd all rights reserved"
    assert [(a, b, edits) for _, a, b, edits in scanner.spans(line)] == [(0, 19, 0), (20, 38, 1), (39, 58, 0)]


def plain_print(text, k=3):
    words = (text or "").split()
    parts = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_close_pair_of_fingerprints_meets_at_an_anchor(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(3)}
    signed = [p - (p >> 63 << 64) for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = {tuple(r) for r in simhash.links(spark.createDataFrame([(s,) for s in signed], "print long")).collect()}
    assert got == want and len(want) > 300


def test_visits_to_anchors_are_never_broadcast(spark):
    plan = simhash.links(spark.createDataFrame([(1,), (3,)], "print long"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_and_what_stays(docs):
    text = " ".join(random.Random(2).choices("one two three four five six seven".split(), k=400))
    rows = [(20, text), (21, text), (21, text), (19, text + " one"), (None, text), (30, "something else entirely"), (None, "no number"), (31, None), (32, "")]
    found = simhash.near_duplicates(docs(rows)).collect()
    assert len(found) == len(rows)
    prints = Counter(plain_print(t) for _, t in rows)
    assert Counter(r.print & (1 << 64) - 1 for r in found) == prints
    assert {r.component_id for r in found if r.doc_id in (20, 21)} == {19 if (plain_print(text) ^ plain_print(text + " one")).bit_count() <= 2 else 20}
    kept = simhash.keep_first(docs(rows))
    assert kept.columns == ["doc_id", "text", "n_words", "source"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter({min(r.component_id for r in found if r.doc_id == 20): 1, 30: 1, None: 1, 31: 1}) or \
        (plain_print(text) ^ plain_print(text + " one")).bit_count() > 2


def test_quality_measures_and_verdicts(docs):
    words = "a b c d e x a b c d e y".split()
    ids = np.array([words.index(w) for w in words])
    assert quality.repeated_words(ids) == 10
    assert quality.measure("x y\nx y\n\n#$") [:4] == (5, 6, 2, 1)
    assert quality.measure(None) == quality.measure("") == (0,) * len(quality.MEASURES)
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(80)) + "."
    good = [(i, prose()) for i in range(100, 140)]
    junk = [(i, prose().upper().replace(" ", "%%% ")) for i in range(200, 210)]
    kept = {r.doc_id for r in quality.keep_good(docs(good + junk + ODD)).collect()}
    assert kept == {i for i, _ in good}
    assert quality.keep_good(docs([])).count() == 0


def test_clean_texts_of_other_scripts_and_speech_are_kept(docs):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(80)) + "."
    good = [(i, prose()) for i in range(170)]
    junk = [(i, prose().replace(" ", " | " if i % 2 else "%%% ")) for i in range(200, 230)]
    clean = [(300, "हिन्दी भारत की एक प्रमुख भाषा है और इसे करोड़ों लोग प्रतिदिन बोलते हैं। बच्चे विद्यालय में इसे पढ़ते और लिखते हैं।"),
             (301, "தமிழ் மொழி மிகவும் பழமையான மொழிகளில் ஒன்று, இதைப் பல கோடி மக்கள் தினமும் பேசுகிறார்கள் மற்றும் எழுதுகிறார்கள்."),
             (302, "วันนี้อากาศดีมากและท้องฟ้าแจ่มใส เราจึงออกไปเดินเล่นที่สวนสาธารณะ เด็กหลายคนกำลังเล่นฟุตบอลกัน แม่ค้าขายผลไม้อยู่ริมถนน "
                   "พ่อซื้อมะม่วงมาสองกิโลกรัม น้องชายอยากกินไอศกรีม พวกเรานั่งพักใต้ต้นไม้ใหญ่ ลมพัดเย็นสบายตลอดบ่าย ตอนเย็นเราเดินกลับบ้าน "
                   "แม่ทำอาหารไว้รอแล้ว ทุกคนกินข้าวด้วยกันอย่างมีความสุข"),
             (303, '"Are you coming?" she asked.\n"No," he said. "Not today."\n"Why not?"\n"It\'s late, and I\'m tired."\n"Oh, well... Tomorrow, then?"\n"Yes!"')]
    kept = {r.doc_id for r in quality.keep_good(docs(good + junk + clean)).collect()}
    assert kept == {i for i, _ in good + clean}
    assert quality.measure("!!!!! ?????")[7] == 10


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randrange(3, 9)))
    rows = [(i, " ".join(word() for _ in range(60)) + (" you utter nitwit" if i % 3 == 0 else " thank you all")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs(rows), labels, usable=F.col("doc_id") < 200)
    scored = docs(rows + ODD).select("doc_id", "text", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [(r.score >= 0.3, r.doc_id % 3 == 0) for r in scored if r.doc_id and r.doc_id >= 200]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert toxicity.fit(docs([]), labels.limit(0)).score(toxicity.slots("x")) == pytest.approx(0.5)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (5 + i % 7), "src%d" % (i % 4) if i % 9 else None) for i in range(4000)] + [(None, "x y", "only"), (1, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r for r in mixing.source_targets(docs).collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in targets.values())
    # Water-filling by plain steps: share out by weight, cap, and share out the rest again.
    order = sorted(targets, key=lambda s: (s is None, s))
    weight, want, left, open_ = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * total, set(order)
    while full := {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * targets[s].source_size}:
        want |= {s: 2 * targets[s].source_size for s in full}
        open_ -= full
        left = 1.5 * total - sum(want.values())
    want |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    assert {s: pytest.approx(v) for s, v in want.items()} == {s: r.target for s, r in targets.items()}
    copies = mixing.with_copies(docs).collect()
    taken = Counter()
    for r in copies:
        assert r["copies"] <= 2
        taken[r.source] += r["size"] * r["copies"]
    assert all(abs(taken[s] - t) <= 0.1 * t + 20 for s, t in want.items())
    assert sorted(map(str, copies)) == sorted(map(str, mixing.with_copies(docs.repartition(3)).collect()))
    assert mixing.mix(docs).count() == sum(r["copies"] for r in copies) and mixing.mix(docs.limit(0)).count() == 0
