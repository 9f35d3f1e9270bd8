"""Sharding, URL rules, near duplicates, string tiling and text order fingerprints."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import decontamination, order_minhash, sharding, simhash, url_filter

DOC = "doc_id long, text string, simhash string, score string"  # the last two names clash with added columns


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, an empty and a long text, repeats, a repeated id."""
    words = " ".join(f"word{k}" for k in range(3000))
    rows = [(1, "a b c d e"), (2, "A b  c\td e"), (3, None), (4, ""), (None, "a b c d e"), (None, None), (5, words), (5, words), (6, words + " x"), (7, "é ß 日本"), (8, "solo")]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOC)


def test_shards_are_gapless_and_stable(spark, odd_docs):
    rows = sharding.shard_documents(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    ids = spark.range(20_000).select(F.col("id"), sharding.rendezvous_shard(F.col("id"), {0: 1.0, 1: 1.0, 2: 2.0}).alias("s"))
    counts = {r.s: r["count"] for r in ids.groupBy("s").count().collect()}
    assert abs(counts[2] - 10_000) < 400 and abs(counts[0] - 5_000) < 400
    moved = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), 8).alias("a"), sharding.rendezvous_shard(F.col("id"), 9).alias("b"))
    assert {r.b for r in moved.filter("a <> b").distinct().collect()} == {8}
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0


def test_url_rules_match_a_plain_search(spark):
    rules = [("com/", "allow"), ("a.com/en/", "block"), ("www.a.com/en/", "allow"), ("b.org/*/ads", "block"), ("c.net", "block")]
    urls = ["http://a.com/en/x", "https://WWW.A.com/en/", "http://xa.com/en/", "http://a.com", "http://b.org/1/ads2", "http://b.org/ads",
            "http://s.c.net?q", "http://c.net:80/", "no scheme", None, "", "x://a.com/EN/", "http://a.com/en/x", "ftp://d.c.net/#a://b"]
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    got = url_filter.filter_urls(pages, url_filter.rule_table(spark, rules)).collect()
    want = {"http://a.com/en/x": "a.com/en/", "https://WWW.A.com/en/": "www.a.com/en/", "http://xa.com/en/": "com/",
            "http://b.org/1/ads2": "b.org/*/ads", "http://s.c.net?q": "c.net", "x://a.com/EN/": "com/", "ftp://d.c.net/#a://b": "c.net"}
    assert len(got) == len(urls)
    assert all(r.rule == want.get(r.url) for r in got)
    assert all(r.verdict == dict(rules).get(r.rule, "allow") for r in got)


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    named = sorted({(r.doc_id, r.simhash) for r in rows if r.doc_id is not None})
    reach = {i: {j for j, b in named if ((a ^ b) & (2**64 - 1)).bit_count() <= 2} for i, a in named}
    for _ in reach:
        reach = {i: set().union(*(reach[j] for j in near)) for i, near in reach.items()}
    assert all(r.component_id == min(reach[r.doc_id]) for r in rows if r.doc_id is not None)
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted({min(near) for near in reach.values()})
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_dense_fingerprints_are_linked_exactly():
    rng = np.random.default_rng(0)
    points = np.unique(np.concatenate([rng.integers(0, 2**62, 600, np.uint64), np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, (900, 3), np.uint64)).sum(axis=1)]))
    everyone, found = np.arange(len(points)), set()
    for half in simhash.HALVES:
        for a, b in simhash.near_pairs(points, everyone, everyone, half, 2, 1):
            found.update(zip(a.tolist(), b.tolist()))
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert found == set(zip(i.tolist(), j.tolist()))


def test_tiling_catches_reordered_passages(spark, odd_docs):
    item = [f"q{k}" for k in range(24)]
    texts = {1: " ".join(item), 2: " ".join(["x", *item[12:], "y z", *item[:12]]).upper(), 3: " ".join(item[:12]), 4: " ".join(item[::-1]), 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    pairs = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in pairs) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.contaminated(odd_docs, benchmark.limit(0)).count() == 0
    assert decontamination.without_leaks(odd_docs, benchmark).count() == odd_docs.count()


def test_text_order_fingerprints(spark, odd_docs):
    rows = order_minhash.fingerprint_edits(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    docs = spark.createDataFrame([(k, f"{k} " * 9 + "abc defg " * k) for k in range(40)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in order_minhash.fingerprint_edits(docs).collect():
        size, own, after = len(texts[r.doc_id]) // 4, texts[r.doc_id], texts[(r.doc_id + 1) % 40]
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - size] + after[:size]).encode()).hexdigest()
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("abcdefgh "), 2000))
    same, swapped = order_minhash.fingerprint(text), order_minhash.fingerprint(text[1000:] + text[:1000])
    assert order_minhash.likeness(same, order_minhash.fingerprint(text[:1990])) > 0.8 > order_minhash.likeness(same, swapped)
    assert order_minhash.fingerprint_edits(odd_docs.limit(0)).count() == 0


def test_fingerprints_equal_a_plain_order_minhash():
    """Made-up texts in which k-mers repeat: numbered k-mers, the least of them per key, in text order."""

    def plain(text: str) -> list[int]:
        mixed = lambda x: int(order_minhash.mix(np.array([x % 2**64], np.uint64))[0])
        steps, keys, seen, kmers = order_minhash._STEPS.tolist(), order_minhash._KEYS.tolist(), {}, []
        for i in range(len(text) - order_minhash.KMER + 1):
            value = mixed(sum(ord(c) * step for c, step in zip(text[i:], steps)))
            times = seen[value] = seen.get(value, -1) + 1
            kmers.append((value, mixed(value + times) if times else value))
        out = []
        for key in keys:
            least = sorted(range(len(kmers)), key=lambda i: (kmers[i][1] ^ key) * key % 2**64)[: order_minhash.CHOSEN]
            total = key
            for i in sorted(least):
                total = mixed(total * 31 + kmers[i][0])
            out.append(total >> 32)
        return out

    rng = np.random.default_rng(4)
    once = "".join(rng.choice(list("abcdefgh "), 300))
    for text in (once, once + once, once + once[:150], "ab" * 60):
        assert order_minhash.fingerprint(text).tolist() == plain(text)
    sketches = [order_minhash.fingerprint(text) for text in (once, once + once)]
    assert order_minhash.likeness(*sketches) > 0.2


def test_tiling_equals_a_plain_search():
    def plain(doc: list[int], item: list[int], least: int) -> list[bool]:
        unused, covered = [True] * len(doc), [False] * len(item)
        for length in range(min(len(doc), len(item)), least - 1, -1):
            for j in range(len(item) - length + 1):
                for i in range(len(doc) - length + 1):
                    if doc[i : i + length] == item[j : j + length] and all(unused[i : i + length]) and not any(covered[j : j + length]):
                        unused[i : i + length], covered[j : j + length] = [False] * length, [True] * length
        return covered

    rng = np.random.default_rng(5)
    for _ in range(150):
        item = rng.integers(0, 12, rng.integers(3, 40))
        cuts = [item[a : a + rng.integers(2, 20)] for a in rng.integers(0, len(item), 4)]
        doc = np.concatenate([np.append(cut, rng.integers(0, 30, rng.integers(0, 4))) for cut in cuts])
        got = decontamination.tile(decontamination.mix(doc.astype(np.uint64)), decontamination.mix(item.astype(np.uint64)), 3)
        assert got.tolist() == plain(doc.tolist(), item.tolist(), 3)


def test_long_texts_are_tiled_fast():
    rng = np.random.default_rng(6)
    doc, item = (rng.integers(0, 2**63, n, np.uint64) for n in (100_000, 2_000))
    for k in range(0, 2_000, 50):  # scattered pieces of many lengths
        doc[k * 40 : k * 40 + 5 + k % 40] = item[k : k + 5 + k % 40]
    began = time.process_time()
    assert 0.2 < decontamination.tile(doc, item, 5).mean() < 0.8
    assert time.process_time() - began < 1


def test_leaks_are_found_whatever_the_signs_and_script(spark):
    """Made-up benchmark items that stand in documents with other spaces, quotes and dashes."""
    english, japanese = 'the "old" mill - by the river - grinds no more corn', "古い水車は川のそばで静かに回っている"
    texts = {1: "So: " + english, 2: english.replace(" ", "\u00a0"), 3: "x " + english.replace('"', "\u201d").replace("-", "\u2014"), 4: "昔、" + japanese + "。", 5: "川と水車"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, english), (2, japanese)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 2)}
