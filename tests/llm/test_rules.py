"""Repetition rules and the audit of filters, against plain recounts of made-up and given texts."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import filter_audit, queries, repetition
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text: str | None) -> tuple[list[int], list[float]]:
    """The measures of one text, counted word by word."""
    text = text or ""
    words, seen, windows = WORD.findall(text), set(), Counter()
    windows.update(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    again = []
    for line in filter(WORD.search, text.split("\n")):
        if line in seen:
            again.append(sum(map(len, WORD.findall(line))))
        seen.add(line)
    shares = []
    for length in repetition.NGRAM_SHARES:
        grams, covered = set(), set()
        for i in range(len(words) - length + 1):
            gram = tuple(words[i : i + length])
            if gram in grams:
                covered.update(range(i, i + length))
            grams.add(gram)
        shares.append(sum(len(words[i]) for i in covered))
    counts = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(again), len(repeated)]
    return counts, [share / max(1, len(text)) for share in [*shares, sum(again)]]


def test_repetition_equals_a_plain_recount():
    rng = random.Random(1)  # made-up texts of few words, odd white space and repeated lines
    parts = ["a", "b", "a b c d e f", " ", "\n", "\t", "é", "日本", "#", "x|y", " ", "\x1c", "\x0b", "\r\n", " the cat sat by the door\n"]
    texts = [None, "", "a", " ", "\n\n", *("".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(200)), "word " * 30_000 + "x"]
    for some in (texts, texts[::-1], texts[5:9], texts[:2]):
        found = repetition.measure(pa.array(some, pa.string()))
        for i, text in enumerate(some):
            counts, shares = recount(text)
            assert [int(c[i]) for c in (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words)] == counts
            assert np.allclose(found.shares[i], shares)


def test_repetition_rules(spark):
    plain = " ".join(f"w{k}" for k in range(90))
    line = " ".join(f"v{k}" for k in range(30)) + "\n"
    texts = {1: plain, 2: plain + "\n" + line * 2, 3: "spam ham eggs " * 40, 4: "too short", 5: None, 6: "", 7: plain}
    docs = spark.createDataFrame([(k, t, "own") for k, t in texts.items()], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert {k: (r.base_failed, r.kept) for k, r in rows.items()} == {
        1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False), 5: (True, False), 6: (True, False), 7: (False, True)}
    assert repetition.judge_repetition(docs.limit(0)).count() == 0


def test_potentials_give_shapley_values():
    removed = np.random.default_rng(3).integers(0, 50, 32)
    removed[0] = 0
    potential = filter_audit.potentials(removed)
    for i in range(5):
        total = 0
        for order in permutations(range(5)):
            before = sum(1 << k for k in order[: order.index(i)])
            total += removed[before | 1 << i] - removed[before]
        assert potential[31] - potential[31 ^ 1 << i] == total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filter_audit_equals_filtering_in_every_order(spark, scale):
    root = data_root(scale)
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    first: dict[str, int] = {}
    for d in docs:
        if d.doc_id is not None:
            first[d.text or ""] = min(d.doc_id, first.get(d.text or "", d.doc_id))
    failing = []
    for d in docs:
        text = d.text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": d.doc_id is not None and first[text] < d.doc_id,
        }
        label = labels.get(d.doc_id)
        failing.append((d.source or "", {k for k, v in fails.items() if v}, bool(label and label.quality == 1), bool(label and label.toxic == 1)))
    want, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        mine = [f for f in failing if f[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f[1] for f in mine) - len(gone), sum(f[1] == {name} for f in mine),
                    sum(f[2] for f in gone), sum(f[3] for f in gone)]
    rows = queries.document_filter_audit(spark, root).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, copy string")
    judged = filter_audit.document_failures(docs)
    assert filter_audit.interactions(judged, judged["source"], {"A": judged["short"]}, {}).count() == 0
