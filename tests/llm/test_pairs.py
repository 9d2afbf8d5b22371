"""Operators that compare documents with each other, against brute force. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jaccard_join, repeats
from quarry.llm.decontaminate import find_contamination, sketch_length
from quarry.llm.jaccard_join import index_entries, link_similar
from quarry.llm.nearest import search_block, top_inner_products
from quarry.llm.repeats import remove_repeats
from quarry.llm.resample import largest, resample

SCHEMA = "doc_id long, text string"


def shingle_set(text, pattern=r"[^\x20\x09-\x0D]+"):
    words = re.findall(pattern, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_by_brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    rows = []
    for i in range(150):  # a large group of near copies, of several lengths
        words = base[:rng.choice([9, 10, 12, 60, 90, 120, 120, 120])]
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 8])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "a b"), (203, "A  b"), (204, "a"), (205, " \n"), (3, rows[3][1])]
    found = link_similar(spark.createDataFrame(rows, SCHEMA).withColumn("n", F.lit(1)).repartition(5))
    assert sorted(map(tuple, found.collect())) == linked_by_brute_force(rows)


def test_similar_documents_of_an_empty_table(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_sets_share_an_index_entry_whatever_is_frequent():
    rng = np.random.default_rng(5)
    for _ in range(400):
        n = int(rng.integers(1, 120))
        pool = rng.integers(1, 2**63, 2 * n + 8, dtype=np.uint64)
        frequent = np.sort(pool[rng.random(len(pool)) < rng.choice([0, 0.5, 0.95, 1])])
        a = set(pool[:n].tolist())
        b = set(a)
        while True:  # take tokens away or add others as long as the sets stay similar
            c = b ^ {int(rng.choice(pool))}
            if 4 * len(a & c) < 3 * len(a | c):
                break
            b = c
        (s1, k1, p1), (s2, k2, p2) = (index_entries(np.array(sorted(x), np.uint64), frequent) for x in (a, b))
        shared = len(set(s1.tolist()) & set(s2.tolist())) + len(set(k1.tolist()) & set(k2.tolist()))
        assert shared >= (max(1, min(len(a), len(b)) // jaccard_join.EXTRA) if p1 and p2 else 1)


def test_sets_that_share_only_a_passage_are_not_brought_together(spark):
    rng = random.Random(8)
    # Sets of 160 tokens share at least 7 entries with a partner: the pairs (2k, 2k + 1) do, and all share 6 others.
    rows = [(entry, cls, 1, cls) for entry in range(6) for cls in range(60)]
    rows += [(100 + 10 * (cls // 2) + j, cls, 1, cls) for cls in range(40) for j in range(rng.choice([1, 4]))]
    rows += [(1000 + j, cls, 1, cls) for j in range(7) for cls in (70, 71, 72)] + [(0, 80, 1, 80)]  # set 80 has no plain prefix
    sizes = spark.createDataFrame([(cls, 160, cls != 80) for cls in range(90)], "cls long, n long, plain boolean")
    found = jaccard_join._telling(spark.createDataFrame(rows, "entry long, cls long, weight long, label long"), sizes).collect()
    under = {}
    for r in found:
        under.setdefault(r.cls, set()).add(r.entry)
    assert all(under[2 * k] & under[2 * k + 1] for k in range(20))
    assert under[70] & under[71] & under[72] and under[80] == {0}
    assert not any(cls in under for cls in range(40, 60)) and not any(entry < 6 for cls in range(40) for entry in under[cls])


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(50)) for _ in range(n))
    items = [(i, text(rng.randrange(5, 60))) for i in range(30)] + [(90, None), (91, "too short"), (92, "")]
    docs = []
    for i in range(60):
        words = items[i % 30][1].split()
        cut = words[:max(1, round(len(words) * rng.choice([0.5, 0.7, 0.8, 0.9, 1])))]
        docs.append((i, f"{text(rng.randrange(3000))} {' '.join(cut).upper()}. {text(50)}"))
    docs += [(100, None), (101, ""), (102, "Too short!"), (5, docs[5][1])]
    pattern = r"[a-z0-9\x80-\U0010ffff]+"
    expected = {(d, i) for d, t in docs for i, s in items if shingle_set(s, pattern)
                and 4 * len(shingle_set(t, pattern) & shingle_set(s, pattern)) >= 3 * len(shingle_set(s, pattern))}
    found = find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert (102, 91) in expected and len(expected) > 20


def test_a_sketch_is_longer_than_what_a_match_may_lack():
    assert all(min(n, n // 4 + 1) <= sketch_length(n) <= n for n in range(1, 3000))


@pytest.mark.parametrize("common", [repeats.COMMON, 3])
def test_repeated_passages_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (150, 200, 201, 260, 500)]
    part = lambda: rng.choice([rng.choice(passages), "".join(rng.choice("xyz") for _ in range(rng.randrange(150)))])
    rows = [(i, "".join(part() for _ in range(rng.randrange(6)))) for i in range(150)]
    rows += [(900, None), (901, "a" * 199), (902, "a" * 200), (903, "b" * 201), (904, "ab" * 2000), (905, "c" * 200), (906, "c" * 200)]
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(b[k:k + 200] for _, b in texts for k in range(len(b) - 199))
    expected = []
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            gone[k:k + 200] |= seen[b[k:k + 200]] > 1
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        expected.append((i, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(7)).drop("kept")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(20, rows[20][1]), (20, rows[7][1]), (400, None), (420, [1.0, None] * 4), (440, [float("nan")] * 8), (460, [float("inf")] * 8), (None, rows[1][1])]
    usable = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    expected = []
    for a, (i, v) in enumerate(usable):
        if i % 20 == 0:
            scores = sorted((-int(v @ w), j) for b, (j, w) in enumerate(usable) if a != b)[:5]
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("size", [50, 2**28])  # products of large components need exact integers
def test_far_vectors_are_left_out_without_losing_any(size):
    rng = np.random.default_rng(3)
    centres = rng.integers(-size, size, (12, 6))
    vectors = centres[rng.integers(0, 12, 4000)] + rng.integers(-2, 3, (4000, 6))
    ids = rng.permutation(4000) // 2
    a, b, score = search_block(vectors[:300], np.arange(300), vectors, np.arange(4000), ids, centres.astype(float), 7)
    found = {i: [] for i in range(300)}
    for i, j, s in zip(a, b, score):
        found[i].append((-int(s), int(ids[j])))
    exact = vectors.astype(object)
    for i in range(300):
        assert found[i] == sorted((-s, int(ids[j])) for j, s in enumerate(exact @ exact[i]) if j != i)[:7]


def test_search_takes_no_longer_than_some_products_of_matrices():
    rng = np.random.default_rng(5)
    vectors = np.floor(64 * rng.normal(size=(8192, 64)) / 8).astype(np.int64)
    began = time.process_time()
    search_block(vectors[:1024], np.arange(1024), vectors, np.arange(8192), np.arange(8192), vectors[:24].astype(float), 20)
    took, began = time.process_time() - began, time.process_time()
    for _ in range(20):
        np.sort(vectors[:1024].astype(float) @ vectors.T.astype(float)[:, :1024])
    assert took < 5 * (time.process_time() - began)


def test_nearest_vectors_of_rare_lengths(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(300)]
    rows += [(1000 + 20 * n + j, [1.0 + j] * n) for n in range(3, 43) for j in (0, 1)]  # more lengths than pivots
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") >= 1000, k=5)
    expected = [(1000 + 20 * n + j, 1, 1000 + 20 * n + 1 - j, 2 * n * 64 * 64) for n in range(3, 43) for j in (0, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_largest_rows_with_ties(spark):
    rows = spark.createDataFrame([(i, float(i // 7)) for i in range(700)], "id long, x double")
    for k in (0, 1, 10, 699, 700, 900):
        expected = sorted(range(700), key=lambda i: (-(i // 7), i))[:k]
        assert sorted(r.id for r in largest(rows, "x", k, "id").collect()) == sorted(expected)


def test_resampling_prefers_text_like_the_good_one(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice("the of and in to is was for".split()) for _ in range(40))
    bad = lambda: " ".join(rng.choice("win $$$ now click !!! free".split()) for _ in range(40))
    docs = [(i, good() if i % 4 else bad()) for i in range(400)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    drawn = [r.doc_id for r in resample(spark.createDataFrame(docs, SCHEMA), labels, share=0.7).collect()]
    assert len(drawn) == round(0.7 * 402) and sum(i < 1000 and i % 4 == 0 for i in drawn) <= 3
