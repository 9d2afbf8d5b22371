"""The audit of text filters and the manifest of a dataset, against plain versions. All texts
are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from quarry.llm.filter_audit import audit_filters
from quarry.llm.manifest import build_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mask int, tree string, place string"


def made_up_documents():
    rng = random.Random(11)
    words = ["é", "Ab", "AB", "$x", "was", "it", "over", "😀", "\xa0"]

    def text():
        n = rng.choice([0, 3, 60, 99, 100, 101, 140])
        kind = rng.random()
        return rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t ", "\x0b"]).join(
            (rng.choice(words) if rng.random() < kind else "") + str(rng.randrange(400)) for _ in range(n)) + rng.choice(["", "\r\n"])

    docs = []
    for i in range(300):
        body = rng.choice(docs)[1] if docs and rng.random() < .3 else text()
        docs.append((i, body, rng.choice(["en", "de", "", None]), rng.choice(["a", "a", "a", "b", "ß", "", None]), rng.choice([None, 5])))
    docs += [(400, None, "en", "lone", 0), (None, docs[4][1], "en", "a", 1), (None, None, None, None, None), docs[7], docs[7]]
    rng.shuffle(docs)
    return docs


def frame(spark, docs):
    """With columns that clash with names used inside."""
    return spark.createDataFrame([(*d, 1, "x", "y") for d in docs], SCHEMA).repartition(5)


def plain_audit(docs, labels):
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    fails = []
    for i, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": i is not None and first[text] < i}
        fails.append((i, lang or "", {f for f, bad in failed.items() if bad}))
    rows = {}
    for part in {p for _, p, _ in fails}:
        mine = [(i, bad) for i, p, bad in fails if p == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i, bad in left if f in bad]
                left = [(i, bad) for i, bad in left if f not in bad]
                rows[part, order, step] = [len(left), len(gone), sum(f in bad for _, bad in mine) - len(gone), sum(bad == {f} for _, bad in mine),
                                           sum(i in good for i in gone), sum(i in toxic for i in gone)]
    total = {}
    for (part, order, step), metrics in rows.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + metrics[1]
    return {(p, o, s): (*m, total[p, o[s - 1]]) for (p, o, s), m in rows.items()}


def test_filters_in_every_order(spark):
    docs = made_up_documents()
    rng = random.Random(2)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)] + [(8, 1, 1), (8, 1, 0), (None, 1, 1)]
    found = audit_filters(frame(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == plain_audit(docs, labels)


def test_filters_with_very_many_parts(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.col("id").cast("string").alias("lang"))
    found = audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert found.count() == 4000 * 600


def plain_manifest(docs, change):
    H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, text: H(*map(field, (d[0], d[3], d[2], d[4], text)))

    def tree(nodes):
        """The root, and for each node what lies left and right of it on each level."""
        proofs, levels, place = [[] for _ in nodes], nodes, list(range(len(nodes)))
        while len(levels) > 1:
            runs = [levels[k:k + 16] for k in range(0, len(levels), 16)]
            for proof, p in zip(proofs, place):
                proof.append(("".join(runs[p // 16][:p % 16]), "".join(runs[p // 16][p % 16 + 1:])))
            levels, place = [H(*run) for run in runs], [p // 16 for p in place]
        return levels[0], proofs

    sources = {}
    for d in docs:
        sources.setdefault(d[3], []).append(d)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        sources[s].sort(key=lambda d: (d[0] is not None, d[0] or 0, leaf(d, d[1])))
        trees[s] = tree([leaf(d, d[1]) for d in sources[s]])
    root, above = tree([trees[s][0] for s in order])
    rows = []
    for s, upper in zip(order, above):
        for d, proof in zip(sources[s], trees[s][1]):
            folded = leaf(d, change(d))
            for left, right in proof + upper:
                folded = H(left, folded, right)
            rows.append((d[0], leaf(d, d[1]), trees[s][0], root, H(*(x for pair in proof + upper for x in pair)), folded, folded == root))
    return sorted(rows, key=str)


def test_manifest(spark):
    docs = made_up_documents() + [(1000 + i, "x", "en", f"s{i}", 1) for i in range(40)]
    change = lambda d: d[1] if d[1] is None or d[0] is None or d[0] % 3 else d[1].replace("A", "a")
    altered = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "A", "a")).otherwise(F.col("text"))
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for some in (docs, docs[:1], docs[:17]):
        found = build_manifest(frame(spark, some), altered).select(columns).collect()
        assert sorted(map(tuple, found), key=str) == plain_manifest(some, change)
    assert all(r.verified for r in build_manifest(frame(spark, docs)).collect())


def test_no_documents(spark):
    none = frame(spark, [(1, "", "", "", 1)]).where("doc_id > 1")
    assert build_manifest(none).collect() == []
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
