"""Removal of passages that earlier documents hold, against a plain version. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm import passages
from quarry.llm.passages import remove_known_passages


def plain(docs):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs]
    first = {}
    for i, words in split:
        for p in range(len(words) - 49):
            window = tuple(words[p:p + 50])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    rows = []
    for i, words in split:
        gone = set()
        for p in range(len(words) - 49):
            if i is not None and first[tuple(words[p:p + 50])] < i:
                gone.update(range(p, p + 50))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        rows.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(rows, key=str)


def made_up_documents():
    rng = random.Random(3)
    vocabulary = ["é", "Ab", "ab", "x\x1cy", " ", "zz", "q1", "😀", "was", "it"]
    text = lambda n: [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(n)]
    shared = [text(n) for n in (49, 50, 51, 93, 180, 400)]
    docs = []
    for i in range(120):
        words = text(rng.randrange(80))
        for _ in range(rng.randrange(4)):
            source = rng.choice(shared)
            a = rng.randrange(len(source))
            words += source[a:] if rng.random() < .5 else source
            if rng.random() < .5:
                words[rng.randrange(len(words))] = "edited"
            words += text(rng.randrange(40))
        docs.append((i * 3, "".join(w + rng.choice([" ", "\n", " \t", "\x0b"]) for w in words)))
    docs += [(d[0] + 1000, d[1]) for d in docs[:40]]  # whole copies
    docs += [(7, None), (8, ""), (9, " \n "), (10, "same " * 130), (11, "same " * 60), (None, docs[5][1]), (6, docs[9][1]), (6, docs[9][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("piece_bytes, shard_bytes", [(passages.PIECE_BYTES, passages.SHARD_BYTES), (700, 20_000)])
def test_passages_are_removed_as_by_a_plain_search(spark, monkeypatch, piece_bytes, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    docs = made_up_documents()
    found = remove_known_passages(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("text", "doc_id", "1 as shard", "2 as first"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs)
    with monkeypatch.context() as smaller:  # the same in this process, with texts cut into pieces
        smaller.setattr(passages, "PIECE_BYTES", piece_bytes)
        wanted = plain([(1, docs[0][1] + " ".join(map(str, range(300)))), (2, "x " * 400 + " ".join(map(str, range(20, 290))))])[1]
        finder = passages.PassageFinder([" ".join(map(str, range(300))).encode()], [1])
        text = passages.tidy("x " * 400 + " ".join(map(str, range(20, 290))))
        covered = finder.covered(text, passages.np.flatnonzero(text == 32), 2)
        assert (len(covered), covered.sum()) == wanted[1:3]


def test_no_documents(spark):
    assert remove_known_passages(spark.createDataFrame([], "doc_id long, text string"), with_text=False).collect() == []
