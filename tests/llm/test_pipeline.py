"""Stages of the corpus pipeline that decide which documents stay. All texts are made up for the
tests."""

from __future__ import annotations

import random

from corpus_pipeline import one_of_each_group
from quarry.llm.language import letters


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    text = lambda: " ".join(str(rng.randrange(10_000)) for _ in range(80))
    a, b, c = text(), text(), text()
    docs = [(5, a), (3, a + " end"), (9, a), (5, b), (7, c), (7, c), (8, None), (2, ""), (None, text())]
    columns = "doc_id long, text string, lang string"
    kept = one_of_each_group(spark, spark.createDataFrame([(*d, "en") for d in docs], columns), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("doc_id is not null and text is not null").collect()) == sorted([(3, a + " end"), (5, b), (7, c), (2, "")])
    assert kept.count() == 6 and kept.columns == ["doc_id", "text", "lang"]


def test_numerals_are_no_letters():
    assert letters("½ ² ①② 12_") == letters(None) == b""
    assert letters("Ça va, 3!") == " ça va ".encode() and letters("一二") == " 一二 ".encode()
