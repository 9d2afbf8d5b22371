"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters, accents and digits written for
letters do not hide a word. One pass of an Aho-Corasick automaton then finds all lexicon
words and all exception phrases, in which a lexicon word is harmless. The weights found
are divided by the square root of the text's length in words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.store import Workspace

SAMPLE_ROWS = 20_000  # labelled documents that the lexicon is learned from
MIN_DOCUMENTS = 5  # in which a word must occur in surroundings of its own
MIN_SHARE = 0.8  # of its surroundings that must be toxic
MAX_ENTRIES = 20_000

# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("авеікмнорстухјѕԁԛԝαβεικνορτυχ", "abeikmhopctyxjsdqwabeiknoptux", strict=True))
# Digits and signs written for letters. i and l share the digit 1, so they fold together.
_WRITTEN_FOR = {"0": "o", "1": "l", "i": "l", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_FOLDED = str.maketrans({**{k: _WRITTEN_FOR.get(v, v) for k, v in _LOOKALIKES.items()}, **_WRITTEN_FOR,
                         **{chr(mark): None for mark in range(0x300, 0x370)}, "\u200b": None, "\u00ad": None})
_NOT_WORD = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Words in their folded form, with a space around each."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return f" {_NOT_WORD.sub(' ', text.translate(_FOLDED)).strip()} "


@dataclass
class Lexicon:
    """Folded words with their weights, harmless phrases of two words, and the strength
    (weight by root of length) from which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: list[str]
    threshold: float = 1.0


class Matcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self._threshold = lexicon.threshold
        self._automaton = ahocorasick.Automaton()
        for word, weight in lexicon.weights.items():
            self._automaton.add_word(f" {word} ", (len(word) + 2, weight))
        for phrase in lexicon.exceptions:
            self._automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(self._automaton):
            self._automaton.make_automaton()

    def strength(self, text: str | None) -> float:
        """Weight of the lexicon words outside exception phrases, by the root of length."""
        folded = fold(text)
        if not len(self._automaton):
            return 0.0
        found = [(end - length + 1, end, weight) for end, (length, weight) in self._automaton.iter(folded)]
        if not found:
            return 0.0
        harmless = [(a, b) for a, b, weight in found if not weight]
        total, k, reach = 0.0, 0, -1
        for a, b, weight in sorted(x for x in found if x[2]):
            while k < len(harmless) and harmless[k][0] <= a:
                reach, k = max(reach, harmless[k][1]), k + 1
            total += 0.0 if b <= reach else weight
        return total / math.sqrt(max(1, folded.count(" ") - 1))

    def score(self, text: str | None) -> float:
        x = self.strength(text)
        return x / (x + self._threshold)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic, doc_id in zip(*batch.columns):
            words = ["", *fold(text.as_py()).split(), ""]
            yield pa.RecordBatch.from_arrays([pa.array(words[1:-1], pa.string()), pa.array(words[:-2], pa.string()), pa.array(words[2:], pa.string()),
                                              pa.array([toxic.as_py()] * (len(words) - 2), pa.int32()),
                                              pa.array([doc_id.as_py()] * (len(words) - 2), pa.int64())], ["word", "before", "after", "toxic", "doc_id"])


def learn_lexicon(documents: DataFrame, labels: DataFrame, learn_from: Column) -> Lexicon:
    """Learn from labelled documents where ``learn_from`` (on the label rows) holds.

    A bounded sample is used: the SAMPLE_ROWS label rows that a hash of the id puts
    first. Words are counted by the documents that bring new surroundings, so copies of one
    text count once. A phrase of two words around a lexicon word is an exception when its own
    surroundings are mostly clean."""
    sample = (labels.where(learn_from).where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", "doc_id")
    seen = (texts.mapInArrow(_contexts, "word string, before string, after string, toxic int, doc_id long")
            .groupBy("word", "before", "after").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")))
    clean_rate = 1 - (sample.agg(F.avg("toxic")).first()[0] or 0.0)

    def rated(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.count_distinct("doc_id").alias("n"), F.avg("toxic").alias("share")).where(F.col("n") >= MIN_DOCUMENTS)

    with Workspace(documents.sparkSession, "lexicon") as work:
        seen = work.keep(seen, "contexts")
        words = rated(seen, "word").where((F.col("share") >= MIN_SHARE) & (F.length("word") > 2)).orderBy(F.desc("n"), "word").limit(MAX_ENTRIES).collect()
        weights = {r.word: math.log2(1 + r.share / (1 - r.share + 1 / r.n) * clean_rate) for r in words}
        near = seen.where(F.col("word").isin(list(weights))) if weights else seen.limit(0)
        # At the edge of a text there is no neighbour, and so no phrase.
        phrases = [f"{r[0]} {r[1]}" for pair in (("before", "word"), ("word", "after"))
                   for r in rated(near.where((F.col(pair[0]) != "") & (F.col(pair[1]) != "")), *pair).where(F.col("share") <= 1 - MIN_SHARE).limit(MAX_ENTRIES).collect()]
    lexicon = Lexicon(weights, sorted(set(phrases)))
    known = documents.sparkSession.sparkContext.broadcast(lexicon)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([matcher.strength(t.as_py()) for t in batch.column(0)], pa.float64()), batch.column(1)], ["x", "toxic"])

    lexicon.threshold = best_threshold(*texts.mapInArrow(strengths, "x double, toxic int").toPandas().to_numpy(float).reshape(-1, 2).T)
    return lexicon


def best_threshold(strength: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors. It lies halfway down to the next lower strength."""
    values = np.unique(strength[strength > 0])
    if not len(values):
        return 1.0
    missed = np.searchsorted(np.sort(strength[toxic > 0]), values)
    wrong = (toxic == 0).sum() - np.searchsorted(np.sort(strength[toxic == 0]), values)
    k = int(np.argmin(missed + wrong))
    return float(values[k] + (values[k - 1] if k else 0.0)) / 2


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """Adds toxicity (0 to 1; from 0.5 on a text counts as toxic) to every row, replacing
    a column of that name. Null and empty texts score 0. Long texts are read whole."""
    known = documents.sparkSession.sparkContext.broadcast(lexicon)
    rest = documents.drop("toxicity")
    names = rest.columns
    at = names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known.value)
        for batch in batches:
            scores = pa.array([matcher.score(text.as_py()) for text in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "toxicity"])

    return rest.mapInArrow(run, rest.withColumn("toxicity", F.lit(None).cast("double")).schema)
