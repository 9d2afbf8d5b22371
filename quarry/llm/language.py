"""Language identification by compression.

Text packs best behind text of its own language. For each language, a sample of texts
serves as a raw-content dictionary of the zstandard compressor. A text is encoded with
each dictionary, and the shortest result names its language.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_TEXTS = 400  # texts a language for its dictionary
DICTIONARY_BYTES = 64 * 1024
MAX_LANGUAGES = 500
LEVEL = 5
SHORT_BYTES = 300  # shorter texts are encoded in several word orders
PART_BYTES = 512  # longer texts are encoded in parts of this size
MIN_MARGIN = 0.05  # of the best size; a narrower lead is rejected
TOO_SHORT = 50  # bytes of letters below which a narrow lead says nothing

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, with a space around each; empty without letters."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Fractions, circled numbers and the like count as signs of a word, but are no letters.
    return f" {words} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def learn_dictionaries(documents: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language of the rows where ``learn_from`` holds and the
    language is not null: at most SAMPLE_TEXTS texts of each, picked by a hash of the id.
    Lines that stand under several languages say nothing about one and are left out."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    docs = documents.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), learn_from.alias("learn"))
    docs = docs.where("learn and lang is not null and text is not null")
    picked = docs.select("id", "lang").withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).limit(SAMPLE_TEXTS * MAX_LANGUAGES)
    texts = docs.select("id", "lang", "text").join(F.broadcast(picked.select("id", "lang").distinct()), ["id", "lang"])
    # What fills a dictionary is bounded: texts in hash order, until there is enough.
    texts = texts.select("id", "lang", F.substring("text", 1, DICTIONARY_BYTES).alias("text")).dropDuplicates(["id", "lang"])
    so_far = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    texts = texts.withColumn("before", so_far - F.length("text")).where(F.col("before") < 2 * DICTIONARY_BYTES)
    lines, under = defaultdict(list), defaultdict(set)
    for row in texts.orderBy(F.xxhash64("id"), "id").collect():
        for line in row.text.split("\n"):
            if words := letters(line):
                if row.lang not in under[words]:
                    lines[row.lang].append(words)
                under[words].add(row.lang)
    return {lang: b"".join(x for x in found if len(under[x]) == 1)[:DICTIONARY_BYTES] for lang, found in sorted(lines.items())}


class Compressors:
    """One compressor for each language, built once in a task."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        # short matches count, since syllables tell languages apart
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=3, write_content_size=0)
        self._by_lang = {}
        for lang, content in dictionaries.items():
            if len(content) >= 8:
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=settings)
                self._by_lang[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score, and whether it is rejected. The score is the probability that the
        code lengths imply."""
        words = letters(text)
        if not words or not self._by_lang:
            return UNDETERMINED, 0.0, True
        # Behind a long text a dictionary no longer helps, so each part of it gets its own.
        forms, copies = [words[i:i + PART_BYTES] for i in range(0, len(words), PART_BYTES)], 1
        if len(words) < SHORT_BYTES:  # whole bytes are too coarse for one short text
            parts = words.split()
            forms = [b" " + b" ".join(parts[i:] + parts[:i]) + b" " for i in range(min(len(parts), 16))]
            forms += [form * 2 for form in forms]
            copies = len(forms)
        sizes = sorted((sum(len(c.compress(x)) for x in forms) / copies, lang) for lang, c in self._by_lang.items())
        best = sizes[0][0]
        others = sum(2.0 ** max(-1000.0, 8 * (best - size)) for size, _ in sizes[1:])
        narrow = len(sizes) > 1 and sizes[1][0] - best < MIN_MARGIN * best
        return sizes[0][1], 1 / (1 + others), narrow and len(words) >= TOO_SHORT


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text") -> DataFrame:
    """Adds lang_pred, lang_score (0 to 1) and lang_rejected to every row, replacing
    columns of those names. Text that is null or has no letter is ``und`` with score 0.
    Rejected are such texts and those whose best language leads by less than MIN_MARGIN,
    unless they are shorter than TOO_SHORT.
    Ties go to the first language by name. Long texts are encoded whole, in parts."""
    known = documents.sparkSession.sparkContext.broadcast(dictionaries)
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_rejected": pa.bool_()}
    rest = documents.drop(*added)
    names = rest.columns
    at = names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(known.value)
        for batch in batches:
            found = [compressors.classify(text.as_py()) for text in batch.column(at)]
            new = [[f[0] for f in found], [f[1] for f in found], [f[2] for f in found]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, kind) for x, kind in zip(new, added.values()))], [*names, *added])

    schema = rest.selectExpr("*", "'' lang_pred", "0d lang_score", "false lang_rejected").schema
    for field in schema.fields:
        field.nullable = True
    return rest.mapInArrow(run, schema)
