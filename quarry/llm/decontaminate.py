"""Finds benchmark items inside training documents.

A test item is short and a document may be long, so their similarity says little; what
counts is how much of the item the document contains. Items are partitioned by size, and
each partition has its own MinHash sketch length: the smallest shingle hashes of an item,
one more than a match may lack. A document that contains enough of the item therefore
holds at least one hash of its sketch. Such candidates are verified by counting the
item's shingles in the document exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.filters import key_filter, maybe_member
from quarry.llm.shingles import PUNCTUATION, distinct, shingled
from quarry.sources.store import Workspace

SHINGLE_WORDS = 5
MISSING_PARTS = 4  # a match may lack one part in so many, so it holds 75 % of the item


def sketch_length(n_shingles: int) -> int:
    """Hashes in the sketch of items of this size. Sizes from one power of two up to the
    next form a partition, which takes what its largest items need."""
    return min(n_shingles, (2 ** n_shingles.bit_length() - 1) // MISSING_PARTS + 1)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item in shingled(batch.column(1), SHINGLE_WORDS, PUNCTUATION):
            tokens = distinct(item.hashes)
            n = len(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0)[item.row].as_py()] * n, pa.int64()), pa.array(np.full(n, n)),
                 pa.array(tokens.view(np.int64)), pa.array(np.arange(n) < sketch_length(n) if n else np.zeros(0, bool))],
                ["item_id", "n", "token", "in_sketch"])


def _document_hits(any_shingle, sketches):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens = [], []
            for doc in shingled(batch.column(1), SHINGLE_WORDS, PUNCTUATION):
                hits = doc.hashes[maybe_member(any_shingle.value, doc.hashes)]
                if len(hits) and maybe_member(sketches.value, hits).any():
                    tokens.append(distinct(hits).view(np.int64))
                    ids += [batch.column(0)[doc.row].as_py()] * len(tokens[-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(tokens) if tokens else np.zeros(0, np.int64))], ["doc_id", "token"])
    return run


def find_contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least 75 %: (doc_id,
    item_id, n_shared, n_shingles, containment).

    ``documents`` has doc_id and text, ``items`` has item_id and text; other columns are
    ignored. A shingle is five words; case and ASCII punctuation don't count. An item of
    fewer words matches only documents that consist of the same words. Null ids, null
    texts and texts without words match nothing. Rows with one id are taken together."""
    spark = documents.sparkSession
    with Workspace(spark, "contamination") as work:
        shingles = work.keep(items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                             .where("item_id is not null").mapInArrow(_item_shingles, "item_id long, n long, token long, in_sketch boolean").distinct(), "items")
        any_shingle = spark.sparkContext.broadcast(key_filter(shingles, "token"))
        sketches = spark.sparkContext.broadcast(key_filter(shingles.where("in_sketch"), "token"))
        hits = work.keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .where("doc_id is not null").mapInArrow(_document_hits(any_shingle, sketches), "doc_id long, token long"), "hits").distinct()
        candidates = hits.join(shingles.where("in_sketch"), "token").select("doc_id", "item_id").distinct()
        shared = (hits.join(shingles, "token").groupBy("doc_id", "item_id")
                  .agg(F.count("*").alias("n_shared"), F.max("n").alias("n_shingles")))
        return work.result(shared.join(candidates, ["doc_id", "item_id"], "left_semi")
                           .where(MISSING_PARTS * F.col("n_shared") >= (MISSING_PARTS - 1) * F.col("n_shingles"))
                           .withColumn("containment", F.least(F.lit(1.0), F.col("n_shared") / F.col("n_shingles"))))
