"""Importance resampling: draws a training set that resembles good text.

Two generative models of hashed n-grams are counted, one over text that is known to be
good (the target), one over all documents (the raw text). The ratio of the probabilities
that they give to a document is its importance. Adding Gumbel noise to the logarithm and
keeping the largest values draws documents without replacement in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import PUNCTUATION, WHITESPACE, mix, slices, words
from quarry.sources.store import Workspace

BUCKETS = 10_000
TARGET_ROWS = 20_000  # labelled good documents that the target model is counted from
SMOOTHING = 1.0
BOUNDARY_ROWS = 20_000

_TEXT = bytes(c for c in range(256) if c not in PUNCTUATION or c in WHITESPACE)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of the n-grams of a run of texts, with the texts' bounds: words, runs of
    signs, and pairs of neighbouring words."""
    for first, data, offsets in slices(texts):
        found, rows = [], []
        for salt, separators in enumerate((PUNCTUATION, _TEXT)):
            hashes, _, _, bounds = words(data, offsets, separators)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            found.append(mix(hashes + np.uint64(salt)))
            rows.append(row)
            if not salt:
                same = row[1:] == row[:-1]
                found.append(mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same])
                rows.append(row[1:][same])
        yield first, (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(rows)


def _count(target_ids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            good = np.isin(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False), target_ids.value) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for first, buckets, rows in features(batch.column(1)):
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[good[first + rows]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])
    return run


def _log_ratios(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for first, buckets, rows in features(batch.column(1)):
                part = np.bincount(rows, weights.value[buckets])
                sums[first:first + len(part)] += part
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums)], ["doc_id", "log_ratio"])
    return run


def largest(rows: DataFrame, column: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest values, ties by the smaller ``tie_break``. Counts
    over ever narrower ranges find the range that holds the last value; only rows of that
    range are sorted."""
    low, high, above = *rows.agg(F.min(column), F.max(column)).first(), 0
    if low is None or k <= 0:
        return rows.limit(0)
    value = F.col(column)
    while True:
        width = (high - low) / 1000
        bin_ = F.least(F.lit(999), F.floor((value - low) / width)) if width > 0 else F.lit(0)
        counts = {r[0]: r[1] for r in rows.where(value.between(low, high)).groupBy(bin_.cast("int").alias("bin")).agg(F.count("*")).collect()}
        last = None
        for b in sorted(counts, reverse=True):
            if above + counts[b] >= k:
                last = b
                break
            above += counts[b]
        if last is None:  # fewer rows than asked for
            return rows
        inside = rows.where(value.between(low, high) & (bin_ == last))
        low, high = inside.agg(F.min(column), F.max(column)).first()
        if counts[last] <= BOUNDARY_ROWS or low == high:
            break
    edge = rows.where(value.between(low, high)).orderBy(F.desc(column), tie_break).limit(k - above)
    return rows.where(value > high).union(edge)


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1) -> DataFrame:
    """Draws ``share`` of the documents: (doc_id, log_ratio, sampling_key), a row for each
    document drawn. ``documents`` has doc_id and text, ``labels`` has doc_id and quality
    (1: good); other columns are ignored. Without a ``share``, as large a part is drawn
    as is good among the labelled documents.

    The target model is counted from at most TARGET_ROWS good documents, the raw model
    from all. Null and empty texts have a log ratio of 0. The noise depends on the seed
    and the id only, so a draw can be repeated; rows with the same id and text are drawn
    or left together, but for ties at the very end of the sample."""
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if share is None:
        share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS).toPandas()
    target_ids = spark.sparkContext.broadcast(np.sort(good["doc_id"].to_numpy(np.int64)))
    counts = docs.mapInArrow(_count(target_ids), "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = (np.bincount(counts["bucket"].astype(int), counts[x], BUCKETS) + SMOOTHING for x in ("raw", "target"))
    weights = spark.sparkContext.broadcast(np.log(target / target.sum()) - np.log(raw / raw.sum()))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2**53)
    with Workspace(spark, "resampled-documents") as work:
        scored = work.keep(docs.mapInArrow(_log_ratios(weights), "doc_id long, log_ratio double")
                           .withColumn("sampling_key", F.col("log_ratio") - F.log(-F.log(uniform))), "scored")
        return work.result(largest(scored, "sampling_key", round(share * scored.count()), "doc_id"))
