"""Removes long passages that repeat anywhere in a corpus, byte by byte and exactly.

Sorting every suffix of the corpus would find them, but takes one pass over all suffixes
in order, which doesn't split over a cluster. Here only sampled positions are compared
across documents, and the rest follows from them:

* Each string of REPEAT_BYTES bytes (a window) is represented by the smallest hash of the
  SEED_BYTES-byte strings within it. Equal windows have equal representatives.
* Neighbouring windows mostly share theirs. Such a run is compared as a whole; inside a
  repeated passage, whole runs repeat.
* Only where runs with one representative differ, at the edges of passages, are single
  windows compared, once for each different run. The text of such runs is sent to where
  those with the same representative meet, since it is far smaller than a hash for each of
  its windows. Only for very common representatives are hashes sent, to be spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.filters import key_filter, maybe_member
from quarry.llm.shingles import mix, powers, slices
from quarry.sources.store import Workspace

REPEAT_BYTES = 200
SEED_BYTES = 100
SEEDS = REPEAT_BYTES - SEED_BYTES + 1  # in each window
FILTER_BITS = 26
RUN_WINDOWS = 128  # longer runs are cut, so that a window's place fits in 7 bits
COMPARED_TOGETHER = 1_000_000  # windows, about, that a task compares before sending them on
COMMON = 1000  # runs with one representative, beyond which they don't meet in one task

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _sliding(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Smallest or largest of each SEEDS neighbours, by doubling the width."""
    wide, width = values, 1
    while width * 2 <= SEEDS:
        wide = choose(wide[:-width], wide[width:])
        width *= 2
    count = len(values) - SEEDS + 1
    return choose(wide[:count], wide[SEEDS - width:SEEDS - width + count])


class Hashed:
    """Hashes of any parts of some text."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._inverse = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:-1], out=self._sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self._sums[start + length] - self._sums[start]) * self._inverse[start] + np.uint64(1) * np.asarray(length).astype(np.uint64))


class Runs(Hashed):
    """Runs of windows with one representative, in a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        super().__init__(data)
        count = len(data) - REPEAT_BYTES + 1
        if count <= 0 or np.diff(offsets).max() < REPEAT_BYTES:
            self.row = self.start = self.length = np.zeros(0, np.int64)
            self.seed = self.hash = np.zeros(0, np.uint64)
            self.periodic = np.zeros(0, bool)
            return
        seeds = self._sums[SEED_BYTES:] - self._sums[:-SEED_BYTES]
        seeds *= self._inverse[:len(seeds)]
        seeds = mix(seeds)
        least = _sliding(np.minimum, seeds)
        new = np.ones(count, bool)
        np.not_equal(least[1:], least[:-1], out=new[1:])
        new[offsets[:-1][offsets[:-1] < count]] = True
        first = np.flatnonzero(new)
        row = np.searchsorted(offsets, first, "right") - 1
        length = np.minimum(np.append(first[1:], count), offsets[1:][row] - REPEAT_BYTES + 1) - first  # windows don't cross texts
        pieces = np.maximum(0, -(-length // RUN_WINDOWS))
        skipped = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * RUN_WINDOWS
        self.start = np.repeat(first, pieces) + skipped  # within the slice
        self.length = np.minimum(np.repeat(length, pieces) - skipped, RUN_WINDOWS)
        self.row, self.seed = np.repeat(row, pieces), least[self.start]
        self.hash = self.hashes(self.start, self.length + REPEAT_BYTES - 1) & ~np.uint64(RUN_WINDOWS - 1)
        # Places that represent some window. Two neighbours with one value: the text has a
        # short period there, so windows of one run may be equal.
        most = _sliding(np.maximum, np.concatenate([np.zeros(SEEDS - 1, np.uint64), least, np.zeros(SEEDS - 1, np.uint64)]))
        chosen = seeds[seeds == most]
        self.periodic = np.isin(self.seed, chosen[1:][chosen[1:] == chosen[:-1]])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Representatives with the hash of their run; how often, and whether its windows may
    repeat within it."""
    for batch in batches:
        for _, data, offsets in slices(batch.column(0)):
            runs = Runs(data, offsets)
            pairs = np.stack([runs.seed, runs.hash], 1)
            _, first, n = np.unique(runs.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[first, 0].copy().view(np.int64)), pa.array(pairs[first, 1].copy().view(np.int64)),
                                              pa.array(n), pa.array(runs.periodic[first])], ["seed", "run", "n", "self"])


def _runs(seeds):
    """Runs that may repeat, with the places of their first windows. Equal texts that come
    together count as one, ``n`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row_of, n = np.unique(batch.column(1).to_numpy(), return_index=True, return_counts=True)
            for first, data, offsets in slices(batch.column(0).take(pa.array(row_of))):
                runs = Runs(data, offsets)
                hit = maybe_member(seeds.value, runs.seed)
                row = runs.row[hit]
                yield pa.RecordBatch.from_arrays([pa.array(keys[first + row]), pa.array(runs.start[hit] - offsets[row], pa.int32()), pa.array(runs.length[hit], pa.int32()),
                                                  pa.array(runs.hash[hit].view(np.int64)), pa.array(n[first + row])], ["text_key", "start", "length", "run", "n"])
    return run


def numbered(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the counts, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _texts(seeds, common):
    """The text of each different run, for runs whose representative isn't common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                runs = Runs(data, offsets)
                hit = maybe_member(seeds.value, runs.seed) & ~maybe_member(common.value, runs.seed)
                new = [i for i in np.flatnonzero(hit) if (h := int(runs.hash[i])) not in seen and not seen.add(h)]
                size = runs.length[new] + REPEAT_BYTES - 1
                text = data[np.repeat(runs.start[new], size) + numbered(size)]
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(runs.seed[new].view(np.int64)), pa.array(runs.hash[new].view(np.int64)),
                                                  pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(text)])], ["seed", "run", "text"])
    return run


def _repeated_places(runs: pa.Table) -> pa.RecordBatch:
    """(run, places): the numbers of the windows that stand at several places in these runs."""
    _, first = np.unique(runs["run"].to_numpy(), return_index=True)
    runs = runs.take(pa.array(first)).combine_chunks()
    counts = pc.binary_length(runs["text"]).to_numpy().astype(np.int64) - REPEAT_BYTES + 1
    window = [np.zeros(0, np.uint64)]
    for chunk in runs["text"].chunks:
        for _, data, offsets in slices(chunk):
            n = np.diff(offsets) - REPEAT_BYTES + 1
            window.append(Hashed(data).hashes(np.repeat(offsets[:-1], n) + numbered(n), REPEAT_BYTES))
    window = np.concatenate(window)
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(len(window), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    found = np.bincount(np.repeat(np.arange(len(counts)), counts)[repeated], minlength=len(counts))
    places = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(found)]), pa.int32()), pa.array(numbered(counts)[repeated], pa.int32()))
    keep = pa.array(found > 0)
    return pa.RecordBatch.from_arrays([pa.array(runs["run"].to_numpy()).filter(keep), places.filter(keep)], ["run", "places"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the windows of runs with one representative. The runs come in its order."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows * SEEDS >= COMPARED_TOGETHER:
            runs = pa.Table.from_batches(held)
            seed = runs["seed"].to_numpy()
            whole = int(np.searchsorted(seed, seed[-1]))  # more runs may follow for the last one
            if whole:
                yield _repeated_places(runs.slice(0, whole))
            held, rows = runs.slice(whole).to_batches(), len(seed) - whole
    if rows:
        yield _repeated_places(pa.Table.from_batches(held))


def _windows(seeds):
    """The windows of each different run: (window, place), the place being the run's hash
    with the number of the window in its last bits. Where a window repeats among those that
    a task holds, that is known at once: its places come with keys of their own (odd), and
    one of them also with the window, to compare with other tasks. So a very common passage
    is not sent again and again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, size = set(), [], 0

        def out() -> pa.RecordBatch:
            window, place = (np.concatenate([h[k] for h in held]) if held else np.zeros(0, np.uint64) for k in range(2))
            order = np.argsort(window)
            window, place = window[order], place[order]
            new = np.ones(len(window), bool)
            new[1:] = window[1:] != window[:-1]
            known = ~new
            known[:-1] |= ~new[1:]
            keys = np.concatenate([window[new] & ~np.uint64(1), mix(place[known]) | np.uint64(1)])
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.concatenate([place[new], place[known]]).view(np.int64))], ["window", "place"])

        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                runs = Runs(data, offsets)
                new = [i for i in np.flatnonzero(maybe_member(seeds.value, runs.seed)) if (h := int(runs.hash[i])) not in seen and not seen.add(h)]
                length = runs.length[new]
                number = numbered(length)
                held.append((runs.hashes(np.repeat(runs.start[new], length) + number, REPEAT_BYTES), np.repeat(runs.hash[new], length) | number.astype(np.uint64)))
                size += len(number)
                if size >= COMPARED_TOGETHER:
                    yield out()
                    held, size = [], 0
        yield out()
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each text that touch or overlap once their windows are removed."""
    for batch in batches:
        ranges = batch.column(1)
        spans, row = ranges.flatten(), np.repeat(np.arange(len(ranges)), pc.list_value_length(ranges).to_numpy())
        start = spans.field(0).to_numpy().astype(np.int64) + (row << 32)  # texts are shorter than that
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + spans.field(1).to_numpy() + REPEAT_BYTES - 1)[order])
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] > end[:-1]) | (start[1:] >> 32 != start[:-1] >> 32)
        last = np.append(new[1:], True)[:len(new)]
        merged = pa.StructArray.from_arrays([pa.array(start[new] & (2**32 - 1), pa.int32()), pa.array(end[last] - start[new] - REPEAT_BYTES + 1, pa.int32())], ["start", "length"])
        bounds = np.searchsorted(start[new] >> 32, np.arange(len(ranges) + 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), merged)], ["text_key", "ranges"])


def remove_ranges(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, int]:
    """The text without all windows that start in the given runs, and the number of gaps."""
    if not len(starts):
        return text, 0
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths + REPEAT_BYTES - 1, -1)
    removed = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, texts, ranges = batch.columns
        spans, bounds = ranges.flatten(), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ranges), 0).to_numpy())])
        starts, lengths = (spans.field(k).to_numpy() for k in range(2))
        rows = []
        for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
            whole = (text.as_py() or "").encode("utf-8")
            kept, gaps = remove_ranges(whole, starts[a:b], lengths[a:b])
            rows.append((len(whole), len(whole) - len(kept), gaps, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        columns = list(zip(*rows)) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Removes each byte that lies in a string of REPEAT_BYTES bytes which starts anywhere
    else too, in the same text or another. Returns a row for each row of ``documents``
    (doc_id, text; other columns are ignored): (doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, kept).

    Texts count as UTF-8; null is empty. All repeats are judged on the input, so no copy
    of a repeated passage stays. ``n_spans`` counts the gaps, ``kept`` is the rest; where a
    cut splits a character, a replacement mark stands for it (the checksum is of the
    bytes). Strings are told apart by hashes of 57 bits or more."""
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    with Workspace(spark, "without-repeats") as work:
        seeds = (docs.select("text").mapInArrow(_seeds, "seed long, run long, n long, self boolean").groupBy("seed")
                 .agg(F.min("run").alias("a"), F.max("run").alias("b"), F.sum("n").alias("n"), F.max("self").alias("self")))
        seeds = work.keep(seeds.where("n > 1 or self").select("seed", (F.col("self") | (F.col("a") != F.col("b"))).alias("mixed"), (F.col("n") > COMMON).alias("common")), "seeds")
        repeated = spark.sparkContext.broadcast(key_filter(seeds, "seed", FILTER_BITS))
        mixed = spark.sparkContext.broadcast(key_filter(seeds.where("mixed"), "seed", FILTER_BITS))
        common = spark.sparkContext.broadcast(key_filter(seeds.where("mixed and common"), "seed", FILTER_BITS))

        met = docs.select("text").mapInArrow(_texts(mixed, common), "seed long, run long, text binary").repartition("seed").sortWithinPartitions("seed")
        parts = met.mapInArrow(_compare, "run long, places array<int>")
        alike = Window.partitionBy("window")
        spread = (docs.select("text").mapInArrow(_windows(common), "window long, place long")
                 .withColumns({"a": F.min("place").over(alike), "b": F.max("place").over(alike)}).where("window & 1 = 1 or a <> b")
                 .groupBy(F.col("place").bitwiseAND(~(RUN_WINDOWS - 1)).alias("run"))
                 .agg(F.collect_set(F.col("place").bitwiseAND(RUN_WINDOWS - 1).cast("int")).alias("places")))
        parts = parts.union(spread) if common.value.any() else parts

        # A run that stands at several places is removed as a whole, of others the windows that do.
        runs = work.keep(keyed.select("text", "text_key").mapInArrow(_runs(repeated), "text_key long, start int, length int, run long, n long"), "runs")
        whole = runs.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run", F.lit(None).cast("array<int>").alias("places"))
        found = work.keep(whole.union(parts), "found")
        one = F.array(F.struct("start", "length"))
        single = F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).alias("length")))
        ranges = (runs.drop("n").join(found, "run").select("text_key", F.when(F.col("places").isNull(), one).otherwise(single).alias("ranges"))
                  .groupBy("text_key").agg(F.flatten(F.collect_set("ranges")).alias("ranges")))
        ranges = work.keep(ranges.mapInArrow(_merge, "text_key long, ranges array<struct<start:int,length:int>>"), "ranges")

        # Texts without any repeat need not meet the ranges, so they are not shuffled.
        with_ranges = spark.sparkContext.broadcast(key_filter(ranges, "text_key"))
        touched = F.pandas_udf(lambda keys: pd.Series(maybe_member(with_ranges.value, keys.to_numpy())), "boolean")
        keyed = keyed.withColumn("touched", touched("text_key"))
        ranged = keyed.where("touched").join(ranges, "text_key", "left").select("doc_id", "text", "ranges")
        clear = keyed.where("not touched").select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
        schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
        return work.result(ranged.mapInArrow(_cut, schema).union(clear.mapInArrow(_cut, schema)))
