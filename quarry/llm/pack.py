"""Packs documents into training sequences of a fixed length with little padding.

A document is cut into full sequences and a rest. Packing the rests is a cutting-stock
problem: which combinations of lengths (patterns) to use how often. A linear program over
the histogram of lengths answers it. It starts with simple patterns; a knapsack over the
current prices finds the pattern that improves it most, until none does. The program
depends on the number of different lengths, not on the number of documents. Documents
are then ranked within their length and take their places in the patterns by rank.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.store import materialize

SEQUENCE_TOKENS = 2048
UNIT = 8  # lengths are planned in units of so many tokens, rounded up
GAP = 1e-4  # padding, as a share of all tokens, with which the linear program is content
END_ID = 1  # ends every document
RANKED_TOGETHER = 20_000  # pieces, about, that one group ranks
ID_SHIFT = 2**15  # stored ids are less by this, so that all below 65,536 fit in two bytes
PIECES_AT_ONCE = 1024  # pieces, about, whose ids are handed to Spark together

# How the vocabulary's texts are split before the merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

# A run of white space that is too long for SPLIT, which looks ahead from each of its places.
_WHITE = r"[^\S\x1c-\x1f]"
_LONG_WHITE = re.compile(rf"(?<!{_WHITE}){_WHITE}{{100000,}}")


def read_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary as merge ranks, from the folder of tokenizer files (by
    default the one that TOKENIZER_DIR names). It gives the ids of byte_bpe_50k.json,
    several times faster."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Encodes texts of any length and content with a vocabulary given as merge ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken
        self._any = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._white = tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._any.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not _LONG_WHITE.search(text):
                raise
        # Long runs are encoded apart. As in SPLIT, the last sign of a run goes with the word behind it.
        parts, at = [], 0
        for run in _LONG_WHITE.finditer(text):
            alone = run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end())
            end = run.end() if alone else run.end() - 1
            parts += [self._any.encode_to_numpy(text[at:run.start()], allowed_special="all"), self._white.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, self._any.encode_to_numpy(text[at:], allowed_special="all")])


def _cut(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)

        def pieces(docs: list[tuple[int | None, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            starts = [np.arange(0, len(ids), SEQUENCE_TOKENS) for _, ids in docs]
            cuts = [len(x) for x in starts]
            tokens = np.repeat([len(ids) for _, ids in docs], cuts)
            start = np.concatenate(starts)
            length = np.minimum(SEQUENCE_TOKENS, tokens - start)
            stored = pa.array(np.concatenate([ids for _, ids in docs]) - ID_SHIFT).cast(pa.int16())  # fails where an id doesn't fit
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), stored)
            doc_id = pa.array([doc_id for doc_id, _ in docs], pa.int64()).take(pa.array(np.repeat(np.arange(len(docs)), cuts)))
            table = pa.RecordBatch.from_arrays([doc_id, pa.array(start), pa.array(length), ids, pa.array(tokens)], ["doc_id", "start", "length", "ids", "doc_tokens"])
            for k in range(0, len(table), PIECES_AT_ONCE):
                yield table.slice(k, PIECES_AT_ONCE)

        for batch in batches:
            docs, held = [], 0
            for doc_id, text in zip(*batch.columns):
                docs.append((doc_id.as_py(), np.append(encoder.encode(text.as_py() or ""), END_ID).astype(np.int32)))
                held += len(docs[-1][1])
                if held > PIECES_AT_ONCE * SEQUENCE_TOKENS:
                    yield from pieces(docs)
                    docs, held = [], 0
            if docs:
                yield from pieces(docs)
    return run


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack by dynamic programming: the most valuable multiset of sizes that fits."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room, fits in enumerate(np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()):
        if fits:
            offers = value[room - sizes[:fits]]
            offers += prices[:fits]
            k = offers.argmax()
            value[room] = value[room - 1]
            if offers[k] > value[room] + 1e-12:
                value[room], choice[room] = offers[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: pieces}) with the number of sequences that use them, which hold
    exactly ``counts`` pieces of each size."""
    sizes = np.array(sorted(s for s in counts if counts[s] > 0), int)
    if not len(sizes):
        return []
    demand = np.array([counts[s] for s in sizes], float)
    patterns = np.diag(capacity // sizes).astype(float)  # a column each
    inverse, used = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    least = demand @ sizes / capacity
    for _ in range(50 * len(sizes)):
        if used.sum() <= least * (1 + GAP):
            break
        prices = inverse.sum(0)  # each sequence costs 1
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + 1e-7:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratios))
        used = np.maximum(0, used - ratios[out] * step)
        used[out] = ratios[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = pattern
    whole = np.floor(used + 1e-6)
    left = (demand - patterns @ whole).astype(int)
    while (left < 0).any():  # rounding took a piece too many
        k = int(np.argmin(left))
        drop = int(np.flatnonzero((patterns[k] > 0) & (whole > 0))[0])
        whole[drop] -= 1
        left = (demand - patterns @ whole).astype(int)
    result = [({int(sizes[i]): int(patterns[i, p]) for i in np.flatnonzero(patterns[:, p])}, int(whole[p])) for p in range(len(sizes)) if whole[p]]
    # What rounding left over is less than one sequence for each pattern: largest first,
    # each into the fullest sequence with room.
    bins: list[tuple[int, dict[int, int]]] = []
    for i in reversed(range(len(sizes))):
        for _ in range(left[i]):
            size = int(sizes[i])
            fit = min((b for b in range(len(bins)) if bins[b][0] >= size), key=lambda b: bins[b][0], default=None)
            if fit is None:
                bins.append((capacity, {}))
                fit = len(bins) - 1
            room, content = bins[fit]
            bins[fit] = (room - size, content | {size: content.get(size, 0) + 1})
    return result + [(content, 1) for _, content in bins]


def _places(patterns: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each size, the runs of ranks that go to one pattern, with its first sequence."""
    rows, ranked, sequence = [], {}, 0
    for content, uses in patterns:
        for size, pieces in content.items():
            rows.append((size, ranked.get(size, 0), pieces, sequence))
            ranked[size] = ranked.get(size, 0) + pieces * uses
        sequence += uses
    return pd.DataFrame(rows, columns=["size", "first_rank", "pieces", "first_sequence"]).sort_values(["size", "first_rank"])


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """A row for each piece: (doc_id, start, length, ids, doc_tokens, sequence_id,
    offset). ``documents`` has doc_id and text; other columns are ignored.

    A document is its token ids and END_ID at the end; a null or empty text is END_ID
    alone. ``start`` counts the document's ids before the piece, ``offset`` the sequence's.
    A sequence is the ``ids`` of its pieces, joined in the order of ``offset``. Rows with the
    same id are packed as documents of their own."""
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = docs.mapInArrow(_cut(ranks), "doc_id long, start long, length long, ids array<short>, doc_tokens long")
    cut = materialize(cut.withColumns({"digest": F.xxhash64("ids"), "piece": F.monotonically_increasing_id()}), "token-ids")
    # The ids stay behind while places are found, and are moved once.
    pieces = cut.drop("ids").withColumn("size", F.ceil(F.col("length") / UNIT).cast("int"))
    counts = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    places = spark.sparkContext.broadcast(_places(plan(counts, SEQUENCE_TOKENS // UNIT)))

    # Ranks within a size: groups of bounded size are ranked apart, each behind those before it.
    groups = max(16, math.ceil(sum(counts.values()) / RANKED_TOGETHER))
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "digest"), F.lit(groups)).cast("int"))
    sums = pieces.groupBy("size", "group").agg(F.count("*").alias("n"))
    behind = sums.select("size", "group", (F.sum("n").over(Window.partitionBy("size").orderBy("group")) - F.col("n")).alias("behind"))
    within = Window.partitionBy("size", "group").orderBy("doc_id", "start", "digest", "doc_tokens")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(behind, ["size", "group"]).withColumn("rank", F.col("rank") + F.col("behind"))

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        table = places.value
        key = lambda s, r: s.to_numpy(np.int64) * 2**48 + r.to_numpy(np.int64)
        run = table.iloc[np.searchsorted(key(table["size"], table["first_rank"]), key(size, rank), "right") - 1]
        return pd.Series(run["first_sequence"].to_numpy() + (rank.to_numpy() - run["first_rank"].to_numpy()) // run["pieces"].to_numpy())

    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    placed = ranked.withColumn("sequence_id", sequence("size", "rank"))
    placed = materialize(placed.select("piece", "sequence_id", (F.sum("length").over(before) - F.col("length")).alias("offset")), "token-places")
    return cut.join(placed.hint("shuffle_hash"), "piece").select(
        "doc_id", "start", "length", F.transform("ids", lambda x: x.cast("int") + ID_SHIFT).alias("ids"), "doc_tokens", "sequence_id", "offset")
