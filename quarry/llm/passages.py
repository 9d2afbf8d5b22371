"""Removes long passages that an earlier document holds too, with automata of phrases.

1. Confirm. Every WINDOW_WORDS words in a row (a window) are represented by one phrase in
   them, the one with the smallest hash. Where it stands for windows of several documents,
   these are hashed. Grouping the hashes tells which windows recur, and the first document
   that holds each. Neighbours mostly share their phrase. Where such a run of windows is the
   same in all documents, it counts as one.
2. Compile. Neighbouring windows with one first document make up a passage. Documents are
   dealt into shards of bounded size. Each shard gets the passages that occur in it, and
   compiles an Aho-Corasick automaton from phrases taken from them at a fixed distance: so
   close that any window of a passage holds one.
3. Locate. All documents of a shard run through its automaton. Where it finds a phrase, the
   words around are compared with the passage, as far as a window reaches.

No step pairs documents, and a passage that very many documents hold is one row in each shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.filters import key_filter, maybe_member
from quarry.llm.shingles import EXACT_CODES, WHITESPACE, mix, powers, slices, words
from quarry.sources.store import Workspace

WINDOW_WORDS = 50
SEED_WORDS = 10  # of the phrase that stands for a window
ANCHOR_WORDS = 8  # of the phrases in the automata
REACH = WINDOW_WORDS - ANCHOR_WORDS  # words of a window that can lie on one side of a phrase
FILTER_BITS = 26
SHARD_BYTES = 16_000_000  # text of the documents that share an automaton
PIECE_BYTES = 2_000_000  # longer texts are hashed and searched in pieces
COMPARED_TOGETHER = 20_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True


def tidy(text: str | None) -> np.ndarray:
    """UTF-8 bytes of the words, each with one space after it, and one space in front."""
    data = np.frombuffer(b" " + (text or "").encode("utf-8") + b" ", np.uint8)
    space = _IS_SPACE[data]
    keep = ~space
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    return np.where(space, np.uint8(32), data)[keep]


def pieces(spaces: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words of a tidy text, given the places of its spaces. Each range is about
    PIECE_BYTES long and reaches so far into the next that every window lies in one."""
    first, count = 0, len(spaces) - 1
    while first < count:
        last = min(count, max(first + 1, int(np.searchsorted(spaces, spaces[first] + PIECE_BYTES))))
        yield first, min(count, last + WINDOW_WORDS - 1)
        first = last


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    up, down = powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    count = max(0, len(hashes) - size + 1)
    return mix((sums[size:] - sums[:-size]) * down[:count]) if count else hashes[:0]


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    width, count = 1, len(values) - size + 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width:size - width + count])


class Runs:
    """Neighbouring windows of a text with one seed, as arrays over the runs: ``row``, ``place``
    (number of the first word), ``length`` in windows, ``seed`` and ``hash``."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, row: int, skipped: int) -> None:
        windows = _rolled(hashes, WINDOW_WORDS)
        at = np.arange(len(windows))
        rows = np.searchsorted(bounds, at, "right") - 1
        whole = at + WINDOW_WORDS <= bounds[rows + 1]  # windows don't cross texts
        seeds = _least(_rolled(hashes, SEED_WORDS), WINDOW_WORDS - SEED_WORDS + 1)[whole]
        at, rows, self.windows = at[whole], rows[whole], windows[whole]
        new = np.ones(len(at), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])
        self.first = np.flatnonzero(new)  # in ``windows``
        self.length = np.diff(np.append(self.first, len(at)))
        self.row, self.seed = row + rows[new], seeds[new]
        self.place = (at - bounds[rows])[new] + skipped
        number = np.arange(len(at)) - np.repeat(self.first, self.length)
        self.hash = np.add.reduceat(mix(self.windows + number.astype(np.uint64)), self.first) if len(at) else self.windows


def _runs(texts: pa.Array) -> Iterator[Runs]:
    for first, data, offsets in slices(texts):
        if len(data) <= PIECE_BYTES:
            hashes, _, _, bounds = words(data, offsets, WHITESPACE, EXACT_CODES)
            if len(hashes) >= WINDOW_WORDS:
                yield Runs(hashes, bounds, first, 0)
            continue
        text = tidy(data.tobytes().decode("utf-8"))
        spaces = np.flatnonzero(text == 32)
        for a, b in pieces(spaces):
            part = text[spaces[a]:spaces[b]]
            hashes = words(part, np.array([0, len(part)]), WHITESPACE, EXACT_CODES)[0]
            if len(hashes) >= WINDOW_WORDS:
                yield Runs(hashes, np.array([0, len(hashes)]), first, a)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for runs in _runs(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(runs.seed.view(np.int64)), pa.array(ids[runs.row]), pa.array(runs.hash.view(np.int64))], ["seed", "doc_id", "run"])


def _windows(recurring, mixed):
    """Runs of windows that may recur: (window, n, shard, doc_id, place). ``window`` is the hash
    of ``n`` windows, which is one where runs with the same seed differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shards = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for runs in _runs(batch.column(1)):
                hit = maybe_member(recurring.value, runs.seed)
                single = hit & maybe_member(mixed.value, runs.seed)
                whole = hit & ~single
                length = runs.length[single]
                number = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                rows = np.concatenate([runs.row[whole], np.repeat(runs.row[single], length)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([runs.hash[whole], runs.windows[np.repeat(runs.first[single], length) + number]]).view(np.int64)),
                    pa.array(np.concatenate([runs.length[whole], np.ones(len(number), np.int64)])), pa.array(shards[rows]), pa.array(ids[rows]),
                    pa.array(np.concatenate([runs.place[whole], np.repeat(runs.place[single], length) + number]))], ["window", "n", "shard", "doc_id", "place"])
    return run


def _passages(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """The words of each passage, cut from its first document, for each shard that needs it."""
    wanted = defaultdict(list)
    for span in spans.to_pylist():
        wanted[span["first"]].append(span)
    found = []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        if doc_id.as_py() not in wanted:
            continue
        data = tidy(text.as_py())
        spaces = np.flatnonzero(data == 32)
        for span in wanted[doc_id.as_py()]:
            end = min(len(spaces) - 1, span["start"] + span["n"] + WINDOW_WORDS - 1)
            if span["start"] < end:
                found.append((span["shard"], span["first"], data[spaces[span["start"]] + 1:spaces[end]].tobytes()))
    columns = list(zip(*found)) if found else [()] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["shard", "first", "passage"])


class PassageFinder:
    """Finds windows of known passages in tidy texts.

    ``passages``: words joined by single spaces, in UTF-8. ``owners``: their documents."""

    def __init__(self, passages: list[bytes], owners: list[int]) -> None:
        data = np.frombuffer(b"".join(passages), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in passages])]).astype(np.int64)
        self._hashes, starts, ends, bounds = words(data, offsets, WHITESPACE, EXACT_CODES) if len(data) else (np.zeros(0, np.uint64),) * 4
        phrases: dict[str, list[int]] = defaultdict(list)
        anchors, before, after, owner = [], [], [], []
        for i, doc_id in enumerate(owners):
            for place in range(bounds[i] + REACH, bounds[i + 1] - ANCHOR_WORDS + 1, REACH + 1):
                # One sign for each byte, so places in the text are places in its bytes.
                phrase = data[starts[place]:ends[place + ANCHOR_WORDS - 1]].tobytes().decode("latin-1")
                phrases[f" {phrase} "].append(len(anchors))
                anchors.append(place)
                before.append(place - bounds[i])
                after.append(bounds[i + 1] - ANCHOR_WORDS - place)
                owner.append(doc_id)
        self._anchors, self._before, self._after, self._owner = (np.array(x, np.int64) for x in (anchors, before, after, owner))
        self._places = [np.array(p) for p in phrases.values()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, phrase in enumerate(phrases):
            self._automaton.add_word(phrase, i)
        self._automaton.make_automaton()

    def covered(self, text: np.ndarray, spaces: np.ndarray, doc_id: int) -> np.ndarray:
        """Which words lie in a window that a passage of a smaller document holds."""
        count = len(spaces) - 1
        edges = np.zeros(count + 1, np.int64)
        if len(self._anchors):
            for a, b in pieces(spaces):
                self._search(text[spaces[a]:spaces[b] + 1], spaces[a:b + 1] - spaces[a], doc_id, edges[a:b + 1])
        return np.cumsum(edges[:-1]) > 0

    def _search(self, text: np.ndarray, spaces: np.ndarray, doc_id: int, edges: np.ndarray) -> None:
        hits = list(self._automaton.iter(text.tobytes().decode("latin-1")))
        if not hits:
            return
        last, phrase = np.array(hits).T
        known = [self._places[p] for p in phrase]
        anchor = np.concatenate(known)
        place = np.repeat(np.searchsorted(spaces, last) - ANCHOR_WORDS, [len(k) for k in known])
        earlier = self._owner[anchor] < doc_id
        anchor, place = anchor[earlier], place[earlier]
        hashes = words(text, np.array([0, len(text)]), WHITESPACE, EXACT_CODES)[0]
        for i in range(0, len(anchor), COMPARED_TOGETHER):
            a, p = anchor[i:i + COMPARED_TOGETHER], place[i:i + COMPARED_TOGETHER]
            left = self._alike(hashes, p - 1, a, -1, np.minimum(self._before[a], p))
            right = self._alike(hashes, p + ANCHOR_WORDS, a, ANCHOR_WORDS, np.minimum(self._after[a], len(hashes) - ANCHOR_WORDS - p))
            long = left + right >= REACH
            np.add.at(edges, (p - left)[long], 1)
            np.add.at(edges, (p + ANCHOR_WORDS + right)[long], -1)

    def _alike(self, hashes: np.ndarray, place: np.ndarray, anchor: np.ndarray, skip: int, limit: np.ndarray) -> np.ndarray:
        """How many words from ``place`` on, away from the phrase, equal those of the passage."""
        steps = np.arange(REACH) * (-1 if skip < 0 else 1)
        mine = hashes[np.clip(place[:, None] + steps, 0, len(hashes) - 1)]
        theirs = self._hashes[np.clip((self._anchors[anchor] + skip)[:, None] + steps, 0, len(self._hashes) - 1)]
        same = np.logical_and.accumulate(mine == theirs, axis=1).sum(axis=1)
        return np.minimum(same, limit)


def _clean(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """The documents of one shard without what its passages cover."""
    finder = PassageFinder(passages["passage"].to_pylist(), passages["first"].to_pylist())
    rows = []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        data = tidy(text.as_py())
        spaces = np.flatnonzero(data == 32)
        covered = finder.covered(data, spaces, doc_id.as_py()) if doc_id.is_valid else np.zeros(len(spaces) - 1, bool)
        lengths = np.diff(spaces)
        kept = data[1:][np.repeat(~covered, lengths)].tobytes()[:-1].decode("utf-8")
        rows.append((doc_id.as_py(), len(covered), int(covered.sum()), kept))
    columns = list(zip(*rows)) if rows else [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept"])


def remove_known_passages(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Removes each word that lies in a run of WINDOW_WORDS words which a document with a
    smaller id holds too. Returns a row for each row of ``documents`` (doc_id, text; other
    columns are ignored): (doc_id, n_words, n_removed, kept_sha256, kept); without
    ``with_text``, only the checksum of what is kept.

    Words are split at white space and otherwise unchanged; ``kept`` joins them by single
    spaces. Passages are judged on the input, so what is removed still counts as a
    document's own. Null and empty texts have no words. A row without an id loses nothing,
    and nothing is removed for its sake. Rows that share an id count as one document.
    Windows are told apart by 64-bit hashes, as are words when passages are compared."""
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0

    def shard_of(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(1 + n_bytes // SHARD_BYTES))

    docs = docs.withColumn("shard", shard_of(F.coalesce("doc_id", F.xxhash64("text"))))
    named = docs.where("doc_id is not null")
    with Workspace(spark, "known-passages") as work:
        seeds = work.keep(named.select("doc_id", "text").mapInArrow(_seeds, "seed long, doc_id long, run long").groupBy("seed")
                          .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.min("run") != F.max("run")).alias("mixed"))
                          .where("a < b").select("seed", "mixed"), "seeds")
        recurring, mixed = (spark.sparkContext.broadcast(key_filter(some, "seed", FILTER_BITS)) for some in (seeds, seeds.where("mixed")))

        # First per shard, so that a window in very many documents is spread over tasks.
        windows = (named.select("doc_id", "text", "shard").mapInArrow(_windows(recurring, mixed), "window long, n long, shard long, doc_id long, place long")
                   .groupBy("window", "n", "shard").agg(F.min("doc_id").alias("a"), F.min_by("place", "doc_id").alias("place"), F.max("doc_id").alias("b")))
        alike = Window.partitionBy("window", "n")
        later = windows.select("shard", "n", "b", F.min("a").over(alike).alias("first"), F.min_by("place", "a").over(alike).alias("place")).where("b > first")
        so_far = Window.partitionBy("first", "shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        runs = (later.select("first", "shard", "place", "n", (F.col("place") - F.coalesce(F.sum("n").over(so_far), F.lit(0))).alias("run"))
                .groupBy("first", "shard", "run").agg(F.min("place").alias("start"), F.sum("n").alias("n")))
        spans = work.keep(runs.select(shard_of(F.col("first")).alias("home"), "first", "shard", "start", "n"), "spans")

        # Both steps deal the documents in the same way, so Spark moves the texts only once.
        dealt = docs.groupBy("shard")
        passages = dealt.cogroup(spans.groupBy("home")).applyInArrow(_passages, "shard long, first long, passage binary")
        cleaned = dealt.cogroup(passages.groupBy("shard")).applyInArrow(_clean, "doc_id long, n_words long, n_removed long, kept string")
        columns = ["doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), *(["kept"] if with_text else [])]
        return work.result(cleaned.select(*columns))
