"""Fixed-size membership filters that tasks can hold whatever the size of the data.

A filter is a bit array over keys that are hashes already (their top bits pick the bit). It lets a map task drop most rows that a later
exact join would drop anyway. It never drops a member, and its size does not depend on
the number of keys: more keys only let more other rows pass to the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24  # 2**24 bits, 2 MB


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit array of the hashes (long) in ``column``. Spark combines the keys into at most
    2**(bits - 6) words of 64 bits, which are all that reaches the driver."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    rows = (keys.where(F.col(column).isNotNull()).select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("mask")))
    found = rows.toPandas()
    out = np.zeros(2 ** (bits - 6), np.uint64)
    out[found["word"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return out


def maybe_member(filter_words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key in the filter, and for a few others."""
    bits = int(len(filter_words)).bit_length() - 1 + 6
    slot = keys.view(np.uint64) >> np.uint64(64 - bits)
    return (filter_words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
