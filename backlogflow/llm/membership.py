"""A filter of fixed size that tells which rows may have a key of a given set.

Joining whole texts to a list of ids would shuffle every text.  This filter has
one bit per slot and a size that does not depend on the number of keys, so it can be
sent everywhere; rows whose bit is not set need no join.  With very many keys
more rows pass it, never fewer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def key_filter(keys: DataFrame, key: Column, slots: int = SLOTS) -> DataFrame:
    """The set bits of the 64-bit hashes ``key``, as at most ``slots`` / 64 rows; ``slots`` is a power of two."""
    slots = keys.select(key.bitwiseAND(F.lit(slots - 1)).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return slots.groupBy(F.floor(F.col("slot") / 64).alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))


def with_possible(rows: DataFrame, key: Column, keys: DataFrame, flag: str, slots: int = SLOTS) -> DataFrame:
    """The rows with ``flag``: whether their ``key`` may be in the filter ``keys`` of so many ``slots``; false for null."""
    slot = key.bitwiseAND(F.lit(slots - 1))
    joined = rows.withColumn(f"{flag}_slot", slot).join(F.broadcast(keys), F.floor(F.col(f"{flag}_slot") / 64) == F.col("filter_word"), "left")
    here = F.expr(f"(shiftright(filter_bits, cast({flag}_slot % 64 as int)) & 1L) = 1")
    return joined.withColumn(flag, F.coalesce(here, F.lit(False))).drop("filter_word", "filter_bits", f"{flag}_slot")


class BitFilter:
    """A filter from :func:`key_filter` with the same number of ``slots``, for use on arrays of keys."""

    def __init__(self, keys: DataFrame, slots: int):
        table = keys.toArrow()
        self.slots = slots
        self.words = np.zeros(slots // 64, np.int64)
        self.words[table["filter_word"].to_numpy()] = table["filter_bits"].to_numpy()

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & (self.slots - 1)
        return (self.words[slot >> 6] >> (slot & 63)) & 1 == 1
