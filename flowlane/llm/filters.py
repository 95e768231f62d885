"""Bitmaps of fixed size that say which keys are surely not in a table.

A key sets the bit that its hash names. However many keys there are, the bitmap's size stays
the same; with more of them, more other keys pass too. So what passes is joined or counted
exactly afterwards, and the bitmap only spares rows the way there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_BITS = 24


def bit_words(keys: DataFrame, hashed: Column, bits: int) -> DataFrame:
    """The bitmap in words of 64 bits (``word``, ``mask``), those without a set bit left out."""
    place = F.shiftrightunsigned(hashed, 64 - bits)
    set_bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    return keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(set_bit).alias("mask"))


def bitmap(keys: DataFrame, hashed: Column, bits: int) -> np.ndarray:
    """The bitmap as an array of bytes; see ``passes``."""
    words = np.zeros(1 << (bits - 6), "<u8")
    found = bit_words(keys, hashed, bits).toArrow()
    words[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return words.view(np.uint8)


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be among the bitmap's keys."""
    bits = (8 * len(words)).bit_length() - 1
    place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (words[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def where_maybe_in(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``df`` whose ``column`` is not among the values of ``key``.

    No row whose value is among them is lost. At most 2^18 rows are broadcast.
    """
    words = F.broadcast(bit_words(keys, F.xxhash64(key), JOIN_BITS).withColumnsRenamed(
        {"word": "bitmap_word", "mask": "bitmap_mask"}))
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - JOIN_BITS)
    set_ = (F.shiftright(place, 6) == F.col("bitmap_word")) & (F.getbit("bitmap_mask", place % 64) == 1)
    return df.join(words, set_, "left_semi")
