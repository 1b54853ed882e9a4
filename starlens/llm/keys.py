"""Keys and bitmaps that stand for texts and sets in Spark expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that one bitmap aggregate of Spark holds.
PART_BITS = 32768


def text_key(text: str = "text") -> Column:
    """A 128-bit digest that stands for a text in joins; null and empty texts have the same."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def bitmap_parts(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """A bitmap of the hashes' remainders by `bits`, as rows of part number (from 1) and 4096 bytes."""
    bit = F.pmod(column, F.lit(bits)) + 1
    return hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))


def bitmap(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The whole bitmap as bytes; `bits` is a multiple of `PART_BITS` and bounds its size."""
    out = np.zeros((bits // PART_BITS, PART_BITS // 8), np.uint8)
    for part, found in bitmap_parts(hashes, column, bits).toLocalIterator():
        out[part - 1] = np.frombuffer(found, np.uint8)
    return out.reshape(-1)
