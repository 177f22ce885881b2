"""Fixed-size bitmaps of hashes, which tell workers what cannot matter.

A bitmap holds one bit for each value of a hash's low bits. It has the same
size for any corpus, so it can be broadcast. A clear bit proves that a hash is
not in the set; a set bit proves nothing, so whatever passes is checked exactly
afterwards. A corpus far beyond the size loses speed, never results.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB
_PAGE = 15  # Spark's bitmap aggregate makes pages of 32,768 bits


def bitmap_of(df: DataFrame, value: Column, bits: int = BITS) -> Broadcast:
    """Bitmap of the BIGINT hashes ``value`` of all rows."""
    slot = value.bitwiseAND(F.lit((1 << bits) - 1))
    pages = (
        df.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", _PAGE).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << _PAGE) - 1))).alias("bits"))
    )
    whole = np.zeros((1 << (bits - _PAGE), 1 << (_PAGE - 3)), np.uint8)
    for page in pages.collect():
        whole[page["page"]] = np.frombuffer(page["bits"], np.uint8)
    return df.sparkSession.sparkContext.broadcast(whole.reshape(-1))


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is certainly not in the bitmap."""
    slot = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
