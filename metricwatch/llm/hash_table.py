"""A table of fixed size that tells which hashes may belong to a set.

It takes 16 MB however large the set is, so it can be sent to every task. The
fuller it is, the more hashes outside the set pass too; none inside it fails.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The table has a bit for each value of so many leading bits of a hash.
TABLE_BITS = 27


def hash_table(frame: DataFrame, hashed: Column) -> np.ndarray:
    """The table of all values of ``hashed``, a column of 64-bit hashes."""
    slot = F.shiftrightunsigned(hashed, 64 - TABLE_BITS)
    slots = frame.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(32767)).alias("bit"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for part, bits in slots.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        table[part << 12 : (part + 1) << 12] = np.frombuffer(bits, np.uint8)
    return table


def listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned hashes may be in the set."""
    slots = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
