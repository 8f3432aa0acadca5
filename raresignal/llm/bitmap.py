"""A bitmap of hashes that tasks use to leave out most rows that a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 27  # bits of a place: 16 MB


class Bitmap:
    """Whether a hash may be in the column `hash` of a table: never a wrong no, seldom a wrong yes.

    It grows with the table up to a fixed size, beyond which there are more wrong answers.
    """

    def __init__(self, table: DataFrame, largest: int = LARGEST):
        self.bits = min(largest, max(10, (32 * table.count()).bit_length()))
        place = F.col("hash").bitwiseAND((1 << self.bits) - 1)
        bit = F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")
        found = table.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.map = np.zeros(1 << (self.bits - 6), np.uint64)
        self.map[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64((1 << self.bits) - 1)
        return (self.map[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
