"""A size-bounded Bloom filter that removes most non-matching rows before a shuffle join.

An exact join always follows, so overfilling the filter only raises its false-positive rate.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_of
from tierhouse.sources import literal_rows

MAX_FILTER_BITS = 2**28

_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    bitmap: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, target_bits: int) -> "BloomFilter":
        """Build a filter from a 64-bit hash column. Bits are aggregated in Spark; only the bitmap is collected."""
        num_bits = min(2 ** max(target_bits, 63).bit_length(), MAX_FILTER_BITS)
        probes_df = df.select(
            F.explode(F.array(_probe_positions(hash_col, num_bits))).alias("bit")
        )
        by_word = probes_df.groupBy(F.expr("bit div 64 AS place"))
        nonzero_words = by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
        ).toArrow()
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def may_hold(self, spark: SparkSession, hash_col: Column) -> Column:
        """Return the membership test as a Column. A scalar subquery keeps the bitmap out of the query plan text."""
        bitmap = literal_rows(
            spark, [(self.bitmap.tobytes(),)], "bitmap binary"
        ).scalar()

        def is_set(bit: Column) -> Column:
            byte = F.conv(
                F.hex(F.substring(bitmap, F.shiftright(bit, 3) + 1, 1)), 16, 10
            ).cast("int")
            return F.bit_get(byte, bit % 8) == 1

        return all_of(map(is_set, _probe_positions(hash_col, 8 * len(self.bitmap))))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bits = (hashes >> shift & (8 * len(self.bitmap) - 1)).view(np.int64)
            hits = np.flatnonzero(
                self.bitmap.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1 == 1
            )
            hashes, indices = hashes[hits], indices[hits]
        return indices


def _probe_positions(hash_col: Column, num_bits: int) -> list[Column]:
    return [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(num_bits - 1).cast("int")
        for shift in _PROBE_SHIFTS
    ]
