"""Bucketed range join that matches values to ranges without a cross join.

The value domain is split into buckets with roughly equal numbers of range lower bounds. A value is
assigned to one bucket, and a range to every bucket it overlaps. This gives Spark an equi-join key,
and each candidate pair is compared exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.ranges import RangeBounds, compute_quantile_ranges

BUCKET = "__bucket"

MAX_BUCKET_BITS = 14


@dataclass(frozen=True)
class RangeBuckets:
    """Assigns ``value`` (SQL over ``target``) the same ``BUCKET`` as the ``source`` ranges that may contain it."""

    value: str
    low: str
    high: str
    ranges: RangeBounds

    @classmethod
    def fitted(
        cls, value: str, low: str, high: str, source: DataFrame, row_count: int
    ) -> "RangeBuckets":
        bits = min(max(row_count.bit_length(), 1), MAX_BUCKET_BITS)
        (ranges,) = compute_quantile_ranges(
            source.alias("source").selectExpr(f"{low} AS low"), ["low"], bits, row_count
        )
        return cls(value, low, high, ranges)

    def values(self, target: DataFrame) -> DataFrame:
        df = target.alias("target").withColumn("__value", F.expr(self.value))
        return self.ranges.numbered(df, "__value", BUCKET).drop("__value")

    def spans(self, source: DataFrame) -> DataFrame:
        """Explode each range into one row per bucket it overlaps. Disjoint ranges add at most one row per bucket."""
        df = source.alias("source").withColumns(
            {"__low": F.expr(self.low), "__high": F.expr(self.high)}
        )
        df = self.ranges.numbered(
            self.ranges.numbered(df, "__low", "__first"), "__high", "__last"
        )
        bucket_ids = F.explode(F.expr("sequence(__first, greatest(__first, __last))"))
        return df.withColumn(BUCKET, bucket_ids).drop(
            "__low", "__high", "__first", "__last"
        )
