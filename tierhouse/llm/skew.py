"""Join rows to their group aggregates without sending all rows for a hot key to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(*aggregates)`` in a form that allows skew join optimization on the key.

    Spark only splits a skewed join when both sides are shuffled, and a plain aggregate is already
    partitioned by the join key. Grouping by a struct of the key hides that partitioning from the
    optimizer, at the cost of an extra shuffle of the aggregates.
    """
    return (
        df.groupBy(F.struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, F.col(key)[key])
    )
