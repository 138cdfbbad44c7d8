"""Union and diff DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifiers


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with the counts in ``old_rows`` and ``new_rows``.

    Aggregating the union of both sides requires only one shuffle and makes the comparison null-safe.
    """
    combined_df = union_by_name(
        [
            old_df.withColumn("__is_new", F.lit(False)),
            new_df.withColumn("__is_new", F.lit(True)),
        ]
    )
    counts = combined_df.groupBy(
        *quote_identifiers(name for name in combined_df.columns if name != "__is_new")
    ).agg(
        F.expr("count_if(NOT __is_new) AS old_rows"),
        F.expr("count_if(__is_new) AS new_rows"),
    )
    return counts.filter("old_rows <> new_rows")
