"""Exact row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifiers, quote_identifier
from tierhouse.scratch import stage


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    tie_breaker: Column | None = None,
) -> DataFrame:
    """Add a 0-based row number within each group, ascending by ``order_cols`` with nulls last.

    ``row_number`` over the group would sort a whole group in one task. Instead, rows are range
    partitioned evenly, then sorted and numbered within each partition. An offset per partition and
    group converts those numbers to positions in the group. The partitions are staged in scratch
    storage because Spark resamples the range boundaries each time it sorts.

    :param tie_breaker: a deterministic value that distinguishes equal rows, such as a position in
        a file. It allows even a large set of duplicates to be split across partitions.
    """
    group_cols = quote_identifiers(group_cols)
    sort_key = [
        *map(F.asc, group_cols),
        *map(F.asc_nulls_last, quote_identifiers(order_cols)),
    ]
    partitioned = df.repartitionByRange(
        *sort_key, *([] if tie_breaker is None else [tie_breaker])
    )
    numbered = partitioned.sortWithinPartitions(*sort_key).selectExpr(
        "*",
        "spark_partition_id() AS __slice",
        "monotonically_increasing_id() AS __count",
    )
    staged = stage(numbered).rows

    offset_keys = ["__slice", *group_cols]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("__slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0)) - F.min(
        "__count"
    )
    offsets = stage(staged.groupBy(*offset_keys).agg(offset.alias("__shift"))).rows
    join_condition = F.expr(
        " AND ".join(f"sliced.{column} <=> shifts.{column}" for column in offset_keys)
    )
    joined = staged.alias("sliced").join(offsets.alias("shifts"), join_condition)
    input_cols = [f"sliced.{column}" for column in quote_identifiers(df.columns)]
    return joined.selectExpr(
        *input_cols, f"__count + __shift AS {quote_identifier(output_col)}"
    )
