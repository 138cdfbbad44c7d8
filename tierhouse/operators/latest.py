"""Deduplicate to one row per key. Uses aggregations, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifiers, quote_identifier


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values per key. Nulls are valid keys and sort first."""
    return _select_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest ``order_by`` values per key."""
    return _select_per_key(df, keys, order_by, F.min_by)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(
        *quote_identifiers(name for name in df.columns if name not in keys)
    )
    deduplicated_df = df.groupBy(*quote_identifiers(keys)).agg(
        agg_func(values, F.struct(*quote_identifiers(order_by))).alias("__picked")
    )
    return deduplicated_df.selectExpr(
        *(
            (
                quote_identifier(name)
                if name in keys
                else f"__picked.{quote_identifier(name)}"
            )
            for name in df.columns
        )
    )
