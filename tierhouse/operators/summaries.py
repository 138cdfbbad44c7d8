"""Summary statistics for large tables. Each summary takes one pass and constant memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from tierhouse.functions.columns import quote_identifiers, quote_identifier

SKETCH_BITS = 14
PERCENTILE_ACCURACY = 2000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch with a standard error of 0.8%.

    Values are hashed first, because the sketch supports few types and would ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``row_count`` and ``null_count``, and a ``distinct_estimate``."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({quote_identifier(field.name)}) AS null_count"),
            F.hll_sketch_estimate(distinct_sketch(_to_hashable(field))).alias(
                "distinct_estimate"
            ),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _to_hashable(field: StructField) -> Column:
    """Serialize nested values as JSON, because Spark cannot hash maps or variants."""
    value = F.col(quote_identifier(field.name))
    is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return (
        value if is_primitive else F.when(value.isNotNull(), F.to_json(F.array(value)))
    )


def compute_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Compute each group's row count as ``count_col`` and approximate percentiles of ``value_col`` as ``p<percent>``.

    Each percentile is an actual input value, within ``1 / PERCENTILE_ACCURACY`` of the requested rank.
    """
    percentiles = F.percentile_approx(
        quote_identifier(value_col),
        [percent / 100 for percent in percents],
        PERCENTILE_ACCURACY,
    )
    summary = df.groupBy(*quote_identifiers(group_cols)).agg(
        F.count("*").alias(count_col), percentiles.alias("__found")
    )
    percentile_cols = {
        f"p{percent}": F.get("__found", index) for index, percent in enumerate(percents)
    }
    return summary.withColumns(percentile_cols).drop("__found")


def with_share_percent(counts: DataFrame, count_col: str) -> DataFrame:
    """Add each row's percentage of the ``count_col`` total, rounded half up to one decimal place."""
    with_total = counts.withColumn(
        "__total", counts.select(F.sum(quote_identifier(count_col))).scalar()
    )
    per_mille = F.expr(
        f"(2000 * {quote_identifier(count_col)} + __total) div (2 * nullif(__total, 0))"
    )
    return with_total.withColumn("share_percent", per_mille / 10).drop("__total")
