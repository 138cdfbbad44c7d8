"""Split any sortable column into ranges of roughly equal row count, without sorting the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierhouse.functions.columns import quote_identifiers, quote_identifier

SAMPLE_ROWS_PER_RANGE = 16
MIN_SAMPLE_ROWS = 8192


@dataclass(frozen=True)
class RangeBounds:
    """``2 ** bits`` ranges, defined by an ascending array of the boundaries between them."""

    limits: Column
    bits: int

    def numbered(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add each value's range index using binary search. The index is non-decreasing in the value; nulls get 0."""
        df = df.withColumns({"__limits": self.limits, output_col: F.lit(0)})
        for step in (2**bit for bit in reversed(range(self.bits))):
            at_or_above_bound = f"{quote_identifier(input_col)} >= get(__limits, {output_col} + {step - 1})"
            df = df.withColumn(
                output_col, F.expr(f"{output_col} + if({at_or_above_bound}, {step}, 0)")
            )
        return df.drop("__limits")


def compute_quantile_ranges(
    df: DataFrame, columns: Sequence[str], bits: int, row_count: int
) -> list[RangeBounds]:
    """Compute approximately equal-frequency ranges for each column, regardless of skew and outliers.

    The boundaries are quantiles of a fixed-size sample, which affects only how balanced the ranges are.
    They are serialized as JSON to support any data type.
    """
    num_ranges = 2**bits
    fraction = min(
        1.0,
        max(MIN_SAMPLE_ROWS, SAMPLE_ROWS_PER_RANGE * num_ranges) / max(row_count, 1),
    )
    names = quote_identifiers(columns)
    sample = df.select(*names).sample(fraction, seed=0)
    sorted_sample = sample.selectExpr(
        *(f"sort_array(collect_list({name})) AS {name}" for name in names)
    )
    quantile_exprs = [
        f"transform(sequence(1L, {num_ranges - 1}), __i -> get({n}, int(__i * size({n}) div {num_ranges})))"
        for n in names
    ]
    bounds = sorted_sample.selectExpr(
        *(f"to_json({expr})" for expr in quantile_exprs)
    ).first()
    return [
        RangeBounds(F.from_json(F.lit(text), ArrayType(c.dataType)), bits)
        for c, text in zip(sample.schema, bounds)
    ]
