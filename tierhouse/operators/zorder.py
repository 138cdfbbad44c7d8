"""Z-order sort key for clustering rows by multiple columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.bands import interleave_bits
from tierhouse.functions.columns import quote_identifier
from tierhouse.operators.ranges import compute_quantile_ranges

Z_KEY = "__z"

CELLS_PER_FILE = 256
MAX_BITS_PER_COLUMN = 14


def with_z_key(
    df: DataFrame, columns: Sequence[str], row_count: int, num_files: int
) -> DataFrame:
    """Add ``Z_KEY`` with enough resolution to split the rows into ``num_files`` well-clustered files.

    The key interleaves the columns' ranks rather than their values, so strings, numbers and dates
    are weighted equally.
    """
    if len(columns) == 1:
        return df.withColumn(Z_KEY, F.col(quote_identifier(columns[0])))
    desired_bits = math.ceil(math.log2(num_files * CELLS_PER_FILE) / len(columns))
    bits = min(desired_bits, MAX_BITS_PER_COLUMN, 63 // len(columns))
    rank_cols = [f"__rank_{index}" for index in range(len(columns))]
    for column, rank_col, ranges in zip(
        columns, rank_cols, compute_quantile_ranges(df, columns, bits, row_count)
    ):
        df = ranges.numbered(df, column, rank_col)
    return df.withColumn(Z_KEY, interleave_bits(rank_cols, bits)).drop(*rank_cols)
