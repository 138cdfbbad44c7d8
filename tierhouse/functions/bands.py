"""Bucket values into labeled bands, and interleave bucket numbers into Z-order keys."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifier


def assign_band(
    value: Column, bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bound greater than ``value``, or else the last label. Nulls stay null."""
    if (
        not bounds
        or len(labels) != len(bounds) + 1
        or list(bounds) != sorted(set(bounds))
    ):
        raise ValueError("bands need rising limits and one more label than limits")
    top_band = F.when(value >= bounds[-1], labels[-1])
    return functools.reduce(
        lambda acc, band: acc.when(value < band[0], band[1]),
        zip(bounds, labels),
        top_band,
    )


def interleave_bits(columns: Sequence[str], bits: int) -> Column:
    """Compute the Z-order key of integer columns. All values must be less than ``2 ** bits``."""
    num_columns = len(columns)
    if num_columns * bits > 63:
        raise ValueError(
            f"{num_columns} columns of {bits} bits do not fit a 64-bit key"
        )
    terms = [
        f"shiftleft(shiftright({quote_identifier(name)}, {bit}) & 1L, {bit * num_columns + offset})"
        for offset, name in enumerate(reversed(columns))
        for bit in range(bits)
    ]
    return F.expr(" | ".join(terms))
