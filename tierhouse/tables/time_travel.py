"""Time travel queries across multiple versions of a table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.compare import diff_rows, union_by_name
from tierhouse.tables.table import Table


def read_versions(table: Table, versions: Iterable[int] | None = None) -> DataFrame:
    """Union the given versions, adding a leading ``version`` column. Defaults to all readable versions."""
    versions = table.readable_versions() if versions is None else versions
    return union_by_name(
        table.read(number).select(F.expr(f"{number}L AS version"), "*")
        for number in versions
    )


def compare_versions(table: Table, old: int, new: int | None = None) -> DataFrame:
    """Return rows whose occurrence counts differ between ``old`` and ``new`` (by default the current version)."""
    return diff_rows(table.read(old), table.read(new))
