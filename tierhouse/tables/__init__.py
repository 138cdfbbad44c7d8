"""Versioned Parquet tables, and the Spark jobs that write, merge and maintain them."""

from tierhouse.tables.increments import (
    SIGN,
    CatchUp,
    append_unseen,
    backlog,
    catch_up,
    signed_backlog,
)
from tierhouse.tables.merges import merge, upsert_latest
from tierhouse.tables.table import Table
from tierhouse.tables.time_travel import compare_versions, read_versions
from tierhouse.tables.totals import Totals, accumulate
from tierhouse.tables.upkeep import cluster, compact, optimize

__all__ = [
    "SIGN",
    "CatchUp",
    "Table",
    "Totals",
    "accumulate",
    "append_unseen",
    "backlog",
    "catch_up",
    "cluster",
    "compact",
    "compare_versions",
    "merge",
    "optimize",
    "read_versions",
    "signed_backlog",
    "upsert_latest",
]
