"""Incremental table updates whose cost scales with the new rows rather than the table size."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifier
from tierhouse.operators.merge_rows import build_key_condition
from tierhouse.scratch import stage
from tierhouse.tables.layout import FILE_COLUMN, ROW_COLUMN
from tierhouse.tables.loads import LOAD_TYPE, Load, LoadSlice
from tierhouse.tables.table import Table
from tierhouse.tables.versions import Batch, Version

log = logging.getLogger(__name__)

# Operations that never update or delete existing rows.
ROW_PRESERVING_OPERATIONS = ("append", "add_columns", "compact", "cluster")

SIGN = "__sign"


@dataclass(frozen=True)
class Backlog:
    """Source rows that a downstream table has not processed yet.

    If ``whole`` is set, the rows are a full snapshot and the downstream table must be overwritten.
    Write the result with ``batch`` to commit the progress atomically with the data.
    """

    rows: DataFrame
    row_count: int
    whole: bool
    batch: Batch


@dataclass(frozen=True)
class CatchUp:
    rows_read: int = 0
    rows_written: int = 0


def backlog(source: Table, target: Table) -> Backlog | None:
    """Return the ``source`` rows that ``target`` has not processed, or None if it is up to date.

    If the source has only had row-preserving operations, only the appended rows are returned.
    After an overwrite, merge or restore, a full snapshot is returned.
    """
    current = source.version()
    target_version = target.latest()
    last_processed = (
        target_version.progress.get(current.table_id) if target_version else None
    )
    appends = (
        None
        if last_processed is None
        else _find_appends_after(source, last_processed, current)
    )
    if appends is None:
        return Backlog(source.scan(current), current.row_count, True, current.as_batch)
    if not appends:
        return None
    appended_df = source.scan(current, [append.load for append in appends])
    row_count = sum(append.row_count for append in appends)
    return Backlog(
        appended_df,
        row_count,
        False,
        Batch(current.table_id, current.number, after=last_processed),
    )


class _VersionSummary(NamedTuple):
    """A summary of what one version added, omitting the full list of loads in its commit record."""

    number: int
    operation: str
    row_count: int
    load: Load | None


def _read_versions_after(
    source: Table, last_processed: int, current: Version
) -> list[_VersionSummary]:
    """Summarise the versions after ``last_processed``, in order.

    The current version is already in memory. Spark reads only the required fields of the earlier records.
    """
    if last_processed >= current.number:
        return []
    versions = [
        _VersionSummary(
            current.number,
            current.operation,
            current.metrics["rows_written"],
            current.added,
        )
    ]
    if earlier_numbers := range(last_processed + 1, current.number):
        schema = f"version bigint, operation string, operationMetrics struct<rows_written: bigint>, added {LOAD_TYPE}"
        for number, operation, (row_count,), added in source.records(
            earlier_numbers, schema
        ).collect():
            versions.append(
                _VersionSummary(
                    number,
                    operation,
                    row_count,
                    added and Load.from_record(added.asDict()),
                )
            )
    return sorted(versions)


def _find_appends_after(
    source: Table, last_processed: int, current: Version
) -> list[_VersionSummary] | None:
    """Return the versions after ``last_processed`` that appended rows, or None if a full refresh is needed."""
    versions = _read_versions_after(source, last_processed, current)
    if any(version.operation not in ROW_PRESERVING_OPERATIONS for version in versions):
        log.warning(
            "%s had more than appends since version %d; reading all of it",
            source.path,
            last_processed,
        )
        return None
    appends = [
        version
        for version in versions
        if version.operation == "append" and version.load
    ]
    oldest = source.trail[source.trail.oldest_readable()]
    if not {
        version.load for version in appends if version.number < oldest.number
    } <= set(oldest.loads):
        log.warning(
            "Appends to %s since version %d have expired; reading all of it",
            source.path,
            last_processed,
        )
        return None
    return appends


def catch_up(
    source: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> CatchUp:
    """Incrementally refresh ``target`` from ``source``. ``transform`` must process each row independently."""
    pending = backlog(source, target)
    if pending is None:
        return CatchUp()
    version = target.write(
        transform(pending.rows),
        "overwrite" if pending.whole else "append",
        batch=pending.batch,
    )
    return (
        CatchUp(pending.row_count, version.metrics["rows_written"])
        if version
        else CatchUp()
    )


def signed_backlog(source: Table, target: Table) -> Backlog | None:
    """Like ``backlog``, but return signed changes for incremental sums over a mutable table.

    ``SIGN`` is 1 for an added row and -1 for a removed row. Only added or removed files are read.
    A row that was only moved to another file appears with both signs and cancels out.
    """
    current = source.version()
    target_version = target.latest()
    last_processed = (
        target_version.progress.get(current.table_id) if target_version else None
    )
    if (
        last_processed is None
        or last_processed not in source.readable_versions()
        or source.version(last_processed).layout != current.layout
    ):
        return Backlog(
            source.scan(current).withColumn(SIGN, F.lit(1)),
            current.row_count,
            True,
            current.as_batch,
        )
    if last_processed == current.number:
        return None

    def scan_file_diff(version: Version, other: Version, sign: int) -> DataFrame:
        other_masks = {load.name: load.replaced for load in other.loads}
        full_loads = [load for load in version.loads if load.name not in other_masks]
        slices = [
            LoadSlice(load.name, other_masks.get(load.name, 0) & ~load.replaced, 0, 0)
            for load in version.loads
        ]
        slices_df = source.scan_shares(current, [s for s in slices if s.slots]).drop(
            FILE_COLUMN, ROW_COLUMN
        )
        return (
            source.scan(current, full_loads)
            .union(slices_df)
            .withColumn(SIGN, F.lit(sign))
        )

    previous = source.version(last_processed)
    changes_df = scan_file_diff(current, previous, 1).union(
        scan_file_diff(previous, current, -1)
    )
    return Backlog(
        changes_df,
        current.row_count - previous.row_count,
        False,
        Batch(current.table_id, current.number, last_processed),
    )


def append_unseen(
    table: Table, df: DataFrame, date_column: str, *, batch: Batch | None = None
) -> Version | None:
    """Deduplicate ``df`` and append the rows not already in the table, using null-safe equality.

    The table is partitioned by ``date_column``. Duplicates always share a partition, so only the
    batch's dates are scanned and duplicates are detected however late they arrive. Existing rows
    are first semi-joined with the batch, so a small batch does not cause them to be shuffled.
    """
    current = table.latest()
    if current is None or current.includes(batch):
        return table.write(df.distinct(), partition_by=[date_column], batch=batch)
    epoch_day = F.unix_date(quote_identifier(date_column))
    with stage(df.distinct(), days=F.collect_set(epoch_day)) as staged:
        partition_filter = epoch_day.isin(staged.measures["days"]) | epoch_day.isNull()
        target_df = table.scan(current).filter(partition_filter).alias("target")
        source_df = staged.rows.alias("source")
        join_condition = F.expr(build_key_condition(df.columns, nulls_match=True))
        duplicates_df = target_df.join(source_df, join_condition, "left_semi")
        return table.write(
            source_df.join(duplicates_df, join_condition, "left_anti"),
            partition_by=[date_column],
            batch=batch,
        )
