"""Versioned tables stored as plain Parquet.

::

    <table>/data/_load=<n>-<random>/...   data files from one Spark write (a load)
    <table>/history/<n>.json              commit record listing the loads in version n
    <table>/cleanups/<n>.json             the oldest version that is still readable

Each write goes to its own directory and becomes visible when its commit record is created. As a
result, readers never see partial writes, failed writes need no cleanup, and only one concurrent
writer can commit a given version number.
"""

from __future__ import annotations

import bisect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.clock import Moment, utc
from tierhouse.errors import (
    SchemaMismatch,
    TableExists,
    TableNotFound,
    VersionExpired,
    VersionNotFound,
    WriteConflict,
)
from tierhouse.functions.columns import quote_identifiers
from tierhouse.scratch import observe_metrics
from tierhouse.storage import Folder, escape_glob_path
from tierhouse.tables.commits import Change, Pending, Stamp, Written
from tierhouse.tables.layout import Layout
from tierhouse.tables.loads import (
    FILE_PATH_SQL,
    LOAD_COLUMN,
    Load,
    LoadSlice,
    get_load_folder,
    slot_mask_filter,
    active_files_filter,
)
from tierhouse.tables.schema_rules import resolve_column_names, schema_after_write
from tierhouse.tables.versions import HISTORY_SCHEMA, AuditTrail, Batch, Version

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")


class Table:
    """A handle to the versioned table at a path. The table need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        root = Folder.at(spark, path)
        self.spark = spark
        self.path = root.uri
        self.data = root / "data"
        self.trail = AuditTrail(root)

    def __repr__(self) -> str:
        return f"Table({self.path!r})"

    def exists(self) -> bool:
        return self.trail.count() > 0

    def latest(self) -> Version | None:
        """Return the current version, or None if the table does not exist."""
        return self.trail.latest()

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        latest = self.latest()
        return latest is not None and latest.includes(batch)

    def latest_or_warn(self, action: str) -> Version | None:
        """Return the current version, or warn and return None so that maintenance can skip a missing table."""
        latest = self.latest()
        if latest is None:
            log.warning("No table at %s; skipping %s", self.path, action)
        return latest

    def versions_until(self, timestamp: Moment) -> int:
        """Count the versions committed at or before ``timestamp``."""
        versions = range(self.trail.count())
        return bisect.bisect_right(
            versions, utc(timestamp), key=lambda number: self.trail[number].committed_at
        )

    def readable_versions(self) -> range:
        """Return the version numbers that have not expired."""
        return range(self.trail.oldest_readable(), self.version().number + 1)

    def version(
        self, number: int | None = None, as_of: Moment | None = None
    ) -> Version:
        """Look up a readable version by number or as of a timestamp. Defaults to the current version."""
        if number is not None and as_of is not None:
            raise ValueError("give a version number or a time, not both")
        version_count = self.trail.count()
        if not version_count:
            raise TableNotFound(f"no table at {self.path}")
        if as_of is not None:
            number = self.versions_until(as_of) - 1
            if number < 0:
                raise VersionNotFound(f"{self.path} did not exist yet at {as_of}")
        if number is None:
            return self.trail[version_count - 1]
        if not 0 <= number < version_count:
            raise VersionNotFound(
                f"{self.path} has versions 0 to {version_count - 1}, not {number}"
            )
        if number < self.trail.oldest_readable():
            raise VersionExpired(f"version {number} of {self.path} has expired")
        return self.trail[number]

    def read(
        self, version: int | None = None, as_of: Moment | None = None
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.scan(self.version(version, as_of))

    def scan(
        self,
        version: Version,
        loads: Sequence[Load] | None = None,
        *,
        positions: bool = False,
    ) -> DataFrame:
        """Scan a version, or only the given ``loads``. ``positions`` adds each row's source file and row index."""
        loads = version.loads if loads is None else loads
        folders = [get_load_folder(load.name) for load in loads]
        return version.layout.scan(
            self.spark, self.data.uri, folders, active_files_filter(loads), positions
        )

    def scan_shares(self, version: Version, slices: Sequence[LoadSlice]) -> DataFrame:
        """Scan load slices with row positions. The per-row file filter is skipped if every slice is a full load."""
        full_loads = {
            (load.name, load.files) for load in version.loads if not load.replaced
        }
        needs_filter = any((s.load, s.files) not in full_loads for s in slices)
        file_filter = (
            slot_mask_filter({s.load: s.slots for s in slices})
            if needs_filter
            else None
        )
        folders = [get_load_folder(s.load) for s in slices]
        return version.layout.scan(
            self.spark, self.data.uri, folders, file_filter, positions=True
        )

    def files(self, loads: Sequence[Load]) -> DataFrame:
        """Return the ``path`` and ``size`` of each active file in ``loads``."""
        return self.listing([load.name for load in loads], active_files_filter(loads))

    def listing(
        self, load_names: Sequence[str], file_filter: Column | None = None
    ) -> DataFrame:
        """Use Spark to list the ``path`` and ``size`` of the files in the loads' directories, without opening them."""
        if not load_names:
            return self.spark.range(0).selectExpr("'' AS path", "id AS size")
        paths = [
            escape_glob_path(f"{self.data.uri}/{get_load_folder(name)}")
            for name in load_names
        ]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        if file_filter is not None:
            files_df = files_df.filter(file_filter)
        listing_df = files_df.selectExpr(f"{FILE_PATH_SQL} AS path", "length AS size")
        return listing_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def history(self, limit: int = 20) -> DataFrame | None:
        """Return the latest commits, newest first. Warn and return None if the table does not exist."""
        if limit < 1:
            raise ValueError("limit must be at least 1")
        latest = self.latest_or_warn("history")
        if latest is None:
            return None
        return (
            self.records(range(latest.number + 1)[-limit:], HISTORY_SCHEMA)
            .orderBy(F.desc("version"))
            .limit(limit)
        )

    def records(self, versions: Sequence[int], schema: str) -> DataFrame:
        """Read the commit records for ``versions``. Corrupt records fail the read regardless of session settings."""
        reader = self.spark.read.options(
            mode="FAILFAST", ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.json(
            [escape_glob_path(self.trail.uri(number)) for number in versions], schema
        )

    def write(
        self,
        rows: DataFrame,
        mode: str = "append",
        partition_by: Sequence[str] | None = None,
        **options,
    ) -> Version | None:
        """Commit ``rows`` as one new version and return it, or None if the write was skipped. See ``prepare``."""
        return self.prepare(rows, mode, partition_by, **options).commit()

    def prepare(
        self,
        rows: DataFrame,
        mode: str = "append",
        partition_by: Sequence[str] | None = None,
        *,
        rebalance: bool = True,
        merge_schema: bool = False,
        replace_schema: bool = False,
        check: Callable[[int], object] | None = None,
        at: Moment | None = None,
        batch: Batch | None = None,
        labels: Mapping[str, str] | None = None,
        parquet_options: Mapping[str, Any] | None = None,
    ) -> Pending:
        """Stage the data files for a new version. They are not visible to readers until committed.

        :param mode: ``append``, ``overwrite``, ``error`` or ``ignore``, matching Spark's save modes.
        :param partition_by: partition columns; later writes inherit them.
        :param rebalance: whether this and later writes shuffle by the partition columns to reduce the file
            count. Disable it for tables with few partitions; each task then writes one file per partition.
        :param merge_schema: add new columns to the table schema instead of rejecting them.
        :param replace_schema: allow an overwrite to replace the schema and partitioning.
        :param check: called with the row count just before the commit; may raise to abort it.
        :param at: the commit timestamp to record; defaults to the current time.
        :param batch: identifies the batch for idempotent writes; the write is skipped if it is already committed.
        :param labels: free-form metadata to store in the commit record.
        :param parquet_options: options for Spark's Parquet writer, such as ``compression``.
        """
        mode = mode.lower()
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        if replace_schema and mode != "overwrite":
            raise ValueError("only an overwrite can replace the schema")
        partition_cols = resolve_column_names(rows.schema, partition_by or ())
        operation = mode if mode in ("append", "overwrite") else "create"

        def resolve_layout(latest: Version | None) -> Layout | None:
            if latest is None or replace_schema:
                return Layout(rows.schema.toNullable(), partition_cols, rebalance)
            if mode == "ignore":
                return None
            if operation == "create":
                raise TableExists(f"{self.path} already holds a table")
            if (
                partition_cols
                and resolve_column_names(latest.layout.schema, partition_cols)
                != latest.layout.partition_by
            ):
                raise SchemaMismatch(
                    f"{self.path} is partitioned by {list(latest.layout.partition_by)}"
                )
            return replace(
                latest.layout,
                schema=schema_after_write(
                    latest.layout.schema, rows.schema, merge_schema
                ),
            )

        base = self.latest()
        if (base and base.includes(batch)) or (
            planned_layout := resolve_layout(base)
        ) is None:
            return Pending(self.trail, change=lambda latest: None)
        write_result = self.store(
            rows.to(planned_layout.schema), planned_layout, options=parquet_options
        )

        def build_change(latest: Version | None) -> Change | None:
            if (layout := resolve_layout(latest)) is None:
                return None
            if layout.partition_by != planned_layout.partition_by:
                raise WriteConflict(f"{self.path} was repartitioned during the write")
            if check:
                check(write_result.row_count)
            if mode == "append" and latest:
                return Change(
                    operation,
                    layout,
                    latest.loads,
                    latest.row_count + write_result.row_count,
                )
            return Change(operation, layout, (), write_result.row_count, progress={})

        return Pending(self.trail, build_change, write_result, Stamp(at, batch, labels))

    def add_columns(self, schema: StructType) -> Version | None:
        """Add any missing columns from ``schema`` to an existing table. They are null for existing rows."""

        def build_change(latest: Version | None) -> Change | None:
            if latest is None:
                return None
            evolved = replace(
                latest.layout,
                schema=schema_after_write(latest.layout.schema, schema, widen=True),
            )
            return (
                None
                if evolved == latest.layout
                else Change("add_columns", evolved, latest.loads, latest.row_count)
            )

        return Pending(self.trail, build_change).commit()

    def restore(self, version: int, *, at: Moment | None = None) -> Version:
        """Restore an earlier version by committing it as a new version. No data is copied.

        The record of committed batches is rolled back along with the data.
        """

        def build_change(_: Version | None) -> Change:
            target = self.version(version)
            metrics = {"restored_version": version}
            return Change(
                "restore",
                target.layout,
                target.loads,
                target.row_count,
                metrics,
                target.progress,
            )

        return Pending(self.trail, build_change, stamp=Stamp(at)).commit()

    def store(
        self,
        rows: DataFrame,
        layout: Layout,
        distribute: Callable[[DataFrame], DataFrame] | None = None,
        options: Mapping[str, Any] | None = None,
        **measures: Column,
    ) -> Written:
        """Write ``rows`` to a new load directory, collecting the row count and ``measures`` as observed metrics.

        ``distribute`` controls how rows are distributed across write tasks. By default, partitioned
        tables are rebalanced: large partitions are split across tasks and small ones are coalesced.
        Columns outside the layout are available to ``distribute`` and ``measures`` but are not written.
        """
        rows = layout.encode(rows)
        if distribute:
            rows = distribute(rows)
        elif layout.partition_by and layout.rebalance:
            rows = rows.hint(
                "rebalance", *map(F.col, quote_identifiers(layout.partition_by))
            )
        rows, observation = observe_metrics(rows, measures)
        folder = self.data.fresh(f"{LOAD_COLUMN}={self.trail.count()}-")
        writer = rows.selectExpr(
            *quote_identifiers(layout.stored_schema.names)
        ).write.options(**options or {})
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.partitionBy(*layout.partition_by).parquet(folder.uri)
        metrics = dict(observation.get)
        load = Load(folder.name.removeprefix(f"{LOAD_COLUMN}="), *folder.usage())
        return Written(folder, load, metrics.pop("count"), metrics)
