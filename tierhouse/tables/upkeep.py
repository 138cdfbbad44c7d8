"""Table maintenance: small-file compaction and Z-order clustering for data skipping. Neither changes the data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.clock import Moment
from tierhouse.errors import SchemaMismatch
from tierhouse.functions.columns import quote_identifiers
from tierhouse.operators.zorder import Z_KEY, with_z_key
from tierhouse.scratch import stage
from tierhouse.tables.commits import Change, Pending, Stamp, Written
from tierhouse.tables.layout import FILE_COLUMN, ROW_COLUMN
from tierhouse.tables.loads import Load, get_load_slices, remove_loads, remove_slices
from tierhouse.tables.rewrites import require_same_layout, retry_on_conflict
from tierhouse.tables.schema_rules import resolve_column_names
from tierhouse.tables.table import Table
from tierhouse.tables.versions import Version

TARGET_FILE_BYTES = 128 * 1024 * 1024
PARALLEL_FILES = 8
PARALLEL_FILE_BYTES = 2 * 1024 * 1024

PAGES_PER_FILE = 64
MIN_PAGE_ROWS = 100
MAX_PAGE_ROWS = 20_000


def optimize(
    table: Table, z_order_by: Sequence[str] | None = None, **options
) -> Version | None:
    """Cluster the table if ``z_order_by`` is given; otherwise compact it."""
    return (
        cluster(table, z_order_by, **options)
        if z_order_by
        else compact(table, **options)
    )


def compact(
    table: Table,
    *,
    target_file_bytes: int = TARGET_FILE_BYTES,
    at: Moment | None = None,
) -> Version | None:
    """Compact small files into fewer, larger ones. Return None if no reduction in file count is expected.

    Only files below half the target size are candidates. A file is skipped without being read if it
    is the only small file in its partition, or if it is clustered, since compaction would lose its
    narrow value ranges. Rows are shuffled only if the table is partitioned.
    """

    def try_compact() -> Version | None:
        base = table.latest_or_warn("compaction")
        if base is None:
            return None
        files_df = table.files([load for load in base.loads if not load.clustered_by])
        small_files_df = files_df.filter(F.col("size") < target_file_bytes // 2)
        small_files_df = small_files_df.withColumn(
            "partition", F.regexp_extract("path", "/.*/", 0)
        )
        with stage(
            small_files_df.groupBy("partition").count().filter("count > 1")
        ) as partitions:
            slices = (
                get_load_slices(
                    files_df, small_files_df.join(partitions.rows, "partition")
                )
                if partitions.count
                else []
            )
        num_files = _target_file_count(sum(s.size for s in slices), target_file_bytes)
        if partitions.count + num_files - 1 >= sum(s.files for s in slices):
            return None
        partition_cols = quote_identifiers(base.layout.partition_by)

        def distribute(df: DataFrame) -> DataFrame:
            return (
                df.repartitionByRange(num_files, *partition_cols, ROW_COLUMN)
                if partition_cols
                else df.coalesce(num_files)
            )

        write_result = table.store(
            table.scan_shares(base, slices), base.layout, distribute
        )
        return _commit_rewrite(
            table,
            "compact",
            base,
            write_result,
            lambda loads: remove_slices(loads, slices),
            at,
        )

    return retry_on_conflict(try_compact)


def cluster(
    table: Table,
    columns: Sequence[str],
    *,
    min_files: int = 1,
    target_file_bytes: int = TARGET_FILE_BYTES,
    only_new: bool = False,
    at: Moment | None = None,
) -> Version | None:
    """Rewrite the table in Z-order on ``columns``.

    Each file then covers a narrow range of every clustering column, and each page an even narrower
    one, so filters on any of those columns can use Parquet statistics to skip most of the data. Rows
    with equal clustering keys are distributed across files by a hash of their original position.

    By default the whole table is rewritten, regardless of size. With ``only_new``, loads already
    clustered on the same columns are skipped. The cost is then proportional to the new data, but each
    incremental run adds files whose value ranges overlap those of existing files.
    """

    def try_cluster() -> Version | None:
        base = table.latest_or_warn("clustering")
        if base is None:
            return None
        cluster_cols = resolve_column_names(base.layout.schema, columns)
        data_cols = set(base.layout.schema.names) - set(base.layout.partition_by)
        if not cluster_cols or not data_cols.issuperset(cluster_cols):
            raise SchemaMismatch(
                f"{table.path} can be clustered on {sorted(data_cols)}, not on {list(cluster_cols)}"
            )
        input_loads = [
            load
            for load in base.loads
            if not (only_new and load.clustered_by == cluster_cols)
        ]
        if not input_loads:
            return None
        num_files = max(
            min_files,
            _target_file_count(
                sum(load.size for load in input_loads), target_file_bytes
            ),
        )
        write_result = _write_in_z_order(
            table, base, input_loads, cluster_cols, num_files
        )
        return _commit_rewrite(
            table,
            "cluster",
            base,
            write_result,
            lambda loads: remove_loads(loads, input_loads),
            at,
        )

    return retry_on_conflict(try_cluster)


def _write_in_z_order(
    table: Table,
    base: Version,
    loads: Sequence[Load],
    columns: tuple[str, ...],
    num_files: int,
) -> Written:
    sort_cols = [*quote_identifiers(base.layout.partition_by), Z_KEY]

    def distribute_and_sort(df: DataFrame) -> DataFrame:
        df = df.selectExpr("*", f"xxhash64({FILE_COLUMN}, {ROW_COLUMN}) AS __tie").drop(
            FILE_COLUMN, ROW_COLUMN
        )
        return df.repartitionByRange(
            num_files, *sort_cols, "__tie"
        ).sortWithinPartitions(*sort_cols)

    estimated_rows = base.row_count * sum(load.size for load in loads) // base.size
    keyed_df = with_z_key(
        table.scan(base, loads, positions=True), columns, estimated_rows, num_files
    )
    page_rows = min(
        max(estimated_rows // (num_files * PAGES_PER_FILE), MIN_PAGE_ROWS),
        MAX_PAGE_ROWS,
    )
    write_result = table.store(
        keyed_df,
        base.layout,
        distribute_and_sort,
        {"parquet.page.row.count.limit": page_rows},
    )
    return replace(write_result, load=write_result.load._replace(clustered_by=columns))


def _target_file_count(total_bytes: int, target_file_bytes: int) -> int:
    """Return the output file count for the target size, allowing a few smaller files for read and write parallelism."""
    return max(
        1,
        math.ceil(total_bytes / target_file_bytes),
        min(PARALLEL_FILES, total_bytes // PARALLEL_FILE_BYTES),
    )


def _commit_rewrite(
    table: Table,
    operation: str,
    base: Version,
    write_result: Written,
    get_retained_loads: Callable[[Sequence[Load]], list[Load]],
    at: Moment | None,
) -> Version:
    """Commit rewritten files with the loads retained from the latest version, which may include concurrent writes."""

    def build_change(latest: Version) -> Change:
        require_same_layout(base, latest)
        retained_loads = get_retained_loads(latest.loads)
        metrics = {
            "files_replaced": latest.file_count
            - sum(load.files for load in retained_loads)
        }
        return Change(operation, base.layout, retained_loads, latest.row_count, metrics)

    return Pending(table.trail, build_change, write_result, Stamp(at)).commit()
