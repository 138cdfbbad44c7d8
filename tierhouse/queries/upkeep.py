"""Table maintenance queries: compaction, clustering and vacuuming."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.clock import utc
from tierhouse.errors import CheckFailed, VersionExpired
from tierhouse.operators.compare import union_by_name
from tierhouse.plans.employees import EMPLOYEE_COLUMNS, refine
from tierhouse.plans.job import Run
from tierhouse.plans.refresh import build_full_refresh_job
from tierhouse.queries.inputs import (
    CLOCK,
    NUMBERED_EXPORTS_SQL,
    SILVER_SQL,
    backfill,
    begin_run,
    read_change_batches,
    read_daily_exports,
    create_scratch_table,
    summarize_payroll,
    read_employees,
    build_silver_rows,
)
from tierhouse.queries.versions import build_daily_exports_table
from tierhouse.sources import literal_rows
from tierhouse.tables import cluster, compact, read_versions, vacuum
from tierhouse.tables.layout import FILE_COLUMN
from tierhouse.tables.retention import RETENTION_HOURS

MIN_CLUSTERED_FILES = 16


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the stored export by id and salary, and return each row with its file number."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    cluster(table, ["id", "salary"], min_files=MIN_CLUSTERED_FILES)
    file_no_expr = f"try_cast(substring_index(substring_index({FILE_COLUMN}, '/part-', -1), '-', 1) AS bigint) AS file_no"
    return table.scan(table.version(), positions=True).selectExpr(
        *EMPLOYEE_COLUMNS, file_no_expr
    )


def clustered_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver on three columns for data skipping, then return 2023 hires in the medium salary band."""
    table = create_scratch_table(spark, build_silver_rows(spark, data_dir))
    cluster(table, ["department", "salary", "hire_date"], min_files=MIN_CLUSTERED_FILES)
    predicate = "salary BETWEEN 65000 AND 74999 AND hire_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"
    return (
        table.read().filter(predicate).select("id", "department", "salary", "hire_date")
    )


MID_BAND_HIRES_SQL = f"""
    SELECT id, department, salary, hire_date FROM ({SILVER_SQL}) WHERE salary_band = 'Medium' AND year(hire_date) = 2023
"""


def compact_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned batches, compact, and return before/after file and row counts per salary band partition."""
    cleaned_batches = [
        (batch_date, refine(batch_df, batch_date))
        for batch_date, batch_df in read_change_batches(spark, data_dir)
    ]
    table = backfill(
        create_scratch_table(spark),
        cleaned_batches,
        partition_by=["salary_band"],
        rebalance=False,
    )
    version_before = table.version()
    version_after = compact(table) or version_before
    before_df, after_df = (
        table.scan(version, positions=True)
        for version in (version_before, version_after)
    )
    files_df = union_by_name(
        [
            before_df.selectExpr("salary_band", f"{FILE_COLUMN} AS old"),
            after_df.selectExpr("salary_band", f"{FILE_COLUMN} AS new"),
        ]
    )
    return (
        files_df.groupBy("salary_band", "old", "new")
        .count()
        .groupBy("salary_band")
        .agg(
            F.count("old").alias("files_before"),
            F.count("new").alias("files_after"),
            F.expr("sum(count) FILTER (WHERE old IS NOT NULL) AS rows_before"),
            F.expr("sum(count) FILTER (WHERE new IS NOT NULL) AS rows_after"),
        )
    )


def vacuum_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum a table of daily exports with the default retention, then report which versions are still readable."""
    table = build_daily_exports_table(spark, data_dir)
    vacuum(table, now=CLOCK)
    commit_times = [
        table.trail[version_no].committed_at
        for version_no in range(table.version().number + 1)
    ]
    results = []
    for version_no, (committed_at, replaced_at) in enumerate(
        zip(commit_times, [*commit_times[1:], None])
    ):
        try:
            row_count = table.read(version_no).count()
        except VersionExpired:
            row_count = None
        results.append(
            (version_no, committed_at, replaced_at, row_count is not None, row_count)
        )
    timestamp_fields = "committed_at timestamp_ntz, replaced_at timestamp_ntz"
    return literal_rows(
        spark,
        results,
        f"version bigint, {timestamp_fields}, readable boolean, row_count bigint",
    )


RETAINED_VERSIONS_SQL = f"""
    SELECT version, committed_at, replaced_at, coalesce(replaced_at >= TIMESTAMP '2024-12-25', true) AS readable,
           CASE WHEN readable THEN stored END AS row_count
    FROM (
        SELECT version, extract_date::TIMESTAMP AS committed_at, count(*) AS stored,
               lead(extract_date::TIMESTAMP) OVER (ORDER BY version) AS replaced_at
        FROM ({NUMBERED_EXPORTS_SQL}) GROUP BY version, extract_date
    )
"""


def routine_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum a table of weekly appends, compact it and vacuum again; return row and file metrics after each stage."""
    table = backfill(create_scratch_table(spark), read_change_batches(spark, data_dir))
    stage_metrics = []

    def record_metrics(stage: str) -> None:
        summary = summarize_payroll(table).first()
        stored_files, _ = table.data.usage()
        stage_metrics.append(
            (
                stage,
                summary.row_count,
                summary.total_salary,
                table.version().file_count,
                stored_files,
            )
        )

    record_metrics("appended")
    now = table.version().committed_at + timedelta(days=30)
    vacuum(table, now=now)
    record_metrics("first_cleanup")
    compact(table, at=now)
    record_metrics("compacted")
    vacuum(table, now=now + timedelta(hours=RETENTION_HOURS + 1))
    record_metrics("second_cleanup")
    file_count_fields = "live_files bigint, stored_files bigint"
    return literal_rows(
        spark,
        stage_metrics,
        f"stage string, row_count bigint, total_salary bigint, {file_count_fields}",
    )


def scheduled_store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from each daily export, then vacuum every table; return one row of metrics per table."""
    backfill_run = begin_run(spark, data_dir)
    for extract_date, export_df in read_daily_exports(spark, data_dir):
        with suppress(CheckFailed):
            build_full_refresh_job(export_df).execute(
                replace(backfill_run, clock=utc(extract_date), backdated=True)
            )

    table_metrics = []
    for table_key, table in (
        Run.begin(spark, backfill_run.config, CLOCK).stored_tables().items()
    ):
        files_before, _ = table.data.usage()
        vacuum(table, now=CLOCK)
        retained_versions, (files_after, _) = (
            table.readable_versions(),
            table.data.usage(),
        )
        table_metrics.append(
            (
                *table_key,
                retained_versions.start,
                len(retained_versions),
                read_versions(table).count(),
                files_before,
                files_after,
            )
        )
    count_fields = "expired_versions bigint, kept_versions bigint, kept_rows bigint, files_before bigint, files_after bigint"
    return literal_rows(
        spark, table_metrics, f"layer string, table_name string, {count_fields}"
    )
