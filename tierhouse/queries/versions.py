"""Time travel queries: reads by version or timestamp, table history and restore."""

from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import CheckFailed, VersionNotFound
from tierhouse.functions.dates import timestamp_literal
from tierhouse.operators.compare import union_by_name
from tierhouse.parallel import map_in_parallel
from tierhouse.plans.employees import (
    EMPLOYEE_COLUMNS,
    EMPLOYEE_SCHEMA,
    as_totals,
    department_stats,
    refine,
)
from tierhouse.plans.reports import department_trend
from tierhouse.queries.inputs import (
    CLOCK,
    EMPLOYEES_AND_CHANGES_SQL,
    EMPLOYEE_COLUMNS_SQL,
    NUMBERED_EXPORTS_SQL,
    PAYROLL_MEASURES,
    backfill,
    begin_run,
    read_change_batches,
    read_daily_exports,
    create_scratch_table,
    read_changes,
    read_employees,
    silver_sql,
)
from tierhouse.sources import literal_rows
from tierhouse.tables import Table, compare_versions, read_versions, write_in_order

REQUESTED_VERSIONS = (0, 2)
AS_OF_TIMESTAMPS = ["2024-12-19 00:00:00", "2024-12-25 23:59:59"]

TREND_SCHEMA = (
    "version bigint, department string, analysis_date date, employee_count bigint, avg_salary double,"
    " count_change bigint"
)


def build_daily_exports_table(spark: SparkSession, data_dir: str) -> Table:
    """Build a table with one overwrite per daily export, each committed at the start of its day."""
    return backfill(
        create_scratch_table(spark), read_daily_exports(spark, data_dir), "overwrite"
    )


def scan_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver table from each daily export, then read two of its earlier versions."""
    cleaned_exports = [
        (day, refine(export_df, day))
        for day, export_df in read_daily_exports(spark, data_dir)
    ]
    silver_table = backfill(create_scratch_table(spark), cleaned_exports, "overwrite")
    existing_versions = [
        version
        for version in REQUESTED_VERSIONS
        if version <= silver_table.version().number
    ]
    return read_versions(silver_table, existing_versions).drop("years_employed")


EARLIER_SILVER_SQL = f"""
    SELECT version, {EMPLOYEE_COLUMNS_SQL}, processed_at, salary_band
    FROM ({silver_sql(f"({NUMBERED_EXPORTS_SQL})", "extract_date")}) WHERE version IN {REQUESTED_VERSIONS}
"""


def scan_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table as of two timestamps. A timestamp before the first version returns no rows."""
    table = build_daily_exports_table(spark, data_dir)
    snapshots = [
        literal_rows(
            spark, [], f"as_of timestamp_ntz, version bigint, {EMPLOYEE_SCHEMA}"
        )
    ]
    for timestamp in AS_OF_TIMESTAMPS:
        with suppress(VersionNotFound):
            snapshot_df = read_versions(table, [table.version(as_of=timestamp).number])
            snapshots.append(
                snapshot_df.withColumn("as_of", timestamp_literal(timestamp))
            )
    return union_by_name(snapshots)


EXPORTS_AS_OF_SQL = f"""
    WITH exports AS ({NUMBERED_EXPORTS_SQL})
    SELECT as_of, version, {EMPLOYEE_COLUMNS_SQL}
    FROM (SELECT unnest({AS_OF_TIMESTAMPS})::TIMESTAMP AS as_of)
    JOIN exports ON version = (SELECT max(version) FROM exports WHERE extract_date <= as_of)
"""


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite, append each batch and overwrite again, a minute apart; return the five latest history entries."""
    export_df = read_employees(spark, data_dir)
    appends = [
        (batch_df.select(*EMPLOYEE_COLUMNS), "append")
        for _, batch_df in read_change_batches(spark, data_dir)
    ]
    table = create_scratch_table(spark)
    writes = enumerate([(export_df, "overwrite"), *appends, (export_df, "overwrite")])
    write_in_order(
        spark,
        [
            partial(table.prepare, *args, at=CLOCK + timedelta(minutes=i))
            for i, args in writes
        ],
    )
    return table.history(limit=5).selectExpr(
        "version",
        "timestamp AS committed_at",
        "operation",
        "operationMetrics.rows_written",
        "operationMetrics.files_written",
    )


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table versions to find the rows that differ between the first and last exports."""
    return compare_versions(build_daily_exports_table(spark, data_dir), old=0)


FIRST_LAST_EXPORT_DIFF_SQL = f"""
    SELECT {EMPLOYEE_COLUMNS_SQL},
           count(*) FILTER (extract_date = (SELECT min(extract_date) FROM employee_extracts)) AS old_rows,
           count(*) FILTER (extract_date = (SELECT max(extract_date) FROM employee_extracts)) AS new_rows
    FROM employee_extracts GROUP BY {EMPLOYEE_COLUMNS_SQL} HAVING old_rows <> new_rows
"""


def gold_trend_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's gold stats if they pass validation, then return department trends across versions."""
    run = begin_run(spark, data_dir)
    daily_stats = [
        department_stats(as_totals(refine(df, day)), day)
        for day, df in read_daily_exports(spark, data_dir)
    ]
    for pending_write in map_in_parallel(
        spark, lambda df: run.prepare(df, "gold", "department_stats"), daily_stats
    ):
        with suppress(CheckFailed):
            pending_write.commit()
    if not run.table("gold", "department_stats").exists():
        return literal_rows(spark, [], TREND_SCHEMA)
    return department_trend(run)


DEPARTMENT_TREND_SQL = """
    WITH gold AS (
        SELECT dense_rank() OVER (ORDER BY extract_date) - 1 AS version, department, extract_date AS analysis_date,
               count(*) AS employee_count, avg(salary) AS avg_salary
        FROM employee_extracts WHERE salary > 0 GROUP BY extract_date, department
    )
    SELECT gold.*,
           CASE WHEN gold.version > 0 THEN gold.employee_count - coalesce(earlier.employee_count, 0) END AS count_change
    FROM gold
    LEFT JOIN gold earlier
      ON earlier.version = gold.version - 1 AND earlier.department IS NOT DISTINCT FROM gold.department
"""


def restore_earlier_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a table overwritten by one branch's export; return payroll by department for all four versions."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    last_good_version = table.write(
        read_changes(spark, data_dir).select(*EMPLOYEE_COLUMNS)
    )
    _, branch_export_df = read_daily_exports(spark, data_dir)[-1]
    table.write(branch_export_df, "overwrite")
    table.restore(last_good_version.number)
    by_version = read_versions(table).groupBy("version", "department")
    return by_version.agg(
        F.count("*").alias("row_count"), F.sum("salary").alias("total_salary")
    )


PAYROLL_AROUND_RESTORE_SQL = f"""
    SELECT version::BIGINT AS version, department, {PAYROLL_MEASURES}
    FROM (
        SELECT 0 AS version, department, salary FROM employees
        UNION ALL SELECT unnest([1, 3]), department, salary FROM ({EMPLOYEES_AND_CHANGES_SQL})
        UNION ALL SELECT 2, department, salary FROM employee_extracts QUALIFY extract_date = max(extract_date) OVER ()
    )
    GROUP BY version, department
"""
