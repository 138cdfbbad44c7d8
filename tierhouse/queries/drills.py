"""Scenarios that verify table consistency under crashes and concurrent writes on a cluster's own storage."""

import operator
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.compare import union_by_name
from tierhouse.parallel import map_in_parallel
from tierhouse.plans.changes import ID_MATCH_CONDITION
from tierhouse.plans.employees import EMPLOYEE_COLUMNS, get_latest_records
from tierhouse.plans.refresh import build_full_refresh_job
from tierhouse.queries.inputs import (
    EMPLOYEES_AND_CHANGES_SQL,
    EMPLOYEE_COLUMNS_SQL,
    PAYROLL_MEASURES,
    begin_run,
    read_change_batches,
    read_daily_exports,
    create_scratch_table,
    summarize_payroll,
    read_changes,
    read_employees,
    with_policy,
)
from tierhouse.queries.merges import UPSERTED_EXPORT_SQL
from tierhouse.tables import Table, compact, merge

LOADER_FILE_BYTES = 2 * 1024 * 1024


class SimulatedCrash(Exception):
    """Simulates a killed process. The library does not handle this exception, so it performs no cleanup."""


def _simulate_crash(*_: object) -> NoReturn:
    raise SimulatedCrash


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a refresh between silver and gold, rerun it, and return the gold rows visible in each phase."""
    run = with_policy(begin_run(spark, data_dir), fail_on_error=False)
    gold = run.table("gold", "department_stats")
    _, first_export = read_daily_exports(spark, data_dir)[0]
    build_full_refresh_job(first_export).execute(
        replace(run, clock=run.clock - timedelta(days=1))
    )

    with suppress(SimulatedCrash):
        replace(build_full_refresh_job(), load=_simulate_crash).execute(run)
    after_crash_df = gold.read().withColumn("phase", F.lit("stopped"))
    build_full_refresh_job().execute(run)
    phases_df = union_by_name(
        [after_crash_df, gold.read().withColumn("phase", F.lit("restarted"))]
    )
    return phases_df.select(
        "phase", "department", "employee_count", "total_salary", "analysis_date"
    )


GOLD_AROUND_RESTART_SQL = """
    SELECT 'stopped' AS phase, department, count(*) AS employee_count, sum(salary)::BIGINT AS total_salary,
           DATE '2024-12-31' AS analysis_date
    FROM employee_extracts
    WHERE salary > 0 AND extract_date = (SELECT min(extract_date) FROM employee_extracts) GROUP BY department
    UNION ALL
    SELECT 'restarted', department, count(*), sum(salary)::BIGINT, DATE '2025-01-01'
    FROM employees WHERE salary > 0 GROUP BY department
"""


def write_interrupted_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash an append between writing files and committing, retry it, and summarize the table in each phase."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    changes = read_changes(spark, data_dir).select(*EMPLOYEE_COLUMNS)
    before_crash_df = summarize_payroll(table, phase="before")
    with suppress(SimulatedCrash):
        table.write(changes, check=_simulate_crash)
    after_crash_df = summarize_payroll(table, phase="failed")
    table.write(changes)
    return union_by_name(
        [before_crash_df, after_crash_df, summarize_payroll(table, phase="retried")]
    )


PAYROLL_AROUND_RETRY_SQL = f"""
    SELECT 'before' AS phase, 0::BIGINT AS version, {PAYROLL_MEASURES} FROM employees
    UNION ALL SELECT 'failed', 0, {PAYROLL_MEASURES} FROM employees
    UNION ALL SELECT 'retried', 1, {PAYROLL_MEASURES} FROM ({EMPLOYEES_AND_CHANGES_SQL})
"""


def concurrent_table_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four concurrent writers against one table and return its final rows.

    One job merges department and salary from the change feed, and another merges name and hire date.
    Two loaders split the changes with a null id: each appends its batches sequentially, then compacts.
    The jobs share only the table path. The result is independent of commit order, so it exposes any
    lost or duplicated write.
    """
    path = create_scratch_table(spark, read_employees(spark, data_dir)).path
    latest_changes = get_latest_records(read_changes(spark, data_dir))
    batches = [
        batch.filter("id IS NULL").select(*EMPLOYEE_COLUMNS)
        for _, batch in read_change_batches(spark, data_dir)
    ]

    def merge_columns(*columns: str) -> None:
        merge(
            Table(spark, path),
            latest_changes,
            ID_MATCH_CONDITION,
            {name: f"source.{name}" for name in columns},
        )

    def append_and_compact(assigned_batches: list[DataFrame]) -> None:
        table = Table(spark, path)
        for batch in assigned_batches:
            table.write(batch)
        compact(table, target_file_bytes=LOADER_FILE_BYTES)

    jobs = [
        partial(merge_columns, "department", "salary"),
        partial(merge_columns, "name", "hire_date"),
        partial(append_and_compact, batches[0::2]),
        partial(append_and_compact, batches[1::2]),
    ]
    map_in_parallel(spark, operator.call, jobs)
    return Table(spark, path).read()


ALL_CHANGES_APPLIED_SQL = f"""
    ({UPSERTED_EXPORT_SQL}) UNION ALL SELECT {EMPLOYEE_COLUMNS_SQL} FROM employee_changes WHERE id IS NULL
"""
