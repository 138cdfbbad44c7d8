"""Shared query helpers: input readers, a fixed run timestamp and scratch tables."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.clock import Moment
from tierhouse.functions.dates import date_literal
from tierhouse.plans.employees import (
    CHANGE_SCHEMA,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_SCHEMA,
    refine,
)
from tierhouse.plans.job import Run
from tierhouse.plans.refresh import EMPLOYEES
from tierhouse.scratch import create_scratch_folder
from tierhouse.sources import FileSource
from tierhouse.storage import Folder
from tierhouse.tables import Table, write_in_order

CLOCK = datetime(2025, 1, 1)

EMPLOYEE_CONFIG = Path(__file__).with_name("employees.yaml")
SALES_CONFIG = Path(__file__).with_name("sales.yaml")


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    return FileSource("parquet", f"{data_dir}/{name}.parquet").read(spark, schema)


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full employee export."""
    return read_input(spark, data_dir, "employees", EMPLOYEE_SCHEMA)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed, where each row is an employee's complete record after the change."""
    return read_input(spark, data_dir, "employee_changes", CHANGE_SCHEMA)


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full snapshots of one branch's employees for several extract dates."""
    return read_input(
        spark, data_dir, "employee_extracts", f"extract_date date, {EMPLOYEE_SCHEMA}"
    )


def read_change_batches(
    spark: SparkSession, data_dir: str
) -> list[tuple[date, DataFrame]]:
    return list(_split_by_day(read_changes(spark, data_dir), "batch_date"))


def read_daily_exports(
    spark: SparkSession, data_dir: str
) -> list[tuple[date, DataFrame]]:
    exports = _split_by_day(read_extracts(spark, data_dir), "extract_date")
    return [(day, df.selectExpr(*EMPLOYEE_COLUMNS)) for day, df in exports]


def _split_by_day(df: DataFrame, date_column: str) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(date, DataFrame)`` pairs in ascending date order. Only distinct dates are collected to the driver."""
    for day in sorted(df.agg(F.collect_set(date_column)).first()[0]):
        yield day, df.filter(F.col(date_column) == date_literal(day))


def make_config_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the YAML placeholder values: the input folder and a new scratch folder for the layers."""
    return {
        "data": Folder.at(spark, data_dir).uri,
        "lake": create_scratch_folder(spark).uri,
    }


def begin_run(
    spark: SparkSession,
    data_dir: str,
    config: os.PathLike = EMPLOYEE_CONFIG,
    **variables: str,
) -> Run:
    """Create a run with timestamp ``CLOCK`` that stores its layers in a new scratch folder."""
    return Run.begin(
        spark, config, CLOCK, **make_config_paths(spark, data_dir), **variables
    )


def with_policy(run: Run, **flags: bool) -> Run:
    """Return a copy of the run with the given ``data_quality`` settings."""
    return replace(run, config=run.config.with_sections(data_quality=flags))


def create_scratch_table(
    spark: SparkSession, df: DataFrame | None = None, **write_options
) -> Table:
    """Return a table in a new scratch folder, writing ``df`` as version 0 if provided."""
    table = Table(spark, create_scratch_folder(spark).uri)
    if df is not None:
        table.write(df, "overwrite", **write_options)
    return table


def backfill(
    table: Table,
    batches: Iterable[tuple[Moment, DataFrame]],
    mode: str = "append",
    **options,
) -> Table:
    """Commit historical batches in order, each as a separate version with its own timestamp."""
    write_in_order(
        table.spark,
        [partial(table.prepare, df, mode, at=ts, **options) for ts, df in batches],
    )
    return table


def build_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine(read_employees(spark, data_dir), CLOCK)


def write_silver(run: Run, data_dir: str) -> Table:
    """Write silver directly from the export, for queries that start at that layer."""
    return run.publish(
        build_silver_rows(run.spark, data_dir), "silver", EMPLOYEES, checked=False
    )


def summarize_payroll(table: Table, *measures: str, **labels: object) -> DataFrame:
    """Summarize the current table version in one row: labels, version, row count, total salary and ``measures``."""
    version = table.version().number
    totals = table.read(version).selectExpr(
        "count(*) AS row_count", "sum(salary) AS total_salary", *measures
    )
    return totals.select(
        *(F.lit(v).alias(name) for name, v in labels.items()),
        F.expr(f"{version}L AS version"),
        "*",
    )


def silver_sql(source: str, clock: str = f"TIMESTAMP '{CLOCK}'") -> str:
    """Build DuckDB SQL that transforms ``source`` into silver rows, with any extra source columns last."""
    return rf"""
        SELECT id, upper(replace(name, 'ß', 'SS')) AS name, department, salary, hired AS hire_date,
               clock AS processed_at,
               CASE WHEN salary < 65000 THEN 'Low' WHEN salary < 75000 THEN 'Medium' ELSE 'High' END AS salary_band,
               (12 * (year(clock) - year(hired)) + month(clock) - month(hired)
                + CASE WHEN clock::DATE = last_day(clock) AND hired = last_day(hired) THEN 0
                       ELSE (day(clock) - day(hired)) / 31 END) / 12 AS years_employed,
               * EXCLUDE (id, name, department, salary, hire_date, hired, clock)
        FROM (
            SELECT *, {clock}::TIMESTAMP AS clock,
                   CASE WHEN regexp_full_match(hire_date, '\d{{4}}-\d\d-\d\d') AND hire_date >= '0001'
                        THEN try_cast(hire_date AS DATE) END AS hired
            FROM {source} WHERE salary > 0
        )
    """


def department_stats_sql(source: str) -> str:
    """Build DuckDB SQL that computes gold department statistics from ``source`` rows with a positive salary."""
    return f"""
        SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary, max(salary) AS max_salary,
               min(salary) AS min_salary, sum(salary)::BIGINT AS total_salary, DATE '{CLOCK.date()}' AS analysis_date
        FROM {source} WHERE salary > 0 GROUP BY department
    """


def latest_changes_sql(keys: str = "id", source: str = "employee_changes") -> str:
    """Build DuckDB SQL that selects the latest change per key, excluding changes with a null id."""
    return f"""
        SELECT * FROM {source} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY changed_at DESC, change_id DESC) = 1
    """


EMPLOYEE_COLUMNS_SQL = ", ".join(EMPLOYEE_COLUMNS)

SILVER_SQL = silver_sql("employees")

NUMBERED_EXPORTS_SQL = "SELECT dense_rank() OVER (ORDER BY extract_date) - 1 AS version, * FROM employee_extracts"

EMPLOYEES_AND_CHANGES_SQL = f"SELECT * FROM employees UNION ALL SELECT {EMPLOYEE_COLUMNS_SQL} FROM employee_changes"

PAYROLL_MEASURES = "count(*) AS row_count, sum(salary)::BIGINT AS total_salary"
