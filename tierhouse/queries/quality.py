"""Data quality queries: validation policies, rejected rows, reconciliation and profiling."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import CheckFailed
from tierhouse.operators.inference import infer_csv_types
from tierhouse.operators.summaries import profile_columns
from tierhouse.parallel import map_in_parallel
from tierhouse.plans import refresh, reports
from tierhouse.plans.employees import EMPLOYEE_COLUMNS
from tierhouse.plans.ingest import get_rejects_table_name
from tierhouse.queries.inputs import (
    SILVER_SQL,
    begin_run,
    read_daily_exports,
    read_employees,
    read_input,
    with_policy,
)
from tierhouse.sources import literal_rows

POLICIES = {
    "off": {"enable_validation": False},
    "warn": {"enable_validation": True, "fail_on_error": False},
    "fail": {"enable_validation": True, "fail_on_error": True},
}

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def check_policy_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily export into silver under each quality policy; return one row per policy and export."""
    exports = read_daily_exports(spark, data_dir)

    def load_with_policy(policy: str) -> list[tuple]:
        run = with_policy(begin_run(spark, data_dir), **POLICIES[policy])
        silver_table = run.table("silver", refresh.EMPLOYEES)
        results = []
        for extract_date, export_df in exports:
            outcome = "failed"
            with suppress(CheckFailed):
                refresh.refine_silver(run, export_df)
                outcome = run.config.quality.outcome(silver_table.version().row_count)
            results.append(
                (
                    policy,
                    extract_date,
                    outcome,
                    silver_table.version().row_count if silver_table.exists() else 0,
                )
            )
        return results

    results = [
        row
        for policy_results in map_in_parallel(spark, load_with_policy, POLICIES)
        for row in policy_results
    ]
    return literal_rows(
        spark,
        results,
        "policy string, extract_date date, outcome string, stored_rows bigint",
    )


POLICY_OUTCOMES_SQL = """
    WITH loads AS (SELECT extract_date, count(*) FILTER (salary > 0) AS paid FROM employee_extracts GROUP BY ALL)
    SELECT 'off' AS policy, extract_date, 'unchecked' AS outcome, paid AS stored_rows FROM loads
    UNION ALL SELECT 'warn', extract_date, CASE WHEN paid > 0 THEN 'passed' ELSE 'warned' END, paid FROM loads
    UNION ALL SELECT 'fail', extract_date, CASE WHEN paid > 0 THEN 'passed' ELSE 'failed' END,
                     coalesce(last_value(nullif(paid, 0) IGNORE NULLS) OVER (ORDER BY extract_date), 0) FROM loads
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers, then reconcile bronze row counts with silver and gold per department."""
    run = with_policy(begin_run(spark, data_dir), **POLICIES["warn"])
    return reports.reconcile_layers(refresh.build_full_refresh_job().execute(run))


RECONCILIATION_SQL = f"""
    WITH bronze AS (
        SELECT department, count(*) AS bronze_rows, count(*) FILTER (salary IS NULL) AS null_salary_rows,
               count(*) FILTER (salary <= 0) AS nonpositive_rows
        FROM employees GROUP BY department
    ),
    silver AS (SELECT department, count(*) AS kept, count(hire_date) AS dated FROM ({SILVER_SQL}) GROUP BY department)
    SELECT bronze.*, coalesce(kept, 0) AS silver_rows, coalesce(kept - dated, 0) AS undated_rows,
           coalesce(kept, 0) AS gold_count
    FROM bronze LEFT JOIN silver ON bronze.department IS NOT DISTINCT FROM silver.department
"""


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into silver and rejects, and return the stored rejects with their reasons."""
    run = with_policy(
        begin_run(spark, data_dir), fail_on_error=False, keep_rejects=True
    )
    refresh.refine_silver(run, read_employees(spark, data_dir))
    return run.table("silver", get_rejects_table_name(refresh.EMPLOYEES)).read()


REJECTED_ROWS_SQL = """
    SELECT *, 'null_salary' AS reason FROM employees WHERE salary IS NULL
    UNION ALL SELECT *, 'zero_salary' FROM employees WHERE salary = 0
    UNION ALL SELECT *, 'negative_salary' FROM employees WHERE salary < 0
"""


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count for each export column."""
    return profile_columns(read_employees(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each landed CSV file to reveal schema drift between files."""
    return infer_csv_types(
        read_input(spark, data_dir, "employee_csv_lines", LINE_SCHEMA), EMPLOYEE_COLUMNS
    )


_FIVE_FIELDS_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)

CSV_FIELDS_SQL = f"""
    SELECT file_name, line_text,
           CASE WHEN regexp_full_match(line_text, '{_FIVE_FIELDS_PATTERN}') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN [{", ".join(f"regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', {n})" for n in range(1, 6))}]
           ] END AS fields
    FROM employee_csv_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
"""

CSV_TYPES_SQL = rf"""
    WITH wanted AS (
        SELECT file_name, unnest({EMPLOYEE_COLUMNS}) AS column_name, unnest(range(1, 6)) AS place
        FROM (SELECT DISTINCT file_name FROM employee_csv_lines)
    ),
    found AS (
        SELECT file_name, column_name, fields[place] AS v, regexp_full_match(fields[place], '[+-]?\d+') AS whole
        FROM wanted LEFT JOIN ({CSV_FIELDS_SQL}) USING (file_name)
    )
    SELECT file_name, column_name,
           CASE WHEN count(v) = 0 THEN 'string'
                WHEN bool_and(whole) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
                WHEN bool_and(whole) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
                WHEN bool_and(regexp_full_match(v, '\d{{4}}-\d\d-\d\d') AND v >= '0001')
                     AND count(try_cast(v AS DATE)) = count(v) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(v) AS value_count
    FROM found GROUP BY file_name, column_name
"""
