"""Queries covering write modes, partitioned tables and schema evolution."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import TableExists
from tierhouse.functions.dates import date_literal
from tierhouse.operators.compare import union_by_name
from tierhouse.plans.employees import EMPLOYEE_COLUMNS
from tierhouse.queries.inputs import (
    NUMBERED_EXPORTS_SQL,
    PAYROLL_MEASURES,
    SILVER_SQL,
    backfill,
    read_change_batches,
    read_daily_exports,
    create_scratch_table,
    summarize_payroll,
    read_changes,
    read_employees,
    build_silver_rows,
)
from tierhouse.tables import read_versions, write_in_order


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export and then each change batch, without deduplicating."""
    table = create_scratch_table(spark)
    batches = [
        batch_df.select(*EMPLOYEE_COLUMNS)
        for _, batch_df in read_change_batches(spark, data_dir)
    ]
    write_in_order(
        spark,
        [
            partial(table.prepare, df)
            for df in [read_employees(spark, data_dir), *batches]
        ],
    )
    return table.read()


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with each daily export and return the latest snapshot with its version number."""
    exports = read_daily_exports(spark, data_dir)
    dated_exports = [
        (day, df.select(date_literal(day).alias("extract_date"), "*"))
        for day, df in exports
    ]
    table = backfill(create_scratch_table(spark), dated_exports, "overwrite")
    return read_versions(table, [table.version().number])


LAST_EXPORT_SQL = (
    f"SELECT * FROM ({NUMBERED_EXPORTS_SQL}) QUALIFY version = max(version) OVER ()"
)


def write_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to new and existing tables in ``error`` and ``ignore`` modes; return one row per attempt."""
    export_df = read_employees(spark, data_dir)
    changes_df = read_changes(spark, data_dir).select(*EMPLOYEE_COLUMNS)
    first_table = create_scratch_table(spark)
    second_table = create_scratch_table(spark)
    attempts = [
        (first_table, export_df, "error"),
        (first_table, changes_df, "error"),
        (first_table, changes_df, "ignore"),
        (second_table, changes_df, "ignore"),
    ]
    summaries = []
    for attempt, (table, df, mode) in enumerate(attempts, start=1):
        try:
            outcome = "written" if table.write(df, mode) else "skipped"
        except TableExists:
            outcome = "refused"
        summaries.append(
            summarize_payroll(table, attempt=attempt, write_mode=mode, outcome=outcome)
        )
    return union_by_name(summaries)


WRITE_MODE_OUTCOMES_SQL = f"""
    SELECT 1 AS attempt, 'error' AS write_mode, 'written' AS outcome, 0::BIGINT AS version, {PAYROLL_MEASURES}
    FROM employees
    UNION ALL SELECT 2, 'error', 'refused', 0, {PAYROLL_MEASURES} FROM employees
    UNION ALL SELECT 3, 'ignore', 'skipped', 0, {PAYROLL_MEASURES} FROM employees
    UNION ALL SELECT 4, 'ignore', 'written', 0, {PAYROLL_MEASURES} FROM employee_changes
"""


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export partitioned by department and read it back, preserving the exact partition values."""
    return create_scratch_table(
        spark, read_employees(spark, data_dir), partition_by=["department"]
    ).read()


def scan_selected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payroll for high earners hired from 2020 to 2024, using partition pruning on the silver table."""
    silver_df = build_silver_rows(spark, data_dir).withColumn(
        "hire_year", F.year("hire_date")
    )
    table = create_scratch_table(
        spark, silver_df, partition_by=["salary_band", "hire_year"]
    )
    high_earners_df = table.read().filter(
        "salary_band = 'High' AND hire_year BETWEEN 2020 AND 2024"
    )
    return high_earners_df.groupBy("hire_year", "department").agg(
        F.count("*").alias("employee_count"), F.sum("salary").alias("total_salary")
    )


RECENT_HIGH_EARNERS_SQL = f"""
    SELECT year(hire_date)::INT AS hire_year, department, count(*) AS employee_count,
           sum(salary)::BIGINT AS total_salary
    FROM ({SILVER_SQL}) WHERE salary >= 75000 AND year(hire_date) BETWEEN 2020 AND 2024 GROUP BY ALL
"""


def write_evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append silver to itself with a new column. Existing rows are not rewritten; the column is null for them."""
    table = create_scratch_table(spark, build_silver_rows(spark, data_dir))
    table.write(
        table.read().withColumn("new_field", F.lit("default_value")), merge_schema=True
    )
    return table.read()


EVOLVED_SILVER_SQL = (
    f"SELECT *, unnest([NULL, 'default_value']) AS new_field FROM ({SILVER_SQL})"
)
