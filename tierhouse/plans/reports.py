"""Read-only reports on the bronze, silver and gold employee tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.compare import union_by_name
from tierhouse.plans.adhoc import run_sql
from tierhouse.plans.employees import GOLD_TABLES
from tierhouse.plans.job import Run
from tierhouse.plans.refresh import EMPLOYEES
from tierhouse.tables import read_versions

# In both queries, the unpartitioned window sorts only aggregated rows, never individual employee rows.
RANK_DEPARTMENTS_SQL = """
    WITH departments AS (
        SELECT department, count(*) AS employee_count, sum(salary) / count(*) AS avg_salary, max(salary) AS max_salary
        FROM employees
        GROUP BY department
    )
    SELECT *, CAST(rank() OVER (ORDER BY avg_salary DESC) AS BIGINT) AS salary_rank
    FROM departments
    ORDER BY salary_rank
"""

TENURE_BY_BAND_AND_DEPARTMENT_SQL = """
    WITH cells AS (
        SELECT salary_band, department, count(*) AS count, avg(years_employed) AS avg_tenure
        FROM employees
        GROUP BY salary_band, department
    )
    SELECT *, CAST(row_number() OVER (ORDER BY salary_band, department NULLS FIRST) AS BIGINT) AS sort_position
    FROM cells
    ORDER BY sort_position
"""


def ask_silver(run: Run, question: str) -> DataFrame:
    """Run a SQL query against the silver table, exposed as the view ``employees``."""
    return run_sql(run.spark, question, {"employees": run.table("silver", EMPLOYEES)})


def read_gold_stats(run: Run) -> dict[str, DataFrame]:
    """Read department and company statistics from the gold layer only."""
    return {
        name: run.table("gold", name).read()
        for name in ("department_stats", "company_stats")
    }


def departments_with_company(run: Run) -> DataFrame:
    """Return each department's gold statistics with the company-wide statistics as extra columns."""
    department_df, company_df = read_gold_stats(run).values()
    company_stats = company_df.drop("analysis_date").select(F.struct("*")).scalar()
    return department_df.withColumn("company", company_stats).select(
        *department_df.columns, "company.*"
    )


def gold_report(run: Run) -> DataFrame:
    """Union the gold tables into one report, filling missing columns with null."""
    column_mapping = {
        "department": "group_name",
        "salary_band": "group_name",
        "total_employees": "employee_count",
        "avg_company_salary": "avg_salary",
    }
    gold_dfs = (
        run.table("gold", name).read().withColumn("gold_table", F.lit(name))
        for name in GOLD_TABLES
    )
    return union_by_name(
        df.withColumnsRenamed(column_mapping) for df in gold_dfs
    ).select(
        "gold_table",
        "group_name",
        "employee_count",
        "avg_salary",
        "max_salary",
        "min_salary",
        "total_salary",
        "avg_years_employed",
        "analysis_date",
    )


def department_trend(run: Run) -> DataFrame:
    """Return department statistics and the change in headcount for every readable gold version.

    A department missing from the previous version is compared against 0. The change is null for the oldest version.
    """
    gold = run.table("gold", "department_stats")
    versions = gold.readable_versions()
    prev_version_window = (
        Window.partitionBy("department").orderBy("version").rangeBetween(-1, -1)
    )
    count_change = F.col("employee_count") - F.coalesce(
        F.sum("employee_count").over(prev_version_window), F.lit(0)
    )
    return read_versions(gold, versions).select(
        "version",
        "department",
        "analysis_date",
        "employee_count",
        "avg_salary",
        F.when(F.col("version") > versions.start, count_change).alias("count_change"),
    )


def reconcile_layers(run: Run) -> DataFrame:
    """Reconcile row counts across layers by department. Each count is read from that layer's own table."""

    def read_count_columns(
        layer: str, table_name: str, **expressions: str
    ) -> DataFrame:
        count_exprs = [
            f"bigint({expr}) AS {name}" for name, expr in expressions.items()
        ]
        return (
            run.table(layer, table_name).read().selectExpr("department", *count_exprs)
        )

    reject_conditions = {
        "null_salary_rows": "salary IS NULL",
        "nonpositive_rows": "salary <= 0",
    }
    bronze = read_count_columns(
        "bronze", EMPLOYEES, bronze_rows="1", **reject_conditions
    )
    silver = read_count_columns(
        "silver", EMPLOYEES, silver_rows="1", undated_rows="hire_date IS NULL"
    )
    df = union_by_name(
        [
            bronze,
            silver,
            read_count_columns("gold", "department_stats", gold_count="employee_count"),
        ]
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in df.columns[1:]
    ]
    return df.groupBy("department").agg(*sum_exprs)
