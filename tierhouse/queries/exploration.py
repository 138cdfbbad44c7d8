"""Ad-hoc questions on the silver employees, and the numbers behind the usual charts."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import charts, reports
from tierhouse.queries.inputs import (
    SILVER_SQL,
    begin_run,
    build_silver_rows,
    write_silver,
)


def sql_department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by average salary, highest first."""
    return _run_silver_query(spark, data_dir, reports.RANK_DEPARTMENTS_SQL)


DEPARTMENT_RANKING_SQL = """
    SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary, max(salary) AS max_salary,
           rank() OVER (ORDER BY avg(salary) DESC) AS salary_rank
    FROM employees WHERE salary > 0 GROUP BY department
"""


def sql_band_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and average tenure, grouped and sorted by salary band and department."""
    return _run_silver_query(spark, data_dir, reports.TENURE_BY_BAND_AND_DEPARTMENT_SQL)


BAND_BY_DEPARTMENT_SQL = f"""
    SELECT salary_band, department, count(*) AS count, avg(years_employed) AS avg_tenure,
           row_number() OVER (ORDER BY salary_band, department NULLS FIRST) AS sort_position
    FROM ({SILVER_SQL}) GROUP BY salary_band, department
"""


def _run_silver_query(spark: SparkSession, data_dir: str, question: str) -> DataFrame:
    run = begin_run(spark, data_dir)
    write_silver(run, data_dir)
    return reports.ask_silver(run, question)


def band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary band's headcount and percentage of all employees."""
    return charts.band_share(build_silver_rows(spark, data_dir))


BAND_SHARE_SQL = f"""
    SELECT salary_band, count(*) AS employee_count,
           floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS share_percent
    FROM ({SILVER_SQL}) GROUP BY salary_band
"""


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct departments of employees with a positive salary, without normalizing the names."""
    return charts.departments(build_silver_rows(spark, data_dir))


DEPARTMENTS_SQL = "SELECT DISTINCT department FROM employees WHERE salary > 0"


def index_within_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index silver employees from 0 per department, ordered by id and salary, for the salary scatter plot's x-axis."""
    return charts.salary_scatter(build_silver_rows(spark, data_dir))


EMPLOYEE_INDEX_SQL = """
    SELECT department, row_number() OVER (PARTITION BY department ORDER BY id NULLS LAST, salary) - 1 AS employee_index,
           id, salary
    FROM employees WHERE salary > 0
"""


def top_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the silver rows with the highest salaries, numbered from 1."""
    return charts.top_salaries(build_silver_rows(spark, data_dir))


TOP_SALARIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY salary DESC, id NULLS LAST, department NULLS LAST))::INT AS sort_position,
           id, department, salary
    FROM employees WHERE salary > 0 QUALIFY sort_position <= {charts.PREVIEW_ROWS}
"""


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles per department, for datasets too large to plot every employee."""
    return charts.salary_spread(build_silver_rows(spark, data_dir))
