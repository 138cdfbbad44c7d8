"""Datasets for the standard employee charts. Each function takes silver rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.numbering import number_within_groups
from tierhouse.operators.summaries import compute_percentiles, with_share_percent

PREVIEW_ROWS = 20


def band_share(silver: DataFrame) -> DataFrame:
    """Return each salary band's headcount and percentage of all employees."""
    counts = silver.groupBy("salary_band").agg(F.count("*").alias("employee_count"))
    return with_share_percent(counts, "employee_count")


def departments(silver: DataFrame) -> DataFrame:
    """Return the distinct department names, without normalizing them."""
    return silver.select("department").distinct()


def salary_scatter(silver: DataFrame) -> DataFrame:
    """Return each employee's salary and 0-based index within the department, ordered by id and salary.

    The input must be read from files without a shuffle, because file order breaks ties between equal rows.
    """
    with_row_id = silver.select(
        "department", "id", "salary", F.monotonically_increasing_id().alias("place")
    )
    numbered = number_within_groups(
        with_row_id, ["department"], ["id", "salary"], "employee_index", F.col("place")
    )
    return numbered.select("department", "employee_index", "id", "salary")


def salary_spread(silver: DataFrame) -> DataFrame:
    """Return approximate salary percentiles per department, for data too large for a scatter plot."""
    return compute_percentiles(
        silver, ["department"], "salary", [10, 50, 90], "employee_count"
    )


def top_salaries(silver: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top ``count`` rows by salary. Each task keeps only its local top rows, avoiding a full sort."""
    sort_key = [
        F.desc("salary"),
        F.asc_nulls_last("id"),
        F.asc_nulls_last("department"),
    ]
    top_earners = (
        silver.select("id", "department", "salary").orderBy(*sort_key).limit(count)
    )
    return top_earners.select(
        F.row_number().over(Window.orderBy(*sort_key)).alias("sort_position"), "*"
    )
