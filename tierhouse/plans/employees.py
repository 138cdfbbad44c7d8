"""Employee business rules: silver cleaning and gold aggregations."""

import calendar
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.clock import Moment, utc
from tierhouse.functions.bands import assign_band
from tierhouse.functions.dates import (
    date_literal,
    parse_date,
    timestamp_literal,
    years_since,
)
from tierhouse.operators.latest import latest_per_key
from tierhouse.tables import Totals

EMPLOYEE_SCHEMA = (
    "id bigint, name string, department string, salary int, hire_date string"
)
EMPLOYEE_COLUMNS = ["id", "name", "department", "salary", "hire_date"]

CHANGE_SCHEMA = (
    f"change_id bigint, batch_date date, changed_at timestamp_ntz, {EMPLOYEE_SCHEMA}"
)
CHANGE_ORDER = ["changed_at", "change_id"]

HAS_POSITIVE_SALARY = "salary > 0"

# Salary band labels, and the annual salary thresholds at which the second and third bands start.
BAND_LABELS = ("Low", "Medium", "High")
BAND_LIMITS = (65000, 75000)

# All gold metrics derive from these measures, which can be rolled up across groups and batches. None
# depends on the clock, so rows processed on different days can be aggregated together.
MEASURES = {
    "employee_count": "sum",
    "max_salary": "max",
    "min_salary": "min",
    "total_salary": "sum",
    "dated_count": "sum",
    "hire_months": "sum",
    "hire_days": "sum",
    "month_end_count": "sum",
    "month_end_days": "sum",
}
DEPARTMENT_BAND_TOTALS = Totals(["department", "salary_band"], MEASURES)
DEPARTMENT_TOTALS = Totals(["department"], MEASURES)


def refine(employees: DataFrame, clock: Moment, keep: Sequence[str] = ()) -> DataFrame:
    """Build silver rows: filter to positive salaries, clean the fields, and add salary band and tenure.

    No other rows are dropped. An unparseable hire date results in a null date and null tenure.
    """
    parsed = employees.filter(HAS_POSITIVE_SALARY).withColumn(
        "hire_date", parse_date(F.col("hire_date"))
    )
    return parsed.select(
        "id",
        F.upper("name").alias("name"),
        "department",
        "salary",
        "hire_date",
        timestamp_literal(clock).alias("processed_at"),
        assign_band(F.col("salary"), BAND_LIMITS, BAND_LABELS).alias("salary_band"),
        years_since(F.col("hire_date"), date_literal(clock)).alias("years_employed"),
        *keep,
    )


def get_rejected_rows(employees: DataFrame) -> DataFrame:
    """Return exactly the rows that ``refine`` drops, unchanged except for an added ``reason`` column."""
    reason = "CASE WHEN salary IS NULL THEN 'null_salary' WHEN salary = 0 THEN 'zero_salary' ELSE 'negative_salary' END"
    return employees.filter(f"salary IS NULL OR NOT {HAS_POSITIVE_SALARY}").withColumn(
        "reason", F.expr(reason)
    )


def get_latest_records(changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest employee record for each key, ignoring changes with a null id."""
    valid_changes = changes.filter("id IS NOT NULL").selectExpr(
        *EMPLOYEE_COLUMNS, *CHANGE_ORDER
    )
    return latest_per_key(valid_changes, keys, CHANGE_ORDER).drop(*CHANGE_ORDER)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the latest change per id. Null-id changes supersede no others, so they are deduplicated by ``change_id``."""
    keyed = changes.withColumn(
        "anonymous_change", F.expr("if(id IS NULL, change_id, NULL)")
    )
    return latest_per_key(keyed, ["id", "anonymous_change"], CHANGE_ORDER).drop(
        "anonymous_change"
    )


def as_totals(silver: DataFrame) -> DataFrame:
    """Convert each silver row to a partial aggregate for one employee."""
    return silver.selectExpr(
        *DEPARTMENT_BAND_TOTALS.keys,
        "1L AS employee_count",
        "salary AS max_salary",
        "salary AS min_salary",
        "bigint(salary) AS total_salary",
        "bigint(hire_date IS NOT NULL) AS dated_count",
        "12L * year(hire_date) + month(hire_date) AS hire_months",
        "bigint(day(hire_date)) AS hire_days",
        "bigint(hire_date = last_day(hire_date)) AS month_end_count",
        "month_end_count * hire_days AS month_end_days",
    )


def department_stats(totals: DataFrame, clock: Moment) -> DataFrame:
    stats = DEPARTMENT_TOTALS.roll_up(totals).selectExpr(
        "department",
        "employee_count",
        "total_salary / employee_count AS avg_salary",
        "max_salary",
        "min_salary",
        "total_salary",
    )
    return stats.withColumn("analysis_date", date_literal(clock))


def salary_band_stats(totals: DataFrame, clock: Moment) -> DataFrame:
    stats = (
        Totals(["salary_band"], MEASURES)
        .roll_up(totals)
        .selectExpr(
            "salary_band",
            "employee_count",
            "total_salary / employee_count AS avg_salary",
        )
    )
    return stats.withColumn("analysis_date", date_literal(clock))


def company_stats(totals: DataFrame, clock: Moment) -> DataFrame:
    """Return exactly one row of company-wide metrics. Empty input gives a count of 0 and null averages."""
    stats = (
        Totals([], MEASURES)
        .roll_up(totals)
        .selectExpr(
            "coalesce(employee_count, 0) AS total_employees",
            "try_divide(total_salary, employee_count) AS avg_company_salary",
            f"try_divide({_total_years_sql(clock)}, dated_count) AS avg_years_employed",
        )
    )
    return stats.withColumn("analysis_date", date_literal(clock))


def _total_years_sql(clock: Moment) -> str:
    """Build SQL that sums ``years_since`` over all hire dates. Days are ignored when both dates are month ends."""
    today = utc(clock)
    day_diff_expr = f"{today.day} * dated_count - hire_days"
    if today.day == calendar.monthrange(today.year, today.month)[1]:
        day_diff_expr += f" - ({today.day} * month_end_count - month_end_days)"
    return f"({12 * today.year + today.month} * dated_count - hire_months + ({day_diff_expr}) / 31) / 12"


GOLD_TABLES: dict[str, Callable[[DataFrame, Moment], DataFrame]] = {
    "department_stats": department_stats,
    "salary_band_stats": salary_band_stats,
    "company_stats": company_stats,
}
