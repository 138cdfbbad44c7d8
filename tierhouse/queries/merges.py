"""Queries that merge the change feed and salary rules into an employee table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import AmbiguousMerge
from tierhouse.operators.latest import latest_per_key
from tierhouse.operators.merge_rows import conflicting_keys
from tierhouse.plans import changes, history
from tierhouse.plans.changes import ID_MATCH_CONDITION
from tierhouse.plans.employees import (
    CHANGE_ORDER,
    EMPLOYEE_COLUMNS,
    HAS_POSITIVE_SALARY,
    get_latest_records,
    refine,
)
from tierhouse.queries.inputs import (
    CLOCK,
    EMPLOYEE_COLUMNS_SQL,
    SILVER_SQL,
    read_change_batches,
    latest_changes_sql,
    create_scratch_table,
    read_changes,
    read_employees,
    build_silver_rows,
    silver_sql,
)
from tierhouse.sources import literal_rows
from tierhouse.tables import Table, merge

# Pay rise rules as (min salary, max salary, percent increase). Both bounds are inclusive.
PAY_RISES = [(1, 39999, 5), (40000, 64999, 3), (65000, 74999, 2)]


def _merge_latest_changes(
    spark: SparkSession,
    data_dir: str,
    condition: str,
    keys: Sequence[str] = ("id",),
    **clauses,
) -> DataFrame:
    """Merge the latest change per key into the stored export and return the result."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    merge(
        table,
        get_latest_records(read_changes(spark, data_dir), keys),
        condition,
        **clauses,
    )
    return table.read()


def _merge_result_sql(
    source_sql: str,
    condition: str,
    updated: str = "source.*",
    inserted: str = "source.*",
) -> str:
    return f"""
        WITH source AS ({source_sql})
        SELECT target.* FROM employees target ANTI JOIN source ON {condition}
        UNION ALL SELECT {updated} FROM employees target JOIN source ON {condition}
        UNION ALL SELECT {inserted} FROM source ANTI JOIN employees target ON {condition}
    """


LATEST_RECORDS_SQL = f"SELECT {EMPLOYEE_COLUMNS_SQL} FROM ({latest_changes_sql()})"

UPSERTED_EXPORT_SQL = _merge_result_sql(LATEST_RECORDS_SQL, ID_MATCH_CONDITION)


def merge_update_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update only salary and department on matched rows, keeping the department if the source value is null."""
    updates = {
        "salary": "source.salary",
        "department": "coalesce(source.department, target.department)",
    }
    return _merge_latest_changes(
        spark, data_dir, ID_MATCH_CONDITION, update_set=updates
    )


PAY_AND_DEPARTMENT_UPDATES_SQL = _merge_result_sql(
    LATEST_RECORDS_SQL,
    ID_MATCH_CONDITION,
    updated="target.id, target.name, coalesce(source.department, target.department), source.salary, target.hire_date",
)


def merge_insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all columns of matched employees; insert new ones with department ``Unassigned`` and a null hire date."""
    inserts = {
        "id": "source.id",
        "name": "source.name",
        "department": "'Unassigned'",
        "salary": "source.salary",
    }
    return _merge_latest_changes(
        spark, data_dir, ID_MATCH_CONDITION, insert_values=inserts
    )


UNASSIGNED_NEW_HIRES_SQL = _merge_result_sql(
    LATEST_RECORDS_SQL,
    ID_MATCH_CONDITION,
    inserted="id, name, 'Unassigned', salary, NULL",
)


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on the composite key (id, department), using null-safe equality for department."""
    return _merge_latest_changes(
        spark,
        data_dir,
        f"{ID_MATCH_CONDITION} AND target.department <=> source.department",
        ["id", "department"],
    )


COMPOSITE_KEY_UPSERT_SQL = _merge_result_sql(
    f"SELECT {EMPLOYEE_COLUMNS_SQL} FROM ({latest_changes_sql('id, department')})",
    f"{ID_MATCH_CONDITION} AND target.department IS NOT DISTINCT FROM source.department",
)

PAY_RISE_CONDITION = f"{ID_MATCH_CONDITION} AND source.salary > target.salary"


def merge_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a row only if the change increases its salary. Insert all other changes as new rows."""
    return _merge_latest_changes(spark, data_dir, PAY_RISE_CONDITION)


RISES_APPLIED_SQL = _merge_result_sql(LATEST_RECORDS_SQL, PAY_RISE_CONDITION)


def merge_range_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pay rise rule for each salary's range. The rules are broadcast to avoid shuffling the table."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    changes.apply_pay_rises(
        table, literal_rows(spark, PAY_RISES, changes.PAY_RULE_SCHEMA)
    )
    return table.read()


SALARY_RULES_APPLIED_SQL = _merge_result_sql(
    f"SELECT * FROM (VALUES {', '.join(map(str, PAY_RISES))}) rules(low, high, rise)",
    "target.salary BETWEEN source.low AND source.high",
    updated="target.* REPLACE (salary * (100 + rise) // 100 AS salary)",
    inserted="NULL, NULL, NULL, low, NULL",
)

ID_OR_NAME_MATCH = f"{ID_MATCH_CONDITION} OR (target.id IS NULL AND target.name = source.name AND target.hire_date = source.hire_date)"


def merge_any_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by id, falling back to a match on name and hire date to fill in null target ids."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    latest_by_id_df = latest_per_key(
        read_changes(spark, data_dir).filter("id IS NOT NULL"), ["id"], CHANGE_ORDER
    )
    latest_by_id_df = latest_by_id_df.selectExpr(
        "*", "if(name IS NULL OR hire_date IS NULL, id, NULL) AS nameless"
    )
    deduplicated_df = latest_per_key(
        latest_by_id_df, ["name", "hire_date", "nameless"], CHANGE_ORDER
    )
    merge(table, deduplicated_df.select(*EMPLOYEE_COLUMNS), ID_OR_NAME_MATCH)
    return table.read()


MATCHED_BY_ID_OR_NAME_SQL = _merge_result_sql(
    f"""SELECT {EMPLOYEE_COLUMNS_SQL} FROM ({latest_changes_sql()})
        QUALIFY name IS NULL OR hire_date IS NULL
             OR row_number() OVER (PARTITION BY name, hire_date ORDER BY changed_at DESC, change_id DESC) = 1""",
    ID_OR_NAME_MATCH,
)


def employee_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each change batch into an SCD Type 2 employee history table."""
    table = create_scratch_table(spark)
    batches = [df for _, df in read_change_batches(spark, data_dir)]
    for batch_df in batches or [read_changes(spark, data_dir)]:
        history.merge_history(table, batch_df)
    return table.read()


VALIDITY_PERIODS_SQL = f"""
    SELECT id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to,
           valid_to IS NULL AS is_current, change_id, name, department, salary, hire_date
    FROM ({latest_changes_sql("id, changed_at")})
"""


def merge_creates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into a table that does not exist yet. The source is written as version 0, ignoring the merge clauses."""
    table = create_scratch_table(spark)
    merge(
        table,
        read_changes(spark, data_dir),
        ID_MATCH_CONDITION,
        {"salary": "source.salary"},
        {"id": "source.id"},
    )
    return table.read()


CHANGE_FEED_SQL = "SELECT * FROM employee_changes"


def merge_ambiguous_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the raw change feed and return the conflicting ids if the merge is ambiguous."""
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    source_df = read_changes(spark, data_dir).select(*EMPLOYEE_COLUMNS)
    try:
        merge(table, source_df, ID_MATCH_CONDITION)
    except AmbiguousMerge:
        return conflicting_keys(table.read(), source_df, ["id"])
    return literal_rows(spark, [], "id bigint, source_rows bigint, target_rows bigint")


CONFLICTING_IDS_SQL = """
    SELECT *
    FROM (SELECT id, count(*) AS source_rows FROM employee_changes GROUP BY id HAVING count(*) > 1)
    JOIN (SELECT id, count(*) AS target_rows FROM employees GROUP BY id) USING (id)
"""


def _merge_batches_sequentially(spark: SparkSession, data_dir: str) -> Table:
    table = create_scratch_table(spark, read_employees(spark, data_dir))
    changes.merge_deliveries(table, read_change_batches(spark, data_dir))
    return table


def merge_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch as a separate table version, so later batches always take precedence."""
    return _merge_batches_sequentially(spark, data_dir).read()


LATEST_BATCH_MERGE_SQL = _merge_result_sql(
    f"""SELECT {EMPLOYEE_COLUMNS_SQL} FROM ({latest_changes_sql("id, batch_date")})
        QUALIFY batch_date = max(batch_date) OVER (PARTITION BY id)""",
    ID_MATCH_CONDITION,
)


def merge_metrics_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch, then read the metrics for each merge from the table history."""
    return changes.get_merge_metrics(_merge_batches_sequentially(spark, data_dir))


MERGE_COUNTS_SQL = """
    WITH arrivals AS (
        SELECT batch_date, id, batch_date = min(batch_date) OVER (PARTITION BY id) AS is_first
        FROM (SELECT DISTINCT batch_date, id FROM employee_changes)
    ),
    merges AS (
        SELECT batch_date, count(id) AS source_rows,
               coalesce(sum(coalesce(copies, (NOT is_first)::INT)) FILTER (id IS NOT NULL), 0)::BIGINT AS rows_updated,
               count(id) FILTER (copies IS NULL AND is_first) AS rows_inserted
        FROM arrivals LEFT JOIN (SELECT id, count(*) AS copies FROM employees GROUP BY id) USING (id)
        GROUP BY batch_date
    )
    SELECT row_number() OVER (ORDER BY batch_date) AS version, *,
           ((SELECT count(*) FROM employees) + sum(rows_inserted) OVER (ORDER BY batch_date))::BIGINT AS table_rows
    FROM merges
"""


def merge_accumulate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of the change feed per department by merging each batch's aggregates."""
    table = create_scratch_table(spark)
    changes.aggregate_deliveries(table, read_change_batches(spark, data_dir))
    return table.read()


CHANGE_TOTALS_SQL = """
    SELECT department, count(DISTINCT change_id) AS change_count, count(DISTINCT batch_date) AS batch_count,
           max(salary) AS max_salary, max(changed_at) AS last_changed_at
    FROM employee_changes GROUP BY department
"""


def merge_partitioned_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a table partitioned by salary band. Rows whose band changes move to the matching partition."""
    columns = ["id", "department", "salary", "salary_band"]
    target_df = build_silver_rows(spark, data_dir).select(*columns)
    table = create_scratch_table(
        spark, target_df, partition_by=["salary_band"], rebalance=False
    )
    source_df = refine(
        get_latest_records(read_changes(spark, data_dir).filter(HAS_POSITIVE_SALARY)),
        CLOCK,
    )
    merge(table, source_df.select(*columns), ID_MATCH_CONDITION)
    return table.read()


REBANDED_EMPLOYEES_SQL = f"""
    WITH target AS (SELECT id, department, salary, salary_band FROM ({SILVER_SQL})),
    cleaned AS ({silver_sql("employee_changes")}),
    source AS (SELECT id, department, salary, salary_band FROM ({latest_changes_sql(source="cleaned")}))
    SELECT * FROM target ANTI JOIN source USING (id)
    UNION ALL SELECT source.* FROM source LEFT JOIN target ON {ID_MATCH_CONDITION}
"""
