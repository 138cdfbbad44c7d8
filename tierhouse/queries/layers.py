"""Queries that process the employee export through the bronze, silver and gold layers."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.clock import utc
from tierhouse.errors import CheckFailed, SchemaMismatch
from tierhouse.operators.compare import union_by_name
from tierhouse.plans import changes, incremental, ingest, refresh, reports
from tierhouse.plans.employees import EMPLOYEE_COLUMNS, as_totals
from tierhouse.plans.job import Run
from tierhouse.queries.inputs import (
    CLOCK,
    EMPLOYEE_CONFIG,
    SILVER_SQL,
    backfill,
    begin_run,
    read_change_batches,
    make_config_paths,
    read_daily_exports,
    department_stats_sql,
    latest_changes_sql,
    read_changes,
    read_employees,
    silver_sql,
    write_silver,
    with_policy,
)
from tierhouse.sources import literal_rows
from tierhouse.sources.database import embedded_url


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five tables from the export, and return the three gold tables as one report."""
    run = refresh.build_full_refresh_job().run(
        spark, EMPLOYEE_CONFIG, CLOCK, **make_config_paths(spark, data_dir)
    )
    return reports.gold_report(run)


DEPARTMENT_STATS_SQL = department_stats_sql("employees")

SALARY_BAND_STATS_SQL = f"""
    SELECT salary_band, count(*) AS employee_count, avg(salary) AS avg_salary, DATE '2025-01-01' AS analysis_date
    FROM ({SILVER_SQL}) GROUP BY salary_band
"""

COMPANY_STATS_SQL = f"""
    SELECT count(*) AS total_employees, avg(salary) AS avg_company_salary,
           avg(years_employed) AS avg_years_employed, DATE '2025-01-01' AS analysis_date
    FROM ({SILVER_SQL})
"""

GOLD_REPORT_SQL = f"""
    SELECT 'department_stats' AS gold_table, department AS group_name, employee_count, avg_salary, max_salary,
           min_salary, total_salary, NULL::DOUBLE AS avg_years_employed, analysis_date
    FROM ({DEPARTMENT_STATS_SQL})
    UNION ALL
    SELECT 'salary_band_stats', salary_band, employee_count, avg_salary, NULL, NULL, NULL, NULL, analysis_date
    FROM ({SALARY_BAND_STATS_SQL})
    UNION ALL
    SELECT 'company_stats', NULL, total_employees, avg_company_salary, NULL, NULL, NULL, avg_years_employed,
           analysis_date
    FROM ({COMPANY_STATS_SQL})
"""


def daily_refresh_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job twice and return the verification results: a new version with unchanged row counts."""
    run = begin_run(spark, data_dir)
    refresh.run_daily_refresh(run)
    table_states = refresh.run_daily_refresh(run).verified
    return literal_rows(
        spark,
        table_states,
        "layer string, table_name string, row_count bigint, version bigint",
    )


VERIFIED_LAYERS_SQL = f"""
    SELECT 'bronze' AS layer, 'employees' AS table_name, count(*) AS row_count, 1::BIGINT AS version FROM employees
    UNION ALL SELECT 'silver', 'employees', count(*), 1 FROM employees WHERE salary > 0
    UNION ALL SELECT 'gold', 'department_stats', count(*), 1 FROM ({DEPARTMENT_STATS_SQL})
"""


def daily_refresh_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from each daily export in order. An invalid export fails its run, leaving silver and gold unchanged."""
    run = begin_run(spark, data_dir)
    gold_table = run.table("gold", refresh.VALIDATED_GOLD_TABLE)
    results = []
    for extract_date, export_df in read_daily_exports(spark, data_dir):
        try:
            refresh.build_full_refresh_job(export_df).execute(
                replace(run, clock=utc(extract_date))
            )
            status = "ok"
        except CheckFailed:
            status = "failed"
        gold_date = (
            gold_table.read().select("analysis_date").first()[0]
            if gold_table.exists()
            else None
        )
        results.append(
            (
                extract_date,
                status,
                *(state.row_count for state in refresh.read_table_states(run)),
                gold_date,
            )
        )
    count_fields = "bronze_rows bigint, silver_rows bigint, gold_rows bigint"
    return literal_rows(
        spark,
        results,
        f"extract_date date, status string, {count_fields}, gold_date date",
    )


LAYERS_BY_DAY_SQL = """
    WITH days AS (
        SELECT extract_date, count(*) AS bronze_rows, count(*) FILTER (salary > 0) AS silver_rows,
               count(DISTINCT [department]) FILTER (salary > 0) AS gold_rows
        FROM employee_extracts GROUP BY extract_date
    )
    SELECT days.extract_date, CASE WHEN days.silver_rows > 0 THEN 'ok' ELSE 'failed' END AS status, days.bronze_rows,
           coalesce(good.silver_rows, 0) AS silver_rows, coalesce(good.gold_rows, 0) AS gold_rows,
           good.extract_date AS gold_date
    FROM days ASOF LEFT JOIN (SELECT * FROM days WHERE silver_rows > 0) good ON days.extract_date >= good.extract_date
"""


def refresh_keeps_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh three times: with silver partitioned, with no partitioning specified, and with ids cast to strings.

    The last run fails with a schema mismatch. Return per-department silver and gold totals after each run.
    """
    run = with_policy(begin_run(spark, data_dir), fail_on_error=False)
    exports = [df for _, df in read_daily_exports(spark, data_dir)]

    def refine_with_string_ids(run: Run, bronze_df: DataFrame) -> DataFrame:
        return refresh.refine_silver(
            run, bronze_df.withColumn("id", F.col("id").cast("string"))
        )

    refine_partitioned = partial(refresh.refine_silver, partition_by=["department"])
    jobs = [
        replace(
            refresh.build_full_refresh_job(exports[0]), transform=refine_partitioned
        ),
        refresh.build_full_refresh_job(),
        replace(
            refresh.build_full_refresh_job(exports[-1]),
            transform=refine_with_string_ids,
        ),
    ]
    snapshots = []
    for run_no, job in enumerate(jobs, start=1):
        try:
            job.execute(run)
            outcome = "written"
        except SchemaMismatch:
            outcome = "refused"
        snapshots.append(_read_department_snapshot(run, run_no, outcome))
    return union_by_name(snapshots)


def _read_department_snapshot(run: Run, run_no: int, outcome: str) -> DataFrame:
    silver_table = run.table("silver", refresh.EMPLOYEES)
    gold_table = run.table("gold", refresh.VALIDATED_GOLD_TABLE)
    version = silver_table.version()
    gold_df = gold_table.read().selectExpr(
        "department AS name", "employee_count AS gold_count"
    )
    totals_df = (
        silver_table.read()
        .groupBy("department")
        .agg(F.count("*").alias("rows"), F.sum("salary").alias("total_salary"))
    )
    return totals_df.join(gold_df, F.expr("department <=> name"), "left").select(
        F.lit(run_no).alias("run_no"),
        "department",
        F.lit(outcome).alias("outcome"),
        F.lit(version.number).cast("bigint").alias("version"),
        F.lit(",".join(version.layout.partition_by)).alias("partitioned_by"),
        F.lit(version.layout.schema["id"].dataType.simpleString()).alias("id_type"),
        F.col("rows").alias("employee_count"),
        "total_salary",
        "gold_count",
    )


DEPARTMENTS_AFTER_EACH_RUN_SQL = """
    SELECT run_no, department, outcome, version::BIGINT AS version, 'department' AS partitioned_by, 'bigint' AS id_type,
           count(*) AS employee_count, sum(salary)::BIGINT AS total_salary, count(*) AS gold_count
    FROM (
        SELECT 1 AS run_no, 'written' AS outcome, 0 AS version, department, salary
        FROM employee_extracts WHERE extract_date = (SELECT min(extract_date) FROM employee_extracts)
        UNION ALL SELECT 2, 'written', 1, department, salary FROM employees
        UNION ALL SELECT 3, 'refused', 1, department, salary FROM employees
    )
    WHERE salary > 0 GROUP BY run_no, department, outcome, version
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw export into bronze and return the stored rows."""
    return refresh.ingest_bronze(begin_run(spark, data_dir))


EXPORT_SQL = "SELECT * FROM employees"


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write it to silver and return the stored rows."""
    return refresh.refine_silver(
        begin_run(spark, data_dir), read_employees(spark, data_dir)
    )


def gold_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish headcount and salary statistics per department."""
    return _build_gold_table(begin_run(spark, data_dir), data_dir, "department_stats")


def gold_salary_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish headcount and average salary per salary band."""
    return _build_gold_table(begin_run(spark, data_dir), data_dir, "salary_band_stats")


def gold_company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish company-wide headcount, average salary and average tenure."""
    return _build_gold_table(begin_run(spark, data_dir), data_dir, "company_stats")


def _build_gold_table(run: Run, data_dir: str, table_name: str) -> DataFrame:
    refresh.publish_gold_tables(
        run, as_totals(write_silver(run, data_dir).read()), [table_name]
    )
    return run.table("gold", table_name).read()


def gold_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, then join department and company statistics using only the gold tables."""
    run = with_policy(begin_run(spark, data_dir), fail_on_error=False)
    refresh.publish_gold(run, write_silver(run, data_dir).read())
    return reports.departments_with_company(run)


DEPARTMENTS_WITH_COMPANY_SQL = f"""
    SELECT * FROM ({DEPARTMENT_STATS_SQL}) JOIN ({COMPANY_STATS_SQL}) USING (analysis_date)
"""


def database_publish_gold(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the department statistics to a database twice and return the resulting database table.

    If ``url`` is omitted, an embedded database is used, which is only accessible in local mode.
    """
    run = with_policy(
        begin_run(spark, data_dir, reporting_url=url or embedded_url(spark)),
        fail_on_error=False,
    )
    _build_gold_table(run, data_dir, "department_stats")
    ingest.export_gold(run, "department_stats", "reporting")
    return ingest.export_gold(run, "department_stats", "reporting").read(spark)


def merge_upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned change feed into silver with the run clock set to noon, and return silver."""
    run = begin_run(spark, data_dir)
    silver_table = write_silver(run, data_dir)
    changes.merge_into_silver(
        replace(run, clock=CLOCK + timedelta(hours=12)), read_changes(spark, data_dir)
    )
    return silver_table.read()


UPSERTED_SILVER_SQL = f"""
    WITH target AS ({SILVER_SQL}),
    cleaned AS ({silver_sql("employee_changes", "TIMESTAMP '2025-01-01 12:00:00'")}),
    source AS (
        SELECT * EXCLUDE (change_id, batch_date, changed_at)
        FROM (({latest_changes_sql(source="cleaned")}) UNION ALL SELECT DISTINCT * FROM cleaned WHERE id IS NULL)
    )
    SELECT * FROM target ANTI JOIN source USING (id)
    UNION ALL SELECT source.* FROM source LEFT JOIN target ON source.id = target.id
"""


def upsert_then_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes with a non-null id into silver, refresh gold and return the department statistics."""
    run = begin_run(spark, data_dir)
    write_silver(run, data_dir)
    changes.apply_changes(run, read_changes(spark, data_dir).filter("id IS NOT NULL"))
    return run.table("gold", "department_stats").read()


UPSERTED_DEPARTMENT_STATS_SQL = f"""
    WITH target AS (SELECT * FROM employees WHERE salary > 0),
    source AS ({latest_changes_sql(source="(SELECT * FROM employee_changes WHERE salary > 0)")}),
    merged AS (
        SELECT department, salary FROM target ANTI JOIN source USING (id)
        UNION ALL SELECT source.department, source.salary FROM source LEFT JOIN target USING (id)
    )
    {department_stats_sql("merged")}
"""


def incremental_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver incrementally after each bronze append, then once with no new data; return one row per run."""
    run = begin_run(spark, data_dir)
    results = []
    for batch_date, batch_df in [*read_change_batches(spark, data_dir), (None, None)]:
        if batch_df is not None:
            run.table("bronze", refresh.EMPLOYEES).write(batch_df)
        metrics = incremental.catch_up_silver(run)
        (silver_state,) = refresh.read_table_states(
            run, [("silver", refresh.EMPLOYEES)]
        )
        results.append(
            (
                len(results) + 1,
                batch_date,
                metrics.rows_read,
                metrics.rows_written,
                silver_state.row_count,
            )
        )
    count_fields = "rows_read bigint, rows_added bigint, silver_rows bigint"
    return literal_rows(spark, results, f"run_no int, batch_date date, {count_fields}")


CATCH_UP_RUNS_SQL = """
    SELECT (row_number() OVER runs)::INT AS run_no, *, (sum(rows_added) OVER runs)::BIGINT AS silver_rows
    FROM (
        SELECT batch_date, count(*) AS rows_read, count(*) FILTER (salary > 0) AS rows_added
        FROM employee_changes GROUP BY batch_date
        UNION ALL SELECT NULL, 0, 0
    )
    WINDOW runs AS (ORDER BY batch_date NULLS LAST)
"""


def incremental_gold_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export, then the change feed, to bronze, updating silver and gold incrementally; return gold.

    The second run is dated a month after the first and uses only the running totals and the new rows.
    """
    run = begin_run(spark, data_dir)
    export_df = read_employees(spark, data_dir)
    changes_df = read_changes(spark, data_dir).select(*EMPLOYEE_COLUMNS)
    for run_time, batch_df in (
        (CLOCK - timedelta(days=31), export_df),
        (CLOCK, changes_df),
    ):
        run.table("bronze", refresh.EMPLOYEES).write(batch_df)
        incremental.catch_up_layers(replace(run, clock=run_time))
    return reports.gold_report(run)


CAUGHT_UP_GOLD_REPORT_SQL = f"""
    WITH arrived AS (SELECT * FROM employees UNION ALL BY NAME SELECT * FROM employee_changes)
    SELECT * FROM (WITH employees AS (SELECT * FROM arrived) {GOLD_REPORT_SQL})
"""


def backfill_company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily export into bronze, then backfill daily company statistics from the table versions."""
    run = begin_run(spark, data_dir)
    backfill(
        run.table("bronze", refresh.EMPLOYEES),
        read_daily_exports(spark, data_dir),
        "overwrite",
    )
    return incremental.backfill_company_stats(run).read()


COMPANY_STATS_BY_DAY_SQL = f"""
    SELECT extract_date AS analysis_date, count(salary) AS total_employees, avg(salary) AS avg_company_salary,
           avg(years_employed) AS avg_years_employed
    FROM (SELECT DISTINCT extract_date FROM employee_extracts)
    LEFT JOIN ({silver_sql("employee_extracts", "extract_date")}) USING (extract_date)
    GROUP BY extract_date
"""
