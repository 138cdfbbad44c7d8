import logging
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests import by_hand
from tests.odd_tables import EMPLOYEES
from tests.support import assert_rows, get_executed_plan, sum_scan_metric, write_parquet
from tierhouse import Job, Table, merge, run_sql
from tierhouse.errors import CheckFailed, SchemaMismatch, TierhouseError
from tierhouse.plans import employees, incremental, refresh, reports
from tierhouse.plans.employees import EMPLOYEE_SCHEMA, GOLD_TABLES
from tierhouse.plans.reports import (
    RANK_DEPARTMENTS_SQL,
    TENURE_BY_BAND_AND_DEPARTMENT_SQL,
)
from tierhouse.tables import SIGN, CatchUp, backlog, catch_up, signed_backlog

# Seven synthetic employees. The first two salaries fall exactly on salary band boundaries.
STAFF = [
    (1, "Alice", "Engineering", 75000, "2023-01-15"),
    (2, "Bob", "Marketing", 65000, "2023-02-20"),
    (3, "Charlie", "Engineering", 80000, "2023-01-10"),
    (4, "Diana", "Sales", 70000, "2023-03-05"),
    (5, "Eve", "Engineering", 85000, "2023-01-20"),
    (6, "Frank", "Marketing", 60000, "2023-02-15"),
    (7, "Grace", "Sales", 72000, "2023-03-10"),
]
INVALID_SALARY_ROWS = [(8, "Hal", "Sales", 0, None), (9, "Ivy", "Sales", None, None)]

TODAY = date(2025, 1, 1)
MEDALLION_TABLES = [
    ("bronze", "employees"),
    ("silver", "employees"),
    *(("gold", name) for name in GOLD_TABLES),
]


def get_latest_versions(run) -> list[int | None]:
    return [
        latest and latest.number
        for latest in (run.table(*table_key).latest() for table_key in MEDALLION_TABLES)
    ]


def approx_years(value: float):
    return pytest.approx(value, abs=1e-6)


def test_full_refresh_produces_expected_layers_and_reports(begin, frame):
    run = refresh.build_full_refresh_job(frame(STAFF, EMPLOYEE_SCHEMA)).execute(begin())
    assert_rows(run.table("bronze", "employees").read(), STAFF)
    silver_table = run.table("silver", "employees")
    assert silver_table.read().filter("id <= 2").orderBy("id").collect() == [
        (
            1,
            "ALICE",
            "Engineering",
            75000,
            date(2023, 1, 15),
            datetime(2025, 1, 1),
            "High",
            approx_years(1.962366),
        ),
        (
            2,
            "BOB",
            "Marketing",
            65000,
            date(2023, 2, 20),
            datetime(2025, 1, 1),
            "Medium",
            approx_years(1.865591),
        ),
    ]

    gold_stats = reports.read_gold_stats(run)
    expected_departments = [
        ("Engineering", 3, 80000.0, 85000, 75000, 240000, TODAY),
        ("Sales", 2, 71000.0, 72000, 70000, 142000, TODAY),
        ("Marketing", 2, 62500.0, 65000, 60000, 125000, TODAY),
    ]
    assert_rows(gold_stats["department_stats"], expected_departments)
    assert gold_stats["company_stats"].collect() == [
        (7, 507000 / 7, approx_years(1.894777), TODAY)
    ]
    assert all(
        "/gold/" in file for df in gold_stats.values() for file in df.inputFiles()
    )
    expected_bands = [
        ("High", 3, 80000.0, TODAY),
        ("Low", 1, 60000.0, TODAY),
        ("Medium", 3, 69000.0, TODAY),
    ]
    assert_rows(run.table("gold", "salary_band_stats").read(), expected_bands)

    ranking_df = run_sql(run.spark, RANK_DEPARTMENTS_SQL, {"employees": silver_table})
    assert ranking_df.collect() == [
        (*row[:4], rank) for rank, row in enumerate(expected_departments, start=1)
    ]
    assert run_sql(
        run.spark, TENURE_BY_BAND_AND_DEPARTMENT_SQL, {"employees": silver_table}
    ).collect() == [
        ("High", "Engineering", 3, approx_years(1.962366), 1),
        ("Low", "Marketing", 1, approx_years(1.879032), 2),
        ("Medium", "Marketing", 1, approx_years(1.865591), 3),
        ("Medium", "Sales", 2, approx_years(1.815860), 4),
    ]


def test_silver_drops_only_invalid_salary_rows(frame):
    valid_rows = [(None, " straße ", None, 1, "junk")] * 2 + [
        (1, None, "", 74999, "2026-01-01")
    ]
    export_df = frame(
        [*valid_rows, *INVALID_SALARY_ROWS, (10, "Jo", "Sales", -1, None)],
        EMPLOYEE_SCHEMA,
    )
    null_date_row = (None, " STRASSE ", None, 1, None, "Low", None)
    silver_df = employees.refine(export_df, TODAY).drop("processed_at")
    assert_rows(
        silver_df,
        [
            null_date_row,
            null_date_row,
            (1, None, "", 74999, date(2026, 1, 1), "Medium", -1.0),
        ],
    )
    expected_reasons = [(8, "zero_salary"), (9, "null_salary"), (10, "negative_salary")]
    assert_rows(
        employees.get_rejected_rows(export_df).select("id", "reason"), expected_reasons
    )


def test_silver_pushes_down_filters_and_gold_prunes_columns(table, frame):
    table.write(frame(STAFF, EMPLOYEE_SCHEMA))
    silver_df = employees.refine(table.read(), TODAY)
    assert (
        "PushedFilters: [IsNotNull(salary), GreaterThan(salary,0)]"
        in get_executed_plan(silver_df)
    )
    table.write(silver_df, "overwrite", replace_schema=True)
    plan = get_executed_plan(
        employees.DEPARTMENT_BAND_TOTALS.roll_up(employees.as_totals(table.read()))
    )
    assert (
        "ReadSchema: struct<department:string,salary:int,hire_date:date,salary_band:string>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_failed_check_aborts_run_and_keeps_last_valid_version(
    begin, frame, tmp_path, caplog
):
    write_parquet(
        tmp_path / "export.parquet", STAFF + INVALID_SALARY_ROWS, EMPLOYEE_SCHEMA
    )
    run = begin(source={"type": "parquet", "path": "export.parquet"})
    with caplog.at_level(logging.INFO, "tierhouse"):
        report = refresh.run_daily_refresh(run)
    assert [state.row_count for state in report.verified] == [9, 7, 3]
    assert set(report.refreshed.values()) == {0}
    assert {"bronze employees has 9 rows", "silver employees has 7 rows"} <= set(
        caplog.messages
    )

    with pytest.raises(CheckFailed, match="bronze employees"):
        refresh.run_daily_refresh(run, frame([], EMPLOYEE_SCHEMA))
    assert get_latest_versions(run) == [0, 0, 0, 0, 0]
    with pytest.raises(CheckFailed, match="silver employees"):
        refresh.run_daily_refresh(run, frame(INVALID_SALARY_ROWS, EMPLOYEE_SCHEMA))
    assert get_latest_versions(run) == [1, 0, 0, 0, 0]
    with pytest.raises(CheckFailed, match="gold department_stats"):
        refresh.publish_gold(run, run.table("silver", "employees").read().limit(0))
    assert get_latest_versions(run) == [1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "flags, warns",
    [({"fail_on_error": False}, True), ({"enable_validation": False}, False)],
)
def test_lenient_policy_writes_empty_layers_but_fails_verification(
    begin, frame, caplog, flags, warns
):
    run = begin(data_quality=flags)
    with pytest.raises(
        CheckFailed, match="missing or empty: silver employees, gold department_stats"
    ):
        refresh.run_daily_refresh(run, frame(INVALID_SALARY_ROWS, EMPLOYEE_SCHEMA))
    assert ("silver employees is empty" in caplog.messages) == warns
    assert_rows(run.table("gold", "company_stats").read(), [(0, None, None, TODAY)])


def test_standalone_verification_fails_on_missing_tables(begin):
    with pytest.raises(CheckFailed, match="bronze employees"):
        refresh.verify_layers(begin())


def test_custom_stages_run_in_order_and_stop_on_error(spark):
    calls = []
    job = Job(
        "own",
        extract=lambda run: calls.append("extract") or run.spark.range(3),
        transform=lambda run, df: calls.append(run.check_not_empty(df, "transform"))
        or df,
        load=lambda run, df: calls.append(df.count()),
    )
    job.run(spark)
    assert calls == ["extract", "passed", 3]
    for empty_input in (None, spark.range(0)):
        with pytest.raises(CheckFailed, match="transform is empty"):
            replace(job, extract=lambda run: empty_input).run(spark)
    assert len(calls) == 3


def test_incremental_gold_matches_full_refresh(begin, frame):
    run = begin()
    for batch in (EMPLOYEES[:50], EMPLOYEES[50:]):
        run.table("bronze", "employees").write(frame(batch, EMPLOYEE_SCHEMA))
        incremental.catch_up_silver(run)
        incremental.catch_up_gold(run)
    versions_before_rerun = get_latest_versions(run)
    assert incremental.catch_up_silver(run) == CatchUp(0, 0)
    incremental.catch_up_gold(run)
    assert get_latest_versions(run) == versions_before_rerun

    for name, expected in by_hand.expected_gold_rows(EMPLOYEES, run.clock).items():
        assert_rows(run.table("gold", name).read(), expected)


def test_gold_updates_as_run_date_advances_with_or_without_new_rows(begin, frame):
    steps = [
        ("2025-01-01", ["2020-01-01"], 5),
        ("2026-01-01", ["2020-01-01"], 6),
        ("2026-02-28", ["2025-01-31", None], (2 * (73 + 27 / 31) + 13) / 36),
        ("2026-03-01", [], (2 * 74 + 14 - 30 / 31) / 36),
    ]
    all_employees = []
    for run_date, hire_dates, mean_tenure in steps:
        run = begin(run_date)
        new_hires = [(1, "Ann", "Sales", 100, day) for day in hire_dates]
        if new_hires:
            run.table("bronze", "employees").write(frame(new_hires, EMPLOYEE_SCHEMA))
        incremental.catch_up_layers(run)
        all_employees += new_hires
        assert run.table(
            "gold", "company_stats"
        ).read().first().avg_years_employed == approx_years(mean_tenure)
        for name, expected in by_hand.expected_gold_rows(
            all_employees, run.clock
        ).items():
            assert_rows(run.table("gold", name).read(), expected)


def test_refresh_preserves_partitioning_and_enforces_schema_unless_disabled(
    begin, frame
):
    export_df = frame(STAFF, EMPLOYEE_SCHEMA)
    silver_table = begin().publish(
        employees.refine(export_df, TODAY),
        "silver",
        "employees",
        partition_by=["department"],
    )
    refresh.build_full_refresh_job(export_df).execute(begin())
    assert (silver_table.version().number, silver_table.version().file_count) == (1, 3)
    assert (
        sum_scan_metric(silver_table.read().filter("department = 'Sales'"), "numFiles")
        == 1
    )

    string_id_job = refresh.build_full_refresh_job(
        export_df.withColumn("id", export_df.id.cast("string"))
    )
    with pytest.raises(SchemaMismatch, match="id is bigint, not string"):
        string_id_job.execute(begin())
    string_id_job.execute(begin(data_quality={"enforce_schema": False}))
    assert silver_table.read().dtypes[0] == ("id", "string")


def test_signed_backlog_reads_only_added_and_removed_files(spark, table, tmp_path):
    def consume_backlog() -> list[tuple]:
        pending = signed_backlog(table, downstream)
        downstream.write(pending.rows, "overwrite", batch=pending.batch)
        return sorted(downstream.read().groupBy(SIGN).sum("id").collect())

    downstream = Table(spark, tmp_path / "follower")
    table.write(spark.range(0, 8, 1, 4))
    assert consume_backlog() == [(1, 28)] and signed_backlog(table, downstream) is None
    merge(table, spark.range(2, 3), "target.id = source.id", {"id": "100"})
    assert consume_backlog() == [(-1, 2 + 3), (1, 100 + 3)]
    table.restore(0)
    assert consume_backlog() == [(-1, 100 + 3), (1, 2 + 3)]


def test_catch_up_rebuilds_overwritten_downstream_table(spark, table, tmp_path):
    downstream = Table(spark, tmp_path / "follower")
    table.write(spark.range(2))
    catch_up(table, downstream, lambda df: df)
    table.write(spark.range(2, 4))
    downstream.write(table.read(), "overwrite")
    catch_up(table, downstream, lambda df: df)
    assert_rows(downstream.read(), [(0,), (1,), (2,), (3,)])


def test_overlapping_runs_do_not_duplicate_rows(spark, table, tmp_path):
    downstream = Table(spark, tmp_path / "follower")
    table.write(spark.range(1))
    catch_up(table, downstream, lambda df: df)
    table.write(spark.range(1, 2))
    first_backlog = backlog(table, downstream)
    table.write(spark.range(2, 3))
    second_backlog = backlog(table, downstream)

    downstream.write(first_backlog.rows, batch=first_backlog.batch)
    with pytest.raises(TierhouseError, match="another run"):
        downstream.write(second_backlog.rows, batch=second_backlog.batch)
    assert catch_up(table, downstream, lambda df: df) == CatchUp(1, 1)
    assert_rows(downstream.read(), [(0,), (1,), (2,)])
