"""Validate each query against reference SQL or plain Python, on the sample and edge-case datasets."""

import bisect
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_input_dir,
    run_on_both_datasets,
    sum_scan_metric,
    fetch_sql_rows,
)
from tierhouse.plans.employees import EMPLOYEE_COLUMNS
from tierhouse.queries import (
    drills,
    exploration,
    inputs,
    layers,
    merges,
    quality,
    sales,
    upkeep,
    versions,
    writes,
)

QUERIES_AND_SQL = {
    layers.medallion_full_refresh: layers.GOLD_REPORT_SQL,
    layers.daily_refresh_and_verify: layers.VERIFIED_LAYERS_SQL,
    layers.daily_refresh_series: layers.LAYERS_BY_DAY_SQL,
    drills.refresh_restart_after_stop: drills.GOLD_AROUND_RESTART_SQL,
    layers.refresh_keeps_table_layout: layers.DEPARTMENTS_AFTER_EACH_RUN_SQL,
    layers.bronze_ingest: layers.EXPORT_SQL,
    layers.silver_refine: inputs.SILVER_SQL,
    layers.gold_department_stats: layers.DEPARTMENT_STATS_SQL,
    layers.gold_salary_band_stats: layers.SALARY_BAND_STATS_SQL,
    layers.gold_company_stats: layers.COMPANY_STATS_SQL,
    layers.gold_read_back: layers.DEPARTMENTS_WITH_COMPANY_SQL,
    layers.merge_upsert_silver: layers.UPSERTED_SILVER_SQL,
    layers.upsert_then_gold_refresh: layers.UPSERTED_DEPARTMENT_STATS_SQL,
    layers.incremental_catch_up: layers.CATCH_UP_RUNS_SQL,
    layers.incremental_gold_catch_up: layers.CAUGHT_UP_GOLD_REPORT_SQL,
    layers.backfill_company_stats: layers.COMPANY_STATS_BY_DAY_SQL,
    sales.configured_parquet_job: sales.DAILY_STORE_REVENUE_SQL,
    sales.custom_stages_job: sales.PRODUCT_TOTALS_SQL,
    quality.csv_infer_schema: quality.CSV_TYPES_SQL,
    sales.parquet_landing_to_bronze: sales.FLAT_RECEIPTS_SQL,
    layers.database_publish_gold: layers.DEPARTMENT_STATS_SQL,
    writes.write_append: inputs.EMPLOYEES_AND_CHANGES_SQL,
    writes.write_overwrite: writes.LAST_EXPORT_SQL,
    writes.write_if_absent: writes.WRITE_MODE_OUTCOMES_SQL,
    writes.write_partitioned: layers.EXPORT_SQL,
    writes.scan_selected_partitions: writes.RECENT_HIGH_EARNERS_SQL,
    writes.write_evolve_schema: writes.EVOLVED_SILVER_SQL,
    drills.write_interrupted_retry: drills.PAYROLL_AROUND_RETRY_SQL,
    drills.concurrent_table_writers: drills.ALL_CHANGES_APPLIED_SQL,
    merges.merge_update_set: merges.PAY_AND_DEPARTMENT_UPDATES_SQL,
    merges.merge_insert_values: merges.UNASSIGNED_NEW_HIRES_SQL,
    merges.merge_composite_key: merges.COMPOSITE_KEY_UPSERT_SQL,
    merges.merge_on_condition: merges.RISES_APPLIED_SQL,
    merges.merge_range_condition: merges.SALARY_RULES_APPLIED_SQL,
    merges.merge_any_condition: merges.MATCHED_BY_ID_OR_NAME_SQL,
    merges.employee_history_periods: merges.VALIDITY_PERIODS_SQL,
    merges.merge_creates_table: merges.CHANGE_FEED_SQL,
    merges.merge_ambiguous_source: merges.CONFLICTING_IDS_SQL,
    merges.merge_batches_in_order: merges.LATEST_BATCH_MERGE_SQL,
    merges.merge_metrics_by_batch: merges.MERGE_COUNTS_SQL,
    merges.merge_accumulate_totals: merges.CHANGE_TOTALS_SQL,
    merges.merge_partitioned_target: merges.REBANDED_EMPLOYEES_SQL,
    sales.merge_nested_receipts: sales.FLAT_CORRECTED_RECEIPTS_SQL,
    versions.scan_as_of_version: versions.EARLIER_SILVER_SQL,
    versions.scan_as_of_time: versions.EXPORTS_AS_OF_SQL,
    versions.version_diff: versions.FIRST_LAST_EXPORT_DIFF_SQL,
    versions.gold_trend_by_version: versions.DEPARTMENT_TREND_SQL,
    versions.restore_earlier_version: versions.PAYROLL_AROUND_RESTORE_SQL,
    upkeep.clustered_range_lookup: upkeep.MID_BAND_HIRES_SQL,
    upkeep.vacuum_expired_versions: upkeep.RETAINED_VERSIONS_SQL,
    exploration.sql_department_ranking: exploration.DEPARTMENT_RANKING_SQL,
    exploration.sql_band_by_department: exploration.BAND_BY_DEPARTMENT_SQL,
    sales.sql_across_tables: sales.TIER_REVENUE_SQL,
    exploration.band_share: exploration.BAND_SHARE_SQL,
    exploration.distinct_departments: exploration.DEPARTMENTS_SQL,
    exploration.index_within_department: exploration.EMPLOYEE_INDEX_SQL,
    exploration.top_salaries: exploration.TOP_SALARIES_SQL,
    quality.check_policy_modes: quality.POLICY_OUTCOMES_SQL,
    quality.layer_reconciliation: quality.RECONCILIATION_SQL,
    quality.silver_rejected_rows: quality.REJECTED_ROWS_SQL,
}

Query = Callable[[SparkSession, str], DataFrame]


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, query: Query):
    def check(session: SparkSession, data_dir: str) -> None:
        assert_matches_sql(query(session, data_dir), data_dir, QUERIES_AND_SQL[query])

    run_on_both_datasets(spark, odd_dir, check)


def test_table_history(spark, odd_dir):
    def check(session: SparkSession, data_dir: str) -> None:
        appends_sql = "SELECT 'append', count(*) FROM employee_changes GROUP BY batch_date ORDER BY batch_date"
        appends = fetch_sql_rows(data_dir, appends_sql)
        overwrite = fetch_sql_rows(
            data_dir, "SELECT 'overwrite', count(*) FROM employees"
        )
        expected = [
            (n, inputs.CLOCK + timedelta(minutes=n), *load)
            for n, load in enumerate(overwrite + appends + overwrite)
        ]
        history = versions.table_history(session, data_dir).collect()
        assert [row[:4] for row in history] == expected[::-1][:5]
        assert all(row.files_written >= 1 for row in history)

    run_on_both_datasets(spark, odd_dir, check)


def test_zorder_cluster(spark, odd_dir):
    def check(session: SparkSession, data_dir: str) -> None:
        clustered_df = upkeep.zorder_cluster(session, data_dir)
        assert_rows(
            clustered_df.select(*EMPLOYEE_COLUMNS),
            fetch_sql_rows(data_dir, layers.EXPORT_SQL),
        )
        rows_by_file = defaultdict(list)
        for row in clustered_df.collect():
            rows_by_file[row.file_no].append(row)
        assert len(rows_by_file) >= upkeep.MIN_CLUSTERED_FILES
        for column in ("id", "salary"):
            assert (
                by_hand.mean_file_range_coverage(
                    [row[column] for row in rows] for rows in rows_by_file.values()
                )
                < 0.5
            )

    run_on_both_datasets(spark, odd_dir, check)


def test_clustered_range_lookup_scans_less_than_half_of_rows(spark):
    data_dir = get_input_dir("sf0.01")
    ((valid_count,),) = fetch_sql_rows(
        data_dir, "SELECT count(*) FROM employees WHERE salary > 0"
    )
    assert (
        sum_scan_metric(upkeep.clustered_range_lookup(spark, data_dir), "numOutputRows")
        < valid_count / 2
    )


def test_compact_partitioned_table(spark, odd_dir):
    def check(session: SparkSession, data_dir: str) -> None:
        cleaned_sql = inputs.silver_sql("employee_changes")
        band_counts = fetch_sql_rows(
            data_dir,
            f"SELECT salary_band, count(*), count(*) FROM ({cleaned_sql}) GROUP BY salary_band",
        )
        report_df = upkeep.compact_partitioned_table(session, data_dir)
        assert_rows(
            report_df.select("salary_band", "rows_before", "rows_after"), band_counts
        )
        assert all(
            row.files_after == 1 < row.files_before for row in report_df.collect()
        )

    run_on_both_datasets(spark, odd_dir, check)


def test_routine_table_maintenance(spark, odd_dir):
    def check(session: SparkSession, data_dir: str) -> None:
        (totals,) = fetch_sql_rows(
            data_dir, f"SELECT {inputs.PAYROLL_MEASURES} FROM employee_changes"
        )
        stages = upkeep.routine_table_maintenance(session, data_dir).collect()
        file_count = stages[0].live_files
        assert stages == [
            ("appended", *totals, file_count, file_count),
            ("first_cleanup", *totals, file_count, file_count),
            ("compacted", *totals, 1, file_count + 1),
            ("second_cleanup", *totals, 1, 1),
        ]

    run_on_both_datasets(spark, odd_dir, check)


def test_approx_salary_percentiles(spark, odd_dir):
    def check(session: SparkSession, data_dir: str) -> None:
        salaries_sql = "SELECT department, list(salary ORDER BY salary) FROM employees WHERE salary > 0 GROUP BY department"
        salaries = dict(fetch_sql_rows(data_dir, salaries_sql))
        summary = exploration.approx_salary_percentiles(session, data_dir).collect()
        assert Counter(row[:2] for row in summary) == Counter(
            (name, len(values)) for name, values in salaries.items()
        )
        for department, count, *estimates in summary:
            for quantile, salary in zip([0.1, 0.5, 0.9], estimates):
                lower_rank = bisect.bisect_left(salaries[department], salary)
                upper_rank = bisect.bisect_right(salaries[department], salary)
                assert (
                    lower_rank < upper_rank
                    and lower_rank <= (quantile + 0.01) * count
                    and upper_rank >= (quantile - 0.01) * count
                )

    run_on_both_datasets(spark, odd_dir, check)


def test_approx_column_profile(spark, odd_dir):
    def check(session: SparkSession, data_dir: str) -> None:
        columns = zip(
            EMPLOYEE_COLUMNS, zip(*fetch_sql_rows(data_dir, layers.EXPORT_SQL))
        )
        assert quality.approx_column_profile(session, data_dir).collect() == [
            (
                name,
                len(values),
                values.count(None),
                pytest.approx(len(set(values) - {None}), rel=0.03),
            )
            for name, values in columns
        ]

    run_on_both_datasets(spark, odd_dir, check)


def test_scheduled_store_cleanup(spark):
    data_dir = get_input_dir("sf0.001")
    loads_by_table = defaultdict(list)
    for (day,) in fetch_sql_rows(
        data_dir, "SELECT DISTINCT extract_date FROM employee_extracts ORDER BY 1"
    ):
        export_rows = fetch_sql_rows(
            data_dir,
            f"SELECT {inputs.EMPLOYEE_COLUMNS_SQL} FROM employee_extracts WHERE extract_date = '{day}'",
        )
        loads_by_table["bronze", "employees"].append((day, len(export_rows)))
        if silver_rows := by_hand.expected_silver_rows(export_rows, inputs.CLOCK):
            loads_by_table["silver", "employees"].append((day, len(silver_rows)))
            for name, rows in by_hand.expected_gold_rows(
                export_rows, inputs.CLOCK
            ).items():
                loads_by_table["gold", name].append((day, len(rows)))

    actual = {
        tuple(row[:2]): row
        for row in upkeep.scheduled_store_cleanup(spark, data_dir).collect()
    }
    assert actual.keys() == loads_by_table.keys()
    for table_key, row in actual.items():
        expired_count = sum(
            day < date(2024, 12, 25) for day, _ in loads_by_table[table_key][1:]
        )
        retained_row_counts = [
            count for _, count in loads_by_table[table_key][expired_count:]
        ]
        assert (
            row[2:5]
            == (expired_count, len(retained_row_counts), sum(retained_row_counts))
            and expired_count
        )
        assert (
            len(retained_row_counts)
            <= row.files_after
            <= row.files_before - expired_count
        )
