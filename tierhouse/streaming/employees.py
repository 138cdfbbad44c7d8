"""Streaming jobs for employee records and employee change events."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tierhouse.plans import employees, incremental, refresh
from tierhouse.plans.job import Run
from tierhouse.streaming.job import StreamJob
from tierhouse.streaming.landing import build_landing_stream
from tierhouse.tables import Batch, accumulate, upsert_latest

CURRENT_EMPLOYEES = "employees_current"
STREAMED_TOTALS = "department_totals"


def build_bronze_stream(run: Run) -> StreamJob:
    """Build a stream that appends employee rows to bronze and compacts both bronze and downstream silver."""
    bronze, silver = (
        run.table(layer, refresh.EMPLOYEES) for layer in ("bronze", "silver")
    )
    source = run.config.file_source()
    if source.is_line_based and run.config.quality.keep_rejects:
        job = build_landing_stream(run, refresh.EMPLOYEES, employees.EMPLOYEE_SCHEMA)
        return replace(job, growing=[*job.growing, silver])
    return StreamJob(
        source.stream(run.spark, employees.EMPLOYEE_SCHEMA),
        lambda batch_df, batch: bronze.write(batch_df, batch=batch),
        run.checkpoint(refresh.EMPLOYEES),
        growing=[bronze, silver],
    )


def incremental_refresh(run: Run) -> None:
    """Process all available employee rows through bronze, silver and gold, then stop.

    Each layer tracks its progress against the upstream layer, so a run reads only new data and
    resumes any work left by an interrupted run.
    """
    build_bronze_stream(run).drain()
    if run.table("bronze", refresh.EMPLOYEES).exists():
        incremental.catch_up_layers(run)


def department_stats_feed(run: Run) -> StreamJob:
    """Update gold ``department_stats`` incrementally by adding each micro-batch to running totals."""
    totals_table = run.table("gold", STREAMED_TOTALS)

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        accumulate(totals_table, batch_df, employees.DEPARTMENT_TOTALS, batch=batch)
        stats_df = employees.department_stats(totals_table.read(), run.clock)
        run.publish(stats_df, "gold", "department_stats", checked=False, batch=batch)

    source_df = run.config.file_source().stream(run.spark, employees.EMPLOYEE_SCHEMA)
    measures_df = employees.as_totals(employees.refine(source_df, run.clock))
    return StreamJob(
        measures_df, sink, run.checkpoint(STREAMED_TOTALS), growing=[totals_table]
    )


def change_feed(run: Run) -> StreamJob:
    """Upsert change events into bronze ``employees_current``. A late change never overwrites a newer one.

    Each row stores the two ordering columns of its latest change. If the table was seeded from a
    plain export, these columns are added without rewriting its data.
    """
    table = run.table("bronze", CURRENT_EMPLOYEES)
    source_df = run.config.file_source().stream(run.spark, employees.CHANGE_SCHEMA)
    changes_df = source_df.select(*employees.EMPLOYEE_COLUMNS, *employees.CHANGE_ORDER)

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        table.add_columns(batch_df.schema)
        upsert_latest(table, batch_df, ["id"], employees.CHANGE_ORDER, batch=batch)

    return StreamJob(
        changes_df, sink, run.checkpoint(CURRENT_EMPLOYEES), growing=[table]
    )
