"""Employee jobs that incrementally process new bronze versions or backfill from earlier ones."""

import functools

from pyspark.sql import DataFrame

from tierhouse.operators.compare import union_by_name
from tierhouse.plans import employees
from tierhouse.plans.job import CLOCK_LABEL, Run
from tierhouse.plans.refresh import EMPLOYEES, publish_gold_tables
from tierhouse.tables import Batch, CatchUp, Table, accumulate, backlog, catch_up

RUNNING_TOTALS = "employee_totals"
COMPANY_HISTORY = "company_stats_history"


def catch_up_silver(run: Run) -> CatchUp:
    """Clean unprocessed bronze rows and append them to silver. Tenure is as of each row's ``processed_at``."""
    transform = functools.partial(employees.refine, clock=run.clock)
    return catch_up(
        run.table("bronze", EMPLOYEES), run.table("silver", EMPLOYEES), transform
    )


def catch_up_gold(run: Run) -> None:
    """Add new silver rows to the running totals, and publish gold from them as of the run date."""
    totals = run.table("gold", RUNNING_TOTALS)
    if pending := backlog(run.table("silver", EMPLOYEES), totals):
        new_totals = employees.as_totals(pending.rows)
        if pending.whole:
            totals.write(
                employees.DEPARTMENT_BAND_TOTALS.roll_up(new_totals),
                "overwrite",
                batch=pending.batch,
            )
        else:
            accumulate(
                totals,
                new_totals,
                employees.DEPARTMENT_BAND_TOTALS,
                batch=pending.batch,
            )
    version = totals.version()
    publish_batch = Batch(
        f"{version.table_id} as of {run.clock.date()}", version.number
    )
    publish_gold_tables(run, totals.read(version.number), batch=publish_batch)


def catch_up_layers(run: Run) -> CatchUp:
    """Bring silver and then gold up to date with bronze. This also completes any interrupted run."""
    result = catch_up_silver(run)
    catch_up_gold(run)
    return result


def backfill_company_stats(run: Run) -> Table:
    """Backfill company metrics for every readable bronze version.

    Each version is evaluated as of the clock of the run that loaded it, falling back to its commit time.
    """
    bronze = run.table("bronze", EMPLOYEES)

    def compute_stats(version_number: int) -> DataFrame:
        version = bronze.version(version_number)
        as_of = version.labels.get(CLOCK_LABEL, version.committed_at)
        return employees.company_stats(
            employees.as_totals(employees.refine(bronze.scan(version), as_of)), as_of
        )

    history = union_by_name(map(compute_stats, bronze.readable_versions()))
    columns = [
        "analysis_date",
        "total_employees",
        "avg_company_salary",
        "avg_years_employed",
    ]
    return run.publish(history.select(*columns), "gold", COMPANY_HISTORY)
