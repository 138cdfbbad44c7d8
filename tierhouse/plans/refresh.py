"""Daily employee job that rebuilds all layers from a full export and verifies them.

A full refresh scans each input once: the source for bronze, the bronze table for silver, and four
columns of the silver table for all three gold tables. Each table is overwritten atomically, so a
run interrupted at any point can safely be rerun.
"""

import functools
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierhouse.errors import CheckFailed
from tierhouse.parallel import map_in_parallel
from tierhouse.plans import employees
from tierhouse.plans.ingest import ingest, get_rejects_table_name
from tierhouse.plans.job import Job, Run
from tierhouse.scratch import stage
from tierhouse.tables import Batch, Pending, write_in_order

log = logging.getLogger(__name__)

EMPLOYEES = "employees"
VALIDATED_GOLD_TABLE = "department_stats"
VERIFIED_TABLES = (
    ("bronze", EMPLOYEES),
    ("silver", EMPLOYEES),
    ("gold", VALIDATED_GOLD_TABLE),
)


def ingest_bronze(run: Run, export: DataFrame | None = None) -> DataFrame:
    """Write an export to bronze unchanged and return the stored rows. Defaults to the configured source."""
    if export is None:
        return ingest(
            run, EMPLOYEES, employees.EMPLOYEE_SCHEMA, run.config.batch_source()
        ).read()
    return run.publish(export, "bronze", EMPLOYEES).read()


def refine_silver(
    run: Run, bronze: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write cleaned rows to silver and return the stored rows. With ``keep_rejects``, also store rejected rows."""
    if run.config.quality.keep_rejects:
        run.publish(
            employees.get_rejected_rows(bronze),
            "silver",
            get_rejects_table_name(EMPLOYEES),
            checked=False,
        )
    return run.publish(
        employees.refine(bronze, run.clock),
        "silver",
        EMPLOYEES,
        partition_by=partition_by,
    ).read()


def publish_gold(run: Run, silver: DataFrame) -> None:
    """Overwrite the three gold tables using a single scan of silver."""
    with stage(
        employees.DEPARTMENT_BAND_TOTALS.roll_up(employees.as_totals(silver))
    ) as totals:
        publish_gold_tables(run, totals.rows)


def publish_gold_tables(
    run: Run,
    totals: DataFrame,
    names: Iterable[str] = employees.GOLD_TABLES,
    batch: Batch | None = None,
) -> None:
    """Write gold tables in parallel. The validated table commits first, so its failure aborts all commits."""

    def prepare_table(name: str) -> Pending:
        stats = employees.GOLD_TABLES[name](totals, run.clock)
        return run.prepare(
            stats, "gold", name, checked=name == VALIDATED_GOLD_TABLE, batch=batch
        )

    commit_order = sorted(names, key=lambda name: name != VALIDATED_GOLD_TABLE)
    write_in_order(
        run.spark, [functools.partial(prepare_table, name) for name in commit_order]
    )


def build_full_refresh_job(export: DataFrame | None = None) -> Job:
    """Create a job that rebuilds all layers from an export, defaulting to the configured source."""
    return Job(
        "employee refresh",
        functools.partial(ingest_bronze, export=export),
        refine_silver,
        publish_gold,
    )


class TableState(NamedTuple):
    layer: str
    table_name: str
    row_count: int
    version: int | None


def read_table_states(
    run: Run, tables: Sequence[tuple[str, str]] = VERIFIED_TABLES
) -> list[TableState]:
    """Count each table's rows from its data files, not its history. Missing tables report 0 rows and no version."""

    def read_state(table_key: tuple[str, str]) -> TableState:
        table = run.table(*table_key)
        if (latest := table.latest()) is None:
            return TableState(*table_key, 0, None)
        return TableState(*table_key, table.read(latest.number).count(), latest.number)

    return map_in_parallel(run.spark, read_state, tables)


def verify_layers(
    run: Run, tables: Sequence[tuple[str, str]] = VERIFIED_TABLES
) -> list[TableState]:
    """Raise ``CheckFailed`` if a stored table is missing or empty, whatever the quality policy says."""
    states = read_table_states(run, tables)
    for state in states:
        log.info("%s %s holds %d rows in version %s", *state)
    if empty_tables := [
        f"{state.layer} {state.table_name}" for state in states if not state.row_count
    ]:
        raise CheckFailed(f"missing or empty: {', '.join(empty_tables)}")
    return states


@dataclass(frozen=True)
class DailyReport:
    """Table versions written by the refresh and table states read back during verification."""

    refreshed: dict[str, int]
    verified: list[TableState]


def run_daily_refresh(run: Run, export: DataFrame | None = None) -> DailyReport:
    """Refresh all layers, then verify them from storage."""
    build_full_refresh_job(export).execute(run)
    table_keys = [
        ("bronze", EMPLOYEES),
        ("silver", EMPLOYEES),
        *(("gold", name) for name in employees.GOLD_TABLES),
    ]
    versions = {
        f"{layer}/{name}": run.table(layer, name).version().number
        for layer, name in table_keys
    }
    return DailyReport(versions, verify_layers(run))
