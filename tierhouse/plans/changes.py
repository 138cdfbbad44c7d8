"""Employee jobs that update stored rows from a change feed or from pay rules."""

import logging
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import StaleBatch
from tierhouse.plans import employees
from tierhouse.plans.job import Run
from tierhouse.plans.refresh import EMPLOYEES, publish_gold
from tierhouse.tables import Batch, Table, Totals, Version, accumulate, merge

log = logging.getLogger(__name__)

ID_MATCH_CONDITION = "target.id = source.id"

PAY_RULE_SCHEMA = "low int, high int, percent int"

CHANGE_TOTALS = Totals(
    keys=["department"],
    measures={
        "change_count": "sum",
        "batch_count": "sum",
        "max_salary": "max",
        "last_changed_at": "max",
    },
)

# (batch date, changes) pairs in arrival order.
Deliveries = Iterable[tuple[date, DataFrame]]

_DELIVERY_WRITER_PREFIX = "delivery"


def merge_into_silver(run: Run, changes: DataFrame) -> Version:
    """Apply the silver cleaning rules to a change feed and upsert it into silver by id."""
    cleaned = employees.refine(changes, run.clock, keep=employees.CHANGE_ORDER)
    source = employees.deduplicate_changes(cleaned).drop(*employees.CHANGE_ORDER)
    return merge(run.table("silver", EMPLOYEES), source, ID_MATCH_CONDITION)


def apply_changes(run: Run, changes: DataFrame) -> Version:
    """Merge changes into silver, rebuild gold from the result, and return the new silver version."""
    version = merge_into_silver(run, changes)
    publish_gold(run, run.table("silver", EMPLOYEES).scan(version))
    return version


def merge_deliveries(table: Table, deliveries: Deliveries) -> None:
    """Upsert each delivery as a separate table version, so that later deliveries take precedence.

    The table tracks processed deliveries; to resume after an interruption, pass the same ones again. A new
    delivery older than the last processed date would overwrite newer changes, so it raises ``StaleBatch``.
    """
    for batch_date, df, batch in _iter_unprocessed_deliveries(table, deliveries):
        if batch_date < (last_date := _get_last_processed_date(table)):
            raise StaleBatch(
                f"{table.path} already has the changes of {last_date}, so those of {batch_date} come too late"
            )
        merge(
            table,
            employees.get_latest_records(df),
            ID_MATCH_CONDITION,
            batch=batch,
            labels={"batch_date": batch_date.isoformat()},
        )


def get_merge_metrics(table: Table) -> DataFrame:
    """Return each merge's row counts, read from table history only. ``batch_date`` is the merged delivery's date."""
    merges = table.history(limit=table.version().number + 1).filter(
        "operation = 'merge'"
    )
    metric_cols = [
        f"operationMetrics.{name}"
        for name in ("source_rows", "rows_updated", "rows_inserted", "table_rows")
    ]
    return merges.selectExpr(
        "version", "date(labels.batch_date) AS batch_date", *metric_cols
    )


def aggregate_deliveries(table: Table, deliveries: Deliveries) -> None:
    """Add each delivery, even if late, to running department totals exactly once, without rereading earlier ones."""
    for _, df, batch in _iter_unprocessed_deliveries(table, deliveries):
        summary = df.groupBy(*CHANGE_TOTALS.keys).agg(
            F.count_distinct("change_id").alias("change_count"),
            F.expr("1L AS batch_count"),
            F.max("salary").alias("max_salary"),
            F.max("changed_at").alias("last_changed_at"),
        )
        accumulate(table, summary, CHANGE_TOTALS, batch=batch)


def apply_pay_rises(table: Table, rules: DataFrame) -> Version:
    """Raise each salary by the rule for its range, truncating to an integer. ``rules`` has ``PAY_RULE_SCHEMA``.

    Each row is updated at most once. An unmatched rule inserts a row with only ``salary`` set, to its lower bound.
    """
    return merge(
        table,
        rules,
        "target.salary BETWEEN source.low AND source.high",
        update_set={"salary": "target.salary * (100L + source.percent) div 100"},
        insert_values={"salary": "source.low"},
    )


def _iter_unprocessed_deliveries(
    table: Table, deliveries: Deliveries
) -> Iterator[tuple[date, DataFrame, Batch]]:
    """Yield new deliveries, identified by date, row count and checksum so that only exact duplicates are skipped."""
    for batch_date, df in deliveries:
        row_count, checksum = df.selectExpr(
            "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20)))"
        ).first()
        batch = Batch(
            f"{_DELIVERY_WRITER_PREFIX} {batch_date} {row_count} {checksum}",
            batch_date.toordinal(),
        )
        if table.includes(batch):
            log.info(
                "%s already has this delivery of %s; skipping it",
                table.path,
                batch_date,
            )
        else:
            yield batch_date, df, batch


def _get_last_processed_date(table: Table) -> date:
    progress = latest.progress if (latest := table.latest()) else {}
    return date.fromordinal(
        max(
            (
                ordinal
                for writer, ordinal in progress.items()
                if writer.startswith(_DELIVERY_WRITER_PREFIX)
            ),
            default=1,
        )
    )
