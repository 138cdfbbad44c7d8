"""SCD Type 2 employee history: every version of each record, with its validity period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.latest import latest_per_key
from tierhouse.plans.employees import EMPLOYEE_COLUMNS
from tierhouse.tables import Table, Version, merge

PERIOD_KEY = ["id", "valid_from"]
STATE_COLUMNS = ["change_id", *EMPLOYEE_COLUMNS[1:]]


def merge_history(table: Table, changes: DataFrame) -> Version:
    """Merge a batch of changes into an SCD Type 2 table, creating the table on the first batch.

    A late-arriving change is inserted in ``changed_at`` order and closes the preceding period. Ties are
    resolved by the highest ``change_id``, and changes with a null id are skipped. Only new or changed periods
    are written, so replaying a batch is idempotent. The table supports only one such writer.
    """
    states = changes.filter("id IS NOT NULL").selectExpr(
        "id", "changed_at AS valid_from", *STATE_COLUMNS
    )
    states = states.withColumns({"stored": F.lit(False), "valid_to": F.lit(None)})
    if table.exists():
        existing = table.read().join(states.select("id").distinct(), "id", "left_semi")
        states = states.unionByName(
            existing.drop("is_current").withColumn("stored", F.lit(True))
        )
    periods = _with_next_start(
        latest_per_key(states, PERIOD_KEY, ["change_id", "stored"])
    )
    source = periods.filter("NOT (stored AND valid_to <=> next_start)").selectExpr(
        *PERIOD_KEY,
        "next_start AS valid_to",
        "next_start IS NULL AS is_current",
        *STATE_COLUMNS
    )
    return merge(
        table, source, "target.id = source.id AND target.valid_from = source.valid_from"
    )


def _with_next_start(states: DataFrame) -> DataFrame:
    """Add each id's next ``valid_from``. To limit skew from hot ids, sort within each day and then link the days."""
    states = states.withColumn("day", F.col("valid_from").cast("date"))
    day_starts = states.groupBy("id", "day").agg(F.min("valid_from").alias("first"))
    next_day_starts = day_starts.select(
        "id",
        "day",
        F.lead("first").over(Window.partitionBy("id").orderBy("day")).alias("after"),
    )
    next_within_day = F.lead("valid_from").over(
        Window.partitionBy("id", "day").orderBy("valid_from")
    )
    return states.join(next_day_starts, ["id", "day"]).withColumn(
        "next_start", F.coalesce(next_within_day, "after")
    )
