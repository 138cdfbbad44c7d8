"""Join users, receipts and app events from three sources into one gold row per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.parallel import map_in_parallel
from tierhouse.plans.events import EVENT_SCHEMA, EVENTS
from tierhouse.plans.ingest import ingest, ingest_records
from tierhouse.plans.job import Job, Run
from tierhouse.plans.receipts import MONEY_TYPE, RECEIPTS, get_latest_receipts

USERS = "users"
EVENT_USERS = "event_users"
USER_ACTIVITY = "user_activity"


def build_user_activity(
    users: DataFrame, receipts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per user found in any input. Receipts and events are pre-aggregated to avoid join skew."""
    receipt_totals = receipts.groupBy("user_id").agg(
        F.count("*").alias("receipt_count"),
        F.sum("total").cast(MONEY_TYPE).alias("revenue"),
        F.max("sold_at").alias("last"),
    )
    event_counts = events.groupBy("user_id").agg(F.count("*").alias("event_count"))
    known_users = users.selectExpr("user_id", "true AS known_user", "tier")
    joined = (
        known_users.join(receipt_totals, "user_id", "full")
        .join(event_counts, "user_id", "full")
        .filter("user_id IS NOT NULL")
    )
    return joined.selectExpr(
        "user_id",
        "known_user IS NOT NULL AS known_user",
        "tier",
        "coalesce(receipt_count, 0) AS receipt_count",
        "revenue",
        "last AS last_sold_at",
        "coalesce(event_count, 0) AS event_count",
    )


def _extract(run: Run) -> DataFrame:
    """Ingest all sources. Bronze ``events`` uses the event refresh job's schema, so both jobs can share a lake."""

    def ingest_source(name: str) -> None:
        if name == EVENTS:
            ingest_records(
                run,
                name,
                run.config.file_source(name).records(
                    run.spark, EVENT_SCHEMA, ordered=True
                ),
            )
        else:
            ingest(run, name)

    map_in_parallel(run.spark, ingest_source, [USERS, RECEIPTS, EVENTS])
    return run.table("bronze", USERS).read()


def _transform(run: Run, users: DataFrame) -> DataFrame:
    silver = {
        RECEIPTS: get_latest_receipts(run.table("bronze", RECEIPTS).read()),
        EVENT_USERS: run.table("bronze", EVENTS)
        .read()
        .select("event_id", "user_id")
        .dropna()
        .distinct(),
    }
    receipts, events = map_in_parallel(
        run.spark, lambda name: run.publish(silver[name], "silver", name).read(), silver
    )
    return build_user_activity(users, receipts, events)


def _load(run: Run, activity: DataFrame) -> None:
    run.publish(activity, "gold", USER_ACTIVITY)


ACTIVITY_REFRESH = Job("user activity refresh", _extract, _transform, _load)
