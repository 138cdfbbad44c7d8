"""Ingest app events from JSON lines in a landing folder and aggregate them into daily counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import parse_instant
from tierhouse.operators.latest import first_per_key
from tierhouse.operators.records import with_column_evaluated_once
from tierhouse.plans.ingest import ingest_records
from tierhouse.plans.job import Job, Run

EVENTS = "events"
DAILY_COUNTS = "daily_event_counts"

CORE_EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, event_type string, occurred_at string"
)
EVENT_SCHEMA = (
    f"{CORE_EVENT_SCHEMA}, duration_ms double, device struct<os: string, build: bigint>,"
    " tags array<string>, detail string, consent boolean"
)


def with_utc_timestamp(events: DataFrame) -> DataFrame:
    """Parse ``occurred_at`` into a UTC timestamp, dropping events where parsing fails."""
    parsed = with_column_evaluated_once(
        events, "utc_time", parse_instant(F.col("occurred_at"))
    )
    return (
        parsed.filter("utc_time IS NOT NULL")
        .withColumn("occurred_at", F.col("utc_time"))
        .drop("utc_time")
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null id and a valid timestamp."""
    return with_utc_timestamp(events.filter("event_id IS NOT NULL"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first occurrence of each ``event_id``; producers send duplicates when they retry."""
    return first_per_key(events, ["event_id"], ["file_name", "line_order"]).drop(
        "line_order"
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    return events.groupBy(
        F.col("occurred_at").cast("date").alias("event_date"), "event_type"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def _extract(run: Run) -> DataFrame:
    records = run.config.file_source().records(run.spark, EVENT_SCHEMA, ordered=True)
    return ingest_records(run, EVENTS, records).read()


def _transform(run: Run, bronze: DataFrame) -> DataFrame:
    return run.publish(
        deduplicate_events(filter_valid_events(bronze)), "silver", EVENTS
    ).read()


def _load(run: Run, silver: DataFrame) -> None:
    run.publish(count_daily_events(silver), "gold", DAILY_COUNTS)


EVENT_REFRESH = Job("event refresh", _extract, _transform, _load)
