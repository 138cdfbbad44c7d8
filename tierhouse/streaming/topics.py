"""Streaming jobs for the configured message topics. Invalid payloads are skipped without failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import start_of_hour
from tierhouse.operators.records import get_valid_records, with_json_record
from tierhouse.operators.summaries import distinct_sketch
from tierhouse.plans import events
from tierhouse.plans.job import Run
from tierhouse.sources.literals import as_struct
from tierhouse.streaming.job import Sink, StreamJob
from tierhouse.tables import (
    SIGN,
    Batch,
    Table,
    Totals,
    accumulate,
    append_unseen,
    signed_backlog,
    upsert_latest,
)

MESSAGES = "messages"
USER_EVENTS = "user_events"
TRANSACTIONS = "transactions"
HOURLY_EVENTS = "hourly_user_events"
DAILY_USERS = "daily_topic_users"
PAYMENTS = "payments"
DAILY_PAYMENTS = "daily_payments"

TRANSACTION_SCHEMA = (
    "txn_id bigint, seq bigint, user_id bigint, status string, amount_cents bigint"
)
ARRIVAL_ORDER = ["appended_at", "partition_no", "offset_no"]


def raw_message_feed(run: Run) -> StreamJob:
    """Append raw messages from all subscribed topics to bronze ``messages``."""
    table = run.table("bronze", MESSAGES)
    messages_df = _read_messages(run, MESSAGES)
    return _build_stream_job(
        run,
        MESSAGES,
        messages_df,
        lambda df, batch: table.write(df, batch=batch),
        table,
    )


def get_stored_offsets(run: Run) -> DataFrame:
    """Return bronze's message count and offset range per topic partition, for reconciliation with the broker."""
    by_partition = run.table("bronze", MESSAGES).read().groupBy("topic", "partition_no")
    return by_partition.agg(
        F.count("*").alias("message_count"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )


def user_event_feed(run: Run) -> StreamJob:
    """Append deduplicated user events to silver ``user_events``, however late events or duplicates arrive."""
    table = run.table("silver", USER_EVENTS)
    parsed_df = _parse_payloads(
        _read_messages(run, USER_EVENTS), USER_EVENTS, events.CORE_EVENT_SCHEMA
    )
    valid_df = events.filter_valid_events(parsed_df.drop(*ARRIVAL_ORDER))
    events_df = valid_df.withColumn("event_date", F.col("occurred_at").cast("date"))

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        append_unseen(table, batch_df, "event_date", batch=batch)

    return _build_stream_job(run, USER_EVENTS, events_df, sink, table)


def hourly_event_feed(run: Run) -> StreamJob:
    """Count user event messages per hour and type in gold. Late messages update their event-time hour."""
    table = run.table("gold", HOURLY_EVENTS)
    parsed_df = _parse_payloads(
        _read_messages(run, HOURLY_EVENTS),
        USER_EVENTS,
        "event_type string, occurred_at string",
    )
    events_df = events.with_utc_timestamp(parsed_df)
    event_hour = start_of_hour(F.col("occurred_at")).alias("event_hour")
    measures_df = events_df.select(
        event_hour, "event_type", F.expr("1L AS message_count")
    )
    totals_spec = Totals(["event_hour", "event_type"], {"message_count": "sum"})

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        accumulate(table, batch_df, totals_spec, batch=batch)

    return _build_stream_job(run, HOURLY_EVENTS, measures_df, sink, table)


def transaction_feed(run: Run) -> StreamJob:
    """Upsert each payment's latest state into silver ``transactions``, ordered by ``seq`` and then by arrival."""
    table = run.table("silver", TRANSACTIONS)
    changes_df = _parse_payloads(
        _read_messages(run, TRANSACTIONS), TRANSACTIONS, TRANSACTION_SCHEMA
    ).filter("seq IS NOT NULL")

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        upsert_latest(table, batch_df, ["txn_id"], ["seq", *ARRIVAL_ORDER], batch=batch)

    return _build_stream_job(run, TRANSACTIONS, changes_df, sink, table)


def payment_feed(run: Run) -> StreamJob:
    """Load the transaction topic into bronze and silver ``payments``, then aggregate by day and status in gold."""
    bronze, silver = (run.table(layer, PAYMENTS) for layer in ("bronze", "silver"))

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        bronze.write(batch_df, batch=batch)
        if not silver.includes(batch):
            changes_df = _parse_payloads(
                batch_df, TRANSACTIONS, TRANSACTION_SCHEMA
            ).filter("seq IS NOT NULL")
            upsert_latest(
                silver, changes_df, ["txn_id"], ["seq", *ARRIVAL_ORDER], batch=batch
            )
        _update_payment_totals(silver, run.table("gold", DAILY_PAYMENTS))

    messages_df = _read_messages(run, PAYMENTS).filter(F.col("topic") == TRANSACTIONS)
    return _build_stream_job(run, PAYMENTS, messages_df, sink, bronze, silver)


def _update_payment_totals(silver: Table, gold: Table) -> None:
    """Apply silver's signed changes to the gold totals. ``amount_count`` distinguishes a zero total from null."""
    if (pending := signed_backlog(silver, gold)) is None:
        return
    deltas_df = pending.rows.selectExpr(
        "date(appended_at) AS state_date",
        "status",
        f"{SIGN} AS payment_count",
        f"{SIGN} * CAST(amount_cents AS decimal(20)) AS total_cents",
        f"if(amount_cents IS NULL, 0, {SIGN}) AS amount_count",
    )
    totals_spec = Totals(
        ["state_date", "status"],
        dict.fromkeys(["payment_count", "total_cents", "amount_count"], "sum"),
    )
    totals_df = totals_spec.roll_up(
        deltas_df if pending.whole else deltas_df.union(gold.read())
    ).filter("payment_count > 0")
    totals_df = totals_df.withColumn(
        "total_cents", F.expr("if(amount_count > 0, total_cents, NULL)")
    )
    gold.write(totals_df, "overwrite", batch=pending.batch)


def daily_user_feed(run: Run) -> StreamJob:
    """Maintain each topic's daily message count and approximate distinct user count in gold.

    Each row stores an HLL sketch, so a user who appears in several micro-batches is counted once.
    """
    table = run.table("gold", DAILY_USERS)
    totals_spec = Totals(
        keys=["topic", "arrival_date"],
        measures={"message_count": "sum", "user_sketch": "sketch"},
        derived={"user_estimate": "hll_sketch_estimate({user_sketch})"},
    )

    def sink(batch_df: DataFrame, batch: Batch) -> None:
        daily_df = batch_df.groupBy(*totals_spec.keys).agg(
            F.count("*").alias("message_count"),
            distinct_sketch(F.col("msg_key")).alias("user_sketch"),
        )
        accumulate(table, daily_df, totals_spec, batch=batch)

    messages_df = _read_messages(run, DAILY_USERS).selectExpr(
        "topic", "date(appended_at) AS arrival_date", "msg_key"
    )
    return _build_stream_job(run, DAILY_USERS, messages_df, sink, table)


def _read_messages(run: Run, job_name: str) -> DataFrame:
    return run.config.topic_source().messages(run.spark, run.checkpoint(job_name))


def _parse_payloads(messages_df: DataFrame, topic: str, schema: str) -> DataFrame:
    """Return the parsed fields and arrival-order columns of a topic's payloads that are valid JSON objects."""
    payload_schema = as_struct(schema)
    parsed_df = with_json_record(
        messages_df.filter(F.col("topic") == topic), "payload", payload_schema
    )
    return get_valid_records(parsed_df).select(*payload_schema.names, *ARRIVAL_ORDER)


def _build_stream_job(
    run: Run, job_name: str, stream_df: DataFrame, sink: Sink, *tables_to_compact: Table
) -> StreamJob:
    return StreamJob(stream_df, sink, run.checkpoint(job_name), tables_to_compact)
