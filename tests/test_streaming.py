"""Test each stream with two batches, failing after the first is written but before it is checkpointed.

All corrupt payloads are synthetic.
"""

import os
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.odd_tables import CHANGES, EMPLOYEES, PAYMENTS
from tests.support import assert_rows, write_lines, write_parquet
from tierhouse import Run, StreamJob
from tierhouse.errors import ConfigError
from tierhouse.plans import events, ingest, refresh
from tierhouse.plans.employees import CHANGE_SCHEMA, EMPLOYEE_SCHEMA
from tierhouse.sources.topics import MESSAGE_SCHEMA
from tierhouse.streaming import employees as employee_feeds
from tierhouse.streaming import landing, topics

PARQUET_SOURCE = {"type": "parquet", "path": "inbox"}
ARRIVAL_TIME = datetime(2024, 12, 20, 12)

VIEW_EVENT = '{"event_id":1,"user_id":1,"event_type":"view","occurred_at":"2024-12-20T10:59:59Z"}'
DUPLICATE_VIEW_EVENT = '{"occurred_at":"2024-12-20T11:59:59+01:00","event_type":"\\u0076iew","user_id":1,"event_id":1}'
SAME_ID_OTHER_EVENT = '{"event_id":1,"occurred_at":"2024-12-20T11:00:00Z"}'
LATE_EVENT = '{"event_id":2,"event_type":"view","occurred_at":"2019-01-01T00:30:00Z"}'
USER_EVENTS = [
    [VIEW_EVENT, VIEW_EVENT, SAME_ID_OTHER_EVENT, None, VIEW_EVENT[:-1]],
    [DUPLICATE_VIEW_EVENT, SAME_ID_OTHER_EVENT, LATE_EVENT, "{}"],
]


def make_broker_config(starting_offsets: str = "earliest") -> dict:
    subscription = {
        "topics": ["user_events", "transactions"],
        "options": {"startingOffsets": starting_offsets},
    }
    return {"type": "message_log", "address": "inbox", **subscription}


def messages(topic: str, payloads: list, first_offset: int = 0) -> list[tuple]:
    return [
        (topic, 0, first_offset + n, ARRIVAL_TIME, str(n % 3), payload)
        for n, payload in enumerate(payloads)
    ]


def stop_before_progress_is_saved(job: StreamJob) -> None:
    """Fail after the sink writes a batch but before the checkpoint commit, so Spark replays it on restart."""

    def failing_sink(df, batch) -> None:
        job.sink(df, batch)
        raise InterruptedError("stopped")

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(job, sink=failing_sink).drain()


@pytest.fixture
def feed(tmp_path: Path) -> Callable:
    def run_with_restart(
        run: Run,
        job: Callable[[Run], StreamJob],
        schema: str,
        first_batch: list,
        second_batch: list,
    ) -> None:
        write_parquet(tmp_path / "inbox" / "first.parquet", first_batch, schema)
        stop_before_progress_is_saved(job(run))
        write_parquet(tmp_path / "inbox" / "second.parquet", second_batch, schema)
        job(run).drain()

    return run_with_restart


def test_incremental_refresh_matches_full_refresh(begin, tmp_path):
    run = begin(source=PARQUET_SOURCE)
    (tmp_path / "inbox").mkdir()
    employee_feeds.incremental_refresh(run)
    write_parquet(tmp_path / "inbox" / "first.parquet", EMPLOYEES[:60], EMPLOYEE_SCHEMA)
    stop_before_progress_is_saved(employee_feeds.build_bronze_stream(run))
    write_parquet(
        tmp_path / "inbox" / "second.parquet", EMPLOYEES[60:], EMPLOYEE_SCHEMA
    )
    for _ in range(2):
        employee_feeds.incremental_refresh(run)

    assert_rows(run.table("bronze", refresh.EMPLOYEES).read(), EMPLOYEES)
    assert_rows(
        run.table("silver", refresh.EMPLOYEES).read(),
        by_hand.expected_silver_rows(EMPLOYEES, run.clock),
    )
    company_table = run.table("gold", "company_stats")
    assert_rows(
        company_table.read(),
        by_hand.expected_gold_rows(EMPLOYEES, run.clock)["company_stats"],
    )
    assert company_table.version().number == 0


def test_department_stats_update_after_each_batch(begin, feed):
    run = begin(source=PARQUET_SOURCE)
    feed(
        run,
        employee_feeds.department_stats_feed,
        EMPLOYEE_SCHEMA,
        EMPLOYEES[:60],
        EMPLOYEES[60:],
    )
    for version, ingested_rows in enumerate([EMPLOYEES[:60], EMPLOYEES]):
        expected = by_hand.expected_gold_rows(ingested_rows, run.clock)[
            "department_stats"
        ]
        assert_rows(run.table("gold", "department_stats").read(version), expected)


def test_change_feed_upserts_latest_change_per_employee(begin, frame, feed):
    run = begin(source=PARQUET_SOURCE)
    table = run.publish(
        frame(EMPLOYEES, EMPLOYEE_SCHEMA), "bronze", employee_feeds.CURRENT_EMPLOYEES
    )
    feed(run, employee_feeds.change_feed, CHANGE_SCHEMA, CHANGES[::2], CHANGES[1::2])

    sorted_changes = sorted(CHANGES, key=lambda change: (change[2], change[0]))
    latest_by_id = {
        id_: (id_, *fields, changed_at, change_id)
        for change_id, _, changed_at, id_, *fields in sorted_changes
        if id_ is not None
    }
    inserted_rows = [
        row
        for id_, row in latest_by_id.items()
        if id_ not in {employee[0] for employee in EMPLOYEES}
    ]
    assert_rows(
        table.read(),
        [latest_by_id.get(row[0], (*row, None, None)) for row in EMPLOYEES]
        + inserted_rows,
    )


def test_landing_files_load_exactly_once_regardless_of_age(begin, tmp_path):
    run = begin(source={"type": "json", "path": "inbox"})
    write_lines(tmp_path / "inbox" / "first.json", VIEW_EVENT, VIEW_EVENT, "", "cut {")
    stop_before_progress_is_saved(landing.event_file_feed(run))
    write_lines(tmp_path / "inbox" / "second.json", "{}")
    os.utime(tmp_path / "inbox" / "second.json", (0, 0))
    for _ in range(2):
        landing.event_file_feed(run).drain()
    counts_df = ingest.get_ingest_tables(run, events.EVENTS).counts_by_file()
    assert_rows(counts_df, [("first.json", 2, 1), ("second.json", 1, 0)])


def test_subscribed_messages_are_stored_raw(begin, feed):
    run = begin(source=make_broker_config())
    first_batch = messages("user_events", USER_EVENTS[0])
    second_batch = messages("transactions", PAYMENTS)
    feed(
        run,
        topics.raw_message_feed,
        MESSAGE_SCHEMA,
        first_batch + messages("User_Events", [VIEW_EVENT]),
        second_batch,
    )
    assert_rows(run.table("bronze", topics.MESSAGES).read(), first_batch + second_batch)


def test_stream_compacts_table_periodically(begin, feed):
    run = begin(source=make_broker_config())
    first_batch = messages("user_events", USER_EVENTS[0])
    second_batch = messages("transactions", PAYMENTS)
    feed(
        run,
        lambda run: replace(topics.raw_message_feed(run), compact_every=2),
        MESSAGE_SCHEMA,
        first_batch,
        second_batch,
    )
    table = run.table("bronze", topics.MESSAGES)
    assert (table.version().operation, table.version().file_count) == ("compact", 1)
    assert_rows(table.read(), first_batch + second_batch)


def test_latest_starting_offsets_skip_backlog_only_on_first_start(begin, tmp_path):
    def produce_message(offset: int) -> None:
        write_parquet(
            tmp_path / "next.parquet",
            messages("user_events", [None], offset),
            MESSAGE_SCHEMA,
        )
        (tmp_path / "next.parquet").rename(tmp_path / "inbox" / f"{offset}.parquet")

    run = begin(source=make_broker_config("latest"))
    (tmp_path / "inbox").mkdir()
    produce_message(0)
    query = topics.raw_message_feed(run).start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(topics.get_stored_offsets(run), [])
        produce_message(1)
        query.processAllAvailable()
    finally:
        query.stop()
    produce_message(2)
    topics.raw_message_feed(run).drain()
    assert_rows(topics.get_stored_offsets(run), [("user_events", 0, 2, 1, 2)])
    with pytest.raises(ConfigError):
        topics.raw_message_feed(begin(source=make_broker_config("middle")))


@pytest.mark.parametrize(
    "stop", [lambda job: None, stop_before_progress_is_saved, StreamJob.drain]
)
def test_restart_while_skipping_backlog_does_not_lose_new_messages(
    begin, tmp_path, stop
):
    run = begin(source=make_broker_config("latest"))
    new_messages = messages("user_events", [VIEW_EVENT], 1)
    write_parquet(
        tmp_path / "inbox" / "a b%" / "old.parquet",
        messages("user_events", [VIEW_EVENT], 7),
        MESSAGE_SCHEMA,
    )
    stop(topics.raw_message_feed(run))
    write_parquet(tmp_path / "inbox" / "later.parquet", new_messages, MESSAGE_SCHEMA)
    topics.raw_message_feed(run).drain()
    assert_rows(run.table("bronze", topics.MESSAGES).read(), new_messages)


def test_starting_offsets_are_ignored_on_restart(begin, tmp_path):
    for offset, starting_offsets in enumerate(["earliest", "latest"]):
        write_parquet(
            tmp_path / "inbox" / f"{offset}.parquet",
            messages("user_events", [VIEW_EVENT], offset),
            MESSAGE_SCHEMA,
        )
        topics.raw_message_feed(
            run := begin(source=make_broker_config(starting_offsets))
        ).drain()
    assert run.table("bronze", topics.MESSAGES).read().count() == 2


@pytest.mark.parametrize(
    "job, place",
    [
        (topics.user_event_feed, ("silver", topics.USER_EVENTS)),
        (topics.transaction_feed, ("silver", topics.TRANSACTIONS)),
        (topics.hourly_event_feed, ("gold", topics.HOURLY_EVENTS)),
    ],
)
def test_stream_resumes_from_empty_table_after_skipping_backlog(
    begin, tmp_path, job, place
):
    run = begin(source=make_broker_config("latest"))
    for batch_index, (event, payment) in enumerate(
        zip([LATE_EVENT, VIEW_EVENT], PAYMENTS)
    ):
        batch = messages("user_events", [event], batch_index) + messages(
            "transactions", [payment], batch_index
        )
        write_parquet(
            tmp_path / "inbox" / f"{batch_index}.parquet", batch, MESSAGE_SCHEMA
        )
        job(run).drain()
        assert run.table(*place).read().count() == batch_index


def test_user_events_are_deduplicated_in_silver(begin, feed):
    run = begin(source=make_broker_config())
    feed(
        run,
        topics.user_event_feed,
        MESSAGE_SCHEMA,
        *(messages("user_events", batch) for batch in USER_EVENTS),
    )
    expected = [
        (1, 1, "view", datetime(2024, 12, 20, 10, 59, 59)),
        (1, None, None, datetime(2024, 12, 20, 11)),
        (2, None, "view", datetime(2019, 1, 1, 0, 30)),
    ]
    assert_rows(
        run.table("silver", topics.USER_EVENTS).read().drop("event_date"), expected
    )


def test_late_event_updates_its_event_time_window(begin, feed):
    run = begin(source=make_broker_config())
    feed(
        run,
        topics.hourly_event_feed,
        MESSAGE_SCHEMA,
        *(messages("user_events", batch) for batch in USER_EVENTS),
    )
    expected = [
        (datetime(2024, 12, 20, 10), "view", 3),
        (datetime(2024, 12, 20, 11), None, 2),
        (datetime(2019, 1, 1), "view", 1),
    ]
    assert_rows(run.table("gold", topics.HOURLY_EVENTS).read(), expected)


def test_transaction_feed_keeps_highest_sequence_per_payment(begin, feed):
    run = begin(source=make_broker_config())
    batches = messages("transactions", PAYMENTS[:3]), messages(
        "transactions", PAYMENTS[3:], first_offset=3
    )
    feed(run, topics.transaction_feed, MESSAGE_SCHEMA, *batches)
    states_df = (
        run.table("silver", topics.TRANSACTIONS).read().drop(*topics.ARRIVAL_ORDER)
    )
    assert_rows(
        states_df,
        [
            (1, 3, 1, "settled", 100),
            (2, 1, None, None, None),
            (5, -1, None, None, None),
        ],
    )


def test_superseded_payment_state_is_retracted_from_gold_totals(begin, feed):
    def make_payload(txn_id: int, seq: int, status: str, cents: object) -> str:
        return f'{{"txn_id":{txn_id},"seq":{seq},"status":"{status}","amount_cents":{cents}}}'

    run = begin(source=make_broker_config())
    max_long = 2**63 - 1
    first_payloads = [
        make_payload(1, 1, "new", 5),
        make_payload(2, 1, "held", 7),
        make_payload(3, 1, "held", "null"),
        make_payload(4, 2, "paid", max_long),
    ]
    second_payloads = [
        make_payload(1, 2, "paid", max_long),
        make_payload(2, 2, "paid", -1),
        make_payload(4, 1, "new", 9),
        "cut {",
    ]
    batches = messages("transactions", first_payloads), messages(
        "transactions", second_payloads, first_offset=4
    )
    feed(run, topics.payment_feed, MESSAGE_SCHEMA, *batches)
    gold_table = run.table("gold", topics.DAILY_PAYMENTS)
    totals_df = gold_table.read().selectExpr(
        "status", "payment_count", "string(total_cents)"
    )
    assert_rows(totals_df, [("held", 1, None), ("paid", 3, str(2 * max_long - 1))])
    assert_rows(run.table("bronze", topics.PAYMENTS).read(), sum(batches, []))


def test_daily_user_count_is_distinct_across_batches(begin, feed):
    def make_user_messages(user_ids: list) -> list[tuple]:
        return [
            ("user_events", 0, offset, ARRIVAL_TIME, user_id, None)
            for offset, user_id in enumerate(user_ids)
        ]

    run = begin(source=make_broker_config())
    first_batch = make_user_messages([*map(str, range(20_000))]) + [
        ("transactions", 0, 0, ARRIVAL_TIME, None, None)
    ]
    feed(
        run,
        topics.daily_user_feed,
        MESSAGE_SCHEMA,
        first_batch,
        make_user_messages([None, *map(str, range(10_000, 30_000))]),
    )
    assert run.table("gold", topics.DAILY_USERS).read().drop("user_sketch").orderBy(
        "topic"
    ).collect() == [
        ("transactions", date(2024, 12, 20), 1, 0),
        ("user_events", date(2024, 12, 20), 40_001, pytest.approx(30_000, rel=0.03)),
    ]
