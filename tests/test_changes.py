from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, with_settings
from tierhouse.errors import StaleBatch
from tierhouse.plans import changes, history
from tierhouse.plans.employees import CHANGE_SCHEMA, EMPLOYEE_SCHEMA

FIRST_DAY = date(2025, 1, 6)
SECOND_DAY = date(2025, 1, 13)
EARLY = datetime(2024, 12, 1)
LATE = datetime(2025, 1, 1)

ANN = (1, "Ann", "Sales", 10, None)
BO = (2, "Bo", None, 20, None)
ANN_RAISED = (1, "Ann", "Sales", 30, None)
ANN_BACKDATED = (1, "Ann", "Sales", None, "2024-01-01")


@pytest.fixture
def deliveries(frame):
    first_rows = [(1, FIRST_DAY, LATE, *ANN_RAISED), *[(2, FIRST_DAY, LATE, *BO)] * 2]
    second_rows = [(3, SECOND_DAY, EARLY, *ANN_BACKDATED)]
    return [
        (FIRST_DAY, frame(first_rows, CHANGE_SCHEMA)),
        (SECOND_DAY, frame(second_rows, CHANGE_SCHEMA)),
    ]


def test_merge_resumes_after_last_committed_batch(table, frame, deliveries):
    table.write(frame([ANN, ANN], EMPLOYEE_SCHEMA))
    for batches in (deliveries[:1], deliveries, deliveries[:1]):
        changes.merge_deliveries(table, batches)
    assert_rows(table.read(), [ANN_BACKDATED, ANN_BACKDATED, BO])
    assert_rows(
        changes.get_merge_metrics(table),
        [(1, FIRST_DAY, 2, 2, 1, 3), (2, SECOND_DAY, 1, 2, 0, 3)],
    )


@pytest.fixture
def broadcasts(spark, monkeypatch):
    """Set the broadcast threshold to 50 bytes and record the columns of each DataFrame passed to F.broadcast."""
    broadcast_columns = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.append(df.columns) or original_broadcast(df),
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50"}):
        yield broadcast_columns


def test_batch_above_broadcast_threshold_is_not_broadcast(
    table, frame, deliveries, broadcasts
):
    table.write(frame([ANN, ANN], EMPLOYEE_SCHEMA))
    changes.merge_deliveries(table, deliveries)
    assert broadcasts == []
    assert_rows(table.read(), [ANN_BACKDATED, ANN_BACKDATED, BO])


def test_large_batch_metrics_include_rows_that_bypass_join(
    table, frame, deliveries, broadcasts
):
    unmatched_rows = [(id_, "Cy", None, 5, None) for id_ in [None, *range(10, 109)]]
    table.write(frame([ANN, ANN, *unmatched_rows], EMPLOYEE_SCHEMA).coalesce(1))
    changes.merge_deliveries(table, deliveries)
    assert broadcasts == []
    assert table.version(1).metrics["rows_written"] == table.read().count() == 103
    assert_rows(
        changes.get_merge_metrics(table),
        [(1, FIRST_DAY, 2, 2, 1, 103), (2, SECOND_DAY, 1, 2, 0, 103)],
    )


def test_aggregation_skips_replayed_batches(table, deliveries):
    for batches in (deliveries[:1], deliveries, deliveries):
        changes.aggregate_deliveries(table, batches)
    assert table.version().number == 1
    assert_rows(table.read(), [("Sales", 2, 2, 30, LATE), (None, 1, 1, 20, LATE)])


def test_merge_accepts_same_day_batch_and_rejects_stale_batch(table, frame, deliveries):
    (_, first_df), (_, second_df) = deliveries
    late_df = frame([(0, FIRST_DAY, EARLY, *ANN)], CHANGE_SCHEMA)
    with pytest.raises(StaleBatch, match="2025-01-06 come too late"):
        changes.merge_deliveries(
            table,
            [(SECOND_DAY, first_df), (SECOND_DAY, second_df), (FIRST_DAY, late_df)],
        )
    assert_rows(table.read(), [ANN_BACKDATED, BO])


def test_aggregation_accepts_late_and_same_day_batches(table, frame, deliveries):
    (_, first_df), (_, second_df) = deliveries
    late_df = frame([(0, FIRST_DAY, EARLY, *ANN)], CHANGE_SCHEMA)
    changes.aggregate_deliveries(
        table, [(SECOND_DAY, first_df), (SECOND_DAY, second_df), (FIRST_DAY, late_df)]
    )
    assert_rows(table.read(), [("Sales", 3, 3, 30, LATE), (None, 1, 1, 20, LATE)])


def test_merge_history_orders_backdated_changes_and_is_idempotent(table, deliveries):
    (_, first_df), (_, second_df) = deliveries
    versions = [
        history.merge_history(table, batch_df)
        for batch_df in (first_df, second_df, second_df)
    ]
    assert [version.metrics["rows_written"] for version in versions] == [2, 1, 0]
    periods = [
        (1, EARLY, LATE, False, 3),
        (1, LATE, None, True, 1),
        (2, LATE, None, True, 2),
    ]
    states = [ANN_BACKDATED, ANN_RAISED, BO]
    assert_rows(
        table.read(), [(*period, *state[1:]) for period, state in zip(periods, states)]
    )
