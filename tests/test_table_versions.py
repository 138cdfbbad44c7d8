import logging
from datetime import datetime

import pytest

from tests.support import assert_rows
from tierhouse import Table
from tierhouse.errors import TableNotFound, VersionNotFound
from tierhouse.tables import compare_versions, read_versions

SCHEMA = "id int, tag string"
FIRST = [(1, "a"), (1, "a"), (None, None)]
SECOND = [(2, "b")]


@pytest.fixture(scope="module")
def four_versions(spark, frame, tmp_path_factory) -> Table:
    table = Table(spark, tmp_path_factory.mktemp("history"))
    table.write(frame(FIRST, SCHEMA), at="2025-01-01")
    table.write(frame(SECOND, SCHEMA), at="2025-01-02", labels={"by": "loader"})
    table.write(frame([(3, "c")], SCHEMA), "overwrite", at="2025-01-03")
    table.restore(1, at="2024-06-01")
    return table


def test_each_version_preserves_its_snapshot(four_versions):
    snapshots = [FIRST, FIRST + SECOND, [(3, "c")], FIRST + SECOND]
    assert_rows(
        read_versions(four_versions),
        [(version, *row) for version, rows in enumerate(snapshots) for row in rows],
    )
    assert_rows(compare_versions(four_versions, 0), [(2, "b", 0, 1)])


def test_as_of_selects_latest_version_at_or_before_timestamp(four_versions):
    timestamps = [
        "2025-01-01",
        "2025-01-01 23:59:59.999999",
        "2025-01-02",
        "2025-01-02T01:00+02:00",
        "2030-01-01",
    ]
    assert [
        four_versions.version(as_of=timestamp).number for timestamp in timestamps
    ] == [0, 0, 1, 0, 3]
    assert_rows(four_versions.read(as_of="2025-01-01 12:00"), FIRST)


@pytest.mark.parametrize(
    "wanted", [{"version": 4}, {"version": -1}, {"as_of": "2024-12-31 23:59:59"}]
)
def test_reading_unknown_version_raises(four_versions, wanted):
    with pytest.raises(VersionNotFound):
        four_versions.read(**wanted)


def test_history_is_newest_first_with_monotonic_timestamps(four_versions):
    history_df = four_versions.history(limit=3).selectExpr(
        "version",
        "timestamp",
        "operation",
        "operationMetrics.rows_written",
        "labels.by",
    )
    assert history_df.collect() == [
        (3, datetime(2025, 1, 3), "restore", 0, None),
        (2, datetime(2025, 1, 3), "overwrite", 1, None),
        (1, datetime(2025, 1, 2), "append", 1, "loader"),
    ]
    assert all("/history/" in file for file in history_df.inputFiles())


def test_history_lists_twenty_entries_by_default(table, frame):
    table.write(frame(SECOND, SCHEMA))
    for _ in range(24):
        table.restore(0)
    assert [entry.version for entry in table.history().collect()] == list(
        range(24, 4, -1)
    )


def test_missing_table_raises_on_read_and_has_no_history(table, caplog):
    with pytest.raises(TableNotFound):
        table.read()
    with caplog.at_level(logging.WARNING):
        assert table.history() is None
    assert "No table at" in caplog.text
