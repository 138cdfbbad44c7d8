import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import odd_tables
from tests.support import start_session
from tierhouse import Config, Run, Table, literal_rows
from tierhouse.operators.merge_rows import MergeClauses


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("scratch"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, called as ``frame(rows, schema)``."""
    return partial(literal_rows, spark)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Table:
    """Return a handle to a table that has not been created yet."""
    return Table(spark, tmp_path / "table")


@pytest.fixture
def begin(spark: SparkSession, tmp_path: Path) -> Callable[..., Run]:
    """Return a run factory, ``begin(clock, **sections)``, that resolves layers and relative paths under ``tmp_path``."""

    def begin_run(clock: str = "2025-01-01", **sections: object) -> Run:
        target = {f"{layer}_path": layer for layer in ("bronze", "silver", "gold")}
        return Run.begin(spark, Config({"target": target, **sections}, tmp_path), clock)

    return begin_run


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables containing edge-case values."""
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def shuffled_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of target rows shuffled by each match and rewrite phase of subsequent merges."""
    counts = []

    def track_shuffled_rows(
        method: Callable[..., DataFrame],
    ) -> Callable[..., DataFrame]:
        def wrapper(
            clauses: MergeClauses, target: DataFrame, *args: object
        ) -> DataFrame:
            *_, broadcast = args
            counts.append(0 if broadcast else target.count())
            return method(clauses, target, *args)

        return wrapper

    monkeypatch.setattr(
        MergeClauses, "matches", track_shuffled_rows(MergeClauses.matches)
    )
    monkeypatch.setattr(
        MergeClauses, "updated", track_shuffled_rows(MergeClauses.updated)
    )
    return counts
