"""Shared test helpers for Spark session setup, input tables and row comparisons."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse import Table
from tierhouse.parallel import map_in_parallel

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session that retries failed tasks once, with the JVM tuned for thousands of small jobs.

    Retries mimic a cluster. The time zone observes DST, so results that depend on it fail their tests.
    """
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_input_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_on_both_datasets(
    spark: SparkSession, edge_case_dir: str, check: Callable[[SparkSession, str], None]
) -> None:
    """Run a check concurrently on the smallest sample dataset and the edge-case dataset, in separate sessions."""

    def run_check(data_dir: str) -> None:
        try:
            check(spark.newSession(), data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    map_in_parallel(spark, run_check, [get_input_dir("sf0.001"), edge_case_dir])


def run_duckdb(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.execute(sql).fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb(data_dir, sql)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_duckdb(data_dir, sql)
    assert df.dtypes == columns
    assert_rows(df, rows)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:10]}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write the rows to a single Parquet file, as an upstream system would."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def list_data_files(table: Table) -> set[Path]:
    """Return the table's Parquet files in storage, including those that no version references."""
    return set(Path(table.data.uri.removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Run a shuffle-free query and sum a metric, such as ``numFiles``, across its file scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply(metric_name).value()
        for index in range(scans.size())
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
