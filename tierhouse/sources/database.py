"""Read and publish relational database tables over JDBC."""

import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from tierhouse.errors import ConfigError, IncompletePublish
from tierhouse.sources.literals import as_struct

log = logging.getLogger(__name__)

RANGES_PER_TASK = 4
PUBLISH_ATTEMPTS = 3

_ORDERED_TYPES = {"decimal", "string", "char", "varchar", "date", "timestamp_ntz"}
_NO_FETCH_URL_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:", "jdbc:sqlite:")


class KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A database table accessed over JDBC.

    :param properties: user, password and any other Spark JDBC options.
    :param key: numeric, string or date/time column used to partition reads, ideally indexed.
        Defaults to the first primary key column, falling back to the first column of a supported type.
    :param connections: maximum number of tasks that may access the database concurrently.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: str | None = None
    connections: int = 8

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table in key ranges of similar row count. Timestamps without a time zone are not converted."""
        df = spark.read.jdbc(
            self.url,
            self.table,
            predicates=self._key_predicates(spark),
            properties=self._options,
        )
        return df if schema is None else df.to(as_struct(schema))

    def replace_rows(self, df: DataFrame) -> int:
        """Create the table if needed, atomically replace its rows and return the row count.

        Tasks write to a staging table, which is copied to the target in one transaction. A task retried
        after executor loss can insert duplicates; a row count check detects this and triggers another attempt.
        """
        expected_count = df.count()
        self._append(df.limit(0), self.table)
        for _ in range(PUBLISH_ATTEMPTS):
            staging_table = f"{self.table}_{uuid.uuid4().hex[:8]}"
            self._append(df.limit(0), staging_table)
            try:
                self._append(df, staging_table)
                if self._move_rows(df, staging_table, expected_count):
                    return expected_count
            finally:
                with self._connection(df.sparkSession) as connection:
                    connection.createStatement().executeUpdate(
                        f"DROP TABLE {staging_table}"
                    )
                    connection.commit()
        raise IncompletePublish(
            f"{self.table} did not receive exactly {expected_count} rows and was left as it was"
        )

    @property
    def _options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.properties,
        }

    def _primary_key(self, spark: SparkSession) -> str | None:
        """Return the first primary key column, or None if there is none or the metadata is unavailable."""
        if not re.fullmatch(r"\w+(\.\w+)?", self.table):
            return None
        with suppress(Py4JJavaError), self._connection(spark) as connection:
            metadata = connection.getMetaData()
            identifier = (
                self.table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.table
            )
            schema, _, table_name = identifier.rpartition(".")
            key_columns = metadata.getPrimaryKeys(
                None, schema or connection.getSchema(), table_name
            )
            while key_columns.next():
                if key_columns.getInt("KEY_SEQ") == 1:
                    return key_columns.getString("COLUMN_NAME")
        return None

    def _possible_keys(self, spark: SparkSession) -> list[StructField]:
        table_schema = spark.read.jdbc(
            self.url, self.table, properties=self._options
        ).schema
        orderable_columns = [
            column for column in table_schema if _is_orderable(column.dataType)
        ]
        if self.key is None:
            primary_key = self._primary_key(spark)
            return sorted(
                orderable_columns, key=lambda column: column.name != primary_key
            )
        if matches := [
            column
            for column in orderable_columns
            if column.name.lower() == self.key.lower()
        ]:
            return matches
        raise ConfigError(
            f"the key {self.key} must be a column of {self.table} with exact numbers, text or times"
        )

    def _key_predicates(self, spark: SparkSession) -> list[str] | None:
        """Build skew-aware partition predicates such that every row matches exactly one.

        Spark's built-in partitioning uses a fixed stride, which leaves most tasks idle when keys are clustered.
        Falls back to the next candidate column if one is constant or the database cannot sort it.
        """
        if self.connections == 1:
            return None
        for column in self._possible_keys(spark):
            key = self._quoted(spark, column.name)
            find_bounds = (
                self._counted_cuts
                if isinstance(column.dataType, IntegralType)
                else self._sorted_cuts
            )
            if bounds := find_bounds(spark, key):
                range_predicates = [
                    f"{key} >= {low} AND {key} < {high}"
                    for low, high in pairwise(bounds)
                ]
                return [
                    f"{key} < {bounds[0]} OR {key} IS NULL",
                    *range_predicates,
                    f"{key} >= {bounds[-1]}",
                ]
        log.warning("No column splits %s, so one task reads all of it", self.table)
        return None

    def _sorted_cuts(self, spark: SparkSession, key: str) -> list[str]:
        """Return bounds for partitions of similar row count, as SQL literals in the database's sort order."""
        uses_limit = self.url.startswith(_NO_FETCH_URL_PREFIXES)
        offset_template = (
            "LIMIT 1 OFFSET {}"
            if uses_limit
            else "OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY"
        )
        bounds = []
        try:
            with self._connection(spark) as connection:
                key_count = int(
                    _fetch_scalar(connection, f"SELECT COUNT({key}) FROM {self.table}")
                )
                offset_clause = offset_template.format(
                    max(1, key_count // self.connections)
                )
                while len(bounds) < self.connections - 1:
                    from_clause = f"FROM {self.table} WHERE {key} {f'> {bounds[-1]}' if bounds else 'IS NOT NULL'}"
                    bound = _fetch_scalar(
                        connection,
                        f"SELECT {key} {from_clause} ORDER BY {key} {offset_clause}",
                    )
                    if bound is None:
                        break
                    bounds.append(str(self._dialect(spark).compileValue(bound)))
                if bounds and not _fetch_scalar(
                    connection,
                    f"SELECT COUNT(*) FROM {self.table} WHERE {key} < {bounds[0]}",
                ):
                    del bounds[0]
        except Py4JJavaError as error:
            log.warning(
                "%s cannot be sorted by %s: %s",
                self.table,
                key,
                error.java_exception.getMessage(),
            )
            return []
        return bounds

    def _counted_cuts(self, spark: SparkSession, key: str) -> list[int]:
        """Compute balanced partition bounds for an integer key from a histogram, which needs no index or sort."""
        ranges = self._count_between(spark, key, [])
        rows_per_task = math.ceil(sum(r.rows for r in ranges) / self.connections)
        while oversized := [
            r for r in ranges if r.rows > rows_per_task / 2 and r.low < r.high
        ]:
            bounds = {r.low for r in ranges[1:]}.union(
                *(_even_split_points(r, rows_per_task) for r in oversized)
            )
            ranges = self._count_between(spark, key, sorted(bounds))
        bounds, cumulative_rows = [], 0
        for key_range in ranges:
            if (
                cumulative_rows + key_range.rows / 2
                >= rows_per_task * (len(bounds) + 1)
                and cumulative_rows
            ):
                bounds.append(key_range.low)
            cumulative_rows += key_range.rows
        return bounds

    def _count_between(
        self, spark: SparkSession, key: str, bounds: Sequence[int]
    ) -> list[KeyRange]:
        """Count keys between adjacent bounds. The query is pushed down and returns at most one row per range."""
        cases = " ".join(
            f"WHEN {key} < {bound} THEN {index}" for index, bound in enumerate(bounds)
        )
        subquery = f"SELECT {key} AS k, CASE {cases} WHEN 1 = 1 THEN {len(bounds)} END AS slot FROM {self.table}"
        query = f"SELECT MIN(k) AS a, MAX(k) AS b, COUNT(*) AS n FROM ({subquery}) s WHERE k IS NOT NULL GROUP BY slot"
        histogram = spark.read.jdbc(
            self.url, f"({query}) counts", properties=self._options
        ).collect()
        return sorted(KeyRange(*map(int, row)) for row in histogram)

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.option("numPartitions", self.connections).jdbc(
            self.url, table, "append", self._options
        )

    def _move_rows(
        self, df: DataFrame, staging_table: str, expected_count: int
    ) -> bool:
        columns = ", ".join(self._quoted(df.sparkSession, name) for name in df.columns)
        with self._connection(df.sparkSession) as connection:
            stmt = connection.createStatement()
            stmt.executeUpdate(f"DELETE FROM {self.table}")
            inserted = stmt.executeUpdate(
                f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            if inserted == expected_count:
                connection.commit()
        return inserted == expected_count

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC connection, rolling back any uncommitted work on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, spark: SparkSession, name: str) -> str:
        return self._dialect(spark).quoteIdentifier(name)

    def _dialect(self, spark: SparkSession) -> Any:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )


def _is_orderable(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or data_type.typeName() in _ORDERED_TYPES


def _fetch_scalar(connection: Any, query: str) -> Any:
    result_set = connection.createStatement().executeQuery(query)
    return result_set.getObject(1) if result_set.next() else None


def _even_split_points(key_range: KeyRange, rows_per_task: int) -> set[int]:
    num_splits = max(2, math.ceil(RANGES_PER_TASK * key_range.rows / rows_per_task))
    width = key_range.high - key_range.low + 1
    return {
        key_range.low + max(1, width * i // num_splits) for i in range(1, num_splits)
    }


def embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, for running jobs without a database server.

    The database runs in the driver JVM, so it only works in local mode.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:tierhouse_{uuid.uuid4().hex};create=true"
