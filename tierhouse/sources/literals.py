"""Small DataFrames built from literal rows, such as rules or job reports."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.errors import ConfigError


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an explicit schema.

    Passing the rows as Arrow embeds them in the query plan, so Spark knows their size and starts no Python worker.
    """
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class ListedRows:
    """A source whose rows are defined inline in the configuration, such as rules or sample input."""

    rows: Sequence[Sequence[Any]]

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        if schema is None:
            raise ConfigError("listed rows need a schema")
        try:
            return literal_rows(spark, self.rows, schema)
        except (TypeError, ValueError) as error:
            raise ConfigError(
                f"the listed rows do not fit their schema: {error}"
            ) from error
