"""Lossless mapping between rows and partitioned Parquet directories.

Spark's partition directories cannot represent every string: empty strings are read back as null,
long strings exceed file-name limits and non-ASCII characters depend on the machine's locale. String
partition values are therefore URL-encoded. A value that is still not a valid directory name is
partitioned by its hash and stored in the data files. Partition pruning works as usual, because
reads decode the values with built-in expressions.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tierhouse.errors import SchemaMismatch
from tierhouse.functions.columns import quote_identifiers, any_of, quote_identifier
from tierhouse.storage import escape_glob_path
from tierhouse.tables.loads import FILE_PATH_SQL, LOAD_COLUMN

FILE_COLUMN = "__file"
ROW_COLUMN = "__row"

MAX_PARTITION_VALUE_LENGTH = 100
_HASH_MARKER = "~"
_NULL_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")


@dataclass(frozen=True)
class Layout:
    """A table's schema, its partition columns, and whether writes shuffle by those columns."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True

    def __post_init__(self) -> None:
        missing_columns = [
            name for name in self.partition_by if name not in self.schema.names
        ]
        if missing_columns:
            raise SchemaMismatch(
                f"cannot partition by {', '.join(missing_columns)}: no such column"
            )
        if any(
            isinstance(self.schema[name].dataType, BinaryType)
            for name in self.partition_by
        ):
            raise SchemaMismatch(
                "folder names cannot hold binary values; partition by their hex() instead"
            )
        reserved_columns = [
            name
            for name in self.schema.names
            if name.lower() in (LOAD_COLUMN, FILE_COLUMN, ROW_COLUMN)
        ]
        if reserved_columns:
            raise SchemaMismatch(f"the column name {reserved_columns[0]} is reserved")

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: the table's columns plus a fallback column per string partition column."""
        fallback_fields = [
            StructField(name, StringType()) for name in self._spare_columns.values()
        ]
        return StructType([*self.schema, *fallback_fields])

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode string partition values as directory names."""
        for name, fallback in self._spare_columns.items():
            value = F.col(quote_identifier(name))
            encoded = F.url_encode(value)
            needs_hash = (
                value.isin(*_NULL_PARTITION_VALUES)
                | (F.length(encoded) > MAX_PARTITION_VALUE_LENGTH)
                | ~F.is_valid_utf8(value)
            )
            dir_name = F.when(
                needs_hash, F.concat(F.lit(_HASH_MARKER), F.sha2(value, 256))
            ).otherwise(encoded)
            df = df.withColumns({name: dir_name, fallback: F.when(needs_hash, value)})
        return df

    def scan(
        self,
        spark: SparkSession,
        base_path: str,
        directories: Sequence[str],
        files: Column | None,
        positions: bool,
    ) -> DataFrame:
        """Read ``directories`` under ``base_path``, applying the optional ``files`` filter.

        If ``positions`` is set, include ``FILE_COLUMN`` and ``ROW_COLUMN``.
        """
        columns = quote_identifiers(self.schema.names)
        if not directories:
            empty_df = spark.range(0).select().to(self.schema).filter("false")
            return empty_df.selectExpr(
                "*",
                *([f"'' AS {FILE_COLUMN}", f"0L AS {ROW_COLUMN}"] if positions else []),
            )
        if positions:
            columns += [
                f"{FILE_PATH_SQL} AS {FILE_COLUMN}",
                f"_metadata.row_index AS {ROW_COLUMN}",
            ]
        reader = spark.read.schema(
            self.stored_schema.add(LOAD_COLUMN, StringType())
        ).option("basePath", base_path)
        stored_df = reader.parquet(
            *(escape_glob_path(f"{base_path}/{directory}") for directory in directories)
        )
        if files is not None:
            stored_df = stored_df.filter(files)
        if not self._spare_columns:
            return stored_df.selectExpr(*columns)
        return self._decode(stored_df, columns)

    def _decode(self, stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Decode partition values, scanning hashed partitions separately so the rest can be pruned by name."""
        partition_cols = {
            name: F.col(quote_identifier(name)) for name in self._spare_columns
        }
        is_hashed = any_of(
            column.startswith(_HASH_MARKER).eqNullSafe(True)
            for column in partition_cols.values()
        )
        path_values = {
            name: F.url_decode(column) for name, column in partition_cols.items()
        }
        file_values = {
            name: F.coalesce(fallback, path_values[name])
            for name, fallback in self._spare_columns.items()
        }
        unhashed_df = (
            stored_df.filter(~is_hashed).withColumns(path_values).selectExpr(*columns)
        )
        return unhashed_df.union(
            stored_df.filter(is_hashed).withColumns(file_values).selectExpr(*columns)
        )

    @functools.cached_property
    def _spare_columns(self) -> dict[str, str]:
        string_columns = [
            name
            for name in self.partition_by
            if isinstance(self.schema[name].dataType, StringType)
        ]
        return {
            name: f"__partition_text_{index}"
            for index, name in enumerate(string_columns)
        }
