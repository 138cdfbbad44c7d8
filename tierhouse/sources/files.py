"""Batch and streaming reads of files in a landing folder.

Rows from CSV and JSON Lines include a ``file_name`` column. A large export can be split into part
files under a ``file_name=<name>`` folder; the parts are treated as a single file, in path order.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierhouse.errors import ConfigError
from tierhouse.functions.columns import quote_identifiers, disambiguate_field_names
from tierhouse.functions.csv_fields import is_blank
from tierhouse.operators.inference import infer_csv_types, infer_json_types
from tierhouse.operators.records import (
    get_valid_records,
    with_column_evaluated_once,
    with_csv_record,
    with_json_record,
)
from tierhouse.sources.literals import as_struct

CORRUPT_RECORD_COLUMN = "_corrupt_record"

_ENCODINGS = ("utf-8", "utf8", "iso-8859-1")

# Reader options supported by strict line-based parsing, mapped to their allowed values (None allows any).
_LINE_OPTIONS = {
    "charset": _ENCODINGS,
    "delimiter": None,
    "encoding": _ENCODINGS,
    "escape": ('"',),
    "header": None,
    "ignorecorruptfiles": None,
    "ignoremissingfiles": None,
    "inferschema": None,
    "latestfirst": None,
    "linesep": None,
    "maxbytespertrigger": None,
    "maxfileage": None,
    "maxfilespertrigger": None,
    "modifiedafter": None,
    "modifiedbefore": None,
    "multiline": ("false",),
    "pathglobfilter": None,
    "quote": ('"',),
    "recursivefilelookup": None,
    "sep": None,
}

# Placeholder that Spark writes in a partition folder name when the value is an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default a file stream ignores files that are a week older than the newest one it has seen.
_STREAM_DEFAULTS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


@dataclass(frozen=True)
class FileSource:
    """A file source in any format Spark supports, with that format's reader options.

    CSV and JSON with an explicit schema are parsed strictly, and unsupported options raise ``ConfigError``.
    With ``lenient``, Spark's built-in reader accepts any option and silently repairs malformed lines.
    """

    format: str
    path: str
    options: Mapping[str, Any] = field(default_factory=dict)
    lenient: bool = False

    @property
    def delimiter(self) -> str:
        return self._option("sep", self._option("delimiter", ",")).replace(r"\t", "\t")

    @property
    def is_line_based(self) -> bool:
        """Whether each line is a CSV or JSON record that can be validated and quarantined independently."""
        return self.format in ("csv", "json") and not self.lenient

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the files as a batch DataFrame.

        With an explicit schema, nonconforming lines are dropped; use ``records`` to inspect them.
        Otherwise, the schema is taken from file metadata or inferred from all files, and a malformed
        line produces a row with its raw text in ``CORRUPT_RECORD_COLUMN``.
        """
        if schema is None:
            return self._read_inferred(spark)
        if self.is_line_based:
            return get_valid_records(self.records(spark, schema)).drop("line_text")
        return self._reader(spark, streaming=False).schema(schema).load(self.path)

    def stream(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Like ``read``, but stream files as they arrive."""
        if self.is_line_based:
            return get_valid_records(self.records(spark, schema, streaming=True)).drop(
                "line_text"
            )
        return self._reader(spark, streaming=True).schema(schema).load(self.path)

    def records(
        self,
        spark: SparkSession,
        schema: StructType | str,
        *,
        streaming: bool = False,
        ordered: bool = False,
    ) -> DataFrame:
        """Return the output of ``lines`` with a parsed ``RECORD`` struct, which is null for malformed lines."""
        schema = as_struct(schema)
        has_header = (
            self.format == "csv" and self._option("header", "false").lower() == "true"
        )
        lines_df = self.lines(
            spark, streaming=streaming, ordered=ordered, skip_first=has_header
        )
        if self.format == "csv":
            return with_csv_record(lines_df, "line_text", schema, self.delimiter)
        return with_json_record(lines_df, "line_text", schema)

    def lines(
        self,
        spark: SparkSession,
        *,
        streaming: bool = False,
        ordered: bool = False,
        skip_first: bool = False,
    ) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for every non-blank line.

        :param ordered: add ``line_order``, a sort key for the original line order within a file. Large
            files are still split across tasks, and no shuffle is needed.
        :param skip_first: skip the first line of each file, regardless of its content.
        """
        if not self.is_line_based:
            raise ConfigError(f"{self.path} is not read line by line")
        if unsupported := self._unusual_options():
            raise ConfigError(
                f"{self.path} cannot be read strictly with {', '.join(unsupported)}; set lenient: true"
            )
        raw_df = (
            self._reader(spark, streaming)
            .option("recursiveFileLookup", True)
            .format("text")
            .load(self.path)
        )
        text = F.col("value")
        encoding = self._option("encoding", self._option("charset", "utf-8"))
        if not encoding.lower().startswith("utf"):
            text = F.decode(text.cast("binary"), encoding)
        columns = [_file_name().alias("file_name"), text.alias("line_text")]
        if ordered:
            columns.append(_line_order().alias("line_order"))
        lines_df = raw_df.select(
            *columns,
            (_is_first_line() if skip_first else F.lit(False)).alias("skipped"),
        )
        return lines_df.filter(~F.col("skipped") & ~is_blank(F.col("line_text"))).drop(
            "skipped"
        )

    def inferred_types(self, spark: SparkSession) -> DataFrame:
        """Report the types inferred from all values: per file and column for CSV, per field for JSON.

        CSV files are identified by path. Each must start with a header, and the column names are taken
        from one of them.
        """
        if self.format != "csv":
            return infer_json_types(self.lines(spark))
        reader = self._reader(spark, streaming=False).options(
            header=True, inferSchema=False, recursiveFileLookup=True
        )
        lines_df = self.lines(spark, ordered=True).selectExpr(
            "line_order.part AS file_name", "line_order AS line_no", "line_text"
        )
        types_df = infer_csv_types(
            lines_df, reader.load(self.path).columns, self.delimiter
        )
        return types_df.withColumn("file_name", _url_decode(F.col("file_name")))

    def _read_inferred(self, spark: SparkSession) -> DataFrame:
        if not self.is_line_based or self._unusual_options():
            return self._reader(spark, streaming=False).load(self.path)
        inference_session = (
            _case_sensitive_session(spark) if self.format == "json" else spark
        )
        inferred_schema = (
            self._reader(inference_session, streaming=False).load(self.path).schema
        )
        schema = StructType(
            [
                column
                for column in inferred_schema
                if column.name != CORRUPT_RECORD_COLUMN
            ]
        ).add(CORRUPT_RECORD_COLUMN, "string")
        if self.format == "csv":
            return self._reader(spark, streaming=False).schema(schema).load(self.path)
        return self._one_row_per_json_line(spark, schema)

    def _one_row_per_json_line(
        self, spark: SparkSession, schema: StructType
    ) -> DataFrame:
        """Parse each line as one row. Spark's JSON reader would explode a top-level array into multiple rows."""
        lines_df = self._reader(spark, streaming=False).format("text").load(self.path)
        partition_columns = [name for name in lines_df.columns if name != "value"]
        data_schema = StructType(
            [column for column in schema if column.name not in partition_columns]
        )
        record = F.from_json("value", data_schema).cast(
            disambiguate_field_names(data_schema)
        )
        parsed_df = with_column_evaluated_once(
            lines_df.filter(~is_blank(F.col("value"))), "record", record
        )
        return parsed_df.select("record.*", *quote_identifiers(partition_columns))

    def _reader(
        self, spark: SparkSession, streaming: bool
    ) -> DataFrameReader | DataStreamReader:
        reader = (
            spark.readStream.options(**_STREAM_DEFAULTS) if streaming else spark.read
        )
        return reader.format(self.format).options(**self.options)

    def _unusual_options(self) -> list[str]:
        allowed_values = {
            name: _LINE_OPTIONS.get(name.lower(), ()) for name in self.options
        }
        restricted_options = {
            name: values
            for name, values in allowed_values.items()
            if values is not None
        }
        return [
            name
            for name, values in restricted_options.items()
            if str(self.options[name]).lower() not in values
        ]

    def _option(self, name: str, default: str) -> str:
        return next(
            (str(value) for key, value in self.options.items() if key.lower() == name),
            default,
        )


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a case-sensitive clone of the session, so schema inference accepts fields that differ only by case."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def _file_name() -> Column:
    path = F.col("_metadata.file_path")
    partition_value = F.substring_index(
        F.substring_index(path, "/file_name=", -1), "/", 1
    )
    decoded_value = F.when(partition_value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _url_decode(partition_value)
    )
    return _url_decode(
        F.when(path.contains("/file_name="), decoded_value).otherwise(
            F.col("_metadata.file_name")
        )
    )


def _url_decode(name: Column) -> Column:
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)


def _is_first_line() -> Column:
    """Return a boolean column that flags the first line of each file.

    Spark's text source has no line numbers, and its CSV source treats the first non-blank line as the header.
    Tasks read each file block sequentially, so the first line is the first row of a file's first block.
    Detecting it requires a stateful UDF; only one integer per line is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            file_hashes = np.append(previous_hash, batch)
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )
            previous_hash = file_hashes[-1]

    return is_file_start.asNondeterministic()(
        F.expr(
            "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0L)"
        )
    )


def _line_order() -> Column:
    """Build a sort key for lines. Tasks read each file block sequentially, so row IDs give the order within it."""
    return F.expr(
        "named_struct('part', substring_index(_metadata.file_path, '/file_name=', -1),"
        " 'block', _metadata.file_block_start, 'row', monotonically_increasing_id())"
    )
