"""Parse text lines into typed columns, in batch or streaming. Malformed lines are flagged and never raise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.csv_fields import all_fields_parsed, parse_fields, split_fields
from tierhouse.functions.json_members import parse_json_object

RECORD = "__record"


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column, evaluated once. With ``withColumn``, Spark would inline it into each filter on it."""
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def with_csv_record(
    lines: DataFrame, text_col: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse ``text_col`` as CSV into a ``RECORD`` struct of ``schema``, or null if the line is invalid.

    A valid line has exactly one well-formed field per column, each empty or a plain value of its type.
    """
    fields = F.col("__fields")
    values = F.col("__values")
    tokenized = lines.withColumn("__fields", split_fields(F.col(text_col), delimiter))
    parsed = tokenized.withColumn("__values", parse_fields(fields, schema))
    record = F.when(all_fields_parsed(fields, values, schema), values)
    return with_column_evaluated_once(parsed, RECORD, record).drop(
        "__fields", "__values"
    )


def with_json_record(lines: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse ``text_col`` into a ``RECORD`` struct of ``schema``, or null unless it is one complete JSON object."""
    return with_column_evaluated_once(
        lines, RECORD, parse_json_object(F.col(text_col), schema)
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, with the record's fields expanded into columns."""
    return (
        records.filter(f"{RECORD} IS NOT NULL").select("*", f"{RECORD}.*").drop(RECORD)
    )
