"""Infer schemas from all values rather than a sample, and return them as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import quote_identifier
from tierhouse.functions.csv_fields import DECIMAL_PATTERN, INTEGER, split_fields
from tierhouse.functions.dates import parse_date
from tierhouse.functions.json_members import (
    infer_tagged_type,
    parse_tagged_members,
    tag_json_object,
)
from tierhouse.operators.compare import union_by_name
from tierhouse.scratch import stage

# From narrowest to widest.
NUMBER_TYPES = ("int", "bigint", "double")


def infer_csv_types(
    lines: DataFrame, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Return the narrowest type that fits all values, and the value count, for each file and column.

    ``lines`` must have ``file_name``, ``line_no`` and ``line_text``; each file's first line is its header.
    Lines that are malformed or have the wrong number of fields are ignored.

    Lines are grouped and counted by their field types, which reduces a file of any size to a few rows.
    The header is then subtracted from the count of the group that contains the first line.
    """
    parsed_df = lines.withColumn("fields", split_fields(F.col("line_text"), delimiter))
    field_types = F.when(
        F.size("fields") == len(columns), F.transform("fields", _infer_csv_value_type)
    )
    type_counts = parsed_df.groupBy("file_name", field_types.alias("kinds")).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line")
    )
    has_header = F.col("first_line") == F.min("first_line").over(
        Window.partitionBy("file_name")
    )
    column_types = (
        type_counts.withColumn("lines", F.col("lines") - has_header.cast("int"))
        .select(
            "*", F.posexplode(F.lit(list(columns))).alias("position", "column_name")
        )
        .withColumn("kind", F.expr("if(lines > 0, get(kinds, position), NULL)"))
    )
    return column_types.groupBy("file_name", "column_name").agg(
        _resolve_common_type(F.collect_set("kind")).alias("inferred_type"),
        F.expr("sum(if(kind IS NULL, 0, lines)) AS value_count"),
    )


def infer_json_types(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Return one row per field path in the complete JSON objects, with the type that fits all its values.

    Nested objects are traversed only if their path holds no other type; arrays are not traversed. The
    input is scanned once. Each nesting level is reduced to its distinct types and nested objects, which
    are staged in scratch storage for the next level and the final result.
    """
    objects = lines.select(
        F.lit("").alias("prefix"),
        tag_json_object(F.col(quote_identifier(text))).alias("text"),
    )
    levels = []
    while True:
        level = stage(_get_distinct_members(objects), inner_objects=F.count("text"))
        levels.append(level.rows)
        if not level.measures["inner_objects"]:
            break
        non_struct_paths = level.rows.filter("kind <> 'struct'").select("field_path")
        nested_objects = level.rows.filter("kind = 'struct'").join(
            non_struct_paths, "field_path", "left_anti"
        )
        objects = nested_objects.selectExpr("concat(field_path, '.') AS prefix", "text")
    return (
        union_by_name(levels)
        .groupBy("field_path")
        .agg(_resolve_common_type(F.collect_set("kind")).alias("inferred_type"))
    )


def _get_distinct_members(objects: DataFrame) -> DataFrame:
    """Return the distinct member paths and types, with the tagged ``text`` of any nested object."""
    members = objects.select(
        "prefix", F.explode(parse_tagged_members(F.col("text")))
    ).withColumn("kind", infer_tagged_type(F.col("value")))
    select_exprs = (
        "concat(prefix, key) AS field_path",
        "kind",
        "if(kind = 'struct', value, NULL) AS text",
    )
    return members.selectExpr(*select_exprs).distinct()


def _infer_csv_value_type(text: Column) -> Column:
    value = text.try_cast("bigint")
    integer_type = F.when(value.between(-(2**31), 2**31 - 1), "int").when(
        value.isNotNull(), "bigint"
    )
    numeric_type = F.coalesce(
        F.when(text.rlike(INTEGER), integer_type), F.lit("double")
    )
    is_date = parse_date(text).isNotNull()
    return (
        F.when(text.rlike(DECIMAL_PATTERN), numeric_type)
        .when(is_date, "date")
        .when(text.isNotNull(), "string")
    )


def _resolve_common_type(types: Column) -> Column:
    """Return the set's only type, or the widest type if all are numeric, falling back to string."""
    numeric_types = F.array_intersect(F.lit(list(NUMBER_TYPES)), types)
    widest_type = F.when(
        F.size(numeric_types) == F.size(types),
        F.try_element_at(numeric_types, F.lit(-1)),
    )
    return F.coalesce(
        F.when(F.size(types) == 1, F.get(types, 0)), widest_type, F.lit("string")
    )
