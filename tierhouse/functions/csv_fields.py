"""Strict CSV parsing (RFC 4180, one record per line).

Spark's CSV parser silently repairs stray quotes and truncated lines. These expressions return
null instead, so that malformed lines can be quarantined rather than loaded with incorrect values.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from tierhouse.functions.columns import all_of
from tierhouse.functions.dates import parse_date

INTEGER = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""
    separator = re.escape(delimiter)
    field_pattern = rf'"[^"]*+(?:""[^"]*+)*+"|(?:(?!{separator})[^"])*+'
    is_well_formed = line.rlike(
        rf"\A(?:{field_pattern})(?:{separator}(?:{field_pattern}))*+\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(f"{separator}({field_pattern})")
    )
    fields = F.when(~line.contains('"'), F.split(line, separator)).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )
    return F.transform(fields, lambda text: F.when(text != "", text))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if invalid. Whitespace-padded numbers and dates are rejected."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return parse_date(text)
    return text if isinstance(data_type, StringType) else text.try_cast(data_type)


def parse_fields(fields: Column, schema: StructType) -> Column:
    """Parse fields by position into a struct matching ``schema``, without trimming whitespace."""
    return F.struct(
        *(
            parse_value(F.get(fields, index), c.dataType).alias(c.name)
            for index, c in enumerate(schema)
        )
    )


def all_fields_parsed(fields: Column, parsed: Column, schema: StructType) -> Column:
    """Check that the field count matches ``schema`` and every non-empty field has a value in ``parsed``."""
    non_string_cols = [
        (index, c.name)
        for index, c in enumerate(schema)
        if not isinstance(c.dataType, StringType)
    ]
    all_parsed = all_of(
        F.get(fields, index).isNull() | parsed[name].isNotNull()
        for index, name in non_string_cols
    )
    return (F.size(fields) == len(schema)) & all_parsed


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
