"""Schema-agnostic column helpers."""

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

FIXED_VALUE_BYTES = 8


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, F.lit(False))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def disambiguate_field_names(data_type: DataType) -> DataType:
    """Recursively append ``_`` to field names that collide case-insensitively with an earlier field."""
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed_schema, seen_names = StructType(), set()
    for field in data_type:
        name = field.name
        while name.lower() in seen_names:
            name += "_"
        seen_names.add(name.lower())
        renamed_schema.add(name, disambiguate_field_names(field.dataType))
    return renamed_schema


def row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes. File sizes are a poor proxy because Parquet compresses repeated values."""
    sizes = [
        _value_size_sql(quote_identifier(field.name), field.dataType)
        for field in schema
    ]
    return F.expr(" + ".join(sizes))


def _value_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, VariantType):
        payload_size = f"octet_length(to_json({expr}))"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _value_size_sql(f"{expr}.{quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_size = _value_size_sql("entry", data_type.elementType)
        payload_size = (
            f"aggregate({expr}, 0L, (total, entry) -> total + {element_size})"
        )
    elif isinstance(data_type, MapType):
        keys_size = _value_size_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        values_size = _value_size_sql(
            f"map_values({expr})", ArrayType(data_type.valueType)
        )
        payload_size = f"{keys_size} + {values_size}"
    else:
        return f"{FIXED_VALUE_BYTES}L"
    return f"{FIXED_VALUE_BYTES}L + coalesce({payload_size}, 0)"
