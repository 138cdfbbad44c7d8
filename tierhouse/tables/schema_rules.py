"""Schema enforcement and evolution: columns match by name, types must be equal, and missing columns are null."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from tierhouse.errors import SchemaMismatch


def resolve_column_names(
    schema: StructType, names: str | Sequence[str]
) -> tuple[str, ...]:
    """Resolve one or more column names to the schema's casing. Unknown names are returned unchanged."""
    canonical_names = {name.lower(): name for name in schema.names}
    return tuple(
        canonical_names.get(name.lower(), name)
        for name in ([names] if isinstance(names, str) else names)
    )


def schema_after_write(
    existing: StructType, incoming: StructType, widen: bool
) -> StructType:
    """Validate ``incoming`` and return the resulting table schema. With ``widen``, new fields are appended."""
    return _merge_types(existing, incoming.toNullable(), widen, "")


def _merge_types(
    existing: DataType, incoming: DataType, widen: bool, path: str
) -> DataType:
    match existing, incoming:
        case _, NullType():
            return existing
        case StructType(), StructType():
            return _merge_fields(existing, incoming, widen, f"{path}." if path else "")
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(existing.elementType, incoming.elementType, widen, path)
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                _merge_types(existing.valueType, incoming.valueType, widen, path),
            )
        case _ if existing == incoming:
            return existing
    raise SchemaMismatch(
        f"column {path} is {existing.simpleString()}, not {incoming.simpleString()}"
    )


def _merge_fields(
    existing: StructType, incoming: StructType, widen: bool, prefix: str
) -> StructType:
    unmatched = {field.name.lower(): field for field in incoming}
    if len(unmatched) < len(incoming):
        raise SchemaMismatch(
            f"column names repeat: {', '.join(prefix + name for name in incoming.names)}"
        )
    fields = []
    for field in existing:
        incoming_field = unmatched.pop(field.name.lower(), field)
        data_type = _merge_types(
            field.dataType, incoming_field.dataType, widen, prefix + field.name
        )
        fields.append(StructField(field.name, data_type, metadata=field.metadata))
    if unmatched and not widen:
        unknown_columns = ", ".join(prefix + field.name for field in unmatched.values())
        raise SchemaMismatch(
            f"the table has no column {unknown_columns}; pass merge_schema=True to add it"
        )
    return StructType([*fields, *unmatched.values()])
