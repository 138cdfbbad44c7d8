"""Strict JSON parsing: accept only complete objects, and only members of the declared JSON type.

On its own, ``from_json`` ignores trailing content after the first value and coerces any member to a
string when the schema asks for one. Each line is therefore parsed inside an envelope with an end
sentinel. If the result is ambiguous, the line is checked for completeness only, and its members are
read from a tagged copy that encodes each value's original JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tierhouse.functions.columns import any_of, let
from tierhouse.functions.dates import parse_date, parse_instant

_END_SENTINEL = "__end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches an object, array, boolean or number that has been coerced to a string.
_NON_STRING_PATTERN = (
    r"\A(?:[\[{]|(?:true|false|\"?-?Infinity\"?|-?[\d.]++(?:[eE][+-]?\d++)?)\z)"
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct matching ``schema``. Return null unless it is one complete JSON object.

    At any depth, a member that is missing or has the wrong JSON type becomes null without affecting
    the others. For duplicate keys, the last value is used. Dates and ``timestamp_ntz`` values are
    parsed from strings with ``parse_date`` and ``parse_instant``.
    """
    tagged_result = let(
        tag_json_object(text), lambda value: _cast_tagged_value(value, schema)
    )
    if not _can_parse_directly(schema):
        return tagged_result

    def fall_back_if_ambiguous(parsed: Column) -> Column:
        return F.when(
            parsed.isNull() | _may_be_coerced(parsed, schema), tagged_result
        ).otherwise(parsed)

    return let(_parse_strict_object(text, schema), fall_back_if_ambiguous)


def tag_json_object(text: Column) -> Column:
    """Tag strings as ``":text"`` and numbers and booleans as ``"1.0:"``. Return null unless ``text`` is one complete object."""
    is_complete = _parse_strict_object(text, StructType()).isNotNull()
    return F.when(
        is_complete,
        F.regexp_replace(
            text, rf'"({_STRING_BODY_PATTERN})"|(true|false|-?\d[\d.eE+-]*+)', '"$2:$1"'
        ),
    )


def parse_tagged_members(tagged: Column) -> Column:
    """Parse a tagged object into a map of member names to tagged values."""

    def build_deduplicated_map(entries: Column) -> Column:
        reversed_keys = F.reverse(entries["key"])
        last_per_key = F.filter(
            entries,
            lambda entry, index: F.array_position(reversed_keys, entry["key"])
            == F.size(entries) - index,
        )
        unique_entries = F.when(
            F.size(F.array_distinct(reversed_keys)) == F.size(entries), entries
        ).otherwise(last_per_key)
        return F.transform_keys(
            F.map_from_entries(unique_entries), lambda key, _: F.substr(key, F.lit(2))
        )

    return let(
        F.map_entries(
            F.from_json(F.when(tagged.startswith("{"), tagged), "map<string, string>")
        ),
        build_deduplicated_map,
    )


def infer_tagged_type(tagged: Column) -> Column:
    """Infer a tagged value's type: ``bigint``, ``double``, ``boolean``, ``string``, ``array``, ``struct`` or null."""
    type_by_prefix = F.expr(
        "map(':', 'string', '{', 'struct', '[', 'array', 't', 'boolean', 'f', 'boolean')"
    )
    numeric_type = F.when(
        _cast_tagged_value(tagged, LongType()).isNotNull(), "bigint"
    ).when(tagged.isNotNull(), "double")
    return F.coalesce(
        F.try_element_at(type_by_prefix, F.substring(tagged, 1, 1)), numeric_type
    )


def _parse_strict_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``from_json``. Return null unless it is exactly one object with no conversion errors.

    The text is parsed as the first element of an array, followed by a sentinel containing its hash.
    The sentinel is parsed as the second element only if the text was exactly one value.
    """
    entry_type = StructType([*schema, StructField(_END_SENTINEL, StringType())])
    text_hash = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"entries":['),
        text,
        F.lit(f',{{"{_END_SENTINEL}":"'),
        text_hash,
        F.lit('"}]}'),
    )

    def unwrap_envelope(envelope: Column) -> Column:
        payload, sentinel = (F.get(envelope["entries"], index) for index in (0, 1))
        is_complete = envelope["corrupt"].isNull() & (
            sentinel[_END_SENTINEL] == text_hash
        )
        return F.when(
            is_complete, payload.dropFields(_END_SENTINEL) if schema.fields else payload
        )

    envelope_type = (
        StructType().add("entries", ArrayType(entry_type)).add("corrupt", StringType())
    )
    return let(
        F.from_json(wrapped, envelope_type, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def _can_parse_directly(data_type: DataType) -> bool:
    """Check whether ``from_json`` reports every type mismatch for ``data_type``, except in string fields."""
    if isinstance(data_type, StructType):
        return all(_can_parse_directly(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _can_parse_directly(data_type.elementType)
    return isinstance(
        data_type, (BooleanType, DoubleType, IntegerType, LongType, StringType)
    )


def _may_be_coerced(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        candidate_fields = [
            f
            for f in data_type
            if isinstance(f.dataType, (StringType, StructType, ArrayType))
        ]
        return any_of(
            _may_be_coerced(value[field.name], field.dataType)
            for field in candidate_fields
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _may_be_coerced(element, data_type.elementType)
        )
    return (
        value.rlike(_NON_STRING_PATTERN)
        if isinstance(data_type, StringType)
        else F.lit(False)
    )


def _cast_tagged_value(tagged: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``, returning null if its JSON type does not match."""
    scalar = F.substring_index(tagged, ":", 1)
    match data_type:
        case StructType():
            tagged_schema = StructType(
                [StructField(f":{field.name}", StringType()) for field in data_type]
            )
            members = F.from_json(tagged, tagged_schema)
            return F.when(
                tagged.startswith("{"),
                let(members, lambda parsed: _cast_tagged_members(parsed, data_type)),
            )
        case ArrayType():
            elements = F.when(
                tagged.startswith("["), F.from_json(tagged, "array<string>")
            )
            return F.transform(
                elements,
                lambda element: _cast_tagged_value(element, data_type.elementType),
            )
        case MapType():
            return F.transform_values(
                parse_tagged_members(tagged),
                lambda _, v: _cast_tagged_value(v, data_type.valueType),
            )
        case VariantType():
            untagged = F.regexp_replace(
                tagged, rf'("):({_STRING_BODY_PATTERN}")|"([^":]++):"|:\z', "$1$2$3"
            )
            return F.coalesce(
                _cast_tagged_value(tagged, StringType()).cast("variant"),
                F.try_parse_json(untagged),
            )
        case DateType():
            return parse_date(_cast_tagged_value(tagged, StringType()))
        case TimestampNTZType():
            return parse_instant(_cast_tagged_value(tagged, StringType()))
        case FractionalType():
            value = F.when(tagged.rlike(r"\A-?\d"), scalar)
        case IntegralType():
            value = F.when(tagged.rlike(r"\A-?\d++:"), scalar)
        case BooleanType():
            value = F.when(tagged.isin("true:", "false:"), scalar)
        case _:
            value = F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))
    return value.try_cast(data_type.simpleString())


def _cast_tagged_members(members: Column, schema: StructType) -> Column:
    return F.struct(
        *(
            _cast_tagged_value(members[f":{field.name}"], field.dataType).alias(
                field.name
            )
            for field in schema
        )
    )
