"""Strict parsing of inconsistent JSON input, and canonical JSON serialisation.

Source systems quote numbers inconsistently, truncate payloads and add keys. Parsing therefore has
two steps: ``extract_json_fields`` extracts each requested field as a string, and ``cast_fields``
casts it only if it matches the format of its declared type. Anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tiffin.functions.binding import bind_once

# Tokens of the JSON grammar.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_UNQUOTED_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?!\s*:)'

# Spark parses an unquoted number as a double and reformats it. The first pattern matches numbers
# that round-trip unchanged; the second cheaply detects documents that may contain any others.
_ROUND_TRIP_NUMBER = r"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}+\.(?:0|\d{0,6}[1-9]))"
_REFORMATTED_NUMBER = rf":(?<!\d:)\s*+(?=[-\d])(?!{_ROUND_TRIP_NUMBER}\s*+[,}}])"

# Accepted string formats for each type. A timestamp's time zone suffix is allowed but ignored.
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Options that make ``to_json`` lossless by preserving null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _parse_single_object(text: Column, schema: DataType, checksum_field: str) -> Column:
    """Parse ``text`` as exactly one JSON object, returning null for any other input.

    ``from_json`` ignores anything after the first value, so the input is wrapped in an array
    between two sentinel objects, which makes trailing content a parse error. Each sentinel stores a
    hash of the input in ``checksum_field``, so the input cannot close the array or inject another.
    """
    wrapper_schema = (
        StructType().add("body", ArrayType(schema)).add("corrupt", StringType())
    )
    prefix = f'{{"{checksum_field}":"'

    def parse(payload: Column) -> Column:
        checksum = xxhash64(payload).cast("string")
        parts = (
            f'{{"body":[{prefix}',
            checksum,
            '"},',
            payload,
            f",{prefix}",
            checksum,
            '"}]}',
        )

        def unwrap_payload(parsed: Column) -> Column:
            body = parsed["body"]
            first, last = (get(body, index)[checksum_field] for index in (0, 2))
            has_valid_sentinels = (
                (size(body) == 3) & (first == last) & (last == checksum)
            )
            return when(parsed["corrupt"].isNull() & has_valid_sentinels, body[1])

        wrapped = concat(*map(lit, parts))
        return bind_once(
            from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_payload
        )

    return bind_once(text, parse)


def _to_string_schema(schema: StructType, *, open_lists: bool) -> StructType:
    """Convert all field types to strings; with ``open_lists``, keep arrays of structs nested."""
    string_schema = StructType()
    for field in schema:
        if open_lists and isinstance(field.dataType, ArrayType):
            element_schema = _to_string_schema(
                field.dataType.elementType, open_lists=False
            )
            string_schema.add(field.name, ArrayType(element_schema))
        else:
            string_schema.add(field.name, StringType())
    return string_schema


def extract_json_fields(text: Column, schema: StructType) -> Column:
    """Extract the schema's fields as a struct of strings; null unless ``text`` is one JSON object.

    Fields must be scalars or arrays of flat objects, with at least one scalar. Duplicate keys keep
    the last value. If Spark would reformat a number, the document's numbers are quoted first.
    """
    all_quoted = regexp_replace(text, _NEXT_UNQUOTED_NUMBER, '$1"$2"')
    payload = when(text.rlike(_REFORMATTED_NUMBER), all_quoted).otherwise(text)
    array_fields = [field for field in schema if isinstance(field.dataType, ArrayType)]
    scalar_name = next(field.name for field in schema if field not in array_fields)
    single_pass = _parse_single_object(
        payload, _to_string_schema(schema, open_lists=True), scalar_name
    )
    if not array_fields:
        return single_pass

    def parse_array_fields(raw_fields: Column) -> Column:
        for field in array_fields:
            entries = _parse_array_entries(
                raw_fields[field.name], field.dataType.elementType
            )
            raw_fields = raw_fields.withField(field.name, entries)
        return raw_fields

    # A non-object array element fails the single pass; the fallback preserves the other elements.
    flat = _parse_single_object(
        payload, _to_string_schema(schema, open_lists=False), scalar_name
    )
    return coalesce(single_pass, bind_once(flat, parse_array_fields))


def _parse_array_entries(array_json: Column, element_schema: StructType) -> Column:
    schema = _to_string_schema(element_schema, open_lists=False)
    raw_entries = from_json(array_json, ArrayType(StringType()), _STRICT_JSON_OPTIONS)
    return transform(
        raw_entries, lambda text: from_json(text, schema, _STRICT_JSON_OPTIONS)
    )


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(data_type)
    if isinstance(data_type, ArrayType):
        return transform(text, lambda entry: cast_fields(entry, data_type.elementType))
    raise TypeError(f"JSON fields of type {data_type.simpleString()} are not supported")


def cast_fields(raw_fields: Column, schema: StructType) -> Column:
    """Cast each field of a struct from ``extract_json_fields`` to its declared type."""
    return struct(
        *(
            try_cast_text(raw_fields[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )


def infer_json_key_types(text: Column) -> Column:
    """Return a JSON object's distinct top-level keys and types as an array of ``(json_key, kind)``.

    Strings are prefixed with ``s`` before parsing so that ``"5"`` can be distinguished from ``5``.
    """
    tagged = regexp_replace(text, f'\\G([^"]*+)"({_STRING_BODY})"', '$1"s$2"')

    def infer_entry_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("json_key"), json_type.alias("kind")
        )

    def deduplicate_keys(reversed_entries: Column) -> Column:
        return bind_once(
            reversed_entries["key"],
            lambda keys: F.filter(
                reversed_entries,
                lambda entry, i: array_position(keys, entry["key"]) == i + 1,
            ),
        )

    entries = map_entries(
        _parse_single_object(tagged, MapType(StringType(), StringType()), "seal")
    )
    return transform(bind_once(reverse(entries), deduplicate_keys), infer_entry_type)


def _sort_struct_fields(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda entry: _sort_struct_fields(entry, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        sorted_fields = (
            _sort_struct_fields(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        )
        return when(value.isNotNull(), struct(*sorted_fields))
    return value


def to_canonical_json(schema: StructType) -> Column:
    """Serialise the columns in ``schema`` as one JSON object, with keys sorted at every level."""
    sorted_fields = (
        _sort_struct_fields(col(name), schema[name].dataType).alias(name)
        for name in sorted(schema.names)
    )
    return to_json(struct(*sorted_fields), LOSSLESS_JSON_OPTIONS)
