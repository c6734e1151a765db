"""Strict parsing of columns expected to contain exactly one JSON object per row."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillstream.operators.projection import with_column_once

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Spark's parser accepts some non-ASCII characters as hex digits in a Unicode escape.
_INVALID_ESCAPE = r"(?<!\\)(?:\\\\)*+\\u(?!\p{XDigit}{4})"
# Tags the content we insert. It is random, so producers cannot forge it in a payload.
_NUMBER_MARKER = f"m{secrets.token_hex(6)}"
# Numbers that don't round-trip because the parser converts them to a double or drops the sign.
_LOSSY_NUMBER = r"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d++)|-0"
_MAY_HAVE_LOSSY_NUMBER = r":\s*+(?:-|\d++[.eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:[^":]++|{_STRING}|:(?!\s*+(?:{_LOSSY_NUMBER})))*+:\s*+)({_LOSSY_NUMBER})'
)


def _with_parsed_object(df: DataFrame, payload: Column, schema: DataType) -> DataFrame:
    """Add ``_object``, which is null unless the entire ``payload`` is a single JSON object.

    ``from_json`` stops at the first closing brace and would accept ``{"a": 1} junk``. Wrapping the
    payload in an array, followed by a sentinel object, makes trailing content a parse error.
    ``schema`` must accept the key ``_NUMBER_MARKER``.
    """
    prefix = lit(f'{{"{_NUMBER_MARKER}":[')
    suffix = lit(f',{{"{_NUMBER_MARKER}":""}}]}}')
    wrapper_schema = (
        StructType().add(_NUMBER_MARKER, ArrayType(schema)).add("broken", StringType())
    )
    items = col("_object")[_NUMBER_MARKER]
    is_valid = (
        isnull("_object.broken")
        & (array_size(items) == 2)
        & get(items, 1)[_NUMBER_MARKER].isNotNull()
    )
    wrapped = concat(prefix, payload, suffix)
    parsed = with_column_once(
        df, "_object", from_json(wrapped, wrapper_schema, _PARSER_OPTIONS)
    )
    return parsed.withColumn("_object", when(is_valid, get(items, 0)))


def _has_valid_escapes(payload: Column) -> Column:
    return ~(payload.contains("\\u") & payload.rlike(_INVALID_ESCAPE))


def _quote_numbers(payload: Column) -> Column:
    """Quote and mark numeric field values that the parser would otherwise alter.

    Most payloads contain only string values, which a substring check detects faster than a regex.
    """
    may_have_non_strings = replace(payload, lit(':"')).contains(":")
    quoted = regexp_replace(
        payload, _UP_TO_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}<$2>{_NUMBER_MARKER}"'
    )
    return when(
        may_have_non_strings & payload.rlike(_MAY_HAVE_LOSSY_NUMBER), quoted
    ).otherwise(payload)


def _unquote_numbers(value: Column) -> Column:
    unquoted = regexp_replace(value, f'"?{_NUMBER_MARKER}<|>{_NUMBER_MARKER}"?', "")
    return when(value.contains(_NUMBER_MARKER), unquoted).otherwise(value)


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``is_object`` and a string column for each ``column name: top-level key`` in ``fields``.

    Keys are case-sensitive, and duplicate keys use the last value. Missing keys, JSON nulls and
    payloads that aren't one complete object yield null. Numbers keep their original text, and
    booleans and nested values are returned as JSON text.
    """
    payload = col(json_col)
    schema = StructType(
        [StructField(key, StringType()) for key in (*fields.values(), _NUMBER_MARKER)]
    )
    parsed = _with_parsed_object(
        df, when(_has_valid_escapes(payload), _quote_numbers(payload)), schema
    )
    extracted = [
        _unquote_numbers(col("_object")[key]).alias(name)
        for name, key in fields.items()
    ]
    fields_struct = struct(isnotnull("_object").alias("is_object"), *extracted)
    columns = {name: col("_object")[name] for name in ("is_object", *fields)}
    return (
        with_column_once(parsed, "_object", fields_struct)
        .withColumns(columns)
        .drop("_object")
    )


def may_contain_string(payload: Column, word: str) -> Column:
    """Check without parsing whether JSON may contain an alphanumeric ``word``, possibly escaped."""
    return payload.contains(word) | payload.contains("\\u")


def with_json_shape(df: DataFrame, json_col: str) -> DataFrame:
    """Filter to rows containing one JSON object and add its ``shape`` (keys and type markers).

    Producers use few shapes, so grouping by shape reduces the data before ``explode_shape_fields``.
    """
    # A space after each quote prefixes every string and is ignored outside strings. It is the only
    # way to distinguish "12" from 12 once both have been parsed as strings.
    payload = col(json_col)
    marked = when(_has_valid_escapes(payload), replace(payload, lit('"'), lit('" ')))
    parsed = _with_parsed_object(df, marked, MapType(StringType(), StringType()))
    shape = struct(
        map_keys("_object").alias("marked_keys"),
        # Markers cannot be stripped from keys containing an escaped quote, so reparse those keys.
        when(payload.contains("\\"), json_object_keys(payload)).alias("keys"),
        transform(map_values("_object"), lambda value: substring(value, 1, 1)).alias(
            "marks"
        ),
    )
    return (
        parsed.filter(isnotnull("_object")).withColumn("shape", shape).drop("_object")
    )


def explode_shape_fields(shapes: DataFrame) -> DataFrame:
    """Explode ``shape`` into ``field`` and ``json_type`` rows, keeping the last duplicate key."""
    unmarked_keys = transform("shape.marked_keys", lambda key: substr(key, lit(2)))
    reversed_keys = reverse(coalesce("shape.keys", unmarked_keys))
    exploded = shapes.select("*", posexplode(reversed_keys).alias("_from_end", "field"))
    is_last = array_position(reversed_keys, col("field")) == col("_from_end") + 1
    type_marker = element_at("shape.marks", -col("_from_end") - 1)
    json_type = (
        when(type_marker.isNull(), "null")
        .when(type_marker == " ", "string")
        .when(type_marker == "{", "object")
        .when(type_marker == "[", "array")
        .when(type_marker.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        exploded.filter(is_last)
        .withColumn("json_type", json_type)
        .drop("shape", "_from_end")
    )
