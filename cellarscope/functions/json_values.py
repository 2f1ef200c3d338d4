"""Strict, typed parsing of JSON from external sources.

Spark's built-in parser is lenient: it ignores trailing content after the first value and coerces
numbers to strings. The services and the language model can return malformed JSON, so this module
requires the entire document to be valid and accepts a field only if it has the declared type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from cellarscope.functions.clock import parse_instant
from cellarscope.functions.columns import ColumnOrName, column, alias_columns
from cellarscope.functions.large_json import is_large, parse_large_json
from cellarscope.functions.text import parse_decimal

ROOT = "$"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WORKING_COLUMNS = ("_json_text", "_json_sealed", "_json_value", "_json_large")

# Leaf types for JSON schemas; see `conform_to_schema` for what each accepts.
TEXT = StringType()
NUMBER = DoubleType()
INSTANT = TimestampType()
BOOLEAN = BooleanType()
ANY = VariantType()


def object_schema(**fields: DataType) -> StructType:
    """Build the schema for a JSON object with the given fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_json(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse ``text`` into a variant column, which is null unless the entire text is valid JSON."""
    parsed_df = _with_parsed_json(df, text, split_array=False)
    value = coalesce("_json_value", get("_json_large", 0))
    return parsed_df.withColumn(output_col, value).drop(*_WORKING_COLUMNS)


def with_json_items(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse a JSON array or single object into an array of variants and add an ``is_json`` flag.

    The array is null for any other input. Arrays of any size are supported; an element is null
    only if that element alone exceeds the variant size limit.
    """
    value = col("_json_value")
    large_values = col("_json_large")
    is_container = large_values.isNotNull() & col("_json_text").rlike(r"\A\s*[\[{]")
    wrapped = when(is_object(value), array(value))
    columns = {
        output_col: coalesce(
            array_elements(value), wrapped, when(is_container, large_values)
        ),
        "is_json": value.isNotNull() | large_values.isNotNull(),
    }
    return (
        _with_parsed_json(df, text, split_array=True)
        .withColumns(columns)
        .drop(*_WORKING_COLUMNS)
    )


def _with_parsed_json(
    df: DataFrame, text: ColumnOrName, split_array: bool
) -> DataFrame:
    """Parse normal-sized documents into ``_json_value`` and large ones into ``_json_large``.

    To detect trailing content, the text is wrapped in an array with its own hash as a sentinel.
    The sentinel is parsed as the second element only if exactly one value precedes it. Using a
    generator prevents the optimizer from repeating the parse in every downstream filter.
    """
    raw = col("_json_text")
    parsed = col("_json_sealed")
    sentinel = xxhash64(raw).cast("string")
    wrapped = when(~is_large(raw), concat(lit("["), raw, lit(","), sentinel, lit("]")))
    parse_results = struct(
        from_json(wrapped, ArrayType(ANY), _STRICT_JSON_OPTIONS).alias("_json_sealed"),
        parse_large_json(raw, split_array).alias("_json_large"),
    )
    return (
        df.withColumn("_json_text", column(text))
        .select("*", inline(array(parse_results)))
        .withColumn(
            "_json_value", when(as_text(get(parsed, 1)) == sentinel, get(parsed, 0))
        )
    )


def as_text(value: Column, path: str = ROOT) -> Column:
    """Extract any JSON value as text, with strings unquoted; null for JSON null."""
    return try_variant_get(value, path, "string")


def as_variant(value: Column, path: str = ROOT) -> Column:
    """Extract the JSON value at ``path`` as a variant."""
    return value if path == ROOT else try_variant_get(value, path, "variant")


def is_string(value: Column, path: str = ROOT) -> Column:
    """Return whether the value is a JSON string."""
    return schema_of_variant(as_variant(value, path)) == "STRING"


def json_string(value: Column, path: str = ROOT) -> Column:
    """Extract a JSON string; null for any other type."""
    return when(is_string(value, path), as_text(value, path))


def json_number(value: Column, path: str = ROOT) -> Column:
    """Extract a JSON number as a double; null for any other type."""
    return when(~is_string(value, path), as_text(value, path).try_cast("double"))


def loose_number(value: Column, path: str = ROOT) -> Column:
    """Extract a JSON number or decimal string as a double; null for any other value."""
    return coalesce(parse_decimal(as_text(value, path)), json_number(value, path))


def json_flag(value: Column, path: str = ROOT) -> Column:
    """Extract a JSON boolean; null for any other type, including the string ``"true"``."""
    is_boolean = schema_of_variant(as_variant(value, path)) == "BOOLEAN"
    return when(is_boolean, as_text(value, path) == "true")


def json_instant(value: Column, path: str = ROOT) -> Column:
    """Extract an ISO 8601 string with a time zone as a timestamp; null for any other value."""
    return parse_instant(as_text(value, path))


def array_elements(value: Column, path: str = ROOT) -> Column:
    """Extract a JSON array as an array of variants; null for any other type."""
    return try_variant_get(value, path, "array<variant>")


def object_fields(value: Column) -> Column:
    """Extract a JSON object's fields as a map; null for any other type."""
    return try_variant_get(value, ROOT, "map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return try_variant_get(value, ROOT, "struct<_:variant>").isNotNull()


_LEAF_READERS = {
    TEXT: json_string,
    NUMBER: loose_number,
    BOOLEAN: json_flag,
    INSTANT: json_instant,
    ANY: as_variant,
}


def conform_to_schema(
    value: ColumnOrName, schema: DataType, path: str = ROOT
) -> Column:
    """Convert a variant to the given schema. Missing values and type mismatches become null.

    ``TEXT`` accepts JSON strings, ``NUMBER`` numbers and decimal strings, ``BOOLEAN`` booleans,
    and ``INSTANT`` ISO 8601 strings with a time zone. ``ANY`` leaves the variant unchanged.
    """
    value = column(value)
    if isinstance(schema, StructType):
        fields = {
            f.name: conform_to_schema(value, f.dataType, f"{path}.{f.name}")
            for f in schema
        }
        return struct(*alias_columns(fields))
    if isinstance(schema, ArrayType):
        return transform(
            array_elements(value, path),
            lambda item: conform_to_schema(item, schema.elementType),
        )
    return _LEAF_READERS[schema](value, path)
