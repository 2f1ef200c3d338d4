"""Fallback parser for JSON documents that are too large for Spark's built-in parser.

Spark rejects strings longer than 20 million characters, and variants are limited to 128 MiB.
The rare documents that could hit either limit are parsed here, with arrays split into elements.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    octet_length,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.variant_utils import VariantBuilder

from cellarscope.session import register_module_by_value

register_module_by_value(__name__)

LARGE_BYTES = 16_000_000
VARIANT_BYTES = 128 * 1024 * 1024

_PARTS_SCHEMA = ArrayType(
    StructType().add("text", StringType()).add("built", VariantType())
)
_ELEMENT_SEPARATOR = re.compile(r"[ \t\r\n,]*")


def is_large(text: Column) -> Column:
    """Return whether the text is large enough to need the fallback parser; null for null input."""
    return octet_length(text) > LARGE_BYTES


def parse_large_json(text: Column, split_array: bool) -> Column:
    """Parse large JSON into an array of one variant, or one per array element if ``split_array``.

    Returns null if the text is invalid or not large; smaller documents are never sent to Python.
    An element is null only if that value alone exceeds the variant size limit.
    """
    arrow_type = to_arrow_type(_PARTS_SCHEMA)
    limits = (LARGE_BYTES // 4, VARIANT_BYTES)

    @arrow_udf(_PARTS_SCHEMA)
    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        rows = (
            source and _split_json_values(source, split_array)
            for source in texts.to_pylist()
        )
        parts = [
            values and [_encode_part(value, *limits) for value in values]
            for values in rows
        ]
        return pa.array(parts, arrow_type)

    parts = parse_batch(when(is_large(text), text))
    return transform(
        parts, lambda part: coalesce(part.built, try_parse_json(part.text))
    )


class _WideVariantBuilder(VariantBuilder):
    """Variant builder that supports the four-byte offsets required for values over 16 MiB."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _split_json_values(source: str, split_array: bool) -> list[str] | None:
    # Validate objects and numbers without materializing them.
    decoder = json.JSONDecoder(
        object_pairs_hook=len,
        parse_int=len,
        parse_float=len,
        parse_constant=_reject_constant,
    )
    try:
        decoded = decoder.decode(source)
    except (ValueError, RecursionError):
        return None
    if not (split_array and isinstance(decoded, list)):
        return [source]
    elements, end = [], source.index("[") + 1
    for _ in decoded:
        start = _ELEMENT_SEPARATOR.match(source, end).end()
        end = decoder.raw_decode(source, start)[1]
        elements.append(source[start:end])
    return elements


def _encode_part(value: str, max_parser_chars: int, max_variant_bytes: int) -> dict:
    """Encode a value as text if Spark can parse it (much faster), otherwise as a variant."""
    if len(value) <= max_parser_chars:
        return {"text": value}
    try:
        data, metadata = _WideVariantBuilder(max_variant_bytes).build(value)
    except ValueError:
        return {}
    return {"built": {"value": data, "metadata": metadata}}
