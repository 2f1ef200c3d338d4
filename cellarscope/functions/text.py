"""String helpers for name normalization, number parsing and formatting, and chat message limits."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_substr,
    replace,
    substring,
    trim,
    when,
)

from cellarscope.functions.columns import ColumnOrName, column

DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Maximum code points per chat message, leaving headroom below the chat service's limit.
MESSAGE_LIMIT = 1900


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``-1.5`` as a double; null for ``1e3``, ``NaN`` or ``19C``."""
    return regexp_substr(text, lit(DECIMAL_TEXT)).cast("double")


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching recipes and yeasts."""
    return lower(trim(name))


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(column(text), lit(""))


def first_non_empty(*texts: ColumnOrName, default: str) -> Column:
    """Return the first string that is neither null nor empty, falling back to ``default``."""
    return coalesce(*map(non_empty, texts), lit(default))


def to_fullwidth_commas(text: ColumnOrName) -> Column:
    """Replace commas with fullwidth commas (U+FF0C) to match the stored tables."""
    return replace(column(text), lit(","), lit("，"))


def to_stored_text(text: ColumnOrName) -> Column:
    """Normalize text for storage: use fullwidth commas and convert the string ``null`` to null."""
    return to_fullwidth_commas(nullif(column(text), lit("null")))


def format_fixed(number: ColumnOrName, decimals: int) -> Column:
    """Format a number to ``decimals`` places, rounding half away from zero; ``-`` for null."""
    value = column(number)
    fallback = when(value.isNotNull(), format_string(f"%.{decimals}f", value))
    formatted = value.try_cast(f"decimal(38,{decimals})").cast("string")
    return coalesce(formatted, fallback, lit("-"))


def format_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders from keyword arguments, falling back to same-named columns.

    The result is null if any field is null, which lets ``lines`` skip lines that do not apply.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(column(values.get(name, name)).cast("string"))
    return concat(*parts)


def or_dash(text: ColumnOrName) -> Column:
    """Cast a value to a string, replacing null with ``-``."""
    return coalesce(column(text).cast("string"), lit("-"))


def lines(*texts: ColumnOrName) -> Column:
    """Join strings or arrays of strings with newlines, skipping nulls."""
    return concat_ws("\n", *texts)


def truncate_text(text: ColumnOrName, limit: int = MESSAGE_LIMIT) -> Column:
    """Truncate text to ``limit`` characters, appending an ellipsis if it was longer."""
    truncated = concat(substring(text, 1, limit), lit("…"))
    return when(length(text) > limit, truncated).otherwise(column(text))


def split_into_chunks(text: ColumnOrName, limit: int = MESSAGE_LIMIT) -> Column:
    """Split text into chunks of at most ``limit`` characters; empty text yields no chunks."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{limit}}}"), 0)
