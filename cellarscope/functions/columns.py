"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column(value).alias(name) for name, value in columns.items()]


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~column(left).eqNullSafe(column(right))


def count_or_zero(count: ColumnOrName) -> Column:
    """Return the count as a long, replacing null (e.g. from an outer join) with zero."""
    return coalesce(count, lit(0)).cast("long")


def timestamped_value(value: str, time: str = "time_utc") -> Column:
    """Return ``struct(at, value)``, or null if the value is null so that lookups skip it."""
    return _timestamped_struct(col(time), col(value))


def latest_non_null(value: str, time: str = "time_utc") -> Column:
    """Aggregate function: return the latest non-null value."""
    return max_by(value, _time_if_not_null(value, time))


def earliest_non_null(value: str, time: str = "time_utc") -> Column:
    """Aggregate function: return the earliest non-null value."""
    return min_by(value, _time_if_not_null(value, time))


def latest_timestamped_value(value: str, time: str = "time_utc") -> Column:
    """Aggregate function: return the latest non-null value as ``struct(at, value)``."""
    return _timestamped_struct(
        F.max(_time_if_not_null(value, time)), latest_non_null(value, time)
    )


def earliest_timestamped_value(value: str, time: str = "time_utc") -> Column:
    """Aggregate function: return the earliest non-null value as ``struct(at, value)``."""
    return _timestamped_struct(
        F.min(_time_if_not_null(value, time)), earliest_non_null(value, time)
    )


def _time_if_not_null(value: str, time: str) -> Column:
    return when(isnotnull(value), col(time))


def _timestamped_struct(time: Column, value: Column) -> Column:
    return when(value.isNotNull(), struct(time.alias("at"), value.alias("value")))
