"""Time arithmetic in epoch microseconds, so results are independent of the session time zone."""

import warnings
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    timestamp_micros,
    try_make_timestamp,
    unix_micros,
    when,
)

from cellarscope.functions.columns import ColumnOrName, column
from cellarscope.settings import DEFAULT_AS_OF

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Local (cellar) time is UTC+7 with no DST. Analysis runs at 08:00, 12:00, 16:00 and 20:00 local.
LOCAL_OFFSET = 7 * HOUR
RUN_HOURS_UTC = (1, 5, 9, 13)

ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
TYPED_DATE = r"\A(\d{1,2})/(\d{1,2})/(\d{4})"
TYPED_TIME = r"(\d{1,2}):(\d{2})\z"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class DefaultTimeWarning(UserWarning):
    """Issued when a job runs without ``as_of`` and falls back to the sample data's default."""


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal, warning if it is ``DEFAULT_AS_OF``."""
    if dt is DEFAULT_AS_OF:
        warnings.warn(
            f"no as_of was given, so all after {dt} is ignored", DefaultTimeWarning
        )
    return timestamp_micros(lit(epoch_micros(dt)))


def add_micros(time: ColumnOrName, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(time) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / DAY


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(time: ColumnOrName, width: int) -> Column:
    """Return the index of the timestamp's epoch-aligned bucket of ``width`` microseconds."""
    return floor_div(unix_micros(time), width)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(time_bucket(time, HOUR) * HOUR)


def daily_step_at_or_after(start: ColumnOrName, time: ColumnOrName) -> Column:
    """Round ``time`` up to a whole number of days from ``start``."""
    return add_micros(time, pmod(micros_between(time, start), lit(DAY)))


def local_day(time: ColumnOrName) -> Column:
    """Return the timestamp's local date."""
    return date_from_unix_date(
        floor_div(unix_micros(time) + LOCAL_OFFSET, DAY).cast("int")
    )


def local_midnight(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its local day."""
    return add_micros(time, -pmod(unix_micros(time) + LOCAL_OFFSET, lit(DAY)))


def day_label(time: ColumnOrName) -> Column:
    """Format a timestamp as ``dd/MM/yyyy`` in local time."""
    return date_format(local_day(time), "dd/MM/yyyy")


def format_local_datetime(time: ColumnOrName) -> Column:
    """Format a timestamp as ``dd/MM HH:mm`` in local time."""
    micros_of_day = pmod(unix_micros(time) + LOCAL_OFFSET, lit(DAY))
    hour, minute = (
        lpad(floor(part).cast("string"), 2, "0")
        for part in (micros_of_day / HOUR, micros_of_day % HOUR / MINUTE)
    )
    return concat(date_format(local_day(time), "dd/MM "), hour, lit(":"), minute)


def run_at_or_after(time: ColumnOrName) -> Column:
    """Return the sequential index of the first scheduled run at or after ``time``."""
    micros = unix_micros(time)
    micros_of_day = pmod(micros, lit(DAY))
    earlier_runs = sum(
        (micros_of_day > hour * HOUR).cast("int") for hour in RUN_HOURS_UTC
    )
    return floor_div(micros, DAY) * len(RUN_HOURS_UTC) + earlier_runs


def run_at_or_before(time: ColumnOrName) -> Column:
    """Return the sequential index of the last scheduled run at or before ``time``."""
    return run_at_or_after(add_micros(time, 1)) - 1


def run_time(run: ColumnOrName) -> Column:
    """Return the scheduled timestamp for a run index."""
    runs_per_day = len(RUN_HOURS_UTC)
    hour = get(lit(list(RUN_HOURS_UTC)), pmod(run, lit(runs_per_day)).cast("int"))
    return timestamp_micros(
        floor_div(column(run), runs_per_day) * DAY + hour.cast("long") * HOUR
    )


def sequence_or_null(first: Column, last: Column, step: int = 1) -> Column:
    """Return the sequence from ``first`` to ``last`` inclusive, or null if ``first > last``."""
    return when(first <= last, sequence(first, last, lit(step).cast("long")))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset; null if malformed or out of range."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    parsed = coalesce(
        text.try_cast("timestamp_ltz"), with_seconds.try_cast("timestamp_ltz")
    )
    return when(text.rlike(ISO_INSTANT) & ~text.startswith("0000"), parsed)


def parse_local_datetime(text: ColumnOrName, separator: str = " ") -> Column:
    """Parse a ``D/M/YYYY H:mm`` local time as a timestamp; null if malformed or out of range."""
    pattern = TYPED_DATE + separator + TYPED_TIME
    day, month, year, hour, minute = (
        regexp_extract(text, pattern, group).try_cast("int") for group in range(1, 6)
    )
    as_utc = try_make_timestamp(year, month, day, hour, minute, lit(0), lit("UTC"))
    return when(year > 0, add_micros(as_utc, -LOCAL_OFFSET))
