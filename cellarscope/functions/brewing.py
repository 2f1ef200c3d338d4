"""Fermentation constants and calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, lit, nullif, when

from cellarscope.functions.clock import HOUR, micros_between
from cellarscope.functions.columns import ColumnOrName, column, is_true

# Fermentation phases in chronological order.
PHASES = (
    "lag",
    "active_ferment",
    "high_krausen",
    "slowing_ferment",
    "fg_stable",
    "diacetyl_rest",
    "cold_crash",
)

# Phases that the brewer starts by changing the temperature.
TEMPERATURE_PHASES = ("diacetyl_rest", "cold_crash")

ABV_PER_GRAVITY = 131.25
STUCK_ATTENUATION_PERCENT = 60
STALE_AFTER = 2 * HOUR

# If the first reading comes later than this after the start, gravity may already have dropped.
RELIABLE_OG_WITHIN = 24 * HOUR


def attenuation_percent(og: ColumnOrName, gravity: ColumnOrName) -> Column:
    """Return apparent attenuation as a percentage, or null unless ``og`` exceeds 1 (water)."""
    og, gravity = column(og), column(gravity)
    return when(og > 1, 100 * (og - gravity) / (og - 1))


def abv_percent(og: ColumnOrName, gravity: ColumnOrName) -> Column:
    """Calculate alcohol by volume from the drop in gravity."""
    return (column(og) - column(gravity)) * ABV_PER_GRAVITY


def phase_number(phase: ColumnOrName) -> Column:
    """Return the phase's 1-based index in ``PHASES``, or null for an unknown phase."""
    return nullif(array_position(lit(list(PHASES)), column(phase)), lit(0))


def is_stale(reading_at: ColumnOrName, now: ColumnOrName) -> Column:
    """Return whether a reading is older than ``STALE_AFTER``; false if there is no reading."""
    return is_true(micros_between(reading_at, now) > STALE_AFTER)


def round_target(target: ColumnOrName) -> Column:
    """Round a target temperature to 0.1 degrees to remove controller conversion noise."""
    return F.round(target, 1)
