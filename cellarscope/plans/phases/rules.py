"""Classify fermentation phases from pill readings using fixed rules instead of a model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, when

from cellarscope.functions.brewing import (
    STUCK_ATTENUATION_PERCENT,
    attenuation_percent,
    is_stale,
)
from cellarscope.functions.clock import HOUR, micros_between
from cellarscope.functions.columns import is_true
from cellarscope.plans.batches import PROBE_KEY
from cellarscope.plans.features.state import get_pill_curve_endpoints
from cellarscope.plans.phases.log import COLD_CRASH_RANGE_C, REST_RISE_RANGE_C
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source

# Minimum time span of readings for a daily gravity drop to be valid.
MIN_DROP_SPAN = 12 * HOUR
FLAT_DROP_THRESHOLD = 0.001
KRAUSEN_DROP_THRESHOLD = 0.016

STARTED_MIN_ATTENUATION_PERCENT = 5
SLOWING_MIN_ATTENUATION_PERCENT = 60


def phase_rules(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each batch's phase per replayed day and flag stuck fermentations.

    A pill that stops reporting repeats its last gravity, so stale readings never count as stable.
    Diacetyl rest and cold crash require an earlier stable day and are detected from the measured
    beer temperature, not the setpoint.
    """
    catalog = Catalog.of(spark, source)
    curve_endpoints = get_pill_curve_endpoints(
        catalog, catalog.batches, as_of, ["gravity_sg", "temperature_c"]
    )
    attenuation, gravity_drop, beer_temp = map(
        col, ("attenuation_percent", "drop", "last.temperature_c")
    )
    meets_min_span = micros_between("day_first.at", "last.at") >= MIN_DROP_SPAN
    metrics = curve_endpoints.withColumns(
        {
            "attenuation_percent": attenuation_percent(
                "first.gravity_sg", "last.gravity_sg"
            ),
            "drop": when(
                meets_min_span, col("day_first.gravity_sg") - col("last.gravity_sg")
            ),
        }
    )
    is_stable = (
        (F.abs(gravity_drop) < FLAT_DROP_THRESHOLD)
        & (attenuation >= STARTED_MIN_ATTENUATION_PERCENT)
        & ~is_stale("last.at", "cutoff")
    )
    prior_days_window = (
        Window.partitionBy("batch_id")
        .orderBy("cutoff")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_temp = first(when(is_stable, beer_temp), ignorenulls=True).over(
        prior_days_window
    )
    phase = (
        when(attenuation.isNull(), "unknown")
        .when(
            baseline_temp.isNotNull() & (beer_temp <= max(COLD_CRASH_RANGE_C)),
            "cold_crash",
        )
        .when(beer_temp - baseline_temp >= min(REST_RISE_RANGE_C), "diacetyl_rest")
        .when(is_stable, "fg_stable")
        .when(attenuation < STARTED_MIN_ATTENUATION_PERCENT, "lag")
        .when(gravity_drop >= KRAUSEN_DROP_THRESHOLD, "high_krausen")
        .when(attenuation >= SLOWING_MIN_ATTENUATION_PERCENT, "slowing_ferment")
        .otherwise("active_ferment")
    )
    is_stuck = is_true(
        (col("phase") == "fg_stable") & (attenuation < STUCK_ATTENUATION_PERCENT)
    )
    classified = metrics.withColumn("phase", phase)
    return classified.select(*PROBE_KEY, attenuation, "phase", is_stuck.alias("stuck"))
