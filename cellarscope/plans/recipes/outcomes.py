"""Compare batches against their recipe's target gravity and their yeast's temperature range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, when

from cellarscope.functions.brewing import (
    RELIABLE_OG_WITHIN,
    STUCK_ATTENUATION_PERCENT,
    abv_percent,
    attenuation_percent,
)
from cellarscope.functions.clock import HOUR, days_between, micros_between
from cellarscope.operators.ordered import find_islands
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import (
    DONE,
    join_ownership_periods,
    get_batch_readings,
    get_ownership_periods,
)
from cellarscope.plans.recipes.context import YEAST_COLUMNS, with_yeast
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.sensors import PILL

# Typical final apparent attenuation range for most yeasts, in percent.
NORMAL_ATTENUATION = (65, 80)

# A longer gap between readings ends an excursion, as the temperature during the gap is unknown.
EXCURSION_MAX_GAP = 2 * HOUR


def batch_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each finished batch's measured and planned gravities, classified by attenuation."""
    catalog = Catalog.of(spark, source)
    measured_gravities = (
        get_batch_readings(catalog, PILL)
        .dropna(subset=["gravity_sg"])
        .groupBy("batch_id")
        .agg(
            min_by("gravity_sg", "time_utc").alias("og"),
            max_by("gravity_sg", "time_utc").alias("fg"),
            F.min("time_utc").alias("first_at"),
            F.max("time_utc").alias("last_at"),
        )
    )
    recipe_targets = catalog.recipes.select("recipe_id", col("fg").alias("recipe_fg"))
    attenuation = attenuation_percent("og", "fg")
    is_first_reading_late = (
        micros_between("start_date", "first_at") > RELIABLE_OG_WITHIN
    )
    normal_min, normal_max = NORMAL_ATTENUATION
    outcome = (
        when(attenuation.isNull() | is_first_reading_late, "unknown")
        .when(attenuation < STUCK_ATTENUATION_PERCENT, "stuck")
        .when(attenuation < normal_min, "low")
        .when(attenuation <= normal_max, "normal")
        .otherwise("high")
    )
    return (
        lookup_join(
            catalog.batches.filter(col("status") == DONE), recipe_targets, "recipe_id"
        )
        .join(measured_gravities, "batch_id", "left")
        .select(
            "batch_id",
            "og",
            "fg",
            coalesce("target_fg", "recipe_fg").alias("planned_fg"),
            days_between("start_date", "last_at").alias("days"),
            attenuation.alias("attenuation_percent"),
            abv_percent("og", "fg").alias("abv_percent"),
            outcome.alias("outcome"),
        )
    )


def yeast_range_excursions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each batch's intervals outside its yeast's temperature range, with peak deviation."""
    catalog = Catalog.of(spark, source)
    recipes = catalog.recipes.select("recipe_id", "yeast_name")
    batch_yeasts = with_yeast(
        catalog, lookup_join(catalog.batches, recipes, "recipe_id"), one_yeast=True
    )
    yeast_ranges = batch_yeasts.dropna(subset=["yeast_id"]).select(
        "batch_id", *YEAST_COLUMNS
    )
    periods = lookup_join(
        get_ownership_periods(catalog.batches, PILL), yeast_ranges, "batch_id", "inner"
    )
    degrees_above = col("temperature_c") - col("max_temp_c")
    degrees_below = col("min_temp_c") - col("temperature_c")
    temperatures = catalog.pill_readings.dropna(subset=["temperature_c"])
    readings = join_ownership_periods(temperatures, periods, PILL).withColumns(
        {
            "side": when(degrees_above > 0, "above")
            .when(degrees_below > 0, "below")
            .otherwise("inside"),
            "worst_c": when(degrees_above > 0, degrees_above).otherwise(degrees_below),
        }
    )
    intervals = find_islands(
        readings,
        ["batch_id", "yeast_id"],
        "time_utc",
        "side",
        max_gap=EXCURSION_MAX_GAP,
        highest=["worst_c"],
    )
    return intervals.filter(col("side") != "inside").select(
        "batch_id",
        "from_at",
        "to_at",
        "yeast_id",
        "side",
        col("rows").alias("readings"),
        "worst_c",
    )
