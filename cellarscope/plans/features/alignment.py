"""Align unsynchronised pill and controller readings to compare beer and chamber temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, percentile_approx, stddev_samp

from cellarscope.functions.brewing import round_target
from cellarscope.functions.clock import MINUTE, SECOND, micros_between
from cellarscope.functions.columns import alias_columns
from cellarscope.operators.asof import Events, nearest_join
from cellarscope.operators.intervals import band_join
from cellarscope.plans.batches import select_batch_readings, get_batch_readings
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.sensors import CONTROLLER_ID, PILL

# Maximum time difference for two readings to count as simultaneous.
PAIR_TOLERANCE = 10 * MINUTE

GAP_QUANTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def nearest_controller_reading(spark: SparkSession, source: Source) -> DataFrame:
    """Join each batch's pill readings to the nearest controller reading, with no time limit."""
    return pair_nearest_readings(Catalog.of(spark, source)).select(
        "batch_id",
        "pill_time",
        "controller_time",
        (micros_between("pill_time", "controller_time") / SECOND).alias(
            "offset_seconds"
        ),
        "gap_c",
        "target_c",
    )


def band_join_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each batch's pill readings to all controller readings within ten minutes."""
    catalog = Catalog.of(spark, source)
    pairs = pair_readings_within_tolerance(
        get_batch_readings(catalog, PILL), catalog.controller_readings
    )
    return pairs.select("batch_id", "pill_time", "controller_time", "gap_c")


def gap_by_target(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and standard deviation of the beer-to-chamber gap per batch and target."""
    return (
        pair_nearest_readings(Catalog.of(spark, source))
        .dropna(subset=["gap_c", "target_c"])
        .groupBy("batch_id", round_target("target_c").alias("target_c"))
        .agg(
            count("*").alias("points"),
            avg("gap_c").alias("mean_gap_c"),
            stddev_samp("gap_c").alias("sd_gap_c"),
        )
    )


def gap_quantiles_by_target(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate fleet-wide gap quantiles per whole degree of target, using mergeable sketches."""
    catalog = Catalog.of(spark, source)
    quantiles = percentile_approx(
        "gap_c", list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        pair_readings_within_tolerance(
            get_batch_readings(catalog, PILL), catalog.controller_readings
        )
        .dropna(subset=["gap_c", "target_c"])
        .groupBy(floor("target_c").alias("target_floor_c"))
        .agg(
            count("*").alias("pairs"),
            *(quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)),
        )
    )


def pair_readings_within_tolerance(
    pill_readings: DataFrame, controller_readings: DataFrame
) -> DataFrame:
    """Join pill and controller readings on controller ID, within ``PAIR_TOLERANCE``.

    Adds ``controller_time``, ``target_c`` and ``gap_c``, and renames ``time_utc`` to ``pill_time``.
    """
    controller_df = controller_readings.select(
        col("device_id").alias("chamber_id"),
        col("time_utc").alias("controller_time"),
        col("temperature_c").alias("chamber_c"),
        col("target_temperature_c").alias("target_c"),
    )
    pill_df = pill_readings.withColumnRenamed("time_utc", "pill_time")
    join_keys = {CONTROLLER_ID: "chamber_id"}
    pairs = band_join(
        pill_df,
        "pill_time",
        controller_df,
        "controller_time",
        join_keys,
        PAIR_TOLERANCE,
    )
    return pairs.withColumn("gap_c", col("temperature_c") - col("chamber_c"))


def pair_nearest_readings(catalog: Catalog) -> DataFrame:
    """Return each batch's pill readings with the nearest controller reading's gap and target."""
    pill_readings = select_batch_readings(
        catalog, PILL, "batch_id", CONTROLLER_ID, "time_utc", "temperature_c"
    )
    controller_events = Events(catalog.controller_readings)
    value_columns = ["temperature_c", "target_temperature_c"]
    output_columns = {
        "pill_time": "time_utc",
        "controller_time": "nearest.at",
        "gap_c": col("temperature_c") - col("nearest.temperature_c"),
        "target_c": "nearest.target_temperature_c",
    }
    matched = nearest_join(
        pill_readings, CONTROLLER_ID, "time_utc", controller_events, value_columns
    )
    return matched.select("batch_id", *alias_columns(output_columns))
