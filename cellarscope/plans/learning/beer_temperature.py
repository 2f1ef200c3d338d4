"""Estimate beer temperature from chamber telemetry alone.

A fixed offset is inaccurate for two reasons: beer temperature lags changes in the chamber, and
heat from the yeast peaks around day two. The model is linear in the chamber's recent history and
piecewise linear in batch age.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, isnotnull, timestamp_micros, when

from cellarscope.functions.clock import HOUR, time_bucket, hours_between
from cellarscope.operators.sizing import repartition_by_size, lookup_join, source_bytes
from cellarscope.plans.batches import get_batch_readings
from cellarscope.plans.learning.training import (
    assemble_features,
    fit_linear,
    is_held_out,
    piecewise_linear_basis,
)
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import CONTROLLER_ID, PILL, PILL_ID

HISTORY_HOURS = (1, 3, 6, 12, 24)
AGE_KNOTS_HOURS = (-12, 0, 12, 24, 36, 48, 60, 72, 96, 120, 168, 240)
RIDGE_PENALTY = 1e-4


def learned_beer_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Return the measured beer and chamber temperatures and the prediction per batch and hour."""
    catalog = Catalog.of(spark, source)
    examples = materialize(_build_examples(catalog))
    # Batches with the same pill and start date share readings, which would leak held-out data.
    held_out = catalog.batches.filter(is_held_out())
    excluded = lookup_join(
        catalog.batches, held_out, [PILL_ID, "start_date"], "left_semi"
    )
    training = lookup_join(
        examples, materialize(excluded.select("batch_id")), "batch_id", "left_anti"
    )
    predicted_offset = fit_linear(
        training, col("pill_temp_c") - col("controller_temp_c"), RIDGE_PENALTY
    )
    return examples.select(
        "batch_id",
        "hour_start",
        is_held_out().alias("is_test"),
        "pill_temp_c",
        "controller_temp_c",
        (col("controller_temp_c") + predicted_offset).alias("predicted_c"),
    )


def _build_examples(catalog: Catalog) -> DataFrame:
    hour = time_bucket("time_utc", HOUR).alias("hour")
    chamber_c = col("controller_temp_c")
    input_bytes = source_bytes(catalog.pill_readings) + source_bytes(
        catalog.controller_readings
    )
    join_keys = [CONTROLLER_ID, "hour"]
    readings = get_batch_readings(catalog, PILL).select(
        "batch_id", "start_date", CONTROLLER_ID, hour, "temperature_c"
    )
    valid_readings = readings.filter(
        isnotnull(CONTROLLER_ID) & isnotnull("temperature_c")
    )
    # Repartition by the join key so that the aggregation and the join share one shuffle.
    beer_hourly = (
        repartition_by_size(valid_readings, *join_keys, size=input_bytes)
        .groupBy("batch_id", "start_date", *join_keys)
        .agg(avg("temperature_c").alias("pill_temp_c"))
    )
    window = Window.partitionBy(CONTROLLER_ID).orderBy("hour")
    rolling_deltas = [
        avg(chamber_c).over(window.rangeBetween(-lookback, 0)) - chamber_c
        for lookback in HISTORY_HOURS
    ]
    chamber_hourly = (
        catalog.controller_readings.dropna(subset=["device_id", "temperature_c"])
        .groupBy(col("device_id").alias(CONTROLLER_ID), hour)
        .agg(
            avg("temperature_c").alias("controller_temp_c"),
            avg("target_temperature_c").alias("target_c"),
        )
    )
    chamber_history = repartition_by_size(chamber_hourly, CONTROLLER_ID).withColumn(
        "history", array(*rolling_deltas)
    )
    age = hours_between("start_date", "hour_start")
    # Mask lookbacks that extend before the batch start; that chamber history is irrelevant to it.
    history_features = (
        when(age >= lookback, col("history")[i])
        for i, lookback in enumerate(HISTORY_HOURS)
    )
    features = [
        *history_features,
        col("target_c") - chamber_c,
        *piecewise_linear_basis(age, AGE_KNOTS_HOURS),
    ]
    return (
        beer_hourly.join(
            repartition_by_size(chamber_history, *join_keys, size=input_bytes).hint(
                "merge"
            ),
            join_keys,
        )
        .withColumn("hour_start", timestamp_micros(col("hour") * HOUR))
        .select(
            "batch_id",
            "hour_start",
            "pill_temp_c",
            chamber_c,
            assemble_features(features).alias("features"),
        )
    )
