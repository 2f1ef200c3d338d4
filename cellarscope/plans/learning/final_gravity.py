"""Predict a batch's final gravity from its first three days of readings and its recipe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, greatest, lit, when

from cellarscope.functions.clock import HOUR, micros_between
from cellarscope.operators.medians import exact_median
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import DONE, select_batch_readings
from cellarscope.plans.learning.training import (
    assemble_features,
    fit_linear,
    is_held_out,
)
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import PILL

EARLY_WINDOW = 72 * HOUR
EARLY_WINDOW_BUCKETS = 6

# Final gravity is the median over the closing window of a batch that ran for at least a week.
CLOSING = 12 * HOUR
MIN_DURATION = 168 * HOUR

# Fraction of the original extract that the baseline assumes is left after fermentation.
TYPICAL_REMAINDER = 0.25
GRAVITY_POINTS_SCALE = 1000

RIDGE_PENALTY = 0.02
REWEIGHTING_ITERATIONS = 2


def learned_final_gravity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the predicted and, where known, actual final gravity per batch with early readings.

    The model predicts the residual of a heuristic baseline. Iterative reweighting downweights
    outliers, so that a few stuck batches do not bias every prediction upwards.
    """
    catalog = Catalog.of(spark, source)
    examples = materialize(_build_examples(catalog))
    training = examples.filter(~is_held_out() & col("final_gravity").isNotNull())
    residual = (col("final_gravity") - col("rule_of_thumb")) * GRAVITY_POINTS_SCALE
    correction = fit_linear(training, residual, RIDGE_PENALTY)
    for _ in range(REWEIGHTING_ITERATIONS):
        weight = 1 / greatest(F.abs(residual - correction), lit(1.0))
        correction = fit_linear(training, residual, RIDGE_PENALTY, weight)
    return examples.select(
        "batch_id",
        is_held_out().alias("is_test"),
        "final_gravity",
        (col("rule_of_thumb") + correction / GRAVITY_POINTS_SCALE).alias(
            "predicted_gravity"
        ),
    )


def _build_examples(catalog: Catalog) -> DataFrame:
    gravity, age = col("gravity_sg"), col("age")
    readings = (
        select_batch_readings(
            catalog, PILL, "batch_id", "start_date", "time_utc", "gravity_sg"
        )
        .filter(gravity.isNotNull())
        .select(
            "batch_id", gravity, micros_between("start_date", "time_utc").alias("age")
        )
    )
    bucket_width = EARLY_WINDOW // EARLY_WINDOW_BUCKETS
    bucket_means = (
        avg(when(age.between(n * bucket_width, (n + 1) * bucket_width), gravity))
        for n in range(EARLY_WINDOW_BUCKETS)
    )
    curves = materialize(
        readings.groupBy("batch_id").agg(
            array(*bucket_means).alias("early"), F.max(age).alias("last_age")
        )
    )

    completed_batches = catalog.batches.filter(col("status") == DONE)
    eligible_curves = curves.filter(col("last_age") >= MIN_DURATION)
    # Materialize just these two columns so the lookup is small enough to broadcast to the readings.
    durations = eligible_curves.select("batch_id", "last_age")
    completed_durations = materialize(
        lookup_join(durations, completed_batches, "batch_id", "left_semi")
    )
    in_closing_window = age >= col("last_age") - CLOSING
    closing_readings = lookup_join(
        readings, completed_durations, "batch_id", "inner"
    ).filter(in_closing_window)
    final_gravities = exact_median(
        closing_readings,
        ["batch_id"],
        "gravity_sg",
        slice_width=1 / GRAVITY_POINTS_SCALE,
    )

    recipe_targets = lookup_join(catalog.batches, catalog.recipes, "recipe_id").select(
        "batch_id", "og", "fg"
    )
    early_gravities = [col("early")[n] for n in range(EARLY_WINDOW_BUCKETS)]
    initial_gravity = coalesce(*early_gravities)
    baseline = 1 + (initial_gravity - 1) * TYPICAL_REMAINDER
    filled_gravities = [
        coalesce(*early_gravities[n::-1], initial_gravity)
        for n in range(EARLY_WINDOW_BUCKETS)
    ]
    recipe_estimate = 1 + (initial_gravity - 1) * when(
        col("og") > 1, (col("fg") - 1) / (col("og") - 1)
    )
    features = [
        (value - baseline) * GRAVITY_POINTS_SCALE
        for value in (*filled_gravities, col("fg"), recipe_estimate)
    ]
    return (
        lookup_join(
            curves.filter(initial_gravity.isNotNull()), recipe_targets, "batch_id"
        )
        .join(final_gravities, "batch_id", "left")
        .select(
            "batch_id",
            col("median").alias("final_gravity"),
            baseline.alias("rule_of_thumb"),
            assemble_features(features).alias("features"),
        )
    )
