"""Fit a four-parameter logistic curve per batch: original and final gravity, rate and midpoint."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from cellarscope.functions.clock import HOUR, micros_between, floor_div
from cellarscope.operators.sizing import repartition_by_size
from cellarscope.plans.batches import get_batch_readings
from cellarscope.session import register_module_by_value
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.sensors import PILL

register_module_by_value(__name__)

MIN_HOURS = 48
GRAVITY_BOUNDS = (0.9, 1.2)
RATE_BOUNDS = (0.01, 1.0)
MIDPOINT_BOUNDS = (0.0, 400.0)
PARAMETERS = ("og", "fg", "rate", "midpoint_hours", "rmse")

# Number of rates and midpoints in the initial grid; each refinement searches around the best point.
COARSE_GRID = (7, 41)
NUM_REFINEMENTS = 14


def fermentation_curve_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit ``fg + (og - fg) / (1 + exp(rate * (hour - midpoint)))`` to each batch's gravity.

    Readings are first downsampled to hourly averages in Spark, so each fit gets one value per hour
    regardless of the pill's reporting frequency.
    """
    hour = floor_div(micros_between("start_date", "time_utc"), HOUR).alias("hour")
    readings = (
        get_batch_readings(Catalog.of(spark, source), PILL)
        .filter(col("gravity_sg").isNotNull())
        .select("batch_id", hour, "gravity_sg")
    )
    # Repartition first: most hours have only one or two readings, so map-side partial aggregation
    # would hold a whole file's rows in memory.
    hourly = (
        repartition_by_size(readings, "batch_id", "hour")
        .groupBy("batch_id", "hour")
        .agg(avg("gravity_sg").alias("gravity"))
        .withColumn("hour", col("hour").cast("double"))
    )
    # Fitting is CPU-heavy for its input size, so fix the partition count to prevent AQE coalescing.
    curves = (
        hourly.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_id"
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("hours_used"),
            sort_array(collect_list(struct("hour", "gravity"))).alias("curve"),
        )
        .filter(col("hours_used") >= MIN_HOURS)
    )
    fit_udf = arrow_udf(_fit_curves, ", ".join(f"{name} double" for name in PARAMETERS))
    fitted = curves.withColumn("fit", fit_udf("curve.hour", "curve.gravity"))
    return fitted.select("batch_id", "hours_used", "fit.*")


def fit_logistic(hours: np.ndarray, gravity: np.ndarray) -> tuple[float, ...]:
    """Return the ``PARAMETERS`` of the best-fitting logistic curve within the bounds.

    For a given rate and midpoint the curve is linear in og and fg, which are solved for directly.
    The rate and midpoint are found by a coarse-to-fine grid search.
    """
    bounds = np.array([np.log(RATE_BOUNDS), MIDPOINT_BOUNDS])
    axes = [
        np.linspace(low, high, size)
        for (low, high), size in zip(bounds, COARSE_GRID, strict=True)
    ]
    grid = np.reshape(np.meshgrid(*axes), (2, -1))
    step_size = np.array([[axis[1] - axis[0]] for axis in axes])
    offsets = np.reshape(np.meshgrid(*[[0, -0.5, 0.5, -1, 1]] * 2), (2, -1))
    for _ in range(NUM_REFINEMENTS):
        rate = np.clip(np.exp(grid[0]), *RATE_BOUNDS)
        midpoint = grid[1]
        sigmoid = 0.5 - 0.5 * np.tanh(0.5 * rate[:, None] * (hours - midpoint[:, None]))
        og, fg, loss = _solve_gravity_levels(sigmoid, gravity)
        best = loss.argmin()
        grid = np.clip(
            grid[:, [best]] + step_size * offsets, bounds[:, :1], bounds[:, 1:]
        )
        step_size *= 0.6
    residual = fg[best] + (og[best] - fg[best]) * sigmoid[best] - gravity
    return og[best], fg[best], rate[best], midpoint[best], np.sqrt(np.mean(residual**2))


def _solve_gravity_levels(
    sigmoid: np.ndarray, gravity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bounded least-squares og, fg and loss for each row of ``sigmoid``.

    The optimum is either the unconstrained solution or has one level clipped to the bound that
    solution violates. The loss is the sum of squared errors, up to an additive constant.
    """
    complement = 1 - sigmoid
    tiny = np.finfo(float).tiny
    ss, sc, cc = (
        np.einsum("ij,ij->i", a, b)
        for a, b in (
            (sigmoid, sigmoid),
            (sigmoid, complement),
            (complement, complement),
        )
    )
    mean = gravity.mean()
    low, high = np.subtract(GRAVITY_BOUNDS, mean)
    sg = sigmoid @ (gravity - mean)
    cg = complement @ (gravity - mean)

    def divide_and_clip(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        denominator = np.maximum(denominator, tiny)
        return np.clip(numerator, low * denominator, high * denominator) / denominator

    clipped_og = divide_and_clip(sg * cc - cg * sc, ss * cc - sc**2)
    clipped_fg = divide_and_clip(cg * ss - sg * sc, ss * cc - sc**2)
    og = np.stack([clipped_og, divide_and_clip(sg - clipped_fg * sc, ss)])
    fg = np.stack([divide_and_clip(cg - clipped_og * sc, cc), clipped_fg])
    loss = og**2 * ss + 2 * og * fg * sc + fg**2 * cc - 2 * (og * sg + fg * cg)
    best = loss.argmin(axis=0), np.arange(len(sigmoid))
    return (
        *(np.clip(level[best] + mean, *GRAVITY_BOUNDS) for level in (og, fg)),
        loss[best],
    )


def _fit_curves(hours: pa.Array, gravity: pa.Array) -> pa.Array:
    curves = zip(
        *(array.to_numpy(zero_copy_only=False) for array in (hours, gravity)),
        strict=True,
    )
    fits = np.reshape([fit_logistic(*curve) for curve in curves], (-1, len(PARAMETERS)))
    return pa.StructArray.from_arrays(list(map(pa.array, fits.T)), names=PARAMETERS)
