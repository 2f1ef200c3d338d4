"""Shared training utilities: the train/test split, feature assembly and ridge regression."""

import sys
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    transform,
    when,
)

# Hold out whole batches, since rows within a batch are too correlated for a row-level split.
HOLD_OUT_EVERY = 5

# Features are log-scaled beyond this magnitude, so that an outlier cannot cause overflow during
# fitting. The transform is monotonic, and no value reaches ``MISSING_VALUE_SENTINEL``.
LINEAR_SCALE_LIMIT = 1e6
MISSING_VALUE_SENTINEL = -2 * LINEAR_SCALE_LIMIT


def is_held_out() -> Column:
    """Return whether the row's batch is excluded from training. Held-out rows are still scored."""
    return col("batch_id") % HOLD_OUT_EVERY == 0


def assemble_features(features: Iterable[Column], missing: float = 0.0) -> Column:
    """Build an array of doubles, log-scaling extreme values and filling nulls with ``missing``."""

    def scale_and_impute(value: Column) -> Column:
        excess = least(F.abs(value), lit(sys.float_info.max)) - LINEAR_SCALE_LIMIT
        log_scaled = when(value < 0, -1).otherwise(1) * (
            LINEAR_SCALE_LIMIT + log1p(excess)
        )
        return coalesce(
            when(F.abs(value) > LINEAR_SCALE_LIMIT, log_scaled), value, lit(missing)
        )

    return transform(
        array(*(feature.cast("double") for feature in features)), scale_and_impute
    )


def piecewise_linear_basis(value: Column, knots: Sequence[float]) -> list[Column]:
    """Return one hat function per interior knot, so that a linear model can fit a linear spline."""
    return [
        greatest(
            least((value - left) / (peak - left), (right - value) / (right - peak)),
            lit(0.0),
        )
        for left, peak, right in zip(knots, knots[1:], knots[2:], strict=False)
    ]


def fit_linear(
    examples: DataFrame,
    label: Column,
    ridge_penalty: float,
    weight: Column | None = None,
) -> Column:
    """Fit a ridge regression on the ``features`` array and return the prediction as a column.

    The normal equations take one pass over the data. With no examples the prediction is 0.
    """
    training = examples.select(
        array_to_vector("features").alias("features"),
        label.alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(
        regParam=ridge_penalty, solver="normal", weightCol="weight"
    ).fit(training)
    coefficients = model.coefficients.toArray().tolist()
    terms = (
        col("features")[i] * coefficient for i, coefficient in enumerate(coefficients)
    )
    return sum(terms, lit(model.intercept))
