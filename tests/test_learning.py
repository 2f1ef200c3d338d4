"""Tests for curve fits and ML models: reference SQL parity, holdout quality and data leakage."""

import numpy as np
import pandas as pd
import pytest
from cellarscope.plans.learning import curve_fit
from cellarscope.plans.learning.beer_temperature import learned_beer_temperature
from cellarscope.plans.learning.clusters import gravity_curve_clusters
from cellarscope.plans.learning.final_gravity import learned_final_gravity
from cellarscope.plans.learning.phase_classifier import learned_phase_classifier
from tests.comparing import assert_same_rows, defined_rows, rows_of
from tests.tables import ago, make_batch, make_pill_reading


def validate_and_split_examples(
    result_df, prediction_col: str, reference_query: str, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Validate non-prediction columns against the reference query and return (train, test) rows."""
    assert_same_rows(
        rows_of(result_df.drop(prediction_col)), defined_rows(reference_query, data_dir)
    )
    examples = pd.DataFrame(rows_of(result_df))
    assert examples[prediction_col].notna().all()
    return examples[~examples.is_test].dropna(), examples[examples.is_test].dropna()


def logistic(hours, og, fg, rate, midpoint):
    return fg + (og - fg) / (1 + np.exp(np.minimum(rate * (hours - midpoint), 700)))


@pytest.mark.parametrize(
    "truth",
    [
        (1.06, 1.01, 0.1, 50),
        (1.05, 1.03, 0.02, 200),
        (1.09, 1.0, 0.7, 13),
        (1.0, 1.1, 0.05, 90),
    ],
)
def test_fit_logistic_recovers_known_parameters(truth):
    hours = np.delete(np.arange(300.0), slice(100, 130))
    gravity = logistic(hours, *truth) + np.random.default_rng(1).normal(
        0, 0.0001, len(hours)
    )
    *fitted_params, rmse = curve_fit.fit_logistic(hours, gravity)
    assert fitted_params == pytest.approx(truth, rel=0.03)
    assert rmse <= 1.02 * np.sqrt(np.mean((logistic(hours, *truth) - gravity) ** 2))


@pytest.mark.parametrize(
    "shapes", [[0] * 5, [0, 0, 0, 1], [0] * 20 + [1, 2, 3], [0, 1, 2] + [3] * 20]
)
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, cellar, shapes):
    readings = [
        make_pill_reading(
            ago(200 - 24 * day),
            gravity=1.06 - 0.002 * day * (shape + 1),
            device_id=str(batch_id),
        )
        for batch_id, shape in enumerate(shapes)
        for day in range(6)
    ]
    water_readings = [
        make_pill_reading(ago(200 - 24 * day), gravity=1.0, device_id="water")
        for day in range(6)
    ]
    unusable_readings = [
        *water_readings,
        make_pill_reading(ago(200), device_id="brief"),
    ]
    device_ids = [*map(str, range(len(shapes))), "water", "brief"]
    catalog = cellar(
        batches=[
            make_batch(batch_id, ago(200), device_id)
            for batch_id, device_id in enumerate(device_ids)
        ],
        pill_readings=readings + unusable_readings,
    )
    clusters_df = gravity_curve_clusters(spark, catalog).select("batch_id", "cluster")
    assert dict(clusters_df.collect()) == dict(enumerate(shapes))
