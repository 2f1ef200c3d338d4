"""Hand-computed test cases for the stable and fallback temperature gaps and downstream jobs."""

import pytest

from cellarscope.plans.analysis.advice import (
    target_offers,
    target_recommendations,
    temperature_eta,
)
from cellarscope.plans.analysis.backtest import backtest_series, backtest_snapshot
from cellarscope.plans.chat.status import status_answers
from cellarscope.plans.features.gaps import (
    estimated_beer_temp,
    fallback_gap,
    stable_gap,
)
from tests.comparing import collect_by_key, rows_of
from tests.tables import (
    NOW,
    ago,
    make_batch,
    make_controller_reading,
    make_device,
    order,
    make_pill_reading,
    make_model_reply,
)


def make_recommendation_reply(
    target_temp_c: float, next_phase: str = "cold_crash"
) -> dict:
    payload = {
        "phase": "fg_stable",
        "approaching_transition": True,
        "next_phase": next_phase,
    }
    return make_model_reply(
        1, NOW, payload | {"recommended_pill_temp_c": target_temp_c}
    )


def test_only_non_strict_stable_gap_includes_readings_after_cutoff(spark, cellar):
    catalog = cellar(
        batches=[make_batch(1, ago(24))],
        pill_readings=[
            make_pill_reading(ago(12, 1), 99.0),
            make_pill_reading(ago(12), 20.0),
            make_pill_reading(ago(5), None),
            make_pill_reading(NOW, 22.0),
        ],
        temp_controller_readings=[
            make_controller_reading(ago(12, 10)),
            make_controller_reading(ago(5)),
            make_controller_reading(ago(0, -10)),
        ],
    )
    latest_row = collect_by_key(stable_gap(spark, catalog), "cutoff")[NOW]
    assert (latest_row["stable_gap_points"], latest_row["stable_gap_c"]) == (3, 3.0)
    assert (latest_row["strict_gap_points"], latest_row["strict_gap_c"]) == (2, 2.0)

    unsettled_row = collect_by_key(
        stable_gap(spark, cellar(control_log=[order(ago(1.9))])), "cutoff"
    )[NOW]
    assert (unsettled_row["stable_gap_points"], unsettled_row["stable_gap_c"]) == (
        0,
        None,
    )


def test_snapshot_joins_all_controller_readings_within_tolerance(spark, cellar):
    # One case per controller: reading ages in minutes -> (expected pair count, expected mean gap).
    cases = {
        (11, -11): (0, None),
        (10, -10): (2, 2.0),
        (21, 10, -11): (1, 12.0),
        (10, 0): (2, 7.0),
        (-1, -4, -10, -11): (3, -3.0),
        (3, 3): (2, 5.0),
    }
    catalog = cellar(
        batches=[
            make_batch(batch_id, ago(24), controller=f"c{batch_id}")
            for batch_id in range(len(cases))
        ],
        pill_readings=[make_pill_reading(NOW, 20.0)],
        temp_controller_readings=[
            make_controller_reading(
                ago(0, minute), 18.0 - minute, None, device_id=f"c{batch_id}"
            )
            for batch_id, minutes in enumerate(cases)
            for minute in minutes
        ],
    )
    snapshots = collect_by_key(backtest_snapshot(spark, catalog), "batch_id", "cutoff")
    latest_rows = (snapshots[batch_id, NOW] for batch_id in range(len(cases)))
    assert [(row["stable_gap_points"], row["stable_gap_c"]) for row in latest_rows] == [
        *cases.values()
    ]


def test_fallback_gap_rematches_stale_pill_readings_to_new_controller_reading(
    spark, cellar
):
    catalog = cellar(
        batches=[make_batch(1, ago(48))],
        pill_readings=[make_pill_reading(ago(hours)) for hours in (40, 39, 26, 25, 24)],
        temp_controller_readings=[
            make_controller_reading(ago(40), 19.0),
            make_controller_reading(ago(23), 17.0, 18.04),
            make_controller_reading(NOW, 10.0),
        ],
    )
    gaps_df = fallback_gap(spark, catalog).orderBy("cutoff")
    gap_stats = gaps_df.select("fallback_gap_points", "fallback_gap_c").collect()
    assert gap_stats == [(0, None), (4, 1.0), (4, 2.5)]
    estimates = rows_of(estimated_beer_temp(spark, catalog).orderBy("cutoff"))
    assert [(row["source"], row["beer_temp_c"]) for row in estimates] == [
        ("no_pill", None),
        ("measured", 20.0),
        ("estimated", 12.5),
    ]


def test_backtest_supports_start_override(spark, cellar):
    catalog = cellar(
        batches=[make_batch(1, ago(10))],
        pill_readings=[make_pill_reading(ago(30))],
        control_log=[order(ago(100))],
    )
    snapshots = rows_of(
        backtest_snapshot(spark, catalog, NOW, start_override=ago(8 * 24)).orderBy(
            "cutoff"
        )
    )
    assert [row["day_label"] for row in snapshots[:3]] == [
        "30/03/2025",
        "31/03/2025",
        "01/04/2025",
    ]
    assert [row["control_points"] for row in snapshots] == [0] * 4 + [1] * 5
    assert [row["pill_stale_hours"] for row in snapshots[6:]] == pytest.approx(
        [None, 6, 30]
    )
    assert rows_of(catalog.batches)[0]["start_date"] == ago(10)


def test_constant_gap_has_zero_stddev_regardless_of_window_bounds(spark, cellar):
    catalog = cellar(
        batches=[make_batch(batch_id, ago(48 + 5 * batch_id)) for batch_id in range(5)],
        pill_readings=[make_pill_reading(ago(hour), 20.1) for hour in range(80)],
        temp_controller_readings=[
            make_controller_reading(ago(hour, 10), 2.3) for hour in range(80)
        ],
    )
    for row in rows_of(fallback_gap(spark, catalog)):
        assert row["fallback_gap_c"] == pytest.approx(17.8)
        assert row["fallback_gap_sd"] < 1e-12
