"""Boundary-value tests for each job, using minimal inputs and hand-computed expected results.

``NOW`` is a scheduled run at noon local (cellar) time. The previous runs were 4, 16, 20 and 24
hours ago, and local midnight was 12 hours ago.
"""

import json
from datetime import date, timedelta

import pytest

from cellarscope.jobs import JOBS
from tests.comparing import assert_same_rows, rows_of
from tests.conftest import run_concurrently
from tests.tables import (
    NOW,
    ago,
    make_batch,
    make_controller_reading,
    make_device,
    order,
    make_pill_reading,
    make_model_reply,
    make_api_response,
    write_tables,
)

TICK = timedelta(microseconds=1)
CASES: dict[str, tuple[dict, list[str], list[tuple]]] = {}


def register_case(
    job: str, columns: str, expected: list[tuple], **tables: list[dict]
) -> None:
    CASES[job] = (tables, columns.split(), expected)


def make_phase_log(*entries: tuple[float, str | None], batch_id: int = 1) -> list[dict]:
    return [
        {"batch_id": batch_id, "checked_at": ago(hours_ago), "detected_phase": phase}
        for hours_ago, phase in entries
    ]


def make_recipe(
    recipe_id: str = "r", name: str = "Ale", plan: dict | None = None, **overrides
) -> dict:
    return {
        "recipe_id": recipe_id,
        "name": name,
        "raw_data": json.dumps(plan),
        **overrides,
    }


def make_telemetry_item(hours_ago: float, **overrides) -> dict:
    return {"createdOn": ago(hours_ago).isoformat(), **overrides}


def make_transition_warning(
    phase: str, next_phase: str, target_temp_c: float | None = None
) -> dict:
    payload = {"phase": phase, "approaching_transition": True, "next_phase": next_phase}
    return payload | {"recommended_pill_temp_c": target_temp_c}


register_case(
    "attenuation_abv",
    "batch_id og attenuation_percent abv_percent og_reliable",
    [
        (1, None, None, None, False),
        (1, 1.05, 0.0, 0.0, True),
        (1, 1.05, 80.0, 5.25, True),
        (2, 1.0, None, 0.0, True),
    ],
    batches=[make_batch(1, ago(48)), make_batch(2, NOW, "water")],
    pill_readings=[
        make_pill_reading(ago(48) - TICK, gravity=1.09),
        make_pill_reading(ago(24)),
        make_pill_reading(NOW, gravity=1.01),
        make_pill_reading(NOW, gravity=1.0, device_id="water"),
    ],
)
register_case(
    "latest_readings_as_of",
    "gravity_sg pill_stale_hours battery_percent controller_stale_hours temp_difference_c",
    [(None, 0.0, 40.0, 1.5, 3.0)],
    batches=[make_batch(1, ago(1))],
    pill_readings=[
        make_pill_reading(ago(9), battery_percent=40.0),
        make_pill_reading(NOW, 21.0, None),
        make_pill_reading(NOW + TICK),
    ],
    temp_controller_readings=[make_controller_reading(ago(1.5))],
)
register_case(
    "phase_rules",
    "cutoff phase stuck",
    [
        (ago(120), "lag", False),
        (ago(96), "high_krausen", False),
        (ago(72), "fg_stable", True),
        (ago(48), "slowing_ferment", False),
        (ago(24), "diacetyl_rest", False),
        (NOW, "cold_crash", False),
    ],
    batches=[make_batch(1, ago(120))],
    pill_readings=[
        make_pill_reading(ago(120), 4.0, 1.05),
        make_pill_reading(ago(96), 18.0, 1.03),
        make_pill_reading(ago(74), 18.0, 1.03),
        make_pill_reading(ago(48), 19.5, 1.01),
        make_pill_reading(ago(24), 20.0, 1.01),
        make_pill_reading(NOW, 4.0, 1.01),
    ],
)
register_case(
    "phase_gate_audit",
    "log_id pill_temp_c baseline_c finding",
    [
        (1, None, None, "not_stable_before"),
        (3, 24.0, 20.0, "confirmed"),
        (4, None, 20.0, "no_fresh_reading"),
        (5, 4.5, 20.0, "temperature_not_reached"),
    ],
    batches=[make_batch(1, ago(99))],
    phase_log=make_phase_log(
        (40, "cold_crash"),
        (30, "fg_stable"),
        (20, "diacetyl_rest"),
        (10, "cold_crash"),
        (0, "cold_crash"),
    ),
    pill_readings=[
        make_pill_reading(ago(32)),
        make_pill_reading(ago(20), 24.0),
        make_pill_reading(ago(12) - TICK, 2.0),
        make_pill_reading(NOW, 4.5),
    ],
)
register_case(
    "ready_to_package",
    "batch_id cold_hours required_hours ready_at",
    [(1, 47.0, 48, None), (2, 30.0, 24, ago(6))],
    recipes=[make_recipe(style_name="Dark LAGER")],
    batches=[make_batch(1, ago(99), recipe_id="r"), make_batch(2, ago(99))],
    phase_log=make_phase_log(
        (70, "cold_crash"), (60, "lag"), (47, "cold_crash"), (0, "cold_crash")
    )
    + make_phase_log(
        (30, "cold_crash"), (9, None), (6, "cold_crash"), (0, "cold_crash"), batch_id=2
    ),
)
ALTERNATING_PHASE_LOG = make_phase_log(
    (30, "lag"), (24, "high_krausen"), (24, "lag"), (12, "lag"), (10, "LAG")
)
register_case(
    "phase_intervals",
    "seq checks hours timeline_line",
    [
        (1, 1, 6.0, "• lag: 06/04/2025 - 06/04/2025"),
        (2, 1, 0.0, "• high_krausen: 06/04/2025 - 06/04/2025"),
        (3, 2, 14.0, "• lag: 06/04/2025 - 07/04/2025"),
        (4, 1, 0.0, "• LAG: 07/04/2025 - 07/04/2025"),
    ],
    phase_log=ALTERNATING_PHASE_LOG,
)
register_case(
    "phase_changes",
    "log_id direction",
    [(2, "skip"), (3, "back"), (5, "unknown"), (6, "next")],
    phase_log=ALTERNATING_PHASE_LOG + make_phase_log((0, "active_ferment"), batch_id=2),
)
register_case(
    "phase_durations_by_style",
    "style phase batch_count median_hours max_hours",
    [("unknown", "lag", 2, 12.5, 20.0), ("unknown", "high_krausen", 1, 0.0, 0.0)],
    recipes=[make_recipe(style_name=" ")],
    batches=[make_batch(1, NOW, recipe_id="r"), make_batch(2, NOW)],
    phase_log=ALTERNATING_PHASE_LOG
    + make_phase_log((5, "lag"), (0, "lag"), batch_id=2),
)
HOPPED_RECIPE = make_recipe(
    plan={
        "fermentation": {"steps": [{"stepTemp": "18.5"}, {"stepTemp": "1e1"}]},
        "hops": [
            {"name": "Saaz", "use": "DRY", "time": "2", "amount": 30},
            {"name": "Late", "use": "dry hop", "time": "soon"},
            {"name": "Citra", "use": "Dry Hop", "time": 2, "amount": None},
            {"name": "Magnum", "use": "Boil", "time": 2},
            {"name": "null", "use": "dry", "time": 10},
        ],
    },
    yeast_name=" ÉLAN",
)
YEASTS = [
    {"yeast_id": "a", "name": "élan ", "min_temp_c": 15.0, "max_temp_c": 20.0},
    {"yeast_id": "b", "name": "Élan"},
]
register_case(
    "yeast_range_excursions",
    "from_at side readings worst_c",
    [
        (ago(9), "above", 2, 3.0),
        (ago(5) + TICK, "above", 1, 1.0),
        (ago(3), "below", 1, 0.5),
    ],
    recipes=[HOPPED_RECIPE],
    yeasts=YEASTS,
    batches=[make_batch(1, ago(9), recipe_id="r")],
    pill_readings=[
        make_pill_reading(ago(9), 21.0),
        make_pill_reading(ago(7), 23.0),
        make_pill_reading(ago(5) + TICK, 21.0),
        make_pill_reading(ago(4), 20.0),
        make_pill_reading(ago(3), 14.5),
    ],
)
register_case(
    "batch_outcomes",
    "batch_id fg days attenuation_percent outcome",
    [(1, 1.25, 2.0, 75.0, "normal"), (2, 1.5, 1.25, 0.0, "unknown")],
    batches=[
        make_batch(1, ago(96), status="done"),
        make_batch(2, ago(30), status="done"),
    ],
    pill_readings=[
        make_pill_reading(ago(h), gravity=sg)
        for h, sg in ((72, 2.0), (48, 1.25), (0, 1.5))
    ],
)
register_case(
    "target_step_response",
    "log_id step_c start_temp_c half_hours most_hours",
    [(1, -8.0, 20.0, 1.0, 72.0), (2, 2.5, None, None, None)],
    batches=[make_batch(1, ago(80))],
    control_log=[
        order(ago(80), "18", "10"),
        order(ago(40), "1.6", "4.1"),
        order(NOW, new="20.4"),
    ],
    pill_readings=[
        make_pill_reading(ago(82)),
        make_pill_reading(ago(79.5), 30.0),
        make_pill_reading(ago(79), 16.0),
        make_pill_reading(ago(8), 14.0),
    ],
)
register_case(
    "control_history",
    "cutoff changes",
    [(ago(24), 1), (NOW, 3)],
    batches=[make_batch(1, ago(24))],
    control_log=[
        *map(order, (ago(24) - TICK, ago(24), NOW, NOW, None)),
        order(NOW, action="x"),
    ],
)
register_case(
    "control_log_reconciliation",
    "log_id outcome delay_minutes",
    [(1, "confirmed", 120.0), (2, "no_readings", None), (3, "not_applied", None)]
    + [(4, "unusable", None)],
    control_log=[
        order(ago(2), new="18.1"),
        order(ago(2) - TICK, new="18.1"),
        order(NOW, new="18.04"),
        order(NOW, new="18C"),
    ],
    temp_controller_readings=[make_controller_reading(NOW, target=18.05)],
)
TARGET_TEMP_READINGS = [
    make_controller_reading(ago(20), 18.005, 18.0),
    make_controller_reading(ago(19), -0.001, None),
    make_controller_reading(ago(18), 18.1, 18.0),
    make_controller_reading(ago(17.5), 18.1, 18.001),
    make_controller_reading(NOW, 18.1, 18.001),
]
register_case(
    "target_changes",
    "old_target_c new_target_c held_hours readings",
    [(None, 18.0, 2.5, 2), (18.0, 18.001, None, 2)],
    temp_controller_readings=TARGET_TEMP_READINGS,
)
SLOW_DRIFT_READINGS = [
    make_pill_reading(ago(hours), temp)
    for hours, temp in ((12, 20.0), (11, 20.125), (10, 20.25), (7, 20.25), (6.5, 20.25))
] + [
    make_pill_reading(ago(6), 20.25),
    make_pill_reading(NOW, 20.25),
    make_pill_reading(NOW + TICK, None),
]
register_case(
    "stream_decimation",
    "time_utc",
    [(ago(12),), (ago(10),), (ago(7),), (ago(6),)],
    pill_readings=SLOW_DRIFT_READINGS[:6],
)
MIDNIGHT_READINGS = [
    make_pill_reading(ago(16), 10.0, battery_percent=9.0),
    make_pill_reading(ago(12) - TICK, 20.0, None),
    make_pill_reading(ago(12), None, 1.04),
    make_pill_reading(ago(4), 23.0, 1.03),
    make_pill_reading(NOW, device_id=None),
]
register_case(
    "stream_slot_features",
    "run_at readings mean_temp_c first_gravity_sg last_gravity_sg",
    [(ago(16), 1, 10.0, 1.05, 1.05), (ago(4), 3, 21.5, 1.04, 1.03)],
    pill_readings=MIDNIGHT_READINGS,
)
register_case(
    "stream_latest_device_state",
    "last_at temperature_c battery_percent readings",
    [(ago(12), None, 9.0, 3)],
    pill_readings=MIDNIGHT_READINGS[:3],
)
register_case(
    "run_slot_coverage",
    "run_at readings",
    [(ago(16), 1), (ago(4), 0), (NOW, 1)],
    temp_controller_readings=[
        make_controller_reading(ago(16)),
        make_controller_reading(ago(4) + TICK),
    ],
)
CONCURRENT_BATCH_TABLES = {
    "batches": [make_batch(1, ago(2)), make_batch(2, NOW, controller=None)],
    "pill_readings": [
        make_pill_reading(ago(2)),
        make_pill_reading(ago(1)),
        make_pill_reading(NOW),
    ],
    "temp_controller_readings": [
        make_controller_reading(ago(2, 10), 17.0, 17.95),
        make_controller_reading(ago(1, 50), None),
        make_controller_reading(ago(0, 50) + TICK, 19.0, 18.04),
    ],
}
register_case(
    "nearest_controller_reading",
    "pill_time offset_seconds gap_c",
    [(ago(2), -600.0, 3.0), (ago(1), 600.000001, 1.0)],
    **CONCURRENT_BATCH_TABLES,
)
register_case(
    "band_join_pairs",
    "pill_time gap_c",
    [(ago(2), 3.0), (ago(2), None)],
    **CONCURRENT_BATCH_TABLES,
)
register_case(
    "stream_hourly_gap",
    "hour_start pairs mean_gap_c",
    [(ago(2), 2, 3.0)],
    **CONCURRENT_BATCH_TABLES,
)
register_case(
    "gap_by_target",
    "target_c mean_gap_c sd_gap_c",
    [(18.0, 2.0, 2**0.5)],
    **CONCURRENT_BATCH_TABLES,
)
STEADY_STATE_TABLES = {
    "batches": [make_batch(1, ago(24))],
    "pill_readings": [
        *(make_pill_reading(ago(hours)) for hours in (27, 26, 25, 24)),
        make_pill_reading(ago(2), 23.0),
    ],
    "temp_controller_readings": [
        make_controller_reading(ago(500)),
        make_controller_reading(ago(2), 20.5),
    ],
    "control_log": [order(ago(4))],
}
register_case(
    "estimate_error_backtest", "cases max_error_c", [(1, 0.5)], **STEADY_STATE_TABLES
)
register_case(
    "backtest_snapshot",
    "pill_points control_points stable_gap_c fallback_gap_c fallback_gap_points",
    [(4, 0, None, 2.0, 3), (5, 1, 2.5, -0.5, 3)],
    **STEADY_STATE_TABLES,
)
register_case(
    "backtest_series",
    "sensor day points new_points previous_at",
    [("pill", 0, 4, 4, None), ("pill", 1, 5, 1, ago(24))]
    + [("controller", 0, 1, 1, None), ("controller", 1, 2, 1, ago(500))],
    **STEADY_STATE_TABLES,
)
register_case(
    "sensor_spikes",
    "time_utc measure spike_value",
    [(ago(7), "temperature", 22.0)],
    pill_readings=[
        make_pill_reading(ago(10)),
        make_pill_reading(ago(7), 22.0),
        make_pill_reading(ago(5), None),
        make_pill_reading(ago(4)),
    ]
    + [make_pill_reading(ago(1) + TICK, 30.0), make_pill_reading(NOW)],
)
LATE_ARRIVING_READINGS = [
    make_pill_reading(ago(9), gravity=1.05, fetched_at=ago(4)),
    make_pill_reading(ago(3), gravity=1.04, fetched_at=NOW),
    make_pill_reading(ago(20), gravity=1.06, fetched_at=NOW + TICK),
    make_pill_reading(NOW, gravity=1.03),
]
register_case(
    "visibility_gap",
    "fetched_at gap_hours late_rows",
    [(ago(4), None, 0), (NOW, 6.0, 0), (NOW + TICK, 0.0, 1)],
    pill_readings=LATE_ARRIVING_READINGS,
)
register_case(
    "late_data_replay",
    "replay_points known_points replay_gravity_sg known_gravity_sg hindsight_hours",
    [(0, 0, None, None, None), (4, 2, 1.03, 1.04, 3.0)],
    batches=[make_batch(1, ago(24))],
    pill_readings=LATE_ARRIVING_READINGS,
)
register_case(
    "battery_life_forecast",
    "batch_id points drain_per_day days_left",
    [(1, 3, 5.0, 16.0), (2, 2, None, None)],
    batches=[make_batch(1, ago(48)), make_batch(2, ago(47))],
    pill_readings=[
        make_pill_reading(ago(24 * n), battery_percent=b)
        for n, b in enumerate((80.0, 89.0, 90.0))
    ],
)
register_case(
    "controller_tracking_error",
    "points kept_points bias_c spread_c rounds",
    [(12, 11, 0.5, 0.0, 1)],
    temp_controller_readings=[
        make_controller_reading(ago(n), 18.5 if n else 40.0) for n in range(12)
    ],
)
DUPLICATE_NAME_DEVICES = [
    make_device("p", "Bob ", pairedDeviceId="c"),
    make_device("q", " Bob", pairedDeviceId="p"),
    make_device("r", "bob", pairedDeviceId=""),
    make_device("s", "Eve", pairedDeviceId="C"),
    make_device("c", "Bob ", "temp_controller"),
]
register_case(
    "device_pairing",
    "device_id pairing controller_name namesakes",
    [("p", "paired", "Bob", 1), ("q", "wrong_type", None, 1)]
    + [("r", "unpaired", None, 0), ("s", "unknown_device", None, 0)],
    devices=DUPLICATE_NAME_DEVICES,
)
FAILURE_EVENT = {
    "event_id": 1,
    "failed_at": ago(12),
    "workflow": {"name": ""},
    "execution": {
        "last_node_executed": "n",
        "url": "",
        "error": {"node": {"name": ""}},
    },
}
register_case(
    "error_alerts",
    "content",
    [
        (
            'Failed: workflow "unknown workflow"\nnode: n\nerror: no details\nexecution: - (-)',
        )
    ],
    error_events=[FAILURE_EVENT, FAILURE_EVENT],
)
register_case(
    "stream_failure_counts",
    "local_day node_name failures",
    [(date(2025, 4, 7), "n", 1), (date(2025, 4, 6), "-", 1)],
    error_events=[
        FAILURE_EVENT,
        FAILURE_EVENT,
        {"event_id": 2, "failed_at": ago(12) - TICK},
    ],
)
register_case(
    "sync_devices",
    "device_id device_name device_type change",
    [("p", "Moved ", "temp_controller", "updated"), ("q", " Bob", "pill", "kept")],
    devices=DUPLICATE_NAME_DEVICES[:2],
    api_responses=[
        make_api_response(
            "controllers", [{"id": "p", "name": "Moved "}, {"id": "p", "name": 7}]
        ),
        make_api_response("hydrometers", {"id": "p", "name": "Older"}, ago(1)),
    ],
)
register_case(
    "sync_yeasts",
    "name laboratory product_id min_temp_c max_temp_c best_for change",
    [("null", None, None, 12.5, None, "a，b", "inserted")],
    api_responses=[
        make_api_response(
            "yeasts",
            {"_id": "y", "name": "null", "laboratory": "null", "productId": 5}
            | {"minTemp": "12.5", "maxTemp": "hot", "bestFor": "a,b"},
        )
    ],
)
REFETCH_TABLES = {
    "batches": [make_batch(1, ago(9), pill=None)],
    "temp_controller_readings": [make_controller_reading(ago(2))],
    "api_responses": [
        make_api_response(
            "controller_telemetry",
            [
                make_telemetry_item(3),
                make_telemetry_item(2),
                make_telemetry_item(0, targetTemperature="4"),
                {},
            ],
        ),
        make_api_response(
            "controller_telemetry", {"createdOn": "2025-04-07T12:00:00+07:00"}
        ),
        make_api_response("controller_telemetry", "<html>"),
    ],
}
register_case(
    "ingest_controller_telemetry",
    "time_utc target_temperature_c",
    [(ago(3), None), (NOW, 4.0)],
    **REFETCH_TABLES,
)
register_case(
    "stream_telemetry_ingest",
    "time_utc target_temperature_c",
    [(ago(3), None), (ago(2), None), (NOW, 4.0)],
    **REFETCH_TABLES,
)
register_case(
    "incremental_fetch_plan",
    "fetch_after offered newer missed",
    [(ago(2), 3, 1, 1)],
    **REFETCH_TABLES,
)
register_case(
    "refetch_audit",
    "responses bad_bodies items rejected already_stored repeated fresh",
    [(3, 1, 5, 1, 1, 1, 2)],
    **REFETCH_TABLES,
)
register_case(
    "payload_schema_drift",
    "field absent_count null_count number_count numeric_text_count text_count other_count",
    [("createdOn", 6, 0, 0, 0, 0, 0), ("x", 0, 2, 1, 1, 1, 1)],
    api_responses=[
        make_api_response(
            "pill_telemetry",
            [{"x": x} for x in (None, "undefined", 1, "-1.0", "1e3", True)],
        )
    ],
)
ADVICE_TABLES = {
    "batches": [make_batch(1, ago(99)), make_batch(2, ago(-80), controller=None)],
    "pill_readings": [
        make_pill_reading(ago(6), 23.0),
        make_pill_reading(NOW),
        make_pill_reading(ago(-30), 22.5),
        make_pill_reading(ago(-80), 0.0),
    ],
    "temp_controller_readings": [make_controller_reading(NOW)],
    "control_log": [
        order(ago(-1), new="hot"),
        order(ago(-2), new="20"),
        order(ago(-2), new="9"),
    ],
    "model_replies": [
        make_model_reply(
            1, NOW, make_transition_warning("fg_stable", "diacetyl_rest", 22.5)
        ),
        make_model_reply(
            1, NOW, make_transition_warning("fg_stable", "diacetyl_rest", 22.4)
        ),
        make_model_reply(
            1, NOW, make_transition_warning("fg_stable", "cold_crash", 2), "status"
        ),
    ],
}
register_case(
    "target_recommendations",
    "reply_id stable_gap_c outcome recommended_target_c",
    [
        (1, 2.0, "recommended", 20.5),
        (2, 2.0, "too_close", None),
        (3, 2.0, "recommended", 0.0),
    ],
    **ADVICE_TABLES,
)
register_case(
    "temperature_eta",
    "reply_id rate_c_per_hour eta_at",
    [(1, -0.5, None), (2, -0.5, None), (3, -0.5, ago(-36))],
    **ADVICE_TABLES,
)
register_case(
    "target_offers", "custom_id", [("settemp|1|20.5|diacetyl_rest",)], **ADVICE_TABLES
)
register_case(
    "advice_follow_up",
    "reply_id eta_hours ordered_at ordered_c reached_hours",
    [(1, None, ago(-2), 20.0, 30.0), (3, 36.0, ago(-2), 20.0, None)],
    **ADVICE_TABLES,
)
TRANSITION_WARNING_TABLES = {
    "batches": [make_batch(1, ago(99))],
    "model_replies": [
        make_model_reply(1, ago(24), make_transition_warning("lag", "active_ferment")),
        make_model_reply(1, ago(20), make_transition_warning("lag", "active_ferment")),
        make_model_reply(
            1, ago(16), make_transition_warning("active_ferment", "cold_crash")
        ),
        make_model_reply(
            1, ago(4), make_transition_warning("high_krausen", "high_krausen")
        ),
        # This retry is intentionally truncated.
        make_model_reply(1, ago(4), '{"phase": "fg_stable", "reas'),
    ],
}
register_case(
    "transition_warning_audit",
    "phase warnings lead_hours outcome",
    [("lag", 0, None, "initial"), ("active_ferment", 2, 8.0, "warned")]
    + [("cold_crash", 1, None, "not_entered"), ("high_krausen", 0, None, "unwarned")],
    **TRANSITION_WARNING_TABLES,
)
register_case(
    "stream_phase_alerts",
    "analysis_time kind to_phase",
    [
        (ago(24), "prepare", "active_ferment"),
        (ago(16), "phase_change", "active_ferment"),
    ]
    + [(ago(16), "prepare", "cold_crash"), (ago(4), "phase_change", "high_krausen")],
    **TRANSITION_WARNING_TABLES,
)
register_case(
    "model_reply_audit",
    "local_day whole salvaged repeats_phase",
    [(date(2025, 4, 6), 3, 0, 0), (date(2025, 4, 7), 1, 1, 1)],
    **TRANSITION_WARNING_TABLES,
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("boundaries")

    def run_job(name: str) -> list[dict]:
        tables, columns, _ = CASES[name]
        return rows_of(
            JOBS[name](spark, write_tables(base_dir / name, **tables)).select(columns)
        )

    return run_concurrently(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    _, columns, expected = CASES[name]
    assert_same_rows(
        results[name].result(), [dict(zip(columns, row)) for row in expected]
    )
