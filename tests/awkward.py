"""Synthetic input data that covers as many edge cases as possible.

Timestamps lie on a coarse grid, so readings often fall exactly on a cutoff or window boundary, or
midway between two others. The data is skewed: one pill has over a third of the readings. The
malformed payloads, replies and chat messages are invented for the tests.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from cellarscope.functions.brewing import PHASES
from tests import tables
from tests.tables import NOW, ago

DAYS = 8
PILLS = ["p0", "p1", "p2", "p3", "spare"]
CONTROLLERS = ["c0", "c1", "c2", "idle"]
PILL_NAMES = ["Bob ", "Bob", "ทุ่น", "Float 2", " Spare"]
CONTROLLER_NAMES = ["Fridge ", "Kühler", "Bob", "Idle"]
RECIPE_NAMES = [
    "Pale Ale",
    "PALE ALE ",
    "Früh 100%",
    "a_b",
    "Élan， Gold",
    "🍺 Stout",
    "ｚ wide",
]
NUMBERS = [
    18,
    1.5,
    -0.5,
    "12",
    "-3.25",
    "1e3",
    " 4",
    "null",
    "undefined",
    "",
    None,
    True,
    [1],
    2.5e-7,
]
TARGETS = [18.0, 18.04, 18.05, 18.25, 21.0, 2.0, -0.004, 0.0, -0.25, None]
LONG_TEXT = "🍺é\n" * 1300


def _random_timestamp(
    rng: random.Random, grid_minutes: int = 60, days: float = DAYS
) -> datetime:
    return ago(minutes=grid_minutes * rng.randint(-1, int(days * 1440 // grid_minutes)))


def _maybe_null(rng: random.Random, value, null_rate: float = 0.08):
    return None if rng.random() < null_rate else value


def _sample_fields(rng: random.Random, **fields) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _maybe_corrupt_json(rng: random.Random, payload) -> str | None:
    text = json.dumps(payload, ensure_ascii=False)
    corrupt_variants = [
        text[:-3],
        text + " x",
        text + text,
        text.replace('"', "'"),
        "",
        "<html>",
        "7",
        "null",
        None,
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.15 else text


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 5)


def _random_batch_id(rng: random.Random) -> int | None:
    return rng.choice([1] * 6 + [*range(2, 14), 999, None])


def _make_devices() -> list[dict]:
    paired_device_ids = ["c0", "p0", "", 7, "gone"]
    pills = [
        tables.make_device(*row[:2], pairedDeviceId=row[2])
        for row in zip(PILLS, PILL_NAMES, paired_device_ids, strict=True)
    ]
    controllers = [
        tables.make_device(*row, "temp_controller")
        for row in zip(CONTROLLERS, CONTROLLER_NAMES, strict=True)
    ]
    return [
        *pills,
        *controllers,
        {**tables.make_device("cut", "Cut"), "raw_data": '{"pairedDeviceId": "c0"'},
        tables.make_device("x", "X", "toaster"),
    ]


def _make_recipe_item(rng: random.Random) -> dict:
    def make_hop() -> dict | None:
        use = rng.choice(["Dry Hop", "DRY", "Boil", None])
        name = rng.choice(["Saaz", "Émile", "null", None])
        day = rng.choice([0, 1, 2, 2, "2", 2.5, -1, 1e30, "null", None])
        return _maybe_null(
            rng,
            _sample_fields(
                rng, use=use, name=name, time=day, amount=rng.choice(NUMBERS)
            ),
        )

    steps = [
        rng.choice([{"stepTemp": rng.choice(NUMBERS)}, {}, None])
        for _ in range(rng.randint(0, 3))
    ]
    return _sample_fields(
        rng,
        _id=rng.choice(["r0", "r1", "R1", "new", "null", 5, None]),
        name=rng.choice(["A, B", "null", "", 5]),
        style=rng.choice(
            [{"name": "Dark, Lager"}, {"name": "null"}, {"name": 1}, "flat", None]
        ),
        og=rng.choice(NUMBERS),
        fg=rng.choice(NUMBERS),
        yeasts=rng.choice(
            [[{"name": "One, Two"}, {"name": "Other"}], [], [None], None]
        ),
        fermentation=rng.choice(
            [{"steps": steps}, {"steps": steps}, {"steps": None}, None]
        ),
        hops=rng.choice([[make_hop() for _ in range(6)]] * 4 + [None, "many"]),
    )


def _make_recipes(rng: random.Random) -> list[dict]:
    names = RECIPE_NAMES + [
        f"A very long and winding pale ale no. {i}" for i in range(30)
    ]
    return [
        {
            "recipe_id": f"r{i}",
            "name": name,
            "style_name": rng.choice(["Pale LAGER", " pale lager ", "Ale", " ", None]),
            "og": _maybe_null(rng, 1.05),
            "fg": _maybe_null(rng, 1.01),
            "yeast_name": rng.choice(
                ["ale one", " ÉLAN ", "No Limits", "unknown", None]
            ),
            "last_synced_at": _maybe_null(rng, _random_timestamp(rng), 0.3),
            "raw_data": _maybe_corrupt_json(rng, _make_recipe_item(rng)),
        }
        for i, name in enumerate(names)
    ]


def _make_yeasts() -> list[dict]:
    yeast_specs = [
        ("Ale One", 17.0, 20.0),
        ("ALE ONE ", 10.0, 30.0),
        ("élan", None, 19.0),
        ("No Limits", None, None),
    ]
    return [
        {
            "yeast_id": f"y{i}",
            "name": name,
            "min_temp_c": min_temp,
            "max_temp_c": max_temp,
        }
        for i, (name, min_temp, max_temp) in enumerate(yeast_specs)
    ]


def _make_batches(rng: random.Random) -> list[dict]:
    start_dates = (
        [ago(24 * DAYS)] * 2
        + [ago(-30), NOW]
        + [_random_timestamp(rng, 360) for _ in range(9)]
    )
    device_pairs = [("p0", "c0"), ("p0", "c1")] + [
        (
            rng.choice([*PILLS, "p1", "p2", "ghost", None]),
            rng.choice([*CONTROLLERS, "c0", None]),
        )
        for _ in start_dates[2:]
    ]
    return [
        tables.make_batch(
            batch_id,
            start_date,
            *device_pair,
            status=rng.choice(["active", "active", "done", "done", None]),
            beer_name=rng.choice(["Beer", "", None]),
            target_fg=rng.choice([1.012, None]),
            current_phase=rng.choice([*PHASES[4:], None]),
            prep_alerted_for_phase=rng.choice([*PHASES[5:], None]),
            last_alert_at=rng.choice([start_date, None]),
            recipe_id=rng.choice([f"r{n}" for n in range(7)] + ["lost", None]),
        )
        for batch_id, (start_date, device_pair) in enumerate(
            zip(start_dates, device_pairs, strict=True), 1
        )
    ]


def _random_reading_times(
    rng: random.Random, interval_minutes: list[int], until_hours_ago: int
) -> list[datetime]:
    timestamps = [ago(24 * DAYS + 2)]
    while timestamps[-1] < ago(until_hours_ago):
        is_outage = rng.random() < 0.03
        timestamps.append(
            timestamps[-1]
            + timedelta(
                minutes=rng.choice(
                    [120, 180, 360, 370, 900] if is_outage else interval_minutes
                )
            )
        )
    return timestamps


def _random_ingestion_time(rng: random.Random, event_time: datetime) -> datetime | None:
    delay = timedelta(hours=rng.choice([12] * 8 + [0, 60]))
    return _maybe_null(
        rng, event_time.replace(hour=event_time.hour // 12 * 12, minute=0) + delay
    )


def _make_pill_readings(rng: random.Random) -> list[dict]:
    reporting_schedules = [
        ("p0", [5, 10], -2),
        ("p1", [20, 60], 70),
        ("p2", [60], 6),
        ("p3", [30, 120], 1),
        (None, [600], 0),
    ]
    rows = []
    for device_id, interval_minutes, until_hours_ago in reporting_schedules:
        for event_time in _random_reading_times(rng, interval_minutes, until_hours_ago):
            day = DAYS - (NOW - event_time) / timedelta(days=1)
            spike = rng.choice([0] * 30 + [1, -1])
            gravity = (
                1.015
                + 0.04 / (1 + math.exp(3 * (day - 2)))
                + rng.choice([0, 0.0002])
                + 0.006 * spike
            )
            temp = (
                (18 if day < 5.5 else 21 if day < 7 else 3)
                + rng.choice([0, 0, 0.125, 0.25])
                + 2 * spike
            )
            rows.append(
                tables.make_pill_reading(
                    event_time,
                    _maybe_null(rng, temp),
                    _maybe_null(rng, round(gravity, 4)),
                    device_id=device_id,
                    gravity_velocity_sg_per_day=rng.choice([-4.0, 1.0, None]),
                    battery_percent=_maybe_null(
                        rng, 30.0 if device_id == "p2" else 40.0 - 2 * int(day), 0.4
                    ),
                    rssi_dbm=_maybe_null(rng, float(rng.randint(-90, -40))),
                    fetched_at=_random_ingestion_time(rng, event_time),
                )
            )
    return rows


def _make_controller_readings(rng: random.Random) -> list[dict]:
    rows = []
    for device_id, interval_minutes, until_hours_ago in [
        ("c0", [10, 20], -1),
        ("c1", [60, 100], 6),
        ("c2", [30], 50),
        (None, [600], 0),
    ]:
        target = 18.0
        for event_time in _random_reading_times(rng, interval_minutes, until_hours_ago):
            target = rng.choice(TARGETS) if rng.random() < 0.05 else target
            temp = _maybe_null(
                rng, (target or 0) + round(rng.gauss(0, 0.6) ** 3 * 64) / 64
            )
            rows.append(
                tables.make_controller_reading(
                    event_time,
                    temp,
                    target,
                    device_id=device_id,
                    fetched_at=_random_ingestion_time(rng, event_time),
                )
            )
    return rows


def _make_phase_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        checked_at = _random_timestamp(rng, 120)
        typical_phase = PHASES[max(0, min(6, DAYS - (NOW - checked_at).days))]
        phase = rng.choice([typical_phase] * 20 + [*PHASES[4:], "COLD_CRASH", "", None])
        rows.append(
            {
                "batch_id": _random_batch_id(rng),
                "checked_at": _maybe_null(rng, checked_at),
                "detected_phase": phase,
            }
        )
    return rows


def _make_control_log(rng: random.Random) -> list[dict]:
    values = [
        "18",
        "18.04",
        "21",
        "21.0",
        "2",
        "4.1",
        "1.6",
        "-0.25",
        "warm",
        "1e1",
        "18\n",
        None,
    ]
    return [
        tables.order(
            _maybe_null(rng, _random_timestamp(rng, 120)),
            rng.choice(values),
            rng.choice(values),
            device_id=rng.choice([*CONTROLLERS, "c0", "ghost", None]),
            action=rng.choice(["set_target_temperature"] * 5 + ["reboot"]),
            remark=rng.choice(["rest", None]),
        )
        for _ in range(70)
    ]


def _make_telemetry_item(rng: random.Random) -> dict:
    event_time = _random_timestamp(rng, 30, days=0.5) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1500])
    )
    iso_timestamp = event_time.astimezone(
        timezone(timedelta(hours=rng.choice([0, 7, -3.5])))
    ).isoformat()
    invalid_timestamps = [
        "2025-02-30T00:00:00Z",
        "2025-04-07T01:00:00",
        "2025-04-07",
        "",
        5,
        None,
    ]
    created_on = (
        rng.choice(invalid_timestamps)
        if rng.random() < 0.2
        else iso_timestamp.replace("+00:00", "Z")
    )
    numeric_fields = (
        "temperature",
        "gravity",
        "gravityVelocity",
        "battery",
        "rssi",
        "targetTemperature",
        "Rssi",
    )
    return _sample_fields(
        rng,
        createdOn=created_on,
        **{name: rng.choice(NUMBERS) for name in numeric_fields},
    )


def _make_yeast_item(rng: random.Random) -> dict:
    string_fields = ("name", "laboratory", "productId", "flocculation", "bestFor")
    numeric_fields = (
        "minTemp",
        "maxTemp",
        "attenuation",
        "minAttenuation",
        "maxAttenuation",
    )
    return _sample_fields(
        rng,
        _id=rng.choice(["y0", "y1", "a,b", "null", None]),
        **{
            name: rng.choice(["Lab, Inc", "null", "", 7, None])
            for name in string_fields
        },
        **{name: rng.choice(NUMBERS) for name in numeric_fields},
    )


def _make_device_item(rng: random.Random) -> dict:
    return _sample_fields(
        rng,
        name=rng.choice(["New ", "", "Kühler", 3]),
        id=rng.choice(["p0", "c0", "P0", "n", 1]),
    )


def _make_response(rng: random.Random) -> dict:
    item_factories = {
        "pill_telemetry": _make_telemetry_item,
        "controller_telemetry": _make_telemetry_item,
        "hydrometers": _make_device_item,
        "controllers": _make_device_item,
        "recipes": _make_recipe_item,
        "yeasts": _make_yeast_item,
        "weather": _make_device_item,
    }
    endpoint = rng.choice([*item_factories, *list(item_factories)[:2] * 2])
    items = [
        rng.choice([item_factories[endpoint](rng)] * 16 + [None, 3, [], {}])
        for _ in range(rng.randint(0, 6))
    ]
    body = _maybe_corrupt_json(
        rng, rng.choice([items, items, item_factories[endpoint](rng)])
    )
    return tables.make_api_response(
        endpoint, body, _random_timestamp(rng, 240, days=0.5), _random_batch_id(rng)
    )


def _make_reply(rng: random.Random, batches: list[dict]) -> dict:
    timeline_entry = _sample_fields(
        rng,
        phase="lag",
        to=rng.choice(["now", None, 3]),
        summary="quiet",
        **{"from": "1/4"},
    )
    payload = _sample_fields(
        rng,
        phase=rng.choice([*PHASES[4:], "fg_stable", "fg_stable", "", 3]),
        reasoning=rng.choice(["It is {flat}.", "", LONG_TEXT, "x" * 1900, 4, None]),
        approaching_transition=rng.choice([True, True, True, False, "true", 1]),
        next_phase=rng.choice([*PHASES[5:], *PHASES[4:], 2, None]),
        prep_actions=rng.choice([["Clean a keg", "", None, 5], [], "one", None]),
        recommended_pill_temp_c=rng.choice([3, 20.5, 20.125, -0.001, "3", None]),
        phase_timeline=rng.choice([[timeline_entry, {}, None], [], None]),
        batch_ready_to_package=rng.choice([True, False, "true"]),
    )
    template = rng.choice(["%s"] * 5 + ["```json\n%s\n```", "So {maybe}: %s", "%s :-}"])
    text = _maybe_corrupt_json(rng, payload)
    caller = rng.choice(["cron", "cron", "backtest", "status"])
    batch = rng.choice(batches)
    if caller == "backtest":
        batch_id = batch["batch_id"]
        event_time = batch["start_date"] + timedelta(days=rng.randint(0, 3))
    else:
        batch_id = _random_batch_id(rng)
        event_time = rng.choice([NOW, *[_random_timestamp(rng, 240, days=4)] * 5])
    row = tables.make_model_reply(
        batch_id, event_time, text and template % text, caller
    )
    return (
        {**row, "content": rng.choice([None, [], [None]])}
        if rng.random() < 0.05
        else row
    )


def _make_valid_advice_replies() -> list[dict]:
    """Build replies that ensure some advice is offered, since few random ones pass every check."""
    payload = {
        "phase": "fg_stable",
        "approaching_transition": True,
        "next_phase": "diacetyl_rest",
    }
    return [
        tables.make_model_reply(
            batch_id, ago(hours), payload | {"recommended_pill_temp_c": 22.05}
        )
        for batch_id in (1, 2)
        for hours in (1, 25, 49, 73)
    ]


def _make_failure_event(rng: random.Random, event_id: int) -> dict:
    def random_text(*values: str) -> str | None:
        return rng.choice([*values, *values, "", None])

    error = {
        "message": random_text("timeout", LONG_TEXT),
        "node": rng.choice([{"name": random_text("Fetch")}, None]),
    }
    execution = {
        "id": random_text("17"),
        "mode": random_text("trigger"),
        "url": random_text("https://example.org/17"),
        "last_node_executed": random_text("Store", " "),
        "error": _maybe_null(rng, error, 0.2),
    }
    return {
        "event_id": event_id,
        "failed_at": _random_timestamp(rng, 240, days=2),
        "workflow": _maybe_null(rng, {"name": random_text("Sync", "sync")}, 0.2),
        "execution": _maybe_null(rng, execution, 0.2),
    }
