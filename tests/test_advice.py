"""Test brewing advice in scheduled updates, backtests and status responses."""

import json

from cellarscope.plans.analysis.backtest import backtest_advice
from cellarscope.plans.analysis.judge import model_phase_verdicts
from cellarscope.plans.analysis.scheduled_run import scheduled_run_updates
from cellarscope.plans.chat.status import status_answers
from tests.comparing import rows_of
from tests.tables import (
    ago,
    make_batch,
    make_controller_reading,
    make_device,
    order,
    make_pill_reading,
    make_model_reply,
    make_api_response,
)
from tests.test_judging import make_fermentation_readings

DIACETYL_REST_ADVICE = {
    "phase": "fg_stable",
    "approaching_transition": True,
    "next_phase": "diacetyl_rest",
    "recommended_pill_temp_c": 24,
    "reasoning": "Level for two days.",
    "prep_actions": ["Warm it."],
}

# The beer warms by 0.25 °C per hour and is always 2 °C warmer than its chamber.
WARMING_READINGS = {
    "pill_readings": [
        make_pill_reading(ago(hour), 20 - hour / 4) for hour in range(13)
    ],
    "temp_controller_readings": [
        make_controller_reading(ago(hour), 18 - hour / 4) for hour in range(13)
    ],
}
# Pill "dead" read 1.5 °C above its chamber until it stopped reporting five hours ago.
STALE_PILL_READINGS = {
    "pill_readings": [
        make_pill_reading(ago(hour), 19.5, device_id="dead") for hour in range(5, 9)
    ],
    "temp_controller_readings": [
        make_controller_reading(ago(hour), device_id="d") for hour in range(1, 9)
    ],
}
READINGS = {
    table: WARMING_READINGS[table] + STALE_PILL_READINGS[table]
    for table in WARMING_READINGS
}


def test_rule_based_advice_uses_recipe_yeast_and_latest_setpoint(spark, cellar):
    recipe = {
        "fermentation": {"steps": [{"stepTemp": temp_c} for temp_c in (18, 22.5, 1)]},
        "hops": [
            {"name": "Saaz", "use": "Dry Hop", "time": day, "amount": 50}
            for day in (6, 7)
        ],
    }
    catalog = cellar(
        recipes=[
            {"recipe_id": "planned", "name": "A", "raw_data": json.dumps(recipe)},
            {"recipe_id": "cool", "name": "B", "yeast_name": "Cool"},
        ],
        yeasts=[{"yeast_id": "y", "name": "cool", "max_temp_c": 19.5}],
        batches=[
            make_batch(1, ago(130), recipe_id="planned"),
            make_batch(2, ago(130), recipe_id="cool"),
            make_batch(3, ago(130), controller="cold", recipe_id="planned"),
        ],
        pill_readings=make_fermentation_readings("p", 130),
        control_log=[order(ago(1), new="2", device_id="cold")],
    )
    verdicts = model_phase_verdicts(spark, catalog).orderBy("batch_id").collect()
    assert [(row.next_phase, row.recommended_pill_temp_c) for row in verdicts] == [
        ("diacetyl_rest", 22.5),
        ("diacetyl_rest", 19.5),
        ("cold_crash", 1),
    ]
    assert verdicts[0].prep_actions[1:] == ["Dry hop with 50 g of Saaz on day 6."]
