"""Tests for prompts, model- and rule-based phase verdicts, and the scheduled run that uses them."""

import json
import math

import pytest
from cellarscope.plans.analysis.backtest import backtest_report
from cellarscope.plans.analysis.judge import model_phase_verdicts
from cellarscope.plans.analysis.scheduled_run import scheduled_analysis_run
from cellarscope.session import register_module_by_value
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

register_module_by_value(__name__)


def scripted_model(prompt: str) -> str | None:
    """Stub model: return a verdict for the beer "Known", plain text for "Puzzling", else None."""
    if "beer: Known" in prompt:
        verdict = {
            "phase": "high_krausen",
            "next_phase": "high_krausen",
            "reasoning": "Steep.",
        }
        return f"Sure!\n```json\n{json.dumps(verdict)}\n```"
    return "Hard to say." if "beer: Puzzling" in prompt else None


def make_fermentation_readings(
    device_id: str, hours: int, final: float = 1.01, temp=lambda hour: 18.0
) -> list[dict]:
    def gravity_at(hour: int) -> float:
        return final + (1.05 - final) / (1 + math.exp(0.15 * (hour - 48)))

    return [
        make_pill_reading(
            ago(hours - hour), temp(hour), gravity_at(hour), device_id=device_id
        )
        for hour in range(hours + 1)
    ]


def get_prompt_section(prompt: str, title: str) -> list[str]:
    (section,) = (
        part for part in prompt.split("\n\n") if part.startswith(f"## {title}")
    )
    return section.splitlines()[1:]


def test_rules_detect_phase_and_recommend_temperature_throughout_fermentation(
    spark, cellar
):
    curves = {
        "lag": make_fermentation_readings("lag", 10),
        "peak": make_fermentation_readings("peak", 58),
        "stable": make_fermentation_readings("stable", 130),
        "stuck": make_fermentation_readings("stuck", 130, final=1.03),
        "rested": make_fermentation_readings(
            "rested", 220, temp=lambda hour: 18.0 if hour < 150 else 21.0
        ),
        "cold": make_fermentation_readings(
            "cold", 220, temp=lambda hour: 18.0 if hour < 150 else 2.0
        ),
    }
    catalog = cellar(
        batches=[
            make_batch(batch_id, rows[0]["time_utc"], device_id)
            for batch_id, (device_id, rows) in enumerate(curves.items())
        ],
        pill_readings=[row for rows in curves.values() for row in rows],
    )
    verdicts = rows_of(model_phase_verdicts(spark, catalog).orderBy("batch_id"))
    columns = (
        "detected_phase",
        "next_phase",
        "recommended_pill_temp_c",
        "ready_to_package",
    )
    assert [tuple(row[column] for column in columns) for row in verdicts] == [
        ("lag", None, None, False),
        ("high_krausen", None, None, False),
        ("fg_stable", "diacetyl_rest", 21.0, False),
        ("fg_stable", None, None, False),
        ("diacetyl_rest", "cold_crash", 2.0, False),
        ("cold_crash", None, None, True),
    ]
    assert {row["judged_by"] for row in verdicts} == {"rules"}
    assert "stuck" in verdicts[3]["reasoning"]
    assert verdicts[5]["timeline"][-1].startswith("• cold_crash")


def test_verdicts_reuse_stored_model_replies_and_fall_back_to_rules(spark, cellar):
    catalog = cellar(
        batches=[
            make_batch(batch_id, ago(10), beer_name=name)
            for batch_id, name in enumerate(["Known", "Puzzling", "Other"])
        ],
        pill_readings=make_fermentation_readings("p", 10),
    )
    for _ in range(2):
        verdicts_df = model_phase_verdicts(
            spark, catalog, model=scripted_model
        ).orderBy("batch_id")
        assert verdicts_df.select(
            "judged_by", "detected_phase", "next_phase"
        ).collect() == [
            ("model", "high_krausen", None),
            ("rules", "lag", None),
            ("rules", "lag", None),
        ]
        assert catalog.model_replies.count() == 2


def test_backtest_calls_model_only_for_days_without_stored_reply(spark, cellar):
    catalog = cellar(
        batches=[make_batch(1, ago(10), beer_name="Known")],
        pill_readings=make_fermentation_readings("p", 48),
        model_replies=[make_model_reply(1, ago(48), {"phase": "lag"}, "backtest")],
    )
    report_df = backtest_report(
        spark, catalog, start_override=ago(48), model=scripted_model
    )
    phases = [row["detected_phase"] for row in report_df.orderBy("cutoff").collect()]
    assert phases == ["lag", "high_krausen", "high_krausen"]
    assert catalog.model_replies.count() == 3
    assert catalog.batches.first()["current_phase"] == "lag"
