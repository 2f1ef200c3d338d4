"""Tests for incremental job runs and for jobs that share a warehouse."""

import json

import pytest
from pyspark.sql.functions import to_json

from cellarscope.functions import large_json
from cellarscope.functions.clock import DefaultTimeWarning
from cellarscope.jobs import JOBS
from cellarscope.plans.analysis.alert_state import batch_state_catchup
from cellarscope.plans.analysis.backtest import backtest_report
from cellarscope.plans.analysis.model_calls import MODEL_FAILURES, call_model
from cellarscope.plans.analysis.scheduled_run import scheduled_analysis_run
from cellarscope.plans.health.audits import stored_schema_conformance
from cellarscope.plans.ingest import telemetry
from cellarscope.plans.ingest.sync import sync_recipes
from cellarscope.sources.files import Folder
from cellarscope.sources.payloads import explode_response_items
from cellarscope.sources.schemas import BATCHES, PILL_READINGS
from cellarscope.streaming.alerts import SILENCES, stream_silence_watchdog
from cellarscope.streaming.telemetry import (
    stream_latest_device_state,
    stream_telemetry_ingest,
)
from tests.comparing import assert_same_rows, collect_by_key, rows_of
from tests.tables import (
    NOW,
    ago,
    make_batch,
    make_pill_reading,
    make_model_reply,
    make_api_response,
)


def make_telemetry_response(*hours: float, batch_id: int = 1, **extra_fields) -> dict:
    items = [{"createdOn": ago(hour).isoformat(), **extra_fields} for hour in hours]
    return make_api_response("pill_telemetry", items, batch_id=batch_id)


def test_large_and_small_payloads_yield_same_items_and_reject_reasons(
    spark, cellar, monkeypatch
):
    # Several of these bodies are intentionally malformed.
    bodies = [
        ' [ {"a": 1.5, "b": [1, {"c": "é"}]} ,\nnull, [2], "x" ] ',
        '{"a": 1, "a": 2}',
        "[]",
    ]
    bodies += [
        '"text"',
        "null",
        '[{"a": 1}] []',
        '[{"a": NaN}]',
        '[{"a": 1},]',
        "<html>",
        "",
        None,
    ]
    responses = cellar(
        api_responses=[make_api_response("recipes", body) for body in bodies]
    ).api_responses

    def collect_items() -> list[dict]:
        return rows_of(
            explode_response_items(responses).withColumn("item", to_json("item"))
        )

    expected = collect_items()
    monkeypatch.setattr(large_json, "LARGE_BYTES", 1)
    assert_same_rows(collect_items(), expected)
    monkeypatch.setattr(large_json, "VARIANT_BYTES", 25)
    assert [row["reason"] for row in collect_items()[:2]] == [
        "element_too_large",
        "element_not_object",
    ]


def test_catchup_processes_backlog_late_replies_and_retries(spark, cellar):
    warning = {
        "phase": "fg_stable",
        "approaching_transition": True,
        "next_phase": "cold_crash",
    }
    catalog = cellar(
        batches=[make_batch(1, ago(99))],
        model_replies=[
            make_model_reply(1, ago(8), warning),
            make_model_reply(1, NOW, {"phase": "fg_stable"}),
        ],
    )

    def run_catchup(*replies: dict) -> tuple:
        (row,) = rows_of(
            batch_state_catchup(spark, cellar(model_replies=list(replies)))
        )
        return tuple(row.values())[1:]

    scheduled_analysis_run(spark, catalog)
    assert run_catchup() == ("fg_stable", ago(8), "cold_crash", ago(8), 1, 1)
    late_reply = make_model_reply(1, ago(4), {"phase": "lag"})
    assert run_catchup(late_reply) == ("fg_stable", NOW, None, ago(8), 3, 1)
    retry_reply = make_model_reply(1, NOW, {"phase": "lag"})
    assert run_catchup(retry_reply) == ("lag", ago(4), None, ago(8), 2, 1)

    catalog.table(BATCHES).compact()
    batches_df = cellar(batches=[make_batch(2, NOW, current_phase=None)]).batches
    assert dict(batches_df.select("batch_id", "current_phase").collect()) == {
        1: "lag",
        2: None,
    }


def test_streams_and_audit_read_only_committed_writes(spark, cellar, monkeypatch):
    catalog = cellar(
        batches=[make_batch(1, ago(50))],
        pill_readings=[make_pill_reading(ago(10))],
        api_responses=[make_telemetry_response(5, 1)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "touch", lambda folder, marker: None)
        catalog.table(PILL_READINGS).append(catalog.pill_readings)
    assert stream_silence_watchdog(spark, catalog).count() == 1

    telemetry.ingest_pill_telemetry(spark, catalog)
    assert stream_silence_watchdog(spark, catalog).isEmpty()
    stream_telemetry_ingest(
        spark, cellar(api_responses=[make_telemetry_response(1, 0)])
    )
    catalog.table(PILL_READINGS).compact()
    assert stream_latest_device_state(spark, catalog).first()["readings"] == 4
    audit = collect_by_key(
        stored_schema_conformance(spark, catalog), "table_name", "column_name"
    )
    gravity_stats = audit["pill_readings", "gravity_sg"]
    assert (gravity_stats["row_count"], gravity_stats["null_count"]) == (4, 3)


def test_watchdog_writes_only_changed_alerts(spark, cellar):
    catalog = cellar(
        pill_readings=[
            make_pill_reading(ago(20), device_id=device_id) for device_id in "abc"
        ]
    )
    stream_silence_watchdog(spark, catalog)
    stream_silence_watchdog(
        spark, cellar(pill_readings=[make_pill_reading(ago(1), device_id="b")])
    )
    alerts = catalog.table(SILENCES)
    last_write = alerts.last_write()
    assert [row["device_id"] for row in alerts.rows_of(last_write).collect()] == ["b"]
    assert stream_silence_watchdog(spark, catalog).count() == 3
    assert alerts.last_write() == last_write


def test_ingest_parses_only_new_responses_and_those_for_late_batches(
    spark, cellar, monkeypatch
):
    parsed_counts = []
    original_parse = telemetry.telemetry_items

    def parse_spy(responses, *args):
        parsed_counts.append(responses.count())
        return original_parse(responses, *args)

    def run_ingest(**tables: list[dict]) -> set:
        return set(
            collect_by_key(
                telemetry.ingest_pill_telemetry(spark, cellar(**tables)), "time_utc"
            )
        )

    monkeypatch.setattr(telemetry, "telemetry_items", parse_spy)
    initial_responses = [
        make_telemetry_response(3, 2),
        make_telemetry_response(),
        make_telemetry_response(1, batch_id=2),
    ]
    assert run_ingest(
        batches=[make_batch(1, ago(9))], api_responses=initial_responses
    ) == {ago(3), ago(2)}
    late_response = make_telemetry_response(2000, 3) | {"fetched_at": ago(100)}
    assert run_ingest(
        batches=[make_batch(2, ago(9), "q")], api_responses=[late_response]
    ) == {ago(2000), ago(1)}
    assert run_ingest() == set()
    assert parsed_counts == [3, 2, 0]


def test_merge_populates_all_columns_of_inserted_readings(spark, cellar):
    response = make_telemetry_response(1, battery=55, rssi=-60, gravityVelocity=-2)
    catalog = cellar(batches=[make_batch(1, ago(9))], api_responses=[response])
    telemetry.merge_revised_readings(spark, catalog)
    columns = ("battery_percent", "rssi_dbm", "gravity_velocity_sg_per_day")
    assert catalog.pill_readings.select(*columns).collect() == [(55, -60, -2)]


def test_call_model_isolates_failures_and_avoids_reply_id_collisions(spark, cellar):
    catalog = cellar(model_replies=[make_model_reply(9, NOW, "first")])
    failed_prompts = set()
    prompts = spark.createDataFrame(
        [
            (batch_id, NOW, text)
            for batch_id, text in enumerate(["fine", "flaky", "broken"])
        ],
        "batch_id long, analysis_time timestamp, prompt string",
    )

    def flaky_model(prompt: str) -> str:
        if prompt == "broken" or (prompt == "flaky" and prompt not in failed_prompts):
            failed_prompts.add(prompt)
            raise TimeoutError("no answer")
        return prompt

    call_model(catalog, flaky_model, prompts, "cron")
    assert set(collect_by_key(catalog.model_replies, "batch_id")) == {9, 0, 1}
    failures = catalog.read(MODEL_FAILURES).select("batch_id", "error")
    assert failures.collect() == [(2, "TimeoutError: no answer")]

    call_model(catalog, str.upper, prompts, "cron")
    assert catalog.read(MODEL_FAILURES).isEmpty()
    updated_catalog = cellar(
        model_replies=[
            make_model_reply(9, NOW, "later") | {"reply_id": n} for n in range(2, 50)
        ]
    )
    assert len(collect_by_key(updated_catalog.model_replies, "reply_id")) == 52


@pytest.mark.parametrize("name", ["text_command_intake"])
def test_warns_when_defaulting_to_sample_data_timestamp(spark, cellar, name):
    with pytest.warns(DefaultTimeWarning):
        JOBS[name](spark, cellar())
