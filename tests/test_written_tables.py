"""Tests for the data that jobs write to the warehouse, beyond the rows they return."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellarscope.plans.analysis.backtest import backtest_report
from cellarscope.plans.analysis.replies import DAMAGED_REPLIES, parse_model_replies
from cellarscope.plans.chat.slash_commands import (
    slash_batch_lifecycle,
    validate_slash_commands,
)
from cellarscope.plans.chat.stop_summary import stop_batch_summary
from cellarscope.plans.chat.text_commands import text_command_intake
from cellarscope.plans.health.alerts import sensor_watchdog
from cellarscope.plans.health.audits import stored_schema_conformance
from cellarscope.plans.health.constraints import VIOLATIONS, constraint_audit
from cellarscope.plans.ingest.export import EXPORT, export_listed_readings
from cellarscope.plans.ingest.sync import sync_recipes
from cellarscope.plans.ingest.telemetry import (
    ingest_pill_telemetry,
    merge_revised_readings,
)
from cellarscope.sources.payloads import REJECTS
from cellarscope.streaming.alerts import stream_failure_counts
from tests.comparing import collect_by_key, rows_of
from tests.tables import (
    NOW,
    ago,
    make_batch,
    make_device,
    make_pill_reading,
    make_model_reply,
    make_api_response,
)


def get_input_partitions(df) -> set[str]:
    return {Path(name).parent.name for name in df.inputFiles()}


def test_sync_preserves_full_payloads_and_records_reject_reasons(spark, cellar):
    valid_recipe = {
        "_id": "r",
        "name": "Ale, Pale",
        "notes": "x" * 50_000,
        "hops": [{"time": "3"}, None],
    }
    # The second body is intentionally truncated.
    bodies = [
        [valid_recipe, None, {"name": "no id"}, {"_id": "r"}],
        '[{"_id": "r", "na',
        "42",
        [],
    ]
    catalog = cellar(
        api_responses=[make_api_response("recipes", body) for body in bodies]
    )
    sync_recipes(spark, catalog)
    assert [json.loads(row["raw_data"]) for row in catalog.recipes.collect()] == [
        valid_recipe
    ]
    assert dict(catalog.read(REJECTS).select("reason", "payload").collect()) == {
        "element_not_object": "null",
        "no_id": '{"name":"no id"}',
        "no_name": '{"_id":"r"}',
        "invalid_json": bodies[1],
        "not_object_or_array": "42",
    }


def test_ingest_resolves_device_by_batch_and_merge_updates_only_gravity_and_temperature(
    spark, cellar
):
    def make_item(hours: int, gravity: float) -> dict:
        return {"createdOn": ago(hours).isoformat(), "gravity": gravity, "battery": 50}

    catalog = cellar(
        batches=[make_batch(1, ago(9), "p"), make_batch(2, ago(9), "q")],
        pill_readings=[
            make_pill_reading(ago(3), battery_percent=80.0),
            make_pill_reading(ago(3), device_id=None),
        ],
        api_responses=[
            make_api_response(
                "pill_telemetry",
                [make_item(3, 1040), make_item(2, 1030), make_item(2, 1020)],
            ),
            make_api_response("pill_telemetry", make_item(2, 1010), batch_id=2),
            make_api_response("pill_telemetry", make_item(1, 1000), batch_id=3),
        ],
    )

    def get_stored_readings() -> dict:
        rows = collect_by_key(catalog.pill_readings, "id").values()
        return {
            (row["device_id"], row["time_utc"]): (
                row["gravity_sg"],
                row["temperature_c"],
                row["battery_percent"],
            )
            for row in rows
        }

    ingest_pill_telemetry(spark, catalog)
    expected = {
        (None, ago(3)): (1.05, 20.0, None),
        ("p", ago(3)): (1.05, 20.0, 80.0),
        ("p", ago(2)): (1.03, None, 50.0),
        ("q", ago(2)): (1.01, None, 50.0),
    }
    assert get_stored_readings() == expected
    assert catalog.read(REJECTS).select("batch_id", "reason").collect() == [
        (3, "no_device")
    ]
    merge_revised_readings(spark, catalog)
    assert get_stored_readings() == expected | {
        ("p", ago(3)): (1.04, None, 80.0),
        ("p", ago(2)): (1.02, None, 50.0),
    }
    assert catalog.pill_readings.count() == 4


def test_export_includes_all_readings_until_allowlist_exists(spark, cellar):
    catalog = cellar(
        pill_readings=[
            make_pill_reading(ago(12)),
            make_pill_reading(ago(12, 1), device_id=None),
            make_pill_reading(NOW, device_id="q"),
        ]
    )
    export_listed_readings(spark, catalog)
    full_export = catalog.read(EXPORT)
    assert get_input_partitions(full_export) == {
        "local_day=2025-04-06",
        "local_day=2025-04-07",
    }
    export_listed_readings(
        spark, cellar(batches=[make_batch(1, NOW), make_batch(2, NOW)])
    )
    filtered_export = catalog.read(EXPORT).drop("local_day")
    assert rows_of(filtered_export) == rows_of(catalog.pill_readings.filter("id = 1"))
    assert full_export.count() == 3


def test_fetched_since_skips_older_responses(spark, cellar):
    def make_response(hours: int) -> dict:
        return make_api_response(
            "pill_telemetry", {"createdOn": ago(hours).isoformat()}, ago(hours)
        )

    catalog = cellar(
        batches=[make_batch(1, ago(9))],
        api_responses=[make_response(8), make_response(4), make_response(0)],
    )
    inserted_df = ingest_pill_telemetry(spark, catalog, fetched_since=ago(4))
    assert set(collect_by_key(inserted_df, "time_utc")) == {ago(4), NOW}


def test_malformed_replies_are_stored_as_raw_text(spark, cellar):
    # Synthetic model replies: one complete, one truncated and one with no phase.
    texts = [
        'Here: ```{"phase": "lag"}```',
        '{"phase": "fg_stable", "reaso',
        "I cannot tell.",
    ]
    catalog = cellar(model_replies=[make_model_reply(1, NOW, text) for text in texts])
    parse_model_replies(spark, catalog)
    malformed_df = catalog.read(DAMAGED_REPLIES).select("parse_path", "raw_text")
    assert dict(malformed_df.collect()) == {"pattern": texts[1], "previous": texts[2]}


def test_constraint_audit_records_each_violating_row(spark, cellar):
    catalog = cellar(
        devices=[make_device("p", "Bob"), make_device("p", None)],
        pill_readings=[
            make_pill_reading(NOW),
            make_pill_reading(NOW),
            make_pill_reading(NOW, device_id="ghost"),
            make_pill_reading(None, device_id=None),
        ],
    )
    failed_constraints = constraint_audit(spark, catalog).filter(col("violations") > 0)
    assert failed_constraints.agg(F.sum("violations")).first()[0] == 8
    violations = catalog.read(VIOLATIONS).select(
        "kind", "column_name", "row_id", "rows"
    )
    assert sorted(violations.collect()) == [
        ("linked", "device_id", "4", 1),
        ("not_null", "device_name", "p", 1),
        ("not_null", "time_utc", "4", 1),
        ("refers", "device_id", "3", 1),
        ("unique", "device_id", "p", 2),
        ("unique", "time_utc", "1", 1),
        ("unique", "time_utc", "2", 1),
    ]


def test_schema_drift_is_reported(spark, tmp_path):
    drifted_table = pa.table(
        {"log_id": [1, 2, 3], "batch_id": ["7", "seven", None], "mood": ["a", "b", "c"]}
    )
    pq.write_table(drifted_table, tmp_path / "phase_log.parquet")
    findings = collect_by_key(
        stored_schema_conformance(spark, str(tmp_path)), "table_name", "column_name"
    )

    def get_finding(*column_key: str) -> tuple:
        return tuple(
            findings[column_key][name]
            for name in ("status", "null_count", "uncastable")
        )

    assert get_finding("phase_log", "log_id") == ("ok", 0, 0)
    assert get_finding("phase_log", "batch_id") == ("retyped", 1, 1)
    assert get_finding("phase_log", "checked_at") == ("missing", 3, 0)
    assert get_finding("phase_log", "mood") == ("extra", 0, 0)
    assert get_finding("control_log", "remark") == ("no_table", 0, 0)


def test_stream_fails_fast_on_missing_source_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="error_events"):
        stream_failure_counts(spark, str(tmp_path))
