"""Tests for importing table dumps and saved API responses into a data directory via the CLI."""

import json

import pytest
from pyspark.errors import PySparkException

from cellarscope import Catalog, cli
from cellarscope.plans.ingest.telemetry import ingest_pill_telemetry
from cellarscope.sources.payloads import REJECTS
from tests.comparing import collect_by_key, rows_of
from tests.tables import NOW, ago

BATCHES_DUMP = """\
start_date,batch_id,pill_device_id,beer_name,target_fg,status,unknown_column
2025-04-07 12:00:00+07,1,p,"Ale, ""Pale""
and long",1.012,"",x
2025-04-06 05:00:00+00,2,,null,null,,x
"""


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "data"), str(tmp_path / "warehouse"))


@pytest.fixture
def run(catalog):
    return lambda command, *args: cli.main(
        [command, "--data", catalog.data_dir, *map(str, args)]
    )


def test_csv_import_maps_columns_by_name_and_distinguishes_empty_from_null(
    catalog, run, tmp_path
):
    dump_path = tmp_path / "batches.csv"
    dump_path.write_text(BATCHES_DUMP)
    run("import_table", "batches", dump_path, "--multi-line")
    columns = (
        "start_date",
        "pill_device_id",
        "beer_name",
        "target_fg",
        "status",
        "recipe_id",
    )
    assert [
        tuple(row.values()) for row in rows_of(catalog.batches.select(*columns))
    ] == [
        (NOW, "p", 'Ale, "Pale"\nand long', 1.012, "", None),
        (ago(24), None, "null", None, None, None),
    ]
    with pytest.raises(PySparkException, match="already exists"):
        run("import_table", "batches", dump_path, "--multi-line")


def test_import_fails_on_type_mismatch(run, tmp_path):
    dump_path = tmp_path / "batches.csv"
    dump_path.write_text("batch_id,target_fg\n1,dry\n")
    with pytest.raises(PySparkException, match="dry"):
        run("import_table", "batches", dump_path)


def test_json_lines_import_preserves_nested_fields(catalog, run, tmp_path):
    dump_path = tmp_path / "failures.json"
    event = {"event_id": 7, "failed_at": NOW.isoformat(), "workflow": {"name": "Sync"}}
    dump_path.write_text(json.dumps(event))
    run("import_table", "error_events", dump_path, "--format", "json")
    assert rows_of(catalog.error_events) == [
        event | {"failed_at": NOW, "execution": None}
    ]


def test_saved_responses_are_imported_once_and_can_be_ingested(
    spark, catalog, run, tmp_path
):
    # Synthetic response bodies; the second is intentionally truncated.
    bodies = {
        "pill_telemetry/1/a.json": json.dumps(
            [{"createdOn": NOW.isoformat()}], indent=2
        ),
        "pill_telemetry/1/b.json": '[{"createdOn',
        "recipes/2.json": "[]",
    }
    for relative_path, body in bodies.items():
        file = tmp_path / "saved" / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)
        run("import_responses", tmp_path / "saved")
    responses = collect_by_key(catalog.api_responses, "body")
    assert [
        (responses[b]["endpoint"], responses[b]["batch_id"]) for b in bodies.values()
    ] == [
        ("pill_telemetry", 1),
        ("pill_telemetry", 1),
        ("recipes", None),
    ]

    (tmp_path / "batches.csv").write_text(BATCHES_DUMP)
    run("import_table", "batches", tmp_path / "batches.csv", "--multi-line")
    run("create_missing_tables")
    assert list(collect_by_key(ingest_pill_telemetry(spark, catalog), "device_id")) == [
        "p"
    ]
    assert catalog.read(REJECTS).first()["reason"] == "invalid_json"
