"""Tests for the command-line interface."""

import inspect

import pytest

from cellarscope import cli
from cellarscope.jobs import JOBS
from tests.tables import ago, make_batch, make_pill_reading, make_api_response


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_every_job_parameter_has_an_option():
    parameters = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert parameters == {"spark", "source", "pace", *cli.JOB_OPTIONS}


def test_writes_are_visible_to_jobs_sharing_a_warehouse(
    spark, cellar, tmp_path, capsys
):
    catalog = cellar(
        batches=[make_batch(1, ago(50), controller=None)],
        pill_readings=[make_pill_reading(ago(40))],
        api_responses=[
            make_api_response("pill_telemetry", {"createdOn": ago(10).isoformat()})
        ],
    )
    path_args = ["--data", catalog.data_dir, "--warehouse", catalog.warehouse]
    cli.main(["ingest_pill_telemetry", *path_args])
    assert "2025-04-06 19:00:00" in capsys.readouterr().out
    cli.main(["compact", "pill_readings", *path_args])
    cli.main(
        [
            "sensor_watchdog",
            *path_args,
            "--as-of",
            "2025-04-07T10:00+07:00",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first()["silent_hours"] == 8
