"""Tests that streams converge to their SQL definitions regardless of arrival order or restarts."""

import pytest
from cellarscope.plans.analysis.alert_state import batch_state_catchup
from cellarscope.streaming import runner
from cellarscope.streaming.alerts import (
    SILENCES,
    stream_phase_alerts,
    stream_silence_watchdog,
)
from cellarscope.streaming.curves import stream_decimation
from tests.comparing import rows_of
from tests.tables import ago, make_batch, make_pill_reading, make_model_reply

READING_TABLES = ("pill_readings", "temp_controller_readings")
STREAMED_TABLES = {
    "stream_telemetry_ingest": ("api_responses",),
    "stream_latest_device_state": READING_TABLES,
    "stream_slot_features": ("pill_readings",),
    "stream_decimation": ("pill_readings",),
    "stream_hourly_gap": READING_TABLES,
    "stream_silence_watchdog": READING_TABLES,
    "stream_phase_alerts": ("model_replies",),
    "stream_failure_counts": ("error_events",),
}
NUM_FILES = 3


def test_silence_alerts_split_or_retract_on_late_data_and_fire_on_timeout(
    spark, cellar
):
    def run_watchdog(hours: list[int], now: int = 0) -> list[tuple]:
        catalog = cellar(
            **(
                {"pill_readings": [make_pill_reading(ago(hour)) for hour in hours]}
                if hours
                else {}
            )
        )
        alerts = stream_silence_watchdog(spark, catalog, ago(now)).orderBy("last_at")
        return [(row["last_at"], row["resumed_at"]) for row in rows_of(alerts)]

    assert run_watchdog([20, 0]) == [(ago(20), ago(0))]
    assert run_watchdog([10]) == [(ago(20), ago(10)), (ago(10), ago(0))]
    assert run_watchdog([14, 6]) == []
    assert run_watchdog([], now=-7) == [(ago(0), None)]


def test_phase_alerts_persist_when_another_job_updates_stored_phase(spark, cellar):
    catalog = cellar(
        batches=[make_batch(1, ago(50))],
        model_replies=[make_model_reply(1, ago(8), {"phase": "active_ferment"})],
    )
    stream_phase_alerts(spark, catalog)
    batch_state_catchup(spark, catalog)
    cellar(model_replies=[make_model_reply(1, ago(4), {"phase": "high_krausen"})])
    alerts = (
        stream_phase_alerts(spark, catalog)
        .orderBy("analysis_time")
        .select("from_phase", "to_phase")
    )
    assert alerts.collect() == [
        ("lag", "active_ferment"),
        ("active_ferment", "high_krausen"),
    ]


def test_clock_advances_only_for_interval_triggers(monkeypatch):
    seconds = 100.0
    monkeypatch.setattr(runner, "monotonic", lambda: seconds)
    clocks = [
        trigger.clock(ago(7))
        for trigger in (runner.CATCH_UP_TRIGGER, runner.StreamTrigger(every="1 minute"))
    ]
    seconds += 3600
    assert [clock() for clock in clocks] == [ago(7), ago(6)]


def test_running_watchdog_alerts_without_new_input(spark, cellar, monkeypatch):
    catalog = cellar(pill_readings=[make_pill_reading(ago(5))])
    sleep_durations = []
    alert_counts = []

    def fake_sleep(seconds: float) -> None:
        alert_counts.append(catalog.read(SILENCES).count())
        if len(alert_counts) == 2:
            raise InterruptedError
        sleep_durations.append(seconds)

    monkeypatch.setattr(runner, "sleep", fake_sleep)
    monkeypatch.setattr(runner, "monotonic", lambda: sum(sleep_durations))
    with pytest.raises(InterruptedError):
        stream_silence_watchdog(
            spark, catalog, pace=runner.StreamTrigger(every="90 minutes")
        )
    assert (sleep_durations, alert_counts) == ([5400], [0, 1])
