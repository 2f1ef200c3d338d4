"""Scheduled analysis pipeline, from telemetry ingestion to queued notifications."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, lit, when

from cellarscope.functions.brewing import abv_percent, is_stale
from cellarscope.functions.clock import epoch_micros
from cellarscope.functions.columns import is_distinct_from, is_true
from cellarscope.functions.text import format_template, lines, or_dash
from cellarscope.operators.keyed import with_surrogate_ids
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis import advice, alert_state
from cellarscope.plans.analysis.judge import get_run_replies
from cellarscope.plans.analysis.messages import (
    estimate_line,
    one_row_per_part,
    packaging_line,
    readings_line,
    routine_update,
    stale_warning,
)
from cellarscope.plans.analysis.model_calls import Model, call_model
from cellarscope.plans.analysis.prompts import build_analysis_prompts
from cellarscope.plans.analysis.replies import SCHEDULED
from cellarscope.plans.batches import is_active
from cellarscope.plans.features.gaps import best_beer_temperature, gap_lookback_start
from cellarscope.plans.features.state import (
    restrict_to_recent_readings,
    with_current_state,
)
from cellarscope.plans.features.trends import gravity_progress
from cellarscope.plans.health.alerts import queue_sensor_alerts, find_silent_sensors
from cellarscope.plans.ingest.telemetry import ingest
from cellarscope.session import run_in_parallel
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import BATCHES, PHASE_LOG, TableSpec

_RESULT_SCHEMA = """batch_id bigint, pill_at timestamp, gravity_sg double, temperature_c double,
    controller_at timestamp, controller_temp_c double, target_temperature_c double,
    detected_phase string, next_phase string, phase_changed boolean"""

JUDGEMENTS = TableSpec(
    "run_judgements",
    ("batch_id", "checked_at"),
    _RESULT_SCHEMA,
    added="""checked_at timestamp, ai_reasoning string, gravity_velocity double,
    abv_percent double, proposal string, announces boolean, is_news boolean,
    pill_device_id string, temp_controller_device_id string, source string, beer_temp_c double,
    recommended_target_c double, eta_hours double, custom_id string,
    parts array<struct<section: string, content: string>>""",
)


def scheduled_analysis_run(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    model: Model | None = None,
    fetched_since: datetime | None = None,
) -> DataFrame:
    """Ingest new telemetry, then evaluate, log, update and report on every active batch.

    Ingestion comes first; otherwise each run would evaluate the previous run's readings. Verdicts
    are the replies recorded for the run time, and ``model``, if given, is called for missing ones.

    Evaluations are persisted once per run time and all downstream steps read them back, so the
    job is idempotent: a retry completes only the unfinished steps.
    """
    evaluations = _run_analysis(Catalog.of(spark, source), as_of, model, fetched_since)
    return evaluations.select(*JUDGEMENTS.column_names)


def scheduled_run_updates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    model: Model | None = None,
    fetched_since: datetime | None = None,
) -> DataFrame:
    """Run or resume the scheduled analysis and return the update queued for each active batch.

    An update contains the verdict, the readings, an estimate if the pill data is stale, and any
    recommended target with its ETA. The button that confirms the target is on the last message.
    """
    return _run_analysis(Catalog.of(spark, source), as_of, model, fetched_since).select(
        "batch_id",
        "detected_phase",
        "source",
        "beer_temp_c",
        "recommended_target_c",
        "eta_hours",
        "custom_id",
        array_distinct("parts.section").alias("sections"),
        col("parts.content").alias("messages"),
    )


def _run_analysis(
    catalog: Catalog,
    as_of: datetime,
    model: Model | None,
    fetched_since: datetime | None,
) -> DataFrame:
    ingest(catalog, fetched_since)
    run_label = f"run_{epoch_micros(as_of)}"
    judgements_table = catalog.table(JUDGEMENTS)
    if not judgements_table.has_write(run_label):
        if model is not None:
            prompts = build_analysis_prompts(catalog.spark, catalog, as_of)
            call_model(catalog, model, prompts, SCHEDULED)
        judgements_table.append(_evaluate_batches(catalog, as_of), run_label)
    evaluations = judgements_table.written(run_label)
    run_in_parallel(
        lambda: _append_phase_log(catalog, evaluations, run_label),
        lambda: _upsert_batch_state(catalog, evaluations, run_label),
        lambda: _queue_notifications(catalog, evaluations, run_label, as_of),
    )
    return evaluations


def _append_phase_log(catalog: Catalog, evaluations: DataFrame, run_label: str) -> None:
    phase_log = catalog.table(PHASE_LOG)
    phase_log.append(
        with_surrogate_ids(evaluations, "log_id", phase_log.read(), ["batch_id"]),
        run_label,
    )


def _upsert_batch_state(
    catalog: Catalog, evaluations: DataFrame, run_label: str
) -> None:
    verdicts = evaluations.filter("is_news").withColumnsRenamed(
        {"checked_at": "analysis_time", "detected_phase": "phase"}
    )
    batches_to_update = lookup_join(catalog.batches, verdicts, "batch_id", "left_semi")
    catalog.table(BATCHES).upsert(
        alert_state.apply_verdicts(batches_to_update, verdicts), run_label
    )


def _queue_notifications(
    catalog: Catalog, evaluations: DataFrame, run_label: str, as_of: datetime
) -> None:
    updates = one_row_per_part(
        evaluations.select("batch_id", "checked_at", "custom_id", "parts")
    )
    updates = updates.withColumn("custom_id", when(col("is_last"), col("custom_id")))
    thread = outbox.thread_of("batch_id", lit(run_label))
    outbox.queue(catalog, "run_update", updates, thread, "checked_at")
    queue_sensor_alerts(catalog, find_silent_sensors(evaluations, as_of), as_of)


def _evaluate_batches(catalog: Catalog, as_of: datetime) -> DataFrame:
    batches = catalog.batches.filter(is_active())
    detected_phase = coalesce("phase", "current_phase")
    is_applied = is_true(col("cutoff") <= col("last_verdict_at"))
    state = materialize(
        with_current_state(catalog, batches, as_of)
        .join(gravity_progress(catalog, batches, as_of), "batch_id", "left")
        .join(get_run_replies(catalog, as_of), "batch_id", "left")
    )
    batches_needing_gaps = state.filter(
        is_stale("pill_at", "cutoff") | advice.requests_new_target()
    )
    return (
        advice.with_estimate_and_offer(
            restrict_to_recent_readings(
                catalog, batches_needing_gaps, gap_lookback_start()
            ),
            state,
        )
        .withColumns(
            {
                "detected_phase": detected_phase,
                "phase_changed": is_distinct_from(detected_phase, "current_phase"),
                "proposal": alert_state.proposed_phase(),
                "is_news": col("phase").isNotNull() & ~is_applied,
            }
        )
        .withColumn(
            "announces",
            alert_state.should_send_prep_alert(col("prep_alerted_for_phase")),
        )
        .withColumn("parts", routine_update(_format_status(), advice.offer_text()))
        .withColumns(best_beer_temperature())
        .withColumns(
            {
                "checked_at": col("cutoff"),
                "custom_id": advice.confirm_button_id(),
                "ai_reasoning": col("reasoning"),
                "abv_percent": abv_percent("og", "latest_gravity"),
                "gravity_sg": F.round("gravity_sg", 3),
                "temperature_c": F.round("pill_temp_c", 2),
                "controller_temp_c": F.round("controller_temp_c", 2),
                "target_temperature_c": F.round("target_c", 2),
            }
        )
    )


def _format_status() -> Column:
    return lines(
        format_template("{beer} (batch {batch_id})", beer=or_dash("beer_name")),
        format_template("phase: {now}", now=or_dash("detected_phase")),
        when(
            col("phase_changed"),
            format_template("changed from: {old}", old=or_dash("current_phase")),
        ),
        when(col("announces"), format_template("get ready for: {proposal}")),
        packaging_line(),
        stale_warning(),
        estimate_line(),
        readings_line(),
    )
