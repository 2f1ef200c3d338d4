"""Respond to status commands without modifying batches or their phase logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from cellarscope.functions.brewing import is_stale
from cellarscope.functions.clock import format_local_datetime, add_micros
from cellarscope.functions.columns import is_true
from cellarscope.functions.text import format_template, lines, or_dash, truncate_text
from cellarscope.operators.asof import Events, as_of_join
from cellarscope.operators.ordered import Following, RunningMax, Previous
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis.messages import (
    estimate_line,
    readings_line,
    stale_warning,
)
from cellarscope.plans.analysis.model_calls import Model, call_model
from cellarscope.plans.analysis.prompts import current_prompts
from cellarscope.plans.analysis.replies import (
    ON_REQUEST,
    keep_latest_attempts,
    parse_replies,
)
from cellarscope.plans.batches import PROBE_KEY
from cellarscope.plans.chat import inbox
from cellarscope.plans.features.gaps import FALLBACK_COLUMNS, with_fallback_gap
from cellarscope.plans.features.state import SENSOR_STATE_COLUMNS, with_sensor_state
from cellarscope.plans.phases.log import get_verdict_log
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import (
    CONTROLLER,
    CONTROLLER_ID,
    PILL,
    PILL_ID,
    SENSORS,
)


def status_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the batch's readings and phase as of the time each status command was received."""
    catalog = Catalog.of(spark, source)
    return _with_batch_status(catalog, _get_status_requests(catalog)).select(
        "message_id",
        "batch_id",
        *SENSOR_STATE_COLUMNS[PILL],
        *SENSOR_STATE_COLUMNS[CONTROLLER],
        "phase",
        when(isnotnull("batch_id"), is_stale("pill_at", "cutoff")).alias(
            "pill_is_stale"
        ),
    )


def status_answers(
    spark: SparkSession, source: Source, model: Model | None = None
) -> DataFrame:
    """Queue and return the chat response to each status command; see ``build_status_reports``.

    If given, ``model`` is first called for a fresh verdict on each batch with an unanswered
    command, as of the latest such command. That verdict is reported but never applied.
    """
    catalog = Catalog.of(spark, source)
    requests = _get_status_requests(catalog)
    if model is not None:
        _request_fresh_verdicts(catalog, model, requests)
    reports = build_status_reports(catalog, requests.dropna(subset=["batch_id"]))
    no_batch_message = format_template(
        "Pill {pill} has no active batch.", pill=or_dash("pill")
    )
    content = truncate_text(coalesce("report", no_batch_message)).alias("content")
    answers = materialize(
        requests.join(reports, "message_id", "left").select(
            "message_id", *PROBE_KEY, content
        )
    )
    outbox.queue(catalog, "command_answer", answers, "message_id", "cutoff")
    return answers.drop("cutoff")


def build_status_reports(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Build a ``report`` per ``message_id`` on the requested batch and its devices at the cutoff.

    If the pill is stale, the report includes a warning and estimates the beer temperature from the
    chamber temperature. It ends with the model's first on-request verdict at or after the cutoff,
    falling back to the latest earlier verdict if that is newer than the logged phase.
    """
    replies = parse_replies(catalog.model_replies.filter(col("caller") == ON_REQUEST))
    verdict_columns = ("analysis_time", "phase", "reasoning")
    latest_replies = keep_latest_attempts(
        replies.select("batch_id", "reply_id", *verdict_columns).dropna(
            subset=["phase"]
        )
    )
    verdicts = Events(materialize(latest_replies), "batch_id", "analysis_time")
    verdict = struct(*verdict_columns)
    neighbours = {"earlier": Previous(verdict), "later": Following(verdict)}
    request_verdicts = as_of_join(
        requests, "batch_id", add_micros("cutoff", -1), verdicts, **neighbours
    )
    is_outdated = is_true(col("earlier.analysis_time") <= col("verdict.checked_at"))
    statuses = materialize(
        _with_batch_status(catalog, requests)
        .join(request_verdicts.select("message_id", *neighbours), "message_id")
        .withColumn("fresh", coalesce("later", when(~is_outdated, col("earlier"))))
    )

    stale_statuses = statuses.filter(is_stale("pill_at", "cutoff"))
    probes = stale_statuses.select(
        *PROBE_KEY, PILL_ID, CONTROLLER_ID, "pill_at", "target_c"
    ).distinct()
    gaps = with_fallback_gap(catalog, probes).select(*PROBE_KEY, *FALLBACK_COLUMNS)
    report = lines(
        format_template(
            "Batch {batch_id} at {time}", time=format_local_datetime("cutoff")
        ),
        format_template("phase: {latest}", latest=or_dash("phase")),
        stale_warning(),
        estimate_line(),
        readings_line(),
        format_template(
            "Judged on request at {t}: {fresh.phase}",
            t=format_local_datetime("fresh.analysis_time"),
        ),
        "fresh.reasoning",
    )
    return lookup_join(statuses, gaps, PROBE_KEY).select(
        "message_id", report.alias("report")
    )


def _get_status_requests(catalog: Catalog) -> DataFrame:
    """Return each status command with its batch, using the time it was received as ``cutoff``."""
    commands = inbox.slash_commands(
        catalog, [inbox.STATUS], pill=inbox.option("pill"), cutoff="received_at"
    )
    active_pill_id = when(isnotnull("batch_id"), col(PILL_ID))
    return materialize(
        inbox.with_active_batch(catalog, commands).withColumn(PILL_ID, active_pill_id)
    )


def _request_fresh_verdicts(
    catalog: Catalog, model: Model, requests: DataFrame
) -> None:
    answered = catalog.read(outbox.OUTBOX).filter(col("topic") == "command_answer")
    pending = requests.join(answered, col("message_id") == col("thread"), "left_anti")
    pending = materialize(pending.select(*PROBE_KEY).dropna())
    if latest_cutoff := pending.agg(F.max("cutoff")).toArrow()[0][0].as_py():
        batches = lookup_join(catalog.batches, pending, "batch_id", "left_semi")
        call_model(
            catalog, model, current_prompts(catalog, batches, latest_cutoff), ON_REQUEST
        )


def _with_batch_status(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Add the batch's readings and logged phase as of each request's cutoff."""
    verdict_log = Events(get_verdict_log(catalog), "batch_id", "checked_at")
    latest_verdict = RunningMax(struct("checked_at", "log_id", "phase"))
    statuses = as_of_join(
        requests, "batch_id", "cutoff", verdict_log, verdict=latest_verdict
    )
    for sensor in SENSORS:
        state = with_sensor_state(catalog, requests, sensor, "cutoff")
        statuses = statuses.join(
            state.select("message_id", *SENSOR_STATE_COLUMNS[sensor]), "message_id"
        )
    return statuses.select("*", "verdict.phase")
