"""Operational alerts for silent sensors and failed workflows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_micros, when

from cellarscope.functions.clock import (
    HOUR,
    micros_between,
    hours_between,
    timestamp_literal,
)
from cellarscope.functions.columns import alias_columns
from cellarscope.functions.text import (
    format_template,
    first_non_empty,
    format_fixed,
    lines,
    non_empty,
    truncate_text,
)
from cellarscope.plans.batches import is_active
from cellarscope.plans.features.state import with_current_state
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import DEVICE_KEY, PILL, explode_devices

SILENCE_THRESHOLD = 6 * HOUR


def sensor_watchdog(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Queue and return alerts for active batches' sensors that are silent or never reported."""
    catalog = Catalog.of(spark, source)
    state = with_current_state(catalog, catalog.batches.filter(is_active()), as_of)
    alerts = materialize(find_silent_sensors(state, as_of))
    queue_sensor_alerts(catalog, alerts, as_of)
    return alerts


def find_silent_sensors(state: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per batch and sensor in ``state`` that is silent or has never reported."""
    is_pill = col("sensor") == PILL.name
    last_at = when(is_pill, col("pill_at")).otherwise(col("controller_at"))
    is_silent = micros_between("last_at", timestamp_literal(as_of)) > SILENCE_THRESHOLD
    reason = when(isnull("last_at"), "never_reported").when(is_silent, "silent")
    return (
        explode_devices(state)
        .select("batch_id", *DEVICE_KEY, last_at.alias("last_at"))
        .withColumns(
            {
                "silent_hours": hours_between("last_at", timestamp_literal(as_of)),
                "reason": reason,
            }
        )
        .dropna(subset=["reason"])
    )


def queue_sensor_alerts(catalog: Catalog, alerts: DataFrame, as_of: datetime) -> None:
    """Queue alerts from ``find_silent_sensors``, deduplicated across runs to one per outage."""
    silent_text = format_template(
        "has been silent for {hours} hours", hours=format_fixed("silent_hours", 1)
    )
    reason_text = when(isnull("last_at"), "has never reported").otherwise(silent_text)
    content = format_template(
        "Batch {batch_id}: the {sensor} {trouble}.", trouble=reason_text
    )
    outage_key = outbox.thread_of("batch_id", "sensor", unix_micros("last_at"))
    messages = alerts.withColumn("content", content)
    outbox.queue(
        catalog, "sensor_alert", messages, outage_key, timestamp_literal(as_of)
    )


def error_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Queue and return one alert per failed workflow run, deduplicating redelivered events."""
    catalog = Catalog.of(spark, source)
    content = lines(
        format_template('Failed: workflow "{workflow_name}"'),
        format_template("node: {node_name}"),
        format_template("error: {message}"),
        format_template("execution: {execution_id} ({mode})"),
        "url",
    )
    alerts = materialize(
        flatten_failure_events(catalog.error_events)
        .distinct()
        .withColumn("content", truncate_text(content))
    )
    outbox.queue(catalog, "error_alert", alerts, "event_id", "failed_at")
    return alerts.drop("failed_at", "url")


def flatten_failure_events(events: DataFrame) -> DataFrame:
    """Flatten failure events, substituting placeholders for null or empty fields."""
    fields = {
        "workflow_name": first_non_empty("workflow.name", default="unknown workflow"),
        "node_name": first_non_empty(
            "execution.error.node.name", "execution.last_node_executed", default="-"
        ),
        "message": first_non_empty("execution.error.message", default="no details"),
        "execution_id": first_non_empty("execution.id", default="-"),
        "mode": first_non_empty("execution.mode", default="-"),
        "url": non_empty("execution.url"),
    }
    return events.select("event_id", "failed_at", *alias_columns(fields))
