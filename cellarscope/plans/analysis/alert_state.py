"""Update each batch's phase and alert state from scheduled verdicts.

A phase change raises an alert and resets the prep alert state. An upcoming phase triggers a prep
alert unless it matches the last alerted phase. The prep alert state before a verdict therefore
depends only on the latest earlier verdict that changed or proposed a phase, so verdicts do not
need to be processed sequentially.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    nvl2,
    struct,
    unix_micros,
    when,
)

from cellarscope.functions.columns import count_or_zero, is_distinct_from, alias_columns
from cellarscope.operators.ordered import Previous, with_running_aggregates
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis.replies import (
    SCHEDULED,
    keep_latest_attempts,
    parse_verdicts,
)
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import BATCHES

STATE_COLUMNS = (
    "current_phase",
    "last_alert_at",
    "prep_alerted_for_phase",
    "last_prep_alert_at",
)


def batch_state_catchup(spark: SparkSession, source: Source) -> DataFrame:
    """Apply all scheduled verdicts to each batch and return the states and event counts.

    A late or retried reply can change which later verdicts trigger alerts. Each batch therefore
    stores its initial state in ``origin`` and is recomputed from it whenever its reply count
    changes. The state and count are stored in the same row, so restarts are idempotent.
    """
    catalog = Catalog.of(spark, source)
    table = catalog.table(BATCHES)
    replies = catalog.model_replies.filter(col("caller") == SCHEDULED)
    reply_counts = replies.groupBy("batch_id").agg(count("*").alias("replies"))
    stale_batches = (
        table.read()
        .join(reply_counts, "batch_id")
        .filter(is_distinct_from("replies", "caught_up.replies"))
    )
    reset_batches = materialize(
        stale_batches.withColumns(
            {name: _initial_state()[name] for name in STATE_COLUMNS}
        )
    )
    history = get_scheduled_verdicts(
        lookup_join(replies, reset_batches, "batch_id", "left_semi")
    )
    flagged = with_alert_flags(materialize(with_stored_state(history, reset_batches)))
    caught_up = struct("replies", "phase_changes", "prep_alerts")
    table.upsert(
        apply_verdicts(reset_batches, flagged).withColumn("caught_up", caught_up)
    )
    counts = {
        name: count_or_zero(f"caught_up.{name}")
        for name in ("phase_changes", "prep_alerts")
    }
    return table.read().select("batch_id", *STATE_COLUMNS, *alias_columns(counts))


def proposed_phase() -> Column:
    """Return a parsed reply's next phase if a transition is approaching, otherwise null."""
    return when(col("approaching"), col("next_phase"))


def get_scheduled_verdicts(replies: DataFrame) -> DataFrame:
    """Return ``phase`` and ``proposal`` from the latest valid JSON reply per batch and scheduled run."""
    verdicts = parse_verdicts(replies.filter(col("caller") == SCHEDULED))
    return keep_latest_attempts(
        verdicts.select(
            "batch_id",
            "analysis_time",
            "reply_id",
            "phase",
            proposed_phase().alias("proposal"),
        )
    )


def with_stored_state(df: DataFrame, batches: DataFrame) -> DataFrame:
    """Join each row to its batch's stored state, dropping rows for unknown batches."""
    state = batches.select("batch_id", "current_phase", "prep_alerted_for_phase")
    return lookup_join(df, state, "batch_id", "inner")


def with_alert_flags(verdicts: DataFrame) -> DataFrame:
    """Add ``phase_before``, ``phase_changed`` and ``announces`` to verdicts with stored state."""

    def with_previous(df: DataFrame, name: str, value: Column) -> DataFrame:
        return with_running_aggregates(
            df, ["batch_id"], unix_micros("analysis_time"), {name: Previous(value)}
        )

    changes = (
        with_previous(verdicts, "phase_before", col("phase"))
        .withColumn("phase_before", coalesce("phase_before", "current_phase"))
        .withColumn("phase_changed", is_distinct_from("phase", "phase_before"))
    )
    state_update = when(
        col("phase_changed") | col("proposal").isNotNull(), struct("proposal")
    )
    alerted_phase = nvl2("settled", "settled.proposal", "prep_alerted_for_phase")
    return (
        with_previous(changes, "settled", state_update)
        .withColumn("announces", should_send_prep_alert(alerted_phase))
        .drop("settled")
    )


def should_send_prep_alert(alerted_phase: Column) -> Column:
    """Return whether a verdict's ``proposal`` needs a prep alert, given the last alerted phase."""
    return col("proposal").isNotNull() & (
        col("phase_changed") | is_distinct_from("proposal", alerted_phase)
    )


def apply_verdicts(batches: DataFrame, flagged: DataFrame) -> DataFrame:
    """Update batch state from flagged verdicts, adding ``phase_changes`` and ``prep_alerts`` counts."""
    analysis_time = col("analysis_time")
    phase_changed = col("phase_changed")
    is_prep_alert = col("announces")
    events = flagged.groupBy("batch_id").agg(
        F.max(when(phase_changed, struct(analysis_time, "phase"))).alias("change"),
        F.max(
            when(phase_changed | is_prep_alert, struct(analysis_time, "proposal"))
        ).alias("standing"),
        F.max(when(is_prep_alert, analysis_time)).alias("announced_at"),
        F.max(analysis_time).alias("verdict_at"),
        count_if(phase_changed).alias("phase_changes"),
        count_if(is_prep_alert).alias("prep_alerts"),
    )
    state = {
        "origin": _initial_state(),
        "current_phase": coalesce("change.phase", "current_phase"),
        "last_alert_at": coalesce("change.analysis_time", "last_alert_at"),
        "prep_alerted_for_phase": nvl2(
            "standing", "standing.proposal", "prep_alerted_for_phase"
        ),
        "last_prep_alert_at": coalesce("announced_at", "last_prep_alert_at"),
        "last_verdict_at": greatest("verdict_at", "last_verdict_at"),
        "phase_changes": count_or_zero("phase_changes"),
        "prep_alerts": count_or_zero("prep_alerts"),
    }
    updated = batches.join(events, "batch_id", "left").withColumns(state)
    return updated.select(*batches.columns, "phase_changes", "prep_alerts")


def _initial_state() -> Column:
    return coalesce("origin", struct(*STATE_COLUMNS))
