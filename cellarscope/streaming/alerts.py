"""Streaming jobs that maintain alert tables: device silences, phase alerts and workflow failures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    struct,
    when,
)

from cellarscope.functions.clock import (
    time_bucket,
    micros_between,
    timestamp_literal,
    local_day,
    local_midnight,
    add_micros,
)
from cellarscope.functions.columns import is_true, alias_columns
from cellarscope.operators.intervals import time_range
from cellarscope.operators.keyed import diff_by_key
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis import alert_state
from cellarscope.plans.analysis.replies import keep_latest_attempts
from cellarscope.plans.health.alerts import SILENCE_THRESHOLD, flatten_failure_events
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import ERROR_EVENTS, MODEL_REPLIES, TableSpec
from cellarscope.sources.sensors import DEVICE_KEY, union_sensor_readings
from cellarscope.streaming.runner import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    merge_partial_aggregates,
    run_stream,
)

CONTACTS = TableSpec(
    "device_contacts",
    (*DEVICE_KEY, "first_at"),
    "sensor string, device_id string, first_at timestamp, last_at timestamp",
)
SILENCES = TableSpec(
    "silence_alerts",
    (*DEVICE_KEY, "last_at"),
    "sensor string, device_id string, last_at timestamp, alert_at timestamp, resumed_at timestamp",
)

RECEIVED_VERDICTS = TableSpec(
    "received_verdicts",
    ("reply_id",),
    "reply_id bigint, batch_id bigint, analysis_time timestamp, phase string, proposal string",
)
STARTING_STATES = TableSpec(
    "phase_alert_origins",
    ("batch_id",),
    "batch_id bigint, current_phase string, prep_alerted_for_phase string",
)
PHASE_ALERTS = TableSpec(
    "phase_alerts",
    ("batch_id", "analysis_time", "kind"),
    "batch_id bigint, analysis_time timestamp, kind string, from_phase string, to_phase string",
)

RECEIVED_FAILURES = TableSpec(
    "received_failures",
    ("event_id",),
    "event_id bigint, failed_at timestamp, workflow_name string, node_name string",
)
FAILURE_COUNTS = TableSpec(
    "failure_counts",
    ("day_start", "workflow_name", "node_name"),
    """day_start timestamp, workflow_name string, node_name string, failures bigint,
    first_at timestamp, last_at timestamp""",
)


def stream_silence_watchdog(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain one alert per device silence longer than six hours, up to ``as_of``.

    The only state per device is its intervals of continuous contact. New readings extend or merge
    these, so a late reading can shorten, split or retract an alert without rescanning old readings.
    Each micro-batch processes only the devices it contains and writes only the alerts that changed.
    In a long-running stream, ``as_of`` advances with elapsed time.
    """
    catalog = Catalog.of(spark, source)
    now = pace.clock(as_of)
    contacts_table = catalog.table(CONTACTS)
    alerts_table = catalog.table(SILENCES)
    skip_refresh = contacts_table.is_new() and not pace.every

    def update_alerts(intervals_df: DataFrame, existing_alerts_df: DataFrame) -> None:
        """Upsert new or changed alerts for these devices and delete retracted ones."""
        detected_df = _detect_silences(intervals_df, now()).select(
            *SILENCES.column_names
        )
        if alerts_table.is_new():
            alerts_table.upsert(detected_df)
            return
        changes_df = materialize(
            diff_by_key(existing_alerts_df, detected_df, alerts_table.keys)
        )
        if not changes_df.isEmpty():
            alerts_table.upsert(
                changes_df.filter(~col("is_gone")), replacing=changes_df
            )

    def refresh_all_alerts() -> None:
        if not skip_refresh:
            update_alerts(contacts_table.read(), alerts_table.read())

    def process_micro_batch(readings_df: DataFrame, label: str) -> None:
        # A threshold-sized bucket cannot contain a silence, so its min and max times are enough.
        buckets_df = readings_df.groupBy(
            *DEVICE_KEY, time_bucket("time_utc", SILENCE_THRESHOLD)
        ).agg(F.min("time_utc").alias("first_at"), F.max("time_utc").alias("last_at"))
        contacts_df, existing_contacts_df = (
            buckets_df.select(*CONTACTS.column_names),
            None,
        )
        if not contacts_table.is_new():
            contacts_df = materialize(contacts_df, spark)
            existing_contacts_df = lookup_join(
                contacts_table.read(), contacts_df, DEVICE_KEY, "left_semi"
            )
            contacts_df = contacts_df.unionByName(existing_contacts_df)
        contacts_table.upsert(
            _merge_contact_intervals(contacts_df), label, replacing=existing_contacts_df
        )
        intervals_df, existing_alerts_df = contacts_table.read(), alerts_table.read()
        if existing_contacts_df is not None:
            intervals_df, existing_alerts_df = (
                lookup_join(df, contacts_df, DEVICE_KEY, "left_semi")
                for df in (intervals_df, existing_alerts_df)
            )
        update_alerts(intervals_df, existing_alerts_df)

    def open_stream() -> DataFrame:
        return union_sensor_readings(pace.reader(catalog)).select(
            *DEVICE_KEY, "time_utc"
        )

    run_stream(
        open_stream,
        process_micro_batch,
        [alerts_table, contacts_table],
        pace,
        after_pass=refresh_all_alerts,
    )
    return alerts_table.read()


def stream_phase_alerts(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain phase-change and preparation alerts from the stream of scheduled replies.

    A late or retried reply can change which later replies trigger alerts, so each micro-batch
    recomputes the alerts of every fermentation batch it has replies for.
    """
    catalog = Catalog.of(spark, source)
    received_table = catalog.table(RECEIVED_VERDICTS)
    alerts_table = catalog.table(PHASE_ALERTS)
    initial_states_table = catalog.table(STARTING_STATES)

    def process_micro_batch(replies_df: DataFrame, label: str) -> None:
        catalog.refresh()
        new_df = received_table.append(
            alert_state.get_scheduled_verdicts(replies_df), label
        )
        # Other jobs advance a batch's stored phase, so snapshot its state when it is first seen.
        initial_states_table.append(
            initial_states_table.unseen(
                lookup_join(catalog.batches, new_df, "batch_id", "left_semi")
            ),
            label,
        )
        history_df, existing_alerts_df = (
            lookup_join(table.read(), new_df, "batch_id", "left_semi")
            for table in (received_table, alerts_table)
        )
        verdicts_df = alert_state.with_stored_state(
            keep_latest_attempts(history_df), initial_states_table.read()
        )
        flagged_df = alert_state.with_alert_flags(verdicts_df)
        alerts_table.upsert(
            _build_phase_alerts(flagged_df), label, replacing=existing_alerts_df
        )

    tables = [alerts_table, received_table, initial_states_table]
    run_stream(
        lambda: pace.reader(catalog)(MODEL_REPLIES), process_micro_batch, tables, pace
    )
    return alerts_table.read()


def stream_failure_counts(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain counts of deduplicated failure events per local day, workflow and node."""
    catalog = Catalog.of(spark, source)
    received_table = catalog.table(RECEIVED_FAILURES)
    counts_table = catalog.table(FAILURE_COUNTS)

    def process_micro_batch(incoming_df: DataFrame, label: str) -> None:
        events_df = incoming_df.distinct()
        if not received_table.is_new():
            events_df = materialize(events_df, spark)
            in_time_range = col("failed_at").between(
                *time_range(events_df, "failed_at")
            )
            events_df = events_df.join(
                received_table.read().filter(in_time_range), "event_id", "left_anti"
            )
        partials_df = (
            received_table.append(events_df, label)
            .groupBy(
                local_midnight("failed_at").alias("day_start"),
                "workflow_name",
                "node_name",
            )
            .agg(
                count("*").alias("failures"),
                F.min("failed_at").alias("first_at"),
                F.max("failed_at").alias("last_at"),
            )
        )
        merge_functions = {"failures": F.sum, "first_at": F.min, "last_at": F.max}
        merge_partial_aggregates(
            counts_table, partials_df, "day_start", merge_functions, label
        )

    def open_stream() -> DataFrame:
        return flatten_failure_events(pace.reader(catalog)(ERROR_EVENTS)).select(
            *RECEIVED_FAILURES.column_names
        )

    run_stream(open_stream, process_micro_batch, [counts_table, received_table], pace)
    return counts_table.read().select(
        local_day("day_start").alias("local_day"), *FAILURE_COUNTS.column_names[1:]
    )


def _merge_contact_intervals(intervals_df: DataFrame) -> DataFrame:
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_silence",
            is_true(micros_between(previous_max_end, "first_at") > SILENCE_THRESHOLD),
        )
        .withColumn("spell", count_if("after_silence").over(device_window))
        .groupBy(*DEVICE_KEY, "spell")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )


def _detect_silences(intervals_df: DataFrame, as_of: datetime) -> DataFrame:
    cutoff = timestamp_literal(as_of)
    next_contact = lead("first_at").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("first_at")
    )
    return (
        intervals_df.withColumn(
            "resumed_at", when(next_contact <= cutoff, next_contact)
        )
        .filter(
            micros_between("last_at", coalesce("resumed_at", cutoff))
            > SILENCE_THRESHOLD
        )
        .withColumn("alert_at", add_micros("last_at", SILENCE_THRESHOLD))
    )


def _build_phase_alerts(flagged_df: DataFrame) -> DataFrame:
    cols_by_kind = {
        "phase_change": ("phase_changed", "phase_before", "phase"),
        "prepare": ("announces", "phase", "proposal"),
    }
    alert_structs = (
        when(
            col(flag_col),
            struct(
                *alias_columns(
                    {"kind": lit(kind), "from_phase": from_col, "to_phase": to_col}
                )
            ),
        )
        for kind, (flag_col, from_col, to_col) in cols_by_kind.items()
    )
    alerts_df = flagged_df.select(
        "batch_id", "analysis_time", inline(array(*alert_structs))
    )
    return alerts_df.dropna(subset=["kind"])
