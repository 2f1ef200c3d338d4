"""Apply stop commands and send the brewer a summary of each stopped batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, isnull, when

from cellarscope.functions.brewing import abv_percent
from cellarscope.functions.clock import days_between
from cellarscope.functions.columns import earliest_non_null, latest_non_null
from cellarscope.functions.text import (
    format_template,
    format_fixed,
    lines,
    or_dash,
    truncate_text,
)
from cellarscope.operators.intervals import period_join
from cellarscope.operators.keyed import collect_in_order
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import BATCH_COLUMNS
from cellarscope.plans.chat import inbox
from cellarscope.plans.chat.lifecycle import apply_stops, apply_starts_and_stops
from cellarscope.plans.features.control import get_target_orders
from cellarscope.plans.phases.log import get_phase_intervals, get_verdict_log
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.sensors import CONTROLLER_ID, PILL, PILL_ID
from cellarscope.sources.table import apply_with_journal

# One row per stopped batch, plus a row with a null batch_id for each unmatched command.
STOP_SUMMARIES = TableSpec(
    "stop_summaries",
    ("message_id",),
    f"""batch_id bigint, message_id string, stopped_at timestamp, og double, fg double,
    abv_percent double, days double, target_changes bigint, timeline string, pill string,
    {PILL_ID} string""",
)


def stop_batch_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Stop each named pill's active batches and summarise gravity, duration, orders and phases.

    Every command gets a response in the outbox, even if it matched no active batch. If
    ``slash_batch_lifecycle`` is also used, run it first; the batches it stopped are summarised.
    """
    catalog = Catalog.of(spark, source)
    journal = catalog.table(STOP_SUMMARIES)

    def build_summaries() -> DataFrame:
        commands = inbox.slash_commands(
            catalog, [inbox.STOP], pill=inbox.option("pill"), stopped_at="received_at"
        )
        stops = materialize(
            inbox.with_named_device(catalog, journal.unseen(commands), PILL)
        )
        updated_batches = apply_stops(catalog.batches, stops).withColumnRenamed(
            "stopped_by", "message_id"
        )
        stop_times = stops.select("message_id", "stopped_at")
        stopped_batches = lookup_join(
            updated_batches.select(*BATCH_COLUMNS, "message_id"),
            stop_times,
            "message_id",
            "inner",
        )
        return stops.join(
            _summarize_stopped_batches(catalog, materialize(stopped_batches)),
            "message_id",
            "left",
        )

    def apply_and_notify(summaries: DataFrame, label: str) -> None:
        apply_starts_and_stops(
            catalog, None, summaries.dropna(subset=["batch_id"]), label
        )
        thread = outbox.thread_of("message_id", "batch_id")
        reports = summaries.withColumn("content", _format_report())
        outbox.queue(catalog, "stop_summary", reports, thread, "stopped_at")

    apply_with_journal(journal, build_summaries, apply_and_notify)
    return journal.read().dropna(subset=["batch_id"]).drop("pill", PILL_ID)


def build_stop_reports(catalog: Catalog, stops: DataFrame) -> DataFrame:
    """Build a ``report`` on the batches closed by each applied stop command, by ``message_id``."""
    stop_times = stops.select("message_id", col("received_at").alias("stopped_at"))
    batches = catalog.batches.select(
        *BATCH_COLUMNS, col("stopped_by").alias("message_id")
    )
    summaries = _summarize_stopped_batches(
        catalog, materialize(lookup_join(batches, stop_times, "message_id", "inner"))
    )
    report = lines(collect_in_order(["batch_id"], _format_summary()))
    return summaries.groupBy("message_id").agg(report.alias("report"))


def _summarize_stopped_batches(
    catalog: Catalog, stopped_batches: DataFrame
) -> DataFrame:
    def join_batch_periods(
        df: DataFrame, time_col: str, join_keys: dict[str, str]
    ) -> DataFrame:
        return period_join(
            df, time_col, stopped_batches, ("start_date", "stopped_at"), join_keys
        )

    gravities = (
        join_batch_periods(catalog.pill_readings, "time_utc", {"device_id": PILL_ID})
        .groupBy("batch_id")
        .agg(
            earliest_non_null("gravity_sg").alias("og"),
            latest_non_null("gravity_sg").alias("fg"),
        )
    )
    order_counts = (
        join_batch_periods(
            get_target_orders(catalog), "changed_at", {"device_id": CONTROLLER_ID}
        )
        .groupBy("batch_id")
        .agg(count("*").alias("target_changes"))
    )
    verdict_log = get_verdict_log(catalog).withColumnRenamed("batch_id", "logged_for")
    phases = collect_in_order(["from_at", "log_id"], col("phase"))
    timelines = (
        get_phase_intervals(
            join_batch_periods(verdict_log, "checked_at", {"logged_for": "batch_id"})
        )
        .groupBy("batch_id")
        .agg(concat_ws(">", phases).alias("timeline"))
    )
    duration_days = days_between("start_date", "stopped_at").alias("days")
    return (
        stopped_batches.select("batch_id", "message_id", duration_days)
        .join(
            gravities.withColumn("abv_percent", abv_percent("og", "fg")),
            "batch_id",
            "left",
        )
        .join(order_counts, "batch_id", "left")
        .join(timelines, "batch_id", "left")
        .fillna({"target_changes": 0, "timeline": ""})
    )


def _format_summary() -> Column:
    return lines(
        format_template(
            "Batch {batch_id} is done after {days} days.", days=format_fixed("days", 1)
        ),
        format_template(
            "gravity: {og} → {fg}, {abv}% ABV",
            og=format_fixed("og", 3),
            fg=format_fixed("fg", 3),
            abv=format_fixed("abv_percent", 1),
        ),
        format_template("phases: {timeline}"),
        format_template("target changes: {target_changes}"),
    )


def _format_report() -> Column:
    no_batch_message = format_template(
        "Pill {pill} has no active batch.", pill=or_dash("pill")
    )
    return truncate_text(
        when(isnull("batch_id"), no_batch_message).otherwise(_format_summary())
    )
