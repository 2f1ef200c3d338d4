"""Replay history day by day. Cutoffs are rows, so one query plan covers all batches and days.

Replays treat the live tables as read-only and never use or modify a batch's stored phase.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lag,
    lit,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from cellarscope.functions.brewing import is_stale
from cellarscope.functions.clock import (
    DAY,
    daily_step_at_or_after,
    day_label,
    days_between,
    micros_between,
    hours_between,
    timestamp_literal,
)
from cellarscope.functions.columns import count_or_zero, is_true, alias_columns
from cellarscope.functions.text import (
    format_template,
    first_non_empty,
    lines,
    non_empty,
    truncate_text,
)
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis import advice, messages
from cellarscope.plans.analysis.model_calls import Model, call_model, filter_unanswered
from cellarscope.plans.analysis.prompts import replay_prompts
from cellarscope.plans.analysis.replies import (
    REPLAYED,
    keep_latest_attempts,
    parse_replies,
)
from cellarscope.plans.batches import (
    PROBE_KEY,
    explode_daily_cutoffs,
    get_replay_batches,
)
from cellarscope.plans.features.control import get_orders_since_start, with_order_state
from cellarscope.plans.features.gaps import estimate_beer_temperature, with_both_gaps
from cellarscope.plans.features.state import get_daily_state
from cellarscope.plans.recipes.context import with_context
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.sensors import PILL, explode_devices

SNAPSHOTS = TableSpec(
    "backtest_snapshots",
    ("batch_id", "cutoff", "yeast_id"),
    """batch_id bigint, cutoff timestamp, yeast_id string, day_label string,
    controller_name string, recipe_name string, pill_points bigint, controller_points bigint,
    control_points bigint, pill_last_at timestamp, pill_stale_hours double,
    pill_battery_percent double, stable_gap_c double, stable_gap_points bigint,
    fallback_gap_c double, fallback_gap_points bigint, fallback_gap_sd double""",
)


def backtest_snapshot(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    start_override: datetime | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Write and return point-in-time snapshots of the analysis inputs per batch and day.

    ``start_override`` overrides the start time of every batch, and ``batch_id`` limits the replay
    to a single batch. All replay jobs accept both parameters.
    """
    catalog = Catalog.of(spark, source)
    batches = get_replay_batches(catalog, start_override, batch_id)
    table = catalog.table(SNAPSHOTS)
    return table.replace(
        build_snapshots(catalog, batches, as_of).select(*table.schema.names)
    )


def build_snapshots(catalog: Catalog, batches: DataFrame, as_of: datetime) -> DataFrame:
    """Return device state, order counts, both gaps and recipe context per batch and replayed day."""
    orders_per_day = (
        get_orders_since_start(catalog, batches, as_of)
        .groupBy(
            "batch_id",
            daily_step_at_or_after("start_date", "changed_at").alias("cutoff"),
        )
        .count()
    )
    running_count = count_or_zero(
        F.sum("count").over(Window.partitionBy("batch_id").orderBy("cutoff"))
    )
    orders = (
        with_order_state(catalog, explode_daily_cutoffs(batches, as_of))
        .join(orders_per_day, PROBE_KEY, "left")
        .select(*PROBE_KEY, "last_order_at", running_count.alias("control_points"))
    )
    state = materialize(
        get_daily_state(catalog, batches, as_of).join(orders, PROBE_KEY)
    )
    context = with_context(catalog, batches).select(
        "batch_id", "yeast_id", "controller_name", "recipe_name"
    )
    return lookup_join(with_both_gaps(catalog, state), context, "batch_id").withColumns(
        {
            "day_label": day_label("cutoff"),
            "pill_last_at": col("pill_at"),
            "pill_stale_hours": hours_between("pill_at", "cutoff"),
            "pill_battery_percent": col("battery_percent"),
        }
    )


def backtest_series(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    start_override: datetime | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Return the bounds of each snapshot's pill and controller time series in the readings tables.

    The series at a cutoff consists of the device's ``points`` readings through ``last_at``.
    ``new_points`` counts the readings since the previous cutoff: those after ``previous_at``, or
    all of them if it is null. Readings are referenced because copying them for every batch and
    day would make the output grow quadratically with a device's age.
    """
    catalog = Catalog.of(spark, source)
    state = get_daily_state(
        catalog, get_replay_batches(catalog, start_override, batch_id), as_of
    )
    window = Window.partitionBy("batch_id", "sensor").orderBy("cutoff")

    def get_sensor_column(name: str) -> Column:
        is_pill = col("sensor") == PILL.name
        return when(is_pill, col(f"pill_{name}")).otherwise(col(f"controller_{name}"))

    points = get_sensor_column("points")
    last_at = get_sensor_column("at")
    bounds = {
        "day": days_between("start_date", "cutoff").cast("int"),
        "points": points,
        "last_at": last_at,
        "new_points": points - lag(points, default=0).over(window),
        "previous_at": lag(last_at).over(window),
    }
    return explode_devices(state).select(
        *PROBE_KEY, "sensor", "device_id", *alias_columns(bounds)
    )


def backtest_report(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    start_override: datetime | None = None,
    batch_id: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Queue and return one test message per batch and day, from readings and recorded replies.

    If ``model`` is provided, it is first called for the days that have no reply yet.
    """
    catalog = Catalog.of(spark, source)
    daily_results = _evaluate_replay_days(
        catalog, get_replay_batches(catalog, start_override, batch_id), as_of, model
    )
    report = daily_results.select(
        *PROBE_KEY,
        "reply_id",
        "detected_phase",
        "next_phase",
        "gravity_sg",
        "pill_temp_c",
        "controller_temp_c",
        "target_c",
        is_stale("pill_at", "cutoff").alias("pill_is_stale"),
        _format_test_message(
            lines(messages.packaging_line(), messages.stale_warning())
        ).alias("content"),
    )
    return _queue_replay_threads(catalog, "backtest", report, as_of)


def backtest_advice(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    start_override: datetime | None = None,
    batch_id: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Queue and return test messages like ``backtest_report``, including each day's advice.

    Advice covers the estimated beer temperature when the pill is stale, packaging readiness, and
    the recommended target with its ETA. It is marked as simulated and has no confirmation button.
    """
    catalog = Catalog.of(spark, source)
    batches = get_replay_batches(catalog, start_override, batch_id)
    daily_results = materialize(_evaluate_replay_days(catalog, batches, as_of, model))
    content = _format_test_message(
        lines(messages.stale_warning(), messages.estimate_line()),
        messages.packaging_line(),
        format_template("[Simulated] {offer}", offer=advice.offer_text(decimals=2)),
    )
    report = advice.with_estimate_and_offer(catalog, daily_results).select(
        *PROBE_KEY,
        "reply_id",
        hours_between("pill_at", "cutoff").alias("pill_stale_hours"),
        when(is_stale("pill_at", "cutoff"), estimate_beer_temperature()).alias(
            "estimated_beer_temp_c"
        ),
        is_true("ready_to_package").alias("ready_to_package"),
        "recommended_target_c",
        when(isnotnull("recommended_target_c"), col("goal_c")).alias("goal_c"),
        "eta_hours",
        content.alias("content"),
    )
    return _queue_replay_threads(catalog, "backtest_advice", report, as_of)


def get_replayed_verdicts(catalog: Catalog) -> DataFrame:
    """Return the latest model verdict for each batch and replayed ``cutoff``."""
    verdict_columns = (
        "phase",
        "next_phase",
        "reasoning",
        "ready_to_package",
        "approaching",
        "goal_c",
    )
    replies = parse_replies(catalog.model_replies.filter(col("caller") == REPLAYED))
    latest = keep_latest_attempts(
        replies.select("batch_id", "analysis_time", "reply_id", *verdict_columns)
    )
    return latest.withColumnRenamed("analysis_time", "cutoff")


def _evaluate_replay_days(
    catalog: Catalog, batches: DataFrame, as_of: datetime, model: Model | None
) -> DataFrame:
    """Return device state and verdict per replayed day, prompting only for days without a reply."""
    if model is not None:
        days = explode_daily_cutoffs(batches, as_of).select(
            *PROBE_KEY, col("cutoff").alias("analysis_time")
        )
        pending_days = materialize(
            filter_unanswered(catalog, days, REPLAYED).select(*PROBE_KEY)
        )
        pending_batches = lookup_join(batches, pending_days, "batch_id", "left_semi")
        call_model(
            catalog,
            model,
            replay_prompts(catalog, pending_batches, as_of, pending_days),
            REPLAYED,
        )
    return (
        get_daily_state(catalog, batches, as_of, "beer_name")
        .join(get_replayed_verdicts(catalog), PROBE_KEY, "left")
        .withColumn("detected_phase", coalesce("phase", lit("unknown")))
    )


def _queue_replay_threads(
    catalog: Catalog, topic: str, report: DataFrame, as_of: datetime
) -> DataFrame:
    """Queue each batch's daily messages as one thread and return them without ``reply_id``.

    The thread ID includes the replay's end time and a content hash, so identical replays are
    deduplicated and any difference produces a complete new thread.
    """
    report = materialize(report)
    end_time = timestamp_literal(as_of)
    digest = bit_xor(xxhash64("cutoff", "reply_id", "content"))
    replay_hash = F.hex(digest.over(Window.partitionBy("batch_id")))
    threaded = report.withColumns(
        {
            "replay": outbox.thread_of("batch_id", unix_micros(end_time), replay_hash),
            "seq": row_number().over(Window.partitionBy("batch_id").orderBy("cutoff")),
            "is_last": micros_between("cutoff", end_time) < DAY,
        }
    )
    outbox.queue(catalog, topic, threaded, "replay", "cutoff", is_test=True)
    return report.drop("reply_id")


def _format_test_message(notices: Column, *footer_lines: Column) -> Column:
    beer = first_non_empty("beer_name", default="-")
    return truncate_text(
        lines(
            format_template(
                "[TEST] Replay of {beer} up to {day}",
                beer=beer,
                day=day_label("cutoff"),
            ),
            concat_ws(
                ", ",
                format_template("phase: {detected_phase}"),
                format_template("next: {next_phase}"),
            ),
            non_empty(notices),
            messages.readings_line(),
            first_non_empty("reasoning", default="-"),
            *footer_lines,
        )
    )
