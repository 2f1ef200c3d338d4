"""Compare the model's advice and transition warnings with actual outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    stack,
    struct,
    timestamp_micros,
    when,
)

from cellarscope.functions.clock import DAY, time_bucket, hours_between, add_micros
from cellarscope.functions.columns import is_true, alias_columns
from cellarscope.functions.text import parse_decimal
from cellarscope.operators.asof import Events, as_of_join
from cellarscope.operators.intervals import (
    prefilter_by_windows,
    period_join,
    window_join,
)
from cellarscope.operators.keyed import first_per_key, last_per_key
from cellarscope.operators.ordered import Following
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis.advice import OFFER_KEYS, announced_goals, build_offers
from cellarscope.plans.analysis.alert_state import proposed_phase
from cellarscope.plans.analysis.replies import REPLAYED, SCHEDULED, parse_verdicts
from cellarscope.plans.batches import get_ownership_periods
from cellarscope.plans.features.control import get_target_orders
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import CONTROLLER_ID, PILL, PILL_ID


def advice_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return each recommended target and ETA with the next order and the actual time to goal.

    Both lookups cover the period after the reply and before the pill is reassigned to another
    batch. The goal is reached at the first reading at or beyond it, whether or not an order was
    issued.
    """
    catalog = Catalog.of(spark, source)
    goals = materialize(announced_goals(catalog))
    ownership_ends = get_ownership_periods(catalog.batches, PILL).select(
        "batch_id", "owned_through"
    )
    advice = materialize(
        lookup_join(
            goals.join(build_offers(catalog, goals), OFFER_KEYS),
            ownership_ends,
            "batch_id",
        )
    )

    parsed_orders = get_target_orders(catalog).select(
        "device_id", "changed_at", "log_id", parse_decimal("new_value").alias("target")
    )
    deduplicated_orders = first_per_key(
        parsed_orders.dropna(), ["device_id", "changed_at"], ["log_id"]
    )
    next_order = Following(struct("changed_at", "target"))
    advice_with_orders = as_of_join(
        advice,
        CONTROLLER_ID,
        "cutoff",
        Events(deduplicated_orders, time="changed_at"),
        order=next_order,
    )
    order = when(~is_true(col("order.changed_at") > col("owned_through")), col("order"))
    elapsed_hours = hours_between("cutoff", "reached_at")
    hours_to_goal = when(col("current_c") == col("goal_c"), 0.0).otherwise(
        elapsed_hours
    )
    return advice_with_orders.join(
        _find_goal_reached_times(catalog, advice), "reply_id", "left"
    ).select(
        "reply_id",
        "batch_id",
        "caller",
        "recommended_target_c",
        "goal_c",
        "current_c",
        "eta_hours",
        order["changed_at"].alias("ordered_at"),
        order["target"].alias("ordered_c"),
        hours_to_goal.alias("reached_hours"),
    )


def transition_warning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report transition warning counts and lead times per caller, batch and phase.

    ``outcome`` is ``not_entered`` for a predicted phase that has not started, ``initial`` for the
    phase of a batch's first verdict, and otherwise ``warned`` or ``unwarned``.
    """
    catalog = Catalog.of(spark, source)
    history_keys = ["caller", "batch_id"]
    analysis_time = col("analysis_time")
    phase_keys = [*history_keys, "phase"]
    replies = catalog.model_replies.filter(col("caller").isin(SCHEDULED, REPLAYED))
    verdicts = parse_verdicts(
        lookup_join(replies, catalog.batches, "batch_id", "left_semi")
    ).select(
        *history_keys,
        analysis_time,
        "reply_id",
        "phase",
        proposed_phase().alias("proposal")
    )
    latest = last_per_key(verdicts, [*history_keys, "analysis_time"], ["reply_id"])
    unpivoted = stack(lit(2), "phase", lit(True), "proposal", lit(False))
    phase_events = materialize(
        latest.select(
            *history_keys, analysis_time, unpivoted.alias("phase", "is_in")
        ).dropna()
    )
    entry_times = phase_events.groupBy(*phase_keys).agg(
        F.min(when(col("is_in"), analysis_time)).alias("entered_at")
    )
    is_warning = ~col("is_in") & ~is_true(analysis_time >= col("entered_at"))
    first_verdict_at = F.min("entered_at").over(Window.partitionBy(*history_keys))
    outcome = (
        when(isnull("entered_at"), "not_entered")
        .when(col("entered_at") == first_verdict_at, "initial")
        .when(col("warnings") > 0, "warned")
        .otherwise("unwarned")
    )
    return (
        lookup_join(phase_events, entry_times, phase_keys)
        .groupBy(*phase_keys, "entered_at")
        .agg(
            *alias_columns(
                {
                    "warnings": count_if(is_warning),
                    "warned_at": F.min(when(is_warning, analysis_time)),
                }
            )
        )
        .withColumns(
            {"lead_hours": hours_between("warned_at", "entered_at"), "outcome": outcome}
        )
    )


def _find_goal_reached_times(catalog: Catalog, advice: DataFrame) -> DataFrame:
    """Return ``reached_at`` per reply, using daily min/max values to prune the search to two days."""
    goal = col("goal_c")
    current = col("current_c")
    join_keys = {"device_id": PILL_ID}

    def reaches_goal(min_col: str, max_col: str) -> Column:
        warmed_to_goal = (current < goal) & (col(max_col) >= goal)
        return warmed_to_goal | ((current > goal) & (col(min_col) <= goal))

    def day_start(time_col: str) -> Column:
        return timestamp_micros(time_bucket(time_col, DAY) * DAY).alias("day")

    readings = catalog.pill_readings.select(
        "device_id", "time_utc", "temperature_c"
    ).dropna()
    daily_ranges = readings.groupBy("device_id", day_start("time_utc")).agg(
        F.min("temperature_c").alias("lowest"), F.max("temperature_c").alias("highest")
    )
    goals = advice.select("reply_id", PILL_ID, "cutoff", "owned_through", goal, current)
    candidate_days = (
        period_join(
            daily_ranges,
            "day",
            goals,
            (add_micros("cutoff", 1), "owned_through"),
            join_keys,
        )
        .filter(reaches_goal("lowest", "highest"))
        .groupBy(*goals.columns)
        .agg(F.min("day").alias("day"))
    )
    windows = materialize(candidate_days.union(goals.select("*", day_start("cutoff"))))
    day_end = add_micros("day", DAY - 1)
    bounds = (greatest("day", add_micros("cutoff", 1)), least(day_end, "owned_through"))
    candidate_readings = prefilter_by_windows(
        readings, "time_utc", windows, bounds, join_keys, DAY
    )
    return (
        window_join(candidate_readings, "time_utc", windows, bounds, join_keys, DAY)
        .filter(reaches_goal("temperature_c", "temperature_c"))
        .groupBy("reply_id")
        .agg(F.min("time_utc").alias("reached_at"))
    )
