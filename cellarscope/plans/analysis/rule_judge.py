"""Rule-based phase classifier that applies the prompt's criteria to a smoothed curve, without an LLM.

The daily ``phase_rules`` label each day independently. Advice needs to be more stable, so this
classifier uses medians to suppress spikes, compares the fermentation rate with the batch's own peak,
never reverts to an earlier phase, and keeps the last known phase when a pill stops reporting.

The phase is derived from pill readings only. The advice also uses the recipe's steps and dry hops,
the yeast's working range, and the latest target temperature set by the brewer.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    first,
    get,
    greatest,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    transform,
    when,
)

from cellarscope.functions.brewing import (
    PHASES,
    STUCK_ATTENUATION_PERCENT,
    attenuation_percent,
    is_stale,
    phase_number,
)
from cellarscope.functions.clock import (
    HOUR,
    day_label,
    days_between,
    micros_between,
    floor_div,
    hours_between,
    timestamp_literal,
)
from cellarscope.functions.columns import is_true, alias_columns
from cellarscope.functions.text import (
    parse_decimal,
    format_template,
    format_fixed,
    or_dash,
)
from cellarscope.operators.keyed import collect_in_order
from cellarscope.plans.batches import is_active, get_readings_since_start
from cellarscope.plans.features.control import get_orders_since_start
from cellarscope.plans.features.state import with_current_state
from cellarscope.plans.phases import log, rules
from cellarscope.plans.recipes.context import with_context
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.sensors import PILL

STEP = 4 * HOUR
STEPS_PER_DAY = 6

# Minimum attenuation, in percent, to leave the lag phase and to qualify as peak fermentation.
LAG_END_ATTENUATION_PERCENT = 2
PEAK_MIN_ATTENUATION_PERCENT = 15

# Peak fermentation ends once the gravity drop rate falls below this fraction of the batch's maximum.
PEAK_SHARE = 0.8

# A transition is approaching when the daily gravity drop is this small, or a rest has lasted this long.
NEARLY_FLAT_DROP = 0.003
REST_HOURS = 48

# A low-attenuation yeast may finish this many points below its rating without counting as stuck.
YEAST_ATTENUATION_TOLERANCE = 10

PREP_ACTIONS = {
    "fg_stable": "Confirm the final gravity with a hand sample.",
    "diacetyl_rest": "Raise the chamber's target for the rest.",
    "cold_crash": "Guard the airlock against suck-back, then lower the target.",
}


def compute_rule_verdicts(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Return a rule-based verdict per active batch, with the columns of a parsed model reply."""
    batches = catalog.batches.filter(is_active())
    step_state = struct("phase", "attenuation", "day_drop", "beer_c")
    phase_periods = (
        _compute_phase_steps(catalog, batches, as_of)
        .groupBy("batch_id", "phase")
        .agg(
            F.min("from_at").alias("from_at"),
            F.max("to_at").alias("to_at"),
            max_by(step_state, "step").alias("latest"),
        )
    )
    timeline_entry = format_template(
        "• {phase}: {since} - {until} | attenuation reached {percent}%",
        since=day_label("from_at"),
        until=day_label("to_at"),
        percent=format_fixed("latest.attenuation", 0),
    )
    histories = phase_periods.groupBy("batch_id").agg(
        max_by("latest", "to_at").alias("latest"),
        hours_between(F.max("from_at"), F.max("to_at")).alias("hours"),
        is_stale(F.max("to_at"), timestamp_literal(as_of)).alias("is_stale"),
        collect_in_order(["from_at"], timeline_entry).alias("timeline"),
    )
    order = struct("changed_at", "log_id", parse_decimal("new_value").alias("target_c"))
    latest_orders = (
        get_orders_since_start(catalog, batches, as_of)
        .filter(order["target_c"].isNotNull())
        .groupBy("batch_id")
        .agg(F.max(order).alias("order"))
    )
    return (
        with_context(
            catalog, with_current_state(catalog, batches, as_of), one_yeast=True
        )
        .withColumnRenamed("attenuation", "yeast_attenuation")
        .join(latest_orders, "batch_id", "left")
        .join(histories.select("*", "latest.*"), "batch_id", "left")
        .select("batch_id", *alias_columns(_build_verdict_columns()))
    )


def _compute_phase_steps(
    catalog: Catalog, batches: DataFrame, as_of: datetime
) -> DataFrame:
    """Bucket each batch's readings into steps back from ``as_of``, labelled with the phase reached."""
    steps = (
        get_readings_since_start(catalog, batches, PILL, as_of)
        .dropna(subset=["gravity_sg", "temperature_c"])
        .groupBy(
            "batch_id",
            (
                -floor_div(micros_between("time_utc", timestamp_literal(as_of)), STEP)
            ).alias("step"),
        )
        .agg(
            F.min("time_utc").alias("from_at"),
            F.max("time_utc").alias("to_at"),
            percentile_approx("gravity_sg", 0.5, 100).alias("gravity"),
            percentile_approx("temperature_c", 0.5, 100).alias("beer_c"),
        )
    )
    batch_window = Window.partitionBy("batch_id").orderBy("step")

    def drop_per_day(lookback_steps: int, min_steps: int) -> Column:
        baseline = first(struct("step", "gravity")).over(
            batch_window.rangeBetween(-lookback_steps, 0)
        )
        elapsed_steps = col("step") - baseline["step"]
        drop = baseline["gravity"] - col("gravity")
        return when(elapsed_steps >= min_steps, drop * STEPS_PER_DAY / elapsed_steps)

    step_metrics = steps.withColumns(
        {
            "attenuation": attenuation_percent(
                first("gravity").over(batch_window), "gravity"
            ),
            "pace": drop_per_day(2, min_steps=1),
            "day_drop": drop_per_day(STEPS_PER_DAY, min_steps=STEPS_PER_DAY // 2),
        }
    )
    attenuation = col("attenuation")
    drop_rate = col("pace")
    beer_c = col("beer_c")
    is_flat = (F.abs("day_drop") < rules.FLAT_DROP_THRESHOLD) & (
        attenuation >= rules.STARTED_MIN_ATTENUATION_PERCENT
    )
    stable_c = first(when(is_flat, beer_c), ignorenulls=True).over(batch_window)
    candidate_phase = (
        when(
            stable_c.isNotNull() & (beer_c <= max(log.COLD_CRASH_RANGE_C)), "cold_crash"
        )
        .when(beer_c - stable_c >= min(log.REST_RISE_RANGE_C), "diacetyl_rest")
        .when(is_flat, "fg_stable")
        .when(~is_true(attenuation >= LAG_END_ATTENUATION_PERCENT), "lag")
        .when(attenuation < PEAK_MIN_ATTENUATION_PERCENT, "active_ferment")
        .when(
            drop_rate < PEAK_SHARE * F.max(drop_rate).over(batch_window),
            "slowing_ferment",
        )
        .otherwise("high_krausen")
    )
    max_phase_number = F.max(phase_number("phase")).over(batch_window).cast("int")
    labelled = step_metrics.withColumn("phase", candidate_phase)
    return labelled.withColumn("phase", element_at(lit(list(PHASES)), max_phase_number))


def _first_matching_step_temperature(predicate: Callable[[Column], Column]) -> Column:
    """Return the first matching recipe step temperature after the initial step, or null."""
    matching_temps = F.filter(
        "steps.stepTemp", lambda temp_c, index: (index > 0) & predicate(temp_c)
    )
    return get(matching_temps, 0)


def _due_dry_hops() -> Column:
    def is_due(hop: Column) -> Column:
        return (hop["hop_day"] - days_between("start_date", "cutoff")).between(0, 1)

    def format_action(hop: Column) -> Column:
        grams = format_fixed(hop["amount_g"], 0)
        day = format_fixed(hop["hop_day"], 0)
        name = or_dash(hop["hop_name"])
        return format_template(
            "Dry hop with {g} g of {name} on day {day}.", g=grams, name=name, day=day
        )

    return coalesce(transform(F.filter("dry_hops", is_due), format_action), array())


def _build_verdict_columns() -> dict[str, Column]:
    phase = col("phase")
    hours = col("hours")
    beer_c = col("beer_c")
    # A requested target overrides the reported one until the controller's next reading.
    is_pending = ~is_true(col("order.changed_at") <= col("controller_at"))
    target_c = coalesce(when(is_pending, col("order.target_c")), "target_c")
    is_chilling = phase.isin("fg_stable", "diacetyl_rest") & (
        target_c <= max(log.COLD_CRASH_RANGE_C)
    )
    stuck_threshold = least(
        lit(STUCK_ATTENUATION_PERCENT),
        col("yeast_attenuation") - YEAST_ATTENUATION_TOLERANCE,
    )
    is_stuck = (phase == "fg_stable") & (col("attenuation") < stuck_threshold)
    next_phase = (
        when(is_chilling, "cold_crash")
        .when(
            (phase == "slowing_ferment") & (col("day_drop") < NEARLY_FLAT_DROP),
            "fg_stable",
        )
        .when((phase == "fg_stable") & ~is_stuck, "diacetyl_rest")
        .when((phase == "diacetyl_rest") & (hours >= REST_HOURS), "cold_crash")
    )
    default_rest_c = greatest(
        F.round(beer_c + sum(log.REST_RISE_RANGE_C) / 2), lit(min(log.REST_RANGE_C))
    )
    planned_rest_c = _first_matching_step_temperature(
        lambda temp_c: temp_c > get("steps.stepTemp", 0)
    )
    planned_crash_c = _first_matching_step_temperature(
        lambda temp_c: temp_c <= max(log.COLD_CRASH_RANGE_C)
    )
    phase_targets = {
        "diacetyl_rest": coalesce(planned_rest_c, least(default_rest_c, "max_temp_c")),
        "cold_crash": coalesce(planned_crash_c, lit(sum(log.COLD_CRASH_RANGE_C) / 2)),
    }
    is_fermenting = phase_number("phase") < phase_number(lit("fg_stable"))
    is_out_of_range = is_fermenting & ~beer_c.between(
        col("min_temp_c"), col("max_temp_c")
    )

    def build_next_phase_cases(values_by_phase: dict) -> list[Column]:
        return [
            when(next_phase == phase_name, value)
            for phase_name, value in values_by_phase.items()
        ]

    prep_actions = array_compact(array(*build_next_phase_cases(PREP_ACTIONS)))
    readings_summary = format_template(
        "Attenuation is {percent}% and the beer is at {c} °C.",
        percent=format_fixed("attenuation", 1),
        c=format_fixed("beer_c", 1),
    )
    findings = (
        when(phase.isNull(), "The pill has sent nothing usable yet.").otherwise(
            readings_summary
        ),
        when(is_out_of_range, "That is outside the yeast's working range."),
        when(is_chilling, "The chamber has been set to chill it."),
        when(is_stuck, "The fermentation looks stuck."),
        when(col("is_stale"), "The pill is silent, so this is its last known state."),
    )
    return {
        "phase": coalesce(phase, lit("unknown")),
        "next_phase": next_phase,
        "approaching": next_phase.isNotNull(),
        "ready_to_package": is_true(
            (phase == "cold_crash") & (hours >= log.required_cold_hours())
        ),
        "goal_c": coalesce(*build_next_phase_cases(phase_targets)),
        "prep_actions": concat(prep_actions, _due_dry_hops()),
        "timeline": coalesce("timeline", array()),
        "reasoning": concat_ws(" ", *findings),
    }
