"""Derive a chamber target and an ETA from the model's recommended beer temperature.

The model only supplies the goal temperature. The calculations are done here so they can be verified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    rint,
    signum,
    timestamp_micros,
    try_add,
    unix_micros,
    when,
)

from cellarscope.functions.brewing import TEMPERATURE_PHASES, is_stale
from cellarscope.functions.clock import HOUR, format_local_datetime, add_micros
from cellarscope.functions.columns import is_true
from cellarscope.functions.text import format_template, format_fixed, lines
from cellarscope.operators.asof import Events, window_endpoints
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.analysis.replies import SCHEDULED, parse_verdicts
from cellarscope.plans.batches import BATCH_COLUMNS, PROBE_KEY
from cellarscope.plans.features.control import MIN_STEP_C, with_order_state
from cellarscope.plans.features.gaps import with_fallback_gap, with_stable_gap
from cellarscope.plans.features.state import with_sensor_state
from cellarscope.plans.features.trends import (
    MIN_RAMP_C_PER_HOUR,
    RAMP_WINDOW,
    ramp_per_hour,
)
from cellarscope.session import run_in_parallel
from cellarscope.sources import outbox
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import CONTROLLER, PILL_ID

# Join keys for offers. Including batch_id avoids skew from rows with a null reply_id.
OFFER_KEYS = ["reply_id", "batch_id"]


def target_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend a chamber target for each reply that announces a rest or cold crash.

    The target is the goal temperature minus the stable gap. No recommendation is made if the gap
    is missing or the result is too close to the current target.
    """
    catalog = Catalog.of(spark, source)
    return _build_recommendations(catalog, materialize(announced_goals(catalog)))


def temperature_eta(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate when the beer will reach each reply's goal, using the last six hours' trend.

    The ETA is null if the temperature is flat or moving away from the goal, since extrapolating
    would give a meaningless result.
    """
    catalog = Catalog.of(spark, source)
    return _estimate_goal_arrivals(
        catalog, materialize(_get_temperature_goals(catalog))
    ).drop("cutoff")


def target_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Queue and return target offers for scheduled replies, each with a confirmation button.

    Targets are never applied automatically. An offer only becomes an order when
    ``confirm_button_actions`` receives its button ID.
    """
    catalog = Catalog.of(spark, source)
    goals = materialize(announced_goals(catalog).filter(col("caller") == SCHEDULED))
    offers = materialize(
        goals.join(build_offers(catalog, goals), OFFER_KEYS).select(
            "reply_id",
            "batch_id",
            "cutoff",
            "recommended_target_c",
            "eta_at",
            confirm_button_id().alias("custom_id"),
            offer_text().alias("content"),
        )
    )
    outbox.queue(catalog, "target_offer", offers, "reply_id", "cutoff")
    return offers.drop("cutoff")


def requests_new_target() -> Column:
    """Return whether a parsed reply announces a rest or cold crash and has a goal temperature."""
    needs_target = col("approaching") & col("next_phase").isin(*TEMPERATURE_PHASES)
    return needs_target & isnotnull("goal_c")


def announced_goals(catalog: Catalog) -> DataFrame:
    """Return known batches' replies that match ``requests_new_target``, for ``build_offers``."""
    return _get_temperature_goals(catalog).filter(requests_new_target())


def build_offers(catalog: Catalog, verdicts: DataFrame) -> DataFrame:
    """Per reply that leads to an ``OFFER``: ``recommended_target_c``, ``current_c`` and the ETA.

    The rows are read replies with their batch's devices and their time as ``cutoff``. They are
    read several times, so materialize them first.
    """
    goals = verdicts.filter(requests_new_target()).select(
        "reply_id", *BATCH_COLUMNS, "cutoff", "goal_c", "next_phase"
    )
    targets, etas = run_in_parallel(
        lambda: _build_recommendations(catalog, goals).select(
            *OFFER_KEYS, "recommended_target_c"
        ),
        lambda: _estimate_goal_arrivals(catalog, goals).select(
            "reply_id", "current_c", "eta_hours", "eta_at"
        ),
    )
    return materialize(targets.dropna().join(etas, "reply_id"))


def with_estimate_and_offer(catalog: Catalog, verdicts: DataFrame) -> DataFrame:
    """Add the fallback gap for stale pills and the target offer, if any.

    ``verdicts`` must be materialized probe rows with device state and parsed reply columns.
    """
    with_gaps, offers = run_in_parallel(
        lambda: materialize(
            with_fallback_gap(catalog, verdicts, is_stale("pill_at", "cutoff"))
        ),
        lambda: build_offers(catalog, verdicts),
    )
    return with_gaps.join(offers, OFFER_KEYS, "left")


def offer_text(decimals: int = 1) -> Column:
    """Return the message text for a verdict's offer, or null if it has none."""
    advice = format_template(
        "For {next_phase}, set the chamber to {target} °C to bring the beer to {goal} °C.",
        target=format_fixed("recommended_target_c", decimals),
        goal=format_fixed("goal_c", decimals),
    )
    eta_text = format_template(
        "At its present pace the beer gets there at {t}.",
        t=format_local_datetime("eta_at"),
    )
    text = lines(
        advice, coalesce(eta_text, lit("No clear trend towards that shows yet."))
    )
    return when(isnotnull("recommended_target_c"), text)


def confirm_button_id() -> Column:
    """Return the ID of the button that confirms an offer as an order, or null without an offer."""
    target = when(
        isnotnull("recommended_target_c"), format_fixed("recommended_target_c", 1)
    )
    return format_template("settemp|{batch_id}|{target}|{next_phase}", target=target)


def _build_recommendations(catalog: Catalog, goals: DataFrame) -> DataFrame:
    probes = materialize(
        with_order_state(catalog, goals.select(*BATCH_COLUMNS, "cutoff").distinct())
    )
    gaps = with_stable_gap(catalog, probes, sparse=True).select(
        *PROBE_KEY, "stable_gap_c"
    )
    targets = with_sensor_state(catalog, probes, CONTROLLER, "cutoff").select(
        *PROBE_KEY, "target_c"
    )

    candidate = floor(10 * (col("goal_c") - col("stable_gap_c")) + 0.5) / 10
    outcome = (
        when(candidate.isNull(), "no_gap")
        .when(F.abs(candidate - col("target_c")) < MIN_STEP_C, "too_close")
        .otherwise("recommended")
    )
    return lookup_join(goals, gaps.join(targets, PROBE_KEY), PROBE_KEY).select(
        "reply_id",
        "batch_id",
        "next_phase",
        col("goal_c").alias("recommended_pill_temp_c"),
        "stable_gap_c",
        col("target_c").alias("current_target_c"),
        outcome.alias("outcome"),
        when(outcome == "recommended", candidate).alias("recommended_target_c"),
    )


def _estimate_goal_arrivals(catalog: Catalog, goals: DataFrame) -> DataFrame:
    endpoints = window_endpoints(
        goals,
        ["reply_id", "goal_c", "cutoff"],
        PILL_ID,
        (add_micros("cutoff", -RAMP_WINDOW), "cutoff"),
        Events(catalog.pill_readings),
        "temperature_c",
    )
    rate = ramp_per_hour()
    delta_c = col("goal_c") - col("latest.value")
    has_trend = is_true(
        (F.abs(rate) >= MIN_RAMP_C_PER_HOUR) & (signum(rate) == signum(delta_c))
    )
    eta_hours = when(has_trend, delta_c / rate)
    eta_micros = try_add(unix_micros("cutoff"), rint(eta_hours * HOUR).try_cast("long"))
    return endpoints.select(
        "reply_id",
        "cutoff",
        "goal_c",
        col("latest.value").alias("current_c"),
        rate.alias("rate_c_per_hour"),
        has_trend.alias("has_trend"),
        eta_hours.alias("eta_hours"),
        timestamp_micros(eta_micros).alias("eta_at"),
    )


def _get_temperature_goals(catalog: Catalog) -> DataFrame:
    goals = parse_verdicts(catalog.model_replies).dropna(subset=["goal_c"])
    return lookup_join(goals, catalog.batches, "batch_id", "inner").select(
        "reply_id",
        "caller",
        *BATCH_COLUMNS,
        col("analysis_time").alias("cutoff"),
        "goal_c",
        "approaching",
        "next_phase",
    )
