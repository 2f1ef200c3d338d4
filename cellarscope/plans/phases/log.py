"""Reports on the phase verdict log. Each batch's rows are ordered by timestamp, then log ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    lower,
    struct,
    unix_micros,
    when,
)

from cellarscope.functions.brewing import PHASES, TEMPERATURE_PHASES, phase_number
from cellarscope.functions.clock import HOUR, day_label, micros_between, hours_between
from cellarscope.functions.columns import is_true
from cellarscope.functions.text import format_template, first_non_empty, normalize_name
from cellarscope.operators.keyed import first_per_key, last_per_key
from cellarscope.operators.medians import exact_median
from cellarscope.operators.ordered import (
    Following,
    Previous,
    RunningAggregate,
    RunningSum,
    with_running_aggregates,
    find_islands,
)
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.features.control import with_fresh_temperature
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import PILL_ID

# Beer temperature ranges that confirm a phase. A diacetyl rest is also confirmed by a rise above
# the baseline temperature at stable gravity.
COLD_CRASH_RANGE_C = (0, 4)
REST_RANGE_C = (16, 18)
REST_RISE_RANGE_C = (2, 4)

# Minimum cold crash duration before packaging.
LAGER_COLD_HOURS = 48
ALE_COLD_HOURS = 24


def phase_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each batch's timeline, with one row per run of consecutive identical verdicts."""
    intervals = materialize(
        get_phase_intervals(get_verdict_log(Catalog.of(spark, source)))
    )
    aggregates = {"earlier": RunningSum(lit(1)), "next_from": Following("from_at")}
    end_at = coalesce("next_from", "to_at")
    timeline_line = format_template(
        "• {phase}: {since} - {until}",
        since=day_label("from_at"),
        until=day_label(end_at),
    )
    return with_running_aggregates(
        intervals, ["batch_id"], unix_micros("from_at"), aggregates, ["log_id"]
    ).select(
        "batch_id",
        (col("earlier") + 1).cast("int").alias("seq"),
        "phase",
        "from_at",
        col("to_at").alias("last_seen_at"),
        col("next_from").alias("to_at"),
        col("rows").alias("checks"),
        hours_between("from_at", end_at).alias("hours"),
        timeline_line.alias("timeline_line"),
    )


def phase_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every phase transition with its direction: next, skip, back or unknown."""
    log = _with_running_log_aggregates(
        Catalog.of(spark, source), previous=Previous("phase")
    )
    previous_phase = coalesce("previous", lit(PHASES[0]))
    phase_delta = phase_number("phase") - phase_number(previous_phase)
    direction = (
        when(phase_delta == 1, "next")
        .when(phase_delta > 1, "skip")
        .when(phase_delta < 0, "back")
        .otherwise("unknown")
    )
    return log.filter(col("phase") != previous_phase).select(
        "log_id",
        "batch_id",
        "checked_at",
        previous_phase.alias("from_phase"),
        col("phase").alias("to_phase"),
        direction.alias("direction"),
    )


def phase_gate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate diacetyl rest and cold crash verdicts against the measured beer temperature.

    A setpoint change is not enough. These phases begin only once gravity is stable and the beer
    has reached the expected temperature.
    """
    catalog = Catalog.of(spark, source)
    verdicts = get_verdict_log(catalog).filter(
        col("phase").isin("fg_stable", *TEMPERATURE_PHASES)
    )
    batch_pills = catalog.batches.select("batch_id", PILL_ID)
    verdicts_with_pill = materialize(
        lookup_join(verdicts, batch_pills, "batch_id", "inner")
    )
    checks = materialize(
        with_fresh_temperature(catalog, verdicts_with_pill, "checked_at", "pill_temp_c")
    )

    order_by = ["checked_at", "log_id"]
    is_stable = col("phase") == "fg_stable"
    first_stable = first_per_key(
        checks.filter(is_stable), ["batch_id"], order_by
    ).select(
        "batch_id",
        struct(*order_by).alias("stable_from"),
        col("pill_temp_c").alias("stable_c"),
    )
    was_stable = is_true(col("stable_from") < struct(*order_by))
    beer_temp = col("pill_temp_c")
    baseline_temp = when(was_stable, col("stable_c"))
    is_confirmed = when(
        col("phase") == "cold_crash", beer_temp.between(*COLD_CRASH_RANGE_C)
    ).otherwise(
        beer_temp.between(*REST_RANGE_C)
        | (beer_temp - baseline_temp).between(*REST_RISE_RANGE_C)
    )
    finding = (
        when(~was_stable, "not_stable_before")
        .when(beer_temp.isNull(), "no_fresh_reading")
        .when(is_confirmed, "confirmed")
        .otherwise("temperature_not_reached")
    )
    return lookup_join(checks.filter(~is_stable), first_stable, "batch_id").select(
        "log_id",
        "batch_id",
        col("phase").alias("detected_phase"),
        "pill_temp_c",
        baseline_temp.alias("baseline_c"),
        finding.alias("finding"),
    )


def phase_durations_by_style(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, median and maximum hours that batches spent in each phase, by beer style."""
    catalog = Catalog.of(spark, source)
    batch_durations = (
        _with_running_log_aggregates(catalog, next_check=Following("checked_at"))
        .dropna(subset=["next_check"])
        .groupBy("batch_id", "phase")
        .agg((F.sum(micros_between("checked_at", "next_check")) / HOUR).alias("hours"))
    )
    style = first_non_empty(normalize_name("style_name"), default="unknown").alias(
        "style"
    )
    durations_with_style = lookup_join(
        batch_durations, get_batch_styles(catalog), "batch_id", "inner"
    )
    durations = materialize(durations_with_style.select(style, "phase", "hours"))
    group_keys = ["style", "phase"]
    stats = durations.groupBy(*group_keys).agg(
        count("*").alias("batch_count"),
        avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )
    return stats.join(
        exact_median(durations, group_keys, "hours", slice_width=1), group_keys
    ).select(
        *group_keys,
        "batch_count",
        "mean_hours",
        col("median").alias("median_hours"),
        "max_hours"
    )


def ready_to_package(spark: SparkSession, source: Source) -> DataFrame:
    """Return batches whose latest phase is a cold crash, and when each became ready to package."""
    catalog = Catalog.of(spark, source)
    log = get_verdict_log(catalog)
    latest_intervals = last_per_key(
        get_phase_intervals(log), ["batch_id"], ["from_at", "log_id"]
    )
    is_cold_crash = col("phase") == "cold_crash"
    cold_crashes = lookup_join(
        latest_intervals.filter(is_cold_crash),
        get_batch_styles(catalog),
        "batch_id",
        "inner",
    ).select(
        "batch_id",
        col("from_at").alias("cold_since"),
        hours_between("from_at", "to_at").alias("cold_hours"),
        required_cold_hours().alias("required_hours"),
    )
    meets_min_duration = hours_between("cold_since", "checked_at") >= col(
        "required_hours"
    )
    return (
        lookup_join(log.filter(is_cold_crash), cold_crashes, "batch_id", "inner")
        .groupBy(*cold_crashes.columns)
        .agg(F.min(when(meets_min_duration, col("checked_at"))).alias("ready_at"))
        .withColumn("ready", col("ready_at").isNotNull())
    )


def get_verdict_log(catalog: Catalog) -> DataFrame:
    """Return the phase log's ID, batch, timestamp and ``phase``, dropping rows with nulls."""
    phase = col("detected_phase").alias("phase")
    return catalog.phase_log.select("log_id", "batch_id", "checked_at", phase).dropna()


def get_phase_intervals(log: DataFrame) -> DataFrame:
    """Group each batch's consecutive same-phase verdicts into intervals with ``find_islands``."""
    return find_islands(log, ["batch_id"], "checked_at", "phase", ties=["log_id"])


def get_batch_styles(catalog: Catalog) -> DataFrame:
    """Return each batch's ``style_name``, or null if it has no recipe."""
    styles = catalog.recipes.select("recipe_id", "style_name")
    return lookup_join(catalog.batches, styles, "recipe_id").select(
        "batch_id", "style_name"
    )


def required_cold_hours() -> Column:
    """Return the minimum cold crash hours for the row's ``style_name``."""
    is_lager = lower("style_name").contains("lager")
    return when(is_lager, LAGER_COLD_HOURS).otherwise(ALE_COLD_HOURS)


def _with_running_log_aggregates(
    catalog: Catalog, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        get_verdict_log(catalog),
        ["batch_id"],
        unix_micros("checked_at"),
        aggregates,
        ["log_id"],
    )
