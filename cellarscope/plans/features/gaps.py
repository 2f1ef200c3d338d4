"""Compute the temperature gap: beer temperature minus chamber temperature.

Fermentation produces heat, so the two temperatures differ. The *stable* gap converts a desired beer
temperature into a chamber target. The *fallback* gap estimates beer temperature for a stale pill.
"""

from datetime import datetime
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from cellarscope.functions.brewing import is_stale, round_target
from cellarscope.functions.clock import (
    DAY,
    HOUR,
    time_bucket,
    micros_between,
    hours_between,
    add_micros,
)
from cellarscope.functions.columns import is_true, alias_columns
from cellarscope.functions.statistics import moments, pooled_deviation, pooled_mean
from cellarscope.operators.asof import after_is_nearer
from cellarscope.operators.intervals import (
    prefilter_by_windows,
    period_join,
    window_join,
)
from cellarscope.operators.keyed import union_all
from cellarscope.operators.ordered import Following, Previous, with_running_aggregates
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import PROBE_KEY, explode_daily_cutoffs
from cellarscope.plans.features.alignment import (
    PAIR_TOLERANCE,
    pair_readings_within_tolerance,
)
from cellarscope.plans.features.control import with_order_state
from cellarscope.plans.features.state import get_daily_state
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import CONTROLLER_ID, PILL_ID

# How long beer temperature lags chamber temperature after a target change.
SETTLING_TIME = 2 * HOUR
STABLE_WINDOW = 12 * HOUR

FALLBACK_WINDOW = 48 * HOUR
STEADY_THRESHOLD_C = 0.15
MIN_FALLBACK_POINTS = 3

STABLE_COLUMNS = (
    "stable_gap_points",
    "stable_gap_c",
    "strict_gap_points",
    "strict_gap_c",
)
FALLBACK_COLUMNS = ("fallback_gap_points", "fallback_gap_c", "fallback_gap_sd")


class _TimelineEntryType(IntEnum):
    """Row type in a rig's timeline; the value breaks ties between equal timestamps."""

    OPENING = 0
    CHAMBER = 1
    BEER = 2
    CLOSING = 3


def stable_gap(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean gap over the twelve hours before each daily cutoff, after settling time.

    A pill reading at the cutoff may pair with a controller reading just after it. The ``strict``
    columns exclude those pairs, so readings after the cutoff cannot change them.
    """
    catalog = Catalog.of(spark, source)
    probes = with_order_state(catalog, explode_daily_cutoffs(catalog.batches, as_of))
    return with_stable_gap(catalog, probes).select(
        *PROBE_KEY, "window_start", *STABLE_COLUMNS
    )


def fallback_gap(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the gap per daily cutoff from the last steady pill readings at the current target."""
    catalog = Catalog.of(spark, source)
    return _compute_daily_fallback_gaps(catalog, as_of).select(
        *PROBE_KEY, *FALLBACK_COLUMNS
    )


def estimated_beer_temp(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return beer temperature per daily cutoff: measured, or chamber temperature plus fallback gap.

    Gravity is never estimated; a stale pill's last value is carried forward along with its age.
    """
    catalog = Catalog.of(spark, source)
    return _compute_daily_fallback_gaps(
        catalog, as_of, needed=is_stale("pill_at", "cutoff")
    ).select(
        *PROBE_KEY,
        hours_between("pill_at", "cutoff").alias("pill_stale_hours"),
        *alias_columns(best_beer_temperature()),
        "gravity_sg",
    )


def estimate_error_backtest(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the estimation error as if each working pill had stopped reporting a day earlier."""
    catalog = Catalog.of(spark, source)
    batch_window = Window.partitionBy("batch_id").orderBy("cutoff")
    previous_day_gap = lag(usable_fallback_gap()).over(batch_window)
    both_fresh = ~is_stale("pill_at", "cutoff") & ~is_stale("controller_at", "cutoff")
    absolute_error = F.abs(
        col("controller_temp_c") + previous_day_gap - col("pill_temp_c")
    )
    return (
        _compute_daily_fallback_gaps(catalog, as_of)
        .select("batch_id", when(both_fresh, absolute_error).alias("error_c"))
        .dropna()
        .groupBy("batch_id")
        .agg(
            count("*").alias("cases"),
            avg("error_c").alias("mean_error_c"),
            F.max("error_c").alias("max_error_c"),
        )
    )


def usable_fallback_gap() -> Column:
    """Return the fallback gap, or null if it has fewer than ``MIN_FALLBACK_POINTS`` samples."""
    return when(
        col("fallback_gap_points") >= MIN_FALLBACK_POINTS, col("fallback_gap_c")
    )


def estimate_beer_temperature() -> Column:
    """Estimate beer temperature from chamber temperature; null if there is no usable gap."""
    return col("controller_temp_c") + usable_fallback_gap()


def best_beer_temperature() -> dict[str, Column]:
    """Return ``beer_temp_c`` and its ``source``: the pill reading, or the estimate if stale."""
    pill_is_stale = is_stale("pill_at", "cutoff")
    estimate = estimate_beer_temperature()
    source = (
        when(col("pill_at").isNull(), "no_pill")
        .when(~pill_is_stale, "measured")
        .when(estimate.isNotNull(), "estimated")
        .otherwise("not_estimable")
    )
    temperature = when(pill_is_stale, estimate).otherwise(col("pill_temp_c"))
    return {"source": source, "beer_temp_c": temperature}


def gap_lookback_start() -> Column:
    """Return the lookback start for the stable gap and, if the pill is stale, the fallback gap."""
    fallback_start = when(
        is_stale("pill_at", "cutoff"), add_micros("pill_at", -FALLBACK_WINDOW)
    )
    return least(add_micros("cutoff", -STABLE_WINDOW - PAIR_TOLERANCE), fallback_start)


def with_stable_gap(
    catalog: Catalog, probes: DataFrame, sparse: bool = False
) -> DataFrame:
    """Add ``window_start`` and ``STABLE_COLUMNS`` to distinct probes that include order state.

    Set ``sparse`` when the probes cover little of the history, to filter readings before the joins.
    """
    earliest_start = add_micros("cutoff", -STABLE_WINDOW)
    probes = probes.withColumn("window_start", _stable_window_start())
    windows = probes.select(*PROBE_KEY, PILL_ID, CONTROLLER_ID, "window_start")
    bounds = ("window_start", "cutoff")
    bucket_width = STABLE_WINDOW // 2

    def prefilter_readings(readings: DataFrame, device_col: str) -> DataFrame:
        if not sparse:
            return readings
        padded_bounds = (
            add_micros(earliest_start, -PAIR_TOLERANCE),
            add_micros("cutoff", PAIR_TOLERANCE),
        )
        return prefilter_by_windows(
            readings,
            "time_utc",
            windows,
            padded_bounds,
            {"device_id": device_col},
            bucket_width,
        )

    pill_readings = prefilter_readings(catalog.pill_readings, PILL_ID)
    windowed_readings = window_join(
        pill_readings, "time_utc", windows, bounds, {"device_id": PILL_ID}, bucket_width
    )
    is_within_cutoff = col("controller_time") <= col("cutoff")
    gaps = (
        pair_readings_within_tolerance(
            windowed_readings,
            prefilter_readings(catalog.controller_readings, CONTROLLER_ID),
        )
        .groupBy(*PROBE_KEY)
        .agg(
            count("*").alias("stable_gap_points"),
            avg("gap_c").alias("stable_gap_c"),
            count_if(is_within_cutoff).alias("strict_gap_points"),
            avg(when(is_within_cutoff, col("gap_c"))).alias("strict_gap_c"),
        )
    )
    return probes.join(gaps, PROBE_KEY, "left").fillna(
        0, ["stable_gap_points", "strict_gap_points"]
    )


def with_fallback_gap(
    catalog: Catalog, state: DataFrame, needed: Column | None = None
) -> DataFrame:
    """Add ``FALLBACK_COLUMNS`` to probes with device state; valid only where ``needed`` holds."""
    probes = (state if needed is None else state.filter(needed)).dropna(
        subset="target_c"
    )
    gaps = _compute_window_gaps(
        catalog, probes, stable_from=lit(None).cast("timestamp")
    )
    gaps = gaps.select(*PROBE_KEY, *FALLBACK_COLUMNS)
    return state.join(gaps, PROBE_KEY, "left").fillna({"fallback_gap_points": 0})


def with_both_gaps(catalog: Catalog, state: DataFrame) -> DataFrame:
    """Add the fallback gap and the non-strict stable gap to probes with device and order state.

    The fallback window contains all of the stable window's pill readings, so one pass computes both
    gaps by pairing each pill reading with the previous and next controller readings. This can miss
    pairs if a controller reports twice within ``PAIR_TOLERANCE``, so those probes use a band join.
    """
    gaps = _compute_window_gaps(catalog, state, _stable_window_start())
    defaults = {"fallback_gap_points": 0, "stable_gap_points": 0, "is_dense": False}
    probe_gaps = materialize(state.join(gaps, PROBE_KEY, "left").fillna(defaults))
    if not (dense_probes := probe_gaps.filter("is_dense")).isEmpty():
        recomputed = with_stable_gap(
            catalog, dense_probes.drop(*STABLE_COLUMNS), sparse=True
        )
        probe_gaps = probe_gaps.filter(~col("is_dense")).union(
            recomputed.select(*probe_gaps.columns)
        )
    return probe_gaps.drop("is_dense")


def _stable_window_start() -> Column:
    settled_at = add_micros(coalesce("last_order_at", "start_date"), SETTLING_TIME)
    return greatest(settled_at, add_micros("cutoff", -STABLE_WINDOW))


def _compute_daily_fallback_gaps(
    catalog: Catalog, as_of: datetime, needed: Column | None = None
) -> DataFrame:
    state = materialize(get_daily_state(catalog, catalog.batches, as_of))
    return with_fallback_gap(catalog, state, needed)


def _compute_window_gaps(
    catalog: Catalog, state: DataFrame, stable_from: Column
) -> DataFrame:
    """Compute both gaps and the controller's ``is_dense`` flag for probes with pill readings.

    Windows overlap, and all cutoffs after a pill stops reporting share one window. Readings are
    therefore matched once, pre-aggregated between window boundaries, then pooled for each probe.
    """
    device_columns = [PILL_ID, CONTROLLER_ID]
    rigs = catalog.batches.groupBy(*device_columns).agg(F.min("batch_id").alias("rig"))
    windows = materialize(
        lookup_join(
            state.dropna(subset="pill_at"), rigs, device_columns, "inner"
        ).select(
            *PROBE_KEY,
            "rig",
            *device_columns,
            round_target("target_c").alias("level"),
            add_micros("pill_at", -FALLBACK_WINDOW).alias("opens_at"),
            stable_from.alias("stable_from"),
            "pill_at",
        )
    )
    bounds = ("opens_at", add_micros("pill_at", PAIR_TOLERANCE))
    join_keys = {"piece_rig": "rig"}
    segment_start = col("at")
    pill_at = col("pill_at")
    is_substitute = col("stand_in")
    is_fallback = (
        (segment_start <= pill_at)
        & (col("piece_level") == col("level"))
        & (col("previous_at") >= col("opens_at"))
        & (is_substitute == is_true(col("known_at") > col("cutoff")))
    )
    is_stable = ~is_substitute & segment_start.between(col("stable_from"), pill_at)
    gap_moments = col("gaps")
    pair_columns = ("pairs", "known_pairs", "pair_sum_c")
    # Shuffle only each segment's contribution to the gaps, not the timestamps used to filter it.
    contributions = {name: when(is_fallback, col(name)) for name in ("gaps", "points")}
    contributions |= {name: when(is_stable, col(name)) for name in pair_columns}
    pair_count, non_null_pair_count, gap_sum = map(F.sum, pair_columns)
    return (
        window_join(
            _aggregate_gap_segments(catalog, windows),
            "at",
            windows,
            bounds,
            join_keys,
            width=DAY,
        )
        .filter(is_fallback | is_stable | col("is_dense"))
        .select(*PROBE_KEY, "is_dense", *alias_columns(contributions))
        .withColumn("mean_c", pooled_mean(gap_moments, Window.partitionBy(*PROBE_KEY)))
        .groupBy(*PROBE_KEY)
        .agg(
            F.sum("points").alias("fallback_gap_points"),
            F.max("mean_c").alias("fallback_gap_c"),
            pooled_deviation(gap_moments, col("mean_c")).alias("fallback_gap_sd"),
            pair_count.alias("stable_gap_points"),
            try_divide(gap_sum, non_null_pair_count).alias("stable_gap_c"),
            F.max("is_dense").alias("is_dense"),
        )
    )


def _aggregate_gap_segments(catalog: Catalog, windows: DataFrame) -> DataFrame:
    """Aggregate the gaps of pill readings into segments that never cross a window boundary.

    A steady reading is matched to the nearest controller reading. If that is past the next boundary,
    ``known_at`` records its time and an extra ``stand_in`` segment uses the previous reading instead.
    For all pill readings, ``pairs`` counts adjacent controller readings within ``PAIR_TOLERANCE``.
    """
    entry_type = col("kind")
    event_time = col("at")
    chamber_reading = struct(event_time, "temperature_c", "level")
    is_chamber = entry_type == _TimelineEntryType.CHAMBER
    is_beer = entry_type == _TimelineEntryType.BEER
    is_boundary = entry_type.isin(
        _TimelineEntryType.OPENING, _TimelineEntryType.CLOSING
    )
    neighbours = {
        "previous": Previous(struct(event_time, "temperature_c"), among=is_beer),
        "before": Previous(chamber_reading, among=is_chamber),
        "after": Following(chamber_reading, among=is_chamber),
        "last_edge": Previous(event_time, among=is_boundary),
        "next_edge": Following(event_time, among=is_boundary),
    }
    sort_key = unix_micros(event_time) * len(_TimelineEntryType) + entry_type
    bucket_width = DAY * len(_TimelineEntryType)
    timelines = with_running_aggregates(
        _build_rig_timelines(catalog, windows),
        ["rig"],
        sort_key,
        neighbours,
        width=bucket_width,
    )

    beer_c = col("temperature_c")
    before = col("before")
    after = col("after")
    is_steady = is_beer & (
        F.abs(beer_c - col("previous.temperature_c")) < STEADY_THRESHOLD_C
    )
    is_forward_match = after_is_nearer(event_time, before, after)
    known_at = when(
        is_steady & is_forward_match & (after["at"] > col("next_edge")), after["at"]
    )
    substitute_flags = when(known_at.isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    matched_reading = when(is_forward_match & ~col("stand_in"), after).otherwise(before)
    before_in_tolerance = micros_between(before["at"], event_time) <= PAIR_TOLERANCE
    after_in_tolerance = micros_between(event_time, after["at"]) <= PAIR_TOLERANCE
    gap_before = when(before_in_tolerance, beer_c - before["temperature_c"])
    gap_after = when(after_in_tolerance, beer_c - after["temperature_c"])
    segment_keys = {
        "piece_rig": "rig",
        "piece_level": matched_reading["level"],
        "known_at": known_at,
        "crosses_edge": col("previous.at") < col("last_edge"),
        "is_dense": is_chamber,
    }
    return (
        timelines.filter(is_beer | (is_chamber & before_in_tolerance))
        .withColumn("stand_in", explode(substitute_flags))
        .groupBy(*alias_columns(segment_keys), "stand_in", "last_edge", "next_edge")
        .agg(
            F.min("previous.at").alias("previous_at"),
            F.min(event_time).alias("at"),
            count_if(is_steady).alias("points"),
            moments(when(is_steady, beer_c - matched_reading["temperature_c"])).alias(
                "gaps"
            ),
            (count_if(before_in_tolerance) + count_if(after_in_tolerance)).alias(
                "pairs"
            ),
            (count(gap_before) + count(gap_after)).alias("known_pairs"),
            F.sum(zeroifnull(gap_before) + zeroifnull(gap_after)).alias("pair_sum_c"),
        )
    )


def _build_rig_timelines(catalog: Catalog, windows: DataFrame) -> DataFrame:
    """Union readings and window boundaries into a timeline per rig (a pill and controller pair)."""

    def select_entries(
        df: DataFrame,
        entry_type: _TimelineEntryType,
        time_col: str,
        *value_columns: Column | str,
    ) -> DataFrame:
        return df.select(
            "rig",
            lit(entry_type.value).alias("kind"),
            col(time_col).alias("at"),
            *value_columns,
        )

    rigs = materialize(_get_rig_time_ranges(catalog, windows))
    requested_bounds = ("asked_from", "asked_through")
    extended_bounds = ("reach_from", "reach_through")
    pill_readings = period_join(
        catalog.pill_readings,
        "time_utc",
        rigs,
        requested_bounds,
        {"device_id": PILL_ID},
    )
    controller_readings = period_join(
        catalog.controller_readings,
        "time_utc",
        rigs,
        extended_bounds,
        {"device_id": CONTROLLER_ID},
    )
    target_level = round_target("target_temperature_c").alias("level")
    window_starts = windows.withColumn(
        "opens_at", explode(array("opens_at", "stable_from"))
    )
    return union_all(
        [
            select_entries(
                window_starts.dropna(subset="opens_at"),
                _TimelineEntryType.OPENING,
                "opens_at",
            ),
            select_entries(
                controller_readings,
                _TimelineEntryType.CHAMBER,
                "time_utc",
                "temperature_c",
                target_level,
            ),
            select_entries(
                pill_readings, _TimelineEntryType.BEER, "time_utc", "temperature_c"
            ),
            select_entries(windows, _TimelineEntryType.CLOSING, "pill_at"),
        ]
    )


def _get_rig_time_ranges(catalog: Catalog, windows: DataFrame) -> DataFrame:
    """Return each rig's requested time range and an extended range for controller readings.

    The nearest controller reading may be arbitrarily far away, but any reading outside the requested
    range bounds the search. Bounds come from each day's first and last readings; without one, that
    side is unbounded. The extended range also covers every possible pair for the last pill reading.
    """
    reading_time = col("time_utc")
    requested_ranges = windows.groupBy("rig", PILL_ID, CONTROLLER_ID).agg(
        F.min("opens_at").alias("asked_from"), F.max("pill_at").alias("asked_through")
    )
    controller_id = col("device_id").alias(CONTROLLER_ID)
    daily_bounds = catalog.controller_readings.groupBy(
        controller_id, time_bucket(reading_time, DAY)
    ).agg(F.min(reading_time).alias("first_at"), F.max(reading_time).alias("last_at"))
    lower_bound = when(col("last_at") <= col("asked_from"), col("last_at"))
    upper_bound = when(
        col("first_at") > add_micros("asked_through", PAIR_TOLERANCE), col("first_at")
    )
    return (
        lookup_join(daily_bounds, requested_ranges, CONTROLLER_ID, "inner")
        .groupBy(*requested_ranges.columns)
        .agg(
            F.max(lower_bound).alias("reach_from"),
            F.min(upper_bound).alias("reach_through"),
        )
    )
