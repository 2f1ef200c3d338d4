"""As-of and nearest joins.

Probes and events are unioned into one timeline per key and processed in a single pass, so the
cost is linear in both, even when many probes look up the same hot device.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from cellarscope.functions.clock import (
    DAY,
    daily_step_at_or_after,
    micros_between,
    floor_div,
    add_micros,
)
from cellarscope.functions.columns import ColumnOrName, column, is_true, alias_columns
from cellarscope.operators.intervals import UNBOUNDED_PERIOD, period_join
from cellarscope.operators.keyed import union_all
from cellarscope.operators.ordered import (
    Following,
    Previous,
    RunningAggregate,
    RunningSum,
    with_running_aggregates,
    aggregates_over_window,
    summarise_groups,
)
from cellarscope.operators.sizing import (
    fits_bloom_filter,
    lookup_join,
    bloom_hash,
    apply_bloom_filter,
    source_bytes,
)
from cellarscope.settings import GROUP_ROWS, MEASURE_THRESHOLD_BYTES
from cellarscope.sources.files import materialize

# Events get even ticks and probes odd ones, so a probe sorts after events with the same timestamp.
TICKS_PER_DAY = 2 * DAY

# Pruning days without probes pays off once the events are this many times larger than the probes.
SPARSE_PROBES_RATIO = 4

# Beyond this, sorting a key's events once is cheaper than pre-aggregating them for each schedule.
MOST_SCHEDULES_PER_KEY = 16

# Number of hash buckets used in the first pass of timestamp skew detection.
INSTANT_HASH_BUCKETS = 2**14


@dataclass(frozen=True)
class Events:
    """Event rows with their key and timestamp column names. Defaults match the readings tables."""

    rows: DataFrame
    key: str = "device_id"
    time: str = "time_utc"


@dataclass(frozen=True)
class Schedules:
    """Rows that each define a daily key lookup from a start time. Defaults match the batches."""

    rows: DataFrame
    id: str = "batch_id"
    start: str = "start_date"


def as_of_join(
    probes: DataFrame,
    key: str,
    at: ColumnOrName,
    events: Events,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return every probe row with running aggregates over its key's events.

    ``Previous``, ``RunningMax`` and ``RunningSum`` cover events at or before ``at``; ``Following``
    covers those after it. Their values are expressions over the events. Null keys match nothing.

    Events on days without a probe are only pre-aggregated, never shuffled, so sparse lookups into
    a long history stay cheap. The probes are read several times; materialize costly ones first.

    A single timestamp cannot be split into slices. If too many probes for one task share a
    timestamp, or have a null one, only the distinct timestamps are processed and the results are
    joined back.
    """
    timed_probes = probes.withColumn("_asked_at", when(isnotnull(key), column(at)))
    if not _has_skewed_instant(timed_probes, key):
        return _as_of_join_by_union(probes, key, at, events, aggregates)
    join_keys = [key, "_asked_at"]
    instants = materialize(timed_probes.select(*join_keys).dropna().distinct())
    base_probes = timed_probes.drop(*aggregates)
    results = _as_of_join_by_union(instants, key, "_asked_at", events, aggregates)
    unmatched = base_probes.filter(isnull("_asked_at")).withColumns(
        {name: lit(agg.nothing) for name, agg in aggregates.items()}
    )
    combined = lookup_join(base_probes, results, join_keys, "inner").unionByName(
        unmatched
    )
    return combined.select(*unmatched.drop("_asked_at").columns)


def _has_skewed_instant(probes: DataFrame, key: str) -> bool:
    """Check whether any (key, timestamp) pair has too many probes for one task.

    There are nearly as many pairs as probes, so only those in oversized hash buckets are counted
    individually.
    """
    spark = probes.sparkSession
    if source_bytes(probes) <= MEASURE_THRESHOLD_BYTES.get(spark):
        return False
    instants = probes.select(
        when(isnotnull("_asked_at"), col(key)).alias(key), "_asked_at"
    )
    bucketed = instants.withColumn(
        "_lot", pmod(xxhash64(key, "_asked_at"), lit(INSTANT_HASH_BUCKETS))
    )
    is_skewed = col("count") > GROUP_ROWS.get(spark)
    skewed_buckets = materialize(
        bucketed.groupBy("_lot").count().filter(is_skewed).select("_lot")
    )
    if skewed_buckets.isEmpty():
        return False
    candidates = bucketed.join(broadcast(skewed_buckets), "_lot", "left_semi")
    return not candidates.groupBy(key, "_asked_at").count().filter(is_skewed).isEmpty()


def _as_of_join_by_union(
    probes: DataFrame,
    key: str,
    at: ColumnOrName,
    events: Events,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    event_rows = events.rows.dropna(subset=[events.key, events.time]).withColumns(
        {"_key": col(events.key), "_tick": unix_micros(events.time) * 2}
    )
    probe_rows = probes.select(
        when(column(at).isNotNull(), col(key)).alias("_key"),
        coalesce(unix_micros(at) * 2 + 1, lit(1)).alias("_tick"),
        struct(*probes.columns).alias("_probe"),
    )
    is_event = col("_tick") % 2 == 0
    event_aggregates = {
        f"_{name}": replace(agg, among=is_event) for name, agg in aggregates.items()
    }
    is_sparse = source_bytes(events.rows) > SPARSE_PROBES_RATIO * source_bytes(probes)
    timeline = with_running_aggregates(
        union_all([event_rows, probe_rows]),
        ["_key"],
        col("_tick"),
        event_aggregates,
        width=TICKS_PER_DAY,
        narrow=partial(_prune_to_probe_days, probe_rows) if is_sparse else None,
    )
    return timeline.filter(~is_event).select(
        "_probe.*", *alias_columns({name: f"_{name}" for name in aggregates})
    )


def _prune_to_probe_days(asked: DataFrame, timeline: DataFrame) -> DataFrame:
    """Prune the timeline to days that have probes, using a Bloom filter.

    The hash includes the key only if there are too few probes to saturate the filter.
    """
    day = floor_div(col("_tick"), TICKS_PER_DAY)
    day_hash = bloom_hash(day, "_key") if fits_bloom_filter(asked) else bloom_hash(day)
    return apply_bloom_filter(timeline, day_hash, asked.select(day_hash))


def daily_as_of_join(
    probes: DataFrame,
    key: str,
    at: str,
    events: Events,
    schedules: Schedules,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like ``as_of_join``, for probes a whole number of days after their schedule's start.

    Events are pre-aggregated per schedule and day during the scan. This processes each event once
    per schedule of its key, so it falls back to ``as_of_join`` if any key has too many schedules.
    """
    schedule_counts = schedules.rows.dropna(subset=[key]).groupBy(key).count()
    if not schedule_counts.filter(col("count") > MOST_SCHEDULES_PER_KEY).isEmpty():
        return as_of_join(probes, key, at, events, **aggregates)

    starts = schedules.rows.select(schedules.id, key, schedules.start).toDF(
        "_id", "_key", "_start"
    )
    schedule_events = period_join(
        events.rows, events.time, starts, UNBOUNDED_PERIOD, {events.key: "_key"}
    )
    effective_at = greatest(
        daily_step_at_or_after("_start", events.time), "_start"
    ).alias("_at")
    daily_summaries = summarise_groups(
        schedule_events, ["_id", effective_at], col(events.time), aggregates
    )
    probe_rows = probes.select(schedules.id, at, struct(*probes.columns)).toDF(
        "_id", "_at", "_probe"
    )
    is_probe = col("_probe").isNotNull()
    return (
        union_all([daily_summaries, probe_rows])
        .withColumns(
            aggregates_over_window(
                Window.partitionBy("_id").orderBy("_at", is_probe), aggregates
            )
        )
        .filter(is_probe)
        .select("_probe.*", *aggregates)
    )


def after_is_nearer(at: ColumnOrName, before: Column, after: Column) -> Column:
    """Check whether ``after`` is the nearer ``struct(at, ...)`` neighbour; ties go to ``before``."""
    is_closer = micros_between(at, after["at"]) < micros_between(before["at"], at)
    return after.isNotNull() & (before.isNull() | is_true(is_closer))


def nearest_join(
    probes: DataFrame, key: str, at: str, events: Events, values: Sequence[str]
) -> DataFrame:
    """Add ``nearest`` to each probe: its key's closest event, as ``struct(at, *values)``.

    There is no limit to the distance. Probes whose key has no events are dropped.
    """
    event = struct(col(events.time).alias("at"), *values)
    before, after = col("before"), col("after")
    neighbours = {"before": Previous(event), "after": Following(event)}
    return (
        as_of_join(probes.dropna(subset=[key]), key, at, events, **neighbours)
        .withColumn(
            "nearest", when(after_is_nearer(at, before, after), after).otherwise(before)
        )
        .filter(col("nearest").isNotNull())
        .drop("before", "after")
    )


def window_endpoints(
    probes: DataFrame,
    id_cols: Sequence[str],
    key: str,
    window: tuple[ColumnOrName, ColumnOrName],
    events: Events,
    value: str,
) -> DataFrame:
    """Return the ``earliest`` and ``latest`` non-null value in each probe's window.

    Both bounds are inclusive. Values are returned as ``struct(at, value)``, and ``points`` counts
    the non-null values in the window. Only the two endpoints are looked up, so the cost does not
    depend on how wide the windows are or how much they overlap.
    """
    is_start = col("_opening")
    start, end = window
    endpoints = probes.select(
        *id_cols,
        *alias_columns({"_of": key, "_start": start, "_end": end}),
        explode(lit([True, False])).alias("_opening"),
    )
    point = struct(*alias_columns({"at": events.time, "value": value}))
    joined = as_of_join(
        endpoints,
        "_of",
        when(is_start, add_micros("_start", -1)).otherwise(col("_end")),
        replace(events, rows=events.rows.filter(col(value).isNotNull())),
        before=Previous(point),
        after=Following(point),
        passed=RunningSum(lit(1)),
    )
    has_earliest = is_start & (col("after.at") <= col("_end"))
    has_latest = ~is_start & (col("before.at") >= col("_start"))
    point_count = F.sum(when(is_start, -col("passed")).otherwise(col("passed")))
    return joined.groupBy(*id_cols).agg(
        F.max(when(has_earliest, col("after"))).alias("earliest"),
        F.max(when(has_latest, col("before"))).alias("latest"),
        greatest(point_count, lit(0)).alias("points"),
    )
