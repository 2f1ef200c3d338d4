"""Point-in-time sensor state: the latest values reported by each batch's devices."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from cellarscope.functions.brewing import (
    RELIABLE_OG_WITHIN,
    abv_percent,
    attenuation_percent,
)
from cellarscope.functions.clock import (
    DAY,
    sequence_or_null,
    micros_between,
    hours_between,
    timestamp_literal,
    run_at_or_after,
    run_at_or_before,
    add_micros,
)
from cellarscope.functions.columns import is_true, latest_non_null, alias_columns
from cellarscope.operators.asof import Events, Schedules, as_of_join, daily_as_of_join
from cellarscope.operators.ordered import (
    Following,
    Previous,
    RunningAggregate,
    RunningSum,
)
from cellarscope.operators.sizing import lookup_join, source_bytes
from cellarscope.plans.batches import (
    PROBE_KEY,
    explode_daily_cutoffs,
    explode_scheduled_runs,
)
from cellarscope.session import run_in_parallel
from cellarscope.settings import DEFAULT_AS_OF, MEASURE_THRESHOLD_BYTES
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import CONTROLLER, PILL, PILL_ID, SENSORS, Sensor

# State column -> source column. State names are unique across sensors so they can share a row.
SENSOR_STATE_COLUMNS = {
    PILL: {
        "pill_at": "time_utc",
        "gravity_sg": "gravity_sg",
        "pill_temp_c": "temperature_c",
    },
    CONTROLLER: {
        "controller_at": "time_utc",
        "controller_temp_c": "temperature_c",
        "target_c": "target_temperature_c",
    },
}

# Columns that keep their last non-null value when a later reading omits them.
FORWARD_FILL_COLUMNS = {PILL: ("battery_percent",), CONTROLLER: ()}

# A healthy device is expected to have reported within this interval.
RECENT_LOOKBACK = 2 * DAY


def latest_readings_as_of(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each batch's latest sensor values and their staleness at every scheduled run."""
    catalog = Catalog.of(spark, source)
    runs = explode_scheduled_runs(catalog.batches, as_of)
    for sensor in SENSORS:
        states = _get_state_per_run(catalog, sensor, as_of)
        runs = runs.join(states, [sensor.batch_column, "run"], "left")
    return runs.select(
        "batch_id",
        "run_at",
        hours_between("start_date", "run_at").alias("hours_since_start"),
        "gravity_sg",
        "pill_temp_c",
        hours_between("pill_at", "run_at").alias("pill_stale_hours"),
        "battery_percent",
        "controller_temp_c",
        "target_c",
        hours_between("controller_at", "run_at").alias("controller_stale_hours"),
        (col("pill_temp_c") - col("controller_temp_c")).alias("temp_difference_c"),
    )


def attenuation_abv(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute attenuation and ABV per daily cutoff, using the batch's first gravity as its OG."""
    catalog = Catalog.of(spark, source)
    og = col("first.gravity_sg")
    gravity = col("last.gravity_sg")
    return get_pill_curve_endpoints(
        catalog, catalog.batches, as_of, ["gravity_sg"]
    ).select(
        *PROBE_KEY,
        og.alias("og"),
        gravity.alias("gravity_sg"),
        attenuation_percent(og, gravity).alias("attenuation_percent"),
        abv_percent(og, gravity).alias("abv_percent"),
        is_true(micros_between("start_date", "first.at") <= RELIABLE_OG_WITHIN).alias(
            "og_reliable"
        ),
    )


def with_sensor_state(
    catalog: Catalog, probes: DataFrame, sensor: Sensor, time_column: str
) -> DataFrame:
    """Add sensor state, forward-filled columns and ``<sensor>_points`` as of ``time_column``."""
    readings = Events(catalog.read(sensor.readings))
    joined = as_of_join(
        probes,
        sensor.batch_column,
        time_column,
        readings,
        **_running_state_aggregates(sensor),
    )
    return joined.select("*", "latest.*").drop("latest")


def get_daily_state(
    catalog: Catalog, batches: DataFrame, as_of: datetime, *extra_columns: str
) -> DataFrame:
    """Return each batch's daily cutoffs with the ``with_sensor_state`` columns for both sensors."""
    days = explode_daily_cutoffs(batches, as_of, *extra_columns)
    for sensor in SENSORS:
        readings = Events(catalog.read(sensor.readings))
        joined = daily_as_of_join(
            days,
            sensor.batch_column,
            "cutoff",
            readings,
            Schedules(batches),
            **_running_state_aggregates(sensor),
        )
        days = joined.select("*", "latest.*").drop("latest")
    return days


def with_current_state(
    catalog: Catalog,
    batches: DataFrame,
    as_of: datetime,
    sensors: Sequence[Sensor] = SENSORS,
) -> DataFrame:
    """Add device state at one shared ``cutoff``, which needs only an aggregate, no as-of join."""
    state = batches
    for sensor in sensors:
        latest = _get_current_state(catalog, batches, sensor, as_of)
        state = state.join(latest, sensor.batch_column, "left")
    return state.withColumn("cutoff", timestamp_literal(as_of))


def restrict_to_recent_readings(
    catalog: Catalog, batches: DataFrame, since: Column
) -> Catalog:
    """Return a catalog view limited to each batch's device readings at or after ``since``.

    The history is scanned once, regardless of how many features are computed from the view. Each
    controller's last earlier reading is also kept, as it may be the nearest match for a later one.
    """
    event_time = col("time_utc")

    def materialize_recent_readings(sensor: Sensor) -> DataFrame:
        devices = batches.groupBy(col(sensor.batch_column).alias("device_id"))
        start_times = devices.agg(F.min(since).alias("since"))
        readings = lookup_join(
            catalog.read(sensor.readings), start_times, "device_id", "inner"
        )
        columns = SENSOR_STATE_COLUMNS[sensor].values()
        if sensor is PILL:
            return materialize(
                readings.filter(event_time >= col("since")).select(
                    "device_id", *columns
                )
            )
        grouped = readings.groupBy(
            "device_id", greatest(event_time, add_micros("since", -1))
        )
        deduplicated = grouped.agg(
            *alias_columns({name: max_by(name, event_time) for name in columns})
        )
        return materialize(deduplicated.select("device_id", *columns))

    recent_readings = run_in_parallel(
        *(partial(materialize_recent_readings, sensor) for sensor in SENSORS)
    )
    return catalog.with_excerpts(
        {s.readings: df for s, df in zip(SENSORS, recent_readings)}
    )


def get_pill_curve_endpoints(
    catalog: Catalog, batches: DataFrame, as_of: datetime, value_columns: Sequence[str]
) -> DataFrame:
    """Return the first and last pill readings between a batch's start and each daily cutoff.

    ``first`` and ``last`` cover the whole range, and ``day_first`` is the first reading since the
    previous cutoff. Each is ``struct(at, *value_columns)``. Readings with a null in any of
    ``value_columns`` are ignored.
    """
    point = struct(col("time_utc").alias("at"), *value_columns)
    joined = daily_as_of_join(
        explode_daily_cutoffs(batches, as_of),
        PILL_ID,
        "cutoff",
        Events(catalog.pill_readings.dropna(subset=list(value_columns))),
        Schedules(batches),
        before=Previous(point),
        after=Following(point),
    )
    is_at_cutoff = col("before.at") == col("cutoff")
    first_from_cutoff = when(is_at_cutoff, col("before")).otherwise(col("after"))
    batch_window = Window.partitionBy("batch_id").orderBy("cutoff")
    endpoints = {
        "first": first(first_from_cutoff).over(batch_window),
        "day_first": lag(first_from_cutoff).over(batch_window),
        "last": col("before"),
    }
    endpoints_in_range = {
        name: when(
            col(f"{name}.at").between(col("start_date"), col("cutoff")), col(name)
        )
        for name in endpoints
    }
    return joined.withColumns(endpoints).select(
        *PROBE_KEY, "start_date", *alias_columns(endpoints_in_range)
    )


def _running_state_aggregates(sensor: Sensor) -> dict[str, RunningAggregate]:
    return {
        "latest": Previous(struct(*alias_columns(SENSOR_STATE_COLUMNS[sensor]))),
        f"{sensor.name}_points": RunningSum(lit(1)),
        **{name: Previous(name) for name in FORWARD_FILL_COLUMNS[sensor]},
    }


def _get_current_state(
    catalog: Catalog, batches: DataFrame, sensor: Sensor, as_of: datetime
) -> DataFrame:
    """Return the latest state per device.

    For large inputs, the full history is read only for devices that have no readings, or no value
    for a forward-filled column, within ``RECENT_LOOKBACK``.
    """
    device_column = sensor.batch_column
    readings = _get_readings_as_of(catalog, sensor, as_of)

    def aggregate_latest(df: DataFrame) -> DataFrame:
        return df.groupBy(device_column).agg(*_latest_state_aggregates(sensor))

    if source_bytes(readings) <= MEASURE_THRESHOLD_BYTES.get(catalog.spark):
        return aggregate_latest(readings)
    recent = aggregate_latest(
        readings.filter(
            col("time_utc") > add_micros(timestamp_literal(as_of), -RECENT_LOOKBACK)
        )
    )
    resolved = materialize(
        recent.dropna(subset=[device_column, *FORWARD_FILL_COLUMNS[sensor]])
    )
    unresolved = materialize(
        batches.select(device_column)
        .dropna()
        .join(resolved, device_column, "left_anti")
    )
    if unresolved.isEmpty():
        return resolved
    return resolved.unionByName(
        aggregate_latest(lookup_join(readings, unresolved, device_column, "left_semi"))
    )


def _get_readings_as_of(catalog: Catalog, sensor: Sensor, as_of: datetime) -> DataFrame:
    is_eligible = col("device_id").isNotNull() & (
        col("time_utc") <= timestamp_literal(as_of)
    )
    readings = catalog.read(sensor.readings).filter(is_eligible)
    return readings.withColumnRenamed("device_id", sensor.batch_column)


def _latest_state_aggregates(sensor: Sensor) -> list[Column]:
    latest = {
        name: max_by(column, "time_utc")
        for name, column in SENSOR_STATE_COLUMNS[sensor].items()
    }
    return alias_columns(
        latest | {name: latest_non_null(name) for name in FORWARD_FILL_COLUMNS[sensor]}
    )


def _get_state_per_run(catalog: Catalog, sensor: Sensor, as_of: datetime) -> DataFrame:
    """Return each device's state at every scheduled run since its first reading.

    All batches share one schedule, so readings are pre-aggregated per run before any shuffle.
    """
    per_run = (
        _get_readings_as_of(catalog, sensor, as_of)
        .groupBy(sensor.batch_column, run_at_or_after("time_utc").alias("run"))
        .agg(*_latest_state_aggregates(sensor))
    )
    device_window = Window.partitionBy(sensor.batch_column).orderBy("run")
    valid_through = coalesce(
        lead("run").over(device_window) - 1, run_at_or_before(timestamp_literal(as_of))
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(device_window)
        for name in FORWARD_FILL_COLUMNS[sensor]
    }
    return (
        per_run.withColumns({"holds_through": valid_through, **forward_filled})
        .withColumn("run", explode(sequence_or_null(col("run"), col("holds_through"))))
        .drop("holds_through")
        .hint("merge")
    )
