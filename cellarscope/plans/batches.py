"""Generate evaluation cutoffs for batches and assign sensor readings to batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_micros, unix_micros

from cellarscope.functions.clock import (
    DAY,
    sequence_or_null,
    timestamp_literal,
    run_at_or_after,
    run_at_or_before,
    run_time,
    add_micros,
)
from cellarscope.operators.asof import Events, as_of_join
from cellarscope.operators.intervals import period_join
from cellarscope.operators.ordered import Following
from cellarscope.operators.sizing import max_broadcast_copies, lookup_join
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import (
    CONTROLLER_ID,
    DEVICE_KEY,
    PILL_ID,
    Sensor,
    explode_devices,
)

ACTIVE, DONE = "active", "done"

# The batch columns needed to compute features, and the key of a single batch evaluation.
BATCH_COLUMNS = ("batch_id", PILL_ID, CONTROLLER_ID, "start_date")
PROBE_KEY = ["batch_id", "cutoff"]


def is_active() -> Column:
    """Return whether a batch is still being monitored."""
    return col("status") == ACTIVE


def get_replay_batches(
    catalog: Catalog, start_override: datetime | None, batch_id: int | None
) -> DataFrame:
    """Return one or all batches for replay, clearing the phase and applying any start override."""
    start = (
        col("start_date")
        if start_override is None
        else timestamp_literal(start_override)
    )
    batch_filter = lit(True) if batch_id is None else col("batch_id") == batch_id
    null_phase = lit(None).cast("string")
    overrides = {"start_date": start, "current_phase": null_phase}
    return catalog.batches.filter(batch_filter).withColumns(overrides)


def explode_daily_cutoffs(
    batches: DataFrame, as_of: datetime, *extra_columns: str
) -> DataFrame:
    """Return one row per batch and daily replay ``cutoff``, from its start through ``as_of``."""
    return explode_daily(
        batches.select(*BATCH_COLUMNS, *extra_columns),
        col("start_date"),
        timestamp_literal(as_of),
    )


def explode_daily(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into a ``cutoff`` every 24 hours from ``start`` through ``end``."""
    cutoff_micros = explode(sequence_or_null(unix_micros(start), unix_micros(end), DAY))
    return df.withColumn("cutoff", cutoff_micros).withColumn(
        "cutoff", timestamp_micros("cutoff")
    )


def filter_by_probes(df: DataFrame, probes: DataFrame | None) -> DataFrame:
    """Keep rows whose batch and cutoff appear in ``probes``, or all rows if it is None."""
    return df if probes is None else lookup_join(df, probes, PROBE_KEY, "left_semi")


def explode_scheduled_runs(batches: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per batch and ``run`` from its start through ``as_of``, with ``run_at``."""
    runs = sequence_or_null(
        run_at_or_after("start_date"), run_at_or_before(timestamp_literal(as_of))
    )
    batch_runs = batches.select(*BATCH_COLUMNS, explode(runs).alias("run"))
    return batch_runs.withColumn("run_at", run_time("run"))


def get_batch_devices(batches: DataFrame) -> DataFrame:
    """Return one row per batch and ``sensor`` with an assigned ``device_id``."""
    return explode_devices(batches).select("batch_id", "start_date", *DEVICE_KEY)


def get_ownership_periods(batches: DataFrame, sensor: Sensor) -> DataFrame:
    """Return batches with ``owned_through``, the last instant before the device's next batch starts.

    Batches have no end date, so a device belongs to a batch until it is reassigned. The column
    is null for a device's latest batch, and batches with the same start time share a period.
    """
    device_column = sensor.batch_column
    batches_with_device = batches.select(*BATCH_COLUMNS).dropna(subset=[device_column])
    starts = Events(batches_with_device, device_column, "start_date")
    period_end = Following(add_micros("start_date", -1))
    return as_of_join(
        batches_with_device,
        device_column,
        "start_date",
        starts,
        owned_through=period_end,
    )


def join_ownership_periods(
    readings: DataFrame, periods: DataFrame, sensor: Sensor
) -> DataFrame:
    """Join each reading to every period from ``get_ownership_periods`` that contains it."""
    bounds = ("start_date", "owned_through")
    return period_join(
        readings, "time_utc", periods, bounds, {"device_id": sensor.batch_column}
    )


def get_batch_readings(catalog: Catalog, sensor: Sensor) -> DataFrame:
    """Return the sensor's stored readings, with one row per reading and owning batch."""
    return join_ownership_periods(
        catalog.read(sensor.readings),
        _materialize_ownership_periods(catalog, sensor),
        sensor,
    )


def select_batch_readings(catalog: Catalog, sensor: Sensor, *columns: str) -> DataFrame:
    """Return the given columns of ``get_batch_readings``, for callers that reuse the result.

    If the periods are too large to broadcast, materialize the result so readings shuffle only once.
    """
    periods = _materialize_ownership_periods(catalog, sensor)
    batch_readings = join_ownership_periods(
        catalog.read(sensor.readings), periods, sensor
    ).select(*columns)
    return (
        batch_readings if max_broadcast_copies(periods) else materialize(batch_readings)
    )


def _materialize_ownership_periods(catalog: Catalog, sensor: Sensor) -> DataFrame:
    """Materialize ``get_ownership_periods``, whose four scans of batches inflate its size estimate."""
    device_column = sensor.batch_column
    periods = get_ownership_periods(catalog.batches, sensor)
    return materialize(
        periods.hint("rebalance", device_column).sortWithinPartitions(device_column)
    )


def get_readings_since_start(
    catalog: Catalog, batches: DataFrame, sensor: Sensor, as_of: datetime
) -> DataFrame:
    """Return each batch's readings from its start through ``as_of``, ignoring device reassignment."""
    # This filter is pushed down to the scan, skipping readings before the earliest batch start.
    earliest_start = batches.agg(F.min("start_date")).scalar()
    return period_join(
        catalog.read(sensor.readings).filter(col("time_utc") >= earliest_start),
        "time_utc",
        batches.select(*BATCH_COLUMNS),
        ("start_date", timestamp_literal(as_of)),
        {"device_id": sensor.batch_column},
    )
