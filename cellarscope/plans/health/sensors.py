"""Sensor quality metrics: spikes, signal strength, ingestion delay and battery life."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    regr_slope,
    struct,
    unix_micros,
    when,
)

from cellarscope.functions.clock import (
    HOUR,
    days_between,
    micros_between,
    hours_between,
    local_day,
)
from cellarscope.functions.columns import (
    count_or_zero,
    alias_columns,
    timestamped_value,
)
from cellarscope.operators.ordered import Following, Previous, with_running_aggregates
from cellarscope.plans.batches import is_active, get_readings_since_start
from cellarscope.plans.features.alignment import QUANTILE_ACCURACY
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.sensors import PILL, union_sensor_readings

# Measure -> (column, minimum difference from both neighbours to count as a spike).
SPIKE_MEASURES = {
    "gravity": ("gravity_sg", 0.005),
    "temperature": ("temperature_c", 2.0),
}
SPIKE_NEIGHBOUR_MAX_GAP = 3 * HOUR

# 2^14 HyperLogLog registers estimate the distinct device count to within about 1%.
DEVICE_SKETCH_BITS = 14

MIN_BATTERY_POINTS = 3
MIN_DRAIN_PER_DAY = 0.01


def sensor_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect single-point spikes in pill readings, such as those caused by opening the vessel."""
    columns = [name for name, _ in SPIKE_MEASURES.values()]
    readings = Catalog.of(spark, source).pill_readings.dropna(subset=["device_id"])
    neighbours = {
        f"{direction}_{name}": aggregate(timestamped_value(name))
        for name in columns
        for direction, aggregate in (("previous", Previous), ("next", Following))
    }
    spikes = array(
        *(_detect_spike(measure, *rule) for measure, rule in SPIKE_MEASURES.items())
    )
    points = readings.select("device_id", "time_utc", *columns)
    return (
        with_running_aggregates(
            points, ["device_id"], unix_micros("time_utc"), neighbours
        )
        .select("device_id", "time_utc", inline(spikes))
        .filter(col("measure").isNotNull())
    )


def fleet_daily_health(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fleet health metrics per sensor and local day.

    The reading count is exact; device count, median RSSI and p95 ingestion delay are approximate.
    """
    delay = hours_between("time_utc", "fetched_at")
    device_sketch = hll_sketch_agg("device_id", DEVICE_SKETCH_BITS)
    return (
        union_sensor_readings(Catalog.of(spark, source).read)
        .groupBy("sensor", local_day("time_utc").alias("local_day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_estimate(device_sketch).alias("devices"),
            percentile_approx("rssi_dbm", 0.5, QUANTILE_ACCURACY).alias("rssi_p50_dbm"),
            percentile_approx(delay, 0.95, QUANTILE_ACCURACY).alias("delay_p95_hours"),
        )
    )


def battery_life_forecast(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate daily battery drain (least squares) and days left for each active batch's pill."""
    catalog = Catalog.of(spark, source)
    batches = catalog.batches.filter(is_active())
    charge = col("battery_percent")
    slope = regr_slope(charge, days_between("start_date", "time_utc"))
    drain = when(F.min(charge) == F.max(charge), 0.0).otherwise(-slope)
    fits = (
        get_readings_since_start(catalog, batches, PILL, as_of)
        .filter(charge.isNotNull())
        .groupBy("batch_id")
        .agg(
            count("*").alias("points"),
            max_by(charge, "time_utc").alias("battery_percent"),
            when(count("*") >= MIN_BATTERY_POINTS, drain).alias("drain_per_day"),
        )
    )
    is_draining = col("drain_per_day") > MIN_DRAIN_PER_DAY
    return batches.join(fits, "batch_id", "left").select(
        "batch_id",
        count_or_zero("points").alias("points"),
        charge,
        "drain_per_day",
        when(is_draining, charge / col("drain_per_day")).alias("days_left"),
    )


def _detect_spike(measure: str, column: str, threshold: float) -> Column:
    value = col(column)
    before = col(f"previous_{column}")
    after = col(f"next_{column}")
    is_within_max_gap = (
        micros_between(before["at"], "time_utc") <= SPIKE_NEIGHBOUR_MAX_GAP
    ) & (micros_between("time_utc", after["at"]) <= SPIKE_NEIGHBOUR_MAX_GAP)
    is_peak = value - greatest(before["value"], after["value"]) >= threshold
    is_dip = least(before["value"], after["value"]) - value >= threshold
    fields = {
        "measure": lit(measure),
        "spike_value": value,
        "previous_value": before["value"],
        "next_value": after["value"],
    }
    return when(is_within_max_gap & (is_peak | is_dip), struct(*alias_columns(fields)))
