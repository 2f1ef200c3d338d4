"""Streaming jobs that ingest readings and maintain per-device aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide

from cellarscope.functions.clock import run_at_or_after, run_time
from cellarscope.functions.columns import (
    earliest_timestamped_value,
    is_true,
    latest_non_null,
    latest_timestamped_value,
    alias_columns,
)
from cellarscope.operators.keyed import first_per_key
from cellarscope.plans.ingest.telemetry import store_readings, telemetry_items
from cellarscope.sources import payloads
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import API_RESPONSES, PILL_READINGS, TableSpec
from cellarscope.sources.sensors import SENSORS, union_sensor_readings
from cellarscope.streaming.runner import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    merge_partial_aggregates,
    run_stream,
    read_matching_rows,
)

READINGS = TableSpec(
    "streamed_readings",
    ("sensor", "device_id", "time_utc"),
    """sensor string, device_id string, time_utc timestamp, temperature_c double,
    gravity_sg double, target_temperature_c double""",
    added="fetched_at timestamp, response_id bigint, position int",
)
DEVICE_STATE = TableSpec(
    "device_state",
    ("sensor", "device_id"),
    """sensor string, device_id string, last_at timestamp, temperature_c double, gravity_sg double,
    target_temperature_c double, battery_percent double, readings bigint""",
)
SLOT_FEATURES = TableSpec(
    "slot_features",
    ("device_id", "run_at"),
    """device_id string, run_at timestamp, readings bigint, temp_count bigint, temp_sum double,
    min_temp_c double, max_temp_c double, first_gravity struct<at: timestamp, value: double>,
    last_gravity struct<at: timestamp, value: double>""",
)

_SLOT_MERGE_FUNCTIONS = {
    "readings": F.sum,
    "temp_count": F.sum,
    "temp_sum": F.sum,
    "min_temp_c": F.min,
    "max_temp_c": F.max,
    "first_gravity": F.min,
    "last_gravity": F.max,
}


def stream_telemetry_ingest(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Ingest readings from the API response stream, deduplicated by sensor, device and timestamp.

    The earliest fetched item is retained. Each reading stores its fetch order, so an item fetched
    earlier but delivered later still replaces it. New readings are also written to the per-sensor
    tables, where they are visible to all other jobs and streams.
    """
    catalog = Catalog.of(spark, source)
    table = catalog.table(READINGS)
    arrival_order = struct(*payloads.ARRIVAL_ORDER)

    def process_micro_batch(responses_df: DataFrame, label: str) -> None:
        catalog.refresh()
        items_df = materialize(telemetry_items(responses_df, catalog.batches), spark)
        payloads.write_rejects(catalog, items_df)
        accepted_df = payloads.filter_accepted(items_df).select(*table.schema.names)
        deduplicated_df = first_per_key(accepted_df, table.keys, payloads.ARRIVAL_ORDER)
        if not table.is_new():
            stored_df = read_matching_rows(table, accepted_df, "time_utc")
            stored_order_df = stored_df.select(*table.keys, arrival_order.alias("held"))
            is_duplicate = is_true(col("held") <= arrival_order)
            deduplicated_df = deduplicated_df.join(
                stored_order_df, table.keys, "left"
            ).filter(~is_duplicate)
        table.upsert(deduplicated_df, label)
        store_readings(
            catalog, items_df, [s for s in SENSORS if catalog.has_input(s.readings)]
        )

    run_stream(
        lambda: pace.reader(catalog)(API_RESPONSES), process_micro_batch, [table], pace
    )
    return table.read().select(*READINGS.column_names)


def stream_latest_device_state(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain each device's latest values and reading count. The state is one row per device."""
    catalog = Catalog.of(spark, source)
    table = catalog.table(DEVICE_STATE)
    value_cols = ("temperature_c", "gravity_sg", "target_temperature_c")

    def aggregate_device_state() -> DataFrame:
        by_device = union_sensor_readings(pace.reader(catalog)).groupBy(*table.keys)
        return by_device.agg(
            F.max("time_utc").alias("last_at"),
            *alias_columns({name: max_by(name, "time_utc") for name in value_cols}),
            latest_non_null("battery_percent").alias("battery_percent"),
            count("*").alias("readings"),
        )

    # No label: upserting full state rows is idempotent, and a replayed micro-batch must be
    # evaluated for Spark to commit its state.
    run_stream(
        aggregate_device_state,
        lambda updates_df, _: table.upsert(updates_df),
        [table],
        pace,
        mode="update",
    )
    return table.read()


def stream_slot_features(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain per-pill statistics over the variable-length windows ending at scheduled runs."""
    catalog = Catalog.of(spark, source)
    table = catalog.table(SLOT_FEATURES)
    run_at = run_time(run_at_or_after("time_utc")).alias("run_at")

    def process_micro_batch(readings_df: DataFrame, label: str) -> None:
        partials_df = readings_df.groupBy("device_id", run_at).agg(
            count("*").alias("readings"),
            count("temperature_c").alias("temp_count"),
            F.sum("temperature_c").alias("temp_sum"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
            earliest_timestamped_value("gravity_sg").alias("first_gravity"),
            latest_timestamped_value("gravity_sg").alias("last_gravity"),
        )
        merge_partial_aggregates(
            table, partials_df, "run_at", _SLOT_MERGE_FUNCTIONS, label
        )

    def open_stream() -> DataFrame:
        pill_df = pace.reader(catalog)(PILL_READINGS).dropna(subset=["device_id"])
        return pill_df.select("device_id", "time_utc", "temperature_c", "gravity_sg")

    run_stream(open_stream, process_micro_batch, [table], pace)
    return table.read().select(
        *table.keys,
        "readings",
        try_divide("temp_sum", "temp_count").alias("mean_temp_c"),
        "min_temp_c",
        "max_temp_c",
        col("first_gravity.value").alias("first_gravity_sg"),
        col("last_gravity.value").alias("last_gravity_sg"),
    )
