"""Deduplicate overlapping telemetry responses into one reading per device and timestamp.

The API returns everything since a batch's start, so most items are already stored. These jobs
compare incoming items only with stored readings for the same devices and days, and write only the
changes. The ingest jobs record each processed response and never parse it again. When
``fetched_since`` is given, older responses are skipped entirely.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from cellarscope.functions.clock import DAY, timestamp_literal
from cellarscope.functions.columns import is_distinct_from, alias_columns
from cellarscope.functions.json_values import conform_to_schema
from cellarscope.operators.intervals import prefilter_by_windows, time_range
from cellarscope.operators.keyed import first_per_key, last_per_key, with_surrogate_ids
from cellarscope.operators.sizing import lookup_join, repartition_if_small
from cellarscope.session import run_in_parallel
from cellarscope.sources import payloads
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.sensors import (
    CONTROLLER,
    CONTROLLER_ID,
    PILL,
    PILL_ID,
    SENSORS,
    Sensor,
)

READING_KEY = ["device_id", "time_utc"]

# The API reports gravity in thousandths: 1050 for 1.050.
GRAVITY_SCALE = 1000

HANDLED_RESPONSES = TableSpec(
    "handled_responses", ("response_id",), "response_id bigint"
)


def ingest_pill_telemetry(
    spark: SparkSession, source: Source, fetched_since: datetime | None = None
) -> DataFrame:
    """Append the pill readings that are not stored yet, and return them."""
    return ingest(Catalog.of(spark, source), fetched_since, [PILL])[PILL].drop(
        "id", "fetched_at"
    )


def ingest_controller_telemetry(
    spark: SparkSession, source: Source, fetched_since: datetime | None = None
) -> DataFrame:
    """Append the controller readings that are not stored yet, and return them."""
    return ingest(Catalog.of(spark, source), fetched_since, [CONTROLLER])[
        CONTROLLER
    ].drop("id")


def merge_revised_readings(
    spark: SparkSession, source: Source, fetched_since: datetime | None = None
) -> DataFrame:
    """Upsert pill readings with the latest temperature and gravity from the API.

    Returns the inserted and updated readings along with their previous values.
    """
    catalog = Catalog.of(spark, source)
    table = catalog.table(PILL.readings)
    update_columns = ("temperature_c", "gravity_sg")
    items = telemetry_items(
        _get_responses_since(catalog, fetched_since), catalog.batches, [PILL]
    )
    insert_only_columns = (
        "gravity_velocity_sg_per_day",
        "battery_percent",
        "rssi_dbm",
        "batch_id",
    )
    incoming = payloads.filter_accepted(items).select(
        *READING_KEY, *payloads.ARRIVAL_ORDER, *update_columns, *insert_only_columns
    )
    latest = materialize(last_per_key(incoming, READING_KEY, payloads.ARRIVAL_ORDER))

    existing = get_overlapping_readings(table.read(), latest).select(
        *READING_KEY, struct("*").alias("old")
    )
    is_new = col("old").isNull()
    new_values = struct(*update_columns)
    old_values = struct(*(f"old.{name}" for name in update_columns))
    changes = materialize(
        latest.join(existing, READING_KEY, "left").filter(
            is_new | is_distinct_from(new_values, old_values)
        )
    )
    preserved_columns = (
        f"old.{name}" for name in table.schema.names if name not in update_columns
    )
    inserts = lookup_join(
        changes.filter(is_new).drop("old"), _get_controller_names(catalog), "batch_id"
    )
    table.append(with_surrogate_ids(inserts, "id", table.read(), READING_KEY))
    table.upsert(changes.filter(~is_new).select(*update_columns, *preserved_columns))
    return changes.select(
        *READING_KEY,
        when(is_new, "inserted").otherwise("updated").alias("change"),
        *update_columns,
        *alias_columns({f"old_{name}": f"old.{name}" for name in update_columns}),
    )


def ingest(
    catalog: Catalog,
    fetched_since: datetime | None,
    sensors: Sequence[Sensor] = SENSORS,
) -> dict[Sensor, DataFrame]:
    """Append each sensor's new readings, quarantine invalid items and return the appended rows.

    A response for an unknown batch is retried on the next run, since the batch may arrive late.
    """
    handled_table = catalog.table(HANDLED_RESPONSES)
    endpoints = [sensor.telemetry_endpoint for sensor in sensors]
    responses = _get_responses_since(catalog, fetched_since).filter(
        col("endpoint").isin(endpoints)
    )
    if not handled_table.is_new():
        pending_ids = materialize(handled_table.unseen(responses.select("response_id")))
        responses = lookup_join(responses, pending_ids, "response_id", "left_semi")
    items = materialize(telemetry_items(responses, catalog.batches, sensors))
    appended, _ = run_in_parallel(
        lambda: store_readings(catalog, items, sensors),
        lambda: payloads.write_rejects(catalog, items),
    )
    has_device = isnotnull("device_id")
    handled_table.append(
        items.filter(has_device & col("position").isin(payloads.WHOLE_BODY_POSITION, 0))
    )
    return appended


def store_readings(
    catalog: Catalog, items: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> dict[Sensor, DataFrame]:
    """Append the new readings from ``telemetry_items`` to each sensor's table, and return them.

    Items are deduplicated by device and timestamp, keeping the first to arrive. Stored readings
    are never overwritten, so reruns are idempotent.
    """

    def append_new_readings(sensor: Sensor) -> DataFrame:
        table = catalog.table(sensor.readings)
        incoming = payloads.filter_accepted(items).filter(col("sensor") == sensor.name)
        new_readings = first_per_key(
            incoming, READING_KEY, payloads.ARRIVAL_ORDER
        ).join(
            get_overlapping_readings(table.read(), incoming), READING_KEY, "left_anti"
        )
        if sensor is PILL:
            new_readings = lookup_join(
                new_readings, _get_controller_names(catalog), "batch_id"
            )
        return table.append(
            with_surrogate_ids(new_readings, "id", table.read(), READING_KEY)
        )

    return dict(
        zip(
            sensors,
            run_in_parallel(
                *(partial(append_new_readings, sensor) for sensor in sensors)
            ),
        )
    )


def telemetry_items(
    responses: DataFrame, batches: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> DataFrame:
    """Explode the sensors' telemetry responses into items with ``sensor`` and reading columns.

    Items carry no device id, so it is looked up from the batch the response was fetched for.
    """
    is_pill = col("endpoint") == PILL.telemetry_endpoint
    telemetry_responses = responses.filter(
        col("endpoint").isin(*(s.telemetry_endpoint for s in sensors))
    )
    batch_devices = batches.select("batch_id", PILL_ID, CONTROLLER_ID)
    enriched = lookup_join(telemetry_responses, batch_devices, "batch_id").select(
        *responses.columns,
        when(is_pill, PILL.name).otherwise(CONTROLLER.name).alias("sensor"),
        when(is_pill, col(PILL_ID)).otherwise(col(CONTROLLER_ID)).alias("device_id"),
    )
    fields = conform_to_schema("item", payloads.TELEMETRY_ITEM_SCHEMA)
    items = payloads.explode_response_items(
        repartition_if_small(enriched, "response_id")
    ).withColumns(
        {
            "is_item": col("item").isNotNull(),
            "time_utc": fields["createdOn"],
            "temperature_c": fields["temperature"],
            "gravity_sg": when(is_pill, fields["gravity"] / GRAVITY_SCALE),
            "gravity_velocity_sg_per_day": fields["gravityVelocity"],
            "battery_percent": fields["battery"],
            "target_temperature_c": when(~is_pill, fields["targetTemperature"]),
            "rssi_dbm": fields["rssi"],
        }
    )
    has_invalid_timestamp = col("is_item") & col("time_utc").isNull()
    reject_reason = when(col("device_id").isNull(), "no_device").when(
        has_invalid_timestamp, "bad_instant"
    )
    return payloads.mark_rejected(items, reject_reason).drop("item")


def get_overlapping_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prune existing readings to the incoming days and devices, and hint a sort-merge join."""
    in_range = existing.filter(
        col("time_utc").between(*time_range(incoming, "time_utc"))
    )
    window_bounds = ("time_utc", "time_utc")
    join_keys = {"device_id": "device_id"}
    return prefilter_by_windows(
        in_range, "time_utc", incoming, window_bounds, join_keys, DAY
    ).hint("merge")


def _get_responses_since(catalog: Catalog, fetched_since: datetime | None) -> DataFrame:
    if fetched_since is None:
        return catalog.api_responses
    return catalog.api_responses.filter(
        col("fetched_at") >= timestamp_literal(fetched_since)
    )


def _get_controller_names(catalog: Catalog) -> DataFrame:
    controller_names = catalog.devices.select(
        col("device_id").alias(CONTROLLER_ID),
        col("device_name").alias("paired_temp_controller"),
    )
    batch_controllers = lookup_join(catalog.batches, controller_names, CONTROLLER_ID)
    return batch_controllers.select("batch_id", "paired_temp_controller")
