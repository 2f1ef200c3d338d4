"""The two sensor types and their identifiers in the tables and feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cellarscope.operators.keyed import union_all
from cellarscope.sources.schemas import CONTROLLER_READINGS, PILL_READINGS, TableSpec

# Device foreign key columns in the batches table.
PILL_ID = "pill_device_id"
CONTROLLER_ID = "temp_controller_device_id"

# Composite key that identifies a device across both sensor types.
DEVICE_KEY = ["sensor", "device_id"]


@dataclass(frozen=True)
class Sensor:
    """Metadata for a sensor type."""

    name: str
    device_type: str
    batch_column: str
    list_endpoint: str
    telemetry_endpoint: str
    readings: TableSpec


PILL = Sensor("pill", "pill", PILL_ID, "hydrometers", "pill_telemetry", PILL_READINGS)
CONTROLLER = Sensor(
    "controller",
    "temp_controller",
    CONTROLLER_ID,
    "controllers",
    "controller_telemetry",
    CONTROLLER_READINGS,
)
SENSORS = (PILL, CONTROLLER)


def union_sensor_readings(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Union both readings tables, tagging rows with ``sensor`` and dropping null device IDs."""
    tagged_dfs = (
        read_table(sensor.readings).withColumn("sensor", lit(sensor.name))
        for sensor in SENSORS
    )
    return union_all(tagged_dfs).filter(col("device_id").isNotNull())


def explode_devices(batches: DataFrame) -> DataFrame:
    """Explode each batch into one row per ``sensor`` with a non-null ``device_id``."""
    device_structs = (
        struct(
            lit(sensor.name).alias("sensor"),
            col(sensor.batch_column).alias("device_id"),
        )
        for sensor in SENSORS
    )
    return batches.select("*", inline(array(*device_structs))).dropna(
        subset=["device_id"]
    )
