"""Pill-to-controller pairings, as reported by the device service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, trim, when

from cellarscope.functions.json_values import conform_to_schema, with_json
from cellarscope.functions.text import non_empty
from cellarscope.operators.sizing import lookup_join
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.payloads import DEVICE_ITEM_SCHEMA
from cellarscope.sources.sensors import CONTROLLER, PILL

PAIRED = "paired"


def device_pairing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pill's pairing and the number of other pills with the same name.

    Duplicate names make commands that address a pill by name ambiguous.
    """
    catalog = Catalog.of(spark, source)
    name_counts = (
        _get_pills(catalog).groupBy("name").agg((count("*") - 1).alias("namesakes"))
    )
    return lookup_join(get_pairings(catalog), name_counts, "name").drop("name")


def get_pairings(catalog: Catalog) -> DataFrame:
    """Return each pill's paired device and whether that device is a known controller."""
    paired_device_id = non_empty(
        conform_to_schema("document", DEVICE_ITEM_SCHEMA)["pairedDeviceId"]
    )
    pills = with_json(_get_pills(catalog), "document", "raw_data").select(
        "device_id", "name", paired_device_id.alias("paired_device_id")
    )
    device_lookup = catalog.devices.select(
        col("device_id").alias("paired_device_id"), "device_name", "device_type"
    )
    is_controller = col("device_type") == CONTROLLER.device_type
    pairing_status = (
        when(isnull("paired_device_id"), "unpaired")
        .when(isnull("device_type"), "unknown_device")
        .when(is_controller, PAIRED)
        .otherwise("wrong_type")
    )
    return lookup_join(pills, device_lookup, "paired_device_id").select(
        "device_id",
        "name",
        "paired_device_id",
        pairing_status.alias("pairing"),
        when(is_controller, trim("device_name")).alias("controller_name"),
    )


def _get_pills(catalog: Catalog) -> DataFrame:
    pills = catalog.devices.filter(col("device_type") == PILL.device_type)
    return pills.withColumn("name", trim("device_name"))
