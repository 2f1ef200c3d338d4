"""Sync the device, recipe and yeast tables from the APIs' full listings.

Each job upserts the latest valid item per id, leaving all other rows unchanged, and quarantines
invalid bodies and items. It returns the merged rows with ``change``: inserted, updated or kept.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, to_json, when
from pyspark.sql.types import StructType

from cellarscope.functions.columns import alias_columns
from cellarscope.functions.json_values import conform_to_schema
from cellarscope.functions.text import to_stored_text, to_fullwidth_commas
from cellarscope.operators.keyed import last_per_key, merged
from cellarscope.operators.sizing import repartition_if_small
from cellarscope.sources import payloads, schemas
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import cached, materialize
from cellarscope.sources.sensors import CONTROLLER, PILL, SENSORS


def sync_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert pills and controllers into ``devices``, deriving the device type from the endpoint."""
    is_pill = col("endpoint") == PILL.list_endpoint
    columns = {
        "device_id": col("fields.id"),
        "device_name": col("fields.name"),
        "device_type": when(is_pill, PILL.device_type).otherwise(
            CONTROLLER.device_type
        ),
    }
    endpoints = [sensor.list_endpoint for sensor in SENSORS]
    catalog = Catalog.of(spark, source)
    return _sync_table(
        catalog, schemas.DEVICES, endpoints, payloads.DEVICE_ITEM_SCHEMA, columns
    )


def sync_recipes(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert recipes into ``recipes``, flattening each to its first yeast and fermentation step."""
    recipe = col("fields")
    columns = {
        "recipe_id": recipe["_id"],
        "name": to_fullwidth_commas(recipe["name"]),
        "style_name": to_stored_text(recipe["style"]["name"]),
        "og": recipe["og"],
        "fg": recipe["fg"],
        "yeast_name": to_stored_text(get(recipe["yeasts"], 0)["name"]),
        "fermentation_temp_c": get(recipe["fermentation"]["steps"], 0)["stepTemp"],
    }
    catalog = Catalog.of(spark, source)
    synced = _sync_table(
        catalog, schemas.RECIPES, ["recipes"], payloads.RECIPE_ITEM_SCHEMA, columns
    )
    return synced.drop("raw_data")


def sync_yeasts(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the yeast inventory into ``yeasts``."""
    yeast = col("fields")
    columns = {
        "yeast_id": yeast["_id"],
        "name": to_fullwidth_commas(yeast["name"]),
        "laboratory": to_stored_text(yeast["laboratory"]),
        "product_id": to_stored_text(yeast["productId"]),
        "min_temp_c": yeast["minTemp"],
        "max_temp_c": yeast["maxTemp"],
        "attenuation": yeast["attenuation"],
        "min_attenuation": yeast["minAttenuation"],
        "max_attenuation": yeast["maxAttenuation"],
        "flocculation": to_stored_text(yeast["flocculation"]),
        "best_for": to_stored_text(yeast["bestFor"]),
    }
    catalog = Catalog.of(spark, source)
    return _sync_table(
        catalog, schemas.YEASTS, ["yeasts"], payloads.YEAST_ITEM_SCHEMA, columns
    ).drop("raw_data")


def _sync_table(
    catalog: Catalog,
    spec: schemas.TableSpec,
    endpoints: Sequence[str],
    item_schema: StructType,
    columns: Mapping[str, Column],
) -> DataFrame:
    (key,) = spec.keys
    listings = catalog.api_responses.filter(col("endpoint").isin(*endpoints))
    responses = repartition_if_small(listings, "response_id")
    items = payloads.explode_response_items(responses).withColumn(
        "fields", conform_to_schema("item", item_schema)
    )
    missing_field = when(columns[key].isNull(), "no_id").when(
        col("fields.name").isNull(), "no_name"
    )
    reject_reason = when(col("item").isNotNull(), missing_field)
    target_columns = {
        **columns,
        "last_synced_at": col("fetched_at"),
        "raw_data": to_json("item"),
    }
    flattened = (
        payloads.mark_rejected(items, reject_reason)
        .select("*", *alias_columns(target_columns))
        .drop("item", "fields")
    )

    table = catalog.table(spec)
    with cached(flattened):
        payloads.write_rejects(catalog, flattened)
        valid_items = payloads.filter_accepted(flattened).select(
            *target_columns, *payloads.ARRIVAL_ORDER
        )
        latest = last_per_key(valid_items, [key], payloads.ARRIVAL_ORDER)
        merged_rows = materialize(merged(table.read(), latest, [key]))
    table.upsert(merged_rows.filter(col("change") != "kept"))
    return merged_rows
