"""Schemas, parsing and reject handling for device and recipe API response bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, to_json, when
from pyspark.sql.types import ArrayType

from cellarscope.functions.json_values import (
    ANY,
    INSTANT,
    NUMBER,
    TEXT,
    is_object,
    object_schema,
    with_json_items,
)
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.schemas import TableSpec

DEVICE_ITEM_SCHEMA = object_schema(id=TEXT, name=TEXT, pairedDeviceId=TEXT)

RECIPE_ITEM_SCHEMA = object_schema(
    _id=TEXT,
    name=TEXT,
    style=object_schema(name=TEXT),
    og=NUMBER,
    fg=NUMBER,
    yeasts=ArrayType(object_schema(name=TEXT)),
    fermentation=object_schema(
        steps=ArrayType(object_schema(stepTemp=NUMBER, stepTime=NUMBER))
    ),
    hops=ArrayType(object_schema(name=ANY, use=TEXT, time=NUMBER, amount=NUMBER)),
)

YEAST_ITEM_SCHEMA = object_schema(
    _id=TEXT,
    name=TEXT,
    laboratory=TEXT,
    productId=TEXT,
    minTemp=NUMBER,
    maxTemp=NUMBER,
    attenuation=NUMBER,
    minAttenuation=NUMBER,
    maxAttenuation=NUMBER,
    flocculation=TEXT,
    bestFor=TEXT,
)

# Pills and controllers share one schema; each omits the fields specific to the other.
TELEMETRY_ITEM_SCHEMA = object_schema(
    createdOn=INSTANT,
    temperature=NUMBER,
    gravity=NUMBER,
    gravityVelocity=NUMBER,
    battery=NUMBER,
    targetTemperature=NUMBER,
    rssi=NUMBER,
)

# Strings that the APIs use to represent null.
NULL_LITERALS = ("null", "undefined")

# Sort columns that order items by arrival.
ARRIVAL_ORDER = ("fetched_at", "response_id", "position")

# Sentinel position of the placeholder row for a body with no elements.
WHOLE_BODY_POSITION = -1
BODY_REASONS = (INVALID_JSON, NOT_A_CONTAINER) = ("invalid_json", "not_object_or_array")

REJECTS = TableSpec(
    "rejected_payloads",
    ("response_id", "position"),
    """response_id bigint, position int, endpoint string, batch_id bigint, fetched_at timestamp,
    reason string, payload string""",
)


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Explode each body into one row per element, treating a single object as a one-element array.

    ``item`` is the element if it is an object. Otherwise ``reason`` holds the rejection reason and
    ``payload`` the rejected text. Every response produces at least one row so that audits can
    count it. For an empty array, that row has a null ``item`` and ``reason``.
    """
    element = col("element")
    parsed = with_json_items(responses, "listed", "body")
    is_invalid_body = col("listed").isNull()
    body_reason = when(~col("is_json"), INVALID_JSON).when(
        is_invalid_body, NOT_A_CONTAINER
    )
    exploded = parsed.select(
        *(name for name in responses.columns if name != "body"),
        body_reason.alias("reason"),
        when(is_invalid_body, col("body")).alias("payload"),
        posexplode_outer("listed").alias("position", "element"),
    )
    is_invalid_element = col("position").isNotNull() & ~is_object(element)
    element_reason = when(element.isNull(), "element_too_large").otherwise(
        "element_not_object"
    )
    return exploded.withColumns(
        {
            "position": coalesce("position", lit(WHOLE_BODY_POSITION)),
            "item": when(is_object(element), element),
            "reason": when(is_invalid_element, element_reason).otherwise(col("reason")),
            "payload": when(is_invalid_element, to_json(element)).otherwise(
                col("payload")
            ),
        }
    ).drop("element")


def mark_rejected(items: DataFrame, reason: Column) -> DataFrame:
    """Mark items as rejected where ``reason`` is not null, preserving any existing rejection."""
    return items.withColumns(
        {
            "reason": coalesce("reason", reason),
            "payload": coalesce("payload", when(reason.isNotNull(), to_json("item"))),
        }
    )


def filter_accepted(items: DataFrame) -> DataFrame:
    """Return the items that passed validation, excluding placeholder rows."""
    return items.filter(
        col("reason").isNull() & (col("position") != WHOLE_BODY_POSITION)
    )


def write_rejects(catalog: Catalog, items: DataFrame) -> None:
    """Append rejected bodies and items to the rejects table, skipping those already written."""
    table = catalog.table(REJECTS)
    table.append(table.unseen(items.filter(col("reason").isNotNull())))
