"""Reports on raw API responses: redundant fetches, incremental fetch planning and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    try_element_at,
    when,
)

from cellarscope.functions.columns import count_or_zero, alias_columns
from cellarscope.functions.json_values import (
    as_text,
    is_string,
    json_number,
    object_fields,
)
from cellarscope.functions.text import DECIMAL_TEXT
from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join, repartition_if_small
from cellarscope.plans.batches import get_batch_devices, is_active
from cellarscope.plans.ingest.telemetry import get_overlapping_readings, telemetry_items
from cellarscope.sources import payloads
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import DEVICE_KEY, union_sensor_readings

# Fields required to store each endpoint's items.
REQUIRED_FIELDS = {
    "hydrometers": ["id", "name"],
    "controllers": ["id", "name"],
    "recipes": ["_id", "name"],
    "yeasts": ["_id", "name"],
    "pill_telemetry": ["createdOn"],
    "controller_telemetry": ["createdOn"],
}

VALUE_KINDS = ("null", "number", "numeric_text", "text", "other")

_SENSOR_READING_KEY = [*DEVICE_KEY, "time_utc"]


def incremental_fetch_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compute and evaluate an incremental fetch watermark for each active batch's devices.

    Resuming after the latest stored reading is cheap, but misses late-arriving readings. Of the
    distinct timestamps the API returned (``offered``), ``newer`` counts those an incremental fetch
    would pick up and ``missed`` counts those it would lose.
    """
    catalog = Catalog.of(spark, source)
    batches = catalog.batches.filter(is_active())
    readings = union_sensor_readings(catalog.read)
    high_watermarks = readings.groupBy(*DEVICE_KEY).agg(
        F.max("time_utc").alias("newest")
    )
    plan = (
        get_batch_devices(batches)
        .join(high_watermarks, DEVICE_KEY, "left")
        .select(
            "batch_id",
            *DEVICE_KEY,
            coalesce("newest", "start_date").alias("fetch_after"),
        )
    )
    items = payloads.filter_accepted(telemetry_items(catalog.api_responses, batches))
    fetched = _with_is_stored(
        items.select("batch_id", *_SENSOR_READING_KEY).distinct(), readings
    )
    is_newer = col("time_utc") > col("fetch_after")
    return (
        lookup_join(fetched, plan, ["batch_id", *DEVICE_KEY], "inner")
        .unionByName(plan, allowMissingColumns=True)
        .groupBy(*plan.columns)
        .agg(
            count("time_utc").alias("offered"),
            count_if(is_newer).alias("newer"),
            count_if(~is_newer & ~col("is_stored")).alias("missed"),
        )
    )


def refetch_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected, already stored, duplicate and new items per telemetry endpoint and run."""
    catalog = Catalog.of(spark, source)
    per_reading = (
        telemetry_items(catalog.api_responses, catalog.batches)
        .groupBy("endpoint", "fetched_at", *_SENSOR_READING_KEY)
        .agg(
            count_if(col("position") <= 0).alias("responses"),
            count_if(col("reason").isin(*payloads.BODY_REASONS)).alias("bad_bodies"),
            count_if("is_item").alias("items"),
        )
    )
    # After aggregation, each reading key has one row per run that fetched it.
    is_first_fetch = col("fetched_at") == F.min("fetched_at").over(
        Window.partitionBy(*_SENSOR_READING_KEY)
    )
    has_null_key = col("device_id").isNull() | col("time_utc").isNull()
    classified = _with_is_stored(
        per_reading, union_sensor_readings(catalog.read)
    ).withColumns(
        {
            "rejected": when(has_null_key, col("items")).otherwise(0),
            "already_stored": when(col("is_stored"), col("items")).otherwise(0),
            "fresh": (~has_null_key & ~col("is_stored") & is_first_fetch).cast("long"),
        }
    )
    duplicate_count = (
        col("items") - col("rejected") - col("already_stored") - col("fresh")
    )
    count_columns = (
        "responses",
        "bad_bodies",
        "items",
        "rejected",
        "already_stored",
        "repeated",
        "fresh",
    )
    return (
        classified.withColumn("repeated", duplicate_count)
        .groupBy("endpoint", "fetched_at")
        .agg(*alias_columns({name: F.sum(name) for name in count_columns}))
    )


def payload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values and values of each type, per endpoint and top-level field.

    Surfaces renamed, new or retyped fields before they silently become nulls in a table.
    """
    items = payloads.explode_response_items(
        repartition_if_small(Catalog.of(spark, source).api_responses, "response_id")
    )
    exploded_fields = posexplode_outer(object_fields(col("item"))).alias(
        "nth", "field", "value"
    )
    field_counts = materialize(
        items.filter(col("item").isNotNull())
        .select("endpoint", exploded_fields)
        .groupBy("endpoint", "field", _classify_value(col("value")).alias("kind"))
        .agg(
            count("*").alias("found"),
            count_if(count_or_zero("nth") == 0).alias("leading"),
        )
    )
    totals = field_counts.groupBy("endpoint").agg(F.sum("leading").alias("items"))
    required = create_map(
        *(lit(part) for entry in REQUIRED_FIELDS.items() for part in entry)
    )
    expected_fields = totals.select(
        "endpoint",
        explode(try_element_at(required, "endpoint")).alias("field"),
        lit(True).alias("required"),
    )
    counts_by_kind = {
        f"{kind}_count": count_or_zero(F.sum(when(col("kind") == kind, col("found"))))
        for kind in VALUE_KINDS
    }
    field_stats = (
        union_all([field_counts.dropna(subset=["field"]), expected_fields])
        .groupBy("endpoint", "field")
        .agg((count("required") > 0).alias("required"), *alias_columns(counts_by_kind))
    )
    absent_count = col("items") - sum(map(col, counts_by_kind))
    return lookup_join(field_stats, totals, "endpoint", "inner").select(
        "endpoint",
        "field",
        "required",
        "items",
        absent_count.alias("absent_count"),
        *counts_by_kind,
    )


def _classify_value(value: Column) -> Column:
    text = as_text(value)
    return (
        when(text.isNull() | text.isin(*payloads.NULL_LITERALS), "null")
        .when(
            is_string(value),
            when(text.rlike(DECIMAL_TEXT), "numeric_text").otherwise("text"),
        )
        .when(json_number(value).isNotNull(), "number")
        .otherwise("other")
    )


def _with_is_stored(fetched: DataFrame, readings: DataFrame) -> DataFrame:
    fetched = materialize(fetched)
    stored = get_overlapping_readings(readings, fetched)
    for name in _SENSOR_READING_KEY:
        stored = stored.filter(col(name) == col(f"offer.{name}").outer())
    return fetched.alias("offer").withColumn("is_stored", stored.exists())
