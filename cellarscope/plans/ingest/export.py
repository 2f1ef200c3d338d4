"""Back up the readings of pills assigned to active batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cellarscope.functions.clock import local_day
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import is_active
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.schemas import PILL_READINGS, TableSpec
from cellarscope.sources.sensors import PILL_ID

EXPORT = TableSpec(
    "pill_readings_export", ("id",), PILL_READINGS.schema, added="local_day date"
)


def export_listed_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Export all readings of the active batches' pills, partitioned by local day.

    If no pill is in use, the filter is skipped and all readings are exported. The previous export
    is replaced only after the write completes. Returns a per-day summary of the exported files.
    """
    catalog = Catalog.of(spark, source)
    active_batches = catalog.batches.filter(is_active())
    active_pill_ids = active_batches.select(col(PILL_ID).alias("device_id")).dropna()
    readings = catalog.pill_readings
    if not active_pill_ids.isEmpty():
        readings = lookup_join(readings, active_pill_ids, "device_id", "left_semi")
    by_day = readings.withColumn("local_day", local_day("time_utc")).hint(
        "rebalance", "local_day"
    )
    exported = catalog.table(EXPORT).replace(by_day, folders_by=["local_day"])
    return exported.groupBy("local_day").agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        F.min("time_utc").alias("first_at"),
        F.max("time_utc").alias("last_at"),
    )
