"""Completeness and freshness of stored readings, relative to the runs that consume them."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from cellarscope.functions.clock import (
    sequence_or_null,
    daily_step_at_or_after,
    hours_between,
    run_at_or_after,
    run_time,
)
from cellarscope.functions.columns import (
    count_or_zero,
    latest_timestamped_value,
    alias_columns,
)
from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join
from cellarscope.plans.batches import (
    PROBE_KEY,
    explode_daily_cutoffs,
    get_readings_since_start,
)
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import DEVICE_KEY, PILL, union_sensor_readings


def run_slot_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the readings each scheduled run should pick up per device, including empty runs."""
    per_run = (
        union_sensor_readings(Catalog.of(spark, source).read)
        .groupBy(*DEVICE_KEY, run_at_or_after("time_utc").alias("filled_run"))
        .agg(count("*").alias("readings"), F.max("time_utc").alias("newest_at"))
    )
    filled_run = col("filled_run")
    gap_end = (
        lead(filled_run).over(Window.partitionBy(*DEVICE_KEY).orderBy(filled_run)) - 1
    )
    has_readings = col("run") == filled_run
    return (
        per_run.withColumn("through", coalesce(gap_end, filled_run))
        .withColumn("run", explode(sequence_or_null(filled_run, col("through"))))
        .select(
            *DEVICE_KEY,
            run_time("run").alias("run_at"),
            when(has_readings, col("readings")).otherwise(0).alias("readings"),
            when(has_readings, col("newest_at")).alias("newest_at"),
        )
    )


def visibility_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure, per device and ingestion run, how stale a read just before that run would be.

    Few runs contain late-arriving rows, so only their readings are processed a second time.
    """
    run_key = [*DEVICE_KEY, "fetched_at"]
    readings = union_sensor_readings(Catalog.of(spark, source).read).dropna(
        subset=["fetched_at"]
    )
    prior_runs_window = (
        Window.partitionBy(*DEVICE_KEY)
        .orderBy("fetched_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = materialize(
        readings.groupBy(*run_key)
        .agg(
            count("*").alias("stored_rows"),
            F.min("time_utc").alias("oldest"),
            F.max("time_utc").alias("newest"),
        )
        .withColumn("newest_before", F.max("newest").over(prior_runs_window))
    )
    high_watermark = col("newest_before")
    runs_with_late_rows = materialize(
        runs.filter(col("oldest") < high_watermark).select(*run_key, high_watermark)
    )
    late_counts = (
        lookup_join(readings, runs_with_late_rows, run_key, "inner")
        .groupBy(*run_key)
        .agg(count_if(col("time_utc") < high_watermark).alias("late_rows"))
    )
    new_high_watermark = greatest("newest", high_watermark)
    return runs.join(late_counts, run_key, "left").select(
        *run_key,
        "stored_rows",
        "newest_before",
        new_high_watermark.alias("newest_after"),
        hours_between(high_watermark, new_high_watermark).alias("gap_hours"),
        count_or_zero("late_rows").alias("late_rows"),
    )


def late_data_replay(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the pill readings a replay sees at each daily cutoff with those ingested by then.

    A replay filters on event time, so it includes late-arriving readings that the live run missed.
    """
    catalog = Catalog.of(spark, source)
    available_at = when(
        col("fetched_at").isNotNull(), greatest("time_utc", "fetched_at")
    )
    views = {"replay": col("time_utc"), "known": available_at}
    cohorts = (
        get_readings_since_start(catalog, catalog.batches, PILL, as_of)
        .groupBy(
            "batch_id",
            *alias_columns(
                {
                    view: daily_step_at_or_after("start_date", ts)
                    for view, ts in views.items()
                }
            ),
        )
        .agg(
            count("*").alias("points"),
            F.max("time_utc").alias("newest"),
            latest_timestamped_value("gravity_sg").alias("gravity"),
        )
    )
    # A cohort of readings can become visible at a different cutoff in each view.
    view_cutoffs = array(
        *(struct(lit(view).alias("view"), col(view).alias("cutoff")) for view in views)
    )
    days = explode_daily_cutoffs(catalog.batches, as_of).select(*PROBE_KEY)
    cumulative_window = Window.partitionBy("batch_id").orderBy("cutoff")

    def accumulate(
        aggregate: Callable[[Column], Column], view: str, name: str
    ) -> Column:
        return aggregate(when(col("view") == view, col(name))).over(cumulative_window)

    metrics = {
        **{
            f"{view}_points": count_or_zero(accumulate(F.sum, view, "points"))
            for view in views
        },
        **{
            f"{view}_gravity_sg": accumulate(F.max, view, "gravity")["value"]
            for view in views
        },
        "hindsight_hours": hours_between(
            accumulate(F.max, "known", "newest"), accumulate(F.max, "replay", "newest")
        ),
    }
    timeline = union_all(
        [days, cohorts.select("*", inline(view_cutoffs)).dropna(subset=["cutoff"])]
    )
    return (
        timeline.select(*PROBE_KEY, "view", *alias_columns(metrics))
        .filter(isnull("view"))
        .drop("view")
    )
