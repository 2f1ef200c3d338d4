"""Streaming jobs for time series: downsampled pill history and hourly temperature gaps per batch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_divide

from cellarscope.functions.clock import HOUR, hour_start, add_micros
from cellarscope.operators.intervals import prefilter_by_windows, time_range
from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join
from cellarscope.operators.thinning import kept_points
from cellarscope.plans.batches import join_ownership_periods, get_ownership_periods
from cellarscope.plans.features.alignment import (
    PAIR_TOLERANCE,
    pair_readings_within_tolerance,
)
from cellarscope.plans.features.series import PILL_THINNING
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.schemas import PILL_READINGS, TableSpec
from cellarscope.sources.sensors import (
    CONTROLLER,
    CONTROLLER_ID,
    PILL,
    union_sensor_readings,
)
from cellarscope.streaming.runner import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    merge_partial_aggregates,
    run_stream,
)

# A stream has no final hours to retain at full resolution, only a latest reading.
STREAM_THINNING = replace(PILL_THINNING, tail=0)

_POINT_SCHEMA = (
    "device_id string, time_utc timestamp, gravity_sg double, temperature_c double"
)
RECEIVED_POINTS = TableSpec(
    "received_pill_points", ("device_id", "time_utc"), _POINT_SCHEMA
)
KEPT_POINTS = TableSpec(
    "kept_pill_points", ("device_id", "time_utc"), _POINT_SCHEMA, added="reason string"
)

RECEIVED_TEMPERATURES = TableSpec(
    "received_temperatures",
    ("sensor", "device_id", "time_utc"),
    """sensor string, device_id string, time_utc timestamp, temperature_c double,
    target_temperature_c double""",
    added="step string",
)
HOURLY_GAPS = TableSpec(
    "hourly_gaps",
    ("batch_id", "hour_start"),
    "batch_id bigint, hour_start timestamp, pairs bigint, gap_count bigint, gap_sum double",
)


def stream_decimation(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Downsample each pill's history by value change and heartbeat, retaining its latest reading.

    A late reading can change which later points are retained, so each micro-batch reprocesses a
    device from its last non-provisional point before the new readings. This covers only a few
    points when readings arrive in order, and more when they do not.
    """
    catalog = Catalog.of(spark, source)
    received_table = catalog.table(RECEIVED_POINTS)
    downsampled_table = catalog.table(KEPT_POINTS)

    def process_micro_batch(readings_df: DataFrame, label: str) -> None:
        points_df = received_table.append(readings_df, label)
        stale_df = None
        if not downsampled_table.is_new():
            points_df, stale_df = _get_points_to_reprocess(
                points_df, received_table.read(), downsampled_table.read()
            )
        downsampled_table.upsert(
            kept_points(points_df, "device_id", "time_utc", STREAM_THINNING),
            label,
            stale_df,
        )

    def open_stream() -> DataFrame:
        return (
            pace.reader(catalog)(PILL_READINGS)
            .select(*RECEIVED_POINTS.column_names)
            .dropna()
        )

    run_stream(
        open_stream, process_micro_batch, [downsampled_table, received_table], pace
    )
    return downsampled_table.read().select(*KEPT_POINTS.column_names)


def stream_hourly_gap(
    spark: SparkSession, source: Source, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain each batch's hourly mean temperature gap between pill and controller readings.

    A pair is counted in the micro-batch that completes it, whichever side arrives last. New
    readings are joined to each other and to the other side's stored readings within the tolerance.
    """
    catalog = Catalog.of(spark, source)
    received_table = catalog.table(RECEIVED_TEMPERATURES)
    hourly_table = catalog.table(HOURLY_GAPS)
    periods_df = get_ownership_periods(catalog.batches, PILL)

    def split_by_sensor(readings_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        pill_df, controller_df = (
            readings_df.filter(col("sensor") == s.name) for s in (PILL, CONTROLLER)
        )
        return join_ownership_periods(pill_df, periods_df, PILL), controller_df

    def prefilter_by_tolerance(
        stored_df: DataFrame, new_df: DataFrame, join_keys: dict[str, str]
    ) -> DataFrame:
        bounds = (
            add_micros("time_utc", -PAIR_TOLERANCE),
            add_micros("time_utc", PAIR_TOLERANCE),
        )
        return prefilter_by_windows(
            stored_df, "time_utc", new_df, bounds, join_keys, HOUR
        )

    def process_micro_batch(readings_df: DataFrame, label: str) -> None:
        has_history = not received_table.is_new()
        new_df = received_table.append(
            readings_df.withColumn("step", lit(label)), label
        )
        pill_df, controller_df = split_by_sensor(new_df)
        join_inputs = [(pill_df, controller_df)]
        if has_history:
            in_time_range = col("time_utc").between(
                *time_range(new_df, "time_utc", PAIR_TOLERANCE)
            )
            history_df = received_table.read().filter(
                in_time_range & (col("step") != label)
            )
            old_pill_df, old_controller_df = split_by_sensor(history_df)
            join_inputs += [
                (
                    pill_df,
                    prefilter_by_tolerance(
                        old_controller_df, pill_df, {"device_id": CONTROLLER_ID}
                    ),
                ),
                (
                    prefilter_by_tolerance(
                        old_pill_df, controller_df, {CONTROLLER_ID: "device_id"}
                    ),
                    controller_df,
                ),
            ]
        pairs_df = union_all(
            pair_readings_within_tolerance(*dfs) for dfs in join_inputs
        )
        partials_df = pairs_df.groupBy(
            "batch_id", hour_start("pill_time").alias("hour_start")
        ).agg(
            count("*").alias("pairs"),
            count("gap_c").alias("gap_count"),
            F.sum("gap_c").alias("gap_sum"),
        )
        merge_functions = {"pairs": F.sum, "gap_count": F.sum, "gap_sum": F.sum}
        merge_partial_aggregates(
            hourly_table, partials_df, "hour_start", merge_functions, label
        )

    def open_stream() -> DataFrame:
        return union_sensor_readings(pace.reader(catalog)).select(
            *RECEIVED_TEMPERATURES.column_names
        )

    run_stream(open_stream, process_micro_batch, [hourly_table, received_table], pace)
    return hourly_table.read().select(
        *hourly_table.keys,
        "pairs",
        try_divide("gap_sum", "gap_count").alias("mean_gap_c")
    )


def _get_points_to_reprocess(
    new_df: DataFrame, received_df: DataFrame, downsampled_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the received points to downsample again and the stale output points they replace.

    The lookback is one heartbeat interval: after a longer gap, a new reading is always retained.
    """
    event_time = col("time_utc")
    heartbeat = STREAM_THINNING.heartbeat
    start_times_df = materialize(
        new_df.groupBy("device_id").agg(F.min(event_time).alias("since"))
    )
    lookback_start, _ = time_range(start_times_df, "since", heartbeat)
    is_provisional = isnull("reason")
    anchors_df = (
        lookup_join(
            downsampled_df.filter((event_time >= lookback_start) & ~is_provisional),
            start_times_df,
            "device_id",
            "inner",
        )
        .filter(event_time < col("since"))
        .groupBy("device_id")
        .agg(F.max(event_time).alias("anchor"))
    )
    resume_points_df = materialize(start_times_df.join(anchors_df, "device_id", "left"))
    needs_reprocessing = (event_time >= lookback_start) & (
        event_time >= coalesce("anchor", "since")
    )
    return (
        lookup_join(received_df, resume_points_df, "device_id", "inner").filter(
            needs_reprocessing
        ),
        lookup_join(downsampled_df, resume_points_df, "device_id", "inner").filter(
            needs_reprocessing | is_provisional
        ),
    )
