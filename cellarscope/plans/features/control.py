"""Target temperature features: order history, controller telemetry and beer step response."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    signum,
    size,
    struct,
    unix_micros,
    when,
)

from cellarscope.functions.brewing import is_stale, round_target
from cellarscope.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    daily_step_at_or_after,
    micros_between,
    hours_between,
    timestamp_literal,
    add_micros,
)
from cellarscope.functions.columns import alias_columns
from cellarscope.functions.text import parse_decimal
from cellarscope.operators.asof import Events, as_of_join
from cellarscope.operators.intervals import (
    prefilter_by_windows,
    period_join,
    window_join,
)
from cellarscope.operators.keyed import collect_in_order
from cellarscope.operators.ordered import (
    Following,
    RunningMax,
    Previous,
    with_running_aggregates,
    find_islands,
)
from cellarscope.plans.batches import BATCH_COLUMNS, PROBE_KEY, explode_daily_cutoffs
from cellarscope.settings import DEFAULT_AS_OF
from cellarscope.sources.catalog import Catalog, Source
from cellarscope.sources.files import materialize
from cellarscope.sources.sensors import CONTROLLER_ID, PILL_ID

SET_TARGET = "set_target_temperature"
ORDER_FIELDS = ("changed_at", "old_value", "new_value", "changed_by", "remark")

# Smaller target changes are indistinguishable from normal chamber temperature fluctuation.
MIN_STEP_C = 2.5

CONFIRM_WITHIN = 2 * HOUR
RESPONSE_WITHIN = 72 * HOUR
RESPONSE_SHARES = {"half_hours": 0.5, "most_hours": 0.75}


def control_history(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the target orders since the batch started for each daily cutoff, oldest first."""
    catalog = Catalog.of(spark, source)
    history = build_order_histories(catalog, catalog.batches, as_of)
    return history.select(
        *PROBE_KEY, size("history").cast("long").alias("changes"), "history"
    )


def target_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect target changes in controller telemetry and compute how long each target was held."""
    target_col = "target_temperature_c"
    readings = Catalog.of(spark, source).controller_readings.dropna(
        subset=["device_id", target_col]
    )
    target_intervals = materialize(
        find_islands(readings, ["device_id"], "time_utc", target_col)
    )
    neighbours = {"old_target_c": Previous(target_col), "until": Following("from_at")}
    return with_running_aggregates(
        target_intervals, ["device_id"], unix_micros("from_at"), neighbours
    ).select(
        "device_id",
        col("from_at").alias("time_utc"),
        "old_target_c",
        col(target_col).alias("new_target_c"),
        hours_between("from_at", "until").alias("held_hours"),
        col("rows").alias("readings"),
    )


def control_log_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether controller telemetry confirms each logged order within two hours."""
    catalog = Catalog.of(spark, source)
    orders = get_target_orders(catalog).select(
        "log_id",
        col("device_id").alias(CONTROLLER_ID),
        "changed_at",
        parse_decimal("new_value").alias("ordered_c"),
    )
    matches_order = round_target("target_temperature_c") == round_target("ordered_c")
    windows = orders.dropna()
    bounds = ("changed_at", add_micros("changed_at", CONFIRM_WITHIN))
    join_keys = {"device_id": CONTROLLER_ID}
    readings = catalog.controller_readings.dropna(subset=["target_temperature_c"])
    candidates = prefilter_by_windows(
        readings, "time_utc", windows, bounds, join_keys, CONFIRM_WITHIN
    )
    confirmations = (
        window_join(candidates, "time_utc", windows, bounds, join_keys, CONFIRM_WITHIN)
        .groupBy("log_id")
        .agg(
            count("*").alias("readings"),
            F.min(when(matches_order, col("time_utc"))).alias("confirmed_at"),
        )
    )
    is_unusable = isnull(CONTROLLER_ID) | isnull("changed_at") | isnull("ordered_c")
    outcome = (
        when(is_unusable, "unusable")
        .when(isnull("readings"), "no_readings")
        .when(isnull("confirmed_at"), "not_applied")
        .otherwise("confirmed")
    )
    return orders.join(confirmations, "log_id", "left").select(
        "log_id",
        "ordered_c",
        outcome.alias("outcome"),
        "confirmed_at",
        (micros_between("changed_at", "confirmed_at") / MINUTE).alias("delay_minutes"),
    )


def target_step_response(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hours until beer temperature moves by 50% and 75% of each large target change."""
    catalog = Catalog.of(spark, source)
    orders = get_target_orders(catalog).withColumnRenamed("device_id", CONTROLLER_ID)
    changes = orders.select(
        "log_id", CONTROLLER_ID, "changed_at", _target_delta().alias("step_c")
    )
    large_changes = changes.filter(F.abs("step_c") >= MIN_STEP_C)
    batch_starts = Events(catalog.batches, CONTROLLER_ID, "start_date")
    latest_batch = RunningMax(struct("start_date", "batch_id", PILL_ID))
    batch_changes = (
        as_of_join(
            large_changes, CONTROLLER_ID, "changed_at", batch_starts, batch=latest_batch
        )
        .filter(col("batch").isNotNull())
        .select("log_id", "changed_at", "step_c", "batch.batch_id", f"batch.{PILL_ID}")
    )
    steps = materialize(
        with_fresh_temperature(catalog, batch_changes, "changed_at", "start_temp_c")
    )

    progress_c = (col("temperature_c") - col("start_temp_c")) * signum("step_c")
    elapsed_hours = hours_between("changed_at", "time_utc")
    response_times = {
        name: F.min(when(progress_c >= fraction * F.abs("step_c"), elapsed_hours))
        for name, fraction in RESPONSE_SHARES.items()
    }
    windows = steps.dropna()
    join_keys = {"device_id": PILL_ID}
    bucket_width = DAY // 2
    bounds = (add_micros("changed_at", 1), add_micros("changed_at", RESPONSE_WITHIN))
    candidates = prefilter_by_windows(
        catalog.pill_readings, "time_utc", windows, bounds, join_keys, bucket_width
    )
    responses = (
        window_join(candidates, "time_utc", windows, bounds, join_keys, bucket_width)
        .groupBy("log_id")
        .agg(*alias_columns(response_times))
    )
    return steps.join(responses, "log_id", "left").select(
        "log_id", "batch_id", "step_c", "start_temp_c", *response_times
    )


def get_target_orders(catalog: Catalog) -> DataFrame:
    """Return the control log rows that set a target temperature."""
    return catalog.control_log.filter(col("action") == SET_TARGET)


def get_orders_since_start(
    catalog: Catalog, batches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each batch's target orders from its start through ``as_of``."""
    bounds = ("start_date", timestamp_literal(as_of))
    join_keys = {"device_id": CONTROLLER_ID}
    return period_join(
        get_target_orders(catalog),
        "changed_at",
        batches.select(*BATCH_COLUMNS),
        bounds,
        join_keys,
    )


def collect_orders() -> Column:
    """Aggregate target orders into an array of ``ORDER_FIELDS`` structs, oldest first."""
    return collect_in_order(["changed_at", "log_id"], struct(*ORDER_FIELDS))


def build_order_histories(
    catalog: Catalog, batches: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the cumulative order ``history`` per batch and daily cutoff; see ``collect_orders``."""
    daily_orders = (
        get_orders_since_start(catalog, batches, as_of)
        .groupBy(
            "batch_id",
            daily_step_at_or_after("start_date", "changed_at").alias("cutoff"),
        )
        .agg(collect_orders().alias("orders"))
    )
    cumulative_orders = collect_list("orders").over(
        Window.partitionBy("batch_id").orderBy("cutoff")
    )
    daily_cutoffs = explode_daily_cutoffs(batches, as_of).join(
        daily_orders, PROBE_KEY, "left"
    )
    return daily_cutoffs.select(*PROBE_KEY, flatten(cumulative_orders).alias("history"))


def with_order_state(catalog: Catalog, probes: DataFrame) -> DataFrame:
    """Add ``last_order_at``, the time of the controller's latest target order as of the cutoff."""
    orders = Events(get_target_orders(catalog), time="changed_at")
    return as_of_join(
        probes, CONTROLLER_ID, "cutoff", orders, last_order_at=Previous("changed_at")
    )


def with_fresh_temperature(
    catalog: Catalog, probes: DataFrame, time_col: str, output_col: str
) -> DataFrame:
    """Add the pill's latest temperature as of ``time_col``, or null if that reading is stale."""
    readings = Events(catalog.pill_readings.dropna(subset=["temperature_c"]))
    latest_reading = Previous(
        struct(*alias_columns({"at": "time_utc", "value": "temperature_c"}))
    )
    joined = as_of_join(
        probes, PILL_ID, time_col, readings, **{output_col: latest_reading}
    )
    return joined.withColumn(
        output_col,
        when(~is_stale(f"{output_col}.at", time_col), col(f"{output_col}.value")),
    )


def _target_delta() -> Column:
    """Return new minus old target using decimals, since 4.1 - 1.6 is below 2.5 with doubles."""
    approximate_delta = parse_decimal("new_value") - parse_decimal("old_value")
    new_target, old_target = (
        col(name).try_cast("decimal(37,20)") for name in ("new_value", "old_value")
    )
    return when(
        approximate_delta.isNotNull(),
        coalesce((new_target - old_target).cast("double"), approximate_delta),
    )
