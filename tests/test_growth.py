"""Scalability tests for jobs that process readings: scan counts, shuffle volume and rows per task."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds

from cellarscope import Catalog
from cellarscope.functions.clock import DAY, timestamp_literal
from cellarscope.jobs import JOBS
from cellarscope.operators import asof, intervals, ordered, sizing
from cellarscope.settings import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    MEASURE_THRESHOLD_BYTES,
    SLICE_THRESHOLD_BYTES,
)
from tests.conftest import options
from tests.tables import (
    NOW,
    ago,
    make_batch,
    make_controller_reading,
    make_pill_reading,
)

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NUM_READINGS = 3000


def iter_plan_nodes(plan) -> Iterator:
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


class PlanMetrics:
    """Collect the nodes of executed physical plans and expose their metrics."""

    def __init__(self):
        self.nodes = []

    def run(self, df: DataFrame) -> DataFrame:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        self.nodes.extend(list(iter_plan_nodes(execution.executedPlan())))
        return df

    def shuffles(self, metric: str = "shuffleRecordsWritten") -> list[int]:
        exchanges = (node for node in self.nodes if node.nodeName() == "Exchange")
        return [node.metrics().apply(metric).value() for node in exchanges]

    def rows_per_task(self) -> float:
        """Return the highest mean number of rows per task across all shuffles."""
        shuffles = zip(self.shuffles(), self.shuffles("numPartitions"), strict=True)
        return max(num_rows / num_tasks for num_rows, num_tasks in shuffles if num_rows)

    def scans(self, table: str) -> int:
        scans = (
            node for node in self.nodes if node.nodeName().startswith("Scan parquet")
        )
        return sum(
            table in scan.relation().location().rootPaths().toString() for scan in scans
        )


@pytest.fixture
def work(spark, monkeypatch) -> Iterator[PlanMetrics]:
    """Yield a ``PlanMetrics`` that also records a job's intermediate writes and ``isEmpty`` calls."""
    metrics = PlanMetrics()
    dataframe_cls = type(spark.range(0))
    original_is_empty = dataframe_cls.isEmpty
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: DataFrameWriter(metrics.run(df)))
    )
    monkeypatch.setattr(
        dataframe_cls, "isEmpty", lambda df: original_is_empty(metrics.run(df))
    )
    with options(spark, STATIC_PLAN_CONF):
        yield metrics


@pytest.fixture
def fleet(spark, cellar) -> Iterator[Catalog]:
    """Yield a catalog with three finished batches and ``NUM_READINGS`` pill readings in total.

    The broadcast threshold is set to exactly the size of the batches file.
    """
    timestamps = [ago(minutes=15 * step) for step in range(NUM_READINGS // 3)]
    # A long synthetic name makes the row data larger than the Parquet footers, as in production.
    overrides = {
        "status": "done",
        "beer_name": random.Random(0).randbytes(20_000).hex(),
    }
    catalog = cellar(
        batches=[
            make_batch(batch_id, ago(300), device_id, **overrides)
            for batch_id, device_id in enumerate("pqr", 1)
        ],
        pill_readings=[
            make_pill_reading(ts, device_id=device_id)
            for device_id in "pqr"
            for ts in timestamps
        ],
        temp_controller_readings=[make_controller_reading(ts) for ts in timestamps],
    )
    broadcast_bytes = sizing.source_bytes(catalog.batches)
    with options(
        spark,
        {BROADCAST_BYTES.key: str(broadcast_bytes), SLICE_THRESHOLD_BYTES.key: "0"},
    ):
        yield catalog


@pytest.fixture
def task_rows(spark, fleet, monkeypatch) -> float:
    """Shrink partitions so each core runs several tasks, and return the max readings per task."""
    num_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    bytes_per_task = sizing.source_bytes(fleet.pill_readings) // num_tasks
    monkeypatch.setattr(sizing, "_BYTES_PER_SORT", bytes_per_task, raising=False)
    return NUM_READINGS / 32


def test_learned_final_gravity_does_not_shuffle_readings(spark, fleet, work):
    forecasts_df = work.run(JOBS["learned_final_gravity"](spark, fleet))
    assert max(work.shuffles()) < NUM_READINGS / 10
    assert [row.final_gravity for row in forecasts_df.collect()] == [1.05] * 3


def test_timestamp_skew_detection_does_not_shuffle_all_probe_rows(spark, work):
    num_rows = 400_000
    df = spark.range(num_rows, numPartitions=2).select(
        lit("c").alias("device_id"), timestamp_seconds("id").alias("time_utc")
    )
    with options(spark, {MEASURE_THRESHOLD_BYTES.key: "0"}):
        running_count = ordered.RunningSum(lit(1))
        asof.as_of_join(
            df, "device_id", "time_utc", asof.Events(df), seen=running_count
        )
    assert 0 < sum(work.shuffles()) < num_rows / 10


def test_nearest_join_scans_pill_readings_once_without_broadcast(spark, fleet, work):
    with options(spark, {BROADCAST_BYTES.key: "0", MEASURE_THRESHOLD_BYTES.key: "0"}):
        pairs_df = work.run(JOBS["nearest_controller_reading"](spark, fleet))
    assert work.scans("pill_readings.parquet") == 1
    assert [row.offset_seconds for row in pairs_df.collect()] == [0] * NUM_READINGS


def test_hourly_temperature_join_partitions_scale_with_input_size(
    spark, fleet, work, task_rows
):
    work.run(JOBS["learned_beer_temperature"](spark, fleet))
    assert max(work.shuffles("numPartitions")) >= NUM_READINGS / task_rows
    assert work.rows_per_task() <= 1.1 * task_rows


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_keys = 1_000_000
    key_hash = sizing.bloom_hash("id")
    filtered_df = sizing.apply_bloom_filter(
        spark.range(2 * num_keys), key_hash, spark.range(num_keys).select(key_hash)
    )
    is_member = col("id") < num_keys
    true_positives, false_positives = filtered_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == num_keys and false_positives < num_keys / 100


def test_prefilter_excludes_other_devices_when_windows_exceed_broadcast_threshold(
    spark, fleet
):
    windows_df = fleet.batches.filter("batch_id = 1")
    bounds = ("start_date", timestamp_literal(NOW))
    with options(
        spark, {BROADCAST_BYTES.key: str(sizing.source_bytes(windows_df) // 2)}
    ):
        join_keys = {"device_id": "pill_device_id"}
        filtered_df = intervals.prefilter_by_windows(
            fleet.pill_readings, "time_utc", windows_df, bounds, join_keys, DAY
        )
    assert filtered_df.groupBy("device_id").count().collect() == [
        ("p", NUM_READINGS // 3)
    ]


def test_hourly_gravity_aggregation_partitions_scale_with_input_size(
    spark, fleet, work, task_rows
):
    work.run(JOBS["fermentation_curve_fit"](spark, fleet))
    assert max(work.shuffles("numPartitions")) >= NUM_READINGS / task_rows
    assert work.rows_per_task() <= 1.1 * task_rows
