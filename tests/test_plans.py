"""Test physical plan properties that results on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sin,
    spark_partition_id,
    timestamp_micros,
    when,
)

from cellarscope.functions.clock import MINUTE
from cellarscope.jobs import JOBS
from cellarscope.operators import asof, intervals, ordered
from cellarscope.operators.sizing import lookup_join
from cellarscope.settings import BROADCAST_BYTES, GROUP_ROWS
from cellarscope.sources.files import materialize
from tests.conftest import LARGE_TABLE_CONF, options, run_concurrently
from tests.tables import write_tables

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
COUNTING_JOBS = {
    "table_row_counts": 8,
    "constraint_audit": 42,
    "stored_schema_conformance": 69,
}

HIGH_PARALLELISM_CONF = LARGE_TABLE_CONF | {
    GROUP_ROWS.key: "1000",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    """Run each job on empty tables, validating the plan of every DataFrame it writes or returns."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def validate_plan(df: DataFrame) -> DataFrame:
        assert not FORBIDDEN_OPERATORS.findall(get_executed_plan(df))
        return df

    validating_write = property(lambda df: DataFrameWriter(validate_plan(df)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", validating_write)
        return run_concurrently(
            request, lambda name: validate_plan(JOBS[name](spark, empty_dir)).collect()
        )


@pytest.fixture(scope="module")
def one_device(spark) -> DataFrame:
    return materialize(
        spark.range(60_000).select(
            lit("hot").alias("device_id"),
            timestamp_micros(col("id") * MINUTE).alias("time_utc"),
            lit(1.05).alias("gravity_sg"),
            sin("id").alias("temperature_c"),
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_jobs_handle_empty_tables_without_forbidden_operators(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == COUNTING_JOBS.get(name, 0)


def test_scan_pushes_down_time_filter_and_prunes_columns(spark, sample_dir, capsys):
    JOBS["latest_readings_as_of"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"PushedFilters: .*LessThanOrEqual\(time_utc", plan)) == 2
    assert "rssi_dbm" not in plan


def test_lookup_is_broadcast_only_below_size_threshold(spark, one_device):
    def is_broadcast() -> bool:
        return "Broadcast" in get_executed_plan(
            lookup_join(one_device, one_device, "time_utc", "left_semi")
        )

    assert is_broadcast()
    with options(spark, {BROADCAST_BYTES.key: "1000"}):
        assert not is_broadcast()


def nearest(rows: DataFrame) -> DataFrame:
    return asof.nearest_join(
        rows, "device_id", "time_utc", asof.Events(rows), ["gravity_sg"]
    )


def in_band(rows: DataFrame) -> DataFrame:
    right_df = rows.select("device_id", "time_utc").toDF("other", "at")
    return intervals.band_join(
        rows, "time_utc", right_df, "at", {"device_id": "other"}, MINUTE
    )


def in_period(rows: DataFrame) -> DataFrame:
    owners_df = rows.select(col("device_id").alias("owner")).distinct()
    return intervals.period_join(
        rows, "time_utc", owners_df, intervals.UNBOUNDED_PERIOD, {"device_id": "owner"}
    )


@pytest.mark.parametrize("operator", [nearest, in_band, in_period])
def test_skewed_key_is_distributed_across_partitions(spark, one_device, operator):
    with options(spark, HIGH_PARALLELISM_CONF):
        result_df = operator(one_device).select("*", spark_partition_id().alias("task"))
        partition_sizes = (
            result_df.groupBy("task")
            .agg(count("*").alias("rows"), F.max(F.hash("*")))
            .collect()
        )
    assert max(row["rows"] for row in partition_sizes) < 0.2 * sum(
        row["rows"] for row in partition_sizes
    )


def test_null_keys_and_duplicate_timestamps_respect_slice_size_limit(
    spark, one_device, monkeypatch
):
    id_mod_3 = col("id") % 3
    max_slice_sizes = []
    original_sliced = ordered.sliced
    probes_df = spark.range(12_000).select(
        "id",
        when(id_mod_3 != 0, "hot").alias("key"),
        timestamp_micros(when(id_mod_3 == 1, 7).otherwise(col("id")) * MINUTE).alias(
            "at"
        ),
    )

    def sliced_spy(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
        sliced_df = original_sliced(rows, keys, width)
        max_slice_sizes.append(
            sliced_df.groupBy(*keys, ordered.SLICE)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return sliced_df

    monkeypatch.setattr(ordered, "sliced", sliced_spy)
    aggregates = {"seen": ordered.RunningSum(lit(1))}
    with options(spark, HIGH_PARALLELISM_CONF):
        joined_df = asof.as_of_join(
            probes_df, "key", "at", asof.Events(one_device), **aggregates
        )
        assert dict(joined_df.select("id", "seen").collect()) == {
            probe_id: (0, 8, probe_id + 1)[probe_id % 3] for probe_id in range(12_000)
        }
        ordered.with_running_aggregates(
            probes_df.filter(id_mod_3 == 0), ["key"], col("id"), aggregates
        )
    assert len(max_slice_sizes) == 2 and max(max_slice_sizes) <= 1.01 * 1000
