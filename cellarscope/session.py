"""Spark session setup."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Options required for correct results. They are set on any session that runs a job.
REQUIRED_OPTIONS = {
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Options that only affect performance. Values already set on the session take precedence.
TUNING_OPTIONS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A reading compresses to about ten bytes, so even a small file or shuffle is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Options for sessions created by `build_session`.
START_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat many stages. These two options let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and tuning options to an existing session."""
    unset_options = {
        key: value
        for key, value in TUNING_OPTIONS.items()
        if not spark.conf.get(key, None)
    }
    for key, value in (REQUIRED_OPTIONS | unset_options).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("cellarscope")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**START_OPTIONS, **(options or {})}).getOrCreate()
    )


def run_in_parallel(*steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    A short Spark job leaves most cores idle. If a step fails, the others still run to completion.
    """
    # Each thread gets its own copy of the caller's job group and scheduler pool.
    thread_targets = [
        inheritable_thread_target(SparkSession.active())(step) for step in steps
    ]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
