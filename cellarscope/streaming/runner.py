"""Helpers for writing a stream to output tables in micro-batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from cellarscope.functions.clock import SECOND
from cellarscope.operators.intervals import time_range
from cellarscope.operators.sizing import lookup_join
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.files import materialize, temporary_stages
from cellarscope.sources.schemas import TableSpec
from cellarscope.sources.table import Table

# Compact a stream's output table once it has more than this many live writes.
COMPACT_AFTER_WRITES = 64

# Handles one micro-batch. The label stays the same when the micro-batch is replayed on restart.
MicroBatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings. By default, process all available data in one micro-batch and stop.

    Set ``every`` to a polling interval, such as ``"1 minute"``, to run until stopped.
    """

    files_per_step: int | None = None
    every: str | None = None

    def reader(self, catalog: Catalog) -> Callable[[TableSpec], DataFrame]:
        """Return a function that opens catalog tables as streams with this trigger's file limit."""
        return lambda spec: catalog.stream(spec, self.files_per_step)

    def passes(self, spark: SparkSession) -> Iterator[None]:
        """Yield once immediately, then after each polling interval if ``every`` is set."""
        yield
        if self.every:
            interval_end = timestamp_micros(lit(0)) + lit(self.every).cast("interval")
            interval_seconds = (
                spark.range(1).select(unix_micros(interval_end) / SECOND).first()[0]
            )
            while True:
                sleep(interval_seconds)
                yield

    def clock(self, start: datetime) -> Callable[[], datetime]:
        """Return a clock that begins at ``start`` and advances only if ``every`` is set."""
        started_at = monotonic()
        return lambda: start + timedelta(
            seconds=monotonic() - started_at if self.every else 0
        )


CATCH_UP_TRIGGER = StreamTrigger()


def run_stream(
    open_stream: Callable[[], DataFrame],
    handler: MicroBatchHandler,
    tables: Sequence[Table],
    pace: StreamTrigger,
    mode: str = "append",
    after_pass: Callable[[], None] = lambda: None,
) -> None:
    """Run ``handler`` on each micro-batch to update ``tables``. The first holds the checkpoint.

    Each pass reopens the stream and processes all available data, so it picks up rows that other
    jobs have appended in the meantime and never reads uncommitted writes.
    """
    spark = tables[0].spark

    def process_micro_batch(rows: DataFrame, epoch_id: int) -> None:
        with temporary_stages(spark):
            handler(rows, f"step_{epoch_id}")
            for table in tables:
                table.compact(COMPACT_AFTER_WRITES)

    for _ in pace.passes(spark):
        query = (
            open_stream()
            .writeStream.outputMode(mode)
            .foreachBatch(process_micro_batch)
            .option("checkpointLocation", f"{tables[0].path}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        with temporary_stages(spark):
            after_pass()


def read_matching_rows(table: Table, rows: DataFrame, time: str) -> DataFrame:
    """Read the table rows whose keys match ``rows``, pruning the scan on key column ``time``."""
    in_range_df = table.read().filter(col(time).between(*time_range(rows, time)))
    return lookup_join(in_range_df, rows, table.keys, "left_semi")


def merge_partial_aggregates(
    table: Table,
    partials_df: DataFrame,
    time: str,
    merge_functions: Mapping[str, Callable[[str], Column]],
    label: str,
) -> None:
    """Merge partial aggregates into the table using the per-column ``merge_functions``."""
    if not table.is_new():
        partials_df = materialize(partials_df, table.spark)
        combined_df = partials_df.unionByName(
            read_matching_rows(table, partials_df, time)
        )
        agg_exprs = (
            agg_fn(name).alias(name) for name, agg_fn in merge_functions.items()
        )
        partials_df = combined_df.groupBy(*table.keys).agg(*agg_exprs)
    table.upsert(partials_df, label)
