"""Skew-resistant window computations over each key's ordered rows.

A window partitioned by device alone sends the hottest device to a single task. Here each key's
timeline is split into slices. Window functions run within a slice, and results are carried across
slice boundaries using one summary row per slice.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, StructType

from cellarscope.functions.clock import DAY, micros_between
from cellarscope.functions.columns import ColumnOrName, column, is_true, alias_columns
from cellarscope.operators.sizing import repartition_by_size, source_bytes
from cellarscope.settings import (
    GROUP_ROWS,
    MEASURE_THRESHOLD_BYTES,
    SLICE_THRESHOLD_BYTES,
)
from cellarscope.sources.files import materialize

POSITION, SLICE = "_position", "_slice"

# At most this many of the largest slices are subdivided, which bounds the broadcast size. Any
# other slice holds less than 1 / SKEW_THRESHOLD_ROWS of all rows.
SKEW_THRESHOLD_ROWS = 100_000


def sliced(df: DataFrame, keys: Sequence[str], width: int = DAY) -> DataFrame:
    """Add ``SLICE``, a slice id that is non-decreasing in ``POSITION`` within each key.

    Slices are ``width`` wide. For large inputs the rows are counted first, and a slice too large
    for one task is subdivided. Its parts target half the row limit to allow for uneven spacing.
    """
    spark, position = df.sparkSession, col(POSITION)
    coarse_rows = df.withColumn(SLICE, position - pmod(position, lit(width)))
    if source_bytes(df) <= MEASURE_THRESHOLD_BYTES.get(spark):
        return coarse_rows
    slice_keys = [*keys, SLICE]
    max_rows = GROUP_ROWS.get(spark)
    extent = F.max(position) - F.min(position) + 1
    skewed_slices = materialize(
        coarse_rows.groupBy(*slice_keys)
        .agg(count("*").alias("_rows"), extent.alias("_extent"))
        .filter(col("_rows") > max_rows)
        .orderBy(desc("_rows"))
        .limit(SKEW_THRESHOLD_ROWS)
        .select(struct(*slice_keys), ceil(col("_extent") / col("_rows") * max_rows / 2))
        .toDF("_crowded", "_step")
    )
    subslice = position - pmod(position - col(SLICE), col("_step"))
    # Struct equality is null-safe for fields, so slices with a null key are subdivided too.
    return (
        coarse_rows.join(
            broadcast(skewed_slices), struct(*slice_keys) == col("_crowded"), "left"
        )
        .withColumn(SLICE, coalesce(subslice, SLICE))
        .drop("_crowded", "_step")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate of ``value``, computed for each row over other rows with the same key.

    If ``among`` is set, only rows that meet that condition contribute.
    """

    value: ColumnOrName
    among: Column | None = None

    # Default result when no other row contributes.
    nothing: ClassVar[int | None] = None

    @abstractmethod
    def over(self, name: str, window: WindowSpec) -> Column:
        """Evaluate the aggregate over ``window``, where column ``name`` holds each ``offer``."""

    @abstractmethod
    def summary(self, kind: DataType, order: Column) -> Column:
        """Return the partial aggregate that reduces consecutive rows to one equivalent input."""

    @abstractmethod
    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the result within a slice with the result from the other slices."""

    @property
    def offer(self) -> Column:
        """A row's input to the aggregate: ``value``, or null if ``among`` excludes the row."""
        return self._if_among(column(self.value))

    def _if_among(self, value: Column) -> Column:
        return value if self.among is None else when(self.among, value)


class _Neighbour(RunningAggregate):
    offset_function: str
    pick_function: str

    def over(self, name, window):
        return expr(f"{self.offset_function}(`{name}`) IGNORE NULLS").over(window)

    def summary(self, kind, order):
        value = column(self.value)
        sort_key = self._if_among(when(value.isNotNull(), order))
        if not isinstance(kind, StructType):
            return call_function(self.pick_function, value, sort_key)
        # Aggregating numeric fields separately allows a hash aggregate; a struct would force a sort.
        fields = {
            f: call_function(self.pick_function, value[f], sort_key) for f in kind.names
        }
        return when(count(sort_key) > 0, struct(*alias_columns(fields)))

    def combine(self, within_slice, across_slices):
        return coalesce(within_slice, across_slices)


class Previous(_Neighbour):
    """The nearest non-null value among the preceding rows."""

    offset_function, pick_function = "lag", "max_by"


class Following(_Neighbour):
    """The nearest non-null value among the following rows."""

    offset_function, pick_function = "lead", "min_by"


class RunningMax(RunningAggregate):
    """The maximum value among the preceding rows."""

    def over(self, name, window):
        return F.max(name).over(_preceding_rows(window))

    def summary(self, kind, order):
        return F.max(self.offer)

    def combine(self, within_slice, across_slices):
        return greatest(within_slice, across_slices)


class RunningSum(RunningAggregate):
    """The sum over the preceding rows, or 0 if there are none."""

    nothing = 0

    def over(self, name, window):
        return coalesce(F.sum(name).over(_preceding_rows(window)), lit(0))

    def summary(self, kind, order):
        return F.sum(self.offer)

    def combine(self, within_slice, across_slices):
        return within_slice + coalesce(across_slices, lit(0))


def summarise_groups(
    rows: DataFrame,
    group_by: Sequence[ColumnOrName],
    order: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per group of consecutive rows, with the ``summary`` of each aggregate."""
    values = rows.select(
        *alias_columns({name: agg.value for name, agg in aggregates.items()})
    )
    summaries = {
        f.name: aggregates[f.name].summary(f.dataType, order) for f in values.schema
    }
    return rows.groupBy(*group_by).agg(*alias_columns(summaries))


def aggregates_over_window(
    window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    """Build a window expression per aggregate over its same-named column of inputs or summaries."""
    return {name: agg.over(name, window) for name, agg in aggregates.items()}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[str] = (),
    width: int = DAY,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggregates``, computed over each key's ordered rows.

    Rows are ordered by the integer ``position``, then by ``ties``; ``width`` is the slice width
    in units of position. Rows with a null key must not contribute values. ``narrow`` may prune
    whole slices whose rows the caller does not need; their summaries still contribute.
    """
    inputs = {name: agg.offer for name, agg in aggregates.items()}
    positioned = df.withColumn(POSITION, position)
    if source_bytes(df) <= SLICE_THRESHOLD_BYTES.get(df.sparkSession):
        key_window = Window.partitionBy(*keys).orderBy(POSITION, *ties)
        return positioned.withColumns(inputs).select(
            *df.columns, *alias_columns(aggregates_over_window(key_window, aggregates))
        )

    rows = sliced(positioned, keys, width)
    slice_keys = [*keys, SLICE]
    order = struct(POSITION, *ties) if ties else col(POSITION)
    across_slices = aggregates_over_window(
        Window.partitionBy(*keys).orderBy(SLICE), aggregates
    )
    summaries = summarise_groups(rows, slice_keys, order, aggregates)
    carryover = summaries.select(
        *slice_keys, struct(*alias_columns(across_slices)).alias("_outside")
    )
    combined = {
        name: agg.combine(col(name), col("_outside")[name])
        for name, agg in aggregates.items()
    }
    partitioned = (
        narrow(rows).repartition(*slice_keys)
        if narrow
        else repartition_by_size(rows, *slice_keys)
    )
    # Build the aggregate inputs after the shuffle, since several often repeat the same columns.
    return (
        partitioned.withColumns(inputs)
        .withColumns(
            aggregates_over_window(
                Window.partitionBy(*slice_keys).orderBy(POSITION, *ties), aggregates
            )
        )
        .join(carryover.hint("merge"), slice_keys, "left")
        .select(*df.columns, *alias_columns(combined))
    )


def find_islands(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    label: str,
    ties: Sequence[str] = (),
    max_gap: int | None = None,
    highest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per island: a key's consecutive rows with the same non-null ``label``.

    A gap of more than ``max_gap`` microseconds also starts a new island. The result has the
    keys, the label, ``from_at``, ``to_at``, the count of ``rows``, the first row's ``ties`` and
    the maximum of each column in ``highest``.
    """

    def assign_island_ids(
        rows: DataFrame, partition_cols: Sequence[str], can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("from_at", *ties)
        continues_island = can_merge & (lag(label).over(window) == col(label))
        if max_gap is not None:
            continues_island &= (
                micros_between(lag("to_at").over(window), "from_at") <= max_gap
            )
        flagged = rows.withColumns(
            {
                "_starts": (~is_true(continues_island)).cast("int"),
                "_opens": lag(label).over(window).isNull(),
                "_closes": lead(label).over(window).isNull(),
            }
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return flagged.withColumn("_stretch", F.sum("_starts").over(cumulative_window))

    def aggregate_islands(
        rows: DataFrame, partition_cols: Sequence[str], can_merge: Column
    ) -> DataFrame:
        return (
            assign_island_ids(rows, partition_cols, can_merge)
            .groupBy(*partition_cols, "_stretch", label)
            .agg(
                F.min("from_at").alias("from_at"),
                F.sum("rows").alias("rows"),
                *(min_by(name, struct("from_at", *ties)).alias(name) for name in ties),
                *(
                    F.max(name).alias(name)
                    for name in ("to_at", "_opens", "_closes", *highest)
                ),
            )
        )

    points = sliced(df.withColumn(POSITION, unix_micros(time)), keys).withColumns(
        {"from_at": col(time), "to_at": col(time), "rows": lit(1)}
    )
    partial_islands = aggregate_islands(points, [*keys, SLICE], lit(True))
    # Only a slice's first and last island can cross a boundary. These, at most two per slice, are
    # merged in one group per key, while the complete interior islands stay partitioned by slice.
    interior_slice = when(~(col("_opens") | col("_closes")), col(SLICE))
    islands = aggregate_islands(
        partial_islands.withColumn(SLICE, interior_slice), [*keys, SLICE], col("_opens")
    )
    return islands.select(*keys, label, "from_at", "to_at", "rows", *ties, *highest)
