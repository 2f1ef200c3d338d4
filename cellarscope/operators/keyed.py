"""Deduplication, upserts and surrogate id generation by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Generated ids start above this value, far beyond any id sequence in the inputs.
GENERATED_ID_FLOOR = 10**15


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation shrinks hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Partial aggregation shrinks hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def merged(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by key. Incoming nulls overwrite existing values.

    The added ``change`` column is ``inserted``, ``updated`` or ``kept``.
    """
    values = struct(*(name for name in existing.columns if name not in keys))
    old, new = col("_old"), col("_new")
    change = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        existing.select(*keys, values.alias("_old"))
        .join(incoming.select(*keys, values.alias("_new")), list(keys), "full")
        .select(*keys, coalesce(new, old).alias("_row"), change.alias("change"))
        .select(*keys, "_row.*", "change")
    )


def diff_by_key(
    existing: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new or changed rows of ``desired``, plus deleted keys flagged with ``is_gone``."""
    values = struct(*(name for name in existing.columns if name not in keys))
    return (
        existing.select(*keys, values.alias("_old"))
        .join(desired.select(*keys, values.alias("_new")), list(keys), "full")
        .filter(~col("_old").eqNullSafe(col("_new")))
        .select(*keys, "_new.*", isnull("_new").alias("is_gone"))
    )


def with_surrogate_ids(
    df: DataFrame, id_col: str, existing: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Assign unique ids above all existing ids and above the range that future input will use.

    Rows are hashed into buckets by ``natural_key``, and the buckets' ids are interleaved. Each
    bucket is numbered independently, a retried task yields the same ids, and few ids are skipped.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*natural_key), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*natural_key)).cast("long")
        - 1
    )
    id_offset = existing.agg(greatest(F.max(id_col), lit(GENERATED_ID_FLOOR))).scalar()
    return df.withColumn(id_col, row_index * num_buckets + bucket + 1).withColumn(
        id_col, col(id_col) + id_offset
    )


def collect_in_order(order_by: Sequence[str], value: Column) -> Column:
    """Aggregate values into a list sorted by ``order_by``. Use only for lists in the final output."""
    entries = sort_array(collect_list(struct(*order_by, value.alias("_value"))))
    return entries.getField("_value")
