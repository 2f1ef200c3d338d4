"""Join, filter and partitioning strategies based on a DataFrame's input size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cellarscope.functions.columns import ColumnOrName
from cellarscope.settings import BROADCAST_BYTES, GROUP_ROWS
from cellarscope.sources.files import materialize

# Below this many file bytes per core, a scan leaves cores idle.
_BYTES_PER_CORE = 16 * 1024 * 1024
_BYTES_PER_TASK = 128 * 1024

# Approximate on-disk size of a reading. Only used to decide whether counting rows is worthwhile.
_BYTES_PER_ROW = 16

# Target file bytes per sort or aggregation task, and the threshold for treating a size as unknown.
_BYTES_PER_SORT = 8 * 1024 * 1024
_UNKNOWN_BYTES = 2**62

# Bloom filter size in 64-bit words. Each entry hashes to one word and sets a few bits in it.
MAP_ENTRIES = 2**21
_BITS_PER_ENTRY = 3

# A Bloom filter stays selective for inputs up to about this multiple of the broadcast threshold.
_BROADCASTS_PER_BLOOM_FILTER = 32


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source files without running a Spark job.

    Sources of unknown size count as huge, so that callers choose their large-input strategy.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def max_broadcast_copies(df: DataFrame) -> int:
    """Return how many copies of the source files fit within the broadcast threshold."""
    return BROADCAST_BYTES.get(df.sparkSession) // max(source_bytes(df), 1)


def fits_bloom_filter(df: DataFrame) -> bool:
    """Check whether a Bloom filter can hold a few entries per row without saturating."""
    return source_bytes(df) <= _BROADCASTS_PER_BLOOM_FILTER * BROADCAST_BYTES.get(
        df.sparkSession
    )


def bloom_hash(*values: ColumnOrName) -> Column:
    """Hash the values into a single 64-bit Bloom filter entry."""
    return xxhash64(*values)


def apply_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Keep rows whose ``bloom_hash`` is in ``hashes``: a semi-join that allows false positives.

    The rows are not shuffled, and the broadcast is at most 32 MiB of integers for any input size.
    """
    word_index, mask = _bloom_word_and_mask(col("_entry"))
    bloom_filter = (
        hashes.toDF("_entry")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(row_hash)
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_word_and_mask(row_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from the hash's low bits and the bitmask from its high bits."""
    offsets = (
        shiftrightunsigned(row_hash, 58 - 6 * n) % 64 for n in range(_BITS_PER_ENTRY)
    )
    one = lit(1).cast("long")
    bits = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return pmod(row_hash, lit(MAP_ENTRIES)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def with_join_hint(df: DataFrame, copies: int = 1) -> DataFrame:
    """Hint the smaller side of a join: broadcast if its files are small, sort-merge otherwise.

    ``copies`` is the maximum replication factor of a source row. A shuffled side is rebalanced
    first: adaptive execution splits a hot key only in joins that shuffle both of their sides
    themselves, which a side that was just aggregated by that key would prevent.
    """
    if copies <= max_broadcast_copies(df):
        return broadcast(df)
    return df.hint("rebalance").hint("merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, tolerating key skew."""
    return rows.join(
        with_join_hint(lookup), on if isinstance(on, str | Column) else list(on), how
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input to parallelize costly work; large inputs already use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = source_bytes(df)
    num_partitions = min(cores, size // _BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size < cores * _BYTES_PER_CORE
        else df
    )


def repartition_by_size(
    df: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by the keys, scaling the partition count with the source bytes or ``size``.

    Readings compress so well that adaptive execution, which uses shuffle bytes, would coalesce
    them into partitions of several hundred megabytes. It only decides for small or unknown sizes.
    """
    size = source_bytes(df) if size is None else size
    num_partitions = size // _BYTES_PER_SORT
    if (
        size >= _UNKNOWN_BYTES
        or num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def split_by_group_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that each fit in one task and oversized groups (``None`` if absent)."""
    max_rows = GROUP_ROWS.get(df.sparkSession)
    if source_bytes(df) <= max_rows * _BYTES_PER_ROW:
        return df, None
    group_sizes = df.groupBy(key).agg(count("*").alias("_rows"))
    oversized_keys = materialize(
        group_sizes.filter(col("_rows") > max_rows).select(key)
    )
    if oversized_keys.isEmpty():
        return df, None
    return lookup_join(df, oversized_keys, key, "left_anti"), lookup_join(
        df, oversized_keys, key, "left_semi"
    )
