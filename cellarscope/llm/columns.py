"""Helpers for deriving corpus columns with Arrow UDFs and avoiding column name collisions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from cellarscope.functions.columns import ColumnOrName, alias_columns
from cellarscope.llm.arrays import build_binary_array, flatten_lists, text_blocks

BlockFunction = Callable[[pa.Array], pa.Array]

# Intermediate arrays use tens of bytes per character, so keep blocks small for CPU cache locality.
BLOCK_BYTES = 512 * 1024

# Spark's default batch size is many times larger, and each Python worker holds several copies.
BATCH_BYTES = 8 * 1024 * 1024
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches, unless the session already sets a limit."""
    if not spark.conf.get(_BATCH_BYTES_OPTION, None):
        spark.conf.set(_BATCH_BYTES_OPTION, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow memory, so reused Python workers don't retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    docs: DataFrame,
    block_fn_factory: Callable[[], BlockFunction],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> Column:
    """Map each full text to one value, treating null as empty and invalid UTF-8 as U+FFFD.

    ``block_fn_factory`` returns the function applied to each block of texts. The factory is called
    once per task, so that function can keep a cache. Only the text column is sent to Python.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = block_fn_factory()
        for texts in batches:
            yield from map(block_fn, text_blocks(texts, block_bytes))
            release_memory()
        del block_fn
        release_memory()

    return map_batches(make_valid_utf8(col(text).cast("string")))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def token_ids_to_bytes(token_ids: ColumnOrName) -> Column:
    """Serialize each list of token ids as little-endian uint32 values for hashing."""

    @arrow_udf("binary")
    def serialize_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return build_binary_array(
            ids.to_numpy().astype("<u4").view(np.uint8), offsets * 4
        )

    return serialize_ids(token_ids)


def pack_rows(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *alias_columns(columns))


def unpack_rows(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Flatten the ``pack_rows`` struct and append ``columns``, replacing any of the same name."""
    retained = (
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    )
    return df.select(
        *(col("row")[name].alias(name) for name in retained), *alias_columns(columns)
    )
