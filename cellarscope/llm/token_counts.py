"""Count tokens, caching counts by content hash to avoid re-encoding the same text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, unhex

from cellarscope.llm.columns import (
    BlockFunction,
    map_texts,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from cellarscope.llm.tokenizing import LibraryTokenizer
from cellarscope.operators.sizing import bloom_hash, apply_bloom_filter
from cellarscope.sources.files import Folder, materialize

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer: LibraryTokenizer, cache_dir: str
) -> DataFrame:
    """Replace each document's ``text`` with the full text's ``n_bytes`` (UTF-8) and ``n_tokens``.

    The cache is a Parquet table in ``cache_dir``, keyed by the tokenizer version and the SHA-256
    of the normalised text. Cache misses are deduplicated, encoded and appended, so incremental
    runs only encode new texts and a changed tokenizer never reads stale counts. Interrupted or
    concurrent runs may write duplicate cache entries, which is harmless.

    Null text is treated as empty, with 0 bytes and 0 tokens. Duplicate rows each get a count.
    Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; other columns pass through.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    normalised_text = tokenizer.normalised(text_or_empty())
    digest = unhex(sha2(normalised_text, 256))
    sized_docs = docs.withColumn("n_bytes", octet_length(text_or_empty()).cast("long"))
    keyed_docs = pack_rows(sized_docs, digest=digest).withColumn(
        "row", col("row").dropFields("text")
    )
    keyed_docs = materialize(keyed_docs)

    cached_counts = _read_cached_counts(spark, cache_path)
    cache_misses = keyed_docs.select("digest").join(
        cached_counts, "digest", "left_anti"
    )
    miss_hashes = materialize(
        cache_misses.select(bloom_hash("digest").alias("entry")).distinct()
    )
    if not miss_hashes.isEmpty():
        texts = docs.select(normalised_text.alias("text"))
        texts = texts.withColumn("digest", unhex(sha2("text", 256)))
        # When few texts are new, the Bloom filter drops nearly all cached ones before the shuffle.
        candidates = apply_bloom_filter(
            texts, bloom_hash("digest"), miss_hashes
        ).dropDuplicates(["digest"])
        _compute_token_counts(
            candidates.join(cached_counts, "digest", "left_anti"), tokenizer
        ).write.parquet(cache_path, mode="append")

    # Give this side its own shuffle too, so Spark can split partitions skewed by a frequent text.
    counts = _read_cached_counts(spark, cache_path).distinct().hint("rebalance")
    return unpack_rows(keyed_docs.join(counts, "digest", "left"), n_tokens="n_tokens")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not Folder(spark, cache_path).names():
        return spark.sql("SELECT X'' AS digest, 0L AS n_tokens WHERE false")
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def _compute_token_counts(texts: DataFrame, tokenizer: LibraryTokenizer) -> DataFrame:
    def make_counter() -> BlockFunction:
        encode = tokenizer.encoder()
        return lambda block: pc.list_value_length(encode(block)).cast(pa.int64())

    n_tokens = map_texts(texts, make_counter, "long", tokenizer.block_bytes)
    return texts.select("digest", n_tokens.alias("n_tokens"))
