"""Corpus preprocessing pipeline: filter, remove near duplicates, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. Outputs are
materialized as Parquet in the shared checkpoint directory, so losing an executor reruns only its
active tasks. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cellarscope.llm import bpe, jobs
from cellarscope.llm.columns import pack_rows, unpack_rows
from cellarscope.llm.near_duplicates import drop_near_duplicates
from cellarscope.session import configure_session
from cellarscope.sources.files import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or classified as low quality."""
    return unpack_rows(
        jobs.with_quality(pack_rows(docs, text="text"), sf_dir).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic. Null text is scored as an empty string."""
    scored_df = jobs.with_toxicity(pack_rows(docs, text="text"), sf_dir)
    return unpack_rows(scored_df.filter(col("predicted") == 0))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Exact duplicate rows are also removed. Documents with no words are never grouped and are kept.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch in which the production mixture selects it.

    A null language or source forms its own group, and empty text does not count toward the budget.
    """
    input_cols = {name: name for name in ("doc_id", "text", "lang", "source")}
    return unpack_rows(jobs.apply_production_mixture(pack_rows(docs, **input_cols)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    vocabulary = bpe.BytePairVocabulary.load(jobs.tokenizer_path(jobs.BYTE_RANKS))
    encoded_df = bpe.encode(docs, vocabulary).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
