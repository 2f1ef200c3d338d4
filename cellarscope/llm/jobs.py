"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size, when

from cellarscope.llm import bpe
from cellarscope.llm.columns import token_ids_to_bytes
from cellarscope.llm.html_text import extract_text
from cellarscope.llm.minhash import MinHash
from cellarscope.llm.mixing import ANY, Mixture, mix
from cellarscope.llm.near_duplicates import near_duplicate_groups
from cellarscope.llm.neighbours import nearest_neighbours
from cellarscope.llm.quality import judge_quality, train_quality_model
from cellarscope.llm.token_counts import count_tokens
from cellarscope.llm.token_files import read_token_files, write_token_files
from cellarscope.llm.tokenizing import LibraryTokenizer, tokenize
from cellarscope.llm.toxicity import score_toxicity, train_toxicity_model
from cellarscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    train_url_model,
)
from cellarscope.session import configure_session
from cellarscope.sources.files import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 2048

# Sources for each curated domain. All other sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5", "src6", "src7", "src8"),
}
MIXTURE = Mixture(
    weights={
        ("web",): 0.5,
        ("news",): 0.35,
        ("books",): 0.15,
        (ANY, "en"): 0.46,
        (ANY, "de"): 0.18,
        (ANY, "es"): 0.18,
        (ANY, "fr"): 0.18,
        (ANY, ANY): 0.02,
    },
    share=0.7,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split for toxicity evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    cases = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit("web"))


def with_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify document quality with a model trained on the labelled documents in ``data_dir``."""
    training_tables = (
        read_table(docs.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    return judge_quality(docs, train_quality_model(*training_tables))


def with_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score toxicity with a model trained on the labels in ``data_dir``, excluding the holdout."""
    texts, labels = (
        read_table(docs.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    return score_toxicity(
        docs, train_toxicity_model(texts, labels.filter(~is_held_out()))
    )


def apply_production_mixture(docs: DataFrame) -> DataFrame:
    """Sample documents by domain, language and source using the production mixture weights."""
    return mix(docs, [domain(), "lang", "source"], MIXTURE)


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, or else by a tree model fit on labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, train_url_model(labelled_urls), URL_RULES).drop("url")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded bytes."""
    vocabulary = bpe.BytePairVocabulary.load(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_to_bytes("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write documents to token files, read them back, and return their offsets and checksums."""
    tokenizer = LibraryTokenizer.load(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    encoded = tokenize(read_table(spark, data_dir, "documents"), tokenizer)
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(encoded, folder, END_ID, id_width=2)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        size("token_ids").cast("long").alias("n_tokens"),
        crc32(token_ids_to_bytes("token_ids")).alias("ids_crc32"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    Uses a fresh cache unless ``cache_dir`` is given.
    """
    tokenizer = LibraryTokenizer.load(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(
        docs, tokenizer, cache_dir or new_scratch_path(spark, "token-counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production mixture, with one row per sampled document and epoch."""
    return apply_production_mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        "n_tokens",
        "epoch",
        "position",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(docs, data_dir).drop("text")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their word bigrams."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout split."""
    scored = with_toxicity(read_table(spark, data_dir, "documents"), data_dir)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
