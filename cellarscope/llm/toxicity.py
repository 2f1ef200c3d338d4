"""Score texts for toxicity with a linear classifier on naive-Bayes-scaled character n-grams.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary n-gram indicator
scaled by its log-count ratio, so a few insults affect the score regardless of text length. Each
feature vector is damped according to its norm; otherwise, training on texts with many insults
would produce weights too small to detect texts with few.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, xxhash64

from cellarscope.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    build_list_array,
    row_sums,
    text_blocks,
)
from cellarscope.llm.columns import (
    BLOCK_BYTES,
    BlockFunction,
    limit_arrow_batch_size,
    map_texts,
    pack_rows,
    release_memory,
    unpack_rows,
)
from cellarscope.llm.linear import LinearModel, SparseRows, fit_logistic
from cellarscope.llm.ngrams import code_points, ngram_counts
from cellarscope.llm.sampling import labelled_sample

CHARACTER_NGRAMS = (4, 6, 8)
HASH_BITS = 22

# Additive smoothing for the per-class counts of texts with and without an n-gram.
SMOOTHING = 0.5

# Minimum G statistic for feature selection: the G-test critical value at p = 0.001.
MIN_EVIDENCE = 10.8

# Feature vectors are damped above this L2 norm, roughly the ratio of one informative n-gram.
# A power of 0 would sum a text's evidence; a power of 1 would average it.
DAMPED_LENGTH = 4.0
DAMPING_POWER = 0.75

# Counts are shuffled as dense shards of the hash space, which is far cheaper than a row per hash.
_NUM_SHARDS = 64
_SHARD_WIDTH = 2**HASH_BITS // _NUM_SHARDS


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their log-count ratios and the fitted classifier."""

    ngrams: np.ndarray
    ratios: np.ndarray
    classifier: LinearModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    max_entries: int = 4_000_000,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Train on a ``labelled_sample`` of up to ``max_rows`` full texts, where label 1 is toxic.

    N-grams are counted per class on the executors. Discriminative n-grams are selected as features
    in descending order of G statistic, up to ``max_entries`` entries in the training matrix. The
    matrix is collected to the driver, but the texts are not. With no labels, all texts score 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, max_rows)
    n_toxic, n_total = sample.select(count_if(col("label") == 1), count("*")).first()
    ngram_stats = _select_informative_ngrams(
        sample, np.array([[n_total - n_toxic], [n_toxic]])
    ).toArrow()
    ngram_stats = ngram_stats.sort_by(
        [("evidence", "descending"), ("ngram", "ascending")]
    )
    ngram_stats = ngram_stats.filter(
        np.cumsum(ngram_stats["texts"].to_numpy()) <= max_entries
    )
    ngrams = ngram_stats["ngram"].to_numpy()
    ratios = ngram_stats["ratio"].to_numpy()

    feature_indices = map_texts(sample, lambda: _feature_finder(ngrams), "array<int>")
    matrix = sample.select(
        feature_indices.alias("present"), "label", xxhash64("text").alias("order")
    )
    matrix = matrix.toArrow().sort_by("order")
    features = _scale_features(matrix["present"].combine_chunks(), ratios)
    classifier = fit_logistic(
        [features], matrix["label"].to_numpy(), len(ngrams), penalty
    )
    return ToxicityModel(ngrams, ratios, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Scoring uses only the full ``text`` and requires no shuffle. Null or empty text scores the same
    as any text with no selected n-grams. Rows are scored independently, including duplicates.
    Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through.
    """

    def make_scorer() -> BlockFunction:
        find_features = _feature_finder(model.ngrams)

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                model.classifier.probability(
                    _scale_features(find_features(texts), model.ratios)
                )
            )

        return score_texts

    scored_docs = pack_rows(docs, score=map_texts(docs, make_scorer, "double"))
    return unpack_rows(
        scored_docs, score="score", predicted=(col("score") >= threshold).cast("int")
    )


def _count_char_ngrams(texts: pa.Array) -> SparseRows:
    characters, offsets = code_points(pc.utf8_lower(texts))
    # Map line breaks and tabs to spaces so that a word's n-grams do not depend on the separator.
    characters = np.maximum(characters, ord(" "))
    return ngram_counts(
        [((characters, offsets), n) for n in CHARACTER_NGRAMS], HASH_BITS
    )


def _select_informative_ngrams(sample: DataFrame, class_sizes: np.ndarray) -> DataFrame:
    """Return the n-grams that pass the G-test, at most ``2**HASH_BITS``. Class 0 is non-toxic."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**HASH_BITS), np.int32)
        for batch in batches:
            for label, class_counts in enumerate(counts):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for block in text_blocks(texts, BLOCK_BYTES):
                    np.add.at(
                        class_counts, _count_char_ngrams(block).columns, np.int32(1)
                    )
        release_memory()
        for shard_id, shard in enumerate(np.hsplit(counts, _NUM_SHARDS)):
            yield pa.record_batch({"slab": [shard_id], "counts": [shard.tobytes()]})

    def score_shard(partial_counts: pa.Table) -> pa.Table:
        flat_counts = flatten_bytes(partial_counts["counts"].combine_chunks())[0].view(
            np.int32
        )
        counts = flat_counts.reshape(-1, 2, _SHARD_WIDTH).sum(axis=0)
        g_statistic = 2 * (
            _entropy(class_sizes) - _entropy(counts) - _entropy(class_sizes - counts)
        )
        log_p_clean, log_p_toxic = np.log(
            (counts + SMOOTHING) / (class_sizes + 2 * SMOOTHING)
        )
        ngram_stats = {
            "ngram": partial_counts["slab"][0].as_py() * _SHARD_WIDTH
            + np.arange(_SHARD_WIDTH),
            "texts": counts.sum(axis=0),
            "ratio": log_p_toxic - log_p_clean,
            "evidence": g_statistic,
        }
        return pa.table(ngram_stats).filter(g_statistic >= MIN_EVIDENCE)

    limit_arrow_batch_size(sample.sparkSession)
    return (
        sample.mapInArrow(count_partition, "slab long, counts binary")
        .groupBy("slab")
        .applyInArrow(
            score_shard, "ngram long, texts long, ratio double, evidence double"
        )
    )


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy of each column of class counts, multiplied by the column total."""
    return (
        counts * np.log(np.maximum(counts.sum(axis=0), 1) / np.maximum(counts, 1))
    ).sum(axis=0)


def _feature_finder(ngrams: np.ndarray) -> BlockFunction:
    """Return a function that maps each text to the indices of the ``ngrams`` it contains."""
    index_by_hash = np.full(2**HASH_BITS, -1, np.int32)
    index_by_hash[ngrams] = np.arange(len(ngrams))

    def find_features(texts: pa.Array) -> pa.Array:
        counts = _count_char_ngrams(texts)
        feature_indices = index_by_hash.take(counts.columns)
        matches = np.flatnonzero(feature_indices >= 0)
        return build_list_array(
            feature_indices[matches], np.searchsorted(matches, counts.offsets)
        )

    return find_features


def _scale_features(feature_indices: pa.Array, ratios: np.ndarray) -> SparseRows:
    flat_indices, offsets = flatten_lists(feature_indices)
    values = ratios[flat_indices.to_numpy()]
    damping = (
        1 + row_sums(np.square(values / DAMPED_LENGTH), offsets)
    ) ** DAMPING_POWER
    values /= np.repeat(damping, np.diff(offsets))
    return SparseRows(offsets, flat_indices.to_numpy(), values)
