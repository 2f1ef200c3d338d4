"""Score text quality using count-based heuristics and a calibrated n-gram classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from cellarscope.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    row_numbers,
    row_sums,
    text_blocks,
)
from cellarscope.llm.columns import BLOCK_BYTES, map_texts, pack_rows, unpack_rows
from cellarscope.llm.linear import LinearModel, SparseRows, calibrate, fit_logistic
from cellarscope.llm.ngrams import (
    Sequences,
    code_points,
    hashed_words,
    ngram_counts,
    sliding_hashes,
    window_fits,
)
from cellarscope.llm.sampling import labelled_sample

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
HASH_BITS = 17

SYMBOLS = b"#*$%&|<>"
REPEATED_WINDOW = 3

# Hold out every Nth training row for probability calibration.
_CALIBRATION_EVERY = 4

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 4_000,
    max_bytes: int = 8 * 1024 * 1024,
    penalty: float = 0.05,
) -> LinearModel:
    """Fit a logistic regression on hashed word and character n-grams; label 1 is high quality.

    Trains on a ``labelled_sample`` of at most ``max_rows`` untruncated texts and ``max_bytes``
    bytes, holding out a quarter for probability calibration. If the sample does not contain both
    classes, the returned model predicts 0.5 for every text.
    """
    sample = _limit_sample_bytes(
        labelled_sample(docs, labels, label, max_rows), max_bytes
    )
    if len(sample["label"].unique()) < 2:
        return LinearModel(np.zeros(2**HASH_BITS, np.float32), 0.0)
    is_holdout = np.arange(1, len(sample) + 1) % _CALIBRATION_EVERY == 0
    train = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    model = fit_logistic(
        _blocks(train), train["label"].to_numpy(), 2**HASH_BITS, penalty
    )
    if len(holdout["label"].unique()) < 2:
        return model
    log_odds = np.concatenate([model.log_odds(block) for block in _blocks(holdout)])
    return calibrate(model, log_odds, holdout["label"].to_numpy())


def judge_quality(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter flags computed over each full ``text``, without a shuffle.

    - ``n_words``: number of words, split on ASCII whitespace; ``word_chars``: code points in them.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and ``quality_probability`` meets the threshold.

    A null text is treated as empty: its counts are 0 and it fails. Rows are scored independently,
    including duplicates. Other columns pass through, but any with the names above are replaced.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = hashed_words(texts)
        probability = model.probability(_ngram_features(texts, words))
        return pa.StructArray.from_arrays(
            [*_compute_text_counts(texts, words), probability], [*_COUNTS, "good"]
        )

    schema = ", ".join(f"{name} long" for name in _COUNTS) + ", good double"
    scored_df = pack_rows(docs, found=map_texts(docs, lambda: compute_metrics, schema))
    metrics = col("found")
    too_short = metrics.n_words < thresholds.min_words
    too_repetitive = (
        100 * metrics.n_repeat_words > thresholds.max_repeated_percent * metrics.n_words
    )
    return unpack_rows(
        scored_df,
        **{name: metrics[name] for name in _COUNTS},
        base_failed=too_short | too_repetitive,
        kept=~(too_short | too_repetitive)
        & (metrics.good >= thresholds.min_probability),
        quality_probability=metrics.good,
    )


def _limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a pseudorandom subset within ``max_bytes``, sorted by label and then text hash."""
    hashed_df = sample_df.withColumn("draw", xxhash64("text")).filter(
        octet_length("text") <= max_bytes
    )
    sizes = (
        hashed_df.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    row_limit = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    )
    if row_limit < len(sizes):
        hashed_df = hashed_df.filter(col("draw") < sizes["draw"][row_limit].as_py())
    return hashed_df.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])


def _blocks(sample: pa.Table) -> list[SparseRows]:
    blocks = text_blocks(sample["text"].combine_chunks(), BLOCK_BYTES)
    return [_ngram_features(texts, hashed_words(texts)) for texts in blocks]


def _ngram_features(texts: pa.Array, words: Sequences) -> SparseRows:
    """Return the square roots of relative n-gram frequencies: a unit vector at any text length."""
    characters = code_points(texts)
    ngram_specs = [(words, n) for n in WORD_NGRAMS] + [
        (characters, n) for n in CHARACTER_NGRAMS
    ]
    counts = ngram_counts(ngram_specs, HASH_BITS)
    totals = counts.per_entry(
        row_sums(counts.values, counts.offsets).astype(np.float32)
    )
    return SparseRows(counts.offsets, counts.columns, np.sqrt(counts.values / totals))


def _compute_text_counts(texts: pa.Array, words: Sequences) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return [
        np.diff(words[1]),
        pc.utf8_length(texts).to_numpy() - row_sums(is_space, offsets),
        row_sums(is_symbol, offsets),
        _count_duplicate_lines(texts),
        _count_repeated_words(*words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = row_numbers(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(window_fits(offsets, REPEATED_WINDOW))
    window_keys = (
        sliding_hashes(hashes, REPEATED_WINDOW) + row_numbers(offsets, np.uint64)
    )[starts]
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEATED_WINDOW)] = True
    return row_sums(is_repeated, offsets)
