"""Hashed word and character n-gram features for a block of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellarscope.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    row_numbers,
    split_words,
)
from cellarscope.llm.linear import SparseRows

# Fibonacci hashing multiplier for bit mixing: the odd integer nearest to 2**64 / golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Sequences = tuple[np.ndarray, np.ndarray]


def hashed_words(texts: pa.Array) -> Sequences:
    """Return the 64-bit hash of every word and the per-text offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], offsets


def code_points(texts: pa.Array) -> Sequences:
    """Pad each text with a space on both sides and return the code points and per-text offsets."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, separator)
    utf32 = str(flatten_bytes(padded)[0], "utf-8", "replace").encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def sliding_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` tokens starting at each position, ignoring row boundaries."""
    bits = 8 * tokens.itemsize
    multiplier = tokens.dtype.type(HASH_MULTIPLIER >> (64 - bits))
    hashes = tokens * multiplier
    for step in range(1, size):
        hashes ^= hashes >> (bits // 2)
        hashes[:-step] += tokens[step:]
        hashes *= multiplier
    return hashes


def window_fits(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the start positions whose window of ``size`` tokens stays within one row."""
    mask = np.ones(offsets[-1], bool)
    for distance in range(1, size):
        mask[(offsets[1:] - distance)[np.diff(offsets) >= distance]] = False
    return mask


def ngram_counts(ngram_specs: Sequence[tuple[Sequences, int]], bits: int) -> SparseRows:
    """Count each text's n-grams, feature-hashed into ``2**bits`` columns.

    Each spec pairs the texts' word or character sequences with an n-gram size.
    """
    n_rows = len(ngram_specs[0][0][1]) - 1
    key_type = np.uint32 if n_rows << bits < 2**32 else np.uint64
    key_chunks = []
    for (tokens, offsets), size in ngram_specs:
        columns = sliding_hashes(tokens, size) >> (8 * tokens.itemsize - bits)
        keys = row_numbers(offsets, key_type) << bits | columns.astype(
            key_type, copy=False
        )
        key_chunks.append(keys[window_fits(offsets, size)])
    keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
    row_offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=key_type) << bits)
    return SparseRows(
        row_offsets, (keys & (2**bits - 1)).astype(np.int32), counts.astype(np.float32)
    )
