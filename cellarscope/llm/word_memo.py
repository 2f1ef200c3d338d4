"""Cache token ids per word to avoid re-encoding, since most words in a corpus are repeats."""

import numpy as np
import pyarrow as pa

from cellarscope.llm.arrays import flatten_bytes, flatten_lists, build_list_array
from cellarscope.llm.columns import BlockFunction
from cellarscope.llm.ngrams import HASH_MULTIPLIER

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Cache misses are encoded one block at a time, so larger blocks lower the cost per word.
CACHE_BLOCK_BYTES = 4_500_000

_SLOT_BITS = 21
_KEY_BYTES = 16


class WordCache:
    """A per-task cache of token ids by word, cleared when the cached ids exceed ``max_bytes``.

    The cache is direct-mapped: each word hashes to one slot, which stores the word and its index
    into the cached ids, and a collision evicts the existing entry. Words too long to fit in a key
    are mostly unique, so they get no slot and are encoded once per call.
    """

    def __init__(self, encode: BlockFunction, max_bytes: int = 32 * 1024 * 1024):
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given a flat array of words and per-text offsets."""
        if self._ids.nbytes > self._max_bytes:
            self._forget()
        cache_indices, new_words = self._place(words)
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        return concat_lists_by_row(self._ids.take(cache_indices), offsets)

    def _place(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up or assign each word's cache index; return the indices and distinct new words."""
        key_low, key_high, fits_in_key = _cache_keys(words)
        slots = (
            (key_low * HASH_MULTIPLIER + key_high) * HASH_MULTIPLIER
            >> (64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high)
        )

        cache_indices = entries[:, 2].astype(np.uint32)
        new_words = words.take(misses).dictionary_encode()
        cache_indices[misses] = new_words.indices.to_numpy() + len(self._ids)
        cacheable = misses[fits_in_key[misses]]
        self._slots[slots[cacheable]] = np.stack(
            [key_low[cacheable], key_high[cacheable], cache_indices[cacheable]], axis=1
        )
        return cache_indices, new_words.dictionary

    def _forget(self) -> None:
        self._slots = np.zeros((2**_SLOT_BITS, 3), np.uint64)
        self._ids = pa.array([], TOKEN_IDS_TYPE)


def _cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and length into two integers, and flag the words that fit."""
    data, offsets = flatten_bytes(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    windows = np.ndarray(
        len(data) + 1, f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), 0, (1,)
    )
    keys = windows[offsets[:-1]].view(np.uint8).reshape(-1, _KEY_BYTES)
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths + 1
    return *keys.view(np.uint64).T, lengths < _KEY_BYTES


def concat_lists_by_row(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate ``lists`` into one list per row, with row boundaries given by ``offsets``."""
    ids, list_offsets = flatten_lists(lists)
    return build_list_array(ids, list_offsets[offsets])


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by a boolean mask, restoring the original row order."""
    positions = np.where(mask, np.cumsum(mask), np.cumsum(~mask) + len(true_values))
    return pa.concat_arrays([true_values, false_values]).take(positions - 1)
