"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarscope.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    row_sums,
    split_words,
)
from cellarscope.llm.ngrams import (
    HASH_MULTIPLIER,
    Sequences,
    hashed_words,
    sliding_hashes,
    window_fits,
)

# An LSH bucket key is one long: band index in the high bits, the band's signature bytes below it.
BAND_SHIFT = 48
MAX_BAND_ROWS = BAND_SHIFT // 8


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configured by a similarity threshold and a maximum false-negative rate.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold_percent``. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, split evenly between banding and pruning. This
    determines the number of bands and the pruning bounds. Signatures store one byte per minimum
    hash; byte collisions can add candidate pairs but never remove them.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    miss_probability: float = 1e-5
    band_rows: int = MAX_BAND_ROWS
    batch_hashes: int = 48
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must be proper fractions"
            )
        if not 1 <= self.band_rows <= MAX_BAND_ROWS or self.bands >= 2 ** (
            63 - BAND_SHIFT
        ):
            raise ValueError(
                f"band_rows must be 1 to {MAX_BAND_ROWS}, and low for low thresholds"
            )

    @cached_property
    def bands(self) -> int:
        band_match_prob = (self.threshold_percent / 100) ** self.band_rows
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_prob)
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def batches(self) -> list[tuple[slice, int]]:
        """The slice of each hash batch and the cumulative matches needed to avoid pruning.

        Under a uniform prior, the posterior probability that the similarity is at least ``t`` after
        ``m`` matches in ``n`` hashes equals the binomial CDF at ``m`` for ``n + 1`` trials with
        success probability ``t``. A pair is pruned once the posterior falls below a bound, chosen
        so that the probability of pruning a pair at the threshold, summed over all batches, is at
        most half of ``miss_probability``.
        """
        t = self.threshold_percent / 100
        boundaries = [*range(0, self.hashes, self.batch_hashes), self.hashes]
        bound = self.miss_probability / 2 * (1 - t) / (len(boundaries) - 1)

        def get_min_matches(n: int) -> int:
            posteriors = accumulate(_binomial_pmf(n + 1, m, t) for m in range(n + 1))
            return next(
                (m for m, posterior in enumerate(posteriors) if posterior >= bound), n
            )

        return [
            (slice(start, end), get_min_matches(end))
            for start, end in pairwise(boundaries)
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles`` and ``signature`` (empty if it has no shingles)."""
        words, offsets = self._padded(*hashed_words(pc.ascii_lower(texts)))
        window_mask = window_fits(offsets, self.shingle_words)
        shingles = sliding_hashes(words, self.shingle_words)[window_mask]
        offsets = lengths_to_offsets(window_mask)[offsets]
        non_empty = offsets[:-1] < offsets[1:]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][non_empty]] = True

        values = (shingles >> 32).astype(np.uint32)
        starts = offsets[:-1][non_empty]
        factors = (
            np.random.default_rng(self.seed).integers(0, 2**32, self.hashes, np.uint32)
            | 1
        )
        min_hashes = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors], axis=1
        )
        signatures = (min_hashes * HASH_MULTIPLIER >> 56).astype(np.uint8).ravel()
        return pa.StructArray.from_arrays(
            [
                row_sums(is_first, offsets),
                build_binary_array(
                    signatures, lengths_to_offsets(non_empty) * self.hashes
                ),
            ],
            ["n_shingles", "signature"],
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidates batch by batch and return those that may be similar to ``row``."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.batches:
            if not len(candidates):
                break
            matches += (signatures[candidates, batch] == signatures[row, batch]).sum(
                axis=1
            )
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def first_shared_band(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the first band in which each candidate matches ``row``, or -1 if there is none."""
        hash_matches = (signatures[candidates] == signatures[row]).reshape(
            -1, self.bands, self.band_rows
        )
        band_matches = hash_matches.all(axis=2)
        return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)

    def shingle_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], int]:
        """Return each text's distinct shingle ids and the total number of distinct shingles.

        Shingles are dictionary-encoded rather than hashed, so ids cannot collide.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        word_ids, offsets = self._padded(
            words.dictionary_encode().indices.to_numpy() + 1, offsets
        )
        window_mask = window_fits(offsets, self.shingle_words)
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, self.shingle_words)
        shingle_bytes = windows[np.flatnonzero(window_mask)].view(np.uint8)
        encoded = build_binary_array(
            shingle_bytes.ravel(),
            np.arange(len(shingle_bytes) + 1) * shingle_bytes.shape[1],
        )
        encoded = encoded.dictionary_encode()
        ids_per_text = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(window_mask)[offsets[1:-1]]
        )
        return [_distinct(shingle_ids) for shingle_ids in ids_per_text], len(
            encoded.dictionary
        )

    def _padded(self, words: np.ndarray, offsets: np.ndarray) -> Sequences:
        """Zero-pad non-empty texts shorter than ``shingle_words`` so each yields one shingle."""
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(self.shingle_words - lengths, 0), 0)
        return np.insert(words, np.repeat(offsets[1:], padding), 0), lengths_to_offsets(
            lengths + padding
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _binomial_pmf(trials: int, successes: int, p: float) -> float:
    sequence_log_prob = successes * math.log(p) + (trials - successes) * math.log1p(-p)
    return math.exp(math.log(math.comb(trials, successes)) + sequence_log_prob)
