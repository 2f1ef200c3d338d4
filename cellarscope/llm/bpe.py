"""Byte-level byte-pair encoding (BPE) and decoding.

Each text is split into pre-tokens by a regex. Within a pre-token, the lowest-ranked adjacent pair
is merged, leftmost first, until no mergeable pair remains. All uncached pre-tokens in a batch share
one linked list, with candidate pairs held in a ``RankQueue`` and merges vectorized per rank.
Runtime scales with the number of bytes, even when they all belong to a single pre-token.
"""

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cellarscope.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    slices_by_size,
)
from cellarscope.llm.columns import (
    BLOCK_BYTES,
    BlockFunction,
    limit_arrow_batch_size,
    map_texts,
)
from cellarscope.llm.rank_queue import RankQueue
from cellarscope.llm.word_memo import (
    CACHE_BLOCK_BYTES,
    WordCache,
    concat_lists_by_row,
    merge_by_mask,
)

# GPT-2-style pre-tokenization: contractions, letters, digits, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points with no category in Arrow's regex engine: recently added to Unicode, or unassigned.
_RECENT_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

_MERGED_AWAY = -1


class BytePairVocabulary:
    """A BPE vocabulary in which a token's rank is its id. All 256 single bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left_ids, right_ids, merged_ranks = np.array(
            [*sorted(merges), (self.size,) * 3]
        ).T
        self._pairs = left_ids << 32 | right_ids
        self._pair_ranks = merged_ranks.astype(np.int32)

    @classmethod
    def load(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairVocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encoder(self) -> BlockFunction:
        """Return a function that encodes texts to token ids, with its own word cache."""
        cache = WordCache(lambda segments: _encode_segments(segments, self))
        return lambda texts: cache.encode(*_split_segments(texts, self.pattern))

    def pair_ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``size`` if the pair cannot be merged."""
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self.size
        )


def encode(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Encode each full ``text`` into a ``token_ids`` column, without a shuffle.

    Special tokens are treated as ordinary text. Null or empty text yields an empty list. Rows are
    not deduplicated. An existing ``token_ids`` column is replaced; other columns pass through.
    """
    token_ids = map_texts(docs, vocabulary.encoder, "array<int>", CACHE_BLOCK_BYTES)
    return docs.withColumn("token_ids", token_ids)


def decode(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or unknown id. An existing
    ``decoded`` column is replaced; other columns pass through.
    """
    tokens = vocabulary.tokens
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        token_bytes = build_list_array(
            tokens.take(pc.if_else(in_range, ids, None)), offsets
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_bytes, b""), None)

    return docs.withColumn("decoded", decode_batch("token_ids"))


def _split_segments(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable segments, so duplicates are encoded only once.

    With the default pattern, every space next to a visible ASCII character starts a pre-token, and
    no match depends on text across that boundary. With any other pattern, texts are not split.
    """
    if pattern != SPLIT_PATTERN:
        return texts, np.arange(len(texts) + 1)
    data, offsets = flatten_bytes(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    next_to_visible = is_visible[:-2] | (is_visible[2:] & ~is_text_boundary[1:])
    splits = np.flatnonzero(
        np.append((data == 0x20) & next_to_visible, False) | is_text_boundary
    )
    return build_binary_array(data, splits).view(pa.string()), splits.searchsorted(
        offsets
    )


def _encode_segments(segments: pa.Array, vocabulary: BytePairVocabulary) -> pa.Array:
    pre_tokens, offsets = flatten_lists(_pre_tokenize(segments, vocabulary.pattern))
    dict_encoded = pre_tokens.dictionary_encode()
    # Look up whole pre-tokens first: they need no merging, and may be unreachable through merges.
    exact_match_ids = pc.index_in(dict_encoded.dictionary, vocabulary.tokens)
    is_token = exact_match_ids.is_valid().to_numpy(zero_copy_only=False)
    ids = merge_by_mask(
        is_token,
        build_list_array(exact_match_ids.drop_null(), np.arange(is_token.sum() + 1)),
        _TokenLinkedList(
            dict_encoded.dictionary.filter(~is_token), vocabulary
        ).merged(),
    )
    return concat_lists_by_row(ids.take(dict_encoded.indices), offsets)


def _pre_tokenize(texts: pa.Array, pattern: str) -> pa.Array:
    """Split texts into pre-tokens, classifying letters and digits as tokenizer libraries do.

    The faster ``regex`` module uses a newer Unicode version and would split differently around new
    letters. The few texts that may contain one fall back to the ``tokenizers`` library.
    """
    has_recent_char = np.array(pc.match_substring_regex(texts, _RECENT_CHARACTER))
    split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    return merge_by_mask(
        has_recent_char,
        _find_matches(
            texts.filter(has_recent_char),
            lambda text: [match for match, _ in split(text)],
        ),
        _find_matches(texts.filter(~has_recent_char), regex.compile(pattern).findall),
    )


def _find_matches(texts: pa.Array, find_all: Callable[[str], list[str]]) -> pa.Array:
    list_type = pa.list_(pa.binary())
    blocks = [
        pa.array([find_all(text) for text in texts[row_slice].to_pylist()], list_type)
        for row_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), BLOCK_BYTES // 8
        )
    ]
    return pa.chunked_array(blocks, list_type).combine_chunks()


class _TokenLinkedList:
    """A doubly linked list of tokens, with unmergeable sentinels delimiting each pre-token.

    Tokens are indexed by the position of their first byte. ``_pending`` stores the merge rank of
    each token and its successor; a queue entry with a different rank is stale.
    """

    def __init__(self, pre_tokens: pa.Array, vocabulary: BytePairVocabulary):
        data, offsets = flatten_bytes(pre_tokens)
        self._pair_ranks = vocabulary.pair_ranks
        self._mark = vocabulary.size
        self._marks = offsets + np.arange(len(offsets))
        self._tokens = np.insert(vocabulary.byte_ranks[data], offsets, self._mark)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pending = np.full_like(self._tokens, self._mark)
        self._queue = RankQueue(vocabulary.size)
        self._enqueue(positions[:-1])

    def merged(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each pre-token."""
        while self._queue:
            rank, entries = self._queue.pop()
            valid_pairs = np.sort(entries[self._pending[entries] == rank])
            if len(valid_pairs):
                self._merge(self._unhurried(self._disjoint(valid_pairs), rank), rank)
                if len(
                    deferred_pairs := valid_pairs[self._pending[valid_pairs] == rank]
                ):
                    self._queue.push(deferred_pairs, self._pending[deferred_pairs])
        tokens = self._tokens[self._tokens != _MERGED_AWAY]
        sentinels = np.flatnonzero(tokens == self._mark)
        return build_list_array(
            np.delete(tokens, sentinels), sentinels - np.arange(len(sentinels))
        )

    def _disjoint(self, pairs: np.ndarray) -> np.ndarray:
        """Resolve overlaps (e.g. a repeated letter) by keeping every other pair from the left."""
        overlaps = pairs[1:] == self._after[pairs[:-1]]
        if not overlaps.any():
            return pairs
        index = np.arange(len(pairs))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return pairs[(index - run_start) % 2 == 0]

    def _unhurried(self, pairs: np.ndarray, rank: int) -> np.ndarray:
        """Return the pairs that can be merged in one step without violating rank order.

        In some vocabularies a merge can create a lower-ranked pair. That pair takes priority, so
        the remaining merges in its pre-token are deferred.
        """
        pre_token_index = self._marks.searchsorted(pairs)
        if not (pre_token_index[1:] == pre_token_index[:-1]).any():
            return pairs
        successors = self._after[self._after[pairs]]
        merged_ids = np.full_like(pairs, rank)
        follows_merge = np.append(False, pairs[1:] == successors[:-1])
        left_ids = np.where(
            follows_merge, merged_ids, self._tokens[self._before[pairs]]
        )
        min_new_ranks = np.minimum(
            self._pair_ranks(left_ids, merged_ids),
            self._pair_ranks(merged_ids, self._tokens[successors]),
        )
        last_blocked = np.maximum.accumulate(
            np.where(min_new_ranks < rank, pre_token_index, -1)
        )
        return pairs[np.append(True, last_blocked[:-1] != pre_token_index[1:])]

    def _merge(self, pairs: np.ndarray, rank: int) -> None:
        right_positions = self._after[pairs]
        successors = self._after[right_positions]
        self._tokens[pairs], self._tokens[right_positions] = rank, _MERGED_AWAY
        self._pending[right_positions] = self._mark
        self._after[pairs], self._before[successors] = successors, pairs
        predecessors = self._before[pairs]
        unmerged_predecessors = predecessors[1:][predecessors[1:] != pairs[:-1]]
        self._enqueue(np.concatenate([predecessors[:1], unmerged_predecessors, pairs]))

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self._pair_ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pending[positions] = ranks
        self._queue.push(positions, ranks)
