"""Encode texts with a pretrained tokenizer from the tokenizers or sentencepiece library."""

import hashlib
import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from importlib import metadata
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace, trim

from cellarscope.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    build_list_array,
    split_words,
)
from cellarscope.llm.columns import BLOCK_BYTES, BlockFunction, map_texts
from cellarscope.llm.word_memo import (
    CACHE_BLOCK_BYTES,
    TOKEN_IDS_TYPE,
    WordCache,
    merge_by_mask,
)
from cellarscope.operators.sizing import source_bytes

# Pipeline of a tokenizer that drops whitespace and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Added tokens must match this pattern so that ``_normalize_words`` leaves them unchanged.
_WORDWISE_ADDED_TOKEN = r"<\|[a-z]+\|>"

_WORDS_PER_CALL = 512

# Target input size per task. Small file splits are coalesced to raise the word cache hit rate.
_TASK_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class LibraryTokenizer:
    """A tokenizer definition that is serialized with tasks, so executors do not need the file."""

    library: str
    definition: bytes

    @classmethod
    def load(cls, path: str | Path) -> "LibraryTokenizer":
        """Load a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if library is None:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(library, Path(path).read_bytes())

    @cached_property
    def version(self) -> str:
        """SHA-256 digest of the library name, library version and tokenizer definition."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    @cached_property
    def is_wordwise(self) -> bool:
        """Whether encoding word by word is known to give the same ids as encoding the full text."""
        config = json.loads(self.definition) if self.library == "tokenizers" else {}
        return (
            (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and bool(config["model"].get("end_of_word_suffix"))
            and all(map(_is_wordwise_token, config["added_tokens"]))
        )

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so cannot change the token ids."""
        if not self.is_wordwise:
            return text
        return trim(regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))

    def encoder(self) -> BlockFunction:
        """Load the tokenizer and return a single-threaded function that maps texts to token ids."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
            return lambda texts: pa.array(
                model.encode(texts.to_pylist(), num_threads=1), TOKEN_IDS_TYPE
            )
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.is_wordwise:
            return lambda texts: _encode_each(tokenizer, texts.to_pylist())
        word_cache = WordCache(_word_encoder(tokenizer))
        return lambda texts: word_cache.encode(*split_words(_normalize_words(texts)))

    @property
    def block_bytes(self) -> int:
        """Bytes of text per encoder call, limited by the libraries' high memory use per token."""
        return CACHE_BLOCK_BYTES if self.is_wordwise else BLOCK_BYTES


def tokenize(docs: DataFrame, tokenizer: LibraryTokenizer) -> DataFrame:
    """Add ``token_ids`` for each ``text``, without special tokens, truncation or padding.

    Null text is treated as empty. An existing ``token_ids`` column is overwritten; other columns
    pass through.
    """
    if tokenizer.is_wordwise:
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        docs = docs.coalesce(
            min(max(parallelism, source_bytes(docs) // _TASK_BYTES), 2**31 - 1)
        )
    token_ids = map_texts(docs, tokenizer.encoder, "array<int>", tokenizer.block_bytes)
    return docs.withColumn("token_ids", token_ids)


def _is_wordwise_token(added: dict) -> bool:
    return (
        bool(re.fullmatch(_WORDWISE_ADDED_TOKEN, added["content"]))
        and not added["single_word"]
    )


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Reduce word cardinality without changing token ids: ``Word,`` becomes ``word ,``."""
    data, offsets = flatten_bytes(texts)
    padded = np.pad(data, 2)
    second_prev_byte = padded[:-4]
    prev_byte = padded[1:-3]
    next_byte = padded[3:-1]

    def in_range(values: np.ndarray, first: str, last: str) -> np.ndarray:
        return values - np.uint8(ord(first)) <= ord(last) - ord(first)

    # UTF-8 sequences with lead byte 0xC3 are letters, except the multiplication and division signs.
    after_accented = (second_prev_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    after_letter = in_range(prev_byte | 0x20, "a", "z") | after_accented
    split_points = np.flatnonzero(after_letter & in_range(data, "!", "@"))
    is_initial_capital = (
        (prev_byte <= 0x20) & in_range(data, "A", "Z") & in_range(next_byte, "a", "z")
    )
    normalised = np.insert(
        data | is_initial_capital.view(np.uint8) << 5, split_points, ord(" ")
    )
    return build_binary_array(
        normalised, offsets + split_points.searchsorted(offsets)
    ).view(pa.string())


def _encode_each(tokenizer: tokenizers.Tokenizer, texts: Iterable[str]) -> pa.Array:
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        for batch in batched(texts, _WORDS_PER_CALL)
    )
    return pa.array((encoding.ids for encoding in encodings), TOKEN_IDS_TYPE)


def _word_encoder(tokenizer: tokenizers.Tokenizer) -> BlockFunction:
    """Return a function that encodes individual words.

    One call per word is slow, so alphabetic words are concatenated in batches and the resulting
    ids are split at end-of-word tokens. Lowercase ASCII words are unaffected by normalisation and
    pre-tokenization, so they go directly to the tokenizer's model.
    """
    vocabulary = tokenizer.get_vocab()
    suffix = tokenizer.model.end_of_word_suffix
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    whitespace_tokenizer = tokenizers.Tokenizer(tokenizer.model)
    whitespace_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()

    def encode_batched(
        batch_tokenizer: tokenizers.Tokenizer, words: np.ndarray
    ) -> pa.Array:
        chunks = []
        for batch in batched(words, _WORDS_PER_CALL):
            ids = _encode_each(batch_tokenizer, [" ".join(batch)]).values.to_numpy()
            end_offsets = np.flatnonzero(is_word_end[ids]) + 1
            if len(end_offsets) == len(batch):
                chunks.append(build_list_array(ids, np.append(0, end_offsets)))
            else:
                chunks.append(_encode_each(batch_tokenizer, batch))
        return pa.chunked_array(chunks, TOKEN_IDS_TYPE).combine_chunks()

    def encode(words: pa.Array) -> pa.Array:
        strings = np.array(words)
        is_alpha = np.array(pc.utf8_is_alpha(words))
        is_ascii_lower = np.array(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        alpha_ids = merge_by_mask(
            is_ascii_lower[is_alpha],
            encode_batched(whitespace_tokenizer, strings[is_ascii_lower]),
            encode_batched(tokenizer, strings[is_alpha & ~is_ascii_lower]),
        )
        return merge_by_mask(
            is_alpha, alpha_ids, _encode_each(tokenizer, strings[~is_alpha])
        )

    return encode
