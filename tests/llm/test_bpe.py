"""Tests for byte-pair encoding, checked against tiktoken and the BPE merge rule."""

import base64
import heapq
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarscope.llm import bpe, jobs
from cellarscope.llm.rank_queue import RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    prose,
    table,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.BytePairVocabulary.load(jobs.tokenizer_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, jobs.tokenizer_path(jobs.BYTE_RANKS).read_bytes().splitlines()
    )
    return build_encoding({base64.b64decode(token): int(rank) for token, rank in lines})


def build_encoding(ranks: dict, pattern: str = bpe.SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_and_duplicate_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 30_000)]
    encoded_df = bpe.encode(create_documents_df(spark, texts), vocabulary)
    rows = bpe.decode(encoded_df, vocabulary).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(t or "") for t in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert "Exchange" not in get_executed_plan(encoded_df)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n\t  'stae1é.!語🍺", max_size=30), min_size=1, max_size=6))
def test_mixed_character_classes_match_tiktoken(vocabulary, library, texts):
    actual = vocabulary.encoder()(pa.array(texts)).to_pylist()
    assert actual == [library.encode_ordinary(text) for text in texts]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
)
def test_non_monotonic_merge_ranks_match_tiktoken(tokens, texts):
    ranks = BYTE_RANKS | {token.encode(): 256 + 3 * i for i, token in enumerate(tokens)}
    actual = (
        bpe.BytePairVocabulary(ranks, r"\w+").encoder()(pa.array(texts)).to_pylist()
    )
    assert actual == [
        build_encoding(ranks, r"\w+").encode_ordinary(text) for text in texts
    ]


def test_unicode_character_classification_matches_tiktoken():
    # The apostrophe merges with "s" only after a letter, digit or whitespace. "x" and "1" merge
    # with the next character's first byte only if that character is in the same class.
    pairs = [
        b"'s",
        *(bytes([first, byte]) for first in b"x1" for byte in range(0xC2, 0xF5)),
    ]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [
        "".join(f" x{c}'s 1{c}" for c in chunk) for chunk in batched(characters, 256)
    ]
    actual = bpe.BytePairVocabulary(ranks).encoder()(pa.array(texts)).to_pylist()
    expected = map(build_encoding(ranks).encode_ordinary, texts)
    assert [
        text[2]
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


def test_million_byte_pre_token_is_fully_merged_and_round_trips(vocabulary):
    text = "".join(random.Random(1).choices("acgt", k=500_000)) + "z" * 500_000
    (ids,) = vocabulary.encoder()(pa.array([text])).to_pylist()
    assert b"".join(vocabulary.tokens.take(ids).to_pylist()) == text.encode()
    assert (
        vocabulary.pair_ranks(np.array(ids[:-1]), np.array(ids[1:])) == vocabulary.size
    ).all()


def test_rank_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    heap = []
    rng = random.Random(2)
    for position in range(2000):
        rank = rng.choice([0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)])
        queue.push(np.array([position, -1]), np.array([rank, 300_000]))
        heapq.heappush(heap, (rank, position))
        while heap and rng.random() < 0.4:
            rank, positions = queue.pop()
            assert [heapq.heappop(heap) for _ in positions] == [
                (rank, p) for p in positions
            ]
        assert bool(queue) == bool(heap)


def test_decode_returns_null_for_unknown_ids_and_overwrites_conflicting_column(
    spark, vocabulary
):
    ids = [
        None,
        [],
        [None],
        [-1],
        [vocabulary.size],
        [int(vocabulary.byte_ranks[0xFF])],
    ]
    schema = "`row.no` int, token_ids array<int>, decoded int"
    decoded_df = bpe.decode(
        table(spark, [(*row, 7) for row in enumerate(ids)], schema), vocabulary
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, vocabulary), vocabulary).first().decoded
        == "a�b".encode()
    )


def test_handles_empty_table_and_rejects_vocabulary_with_missing_bytes(
    spark, vocabulary
):
    empty_df = table(spark, [], "text string, token_ids string")
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    with pytest.raises(ValueError, match="lacks the bytes"):
        bpe.BytePairVocabulary({b"a": 0})
