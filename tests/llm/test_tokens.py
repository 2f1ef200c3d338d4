"""Test library tokenizers, the token count cache and token file I/O."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cellarscope.llm import jobs
from cellarscope.llm.seekable import CorruptFileError, TokenFile
from cellarscope.llm.token_counts import count_tokens
from cellarscope.llm.token_files import read_token_files, write_token_files
from cellarscope.llm.tokenizing import LibraryTokenizer, tokenize
from cellarscope.llm.word_memo import TOKEN_IDS_TYPE, WordCache
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
)

ENCODED_SCHEMA = "doc_id long, token_ids array<int>"


def load_reference_encoder(name: str):
    path = str(jobs.tokenizer_path(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def words():
    return LibraryTokenizer.load(jobs.tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def both_encoders(words):
    return words.encoder(), load_reference_encoder(jobs.WORD_TOKENIZER)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n 'sAe1é́İΣ×÷J\u030c.$<", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encode_by_word, encode_full_text = both_encoders
    assert encode_by_word(pa.array(texts)).to_pylist() == [
        encode_full_text(text) for text in texts
    ]


def test_word_cache_distinguishes_similar_words_and_resets_when_full():
    cache_misses = []

    def encode(new_words: pa.Array) -> pa.Array:
        cache_misses.extend(new_words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in new_words.to_pylist()], TOKEN_IDS_TYPE
        )

    cache = WordCache(encode, max_bytes=500)
    long_word = "x" * 15
    for batch in (
        ["a", "a", long_word, f"{long_word}1"],
        ["a", "a\0", long_word, f"{long_word}2", "b" * 200],
        ["a"],
    ):
        ids = cache.encode(pa.array(batch), np.array([0, len(batch)]))
        assert ids.to_pylist() == [list("".join(batch).encode())]
    assert cache_misses == [
        "a",
        long_word,
        f"{long_word}1",
        "a\0",
        f"{long_word}2",
        "b" * 200,
        "a",
    ]


@pytest.mark.parametrize(
    "name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_ids_and_counts_match_reference_encoder(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(2, 20_000)]
    encode = load_reference_encoder(name)
    docs_df = create_documents_df(spark, texts)
    tokenizer = LibraryTokenizer.load(jobs.tokenizer_path(name))
    expected = [encode(text or "") for text in texts]
    assert tokenizer.is_wordwise == (name == jobs.WORD_TOKENIZER)
    assert [
        row.token_ids for row in sorted(tokenize(docs_df, tokenizer).collect())
    ] == expected
    assert sorted(count_tokens(docs_df, tokenizer, str(tmp_path)).collect()) == [
        (doc_id, len((text or "").encode()), len(expected[doc_id]))
        for doc_id, text in enumerate(texts)
    ]


def test_encodes_only_distinct_cache_misses_and_reuses_cached_counts(
    spark, tmp_path, words
):
    def get_token_counts(
        texts: list, tokenizer=words, cache_dir=tmp_path / "cache"
    ) -> list[int]:
        counts_df = count_tokens(
            create_documents_df(spark, texts), tokenizer, str(cache_dir)
        )
        return [row.n_tokens for row in sorted(counts_df.collect())]

    def read_cache():
        return spark.read.parquet(str(tmp_path / "cache"))

    assert get_token_counts(["a b", " a\n\tb ", "a b", "c"]) == [2, 2, 2, 1]
    assert read_cache().count() == 2
    assert get_token_counts(["a  b", "d e f"]) == [2, 3]
    assert read_cache().count() == 3
    get_token_counts(
        ["a b"], LibraryTokenizer.load(jobs.tokenizer_path("byte_bpe_50k.json"))
    )
    assert read_cache().count() == 4

    fake_cache_df = read_cache().selectExpr("digest", "99L AS n_tokens", "tokenizer")
    fake_cache_df.union(fake_cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "forged")
    )
    assert get_token_counts(["a b", "g"], cache_dir=tmp_path / "forged") == [99, 1]


def test_count_tokens_handles_empty_input_text_only_schema_and_column_collisions(
    spark, tmp_path, words
):
    assert (
        count_tokens(table(spark, [], DOCUMENT_SCHEMA), words, str(tmp_path)).collect()
        == []
    )
    text_only_df = table(spark, [("a b",)], "text string")
    assert count_tokens(text_only_df, words, str(tmp_path)).collect() == [(3, 2)]
    schema = f"{DOCUMENT_SCHEMA}, digest int, row int, N_tokens int"
    colliding_df = table(spark, [(None, "é", 1, 2, 3)], schema)
    (row,) = count_tokens(colliding_df, words, str(tmp_path)).collect()
    assert row.asDict() == {
        "doc_id": None,
        "digest": 1,
        "row": 2,
        "n_bytes": 2,
        "n_tokens": 1,
    }


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [(n * 37 % 101 - 20, list(range(n, 3 * n))) for n in range(100)]
    rows += [(None, [5]), (500, None), (600, [65_535] * 300_000)]
    rows += [(7, [n % 20]) for n in range(60)]
    store_dir = str(tmp_path_factory.mktemp("token files"))
    docs_df = table(spark, rows, ENCODED_SCHEMA).selectExpr(
        "*", "0 AS number", "'x' AS frame"
    )
    manifest_df = write_token_files(
        docs_df, store_dir, end_id=2, id_width=2, docs_per_file=20
    )
    return (
        store_dir,
        rows,
        [Path(store_dir, row.name) for row in sorted(manifest_df.collect())],
    )


def test_documents_round_trip_in_id_order_with_start_offsets(spark, store):
    store_dir, rows, files = store
    actual = read_token_files(spark, store_dir).orderBy("start").collect()
    assert sorted(((r.doc_id, r.token_ids) for r in actual), key=repr) == sorted(
        ((doc_id, [*(ids or []), 2]) for doc_id, ids in rows), key=repr
    )
    assert [r.doc_id for r in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [r.start for r in actual] == [
        0,
        *accumulate(len(r.token_ids) for r in actual[:-1]),
    ]

    decompressor = zstandard.ZstdDecompressor()
    streams = (
        decompressor.stream_reader(f.read_bytes(), read_across_frames=True)
        for f in files
    )
    decompressed_ids = np.frombuffer(
        b"".join(stream.read() for stream in streams), "<u2"
    )
    assert decompressed_ids.tolist() == [
        token for row in actual for token in row.token_ids
    ]


def test_skewed_doc_id_is_split_across_files(store):
    files = [TokenFile(pa.BufferReader(path.read_bytes())) for path in store[2]]
    assert sum(7 in file.doc_ids.to_pylist() for file in files) >= 3


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    docs_df = table(
        spark, [(n, [1000 * n, 70_000 + n]) for n in range(30)], ENCODED_SCHEMA
    )
    first_file = min(
        write_token_files(docs_df, str(tmp_path), docs_per_file=10).collect()
    )
    # Deliberately corrupt the first document's frame.
    path = tmp_path / first_file.name
    path.write_bytes(
        path.read_bytes().replace((70_000).to_bytes(4, "little"), b"oops", 1)
    )

    requested_ids_df = table(
        spark, [(1,), (1,), (25,), (99,), (-5,), (None,)], "doc_id int"
    )
    assert sorted(
        read_token_files(spark, str(tmp_path), requested_ids_df).collect()
    ) == [
        (1, 2, [1000, 70_001]),
        (25, 50, [25_000, 70_025]),
    ]
    with pytest.raises(PythonException, match="does not match its checksum"):
        read_token_files(spark, str(tmp_path)).collect()
    for truncated in (path.read_bytes()[:-3], b""):
        with pytest.raises(CorruptFileError):
            TokenFile(pa.BufferReader(truncated))


def test_doc_id_lookup_returns_matches_from_all_files(spark, store):
    store_dir, rows, _ = store
    matched_df = read_token_files(
        spark, store_dir, table(spark, [(7,), (-20,)], "doc_id long")
    )
    assert matched_df.count() == sum(doc_id in (7, -20) for doc_id, _ in rows)


def test_allows_empty_store_but_rejects_overwrite_and_token_id_overflow(
    spark, tmp_path
):
    empty_df = table(spark, [], ENCODED_SCHEMA)
    store_dir = str(tmp_path / "empty")
    write_token_files(empty_df, store_dir)
    assert read_token_files(spark, store_dir).collect() == []
    assert (
        read_token_files(spark, store_dir, spark.range(3).toDF("doc_id")).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, store_dir)
    with pytest.raises(Exception, match="does not fit 2 bytes"):
        write_token_files(
            table(spark, [(1, [65_536])], ENCODED_SCHEMA), str(tmp_path), id_width=2
        )
