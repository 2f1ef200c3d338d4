"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from cellarscope.llm import near_duplicates
from cellarscope.llm.arrays import flatten_bytes
from cellarscope.llm.components import connected_components
from cellarscope.llm.minhash import MinHash
from cellarscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    split_words,
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def compute_expected_groups(texts: list, shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = dict(enumerate(map(get_shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    ]


def make_edge_case_corpus(shingle_size: int) -> list:
    original = prose(1, 200)
    shared_prefix = prose(2, 120)
    long_text = prose(3, 30_000)
    chain_words = [f"n{number}" for number in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "A\tb  c",
        long_text,
        apply_random_edits(long_text, 1, 50),
    ]
    # Edited copies close to the similarity threshold, so their LSH buckets hold many components.
    texts += [
        apply_random_edits(original, seed, 1 + seed % (30 // shingle_size))
        for seed in range(120)
    ]
    texts += [f"{shared_prefix} {prose(seed, seed % 40)}" for seed in range(100, 180)]
    # A chain where only adjacent texts match, then pairs at and just below 80% Jaccard similarity.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for letter, overlap in (("x", 80), ("y", 79)):
        texts += [
            " ".join(f"{letter}{n}" for n in range(k + shingle_size - 1))
            for k in (100, overlap)
        ]
    texts += [prose(4, 80)] * 150
    random.Random(5).shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "block_bytes"), [(2, 2**23), (5, 2**15)])
def test_groups_match_brute_force_across_block_sizes(spark, size, block_bytes):
    texts = make_edge_case_corpus(size)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), MinHash(size), block_bytes
    )
    assert sorted(groups_df.collect()) == compute_expected_groups(texts, size)


def test_keeps_one_row_per_group_regardless_of_ids_and_column_names(spark):
    first, second, third = (prose(seed, 300) for seed in (1, 2, 3))
    rows = [
        (5, first),
        (2, apply_random_edits(first, 1, 1)),
        (2, apply_random_edits(first, 1, 1)),
        (None, first),
    ]
    rows += [(None, second), (None, second), (5, third), (8, None), (9, ""), (9, "")]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS row", "3 AS digest"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[1], (None, second), *rows[-4:]]
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        ((*row, 1, 2, 3) for row in expected), key=repr
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_skewed_bucket_splits_into_small_tiles_without_self_joining_largest_component(
    spark,
):
    members_df = spark.range(30_000).select(
        lit(7).cast("long").alias("bucket"),
        col("id").alias("node"),
        when(col("id") < 50, col("id")).otherwise(50).alias("root"),
        lit(1).alias("weight"),
    )
    tiles_df = near_duplicates._bucket_tiles(members_df, block_bytes=500)
    tile_sizes = [
        row["count"]
        for row in tiles_df.groupBy("low_block", "high_block").count().collect()
    ]
    assert max(tile_sizes) < 700 and sum(tile_sizes) < 1.2 * 30_000


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)

    def compute_retention_rate(overlap: int) -> float:
        texts = [
            " ".join(f"{i}:{n}" for n in range(k))
            for i in range(500)
            for k in (100, overlap)
        ]
        sketches = minhash.sketch(pa.array(texts))
        signatures = flatten_bytes(sketches.field("signature"))[0].reshape(1000, -1)
        pairs = ((signatures, row, np.array([row + 1])) for row in range(0, 1000, 2))
        return np.mean([len(minhash.survivors(*pair)) for pair in pairs])

    assert (compute_retention_rate(80), compute_retention_rate(50)) == (1, 0)
    low_recall = MinHash(miss_probability=0.05)
    assert (
        low_recall.bands < minhash.bands
        and low_recall.batches[0][1] > minhash.batches[0][1]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
