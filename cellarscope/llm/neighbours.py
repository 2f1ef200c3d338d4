"""Approximate nearest neighbour search by inner product, using random projection forests."""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cellarscope.llm.arrays import lengths_to_offsets, concat_ranges
from cellarscope.llm.forest import ProjectionForest
from cellarscope.operators.sizing import lookup_join
from cellarscope.sources.files import materialize

_QUERIES_IN_STEP = 1024


@dataclass(frozen=True)
class ForestSearch:
    """Index parameters and target recall for the search.

    Before searching a shard, each task computes exact neighbours for up to ``probes`` queries by
    brute force. The number of leaf visits needed to reach ``recall`` on that sample is then used
    for every query. Clustered vectors need few visits; unstructured vectors automatically get more.
    """

    trees: int = 24
    leaf_size: int = 32
    recall: float = 0.97
    probes: int = 128
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need an integer ``vec_id``
    and an ``embedding``. Vectors are hash-partitioned into shards, each with its own forest, and
    every query block searches every shard. Candidates from the visited leaves are ranked by exact
    double-precision inner product, with ties broken by the smaller id. Each task holds one shard
    and one block, regardless of input size.

    A query matches only vectors of the same dimension and never its own id. Rows are skipped if
    the id is null or the vector is null, zero, or contains a null or non-finite value. Rows are
    deduplicated; if several queries share an id, the lexicographically smallest vector is used.
    Other columns are ignored.
    """
    vectors_df = materialize(_filter_valid_vectors(vectors).distinct())
    queries_df = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    dimension = size("vector").alias("length")
    shards_df = vectors_df.groupBy(dimension).agg(
        ceil(count("*") / search.shard_rows).alias("shards")
    )
    blocks_df = queries_df.groupBy(dimension).agg(
        ceil(count("*") / search.block_queries).alias("blocks")
    )
    grid_df = materialize(shards_df.join(blocks_df, "length"))

    def partition_rows(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        df = lookup_join(rows.select("*", dimension), grid_df, "length", "inner")
        df = df.withColumn(hash_col, pmod(xxhash64("vec_id", "vector"), f"{hash_col}s"))
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )
        return df.drop(f"{replica_col}s").groupBy("length", "shard", "block")

    candidates_df = (
        partition_rows(vectors_df, hash_col="shard", replica_col="block")
        .cogroup(partition_rows(queries_df, hash_col="block", replica_col="shard"))
        .applyInArrow(
            lambda shard, block: _Shard(shard, k, search).answer(block),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    vectors_df = rows.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    return vectors_df.filter(isnotnull("vec_id") & is_valid)


def _to_sorted_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(rows), -1)


class _Shard:
    """A forest index over one shard's distinct vectors, each mapped to its sorted ids."""

    def __init__(self, rows: pa.Table, k: int, search: ForestSearch):
        self._k, self._search = k, search
        # A shard holds about k / shards of a query's neighbours, plus possibly the query itself.
        self._share = math.ceil(k / rows["shards"][0].as_py()) + 1
        self._sorted_ids, vectors = _to_sorted_arrays(rows)
        vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        self._vectors = vectors[first_indices]
        self._ids = self._sorted_ids[np.argsort(inverse, kind="stable")]
        self._id_offsets = lengths_to_offsets(np.bincount(inverse))
        self._forest = ProjectionForest(
            self._vectors, search.trees, search.leaf_size, search.seed
        )

    def answer(self, block: pa.Table) -> pa.Table:
        """Return this shard's top ``k`` matches for each query in ``block``."""
        query_ids, queries = _to_sorted_arrays(block)
        n_visits = self._visits_needed(queries)
        results = []
        for start in range(0, len(queries), _QUERIES_IN_STEP):
            batch = slice(start, start + _QUERIES_IN_STEP)
            leaves = np.stack(
                list(islice(self._forest.visits(queries[batch]), n_visits)), axis=1
            )
            results += map(self._reranked, query_ids[batch], queries[batch], leaves)
        ids, scores = zip(*results)
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, [len(neighbour_ids) for neighbour_ids in ids]
                ),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def _visits_needed(self, queries: np.ndarray) -> int:
        rng = np.random.default_rng(self._search.seed)
        probes = rng.permutation(queries)[: self._search.probes]
        scores = np.einsum("qd,vd->qv", probes, self._vectors)
        ground_truth = np.argsort(-scores, axis=1)[:, : self._share]
        seen = np.zeros(scores.shape, bool)
        probe_indices = np.arange(len(probes))[:, None]
        for n_visits, leaves in enumerate(self._forest.visits(probes), 1):
            seen[probe_indices, self._forest.leaves[leaves]] = True
            if (
                n_visits >= self._search.trees
                and seen[probe_indices, ground_truth].mean() >= self._search.recall
            ):
                break
        return n_visits

    def _reranked(
        self, query_id: int, query: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = np.zeros(len(self._vectors), bool)
        is_candidate[self._forest.leaves[leaves]] = True
        candidates = np.flatnonzero(is_candidate)
        scores = np.einsum("vd,d->v", self._vectors.take(candidates, axis=0), query)

        start, end = (
            self._sorted_ids.searchsorted(query_id, side) for side in ("left", "right")
        )
        limit = self._k + end - start
        cutoff_index = max(len(scores) - limit, 0)
        top_indices = candidates[
            ~(scores < np.partition(scores, cutoff_index)[cutoff_index])
        ]
        # Sum sequentially so that equal vectors get bit-identical scores in every shard.
        exact_scores = np.cumsum(self._vectors[top_indices] * query, axis=1)[:, -1]
        id_counts = np.minimum(
            self._id_offsets[top_indices + 1] - self._id_offsets[top_indices], limit
        )
        ids = self._ids[concat_ranges(self._id_offsets[top_indices], id_counts)]
        exact_scores = np.repeat(exact_scores, id_counts)
        order = np.lexsort((ids, -exact_scores))
        order = order[ids[order] != query_id][: self._k]
        return ids[order], exact_scores[order]
