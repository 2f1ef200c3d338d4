"""Group near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Exact duplicates are first collapsed into one node per distinct text. Candidate pairs are never
materialized. Instead, nodes are assigned to tiles of bounded size, and each task compares the pairs
in its tile and emits a spanning forest of the verified edges. This runs in two passes:

1. Compare each node with its leader (the smallest node across its buckets) and with other nodes
   that share that leader. This connects most of a duplicate group in linear time, at any size.
2. Exhaustively compare block pairs in buckets that still span multiple components. Blocks of a
   bucket's largest component are not compared with each other, since they are already connected.

Each pass prunes on signatures alone and fetches texts only for nodes with a remaining candidate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cellarscope.functions.columns import is_true
from cellarscope.llm.arrays import flatten_bytes, lengths_to_offsets, row_sums
from cellarscope.llm.columns import map_texts, pack_rows, unpack_rows, text_or_empty
from cellarscope.llm.components import connected_components, with_roots
from cellarscope.llm.minhash import BAND_SHIFT, MinHash
from cellarscope.operators.sizing import lookup_join
from cellarscope.sources.files import materialize

# Approximate bytes of text per block; a tile holds up to two. Each text counts as at least 4 KiB.
BLOCK_BYTES = 8 * 1024 * 1024
_MIN_TEXT_BYTES = 4096

_TILE_KEYS = ["bucket", "low_block", "high_block"]
_ANY_BAND = -1


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    forms a single shingle. Every edge is verified against the full shingle sets. ``component_id``
    is the smallest id in the document's connected component, and ``kept`` is true when that is the
    document's own id.

    Null texts and texts without words have no shingles or edges. Rows with duplicate or null ids
    are matched by text as usual; a null id never identifies a component and is never kept. Other
    columns are ignored. ``block_bytes`` affects the execution plan but not the result.
    """
    groups_df = _assign_groups(docs, method, block_bytes)
    is_canonical = is_true(col("doc_id") == col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``near_duplicate_groups``.

    Exactly one row per group is kept, even with duplicate or null ids; nulls sort last. Rows
    without words are never treated as duplicates and are all kept. Texts are shuffled only if the
    list of duplicates is too large to broadcast.
    """
    groups_df = _assign_groups(docs, method, block_bytes).filter(col("n_shingles") > 0)
    counts_df = groups_df.groupBy("doc_id", "digest", "first").agg(
        count("*").alias("rows")
    )
    join_key = struct("doc_id", "digest")
    is_canonical = join_key == struct("first.doc_id", "first.digest")
    duplicates_df = counts_df.filter(~is_canonical | (col("rows") > 1))
    duplicates_df = materialize(
        duplicates_df.select(join_key.alias("key"), is_canonical.alias("wins"))
    )

    packed_df = pack_rows(docs, key=struct("doc_id", _text_digest().alias("digest")))
    deduped_df = lookup_join(packed_df, duplicates_df, "key", "left_anti")
    if not (canonical_df := duplicates_df.filter("wins")).isEmpty():
        deduped_df = deduped_df.unionByName(
            lookup_join(packed_df, canonical_df, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return unpack_rows(deduped_df)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).substr(1, 16)


def _assign_groups(docs: DataFrame, method: MinHash, block_bytes: int) -> DataFrame:
    sketch = map_texts(docs, lambda: method.sketch, "n_shingles long, signature binary")
    text_bytes = greatest(octet_length(text_or_empty()), lit(_MIN_TEXT_BYTES))
    sketches_df = materialize(
        docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            text_bytes.alias("weight"),
            sketch.alias("sketch"),
        ).select("doc_id", "digest", "weight", "sketch.*")
    )
    nodes_df = materialize(
        sketches_df.filter(col("n_shingles") > 0)
        .groupBy("digest", "weight", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    components_df = _find_components(docs, nodes_df, method, block_bytes)

    node_roots_df = with_roots(
        nodes_df.select("node", "digest", "doc_id"), components_df
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    canonical_df = (
        node_roots_df.groupBy("root")
        .agg(F.min(sort_key).alias("first"))
        .hint("rebalance")
    )
    assignments_df = node_roots_df.join(canonical_df, "root").select("digest", "first")
    return (
        sketches_df.select("doc_id", "digest", "n_shingles")
        .join(assignments_df, "digest", "left")
        .withColumn("component_id", coalesce("first.doc_id", "doc_id"))
    )


def _find_components(
    docs: DataFrame, nodes_df: DataFrame, method: MinHash, block_bytes: int
) -> DataFrame:
    members_df = materialize(_shared_buckets(nodes_df, method))
    leaders_df = members_df.groupBy("node").agg(F.min("leader").alias("leader"))
    candidates_df = materialize(nodes_df.join(leaders_df, "node"))
    texts_df = materialize(
        lookup_join(
            docs.select(_text_digest().alias("digest"), "text"),
            materialize(candidates_df.select("digest", "node")),
            "digest",
            "inner",
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        signatures_df = tiles_df.join(candidates_df.select("node", "signature"), "node")
        paired_df = signatures_df.groupBy(_TILE_KEYS).applyInArrow(
            lambda rows: _Tile(rows, method).with_surviving_pair(), signatures_df.schema
        )
        with_texts_df = materialize(paired_df).join(texts_df, "node")
        return with_texts_df.groupBy(_TILE_KEYS).applyInArrow(
            lambda rows: _Tile(rows, method).spanning_links(), "node long, other long"
        )

    components_df = connected_components(
        find_edges(_leader_tiles(candidates_df, block_bytes))
    )
    remaining_tiles_df = _bucket_tiles(
        with_roots(members_df, components_df), block_bytes
    )
    return connected_components(find_edges(remaining_tiles_df), components_df)


def _shared_buckets(nodes_df: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of multi-node LSH buckets, with each bucket's smallest node as leader."""
    bands = explode(sequence(lit(0), lit(method.bands - 1))).alias("band")
    band_bytes = substring(
        "signature", col("band") * method.band_rows + 1, method.band_rows
    )
    band_value = conv(F.hex(band_bytes), 16, 10).cast("long")
    bucket = shiftleft(col("band").cast("long"), BAND_SHIFT) + band_value
    entries_df = nodes_df.select("node", "weight", "signature", bands)
    entries_df = entries_df.select(bucket.alias("bucket"), "node", "weight")
    sizes_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return entries_df.join(
        materialize(sizes_df.filter(col("size") > 1).drop("size")), "bucket"
    )


def _leader_tiles(candidates_df: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each leader's members into blocks and replicate the leader to every block."""
    members_df = candidates_df.filter(col("node") != col("leader"))
    sizes_df = members_df.groupBy("leader").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    assigned_df = members_df.join(sizes_df.hint("rebalance"), "leader").select(
        "leader", "node", pmod(xxhash64("node"), "blocks").alias("block")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    return assigned_df.union(
        sizes_df.select("leader", col("leader").alias("node"), all_blocks)
    ).select(
        col("leader").alias("bucket"),
        col("block").alias("low_block"),
        col("block").alias("high_block"),
        lit(_ANY_BAND).alias("band"),
        "block",
        "node",
        col("node").alias("root"),
    )


def _bucket_tiles(members_df: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every cross-component pair within each bucket.

    If a bucket exceeds one block, its largest component is isolated in the trailing blocks.
    """
    component_sizes_df = members_df.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    total_bytes = F.sum("weight")
    largest_bytes = F.max("weight")
    isolated_bytes = when(total_bytes > block_bytes, largest_bytes).otherwise(0)
    buckets_df = component_sizes_df.groupBy("bucket").agg(
        count("*").alias("components"),
        max_by("root", "weight").alias("major_root"),
        ceil((total_bytes - isolated_bytes) / block_bytes).alias("mixed"),
        ceil(isolated_bytes / block_bytes).alias("major"),
    )
    n_mixed = col("mixed")
    n_isolated = col("major")
    node_hash = xxhash64("node")
    is_isolated = (n_isolated > 0) & (col("root") == col("major_root"))
    block = when(is_isolated, n_mixed + pmod(node_hash, n_isolated)).otherwise(
        pmod(node_hash, n_mixed)
    )
    paired_blocks = sequence(
        lit(0), when(is_isolated, n_mixed).otherwise(n_mixed + n_isolated) - 1
    )
    return (
        members_df.join(materialize(buckets_df.filter(col("components") > 1)), "bucket")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .select(
            "bucket",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            shiftright("bucket", BAND_SHIFT).alias("band"),
            "block",
            "node",
            "root",
        )
    )


class _Tile:
    """One or two blocks of nodes, compared pairwise in a single task.

    A two-block tile compares only cross-block pairs. A tile for a specific band skips pairs that
    match in an earlier band, so no pair is verified twice.
    """

    def __init__(self, rows: pa.Table, method: MinHash):
        self._rows, self._method = rows, method
        signatures, _ = flatten_bytes(rows["signature"].combine_chunks())
        self._signatures = signatures.reshape(len(rows), -1)
        self._roots = rows["root"].to_numpy()
        self._blocks = rows["block"].to_numpy()
        self._is_one_block = rows["low_block"][0] == rows["high_block"][0]
        self._band = rows["band"][0].as_py()

    def with_surviving_pair(self) -> pa.Table:
        """Return the rows with at least one candidate pair left after Bayesian pruning."""
        has_pair = np.zeros(len(self._rows), bool)
        for row in range(len(has_pair) - 1):
            needs_check = (self._roots != self._roots[row]) & ~(
                has_pair & has_pair[row]
            )
            if len(candidates := self._partners(row, needs_check)):
                has_pair[row] = has_pair[candidates] = True
        return self._rows.filter(has_pair)

    def spanning_links(self) -> pa.Table:
        """Verify candidate pairs by exact Jaccard similarity and return spanning forest edges.

        Pairs that are already connected are skipped.
        """
        shingle_sets, n_shingles = self._method.shingle_sets(
            self._rows["text"].combine_chunks()
        )
        sizes = np.array([len(ids) for ids in shingle_sets])
        in_row = np.zeros(n_shingles, bool)
        roots = self._roots.copy()
        for row in range(len(roots) - 1):
            if not len(candidates := self._partners(row, roots != roots[row])):
                continue
            in_row[shingle_sets[row]] = True
            candidate_shingles = np.concatenate(
                [shingle_sets[i] for i in candidates.tolist()]
            )
            intersection_sizes = row_sums(
                in_row[candidate_shingles], lengths_to_offsets(sizes[candidates])
            )
            in_row[shingle_sets[row]] = False
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            matches = candidates[
                100 * intersection_sizes >= self._method.threshold_percent * union_sizes
            ]
            if len(matches):
                merged_roots = np.append(roots[matches], roots[row])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        changed = roots != self._roots
        return pa.table({"node": self._roots[changed], "other": roots[changed]})

    def _partners(self, row: int, mask: np.ndarray) -> np.ndarray:
        """Return later rows in ``mask`` that pair with ``row`` in this tile and are not pruned."""
        if not self._is_one_block:
            mask = mask & (self._blocks != self._blocks[row])
        candidates = np.flatnonzero(mask[row + 1 :]) + row + 1
        candidates = self._method.survivors(self._signatures, row, candidates)
        if not len(candidates):
            return candidates
        first_band = self._method.first_shared_band(self._signatures, row, candidates)
        return candidates[
            first_band >= 0 if self._band == _ANY_BAND else first_band == self._band
        ]
