"""Sample a corpus to target mixture weights by allocating token budgets over a source hierarchy.

Uses only the DataFrame API. Texts are scanned twice and never shuffled: the first scan extracts
three small values per document, and the second filters rows by a per-leaf cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cellarscope.functions.columns import ColumnOrName, column, is_true
from cellarscope.llm.columns import pack_rows, unpack_rows, text_or_empty
from cellarscope.operators.sizing import lookup_join
from cellarscope.settings import GROUP_ROWS
from cellarscope.sources.files import materialize

ANY = "*"

_POSITION_BITS = 63
_BITS_PER_STEP = 8


@dataclass(frozen=True)
class Mixture:
    """Token budget and source weights for a data mixture.

    ``weights`` maps a node's path from the root, such as ``("web", "de")``, to its weight relative
    to its siblings. ``ANY`` is a wildcard; the matching path with the fewest wildcards takes
    precedence. Unmatched nodes get ``default_weight``, and a weight of 0 excludes a node. The
    budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. Each leaf is
    sampled for at most ``max_epochs`` epochs.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.tokens or 0, self.share, self.max_epochs, self.default_weight]
        if not all(
            0 <= value < float("inf") for value in [*values, *self.weights.values()]
        ):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
        weight = lit(float(self.default_weight))
        for pattern in sorted(self.weights, key=lambda pattern: -pattern.count(ANY)):
            if len(pattern) == depth:
                conditions = (
                    path[i].eqNullSafe(part)
                    for i, part in enumerate(pattern)
                    if part != ANY
                )
                is_match = reduce(and_, conditions, lit(True))
                weight = when(is_match, float(self.weights[pattern])).otherwise(weight)
        return weight


def word_count() -> Column:
    """Count the words in ``text`` to approximate its token count without a tokenizer."""
    return regexp_count(text_or_empty(), lit(r"[^\t-\r ]+"))


def mix(
    docs: DataFrame,
    levels: Sequence[ColumnOrName],
    mixture: Mixture,
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Sample documents according to ``mixture``, returning one row per sampled document and epoch.

    ``levels`` defines the hierarchy, for example domain, language and source, and ``leaf_budgets``
    allocates tokens to its leaves. Each leaf is sampled in epochs, each with its own seeded order,
    and contributes the shortest prefix of whole documents that meets its budget. ``tokens`` is the
    per-document token count and defaults to ``word_count``.

    Adds ``n_tokens``, a zero-based ``epoch`` and ``position`` (the sort key within an epoch),
    replacing existing columns with those names. Null is a valid level value. Null or negative token
    counts are treated as 0, like empty texts; such documents are included if they fall within the
    prefix. Rows with the same ``doc_id`` and ``text`` share a position, so they are selected or
    dropped together. The result is independent of input partitioning.
    """
    token_count = word_count() if tokens is None else column(tokens)
    packed_df = pack_rows(
        docs,
        leaf=array(*(column(level).cast("string") for level in levels)),
        identity=xxhash64("doc_id", text_or_empty()),
        tokens=greatest(token_count.cast("long"), lit(0)),
    )
    sizes_df = materialize(packed_df.drop("row"))
    leaves_df = materialize(
        sizes_df.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    )
    epochs_df = materialize(
        leaf_budgets(leaves_df, len(levels), mixture).selectExpr(
            "leaf", "budget div tokens AS epochs", "budget % tokens AS wanted"
        )
    )
    cutoffs_df = _find_cutoff_positions(
        sizes_df, epochs_df.filter(col("wanted") > 0), mixture.seed
    )
    plan_df = epochs_df.select("leaf", "epochs").join(cutoffs_df, "leaf", "left")

    in_partial_epoch = is_true(
        _sampling_position("epochs", mixture.seed) <= col("last_position")
    )
    n_copies = col("epochs") + in_partial_epoch.cast("long")
    sampled_df = lookup_join(packed_df, plan_df, "leaf", "inner").withColumn(
        "epoch", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    )
    position = _sampling_position("epoch", mixture.seed)
    return unpack_rows(sampled_df, n_tokens="tokens", epoch="epoch", position=position)


def leaf_budgets(leaves: DataFrame, depth: int, mixture: Mixture) -> DataFrame:
    """Allocate a token ``budget`` to each leaf, dropping leaves with no capacity.

    ``leaves`` holds each ``leaf`` path and its ``tokens``. A node's budget is split among its
    children by weight, and any excess over a child's capacity is redistributed to its siblings. A
    node is capped at the total capacity of its leaves, so a shortfall propagates upward only when
    the siblings are also at capacity. Budgets are integers that sum exactly.
    """
    path = col("leaf")
    is_included = reduce(
        and_, (mixture.weight(path, level + 1) > 0 for level in range(depth))
    )
    capacity_df = leaves.withColumn(
        "capacity", when(is_included, col("tokens") * mixture.max_epochs).otherwise(0)
    )

    def aggregate_level(level: int) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("tokens", "capacity"))
        nodes_df = capacity_df.groupBy(F.slice(path, 1, level).alias("leaf")).agg(*sums)
        return nodes_df.filter(col("capacity") > 0)

    default_budget = floor(col("tokens") * mixture.share)
    budgets_df = aggregate_level(0).withColumn(
        "budget", coalesce(lit(mixture.tokens), default_budget)
    )
    for level in range(1, depth + 1):
        parents_df = budgets_df.select(
            path.alias("parent"), col("budget").alias("pool")
        )
        children_df = aggregate_level(level).withColumns(
            {
                "parent": F.slice(path, 1, level - 1),
                "weight": mixture.weight(path, level),
            }
        )
        budgets_df = _water_fill_budgets(children_df.join(parents_df, "parent"))
    return budgets_df.select("leaf", "tokens", "budget")


def _water_fill_budgets(children_df: DataFrame) -> DataFrame:
    """Allocate by water-filling: cap saturated children and split the remainder by weight."""
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("pool")
    window = Window.partitionBy("parent").orderBy(capacity / weight, "leaf")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = parent_budget - (F.sum(capacity).over(running_window) - capacity)
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    is_saturated = col("dry")
    running_budget = col("reached")
    shared_budget = parent_budget - F.sum(
        when(is_saturated, capacity).otherwise(0)
    ).over(full_window)
    active_weight = F.sum(when(~is_saturated, weight))
    # Round the running total rather than each allocation so no tokens are lost to rounding.
    allocation = running_budget - coalesce(lag(running_budget).over(window), lit(0))
    return (
        children_df.withColumn(
            "dry", capacity * remaining_weight <= remaining_budget * weight
        )
        .withColumn(
            "reached",
            F.round(
                shared_budget
                * (active_weight.over(running_window) / active_weight.over(full_window))
            ),
        )
        .withColumn(
            "budget",
            when(is_saturated, capacity).otherwise(
                least(allocation.cast("long"), capacity)
            ),
        )
    )


def _sampling_position(epoch_col: str, seed: int) -> Column:
    row_hash = xxhash64("identity", lit(seed), col(epoch_col).cast("long"))
    return shiftrightunsigned(row_hash, 64 - _POSITION_BITS)


def _find_cutoff_positions(
    sizes_df: DataFrame, epochs_df: DataFrame, seed: int
) -> DataFrame:
    """Find the position at which each leaf's partial epoch reaches ``wanted`` tokens.

    Uses radix selection to avoid sorting a whole leaf. Tokens are summed into buckets by position
    prefix. Only the bucket where the running total reaches the target is refined with a longer
    prefix, until it is small enough to sort in a single task.
    """
    buckets_df = epochs_df.withColumn("cell", lit(0))
    shift = _POSITION_BITS
    next_shift = shift - _BITS_PER_STEP
    position = _sampling_position("epochs", seed)
    window = Window.partitionBy("leaf").orderBy("cell")
    while shift:
        joined_df = lookup_join(
            sizes_df,
            buckets_df.select("leaf", "epochs", "wanted", "cell"),
            "leaf",
            "inner",
        )
        totals_df = (
            joined_df.filter(shiftright(position, shift) == col("cell"))
            .groupBy(
                "leaf",
                "epochs",
                "wanted",
                shiftright(position, next_shift).alias("cell"),
            )
            .agg(F.sum("tokens").alias("tokens"), count("*").alias("rows"))
        )
        preceding_tokens = F.sum("tokens").over(window) - col("tokens")
        totals_df = totals_df.withColumn("wanted", col("wanted") - preceding_tokens)
        buckets_df = materialize(
            totals_df.filter(col("wanted").between(1, col("tokens")))
        )
        oversized = (
            next_shift
            and buckets_df.filter(
                col("rows") > GROUP_ROWS.get(sizes_df.sparkSession)
            ).head()
        )
        shift = next_shift
        next_shift = max(next_shift - _BITS_PER_STEP, 0) if oversized else 0
    return buckets_df.select("leaf", col("cell").alias("last_position"))
