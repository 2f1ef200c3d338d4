"""Exact medians without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, least, lit

from cellarscope.operators.ordered import RunningSum, with_running_aggregates
from cellarscope.operators.sizing import lookup_join

_STEPS_PER_SLICE = 1_000_000
_MAX_STEP = 1e18


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, slice_width: float
) -> DataFrame:
    """Compute each key's ``median``, ignoring nulls and averaging the middle two for even counts.

    Equal values are counted first, and the counts are accumulated in slices of ``slice_width``.
    """
    value_counts = (
        df.dropna(subset=[value]).groupBy(*keys, value).agg(count("*").alias("_equal"))
    )
    scaled_value = col(value) / slice_width * _STEPS_PER_SLICE
    position = floor(least(greatest(scaled_value, lit(-_MAX_STEP)), lit(_MAX_STEP)))
    ranked = with_running_aggregates(
        value_counts,
        keys,
        position,
        {"_below": RunningSum("_equal")},
        [value],
        _STEPS_PER_SLICE,
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_equal").alias("_all"))
    count_below = col("_below")
    return (
        lookup_join(ranked, group_sizes, keys, "inner")
        .filter(col("_all").between(2 * count_below, 2 * (count_below + col("_equal"))))
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )
