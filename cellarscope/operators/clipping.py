"""Sigma clipping: each key's mean and standard deviation after iterative outlier removal.

A key that fits in one task is clipped there, after a single shuffle. A larger key stays
distributed: its retained values always lie between two bounds, so each pass is one aggregation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, stddev_samp, when

from cellarscope.operators.keyed import union_all
from cellarscope.operators.sizing import lookup_join, split_by_group_size
from cellarscope.session import register_module_by_value
from cellarscope.sources.files import materialize

register_module_by_value(__name__)

_STATS_SCHEMA = (
    "points long, kept_points long, mean double, deviation double, passes int"
)


@dataclass(frozen=True)
class ClippingRule:
    """Clipping settings: each pass drops values over ``deviations * stddev + slack`` from the mean."""

    deviations: float
    slack: float
    most_passes: int


def clipped_statistics(
    df: DataFrame, key: str, value: str, rule: ClippingRule
) -> DataFrame:
    """Compute the sigma-clipped ``mean`` and ``deviation`` for each key.

    ``points`` and ``kept_points`` count the values before and after clipping; ``passes`` counts
    the passes that removed at least one. Null keys and values are ignored.
    """
    small_groups, large_groups = split_by_group_size(
        df.select(key, col(value).alias("_value")).dropna(), key
    )
    clipped = _clip_in_tasks(small_groups, key, rule)
    if large_groups is None:
        return clipped
    return clipped.unionByName(
        _clip_by_aggregates(large_groups, key, rule).select(*clipped.columns)
    )


def _clip_in_tasks(df: DataFrame, key: str, rule: ClippingRule) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        inliers, passes = group["_value"].to_numpy(), 0
        while passes < rule.most_passes and len(inliers) > 1:
            is_inlier = (
                np.abs(inliers - inliers.mean())
                <= rule.deviations * inliers.std(ddof=1) + rule.slack
            )
            if is_inlier.all():
                break
            inliers, passes = inliers[is_inlier], passes + 1
        stats = {
            "points": [len(group)],
            "kept_points": [len(inliers)],
            "mean": [inliers.mean()],
            "deviation": pa.array(
                [inliers.std(ddof=1) if len(inliers) > 1 else None], pa.float64()
            ),
            "passes": pa.array([passes], pa.int32()),
        }
        return pa.table({key: group[key][:1], **stats})

    key_type = df.schema[key].dataType.simpleString()
    return df.groupBy(key).applyInArrow(
        clip_group, f"`{key}` {key_type}, {_STATS_SCHEMA}"
    )


def _clip_by_aggregates(df: DataFrame, key: str, rule: ClippingRule) -> DataFrame:
    df = materialize(df)
    value = col("_value")
    mean = col("mean")
    threshold = rule.deviations * col("deviation") + rule.slack
    has_converged = threshold.isNull() | (
        greatest(mean - col("low"), col("high") - mean) <= threshold
    )

    converged_stats = []
    pending_rows = df
    inlier_value = value
    for passes in range(rule.most_passes + 1):
        stats = materialize(
            pending_rows.groupBy(key).agg(
                count("*").alias("points"),
                count(inlier_value).alias("kept_points"),
                avg(inlier_value).alias("mean"),
                stddev_samp(inlier_value).alias("deviation"),
                lit(passes).alias("passes"),
                F.min(inlier_value).alias("low"),
                F.max(inlier_value).alias("high"),
            )
        )
        if passes == rule.most_passes or stats.filter(~has_converged).isEmpty():
            break
        converged_stats.append(stats.filter(has_converged))
        pending_rows = lookup_join(df, stats.filter(~has_converged), key, "inner")
        was_inlier = value.between(col("low"), col("high"))
        inlier_value = when(was_inlier & (F.abs(value - mean) <= threshold), value)
    return union_all([*converged_stats, stats])
