"""Point-in-interval range joins.

Time buckets are part of the join key. That spreads a hot device over many tasks, and each row is
compared only with nearby spans instead of all spans of its key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from cellarscope.functions.clock import DAY, time_bucket, sequence_or_null, add_micros
from cellarscope.functions.columns import ColumnOrName, column
from cellarscope.operators.sizing import (
    max_broadcast_copies,
    fits_bloom_filter,
    with_join_hint,
    bloom_hash,
    apply_bloom_filter,
)

# Joins to long spans are salted by day, with days assigned round-robin to at most this many buckets.
MAX_SALT_BUCKETS = 32

Span = tuple[ColumnOrName, ColumnOrName]

# A span whose start or end is unbounded if it is None, or null in a row.
Period = tuple[ColumnOrName | None, ColumnOrName | None]
UNBOUNDED_PERIOD = (None, None)


def _join_buckets(
    points: DataFrame, spans: DataFrame, on: Mapping[str, str], range_condition: Column
) -> DataFrame:
    join_keys = {"_point_bucket": "_span_bucket", **on}
    key_conditions = [col(left) == col(right) for left, right in join_keys.items()]
    return points.join(spans, [*key_conditions, range_condition]).drop(
        "_point_bucket", "_span_bucket"
    )


def _explode_to_buckets(windows: DataFrame, span: Span, width: int) -> DataFrame:
    first, last = (time_bucket(bound, width) for bound in span)
    return windows.withColumn("_span_bucket", explode(sequence_or_null(first, last)))


def window_join(
    points: DataFrame,
    time: str,
    windows: DataFrame,
    span: Span,
    on: Mapping[str, str],
    width: int,
) -> DataFrame:
    """Join each point to the windows that contain its timestamp, both bounds inclusive.

    ``on`` maps point columns to the window columns that must equal them; the two sides must not
    share column names. Each window is replicated to every bucket of ``width`` that it overlaps, so
    windows should be a few buckets long at most.
    """
    return _join_buckets(
        points.withColumn("_point_bucket", time_bucket(time, width)),
        # Spark's size estimate ignores the exploded rows, so prevent it from broadcasting them.
        _explode_to_buckets(windows, span, width).hint("merge"),
        on,
        col(time).between(*map(column, span)),
    )


def prefilter_by_windows(
    points: DataFrame,
    time: str,
    windows: DataFrame,
    span: Span,
    on: Mapping[str, str],
    width: int,
) -> DataFrame:
    """Keep the points ``window_join`` would match, plus false positives, without shuffling them."""
    include_keys = fits_bloom_filter(windows)
    point_keys, window_keys = (on.keys(), on.values()) if include_keys else ((), ())
    bucket_hashes = _explode_to_buckets(windows, span, width).select(
        bloom_hash("_span_bucket", *window_keys)
    )
    return apply_bloom_filter(
        points, bloom_hash(time_bucket(time, width), *point_keys), bucket_hashes
    )


def band_join(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    on: Mapping[str, str],
    tolerance: int,
) -> DataFrame:
    """Join rows whose timestamps are at most ``tolerance`` microseconds apart."""
    band = (add_micros(right_time, -tolerance), add_micros(right_time, tolerance))
    return window_join(left, left_time, right, band, on, width=max(6 * tolerance, 1))


def period_join(
    points: DataFrame,
    time: str,
    periods: DataFrame,
    span: Period,
    on: Mapping[str, str],
) -> DataFrame:
    """Like ``window_join``, for periods of any length.

    Each period is replicated to at most ``MAX_SALT_BUCKETS`` salt buckets. Fewer buckets are used
    where that lets the periods be broadcast, because the points then need no shuffle at all.
    """
    num_buckets = (
        min(max_broadcast_copies(periods), MAX_SALT_BUCKETS) or MAX_SALT_BUCKETS
    )
    start, end = (
        lit(None).cast("timestamp") if bound is None else column(bound)
        for bound in span
    )
    first_day = coalesce(
        time_bucket(start, DAY), time_bucket(end, DAY) - num_buckets, lit(0)
    )
    days = explode(
        sequence_or_null(
            first_day, least(time_bucket(end, DAY), first_day + num_buckets - 1)
        )
    )
    replicated = periods.withColumn("_span_bucket", days)
    point_time = col(time)
    return _join_buckets(
        points.withColumn("_point_bucket", pmod(time_bucket(time, DAY), num_buckets)),
        with_join_hint(
            replicated.withColumn("_span_bucket", pmod("_span_bucket", num_buckets)),
            num_buckets,
        ),
        on,
        point_time.between(coalesce(start, point_time), coalesce(end, point_time)),
    )


def time_range(df: DataFrame, time: str, margin: int = 0) -> tuple[Column, Column]:
    """Return the min and max timestamp, widened by ``margin``, as literals; null if empty.

    Filters on literals are pushed down to the scan, so only the relevant history is read.
    """
    min_micros, max_micros = df.agg(
        F.min(unix_micros(time)), F.max(unix_micros(time))
    ).first()
    return (
        timestamp_micros(lit(min_micros).cast("long") - margin),
        timestamp_micros(lit(max_micros).cast("long") + margin),
    )
