"""Compare the generic operators with brute-force results under each size-dependent plan."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from cellarscope.functions.clock import HOUR
from cellarscope.operators import asof, intervals, ordered, sizing
from cellarscope.operators.clipping import ClippingRule, clipped_statistics
from cellarscope.operators.keyed import GENERATED_ID_FLOOR, with_surrogate_ids
from cellarscope.operators.medians import exact_median
from cellarscope.operators.search import MAX_KEY_LENGTH, substring_join
from cellarscope.sources.files import materialize
from tests.comparing import assert_same_rows, collect_by_key, rows_of
from tests.tables import ago


def make_random_rows(seed: int, count: int, distinct_times: bool = False) -> list[dict]:
    """Generate ten days of rows, about half on one hot key, with nulls, ties and empty days."""
    rng = random.Random(seed)
    hours = [hour / 4 for hour in range(4 * 240) if not 60 < hour / 4 < 150]
    times = (
        rng.sample(hours, count) if distinct_times else rng.choices(hours[::4], k=count)
    )
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 4 + ["a", "a", "b", None]),
            "at": ago(hour),
            "value": rng.choice([1, 1, 1, 2, 7, None]),
        }
        for row_id, hour in enumerate(times)
    ]


EVENTS = make_random_rows(1, 550, distinct_times=True)
PROBES = [
    *make_random_rows(2, 120),
    {"id": 120, "key": "unheard", "at": ago(1), "value": 1},
]
TIED_ROWS = [row for row in make_random_rows(3, 900) if row["key"]]

PROBE_AGGREGATIONS = {
    "latest": ordered.Previous("id"),
    "upcoming": ordered.Following("id"),
    "seen": ordered.RunningSum("one"),
}


@pytest.fixture
def frame(spark):
    """Return a factory for file-backed DataFrames, so operators can estimate their size."""
    schema = "id long, key string, at timestamp, value long"
    return lambda rows: materialize(spark.createDataFrame(rows, schema))


def get_events_for_key(key: str | None) -> list[dict]:
    return sorted(
        (row for row in EVENTS if key and row["key"] == key), key=lambda row: row["at"]
    )


def with_events_around(probe: dict) -> dict:
    ids = [None, *(row["id"] for row in get_events_for_key(probe["key"])), None]
    seen_count = sum(
        row["at"] <= probe["at"] for row in get_events_for_key(probe["key"])
    )
    return probe | {
        "latest": ids[seen_count],
        "upcoming": ids[seen_count + 1],
        "seen": seen_count,
    }


def sort_rows(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["key"], row["at"], row["id"]))


def test_running_aggregates_match_brute_force_per_key(frame, each_plan):
    aggregations = {
        "previous": ordered.Previous("value"),
        "following": ordered.Following("value"),
        "highest": ordered.RunningMax("id"),
        "total": ordered.RunningSum("value"),
    }
    expected, rows = [], sort_rows(TIED_ROWS)
    for index, row in enumerate(rows):
        preceding_rows, following_rows = (
            [other for other in side if other["key"] == row["key"]]
            for side in (rows[:index], rows[index + 1 :])
        )
        preceding_values, following_values = (
            [other["value"] for other in side if other["value"]]
            for side in (preceding_rows, following_rows)
        )
        expected.append(
            row
            | {
                "previous": preceding_values[-1] if preceding_values else None,
                "following": following_values[0] if following_values else None,
                "highest": max((other["id"] for other in preceding_rows), default=None),
                "total": sum(preceding_values),
            }
        )
    assert_same_rows(
        rows_of(
            ordered.with_running_aggregates(
                frame(TIED_ROWS), ["key"], unix_micros("at"), aggregations, ["id"]
            )
        ),
        expected,
    )


@pytest.mark.parametrize("max_gap_hours", [None, 2])
def test_find_islands_merges_across_slices(frame, each_plan, max_gap_hours):
    rows = [
        row | {"value": 1 if row["key"] == "b" else row["value"] or 1}
        for row in sort_rows(TIED_ROWS)
    ]
    expected = []
    for row in rows:
        island = expected[-1] if expected else None
        same_group = island and (island["key"], island["value"]) == (
            row["key"],
            row["value"],
        )
        if same_group and row["at"] - island["to_at"] <= timedelta(
            hours=max_gap_hours or 1000
        ):
            island.update(to_at=row["at"], rows=island["rows"] + 1)
        else:
            expected.append(
                {
                    "key": row["key"],
                    "value": row["value"],
                    "from_at": row["at"],
                    "to_at": row["at"],
                    "rows": 1,
                    "id": row["id"],
                }
            )
    result_df = ordered.find_islands(
        frame(rows),
        ["key"],
        "at",
        "value",
        ["id"],
        max_gap_hours and max_gap_hours * HOUR,
    )
    assert_same_rows(rows_of(result_df), expected)


def test_hot_key_burst_is_split_into_slices_of_half_the_row_limit(spark, as_if_huge):
    skewed_df = spark.range(4000).select(
        lit("hot").alias("key"), col("id").alias(ordered.POSITION)
    )
    slice_sizes = ordered.sliced(skewed_df, ["key"]).groupBy(ordered.SLICE).count()
    assert slice_sizes.agg(F.max("count"), F.sum("count")).first() == (20, 4000)


@pytest.mark.parametrize("map_entries", [None, 3, sizing.MAP_ENTRIES])
def test_as_of_join_includes_exact_matches_and_keeps_all_probes(
    frame, each_plan, monkeypatch, map_entries
):
    monkeypatch.setattr(asof, "SPARSE_PROBES_RATIO", 0 if map_entries else math.inf)
    monkeypatch.setattr(sizing, "MAP_ENTRIES", map_entries)
    events = asof.Events(frame(EVENTS).withColumn("one", lit(1)), "key", "at")
    result_df = asof.as_of_join(
        frame(PROBES), "key", "at", events, **PROBE_AGGREGATIONS
    )
    assert_same_rows(rows_of(result_df), list(map(with_events_around, PROBES)))


@pytest.mark.parametrize("most_schedules", [1, 16])
def test_daily_as_of_join_returns_same_rows_under_both_plans(
    frame, each_plan, monkeypatch, most_schedules
):
    monkeypatch.setattr(asof, "MOST_SCHEDULES_PER_KEY", most_schedules)
    starts = [*PROBES[:15], PROBES[-1]]
    probes = [
        row | {"at": row["at"] + timedelta(days=day)}
        for row in starts
        for day in (0, 1, 5)
    ]
    result_df = asof.daily_as_of_join(
        frame(probes),
        "key",
        "at",
        asof.Events(frame(EVENTS).withColumn("one", lit(1)), "key", "at"),
        asof.Schedules(frame(starts), "id", "at"),
        **PROBE_AGGREGATIONS,
    )
    assert_same_rows(rows_of(result_df), list(map(with_events_around, probes)))


def test_nearest_join_breaks_ties_by_earlier_event(frame, each_plan):
    result_df = asof.nearest_join(
        frame(PROBES), "key", "at", asof.Events(frame(EVENTS), "key", "at"), ["id"]
    )
    assert {
        probe_id: row["nearest"]["id"]
        for probe_id, row in collect_by_key(result_df, "id").items()
    } == {
        probe["id"]: min(
            (abs(row["at"] - probe["at"]), row["at"], row["id"])
            for row in get_events_for_key(probe["key"])
        )[2]
        for probe in PROBES
        if get_events_for_key(probe["key"])
    }


def test_window_endpoints_uses_inclusive_bounds(frame, each_plan):
    window = (col("at") - timedelta(hours=3), "at")
    result_df = asof.window_endpoints(
        frame(PROBES),
        ["id"],
        "key",
        window,
        asof.Events(frame(EVENTS), "key", "at"),
        "value",
    )
    expected = []
    for probe in PROBES:
        window_events = [
            {"at": row["at"], "value": row["value"]}
            for row in get_events_for_key(probe["key"])
            if row["value"]
            and probe["at"] - timedelta(hours=3) <= row["at"] <= probe["at"]
        ]
        candidates = window_events or [None]
        expected.append(
            {
                "id": probe["id"],
                "earliest": candidates[0],
                "latest": candidates[-1],
                "points": len(window_events),
            }
        )
    assert_same_rows(rows_of(result_df), expected)


def test_band_join_returns_each_pair_within_tolerance_once(frame):
    right_df = frame(PROBES).toDF("other", "other_key", "other_at", "other_value")
    pairs = intervals.band_join(
        frame(EVENTS), "at", right_df, "other_at", {"key": "other_key"}, HOUR // 2
    )
    assert sorted(map(tuple, pairs.select("other", "id").collect())) == sorted(
        (probe["id"], row["id"])
        for probe in PROBES
        for row in get_events_for_key(probe["key"])
        if abs(row["at"] - probe["at"]) <= timedelta(minutes=30)
    )


def test_prefilter_by_windows_keeps_all_matches_and_drops_most_other_rows(
    frame, each_plan
):
    probes = PROBES[:12]
    duration = timedelta(minutes=150)
    windows = frame(probes).toDF("window", "of", "end", "other_value")
    bounds = (col("end") - duration, "end")
    filtered_df = intervals.prefilter_by_windows(
        frame(EVENTS), "at", windows, bounds, {"key": "of"}, HOUR
    )
    matching_ids = {
        row["id"]
        for probe in probes
        for row in get_events_for_key(probe["key"])
        if probe["at"] - duration <= row["at"] <= probe["at"]
    }
    assert matching_ids and matching_ids <= set(collect_by_key(filtered_df, "id"))
    assert filtered_df.count() < len(EVENTS) / 3


@pytest.mark.parametrize("most_passes", [1, 4])
def test_clipping_drops_outliers_permanently_for_any_group_size(
    spark, each_plan, most_passes
):
    rng = random.Random(5)
    rule = ClippingRule(2, 1e-6, most_passes)
    groups = {
        "heavy tails": [rng.gauss(0, 1) ** 3 for _ in range(300)],
        "one outlier": [0.1] * 99 + [50.0],
        "constant": [0.1] * 60,
        "few": [1.0] * 8 + [9.0],
        "single": [4.0],
    }
    expected = []
    for key, values in groups.items():
        inliers, passes = values, 0
        while passes < most_passes and len(inliers) > 1:
            mean, threshold = (
                statistics.mean(inliers),
                2 * statistics.stdev(inliers) + 1e-6,
            )
            remaining = [value for value in inliers if abs(value - mean) <= threshold]
            if remaining == inliers:
                break
            inliers, passes = remaining, passes + 1
        expected.append(
            {
                "key": key,
                "points": len(values),
                "kept_points": len(inliers),
                "mean": statistics.mean(inliers),
                "deviation": statistics.stdev(inliers) if len(inliers) > 1 else None,
                "passes": passes,
            }
        )
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values = spark.createDataFrame([*rows, (None, 1.0)], "key string, value double")
    assert_same_rows(
        rows_of(clipped_statistics(values, "key", "value", rule)), expected
    )


def test_period_join_handles_unbounded_long_and_reversed_periods(
    spark, frame, each_plan
):
    bounds = [
        None,
        ago(24 * 400),
        ago(24 * intervals.MAX_SALT_BUCKETS + 10),
        ago(200),
        ago(10),
        ago(-24 * 90),
    ]
    periods = [
        (f"{start}-{end}", "hot", start, end) for start in bounds for end in bounds
    ]
    periods_df = spark.createDataFrame(
        periods, "period string, of string, start timestamp, end timestamp"
    )
    pairs = intervals.period_join(
        frame(EVENTS), "at", periods_df, ("start", "end"), {"key": "of"}
    )
    assert sorted(map(tuple, pairs.select("period", "id").collect())) == sorted(
        (name, row["id"])
        for name, key, start, end in periods
        for row in get_events_for_key(key)
        if (start or row["at"]) <= row["at"] <= (end or row["at"])
    )


def test_exact_median(spark, each_plan):
    rng = random.Random(4)
    groups = {
        size: [rng.choice([rng.uniform(-9, 9), 2.0]) for _ in range(size)]
        for size in (1, 2, 5, 400, 401)
    }
    groups[3] = [-1e300, 1e300, 1e299]
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians = exact_median(
        spark.createDataFrame(rows, "size int, value double"),
        ["size"],
        "value",
        slice_width=5,
    )
    assert dict(medians.collect()) == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_substring_join_matches_full_search_terms(spark):
    prefix = "x" * MAX_KEY_LENGTH
    terms = [
        "",
        "a",
        "aa",
        "%",
        "🍺",
        "ab🍺",
        prefix,
        prefix + "1",
        prefix + "2",
        "absent",
    ]
    texts = ["", "aaa", "100%", "cab🍺", f"a{prefix}1", prefix * 40]
    result_df = substring_join(
        spark.createDataFrame([(term,) for term in terms], "needle string"),
        "needle",
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        "text",
        "id",
    )
    expected = [(term, text) for term in terms for text in texts if term in text]
    assert sorted(map(tuple, result_df.select("needle", "text").collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("stored", [0, 50, GENERATED_ID_FLOOR + 50])
def test_surrogate_ids_are_unique_unused_and_nearly_contiguous(spark, stored):
    existing_ids = spark.range(max(stored - 49, 1), stored + 1)
    result_df = with_surrogate_ids(
        spark.range(1000).toDF("name"), "id", existing_ids, ["name"]
    )
    ids = {row["id"] for row in result_df.collect()}
    id_floor = max(stored, GENERATED_ID_FLOOR)
    assert len(ids) == 1000
    assert id_floor < min(ids) <= max(ids) < id_floor + 1500
