"""Test the skew-safe primitives against standard window functions and brute-force results."""

import statistics
from datetime import timedelta
from random import Random

import pytest

from rackwatch.functions.sql import columns
from rackwatch.scaling.components import connected_components
from rackwatch.scaling.intervals import (
    group_overlapping_intervals,
    join_ranges,
    min_over_ranges,
    aggregate_lookback,
)
from rackwatch.scaling.quantiles import compute_medians, value_counts
from rackwatch.scaling.skew import (
    MAX_BROADCAST_BYTES,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
)
from rackwatch.scaling.timeline import (
    Timeline,
    lead_scan,
    highest,
    forward_fill,
    lag_scan,
    total,
    backward_fill,
)
from rackwatch.session import default_settings
from tests.builders import at, frame
from tests.compare import assert_same_rows


def skewed_rows(count=400):
    """Generate rows where about half share one key and about a third have a null value."""
    rng = Random(3)
    return [
        (
            rng.choice("aaaaabcdef"),
            position,
            rng.choice([None, rng.randrange(-9, 9), rng.randrange(99)]),
        )
        for position in rng.sample(range(count), count)
    ]


@pytest.fixture
def skewed(spark):
    return frame(spark, skewed_rows(), "key string, position bigint, value bigint")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scans_match_window_functions(skewed, as_if_huge, keys):
    timeline = Timeline.of(skewed, keys, ["position"]).scan(
        so_far=total("value"),
        to_come=total("value", from_end=True),
        record=highest("value", own_row=False),
        last_rare=forward_fill("if(value > 95, value, NULL)"),
        next_rare=backward_fill("if(value > 95, value, NULL)"),
        before=lag_scan("position"),
        after=lead_scan("position"),
    )
    window = f"PARTITION BY {keys[0] if keys else 'true'} ORDER BY position"
    following_window = f"{window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    expected_columns = columns(
        so_far=f"sum(value) OVER ({window})",
        to_come=f"sum(value) OVER ({following_window})",
        record=f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        last_rare=f"last(if(value > 95, value, NULL), true) OVER ({window})",
        next_rare=f"first(if(value > 95, value, NULL), true) OVER ({following_window})",
        before=f"lag(position) OVER ({window})",
        after=f"lead(position) OVER ({window})",
    )
    assert_same_rows(timeline.rows(), skewed.withColumns(expected_columns))


def test_key_with_one_third_of_rows_is_split_by_default(spark):
    df = spark.range(1_200_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id AS position"
    )
    assert df.filter(find_hot_keys(df, ["key"]).condition).select(
        "key"
    ).distinct().collect() == [(0,)]

    timeline = Timeline.of(df, ["key"], ["position"])
    ranked = timeline.within_slices(
        lambda slice_df, window: slice_df.selectExpr(
            "*", f"row_number() OVER ({window}) AS place"
        )
    )
    assert ranked.rows().selectExpr("max(place) < 150000", "count(*)").first() == (
        True,
        1_200_000,
    )


def test_rows_with_identical_timestamps_are_split_by_id(spark):
    df = spark.range(1_200_000).selectExpr(
        "'SRV001' AS key", "timestamp_micros(1794958200123456) AS time", "id"
    )
    timeline = Timeline.of(df, ["key"], ["time", "id"]).scan(step=total("1"))
    ranked = timeline.within_slices(
        lambda slice_df, window: slice_df.selectExpr(
            "*", f"row_number() OVER ({window}) AS place"
        )
    )
    assert ranked.rows().selectExpr(
        "max(place) < 150000", "bool_and(step = id + 1)"
    ).first() == (True, True)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        find_hot_keys(spark.range(1_200_000).selectExpr("id % 1000 AS key"), ["key"])
        is None
    )


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    with default_settings(spark, {MAX_BROADCAST_BYTES: "10000"}):
        assert fits_broadcast(
            spark.range(10).selectExpr("id", "repeat('x', 100) AS text")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_above_broadcast_limit_matches_regular_join(
    spark, skewed, as_if_huge, how
):
    lookup_df = frame(spark, [("a", 1), ("c", 2), ("z", 3)], "key string, found int")
    df = skewed.replace("b", None)
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("long_key", "broadcasts"), [("light", True), ("heavy", False)]
)
def test_hot_key_lookup_row_is_broadcast_only_within_size_limit(
    spark, as_if_huge, capsys, long_key, broadcasts
):
    df = spark.range(400).selectExpr(
        "if(id < 390, 'heavy', 'light') AS key", "map('number', id) AS details"
    )
    lookup_rows = [
        (key, "x" * (2000 if key == long_key else 1)) for key in ("heavy", "light")
    ]
    spark.conf.set(MAX_BROADCAST_BYTES, "1000")
    joined_df = join_lookup(
        df, frame(spark, lookup_rows, "key string, note string"), ["key"]
    )

    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == broadcasts
    assert sorted(joined_df.groupBy("key", "note").count().collect()) == [
        (*lookup_rows[0], 390),
        (*lookup_rows[1], 10),
    ]


def test_medians_are_exact(skewed, at_any_scale):
    groups = {
        key: [value for k, _, value in skewed_rows() if k == key and value is not None]
        for key in "abcdef"
    }
    expected = {key: statistics.median(values) for key, values in groups.items()}
    counts_df = value_counts(skewed, ["key"], "value")
    assert (
        dict(compute_medians(counts_df, ["key"], "value", "median").collect())
        == expected
    )


def test_lookback_window_includes_start_and_excludes_end(spark, at_any_scale):
    points = [
        (key, at(position // 4), value or 0) for key, position, value in skewed_rows()
    ]
    probes = [(key, at(seconds)) for key in "abz" for seconds in range(-2, 112)]
    lookback = timedelta(seconds=7)
    actual_df = aggregate_lookback(
        frame(spark, probes, "key string, event_time timestamp"),
        frame(spark, points, "key string, event_time timestamp, value bigint"),
        ["key"],
        lookback,
        sums={"total": "value"},
        peaks={"peak": "value"},
    )

    def compute_expected(key, probe_time):
        values = [
            value
            for k, event_time, value in points
            if k == key and probe_time - lookback <= event_time < probe_time
        ]
        return {
            "key": key,
            "event_time": probe_time,
            "total": sum(values) if values else None,
            "peak": max(values, default=None),
        }

    assert_same_rows(actual_df, [compute_expected(*probe) for probe in probes])


def test_touching_and_nested_intervals_are_grouped(spark, at_any_scale):
    intervals = [
        (1, 0, 10),
        (2, 1, 2),
        (3, 5, 5),
        (4, 10, 12),
        (5, 13, 13),
        (6, 13, 14),
        (7, 15, 16),
    ]
    df = frame(
        spark,
        [("a", *interval) for interval in intervals],
        "key string, id int, started_at int, ended_at int",
    )
    grouped_df = group_overlapping_intervals(df, ["key"], "id").rows().orderBy("id")
    assert [row.chain_id for row in grouped_df.collect()] == [1, 1, 1, 1, 5, 5, 7]


def test_range_join_matches_points_within_bounds(spark):
    numbers = [-(2**63), *range(0, 30_000, 3), 2**63 - 1]
    ranges = [("all", None, None), ("up", 29_990, None), ("down", None, 3)]
    ranges += [("none", 9, 6), ("one", 6, 6), ("gap", 7, 8)]
    points_df = frame(spark, [(number,) for number in numbers], "number bigint")
    joined_df = join_ranges(
        points_df,
        "number",
        frame(spark, ranges, "name string, low bigint, high bigint"),
        "low",
        "high",
    )
    assert sorted(joined_df.select("number", "name").collect()) == sorted(
        (number, name)
        for number in numbers
        for name, low, high in ranges
        if (low is None or low <= number) and (high is None or number <= high)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(1001, 1100)]
    edges_df = frame(
        spark,
        [*chain, *star, (2001, 2000), (2000, 2001), (3000, 3000)],
        "a bigint, b bigint",
    )
    components_df = (
        connected_components(edges_df).groupBy("leader").agg({"node": "collect_list"})
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [list(range(151)), list(range(1000, 1100)), [2000, 2001]]


def test_min_over_ranges_handles_many_unbounded_ranges(spark, at_any_scale):
    rng = Random(0)
    numbers = [*rng.sample(range(-300, 300), 80), -(2**63), 2**63 - 1]
    ranges = [
        (rng.choice([None, n]), n + rng.randint(-3, 9), n + rng.randrange(99))
        for n in range(-400, 200)
    ]
    ranges += [(200 + n, None, 999 - n) for n in range(400)]
    expected = {
        number: min(values)
        for number in numbers
        if (
            values := [
                value
                for low, high, value in ranges
                if (low is None or low <= number) and (high is None or number <= high)
            ]
        )
    }
    points_df = frame(spark, [(number,) for number in numbers], "number long")
    actual_df = min_over_ranges(
        points_df,
        "number",
        frame(spark, ranges, "a long, b long, value long"),
        "a",
        "b",
        "value",
    )
    assert dict(actual_df.collect()) == expected
