"""Tests for shard assignment, shard coverage and reporting completeness."""

import pytest

from rackwatch.operators.inventory import (
    assign_shards,
    compute_completeness,
    check_shard_coverage,
    summarize_topology,
)
from tests.builders import at, frame, make_reading
from tests.streams import column


def make_servers(spark, size):
    return frame(
        spark, [(f"SRV{i:03}", 3 * i, "RACK01", None) for i in range(size)], "servers"
    )


@pytest.mark.parametrize(
    ("size", "total_shards", "ranges"),
    [
        (20, 1, [(1, 20)]),
        (20, 3, [(1, 7), (8, 14), (15, 20)]),
        (20, 4, [(1, 5), (6, 10), (11, 15), (16, 20)]),
        (2, 7, [(1, 1), (2, 2)]),
    ],
)
def test_shards_are_contiguous_with_remainder_in_first_shards(
    spark, size, total_shards, ranges
):
    shards_df = assign_shards(make_servers(spark, size), total_shards).orderBy(
        "server_no"
    )
    assert shards_df.select(
        "server_index", "shard_index", "shard_start", "shard_end"
    ).collect() == [
        (index, shard, start, end)
        for shard, (start, end) in enumerate(ranges)
        for index in range(start, end + 1)
    ]


def test_assign_shards_filters_by_shard_index(spark):
    assert column(
        assign_shards(make_servers(spark, 5), 2, shard_index=1), "server_id"
    ) == ["SRV003", "SRV004"]


@pytest.mark.parametrize(
    ("total_shards", "shard_index"), [(0, None), (-1, None), (3, 3), (3, -1)]
)
def test_assign_shards_rejects_invalid_arguments(spark, total_shards, shard_index):
    with pytest.raises(ValueError, match="shard"):
        assign_shards(make_servers(spark, 5), total_shards, shard_index)


def test_assigned_shards_cover_each_server_exactly_once(spark):
    servers_df = make_servers(spark, 23)
    ranges_df = (
        assign_shards(servers_df, 4)
        .groupBy("shard_index", "shard_start", "shard_end")
        .count()
    )
    producers_df = ranges_df.selectExpr(
        "string(shard_index) AS producer_name",
        "3 * (shard_start - 1) AS server_start_index",
        "3 * (shard_end - 1) AS server_end_index",
    )
    assert (
        column(check_shard_coverage(servers_df, producers_df), "verdict") == ["ok"] * 23
    )


def test_completeness_includes_partial_last_slot_and_boundary_gaps(spark):
    readings_df = frame(
        spark, [make_reading(seconds) for seconds in (-1, 0, 1, 9.9, 10, 45)]
    )
    producers_df = frame(
        spark, [("slow", None, None, 30.0), ("fast", 3, 3, 10.0)], "producers"
    )
    assert sorted(
        compute_completeness(
            readings_df, make_servers(spark, 2), producers_df, at(0), at(45)
        ).collect()
    ) == [
        ("SRV000", 30.0, 2, 0, 0.0, 45.0),
        ("SRV001", 10.0, 5, 2, 0.4, 35.0),
    ]


def test_topology_includes_fleet_row_for_empty_input(spark):
    assert summarize_topology(frame(spark, [])).collect() == [("fleet", "", 0, 0, 0)]
