"""Interval and range operations that use sorting instead of pairwise comparison."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, explode_rows, to_aliased_columns
from rackwatch.functions.times import shift_timestamp, slot_start
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.scaling.timeline import Timeline, highest, forward_fill, total

# Wide ranges are exploded in blocks of this many points to spread the work across tasks.
_BLOCK_SIZE = 4096


def group_overlapping_intervals(
    intervals_df: DataFrame, keys: Sequence[str], id_column: str
) -> Timeline:
    """Group each key's intervals that overlap directly or transitively.

    Intervals run from `started_at` to `ended_at`, inclusive. Adds `covered_until`, the latest end of
    any preceding interval, and `chain_id`, the `id_column` value of the first interval in the group.
    """
    timeline = Timeline.of(intervals_df, keys, ["started_at", id_column])
    return timeline.scan(covered_until=highest("ended_at", own_row=False)).scan(
        chain_id=forward_fill(f"if(started_at <= covered_until, NULL, {id_column})")
    )


def aggregate_lookback(
    probes_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    sums: Mapping[str, str],
    peaks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute sums and maxima over a lookback window for each probe. Probe rows must be distinct.

    The window covers points with matching keys in [`event_time` - `lookback`, `event_time`). Time is
    split into blocks of length `lookback`, so every window is the tail of one block plus the head
    of the next (van Herk, 1992). One scan in each direction covers all probes, however much their
    windows overlap. Empty windows produce nulls.
    """
    value_exprs = {**sums, **(peaks or {})}
    agg_functions = {name: "sum" if name in sums else "max" for name in value_exprs}
    bounds = [
        {"at": "event_time", "is_head": "true"},
        {"at": shift_timestamp("event_time", -lookback), "is_head": "false"},
    ]
    bounds_df = probes_df.select(
        *keys,
        *to_aliased_columns(probe="struct(*)", is_point="false", tie_break="hash(*)"),
        explode_rows(bounds),
    )
    values_df = points_df.select(
        *keys,
        *to_aliased_columns(
            at="event_time", is_point="true", tie_break="hash(*)", **value_exprs
        ),
    )
    combined_df = bounds_df.unionByName(
        values_df, allowMissingColumns=True
    ).withColumns(columns(block=slot_start("at", lookback)))

    def preaggregate_points(df: DataFrame, window_spec: str) -> DataFrame:
        """Aggregate points between adjacent window bounds into one row, since they fall in the same windows."""
        segment_expr = (
            f"count_if(NOT is_point) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        )
        segments = df.withColumns(columns(tie_break=segment_expr)).groupBy(
            df.drop("at", *value_exprs).columns
        )
        return segments.agg(
            *to_aliased_columns(
                at="min(at)",
                **{name: f"{agg_functions[name]}({name})" for name in value_exprs},
            )
        )

    scans, result_exprs = {}, {}
    for name in value_exprs:
        build_scan = total if name in sums else highest
        scans |= {
            f"{name}_head": build_scan(name),
            f"{name}_tail": build_scan(name, from_end=True),
        }
        result_exprs[name] = (
            f"{agg_functions[name]}(if(is_head, {name}_head, {name}_tail))"
        )
    timeline = Timeline.of(
        combined_df, [*keys, "block"], ["at", "is_point", "tie_break"]
    )
    partial_aggs_df = (
        timeline.within_slices(preaggregate_points)
        .scan(**scans)
        .rows()
        .filter("NOT is_point")
    )
    return (
        partial_aggs_df.groupBy("probe")
        .agg(*to_aliased_columns(**result_exprs))
        .select("probe.*", *result_exprs)
    )


def join_ranges(
    points_df: DataFrame,
    point_column: str,
    ranges_df: DataFrame,
    lower_bound: str,
    upper_bound: str,
) -> DataFrame:
    """Join points to the ranges that contain their `point_column` value. Both inputs must have distinct rows.

    Bounds are inclusive, and null means unbounded. A single sort of points and bounds maps each range
    to the ranks of the points it contains. This gives an equi-join whose cost is proportional to its
    output, however wide the ranges or sparse the points.
    """
    bounds = [
        {"at": f"coalesce({lower_bound}, {-(2**63)}L)", "kind": "0"},
        {"at": f"coalesce({upper_bound}, {2**63 - 1}L)", "kind": "2"},
    ]
    combined_df = points_df.select(
        *to_aliased_columns(point="struct(*)", at=point_column, kind="1")
    ).unionByName(
        ranges_df.select(*to_aliased_columns(holder="struct(*)"), explode_rows(bounds)),
        allowMissingColumns=True,
    )
    ranked_df = (
        Timeline.of(combined_df, [], ["at", "kind", "point", "holder"])
        .scan(rank=total("int(kind = 1)"))
        .rows()
    )
    range_ranks_df = (
        ranked_df.filter("kind != 1")
        .groupBy("holder")
        .agg(
            *to_aliased_columns(
                lowest="max(if(kind = 0, rank + 1, NULL))",
                highest="max(if(kind = 2, rank, NULL))",
            )
        )
        .filter("lowest <= highest")
        .selectExpr(
            "holder",
            "highest",
            f"explode(sequence(lowest, highest, {_BLOCK_SIZE})) AS block",
        )
        .repartition("holder", "block")
        .selectExpr(
            "holder",
            f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, highest))) AS rank",
        )
    )
    return (
        ranked_df.filter("kind = 1")
        .select("point", "rank")
        .join(range_ranks_df, "rank")
        .select("point.*", "holder.*")
    )


def min_over_ranges(
    points_df: DataFrame,
    point_column: str,
    ranges_df: DataFrame,
    lower_bound: str,
    upper_bound: str,
    value: str,
) -> DataFrame:
    """Return each distinct point with the minimum `value` of the ranges containing it, dropping unmatched points.

    Bounds work as in `join_ranges`, but points are never joined directly to ranges. Each range is covered by its
    outermost full blocks of size 1, 2, 4, ..., the minimum is computed per block, and each point looks up its blocks.
    """
    min_point, max_point = points_df.selectExpr(
        f"coalesce(min({point_column}), 0)", f"coalesce(max({point_column}), 0)"
    ).first()
    levels_expr = f"explode(sequence(0, {min((max_point - min_point).bit_length(), 63)})) AS level"
    clamped_df = ranges_df.selectExpr(
        value,
        f"greatest({lower_bound}, {min_point}L) AS low",
        f"least({upper_bound}, {max_point}L) AS high",
        levels_expr,
    )
    offset_mask = "~shiftleft(-1L, level)"
    block_bounds_df = clamped_df.withColumns(
        columns(
            lowest=f"shiftright(low, level) + int((low & {offset_mask}) != 0)",
            highest=f"shiftright(high, level) - int((~high & {offset_mask}) != 0)",
        )
    ).filter("lowest <= highest")
    blocks_df = block_bounds_df.selectExpr(
        value, "level", "explode(array(lowest, highest)) AS block"
    )
    min_agg = to_aliased_columns(**{value: f"min({value})"})
    point_blocks_df = points_df.selectExpr("*", levels_expr).withColumns(
        columns(block=f"shiftright({point_column}, level)")
    )
    matched_df = join_lookup(
        point_blocks_df,
        materialize_if_large(blocks_df.groupBy("level", "block").agg(*min_agg)),
        ["level", "block"],
    )
    return matched_df.groupBy(*points_df.columns).agg(*min_agg)
