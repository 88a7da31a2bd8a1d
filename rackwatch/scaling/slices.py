"""Order-preserving salting: hot keys are range partitioned into numbered slices of consecutive rows.

Slice boundaries come from a sample, which only affects how balanced the slices are. Slice indexes
never decrease along the sort order, so results do not depend on the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rackwatch.functions.sql import comma_join, literal, struct_of
from rackwatch.scaling.skew import (
    HotKeys,
    find_hot_keys_in_sample,
    is_small,
    key_hash_expr,
    compute_salt_count,
    compute_sample_rate,
)
from rackwatch.storage import materialize

# With this many sampled rows per slice, slice sizes vary by about 10%.
_SAMPLES_PER_SLICE = 100
_TIMESTAMP_FORMAT_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
)


@dataclass(frozen=True)
class Slicing:
    """SQL expressions for whether a row's key is sliced (`is_cut`) and for its slice index (`number`)."""

    is_cut: str
    number: str


def take_sample(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Materialize a sample of a large DataFrame's key and order columns in one full scan."""
    return materialize(df.select(*keys, *order).sample(compute_sample_rate(df), seed=0))


def find_slicing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_df: DataFrame | None = None,
) -> Slicing | None:
    """Return the slicing for the hot keys of `df`, or None if it has none. With no keys, all rows are sliced.

    To avoid scanning `df`, pass a `sample_df` from `take_sample`, with any later filters on `df` applied to it too.
    """
    is_small_input = is_small(df)
    if is_small_input and keys:
        return None
    sample_rate = 1.0 if is_small_input else compute_sample_rate(df)
    if sample_df is None:
        sample_df = df.select(*keys, *order).sample(sample_rate, seed=0).persist()
    try:
        hot_keys = (
            find_hot_keys_in_sample(sample_df, keys, sample_rate)
            if keys
            else HotKeys("true", sample_df.count() / sample_rate)
        )
        if hot_keys is None:
            return None
        position_expr = struct_of(
            ({"_key": key_hash_expr(keys)} if keys else {})
            | {name: name for name in order}
        )
        positions_df = sample_df.filter(hot_keys.condition).selectExpr(
            f"{position_expr} AS position"
        )
        num_slices = compute_salt_count(df.sparkSession, hot_keys.rows)
        boundaries_expr = _slice_boundaries_expr(
            positions_df, hot_keys.rows * sample_rate, num_slices
        )
    finally:
        sample_df.unpersist()
    return Slicing(
        hot_keys.condition,
        f"if({hot_keys.condition}, {_slice_index_expr(position_expr, boundaries_expr, num_slices)}, 0)",
    )


def _slice_boundaries_expr(
    positions_df: DataFrame, sample_size: float, num_slices: int
) -> str:
    """Build a constant array expression with the start position of every slice after the first."""
    target_size = _SAMPLES_PER_SLICE * num_slices
    downsampled_df = positions_df.sample(
        target_size / max(sample_size, target_size), seed=1
    ).limit(2 * target_size)
    quantiles_expr = f"transform(sequence(1L, {num_slices - 1}), n -> get(sorted, int(n * size(sorted) div {num_slices})))"
    json_df = downsampled_df.selectExpr(
        "sort_array(collect_list(position)) AS sorted"
    ).selectExpr(f"to_json({quantiles_expr}, {_TIMESTAMP_FORMAT_OPTIONS})")
    array_type = f"array<{positions_df.schema['position'].dataType.simpleString()}>"
    return f"from_json({literal(json_df.first()[0])}, {literal(array_type)}, {_TIMESTAMP_FORMAT_OPTIONS})"


def _slice_index_expr(position_expr: str, boundaries_expr: str, num_slices: int) -> str:
    """Build a binary search expression that counts the boundaries at or before the position."""
    steps = comma_join(
        str(2**power) for power in reversed(range((num_slices - 1).bit_length()))
    )
    search_expr = f"aggregate(array({steps}), 0, (n, step) -> if(get({boundaries_expr}, n + step - 1) <= own, n + step, n))"
    return f"transform(array({position_expr}), own -> {search_expr})[0]"
