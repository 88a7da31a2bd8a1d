"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatch.functions.sql import to_aliased_columns
from rackwatch.scaling.timeline import Timeline, total


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count each non-null value per group as `copies`. The functions below take this result as input."""
    return (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(*to_aliased_columns(copies="count(*)"))
    )


def get_values_at_ranks(
    counts_df: DataFrame, keys: Sequence[str], value: str, **ranks: str
) -> DataFrame:
    """Return each group's values at the given 1-based ranks in ascending order.

    Each rank is a SQL expression that can reference `n`, the number of values in the group.
    """
    timeline = Timeline.of(counts_df, keys, [value]).scan(
        up_to=total("copies"), from_here=total("copies", from_end=True)
    )
    agg_exprs = {
        name: f"min(if(up_to >= {rank}, {value}, NULL))" for name, rank in ranks.items()
    }
    return (
        timeline.with_columns(n="up_to + from_here - copies")
        .rows()
        .groupBy(*keys)
        .agg(*to_aliased_columns(**agg_exprs))
    )


def compute_medians(
    counts_df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values when the count is even."""
    middle_values_df = get_values_at_ranks(
        counts_df, keys, value, low="(n + 1) div 2", high="n div 2 + 1"
    )
    return middle_values_df.select(
        *keys, *to_aliased_columns(**{output_column: "(low + high) / 2"})
    )
