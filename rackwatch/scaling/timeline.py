"""Skew-aware window functions: running aggregates, forward/backward fill and lag/lead.

A standard window function sends all rows of a key to one task. A `Timeline` avoids this for
hot keys by splitting them into slices of consecutive rows. Each slice is windowed independently
and then combined with the carry-over from preceding slices, which gives exactly the same result
as the standard window function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.sql import columns, comma_join, to_aliased_columns, struct_of
from rackwatch.scaling.skew import fits_broadcast, is_small
from rackwatch.scaling.slices import find_slicing
from rackwatch.storage import materialize

_SLICE_COLUMN = "_slice"
_IS_LATER_COLUMN = "_is_later"


@dataclass(frozen=True)
class Scan:
    """A window computation over a key's ordered rows. Create one with the factory functions below."""

    kind: str
    value: str
    from_end: bool = False
    own_row: bool = True

    def over(self, partition_columns: Sequence[str], order: Sequence[str]) -> str:
        """Return the scan as a SQL window expression."""
        if self.kind == "neighbour":
            return f"{'lead' if self.from_end else 'lag'}({self.value}) OVER ({_build_window_spec(partition_columns, order)})"
        window_spec = _build_window_spec(
            partition_columns,
            [f"{name} DESC" for name in order] if self.from_end else order,
        )
        agg_expr = (
            f"last({self.value}, true)"
            if self.kind == "nearest"
            else f"{self.kind}({self.value})"
        )
        frame_end = "CURRENT ROW" if self.own_row else "1 PRECEDING"
        return f"{agg_expr} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def summary(self, order: Sequence[str]) -> str:
        """Return the aggregate expression for the value a slice carries over to the next."""
        if self.kind in ("sum", "max"):
            return f"{self.kind}({self.value})"
        agg_function = "min" if self.from_end else "max"
        if self.value == order[0]:
            # A plain min/max needs no struct, which avoids a sort.
            return f"{agg_function}({self.value})"
        position_expr = (
            f"if(({self.value}) IS NOT NULL, struct({comma_join(order)}), NULL)"
        )
        return f"{agg_function}_by({self.value}, {position_expr})"

    def across_slices(self, summary_column: str) -> "Scan":
        """Return the scan that accumulates slice summaries, excluding the current slice."""
        return Scan(
            "nearest" if self.kind == "neighbour" else self.kind,
            summary_column,
            self.from_end,
            own_row=False,
        )

    def joined(self, local_expr: str, carry_expr: str) -> str:
        """Return an expression that combines the slice-local result with the carry-over from other slices."""
        if self.kind == "sum":
            return f"coalesce({local_expr} + {carry_expr}, {local_expr}, {carry_expr})"
        return f"{'greatest' if self.kind == 'max' else 'coalesce'}({local_expr}, {carry_expr})"


def total(value: str, from_end: bool = False) -> Scan:
    """Return a scan for the running sum, including the current row."""
    return Scan("sum", value, from_end)


def highest(value: str, from_end: bool = False, own_row: bool = True) -> Scan:
    """Return a scan for the running maximum, including the current row if `own_row` is set."""
    return Scan("max", value, from_end, own_row)


def forward_fill(value: str) -> Scan:
    """Return a scan for the last non-null value at or before the current row."""
    return Scan("nearest", value)


def backward_fill(value: str) -> Scan:
    """Return a scan for the first non-null value at or after the current row."""
    return Scan("nearest", value, from_end=True)


def lag_scan(value: str) -> Scan:
    """Return a scan for the previous row's `value`, which must be non-null. A key's first row gets null."""
    return Scan("neighbour", value)


def lead_scan(value: str) -> Scan:
    """Return a scan for the next row's `value`, which must be non-null. A key's last row gets null."""
    return Scan("neighbour", value, from_end=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by the `order` columns, which must uniquely identify a row per key.

    `is_cut` is the SQL condition that matches sliced keys, if there are any. `cut_rows` is a materialized
    copy of the matching rows, set by `for_many_scans`.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: str | None = None
    cut_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_df: DataFrame | None = None,
    ) -> "Timeline":
        """Create a timeline from `df`. With no keys, all rows form one group, which is always sliced.

        A large DataFrame is read more than once and must be deterministic. Use `materialize_if_large`
        if it might not be, or if it is expensive to compute. A `sample_df` from `take_sample` saves one pass.
        """
        slicing = find_slicing(df, keys, order, sample_df)
        if slicing is None:
            return cls(df, tuple(keys), tuple(order))
        return cls(
            df.withColumn(_SLICE_COLUMN, F.expr(slicing.number)),
            tuple(keys),
            tuple(order),
            slicing.is_cut,
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COLUMN)

    def for_many_scans(self) -> "Timeline":
        """Materialize the hot keys' rows so that each scan can summarize them without rereading the input."""
        return (
            self
            if self.is_cut is None
            else replace(self, cut_rows=materialize(self.frame.filter(self.is_cut)))
        )

    def scan(self, **scans: Scan) -> "Timeline":
        """Add or replace one column per scan. All scans in a call share a single pass."""
        local_timeline = self.with_columns(
            **{
                name: scan.over(self._groups, self.order)
                for name, scan in scans.items()
            }
        )
        if self.is_cut is None:
            return local_timeline
        # One row per slice: at most four per shuffle task, plus one per hot key. Only wide keys prevent a broadcast.
        carry_df = self._carried_into_slices(scans)
        carry_df = (
            F.broadcast(carry_df)
            if is_small(carry_df) or fits_broadcast(carry_df)
            else carry_df
        )
        join_condition = F.expr(f"struct({comma_join(self._groups)}) = _group")
        merged_columns = columns(
            **{
                name: scan.joined(name, f"_carried.{name}")
                for name, scan in scans.items()
            }
        )
        return local_timeline.apply(
            lambda df: df.join(carry_df, join_condition, "left")
            .withColumns(merged_columns)
            .drop("_group", "_carried")
        )

    def with_columns(self, **expressions: str) -> "Timeline":
        return self.apply(lambda df: df.withColumns(columns(**expressions)))

    def select(self, *names: str, **expressions: str) -> "Timeline":
        """Select the given columns, always retaining the key and order columns."""
        return self.apply(
            lambda df: df.select(
                *self._groups, *self.order, *names, *to_aliased_columns(**expressions)
            )
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a filter, projection or explode. `transform` must preserve any columns it does not reference."""
        sliced_df = None if self.cut_rows is None else transform(self.cut_rows)
        return replace(self, frame=transform(self.frame), cut_rows=sliced_df)

    def within_slices(
        self, transform: Callable[[DataFrame, str], DataFrame]
    ) -> "Timeline":
        """Like `apply`, but also pass `transform` a per-slice window spec, which may cover only part of a key."""
        return self.apply(
            lambda df: transform(df, _build_window_spec(self._groups, self.order))
        )

    def refine(self, keys: Sequence[str] = (), order: Sequence[str] = ()) -> "Timeline":
        """Add keys or tie-breakers after exploding each row into a fixed number of rows."""
        return replace(self, keys=(*self.keys, *keys), order=(*self.order, *order))

    def reconsider(self) -> "Timeline":
        """Rerun hot key detection. Few keys remain hot after most rows have been filtered out."""
        return (
            self
            if self.is_cut is None
            else Timeline.of(materialize(self.rows()), self.keys, self.order)
        )

    def preceded_by(self, earlier_df: DataFrame) -> "Timeline":
        """Prepend a few rows per key, regardless of the values of their `order` columns."""
        later_df = self.rows().withColumn(_IS_LATER_COLUMN, F.lit(True))
        combined_df = later_df.unionByName(
            earlier_df.withColumn(_IS_LATER_COLUMN, F.lit(False)),
            allowMissingColumns=True,
        )
        return replace(
            self,
            frame=combined_df,
            order=(_IS_LATER_COLUMN, *self.order),
            cut_rows=None,
        ).reconsider()

    @property
    def _groups(self) -> tuple[str, ...]:
        return self.keys if self.is_cut is None else (*self.keys, _SLICE_COLUMN)

    def _carried_into_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry-over from the other slices of its key, for every scan."""
        summary_exprs = {name: scan.summary(self.order) for name, scan in scans.items()}
        sliced_df = (
            self.frame.filter(self.is_cut) if self.cut_rows is None else self.cut_rows
        )
        summaries_df = sliced_df.groupBy(*self._groups).agg(
            *to_aliased_columns(**summary_exprs)
        )
        carry_exprs = {
            name: scan.across_slices(name).over(self.keys, [_SLICE_COLUMN])
            for name, scan in scans.items()
        }
        return materialize(
            summaries_df.select(
                *to_aliased_columns(
                    _group=f"struct({comma_join(self._groups)})",
                    _carried=struct_of(carry_exprs),
                )
            )
        )


def _build_window_spec(partition_columns: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {comma_join(partition_columns)} " if partition_columns else ""
    )
    return f"{partition_clause}ORDER BY {comma_join(order)}"
