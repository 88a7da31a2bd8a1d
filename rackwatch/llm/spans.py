"""Utilities for matching, formatting and redacting spans of sensitive text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learnt: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learnt": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Span:
    """A code point range `[start, end)`. `learnt` is true if it was detected by a model rather than a pattern."""

    kind: str
    start: int
    end: int
    learnt: bool


@dataclass(frozen=True)
class PatternRule:
    """A regex rule that reports the leftmost non-overlapping matches of `pattern` that satisfy `accepts`.

    `hint` is a cheap prefilter pattern that lets most texts skip the full search. It must match every text that
    contains an accepted match.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[["regex.Match"], bool] = bool


def iter_matching_texts(column: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over the row index and text of each row that contains a match for `pattern`."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(column, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(row_indices.tolist(), column.take(row_indices).to_pylist())


def find_pattern_spans(
    column: pa.Array, rules: Sequence[PatternRule]
) -> list[list[Span]]:
    """Return the matching spans for each text, in rule order."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(column))]
    for rule in rules:
        pattern = regex.compile(rule.pattern, regex.ASCII)
        for row_idx, text in iter_matching_texts(column, rule.hint):
            matches = filter(rule.accepts, pattern.finditer(text))
            spans_by_row[row_idx] += (
                Span(rule.kind, *match.span(), False) for match in matches
            )
    return spans_by_row


def merge_model_spans(
    pattern_spans: list[Span], model_spans: Iterable[Span]
) -> list[Span]:
    """Combine spans by start offset (pattern spans first on ties), dropping model spans contained in an earlier one."""
    spans, max_end = [], 0
    for span in sorted([*pattern_spans, *model_spans], key=lambda span: span.start):
        if not span.learnt or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def spans_to_arrow(spans_by_row: Iterable[list[Span]]) -> pa.Array:
    return pa.array(
        [[vars(span) for span in spans] for spans in spans_by_row], _SPANS_ARROW_TYPE
    )


def redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with `[KIND]`, merging overlaps. `spans` must be sorted by start offset."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
