"""Secret detection using three regex rules and formats inferred from labelled examples.

Any long run of characters used in credentials is a candidate. It is classified as a secret if its likelihood
under some secret format's automaton is much higher than under every non-secret one.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.arrays import BoundedCache
from rackwatch.llm.columns import TEXT_EXPR, make_text_udf
from rackwatch.llm.format_automaton import FormatAutomaton
from rackwatch.llm.spans import (
    SPANS_SCHEMA,
    PatternRule,
    Span,
    find_pattern_spans,
    spans_to_arrow,
    iter_matching_texts,
    merge_model_spans,
)

_SECRET_NAME_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"
SECRET_RULES = (
    PatternRule(
        "assign",
        _SECRET_NAME_PATTERN + r"""["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        _SECRET_NAME_PATTERN,
        lambda match: len(match[2]) >= 6,
    ),
    PatternRule("access", "AKIA[A-Z0-9]+", "AKIA", lambda match: len(match[0]) >= 20),
    PatternRule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)

# Candidates have at least 16 characters. A trailing full stop is treated as punctuation and excluded.
_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}"
_CANDIDATE_HINT = "[A-Za-z0-9+/_.-]{16}"
# Per-character log probability for strings with no known format: uniform over the 95 printable characters.
_BACKGROUND_LOG_PROB = -math.log(95)


@dataclass(frozen=True)
class FormatModels:
    """Automata for secret formats (`secret`, keyed by kind) and non-secret formats (`harmless`)."""

    secret: dict[str, FormatAutomaton]
    harmless: list[FormatAutomaton]

    def judge(self, candidate: str) -> tuple[float, str | None]:
        """Return `(log_odds, kind)` for the most likely secret format, relative to the best non-secret model."""
        secret_scores = (
            (automaton.log_likelihood(candidate), kind)
            for kind, automaton in self.secret.items()
        )
        best_score, kind = max(secret_scores, default=(-math.inf, None))
        if best_score == -math.inf:
            return best_score, None
        non_secret_scores = [
            _BACKGROUND_LOG_PROB * len(candidate),
            *(automaton.log_likelihood(candidate) for automaton in self.harmless),
        ]
        return best_score - max(non_secret_scores), kind


def infer_formats(
    examples: DataFrame, max_examples: int = 20_000, max_length: int = 1000
) -> FormatModels:
    """Infer one automaton per `kind` from the `value` column. The `secret` column marks the secret kinds.

    Trains on up to `max_examples` distinct rows, sampled by hash, with values of at most `max_length` characters.
    A few hundred examples per kind are enough. Rows with a null field or an empty value are ignored.
    """
    valid_df = (
        examples.select("kind", "secret", "value")
        .dropna()
        .filter(F.length("value").between(1, max_length))
    )
    values_by_label = defaultdict(list)
    for kind, is_secret, value in (
        valid_df.distinct()
        .orderBy(F.xxhash64("value"), "value", "kind")
        .take(max_examples)
    ):
        values_by_label[kind, is_secret].append(value)
    automata = {
        label: FormatAutomaton.infer(values)
        for label, values in sorted(values_by_label.items())
    }
    return FormatModels(
        secret={
            kind: automaton
            for (kind, is_secret), automaton in automata.items()
            if is_secret
        },
        harmless=[
            automaton for (_, is_secret), automaton in automata.items() if not is_secret
        ],
    )


def find_secrets(
    docs: DataFrame, formats: FormatModels, min_log_odds: float = 8.0
) -> DataFrame:
    """Add `spans`, sorted by start offset: all `SECRET_RULES` matches plus candidates that fit a secret format.

    Assignment spans include the key name. Candidates contained in another span are omitted. Null and empty
    texts have no spans. Each row is scanned independently in linear time, with no shuffle.
    """
    score_cache = BoundedCache(formats.judge)

    def iter_model_spans(text: str) -> Iterator[Span]:
        for match in re.finditer(_CANDIDATE_PATTERN, text):
            log_odds, kind = score_cache[match[0]]
            if log_odds >= min_log_odds:
                yield Span(kind, *match.span(), True)

    def scan_batch(column: pa.Array) -> pa.Array:
        model_spans = {
            row_idx: list(iter_model_spans(text))
            for row_idx, text in iter_matching_texts(column, _CANDIDATE_HINT)
        }
        pattern_spans = find_pattern_spans(column, SECRET_RULES)
        return spans_to_arrow(
            merge_model_spans(spans, model_spans.get(row_idx, ()))
            for row_idx, spans in enumerate(pattern_spans)
        )

    return docs.withColumn(
        "spans", make_text_udf(scan_batch, SPANS_SCHEMA)(F.expr(TEXT_EXPR))
    )
