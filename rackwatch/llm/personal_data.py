"""Finding and redacting personal data: by four patterns, and by a conditional random field over word shapes.

The field tags every line of every text. It adds what patterns miss: names after a title, street addresses,
dates of birth, identity numbers, and phone or card numbers in other spellings or with a mistyped digit.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.arrays import SLICE_BYTES, TextBuffer, Words
from rackwatch.llm.columns import TEXT_EXPR, make_text_udf
from rackwatch.llm.crf import CONTEXT_OFFSETS, PackedSequences, Crf
from rackwatch.llm.spans import (
    SPANS_SCHEMA,
    PatternRule,
    Span,
    redact_spans,
    find_pattern_spans,
    spans_to_arrow,
    merge_model_spans,
)
from rackwatch.llm.word_shapes import (
    ANY_WORD,
    EDGE_PUNCTUATION,
    features_of,
    encode_word_forms,
)

# Bytes of text per batch. All lines in a batch are decoded together.
_BATCH_BYTES = 2 * SLICE_BYTES


def _extract_digits(match: "regex.Match") -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ipv4_address(match: "regex.Match") -> bool:
    return all(float(octet) <= 255 for octet in match[0].split("."))


def _is_card_number(match: "regex.Match") -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The lookbehinds do not affect which text matches. They prevent rescanning a long run from each of its characters.
PII_RULES = (
    PatternRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PatternRule(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]+\.[0-9]", _is_ipv4_address
    ),
    PatternRule(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]([ -]?[0-9]){13}", _is_card_number
    ),
    PatternRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with its feature vocabulary. Label `n` maps to `kinds[n]`, where None means non-PII."""

    crf: Crf
    kinds: list[str | None]
    features: dict[str, int]

    def spans(self, column: pa.Array) -> dict[int, list[Span]]:
        """Return PII spans by row: runs of same-label words, split at commas and line ends, with edge punctuation trimmed."""
        words = TextBuffer.of(column).words()
        forms, form_indices = encode_word_forms(words.column())
        line_starts = words.line_starts()
        feature_matrix, row_by_form = _build_feature_matrix(forms, self.features)
        labels = self.crf.decode(
            PackedSequences.of(row_by_form[form_indices], np.flatnonzero(line_starts)),
            feature_matrix,
        )
        after_comma = np.roll(words.texts.data[words.ends - 1] == ord(","), 1)
        boundaries = np.flatnonzero(
            np.append(line_starts | after_comma | (labels != np.roll(labels, 1)), True)
        )
        is_pii = labels[boundaries[:-1]] > 0
        first_words = boundaries[:-1][is_pii]
        last_words = boundaries[1:][is_pii] - 1
        rows = np.searchsorted(words.offsets, first_words, side="right") - 1
        starts = words.starts[first_words]
        offsets = words.texts.character_offsets(rows, starts)
        spans_by_row = defaultdict(list)
        for row, label, start, end, offset in zip(
            rows.tolist(),
            labels[first_words],
            starts,
            words.ends[last_words],
            offsets.tolist(),
        ):
            if bounds := _trim_punctuation(
                str(words.texts.data[start:end].data, "utf-8")
            ):
                spans_by_row[row].append(
                    Span(
                        self.kinds[label], offset + bounds[0], offset + bounds[1], True
                    )
                )
        return spans_by_row


def train_tagger(
    examples: DataFrame,
    max_examples: int = 10_000,
    max_length: int = 2000,
    non_pii_bias: float = 1.0,
) -> Tagger:
    """Train a tagger on rows of `text` and `spans`, each span a struct of `kind`, `start` and `end` in code points.

    Uses up to `max_examples` rows of at most `max_length` characters, sampled by hash. Null texts and incomplete
    spans are ignored, and a null span list is treated as empty. A tagger trained on no examples detects nothing.
    PII is far rarer in a corpus than in training data, so `non_pii_bias` is added to the log-odds of the non-PII label.
    """
    valid_examples = examples.select("text", "spans").filter(
        F.length("text") <= max_length
    )
    sample = (
        valid_examples.orderBy(F.xxhash64("text"), "text", "spans")
        .limit(max_examples)
        .toArrow()
    )
    spans = [
        [
            span
            for span in row_spans or ()
            if span and None not in (span["kind"], span["start"], span["end"])
        ]
        for row_spans in sample["spans"].to_pylist()
    ]
    kinds = [None, *sorted({span["kind"] for row_spans in spans for span in row_spans})]
    words = TextBuffer.of(sample["text"].combine_chunks()).words()
    forms, form_indices = encode_word_forms(words.column())
    features = {
        name: index
        for index, name in enumerate(sorted({ANY_WORD}.union(*map(features_of, forms))))
    }
    feature_matrix, row_by_form = _build_feature_matrix(forms, features)
    sequences = PackedSequences.of(
        row_by_form[form_indices], np.flatnonzero(words.line_starts())
    )
    crf = Crf.fit(
        sequences, feature_matrix, _label_words(words, spans, kinds), len(kinds)
    )
    crf.weights[CONTEXT_OFFSETS.index(0), features[ANY_WORD], 0] += non_pii_bias
    return Tagger(crf, kinds, features)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `spans`, sorted by start offset: all `PII_RULES` matches plus any additional spans from the tagger.

    Null and empty texts have no spans. Each row is scanned independently in linear time, with no shuffle.
    """
    spans_udf = make_text_udf(
        lambda column: spans_to_arrow(_detect_spans(column, tagger)),
        SPANS_SCHEMA,
        _BATCH_BYTES,
    )
    return docs.withColumn("spans", spans_udf(F.expr(TEXT_EXPR)))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace `find_personal_data` matches in `text` with placeholders such as `[EMAIL]`. Nulls are preserved."""

    def redact(column: pa.Array) -> pa.Array:
        detections = enumerate(_detect_spans(column, tagger))
        return pa.array(
            [
                redact_spans(column[row].as_py(), spans) if spans else None
                for row, spans in detections
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        F.coalesce(
            make_text_udf(redact, "string", _BATCH_BYTES)(F.expr(TEXT_EXPR)), "text"
        ),
    )


def _detect_spans(column: pa.Array, tagger: Tagger) -> list[list[Span]]:
    model_spans = tagger.spans(column)
    return [
        merge_model_spans(spans, model_spans.get(row, ()))
        for row, spans in enumerate(find_pattern_spans(column, PII_RULES))
    ]


def _trim_punctuation(text: str) -> tuple[int, int] | None:
    """Return the bounds of `text` without edge punctuation, keeping a leading parenthesis that closes within them."""
    start = len(text) - len(text.lstrip(EDGE_PUNCTUATION))
    end = len(text.rstrip(EDGE_PUNCTUATION))
    if text[:start].endswith("(") and ")" in text[:end]:
        start -= 1
    return (start, end) if start < end else None


def _build_feature_matrix(
    forms: np.ndarray, features: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a multi-hot matrix with one row per distinct set of known features, and each form's row index."""
    row_by_feature_set: dict[frozenset[int], int] = {}
    feature_sets = (
        frozenset(features[name] for name in features_of(form) if name in features)
        for form in forms
    )
    row_by_form = np.array(
        [
            row_by_feature_set.setdefault(feature_set, len(row_by_feature_set))
            for feature_set in feature_sets
        ],
        np.int32,
    )
    matrix = np.zeros((len(row_by_feature_set), len(features)), np.float32)
    for row, feature_set in zip(matrix, row_by_feature_set):
        row[list(feature_set)] = 1
    return matrix, row_by_form


def _label_words(
    words: Words, spans: list[list[dict]], kinds: list[str | None]
) -> np.ndarray:
    """Label each word with the index in `kinds` of an overlapping span, or 0 if there is none."""
    row_indices = np.repeat(np.arange(len(spans)), words.counts)
    starts, ends = words.texts.character_offsets(
        row_indices, np.stack((words.starts, words.ends))
    )
    labels = np.zeros(len(row_indices), np.int64)
    for row, row_spans in enumerate(spans):
        row_slice = slice(words.offsets[row], words.offsets[row + 1])
        for span in row_spans:
            labels[row_slice][
                (starts[row_slice] < span["end"]) & (ends[row_slice] > span["start"])
            ] = kinds.index(span["kind"])
    return labels
