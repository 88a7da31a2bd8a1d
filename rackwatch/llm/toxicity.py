"""Toxicity scoring with multiple-instance learning: identify toxic sentences from document-level labels.

Each sentence gets a logistic score from its words and their prefixes. A document is toxic if any of its
sentences is, so its score is their noisy-or, 1 - ∏(1 - p). Training maximises the likelihood of
the document labels under this model, so no sentence-level labels are needed.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.llm.arrays import TextBuffer, Words, to_list_array, mix64, slice_by_size
from rackwatch.llm.columns import TEXT_EXPR, make_text_udf, with_struct_fields
from rackwatch.llm.descent import minimise_adam
from rackwatch.storage import materialize

# Log-odds of a sentence with no known features. A document of 10,000 such sentences scores only 0.06.
_BIAS = -12.0
# A word's features are the full word and its prefixes of these byte lengths, which approximate stemming.
_PREFIX_LENGTHS = (5, 6, 8)
# Number of hash buckets used to count each feature's document frequency before training.
_NUM_COUNT_BUCKETS = 1 << 22
_PUNCTUATION = string.punctuation + "«»“”‘’¿¡…"
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted feature hashes (`features`) and their `weights`."""

    features: np.ndarray
    weights: np.ndarray

    def word_weights(self, vocabulary: pa.Array) -> np.ndarray:
        hashes = _hash_features(vocabulary)
        index = np.searchsorted(self.features, hashes)
        is_known = np.append(self.features, np.uint64(0))[index] == hashes
        return (np.append(self.weights, 0)[index] * is_known).sum(axis=1)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add each document's `score` and its `offending` sentences as `start`, `end` (code points) and `score`.

    Sentences end at line feeds and after words that end in `.`, `!` or `?`. Null and empty texts have no
    sentences and score 0. Each row's score depends only on its own text, so no shuffle is needed.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        words = TextBuffer.of(column).words()
        sentences = Sentences.of(words)
        weights = model.word_weights(sentences.vocabulary)[sentences.words]
        logits = np.add.reduceat(weights, sentences.offsets[:-1]) + _BIAS
        sentence_scores = _sigmoid(logits)
        flagged_idx = np.flatnonzero(sentence_scores >= sentence_threshold)
        doc_idx = sentences.text[flagged_idx]
        spans = (
            words.starts[sentences.offsets[flagged_idx]],
            words.ends[sentences.offsets[flagged_idx + 1] - 1],
        )
        fields = [
            *words.texts.character_offsets(doc_idx, np.stack(spans)),
            sentence_scores[flagged_idx],
        ]
        span_structs = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        offending = to_list_array(
            np.searchsorted(doc_idx, np.arange(len(column) + 1)), span_structs
        )
        doc_scores = -np.expm1(-_compute_hazards(sentences.text, logits, len(column)))
        return pa.StructArray.from_arrays(
            [pa.array(doc_scores), offending], ["score", "offending"]
        )

    return with_struct_fields(
        docs, make_text_udf(score_batch, _RESULT_SCHEMA)(F.expr(TEXT_EXPR))
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 32 << 20,
    l1_penalty: float = 0.02,
) -> ToxicityModel:
    """Train a model on the texts in `docs` and the binary `toxic` column of `labels`, joined on `doc_id`.

    Training uses a hash-based sample of at most `max_documents` whole documents and `max_bytes` of text.
    Each class gets up to half the documents and is reweighted to its true proportion. `l1_penalty` is scaled by
    the square root of the sample size. Null labels, null ids and texts without words contribute no features.
    Conflicting labels for an id resolve to 1. Without usable training data, all scores are close to 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        "doc_id", "int(toxic) > 0 AS toxic"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = valid_labels.selectExpr(
        "count_if(NOT toxic)", "count_if(toxic)"
    ).first()
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    non_toxic, toxic = (
        valid_labels.filter(condition).orderBy(*sort_keys).limit(max_documents // 2)
        for condition in ("NOT toxic", "toxic")
    )
    sample = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text").join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    sample = sample.filter(F.octet_length("text") <= max_bytes)
    sample = materialize(
        sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    cumulative_sizes = sample.select(
        "doc_id",
        F.sum(F.octet_length("text")).over(Window.orderBy(*sort_keys)).alias("bytes"),
    )
    train_table = (
        sample.join(
            F.broadcast(cumulative_sizes.filter(F.col("bytes") <= max_bytes)), "doc_id"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = train_table["toxic"].to_numpy().astype(np.int64)
    raw_weights = (
        np.array(class_counts) / np.maximum(np.bincount(is_toxic, minlength=2), 1)
    )[is_toxic]
    sample_weights = raw_weights * len(train_table) / max(raw_weights.sum(), 1)
    return fit_noisy_or(
        train_table["text"].combine_chunks(),
        is_toxic > 0,
        sample_weights,
        l1_penalty * len(train_table) ** 0.5,
    )


def fit_noisy_or(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
    steps: int = 150,
) -> ToxicityModel:
    """Fit a noisy-or model with non-negative weights, so benign words cannot offset toxic ones in a sentence."""
    features, feature_idx, sentence_idx, sentence_to_doc = _select_toxic_features(
        texts, labels
    )
    candidates, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    doc_idx = sentence_to_doc[candidates]
    baseline_hazards = _compute_hazards(
        np.delete(sentence_to_doc, candidates), _BIAS, len(texts)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(sentence_idx, weights[feature_idx], len(candidates)) + _BIAS
        )
        hazards = (
            baseline_hazards + _compute_hazards(doc_idx, logits, len(texts))
        ).clip(1e-12, 50)
        logit_gradients = (
            sample_weights * np.where(labels, -1 / np.expm1(hazards), 1)
        )[doc_idx] * _sigmoid(logits)
        return (
            np.bincount(feature_idx, logit_gradients[sentence_idx], len(features))
            + l1_penalty
        )

    weights = minimise_adam(
        compute_gradient, np.zeros(len(features)), steps, rate=0.25, floor=0
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _select_toxic_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select features that occur in multiple toxic documents, at no less than twice their non-toxic rate.

    Returns the feature hashes, each occurrence's feature and sentence index, and each sentence's document index.
    """
    batches, (non_toxic_counts, toxic_counts) = [], np.zeros(
        (2, _NUM_COUNT_BUCKETS), np.int32
    )
    for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
        sentences = Sentences.of(TextBuffer.of(texts[batch_slice]).words())
        hashes = _hash_features(sentences.vocabulary)
        doc_idx = batch_slice.start + sentences.text
        doc_word_pairs, _ = np.unique(
            np.repeat(doc_idx, np.diff(sentences.offsets)) << 32 | sentences.words,
            return_counts=True,
        )
        buckets = (hashes % _NUM_COUNT_BUCKETS).view(np.int64)[
            doc_word_pairs & 0xFFFFFFFF
        ]
        is_toxic = labels[doc_word_pairs >> 32]
        np.add.at(toxic_counts, buckets[is_toxic].ravel(), np.int32(1))
        np.add.at(non_toxic_counts, buckets[~is_toxic].ravel(), np.int32(1))
        batches.append((sentences.words, sentences.offsets, hashes, doc_idx))
    is_candidate = toxic_counts >= 2
    is_candidate[is_candidate] = (
        toxic_counts[is_candidate] * non_toxic_counts.sum()
        >= 2 * non_toxic_counts[is_candidate] * toxic_counts.sum()
    )

    occurrences, sentence_offset = [], 0
    for words, offsets, hashes, doc_idx in batches:
        word_pos, feature_type = np.nonzero(
            is_candidate[hashes % _NUM_COUNT_BUCKETS][words]
        )
        sentence_idx = (
            sentence_offset + np.searchsorted(offsets, word_pos, side="right") - 1
        )
        occurrences.append(
            (hashes[words[word_pos], feature_type], sentence_idx, doc_idx)
        )
        sentence_offset += len(doc_idx)
    occurrence_hashes, sentence_idx, sentence_to_doc = map(
        np.concatenate, zip(*occurrences)
    )
    return (
        *np.unique(occurrence_hashes, return_inverse=True),
        sentence_idx,
        sentence_to_doc,
    )


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences, with `words` holding indexes into `vocabulary`.

    Sentence `n` belongs to document `text[n]` and starts at position `offsets[n]` in `words`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Self:
        is_sentence_start = words.line_starts()
        is_sentence_start[1:] |= np.isin(
            words.texts.data[words.ends[:-1] - 1], _SENTENCE_ENDS
        )
        offsets = np.flatnonzero(np.append(is_sentence_start, True))
        encoded = words.column().dictionary_encode()
        doc_idx = np.searchsorted(words.offsets, offsets[:-1], side="right") - 1
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets, doc_idx)


def _compute_hazards(
    doc_idx: np.ndarray, logits: np.ndarray | float, num_docs: int
) -> np.ndarray:
    """Return, per document, the negative log-probability that all the given sentences are non-toxic."""
    return np.bincount(
        doc_idx, np.broadcast_to(np.logaddexp(0, logits), doc_idx.shape), num_docs
    ).astype(float)


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's features, ignoring case and surrounding punctuation."""
    normalized = TextBuffer.of(pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION)))
    starts = normalized.offsets[:-1]
    ends = normalized.offsets[1:]
    feature_ends = [
        ends,
        *(np.minimum(starts + length, ends) for length in _PREFIX_LENGTHS),
    ]
    return np.column_stack(
        [
            mix64(normalized.hashes(starts, end) + np.uint64(feature_type))
            for feature_type, end in enumerate(feature_ends)
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
