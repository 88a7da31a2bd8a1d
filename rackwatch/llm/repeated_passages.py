"""Cross-document passage deduplication using super-k-mer partitioning.

A window is a sequence of consecutive words, and its minimiser is the smallest hash of the shorter n-grams in it.
Identical windows share a minimiser, as do most adjacent ones. Consecutive windows with the same minimiser
form a super-k-mer, called a segment here. Each segment is shuffled as a single string to its minimiser's
bucket, where windows are sorted by their words to find duplicates.

Three optimisations reduce shuffle size and bucket skew:

- Segments whose minimiser occurs in only one document (the majority) are filtered out before text is shuffled.
- Among segments with the same 128-bit digest, only the earliest document's is shuffled; the rest are duplicates.
- Buckets that are still oversized are salted. Each window's earliest occurrences are then compared across
  sub-buckets by digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.sql import to_aliased_columns
from rackwatch.llm.arrays import (
    TextBuffer,
    Words,
    hash_ngrams,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    expand_counts,
)
from rackwatch.llm.columns import TEXT_EXPR, map_slices
from rackwatch.scaling.skew import join_lookup
from rackwatch.storage import materialize

# `text_key` is a hash that distinguishes different texts with the same `doc_id`.
_TEXT_KEY = ["doc_id", "text_key"]
# A segment's location: `first` is the index of its first word and `windows` is its window count.
_LOCATION_COLUMNS = (*_TEXT_KEY, "first", "windows")
_LOCATION_SCHEMA = "doc_id long, text_key long, first long, windows long"


@dataclass(frozen=True)
class WindowConfig:
    """Passage deduplication settings. Only `window_words` affects the result.

    Buckets with more than `bucket_stretches` segments are salted.
    """

    window_words: int = 50
    minimiser_words: int = 12
    bucket_stretches: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.minimiser_words <= self.window_words:
            raise ValueError(
                "a minimiser must have at least one word, and no more than a window"
            )


def remove_repeated_passages(
    docs: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ID.

    Returns `doc_id`, `n_words`, `n_removed` and `kept_text` (the remaining words joined by spaces) for each row.
    Windows are matched against the original input, and repeats within a single document are kept. Null texts
    have zero words, and texts shorter than a window keep all their words. Rows with the same ID are not
    deduplicated against each other, and rows with a null ID are excluded from matching.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "xxhash64(text) AS text_key",
        f"{TEXT_EXPR} AS text",
    )
    segments = materialize(_with_earliest_doc(_find_shared_segments(texts, config)))
    segment_texts = _fetch_segment_text(
        texts, _with_buckets(segments.filter("doc_id = earliest"), config), config
    )
    bucket_results = materialize(_find_repeats_in_buckets(segment_texts, config))
    repeats = (
        segments.filter("doc_id > earliest"),
        bucket_results.filter("digest IS NULL"),
        _with_earliest_doc(bucket_results.filter("digest IS NOT NULL")).filter(
            "doc_id > earliest"
        ),
    )
    return _remove_repeats(
        texts,
        reduce(DataFrame.union, (df.select(*_LOCATION_COLUMNS) for df in repeats)),
        config,
    )


def split_into_segments(
    words: Words, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start index in `words`, its window count and its minimiser."""
    window_size = config.window_words
    n_ngrams = config.window_words - config.minimiser_words + 1
    rolling_min = hash_ngrams(words.hashes(), config.minimiser_words).view(np.int64)
    width = 1
    while width < n_ngrams:
        step = min(width, n_ngrams - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    row_idx, positions = expand_counts(np.maximum(words.counts - window_size + 1, 0))
    starts = words.offsets[row_idx] + positions
    minimisers = rolling_min[starts]
    run_starts = np.flatnonzero(
        (positions == 0) | (minimisers != np.roll(minimisers, 1))
    )
    # Repetitive text can keep the same minimiser indefinitely, so split long runs into chunks.
    run_idx, chunk_idx = expand_counts(
        -(-np.diff(run_starts, append=len(starts)) // window_size)
    )
    first_windows = run_starts[run_idx] + chunk_idx * window_size
    return (
        starts[first_windows],
        np.diff(first_windows, append=len(starts)),
        minimisers[first_windows],
    )


def _find_shared_segments(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the location, `minimiser` and `digest` of segments whose minimiser occurs in multiple documents."""

    def extract_segments(rows: pa.RecordBatch) -> dict:
        words = TextBuffer.of(rows["text"]).words()
        starts, n_windows, minimisers = split_into_segments(words, config)
        row_idx = np.searchsorted(words.offsets, starts, side="right") - 1
        digests = _hash_word_runs(words, starts, n_windows + config.window_words - 1)
        return _build_location_columns(
            rows, row_idx, starts - words.offsets[row_idx], n_windows
        ) | {"minimiser": minimisers, "digest": digests}

    schema = f"{_LOCATION_SCHEMA}, minimiser long, digest binary"
    segments = materialize(
        map_slices(texts.filter("doc_id IS NOT NULL"), extract_segments, schema)
    )
    shared_minimisers = _find_shared_keys(segments, "minimiser").select("minimiser")
    return materialize(
        join_lookup(segments, shared_minimisers, ["minimiser"], "left_semi").distinct()
    )


def _with_earliest_doc(locations: DataFrame) -> DataFrame:
    """Add `earliest`, the smallest `doc_id` with the same `digest`."""
    joined_df = join_lookup(
        locations, _find_shared_keys(locations, "digest"), ["digest"], "left"
    )
    return joined_df.withColumn("earliest", F.coalesce("earliest", "doc_id"))


def _find_shared_keys(locations: DataFrame, key_col: str) -> DataFrame:
    """Return the `key_col` values found in multiple documents, each with its smallest `doc_id` as `earliest`."""
    id_ranges = locations.groupBy(key_col).agg(
        *to_aliased_columns(earliest="min(doc_id)", latest="max(doc_id)")
    )
    return materialize(id_ranges.filter("earliest < latest").drop("latest"))


def _with_buckets(segments: DataFrame, config: WindowConfig) -> DataFrame:
    """Assign each segment a `bucket` by minimiser, salting oversized buckets and flagging them as `crowded`."""
    salt_counts = segments.groupBy("minimiser").agg(
        *to_aliased_columns(parts=f"ceil(count(*) / {config.bucket_stretches})")
    )
    joined_df = join_lookup(
        segments, materialize(salt_counts.filter("parts > 1")), ["minimiser"], "left"
    )
    bucket_expr = "xxhash64(minimiser, pmod(xxhash64(doc_id, first), parts))"
    return joined_df.select(
        *_LOCATION_COLUMNS,
        *to_aliased_columns(bucket=bucket_expr, crowded="parts IS NOT NULL"),
    )


def _fetch_segment_text(
    texts: DataFrame, segments: DataFrame, config: WindowConfig
) -> DataFrame:
    """Fetch each segment's words from its source document as a single `text` string."""

    def extract_text(rows: pa.RecordBatch) -> dict:
        words = TextBuffer.of(rows["text"]).words()
        row_idx, entries = _flatten_lists(rows["wanted"])
        segment_batch = pa.RecordBatch.from_struct_array(entries)
        starts = segment_batch["first"].to_numpy()
        n_windows = segment_batch["windows"].to_numpy()
        segment_texts = _join_word_runs(
            words, words.offsets[row_idx] + starts, n_windows + config.window_words - 1
        )
        passthrough = {
            "bucket": segment_batch["bucket"],
            "crowded": segment_batch["crowded"],
        }
        return (
            _build_location_columns(rows, row_idx, starts, n_windows)
            | passthrough
            | {"text": pa.array(segment_texts, pa.string())}
        )

    segment_struct = F.struct("first", "windows", "bucket", "crowded")
    segments_by_text = materialize(
        segments.groupBy(_TEXT_KEY).agg(F.collect_list(segment_struct).alias("wanted"))
    )
    schema = f"{_LOCATION_SCHEMA}, bucket long, crowded boolean, text string"
    source_texts = join_lookup(
        texts, segments_by_text.select(_TEXT_KEY), _TEXT_KEY, "left_semi"
    ).dropDuplicates(_TEXT_KEY)
    return map_slices(
        source_texts.join(segments_by_text, _TEXT_KEY), extract_text, schema
    )


def _find_repeats_in_buckets(
    segment_texts: DataFrame, config: WindowConfig
) -> DataFrame:
    """Repartition segments by bucket and find runs of windows that also occur in an earlier document.

    Confirmed repeats have a null `digest`. The remaining windows of a salted bucket may still have duplicates
    in another sub-bucket, so they are emitted with their `digest` for a second pass.
    """

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bucket(batches):
            words = TextBuffer.of(rows["text"]).words()
            segment_idx, positions = expand_counts(rows["windows"].to_numpy())
            starts = words.offsets[segment_idx] + positions
            doc_positions = rows["first"].to_numpy()[segment_idx] + positions
            is_repeat = _flag_repeated_windows(
                words, starts, rows["doc_id"].to_numpy()[segment_idx], config
            )

            run_starts = np.flatnonzero(
                (positions == 0) | (is_repeat != np.roll(is_repeat, 1))
            )
            lengths = np.diff(run_starts, append=len(positions))[is_repeat[run_starts]]
            repeat_starts = run_starts[is_repeat[run_starts]]
            null_digests = {"digest": pa.nulls(len(repeat_starts), pa.binary())}
            yield pa.record_batch(
                _build_location_columns(
                    rows,
                    segment_idx[repeat_starts],
                    doc_positions[repeat_starts],
                    lengths,
                )
                | null_digests
            )

            unresolved = np.flatnonzero(
                ~is_repeat & rows["crowded"].to_numpy(zero_copy_only=False)[segment_idx]
            )
            if len(unresolved):
                digests = {
                    "digest": _hash_word_runs(
                        words, starts[unresolved], config.window_words
                    )
                }
                yield pa.record_batch(
                    _build_location_columns(
                        rows,
                        segment_idx[unresolved],
                        doc_positions[unresolved],
                        np.ones_like(unresolved),
                    )
                    | digests
                )

    partitioned_df = segment_texts.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(find_repeats, f"{_LOCATION_SCHEMA}, digest binary")


def _flag_repeated_windows(
    words: Words, starts: np.ndarray, doc_ids: np.ndarray, config: WindowConfig
) -> np.ndarray:
    """Sort windows by their words and return a mask of those that also occur in a document with a smaller ID."""
    codes = words.column().dictionary_encode().indices.to_numpy()
    windows = sliding_window_view(codes, config.window_words)[starts]
    _, group_ids = np.unique(
        windows.view(f"V{windows[0].nbytes}").ravel(), return_inverse=True
    )
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no bucket is split across batches. The input must be sorted by bucket."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows["bucket"].to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), starts, dtype=np.int64
        )
        *complete_slices, last_slice = slice_by_size(sizes)
        yield from (
            rows[starts[buckets.start] : starts[buckets.stop]]
            for buckets in complete_slices
        )
        pending = [rows[starts[last_slice.start] :]]
    yield from pending


def _remove_repeats(
    texts: DataFrame, repeats: DataFrame, config: WindowConfig
) -> DataFrame:
    def remove_words(rows: pa.RecordBatch) -> dict:
        words = TextBuffer.of(rows["text"]).words()
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        for name, shift, delta in (
            ("starts", 0, 1),
            ("stops", config.window_words - 1, -1),
        ):
            row_idx, positions = _flatten_lists(rows[name])
            np.add.at(
                coverage_deltas,
                words.offsets[row_idx] + positions.to_numpy() + shift,
                delta,
            )
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        offsets = lengths_to_offsets(keep_mask)[words.offsets]
        return {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "kept_text": pc.binary_join(
                to_list_array(offsets, words.column().filter(keep_mask)), " "
            ),
        }

    # Merge adjacent runs of windows.
    run_bounds = to_aliased_columns(
        starts="collect_list(first)", stops="collect_list(first + windows)"
    )
    merged_bounds = to_aliased_columns(
        starts="array_except(starts, stops)", stops="array_except(stops, starts)"
    )
    repeats_by_text = (
        repeats.groupBy(_TEXT_KEY).agg(*run_bounds).select(*_TEXT_KEY, *merged_bounds)
    )
    joined_df = join_lookup(texts, materialize(repeats_by_text), _TEXT_KEY, "left")
    return map_slices(
        joined_df,
        remove_words,
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def _build_location_columns(
    rows: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> dict:
    return dict(
        zip(
            _LOCATION_COLUMNS,
            (
                rows["doc_id"].take(row_idx),
                rows["text_key"].take(row_idx),
                starts,
                n_windows,
            ),
        )
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's parent row index and the flattened elements. Null lists are treated as empty."""
    row_idx, _ = expand_counts(pc.list_value_length(lists).fill_null(0).to_numpy())
    return row_idx, lists.flatten()


def _join_word_runs(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    """Return each run of words as bytes, joined by single spaces."""
    joined = (
        pc.binary_join(to_list_array(words.offsets[[0, -1]], words.column()), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    return [
        joined[start : end - 1]
        for start, end in zip(
            offsets[starts].tolist(), offsets[starts + lengths].tolist()
        )
    ]


def _hash_word_runs(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    return pa.array(
        [
            blake2b(run, digest_size=16).digest()
            for run in _join_word_runs(words, starts, lengths)
        ],
        pa.binary(),
    )
