"""Weighted MinHash signatures of word shingles using DartMinHash (Christiani, 2020).

Each shingle has a (weight, rank) plane divided into unit cells. Hashes determine the number and positions of
the random points ("darts") in each cell, so all texts share the same darts. A dart hits a text if its weight is
below the shingle's weight in that text. Each dart maps to one signature coordinate, which keeps the minimum
rank among its hits. The probability that two texts agree in a coordinate equals their weighted Jaccard
similarity, and a signature of k coordinates costs about k log k darts plus one per shingle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rackwatch.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    hash_ngrams,
    mix64,
    expand_counts,
)

_NO_DART = 2**64 - 1
# Poisson(1) lookup table for the number of darts in a cell, indexed by the top 16 bits of the cell's hash.
_DARTS_IN_SQUARE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class Shingles:
    """Weighted shingles of `count` texts, one entry per distinct (text, shingle) pair. `owner` is the text index."""

    count: int
    owner: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        shingle_size: int,
        weight_fn: Callable[[np.ndarray], np.ndarray],
    ) -> Self:
        """Build lowercase word shingles. A text under `shingle_size` words, even an empty one, yields one shingle."""
        words = TextBuffer.of(pc.utf8_lower(texts)).words()
        hashes = words.hashes()
        ngram_hashes = hash_ngrams(hashes, shingle_size)
        shingles_by_text = []
        for start, end in pairwise(words.offsets.tolist()):
            pad_width = shingle_size - (end - start)
            if pad_width > 0:
                text_shingles = hash_ngrams(
                    np.pad(hashes[start:end], (0, pad_width)), shingle_size
                )
            else:
                text_shingles = ngram_hashes[start : end - shingle_size + 1]
            shingles_by_text.append(np.unique(text_shingles, return_counts=True))
        unique_hashes, counts = zip(*shingles_by_text)
        text_idx = np.repeat(np.arange(len(texts)), list(map(len, unique_hashes)))
        return cls(
            len(texts),
            text_idx,
            np.concatenate(unique_hashes),
            weight_fn(np.concatenate(counts).astype(float)),
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.count)


def compute_signatures(shingles: Shingles, n_hashes: int) -> np.ndarray:
    """Return the minimum dart rank, in fixed point, for each text and each of `n_hashes` coordinates.

    Cells are sampled row by row along the rank axis until every coordinate of the text has a dart.
    """
    shingle_idx, column = expand_counts(np.ceil(shingles.weights).astype(np.int64))
    text_idx = shingles.owner[shingle_idx]
    coverage = shingles.weights[shingle_idx] - column
    seeds = mix64(shingles.hashes[shingle_idx] + column.view(np.uint64) * GOLDEN_GAMMA)
    total_weights = shingles.sum_by_text(shingles.weights)
    has_fractional_weights = (coverage < 1).any()
    min_ranks = np.full((shingles.count, n_hashes), _NO_DART, np.uint64)
    rows_sampled = np.zeros(shingles.count, np.int64)
    target_darts = n_hashes * (math.log(n_hashes) + 1)
    while (is_incomplete := (min_ranks == _NO_DART).any(axis=1)).any():
        row_counts = (
            np.ceil(target_darts / total_weights).astype(np.int64) * is_incomplete
        )
        column_idx, row = expand_counts(row_counts[text_idx])
        row = (row + rows_sampled[text_idx][column_idx]).view(np.uint64)
        cell_hashes = mix64(seeds[column_idx] + row * GOLDEN_GAMMA)
        cell_idx, dart_idx = expand_counts(
            _DARTS_IN_SQUARE[(cell_hashes >> 48).view(np.int64)]
        )
        darts = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64) * GOLDEN_GAMMA)
        column_idx = column_idx[cell_idx]
        ranks = row[cell_idx] << 40 | darts >> 24
        if has_fractional_weights:
            ranks[mix64(darts) / 2.0**64 > coverage[column_idx]] = _NO_DART
        coordinate = ((darts & 0xFFFFFF) * n_hashes >> 24).view(np.int64)
        np.minimum.at(
            min_ranks.ravel(), (text_idx * n_hashes)[column_idx] + coordinate, ranks
        )
        rows_sampled = rows_sampled + row_counts
        target_darts = 2 * n_hashes
    return min_ranks


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per text and band. Texts share a key if they agree in all of the band's coordinates."""
    salted = signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(salted).reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )


def find_spanning_edges(
    shingles: Shingles, cluster_ids: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return a spanning forest over `cluster_ids` connecting texts with weighted Jaccard similarity >= `threshold`.

    The graph traversal compares each text only with unvisited texts.
    The first element of each edge is the smallest cluster id in its connected component.
    """
    threshold -= 1e-12
    totals = shingles.sum_by_text(shingles.weights)
    _, shingle_ids, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    unvisited = shingles.sum_by_text(shingles.weights * is_shared) >= threshold * totals
    offsets = np.searchsorted(shingles.owner, np.arange(shingles.count + 1))
    candidate_idx = np.flatnonzero(is_shared)
    query_weights = np.zeros(len(doc_freq))
    edges = []
    while unvisited.any():
        root = cluster_ids[unvisited].min()
        matched_ids, frontier = [root], []
        while len(matched_ids) or (frontier and len(candidate_idx)):
            if len(matched_ids):
                discovered = unvisited & np.isin(cluster_ids, matched_ids)
                frontier += np.flatnonzero(discovered).tolist()
                unvisited &= ~discovered
                candidate_idx = candidate_idx[unvisited[shingles.owner[candidate_idx]]]
            text_idx = frontier.pop()
            query_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            query_weights[shingle_ids[query_slice]] = shingles.weights[query_slice]
            min_weights = np.minimum(
                query_weights[shingle_ids[candidate_idx]],
                shingles.weights[candidate_idx],
            )
            query_weights[shingle_ids[query_slice]] = 0
            overlap = np.bincount(
                shingles.owner[candidate_idx], min_weights, shingles.count
            )
            matched_ids = np.unique(
                cluster_ids[
                    unvisited
                    & (overlap >= threshold * (totals + totals[text_idx] - overlap))
                ]
            )
            edges += [(root, cluster_id) for cluster_id in matched_ids]
    return edges
