"""Batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each token is represented by a word form id, and each form by a feature vector. A label's score depends on the
features of its token and the surrounding tokens, and on the previous label. Sequences are sorted by length and
packed in time-major order, so each time step is one array operation over all sequences that are still active.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from rackwatch.llm.arrays import lengths_to_offsets, expand_counts
from rackwatch.llm.descent import minimise_lbfgs

# Relative positions of the tokens whose features contribute to a label's score.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
# Sequences longer than _PIECE are split into chunks, each with an overlap margin far wider than any span.
_PIECE, _MARGIN = 1000, 40


@dataclass(frozen=True)
class PackedSequences:
    """Tokens in time-major order: time step `n` starts at `steps[n]`, with the longest sequence first.

    `tokens` holds each token's original index, and `is_margin` marks overlap duplicated from an adjacent chunk.
    `forms` has one row per offset in `CONTEXT_OFFSETS`, padded with -1 beyond the ends of the sequence.
    """

    steps: list[int]
    tokens: np.ndarray
    is_margin: np.ndarray
    forms: np.ndarray

    @classmethod
    def of(cls, forms: np.ndarray, seq_starts: np.ndarray) -> Self:
        """Pack the sequences that begin at the token indices `seq_starts`."""
        boundaries = np.append(seq_starts, len(forms))
        pad_width = max(map(abs, CONTEXT_OFFSETS))
        seq_idx, chunk_pos = expand_counts(-(-np.diff(boundaries) // _PIECE))
        core_starts = seq_starts[seq_idx] + chunk_pos * _PIECE
        starts = np.maximum(core_starts - _MARGIN, seq_starts[seq_idx])
        lengths = (
            np.minimum(core_starts + _PIECE + _MARGIN, boundaries[seq_idx + 1]) - starts
        )
        batch_sizes = np.bincount(lengths, minlength=1)[:0:-1].cumsum()[::-1]
        step, rank = expand_counts(batch_sizes)
        chunk_idx = np.argsort(-lengths, kind="stable")[rank]
        tokens = starts[chunk_idx] + step
        core_start = core_starts[chunk_idx]
        padded = np.insert(forms, np.repeat(boundaries, pad_width), -1)
        padded_idx = tokens + (pad_width * (seq_idx + 1))[chunk_idx]
        context = np.stack(
            [padded.take(padded_idx + offset) for offset in CONTEXT_OFFSETS]
        )
        return cls(
            lengths_to_offsets(batch_sizes).tolist(),
            tokens,
            (tokens < core_start) | (tokens >= core_start + _PIECE),
            context,
        )

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) token slices for each time step after the first."""
        return [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(pairwise(self.steps))
        ]


@dataclass(frozen=True)
class Crf:
    """CRF with `weights` indexed by context position, feature and label, and label-to-label `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        packed: PackedSequences,
        features: np.ndarray,
        labels: np.ndarray,
        n_labels: int,
        max_iter: int = 60,
        l2: float = 0.1,
    ) -> Self:
        """Fit to `labels` by L2-regularized maximum likelihood. `features` has one binary row per form."""
        labels, shape = labels[packed.tokens], (
            len(CONTEXT_OFFSETS),
            features.shape[1],
            n_labels,
        )
        observed = np.zeros((n_labels, n_labels))
        for prev, curr in packed.links():
            np.add.at(observed, (labels[prev], labels[curr]), 1)
        flat_indices = [
            ((forms[:, None] + 1) * n_labels + np.arange(n_labels)).ravel()
            for forms in packed.forms
        ]

        def unpack_params(params: np.ndarray) -> Self:
            return cls(
                params[n_labels**2 :].reshape(shape),
                params[: n_labels**2].reshape(n_labels, n_labels),
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            crf = unpack_params(params)
            target_idx = (np.arange(len(labels)), labels)
            scores = crf.emissions(packed, features).astype(float)
            log_partition, residuals, expected = crf.marginals(packed, scores)
            loss = (
                log_partition
                - scores[target_idx].sum()
                - (observed * crf.transitions).sum()
            )
            residuals[target_idx] -= 1
            form_grads = (
                np.bincount(idx, residuals.ravel(), (len(features) + 1) * n_labels)[
                    n_labels:
                ]
                for idx in flat_indices
            )
            weight_grads = [
                features.T @ form_grad.reshape(-1, n_labels).astype(np.float32)
                for form_grad in form_grads
            ]
            grad = np.append(expected - observed, weight_grads)
            return loss + l2 / 2 * params @ params, grad + l2 * params

        return unpack_params(
            minimise_lbfgs(objective, np.zeros(n_labels**2 + np.prod(shape)), max_iter)
        )

    def emissions(self, packed: PackedSequences, features: np.ndarray) -> np.ndarray:
        """Compute the emission score of every label for every token."""
        form_scores = np.pad(features @ self.weights, ((0, 0), (0, 1), (0, 0))).astype(
            np.float32
        )
        scores = np.zeros((len(packed.tokens), len(self.transitions)), np.float32)
        for table, forms in zip(form_scores, packed.forms):
            scores += table.take(forms, axis=0)
        return scores

    def marginals(
        self, packed: PackedSequences, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm on the emission scores.

        Returns the log partition function, each token's marginal label probabilities, and the expected
        transition counts.
        """
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        exp_transitions = np.exp(self.transitions)
        raw_forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        expected = np.zeros_like(exp_transitions)
        for prev, curr in packed.links():
            raw_forward[curr] *= _normalise_rows(raw_forward[prev]) @ exp_transitions
        forward = _normalise_rows(raw_forward)
        log_partition = max_scores.sum() + np.log(raw_forward.sum(axis=1)).sum()
        for prev, curr in reversed(packed.links()):
            weighted_backward = exp_scores[curr] * backward[curr]
            message = weighted_backward @ exp_transitions.T
            expected += forward[prev].T @ (
                weighted_backward / (forward[prev] * message).sum(axis=1, keepdims=True)
            )
            backward[prev] = _normalise_rows(message)
        return (
            log_partition,
            _normalise_rows(forward * backward),
            expected * exp_transitions,
        )

    def decode(self, packed: PackedSequences, features: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence and return the labels in the original token order."""
        best_scores = np.ascontiguousarray(self.emissions(packed, features).T)
        transitions = self.transitions.astype(np.float32)
        links = packed.links()
        for prev, curr in links:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(links):
            path[prev] = (
                best_scores[:, prev] + transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        core_idx = np.flatnonzero(~packed.is_margin)
        labels = np.empty_like(core_idx)
        labels[packed.tokens[core_idx]] = path[core_idx]
        return labels


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
