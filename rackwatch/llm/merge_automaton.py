"""A deterministic automaton that accepts exactly the token sequences that byte-pair encoding produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a
self-loop for every byte. Each merge of `left` and `right` then makes two changes:

- it adds a transition for the merged token alongside every path `left`, `right`;
- it redirects the transitions on `left` to a copy of their target state that has no transition on `right`.

All transitions on a token share one target, so the previous token identifies the state. The table stores only the
missing transitions. Columns are ordered so that each merge removes one contiguous range, which keeps the
table at a few megabytes where a dense one would have billions of cells.

A word is encoded by finding the unique path whose labels spell it, trying the longest match first and
backtracking to shorter ones. Only one path reaches each position in the word, so encoding takes linear time.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

from rackwatch.llm.arrays import TextBuffer

Merge = tuple[bytes, bytes]

# Sentinel appended to every word. It is outside the byte range, so no label contains it.
_END_OF_WORD = 256
_NO_LABEL = -1
# Words are encoded in vectorized batches. Those with more bytes than this would stall a batch, so they run separately.
_SCALAR_WALK_THRESHOLD = 256


@dataclass(frozen=True)
class LabelTrie:
    """A double-array trie of transition labels, each identified by its column index.

    The child of a node for a given byte is `base[node] + byte`, provided its `parent` is that node. `longest` maps
    a node to the longest label that is a prefix of its bytes, and `shorter` maps a label to its next shorter prefix label.
    """

    base: np.ndarray
    parent: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, columns: Mapping[bytes, int]) -> Self:
        prefixes = sorted(
            sorted(
                {label[:end] for label in columns for end in range(1, len(label) + 1)}
            ),
            key=len,
        )
        nodes, base, parent, longest = {b"": 0}, {}, [-1], [_NO_LABEL]
        for parent_prefix, group in groupby(prefixes, lambda prefix: prefix[:-1]):
            node, children = nodes[parent_prefix], list(group)
            base[node], num_slots = (
                len(parent) - children[0][-1],
                children[-1][-1] - children[0][-1] + 1,
            )
            parent += [-1] * num_slots
            longest += [_NO_LABEL] * num_slots
            for child in children:
                slot = nodes[child] = base[node] + child[-1]
                parent[slot], longest[slot] = node, columns.get(child, longest[node])
        shorter, length = np.zeros((2, max(columns.values()) + 1), np.int64)
        shorter[list(columns.values())] = [
            longest[nodes[label[:-1]]] for label in columns
        ]
        length[list(columns.values())] = list(map(len, columns))
        bases = [base.get(node, 0) for node in range(len(parent))]
        parent += [-1] * _END_OF_WORD
        return cls(
            np.array(bases),
            np.array(parent, np.int32),
            np.array(longest, np.int32),
            shorter,
            length,
        )

    def longest_at(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest label that matches `data` at each position."""
        deepest = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        nodes = deepest.copy()
        while len(active):
            children = self.base.take(nodes) + data.take(positions)
            matched = np.flatnonzero(self.parent.take(children) == nodes)
            active = active.take(matched)
            nodes = children.take(matched)
            positions = positions.take(matched) + 1
            deepest[active] = nodes
        return self.longest.take(deepest).astype(np.int64)


@dataclass(frozen=True)
class MergeAutomaton:
    """The compressed transition table, with token `ids` indexed by column.

    `rows[column]` is the row offset of the state reached by that column's label; the last entry is for the
    initial state. `gaps` holds the sorted boundaries of the cell ranges that have no transition.
    """

    labels: LabelTrie
    rows: np.ndarray
    gaps: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, ids: Mapping[bytes, int], merges: Sequence[Merge]) -> Self:
        """Build the automaton by applying merges in rank order, representing each state by its gap boundaries."""
        columns, excluded_ranges = _assign_columns(merges)
        targets = dict.fromkeys((bytes([byte]) for byte in range(256)), array("q"))
        for (left, right), column_range in zip(merges, excluded_ranges):
            if (
                left in targets
                and right in targets
                and bisect_right(targets[left], columns[right]) % 2 == 0
            ):
                targets[left + right] = targets[right]
                targets[left] = _exclude_column_range(targets[left], *column_range)
        row_by_state = {b"": 0}
        rows = np.zeros(len(columns) + 1, np.int64)
        for label, state in targets.items():
            rows[columns[label]] = row_by_state.setdefault(
                state.tobytes(), len(row_by_state) * len(rows)
            )
        gaps = np.concatenate(
            [
                np.frombuffer(state, np.int64) + row
                for state, row in row_by_state.items()
            ]
        )
        ids_by_column = np.array(
            [ids[label] for label in sorted(columns, key=columns.get)], np.int32
        )
        return cls(
            LabelTrie.of({label: columns[label] for label in targets}),
            rows,
            gaps,
            ids_by_column,
        )

    def encode(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each word's offset into them. Words must be non-empty."""
        data = np.insert(words.data.astype(np.int16), words.offsets[1:], _END_OF_WORD)
        boundaries = words.offsets + np.arange(len(words.offsets))
        starts = boundaries[:-1]
        is_long = np.diff(words.offsets) > _SCALAR_WALK_THRESHOLD
        # The label of the incoming transition at each position on a path.
        backpointers = np.full(len(data), _NO_LABEL, np.int32)
        backpointers[starts] = len(self.rows) - 1
        for batch in np.array_split(starts[~is_long], 1 + len(starts) // 50_000):
            self._walk_together(data, batch, backpointers)
        for start in starts[is_long].tolist():
            self._walk_alone(data.data, start, backpointers.data)
        backpointers[starts] = _NO_LABEL
        ends = np.flatnonzero(backpointers != _NO_LABEL)
        return self.ids[backpointers[ends]], np.searchsorted(ends, boundaries)

    def _walk_together(
        self, data: np.ndarray, positions: np.ndarray, backpointers: np.ndarray
    ) -> None:
        labels = self.labels
        candidates = labels.longest_at(data, positions)
        while len(positions):
            cells = self.rows.take(backpointers.take(positions)) + candidates
            valid = np.flatnonzero(
                np.searchsorted(self.gaps, cells, side="right") & 1 == 0
            )
            accepted = candidates.take(valid)
            candidates = labels.shorter.take(candidates)
            positions[valid] = next_positions = positions.take(
                valid
            ) + labels.length.take(accepted)
            backpointers[next_positions], candidates[valid] = (
                accepted,
                labels.longest_at(data, next_positions),
            )
            active = np.flatnonzero(data.take(positions) != _END_OF_WORD)
            positions = positions.take(active)
            candidates = candidates.take(active)
            while len(exhausted := np.flatnonzero(candidates == _NO_LABEL)):
                previous, backpointers[positions[exhausted]] = (
                    backpointers[positions[exhausted]],
                    _NO_LABEL,
                )
                positions[exhausted], candidates[exhausted] = (
                    positions[exhausted] - labels.length[previous],
                    labels.shorter[previous],
                )

    def _walk_alone(
        self, data: memoryview, position: int, backpointers: memoryview
    ) -> None:
        base, parent, longest, shorter, length = (
            table.data for table in vars(self.labels).values()
        )
        rows, gaps = self.rows.data, self.gaps.data
        while data[position] != _END_OF_WORD:
            node, lookahead = 0, position
            while parent[child := base[node] + data[lookahead]] == node:
                node, lookahead = child, lookahead + 1
            candidate = longest[node]
            while (
                candidate == _NO_LABEL
                or bisect_right(gaps, rows[backpointers[position]] + candidate) % 2
            ):
                if candidate == _NO_LABEL:
                    candidate, backpointers[position] = (
                        backpointers[position],
                        _NO_LABEL,
                    )
                    position -= length[candidate]
                candidate = shorter[candidate]
            position += length[candidate]
            backpointers[position] = candidate


def _assign_columns(
    merges: Sequence[Merge],
) -> tuple[dict[bytes, int], list[tuple[int, int]]]:
    """Return each token's column index and the column range that each merge excludes.

    A state with no transition on `right` never gains one for a token that later merges form by extending `right`.
    Columns are therefore assigned in preorder: each token is followed by its extensions, latest merge first.
    """
    widths = {bytes([byte]): 1 for byte in range(256)}
    for left, right in merges:
        if left not in widths or right not in widths or left + right in widths:
            raise ValueError(
                f"the merge of {left!r} and {right!r} must make a new token out of earlier ones"
            )
        widths[left + right] = 1
    for left, right in reversed(merges):
        widths[left] += widths[left + right]
    columns = {}
    ends = {}
    excluded_ranges = []
    next_column = 0
    for label in list(widths)[:256]:
        columns[label] = next_column
        next_column = ends[label] = next_column + widths[label]
    for left, right in merges:
        excluded_ranges.append((columns[right], ends[right]))
        ends[left + right] = ends[left]
        ends[left] = columns[left + right] = ends[left] - widths[left + right]
    return columns, excluded_ranges


def _exclude_column_range(state: array, start: int, end: int) -> array:
    """Return a copy of `state` with the columns in [`start`, `end`) also excluded."""
    first = bisect_left(state, start)
    last = bisect_right(state, end)
    boundaries = [
        boundary for boundary, index in ((start, first), (end, last)) if index % 2 == 0
    ]
    return state[:first] + array("q", boundaries) + state[last:]
