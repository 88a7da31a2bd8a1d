"""Infer a string format as a probabilistic automaton using ALERGIA (Carrasco and Oncina, 1994).

The examples are inserted into a prefix tree. Starting from the root, each candidate state is merged into the
first statistically compatible established state: in both states, and in all their corresponding successors,
every character and the end of the string must have similar frequencies.

A non-alphanumeric character found in nearly all examples is a separator and gets its own arcs; all other
characters share one arc. This keeps the tree narrow and its counts high where the examples are random, while
each state still learns which characters it emits.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Self

_END, _SHARED_ARC = "", "any"
# Classes of interchangeable characters: a state that has emitted one member may emit the others.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/",
    "-_",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
# A state with fewer observations than this may not have seen every character class it can emit.
_MIN_OBSERVATIONS = 50


@dataclass(frozen=True)
class FormatAutomaton:
    """Automaton whose states map each character to (log-probability, next state). State 0 is the start state."""

    states: list[dict[str, tuple[float, int]]]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.001) -> Self:
        """Infer an automaton from example strings. A larger `significance` merges fewer states."""
        examples = sorted(examples)
        doc_freq = Counter(
            char for example in examples for char in set(example) if not char.isalnum()
        )
        separators = {
            char for char, count in doc_freq.items() if count >= 0.95 * len(examples)
        }
        root = _build_prefix_tree(examples, separators)
        tolerance = math.sqrt(math.log(2 / significance) / 2)
        state_ids = {root: 0}
        while frontier := [
            (state, arc)
            for state in state_ids
            for arc in state.arcs
            if state.arcs[arc] not in state_ids
        ]:
            parent, arc = max(frontier, key=lambda edge: edge[0].arcs[edge[1]].visits)
            state = parent.arcs[arc]
            merge_target = next(
                (
                    other
                    for other in state_ids
                    if _are_compatible(other, state, tolerance)
                ),
                None,
            )
            if merge_target is None:
                state_ids[state] = len(state_ids)
            else:
                parent.arcs[arc] = merge_target
                _fold_subtree(state, merge_target)
        return cls(
            [_estimate_transitions(state, state_ids, separators) for state in state_ids]
        )

    def log_likelihood(self, text: str) -> float:
        """Return the log-probability of generating exactly `text`, or -inf if it cannot be generated."""
        log_prob, state = 0.0, self.states[0]
        for char in text:
            if (transition := state.get(char)) is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = self.states[transition[1]]
        return log_prob + state[_END][0] if _END in state else -math.inf


@dataclass(eq=False)
class _State:
    visits: int = 0
    emitted: Counter = field(default_factory=Counter)
    families: Counter = field(default_factory=Counter)
    arcs: dict[str, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: list[str], separators: set[str]) -> _State:
    root = _State()
    stack = [(root, examples, 0)]
    while stack:
        state, state_examples, depth = stack.pop()
        state.visits, state.emitted = len(state_examples), Counter(
            [example[depth : depth + 1] for example in state_examples]
        )
        for char, count in state.emitted.items():
            state.families[_CHAR_TO_CLASS.get(char, char)] += count
        examples_by_arc = defaultdict(list)
        for example in state_examples:
            if len(example) > depth:
                examples_by_arc[
                    example[depth] if example[depth] in separators else _SHARED_ARC
                ].append(example)
        state.arcs = {arc: _State() for arc in examples_by_arc}
        stack += [
            (state.arcs[arc], child_examples, depth + 1)
            for arc, child_examples in examples_by_arc.items()
        ]
    return root


def _are_compatible(established: _State, candidate: _State, tolerance: float) -> bool:
    """Apply Hoeffding's test to character class and character frequencies across the candidate's subtree.

    Descendants are tested first, since most states differ there. States with too few visits to fail are skipped.
    """
    pairs, stack = [], [(established, candidate)]
    while stack:
        target, source = stack.pop()
        if source.visits > tolerance**2:
            pairs.append((target, source))
            stack += [
                (target.arcs[arc], child)
                for arc, child in source.arcs.items()
                if arc in target.arcs
            ]
    for target, source in reversed(pairs):
        bound = tolerance * (target.visits**-0.5 + source.visits**-0.5)
        for target_counts, source_counts in (
            (target.families, source.families),
            (target.emitted, source.emitted),
        ):
            if any(
                abs(
                    target_counts[key] / target.visits
                    - source_counts[key] / source.visits
                )
                > bound
                for key in {*target_counts, *source_counts}
            ):
                return False
    return True


def _fold_subtree(candidate: _State, established: _State) -> None:
    """Merge the candidate's subtree into `established`, summing counts and attaching missing arcs."""
    stack = [(established, candidate)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.emitted.update(source.emitted)
        target.families.update(source.families)
        for arc, child in source.arcs.items():
            if arc in target.arcs:
                stack.append((target.arcs[arc], child))
            else:
                target.arcs[arc] = child


def _estimate_transitions(
    state: _State, state_ids: dict[_State, int], separators: set[str]
) -> dict[str, tuple[float, int]]:
    """Estimate a state's transitions with Witten-Bell smoothing.

    The more distinct characters a state has emitted, the more likely an unseen one is.
    """
    seen = state.emitted.keys() - separators - {_END}
    char_classes = [
        chars
        for chars in _CHAR_CLASSES
        if chars in state.families or state.visits < _MIN_OBSERVATIONS
    ]
    alphabet = sorted(set("".join(char_classes)) - separators) if seen else []
    weights = state.emitted + Counter(
        {char: (len(seen) - 1) / len(alphabet) for char in alphabet}
    )
    total = weights.total()
    targets = {arc: state_ids[target] for arc, target in state.arcs.items()}
    return {
        char: (math.log(weight / total), targets.get(char, targets.get(_SHARED_ARC, 0)))
        for char, weight in weights.items()
    }
