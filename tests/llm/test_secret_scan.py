"""Test secret patterns against reference regexes and inferred formats on held-out credentials.

All credentials in this module are synthetic.
"""

import math
import random

import pytest

from rackwatch.llm.format_automaton import FormatAutomaton
from rackwatch.llm.secret_scan import find_secrets, infer_formats
from rackwatch.llm.starter_examples import generate_credential_examples
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_ordered_column,
    random_strings,
)

EXAMPLES_SCHEMA = "kind string, secret boolean, value string"


@pytest.fixture(scope="module")
def formats(spark):
    return infer_formats(generate_credential_examples(spark))


def test_state_merging_turns_repetition_into_loop():
    rng = random.Random(0)
    automaton = FormatAutomaton.infer(
        "k" + "-7x" * (1 + int(rng.expovariate(0.5))) for _ in range(2000)
    )
    assert len(automaton.states) == 5
    assert sum(
        math.exp(automaton.log_likelihood("k" + "-7x" * n)) for n in range(200)
    ) == pytest.approx(1)
    assert (
        automaton.log_likelihood("k" + "-7x" * 99)
        > automaton.log_likelihood("k-x7")
        == -math.inf
    )


def test_infers_fixed_prefix_length_and_alphabet():
    rng = random.Random(0)
    automaton = FormatAutomaton.infer(
        f"ab_{rng.getrandbits(80):020x}" for _ in range(300)
    )
    assert automaton.log_likelihood("ab_" + "0f" * 10) == pytest.approx(
        -80 * math.log(2), rel=0.1
    )
    for invalid_value in (
        "ab_" + "0f" * 9,
        "ab_" + "0f" * 11,
        "ba_" + "0f" * 10,
        "ab_" + "0g" * 10,
    ):
        assert automaton.log_likelihood(invalid_value) == -math.inf


def test_recall_and_precision_on_held_out_examples(spark, formats):
    held_out = (
        generate_credential_examples(spark, per_kind=100, seed=1)
        .filter("length(value) >= 16")
        .collect()
    )
    flagged_labels = [
        row.secret for row in held_out if formats.judge(row.value)[0] >= 8
    ]
    assert sum(flagged_labels) >= 0.97 * sum(row.secret for row in held_out) and sum(
        flagged_labels
    ) >= 0.99 * len(flagged_labels)


def test_regex_spans_match_brute_force(spark, formats):
    key_names = ["token", "Api_Key", "apikey", "ſecret", "PASSWD"]
    fragments = [
        *key_names,
        *"  =:'\"é\n",
        "abc12",
        "AKIA",
        "ZZ0123456",
        "0123456789ab",
    ]
    texts = EDGE_CASE_TEXTS + random_strings(0, fragments, 20_000)
    detected_spans = collect_ordered_column(
        find_secrets(documents_from_texts(spark, texts, "spans"), formats), "spans"
    )
    regex_spans = [
        [tuple(span.values())[:3] for span in spans if not span["learnt"]]
        for spans in detected_spans
    ]
    assert regex_spans == list(map(brute_force.secret_spans, texts))
    assert {kind for spans in regex_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert not any(detected_spans[: len(EDGE_CASE_TEXTS)])


def test_long_near_matches_avoid_quadratic_runtime(spark, formats):
    texts = ["." * 500_000, "token" + " " * 500_000, "eyJ" + "xY7" * 200_000]
    assert collect_ordered_column(
        find_secrets(documents_from_texts(spark, texts), formats), "spans"
    ) == [[], [], []]


def test_detects_custom_format_outside_regex_matches(spark):
    rng = random.Random(0)
    *training_keys, held_out_key = [
        f"rw.{rng.getrandbits(60):015X}-{rng.randrange(1000):03}" for _ in range(200)
    ]
    rows = [("own_key", True, value) for value in training_keys] + [
        (None, True, "x"),
        ("x", None, "x"),
        ("x", True, None),
    ]
    custom_formats = infer_formats(frame(spark, rows, EXAMPLES_SCHEMA))
    docs_df = documents_from_texts(
        spark,
        [
            f"süß {held_out_key}. token={held_out_key} {held_out_key[:-1]} internationalisation"
        ],
    )
    assert collect_ordered_column(find_secrets(docs_df, custom_formats), "spans") == [
        [
            {"kind": "own_key", "start": 4, "end": 26, "learnt": True},
            {"kind": "assign", "start": 28, "end": 56, "learnt": False},
        ]
    ]
    assert (
        len(
            collect_ordered_column(
                find_secrets(docs_df, infer_formats(frame(spark, [], EXAMPLES_SCHEMA))),
                "spans",
            )[0]
        )
        == 1
    )
    assert find_secrets(documents_from_texts(spark, []), custom_formats).isEmpty()
