"""Test PII patterns against reference regexes, the CRF against path enumeration, and the tagger on held-out lines.

All names, addresses and numbers in this module are synthetic.
"""

from itertools import pairwise, product

import numpy as np
import pytest

from rackwatch.llm.crf import CONTEXT_OFFSETS, PackedSequences, Crf
from rackwatch.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from rackwatch.llm.starter_examples import generate_personal_data_examples
from tests.builders import frame
from tests.compare import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_ordered_column,
    random_strings,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_personal_data_examples(spark))


def span_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_crf_inference_matches_path_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(len(CONTEXT_OFFSETS), 4, 3)), rng.normal(size=(3, 3)))
    features = np.eye(4)
    form_ids = rng.integers(0, 4, 15)
    boundaries = [0, 2, 8, 9, 15]
    sequences = PackedSequences.of(form_ids, np.array(boundaries[:-1]))
    log_partition, marginals, _ = crf.marginals(
        sequences, crf.emissions(sequences, features).astype(float)
    )
    decoded = crf.decode(sequences, features)
    marginals = marginals[np.argsort(sequences.tokens)]

    for start, end in pairwise(boundaries):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        for token_idx, (context_idx, offset) in product(
            range(start, end), enumerate(CONTEXT_OFFSETS)
        ):
            if start <= token_idx + offset < end:
                scores += crf.weights[
                    context_idx,
                    form_ids[token_idx + offset],
                    paths[:, token_idx - start],
                ]
        assert decoded[start:end].tolist() == paths[scores.argmax()].tolist()
        assert marginals[start:end] == pytest.approx(
            np.average(np.eye(3)[paths], 0, np.exp(scores)), abs=1e-5
        )
        log_partition -= np.log(np.exp(scores).sum())
    assert log_partition == pytest.approx(0, abs=1e-4)


def test_tagger_recall_and_precision_on_held_out_lines(spark, tagger):
    held_out_df = generate_personal_data_examples(
        spark, lines=800, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = rows_of(find_personal_data(held_out_df, tagger))
    expected = {
        (i, *span) for i, row in enumerate(rows) for span in span_tuples(row["truth"])
    }
    predicted = {
        (i, *span) for i, row in enumerate(rows) for span in span_tuples(row["spans"])
    }
    assert len(expected & predicted) >= 0.95 * len(expected) and len(
        expected & predicted
    ) >= 0.93 * len(predicted)


def test_regex_spans_match_brute_force(spark, tagger):
    fragments = [
        *"@..+- ()_é\n",
        "a",
        "b@c.d",
        "1",
        "0255.",
        "256",
        "10.0.",
        "4111",
        "411111111111",
        "+4930",
        "1111",
    ]
    texts = EDGE_CASE_TEXTS[:6] + random_strings(0, fragments, 20_000)
    detected_spans = collect_ordered_column(
        find_personal_data(documents_from_texts(spark, texts, "spans"), tagger), "spans"
    )
    regex_spans = [
        span_tuples(span for span in spans if not span["learnt"])
        for spans in detected_spans
    ]
    assert regex_spans == list(map(brute_force.personal_spans, texts))
    assert {kind for spans in regex_spans for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_near_matches_avoid_quadratic_runtime(spark, tagger):
    texts = [
        "a" * 500_000 + " @",
        "7" * 500_000 + " 1.2.3",
        "0" * 9000 + ".1.1.1",
        "+1" + "(" * 500_000,
    ]
    detected_spans = collect_ordered_column(
        find_personal_data(documents_from_texts(spark, texts), tagger), "spans"
    )
    assert [
        span_tuples(span for span in spans if not span["learnt"])
        for spans in detected_spans
    ] == [[], [], [("ip", 0, 9006)], []]


def test_redacts_only_personal_data(spark, tagger):
    cases = {
        "Grüße an Frau Ilse Wendtorf, ilse.w@post.example oder 10.1.2.3.": "Grüße an Frau [NAME], [EMAIL] oder [IP].",
        "She moved to 12 Larkspur Road, so call (555) 555-0100 now.": "She moved to [ADDRESS], so call [PHONE] now.",
        "He paid 1234567812345678 and was born on 1980-02-29.": "He paid [CARD] and was born on [BIRTH_DATE].",
        "so " * 2998 + "Dr. Ansa Quell left": "so " * 2998 + "Dr. [NAME] left",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "The Northern Line opened in 1890. It cost $4,000 on 2020-01-01, see Version 2.0.",
    ]
    redacted_df = redact_personal_data(
        documents_from_texts(spark, [*cases, *non_pii_texts]), tagger
    )
    assert collect_ordered_column(redacted_df, "text") == [
        *cases.values(),
        *non_pii_texts,
    ]
    assert redact_personal_data(documents_from_texts(spark, []), tagger).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("plain", None), ("odd", [None, {"kind": "name"}])]]
)
def test_falls_back_to_regex_without_valid_training_examples(spark, rows):
    untrained_tagger = train_tagger(
        frame(
            spark,
            rows,
            "text string, spans array<struct<kind: string, start: int, end: int>>",
        )
    )
    redacted_df = redact_personal_data(
        documents_from_texts(spark, ["Dr. Nobody, a@b.example"]), untrained_tagger
    )
    assert collect_ordered_column(redacted_df, "text") == ["Dr. Nobody, [EMAIL]"]
