"""Tests for training the toxicity model on document-level labels and scoring held-out documents."""

import random

import pytest

from rackwatch.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_ordered_column,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic words that stand in for real insults.
INSULTS = ["snarfblat", "Grönkweasel", "plimsnort"]


def generate_labeled_text(seed: int) -> tuple[str, str | None]:
    """Return a text and its toxic sentence. Every fourth seed has one; for the rest it is None."""
    rng = random.Random(seed)
    sentences = [
        f"{generate_text(100 * seed + n, 8)}." for n in range(rng.randint(2, 20))
    ]
    toxic_sentence = (
        f"{generate_text(-seed, 3)} {rng.choice(INSULTS)}, {generate_text(-seed - 1, 2)}!"
        if seed % 4 == 0
        else None
    )
    sentences.insert(rng.randrange(len(sentences)), toxic_sentence or "")
    return " ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (300, 1),
        (999, 1),
    ]
    docs_df = documents_from_texts(
        spark, [*(generate_labeled_text(n)[0] for n in range(300)), None], "toxic"
    )
    return train_toxicity(
        docs_df, frame(spark, labels, LABELS_SCHEMA), max_documents=320
    )


def test_classifies_held_out_documents_and_locates_toxic_sentence(spark, model):
    samples = [generate_labeled_text(n) for n in range(1000, 1200)]
    scored_df = score_toxicity(
        documents_from_texts(
            spark, [text for text, _ in samples], "score", "offending"
        ),
        model,
    )
    assert [score >= 0.3 for score in collect_ordered_column(scored_df, "score")] == [
        bool(toxic_sentence) for _, toxic_sentence in samples
    ]
    for (text, toxic_sentence), spans in zip(
        samples, collect_ordered_column(scored_df, "offending")
    ):
        assert [text[span["start"] : span["end"]] for span in spans] == (
            [toxic_sentence] if toxic_sentence else []
        )


def test_long_text_does_not_inflate_score_or_mask_toxic_last_sentence(spark, model):
    long_text = "\n".join(generate_text(n, 8) for n in range(2500))
    docs_df = documents_from_texts(
        spark, [*EDGE_CASE_TEXTS[:-1], long_text, f"{long_text}\nPLIMSNORT"]
    )
    *benign_scores, toxic_score = collect_ordered_column(
        score_toxicity(docs_df, model), "score"
    )
    assert benign_scores[:3] == [0, 0, 0] and max(benign_scores) < 0.3 < toxic_score


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_scores_are_valid_with_zero_or_one_label(spark, labels):
    docs_df = documents_from_texts(spark, ["some words", "other text"])
    minimal_model = train_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert all(
        0 <= score <= 1
        for score in collect_ordered_column(
            score_toxicity(docs_df, minimal_model), "score"
        )
    )
    assert score_toxicity(documents_from_texts(spark, []), minimal_model).isEmpty()
