"""Test passage deduplication against a brute-force index of all word windows."""

import random

import pyarrow as pa
import pytest

from rackwatch.llm.arrays import TextBuffer
from rackwatch.llm.repeated_passages import (
    WindowConfig,
    split_into_segments,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    replace_words,
    documents_from_rows,
    generate_text,
    collect_sorted_tuples,
)


def assert_matches_brute_force(spark, rows, config):
    actual_df = remove_repeated_passages(
        documents_from_rows(spark, rows, "n_words", "first", "text_key"), config
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        brute_force.without_repeats(rows, config.window_words), key=repr
    )


def test_keeps_passage_only_in_earliest_document(spark):
    passage = generate_text(1, 120)
    other_passage = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{passage} {passage}",
        generate_text(1, 49),
        generate_text(1, 50),
        replace_words(passage, 60),
    ]
    texts += [
        f"{generate_text(3, 30)}\n{passage.replace(' ', '  ')}\t{generate_text(4, 30)}"
    ]
    edge_case_id_rows = [
        (None, passage),
        (-1, other_passage),
        (-1, other_passage),
        (-1, generate_text(5, 80)),
        (99, other_passage),
        (99, generate_text(6, 70)),
    ]
    rows = [*enumerate(texts), *edge_case_id_rows]
    assert_matches_brute_force(spark, rows, WindowConfig())


@pytest.mark.parametrize("bucket_stretches", [25, 10_000])
def test_results_are_independent_of_bucket_size(spark, as_if_huge, bucket_stretches):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_matches_brute_force(spark, rows, WindowConfig(8, 3, bucket_stretches))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_segments_span_many_windows_and_cover_each_exactly_once():
    starts, window_counts, _ = split_into_segments(
        TextBuffer.of(pa.array([generate_text(1, 10_049)])).words(), WindowConfig()
    )
    assert [
        start + offset
        for start, count in zip(starts, window_counts)
        for offset in range(count)
    ] == list(range(10_000))
    assert window_counts.mean() > 15


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents_from_texts(spark, [])).isEmpty()
