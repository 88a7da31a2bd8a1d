"""Test mix targets against a reference water-filling implementation and verify the sampling guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rackwatch.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.builders import frame
from tests.compare import rows_of
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_mix_approximates_source_targets_and_matches_planned_copies(
    spark, at_any_scale
):
    rng = random.Random(0)
    sources = (
        ["hot"] * 1500
        + ["B"] * 12
        + ["a"] * 400
        + [None] * 300
        + [""] * 300
        + ["😀"] * 200
        + ["￿"] * 200
    )
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "silent"),
        (-2, "word\n" * 20_000, "hot"),
        (None, "no id", "B"),
        *[(-3, "twice", "B")] * 2,
    ]
    docs_df = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["size", "copies", "row", "_row"], F.lit("own"))
    )
    sizes = Counter()
    source_by_doc = {doc_id: source for doc_id, _, source in rows}
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    targets = brute_force.mix_targets(sizes)

    plan = rows_of(plan_mix(docs_df))
    sampled_sizes = Counter()
    copies = Counter()
    assert len(plan) == len(rows)
    for row in plan:
        source = source_by_doc[row["doc_id"]]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(row["copies"] - targets[source] / sizes[source]) < 1
            if row["size"]
            else row["copies"] == 0
        )
        sampled_sizes[source] += row["copies"] * row["size"]
        copies[row["doc_id"]] += row["copies"]
    assert (
        sampled_sizes == pytest.approx(targets, rel=0.02)
        and sampled_sizes["B"] == 3 * sizes["B"]
    )

    mixed_df = mix_documents(docs_df.repartition(3))
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        Counter(
            row[0]
            for row in collect_sorted_tuples(
                mixed_df.filter("size = 'own' AND _row = 'own'")
            )
        )
        == copies
    )


def test_sample_has_fixed_size_and_is_weighted_by_importance(spark):
    importance = "CASE WHEN doc_id < 100 THEN 1e3 WHEN doc_id < 200 THEN NULL ELSE 100 + 200 * (doc_id % 2) END"
    docs_df = frame(
        spark,
        [(doc_id, "same size", "only") for doc_id in range(8000)],
        DOCUMENTS_SCHEMA,
    )
    sampled_ids = [
        row["doc_id"]
        for row in rows_of(
            plan_mix(docs_df, MixConfig(share=0.25, importance=importance))
        )
        if row["copies"]
    ]
    assert (
        len(sampled_ids) == 2000
        and sorted(sampled_ids)[:101] > [*range(100), 199]
        and sorted(sampled_ids)[99] == 99
    )
    assert sum(doc_id % 2 for doc_id in sampled_ids if doc_id >= 200) == pytest.approx(
        0.75 * 1900, rel=0.05
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(frame(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_rejects_non_positive_weights():
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights=[1, 0])
