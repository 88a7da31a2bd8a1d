"""Test MinHash signatures against exact similarities and clusters against brute-force pairwise comparison."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from rackwatch.llm import near_duplicates
from rackwatch.llm.dart_minhash import Shingles, compute_signatures, find_spanning_edges
from rackwatch.llm.link_classes import _merged, link_classes
from rackwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_duplicates,
)
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    replace_words,
    collect_ordered_column,
    documents_from_rows,
    generate_text,
    collect_sorted_tuples,
)


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate copies with up to five edits, so many pairs fall just above or below the similarity threshold."""
    rng = random.Random(seed)
    return [
        replace_words(
            generate_text(seed, 150), *rng.sample(range(150), rng.randint(0, 5)), mark=i
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("weigh", [np.positive, np.sign, np.log1p])
def test_signature_match_rate_approximates_weighted_jaccard(weigh):
    texts = [
        "a " * 30 + "b c " * 3,
        "a " * 9 + "b c d " * 5,
        generate_text(1, 400),
        generate_text(1, 250),
        "a",
        "b",
    ]
    shingles = Shingles.of(pa.array(texts), 1, weigh)
    signatures = compute_signatures(shingles, 4096)
    _, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    weights = np.zeros((len(texts), len(shingle_ids)))
    weights[shingles.owner, shingle_ids] = shingles.weights

    exact_jaccard = np.minimum(weights[:, None], weights).sum(axis=2) / np.maximum(
        weights[:, None], weights
    ).sum(axis=2)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        exact_jaccard, abs=0.03
    )
    assert (
        compute_signatures(Shingles.of(pa.array(texts[1:2]), 1, weigh), 4096)
        == signatures[1]
    ).all()


def test_similarity_threshold_is_inclusive():
    texts = pa.array(
        [
            generate_text(1, 104),
            generate_text(1, 84),
            generate_text(2, 104),
            generate_text(2, 83),
        ]
    )
    assert find_spanning_edges(
        SimilarityConfig().shingles(texts), np.arange(4), 0.8
    ) == [(0, 1)]


def test_finds_connected_components_of_chains_and_stars_across_partitions(spark):
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *pairwise(chain),
        *((3000, node) for node in range(1000, 3000)),
        (2**63 - 1, 5000),
        (6000, 6000),
        (3000, 1000),
    ]
    expected = dict.fromkeys(chain, -200) | dict.fromkeys(range(1000, 3001), 1000)
    expected |= {5000: 5000, 2**63 - 1: 5000, 6000: 6000}
    assert sorted(
        collect_sorted_tuples(link_classes(frame(spark, edges, "a long, b long"), 100))
    ) == sorted(expected.items())


def test_edges_per_task_are_bounded_for_large_clusters(spark, monkeypatch):
    def merge_with_limit(edges, num_partitions):
        if len(edges) > 1000:
            raise MemoryError(f"{len(edges)} links in one task")
        return _merged(edges, num_partitions)

    monkeypatch.setattr("rackwatch.llm.link_classes._merged", merge_with_limit)
    star_df = spark.range(1, 10_000).selectExpr("0L AS a", "id AS b")
    assert collect_sorted_tuples(
        link_classes(star_df, part_links=500).groupBy("class_id").count()
    ) == [(0, 10_000)]


def test_edges_start_from_min_cluster_id_regardless_of_position():
    shingles = SimilarityConfig().shingles(pa.array([generate_text(1, 100)] * 3))
    assert find_spanning_edges(shingles, np.array([9, 2, 5]), 0.8) == [(2, 5), (2, 9)]


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILES_PER_RELAY", 2)
    chain = [
        replace_words(generate_text(7, 200), *range(10, 10 * step, 10))
        for step in range(1, 20, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(1, 40),
        *generate_near_duplicates(2, 5),
        *chain,
        generate_text(3, 90),
        generate_text(3, 90).upper(),
        "ONE",
        "one two",
    ]
    texts += [generate_text(4, 60)] * 30
    random.Random(0).shuffle(texts)

    clusters_df = cluster_duplicates(
        documents_from_texts(spark, texts, "class_id", "bucket"),
        SimilarityConfig(block_bytes=40_000),
    )
    assert collect_ordered_column(clusters_df, "class_id") == list(
        brute_force.duplicate_clusters(dict(enumerate(texts))).values()
    )


def test_skewed_buckets_preserve_edges_without_all_pairs_comparison(
    spark, as_if_huge, monkeypatch
):
    tile_row_counts = []
    original_links_within = near_duplicates._links_within

    def spy_links_within(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links_within(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", spy_links_within)
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 30)}" for seed in range(1, 120)
    ]
    texts += [
        replace_words(texts[0], 120),
        *(replace_words(generate_text(500, 200), i, mark=i) for i in range(120)),
    ]

    clusters_df = cluster_duplicates(
        documents_from_texts(spark, texts),
        SimilarityConfig(bands=6, band_size=1, block_bytes=16_000),
    )
    assert collect_ordered_column(clusters_df, "class_id") == [
        *range(119),
        0,
        *[120] * 120,
    ]
    assert sum(tile_row_counts) < 4 * len(texts)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_words(text, 9)),
        (3, replace_words(text, 9)),
        (None, text),
        (8, None),
        (9, ""),
        (4, generate_text(2, 9)),
    ]
    docs_df = documents_from_rows(spark, rows, "row", "count")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        rows[1],
        rows[6],
        rows[4],
        rows[3],
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_duplicates(documents_from_texts(spark, [])).isEmpty()
