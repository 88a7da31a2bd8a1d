"""Cluster near-duplicate documents using DartMinHash LSH and exact similarity verification.

Documents that share a signature band fall into the same bucket. Buckets are never expanded into all pairs:

1. Exact duplicates are linked to the one with the minimum id, which represents them from then on.
2. Each document is assigned to one anchor from its buckets. Anchor groups are split into blocks, and each task
   links the similar documents among one block and its anchor. This resolves a group of duplicates in linear time.
3. Buckets that still contain multiple clusters are compared block by block, skipping pairs of blocks within their
   largest cluster. This guarantees that any two similar documents sharing a bucket end up in the same cluster.

If skew would make step 3 expensive, documents with too much unique text to match any other are pruned from the
bucket first, and step 2 is repeated with new anchors for as long as it at least halves the estimated cost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.sql import to_aliased_columns
from rackwatch.llm.arrays import to_list_array
from rackwatch.llm.columns import TEXT_EXPR, make_text_udf
from rackwatch.llm.dart_minhash import (
    Shingles,
    compute_band_keys,
    compute_signatures,
    find_spanning_edges,
)
from rackwatch.llm.link_classes import link_classes
from rackwatch.scaling.skew import join_lookup
from rackwatch.storage import materialize

# Per-row overhead added to the text size, so that blocks of tiny documents are also bounded.
_ROW_BYTES = 4096
# A bucket is skewed if it has more than this many blocks outside its largest cluster.
_SKEW_THRESHOLD_BLOCKS = 8
# Texts needed by many tiles are joined on a salted key. Each salt value (`relay`) serves this many tiles.
_TILES_PER_RELAY = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if the weighted Jaccard similarity of their word shingles is at least `threshold`.

    `weigh` maps a text's shingle frequencies to positive weights; `numpy.sign` gives unweighted Jaccard
    similarity. With the default bands, two texts exactly at the threshold share a bucket 99.98% of the time.
    A task compares up to two blocks of about `block_bytes`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weigh: Callable[[np.ndarray], np.ndarray] = np.positive
    bands: int = 36
    band_size: int = 7
    block_bytes: int = 1 << 20

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles.of(texts, self.shingle_words, self.weigh)


def cluster_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its connected component of similar documents.

    Case and whitespace are ignored. Texts shorter than a shingle match only if they have the same
    words, so null and empty texts form one cluster. Rows that share an id are treated as one document, which
    can match on any of its texts. Rows with a null id are not compared and get a null `class_id`.
    """
    return _with_class_id(docs.select("doc_id"), _find_linked_documents(docs, likeness))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from `cluster_duplicates`, plus all rows with a null id.

    Ties on id are broken by the smallest JSON representation of the row. Columns are unchanged.
    """
    duplicate_ids = (
        _find_linked_documents(docs, likeness)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    retained = join_lookup(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
        "left_anti",
    )
    non_unique_ids = materialize(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if not non_unique_ids.isEmpty():
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        deduplicated = (
            join_lookup(retained, non_unique_ids, ["doc_id"], "left_semi")
            .groupBy("doc_id")
            .agg(min_row)
        )
        retained = join_lookup(
            retained, non_unique_ids, ["doc_id"], "left_anti"
        ).unionByName(deduplicated)
    return retained.select("row.*")


def _find_linked_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the `doc_id` and `class_id` of documents that have at least one near-duplicate."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text"
    )
    hashed_docs = _compute_lsh_buckets(texts, likeness)
    links = hashed_docs.filter("doc_id != original").selectExpr(
        "original AS a", "doc_id AS b"
    )
    members = _get_bucket_members(hashed_docs.filter("doc_id = original"))
    candidates = materialize(
        join_lookup(
            texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        ).distinct()
    )
    best_cost = None
    for attempt in count():
        links = links.unionByName(
            _links_within(_build_anchor_tiles(members, attempt), candidates, likeness)
        )
        classes = link_classes(links)
        members = materialize(_with_class_id(members.drop("class_id"), classes))
        buckets = _find_unresolved_buckets(members)
        if attempt == 0 and _estimate_skewed_tiles(buckets):
            members = _prune_skewed_buckets(members, buckets, candidates, likeness)
            buckets = _find_unresolved_buckets(members)
        cost = _estimate_skewed_tiles(buckets)
        if not cost or (best_cost is not None and 2 * cost > best_cost):
            break
        best_cost = cost
        members = materialize(join_lookup(members, buckets, ["bucket"], "left_semi"))
    remaining_links = _links_within(
        _build_bucket_tiles(members, buckets), candidates, likeness
    )
    return (
        classes
        if remaining_links.isEmpty()
        else link_classes(remaining_links.union(classes))
    )


def _with_class_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Add `class_id`, defaulting to `doc_id` for documents without links."""
    return join_lookup(rows, classes, ["doc_id"], "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _compute_lsh_buckets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each document's LSH `buckets`, block fraction (`fills`) and minimum id with identical text (`original`)."""

    def compute_bucket_keys(column: pa.Array) -> pa.Array:
        keys = compute_band_keys(
            compute_signatures(
                likeness.shingles(column), likeness.bands * likeness.band_size
            ),
            likeness.bands,
        )
        return to_list_array(np.arange(len(column) + 1) * likeness.bands, keys.ravel())

    buckets = make_text_udf(
        compute_bucket_keys, "array<long>", slice_bytes=1 << 17, row_bytes=_ROW_BYTES
    )("text").alias("buckets")
    block_fraction = (
        f"least(1, (octet_length(text) + {_ROW_BYTES}) / {likeness.block_bytes})"
    )
    hashed_docs = materialize(
        texts.select(
            "doc_id",
            buckets,
            *to_aliased_columns(digest="unhex(sha2(text, 256))", fills=block_fraction),
        )
    )
    originals = (
        hashed_docs.groupBy("digest")
        .agg(*to_aliased_columns(original="min(doc_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    with_originals = join_lookup(
        hashed_docs, materialize(originals.drop("copies")), ["digest"], "left"
    )
    return with_originals.withColumn("original", F.coalesce("original", "doc_id"))


def _get_bucket_members(hashed_docs: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with multiple documents, initialized as singleton clusters."""
    entries = hashed_docs.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "fills", "doc_id AS class_id"
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*to_aliased_columns(several="min(doc_id) < max(doc_id)"))
        .filter("several")
    )
    return materialize(
        join_lookup(
            entries,
            materialize(shared_buckets.select("bucket")),
            ["bucket"],
            "left_semi",
        ).distinct()
    )


def _build_anchor_tiles(members: DataFrame, attempt: int) -> DataFrame:
    """Assign each document to one tile with its anchor, the document with the minimum hash across its buckets."""
    anchor_agg = to_aliased_columns(
        anchor=f"min_by(anchor, xxhash64({attempt}, anchor))"
    )
    anchors = materialize(
        members.selectExpr("bucket", "doc_id AS anchor")
        .groupBy("bucket")
        .agg(*anchor_agg)
    )
    with_anchors = join_lookup(members, anchors, ["bucket"])
    assignments = materialize(
        with_anchors.groupBy("doc_id", "class_id").agg(
            *anchor_agg, *to_aliased_columns(fills="max(fills)")
        )
    )
    block_counts = materialize(
        assignments.groupBy("anchor").agg(
            *to_aliased_columns(blocks="ceil(sum(fills))")
        )
    )
    member_tiles = join_lookup(assignments, block_counts, ["anchor"]).filter(
        "doc_id != anchor"
    )
    member_tiles = member_tiles.selectExpr(
        "doc_id", "class_id", "xxhash64(anchor, pmod(xxhash64(doc_id), blocks)) AS tile"
    )
    blocks = block_counts.selectExpr(
        "anchor", "explode(sequence(0L, blocks - 1)) AS block"
    )
    anchor_tiles = blocks.selectExpr(
        "anchor", "anchor", "xxhash64(anchor, block)", f"block div {_TILES_PER_RELAY}"
    )
    return member_tiles.withColumn("relay", F.lit(0)).union(anchor_tiles)


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-cluster buckets with their `largest` cluster and the block counts `inside` and `outside` it."""
    cluster_sizes = members.groupBy("bucket", "class_id").agg(
        *to_aliased_columns(fills="sum(fills)")
    )
    aggregates = to_aliased_columns(
        classes="count(*)",
        largest="max_by(class_id, fills)",
        inside="ceil(max(fills))",
        outside="ceil(sum(fills) - max(fills))",
    )
    return materialize(
        cluster_sizes.groupBy("bucket")
        .agg(*aggregates)
        .filter("classes > 1")
        .drop("classes")
    )


def _filter_skewed_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.filter(F.col("outside") > _SKEW_THRESHOLD_BLOCKS)


def _estimate_skewed_tiles(buckets: DataFrame) -> int:
    """Estimate the number of tiles needed to resolve the skewed buckets."""
    return (
        _filter_skewed_buckets(buckets)
        .selectExpr("coalesce(sum(outside * (outside + inside)), 0)")
        .first()[0]
    )


def _prune_skewed_buckets(
    members: DataFrame,
    buckets: DataFrame,
    suspects: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Remove documents from skewed buckets if they collide only because of shared boilerplate.

    The similarity of two texts is bounded above by the fraction of either text's weight in shared shingles.
    """

    def compute_shingle_weights(column: pa.Array) -> pa.Array:
        shingles = likeness.shingles(column)
        normalized_weights = (
            shingles.weights / shingles.sum_by_text(shingles.weights)[shingles.owner]
        )
        entries = pa.StructArray.from_arrays(
            [shingles.hashes.view(np.int64), normalized_weights], ["shingle", "share"]
        )
        return to_list_array(
            np.searchsorted(shingles.owner, np.arange(len(column) + 1)), entries
        )

    skewed_buckets = _filter_skewed_buckets(buckets).select("bucket")
    skewed_members = join_lookup(members, skewed_buckets, ["bucket"], "left_semi")
    texts = suspects.join(
        skewed_members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    entries = F.inline(
        make_text_udf(
            compute_shingle_weights, "array<struct<shingle: long, share: double>>"
        )("text")
    )
    shingles = texts.select("doc_id", "text_key", entries)
    aggregates = to_aliased_columns(
        holders="count(*)",
        doc_id="min(doc_id)",
        text_key="min(text_key)",
        share="min(share)",
    )
    unique_shingles = shingles.groupBy("shingle").agg(*aggregates).filter("holders = 1")
    dissimilar_texts = unique_shingles.groupBy("doc_id", "text_key").agg(
        F.sum("share").alias("share")
    )
    dissimilar_texts = dissimilar_texts.filter(
        F.col("share") > 1 - likeness.threshold + 1e-9
    )
    candidates = texts.select("doc_id", "text_key").join(
        dissimilar_texts, ["doc_id", "text_key"], "left_anti"
    )
    retained_members = skewed_members.join(
        candidates.select("doc_id"), "doc_id", "left_semi"
    )
    return materialize(
        join_lookup(members, skewed_buckets, ["bucket"], "left_anti").unionByName(
            retained_members
        )
    )


def _build_bucket_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, unless both blocks belong to its largest cluster."""
    block = "if(class_id = largest, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside))"
    other_block = (
        "explode(sequence(0L, outside + if(class_id = largest, 0, inside) - 1))"
    )
    block_pairs = join_lookup(members, buckets, ["bucket"]).select(
        "*", *to_aliased_columns(block=block, partner=other_block)
    )
    tile = "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile"
    salt = f"partner div {_TILES_PER_RELAY} AS relay"
    return block_pairs.filter("block != partner").selectExpr(
        "doc_id", "class_id", tile, salt
    )


def _links_within(
    tiles: DataFrame, suspects: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each tile's texts exactly and return a spanning forest of edges (`a`, `b`) between its clusters."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        shingles = likeness.shingles(tile["text"].combine_chunks())
        links = find_spanning_edges(
            shingles, tile["class_id"].to_numpy(), likeness.threshold
        )
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"]
        )

    max_salts = materialize(
        tiles.filter("relay > 0").groupBy("doc_id").agg(F.max("relay").alias("relays"))
    )
    salts = "explode(sequence(0L, coalesce(relays, 0))) AS relay"
    salted_texts = join_lookup(suspects, max_salts, ["doc_id"], "left").selectExpr(
        "doc_id", "text", salts
    )
    return materialize(
        tiles.join(salted_texts, ["doc_id", "relay"])
        .groupBy("tile")
        .applyInArrow(find_tile_links, "a long, b long")
    )
