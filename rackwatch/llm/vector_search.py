"""Exact maximum inner product search, pruned with a table of distances to pivots.

For any pivot p, |d(q, p) - d(x, p)| is at most the distance d(q, x) (Micó, Oncina and Vidal, 1994). The
largest of these lower bounds gives an upper bound on the score q·x = (|q|² + |x|² - d(q, x)²) / 2.
Candidates are scored in descending order of that bound until no remaining candidate can enter the top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rackwatch.llm.arrays import to_list_array, expand_counts
from rackwatch.storage import materialize

_LONG = np.iinfo(np.int64)
# Bounds are widened by this fraction of the magnitudes involved, which is well above their rounding errors.
_TOLERANCE = 1e-6


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if any is null, NaN or infinite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    limit = F.lit(float(_LONG.max))
    return F.when(
        all_finite,
        F.transform(
            components, lambda x: F.floor(F.least(F.greatest(x * scale, -limit), limit))
        ),
    )


@dataclass(frozen=True)
class PivotIndex:
    """A search index holding the `pivots` and each row's `vec_id`, `vector` and pivot `distances`."""

    pivots: np.ndarray
    rows: DataFrame


def build_index(
    vectors: DataFrame, pivots: int = 32, sample_rows: int = 2048
) -> PivotIndex:
    """Build a pivot index from rows of `vec_id` and `vector` (an integer array).

    Pivots are selected by farthest-first traversal of at most `sample_rows` rows; the choice affects only speed.
    Rows with a null id, vector or vector component are dropped. Shorter vectors are treated as zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    pivot_vectors = _select_pivots(
        _to_padded_matrix(sample["vector"]).astype(float), pivots
    )
    return PivotIndex(
        pivot_vectors, materialize(_with_distances(valid_vectors, pivot_vectors))
    )


def find_top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    block_rows: int = 16_384,
    group_rows: int = 4096,
) -> DataFrame:
    """Return the top `k` matches for each query as `query_id`, `rank`, `vec_id` and `score`.

    Queries use the `build_index` input schema and never match their own id. Ties go to the smaller id. Duplicate
    index rows are separate candidates, and queries with the same id share one ranking. Scores are exact but
    clamped to the int64 range. The result is empty if there are no candidates or no queries.

    Each task compares about `block_rows` candidates with at most about `group_rows` queries. Both sides are
    hash-partitioned by id, so identical vectors do not cause skew and no unbounded data is broadcast.
    """
    queries = materialize(
        _with_distances(_filter_valid_vectors(queries).distinct(), index.pivots)
    )
    num_blocks = max(1, math.ceil(index.rows.count() / block_rows))
    min_groups_for_parallelism = math.ceil(
        4 * queries.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_groups = max(
        math.ceil(queries.count() / group_rows), min_groups_for_parallelism
    )

    def group_by_tile(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucket_expr = f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}"
        replica_expr = f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}"
        return rows.selectExpr("*", bucket_expr, replica_expr).groupBy("block", "group")

    candidates = group_by_tile(index.rows, "block", num_blocks, "group", num_groups)
    tiles = candidates.cogroup(
        group_by_tile(queries, "group", num_groups, "block", num_blocks)
    )
    matches = tiles.applyInArrow(
        lambda block, group: _search_tile(block, group, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PivotTable:
    """A block of candidates and their pivot distances. Query norms must not exceed `max_query_norm`."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        max_query_norm: float,
    ):
        self.ids = ids
        self.distances = np.ascontiguousarray(distances.T)
        self.squares = np.square(vectors, dtype=float).sum(axis=1)
        max_norm = math.sqrt(self.squares.max())
        self.slack = _TOLERANCE * (float(distances.max()) + max_norm + max_query_norm)
        # Use the fastest dtype that represents every partial sum exactly.
        max_abs_score = max_norm * max_query_norm
        self.vectors = vectors.astype(
            np.float32
            if max_abs_score < 2**23
            else np.float64 if max_abs_score < 2**52 else object
        )

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids, their scores and the number of candidates scored."""
        distance_diffs = self.distances - distances[:, None]
        distance_bounds = np.maximum(
            np.abs(distance_diffs, out=distance_diffs).max(axis=0).astype(float)
            - self.slack,
            0,
        )
        score_bounds = (
            (self.squares + np.square(query, dtype=float).sum()) * (1 + _TOLERANCE)
            - distance_bounds**2
        ) / 2
        order = np.argsort(-score_bounds)
        order = order[self.ids[order] != query_id]
        query = query.astype(self.vectors.dtype)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored, threshold = 0, _LONG.min
        while (
            num_scored < len(order)
            and max(score_bounds[order[num_scored]], _LONG.min) >= threshold
        ):
            batch = order[num_scored : num_scored + min(max(2 * k, num_scored), 2048)]
            batch_scores = self._scores(batch, query)
            if (meets_threshold := batch_scores >= threshold).any():
                ids = np.append(ids, self.ids[batch[meets_threshold]])
                scores = np.append(scores, batch_scores[meets_threshold])
                top_k_idx = np.lexsort((ids, ~scores))[:k]
                ids, scores = ids[top_k_idx], scores[top_k_idx]
                threshold = scores[-1] if len(top_k_idx) == k else threshold
            num_scored += len(batch)
        return ids, scores, num_scored

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        scores = self.vectors.take(rows, axis=0) @ query
        return (
            scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
        ).astype(np.int64)


def _search_tile(block: pa.Table, group: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(block) and len(group):
        width = max(
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (block, group)
        )
        queries = _to_padded_matrix(group["vector"], width)
        max_query_norm = np.linalg.norm(queries, axis=1).max()
        table = PivotTable(
            block["vec_id"].to_numpy(),
            _to_padded_matrix(block["vector"], width),
            _to_padded_matrix(block["distances"]),
            max_query_norm,
        )
        for query_id, query, distances in zip(
            group["vec_id"].to_numpy(), queries, _to_padded_matrix(group["distances"])
        ):
            ids, scores, _ = table.search(query_id, query, distances, k)
            matches.append(np.stack((np.full(len(ids), query_id), ids, scores)))
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    return rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(column: pa.Array) -> pa.Array:
        vectors = _to_padded_matrix(column, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(
            pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1]))
        )
        distances = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots]
        )
        return to_list_array(
            np.arange(len(column) + 1) * len(pivots),
            distances.astype(np.float32).ravel(),
        )

    return rows.withColumn(
        "distances", F.arrow_udf(compute_distances, "array<float>")("vector")
    )


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to at least `min_width` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[expand_counts(lengths)] = values
    return matrix
