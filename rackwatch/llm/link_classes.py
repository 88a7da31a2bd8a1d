"""Connected components of the document link graph, computed in a small number of iterations.

Ids are hash-partitioned. In each iteration, a task computes the components of all edges incident to its partition.
It then links each id to the minimum id in the same partition and component, and those to the component minimum
(Park et al., 2016). A component's root therefore has at most one edge from each other partition, whatever its size.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rackwatch.storage import materialize

# Prime modulus and multiplier of a hash that distributes consecutive ids evenly.
_PRIME, _SCATTER = 2**31 - 1, 1_327_217_885
_MERGED_SCHEMA = "a long, b long, class_id long, settled boolean"


def link_classes(links: DataFrame, part_links: int = 500_000) -> DataFrame:
    """Return each `doc_id` in the edges (`a`, `b`), with the minimum id of its component as `class_id`.

    Any number of edges may share their smaller endpoint, as when duplicates link to one original. The first
    pass partitions by the larger endpoint only, so the shared endpoint does not cause skew.
    """
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / part_links),
    )
    links = _merge_by_partition(links, ["greatest(a, b)"], num_partitions)
    while True:
        links = _merge_by_partition(links, ["a", "b"], num_partitions)
        if links.filter("NOT settled").isEmpty():
            return links.filter("class_id IS NOT NULL").selectExpr(
                "a AS doc_id", "class_id"
            )


def _merge_by_partition(
    links: DataFrame, endpoint_exprs: Sequence[str], num_partitions: int
) -> DataFrame:
    """Shuffle each edge to the partitions of its `endpoint_exprs` and merge components within each partition."""
    partition_exprs = ", ".join(
        f"pmod({expr}, {_PRIME}) * {_SCATTER} % {_PRIME} * {num_partitions} div {_PRIME}"
        for expr in endpoint_exprs
    )
    grouped = links.selectExpr(
        "a", "b", f"explode(array_distinct(array({partition_exprs}))) AS part"
    ).groupBy("part")
    return materialize(
        grouped.applyInArrow(
            lambda table: _merged(table, num_partitions), _MERGED_SCHEMA
        )
    )


def _merged(links: pa.Table, num_partitions: int) -> pa.Table:
    """Return an edge from each id to its new parent, with the current `class_id` for ids in this partition.

    The partition has converged (`settled`) when every cross-partition edge ends at its component's minimum id,
    because both partitions then agree on the root.
    """
    ids, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(ids))
    while ((edge_roots := roots[endpoints])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    partition_ids = ids % _PRIME * _SCATTER % _PRIME * num_partitions // _PRIME
    _, local_roots, group = np.unique(
        roots * num_partitions + partition_ids, return_index=True, return_inverse=True
    )
    parent = local_roots[group]
    parent[local_roots] = roots[local_roots]
    boundary_nodes = endpoints.min(axis=0)[
        partition_ids[endpoints[0]] != partition_ids[endpoints[1]]
    ]
    class_id = pa.array(ids[roots], mask=partition_ids != links["part"][0].as_py())
    converged = np.full(len(ids), (roots[boundary_nodes] == boundary_nodes).all())
    return pa.table(
        {"a": ids, "b": ids[parent], "class_id": class_id, "settled": converged}
    )
