"""Connected components of a graph."""

from pyspark.sql import DataFrame

from rackwatch.functions.sql import explode_rows, to_aliased_columns
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected `node` and its component's `leader`, given edges between numeric IDs `a` and `b`.

    Each iteration contracts every node into the one with the minimum hash among itself and its
    neighbours. This removes a constant fraction of the nodes regardless of graph topology
    (Bögeholz, Brand and Todor, 2020), so even a long chain converges in a few iterations over shrinking data.
    The first iteration compares node IDs instead, which collapses any star centred on its lowest ID in one step.
    """
    contractions: list[DataFrame] = []
    edges_df = _normalize_edges(edges_df)
    while not edges_df.isEmpty():
        neighbours_df = edges_df.select(
            explode_rows(
                {"node": node, "neighbour": neighbour}
                for node in "ab"
                for neighbour in "ab"
            )
        )
        leader_expr = (
            f"min_by(neighbour, xxhash64({len(contractions)}, neighbour))"
            if contractions
            else "min(neighbour)"
        )
        contractions.append(
            materialize(
                neighbours_df.groupBy("node").agg(
                    *to_aliased_columns(leader=leader_expr)
                )
            )
        )
        edges_df = _normalize_edges(
            map_to_components(
                map_to_components(edges_df, "a", contractions[-1]),
                "b",
                contractions[-1],
            )
        )
    if not contractions:
        return edges_df.selectExpr("a AS node", "b AS leader")
    components_df = contractions.pop()
    while contractions:
        components_df = materialize_if_large(
            map_to_components(contractions.pop(), "leader", components_df)
        )
    return materialize(components_df)


def map_to_components(
    rows: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node ID in `column` with its component's leader. Isolated nodes keep their own ID."""
    lookup_df = components_df.select(
        *to_aliased_columns(**{column: "node", "_leader": "leader"})
    )
    other_columns = [name for name in rows.columns if name != column]
    return join_lookup(rows, lookup_df, [column], "left").selectExpr(
        *other_columns, f"coalesce(_leader, {column}) AS {column}"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
