"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours, and the edges are relabelled. The graph shrinks by a constant factor per iteration
regardless of its shape, so even a long chain takes O(log n) iterations, each cheaper than the last.

The graph is materialized to Parquet between iterations. A checkpoint would propagate Spark's size
estimate, which the two joins in each iteration cube. After a dozen iterations the estimate has
millions of digits, and computing it during planning takes longer than processing the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join, sized, materialize_to_parquet


def connected_components(edges: DataFrame) -> Sized:
    """Assign a ``component`` id to every ``node`` in an edge list with columns ``a`` and ``b``.

    Node ids are numeric, and each component is identified by one of its nodes.
    """
    graph = materialize_to_parquet(edges.select("a", "b"))
    mappings = []
    while not mappings or graph.n_bytes:
        mappings.append(_merge_targets(graph.rows, seed=len(mappings)))
        relabelled = _relabel_nodes(
            _relabel_nodes(graph.rows, "a", mappings[-1]), "b", mappings[-1]
        )
        remaining_edges = relabelled.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        graph = materialize_to_parquet(remaining_edges.distinct())

    # Compose the mappings in reverse so that each is joined only once, against a smaller table.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = Sized(
            _relabel_nodes(mapping.rows, "component", components), mapping.n_bytes
        )
    return components


def _merge_targets(graph: DataFrame, seed: int) -> Sized:
    candidates = graph.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS offer",
    )
    return sized(
        aggregate_by(
            candidates, ["node"], component=f"min_by(offer, xxhash64({seed}, offer))"
        )
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: Sized) -> DataFrame:
    """Replace the node ids in a column with their merge targets, leaving unmapped ids unchanged."""
    joined = lookup_join(
        rows, mapping.select(f"node AS {column}", "component AS _new"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
