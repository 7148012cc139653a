"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks its lowest-hash neighbour and merges into the lowest-hash node
among that neighbour and its neighbours. A star graph contracts in one iteration and any graph shrinks
by a constant factor, so even a long chain takes O(log n) iterations. Fully contracted components are
excluded from later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from carelens.operators.skew import SkewAwareWindow, HotKeys, salted_join
from carelens.runtime import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` linked by an edge (`a`, `b`) to its `component`, a representative node."""
    mappings = []
    active_edges = _deduplicate_edges(edges)
    while not active_edges.isEmpty():
        adjacency = active_edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        # Only high-degree nodes can be hot keys in this iteration's joins.
        hot_keys = HotKeys(adjacency, ["node"])
        mapping = materialize(
            _find_merges(adjacency, hot_keys, seed=len(mappings)), "merges"
        )
        mappings.append(mapping)
        contracted = active_edges
        for endpoint in ("a", "b"):
            joined = salted_join(
                contracted,
                mapping.toDF(endpoint, "component"),
                [endpoint],
                hot=hot_keys,
            )
            contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        previous_edges = active_edges
        active_edges = _deduplicate_edges(contracted)
        release_materialized(previous_edges)

    # Later mappings are smaller, so composing them in reverse order keeps every join small.
    components = mappings.pop() if mappings else active_edges.toDF("node", "component")
    for earlier_mapping in reversed(mappings):
        later_mapping = components
        components = materialize(_follow(earlier_mapping, components), "merges")
        release_materialized(earlier_mapping)
        release_materialized(later_mapping)
    return components


def group_by_component(
    members: DataFrame, edges: DataFrame, member_col: str, smallest: str, size: str
) -> DataFrame:
    """Return each member with the smallest member and member count of its `node`'s component."""
    joined = salted_join(members, connected_components(edges), ["node"], "left")
    membership = joined.select(
        member_col, coalesce("component", "node").alias("component")
    )
    return (
        SkewAwareWindow.of(materialize(membership, "components"), ["component"])
        .with_aggregate(smallest, F.min(member_col))
        .with_aggregate(size, count("*"))
        .rows()
        .drop("component")
    )


def _follow(
    mapping: DataFrame, later_mapping: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compose two node-to-component mappings, leaving unmatched components unchanged."""
    joined = salted_join(
        mapping,
        later_mapping.toDF("component", "final"),
        ["component"],
        "left",
        hot_keys,
    )
    return joined.select("node", coalesce("final", "component").alias("component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "links")


def _find_merges(adjacency: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour")
    )
    min_neighbours = adjacency.groupBy("node").agg(
        min_by("neighbour", neighbour_hash).alias("neighbour")
    )
    representative = when(node_hash < neighbour_hash, col("node")).otherwise(
        col("neighbour")
    )
    return _follow(
        min_neighbours.toDF("node", "component"),
        min_neighbours.select("node", representative),
        hot_keys,
    )
