"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and each component converges to a star around its smallest node in a few
iterations. Neighbourhoods are aggregated rather than collected into lists, so node degree is not limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdemand.llm.joins import salted_join
from tripdemand.llm.storage import Store


def connected_components(input_edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of each component has no row in the result.
    """
    node_columns = input_edges.columns
    edges = checkpoint(
        _normalize_edges(
            input_edges.select(F.greatest(*node_columns), F.least(*node_columns))
        )
    )
    while True:
        reversed_edges = edges.select("other", "node").toDF("node", "other")
        neighbourhoods = checkpoint(
            _aggregate_neighbourhoods(edges.union(reversed_edges))
        )
        if neighbourhoods.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges.toDF("node", "component")
        edges = checkpoint(_relink_to_min_neighbour(reversed_edges, neighbourhoods))
        min_neighbours = checkpoint(_aggregate_neighbourhoods(edges))
        edges = checkpoint(
            _normalize_edges(
                _relink_to_min_neighbour(edges, min_neighbours).union(
                    min_neighbours.select("node", "least")
                )
            )
        )


def merge_components(
    components: DataFrame, new_edges: DataFrame, checkpoint: Store
) -> DataFrame:
    """Update a :func:`connected_components` result with edges between components, without reprocessing old edges."""
    merged = connected_components(new_edges, checkpoint)
    sizes = components.groupBy("component").count()
    component_mapping = merged.toDF("component", "into")
    joined = salted_join(
        components,
        component_mapping,
        "component",
        sizes=sizes,
        spread_by="node",
        how="left",
    )
    return checkpoint(
        joined.select("node", F.coalesce("into", "component").alias("component")).union(
            merged
        )
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates from edges directed from a ``node`` to a smaller ``other``."""
    return (
        edges.toDF("node", "other").filter(F.col("node") != F.col("other")).distinct()
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    min_node = F.least(F.min("other"), F.col("node"))
    return edges.groupBy("node").agg(
        min_node.alias("least"), F.count("*").alias("degree")
    )


def _relink_to_min_neighbour(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Link each edge's destination to the smallest node in its source's neighbourhood."""
    joined = salted_join(
        edges,
        neighbourhoods,
        "node",
        sizes=neighbourhoods.select("node", "degree"),
        spread_by="other",
    )
    return joined.select("other", "least").toDF("node", "other")
