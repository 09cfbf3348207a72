"""Connected components of a graph with numeric or string node ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from offerloom.operators.skew import lookup_join, add_group_aggregates
from offerloom.sources.scratch import (
    materialize,
    staged_result,
    materialize_with_metrics,
)

HOPS = 3


@staged_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``; a component's id is its minimum node id.

    Nodes that are linked only to themselves or to null are excluded.

    The graph is contracted until no edges remain, as in Bögeholz, Brand and Todor, "In-database
    connected component analysis" (ICDE 2020). The first iteration merges each node into its minimum
    neighbour, which resolves most small components. Later iterations merge it into the node with the
    minimum hash within ``HOPS`` hops, reseeding the hash each time. This collapses a star in one
    iteration and shrinks any graph by a constant factor on average, so a long chain takes a
    logarithmic number of iterations. The neighbours of a high-degree node are only aggregated,
    never collected.
    """
    edges, n_edges = _stage_deduplicated_edges(edges)
    mappings: list[DataFrame] = []
    while n_edges:
        mappings.append(materialize(_select_leaders(edges, step=len(mappings))))
        edges, n_edges = _stage_deduplicated_edges(_contract_edges(edges, mappings[-1]))
    if len(mappings) <= 1:
        return (mappings[0] if mappings else edges).toDF("node", "component")

    # A component's minimum node is its own leader in the first iteration, so later mappings include it.
    composed = reduce(
        lambda acc, mapping: _compose_leader_mappings(mapping, acc),
        reversed(mappings[1:]),
    )
    labelled = add_group_aggregates(
        materialize(composed), ["leader"], least=F.min("node")
    )
    min_node_mapping = labelled.select("node", col("least").alias("leader"))
    return _compose_leader_mappings(mappings[0], min_node_mapping).toDF(
        "node", "component"
    )


def _stage_deduplicated_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    deduplicated, metrics = materialize_with_metrics(
        ordered.filter(col("a") != col("b")).distinct(), n=count("*")
    )
    return deduplicated, metrics["n"]


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the smallest sort key in its neighbourhood, itself included."""

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(step), node_col) if step else col(node_col)

    def select_min_leader(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by("leader", sort_key("leader")).alias("leader")
        )

    # Expand each edge into both directions plus a self-loop for each endpoint.
    endpoints = explode(array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("other")
    )
    leaders = select_min_leader(neighbours.withColumnRenamed("other", "leader"))
    for _ in range(HOPS - 1 if step else 0):
        leaders = select_min_leader(
            lookup_join(
                neighbours, leaders.withColumnRenamed("node", "other"), ["other"]
            )
        )
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def _compose_leader_mappings(step: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` after applying the ``step`` mapping and then ``next_mapping``."""
    joined = lookup_join(step, next_mapping.toDF("leader", "last"), ["leader"], "left")
    return joined.select("node", coalesce("last", "leader").alias("leader"))
