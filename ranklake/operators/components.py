"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(node, other)`` edges with a representative of its ``component``.

    Nodes that have only self-loops are excluded. Each step contracts every node into its lowest-ranked
    neighbour under a new pseudo-random ordering. This shrinks the graph by a constant factor, so even
    a long chain takes only a logarithmic number of steps. The neighbours of a high-degree node are
    reduced by partial aggregation rather than collected in one task.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for step in count():
        if edges.isEmpty():
            break
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_rank, neighbour_rank = (
            F.struct(F.xxhash64(column, F.lit(step)), F.col(column).alias("id"))
            for column in edges.columns
        )
        # In step 1, no node may keep its own label. This collapses star subgraphs, which other steps only halve.
        candidate = neighbour_rank if step == 1 else F.least(node_rank, neighbour_rank)
        mapping = materialize(
            symmetric_edges.groupBy("node").agg(
                F.min(candidate)["id"].alias("component")
            )
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            edges.join(mapping, "node")
            .join(mapping.toDF("other", "other_component"), "other")
            .select(
                F.col("component").alias("node"),
                F.col("other_component").alias("other"),
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = relabel(mappings.pop(), labels)
    return labels


def relabel(df: DataFrame, labels: DataFrame, column: str = "component") -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    return (
        df.join(
            labels.select(
                F.col("node").alias(column), F.col("component").alias("_label")
            ),
            column,
            "left",
        )
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return materialize(
        canonical_edges.where(F.col("node") != F.col("other")).distinct()
    )
