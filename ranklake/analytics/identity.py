"""Entity resolution: the shop exposes no product id, so products are identified by clustering name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.text import terms
from ranklake.operators.components import connected_components, relabel
from ranklake.operators.distribution import broadcast_if_small, spread
from ranklake.operators.similarity import (
    materialize_sets,
    find_long_candidate_pairs,
    select_long_set_candidates,
    similarity_from_overlap,
    prefix_filter_keys,
    subset_keys,
    verify_pairs,
)
from ranklake.workspace import materialize


def cluster_names(rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster similar names into connected components, using each one's earliest name as its ``product_name``."""
    first_seen = rows.groupBy("name").agg(F.min("captured_at").alias("first_seen"))
    term_sets = materialize_sets(first_seen.withColumn("terms", terms("name")))

    edges = _short_set_edges(term_sets, threshold)
    long_sets = select_long_set_candidates(term_sets, threshold)
    nodes = term_sets.withColumn("component", F.col("id"))
    if long_sets is None:
        nodes = relabel(nodes, connected_components(edges))
    else:
        nodes = _connect_long_sets(nodes, edges, long_sets, threshold)

    nodes = materialize(nodes.drop("terms"))
    products = nodes.groupBy("component").agg(
        F.min(F.struct("first_seen", "name"))["name"].alias("product_name"),
        F.count("*").alias("name_count"),
    )
    return nodes.join(materialize(products), "component").select(
        "name", "product_name", "name_count"
    )


def _short_set_edges(term_sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges between short sets that yield the same connected components as all similar pairs would.

    If two sets are similar through a shared subset, both are at least as similar to the smallest set
    containing that subset (the hub). An edge from each set to the hub is therefore sufficient.
    """
    keyed_sets = subset_keys(
        spread(term_sets.select("id", "terms", "size"), "id"), threshold
    )
    hubs = (
        keyed_sets.groupBy("subset")
        .agg(F.min(F.struct("size", "id")).alias("hub"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    return (
        keyed_sets.join(broadcast_if_small(materialize(hubs)), "subset")
        .where(
            similarity_from_overlap(F.col("shared"), F.col("size"), F.col("hub.size"))
            >= threshold
        )
        .select(F.col("id").alias("node"), F.col("hub.id").alias("other"))
    )


def _connect_long_sets(
    nodes: DataFrame, short_edges: DataFrame, long_sets: DataFrame, threshold: float
) -> DataFrame:
    """Label ``nodes`` with their connected components, adding the edges between ``long_sets``.

    Each set is first compared with the hub (highest ``typicality``) of each of its blocking keys, which
    connects large near-duplicate clusters without an all-pairs comparison. Only sets outside their hub's
    component are then compared with the other sets that share the key.
    """

    def to_verified_edges(pairs: DataFrame) -> DataFrame:
        return verify_pairs(pairs, long_sets, threshold).select(
            F.col("id").alias("node"), F.col("other_id").alias("other")
        )

    keys = prefix_filter_keys(long_sets, threshold)
    hubs = materialize(
        keys.groupBy("term").agg(
            F.max(F.struct("typicality", "id"))["id"].alias("other_id")
        )
    )
    initial_labels = materialize(
        connected_components(
            short_edges.union(to_verified_edges(keys.join(hubs, "term")))
        )
    )

    keys = materialize(
        relabel(keys.withColumn("component", F.col("id")), initial_labels)
    )
    unmatched_keys = keys.join(
        relabel(hubs.toDF("term", "component"), initial_labels),
        ["term", "component"],
        "left_anti",
    )
    candidates = find_long_candidate_pairs(materialize(unmatched_keys), keys, threshold)
    cross_component_edges = to_verified_edges(
        candidates.where(F.col("component") != F.col("other_component"))
    )
    for endpoint_col in cross_component_edges.columns:
        cross_component_edges = relabel(
            cross_component_edges, initial_labels, endpoint_col
        )
    return relabel(
        relabel(nodes, initial_labels), connected_components(cross_component_edges)
    )
