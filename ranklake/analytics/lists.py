"""Cross-list analytics based on the products that lists share."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.analytics.keywords import majority_vote_labels
from ranklake.functions.clock import DAY
from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.history.views import (
    LIST_PRODUCT_KEY,
    deduplicate_rows,
    has_name,
    sightings,
)
from ranklake.jvm import input_bytes
from ranklake.operators.asof import as_of_join
from ranklake.operators.distribution import (
    broadcast_if_small,
    is_small,
    shuffled,
    task_count,
)
from ranklake.operators.series import choose_slice_span
from ranklake.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def attribute_overall_observations(
    rows: DataFrame, tolerance: timedelta = DAY, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """As-of join each observation on the overall list to the product's latest observation on any other list.

    A match may be up to ``tolerance`` earlier. Ties are broken by lowest ``row_index``, then lowest dataset.
    """
    is_overall = F.col("dataset") == shop.overall_dataset
    match_cols = ["dataset", "captured_at", "rank", "sale_price"]
    overall = materialize(sightings(rows.where(is_overall)))
    # The tie-break already prefers a name's first row in a capture, so these rows need no deduplication.
    category_rows = (
        rows.where(~is_overall)
        .join(materialize(overall.select("name").distinct()), "name", "left_semi")
        .select("name", "row_index", *match_cols)
    )
    span = choose_slice_span(rows.select("captured_at").distinct(), [], "captured_at")
    return as_of_join(
        overall, category_rows, ["name"], "captured_at", "captured_at", tolerance, span
    ).select(
        "captured_at",
        "row_index",
        "name",
        *(F.col(f"match.{field}").alias(f"category_{field}") for field in match_cols),
    )


def compute_list_overlaps(rows: DataFrame, lists_per_tile: int = 256) -> DataFrame:
    """Compute the shared product count, ``jaccard`` and ``containment`` for each pair of overlapping lists.

    Products are pre-aggregated by combination of lists, so each combination is exploded into pairs only once.
    To limit skew, a product on many lists is split across tasks in tiles of about ``lists_per_tile`` lists.
    """
    list_products = materialize(
        rows.where(has_name()).select(LIST_PRODUCT_KEY).distinct()
    )
    tiles = (
        list_products.join(_multi_list_products(list_products), "name")
        .groupBy(
            "name",
            F.pmod(F.xxhash64("dataset"), F.ceil(F.col("list_count") / lists_per_tile)),
        )
        .agg(F.sort_array(F.collect_list("dataset")).alias("lists"))
        .select("name", "lists")
    )
    overlaps = (
        tiles.join(tiles.toDF("name", "other_lists"), "name")
        .groupBy("lists", "other_lists")
        .count()
        .withColumn("dataset_a", F.explode("lists"))
        .withColumn("dataset_b", F.explode("other_lists"))
        .where(F.col("dataset_a") < F.col("dataset_b"))
        .groupBy("dataset_a", "dataset_b")
        .agg(F.sum("count").alias("shared_products"))
    )
    list_sizes = broadcast_if_small(list_products.groupBy("dataset").count())
    shared = F.col("shared_products")
    size_a = F.col("products_a")
    size_b = F.col("products_b")
    return (
        overlaps.join(list_sizes.toDF("dataset_a", "products_a"), "dataset_a")
        .join(list_sizes.toDF("dataset_b", "products_b"), "dataset_b")
        .select("dataset_a", "dataset_b", size_a, size_b, shared)
        .withColumns(
            {
                "jaccard": shared / (size_a + size_b - shared),
                "containment": shared / F.least(size_a, size_b),
            }
        )
    )


def estimate_overall_ranks(
    rows: DataFrame, iterations: int = 10, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Compute each product's ``estimated_rank`` on the scale of the overall list.

    Each list's log ranks are assumed to differ from that scale by a constant offset, which is fitted
    on the products ranked in multiple lists.
    """
    log_ranks = materialize(
        deduplicate_rows(rows.where(has_name()), "name", "rank_no")
        .groupBy(LIST_PRODUCT_KEY)
        .agg(F.avg(F.log("rank_no")).alias("log_rank"))
        .dropna(subset=["log_rank"])
    )
    multi_list_ranks = log_ranks.join(
        _multi_list_products(log_ranks), "name", "left_semi"
    )
    adjusted_log_rank = F.col("log_rank") + F.col("list_value")
    offset = F.when(F.col("dataset") == shop.overall_dataset, 0.0).otherwise(
        F.col("product_value") - F.col("log_rank")
    )
    offsets = _propagate_bipartite_means(
        multi_list_ranks.withColumn("weight", F.lit(1)),
        0.0,
        adjusted_log_rank,
        offset,
        iterations,
    )
    return (
        log_ranks.join(offsets, "dataset", "left")
        .fillna(0.0, ["list_value"])
        .groupBy("name")
        .agg(
            F.count("*").alias("list_count"),
            F.exp(F.avg(adjusted_log_rank)).alias("estimated_rank"),
        )
    )


def propagate_food_labels(
    rows: DataFrame,
    votes: DataFrame,
    iterations: int = 10,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Compute each product's ``food_score``: its majority-vote label, or else the mean score of its category lists."""
    list_products = (
        rows.where(has_name() & (F.col("dataset") != shop.overall_dataset))
        .select(LIST_PRODUCT_KEY)
        .distinct()
    )
    edges = materialize(list_products.join(majority_vote_labels(votes), "name", "left"))
    multi_list_products = _multi_list_products(edges)
    # Most products are on only one list. Those with the same label score the same, so collapse them into one weighted edge.
    collapsed_edges = (
        edges.join(multi_list_products, "name", "left_anti")
        .groupBy("dataset", "verdict")
        .agg(F.min("name").alias("name"), F.count("*").alias("weight"))
    )
    weighted_edges = collapsed_edges.unionByName(
        edges.join(multi_list_products, "name", "left_semi").withColumn(
            "weight", F.lit(1)
        )
    )
    edge_score = F.coalesce("verdict", "list_value")
    list_scores = _propagate_bipartite_means(
        weighted_edges, 0.5, edge_score, F.col("product_value"), iterations
    )
    return (
        edges.join(list_scores, "dataset")
        .groupBy("name")
        .agg(
            (F.count("verdict") > 0).alias("reviewed"),
            F.avg(edge_score).alias("food_score"),
        )
    )


def _multi_list_products(edges: DataFrame) -> DataFrame:
    """Return the ``name`` and ``list_count`` of products on multiple lists, given distinct list-product pairs."""
    return (
        edges.groupBy("name")
        .agg(F.count("*").alias("list_count"))
        .where(F.col("list_count") > 1)
    )


def _propagate_bipartite_means(
    edges: DataFrame,
    initial_value: float,
    product_message: Column,
    list_message: Column,
    iterations: int,
) -> DataFrame:
    """Compute each list's ``list_value`` by message passing over distinct ``(dataset, name)`` edges.

    Each iteration sets a product's ``product_value`` to the mean of ``product_message`` over its edges, then
    sets a list's value to the mean of ``list_message`` weighted by ``weight``. Edges are partitioned by product
    once (a product has at most one per list), so they are not reshuffled as long as the list values can be broadcast.
    """
    materialized_edges = materialize(edges)
    num_partitions = task_count(edges.sparkSession, input_bytes(materialized_edges))
    edges = (
        materialized_edges.repartition(num_partitions, "name")
        .sortWithinPartitions("name")
        .persist()
    )
    try:
        list_values = (
            edges.select("dataset")
            .distinct()
            .withColumn("list_value", F.lit(initial_value))
        )
        join_hint = F.broadcast if is_small(list_values) else shuffled
        product_value = F.avg(product_message).over(Window.partitionBy("name"))
        for iteration in range(1, iterations + 1):
            list_values = (
                edges.join(join_hint(list_values), "dataset")
                .withColumn("product_value", product_value)
                .groupBy("dataset")
                .agg(
                    (F.sum(list_message * F.col("weight")) / F.sum("weight")).alias(
                        "list_value"
                    )
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                list_values = materialize(list_values)
        return list_values
    finally:
        edges.unpersist()
