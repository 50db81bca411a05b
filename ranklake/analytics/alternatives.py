"""Similarity search for cheaper products with similar names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.text import terms
from ranklake.history.views import get_latest_prices
from ranklake.operators.distribution import shuffled, spread
from ranklake.operators.ranking import top_n_per_group
from ranklake.operators.similarity import materialize_sets, minhash_keys, verify_pairs
from ranklake.workspace import materialize


def find_cheaper_alternatives(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each product's most similarly named alternative with a strictly lower latest price, if it has one.

    Matches are verified with their exact similarity. The search is approximate, but very likely finds the best
    match or one close to it.
    """
    term_sets = materialize_sets(
        materialize(get_latest_prices(rows))
        .orderBy("price", "name")
        .withColumn("terms", terms("name"))
    )
    candidates = _match_cheaper_by_key(
        minhash_keys(spread(term_sets.drop("name"), "id"))
    )
    sort_order = [F.desc("similarity"), "other_id"]
    products = term_sets.select("id", "name", "price")
    return (
        top_n_per_group(
            verify_pairs(candidates, term_sets, threshold), ["id"], sort_order, 1
        )
        .join(products, "id")
        .join(
            products.toDF("other_id", "alternative_name", "alternative_price"),
            "other_id",
        )
        .select("name", "price", "alternative_name", "alternative_price", "similarity")
    )


def _match_cheaper_by_key(keyed_products: DataFrame) -> DataFrame:
    """Pair each product with up to two cheaper candidates from its MinHash bucket (``key``).

    The candidates are the bucket's cheapest product, which costs less if any product there does, and the cheapest
    of those with the fewest terms, which have the fewest that could differ. Ids must increase with price.
    """
    keyed_products = materialize(keyed_products)
    candidate = F.struct(
        F.col("id").alias("other_id"), F.col("price").alias("other_price")
    )
    cheapest_by_size = keyed_products.groupBy("key", "size").agg(
        F.min("id").alias("id"),
        F.min("price").alias("price"),
        F.count("*").alias("count"),
    )
    buckets = cheapest_by_size.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.array(F.min(candidate), F.min_by(candidate, "size")).alias("offers"),
    )
    candidates = buckets.where("count > 1").select(
        "key", F.inline(F.array_distinct("offers"))
    )
    return keyed_products.join(shuffled(candidates), "key").where(
        F.col("other_price") < F.col("price")
    )
