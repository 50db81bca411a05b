"""Product name analytics jobs: keywords, brands, term frequencies and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.analytics import (
    alternatives,
    identity,
    keywords,
    lists,
    renames,
    sketches,
    vocabulary,
)
from ranklake.sinks.tables import write_table
from ranklake.sources.tables import read_table
from ranklake.workspace import resolve_output_folder


def keyword_set_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every product with each user-defined keyword set that its name matches."""
    keyword_sets = read_table(spark, data_dir, "label_keywords")
    return keywords.tag_with_keyword_sets(
        read_table(spark, data_dir, "listing_rows"), keyword_sets
    )


def food_share_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of products matching the food keywords, for each list and its top ten."""
    return keywords.compute_food_shares(read_table(spark, data_dir, "listing_rows"))


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each food keyword against annotator votes to find the rule's false positives and false negatives."""
    return keywords.evaluate_keyword_rule(read_table(spark, data_dir, "name_labels"))


def food_keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select candidate keywords that cover the most food products missed by the current rule."""
    return keywords.propose_keywords(read_table(spark, data_dir, "name_labels"))


def food_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate food labels to unlabeled products through shared category lists."""
    votes = read_table(spark, data_dir, "name_labels")
    return lists.propagate_food_labels(
        read_table(spark, data_dir, "listing_rows"), votes
    )


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands and the brand concentration per list and week."""
    return vocabulary.find_top_brands(read_table(spark, data_dir, "listing_rows"))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty fastest-growing terms in product names for each week."""
    return vocabulary.find_trending_terms(read_table(spark, data_dir, "listing_rows"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in product names using fixed memory instead of counting every term."""
    return sketches.find_frequent_terms(read_table(spark, data_dir, "listing_rows"))


def approx_distinct_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per list and day, then estimate daily and trailing-week distinct product counts from them."""
    out_folder = resolve_output_folder(spark, out_dir, "product-sketches")
    stored = write_table(
        sketches.product_sketches(read_table(spark, data_dir, "listing_rows")),
        f"{out_folder}/sketches",
    )
    return sketches.estimate_daily_and_weekly_products(stored)


def rename_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product renames, distinguishing them from one product leaving a list and another entering it."""
    return renames.find_renames(read_table(spark, data_dir, "listing_rows"))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product IDs, which the shop doesn't expose, by clustering names linked through renames."""
    return identity.cluster_names(read_table(spark, data_dir, "listing_rows"))


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the cheaper product with the most similar name across the whole catalog."""
    return alternatives.find_cheaper_alternatives(
        read_table(spark, data_dir, "listing_rows")
    )
