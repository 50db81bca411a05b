"""Unsupervised clustering of product names into themes.

Product names are short, so k-means mostly clusters them around a single common adjective. A mixture
of unigrams (Nigam et al., 2000) models word co-occurrence instead, and is fitted here by
expectation-maximization: tasks compute expected word counts under the current model and Spark sums them.
Words are hashed, so the model has ``buckets`` times ``themes`` parameters regardless of vocabulary size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.functions.naming import DEFAULT_SHOP, ShopConfig
from ranklake.functions.text import brand, words
from ranklake.history.views import LIST_PRODUCT_KEY, has_name
from ranklake.operators.ranking import top_n_per_group
from ranklake.sinks.tables import write_table
from ranklake.workspace import materialize

_SMOOTHING = 0.1


def discover_themes(
    df: DataFrame,
    out_folder: str,
    themes: int = 24,
    keywords: int = 8,
    iterations: int = 15,
    buckets: int = 2**15,
    seed: int = 7,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Write each product's ``theme`` to ``assignments``, and return the top ``keywords`` for each theme.

    Only alphabetic words other than the brand are used. This excludes sizes, model codes and badges,
    and a name with no remaining words gets no theme. A keyword's ``coverage`` is the fraction of the theme's
    products that contain it, and its ``exclusivity`` is the fraction of products containing it that are in the theme.
    Keywords are ranked by coverage times exclusivity. ``nearest_list`` is the category list with the most products
    from a theme; a low ``nearest_list_share`` suggests that the category tree is missing a subcategory.
    """
    list_products = materialize(
        df.where(has_name()).select(LIST_PRODUCT_KEY).distinct()
    )
    non_brand_words = F.array_except("words", F.array(brand("words")))
    products = materialize(
        list_products.select("name")
        .distinct()
        .withColumn("words", words("name"))
        .withColumn(
            "words", F.filter(non_brand_words, lambda word: word.rlike(r"\A\p{L}+\z"))
        )
        .withColumn(
            "buckets",
            F.transform("words", lambda word: F.pmod(F.hash(word), F.lit(buckets))),
        )
    ).where(F.size("words") > 0)

    log_weights = (
        np.random.default_rng(seed)
        .normal(scale=0.5, size=(buckets, themes))
        .astype("float32")
    )
    for _ in range(iterations):
        log_weights = _run_em_step(products, log_weights)

    @F.arrow_udf("int")
    def predict_theme(word_buckets: pa.Array) -> pa.Array:
        return pa.array(
            _theme_probabilities(word_buckets, log_weights).argmax(axis=1), pa.int32()
        )

    assignments = products.select(
        "name", "words", predict_theme("buckets").alias("theme")
    )
    return _summarize_themes(
        write_table(assignments, f"{out_folder}/assignments"),
        list_products,
        keywords,
        shop,
    )


def _theme_probabilities(
    word_buckets: pa.ListArray, log_weights: np.ndarray
) -> np.ndarray:
    """Return the theme probabilities for each product name, given its hashed word buckets."""
    offsets = word_buckets.offsets.to_numpy()
    scores = np.add.reduceat(
        log_weights[word_buckets.flatten().to_numpy()], offsets[:-1] - offsets[0]
    )
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _run_em_step(products: DataFrame, log_weights: np.ndarray) -> np.ndarray:
    """Run one expectation-maximization step and return the log probability of each word bucket in each theme."""
    theme_columns = [f"theme_{theme}" for theme in range(log_weights.shape[1])]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_weights.shape)
        for batch in batches:
            buckets = batch["buckets"]
            probs = np.repeat(
                _theme_probabilities(buckets, log_weights),
                buckets.value_lengths().to_numpy(),
                axis=0,
            )
            np.add.at(counts, buckets.flatten().to_numpy(), probs.astype("float64"))
        used_buckets = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [used_buckets, *counts[used_buckets].T], ["bucket", *theme_columns]
        )

    schema = ", ".join(
        ["bucket bigint", *(f"{column} double" for column in theme_columns)]
    )
    totals = (
        products.select("buckets")
        .mapInArrow(count_words, schema)
        .groupBy("bucket")
        .sum(*theme_columns)
        .toArrow()
    )
    used_buckets, *theme_counts = (column.to_numpy() for column in totals.columns)
    counts = np.column_stack(theme_counts) + _SMOOTHING
    new_log_weights = np.zeros_like(log_weights)
    new_log_weights[used_buckets] = np.log(counts / counts.sum(axis=0))
    return new_log_weights


def _summarize_themes(
    assignments: DataFrame, list_products: DataFrame, keywords: int, shop: ShopConfig
) -> DataFrame:
    counts = materialize(
        assignments.withColumn("keyword", F.explode("words"))
        .groupBy("theme", "keyword")
        .count()
    )
    keyword_totals = counts.groupBy("keyword").agg(F.sum("count").alias("all_uses"))
    candidates = counts.join(keyword_totals, "keyword").withColumn(
        "exclusivity", F.col("count") / F.col("all_uses")
    )
    top_keywords = top_n_per_group(
        candidates,
        ["theme"],
        [(F.col("count") * F.col("exclusivity")).desc(), "keyword"],
        keywords,
    )

    list_counts = (
        assignments.join(
            list_products.where(F.col("dataset") != shop.overall_dataset), "name"
        )
        .groupBy("theme", F.col("dataset").alias("nearest_list"))
        .agg(F.count("*").alias("shown"))
    )
    nearest_lists = top_n_per_group(
        list_counts, ["theme"], [F.desc("shown"), "nearest_list"], 1
    ).drop("position")
    theme_sizes = assignments.groupBy("theme").agg(F.count("*").alias("product_count"))
    return (
        top_keywords.join(theme_sizes, "theme")
        .join(nearest_lists, "theme", "left")
        .select(
            "theme",
            "position",
            "keyword",
            (F.col("count") / F.col("product_count")).alias("coverage"),
            "exclusivity",
            "product_count",
            "nearest_list",
            (F.zeroifnull("shown") / F.col("product_count")).alias(
                "nearest_list_share"
            ),
        )
    )
