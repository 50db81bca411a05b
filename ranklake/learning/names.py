"""Models that predict a product's food label, category group and price from its name alone."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.analytics.keywords import majority_vote_labels
from ranklake.crawl.taxonomy import map_datasets_to_groups
from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.functions.text import terms
from ranklake.history.views import LIST_PRODUCT_KEY, has_name, priced_rows
from ranklake.learning.bayes import classify_naive_bayes
from ranklake.learning.common import report, save_model, build_token_hasher, with_tokens
from ranklake.operators.distribution import broadcast_if_small
from ranklake.operators.medians import histogram, compute_medians
from ranklake.sinks.tables import empty_table
from ranklake.workspace import materialize


def classify_food(
    votes: DataFrame,
    rows: DataFrame,
    cutoff: datetime,
    out_folder: str,
    num_features: int = 2**16,
) -> DataFrame:
    """Predict ``food_probability`` and ``label`` for every product in either table, from votes before ``cutoff``.

    The logistic regression is saved to ``models`` and reloaded for scoring. ``report`` contains its accuracy
    on products first voted on from the cutoff onward. Without training data, every probability is 0.5.
    """
    is_before_cutoff = F.col("labelled_at") < timestamp_ntz_literal(cutoff)
    names = rows.select("name").union(votes.select("name")).where(has_name()).distinct()
    train_votes = votes.where(
        is_before_cutoff & has_name() & F.col("is_food").isin(0, 1)
    )
    train_df = with_tokens(train_votes.groupBy("name", "is_food").count())
    if train_df.isEmpty():
        scored = names.withColumn("food_probability", F.lit(0.5))
    else:
        regression = LogisticRegression(
            labelCol="is_food",
            weightCol="count",
            family="binomial",
            regParam=0.002,
            standardization=False,
            maxIter=20,
        )
        model = Pipeline(stages=[build_token_hasher(num_features), regression]).fit(
            train_df
        )
        predictions = PipelineModel.load(save_model(model, out_folder)).transform(
            with_tokens(names)
        )
        scored = predictions.select(
            "name", vector_to_array(F.col("probability"))[1].alias("food_probability")
        )

    labelled = materialize(
        scored.withColumn("label", (F.col("food_probability") >= 0.5).cast("int"))
    )
    test_df = majority_vote_labels(votes).join(
        votes.where(is_before_cutoff).select("name").distinct(), "name", "left_anti"
    )
    report(
        _compute_accuracy(
            labelled.join(test_df, "name"), F.col("label") == F.col("verdict")
        ),
        out_folder,
    )
    return labelled


def classify_groups(
    rows: DataFrame, groups: DataFrame, cutoff: datetime, out_folder: str
) -> DataFrame:
    """Predict the category group of each product that wasn't listed in exactly one group before ``cutoff``.

    Naive Bayes is trained on the remaining products. Related groups differ mostly by niche brands, so every
    term is a separate feature, however rare. ``report`` contains the accuracy on products first seen from
    the cutoff onward.
    """

    def get_group_if_unique(group: Column) -> Column:
        return F.when(F.min(group) == F.max(group), F.min(group))

    is_before_cutoff = F.col("first_seen") < timestamp_ntz_literal(cutoff)
    listed_products = materialize(
        rows.where(has_name())
        .groupBy(LIST_PRODUCT_KEY)
        .agg(F.min("captured_at").alias("first_seen"))
    )
    products = materialize(
        listed_products.join(
            broadcast_if_small(
                materialize(map_datasets_to_groups(listed_products, groups))
            ),
            "dataset",
            "left",
        )
        .groupBy("name")
        .agg(
            get_group_if_unique(F.when(is_before_cutoff, F.col("group_name"))).alias(
                "known_group"
            ),
            F.when(
                ~F.bool_or(is_before_cutoff), get_group_if_unique(F.col("group_name"))
            ).alias("held_out_group"),
        )
        .withColumn("terms", terms("name"))
    )
    train_df = products.dropna(subset=["known_group"]).select(
        "terms", F.col("known_group").alias("label")
    )
    if train_df.isEmpty():
        return empty_table(
            rows.sparkSession, "name string, predicted_group string, confidence double"
        )

    unlabelled = products.where(F.isnull("known_group")).select(
        "name", "held_out_group", "terms"
    )
    predictions = materialize(
        classify_naive_bayes(train_df, unlabelled).withColumnRenamed(
            "label", "predicted_group"
        )
    )
    is_correct = F.col("predicted_group") == F.col("held_out_group")
    report(
        _compute_accuracy(predictions.dropna(subset=["held_out_group"]), is_correct),
        out_folder,
    )
    return predictions.drop("held_out_group")


def estimate_prices(
    rows: DataFrame, cutoff: datetime, out_folder: str, num_features: int = 2**16
) -> DataFrame:
    """Return the median ``actual_price`` and predicted ``expected_price`` of products first priced from ``cutoff`` on.

    A ridge regression is trained on the earlier products to predict log price from the name.
    ``report`` compares its median error with a baseline that always predicts the median price.
    """
    price_history = priced_rows(rows).withColumn(
        "is_early", F.col("captured_at") < timestamp_ntz_literal(cutoff)
    )
    keys = ["name", "is_early"]
    median_prices = compute_medians(
        materialize(histogram(price_history, keys, "sale_amount")), keys, "sale_amount"
    )
    earliest_period_price = F.max_by("lower_median", "is_early").alias("price")
    products = with_tokens(
        median_prices.groupBy("name").agg(
            F.max("is_early").alias("is_early"), earliest_period_price
        )
    )
    train_df = products.where("is_early").withColumn("label", F.log("price"))
    train_stats = compute_medians(
        histogram(train_df, ["is_early"], "price"), ["is_early"], "price"
    ).first()
    if train_stats is None:
        return empty_table(
            rows.sparkSession, "name string, actual_price bigint, expected_price double"
        )

    regression = LinearRegression(
        regParam=1 / train_stats.value_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=20,
    )
    model = Pipeline(stages=[build_token_hasher(num_features), regression]).fit(
        train_df
    )
    predictions = materialize(
        model.transform(products.where(~F.col("is_early"))).select(
            "name",
            F.col("price").alias("actual_price"),
            F.exp("prediction").alias("expected_price"),
        )
    )
    report(_compute_median_errors(predictions, train_stats.lower_median), out_folder)
    return predictions


def _compute_accuracy(test_df: DataFrame, is_correct: Column) -> DataFrame:
    return test_df.agg(
        F.count("*").alias("test_names"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _compute_median_errors(
    predictions: DataFrame, baseline_price: int, scale: int = 10**6
) -> DataFrame:
    """Compute the median absolute log ratio of predicted to actual price for model and baseline, to six decimals."""
    estimates = {
        "median_error": F.col("expected_price"),
        "baseline_median_error": F.lit(baseline_price),
    }
    errors = predictions.select(
        *(
            F.round(scale * F.abs(F.log(estimate / F.col("actual_price")))).alias(name)
            for name, estimate in estimates.items()
        )
    ).unpivot([], None, "figure", "error")
    medians = compute_medians(
        histogram(errors, ["figure"], "error"), ["figure"], "error"
    )
    return medians.agg(
        F.zeroifnull(F.max("value_count")).alias("test_names"),
        *(
            F.max(F.when(F.col("figure") == name, F.col("lower_median") / scale)).alias(
                name
            )
            for name in estimates
        ),
    )
