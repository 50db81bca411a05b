"""Forecast a product's rank and dropout probability at its list's next daily close."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklake.functions.clock import timestamp_ntz_literal
from ranklake.history.views import CAPTURE_KEY, LIST_PRODUCT_KEY, sightings
from ranklake.learning.common import report
from ranklake.workspace import materialize


def closing_positions(rows: DataFrame) -> DataFrame:
    """Return each closing sighting with its point-in-time features and next-day outcome.

    The outcome columns are ``next_close_at`` (null without a capture on the next calendar day), ``stayed``
    and ``next_rank``. No other column uses data captured after the sighting.
    """
    day = F.col("captured_at").cast("date").alias("day")
    dataset_next_day_window = (
        Window.partitionBy("dataset").orderBy(F.unix_date("day")).rangeBetween(1, 1)
    )
    closing_captures = materialize(
        rows.groupBy(CAPTURE_KEY)
        .agg(F.greatest(F.max("row_index") + 1.0, F.lit(1)).alias("list_size"))
        .groupBy("dataset", day)
        .agg(
            F.max("captured_at").alias("captured_at"),
            F.max_by("list_size", "captured_at").alias("list_size"),
        )
        .withColumn("next_close_at", F.max("captured_at").over(dataset_next_day_window))
    )
    closing_sightings = sightings(
        rows.join(closing_captures, CAPTURE_KEY),
        "day",
        "rank_no",
        "list_size",
        "next_close_at",
    )
    product_window = Window.partitionBy(LIST_PRODUCT_KEY).orderBy(F.unix_date("day"))
    previous_day_window = product_window.rangeBetween(-1, -1)
    past_week_window = product_window.rangeBetween(-6, 0)
    next_day_window = product_window.rangeBetween(1, 1)
    return materialize(
        closing_sightings.withColumns(
            {
                "depth": F.col("row_index") / F.col("list_size"),
                "previous_rank": F.max("rank_no").over(previous_day_window),
                "mean_rank": F.avg("rank_no").over(past_week_window),
                "days_listed": F.count("*").over(past_week_window),
                "stayed": F.count("*").over(next_day_window) > 0,
                "next_rank": F.max("rank_no").over(next_day_window),
            }
        )
    )


def forecast_ranks(rows: DataFrame, cutoff: datetime, out_folder: str) -> DataFrame:
    """Forecast the next day's closing rank, as ``predicted_rank``, for each ranked closing sighting from ``cutoff`` on.

    A linear regression models mean reversion towards the middle of the list and towards the
    product's own recent ranks. ``report`` compares its RMSE with a no-change baseline.
    """
    rank = F.col("rank_no")
    size = F.col("list_size")
    depth = F.col("depth")

    def clipped_rank_delta(rank_col: str) -> Column:
        """Return the change in rank, clipped to the list size so that an erroneous rank can't skew the fit."""
        return F.greatest(-size, F.least(size, F.zeroifnull(F.col(rank_col) - rank)))

    features = {
        "size": size,
        "place": size * depth,
        "place_by_depth": size * depth**2,
        "place_by_depth_squared": size * depth**3,
        "to_previous": clipped_rank_delta("previous_rank"),
        "to_mean": clipped_rank_delta("mean_rank"),
    }
    positions = _assemble_features(
        closing_positions(rows).dropna(subset=["rank_no"]), features
    )
    has_known_outcome = _outcome_known_by(cutoff) & F.isnotnull("next_rank")
    train_df = positions.where(has_known_outcome).withColumn(
        "label", clipped_rank_delta("next_rank")
    )
    scored = positions.where(F.col("captured_at") >= timestamp_ntz_literal(cutoff))
    if train_df.isEmpty():
        scored = scored.withColumn("prediction", F.lit(0.0))
    else:
        scored = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(train_df)
            .transform(scored)
        )
    forecast = scored.withColumn(
        "predicted_rank", F.greatest(rank + F.col("prediction"), F.lit(1.0))
    )

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("next_rank")) ** 2))

    metrics = forecast.agg(
        F.count("next_rank").alias("test_rows"),
        compute_rmse("predicted_rank").alias("error"),
        compute_rmse("rank_no").alias("baseline_error"),
    )
    report(metrics, out_folder)
    return forecast.select(
        "dataset", "day", "name", rank.alias("current_rank"), "predicted_rank"
    )


def predict_dropouts(rows: DataFrame, cutoff: datetime, out_folder: str) -> DataFrame:
    """Predict the ``dropout_probability`` at the next day's close for each closing sighting from ``cutoff`` on.

    A logistic regression is trained on the product's depth in the list and its recent history there.
    ``report`` contains the area under the ROC curve. Without training data, every probability is 0.5.
    """
    depth = F.col("depth")
    features = {
        "depth": depth,
        "near_end": depth**4,
        "at_end": depth**16,
        "log_size": F.log("list_size"),
        "newness": 1 / F.col("days_listed"),
        "climb": F.zeroifnull(F.log(F.col("mean_rank") / F.col("rank_no"))),
    }
    positions = _assemble_features(closing_positions(rows), features).withColumn(
        "label", (~F.col("stayed")).cast("double")
    )
    train_df = positions.where(_outcome_known_by(cutoff))
    scored = positions.where(F.col("captured_at") >= timestamp_ntz_literal(cutoff))
    if train_df.isEmpty():
        scored = scored.withColumn("dropout_probability", F.lit(0.5))
    else:
        model = LogisticRegression(family="binomial", regParam=0.001, maxIter=15).fit(
            train_df
        )
        # Score manually: the model's training summary holds the session, which isn't serializable after observe().
        margin = sum(
            (
                float(weight) * F.col(name)
                for name, weight in zip(features, model.coefficients)
            ),
            F.lit(0.0),
        )
        scored = scored.withColumn(
            "dropout_probability", 1 / (1 + F.exp(-(margin + model.intercept)))
        )

    test_df = scored.dropna(subset=["next_close_at"])
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="dropout_probability"
    ).evaluate(test_df)
    auc_if_defined = F.when(F.min("label") < F.max("label"), auc)
    report(
        test_df.agg(
            F.count("*").alias("test_rows"), auc_if_defined.alias("area_under_curve")
        ),
        out_folder,
    )
    return scored.select("dataset", "day", "name", "row_index", "dropout_probability")


def _outcome_known_by(cutoff: datetime) -> Column:
    return F.col("next_close_at").cast("date") < cutoff.date()


def _assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.withColumns(features)
    )
