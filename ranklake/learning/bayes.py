"""Multinomial naive Bayes with the model stored as a DataFrame, so that vocabulary size is unbounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.operators.distribution import broadcast_if_small, compute_once
from ranklake.workspace import materialize


def classify_naive_bayes(
    train_df: DataFrame, df: DataFrame, smoothing: float = 0.05
) -> DataFrame:
    """Replace the ``terms`` of each row in ``df`` with the most likely ``label`` and its ``confidence``.

    Rows must be distinct. Out-of-vocabulary terms are ignored, and ties go to the first label in sort order.
    The set of labels must fit in a single row.
    """
    term_counts = (
        train_df.select("label", F.explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    log_gain = F.log1p(F.col("count") / smoothing)
    model = materialize(
        term_counts.groupBy("term").agg(
            F.map_from_entries(F.collect_list(F.struct("label", log_gain))).alias(
                "gains"
            )
        )
    )

    # Each in-vocabulary term adds the label's `unseen` log probability, plus a gain if it occurred with that label.
    unseen_log_prob = F.log(
        smoothing / (F.sum(F.size("terms")) + smoothing * max(model.count(), 1))
    )
    label_stats = train_df.groupBy("label").agg(
        F.log(F.count("*")).alias("prior"), unseen_log_prob.alias("unseen")
    )
    label_stats = materialize(
        label_stats.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("labels"))
    )

    def log_likelihood(entry: Column) -> Column:
        gains = F.sort_array(
            F.transform(
                "gains",
                lambda term_gains: F.coalesce(term_gains[entry["label"]], F.lit(0.0)),
            )
        )
        return F.aggregate(
            gains,
            entry["prior"] + F.size("gains") * entry["unseen"],
            lambda acc, gain: acc + gain,
        )

    keys = df.drop("terms").columns
    weighted_terms = df.select(*keys, F.explode_outer("terms").alias("term")).join(
        broadcast_if_small(model), "term", "left"
    )
    gains_per_row = (
        weighted_terms.groupBy(keys)
        .agg(F.collect_list("gains").alias("gains"))
        .withColumn("labels", label_stats.scalar())
    )
    scored = compute_once(gains_per_row, scores=F.transform("labels", log_likelihood))
    scored = scored.withColumn("best", F.array_max("scores"))
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
    )
    predicted_label = F.element_at(
        "labels.label", F.array_position("scores", F.col("best")).cast("int")
    )
    return scored.select(
        *keys, predicted_label.alias("label"), (1 / normalizer).alias("confidence")
    )
