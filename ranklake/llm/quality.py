"""A document classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses only text features and the other only metadata. In each round, both score the remaining
documents, and each one's most confident predictions become pseudo-labels for the other. Confidence is calibrated on
a labelled holdout set, so an uninformative view never reaches the threshold and contributes no pseudo-labels. The
same holdout set determines each view's weight in the final score.

Scoring is a single pass over materialized features with no shuffle. Only a bounded number of training examples is
collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import Ragged
from ranklake.llm.linear import SparseRows, fit_calibration, fit_svm, probability
from ranklake.llm.quality_features import NUM_FEATURES, VIEWS
from ranklake.operators.distribution import shuffled
from ranklake.operators.ranking import top_n_per_group

# The smoothing pseudo-count (in documents), and the chi-squared statistic at which a feature's weight is halved.
_SMOOTHING, _HALF_EVIDENCE = 4, 20
_MIN_EXAMPLES_FOR_HOLDOUT = 20
_HEATS = 64


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are used, with a quarter held out for calibration. Training runs for
    ``exchanges`` rounds. In each, a view pseudo-labels up to ``growth`` documents per class whose predicted
    probability is at least ``confidence``.
    """

    max_labelled: int = 8000
    exchanges: int = 3
    growth: int = 200
    confidence: float = 0.95


class ViewClassifier(NamedTuple):
    """A calibrated linear classifier for one view. ``taught`` counts the pseudo-labels received from the other view."""

    weights: np.ndarray
    intercept: float
    taught: int

    def log_odds(self, features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        indices = Ragged.of(features, "<u4")
        return (
            Ragged(
                self.weights[indices.values].astype(np.float64), indices.bounds
            ).sums()
            + self.intercept
        )


class CoTrainedClassifier(NamedTuple):
    """An ensemble of one classifier per view in ``VIEWS``. ``blend`` holds their log-odds weights and an intercept."""

    views: tuple[ViewClassifier, ...]
    blend: np.ndarray

    def scores(self) -> Column:
        """Return a struct column of ``text``, ``metadata`` and ``combined`` probabilities.

        Apply it to the output of ``extract_document_views``. Each row is scored independently, regardless of its id.
        Null text is treated as empty, and null metadata as a distinct value.
        """

        @F.arrow_udf("text double, metadata double, combined double")
        def score(text: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = _log_odds(self.views, text, metadata)
            probabilities = probability(
                np.vstack([logits[:, :-1].T, logits @ self.blend])
            )
            return pa.StructArray.from_arrays(list(probabilities), [*VIEWS, "combined"])

        return score(*VIEWS)


def co_train(
    views: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> CoTrainedClassifier:
    """Co-train a classifier to predict the binary (0 or 1) column ``label_col`` of ``labels``.

    ``views`` is the materialized output of ``extract_document_views`` and is joined to ``labels`` on ``doc_id``.
    Labels are resolved by majority vote; documents with a tie, only null labels or a null id are unlabelled.
    Examples are deduplicated by id. If there are no labels, every score is 0.5.
    """
    labelled = _sample_labelled_examples(views, labels, label_col, config.max_labelled)
    holdout_size = len(labelled) // 4
    calibration_set, seed_set = (
        (labelled[:holdout_size], labelled[holdout_size:])
        if holdout_size >= _MIN_EXAMPLES_FOR_HOLDOUT
        else [labelled] * 2
    )
    pseudo_labels = dict.fromkeys(VIEWS, seed_set[:0])
    classifiers = {
        view: _fit_view_classifier(view, seed_set, pseudo_labels[view], calibration_set)
        for view in VIEWS
    }

    for _ in range(config.exchanges):
        used_ids = pa.concat_tables([labelled, *pseudo_labels.values()])[
            "doc_id"
        ].to_numpy()
        predictions = _select_pseudo_labels(views, classifiers, used_ids, config)
        for student_view in set(predictions["pupil"].to_pylist()):
            new_examples = (
                predictions.filter(pc.field("pupil") == student_view)
                .select(seed_set.column_names)
                .cast(seed_set.schema)
            )
            pseudo_labels[student_view] = pa.concat_tables(
                [pseudo_labels[student_view], new_examples]
            )
            classifiers[student_view] = _fit_view_classifier(
                student_view, seed_set, pseudo_labels[student_view], calibration_set
            )

    final_classifiers = tuple(classifiers.values())
    logits = _log_odds(final_classifiers, *(calibration_set[view] for view in VIEWS))
    return CoTrainedClassifier(
        final_classifiers, fit_calibration(logits, calibration_set["label"].to_numpy())
    )


def _log_odds(
    classifiers: tuple[ViewClassifier, ...], *features: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return a matrix with one log-odds column per view and a column of ones for the intercept."""
    return np.column_stack(
        [
            *map(ViewClassifier.log_odds, classifiers, features),
            np.ones(len(features[0])),
        ]
    )


def _sample_labelled_examples(
    views: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> pa.Table:
    """Sample up to ``max_examples`` labelled documents, returning ``doc_id``, ``label`` and the view features."""
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("share"))
        .where("share != 0.5")
    )
    matched = votes.join(shuffled(views.select("doc_id")), "doc_id", "left_semi")
    sampled = (
        matched.orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        .select("doc_id", (F.col("share") > 0.5).alias("label"))
    )
    return _collect_examples(views, sampled)


def _collect_examples(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Join a bounded set of ``selected`` rows to ``views`` and collect them in deterministic pseudorandom order."""
    examples = top_n_per_group(
        views.join(F.broadcast(selected), "doc_id"), selected.columns, VIEWS, 1
    )
    sort_key = F.xxhash64("doc_id", *selected.columns).alias("order")
    return (
        examples.select(*selected.columns, *VIEWS, sort_key)
        .toArrow()
        .sort_by("order")
        .drop_columns("order")
    )


def _select_pseudo_labels(
    views: DataFrame,
    classifiers: dict[str, ViewClassifier],
    used_ids: np.ndarray,
    config: CoTrainingConfig,
) -> pa.Table:
    """Select each view's most confident predictions per class as pseudo-labels, excluding ``used_ids``.

    The ``pupil`` column names the student view, which will be trained on the example.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(~np.isin(batch["doc_id"].to_numpy(), used_ids))
            for teacher_view, student_view in (VIEWS, VIEWS[::-1]):
                logits = classifiers[teacher_view].log_odds(batch[teacher_view])
                prediction_cols = {
                    "pupil": pa.repeat(student_view, len(batch)),
                    "label": logits > 0,
                    "certainty": np.abs(logits),
                }
                predictions = pa.record_batch(
                    {
                        "heat": batch["heat"],
                        "doc_id": batch["doc_id"],
                        **prediction_cols,
                    }
                )
                yield predictions.filter(
                    probability(np.abs(logits)) >= config.confidence
                )

    # Two-stage top-N: rank within salt buckets (``heat``) first, so the final ranking sees a bounded number of rows.
    salted = views.dropna(subset="doc_id").select(
        (F.spark_partition_id() % _HEATS).alias("heat"), "doc_id", *VIEWS
    )
    candidates = salted.mapInArrow(
        predict_batches,
        "heat int, doc_id bigint, pupil string, label boolean, certainty double",
    )
    for group_cols in (["pupil", "label", "heat"], ["pupil", "label"]):
        candidates = top_n_per_group(
            candidates, group_cols, [F.desc("certainty"), "doc_id"], config.growth
        ).drop("position")
    return _collect_examples(views, candidates.select("doc_id", "label", "pupil"))


def _fit_view_classifier(
    view: str, seed_set: pa.Table, pseudo_labels: pa.Table, calibration_set: pa.Table
) -> ViewClassifier:
    examples = pa.concat_tables([seed_set, pseudo_labels])
    features = Ragged.of(examples[view], "<u4")
    labels = examples["label"].to_numpy()
    scales = np.append(_log_count_ratios(features, labels), 1)
    # Append a constant feature to every example as the SVM bias term.
    with_bias = Ragged.of_lengths(
        np.insert(features.values, features.bounds[1:], NUM_FEATURES),
        features.lengths + 1,
    )
    weights = scales * fit_svm(
        SparseRows(with_bias, scales[with_bias.values]), labels, NUM_FEATURES + 1
    )
    uncalibrated = ViewClassifier(weights[:-1], weights[-1], len(pseudo_labels))
    slope, intercept = fit_calibration(
        _log_odds((uncalibrated,), calibration_set[view]),
        calibration_set["label"].to_numpy(),
    )
    return ViewClassifier(
        (slope * uncalibrated.weights).astype(np.float32),
        slope * uncalibrated.intercept + intercept,
        uncalibrated.taught,
    )


def _log_count_ratios(features: Ragged, labels: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio (Wang and Manning, 2012), shrunk towards zero when chi-squared is low.

    Scaling by these ratios lets a few discriminative words outweigh the thousands of others in a long document.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    doc_freq = np.bincount(features.values, minlength=NUM_FEATURES) + _SMOOTHING
    positive_rate = (
        np.bincount(features.values[labels[features.owners]], minlength=NUM_FEATURES)
        + _SMOOTHING * prior
    ) / doc_freq
    chi_squared = doc_freq * (positive_rate - prior) ** 2 / (prior * (1 - prior))
    return (
        np.log(positive_rate / (1 - positive_rate) * (1 - prior) / prior)
        * chi_squared
        / (chi_squared + _HALF_EVIDENCE)
    )
