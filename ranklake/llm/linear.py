"""Linear support vector machines and their calibration, fitted to bounded samples of labelled rows."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import Ragged
from ranklake.llm.tables import join_summary
from ranklake.operators.ranking import top_n_per_group

_MAX_EPOCHS = 50
_MAX_NEWTON_STEPS = 50


class SparseRows(NamedTuple):
    """Sparse feature vectors: the distinct feature ``indices`` of each row and their corresponding ``values``."""

    indices: Ragged
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.indices.take(row_indices),
            Ragged(self.values, self.indices.bounds).take(row_indices).values,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return Ragged(
            weights[self.indices.values] * self.values, self.indices.bounds
        ).sums()


def sample_per_group(df: DataFrame, group_col: str, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows per group: those with the smallest ``draw``, a 64-bit hash.

    Adds each row's 1-based ``position`` within its group. Groups are counted first to prefilter the rows, so that
    little more than the sample is shuffled.
    """
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("group_size"))
    uniform = F.col("draw") / 2.0**64 + 0.5
    candidates = join_summary(df, group_sizes, group_col).where(
        uniform * F.col("group_size") <= 1.2 * size + 100
    )
    return top_n_per_group(candidates.drop("group_size"), [group_col], ["draw"], size)


def fit_svm(
    features: SparseRows, is_positive: np.ndarray, num_features: int, cost: float = 1.0
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    signed_values = Ragged(
        features.values
        * np.repeat(np.where(is_positive, 1.0, -1.0), features.indices.lengths),
        features.indices.bounds,
    )
    indices = Ragged(features.indices.values.astype(np.intp), features.indices.bounds)
    examples = [
        (indices.row(row), signed_values.row(row)) for row in range(len(is_positive))
    ]
    ridge = 0.5 / cost
    hessian_diag = (
        Ragged(signed_values.values**2, signed_values.bounds).sums() + ridge
    ).tolist()
    weights = np.zeros(num_features)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)).tolist():
            feature_indices, values = examples[row]
            gradient = (
                float(weights.take(feature_indices) @ values) - 1 + ridge * duals[row]
            )
            if gradient < 0 or duals[row]:
                step = max(-duals[row], -gradient / hessian_diag[row])
                duals[row] += step
                weights[feature_indices] += step * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < 0.1:
            break
    return weights


def fit_calibration(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit coefficients that map a matrix of margins to log odds (Platt, 1999). Add a column of ones for an intercept.

    Targets are smoothed away from 0 and 1, with less smoothing for larger samples. This keeps the coefficients
    finite even when the margins separate the classes perfectly.
    """
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    ridge = 1e-3
    coefficients = np.zeros(margins.shape[1])

    def loss(candidate: np.ndarray) -> float:
        log_odds = margins @ candidate
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + ridge / 2 * candidate @ candidate

    for _ in range(_MAX_NEWTON_STEPS):
        probs = probability(margins @ coefficients)
        hessian = (margins.T * probs * (1 - probs)) @ margins + ridge * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian, margins.T @ (probs - targets) + ridge * coefficients
        )
        while np.abs(step).max() > 1e-6 and loss(coefficients - step) > loss(
            coefficients
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() <= 1e-6:
            break
    return coefficients


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
