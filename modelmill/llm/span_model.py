"""Gradient-boosted classifier for candidate spans, with calibrated probabilities and per-kind thresholds.

Spark extracts candidates and features from a bounded number of annotated texts and counts the distinct feature vectors.
The trees are fitted using those counts as weights, then compiled to one column expression so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.llm.frames import let, null_to_empty
from modelmill.llm.span_candidates import KINDS, find_candidate_spans, features
from modelmill.session import checkpoint_dataframe
from modelmill.sources.files import Folder

MAX_ANNOTATED_TEXTS = 12_000

_CALIBRATION_MODULUS = 4
_LEAF_PENALTY = 1.0


class Split(NamedTuple):
    """A tree node that routes ``feature`` values <= ``limit`` to ``low``. Each child is a split or a leaf value."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class SpanModel:
    """A span classifier whose predicted probability is ``sigmoid(slope * sum(tree outputs) + intercept)``."""

    trees: tuple[Split | float, ...]
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        *,
        max_texts: int = MAX_ANNOTATED_TEXTS,
        n_estimators: int = 24,
        max_depth: int = 4,
        learning_rate: float = 0.5,
        min_precision: float = 0.98,
    ) -> SpanModel:
        """Fit on up to ``max_texts`` hash-sampled rows of ``text`` and ground-truth ``spans`` (kind, start, end).

        A quarter of the texts is held out for Platt scaling and threshold selection. Each kind gets the lowest
        threshold of at least 0.5 that reaches ``min_precision``. A kind that never reaches it, or has no examples, is
        never selected.
        """
        candidate_counts = sorted(
            _count_candidates_by_features(annotated_df, max_texts).collect()
        )
        if not candidate_counts:
            return cls((), 0.0, 0.0, (np.inf,) * len(KINDS))

        feature_matrix, kinds, labels, is_holdout, weights = map(
            np.array, zip(*candidate_counts)
        )
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_estimators):
            probs, train_weights = _logistic(margins), weights * ~is_holdout
            tree, predictions = _fit_tree(
                feature_matrix,
                train_weights * (labels - probs),
                train_weights * probs * (1 - probs),
                max_depth,
                learning_rate,
            )
            trees.append(tree)
            margins += predictions
        slope, intercept = _fit_calibration(
            margins[is_holdout], labels[is_holdout], weights[is_holdout]
        )
        probs = _logistic(slope * margins + intercept)
        kind_masks = (is_holdout & (kinds == kind) for kind in range(len(KINDS)))
        thresholds = (
            _select_threshold(probs[mask], labels[mask], weights[mask], min_precision)
            for mask in kind_masks
        )
        return cls(tuple(trees), slope, intercept, tuple(thresholds))

    def save(self, folder: Folder) -> None:
        """Save the model to a new ``folder``. Only numeric parameters are written, never the annotated texts."""
        folder.create_json("model.json", vars(self))

    @classmethod
    def load(cls, folder: Folder) -> SpanModel:
        saved = folder.read_json("model.json")
        return cls(
            tuple(map(_deserialize_tree, saved["trees"])),
            saved["slope"],
            saved["intercept"],
            tuple(saved["thresholds"]),
        )

    def probability(self, candidate: Column) -> Column:
        def compute_margin(feature_vector):
            tree_outputs = F.array(
                *(_tree_to_column(tree, feature_vector) for tree in (*self.trees, 0.0))
            )
            return F.aggregate(tree_outputs, F.lit(0.0), lambda acc, x: acc + x)

        return 1 / (
            1
            + F.exp(
                -self.slope * let(features(candidate), compute_margin) - self.intercept
            )
        )

    def selects(self, candidate: Column) -> Column:
        return self.probability(candidate) >= F.get(
            F.lit(list(self.thresholds)), candidate["kind"]
        )


def _count_candidates_by_features(annotated_df: DataFrame, max_texts: int) -> DataFrame:
    """Count the candidates not marked certain, grouped by feature vector, kind, label and holdout flag."""
    texts_df = annotated_df.select(
        null_to_empty("text").alias("text"), "spans"
    ).withColumn("lot", F.xxhash64("text"))
    num_partitions = texts_df.sparkSession.sparkContext.defaultParallelism
    texts_df = checkpoint_dataframe(
        texts_df.orderBy("lot").limit(max_texts).repartition(num_partitions)
    )
    span = F.col("span")
    kind = F.get(F.lit(list(KINDS)), span.kind)
    is_positive = F.exists(
        "spans",
        lambda gold: (gold.kind == kind)
        & (gold.start == span.start)
        & (gold.end == span.end),
    )
    candidates_df = texts_df.withColumn(
        "span", F.explode_outer(find_candidate_spans(F.col("text")))
    ).filter(~span.certain)
    is_holdout = F.col("lot") % _CALIBRATION_MODULUS == 0
    return candidates_df.groupBy(
        features(span), span.kind, is_positive.eqNullSafe(True), is_holdout
    ).count()


def _deserialize_tree(saved: list | float) -> Split | float:
    if not isinstance(saved, list):
        return saved
    feature, threshold, left, right = saved
    return Split(feature, threshold, _deserialize_tree(left), _deserialize_tree(right))


def _tree_to_column(node: Split | float, feature_vector: Column) -> Column:
    if not isinstance(node, Split):
        return F.lit(node)
    return F.when(
        feature_vector[node.feature] <= node.limit,
        _tree_to_column(node.low, feature_vector),
    ).otherwise(_tree_to_column(node.high, feature_vector))


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_tree(
    feature_matrix: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> tuple:
    """Fit a tree that takes one Newton step on the logistic loss. Return the tree and its prediction for each row."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if max_depth:
        left_residual, left_hessian = (
            np.array(
                [
                    np.bincount(column, weights, feature_matrix.max() + 1).cumsum()
                    for column in feature_matrix.T
                ]
            )
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (
            left_hessian + _LEAF_PENALTY
        ) - residual_sum**2 / (hessian_sum + _LEAF_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _LEAF_PENALTY
        )
        if gains.max() > 1:
            feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
            predictions = np.zeros(len(feature_matrix))
            children = []
            for mask in (
                feature_matrix[:, feature] <= threshold,
                feature_matrix[:, feature] > threshold,
            ):
                child, predictions[mask] = _fit_tree(
                    feature_matrix[mask],
                    residuals[mask],
                    hessians[mask],
                    max_depth - 1,
                    learning_rate,
                )
                children.append(child)
            return Split(feature, threshold, *children), predictions
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + _LEAF_PENALTY))
    return leaf_value, np.full(len(feature_matrix), leaf_value)


def _fit_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on the margins. Label smoothing keeps the coefficients finite on separable data."""
    positives = weights[labels].sum()
    negatives = weights[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _logistic(coefficients @ design_matrix)
        hessian = design_matrix * (
            weights * probs * (1 - probs)
        ) @ design_matrix.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix @ (weights * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray, min_precision: float
) -> float:
    for threshold in (0.5, *np.unique(probs[probs > 0.5]) - 1e-9):
        selected_weights = weights * (probs >= threshold)
        if (
            selected_weights.any()
            and selected_weights[labels].sum() >= min_precision * selected_weights.sum()
        ):
            return float(threshold)
    return np.inf
