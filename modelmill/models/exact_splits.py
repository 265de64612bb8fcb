"""Exact split finding over all distinct values of numeric features, and decision stump boosting built on it.

Sorting every value of every feature for each search would shuffle the whole table a dozen times. Instead, one
aggregation sums the residuals per quantile bucket. Bucket boundaries are valid split candidates, and the sums also
give an upper bound on the gain of any split inside a bucket. Only buckets whose upper bound reaches the best boundary
gain are sorted.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelmill.models.splits import TIE_TOLERANCE, Penalties
from modelmill.operators.quantiles import approximate_quantiles
from modelmill.session import checkpoint_dataframe
from modelmill.sources.frames import literal_frame

_MIN_BUCKETS, _ROWS_PER_BUCKET = 128, 1_000_000
_BOUND_SLACK = 1e-6

_STUMPS_SCHEMA = "array<struct<input: int, threshold: double, null_left: boolean, left_leaf: double, right_leaf: double>>"
_CANDIDATE_BUCKETS_SCHEMA = (
    "input int, bucket int, n_before bigint, sum_before double, "
    "n_null bigint, sum_null double, n_all bigint, sum_all double"
)


class Split(NamedTuple):
    """A candidate split with each side's row count and residual sum. Values below ``threshold`` go left."""

    feature: str
    threshold: float
    null_left: bool
    gain: float
    n_left: int
    n_right: int
    sum_left: float
    sum_right: float


class Stump(NamedTuple):
    feature: str
    threshold: float
    null_left: bool
    left_leaf: float
    right_leaf: float
    train_rmse: float


class ExactSplitter:
    """Finds exact best splits over the rows with a non-null label.

    Each side of a split has leaf value ``sum / (n + l2_penalty)`` and gain ``sum^2 / (n + l2_penalty)``.
    Ties in gain are broken by feature order, then by lowest threshold, then by sending nulls right.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        l2_penalty: float = 1.0,
    ):
        self._features = list(features)
        self._penalty = l2_penalty
        # Adding zero turns -0.0 into 0.0, so that equal values share a bucket.
        double_cols = (
            (F.col(name).cast("double") + 0.0).alias(name)
            for name in (label_col, *features)
        )
        train_df = (
            df.select(*double_cols).filter(F.col(label_col).isNotNull()).persist()
        )
        self._count, self._mean, self._variance = train_df.agg(
            F.count("*"), F.avg(label_col), F.var_pop(label_col)
        ).first()
        num_buckets = max(_MIN_BUCKETS, math.ceil(self._count / _ROWS_PER_BUCKET))
        self._rows = checkpoint_dataframe(
            _assign_quantile_buckets(train_df, self._features, label_col, num_buckets)
        )
        train_df.unpersist()

    def leaves(self, split: Split, learning_rate: float = 1.0) -> tuple[float, float]:
        return (
            learning_rate * split.sum_left / (split.n_left + self._penalty),
            learning_rate * split.sum_right / (split.n_right + self._penalty),
        )

    def best_per_feature(self) -> list[Split]:
        """Return the best split on the mean-centered label for each feature with at least two distinct values."""
        splits_by_feature = defaultdict(list)
        for split in self._search([], per_feature=True):
            splits_by_feature[split.feature].append(split)
        return [
            self._pick(splits_by_feature[name])
            for name in self._features
            if name in splits_by_feature
        ]

    def boost(self, max_stumps: int, learning_rate: float) -> list[Stump]:
        """Greedily fit up to ``max_stumps`` stumps, each to the current residuals, starting from the mean label."""
        stumps, mse = [], self._variance
        while len(stumps) < max_stumps and (
            candidates := self._search(stumps, per_feature=False)
        ):
            split = self._pick(candidates)
            left, right = self.leaves(split, learning_rate)
            sse_reduction = left * (2 * split.sum_left - left * split.n_left)
            sse_reduction += right * (2 * split.sum_right - right * split.n_right)
            mse = max(mse - sse_reduction / self._count, 0.0)
            stumps.append(
                Stump(
                    split.feature,
                    split.threshold,
                    split.null_left,
                    left,
                    right,
                    math.sqrt(mse),
                )
            )
        return stumps

    def _pick(self, splits: Sequence[Split]) -> Split:
        gain_cutoff = max(split.gain for split in splits) * (1 - TIE_TOLERANCE)
        tied = (split for split in splits if split.gain >= gain_cutoff)
        return min(
            tied,
            key=lambda split: (
                self._features.index(split.feature),
                split.threshold,
                split.null_left,
            ),
        )

    def _residual(self, stumps: Sequence[Stump]) -> Column:
        """Build the residual column. Stumps are passed as one array so every search reuses the same generated code."""
        records = [
            {"input": self._features.index(stump.feature), **stump._asdict()}
            for stump in stumps
        ]

        def subtract_stump(residual: Column, stump: Column) -> Column:
            goes_left = F.coalesce(
                F.get("values", stump.input) < stump.threshold, stump.null_left
            )
            return residual - F.when(goes_left, stump.left_leaf).otherwise(
                stump.right_leaf
            )

        return F.aggregate(
            F.from_json(F.lit(json.dumps(records)), _STUMPS_SCHEMA),
            F.col("label") - self._mean,
            subtract_stump,
        )

    def _search(self, stumps: Sequence[Stump], per_feature: bool) -> list[Split]:
        """Return a small candidate set containing the best split of the residuals, overall or per feature."""
        exploded_df = self._rows.withColumn("residual", self._residual(stumps)).select(
            "residual", "values", F.posexplode("buckets").alias("input", "bucket")
        )
        bucket_stats_df = exploded_df.groupBy("input", "bucket").agg(
            F.count("*"), F.sum("residual"), F.sum(F.greatest("residual", F.lit(0.0)))
        )
        stats_by_feature = defaultdict(dict)
        for index, bucket, *stats in bucket_stats_df.collect():
            stats_by_feature[index][bucket] = stats
        gain_bounds = [
            self._outlook(index, bucket_stats)
            for index, bucket_stats in stats_by_feature.items()
        ]
        best_boundary_gain = max(
            (boundary_gain for boundary_gain, _ in gain_bounds), default=0.0
        )
        candidate_buckets = [
            bucket
            for boundary_gain, bucket_bounds in gain_bounds
            for upper_bound, bucket in bucket_bounds
            if upper_bound
            >= (boundary_gain if per_feature else best_boundary_gain)
            * (1 - _BOUND_SLACK)
        ]
        if not candidate_buckets:
            return []
        buckets_df = F.broadcast(
            literal_frame(
                exploded_df.sparkSession, candidate_buckets, _CANDIDATE_BUCKETS_SCHEMA
            )
        )
        return [
            Split(self._features[index], *rest)
            for index, *rest in self._leading_splits(exploded_df, buckets_df).collect()
        ]

    def _outlook(
        self, feature_index: int, bucket_stats: dict
    ) -> tuple[float, list[tuple[float, tuple]]]:
        """Return a feature's best gain at a bucket boundary, and each bucket's gain upper bound and statistics."""
        null_stats = np.array(bucket_stats.pop(None, [0, 0.0])[:2], float)[:, None]
        if not bucket_stats:
            return 0.0, []
        buckets = sorted(bucket_stats)
        counts, sums, positive_sums = np.array(
            [bucket_stats[bucket] for bucket in buckets], float
        ).T
        cumulative = np.cumsum([counts, sums], axis=1)
        preceding = np.pad(cumulative[:, :-1], [(0, 0), (1, 0)])
        totals = cumulative[:, -1:] + null_stats

        def compute_gain(stats_below: np.ndarray) -> np.ndarray:
            left = np.stack([stats_below, stats_below + null_stats], axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = sum(
                    Penalties(self._penalty).worth(*side)
                    for side in (left, totals[:, None] - left)
                )
            return np.nan_to_num(gains, nan=np.inf).max(axis=0)

        # Gain is convex in the left side's count and sum, so its maximum is at a corner of their bounding box.
        corners = product(
            (np.zeros_like(counts), counts - 1), (sums - positive_sums, positive_sums)
        )
        upper_bounds = np.max(
            [compute_gain(preceding + corner) for corner in corners], axis=0
        )
        feature_stats = (
            int(null_stats[0, 0]),
            null_stats[1, 0],
            int(totals[0, 0]),
            totals[1, 0],
        )
        rows = [
            (feature_index, bucket, int(n), total, *feature_stats)
            for bucket, (n, total) in zip(buckets, preceding.T)
        ]
        return compute_gain(preceding)[1:].max(initial=0.0), list(
            zip(upper_bounds, rows)
        )

    def _leading_splits(
        self, exploded_df: DataFrame, buckets_df: DataFrame
    ) -> DataFrame:
        """Return each candidate bucket's splits whose gain ties with its best and exceeds all earlier gains in it."""
        keys = ["input", "bucket"]
        bucket_window = Window.partitionBy(keys)
        preceding_window = bucket_window.orderBy("threshold").rowsBetween(
            Window.unboundedPreceding, -1
        )
        thresholds_df = (
            exploded_df.join(buckets_df, keys, "left_semi")
            .groupBy(*keys, F.get("values", "input").alias("threshold"))
            .agg(F.count("*").alias("n"), F.sum("residual").alias("sum"))
            .withColumns(
                {
                    "n_below": F.sum("n").over(preceding_window),
                    "sum_below": F.sum("sum").over(preceding_window),
                }
            )
            .join(buckets_df, keys)
        )
        candidates_df = (
            thresholds_df.filter("n_before > 0 or n_below > 0")
            .selectExpr("*", "explode(array(false, true)) as null_left")
            .selectExpr(
                "*",
                "n_before + coalesce(n_below, 0) + if(null_left, n_null, 0) as n_left",
                "sum_before + coalesce(sum_below, 0) + if(null_left, sum_null, 0) as sum_left",
            )
            .selectExpr(
                "*", "n_all - n_left as n_right", "sum_all - sum_left as sum_right"
            )
        )
        left, right = (
            F.pow(f"sum_{side}", 2) / (F.col(f"n_{side}") + self._penalty)
            for side in ("left", "right")
        )
        split_window = bucket_window.orderBy("threshold", "null_left")
        max_gain_cols = {
            "earlier": F.max("gain").over(
                split_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "best": F.max("gain").over(
                split_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
        scored_df = candidates_df.withColumn("gain", left + right).withColumns(
            max_gain_cols
        )
        tied_df = scored_df.filter(F.col("gain") >= F.col("best") * (1 - TIE_TOLERANCE))
        return tied_df.filter("earlier is null or gain > earlier").select(
            "input", *Split._fields[1:]
        )


def _assign_quantile_buckets(
    df: DataFrame, features: list[str], label_col: str, num_buckets: int
) -> DataFrame:
    """Return each row's ``label`` with arrays of its feature ``values`` and their quantile ``buckets``.

    Bucket boundaries affect only performance, not the resulting splits.
    """
    edges = {name: {-math.inf, 0.0, math.inf} for name in features}
    for quantile in approximate_quantiles(
        df, features, num_buckets, accuracy=2 * num_buckets
    ).collect():
        edges[quantile.feature].add(quantile.cut_value)
    bucket_cols = [f"_{name}_bucket" for name in features]
    bucketizer = Bucketizer(
        splitsArray=list(map(sorted, edges.values())),
        inputCols=features,
        outputCols=bucket_cols,
    )
    return bucketizer.transform(df).select(
        F.col(label_col).alias("label"),
        F.array(*features).alias("values"),
        F.array(*bucket_cols).cast("array<int>").alias("buckets"),
    )
