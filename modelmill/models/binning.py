"""Feature binning: encode training values as integer codes, each representing one candidate split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelmill.operators.ordered import with_running_totals
from modelmill.operators.quantiles import value_counts
from modelmill.operators.ranking import top_n_per_group
from modelmill.operators.reshape import unpivot_columns
from modelmill.sources.frames import literal_frame

# Features above this cardinality are aggregated by a shuffle instead of in the histogram. Both give the same trees.
MAX_HISTOGRAM_CATEGORIES = 512


@dataclass(frozen=True)
class Resolution:
    """The number of quantile bins per numeric feature. Every category is a split candidate, however rare."""

    numeric_bins: int = 256

    def __post_init__(self):
        if self.numeric_bins < 2:
            raise ValueError("a split needs at least two numeric bins")


DEFAULT_RESOLUTION = Resolution()


class Bins:
    """Encodes numeric values by bin and categories by hash rank, or by raw hash for high-cardinality features."""

    def __init__(
        self,
        df: DataFrame,
        numeric: Sequence[str],
        text: Sequence[str],
        resolution: Resolution,
    ):
        self._rows = df
        self._numeric = list(numeric)
        self._text = list(text)
        lower_edges = (
            _compute_lower_edges(df, numeric, resolution.numeric_bins)
            if numeric
            else {}
        )
        category_rows = (
            self._first_categories(MAX_HISTOGRAM_CATEGORIES + 1) if text else []
        )
        self._category_of = {row.hash: row.value for row in category_rows}
        hashes_by_feature = [
            np.array(
                [row.hash for row in category_rows if row.column_name == name], np.int64
            )
            for name in text
        ]

        self.edges = [np.array(values, float) for values in lower_edges.values()]
        self.edges += [
            hashes if len(hashes) <= MAX_HISTOGRAM_CATEGORIES else None
            for hashes in hashes_by_feature
        ]
        self.layout = SimpleNamespace(
            is_text=np.arange(len(self.edges)) >= len(numeric),
            wide=np.array([edges is None for edges in self.edges]),
            offsets=np.cumsum(
                [0, *(2 if edges is None else len(edges) + 1 for edges in self.edges)]
            ),
        )

    def columns(self) -> list[Column]:
        """Return the feature columns to look up in ``edges``: numeric features as doubles, text features as hashes."""
        numeric_columns = (
            F.col(name).cast("double").alias(name) for name in self._numeric
        )
        return [
            *numeric_columns,
            *(_hash_category(F.col(name)).alias(name) for name in self._text),
        ]

    def tests(self, inputs: np.ndarray, codes: np.ndarray) -> list[pa.Array]:
        """Decode splits into the feature, threshold and category fields of stored nodes. Input -1 marks a leaf."""
        thresholds = np.zeros(len(codes))
        hashes = np.zeros(len(codes), np.int64)
        for feature_index, edges in enumerate(self.edges):
            node_indices = np.flatnonzero(inputs == feature_index)
            if self.layout.is_text[feature_index]:
                hashes[node_indices] = (
                    codes[node_indices]
                    if edges is None
                    else edges[codes[node_indices] - 1]
                )
            else:
                thresholds[node_indices] = edges[codes[node_indices]]
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        return [
            pa.array([*self._numeric, *self._text]).take(
                pa.array(inputs, mask=inputs < 0)
            ),
            pa.array(thresholds, mask=(inputs < 0) | (hashes > 0)),
            pa.array(self._categories_with(unique_hashes.tolist()), pa.string()).take(
                inverse_indices
            ),
        ]

    def _first_categories(self, count: int) -> list[Row]:
        categories_df = top_n_per_group(
            self._categories(), ["column_name"], ["hash"], count
        )
        return sorted(categories_df.select("hash", "column_name", "value").collect())

    def _categories_with(self, hashes: list[int]) -> list[str | None]:
        """Look up categories by hash. For high-cardinality features, fetch only the categories used in splits."""
        if missing_hashes := [
            (value,) for value in hashes if value and value not in self._category_of
        ]:
            missing_df = F.broadcast(
                literal_frame(self._rows.sparkSession, missing_hashes, "hash bigint")
            )
            self._category_of.update(
                self._categories()
                .join(missing_df, "hash")
                .select("hash", "value")
                .collect()
            )
        return [self._category_of.get(value) for value in hashes]

    def _categories(self) -> DataFrame:
        unpivoted_df = unpivot_columns(
            self._rows, [], {name: F.col(name) for name in self._text}, "column_name"
        )
        return (
            unpivoted_df.dropna()
            .distinct()
            .withColumn("hash", _hash_category(F.col("value")))
        )


def _hash_category(category: Column) -> Column:
    """Hash a category to a positive integer, reserving 0 for null."""
    return F.when(category.isNull(), 0).otherwise(
        F.shiftrightunsigned(F.xxhash64(category), 2) + 1
    )


def _compute_lower_edges(
    df: DataFrame, columns: Sequence[str], count: int
) -> dict[str, list[float]]:
    """Compute lower bin edges from exact quantiles. A quantile sketch could make the model depend on partitioning."""
    cumulative_df = with_running_totals(
        value_counts(df, columns).dropna(), ["column_name"], ["value"], ["n"]
    )
    # Bin by midrank so that a frequent value gets its own bin.
    bin_index = F.floor(
        (F.col("n_running") - F.col("n") / 2) / F.col("n_total") * count
    )
    lower_edges = {name: [] for name in columns}
    for name, _, value in sorted(
        cumulative_df.groupBy("column_name", bin_index).min("value").collect()
    ):
        lower_edges[name].append(value)
    return lower_edges
