"""An additive tree ensemble that exposes predictions and SHAP values as column expressions.

Trees are evaluated on Arrow batches instead of being compiled to ``CASE`` expressions: a tuned model has hundreds
of thousands of nodes, far more than Spark's code generation can handle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import reduce
from itertools import accumulate, pairwise
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelmill.models import tree_math
from modelmill.sources.frames import SchemaError
from modelmill.sources.schemas import TREE_NODES

# Trees are broadcast to every task. Their size is bounded by the hyperparameters, regardless of row count.
# This limit (about 500 MB) is ten times the largest model in the default hyperparameter search.
MAX_NODES = 10_000_000
_NODES_PER_PARTITION = 200_000
_VERSIONS_PER_GROUP = 32

NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "category": pa.string(),
        "null_left": pa.bool_(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.int64(),
    }
)


class Forest:
    """A tree ensemble in its storage format: one row per tree, with a ``tree_index`` and a root-first ``nodes`` array.

    Nulls go left if ``null_left`` is set, numbers if they are below ``threshold``, and strings if they equal
    ``category``; everything else goes right. ``cover`` is the number of training rows that reached the node.
    """

    def __init__(self, table: pa.Table):
        self.table = table.select(["tree_index", "nodes"]).sort_by("tree_index")
        self._questions, self._vocabularies, self._trees = _compile_trees(
            self.table["nodes"].combine_chunks()
        )

    @property
    def features(self) -> list[str]:
        """The features used in at least one split."""
        return list(dict.fromkeys(feature for feature, _ in self._questions))

    @property
    def size(self) -> int:
        """The total number of nodes."""
        return sum(len(tree.value) for tree in self._trees)

    @property
    def base_value(self) -> float:
        """The cover-weighted mean output, i.e. the expected prediction when no feature values are known."""
        means = (
            tree.value @ tree.cover / tree.cover[0] if tree.depth else tree.value[0]
            for tree in self._trees
        )
        return float(sum(means))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame whose partitions are small enough to be serialized with a task."""
        chunk_size = max(
            1, _NODES_PER_PARTITION // max(len(tree.value) for tree in self._trees)
        )
        partition_dfs = (
            spark.createDataFrame(
                self.table.slice(start, chunk_size),
                f"tree_index int, nodes {TREE_NODES}",
            ).coalesce(1)
            for start in range(0, len(self._trees), chunk_size)
        )
        return reduce(DataFrame.union, partition_dfs)

    def prediction(self, inputs: Mapping[str, Column] | None = None) -> Column:
        """Return the sum of each row's leaf values. By default, features are read from columns of the same name."""
        trees = self._trees
        vocabularies = self._slot_vocabularies
        as_matrix = tree_math.as_matrix
        predict = tree_math.predict

        @F.arrow_udf("double")
        def tree_sum(*columns: pa.Array) -> pa.Array:
            return pa.array(predict(trees, as_matrix(columns, vocabularies)))

        return tree_sum(*self._slot_columns(inputs))

    def contributions(
        self, inputs: Mapping[str, Column], one_hot: Collection[str] = ()
    ) -> Column:
        """Return an array of exact Shapley values in ``inputs`` order. With ``base_value`` they sum to the prediction.

        Each category of a ``one_hot`` feature is a separate Shapley player, and their values are summed per feature.
        """
        columns = self._slot_columns(inputs)
        player_keys = [
            (feature, category if feature in one_hot else None)
            for feature, category in self._questions
        ]
        player_ids = {
            key: index for index, key in enumerate(dict.fromkeys(player_keys))
        }
        split_player_ids = np.array([player_ids[key] for key in player_keys], np.intp)
        feature_mask = np.array(
            [[feature == name for feature, _ in player_ids] for name in inputs], float
        )
        trees = self._trees
        vocabularies = self._slot_vocabularies
        as_matrix = tree_math.as_matrix
        shapley_values = tree_math.shapley_values

        @F.arrow_udf("array<double>")
        def tree_contributions(*columns: pa.Array) -> pa.Array:
            matrix = as_matrix(columns, vocabularies)
            values = (
                feature_mask
                @ shapley_values(trees, matrix, split_player_ids, feature_mask.shape[1])
            ).T
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(feature_mask), np.int32),
                values.ravel() + 0.0,
            )

        return tree_contributions(*columns)

    def staged_errors(
        self,
        df: DataFrame,
        label_col: str,
        inputs: Mapping[str, Column],
        logistic: bool,
    ) -> DataFrame:
        """Return partial error sums after each boosting round, with one row per partition and ``tree_index``.

        Aggregating within the task avoids sending a prediction per row and tree back to the JVM.
        """
        trees = self._trees
        indexes = self.table["tree_index"].to_numpy()
        vocabularies = [None, *self._slot_vocabularies]
        as_matrix = tree_math.as_matrix
        leaf_values = tree_math.leaf_values

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = 0
            absolute = np.zeros(len(trees))
            squared = np.zeros(len(trees))
            for batch in batches:
                matrix = as_matrix(batch.columns, vocabularies)
                count, raw_scores = count + batch.num_rows, 0.0
                for stage, tree_output in enumerate(leaf_values(trees, matrix[1:])):
                    raw_scores = raw_scores + tree_output
                    error = np.abs(
                        ((1 + np.tanh(raw_scores / 2)) / 2 if logistic else raw_scores)
                        - matrix[0]
                    )
                    absolute[stage] += error.sum()
                    squared[stage] += np.square(error).sum()
            sums = {
                "tree_index": indexes,
                "n": np.full(len(trees), count),
                "absolute": absolute,
                "squared": squared,
            }
            yield pa.record_batch(sums)

        columns = [F.col(label_col).cast("double"), *self._slot_columns(inputs)]
        input_df = df.select(
            *(column.alias(f"_{index}") for index, column in enumerate(columns))
        )
        return input_df.mapInArrow(
            sum_errors, "tree_index int, n bigint, absolute double, squared double"
        )

    @property
    def _slot_vocabularies(self) -> list[pa.Array | None]:
        return [
            pa.array(vocab) if is_text else None
            for (_, is_text), vocab in self._vocabularies.items()
        ] or [None]

    def _slot_columns(self, inputs: Mapping[str, Column] | None) -> list[Column]:
        """Return one column per split feature, regardless of how many of its categories the trees split on."""
        if inputs is None:
            inputs = {name: F.col(name) for name in self.features}
        if missing := [name for name in self.features if name not in inputs]:
            raise SchemaError(
                f"the trees test {', '.join(missing)}, which the inputs lack"
            )
        columns = [
            inputs[name].cast("string" if is_text else "double")
            for name, is_text in self._vocabularies
        ]
        return columns or [F.lit(0.0)]


def load_forests(trees_df: DataFrame) -> Iterator[tuple[str, Forest]]:
    """Yield ``(version_name, forest)`` pairs from one model's trees, collecting them in size-limited batches."""
    node_counts = (
        trees_df.groupBy("version_name").agg(F.sum(F.size("nodes.cover"))).collect()
    )
    for versions in batch_versions_by_size(sorted(node_counts), lambda count: count):
        batch_df = trees_df.filter(F.col("version_name").isin(*versions))
        table = batch_df.select("version_name", "tree_index", "nodes").toArrow()
        yield from (
            (version, Forest(table.filter(pc.equal(table["version_name"], version))))
            for version in versions
        )


def batch_versions_by_size(
    versions: Iterable[tuple[str, Any]], count_nodes: Callable[[Any], int]
) -> Iterator[dict[str, Any]]:
    """Group named versions into consecutive batches small enough to hold in memory and broadcast."""
    batch, total_nodes = {}, 0
    for name, version in versions:
        _check_broadcast_size(num_nodes := count_nodes(version))
        if total_nodes + num_nodes > MAX_NODES or len(batch) == _VERSIONS_PER_GROUP:
            yield batch
            batch, total_nodes = {}, 0
        batch[name], total_nodes = version, total_nodes + num_nodes
    if batch:
        yield batch


def _check_broadcast_size(nodes: int) -> None:
    if nodes > MAX_NODES:
        raise ValueError(
            f"{nodes} tree nodes are too many to broadcast; the limit is {MAX_NODES}"
        )


def _compile_trees(
    trees: pa.ListArray,
) -> tuple[list[tuple[str, str | None]], dict[tuple, list], list[SimpleNamespace]]:
    """Return the (feature, category) split keys, a vocabulary per (feature, is_text) slot, and the trees as arrays."""
    nodes = trees.flatten()
    _check_broadcast_size(len(nodes))

    def fill_nulls(field_name: str, default: object) -> np.ndarray:
        return np.array(nodes.field(field_name).fill_null(default))

    is_leaf = np.array(nodes.field("feature").is_null())
    is_text = np.array(nodes.field("category").is_valid())
    split_key_ids = np.zeros(len(nodes), np.intp)
    split_keys, split_key_ids[~is_leaf] = _index_split_features(nodes.filter(~is_leaf))
    vocabularies, slot_positions = {}, []
    for feature, category in split_keys:
        vocab = vocabularies.setdefault(slot_key := (feature, category is not None), [])
        slot_positions.append((list(vocabularies).index(slot_key), len(vocab)))
        vocab.append(category)
    slots, category_codes = np.array(slot_positions or [(0, 0)])[split_key_ids].T
    arrays = {
        "question": split_key_ids.astype(np.int32),
        "slot": slots.copy(),
        "floor": np.where(is_text, category_codes, -np.inf),
        "threshold": np.where(
            is_text, category_codes + 1, fill_nulls("threshold", 0.0)
        ),
        "null_left": fill_nulls("null_left", False),
        "children": np.stack(
            [fill_nulls("left_child", 0), fill_nulls("right_child", 0)],
            axis=1,
            dtype=np.intp,
        ),
        "value": np.where(is_leaf, fill_nulls("leaf_value", 0.0), 0.0),
        "cover": fill_nulls("cover", 0),
        "is_leaf": is_leaf,
    }
    compiled = []
    for start, stop in pairwise(
        accumulate(trees.value_lengths().to_pylist(), initial=0)
    ):
        tree = SimpleNamespace(
            **{name: array[start:stop] for name, array in arrays.items()}
        )
        tree.children[tree.is_leaf] = np.flatnonzero(tree.is_leaf)[:, None]
        tree.depth = _tree_depth(tree)
        compiled.append(tree)
    return split_keys, vocabularies, compiled


def _index_split_features(
    splits: pa.StructArray,
) -> tuple[list[tuple[str, str | None]], np.ndarray]:
    """Return the distinct (feature, category) pairs of the split nodes, and each node's index into that list."""
    features, categories = (
        pc.dictionary_encode(splits.field(name), "encode")
        for name in ("feature", "category")
    )
    names = features.dictionary.to_pylist()
    values = categories.dictionary.to_pylist()
    pair_codes = np.array(features.indices, np.intp) * len(values) + np.array(
        categories.indices
    )
    unique_codes, indexes = np.unique(pair_codes, return_inverse=True)
    return [
        (names[code // len(values)], values[code % len(values)])
        for code in unique_codes
    ], indexes


def _tree_depth(tree: SimpleNamespace) -> int:
    level = np.zeros(1, np.intp)
    depth = 0
    num_visited = 1
    while (level := tree.children[level[~tree.is_leaf[level]]].ravel()).size:
        depth = depth + 1
        num_visited = num_visited + level.size
        if num_visited > len(tree.is_leaf):
            raise ValueError("a stored tree leads back to one of its own nodes")
    return depth
