"""Data-parallel gradient boosting with L2 leaf regularization and a learned default direction for nulls.

MLlib's boosted trees support neither. Training rows are binned once and cached on the executors, and each model's trees
are grown sequentially. Several models can share the same passes, each adding one tree per round:

- Each pass sums residuals by open leaf and bin code, then merges the sums with a tree reduction. Only that histogram is
  returned to the driver, and its size is independent of the row count.
- Features with too many categories for a histogram are aggregated by a shuffle that returns only each leaf's best split.
- Once non-root leaves hold at most a fixed number of values, a single shuffle by leaf lets tasks finish their subtrees
  in parallel (Panda et al., 2009). This saves one pass per remaining level.

All three run the same split search on the same sums, so the size thresholds that select them never affect the trees.
"""

from __future__ import annotations

import heapq
import math
import random
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.models import histograms
from modelmill.models.binning import DEFAULT_RESOLUTION, Bins, Resolution
from modelmill.models.forest import NODE_TYPE, Forest
from modelmill.models.growth import BoostParams, GrowingTree
from modelmill.models.splits import TIE_TOLERANCE, new_leaves
from modelmill.session import PreserializedFunction, checkpoint_folder

SQUARED_ERROR = "squared_error"
LOGISTIC = "logistic"

_MIN_ROWS_PER_TASK = 60_000
_MAX_ROWS_PER_TASK = 2_000_000
_HISTOGRAMS_PER_MERGE = 12
# Histogram cell budget per pass, at 16 bytes per cell. Leaves that do not fit are deferred to the next pass.
_CELLS_PER_PASS = 1 << 22
# Target number of values (rows times features) per subtree task.
_VALUES_PER_SUBTREE_TASK = 1 << 21
# Tasks re-evaluate finished trees until their total depth reaches this limit, then the cached scores are refreshed.
_LEVELS_PER_CACHE = 40
_CACHES_PER_CHECKPOINT = 12


class Booster:
    """Fits any number of models on one binned, cached training set. Supports fitting from multiple threads.

    Use it as a context manager to release the cache. ``keys`` must be unique; they drive partitioning and subsampling.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str,
        numeric: Sequence[str],
        text: Sequence[str] = (),
        objective: str = SQUARED_ERROR,
        resolution: Resolution = DEFAULT_RESOLUTION,
    ):
        if objective not in (SQUARED_ERROR, LOGISTIC):
            raise ValueError(
                f"the objective is {SQUARED_ERROR} or {LOGISTIC}, not {objective}"
            )
        target = F.col(label).cast("double")
        df = df.filter(target.isNotNull())
        self.row_count, mean, variance = df.agg(
            F.count("*"), F.avg(target), F.var_pop(target)
        ).first()
        if not self.row_count or not math.isfinite(variance):
            raise ValueError(
                f"training needs at least one row, and finite values of {label}"
            )
        is_logistic = objective == LOGISTIC
        self._base_score = _log_odds(mean) if is_logistic else mean
        self._least_gain = variance * TIE_TOLERANCE
        self._bins = Bins(df, numeric, text, resolution)
        self.passes = 0

        spark, layout = df.sparkSession, self._bins.layout
        checkpoint_folder(spark)
        self._cores = spark.sparkContext.defaultParallelism
        parallelism = min(self._cores, math.ceil(self.row_count / _MIN_ROWS_PER_TASK))
        self._tasks = max(
            2, parallelism, math.ceil(self.row_count / _MAX_ROWS_PER_TASK)
        )
        self._rows_per_subtree_task = _VALUES_PER_SUBTREE_TASK / len(layout.is_text)
        encoded_df = df.select(
            F.xxhash64(*keys).alias("_draw"), target.alias(label), *self._bins.columns()
        )
        pack_blocks = partial(
            histograms.pack_blocks, edges=self._bins.edges, base_score=self._base_score
        )
        # Use the RDD API for the training passes: query planning would often take longer than the pass itself.
        packed_df = encoded_df.repartition(self._tasks, "_draw").mapInArrow(
            pack_blocks, "block binary"
        )
        self._blocks = packed_df.rdd.map(histograms.unpack_block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._blocks.checkpoint()
        self._blocks.count()

        self._count = _make_task(
            histograms.leaf_histograms, layout=layout, logistic=is_logistic
        )
        self._merge = _make_task(histograms.add_histograms)
        self._sum_categories = _make_task(
            histograms.category_sums,
            layout=layout,
            logistic=is_logistic,
            parts=self._tasks,
        )
        self._search_categories = _make_task(histograms.best_categories, layout=layout)
        self._deal_rows = _make_task(histograms.rows_by_task, logistic=is_logistic)
        self._grow_subtrees = _make_task(histograms.grow_subtrees, layout=layout)

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def fit(self, params: BoostParams) -> Forest:
        """Fit one model; tree 0 is the base score."""
        ((_, forest),) = self.fit_together({"only": params})
        return forest

    def fit_together(
        self, params_by_model: Mapping[str, BoostParams]
    ) -> Iterator[tuple[str, Forest]]:
        """Fit several named models in shared passes over the data, yielding each as soon as it is complete."""
        layout = self._bins.layout
        base_tree = (new_leaves([1], self.row_count, 0), np.array([self._base_score]))
        create_tree = partial(
            GrowingTree,
            layout=layout,
            least_gain=self._least_gain,
            small_leaf=self._rows_per_subtree_task,
        )
        rngs = {
            name: random.Random(params.random_state)
            for name, params in params_by_model.items()
        }
        ensembles = {name: [base_tree] for name in params_by_model}
        with _ScoredBlocks(self._blocks, params_by_model) as score_cache:
            while True:
                for name in [
                    name
                    for name, trees in ensembles.items()
                    if len(trees) > params_by_model[name].n_estimators
                ]:
                    del score_cache.pending[name]
                    yield name, self._forest(ensembles.pop(name))
                if not ensembles:
                    return
                trees = {
                    name: create_tree(
                        params_by_model[name], rngs[name].getrandbits(64) | 1
                    )
                    for name in ensembles
                }
                while active_trees := {
                    name: tree for name, tree in trees.items() if tree.needs_histograms
                }:
                    self._split_large_leaves(score_cache, active_trees)
                self._finish_small_leaves(
                    score_cache,
                    {name: tree for name, tree in trees.items() if len(tree.set_aside)},
                )
                for name, tree in trees.items():
                    nodes, values = tree.finished()
                    ensembles[name].append((nodes, values))
                    routes = histograms.routes_of(nodes, layout.is_text)
                    score_cache.pending[name].append(
                        SimpleNamespace(**vars(routes), value=values)
                    )
                score_cache.end_round()

    def _split_large_leaves(
        self, score_cache: _ScoredBlocks, trees: Mapping[str, GrowingTree]
    ) -> None:
        layout = self._bins.layout
        reduce_depth = math.ceil(math.log(self._tasks, _HISTOGRAMS_PER_MERGE))
        max_leaves = max(1, _CELLS_PER_PASS // (len(trees) * layout.offsets[-1]))
        histogram_requests = {
            name: tree.leaves_to_count(max_leaves) for name, tree in trees.items()
        }
        histograms_rdd = self._scan(score_cache, self._count, histogram_requests)
        merged_histograms = (
            histograms_rdd.treeReduce(self._merge, reduce_depth)
            if reduce_depth > 1
            else reduce(self._merge, histograms_rdd.collect())
        )
        category_requests = {
            name: tree.take_histograms(merged_histograms[name])
            for name, tree in trees.items()
        }
        if layout.wide.any():
            shuffled_rdd = self._scan(
                score_cache, self._sum_categories, category_requests
            ).partitionBy(self._tasks, int)
            for name, splits in shuffled_rdd.mapPartitions(
                partial(self._search_categories, growths=category_requests)
            ).collect():
                trees[name].propose(splits)
        for tree in trees.values():
            tree.split()

    def _finish_small_leaves(
        self, score_cache: _ScoredBlocks, trees: Mapping[str, GrowingTree]
    ) -> None:
        if not trees:
            return
        sizes = np.concatenate([tree.set_aside["count"] for tree in trees.values()])
        # The largest leaf sets a lower bound on the stage's runtime, so more tasks would not finish any sooner.
        parallelism = min(self._cores, math.ceil(sizes.sum() / sizes.max()))
        num_tasks = max(
            parallelism, math.ceil(sizes.sum() / self._rows_per_subtree_task)
        )
        assignments = np.split(
            _balance_tasks(sizes, num_tasks),
            np.cumsum([len(tree.set_aside) for tree in trees.values()]),
        )
        subtree_requests = {
            name: tree.for_tasks(tree.set_aside, tasks=task_ids)
            for (name, tree), task_ids in zip(trees.items(), assignments)
        }
        shuffled_rdd = self._scan(
            score_cache, self._deal_rows, subtree_requests
        ).partitionBy(num_tasks, int)
        subtrees = shuffled_rdd.mapPartitions(
            partial(self._grow_subtrees, growths=subtree_requests)
        ).collect()
        for name, tree in trees.items():
            tree.graft(*(nodes for model_name, nodes in subtrees if model_name == name))

    def _scan(
        self,
        score_cache: _ScoredBlocks,
        task: Callable,
        growths: Mapping[str, SimpleNamespace],
    ) -> RDD:
        self.passes += 1
        pending_trees = {name: score_cache.pending[name] for name in growths}
        return score_cache.blocks.mapPartitions(
            partial(task, finished=pending_trees, growths=growths)
        )

    def _forest(self, trees: Sequence[tuple[np.ndarray, np.ndarray]]) -> Forest:
        nodes, values = (np.concatenate(arrays) for arrays in zip(*trees))
        left_child = np.concatenate(
            [np.searchsorted(tree["id"], 2 * tree["id"]) for tree, _ in trees]
        )
        is_leaf = nodes["input"] < 0
        fields = [
            *self._bins.tests(nodes["input"], nodes["code"]),
            pa.array(nodes["null_left"], mask=is_leaf),
            pa.array(left_child, pa.int32(), mask=is_leaf),
            pa.array(left_child + 1, pa.int32(), mask=is_leaf),
            pa.array(values, mask=~is_leaf),
            pa.array(nodes["count"].astype(np.int64)),
        ]
        tree_offsets = np.cumsum([0, *(len(tree) for tree, _ in trees)], dtype=np.int32)
        node_lists = pa.ListArray.from_arrays(
            tree_offsets, pa.StructArray.from_arrays(fields, fields=list(NODE_TYPE))
        )
        return Forest(
            pa.table(
                {
                    "tree_index": np.arange(len(trees), dtype=np.int32),
                    "nodes": node_lists,
                }
            )
        )


class _ScoredBlocks:
    """Tracks the cached blocks and each model's ``pending`` trees, which are finished but not in the cached scores."""

    def __init__(self, blocks: RDD, model_names: Iterable[str]):
        self.blocks = blocks
        self._with_trees = _make_task(histograms.with_trees)
        self.pending: dict[str, list[SimpleNamespace]] = {
            name: [] for name in model_names
        }
        self._caches: deque[RDD] = deque()
        self._generation = 0

    def __enter__(self) -> _ScoredBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def end_round(self) -> None:
        """Unpersist older caches now that this round has materialized the latest one, and refresh the scores if due."""
        self._release(keep=1)
        if (
            sum(max(tree.depth, 1) for trees in self.pending.values() for tree in trees)
            < _LEVELS_PER_CACHE
        ):
            return
        # Broadcast the trees to keep them out of the lineage serialized with every later task.
        trees_broadcast = self.blocks.context.broadcast(self.pending)
        with_trees = self._with_trees
        self.blocks = self.blocks.map(
            lambda block: with_trees(block, trees_broadcast.value)
        )
        self._caches.append(self.blocks.persist(StorageLevel.MEMORY_AND_DISK))
        self.pending, self._generation = {
            name: [] for name in self.pending
        }, self._generation + 1
        if self._generation % _CACHES_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._caches) > keep:
            self._caches.popleft().unpersist()


def _make_task(function: Callable, **kwargs: object) -> Callable:
    return PreserializedFunction(partial(function, **kwargs))


def _balance_tasks(sizes: np.ndarray, count: int) -> np.ndarray:
    """Greedily assign items, largest first, to the least loaded of ``count`` tasks."""
    load_heap = [(0.0, task) for task in range(count)]
    assignments = np.zeros(len(sizes), int)
    for index in np.argsort(-sizes, kind="stable"):
        load, assignments[index] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[index], assignments[index]))
    return assignments


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return math.log(probability / (1 - probability))
