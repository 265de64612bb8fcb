"""Candidate generation for the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run takes one MinHash sample from every set and buckets the sets by it, so two sets collide with a probability
equal to their Jaccard similarity. Large buckets are split recursively on a new sample. Small buckets, and those that
reach the maximum depth, are compared by brute force on their sketches. The runs are independent, so their number is
derived from the target recall, and they all share the same shuffles.

A bucket can stay oversized because its sets are near-duplicates, or because every sample happened to come from a shared
passage. The former affects a set in many runs and the latter in few, so a set is compared within oversized buckets only
if it appears in several of them. This filter can only lose pairs that collide in fewer runs than that minimum, which is
accounted for when choosing the number of runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelmill.llm.arrays import (
    list_array,
    mix64,
    slice_by_cost,
    ranges,
    raw_bytes,
    run_offsets,
    rebatch_by_group,
)
from modelmill.llm.frames import attach
from modelmill.operators.joins import lookup_join
from modelmill.session import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

_PAIRS_PER_STEP = 1 << 15
_MIN_SAMPLES = 64


@dataclass(frozen=True)
class ChosenPaths:
    """Parameters and MinHash sampling for the Chosen Path join.

    A pair with similarity ``threshold`` is found with probability at least ``recall``; more similar pairs are found
    with higher probability.

    Buckets with more than ``small_bucket`` sets are split, up to ``depth`` levels. Sets are compared in blocks of
    about ``block_sets`` sets and ``block_tokens`` tokens. A bucket with more than ``block_sets`` sets is oversized,
    and keeps only the sets that appear in at least ``crowded_runs`` oversized leaf buckets.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    depth: int = 5
    small_bucket: int = 32
    block_sets: int = 512
    block_tokens: int = 1 << 19
    crowded_runs: int = 3

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs for which misses from too few collisions fit in 90% of the false-negative budget."""
        collision_prob = self.threshold**self.depth
        cutoff = self.crowded_runs - 1
        run_counts = (
            runs
            for runs in count(cutoff + 1)
            if _binomial_cdf(runs, collision_prob)[cutoff] <= 0.9 * (1 - self.recall)
        )
        return next(run_counts)

    @property
    def samples(self) -> int:
        return max(self.runs * self.depth, _MIN_SAMPLES)

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching samples between two sketches, using the last 10% of the false-negative budget."""
        return int(
            np.sum(
                _binomial_cdf(self.samples, self.threshold) <= 0.1 * (1 - self.recall)
            )
        )

    def sample_tokens(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using ``samples`` hash functions. Sets must be non-empty."""
        multipliers = mix64(np.arange(1, self.samples + 1, dtype=np.uint64)) | 1
        return mix64(
            np.stack(
                [
                    np.minimum.reduceat(tokens * multiplier, offsets[:-1])
                    for multiplier in multipliers
                ],
                axis=1,
            )
        )

    def paths(self, signatures: np.ndarray) -> list[np.ndarray]:
        """Split the signatures into one (set, run) array per level. Within a bucket, 32-bit hashes are sufficient."""
        first_level, *deeper_levels = np.split(
            signatures[:, : self.runs * self.depth], self.depth, axis=1
        )
        return [
            first_level.astype(np.int64),
            *(tokens.astype(np.int32) for tokens in deeper_levels),
        ]


def _binomial_cdf(trials: int, p: float) -> np.ndarray:
    """Return the binomial CDF, P(X <= k), for each k from 0 to ``trials`` with success probability ``p``."""
    k = np.arange(trials + 1)
    log_coeffs = np.cumsum(np.log([1, *((trials - k[:-1]) / k[1:])]))
    return np.cumsum(
        np.exp(
            log_coeffs + k * math.log(p) + (trials - k) * math.log(max(1 - p, 1e-300))
        )
    )


def find_candidates(method: ChosenPaths, sets_df: DataFrame) -> DataFrame:
    """Return each ``set`` that has a candidate match, with its ``block`` and its candidates' blocks (``others``).

    ``sets_df`` has the columns ``set``, ``size``, ``sketch`` and the arrays ``paths0``, ``paths1`` and so on. Sets that
    share a frequent token are grouped into a few blocks, so a large cluster of near-duplicates produces a short list
    per set instead of a row per pair.
    """
    leaves = _without_bystanders(method, _build_leaf_buckets(method, sets_df))
    blocked_df = _assign_blocks(method, sets_df, leaves)
    num_parts = F.ceil(F.col("members") / method.block_sets)
    tiles_df = (
        lookup_join(leaves.drop("root"), blocked_df, ["set"])
        .withColumn("part", F.pmod(F.xxhash64("set"), num_parts))
        .withColumn("against", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least("part", "against"), F.greatest("part", "against")
            ).alias("tile"),
            F.signum(F.col("part") - F.col("against")).cast("byte").alias("side"),
            *blocked_df.columns,
        )
    )
    sorted_tiles_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "side")
    candidates_df = sorted_tiles_df.mapInArrow(
        partial(_brute_force, method), "set long, block long, others array<long>"
    )
    return candidates_df.groupBy("set", "block").agg(
        F.array_distinct(F.flatten(F.collect_set("others"))).alias("others")
    )


def _assign_blocks(
    method: ChosenPaths, sets_df: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Assign a block to each set in ``leaves``.

    Sets of similar size whose largest root bucket is the same are packed into as few blocks as possible.
    """
    roots_df = leaves.groupBy("set").agg(F.max("root")["bucket"].alias("root"))
    blocking_key = F.xxhash64("root", F.ceil(F.log2("size"))).alias("anchor")
    keyed_df = checkpoint_dataframe(
        attach(sets_df, roots_df, ["set"]).select("set", "size", "sketch", blocking_key)
    )
    num_blocks = F.ceil(
        F.greatest(
            F.count("*") / method.block_sets, F.sum("size") / method.block_tokens
        )
    ).alias("blocks")
    skewed_keys_df = keyed_df.groupBy("anchor").agg(num_blocks).filter("blocks > 1")
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("set"), "blocks")).alias("block")
    return attach(keyed_df, skewed_keys_df, ["anchor"], "left").select(
        "set", "size", "sketch", block_id
    )


def _build_leaf_buckets(method: ChosenPaths, sets_df: DataFrame) -> DataFrame:
    """Return one row per set and leaf ``bucket`` of two or more ``members``, with that run's ``root`` bucket."""
    buckets_df = sets_df.select("set", F.posexplode("paths0").alias("run", "bucket"))
    leaves = []
    for level in range(1, method.depth + 1):
        buckets_df = _drop_singleton_buckets(buckets_df)
        buckets_df = checkpoint_dataframe(
            buckets_df.withColumn("root", F.struct("members", "bucket"))
            if level == 1
            else buckets_df
        )
        should_split = (F.col("members") > method.small_bucket) & F.lit(
            level < method.depth
        )
        leaves.append(
            buckets_df.filter(~should_split).select("set", "bucket", "members", "root")
        )
        buckets_df = buckets_df.filter(should_split).drop("members")
        if buckets_df.isEmpty():
            break
        if level == 1:
            buckets_df = _with_deeper_paths(method, buckets_df, sets_df)
        buckets_df = buckets_df.withColumn(
            "bucket", F.xxhash64("bucket", f"paths{level}")
        ).drop(f"paths{level}")
    return reduce(DataFrame.union, leaves)


def _with_deeper_paths(
    method: ChosenPaths, buckets_df: DataFrame, sets_df: DataFrame
) -> DataFrame:
    """Join the remaining path levels only for sets still being split, since most are singletons after level one."""
    active_runs_df = buckets_df.groupBy("set").agg(
        F.collect_list(F.struct("run", "root")).alias("runs")
    )
    path_cols = [
        F.get(f"paths{level}", "run").alias(f"paths{level}")
        for level in range(1, method.depth)
    ]
    exploded_df = attach(sets_df, active_runs_df, ["set"]).select("*", F.inline("runs"))
    return checkpoint_dataframe(
        exploded_df.select("set", "root", "root.bucket", *path_cols)
    )


def _without_bystanders(method: ChosenPaths, leaves: DataFrame) -> DataFrame:
    is_oversized = F.col("members") > method.block_sets
    if leaves.filter(is_oversized).isEmpty():
        return leaves
    frequent_sets_df = (
        leaves.filter(is_oversized)
        .groupBy("set")
        .count()
        .filter(F.col("count") >= method.crowded_runs)
    )
    filtered_df = attach(
        leaves.filter(is_oversized).drop("members"),
        frequent_sets_df.select("set"),
        ["set"],
        "left_semi",
    )
    return leaves.filter(~is_oversized).unionByName(
        _drop_singleton_buckets(filtered_df)
    )


def _drop_singleton_buckets(df: DataFrame) -> DataFrame:
    """Drop buckets with a single row, and add the bucket size as ``members``."""
    return attach(
        df,
        df.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"),
        ["bucket"],
    )


def _brute_force(
    method: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise in each tile, either within one part of a bucket or across two parts."""
    min_matches = method.least_agreement
    for batch, tile_offsets in rebatch_by_group(batches, ["tile"]):
        side, set_ids, sizes, blocks = (
            batch[name].to_numpy() for name in ("side", "set", "size", "block")
        )
        sketches = raw_bytes(batch["sketch"])[0].reshape(len(batch), -1)
        ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        right_counts = np.repeat(
            np.add.reduceat(side > 0, tile_offsets[:-1]), np.diff(tile_offsets)
        )
        starts = np.select(
            [side < 0, side == 0],
            [ends - right_counts, np.arange(len(batch)) + 1],
            ends,
        )
        unique_blocks, block_idx = np.unique(blocks, return_inverse=True)
        encoded_pairs = []
        for chunk in slice_by_cost(ends - starts, _PAIRS_PER_STEP):
            pair_counts = (ends - starts)[chunk]
            left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts)
            right = ranges(starts[chunk], pair_counts)
            match_counts = (
                sketches.take(left, axis=0) == sketches.take(right, axis=0)
            ).sum(axis=1, dtype=np.uint16)
            size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            is_candidate = (match_counts >= min_matches) & (
                size_ratio >= method.threshold
            )
            src, dst = left[is_candidate], right[is_candidate]
            encoded_pairs.append(
                np.union1d(
                    src * len(unique_blocks) + block_idx[dst],
                    dst * len(unique_blocks) + block_idx[src],
                )
            )
        row_idx, other_block_idx = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(unique_blocks)
        )
        list_offsets = run_offsets(row_idx)
        rows = row_idx[list_offsets[:-1]]
        yield pa.record_batch(
            {
                "set": set_ids[rows],
                "block": blocks[rows],
                "others": list_array(unique_blocks[other_block_idx], list_offsets),
            }
        )
