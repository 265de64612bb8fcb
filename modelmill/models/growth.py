"""Training state for a single tree: schedules leaves for histogram aggregation and applies the resulting splits."""

from __future__ import annotations

import math
import random
from dataclasses import astuple, dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from modelmill.models.histograms import can_split, cell_sums, routes_of
from modelmill.models.splits import (
    Penalties,
    Sums,
    apply_splits,
    best_of,
    best_splits,
    new_leaves,
)

# Node ids double with each level and must fit in 64 bits.
MAX_DEPTH = 60
# Shuffling a leaf's rows to a single task costs about as much as this many histogram passes.
LEVELS_WORTH_A_SHUFFLE = 4


@dataclass(frozen=True)
class BoostParams:
    """Gradient boosting hyperparameters.

    ``eta`` is the learning rate. ``subsample`` and ``colsample_bytree`` are the fractions of rows and features sampled
    per tree. ``reg_lambda`` and ``reg_alpha`` are the L2 and L1 penalties on leaf values. A split needs at least
    ``min_child_weight`` rows on each side and must reduce the regularized squared error by ``gamma``.
    """

    max_depth: int = 6
    eta: float = 0.3
    n_estimators: int = 100
    subsample: float = 1.0
    reg_lambda: float = 1.0
    random_state: int = 0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    reg_alpha: float = 0.0
    colsample_bytree: float = 1.0

    def __post_init__(self):
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_DEPTH}: {self}")
        if (
            min(
                self.n_estimators,
                self.reg_lambda,
                self.reg_alpha,
                self.gamma,
                self.min_child_weight,
            )
            < 0
        ):
            raise ValueError(
                f"the number of trees, the penalties and the minimums must not be negative: {self}"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.colsample_bytree, self.eta, self.subsample)
        ):
            raise ValueError(
                f"colsample_bytree, eta and subsample must be above 0 and at most 1: {self}"
            )


class _Siblings(NamedTuple):
    """A pair of sibling leaves with pending histograms (smaller leaf first), and their parent's histogram."""

    leaves: np.ndarray
    parent: np.ndarray


class GrowingTree:
    """A tree under construction, whose large leaves are split using histograms from successive passes over the data.

    Leaves with at most ``small_leaf`` rows and several levels remaining are deferred: their rows are shuffled to tasks
    that build each subtree locally in a single step.
    """

    def __init__(
        self,
        params: BoostParams,
        seed: int,
        layout: SimpleNamespace,
        least_gain: float,
        small_leaf: float,
    ):
        self._params = params
        self._seed = seed
        self._layout = layout
        self._small_leaf = small_leaf
        self._penalties = Penalties(
            params.reg_lambda,
            params.reg_alpha,
            params.min_child_weight,
            max(params.gamma, least_gain),
        )
        num_features = len(layout.is_text)
        num_sampled = max(
            1, math.floor(round(num_features * params.colsample_bytree, 9))
        )
        self._inputs = np.sort(
            random.Random(seed).sample(range(num_features), num_sampled)
        )
        self._nodes = new_leaves([1], 0, 0)
        self._counted = self._nodes.copy()
        self._parents = []
        self._waiting: list[_Siblings] = []
        self.set_aside = self._nodes[:0]

    @property
    def needs_histograms(self) -> bool:
        return bool(len(self._counted) or self._waiting)

    def leaves_to_count(self, limit: int) -> SimpleNamespace:
        """Select up to ``limit`` leaves for the next pass. Their siblings are handled by histogram subtraction."""
        if self._waiting:
            batch, self._waiting = self._waiting[-limit:], self._waiting[:-limit]
            self._counted = np.concatenate([siblings.leaves for siblings in batch])
            self._parents = [siblings.parent for siblings in batch]
        return self.for_tasks(self._counted[::2])

    def take_histograms(self, hists: np.ndarray) -> SimpleNamespace:
        """Find splits in a pass's histograms, and return the task payload to search the same leaves' wide features."""
        if self._parents:
            hists = np.stack(
                [hists, np.stack(self._parents, axis=1) - hists], axis=2
            ).reshape(2, -1, hists.shape[2])
        offsets, self._histograms = self._layout.offsets, hists
        first_feature_bins = slice(
            offsets[self._inputs[0]], offsets[self._inputs[0] + 1]
        )
        self._counted["count"], self._counted["total"] = hists[
            :, :, first_feature_bins
        ].sum(axis=2)
        nonempty_bins = np.flatnonzero(hists[0] > 0)
        sums = cell_sums(
            nonempty_bins,
            hists[0].take(nonempty_bins),
            hists[1].take(nonempty_bins),
            offsets,
        )
        is_wide = self._layout.wide[sums.run % len(self._layout.wide)]
        narrow_sums = Sums(*(column[~is_wide] for column in sums))
        self._proposals = [
            best_splits(
                narrow_sums, self._counted, self._layout.is_text, self._penalties
            )
        ]
        return self.for_tasks(
            self._counted,
            wide_nulls=[column[is_wide & (sums.code == 0)] for column in sums],
        )

    def propose(self, splits: np.ndarray) -> None:
        self._proposals.append(splits)

    def split(self) -> None:
        """Split the current leaves that have enough gain, then queue or defer children that can be split further."""
        parents, children = apply_splits(
            self._counted, best_of(self._proposals), self._penalties
        )
        self.graft(self._counted, children)
        splittable = can_split(children, self._params.max_depth, self._penalties)
        is_shallow = children["id"] < 2 ** (
            self._params.max_depth - LEVELS_WORTH_A_SHUFFLE + 1
        )
        to_queue = (
            (splittable & ~(is_shallow & (children["count"] <= self._small_leaf)))
            .reshape(-1, 2)
            .any(axis=1)
        )
        for parent, pair in zip(parents[to_queue], children.reshape(-1, 2)[to_queue]):
            self._waiting.append(
                _Siblings(pair[np.argsort(pair["count"])], self._histograms[:, parent])
            )
        self.set_aside = np.concatenate(
            [self.set_aside, children[splittable & ~np.repeat(to_queue, 2)]]
        )
        self._counted = self._counted[:0]

    def graft(self, *parts: np.ndarray) -> None:
        """Upsert nodes into the tree by id."""
        nodes = np.concatenate([*parts, self._nodes])
        self._nodes = nodes[np.unique(nodes["id"], return_index=True)[1]]

    def for_tasks(self, leaves: np.ndarray, **extra_fields: object) -> SimpleNamespace:
        return SimpleNamespace(
            routes=routes_of(self._nodes, self._layout.is_text),
            leaves=leaves,
            wanted=np.searchsorted(self._nodes["id"], leaves["id"]),
            inputs=self._inputs,
            seed=self._seed,
            subsample=self._params.subsample,
            max_depth=self._params.max_depth,
            penalties=astuple(self._penalties),
            **extra_fields,
        )

    def finished(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes sorted by id, and the value that each would have as a leaf."""
        return self._nodes, self._params.eta * self._penalties.value(
            self._nodes["count"], self._nodes["total"]
        )
