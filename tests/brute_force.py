"""Brute-force reference implementations of the tree algorithms, with rows and nodes as dictionaries."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np


def goes_left(node: dict, row: dict) -> bool:
    value = row[node["feature"]]
    if value is None:
        return node["null_left"]
    return (
        value == node["category"]
        if node["category"] is not None
        else value < node["threshold"]
    )


def path(nodes: list[dict], row: dict) -> list[int]:
    visited = [0]
    while (node := nodes[visited[-1]])["feature"] is not None:
        visited.append(node["left_child" if goes_left(node, row) else "right_child"])
    return visited


def predict(trees: list[list[dict]], row: dict) -> float:
    return sum(nodes[path(nodes, row)[-1]]["leaf_value"] for nodes in trees)


def by_feature(node: dict) -> tuple:
    return (node["feature"],)


def expected_leaf_value(
    nodes: list[dict], row: dict, coalition, get_player=by_feature, node_id: int = 0
) -> float:
    node = nodes[node_id]
    if node["feature"] is None:
        return node["leaf_value"]
    left = node["left_child"]
    right = node["right_child"]
    if get_player(node) in coalition:
        return expected_leaf_value(
            nodes, row, coalition, get_player, left if goes_left(node, row) else right
        )
    weighted = (
        nodes[child]["cover"]
        * expected_leaf_value(nodes, row, coalition, get_player, child)
        for child in (left, right)
    )
    return sum(weighted) / node["cover"]


def shapley_values(
    trees: list[list[dict]], row: dict, get_player=by_feature
) -> Counter:
    """Compute exact Shapley values over all coalitions. Each player is a tuple starting with the feature to credit."""
    values = Counter()
    for nodes in trees:
        players = {get_player(node) for node in nodes if node["feature"] is not None}
        coalitions = (
            frozenset(subset)
            for size in range(len(players) + 1)
            for subset in combinations(players, size)
        )
        coalition_values = {
            coalition: expected_leaf_value(nodes, row, coalition, get_player)
            for coalition in coalitions
        }
        for coalition, coalition_value in coalition_values.items():
            for player in players - coalition:
                weight = 1 / (
                    len(players) * math.comb(len(players) - 1, len(coalition))
                )
                values[player[0]] += weight * (
                    coalition_values[coalition | {player}] - coalition_value
                )
    return values


def fit_boosted_stumps(
    rows: list[dict], features, label: str, num_stumps: int, shrinkage: float
) -> list[tuple]:
    columns = {
        name: np.array([row[name] for row in rows], float)
        for name in (*features, label)
    }
    residual, stumps = columns[label] - columns[label].mean(), []
    candidates = [
        (
            name,
            threshold,
            null_left,
            np.where(np.isnan(values), null_left, values < threshold),
        )
        for name, values in zip(features, columns.values())
        for threshold in np.unique(values[~np.isnan(values)])[1:]
        for null_left in (False, True)
    ]
    for _ in range(num_stumps if candidates else 0):
        gains = [
            sum(residual[mask].sum() ** 2 / (mask.sum() + 1) for mask in (left, ~left))
            for *_, left in candidates
        ]
        *split, left = candidates[np.argmax(np.array(gains) >= max(gains) * (1 - 1e-9))]
        leaves = [
            shrinkage * residual[mask].sum() / (mask.sum() + 1)
            for mask in (left, ~left)
        ]
        residual = residual - np.where(left, *leaves)
        stumps.append((*split, *leaves, math.sqrt(np.mean(residual**2))))
    return stumps


def roc_auc(labelled_scores: list[tuple[int, float]]) -> float:
    positive, negative = (
        np.array([score for label, score in labelled_scores if label == target])
        for target in (1, 0)
    )
    return float(np.mean((np.sign(positive[:, None] - negative) + 1) / 2))
