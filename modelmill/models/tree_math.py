"""Vectorised evaluation of decision trees over one Arrow batch. Runs on the executors.

A tree is a namespace holding its ``depth`` and these per-node arrays: ``slot``, ``floor``, ``threshold``,
``null_left``, ``question``, ``children``, ``value``, ``cover`` and ``is_leaf``. A leaf's children point to itself. A
value ``x`` goes left if ``floor <= x < threshold``. ``matrix`` has one row per feature slot and one column per input
row, with nulls stored as NaN.
"""

from functools import cache

import numpy as np
import pyarrow.compute as pc

from modelmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum (tree node, input row) pairs per chunk, to bound memory use when computing Shapley values.
_MAX_NODE_ROWS = 1 << 21
# Traversing one tree level costs about as much as evaluating this many nodes for all rows.
_NODES_PER_WALKED_LEVEL = 24


def as_matrix(columns, vocabularies):
    """Stack Arrow columns into a float matrix, encoding strings as their vocabulary index, or -1 if unseen."""

    def encode_column(column, vocabulary):
        if vocabulary is not None:
            column = pc.if_else(
                column.is_null(),
                None,
                pc.index_in(column, vocabulary.cast(column.type)).fill_null(-1),
            )
        return column.to_numpy(zero_copy_only=False)

    return np.stack(list(map(encode_column, columns, vocabularies)), dtype=float)


def leaf_values(trees, matrix):
    """For each tree, yield the value of the leaf that each row reaches."""
    # Comparisons with NaN are false, so nulls go left. Nodes that send nulls right read a copy with NaN set to infinity.
    columns = np.concatenate([matrix, np.where(np.isnan(matrix), np.inf, matrix)])
    for tree in trees:
        is_small = len(tree.value) <= min(_NODES_PER_WALKED_LEVEL * tree.depth, 256)
        leaf_indices = (_find_leaves_by_node if is_small else _find_leaves_by_level)(
            tree, columns, tree.slot + len(matrix) * ~tree.null_left
        )
        yield np.broadcast_to(tree.value.take(leaf_indices), matrix.shape[1])


def predict(trees, matrix):
    return sum(leaf_values(trees, matrix), np.zeros(matrix.shape[1]))


def shapley_values(trees, matrix, player_of_question, players):
    """Compute exact path-dependent Shapley values, one row per player (Lundberg, Erion and Lee, 2018)."""
    result = np.zeros((players, matrix.shape[1]))
    quadrature = cache(np.polynomial.legendre.leggauss)
    for tree in trees:
        distinct_matrix, inverse_indices = _distinct_rows(tree, matrix)
        # The extra last row absorbs the zero contributions of the padding player index, -1.
        contributions = np.zeros((players + 1, distinct_matrix.shape[1]))
        chunk_size = max(1, _MAX_NODE_ROWS // len(tree.value))
        for start in range(0, distinct_matrix.shape[1], chunk_size):
            chunk = slice(start, start + chunk_size)
            for leaf_paths in _iter_leaf_paths(
                tree, distinct_matrix[:, chunk], player_of_question
            ):
                _add_leaf_contributions(
                    contributions[:, chunk], *leaf_paths, quadrature
                )
        for player in np.unique(player_of_question[tree.question[~tree.is_leaf]]):
            result[player] += contributions[player].take(inverse_indices)
    return result


def _find_leaves_by_level(tree, columns, tested):
    """Find each row's leaf index by traversing level by level. ``tested`` holds each node's split column index."""
    n_rows = columns.shape[1]
    offsets = tested * n_rows
    row_indices = np.arange(n_rows)
    node = 0
    for _ in range(tree.depth):
        values = columns.take(offsets.take(node) + row_indices)
        goes_right = (values >= tree.threshold.take(node)) | (
            values < tree.floor.take(node)
        )
        node = tree.children.take(2 * node + goes_right)
    return node


def _find_leaves_by_node(tree, columns, tested, node=0):
    """Like ``_find_leaves_by_level``, but compare whole columns to avoid lookups. Node indices must fit in a uint8."""
    if tree.is_leaf[node]:
        return np.uint8(node)
    left, right = (
        _find_leaves_by_node(tree, columns, tested, child)
        for child in tree.children[node].tolist()
    )
    goes_right = columns[tested[node]] >= tree.threshold[node]
    if tree.floor[node] >= 0:
        goes_right |= columns[tested[node]] < tree.floor[node]
    return left ^ (goes_right.view(np.uint8) * (left ^ right))


def _goes_right(tree, nodes, matrix):
    values = matrix[tree.slot[nodes]]
    is_outside = (values >= tree.threshold[nodes, None]) | (
        values < tree.floor[nodes, None]
    )
    return is_outside | (np.isnan(values) & ~tree.null_left[nodes, None])


def _distinct_rows(tree, matrix):
    """Deduplicate rows by split outcomes if the tree has few splits. Return the matrix and the inverse indices."""
    split_nodes = np.flatnonzero(~tree.is_leaf)
    if len(split_nodes) > 16:
        return matrix, np.arange(matrix.shape[1])
    bits = (
        _goes_right(tree, split_nodes, matrix)
        * (1 << np.arange(len(split_nodes), dtype=np.uint16))[:, None]
    )
    _, first_indices, inverse_indices = np.unique(
        bits.sum(axis=0, dtype=np.uint16), return_index=True, return_inverse=True
    )
    return matrix[:, first_indices], inverse_indices


def _iter_leaf_paths(tree, matrix, player_of_question):
    """Yield (leaf values, path players, cover fractions, failure bitmasks) for the leaves at each level.

    A player's cover fraction is the fraction of the cover that satisfies its split conditions on the path. Each row's
    bitmask has a bit set for every player whose split conditions the row fails.
    """
    nodes = np.zeros(1, np.intp)
    path_players = np.full((1, tree.depth), -1)
    cover_fractions = np.ones((1, tree.depth))
    fail_masks = np.zeros(
        (1, matrix.shape[1]), np.min_scalar_type((1 << min(tree.depth, 64)) - 1)
    )
    for _ in range(tree.depth):
        node_players = player_of_question[tree.question[nodes]]
        path_indices = np.argmax(
            (path_players == node_players[:, None]) | (path_players < 0), axis=1
        )
        path_players[np.arange(len(nodes)), path_indices] = node_players
        goes_right = _goes_right(tree, nodes, matrix)
        player_bits = (1 << path_indices).astype(fail_masks.dtype)[:, None]
        fail_masks = np.concatenate(
            [
                fail_masks | goes_right * player_bits,
                fail_masks | ~goes_right * player_bits,
            ]
        )
        parents = np.tile(nodes, 2)
        nodes = tree.children[nodes].T.ravel()
        path_players = np.tile(path_players, (2, 1))
        cover_fractions = np.tile(cover_fractions, (2, 1))
        cover_fractions[np.arange(len(nodes)), np.tile(path_indices, 2)] *= (
            tree.cover[nodes] / tree.cover[parents]
        )
        is_leaf = tree.is_leaf[nodes]
        if is_leaf.any():
            max_players = (path_players[is_leaf] >= 0).sum(axis=1).max()
            yield tree.value[nodes[is_leaf]], path_players[
                is_leaf, :max_players
            ], cover_fractions[is_leaf, :max_players], fail_masks[is_leaf]
        nodes = nodes[~is_leaf]
        path_players = path_players[~is_leaf]
        cover_fractions = cover_fractions[~is_leaf]
        fail_masks = fail_masks[~is_leaf]


def _add_leaf_contributions(
    result, values, path_players, cover_fractions, fail_masks, quadrature
):
    """Add leaf contributions to ``result`` in place, computing them per bit pattern if rows far outnumber patterns."""
    max_players = cover_fractions.shape[1]
    by_pattern = 1 << max_players <= fail_masks.shape[1] // 4
    patterns = np.arange(1 << max_players)[None, :] if by_pattern else fail_masks
    passes = (
        patterns[:, None, :]
        & (1 << np.arange(max_players, dtype=patterns.dtype))[:, None]
        == 0
    )
    contributions = _leaf_shapley_values(
        values, cover_fractions, passes, *quadrature((max_players + 1) // 2)
    )
    if by_pattern:
        for players, contribution, row_masks in zip(
            path_players, contributions, fail_masks
        ):
            result[players] += contribution.take(row_masks, axis=1)
    else:
        player_indicators = np.arange(len(result))[:, None] == path_players.ravel()
        result += player_indicators.astype(float) @ contributions.reshape(
            path_players.size, -1
        )


def _leaf_shapley_values(values, cover_fractions, passes, points, weights):
    """Compute per-leaf Shapley values, indexed by (leaf, path player, row).

    Weighted over all coalitions, the other players contribute the integral over t in [0, 1] of the product of their
    ``cover_fraction * (1 - t) + passes * t``. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    t = (points[:, None] + 1) / 2
    weight = weights[:, None] / 2
    fail_factors = cover_fractions[:, None, :] * (1 - t)
    pass_factors = fail_factors + t
    path_product = np.exp(
        np.log(fail_factors).sum(axis=2, keepdims=True)
        + np.log(pass_factors / fail_factors) @ (passes * 1.0)
    )
    # Divide out each player's own factor. Joining a coalition changes it by 1 - cover_fraction or by -cover_fraction.
    scale = values[:, None, None] * weight
    pass_contributions = (
        scale * (1 - cover_fractions[:, None, :]) / pass_factors
    ).mT @ path_product
    fail_contributions = (scale / (t - 1)).mT @ path_product
    return np.where(passes, pass_contributions, fail_contributions)
