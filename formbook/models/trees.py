"""Vectorized tree evaluation on one Arrow batch. Inputs are ``features x rows`` arrays with NaN for missing values."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Caps the Shapley lookup tables at 128 MB per class. A hundred trees of depth 4 take less than 1 MB.
MAX_TABLE_CELLS = 2**24

# Upper bound on exponents, to keep exp() from overflowing a double.
_MAX_EXPONENT = 700.0


class Node(NamedTuple):
    """A leaf, or a split on feature index ``feature``. A split's value is the cover-weighted mean of its leaves."""

    cover: float
    value: float = 0.0
    feature: int | None = None
    threshold: float = 0.0
    missing_goes_yes: bool = False
    yes: Node | None = None
    no: Node | None = None

    @classmethod
    def from_rows(cls, nodes: Sequence[dict], features: Sequence[str]) -> Node:
        """Build a tree from its stored nodes and return the root."""
        nodes_by_id = {node["node_no"]: node for node in nodes}

        def build_subtree(node_id: int) -> Node:
            node = nodes_by_id[node_id]
            if node["feature"] is None:
                return cls(node["cover"], node["leaf_value"])
            yes = build_subtree(node["yes_node"])
            no = build_subtree(node["no_node"])
            return cls(
                cover=node["cover"],
                value=(yes.cover * yes.value + no.cover * no.value)
                / (yes.cover + no.cover),
                feature=features.index(node["feature"]),
                threshold=node["threshold"],
                missing_goes_yes=node["missing_node"] == node["yes_node"],
                yes=yes,
                no=no,
            )

        return build_subtree(0)

    def goes_yes(self, inputs: np.ndarray) -> np.ndarray:
        values = inputs[self.feature]
        return (
            ~(values >= self.threshold)
            if self.missing_goes_yes
            else values < self.threshold
        )

    def leaf_values(
        self, inputs: np.ndarray, dtype: type | np.dtype = float
    ) -> np.ndarray | float:
        """Return each row's leaf value. Splits select small integer indices, which is much faster than doubles."""
        values = []
        leaf_indices = self._leaf_numbers(inputs, values)
        return np.array(values, dtype).take(leaf_indices, mode="clip")

    def _leaf_numbers(self, inputs: np.ndarray, values: list[float]) -> np.ndarray:
        """Append the leaf values to ``values``, yes branch first, and return each row's index into that list."""
        if self.feature is None:
            values.append(self.value)
            return np.min_scalar_type(len(values)).type(len(values) - 1)
        yes_indices = self.yes._leaf_numbers(inputs, values)
        no_indices = self.no._leaf_numbers(inputs, values)
        return no_indices - self.goes_yes(inputs).view(np.uint8) * (
            no_indices - yes_indices
        )


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert Arrow lists of ``width`` doubles to a matrix with one column per list."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix column to an Arrow list. This is the inverse of :func:`to_matrix`."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def margin(forest: Sequence[Node], inputs: np.ndarray) -> np.ndarray:
    """Return each row's raw margin: the sum of its leaf values across all trees."""
    total = np.zeros(inputs.shape[1])
    for root in forest:
        total += root.leaf_values(inputs)
    return total


def base_margin(forest: Sequence[Node]) -> float:
    """Return the expected margin when no features are known, using the cover-weighted mean at each split."""
    return float(sum(root.value for root in forest))


def compute_probabilities(margins: np.ndarray, use_softmax: bool) -> np.ndarray:
    """Convert ``classes x rows`` margins to class probabilities using softmax or normalized sigmoids."""
    log_scores = margins if use_softmax else -np.logaddexp(0.0, -margins)
    if len(margins) == 1:
        return np.exp(log_scores)
    weights = np.exp(log_scores - log_scores.max(axis=0))
    return weights / weights.sum(axis=0)


def compute_log_losses(
    margins: np.ndarray, use_softmax: bool, labels: np.ndarray, min_prob: float
) -> np.ndarray:
    """Return each row's log loss for its true class. A binary model's negative class has label -1.

    Probabilities match :func:`compute_probabilities` but use one exponential per class, since this runs every round.
    """
    if len(margins) == 1:
        probs = (
            np.exp(margins[0]) if use_softmax else 1 / (1 + _bounded_exp(-margins[0]))
        )
    else:
        shift = (
            margins.max(axis=0) if use_softmax else np.minimum(margins.max(axis=0), 0)
        )
        weights = (
            np.exp(margins - shift)
            if use_softmax
            else 1 / (np.exp(shift) + _bounded_exp(shift - margins))
        )
        flat_indices = np.maximum(labels, 0, dtype=np.intp) * len(labels) + np.arange(
            len(labels)
        )
        probs = weights.take(flat_indices) / weights.sum(axis=0)
    return -np.log(np.maximum(np.where(labels < 0, 1 - probs, probs), min_prob))


def build_shapley_tables(forest: Sequence[Node]) -> list[dict[int, np.ndarray]]:
    """Precompute each leaf's contribution to the exact Shapley value of every feature on its path.

    A contribution depends on a row only through which features fail the path's split conditions, so it is
    tabulated for every such subset, indexed by bitmask (Lundberg et al., Nature Machine Intelligence, 2020).
    """

    def iter_leaf_tables(
        node: Node, fractions: dict[int, float]
    ) -> Iterator[dict[int, np.ndarray]]:
        if node.feature is None:
            yield dict(
                zip(
                    fractions,
                    node.value * _unit_shapley_table(np.array([*fractions.values()])),
                    strict=True,
                )
            )
            return
        for child in (node.yes, node.no):
            cover_fraction = (
                fractions.get(node.feature, 1.0)
                * child.cover
                / (node.yes.cover + node.no.cover)
            )
            yield from iter_leaf_tables(
                child, {**fractions, node.feature: cover_fraction}
            )

    if sum(_count_table_cells(root, frozenset()) for root in forest) > MAX_TABLE_CELLS:
        raise ValueError(
            "the trees are too deep for their Shapley tables to be sent to the tasks"
        )
    return [table for root in forest for table in iter_leaf_tables(root, {})]


def compute_attributions(
    forest: Sequence[Node], tables: Sequence[dict[int, np.ndarray]], inputs: np.ndarray
) -> np.ndarray:
    """Return Shapley values with the same shape as ``inputs``. Their sum plus the base margin is each row's margin."""

    def iter_leaf_masks(
        node: Node, path: list[int], mismatch_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        if node.feature is None:
            yield mismatch_mask.astype(np.intp)
            return
        path = path if node.feature in path else [*path, node.feature]
        feature_bit = np.uint32(1 << path.index(node.feature))
        yes_bits = node.goes_yes(inputs) * feature_bit
        yield from iter_leaf_masks(
            node.yes, path, mismatch_mask | (yes_bits ^ feature_bit)
        )
        yield from iter_leaf_masks(node.no, path, mismatch_mask | yes_bits)

    attributions = np.zeros(inputs.shape)
    leaf_masks = (
        mask
        for root in forest
        for mask in iter_leaf_masks(root, [], np.zeros(inputs.shape[1], np.uint32))
    )
    for table, mask in zip(tables, leaf_masks, strict=True):
        for feature, contributions in table.items():
            attributions[feature] += contributions[mask]
    return attributions


def _bounded_exp(exponents: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(exponents, _MAX_EXPONENT))


def _count_table_cells(node: Node, path: frozenset[int]) -> int:
    if node.feature is None:
        return len(path) * 2 ** len(path)
    return sum(
        _count_table_cells(child, path | {node.feature})
        for child in (node.yes, node.no)
    )


def _unit_shapley_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1, given the cover fraction of each feature on its path.

    The sum over coalitions equals the integral of a polynomial, which Gaussian quadrature evaluates exactly.
    """
    num_features = len(cover_fractions)
    follows_path = 1 - (
        np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    )
    deltas = follows_path - cover_fractions[:, None]
    points, weights = _quadrature(num_features // 2 + 1)
    factors = cover_fractions[:, None, None] + deltas[..., None] * (points + 1) / 2
    return deltas * (factors.prod(axis=0) / factors @ weights) / 2


_quadrature = cache(np.polynomial.legendre.leggauss)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
