"""Histogram-based gradient boosting for large tables, following MLlib: log-loss, 32 bins, variance-reduction splits.

MLlib keeps several objects per row and class, and scans them all for each level of each class's tree. This module
caches each row once, at one byte per feature. A single aggregation per level serves all classes and covers only the
smaller child of each split, since the sibling is derived by histogram subtraction. Training uses the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.models.ensemble import LOGISTIC, Ensemble, ModelSignature
from formbook.models.histograms import (
    BINS,
    PIECES,
    UNITS,
    Path,
    advanced,
    histograms,
    to_blocks,
    to_pieces,
)
from formbook.models.trees import Node, to_matrix

if TYPE_CHECKING:
    from formbook.models.boosting import BoostingParams

HUGE = 1e300
# Keeps each task's blocks under 100 MB for this library's models.
ROWS_PER_TASK = 2_000_000
# As in MLlib, bin edges are quantiles of a sample of about this many rows.
EDGE_SAMPLE_ROWS = 10_000

# Every pass reapplies the trees added since the cached margins were last refreshed.
_ROUNDS_PER_REFRESH = 4
_ROUNDS_PER_CHECKPOINT = 100
_TASKS_PER_REDUCER = 64
# Other storage levels compress the blocks, so every pass would have to decompress them.
_CACHED = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass
class _GrowingNode:
    """A tree node under construction, with its row count and fixed-point residual sum (scaled by ``UNITS``)."""

    class_no: int
    path: Path = ()
    rows: int = 0
    units: int = 0
    histogram: np.ndarray | None = None
    gain: float = 0.0
    children: tuple[_GrowingNode, ...] = ()


def fit_binned(
    examples: DataFrame, count: int, start: Ensemble, settings: BoostingParams
) -> Ensemble:
    """Train the remaining rounds of ``start`` on ``count`` rows of ``ticket``, ``inputs`` and ``class_no``.

    The model depends only on the rows and the settings, not on the number of partitions.
    """
    signature = start.signature
    trees = list(start.rows)
    edges = compute_bin_edges(examples, count, len(signature.features))
    training_df = examples if settings.row_share < 1 else examples.drop("ticket")
    blocks = build_binned_blocks(
        training_df, count, edges, signature, settings.partitions
    )
    num_applied = 0
    previous_blocks = blocks.persist(_CACHED)
    try:
        for round_idx in range(len(start.boost_rounds), settings.rounds):
            previous_blocks = blocks
            if len(trees) - num_applied >= _ROUNDS_PER_REFRESH * len(signature.classes):
                pending_forests = _to_binned_forests(
                    trees[num_applied:], signature, edges
                )
                should_checkpoint = (
                    round_idx % _ROUNDS_PER_CHECKPOINT < _ROUNDS_PER_REFRESH
                )
                blocks, num_applied = _update_margins(
                    blocks, pending_forests, should_checkpoint
                ), len(trees)
            rng = np.random.default_rng([settings.seed % 2**64, round_idx])
            pending_forests, sampling_seed = (
                _to_binned_forests(trees[num_applied:], signature, edges),
                int(rng.integers(2**32)) | 1,
            )
            roots = [
                _GrowingNode(class_idx) for class_idx in range(len(signature.classes))
            ]
            _grow_trees(
                roots,
                partial(
                    _measure, blocks, pending_forests, sampling_seed, settings.row_share
                ),
                settings,
                rng,
            )
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            # MLlib fits its first tree to labels of -1 and 1 at full weight, and later trees to four times the residual.
            scale, weight = (4, settings.rate) if round_idx else (2, 1.0)
            for label, root in zip(signature.classes, roots, strict=True):
                tree = {
                    "tree_id": len(trees),
                    "model_name": signature.name,
                    "boost_round": round_idx + 1,
                }
                trees.append(
                    {
                        **tree,
                        "class_label": label,
                        "nodes": _serialize_tree(root, signature, edges, scale, weight),
                    }
                )
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return Ensemble(replace(signature, link=LOGISTIC), tuple(trees))


def compute_bin_edges(
    examples: DataFrame, count: int, num_features: int
) -> list[np.ndarray]:
    """Compute the candidate split thresholds for each feature. Missing values are treated as the lowest value."""
    stride = max(count // EDGE_SAMPLE_ROWS, 1)
    while True:
        sampled_df = examples.filter(F.pmod("ticket", F.lit(stride)) == 0)
        sample = sampled_df.groupBy("ticket", "inputs").count().toArrow()
        if stride == 1 or len(sample) >= EDGE_SAMPLE_ROWS // 2:
            break
        # Duplicate rows share a sampling key (``ticket``), so heavily duplicated data needs a higher sampling rate.
        stride = max(stride // 4, 1)
    inputs = np.fmax(
        to_matrix(sample["inputs"].combine_chunks(), num_features), -HUGE
    ).clip(max=HUGE)
    return [
        np.array([*_quantile_edges(values, sample["count"].to_numpy())])
        for values in inputs
    ]


def build_binned_blocks(
    examples: DataFrame,
    count: int,
    edges: Sequence[np.ndarray],
    signature: ModelSignature,
    min_partitions: int,
) -> RDD:
    """Bin the examples into blocks, partitioned for full task waves of at most about ``ROWS_PER_TASK`` rows per task."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min_partitions, cores * math.ceil(count / (cores * ROWS_PER_TASK))
    )
    binned_df = examples.mapInArrow(partial(to_pieces, edges), PIECES).repartition(
        num_partitions
    )
    return binned_df.rdd.mapPartitions(
        partial(to_blocks, len(edges), len(signature.classes))
    )


def _quantile_edges(values: np.ndarray, counts: np.ndarray) -> Iterator[float]:
    """Yield midpoints between adjacent values that form at most ``BINS`` bins of roughly equal frequency."""
    distinct, inverse = np.unique(values, return_inverse=True)
    scaled_cdf = np.cumsum(np.bincount(inverse, counts)) * BINS / counts.sum()
    edge_no = 1
    for i in range(len(distinct) - 1):
        if len(distinct) <= BINS or scaled_cdf[i] + scaled_cdf[i + 1] > 2 * edge_no:
            edge_no += 1
            yield (distinct[i] + distinct[i + 1]) / 2


def _to_binned_forests(
    trees: Sequence[dict], signature: ModelSignature, edges: Sequence[np.ndarray]
) -> list[list[Node]]:
    """Return the trees for each class, with each threshold replaced by the index of the first bin above it."""

    def convert(node: Node) -> Node:
        if node.feature is None:
            return node
        first_bin = int(np.searchsorted(edges[node.feature], node.threshold))
        return node._replace(
            threshold=first_bin,
            missing_goes_yes=False,
            yes=convert(node.yes),
            no=convert(node.no),
        )

    return [
        [*map(convert, forest)]
        for forest in Ensemble(signature, tuple(trees)).forests()
    ]


def _update_margins(
    blocks: RDD, forests: list[list[Node]], should_checkpoint: bool
) -> RDD:
    """Add the trees' predictions to the block margins. The next pass materializes the cache."""
    updated_blocks = blocks.map(partial(advanced, forests)).persist(_CACHED)
    if should_checkpoint:
        updated_blocks.checkpoint()
    return updated_blocks


def _measure(
    blocks: RDD,
    forests: list[list[Node]],
    lottery: int,
    share: float,
    branches: list[_GrowingNode],
) -> None:
    """Compute and set each node's histogram. A shuffle sums the partial histograms, so only one per node is collected."""
    nodes_by_class = {
        class_idx: list(group)
        for class_idx, group in groupby(branches, lambda node: node.class_no)
    }
    paths_by_class = {
        class_idx: [node.path for node in group]
        for class_idx, group in nodes_by_class.items()
    }
    partial_histograms = blocks.flatMap(
        partial(histograms, paths_by_class, forests, lottery, share)
    )
    for class_idx, totals in partial_histograms.reduceByKey(
        np.add, 1 + blocks.getNumPartitions() // _TASKS_PER_REDUCER
    ).collect():
        for node, total in zip(nodes_by_class[class_idx], totals, strict=True):
            node.histogram = total


def _grow_trees(
    roots: list[_GrowingNode],
    compute_histograms: Callable[[list[_GrowingNode]], None],
    settings: BoostingParams,
    rng: np.random.Generator,
) -> None:
    """Grow one tree from each root, making one pass over the data per level."""
    compute_histograms(roots)
    for root in roots:
        root.rows, root.units = root.histogram[:, 0].sum(axis=1).tolist()
    level = roots
    for depth in range(1, settings.depth + 1):
        for node in level:
            _split_node(node, settings, rng)
        parents = [node for node in level if node.children]
        if not parents or depth == settings.depth:
            break
        sibling_pairs = [
            sorted(parent.children, key=lambda child: child.rows) for parent in parents
        ]
        compute_histograms([smaller for smaller, _ in sibling_pairs])
        for parent, (smaller, larger) in zip(parents, sibling_pairs, strict=True):
            larger.histogram = parent.histogram - smaller.histogram
        level = [child for parent in parents for child in parent.children]


def _split_node(
    node: _GrowingNode, settings: BoostingParams, rng: np.random.Generator
) -> None:
    """Apply the valid split that most reduces the node's squared error, if any has positive gain."""
    yes = node.histogram.cumsum(axis=2)
    no = yes[:, :, -1:] - yes
    mean_diff = (yes[1] / np.maximum(yes[0], 1) - no[1] / np.maximum(no[0], 1)) / UNITS
    gains = mean_diff**2 * yes[0] * no[0] / max(node.rows, 1)
    gains[np.minimum(yes[0], no[0]) < settings.min_leaf_rows] = 0
    gains[
        rng.permutation(len(gains))[math.ceil(settings.column_share * len(gains)) :]
    ] = 0
    feature, last_bin = divmod(int(gains.argmax()), BINS)
    node.gain = float(gains[feature, last_bin])
    if node.gain > 0:
        node.children = tuple(
            _GrowingNode(
                node.class_no,
                (*node.path, (feature, last_bin, goes_yes)),
                *sums[:, feature, last_bin].tolist(),
            )
            for goes_yes, sums in ((True, yes), (False, no))
        )


def _serialize_tree(
    root: _GrowingNode,
    signature: ModelSignature,
    edges: Sequence[np.ndarray],
    scale: int,
    weight: float,
) -> list[dict]:
    """Serialize a tree fitted to ``scale`` times the residuals into node records for the tree table."""
    records = []

    def add_node(node: _GrowingNode) -> int:
        record = dict.fromkeys(
            (
                "feature",
                "threshold",
                "yes_node",
                "no_node",
                "missing_node",
                "leaf_value",
                "gain",
            )
        )
        record.update(node_no=len(records), cover=float(node.rows))
        records.append(record)
        if node.children:
            feature, last_bin, _ = node.children[0].path[-1]
            yes, no = map(add_node, node.children)
            record.update(
                feature=signature.features[feature],
                gain=scale**2 * node.gain,
                missing_node=yes,
            )
            record.update(
                threshold=math.nextafter(edges[feature][last_bin], math.inf),
                yes_node=yes,
                no_node=no,
            )
        else:
            record.update(
                leaf_value=2 * weight * scale * node.units / UNITS / max(node.rows, 1)
            )
        return record["node_no"]

    add_node(root)
    return records
