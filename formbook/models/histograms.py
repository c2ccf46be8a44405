"""Executor-side binning and histograms for blocks of training examples. Bins are ``features x rows`` byte arrays."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from formbook.models.trees import Node, to_matrix

BINS = 32
PIECES = "bins binary, classes binary, tickets binary"
# Fixed-point scale for residuals, so that their sums are exact regardless of partitioning.
UNITS = 2**23

_PIECE_ROWS, _PIECES_PER_BLOCK = 10_000, 6
# A cached block is a single heap array, and allocation rounding can double the footprint of larger arrays.
_BLOCK_BYTES = 2_000_000
# The fixed-point sum of this many rows stays below _ONE_ROW, so one double packs both sum and row count exactly.
_SUMMED_ROWS = 20_000
_ONE_ROW = (_SUMMED_ROWS + 1) * 2 * UNITS

# Bins, class indices, row hashes and per-class margins. The row hashes are empty when subsampling is disabled.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]
# Root-to-node path. Each split is (feature index, last bin of the yes branch, whether that branch is taken).
Path = tuple[tuple[int, int, bool], ...]


def to_pieces(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin examples and pack them into binary chunks. A value's bin is the number of edges below it, or 0 if missing."""
    for batch in batches:
        for start in range(0, len(batch), _PIECE_ROWS):
            chunk = batch.slice(start, _PIECE_ROWS)
            inputs = np.fmax(to_matrix(chunk["inputs"], len(edges)), -np.inf)
            bins = np.array([*map(np.searchsorted, edges, inputs)], np.uint8)
            row_hashes = (
                chunk["ticket"].to_numpy() >> 32
                if "ticket" in chunk.column_names
                else np.empty(0)
            )
            arrays = (
                bins,
                chunk["class_no"].to_numpy().astype("i2"),
                row_hashes.astype("u4"),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["bins", "classes", "tickets"]
            )


def to_blocks(
    width: int, class_count: int, pieces: Iterable[tuple[bytes, bytes, bytes]]
) -> Iterator[Block]:
    """Concatenate binary chunks into blocks, with margins initialized to 0."""
    max_pieces = _BLOCK_BYTES // (_PIECE_ROWS * (width + 2 + 4 + 4 * class_count))
    for block_pieces in batched(pieces, max(min(max_pieces, _PIECES_PER_BLOCK), 1)):
        packed_bins, packed_labels, packed_hashes = zip(*block_pieces, strict=True)
        bins = np.hstack(
            [np.frombuffer(piece, np.uint8).reshape(width, -1) for piece in packed_bins]
        )
        margins = [np.zeros(bins.shape[1], np.float32)] * class_count
        labels = np.frombuffer(b"".join(packed_labels), "i2").astype(
            np.min_scalar_type(-class_count)
        )
        yield bins, labels, np.frombuffer(b"".join(packed_hashes), "u4"), margins


def advanced(forests: Sequence[Sequence[Node]], block: Block) -> Block:
    """Return the block with the leaf values of each class's new trees added to its margins."""
    bins, labels, row_hashes, margins = block
    return (
        bins,
        labels,
        row_hashes,
        [
            _add_leaf_values(margin, forest, bins)
            for margin, forest in zip(margins, forests, strict=True)
        ],
    )


def histograms(
    nodes: Mapping[int, Sequence[Path]],
    forests: Sequence[Sequence[Node]],
    lottery: int,
    share: float,
    block: Block,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each class's sampled row counts and fixed-point residual sums, shaped ``nodes x 2 x features x bins``.

    ``forests`` holds the trees not yet included in the block's margins. ``lottery`` is an odd hash multiplier
    that acts as the sampling seed, and ``share`` is the fraction of rows to sample.
    """
    bins, labels, row_hashes, margins = block
    sample_mask = (
        row_hashes * np.uint32(lottery) <= np.uint32(share * (2**32 - 1))
        if share < 1
        else np.ones(len(labels), bool)
    )
    # Classes with identical node paths (always true at the root) reuse the same row selection and cell indices.
    for paths, group in groupby(nodes, nodes.get):
        class_indices, node_ids = list(group), _node_numbers(bins, sample_mask, paths)
        arrays = (
            bins,
            labels,
            node_ids,
            *(margins[class_no] for class_no in class_indices),
        )
        if not node_ids.all():
            row_indices = np.flatnonzero(node_ids > 0)
            arrays = [array.take(row_indices, axis=-1, mode="clip") for array in arrays]
        active_bins, actual, node_ids, *cached_margins = arrays
        weights = np.empty((len(class_indices), len(actual)))
        for class_no, margin, out in zip(
            class_indices, cached_margins, weights, strict=True
        ):
            residuals = (actual == class_no) - (
                1
                + np.tanh(_add_leaf_values(margin, forests[class_no], active_bins) / 2)
            ) / 2
            np.add(np.rint(residuals * UNITS), np.float64(UNITS + _ONE_ROW), out=out)
        chunks = [
            slice(start, start + _SUMMED_ROWS)
            for start in range(0, max(len(actual), 1), _SUMMED_ROWS)
        ]
        sums = [
            _build_histograms(
                active_bins[:, chunk],
                node_ids[chunk] - 1,
                len(paths),
                weights[:, chunk],
            )
            for chunk in chunks
        ]
        counts, shifted_sums = np.sum(
            np.divmod(np.array(sums, np.int64), _ONE_ROW), axis=1
        )
        yield from zip(
            class_indices,
            np.stack([counts, shifted_sums - counts * UNITS], axis=2),
            strict=True,
        )


def _node_numbers(
    bins: np.ndarray, drawn: np.ndarray, paths: Sequence[Path]
) -> np.ndarray:
    """Return the 1-based index of the path each sampled row follows, or 0 for unsampled and unmatched rows."""
    node_ids = np.zeros(len(drawn), np.min_scalar_type(len(paths) * BINS**2))
    for node_id, path in enumerate(paths, start=1):
        node_mask = drawn
        for feature, last_bin, is_yes_branch in path:
            node_mask = node_mask & (
                bins[feature] <= last_bin if is_yes_branch else bins[feature] > last_bin
            )
        node_ids += node_mask * node_ids.dtype.type(node_id)
    return node_ids


def _build_histograms(
    bins: np.ndarray, node_indices: np.ndarray, nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Sum each class's weights by node, feature and bin. Processing features in pairs halves the number of passes."""
    sums = np.empty((len(weights), nodes, len(bins), BINS))
    node_offsets = node_indices * BINS
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        cell_indices = ((node_offsets + bins[first]) * BINS + bins[second]).astype(
            np.intp
        )
        for class_weights, class_sums in zip(weights, sums, strict=True):
            joint_histogram = np.bincount(
                cell_indices, class_weights, nodes * BINS**2
            ).reshape(nodes, BINS, BINS)
            class_sums[:, first], class_sums[:, second] = joint_histogram.sum(
                axis=2
            ), joint_histogram.sum(axis=1)
    return sums


def _add_leaf_values(
    margin: np.ndarray, forest: Sequence[Node], bins: np.ndarray
) -> np.ndarray:
    return sum((root.leaf_values(bins, margin.dtype) for root in forest), margin)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
