"""Build the sparse document-shingle incidence matrix, pruned to the entries that can contribute to a match.

Entries are packed into cells and shuffled twice. The first shuffle groups them by column block to compute
document frequencies and drop shingles that occur in only one document. The second groups them by row block
to drop documents with too few shared shingles to reach the threshold. Documents with the same remaining
shingles and the same set size are equivalent and are collapsed into one row.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    offsets_to_row_indices,
    pack,
    run_offsets,
    splitmix64,
    select,
    sort_rows,
    unpack,
)
from formbook.llm.tasks import make_batch_udf, group_by_block, map_chunks
from formbook.llm.words import (
    hash_shingles,
    split_words,
    build_word_byte_mask,
    hash_words,
)
from formbook.operators.joins import lookup_join
from formbook.sources.tables import stage

ENTRIES_PER_BLOCK = 2**20
# Sample one in this many entries to find the frequent shingles that would skew a column block. The sample
# only affects how work is partitioned, and the list of frequent shingles is capped because it is broadcast.
SAMPLE_EVERY = 4096
FREQUENT_IN_SAMPLE = 8
MAX_FREQUENT = 2**20

# A column index packs, from high bits to low, the document frequency, the block and the position within
# the block. Ascending order therefore puts rare shingles first.
COUNT_SHIFT = 48
MAX_COUNT = 2**15 - 1
_PLACE_BITS = 24

_NOT_SPACE = build_word_byte_mask(range(0x09, 0x0E), range(0x20, 0x21))
_CELLS = "block int, ids binary, columns binary"


@dataclass(frozen=True)
class Similarity:
    """Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    The bounds use integer arithmetic and support both NumPy arrays and Spark columns.
    """

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this size needs to match a set of any size."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def links(self, overlap, size, other_size):
        """Return whether two sets with this overlap and these sizes meet the Jaccard threshold."""
        numerator, denominator = self._ratio
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


class IncidenceMatrix(NamedTuple):
    """The pruned incidence matrix, stored as three DataFrames that together cover every document.

    ``sizes`` maps each ``id`` to the ``size`` of its shingle set. ``members`` maps each candidate document to
    a ``representative``: the minimum id in its equivalence class, whose documents all match each other and
    the same other documents. ``rows`` has each representative's ``id``, ``size``, number of ``members`` and
    sorted ``columns``.
    """

    sizes: DataFrame
    members: DataFrame
    rows: DataFrame


def build_incidence(docs: DataFrame, similarity: Similarity) -> IncidenceMatrix:
    """Build the incidence matrix from documents with a unique, non-null ``id`` and a non-null ``text``."""

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, hashes = _shingle_sets(batch["text"], similarity.width)
        sample_keys = splitmix64(
            hashes + splitmix64(batch["id"].to_numpy())[offsets_to_row_indices(offsets)]
        )
        sampled = select(
            offsets,
            hashes.view(np.int64),
            np.flatnonzero(sample_keys % SAMPLE_EVERY == 0),
        )
        return pa.record_batch(
            {
                "id": batch["id"],
                "size": np.diff(offsets),
                "drawn": pa.ListArray.from_arrays(*sampled),
            }
        )

    profiles = stage(
        map_chunks(docs, "text", profile_batch, "id long, size long, drawn array<long>")
    )
    sizes = profiles.select("id", "size")
    candidates = _build_shared_shingle_rows(
        docs, sizes, _find_frequent_shingles(profiles), similarity
    )

    # Rows with identical columns and sizes form an equivalence class only if they also match each other.
    size = F.col("size")
    overlap = (F.octet_length("columns") / 8).cast("long")
    singleton_id = F.when(~similarity.links(overlap, size, size), F.col("id"))
    keyed_rows = stage(
        candidates.withColumn(
            "class", F.concat_ws(" ", F.md5("columns"), size, singleton_id)
        )
    )
    classes = stage(
        keyed_rows.groupBy("class").agg(
            F.min("id").alias("representative"), F.count("*").alias("members")
        )
    )
    members = lookup_join(
        keyed_rows.select("id", "class"), classes.drop("members"), ["class"], "id"
    )
    representatives = keyed_rows.join(
        classes.select(F.col("representative").alias("id"), "members"), "id"
    )
    return IncidenceMatrix(
        sizes, stage(members.drop("class")), representatives.drop("class")
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets, words = split_words(texts, _NOT_SPACE)
    offsets, hashes = hash_shingles(offsets, hash_words(words), width)
    sort_rows(offsets, hashes)
    return select(
        offsets,
        hashes,
        run_offsets(hashes, offsets_to_row_indices(offsets, np.int32))[:-1],
    )


def _find_frequent_shingles(profiles: DataFrame) -> np.ndarray:
    """Return the hashes of the most frequent sampled shingles, in ascending order of frequency."""
    counts = profiles.select(F.explode("drawn").alias("hash")).groupBy("hash").count()
    top_shingles = (
        counts.filter(F.col("count") >= FREQUENT_IN_SAMPLE)
        .orderBy(F.desc("count"), "hash")
        .limit(MAX_FREQUENT)
    )
    return top_shingles.toArrow()["hash"].to_numpy().view(np.uint64)[::-1]


def _build_shared_shingle_rows(
    docs: DataFrame,
    sizes: DataFrame,
    frequent_hashes: np.ndarray,
    similarity: Similarity,
) -> DataFrame:
    """Return ``id``, ``size`` and the sorted shared ``columns`` for documents with enough shared shingles to match."""
    num_entries = sizes.agg(F.sum("size")).first()[0] or 0
    num_blocks = min(
        num_entries // ENTRIES_PER_BLOCK + 1, 2 ** (COUNT_SHIFT - _PLACE_BITS)
    )
    hash_order = np.argsort(frequent_hashes)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        (frequent_hashes[hash_order], hash_order)
    )

    def to_column_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, hashes = _shingle_sets(batch["text"], similarity.width)
        ids = batch["id"].to_numpy()[offsets_to_row_indices(offsets)]
        salted_keys = np.where(
            _lookup_ranks(hashes, *frequent_bc.value) >= 0, splitmix64(ids), hashes
        )
        return _pack_cells(salted_keys % num_blocks, ids, hashes)

    def to_row_blocks(cells: pa.Table) -> pa.Table:
        ids = unpack(cells["ids"], np.int64)[1]
        hashes = unpack(cells["columns"], np.uint64)[1]
        columns = _assign_column_indices(
            hashes, cells["block"][0].as_py(), *frequent_bc.value
        )
        is_shared = columns >> COUNT_SHIFT > 1
        return pa.table(
            _pack_cells(
                splitmix64(ids[is_shared]) % num_blocks,
                ids[is_shared],
                columns[is_shared],
            )
        )

    def assign_row_blocks(ids: pa.Array) -> pa.Array:
        return pa.array((splitmix64(ids.to_numpy()) % num_blocks).astype(np.int32))

    column_groups = group_by_block(
        map_chunks(docs, "text", to_column_blocks, _CELLS), num_blocks
    )
    row_groups = group_by_block(
        column_groups.applyInArrow(to_row_blocks, _CELLS), num_blocks
    )
    size_groups = group_by_block(
        sizes.withColumn("block", make_batch_udf(assign_row_blocks, "int")("id")),
        num_blocks,
    )
    return row_groups.cogroup(size_groups).applyInArrow(
        lambda cells, doc_sizes: _assemble_rows(cells, doc_sizes, similarity),
        "id long, size long, columns binary",
    )


def _lookup_ranks(
    hashes: np.ndarray, frequent_hashes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the rank of each hash, or -1 if it is not in ``frequent_hashes``, which must be sorted."""
    if not len(frequent_hashes):
        return np.full(len(hashes), -1)
    idx = np.minimum(np.searchsorted(frequent_hashes, hashes), len(frequent_hashes) - 1)
    return np.where(frequent_hashes[idx] == hashes, ranks[idx], -1)


def _assign_column_indices(
    hashes: np.ndarray, block: int, frequent_hashes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each entry's column index. Frequent shingles are salted across blocks, so they are indexed by rank."""
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    column_indices = (
        np.minimum(counts, MAX_COUNT - 1) << COUNT_SHIFT
        | block << _PLACE_BITS
        | np.arange(len(unique_hashes))
    )
    rank = _lookup_ranks(unique_hashes, frequent_hashes, ranks)
    return np.where(rank >= 0, MAX_COUNT << COUNT_SHIFT | rank, column_indices)[inverse]


def _pack_cells(
    block_ids: np.ndarray, ids: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the entries into one row per block."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(block_ids[order])
    packed = {
        "ids": pack(offsets, ids[order]),
        "columns": pack(offsets, columns[order]),
    }
    return pa.record_batch(
        {"block": block_ids[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _assemble_rows(
    cells: pa.Table, doc_sizes: pa.Table, similarity: Similarity
) -> pa.Table:
    ids = unpack(cells["ids"], np.int64)[1]
    columns = unpack(cells["columns"], np.int64)[1]
    order = np.argsort(ids)
    offsets = run_offsets(ids[order])
    columns = columns[order]
    sort_rows(offsets, columns)
    doc_sizes = doc_sizes.select(["id", "size"]).sort_by("id")
    rows = doc_sizes.take(
        np.searchsorted(doc_sizes["id"].to_numpy(), ids[order[offsets[:-1]]])
    )
    meets_min_overlap = np.diff(offsets) >= similarity.least_overlap(
        rows["size"].to_numpy()
    )
    return rows.append_column("columns", pack(offsets, columns)).filter(
        meets_min_overlap
    )
