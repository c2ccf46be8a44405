"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

Each query probes the inverted lists with the nearest centroids. Within a list, distances are accumulated one
column block at a time. After each block, a hypothesis test prunes candidates whose partial distance already
shows they are farther than the query's current k-th best (Gao and Long 2023). The remaining candidates are
scored exactly, on the original vectors in double precision.

Each task processes one bounded part of the index and one bounded block of the queries that probe it. Duplicate
vectors are compared only once, then joined back into the results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.arrays import lengths_to_offsets, places, run_offsets, unpack
from formbook.llm.frames import bounded_sample, constant
from formbook.llm.tasks import make_chunked_udf
from formbook.llm.vector_index import (
    CoarseQuantizer,
    VectorIndex,
    pack_vectors,
    filter_valid_vectors,
)
from formbook.operators.joins import lookup_join
from formbook.sources.folders import short_lived_folders
from formbook.sources.tables import stage

# Width of the pruning test's margin. The probability of pruning a true neighbour decays as exp(-c * width**2).
SIGNIFICANCE = 2.1
QUERIES_PER_BLOCK = 2048

_STRIP = 128
_VALUES_AT_ONCE = 2**20
# Tolerance for rounding error in single-precision distances, so that ties reach exact scoring.
_ROUNDING = 1e-5


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_probes: int | None = None,
    significance: float = SIGNIFICANCE,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, one-based ``rank``, the id and the cosine ``score``.

    ``num_probes`` is the number of lists to search and defaults to the result of :func:`tune_probes`. Probing all
    lists with infinite ``significance`` gives an exact search. Rows with the query's own id are excluded, ties are
    broken by the smaller id, and all candidates are returned if there are fewer than ``k``. Queries that fail the
    index's row validation are dropped. Empty input returns no rows, and other columns are ignored.
    """
    quantizer = index.space
    packed_queries = pack_vectors(
        filter_valid_vectors(queries, id_column, vector_column),
        quantizer.dimensions,
        quantizer.component_type,
    )
    neighbours = _search(
        index, packed_queries, k, num_probes or tune_probes(index, k), significance
    )
    return neighbours.withColumnRenamed("id", id_column)


@short_lived_folders()
def tune_probes(
    index: VectorIndex, k: int, target_recall: float = 0.98, max_queries: int = 256
) -> int:
    """Return the minimum number of probes that reaches ``target_recall`` on a sample of indexed vectors.

    Ground truth comes from an exact search of the full index for at most ``max_queries`` sampled rows.
    """
    quantizer = index.space
    # Sampling by id alone would select the vectors that the centroids were built from, which need fewer probes.
    sample = stage(bounded_sample(index.rows, ["list", "id"], max_queries).drop("list"))
    ground_truth = _search(index, sample, k, len(quantizer.centres), math.inf)
    queries = sample.select(F.col("id").alias("query_id"), "vector")
    neighbour_lists = index.rows.select("id", "list").join(
        F.broadcast(stage(ground_truth)), "id"
    )
    pairs = neighbour_lists.join(F.broadcast(queries), "query_id").toArrow()
    if not len(pairs):
        return 1
    similarities = (
        quantizer.rotated(quantizer.matrix(pairs["vector"])) @ quantizer.centres.T
    )
    required_probes = (
        similarities
        >= similarities[np.arange(len(pairs)), pairs["list"].to_numpy(), None]
    ).sum(axis=1)
    return int(np.quantile(required_probes, target_recall, method="higher"))


def compute_recall(
    found: DataFrame, ground_truth: DataFrame, id_column: str = "vec_id"
) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if the ground truth is empty."""
    joined = ground_truth.join(
        found.select("query_id", id_column, F.lit(1).alias("found")),
        ["query_id", id_column],
        "left",
    )
    hits, total = joined.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0


def _search(
    index: VectorIndex, queries: DataFrame, k: int, num_probes: int, significance: float
) -> DataFrame:
    if k < 1 or num_probes < 1:
        raise ValueError("k and probes must be positive")
    broadcast_quantizer = queries.sparkSession.sparkContext.broadcast(index.space)
    shard_by_list = index.shelf_of_list
    list_sizes = index.list_sizes
    route_udf = make_chunked_udf(
        lambda packed: _route_queries(
            broadcast_quantizer.value, packed, shard_by_list, list_sizes, num_probes, k
        ),
        "struct<cutoff: float, shelves: array<int>>",
    )
    routed = stage(queries.withColumn("route", route_udf("vector")))
    shard_queries = routed.select(
        "id", "vector", "route.cutoff", F.explode("route.shelves").alias("shelf")
    )

    blocks_per_shard = [0] * len(index.parts_of_shelf)
    for shard, count in shard_queries.groupBy("shelf").count().collect():
        blocks_per_shard[shard] = math.ceil(count / QUERIES_PER_BLOCK)
    num_blocks = constant(blocks_per_shard, "array<int>")[F.col("shelf")]
    num_parts = constant(index.parts_of_shelf.tolist(), "array<int>")[F.col("shelf")]
    bucketed_queries = shard_queries.withColumn(
        "block", F.pmod(F.hash("id"), num_blocks)
    )
    replicated_queries = bucketed_queries.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    replicated_segments = index.segments.filter(num_blocks > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )

    # Keep k + 1 candidates, since one of them may be the query's own row.
    def scan(segments: pa.Table, query_block: pa.Table) -> pa.Table:
        return DimensionScan(
            broadcast_quantizer.value, query_block, k + 1, significance
        ).run(segments)

    cogrouped = replicated_segments.groupBy("shelf", "part", "block").cogroup(
        replicated_queries.groupBy("shelf", "part", "block")
    )
    nearest = stage(
        _best(
            cogrouped.applyInArrow(scan, "query_id long, id long, score double"), k + 1
        )
    )
    return _best(
        _expand_duplicates(nearest, index.copies, k).filter(
            F.col("id") != F.col("query_id")
        ),
        k,
    )


def _expand_duplicates(found: DataFrame, copies: DataFrame, k: int) -> DataFrame:
    """Add the first ``k`` duplicates of each result. Later ones lose the tie-break to at least ``k`` candidates."""
    ranked = copies.withColumn(
        "place", F.row_number().over(Window.partitionBy("id").orderBy("copy"))
    )
    top_duplicates = stage(
        ranked.filter(F.col("place") <= k)
        .groupBy("id")
        .agg(F.collect_list("copy").alias("copies"))
    )
    ids = F.coalesce(F.array_append("copies", F.col("id")), F.array("id"))
    return lookup_join(found, top_duplicates, ["id"], "query_id").select(
        "query_id", F.explode(ids).alias("id"), "score"
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return found.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _route_queries(
    quantizer: CoarseQuantizer,
    packed: pa.Array,
    shard_by_list: np.ndarray,
    list_sizes: np.ndarray,
    num_probes: int,
    k: int,
) -> pa.StructArray:
    """Return each query's centroid similarity cutoff and the shards (``shelves``) holding the lists it probes.

    A query probes additional lists as needed until they contain more than ``k`` vectors in total.
    """
    similarities = quantizer.rotated(quantizer.matrix(packed)) @ quantizer.centres.T
    order = np.argsort(-similarities, axis=1)
    min_last_probe = (np.cumsum(list_sizes[order], axis=1) <= k).sum(axis=1)
    last_probe = np.minimum(
        np.maximum(min_last_probe, num_probes - 1), len(list_sizes) - 1
    )
    query_idx = np.arange(len(similarities))
    cutoffs = similarities[query_idx, order[query_idx, last_probe]] - np.float32(
        _ROUNDING
    )
    shard_mask = np.logical_or.reduceat(
        similarities >= cutoffs[:, None], run_offsets(shard_by_list)[:-1], axis=1
    )
    shards = pa.ListArray.from_arrays(
        lengths_to_offsets(shard_mask.sum(axis=1)),
        np.nonzero(shard_mask)[1].astype(np.int32),
    )
    return pa.StructArray.from_arrays([cutoffs, shards], ["cutoff", "shelves"])


class DimensionScan:
    """Top-k search of inverted lists for one block of queries. ``blocks_read`` counts column block comparisons."""

    def __init__(
        self, quantizer: CoarseQuantizer, queries: pa.Table, k: int, significance: float
    ) -> None:
        self._space, self._k = quantizer, k
        self._ids = queries["id"].to_numpy()
        self._cutoffs = queries["cutoff"].to_numpy()
        self._vectors = quantizer.matrix(queries["vector"])
        self._rotated = quantizer.rotated(self._vectors)
        self._blocks = quantizer.column_blocks(self._rotated)
        # Upper confidence bound on the fraction of the squared distance accumulated after each block.
        dims_scanned = np.arange(1, len(self._blocks) + 1) * quantizer.block_width
        self._plausible = np.minimum(
            1,
            dims_scanned
            / quantizer.dimensions
            * (1 + significance / np.sqrt(dims_scanned)) ** 2,
        )
        self._radii = np.full(len(queries), np.inf)
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.blocks_read = 0

    def run(self, segments: pa.Table) -> pa.Table:
        """Return the top ``k`` rows in these segments for each query.

        Each query scans its nearest list first, to tighten its search radius before scanning the rest.
        """
        segments = segments.sort_by("list")
        similarities = (
            self._space.centres[segments["list"].to_numpy()] @ self._rotated.T
        )
        is_nearest = similarities == similarities.max(axis=0, initial=-np.inf)
        for pass_mask in (is_nearest, ~is_nearest):
            for segment_idx, query_mask in enumerate(
                pass_mask & (similarities >= self._cutoffs)
            ):
                if query_mask.any():
                    self._scan(
                        segments.slice(segment_idx, 1), np.flatnonzero(query_mask)
                    )
        query_idx, neighbour_ids, scores = self._best
        return pa.table(
            {"query_id": self._ids[query_idx], "id": neighbour_ids, "score": scores}
        )

    def _scan(self, segment: pa.Table, active_queries: np.ndarray) -> None:
        ids = unpack(segment["ids"], np.int64)[1]
        vectors = self._space.matrix(segment["vectors"])
        blocks = unpack(segment["blocks"], np.float32)[1].reshape(
            -1, len(ids), self._space.block_width
        )
        for start in range(0, len(ids), _STRIP):
            batch = slice(start, start + _STRIP)
            self._admit(
                *self._survivors(active_queries, blocks[:, batch]),
                ids[batch],
                vectors[batch],
            )

    def _survivors(
        self, active_queries: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of the pairs that pass the pruning test after every block."""
        query_block = self._blocks[0, active_queries]
        first_block = blocks[0]
        partial_distances = (
            (query_block * query_block).sum(axis=1)[:, None]
            + (first_block * first_block).sum(axis=1)
            - 2 * query_block @ first_block.T
        )
        row_idx, vector_idx = np.nonzero(
            partial_distances
            <= self._radii[active_queries, None] * self._plausible[0] + _ROUNDING
        )
        query_idx = active_queries[row_idx]
        distances = partial_distances[row_idx, vector_idx]
        self.blocks_read += partial_distances.size
        for query_block, block, max_fraction in zip(
            self._blocks[1:], blocks[1:], self._plausible[1:], strict=True
        ):
            self.blocks_read += len(query_idx)
            diff = query_block.take(query_idx, axis=0) - block.take(vector_idx, axis=0)
            distances = distances + np.einsum("ij,ij->i", diff, diff)
            within_bound = (
                distances <= self._radii[query_idx] * max_fraction + _ROUNDING
            )
            query_idx = query_idx[within_bound]
            vector_idx = vector_idx[within_bound]
            distances = distances[within_bound]
        return query_idx, vector_idx

    def _admit(
        self,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score the remaining candidates exactly, then update each query's top k and search radius."""
        if not len(query_idx):
            return
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * self._space.dimensions // _VALUES_AT_ONCE + 1,
        )
        scores = np.concatenate(
            [
                _cosine_similarities(
                    self._vectors[query_idx[chunk]], vectors[vector_idx[chunk]]
                )
                for chunk in chunks
            ]
        )
        query_idx, neighbour_ids, scores = map(
            np.concatenate,
            zip(self._best, (query_idx, ids[vector_idx], scores), strict=True),
        )
        order = np.lexsort((neighbour_ids, -scores, query_idx))
        ranks = places(query_idx[order])
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self._best = query_idx[top_k], neighbour_ids[top_k], scores[top_k]
        self._radii[query_idx[kth_best]] = 2 - 2 * scores[kth_best]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
