"""An inverted file (IVF) index of randomly rotated unit vectors, stored in column blocks.

After a random rotation, any subset of dimensions can be used to estimate a distance (Gao and Long 2023).
Each inverted list stores its vectors in blocks of dimensions (Kuffo et al. 2025), so a scan that prunes a
vector early never reads its remaining dimensions. Duplicate vectors are stored once, under their lowest id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from formbook.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from formbook.llm.frames import bounded_sample, constant, deduplicate_by_id
from formbook.llm.tasks import make_batch_udf, make_chunked_udf
from formbook.operators.joins import lookup_join
from formbook.sources.tables import stage

SEGMENTS_SCHEMA = (
    "shelf int, part int, list int, ids binary, vectors binary, blocks binary"
)


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Centroids are fitted on a sample of at most ``max_sample_values`` total components.

    The number of lists is roughly the square root of the row count, capped at ``max_lists``. Each task holds
    about ``part_values`` components: small lists share a shard (``shelf``), and large lists are partitioned.
    """

    max_sample_values: int = 2**22
    max_lists: int = 4096
    block_width: int = 16
    part_values: int = 2**18
    fitting_steps: int = 8
    seed: int = 42


@dataclass(frozen=True)
class CoarseQuantizer:
    """The rotation matrix and centroids that tasks use to assign vectors to inverted lists."""

    component_type: np.dtype
    block_width: int
    rotation: np.ndarray
    centres: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    def matrix(self, packed: pa.Array) -> np.ndarray:
        """Unpack vectors to float64, scaling each by a power of two to avoid overflow when squaring."""
        vectors = (
            unpack(packed, self.component_type)[1]
            .reshape(-1, self.dimensions)
            .astype(np.float64)
        )
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalize and rotate the vectors, returning float32."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.rotation
        ).astype(np.float32)

    def column_blocks(self, rotated: np.ndarray) -> np.ndarray:
        """Arrange rotated vectors as (block, vector, dimension), zero-padding the last block."""
        padded = np.pad(rotated, ((0, 0), (0, -self.dimensions % self.block_width)))
        return np.stack(np.hsplit(padded, padded.shape[1] // self.block_width))


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index with its quantizer and shard layout.

    ``rows`` holds every vector with its assigned ``list``. ``segments`` holds the distinct vectors, grouped by
    shard (``shelf``), partition (``part``) and list. ``copies`` maps each duplicate's id (``copy``) to the
    canonical ``id`` that its vector is stored under.
    """

    space: CoarseQuantizer
    list_sizes: np.ndarray
    shelf_of_list: np.ndarray
    parts_of_shelf: np.ndarray
    rows: DataFrame
    segments: DataFrame
    copies: DataFrame


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for finite, non-zero vectors without nulls, deduplicated by id."""
    vector = F.col(vector_column)
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )
    valid_df = df.filter(is_finite & ((min_value != 0) | (max_value != 0)))
    return deduplicate_by_id(
        valid_df.select(
            F.col(id_column).cast("long").alias("id"), vector.alias("vector")
        )
    )


def pack_vectors(
    vectors: DataFrame, dimensions: int, component_type: np.dtype
) -> DataFrame:
    """Serialize valid vectors to bytes, dropping those whose length is not ``dimensions``."""

    def pack_batch(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy().astype(component_type)
        return pack(lengths_to_offsets(column.value_lengths().to_numpy()), values)

    matching_df = vectors.filter(F.size("vector") == dimensions)
    return matching_df.select(
        "id",
        make_batch_udf(pack_batch, "binary")(
            F.col("vector").cast("array<double>")
        ).alias("vector"),
    )


def build_index(
    df: DataFrame,
    settings: IndexConfig = IndexConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an index over all valid vectors in ``df``.

    Rows are skipped if the id is null, or if the vector is null or zero, has a null or non-finite component,
    or differs from the most common length. For duplicate ids, the greatest vector is kept. Empty input
    produces an empty index, and other columns are ignored.
    """
    is_float32 = df.schema[vector_column].dataType.elementType == FloatType()
    component_type = np.dtype("<f4" if is_float32 else "<f8")
    vectors = filter_valid_vectors(df, id_column, vector_column)
    length_counts = vectors.groupBy(F.size("vector").alias("size")).count()
    dimensions, count = length_counts.orderBy(F.desc("count"), "size").first() or (1, 0)
    packed_df = pack_vectors(vectors, dimensions, component_type)
    sample = bounded_sample(
        packed_df, ["id"], max(1, settings.max_sample_values // dimensions), count
    )
    quantizer = _fit_quantizer(
        sample.toArrow()["vector"], component_type, dimensions, count, settings
    )

    broadcast_quantizer = df.sparkSession.sparkContext.broadcast(quantizer)

    def find_nearest_list(packed: pa.Array) -> pa.Array:
        local_quantizer = broadcast_quantizer.value
        return pa.array(
            (
                local_quantizer.rotated(local_quantizer.matrix(packed))
                @ local_quantizer.centres.T
            )
            .argmax(axis=1)
            .astype(np.int32)
        )

    assigned_df = stage(
        packed_df.withColumn(
            "list", make_chunked_udf(find_nearest_list, "int")("vector")
        )
    )
    duplicates = _find_duplicates(assigned_df)
    distinct_df = assigned_df.join(
        duplicates.select(F.col("copy").alias("id")), "id", "left_anti"
    )
    list_sizes = np.zeros(len(quantizer.centres), np.int64)
    for list_id, size in distinct_df.groupBy("list").count().collect():
        list_sizes[list_id] = size
    list_to_shard, partitions_per_shard = _assign_list_shards(
        list_sizes, max(1, settings.part_values // dimensions)
    )

    shard_id = constant(list_to_shard.tolist(), "array<int>")[F.col("list")]
    partition_id = F.pmod(
        F.hash("id"), constant(partitions_per_shard.tolist(), "array<int>")[shard_id]
    )
    partitions = distinct_df.withColumns(
        {"shelf": shard_id, "part": partition_id}
    ).groupBy("shelf", "part")
    segments = stage(
        partitions.applyInArrow(
            lambda partition: _pack_segments(partition, broadcast_quantizer.value),
            SEGMENTS_SCHEMA,
        )
    )
    return VectorIndex(
        quantizer,
        list_sizes,
        list_to_shard,
        partitions_per_shard,
        assigned_df,
        segments,
        duplicates,
    )


def _find_duplicates(df: DataFrame) -> DataFrame:
    digests = stage(
        df.select(F.col("id").alias("copy"), F.unhex(F.md5("vector")).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("copy").alias("id"), F.count("*").alias("members")
    )
    duplicate_groups = stage(groups.filter(F.col("members") > 1).drop("members"))
    joined_df = lookup_join(digests, duplicate_groups, ["digest"], "copy")
    return stage(joined_df.filter(F.col("copy") != F.col("id")).select("id", "copy"))


def _fit_quantizer(
    sample: pa.Array,
    component_type: np.dtype,
    dimensions: int,
    count: int,
    settings: IndexConfig,
) -> CoarseQuantizer:
    """Generate a random rotation and fit centroids to the sample with spherical k-means."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dimensions, dimensions))
    )
    quantizer = CoarseQuantizer(
        component_type,
        settings.block_width,
        rotation,
        np.ones((1, dimensions), np.float32),
    )
    if not count:
        return quantizer
    points = quantizer.rotated(quantizer.matrix(sample))
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[
        np.sort(unique_indices)[: min(math.isqrt(count), settings.max_lists)]
    ]
    for _ in range(settings.fitting_steps):
        sums = centroids * np.float32(1e-3)
        for batch in np.array_split(points, len(points) // 4096 + 1):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
    return CoarseQuantizer(component_type, settings.block_width, rotation, centroids)


def _assign_list_shards(
    list_sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard assigned to each list and the number of partitions in each shard."""
    list_to_shard, shard_sizes = [], [0]
    for size in list_sizes.tolist():
        if shard_sizes[-1] and shard_sizes[-1] + size > capacity:
            shard_sizes.append(0)
        shard_sizes[-1] += size
        list_to_shard.append(len(shard_sizes) - 1)
    return np.array(list_to_shard), np.maximum(1, -(-np.array(shard_sizes) // capacity))


def _pack_segments(partition: pa.Table, quantizer: CoarseQuantizer) -> pa.Table:
    partition = partition.sort_by([("list", "ascending"), ("id", "ascending")])
    bounds = run_offsets(partition["list"].to_numpy())
    rotated = quantizer.rotated(quantizer.matrix(partition["vector"]))
    offsets, components = unpack(partition["vector"])
    blocks = [
        quantizer.column_blocks(rotated[start:stop]).tobytes()
        for start, stop in pairwise(bounds)
    ]
    return (
        partition.select(["shelf", "part", "list"])
        .take(bounds[:-1])
        .append_column("ids", pack(bounds, partition["id"].to_numpy()))
        .append_column("vectors", pack(offsets[bounds], components))
        .append_column("blocks", pa.array(blocks, pa.binary()))
    )
