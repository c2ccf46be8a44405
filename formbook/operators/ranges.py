"""Range-partition the rows of skewed keys into blocks that each fit in one task.

A regular window sorts all rows of a key in one task. Sampling identifies the keys that are too large for that
and picks their block boundaries (cuts). The sample only affects partitioning: any boundaries give the same results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formbook.session import get_shuffle_partitions

BLOCKS_PER_PARTITION = 2
SAMPLES_PER_BLOCK = 32
# Caps the size of the sample, the boundary list and every per-block table, regardless of data volume.
MAX_BLOCKS = 32_768

# Sampled values are passed back into the plan as JSON, which truncates timestamps to milliseconds by default.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class KeyRanges:
    """Block boundaries for skewed groups, with rows grouped by ``keys`` and sorted ascending by ``order``.

    If ``keys`` is empty, the whole table is one group. If ``cuts`` is empty, no group is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts_per_key: Mapping[int, int] = field(default_factory=dict)
    cuts: tuple[str, ...] = ()
    cut_type: ArrayType | None = None

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> KeyRanges:
        """Choose boundaries from a sample so that no block is much larger than a shuffle partition.

        This reads the key and order columns eagerly, so stage ``df`` first if it is expensive to compute.
        """
        unsplit_ranges = cls(keys, order)
        row_count = df.count() if row_count is None else row_count
        if row_count <= 2 * SAMPLES_PER_BLOCK:
            return unsplit_ranges
        num_blocks = min(
            BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS
        )
        fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / row_count)
        sample_df = df.select(*keys, *order).sample(fraction, seed=0)
        sorted_df = sample_df.agg(
            F.sort_array(F.collect_list(unsplit_ranges._position())).alias("positions")
        )
        candidates = (
            sorted_df.select(F.posexplode("positions").alias("rank", "position"))
            .filter((F.col("rank") + 1) % SAMPLES_PER_BLOCK == 0)
            .select("position.key_hash", F.to_json("position", LOSSLESS_JSON_OPTIONS))
            .collect()
        )
        # A key with only one boundary spans less than two blocks, so it fits in a single task.
        boundary_counts = Counter(key_hash for key_hash, _ in candidates)
        return replace(
            unsplit_ranges,
            cuts_per_key={
                key_hash: count
                for key_hash, count in boundary_counts.items()
                if count > 1
            },
            cuts=tuple(
                boundary
                for key_hash, boundary in candidates
                if boundary_counts[key_hash] > 1
            ),
            cut_type=sorted_df.schema["positions"].dataType,
        )

    def is_split(self) -> Column:
        """Return whether the row's key is split into multiple blocks."""
        return self._key_hash().isin(list(self.cuts_per_key))

    def blocks_of_key(self) -> Column:
        """Return the number of blocks for the row's key."""
        boundary_counts = F.map_from_arrays(
            F.lit(list(self.cuts_per_key)).cast("array<long>"),
            F.lit(list(self.cuts_per_key.values())),
        )
        return F.when(self.is_split(), boundary_counts[self._key_hash()] + 1).otherwise(
            1
        )

    def with_block(self, df: DataFrame, block_col: str) -> DataFrame:
        """Add a block ID that is non-decreasing in each key's sort order and constant for unsplit keys.

        The ID is the number of boundaries at or before the row, found by binary search. Each search step
        is a separate projection, which supports code generation, unlike a loop over an array.
        """
        block_id = F.col(block_col)
        position = F.col("_position")
        df = df.withColumns(
            {
                block_col: F.lit(0),
                "_position": F.when(self.is_split(), self._position()),
            }
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            midpoint = F.get(
                F.from_json(
                    F.lit(f"[{','.join(midpoints)}]"),
                    self.cut_type,
                    LOSSLESS_JSON_OPTIONS,
                ),
                block_id,
            )
            df = df.withColumn(
                block_col, 2 * block_id + F.when(position >= midpoint, 1).otherwise(0)
            )
        return df.drop("_position")

    def condense(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate the rows of split keys only, since a boundary cannot separate tied rows."""
        if not self.cuts:
            return df
        return df.filter(~self.is_split()).unionByName(
            combine(df.filter(self.is_split()))
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys) if self.keys else F.lit(0)

    def _position(self) -> Column:
        return F.struct(self._key_hash().alias("key_hash"), *self.order)
