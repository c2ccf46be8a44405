"""Distributed prefix sums over a globally ordered DataFrame, computed from per-partition totals."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.frames import constant
from formbook.operators.ranges import BLOCKS_PER_PARTITION, KeyRanges

_PARTITION_COLUMN = "_partition"


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``values``, in ascending ``order_by`` order, nulls first.

    Rows are range-partitioned into partitions of similar size. One row of totals per partition is collected
    (at most ``MAX_BLOCKS``), and each partition's running sum is offset by the preceding partitions' totals.
    The output keeps these partitions in order, each sorted internally. The sort key should be unique, and
    ``df`` should be staged because it is read several times.
    """
    ranges = KeyRanges.sample(df, [], order_by)
    num_partitions = len(ranges.cuts) // BLOCKS_PER_PARTITION + 1
    partition = F.col(_PARTITION_COLUMN)
    with_block_ids = ranges.with_block(df, _PARTITION_COLUMN)
    with_partition_ids = with_block_ids.withColumn(
        _PARTITION_COLUMN, (partition / BLOCKS_PER_PARTITION).cast("int")
    )

    sums = [F.sum(value).alias(name) for name, value in values.items()]
    totals = {
        row[_PARTITION_COLUMN]: row
        for row in with_partition_ids.groupBy(_PARTITION_COLUMN).agg(*sums).collect()
    }
    running_window = (
        Window.partitionBy(_PARTITION_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_prefix_sum(name: str) -> Column:
        partition_totals = (
            totals[partition_id][name] if partition_id in totals else 0
            for partition_id in range(num_partitions)
        )
        offsets = constant(list(accumulate(partition_totals, initial=0)), "array<long>")
        return (
            offsets[partition] + F.sum(values[name]).over(running_window) - values[name]
        )

    return with_partition_ids.repartitionById(num_partitions, _PARTITION_COLUMN).select(
        *df.columns, *(compute_prefix_sum(name).alias(name) for name in values)
    )
