"""Ordered window aggregates in one shuffle, with skewed keys distributed across tasks.

Windows are evaluated within the blocks of :class:`KeyRanges`. Two small corrections keep them exact across
block boundaries: running aggregates merge in a prefix aggregate of the preceding blocks, and sliding
aggregates use a few overlap rows replicated across each boundary.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formbook.operators.ranges import KeyRanges

_BLOCK_COL = "_block"
_OVERLAP_COL = "_borrowed"
_CARRY_COL = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from a key's first row to the current row.

    ``merge`` combines the result within a block with the result over preceding blocks, which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        non_overlap_value = F.when(~F.col(_OVERLAP_COL), self.value)
        return self.aggregate(non_overlap_value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )


@dataclass(frozen=True)
class SlidingAggregate:
    """An aggregate over the window frame from row offset ``start`` to ``end``, relative to the current row."""

    aggregate: Column
    start: int
    end: int

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate.over(window.rowsBetween(self.start, self.end))


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum that treats nulls as 0."""
    return RunningAggregate(
        F.coalesce(value, F.lit(0)),
        F.sum,
        lambda local, prefix: local + F.coalesce(prefix, F.lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate | SlidingAggregate],
) -> DataFrame:
    """Add or replace a column for each aggregate, computed per key in ascending ``order``, which should be unique."""
    return with_windows_over_ranges(df, KeyRanges.sample(df, keys, order), aggregates)


def with_row_number(
    df: DataFrame, ranges: KeyRanges, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers per key in sort order. With no keys, the output partitions follow that order."""
    numbered_df = with_windows_over_ranges(
        df, ranges, {output_col: running_sum(F.lit(1))}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + (first - 1))


def with_windows_over_ranges(
    df: DataFrame,
    ranges: KeyRanges,
    aggregates: Mapping[str, RunningAggregate | SlidingAggregate],
    contributing_df: DataFrame | None = None,
) -> DataFrame:
    """Add window aggregates as in :func:`with_windows`, using precomputed ranges.

    If only some rows affect the running aggregates, pass them as ``contributing_df`` to avoid scanning the rest twice.
    """
    blocks_df = ranges.with_block(df, _BLOCK_COL).withColumn(_OVERLAP_COL, F.lit(False))
    block_window = Window.partitionBy(*ranges.keys, _BLOCK_COL).orderBy(*ranges.order)
    window_exprs = {name: agg.over(block_window) for name, agg in aggregates.items()}
    if not ranges.cuts:
        return blocks_df.withColumns(window_exprs).drop(_BLOCK_COL, _OVERLAP_COL)

    skewed_df = blocks_df.filter(ranges.is_split())
    sliding_aggs = [
        agg for agg in aggregates.values() if isinstance(agg, SlidingAggregate)
    ]
    if (lookback := max((-agg.start for agg in sliding_aggs), default=0)) > 0:
        blocks_df = blocks_df.unionByName(
            _replicate_boundary_rows(
                skewed_df, ranges, lookback, along=F.asc, against=F.desc
            )
        )
    if (lookahead := max((agg.end for agg in sliding_aggs), default=0)) > 0:
        blocks_df = blocks_df.unionByName(
            _replicate_boundary_rows(
                skewed_df, ranges, lookahead, along=F.desc, against=F.asc
            )
        )
    if not ranges.keys:
        blocks_df = blocks_df.repartitionById(len(ranges.cuts) + 1, _BLOCK_COL)
    result_df = blocks_df.withColumns(window_exprs).filter(~F.col(_OVERLAP_COL))

    if running_aggs := {
        name: agg
        for name, agg in aggregates.items()
        if isinstance(agg, RunningAggregate)
    }:
        if contributing_df is not None:
            skewed_df = ranges.with_block(
                contributing_df.filter(ranges.is_split()), _BLOCK_COL
            )
        result_df = _merge_prefix_aggregates(result_df, skewed_df, ranges, running_aggs)
    return result_df.drop(_BLOCK_COL, _OVERLAP_COL)


def _replicate_boundary_rows(
    skewed_df: DataFrame,
    ranges: KeyRanges,
    overlap: int,
    along: Callable[[str], Column],
    against: Callable[[str], Column],
) -> DataFrame:
    """Replicate each block's last ``overlap`` rows, in ``along`` order, to blocks starting within that many rows."""
    reverse_window = Window.partitionBy(*ranges.keys, _BLOCK_COL).orderBy(
        *map(against, ranges.order)
    )
    boundary_df = skewed_df.withColumn(
        "_rank", F.row_number().over(reverse_window)
    ).filter(F.col("_rank") <= overlap)
    overlap_window = (
        Window.partitionBy(*ranges.keys)
        .orderBy(*map(along, ranges.order))
        .rowsBetween(1, overlap)
    )
    return (
        boundary_df.withColumn(
            "_takers",
            F.array_remove(
                F.collect_set(_BLOCK_COL).over(overlap_window), F.col(_BLOCK_COL)
            ),
        )
        .withColumns({_BLOCK_COL: F.explode("_takers"), _OVERLAP_COL: F.lit(True)})
        .drop("_rank", "_takers")
    )


def _merge_prefix_aggregates(
    result_df: DataFrame,
    skewed_df: DataFrame,
    ranges: KeyRanges,
    running_aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Merge the aggregate of all preceding blocks into each running aggregate column.

    The window and broadcast handle at most three rows per boundary, so at most ``3 * MAX_BLOCKS`` for any input size.
    """
    key_aliases = {
        name: f"_place_{index}" for index, name in enumerate([*ranges.keys, _BLOCK_COL])
    }
    block_exprs = [
        agg.aggregate(agg.value).alias(name) for name, agg in running_aggs.items()
    ]
    block_totals_df = skewed_df.groupBy(*key_aliases).agg(
        F.struct(*block_exprs).alias(_CARRY_COL)
    )
    key_window = Window.partitionBy(*ranges.keys).orderBy(_BLOCK_COL)
    carry = F.col(_CARRY_COL)
    prefix_exprs = [
        agg.aggregate(carry[name]).over(key_window).alias(name)
        for name, agg in running_aggs.items()
    ]
    # Each prefix applies to later blocks through the next one with a total, or past the key's last if there is none.
    end_block = F.coalesce(
        F.lead(_BLOCK_COL).over(key_window), F.col(_BLOCK_COL) + ranges.blocks_of_key()
    )
    prefix_df = (
        block_totals_df.withColumns(
            {_CARRY_COL: F.struct(*prefix_exprs), "_last_served": end_block}
        )
        .withColumn(
            _BLOCK_COL, F.explode(F.sequence(F.col(_BLOCK_COL) + 1, "_last_served"))
        )
        .drop("_last_served")
        .withColumnsRenamed(key_aliases)
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return (
        result_df.join(F.broadcast(prefix_df), join_conditions, "left")
        .withColumns(
            {
                name: agg.merge(F.col(name), carry[name])
                for name, agg in running_aggs.items()
            }
        )
        .drop(_CARRY_COL, *key_aliases.values())
    )
