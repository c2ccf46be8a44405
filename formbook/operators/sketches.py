"""Approximate quantiles and distinct counts, per group and overall, in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.reshape import with_overall_group

# These sizes give a quantile rank error below 0.1% and a distinct count error of about 0.8%.
QUANTILE_SKETCH_SIZE = 4096
DISTINCT_SKETCH_BITS = 14
_MERGE_BUCKETS = 256


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], group_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``value_count`` and approximate quantiles of each column's non-null values."""
    sketches = {
        column: F.kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE)
        for column in columns
    }
    merge_funcs = dict.fromkeys(
        columns, lambda name: F.kll_merge_agg_double(name, QUANTILE_SKETCH_SIZE)
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in levels.items()
    }
    return (
        _merge_sketches_in_stages(df, group_col, sketches, merge_funcs)
        .unpivot(group_col, list(columns), "column_name", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
        .withColumns(quantiles)
        .select("column_name", group_col, "value_count", *levels)
    )


def approximate_distinct(
    df: DataFrame, group_col: str, column_sets: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return the exact ``row_count`` and an approximate distinct count of each named column set's pooled values."""

    def build_sketch(column: Column) -> Column:
        return F.hll_sketch_agg(F.xxhash64(column), DISTINCT_SKETCH_BITS)

    sketches = {
        name: reduce(F.hll_union, map(build_sketch, columns))
        for name, columns in column_sets.items()
    }
    merge_funcs = {"row_count": F.sum, **dict.fromkeys(column_sets, F.hll_union_agg)}
    merged_df = _merge_sketches_in_stages(
        df, group_col, {"row_count": F.count("*"), **sketches}, merge_funcs
    )
    return merged_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in column_sets}
    )


def _merge_sketches_in_stages(
    df: DataFrame,
    group_col: str,
    sketches: Mapping[str, Column],
    merge_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge per-partition sketches within buckets first, since a large scan produces too many for one task."""
    buckets = df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        group_col, "_lane"
    )
    partial_df = buckets.agg(*(sketch.alias(name) for name, sketch in sketches.items()))
    return (
        with_overall_group(partial_df, group_col)
        .groupBy(group_col)
        .agg(*(merge_funcs[n](n).alias(n) for n in sketches))
    )
