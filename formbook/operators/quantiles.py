"""Exact quantiles, computed without collecting a column's values in a single task.

Spark's exact ``percentile`` holds every distinct value in a single task. Here a sketch first bounds each quantile
to an interval. Each gap between intervals is then collapsed into one bucket, leaving few rows to shuffle and rank.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.windows import running_sum, with_windows
from formbook.sources.tables import stage

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. This affects performance, not results.
SKETCH_ACCURACY = 2_000


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    name: str = "column_name",
) -> DataFrame:
    """Return one row per column that has values, with a linearly interpolated quantile for each named level.

    Nulls are ignored. The input is scanned twice.
    """
    buckets_df = stage(
        _count_values_and_gaps(rows, columns, list(levels.values()), name)
    )
    ranked_df = with_windows(
        buckets_df, [name], ["least"], {"end": running_sum(F.col("copies"))}
    )
    start_rank = F.col("end") - F.col("copies")

    def get_value_at_rank(rank: Column) -> Column:
        # A target rank is inside or adjacent to a quantile interval, so its value is its bucket's min or max.
        value = F.when(rank == start_rank, F.col("least")).otherwise(F.col("greatest"))
        return F.max(F.when((start_rank <= rank) & (rank < F.col("end")), value))

    def interpolate_quantile(level: float) -> Column:
        rank = level * (F.col("size") - 1)
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    quantiles = [
        interpolate_quantile(level).alias(label) for label, level in levels.items()
    ]
    counts_df = F.broadcast(
        buckets_df.groupBy(name).agg(F.sum("copies").alias("size"))
    )  # one row per column
    return (
        ranked_df.join(counts_df, name)
        .groupBy(name, "size")
        .agg(*quantiles)
        .drop("size")
    )


def _count_values_and_gaps(
    rows: DataFrame, columns: Sequence[str], levels: Sequence[float], name: str
) -> DataFrame:
    """Count rows per bucket: one for each distinct value in a quantile interval, and one for each gap."""
    tolerance = 2 / SKETCH_ACCURACY
    bound_levels = [
        min(1.0, max(0.0, level + offset))
        for level in levels
        for offset in (-tolerance, tolerance)
    ]
    numeric_df = rows.select(*(F.col(column).cast("double") for column in columns))
    approx_bounds = numeric_df.approxQuantile(
        list(columns), bound_levels, 1 / SKETCH_ACCURACY
    )
    bounds_table = pa.table(
        {name: columns, "posts": pa.array(approx_bounds, pa.list_(pa.float64()))}
    )
    value, bounds = F.col("value"), F.col("posts")
    intervals = [
        (bounds[2 * index], bounds[2 * index + 1]) for index in range(len(levels))
    ]
    value_in_interval = F.coalesce(
        *(F.when(value.between(low, high), value) for low, high in intervals)
    )
    gap_index = sum((value > high).cast("int") for _, high in intervals)
    return (
        numeric_df.unpivot([], list(columns), name, "value")
        .filter(value.isNotNull())
        .join(
            F.broadcast(rows.sparkSession.createDataFrame(bounds_table)), name
        )  # one row per column
        .groupBy(name, gap_index.alias("gap"), value_in_interval.alias("fenced_value"))
        .agg(
            F.count("*").alias("copies"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
