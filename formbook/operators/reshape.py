"""Reshape data for reports in a single pass, without joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_rows(
    df: DataFrame, agg_structs: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute several structs of aggregates and explode them into one row per struct and group."""
    return (
        df.groupBy(*keys)
        .agg(F.array(*agg_structs).alias("_records"))
        .select(*keys, F.inline("_records"))
    )


def with_overall_group(df: DataFrame, group_col: str) -> DataFrame:
    """Duplicate each row into an ``all`` group, so that grouping also yields an overall result."""
    return df.withColumn(group_col, F.explode(F.array(F.lit("all"), group_col)))
