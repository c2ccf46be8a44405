"""Deduplicate to one row per key. Aggregations are used so that rows are partially reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, plus any named aggregates over the key's rows.

    Ties are broken by the greatest values in the remaining columns, from left to right. Nulls always sort lowest.
    """
    return _select_row_per_key(F.max, df, keys, order, aggregates)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, using the same ordering as :func:`last_row_per_key`."""
    return _select_row_per_key(F.min, df, keys, order, aggregates)


def last_non_null_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each column per key. The values may come from different rows."""
    row_struct = F.struct(*order, *value_cols)
    last_values = [
        F.max(F.when(F.col(name).isNotNull(), row_struct))[name].alias(name)
        for name in value_cols
    ]
    return df.groupBy(*keys).agg(*last_values)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in {*keys, *order}]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated_df.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )
