"""Train/test splits with exact sizes."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.joins import lookup_join
from formbook.operators.ranges import LOSSLESS_JSON_OPTIONS, KeyRanges
from formbook.operators.windows import with_row_number
from formbook.sources.tables import stage

SPLIT = "data_split"
TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.8

# Maximum number of rows to sort in one task when finding the split boundary. Larger inputs are ranked in blocks.
SORTABLE_ROWS = 100_000
_LOTTERY_BITS = 10


def time_split(
    rows: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    order: Sequence[str] = ("match_date", "seq"),
) -> DataFrame:
    """Label the first ``floor(train_fraction * n)`` rows as train and the rest as test.

    The full table is neither sorted nor shuffled. Row counts per value of the first order column locate
    the split boundary, so that column must be coarse-grained, such as a date. Only rows with the boundary
    value are ranked. The order columns must be non-null and form a unique key.
    """
    bucket_col = order[0]
    bucket_sizes = sorted(rows.groupBy(bucket_col).count().collect())
    offset = _train_size(sum(size for _, size in bucket_sizes), train_fraction)
    for bucket, size in bucket_sizes:
        if offset < size:
            first_test_row = _row_at(
                rows.filter(F.col(bucket_col) == bucket).select(*order), size, offset
            )
            return rows.withColumn(
                SPLIT, _split_name(F.struct(*order) < first_test_row)
            )
        offset -= size
    return rows.withColumn(SPLIT, F.lit(TRAIN))


def time_split_with_row_number(
    rows: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    order: Sequence[str] = ("match_date", "seq"),
) -> DataFrame:
    """Split as in :func:`time_split` and add a zero-based ``row_no``, which requires a shuffle."""
    total = rows.count()
    ranked_df = with_row_number(
        rows, KeyRanges.sample(rows, [], order, total), "row_no", first=0
    )
    return ranked_df.withColumn(
        SPLIT, _split_name(F.col("row_no") < _train_size(total, train_fraction))
    )


def time_split_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    train_fraction: float = TRAIN_SHARE,
) -> DataFrame:
    """Label the first ``floor(train_fraction * n)`` rows per key as train. The last order column must be unique."""
    sizes_df = stage(
        rows.groupBy(*keys).agg(
            compute_train_size(F.count("*"), train_fraction).alias("_train_size")
        )
    )
    ranked_df = with_row_number(rows, KeyRanges.sample(rows, keys, order), "_place")
    joined_df = lookup_join(ranked_df, sizes_df, keys, order[-1], like=rows)
    return joined_df.withColumn(
        SPLIT, _split_name(F.col("_place") <= F.col("_train_size"))
    ).drop("_place", "_train_size")


def random_split(
    rows: DataFrame, key: str, train_fraction: float = TRAIN_SHARE, seed: int = 42
) -> DataFrame:
    """Label exactly ``floor(train_fraction * n)`` rows as train, using a seeded hash of their unique ``key``.

    The assignment depends only on the keys and the seed, not on partitioning or row order.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = rows.withColumns(
        {"_lot": F.shiftright(key_hash, 64 - _LOTTERY_BITS), "_ticket": key_hash}
    )
    return time_split(hashed_df, train_fraction, ("_lot", "_ticket", key)).drop(
        "_lot", "_ticket"
    )


def compute_train_size(total: Column, train_fraction: float = TRAIN_SHARE) -> Column:
    """Return the size of the train split for ``total`` rows."""
    return F.floor(total * F.lit(Decimal(str(train_fraction)))).cast("long")


def _train_size(total: int, train_share: float) -> int:
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return math.floor(Decimal(str(train_share)) * total)


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _row_at(rows: DataFrame, size: int, place: int) -> Column:
    """Return the row at zero-based index ``place`` in sorted order, as a struct literal."""
    if size <= SORTABLE_ROWS:
        target_df = rows.orderBy(*rows.columns).offset(place).limit(1)
    else:
        ranked_df = with_row_number(
            rows, KeyRanges.sample(rows, [], rows.columns, size), "_place", first=0
        )
        target_df = ranked_df.filter(F.col("_place") == place)
    [(row_json,)] = target_df.select(
        F.to_json(F.struct(*rows.columns), LOSSLESS_JSON_OPTIONS)
    ).collect()
    return F.from_json(F.lit(row_json), rows.schema, LOSSLESS_JSON_OPTIONS)
