"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.latest import last_row_per_key
from formbook.sources.tables import stage

_SAMPLE_HASH_RANGE = 2**53
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def constant(value: Any, data_type: str) -> Column:
    """Build a literal of any size or nesting depth, serialized as a JSON string that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def constant_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it requires no Python workers."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(constant(rows, f"array<struct<{schema}>>"))
    )


def ticket(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(*keys, F.lit("ticket")), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )


def bounded_sample(
    df: DataFrame, keys: Sequence[str], limit: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by key hash, so the result does not depend on partitioning or row order."""
    row_count = df.count() if row_count is None else row_count
    candidates = df.filter(ticket(*keys) * row_count < 2 * limit + 20)
    return candidates.orderBy(ticket(*keys), *keys).limit(limit)


def stage_with_row_ids(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Stage the DataFrame with a unique ``row`` id that distinguishes duplicate rows and is stable once written."""
    return stage(
        df.withColumn("row", F.monotonically_increasing_id()), compression=compression
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` and deduplicate by ``id``, keeping the row that sorts last.

    Duplicates are rare, so this checks for them first by shuffling only the ids.
    """
    non_null_df = df.filter(F.col("id").isNotNull())
    return (
        last_row_per_key(non_null_df, ["id"], [])
        if has_duplicates(non_null_df, "id")
        else non_null_df
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def has_duplicates(df: DataFrame, column: str) -> bool:
    """Return whether the column contains duplicate non-null values."""
    non_null_count, distinct_count = df.agg(
        F.count(column), F.count_distinct(column)
    ).first()
    return non_null_count > distinct_count
