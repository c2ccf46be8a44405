"""Deterministic streaming deduplication that keeps the first row per id, with no state expiry.

Spark's ``dropDuplicates`` shuffles all duplicates to one task and keeps whichever row it sees first.
Here the state is a count per id, partially aggregated before the shuffle. An id is new when its count
in the batch equals its cumulative count, and that batch can select the first row by any ordering.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEEN_COUNT_COLUMN = "_times_seen"


def with_seen_counts(stream: DataFrame, key: str) -> DataFrame:
    """Union the stream with one cumulative count row for each id in each micro-batch."""
    counts = stream.groupBy(key).agg(F.count("*").alias(_SEEN_COUNT_COLUMN))
    return stream.unionByName(counts, allowMissingColumns=True)


def deduplicate_batch(
    batch: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row for each previously unseen id in a batch from :func:`with_seen_counts`."""
    value_columns = [
        *order_by,
        *(
            name
            for name in batch.columns
            if name not in {key, _SEEN_COUNT_COLUMN, *order_by}
        ),
    ]
    is_data_row = F.col(_SEEN_COUNT_COLUMN).isNull()
    return (
        batch.groupBy(key)
        .agg(
            F.min(F.when(is_data_row, F.struct(*value_columns))).alias("first"),
            (F.count_if(is_data_row) == F.max(_SEEN_COUNT_COLUMN)).alias("is_new"),
        )
        .filter("is_new")
        .select(key, "first.*")
    )
