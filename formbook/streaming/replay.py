"""Replay a stored table through a streaming job to rebuild its outputs from historical data."""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formbook.session import get_shuffle_partitions
from formbook.sources.loads import append_load

# Bounds the batch size, and therefore the work reprocessed after a failure, regardless of table size.
ROWS_PER_DELIVERY = 1_000_000_000
ROWS_PER_STATE_STORE = 50_000


def deliveries(
    df: DataFrame, order_col: Column, min_chunks: int = 2
) -> list[DataFrame]:
    """Split a DataFrame into contiguous ranges of similar size by a non-null numeric column."""
    num_chunks = max(min_chunks, math.ceil(df.count() / ROWS_PER_DELIVERY))
    if num_chunks == 1:
        return [df]
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    bounds = df.agg(F.percentile_approx(order_col, quantiles, 50 * num_chunks)).first()[
        0
    ] or [0] * len(quantiles)
    inner_predicates = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            order_col <= bounds[0],
            *inner_predicates,
            order_col > bounds[-1],
        )
    ]


def estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the state partition count for these rows. Each state store adds fixed overhead per batch."""
    return min(
        2 + df.count() // ROWS_PER_STATE_STORE, get_shuffle_partitions(df.sparkSession)
    )


def deliver(chunks_by_dir: Mapping[str, DataFrame | None]) -> None:
    """Atomically append each chunk to its streaming source directory, preserving partition order."""
    for source_dir, df in chunks_by_dir.items():
        if df is not None:
            append_load(df, source_dir)


def replay(
    chunks_by_dir: Mapping[str, list[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Append one chunk per directory at a time, running the query from its checkpoint after each round."""
    for chunks in zip_longest(*chunks_by_dir.values()):
        deliver(dict(zip(chunks_by_dir, chunks, strict=True)))
        start_query().awaitTermination()
