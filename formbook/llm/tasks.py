"""Helpers for running vectorised Python on bounded-size chunks inside Spark tasks.

Texts are never split, so task memory scales with the larger of the chunk size and the longest text.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from formbook.llm.arrays import iter_row_slices, unpack
from formbook.session import get_shuffle_partitions

BATCH_BYTES = 2**23
CHUNK_BYTES = 2**20
CHUNK_ROWS = 4096

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices for consecutive chunks of a string or binary column, then release unused Arrow memory."""
    yield from iter_row_slices(unpack(column)[0], max_bytes, CHUNK_ROWS)
    pa.default_memory_pool().release_unused()


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to each Arrow batch. ``func`` must have type hints."""
    _prepare_workers(SparkSession.active())
    return F.arrow_udf(func, return_type)


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to each chunk of a string or binary column."""

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(column[chunk]) for chunk in iter_chunks(column, max_bytes)]
        )

    return make_batch_udf(apply_in_chunks, return_type)


def map_chunks(
    df: DataFrame,
    chunk_column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to any number of output rows, sizing chunks by the string or binary ``chunk_column``."""
    _prepare_workers(df.sparkSession)

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[chunk_column], max_bytes):
                yield func(batch[chunk])

    return df.mapInArrow(apply_in_chunks, schema)


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by their ``block`` number, distributing blocks evenly across partitions."""
    _prepare_workers(df.sparkSession)
    num_partitions = min(num_blocks, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_partitions, "block").groupBy("block")


def count_codes(
    df: DataFrame, extract_codes: Callable[[pa.Array], np.ndarray], num_codes: int
) -> np.ndarray:
    """Count the occurrences of each code below ``num_codes`` in a single-column DataFrame.

    Each task emits one partial count per code, and at most ``num_codes`` totals are collected to the driver.
    """
    _prepare_workers(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_codes, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                counts += np.bincount(
                    extract_codes(batch[0][chunk]), minlength=num_codes
                )
        observed_codes = np.flatnonzero(counts)
        yield pa.record_batch({"code": observed_codes, "count": counts[observed_codes]})

    code_counts = (
        df.mapInArrow(count_partition, "code long, count long")
        .groupBy("code")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(num_codes, np.int64)
    totals[code_counts[0].to_numpy()] = code_counts[1].to_numpy()
    return totals


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add the library to local workers' PYTHONPATH.

    Spark's default batch size is costly for text, as each batch has several copies off-heap and in the worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and _LIBRARY_ROOT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, _LIBRARY_ROOT])
        )
