"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark tokenizes the text and counts the chunks of each length. This histogram, whose size is the sequence
capacity, is all that :mod:`formbook.llm.bin_packing` needs to plan the whole corpus at once. Each chunk
is then assigned a slot in the plan based on its rank among chunks of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import lengths_to_offsets
from formbook.llm.bin_packing import pack_bins
from formbook.llm.frames import stage_with_row_ids
from formbook.llm.prefix_sums import add_prefix_sums
from formbook.llm.tokens import Vocabulary, token_ids

# Limits the size of the collected histogram and the broadcast packing plan.
MAX_CAPACITY = 2**16

_ID_TYPE = np.dtype("<u4")
_PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document, including its end token, into sequences of at most ``capacity`` tokens.

    Longer documents are split into chunks of exactly ``capacity`` tokens plus a remainder. Returns one row per
    chunk: the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and the token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields only the end token. Chunks of equal length are assigned in id order, nulls first.
    Duplicate rows and ids are all packed. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(
            f"capacity must lie between 1 and {MAX_CAPACITY}, not {capacity}"
        )
    encoded = docs.select(
        F.col(id_column).alias("id"),
        token_ids(text_column, vocabulary, _ID_TYPE).alias("ids"),
    )
    chunks = stage_with_row_ids(_split_documents(encoded, capacity))
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        length_counts[length] = count

    plan = docs.sparkSession.createDataFrame(_build_packing_plan(length_counts))
    ranked = add_prefix_sums(
        chunks, ["length", "id", "piece", "ids_crc32", "row"], {"rank": F.lit(1)}
    )
    slot = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            F.col("id").alias(id_column),
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(slot / per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot % per_sequence * F.col("length")).alias(
                "offset"
            ),
            "ids",
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and chunk start offsets (``boundaries``)."""
    grouped = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("boundaries"),
    )


def _split_documents(encoded: DataFrame, capacity: int) -> DataFrame:
    chunk_bytes = F.lit(capacity * _ID_TYPE.itemsize)
    chunks = F.transform(
        F.sequence(F.lit(1), F.octet_length("ids"), chunk_bytes),
        lambda start: F.substring("ids", start, chunk_bytes),
    )
    return encoded.select("id", F.posexplode(chunks).alias("piece", "ids")).withColumns(
        {
            "length": (F.octet_length("ids") / _ID_TYPE.itemsize).cast("long"),
            "ids_crc32": F.crc32("ids"),
        }
    )


def _build_packing_plan(length_counts: np.ndarray) -> pa.Table:
    """Map rank ranges of the length-sorted chunks to slots in each run of sequences with the same layout."""
    next_rank = lengths_to_offsets(length_counts)
    sequence_id = 0
    rows = []
    for bin_group in pack_bins(length_counts):
        offset = 0
        for length, per_sequence in bin_group.items:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * bin_group.count
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += bin_group.count
    columns = np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T
    return pa.table(dict(zip(_PLAN_COLUMNS, columns, strict=True)))
