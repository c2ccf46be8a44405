"""Store a tokenized corpus as entropy-coded files that support parallel reads and writes.

A dataset has two Parquet folders. ``frequencies`` is the global frequency table, computed over all tokens
and used to encode every block. ``blocks`` holds the documents in ascending id order: each row is an
independent :mod:`formbook.llm.rans` frame with the ids and token counts of its documents, and the offset
of its first token in the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import rans
from formbook.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from formbook.llm.frames import stage_with_row_ids
from formbook.llm.prefix_sums import add_prefix_sums
from formbook.llm.tasks import count_codes, map_chunks
from formbook.llm.tokens import Vocabulary, token_ids
from formbook.sources.folders import short_lived_folders
from formbook.sources.versions import write_version, get_current_folder

# A block holds whole documents whose start offsets fall within a range of this many tokens.
BLOCK_TOKENS = 2**16

_BLOCKS_SCHEMA = "start long, doc_ids array<long>, lengths array<long>, frame binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FREQUENCIES_SCHEMA = "token long, frequency long"


@short_lived_folders()
def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text once and write the token ids as a new version of the dataset at ``path``.

    Null or empty text produces only the end-of-document token. Null ids sort first. Rows with duplicate ids
    are all written, ordered by content. Documents are never split across blocks. Empty input produces files
    with no blocks, and other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    tokenized_df = docs.select(
        F.col(id_column).cast("long").alias("id"),
        token_ids(text_column, vocabulary, id_type).alias("ids"),
    )
    num_tokens = (F.octet_length("ids") / id_type.itemsize).cast("long")
    staged_df = stage_with_row_ids(
        tokenized_df.withColumns({"length": num_tokens, "content": F.xxhash64("ids")}),
        "zstd",
    )
    counts = count_codes(
        staged_df.select("ids"), lambda ids: unpack(ids, id_type)[1], vocabulary.size
    )
    table_bc = spark.sparkContext.broadcast(rans.FrequencyTable.from_counts(counts))
    sorted_df = add_prefix_sums(
        staged_df, ["id", "content", "row"], {"start": F.col("length")}
    )
    blocks_df = map_chunks(
        sorted_df,
        "ids",
        lambda batch: _encode_blocks(batch, id_type, table_bc.value),
        _BLOCKS_SCHEMA,
        2**23,
    )

    def write_dataset(folder: str) -> None:
        observed_ids = np.flatnonzero(counts)
        frequencies = pa.table(
            {
                "token": observed_ids,
                "frequency": table_bc.value.frequencies[observed_ids].astype(np.int64),
            }
        )
        spark.createDataFrame(frequencies).coalesce(1).write.parquet(
            f"{folder}/frequencies"
        )
        blocks_df.write.parquet(f"{folder}/blocks", compression="none")

    write_version(spark, path, write_dataset)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify a dataset, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the read.
    """
    folder = get_current_folder(spark, path)
    frequencies = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{folder}/frequencies")
        .toArrow()
    )
    table_bc = spark.sparkContext.broadcast(
        rans.FrequencyTable(
            np.bincount(
                frequencies["token"].to_numpy(), frequencies["frequency"].to_numpy()
            )
        )
    )
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    return map_chunks(
        blocks_df,
        "frame",
        lambda batch: _decode_blocks(batch, table_bc.value),
        _DOCUMENTS_SCHEMA,
        2**21,
    )


def _encode_blocks(
    docs: pa.RecordBatch, id_type: np.dtype, table: rans.FrequencyTable
) -> pa.RecordBatch:
    offsets, ids = unpack(docs["ids"], id_type)
    starts = docs["start"].to_numpy()
    block_bounds = run_offsets(starts // BLOCK_TOKENS)
    return pa.record_batch(
        {
            "start": starts[block_bounds[:-1]],
            "doc_ids": pa.ListArray.from_arrays(block_bounds, docs["id"]),
            "lengths": pa.ListArray.from_arrays(block_bounds, docs["length"]),
            "frame": rans.encode(np.split(ids, offsets[block_bounds[1:-1]]), table),
        }
    )


def _decode_blocks(
    blocks: pa.RecordBatch, table: rans.FrequencyTable
) -> pa.RecordBatch:
    ids = rans.decode(blocks["frame"].to_pylist(), table)
    lengths = blocks["lengths"].flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    docs_per_block = blocks["lengths"].value_lengths().to_numpy()
    if offsets[-1] != len(ids):
        raise rans.CorruptBlock(
            "the lengths of a block's documents do not add up to its tokens"
        )
    offset_deltas = (
        blocks["start"].to_numpy() - offsets[lengths_to_offsets(docs_per_block)[:-1]]
    )
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": offsets[:-1] + np.repeat(offset_deltas, docs_per_block),
            "n_tokens": lengths,
            "ids": pack(offsets, ids),
        }
    )
