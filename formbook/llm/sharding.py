"""Split documents into contiguous, size-balanced shards using global prefix sums of their byte sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.frames import stage_with_row_ids
from formbook.llm.prefix_sums import add_prefix_sums
from formbook.operators.joins import lookup_join
from formbook.sources.folders import short_lived_folders
from formbook.sources.tables import stage, write_table

# Limits the size of the two broadcast tables, which have one row per shard.
MAX_SHARDS = 1_000_000
# To keep duplicates together, a shard boundary may shift by this fraction of a shard or by the largest row's size.
CUT_TOLERANCE = 0.01


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    group_copies: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    payload: Column | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within that shard, balancing shards by byte size.

    Rows are ordered by id. With ``group_copies``, duplicate texts follow their first occurrence and stay in
    its shard, unless the group must be split to keep shards balanced. A row's ``size`` is its UTF-8 byte
    length plus 1, and its ``offset`` is the total size of the preceding rows. Shard boundaries are evenly
    spaced, and each row goes to the shard containing its midpoint. ``text_crc32`` lets readers verify a
    shard, and ``payload`` is passed through as a column of the same name.

    Null text is treated as empty, and null ids sort first. Duplicate rows and ids all get slots, ordered by
    content. A text larger than a shard is not split, so some shards may be empty. Empty input returns no
    rows, and other columns are ignored.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must lie between 1 and {MAX_SHARDS}, not {shards}")
    text_bytes = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    passthrough_columns = {} if payload is None else {"payload": payload}
    staged_df = stage_with_row_ids(
        docs.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.md5(text_bytes)).alias("digest"),
            *(column.alias(name) for name, column in passthrough_columns.items()),
        )
    )
    sizes_df = staged_df.drop(*passthrough_columns)
    total_size, max_size = (
        value or 1 for value in sizes_df.agg(F.sum("size"), F.max("size")).first()
    )
    keyed_df = (
        _add_first_duplicate_id(sizes_df)
        if group_copies
        else sizes_df.withColumn("first_id", F.col("id"))
    )
    sort_keys = ["first_id", "digest", "id", "row"]
    offsets_df = stage(
        add_prefix_sums(
            keyed_df, sort_keys, {"offset": F.col("size"), "rank": F.lit(1)}
        )
    )

    midpoint = F.col("offset") + F.col("size") / 2
    if group_copies:
        boundary_groups_df = _find_boundary_groups(
            offsets_df,
            total_size / shards,
            max(max_size, CUT_TOLERANCE * total_size / shards),
        )
        offsets_df = offsets_df.join(F.broadcast(boundary_groups_df), "digest", "left")
        midpoint = F.coalesce("group_middle", midpoint)
    sharded_df = offsets_df.withColumn(
        "shard",
        F.least(F.floor(midpoint * shards / total_size), F.lit(shards - 1)).cast("int"),
    )
    first_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    if passthrough_columns:
        sharded_df = sharded_df.join(
            staged_df.select("row", *passthrough_columns), "row"
        )
    return sharded_df.join(F.broadcast(first_ranks_df), "shard").select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        "offset",
        "shard",
        (F.col("rank") - F.col("first_rank")).alias("slot"),
        *passthrough_columns,
    )


@short_lived_folders()
def write_shards(docs: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Write each ``slot`` and its full ``document``, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, shards, payload=F.struct("*"), **options)
    sorted_df = sharded_df.repartitionByRange("offset").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(
        sorted_df.select("slot", F.col("payload").alias("document"), "shard"),
        path,
        ["shard"],
    )


def _add_first_duplicate_id(df: DataFrame) -> DataFrame:
    """Add ``first_id``, the minimum id among rows with identical text."""
    groups_df = df.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates_df = stage(groups_df.filter(F.col("copies") > 1).drop("copies"))
    joined_df = lookup_join(df, duplicates_df, ["digest"], "row")
    return stage(joined_df.withColumn("first_id", F.coalesce("first_id", "id")))


def _find_boundary_groups(
    offsets_df: DataFrame, shard_size: float, tolerance: float
) -> DataFrame:
    """Return the midpoints of duplicate groups that cross a single shard boundary near their start or end.

    There is at most one such group per boundary.
    """
    start, end = F.col("start"), F.col("end")
    groups_df = offsets_df.groupBy("digest").agg(
        F.min("offset").alias("start"),
        F.max(F.col("offset") + F.col("size")).alias("end"),
    )
    next_boundary = (F.floor(start / shard_size) + 1) * shard_size
    crosses_once = (next_boundary < end) & (end <= next_boundary + shard_size)
    within_tolerance = F.least(next_boundary - start, end - next_boundary) <= tolerance
    return groups_df.filter(crosses_once & within_tolerance).select(
        "digest", ((start + end) / 2).alias("group_middle")
    )
