"""Storage layout for streaming append tables: one output per micro-batch, plus compacted segments.

Each batch is labelled ``<stream>-<batch_id>``. A segment's manifest records the last batch id per stream
compacted into it or an earlier segment. Readers skip compacted batch folders, so their owner may delete them.
"""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from formbook.sources.folders import Folder
from formbook.sources.versions import write_version, list_committed_versions

BATCH_PREFIX = "batch="

_SEGMENTS_DIR = "segments"
_MANIFEST_FILE = "_batches.json"


class BatchFolders(NamedTuple):
    """Committed ``segments``, committed ``batches`` not yet compacted, and the ``last`` batch id per stream."""

    segments: list[str]
    batches: list[str]
    last: dict[str, int]


def batch_label(stream: str, batch_id: int) -> str:
    return f"{stream}-{batch_id:010d}"


def has_batches(spark: SparkSession, table: str) -> bool:
    """Return whether a stream has started appending to this table."""
    return Folder(spark, table).has(
        f"{{{BATCH_PREFIX}*,{_SEGMENTS_DIR}}}/output_version=*"
    )


def get_committed_folders(spark: SparkSession, table: str) -> BatchFolders:
    """Return the folders that together contain each row exactly once, excluding uncommitted writes."""
    segments = [
        f"{table}/{_SEGMENTS_DIR}/{version.folder}"
        for version in list_committed_versions(spark, f"{table}/{_SEGMENTS_DIR}")
    ]
    last_compacted = (
        json.loads(Folder(spark, segments[-1]).read_text(_MANIFEST_FILE))
        if segments
        else {}
    )
    committed = BatchFolders(segments, [], dict(last_compacted))
    for batch in Folder(spark, table).names(f"{BATCH_PREFIX}*"):
        stream, _, batch_id = batch.removeprefix(BATCH_PREFIX).rpartition("-")
        if int(batch_id) > last_compacted.get(stream, -1) and (
            versions := list_committed_versions(spark, f"{table}/{batch}")
        ):
            committed.batches.append(f"{table}/{batch}/{versions[-1].folder}")
            committed.last[stream] = int(batch_id)
    return committed


def compact_batches(spark: SparkSession, table: str) -> None:
    """Merge the batches since the last compaction into a few large files. Streams may append concurrently."""
    committed = get_committed_folders(spark, table)

    def write_segment(folder: str) -> None:
        spark.read.parquet(*committed.batches).hint("rebalance").write.parquet(folder)
        Folder(spark, folder).write_text(_MANIFEST_FILE, json.dumps(committed.last))

    if committed.batches:
        write_version(spark, f"{table}/{_SEGMENTS_DIR}", write_segment)
