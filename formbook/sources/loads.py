"""Append-only tables that are loaded incrementally and can be read as a streaming source.

Each load is written to a hidden staging folder and published atomically by renaming it to
``load=<n>``. Earlier loads are immutable. Concurrent writers are not supported.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.sources.folders import Folder
from formbook.sources.tables import create_empty_df
from formbook.sources.versions import list_committed_versions

_LOAD_PREFIX = "load="


def append_load(df: DataFrame, path: str) -> None:
    """Append ``df`` as a load that streams read in partition order. Skip an empty load unless it is the first."""
    spark = df.sparkSession
    table_dir = Folder(df.sparkSession, path)
    staging_dir = f"_incoming-{uuid.uuid4().hex}"
    if list_committed_versions(spark, path):
        raise ValueError(
            f"{path} is an output that jobs replace, so nothing can be appended to it"
        )
    df.write.parquet(f"{path}/{staging_dir}/rows")
    load_ids = [
        int(name.removeprefix(_LOAD_PREFIX))
        for name in table_dir.names(f"{_LOAD_PREFIX}*")
    ]
    if (
        not load_ids
        or not spark.read.schema(df.schema)
        .parquet(f"{path}/{staging_dir}/rows")
        .isEmpty()
    ):
        _set_mtimes_by_partition(
            table_dir, table_dir.names(f"{staging_dir}/rows/part-*")
        )
        table_dir.rename(
            f"{staging_dir}/rows", f"{_LOAD_PREFIX}{max(load_ids, default=0) + 1}"
        )
    table_dir.remove(staging_dir)


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all published loads, or return an empty DataFrame if the table does not exist yet."""
    if not Folder(spark, path).has("[!_.]*"):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _set_mtimes_by_partition(table_dir: Folder, part_files: list[str]) -> None:
    """Set increasing modification times in partition order, since file streams read the oldest files first."""
    for part_file in sorted(
        part_files,
        key=lambda name: (int(name.rpartition("part-")[2].partition("-")[0]), name),
    ):
        time.sleep(0.001)
        table_dir.set_modified(part_file, time.time_ns() // 1_000_000)
