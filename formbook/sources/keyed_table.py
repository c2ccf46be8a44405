"""A Parquet table with one row per key and atomic upserts, used as the online store."""

import json
import time
from collections.abc import Collection, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.operators.latest import last_row_per_key
from formbook.schemas import TEAM_STATS_SCHEMA
from formbook.sources.folders import Folder
from formbook.sources.tables import create_empty_df, open_table, stage
from formbook.sources.versions import (
    COMMIT_MARKER_FOLDER,
    Version,
    write_version,
    list_committed_versions,
)

# Number of buckets used when a table is created or replaced. Defaults to one per core.
BUCKETS_SETTING = "spark.formbook.onlineBuckets"
# Compact a bucket into a new snapshot after this many upserts to keep reads cheap.
CHANGES_PER_SNAPSHOT = 8
# How long a running stream retains its superseded versions for readers that may still be using them.
RETENTION_SECONDS = 3600

_UPSERT = "upsert."
_LAYOUT = "_layout.json"
_BUCKET, _LAYER = "key_bucket", "_layer"


class _BucketLayout(NamedTuple):
    """The bucket count and each bucket's version folders: a snapshot followed by its deltas."""

    buckets: int
    layers: dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table that supports a single writer and concurrent readers.

    Rows are hash-bucketed on ``bucket_by``, which defaults to all keys. Upserts write only the changed rows,
    which readers merge with the bucket's latest snapshot. Upserts and lookups read only the relevant buckets.
    With ``broadcast=False``, keys are always shuffled and never collected, which suits batches with many keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        broadcast: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.broadcast = broadcast
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self._written_here: dict[Version, float] = {}

    def version(self) -> int:
        """Return the latest committed version number, or 0 for a new table."""
        return max((version.number for version in self._versions()), default=0)

    def has_batch(self, batch_label: str) -> bool:
        """Return whether a batch with this label is already committed, so that a replay can be skipped."""
        return any(
            version.label == _UPSERT + batch_label for version in self._versions()
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest. Later writes do not affect the result."""
        layout = self._layout(version)
        return self._read(layout, layout.layers)

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the stored rows whose ``bucket_by`` values occur in ``lookup_keys``."""
        layout = self._layout()
        existing = self._read(layout, self._buckets_of(lookup_keys, layout))
        return existing.join(
            self._hinted(lookup_keys.select(*self.bucket_by).distinct()),
            self.bucket_by,
            "left_semi",
        )

    def replace(self, rows: DataFrame, batch_label: str = "job") -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, self._layout(0), batch_label)

    def upsert(
        self,
        rows: DataFrame,
        batch_label: str = "job",
        removing: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and delete existing rows whose keys are in ``removing``."""
        layout = self._layout()
        rows = rows.select(*self.schema.names)
        buckets_to_rewrite = (
            set() if removing is None else self._buckets_of(removing, layout)
        )
        compaction_candidates = {
            bucket
            for bucket, layers in layout.layers.items()
            if len(layers) > CHANGES_PER_SNAPSHOT
        }
        if buckets_to_rewrite or compaction_candidates:
            rows = stage(rows)
            buckets_to_rewrite |= compaction_candidates & self._buckets_of(rows, layout)
            existing = self._read(layout, buckets_to_rewrite)
            if removing is not None:
                existing = existing.join(
                    self._hinted(removing.select(*self.keys)), self.keys, "left_anti"
                )
            rows = self._overlay(existing, rows)
        retained_layers = {
            bucket: layers
            for bucket, layers in layout.layers.items()
            if bucket not in buckets_to_rewrite
        }
        self._commit(rows, layout._replace(layers=retained_layers), batch_label)

    def _hinted(self, keys: DataFrame) -> DataFrame:
        return keys if self.broadcast else keys.hint("merge")

    def _bucket(self, layout: _BucketLayout) -> Column:
        bucket_cols = (
            F.col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(layout.buckets))

    def _buckets_of(self, rows: DataFrame, layout: _BucketLayout) -> set[str]:
        """Return the folder names of the existing buckets that ``rows`` hash to."""
        bucket_ids = (
            rows.agg(F.collect_set(self._bucket(layout))).first()[0]
            if layout.layers
            else []
        )
        return {
            f"{_BUCKET}={bucket_id}" for bucket_id in bucket_ids
        } & layout.layers.keys()

    def _read(self, layout: _BucketLayout, buckets: Collection[str]) -> DataFrame:
        bucket_paths = [
            [f"{self.path}/{layer}/{bucket}" for layer in layout.layers[bucket]]
            for bucket in buckets
        ]
        if not bucket_paths:
            return create_empty_df(self.spark, self.schema)
        snapshots = self.spark.read.schema(self.schema).parquet(
            *(paths[0] for paths in bucket_paths)
        )
        if not (delta_paths := [path for paths in bucket_paths for path in paths[1:]]):
            return snapshots
        changes = self.spark.read.schema(
            StructType([*self.schema]).add(_LAYER, "integer")
        ).parquet(*delta_paths)
        latest_changes = (
            last_row_per_key(changes, self.keys, [_LAYER])
            if max(map(len, bucket_paths)) > 2
            else changes
        )
        return self._overlay(snapshots, latest_changes.drop(_LAYER))

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = rows.join(
            self._hinted(changes.select(*self.keys)), self.keys, "left_anti"
        )
        return changes.unionByName(unchanged)

    def _versions(self) -> list[Version]:
        return [
            version
            for version in list_committed_versions(self.spark, self.path)
            if version.label.startswith(_UPSERT)
        ]

    def _layout(self, as_of_version: int | None = None) -> _BucketLayout:
        if versions := [
            version
            for version in self._versions()
            if as_of_version is None or version.number <= as_of_version
        ]:
            return _BucketLayout(
                *json.loads(
                    Folder(self.spark, f"{self.path}/{versions[-1].folder}").read_text(
                        _LAYOUT
                    )
                )
            )
        parallelism = self.spark.sparkContext.defaultParallelism
        return _BucketLayout(
            int(self.spark.conf.get(BUCKETS_SETTING, None) or parallelism), {}
        )

    def _commit(
        self, rows: DataFrame, base_layout: _BucketLayout, batch_label: str
    ) -> None:
        """Commit a new version that adds ``rows`` as a layer in each affected bucket."""
        metadata_cols = {
            _BUCKET: self._bucket(base_layout),
            _LAYER: F.lit(self.version() + 1),
        }
        bucketed = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .withColumns(metadata_cols)
            .hint("rebalance", _BUCKET)
        )

        def write_layer(path: str) -> None:
            bucketed.write.partitionBy(_BUCKET).parquet(path)
            folder = Folder(self.spark, path)
            layer = path.rpartition("/")[2]
            updated_layers = {
                bucket: [*base_layout.layers.get(bucket, []), layer]
                for bucket in folder.names(f"{_BUCKET}=*")
            }
            folder.write_text(
                _LAYOUT,
                json.dumps(
                    _BucketLayout(
                        base_layout.buckets, base_layout.layers | updated_layers
                    )
                ),
            )

        self._written_here[
            write_version(self.spark, self.path, write_layer, _UPSERT + batch_label)
        ] = time.monotonic()
        self._retire_own_versions()

    def _retire_own_versions(self) -> None:
        """Delete versions written by this instance that have been unreferenced for the retention period."""
        cutoff = time.monotonic() - RETENTION_SECONDS
        if expired := sorted(
            version
            for version, written_at in self._written_here.items()
            if written_at <= cutoff
        ):
            referenced_folders = {
                expired[-1].folder,
                *chain.from_iterable(self._layout(expired[-1].number).layers.values()),
            }
            for version in (
                version
                for version in expired
                if version.folder not in referenced_folders
            ):
                Folder(self.spark, f"{self.path}/{COMMIT_MARKER_FOLDER}").remove(
                    version.marker
                )
                Folder(self.spark, self.path).remove(version.folder)
                del self._written_here[version]


def get_online_table(
    spark: SparkSession, path: str, schema: StructType = TEAM_STATS_SCHEMA
) -> KeyedTable:
    """Return the online feature table, keyed by team name."""
    return KeyedTable(spark, path, schema, ["team_name"])


def read_online(
    spark: SparkSession, path: str, schema: StructType = TEAM_STATS_SCHEMA
) -> tuple[DataFrame, int]:
    """Return the current features and their version from an online table or a Parquet export (version 0)."""
    table = get_online_table(spark, path, schema)
    version = table.version()
    return (table.read(version) if version else open_table(spark, path)), version
