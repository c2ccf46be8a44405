"""Micro-batch processing with idempotent writes, so that replayed batches do not duplicate output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formbook.sources.batch_folders import BATCH_PREFIX, batch_label
from formbook.sources.folders import short_lived_folders
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import create_empty_df, open_table, stage, write_table
from formbook.sources.versions import list_committed_versions

LIVE_TRIGGER_INTERVAL = "10 seconds"

# Use RocksDB to keep unbounded state, such as seen ids, off the heap. Session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None,
    commit_table: KeyedTable | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and a label that is stable across replays.

    ``every`` is the trigger interval; without it, the query processes the available data and stops.
    An error in ``handler`` fails the batch, which is retried on restart. If the handler's last step is a
    labelled write to ``commit_table``, it is skipped for batches already committed to that table.
    The batch's rows, and anything the handler stages, are available only until the handler returns.

    The number of state partitions is fixed on the first run, to ``state_partitions`` if given and
    otherwise to the session's number of shuffle partitions.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # Spark disables adaptive query execution for stateful queries. Rebinding the batch to the
        # caller's session restores it, including skew join optimization.
        rebound_batch = create_empty_df(spark, batch.schema).union(batch)
        with short_lived_folders():
            # State is committed only when a batch is fully consumed, so replays must read it too. Unlike
            # caching, staging drops the streaming plan, whose metrics every later task would report.
            rows = stage(rebound_batch)
            if commit_table is None or not commit_table.has_batch(label):
                handler(rows, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_STORE_CONF.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _override_conf(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch(rows: DataFrame, table: str, label: str) -> DataFrame:
    """Append a batch to a table unless a previous attempt committed it, and return the stored rows."""
    spark = rows.sparkSession
    partition_path = f"{table}/{BATCH_PREFIX}{label}"
    if list_committed_versions(spark, partition_path):
        return open_table(spark, partition_path)
    return write_table(rows, partition_path)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy of them."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
