"""Read and write Parquet tables: named inputs, job outputs and intermediate results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.functions.times import utc_date, utc_midnight
from formbook.sources.batch_folders import get_committed_folders, has_batches
from formbook.sources.folders import Folder, create_scratch_folder
from formbook.sources.versions import (
    write_version,
    list_committed_versions,
    get_current_folder,
)

MAX_BYTES_CONF = "spark.formbook.maxBytesPerBatch"

_TIMESTAMP_COLUMN = "event_timestamp"
_YEAR_COLUMN = "event_year"


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named source table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table by name."""
    return open_table(spark, get_table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables by name."""
    return [read_table(spark, folder, name) for name in names]


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed output of a batch or streaming job, or any other Parquet file or folder."""
    if not has_batches(spark, path):
        return spark.read.parquet(get_current_folder(spark, path))
    segments, batches, _ = get_committed_folders(spark, path)
    if not segments and not batches:
        raise FileNotFoundError(f"no batch of {path} has finished")
    return spark.read.parquet(*segments, *batches)


def read_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream existing and new Parquet files from a folder and its subfolders, oldest file first.

    Each micro-batch reads whole files, up to ``spark.formbook.maxBytesPerBatch`` if set on the session.
    """
    if list_committed_versions(spark, folder):
        raise ValueError(
            f"{folder} is an output that jobs replace; a stream needs a folder that only grows"
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if limit := spark.conf.get(MAX_BYTES_CONF, None):
        reader = reader.option("maxBytesPerTrigger", limit)
    return reader.parquet(folder)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Commit the rows as the current version of an output table and return a DataFrame that reads it."""
    version = write_version(
        rows.sparkSession,
        path,
        lambda folder: _write_parquet(rows, folder, partition_by),
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{path}/{version.folder}"
    )


def stage(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder for reuse by later steps.

    This truncates the lineage in a way that survives executor loss, and gives later joins real size statistics.
    """
    folder = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    _write_parquet(rows, folder, partition_by, compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_by_year(rows: DataFrame, path: str) -> DataFrame:
    """Write a time series partitioned by the UTC year of ``event_timestamp``."""
    return write_table(
        rows.withColumn(_YEAR_COLUMN, F.year(utc_date(_TIMESTAMP_COLUMN))),
        path,
        [_YEAR_COLUMN],
    ).drop(_YEAR_COLUMN)


def read_period(
    spark: SparkSession, path: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read a time series between the UTC dates ``start`` (inclusive) and ``end`` (exclusive).

    If the table is partitioned by year, partitions outside the range are pruned.
    """
    rows = open_table(spark, path)
    if _YEAR_COLUMN in rows.columns:
        rows = rows.filter(
            F.col(_YEAR_COLUMN).between(
                (start or date.min).year, (end or date.max).year
            )
        )
    if start:
        rows = rows.filter(
            F.col(_TIMESTAMP_COLUMN)
            >= utc_midnight(F.lit(start.isoformat()).cast("date"))
        )
    if end:
        rows = rows.filter(
            F.col(_TIMESTAMP_COLUMN) < utc_midnight(F.lit(end.isoformat()).cast("date"))
        )
    return rows.drop(_YEAR_COLUMN)


def register_temp_views(spark: SparkSession, **paths: str) -> None:
    """Register each table as a temporary view for ``spark.sql``, named after its keyword argument."""
    for name, path in paths.items():
        open_table(spark, path).createOrReplaceTempView(name)


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table across all cores before heavy parsing, unless it has enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, key)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_label_df(
    spark: SparkSession, column: str, labels: Sequence[str | int]
) -> DataFrame:
    """Create a DataFrame with one row per label, so that reports can include labels with no data."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(column)
    )


def _write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    compression: str | None = None,
) -> None:
    rows.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    if partition_by and not Folder(rows.sparkSession, folder).names("*=*"):
        # An empty partitioned write produces no data files, so add an empty one to preserve the schema.
        rows.limit(0).write.mode("append").parquet(folder)
