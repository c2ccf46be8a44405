"""Read downloaded CSV match files, parsing each file with its own header.

Spark's CSV source applies one header to all files and cannot distinguish a truncated record from empty
fields, so the files are read as text lines and split with string functions.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.records import evaluate_once
from formbook.functions.text import (
    parse_day_first_date,
    parse_integer,
    parse_number,
    trimmed_or_null,
)
from formbook.schemas import ALL_ODDS, MATCH_EVENTS_SCHEMA
from formbook.sources.folders import Folder, list_input_files, create_scratch_folder
from formbook.sources.tables import estimate_size_bytes, repartition_if_needed, stage

# Maps each event column to its header in the source CSV files.
HEADERS = {
    "country": "Country",
    "league": "League",
    "season": "Season",
    "match_date": "Date",
    "match_time": "Time",
    "home_team": "Home",
    "away_team": "Away",
    "home_goals": "HG",
    "away_goals": "AG",
    "result": "Res",
    "odds_pinnacle_home": "PSCH",
    "odds_pinnacle_draw": "PSCD",
    "odds_pinnacle_away": "PSCA",
    "odds_max_home": "MaxCH",
    "odds_max_draw": "MaxCD",
    "odds_max_away": "MaxCA",
    "odds_avg_home": "AvgCH",
    "odds_avg_draw": "AvgCD",
    "odds_avg_away": "AvgCA",
}

INCOMPLETE, BAD_DATE = "incomplete", "bad_date"
# Columns needed for file audits and the quarantine table.
AUDIT_COLUMNS = (
    "file_id",
    "file_name",
    "missing_columns",
    "record_no",
    "match_date",
    "reason",
    "line",
)

_NUM_FOLDER_BUCKETS = 64
_BYTES_PER_TASK = 64 * 2**20
_INTEGER_COLUMNS = ("season", "home_goals", "away_goals")
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*:(?://[^/]*)?"
# Marker, temporary and checksum files created by Hadoop writers.
_METADATA_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|_temporary/.*|\.[^/]*\.crc)$")
# A comma followed by a field, either quoted (with "" as an escaped quote) or unquoted.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+[^,]*+|[^,]*+)'


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read records from a folder of CSV files, or from a ``.parquet`` archive with one file per row."""
    if location.rstrip("/").endswith(".parquet"):
        return parse_files(
            repartition_if_needed(spark.read.parquet(location), "file_id")
        )
    return read_folder(spark, location)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all UTF-8 files in a folder, returning records in the format of :func:`parse_files`.

    The file id comes from the enclosing ``file_id=<n>`` folder, falling back to a hash of the file name.
    Both are stable when other files are added. Files of any size are read in input splits.
    """
    lines, file_names = _read_lines(spark, folder)
    if hidden_files := Folder(spark, folder).hidden_files(_METADATA_FILE_PATTERN):
        hidden_lines, hidden_file_names = _read_hidden_lines(
            spark, folder, hidden_files
        )
        lines = lines.union(hidden_lines)
        file_names = file_names.union(hidden_file_names)
    # The generated id orders lines within a split; staging materializes it so later reads see the same ids.
    numbered = _assign_record_numbers(
        stage(lines.withColumn("arrival", F.monotonically_increasing_id())), file_names
    )
    id_from_path = F.regexp_extract("file_name", r"file_id=(-?[0-9]+)/", 1)
    file_id = F.coalesce(
        F.when(id_from_path != "", id_from_path.try_cast("long")),
        F.xxhash64("file_name"),
    )
    return _records(numbered.withColumn("file_id", file_id))


def write_folder(files: DataFrame, folder: str) -> None:
    """Write a DataFrame of ``file_id`` and ``csv_text`` to a new folder, one file per row.

    Files are hashed into buckets so that Spark lists them with one task per bucket instead of per file.
    On a mounted filesystem, tasks write files directly, since Hadoop may spawn several processes per file.
    """
    bucket = F.pmod(F.hash("file_id"), F.lit(_NUM_FOLDER_BUCKETS)).alias("group")
    bucketed = files.select(bucket, "file_id", "csv_text")
    target = Folder(files.sparkSession, folder)
    if not target.is_mounted:
        bucketed.write.partitionBy("group", "file_id").text(folder)
        return
    root = Path(target.absolute_path)
    temp_folder = root / "_temporary"

    def write_partition(rows: Iterator[Row]) -> None:
        for subfolder, file_rows in groupby(
            rows, lambda row: f"group={row.group}/file_id={row.file_id}"
        ):
            temp_file = temp_folder / uuid.uuid4().hex
            with temp_file.open("wb") as file:
                file.writelines((row.csv_text or b"") + b"\n" for row in file_rows)
            (root / subfolder).mkdir(parents=True, exist_ok=True)
            temp_file.replace(root / subfolder / "matches.csv")

    root.mkdir(parents=True)
    temp_folder.mkdir()
    encoded = bucketed.withColumn("csv_text", F.col("csv_text").cast("binary"))
    encoded.repartition("file_id").sortWithinPartitions("file_id").foreachPartition(
        write_partition
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of ``file_id``, ``file_name`` and ``csv_text`` into one typed row per record.

    Rejected records have a ``reason`` and retain their raw ``line``. A file with no records produces one
    row with a null ``record_no``, so that it still appears in audits.
    """
    return _records(_explode_csv_lines(files))


def valid_records(records: DataFrame) -> DataFrame:
    """Return valid records as match events, with ``seq`` set to a struct of ``file_id`` and ``record_no``."""
    valid = records.filter(F.col("record_no").isNotNull() & F.col("reason").isNull())
    return valid.withColumn("seq", F.struct("file_id", "record_no")).select(
        *MATCH_EVENTS_SCHEMA.names
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their source file, record number, rejection reason and raw line."""
    rejected = records.filter(F.col("reason").isNotNull())
    return rejected.select(
        "file_id", "file_name", F.col("record_no").cast("long"), "reason", "line"
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Summarize each file: missing column count, record counts by status, and date range of valid records."""
    return records.groupBy("file_id", "missing_columns").agg(
        F.count("record_no").alias("records"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in (INCOMPLETE, BAD_DATE)
        ),
        F.count("match_date").alias("valid_records"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def _explode_csv_lines(files: DataFrame) -> DataFrame:
    lines = F.col("lines")
    body = F.array_remove(F.slice(lines, 2, F.size(lines)), "")
    return (
        files.select(
            "file_id", "file_name", F.split("csv_text", r"\r\n?|\n").alias("lines")
        )
        .withColumn("header", _split_csv_line(_strip_bom(lines[0])))
        .select(
            "file_id",
            "file_name",
            _get_column_positions(F.col("header")).alias("places"),
            body.alias("body"),
        )
        .select(
            "file_id",
            "file_name",
            "places",
            F.posexplode_outer("body").alias("record_no", "line"),
        )
        .withColumn("record_no", F.col("record_no") + 1)
    )


def _read_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return each ``line`` with its ``file_name`` and ``split``, and all file names, including empty files."""
    root = Folder(spark, folder).absolute_path.rstrip("/")

    def get_relative_path(uri_column: str) -> Column:
        path = F.url_decode(
            F.replace(
                F.regexp_replace(uri_column, _SCHEME_AND_HOST_PATTERN, ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        return F.substr(path, F.lit(len(root) + 2)).alias("file_name")

    text_df = spark.read.text(folder, recursiveFileLookup=True)
    split_offset = F.col("_metadata.file_block_start").alias("split")
    input_files = spark.createDataFrame(
        pa.table({"uri": pa.array(list_input_files(text_df), pa.string())})
    )
    lines = text_df.select(
        get_relative_path("_metadata.file_path"),
        split_offset,
        F.make_valid_utf8("value").alias("line"),
    )
    # Spark adds megabytes of open cost per file, so it would start a task for every few dozen small files.
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        estimate_size_bytes(text_df) // _BYTES_PER_TASK,
    )
    return lines.coalesce(num_partitions), input_files.select(get_relative_path("uri"))


def _read_hidden_lines(
    spark: SparkSession, folder: str, file_names: list[str]
) -> list[DataFrame]:
    """Apply :func:`_read_lines` to the rare hidden files that Spark skips, using copies with escaped names."""
    scratch_folder = create_scratch_folder(spark, "hidden")
    for name in file_names:
        escaped_name = re.sub(
            "(?<![^/])[_.]", lambda match: f"%{ord(match[0]):X}", quote(name)
        )
        Folder(spark, folder).copy(name, f"{scratch_folder}/{escaped_name}")
    return [
        df.withColumn("file_name", F.url_decode("file_name"))
        for df in _read_lines(spark, scratch_folder)
    ]


def _assign_record_numbers(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Number the records in each split, offset by the record count of the file's preceding splits."""
    split_keys = ["file_name", "split"]
    is_first_split = F.col("split") == 0
    first_line = F.min_by("line", "arrival")
    file_window = Window.partitionBy("file_name").orderBy("split")
    splits = stage(
        lines.groupBy(*split_keys)
        .agg(
            F.when(is_first_split, F.min("arrival")).alias("header_at"),
            F.when(is_first_split, _split_csv_line(_strip_bom(first_line))).alias(
                "header"
            ),
            (
                F.count_if(F.col("line") != "")
                - (is_first_split & (first_line != "")).cast("int")
            ).alias("records"),
        )
        .select(
            *split_keys,
            "header_at",
            "records",
            F.first(_get_column_positions(F.col("header")))
            .over(file_window)
            .alias("places"),
            (F.sum("records").over(file_window) - F.col("records")).alias("earlier"),
        )
    )
    is_record = (F.col("line") != "") & ~F.col("arrival").eqNullSafe(F.col("header_at"))
    record_no = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("arrival")
    )
    body = (
        lines.join(splits, split_keys)
        .filter(is_record)
        .select("file_name", "places", record_no.alias("record_no"), "line")
    )
    files_without_records = (
        splits.unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.coalesce(F.max("places"), F.lit([0] * len(HEADERS))).alias("places"),
            F.sum("records").alias("records"),
        )
        .filter(F.coalesce("records", F.lit(0)) == 0)
    )
    return body.unionByName(
        files_without_records.drop("records"), allowMissingColumns=True
    )


def _strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "\\A\ufeff", "")


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Most lines contain no quotes and use a faster plain split."""

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
        return F.when(
            field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _get_column_positions(header: Column) -> Column:
    """Return the 1-based header position of each expected column, or 0 if it is missing."""
    return F.array(
        *(F.array_position(header, name).cast("int") for name in HEADERS.values())
    )


def _records(lines: DataFrame) -> DataFrame:
    positions, cells = F.col("places"), F.col("cells")
    is_complete = (F.array_min(positions) > 0) & (
        F.array_max(positions) <= F.size(cells)
    )
    raw_records = lines.withColumn(
        "cells", evaluate_once(_split_csv_line(F.col("line")))
    ).select(
        "file_id",
        "file_name",
        (len(HEADERS) - F.size(F.array_remove(positions, 0))).alias("missing_columns"),
        "record_no",
        "line",
        is_complete.alias("is_complete"),
        *(
            F.get(cells, positions[index] - 1).alias(name)
            for index, name in enumerate(HEADERS)
        ),
    )
    # Parsing each numeric type in a single transform keeps the generated code small enough to compile.
    parsed_columns = {
        "integers": F.transform(F.array(*_INTEGER_COLUMNS), parse_integer),
        "odds": F.transform(F.array(*ALL_ODDS), parse_number),
        "event_id": F.md5(F.concat_ws(":", "file_id", "record_no", "line")),
        "match_date": F.when(
            F.col("is_complete"), parse_day_first_date(F.col("match_date"))
        ),
        "result": trimmed_or_null(F.col("result")),
    }
    typed_records = (
        raw_records.withColumns(parsed_columns)
        .withColumns(
            {
                name: F.col("integers")[index]
                for index, name in enumerate(_INTEGER_COLUMNS)
            }
        )
        .withColumns(
            {name: F.col("odds")[index] for index, name in enumerate(ALL_ODDS)}
        )
        .fillna(0, ["season"])
    )
    is_rejected = F.col("record_no").isNotNull() & F.col("match_date").isNull()
    reason = F.when(F.col("is_complete"), BAD_DATE).otherwise(INCOMPLETE)
    rejection_columns = {
        "reason": F.when(is_rejected, reason),
        "line": F.when(is_rejected, F.col("line")),
    }
    return typed_records.withColumns(rejection_columns).drop(
        "is_complete", "integers", "odds"
    )
