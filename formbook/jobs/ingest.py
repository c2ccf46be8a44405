"""Ingestion jobs: load matches from CSV files into the message log, and from the log into clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from formbook.features.sides import with_team_keys
from formbook.operators.latest import last_row_per_key
from formbook.operators.ranges import KeyRanges
from formbook.operators.windows import with_row_number
from formbook.reports.feed import deduplicate_events
from formbook.schemas import MATCH_EVENTS_SCHEMA
from formbook.session import run_in_parallel
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.loads import append_load, read_loads
from formbook.sources.match_files import (
    AUDIT_COLUMNS,
    audit_files,
    read_records,
    get_rejected_records,
    valid_records,
)
from formbook.sources.message_log import append_log, read_published_events, read_log
from formbook.sources.messages import (
    dead_letters,
    decode_messages,
    encode_events,
    get_valid_events,
)
from formbook.sources.tables import open_table, stage, write_table

MATCH_KEY_COLUMNS = ("match_date", "match_time", "home_team", "away_team")
CURRENT_MATCHES_SCHEMA = StructType(
    [*MATCH_EVENTS_SCHEMA, StructField("first_seq", LongType())]
)


def audit(spark: SparkSession, files: str, quarantine: str) -> DataFrame:
    """Validate CSV files before loading, quarantine invalid records, and return a per-file report."""
    records = stage(read_records(spark, files).select(*AUDIT_COLUMNS))
    write_table(get_rejected_records(records), quarantine)
    return audit_files(records)


def publish(spark: SparkSession, files: str, log: str, quarantine: str) -> None:
    """Append valid CSV records to the log as JSON events in date order, and quarantine invalid ones.

    Each call is one load, and existing messages keep their positions. Records are deduplicated by file,
    record number and raw text, so loads are idempotent and incremental: a rerun appends nothing, and a
    folder or file that has grown appends only its new records.
    """
    records = stage(read_records(spark, files))

    def append_messages() -> None:
        events = valid_records(records)
        published_events = read_published_events(spark, log)
        [max_seq] = published_events.agg(F.max("seq")).first()
        if max_seq is not None:
            events = stage(
                events.join(
                    published_events.select("event_id"), "event_id", "left_anti"
                )
            )
        ranges = KeyRanges.sample(events, [], ["match_date", "seq"])
        numbered_events = with_row_number(
            events, ranges, "position", first=0 if max_seq is None else max_seq + 1
        )
        append_log(
            encode_events(
                numbered_events.withColumn("seq", F.col("position")), ["event_id"]
            ),
            log,
        )

    def append_rejects() -> None:
        rejects = get_rejected_records(records)
        existing_rejects = read_loads(spark, quarantine, rejects.schema)
        new_rejects = rejects.join(
            existing_rejects, ["file_id", "record_no", "line"], "left_anti"
        )
        append_load(new_rejects.select(*rejects.columns), quarantine)

    run_in_parallel(spark, append_messages, append_rejects)


def decode(spark: SparkSession, log: str, events: str, rejects: str) -> None:
    """Decode the message log into a typed events table and a dead-letter table."""
    decoded_messages = stage(decode_messages(read_log(spark, log)))
    run_in_parallel(
        spark,
        lambda: write_table(get_valid_events(decoded_messages), events),
        lambda: write_table(dead_letters(decoded_messages), rejects),
    )


def deduplicate(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Deduplicate events by event ID, writing the first delivery of each with its delivery count."""
    return write_table(deduplicate_events(open_table(spark, events)), output)


def merge_matches(spark: SparkSession, events: str, matches: str) -> None:
    """Upsert an events table into the current matches table, which has one row per match."""
    upsert_matches(open_table(spark, events), open_current_matches(spark, matches))


def open_current_matches(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current matches table, keyed by date, kick-off time and teams rather than by event ID."""
    return KeyedTable(spark, path, CURRENT_MATCHES_SCHEMA, MATCH_KEY_COLUMNS)


def upsert_matches(events: DataFrame, matches: KeyedTable) -> None:
    """Upsert events, keeping the highest ``seq`` per match so loads are idempotent and order-independent."""
    updates = with_team_keys(events.select(*MATCH_EVENTS_SCHEMA.names)).withColumn(
        "first_seq", F.col("seq")
    )
    all_versions = updates.unionByName(matches.rows_for(updates))
    latest_versions = last_row_per_key(
        all_versions, MATCH_KEY_COLUMNS, ["seq"], earliest=F.min("first_seq")
    )
    matches.upsert(latest_versions.withColumn("first_seq", F.col("earliest")))
