"""Queries that ingest raw files and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.jobs import ingest
from formbook.schemas import MATCH_EVENTS_SCHEMA
from formbook.sources.folders import create_scratch_folder
from formbook.sources.match_files import read_records, valid_records, write_folder
from formbook.sources.message_log import read_log
from formbook.sources.messages import dead_letters, decode_messages, with_event_columns
from formbook.sources.tables import (
    open_table,
    read_table,
    repartition_if_needed,
    get_table_path,
    write_table,
)
from formbook.streaming.replay import deliveries


def match_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the missing columns, valid and rejected record counts, and date range of each downloaded file."""
    return ingest.audit(
        spark,
        get_table_path(sf_dir, "match_files"),
        create_scratch_folder(spark, "quarantine"),
    )


def typed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid records from all CSV files into one typed table for analysis, without publishing them."""
    events_df = valid_records(
        read_records(spark, get_table_path(sf_dir, "match_files"))
    )
    return events_df.select(
        "seq.file_id", "seq.record_no", *MATCH_EVENTS_SCHEMA.names[1:]
    )


def publish_match_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived CSV files to a folder, publish that folder, and read the log back."""
    work_dir = create_scratch_folder(spark, "publish")
    write_folder(
        repartition_if_needed(read_table(spark, sf_dir, "match_files"), "file_id"),
        f"{work_dir}/files",
    )
    ingest.publish(
        spark, f"{work_dir}/files", f"{work_dir}/log", f"{work_dir}/quarantine"
    )
    return with_event_columns(read_log(spark, f"{work_dir}/log")).select(
        F.col("seq").alias("log_position"),
        "msg_key",
        "payload",
        "event_id",
        "match_date",
        "season",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
        "odds_pinnacle_home",
        "odds_max_away",
        "odds_avg_draw",
    )


def decode_match_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the message log into typed match events, writing invalid messages to a dead-letter table."""
    work_dir = create_scratch_folder(spark, "decode")
    ingest.decode(
        spark,
        get_table_path(sf_dir, "match_log"),
        f"{work_dir}/events",
        f"{work_dir}/dead_letters",
    )
    return open_table(spark, f"{work_dir}/events")


def log_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a dead-letter table of undecodable messages and failure reasons for repair and replay."""
    decoded_df = decode_messages(read_log(spark, get_table_path(sf_dir, "match_log")))
    return write_table(
        dead_letters(decoded_df), create_scratch_folder(spark, "dead_letters")
    )


def dedup_match_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by event id, returning the first occurrence of each event and its delivery count."""
    deduped_df = ingest.deduplicate(
        spark,
        get_table_path(sf_dir, "match_events"),
        create_scratch_folder(spark, "events"),
    )
    return deduped_df.select(
        "event_id",
        "seq",
        "match_date",
        "home_team",
        "away_team",
        "result",
        "deliveries",
        "last_seq",
    )


def upsert_republished_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert events into a match table in batches and return the latest row for each match key."""
    table = ingest.open_current_matches(spark, create_scratch_folder(spark, "matches"))
    for batch_df in deliveries(read_table(spark, sf_dir, "match_events"), F.col("seq")):
        ingest.upsert_matches(batch_df, table)
    return table.read().select(
        *ingest.MATCH_KEY_COLUMNS,
        "seq",
        "first_seq",
        "event_id",
        "home_goals",
        "away_goals",
        "result",
    )
