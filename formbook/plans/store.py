"""Queries that populate, read and audit the feature stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.totals import get_latest_team_rows
from formbook.features.views import TEAM_FEATURES
from formbook.jobs import store
from formbook.operators.statistics import profile
from formbook.reports import stores
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import (
    register_temp_views,
    read_period,
    read_table,
    read_tables,
    get_table_path,
)


def backfill_team_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each team's history of running totals from the full message log."""
    return read_period(spark, f"{_run_backfill(spark, sf_dir)}/team_stats")


def backfill_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the match table, including labels and odds, from the full message log."""
    return read_period(spark, f"{_run_backfill(spark, sf_dir)}/matches")


def materialize_online_store(
    spark: SparkSession, sf_dir: str, end_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Materialize feature history from 2012 to ``end_date`` (exclusive) and return the online store."""
    return store.materialize(
        spark,
        get_table_path(sf_dir, "team_stats"),
        copy_online_store(spark, sf_dir),
        end=end_date,
    )


def incremental_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the online totals from newer matches only, and report the number of matches added per team."""
    return store.update_totals(
        spark, get_table_path(sf_dir, "match_events"), copy_online_store(spark, sf_dir)
    )


def compact_feature_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the feature history by removing duplicates and superseded same-day rows."""
    return store.compact(
        spark,
        get_table_path(sf_dir, "team_stats"),
        create_scratch_folder(spark, "team_stats"),
    )


def feature_view_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read three features through the feature view. One is not yet in the table schema and uses its default."""
    view = TEAM_FEATURES.select(
        ["team_stats:wins", "team_stats:goals_for", "team_stats:form_wins"]
    )
    return view.scan(read_table(spark, sf_dir, "team_stats"))


def push_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each feature history row as a JSON push payload."""
    return store.export_pushes(
        spark,
        get_table_path(sf_dir, "team_stats"),
        create_scratch_folder(spark, "pushes"),
    )


def latest_team_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's latest feature history record, with all values taken from the same row."""
    return get_latest_team_rows(read_table(spark, sf_dir, "team_stats"))


def store_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 teams by their latest totals. The ``team_stats`` temp view remains registered."""
    register_temp_views(spark, team_stats=get_table_path(sf_dir, "team_stats"))
    return stores.build_leaderboard(spark.table("team_stats"))


def earliest_history_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten earliest feature history rows."""
    return stores.get_earliest_rows(read_table(spark, sf_dir, "team_stats"))


def team_history(
    spark: SparkSession, sf_dir: str, team: str = "quillhaven_touring_xi"
) -> DataFrame:
    """Return one team's counters over time, flagging its last ten updates."""
    return stores.get_team_history(read_table(spark, sf_dir, "team_stats"), team)


def store_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile column types and completeness for the feature history and match events."""
    history_profile_df, events_profile_df = (
        profile(read_table(spark, sf_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("team_stats", "match_events")
    )
    return history_profile_df.union(events_profile_df)


def feature_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the age of each team's online features and the number of pending history updates."""
    return stores.compute_freshness(
        *read_tables(spark, sf_dir, "online_stats", "team_stats")
    )


def online_offline_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each team's online and offline features to detect training-serving skew."""
    return stores.online_offline_skew(
        *read_tables(spark, sf_dir, "online_stats", "team_stats")
    )


def history_leak_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find feature history rows that leak data from matches played after their timestamp."""
    return stores.find_leaking_rows(read_table(spark, sf_dir, "team_stats"))


def copy_online_store(spark: SparkSession, sf_dir: str) -> str:
    """Copy the source's current features into a new online table and return its path."""
    online_path = create_scratch_folder(spark, "online")
    store.import_online(spark, get_table_path(sf_dir, "online_stats"), online_path)
    return online_path


def _run_backfill(spark: SparkSession, sf_dir: str) -> str:
    work_dir = create_scratch_folder(spark, "backfill")
    log_path = get_table_path(sf_dir, "match_log")
    store.backfill(
        spark,
        log_path,
        f"{work_dir}/team_stats",
        f"{work_dir}/matches",
        f"{work_dir}/dead_letters",
    )
    return work_dir
