"""Queries that fetch features for tables of requests."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.fixtures import INVALID, OK, build_fixture_inputs
from formbook.features.lookup import (
    get_historical_features,
    get_online_features,
    resolve_names,
    find_unresolved_names,
)
from formbook.features.views import TEAM_TOTALS, FeatureView
from formbook.functions.text import team_key
from formbook.jobs import serving
from formbook.schemas import COUNTERS, MATCH_FEATURES
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import read_table, read_tables, get_table_path


def point_in_time_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to its team's features as of the request timestamp."""
    features_df = _get_point_in_time_features(spark, sf_dir, TEAM_TOTALS)
    return features_df.select(
        "request_id", "team_name", "event_timestamp", "feature_timestamp", *COUNTERS
    )


def point_in_time_join_ttl(
    spark: SparkSession, sf_dir: str, ttl: timedelta = timedelta(days=30)
) -> DataFrame:
    """Run the point-in-time join with a TTL, distinguishing expired features from missing ones."""
    features_df = _get_point_in_time_features(
        spark, sf_dir, replace(TEAM_TOTALS, ttl=ttl)
    )
    return features_df.select("request_id", "status", "feature_timestamp", *COUNTERS)


def online_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each requested team's online features, returning either all six or none."""
    features_df = get_online_features(
        *read_tables(spark, sf_dir, "team_requests", "online_stats")
    )
    return features_df.select("request_id", "team_name", "found", *COUNTERS)


def alias_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each requested name to an online store key, directly or through an alias."""
    resolved_df = resolve_names(*_read_name_lookup_tables(spark, sf_dir))
    return resolved_df.select(
        "request_id", "matched_by", "team_name", "found", "matches_played", "wins"
    )


def unresolved_team_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return requested team names that could not be resolved, as candidates for new aliases."""
    return find_unresolved_names(*_read_name_lookup_tables(spark, sf_dir))


def fixture_request_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a validation error for each missing field or non-numeric odds value in the fixture requests."""
    requests_path = get_table_path(sf_dir, "fixture_requests")
    work_dir = create_scratch_folder(spark, "requests")
    return serving.validate(
        spark, requests_path, f"{work_dir}/valid", f"{work_dir}/quarantine"
    )


def fixture_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build match model features for each valid fixture request, or report which sides were not found."""
    inputs_df = build_fixture_inputs(
        *read_tables(spark, sf_dir, "fixture_requests", "online_stats")
    )
    feature_cols = [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in MATCH_FEATURES
    ]
    return inputs_df.filter(F.col("status") != INVALID).select(
        "request_id", "missing_sides", *feature_cols
    )


def _read_name_lookup_tables(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "team_requests", "online_stats", "team_aliases")


def _get_point_in_time_features(
    spark: SparkSession, sf_dir: str, view: FeatureView
) -> DataFrame:
    requests_df = read_table(spark, sf_dir, "team_requests").withColumn(
        "team_name", team_key("team_name")
    )
    return get_historical_features(
        requests_df, read_table(spark, sf_dir, "team_stats"), view
    )
