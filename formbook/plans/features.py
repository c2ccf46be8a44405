"""Queries that compute features from the match events."""

from pyspark.sql import DataFrame, SparkSession

from formbook.features import elo, form, glicko, schedule
from formbook.features.datasets import implied_probability_features
from formbook.features.sides import explode_raw_sides, explode_team_sides
from formbook.features.totals import add_running_totals
from formbook.jobs import store
from formbook.schemas import COUNTERS, FORM_COUNTERS
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import read_table, get_table_path

_SIDE_COLUMNS = ("seq", "is_home", "team_name")


def team_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each match into two records, one per team."""
    sides_df = explode_raw_sides(read_table(spark, sf_dir, "match_events"))
    return sides_df.select(
        *_SIDE_COLUMNS,
        "opponent",
        "goals_for",
        "goals_against",
        "outcome",
        "points",
        "event_timestamp"
    )


def running_team_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's all-time running totals up to and including each match."""
    totals_df = add_running_totals(
        explode_team_sides(read_table(spark, sf_dir, "match_events"))
    )
    return totals_df.select(*_SIDE_COLUMNS, *COUNTERS, "event_timestamp")


def season_team_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running totals partitioned by team and season."""
    totals_df = add_running_totals(
        explode_team_sides(read_table(spark, sf_dir, "match_events")),
        ["team_name", "season"],
    )
    return totals_df.select(*_SIDE_COLUMNS, "season", *COUNTERS)


def implied_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the three sets of odds to implied probabilities with the bookmaker margin removed."""
    return read_table(spark, sf_dir, "match_events").select(
        "seq", *implied_probability_features()
    )


def rolling_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's mean points and goals over its previous five matches."""
    return form.compute_rolling_form(read_table(spark, sf_dir, "match_events")).select(
        *_SIDE_COLUMNS, *form.ROLLING_MEANS
    )


def last_five_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the feature history with form over the last five matches, including the current one."""
    history_df = store.backfill_form(
        spark,
        get_table_path(sf_dir, "match_events"),
        create_scratch_folder(spark, "team_stats"),
    )
    return history_df.select(
        *_SIDE_COLUMNS, "event_timestamp", "matches_played", *FORM_COUNTERS
    )


def last_days_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's totals over the 30 days before each match."""
    return schedule.compute_trailing_days_form(
        read_table(spark, sf_dir, "match_events")
    )


def venue_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the home team's recent home form and the away team's recent away form for each match."""
    return form.compute_venue_form(read_table(spark, sf_dir, "match_events"))


def rest_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both teams' rest days and 14-day fixture congestion before each match."""
    return schedule.rest_days(read_table(spark, sf_dir, "match_events"))


def head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the head-to-head record over the teams' previous five meetings for each match."""
    return form.compute_head_to_head(read_table(spark, sf_dir, "match_events"))


def elo_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both teams' pre-match Elo ratings within each match's competition."""
    return elo.compute_elo_ratings(read_table(spark, sf_dir, "match_events"))


def glicko_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's yearly Glicko rating and rating deviation on one scale across competitions."""
    return glicko.compute_glicko_ratings(read_table(spark, sf_dir, "match_events"))
