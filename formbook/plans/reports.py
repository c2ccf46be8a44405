"""Reporting queries for the match feed."""

from pyspark.sql import DataFrame, SparkSession

from formbook.reports import feed
from formbook.sources.tables import register_temp_views, read_table, get_table_path


def late_event_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report out-of-order events and their lateness, to help choose a late-data policy."""
    return feed.find_late_events(read_table(spark, sf_dir, "match_events"))


def season_goal_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean home and away goals per season."""
    return feed.season_goal_means(read_table(spark, sf_dir, "match_events"))


def season_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the standings for each competition and season."""
    return feed.season_standings(read_table(spark, sf_dir, "match_events"))


def year_result_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matches by calendar year and result. The ``matches`` temp view remains registered."""
    register_temp_views(spark, matches=get_table_path(sf_dir, "match_events"))
    return spark.sql(
        "SELECT year(match_date) AS match_year, result, count(*) AS match_count FROM matches GROUP BY ALL"
    )


def year_result_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot result counts into one row per calendar year."""
    return feed.pivot_results_by_year(read_table(spark, sf_dir, "match_events"))


def odds_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values in each odds column for played matches."""
    return feed.count_missing_odds(read_table(spark, sf_dir, "match_events"))


def approx_odds_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of each odds column using sketches, per year and overall."""
    return feed.estimate_odds_quantiles(read_table(spark, sf_dir, "match_events"))


def approx_feed_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate distinct counts of events, teams and pairings, per year and overall."""
    return feed.estimate_coverage(read_table(spark, sf_dir, "match_events"))
