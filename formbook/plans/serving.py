"""Queries that score with the saved models, and explain the models and their scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.fixtures import get_scorable_fixtures
from formbook.features.lookup import join_both_teams, filter_complete_teams
from formbook.features.sides import explode_team_sides
from formbook.features.totals import get_active_teams
from formbook.jobs import serving
from formbook.models import explanation, inspection
from formbook.models.ensemble import MATCH_MODEL, Ensemble, load_model
from formbook.schemas import PINNACLE_ODDS
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import (
    read_table,
    repartition_if_needed,
    stage,
    get_table_path,
)


def score_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each team request with the saved team model, or flag it as a cold start."""
    return serving.score_teams(
        spark,
        *_input_paths(sf_dir, "team_requests"),
        create_scratch_folder(spark, "scores")
    )


def score_fixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each fixture request with the saved match model, or mark it as invalid or not found."""
    return serving.score_fixtures(
        spark,
        *_input_paths(sf_dir, "fixture_requests"),
        create_scratch_folder(spark, "answers")
    )


def score_fixtures_without_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score fixture requests from team names alone, using the saved model trained on totals and form."""
    input_paths = (
        get_table_path(sf_dir, name)
        for name in ("fixture_requests", "online_form_stats", "no_odds_trees")
    )
    return serving.score_without_odds(
        spark, *input_paths, create_scratch_folder(spark, "answers")
    )


def fixture_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scored request's feature values and per-class attributions from the prediction store."""
    store_path = create_scratch_folder(spark, "store")
    attributions_df = serving.log_attributions(
        spark, *_input_paths(sf_dir, "fixture_requests"), store_path
    )
    array_cols = {
        "feature_value": F.col("features"),
        **{name: F.col(name) for name in explanation.ATTRIBUTION_COLUMNS},
    }
    return attributions_df.select(
        "request_id", explanation.explode_by_feature(MATCH_MODEL, **array_cols)
    )


def reason_codes(spark: SparkSession, sf_dir: str, map_version: int = 2) -> DataFrame:
    """Return the top three human-readable reasons for each prediction."""
    store_path = create_scratch_folder(spark, "store")
    serving.log_attributions(
        spark, *_input_paths(sf_dir, "fixture_requests"), store_path
    )
    reasons_df = serving.tag_reasons(
        spark, store_path, get_table_path(sf_dir, "reason_tags"), map_version
    )
    return reasons_df.drop("map_version")


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose the margin of each fixture's predicted class into ranked, additive contributions."""
    requests_df = repartition_if_needed(
        read_table(spark, sf_dir, "fixture_requests"), "request_id"
    )
    fixtures_df = get_scorable_fixtures(
        requests_df, read_table(spark, sf_dir, "online_stats")
    )
    return explanation.build_waterfalls(
        fixtures_df, _load_match_model(spark, sf_dir), "request_id"
    )


def explain_recent_matches(
    spark: SparkSession, sf_dir: str, num_matches: int = 250
) -> DataFrame:
    """Compute the saved match model's per-class feature attributions for the latest matches with odds."""
    with_odds_df = read_table(spark, sf_dir, "match_events").dropna(
        subset=list(PINNACLE_ODDS)
    )
    recent_df = stage(with_odds_df.orderBy(F.desc("seq")).limit(num_matches))
    team_keys_df = F.broadcast(
        explode_team_sides(recent_df).select("team_name")
    )  # Only two rows per recent match
    teams_df = get_active_teams(
        read_table(spark, sf_dir, "team_stats").join(
            team_keys_df, "team_name", "left_semi"
        )
    )
    matches_df = join_both_teams(recent_df, teams_df, "seq").filter(
        "missing_sides IS NULL"
    )
    return explanation.explain_all_classes(
        matches_df, _load_match_model(spark, sf_dir), "seq"
    )


def attribution_summary(
    spark: SparkSession, sf_dir: str, class_label: str = "H"
) -> DataFrame:
    """Summarize each feature's contribution to a class margin (home win by default) across all matches."""
    events_df = repartition_if_needed(read_table(spark, sf_dir, "match_events"), "seq")
    matches_df = join_both_teams(
        events_df,
        filter_complete_teams(read_table(spark, sf_dir, "online_stats")),
        "seq",
    )
    scorable_df = matches_df.filter("missing_sides IS NULL")
    return explanation.summarize_attributions(
        scorable_df, _load_match_model(spark, sf_dir), class_label
    )


def tree_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the saved models into one row per tree node."""
    return inspection.build_node_table(read_table(spark, sf_dir, "model_trees"))


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each saved model's features by gain."""
    return inspection.feature_importance(read_table(spark, sf_dir, "model_trees"))


def _input_paths(sf_dir: str, requests_table: str) -> list[str]:
    return [
        get_table_path(sf_dir, name)
        for name in (requests_table, "online_stats", "model_trees")
    ]


def _load_match_model(spark: SparkSession, sf_dir: str) -> Ensemble:
    return load_model(spark, get_table_path(sf_dir, "model_trees"), MATCH_MODEL)
