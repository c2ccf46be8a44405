"""Queries that train, save and apply models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.lookup import join_both_teams
from formbook.features.totals import cast_to_integers
from formbook.jobs import lifecycle, training
from formbook.models.training import LOSS_REPORT, EARLY_STOPPING_ROUNDS, read_report
from formbook.operators.splits import SPLIT, TEST, TRAIN
from formbook.schemas import PROBABILITY_COLUMNS, prefix_home_away
from formbook.sources.folders import create_scratch_folder
from formbook.sources.keyed_table import get_online_table
from formbook.sources.tables import read_table, get_table_path

_MATCHES_PLAYED_COLUMNS = prefix_home_away(("matches_played",))


def train_team_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the high-performer model and return each team's label and score."""
    scored_df = training.train_team(
        spark,
        get_table_path(sf_dir, "team_stats"),
        create_scratch_folder(spark, "model"),
    )
    return scored_df.select("team_name", "label", SPLIT, "score")


def train_future_performance_model(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Train a next-five-match performance model on pre-cutoff data and score sides on or after the cutoff."""
    events_path = get_table_path(sf_dir, "match_events")
    model_path = create_scratch_folder(spark, "model")
    scored_df = training.train_future_performance(
        spark, events_path, model_path, cutoff
    )
    return scored_df.filter(F.col(SPLIT) == TEST).select(
        "seq", "is_home", "team_name", "label", "score"
    )


def train_match_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a match result model on point-in-time totals and odds, and score every decided match."""
    events_path = get_table_path(sf_dir, "match_events")
    history_path = get_table_path(sf_dir, "team_stats")
    scored_df = training.train_match(
        spark, events_path, history_path, create_scratch_folder(spark, "model")
    )
    return scored_df.select(
        "seq", "result", SPLIT, *_MATCHES_PLAYED_COLUMNS, *PROBABILITY_COLUMNS
    )


def train_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a match model until test loss has not improved for ten rounds, and return per-round losses."""
    events_path = get_table_path(sf_dir, "match_events")
    history_path = get_table_path(sf_dir, "team_stats")
    model_path = create_scratch_folder(spark, "model")
    scored_df = training.train_match(
        spark, events_path, history_path, model_path, EARLY_STOPPING_ROUNDS
    )
    split_sizes = [
        scored_df.agg(F.count_if(F.col(SPLIT) == split)).scalar().alias(f"{split}_rows")
        for split in (TRAIN, TEST)
    ]
    losses_df = read_report(spark, model_path, LOSS_REPORT)
    return losses_df.select(
        "boost_round", *split_sizes, "train_log_loss", "test_log_loss", "is_best"
    )


def tune_match_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search two depths and two learning rates on a validation period; report the best model's test loss."""
    events_path = get_table_path(sf_dir, "match_events")
    history_path = get_table_path(sf_dir, "team_stats")
    return training.tune_match(
        spark, events_path, history_path, create_scratch_folder(spark, "model")
    ).select(
        F.col("candidate").cast("int"),
        F.col("depth").cast("int").alias("max_depth"),
        F.col("rate").alias("learning_rate"),
        "train_rows",
        "validation_rows",
        "test_rows",
        "train_log_loss",
        "validation_log_loss",
        "is_best",
        "test_log_loss",
    )


def train_no_odds_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on totals and last-five form, without odds, and return its test set predictions."""
    scored_df = training.train_no_odds(
        spark,
        get_table_path(sf_dir, "match_events"),
        create_scratch_folder(spark, "model"),
    )
    holdout_df = scored_df.filter(F.col(SPLIT) == TEST)
    return holdout_df.select(
        "seq", "result", "home_form_wins", "away_form_wins", *PROBABILITY_COLUMNS
    )


def train_form_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on implied probabilities and rolling form, and return predictions for the latest 20% of CSV records."""
    scored_df = training.train_form(
        spark,
        get_table_path(sf_dir, "match_files"),
        create_scratch_folder(spark, "model"),
    )
    holdout_df = scored_df.filter(F.col(SPLIT) == TEST)
    return holdout_df.select(
        "seq.file_id", "seq.record_no", "result", *PROBABILITY_COLUMNS, "prediction"
    )


def files_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature stores and model from the CSV files alone, then score the fixture requests."""
    work_dir = create_scratch_folder(spark, "flow")
    files_path = get_table_path(sf_dir, "match_files")
    predictions_df = lifecycle.run_all(
        spark, files_path, get_table_path(sf_dir, "fixture_requests"), work_dir
    )
    match_counts_df = (
        get_online_table(spark, f"{work_dir}/online")
        .read()
        .select("team_name", "matches_played")
    )
    requests_df = join_both_teams(
        read_table(spark, sf_dir, "fixture_requests"), match_counts_df, "request_id"
    )
    output_df = cast_to_integers(
        predictions_df.join(requests_df, "request_id"), _MATCHES_PLAYED_COLUMNS
    )
    return output_df.select(
        "request_id", "status", *_MATCHES_PLAYED_COLUMNS, *PROBABILITY_COLUMNS
    )


def drift_triggered_retraining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize served predictions by model version and month, with the retraining outcome for each drift alert."""
    input_paths = (
        get_table_path(sf_dir, name)
        for name in ("prediction_log", "match_events", "team_stats")
    )
    work_dir = create_scratch_folder(spark, "retraining")
    return lifecycle.retrain_on_drift(
        spark, *input_paths, f"{work_dir}/model", f"{work_dir}/monitoring"
    )
