"""Queries that evaluate baselines, saved models and served predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.results import is_decided
from formbook.jobs import lifecycle
from formbook.models import metrics
from formbook.models.ensemble import MATCH_MODEL, load_model
from formbook.models.scoring import loss_by_round
from formbook.operators.splits import SPLIT, time_split
from formbook.plans.datasets import split_match_dataset
from formbook.reports.betting import daily_profit, select_value_bets
from formbook.reports.feedback import compare_versions, with_outcomes
from formbook.schemas import PINNACLE_ODDS, PROBABILITY_COLUMNS
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import read_table, read_tables, get_table_path


def result_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of home wins, draws and away wins, overall and in the train and test sets."""
    return metrics.result_distribution(_read_split_matches(spark, sf_dir))


def odds_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the log-loss of the bookmaker's odds as a benchmark for match models."""
    return metrics.odds_log_loss(_read_split_matches(spark, sf_dir))


def majority_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the test accuracy of always predicting the training set's majority class."""
    return metrics.majority_baseline(_read_split_matches(spark, sf_dir))


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved match model's train and test log-loss after each boosting round."""
    model = load_model(spark, get_table_path(sf_dir, "model_trees"), MATCH_MODEL)
    return loss_by_round(split_match_dataset(spark, sf_dir), model, F.col("result"))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions by actual and predicted result for each served model version."""
    return metrics.confusion_matrix(_read_feedback(spark, sf_dir), ["model_version"])


def class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each served model version."""
    return metrics.class_report(_read_feedback(spark, sf_dir), ["model_version"])


def prediction_feedback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly accuracy and log-loss for each served model version, and flag drift."""
    predictions_path = get_table_path(sf_dir, "prediction_log")
    events_path = get_table_path(sf_dir, "match_events")
    monthly_df = lifecycle.track_predictions(
        spark, predictions_path, events_path, create_scratch_folder(spark, "feedback")
    )
    return monthly_df.drop("standard_error")


def compare_model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare served model versions pairwise on the matches that both predicted."""
    return compare_versions(
        *read_tables(spark, sf_dir, "prediction_log", "match_events")
    )


def served_versus_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each served model version's log-loss with the bookmaker's on the same matches."""
    return metrics.compare_log_loss_to_odds(
        _read_feedback(spark, sf_dir, "result", *PINNACLE_ODDS), "model_version"
    )


def betting_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest value betting and return the daily profit for each served model version."""
    return daily_profit(
        select_value_bets(*read_tables(spark, sf_dir, "prediction_log", "match_events"))
    )


def calibrate_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate predictions with known outcomes, fitting on each model version's earlier predictions."""
    predictions_path = get_table_path(sf_dir, "prediction_log")
    events_path = get_table_path(sf_dir, "match_events")
    calibrated_df = lifecycle.calibrate(
        spark,
        predictions_path,
        events_path,
        create_scratch_folder(spark, "calibration"),
    )
    return calibrated_df.select(
        "prediction_id",
        "model_version",
        SPLIT,
        "actual",
        "exponent",
        *PROBABILITY_COLUMNS
    )


def _read_split_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return time_split(read_table(spark, sf_dir, "match_events").filter(is_decided()))


def _read_feedback(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return with_outcomes(
        *read_tables(spark, sf_dir, "prediction_log", "match_events"), extra_columns
    )
