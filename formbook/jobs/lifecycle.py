"""Orchestration jobs: the end-to-end pipeline, and model monitoring, calibration and retraining."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from formbook.jobs import ingest, serving, store, training
from formbook.models import metrics, recipes
from formbook.models.calibration import calibrated, fit_exponents
from formbook.models.ensemble import load_model, save_model
from formbook.models.recipes import Recipe
from formbook.models.scoring import with_prediction
from formbook.models.training import LOSS_REPORT, read_report, write_reports
from formbook.operators.splits import SPLIT, TEST, TRAIN, time_split_per_key
from formbook.reports.feedback import (
    evaluate_predictions,
    monthly_performance,
    with_outcomes,
)
from formbook.schemas import build_schema
from formbook.sources.folders import create_scratch_folder
from formbook.sources.keyed_table import KeyedTable
from formbook.sources.tables import open_table, stage, write_table
from formbook.sources.versions import list_committed_versions

# Alarm threshold for a month's excess log loss, in standard errors of the monthly mean.
ALARM_STANDARD_ERRORS = 2.0
# A new model must improve log loss by more than rounding error.
MIN_IMPROVEMENT = 1e-6

_MODEL_MONTH_KEY = ["model_version", "month_start"]
# One row per handled drift alarm: holdout metrics for the challenger model and its baselines, and the
# challenger's release number if it was promoted.
HANDLED_ALARMS_SCHEMA = build_schema(
    model_version=StringType(),
    month_start=DateType(),
    promoted=BooleanType(),
    release=IntegerType(),
    test_rows=LongType(),
    test_log_loss=DoubleType(),
    class_share_log_loss=DoubleType(),
    incumbent_log_loss=DoubleType(),
    odds_log_loss=DoubleType(),
)


def run_all(
    spark: SparkSession,
    files: str,
    requests: str,
    folder: str,
    recipe: Recipe = recipes.MATCH_RECIPE,
) -> DataFrame:
    """Run the pipeline from CSV files to fixture predictions, with each stage reading the upstream output.

    Writes ``log``, ``quarantine``, ``dead_letters``, ``team_stats``, ``matches``,
    ``online``, ``model`` and ``answers`` under ``folder``.
    """
    log = f"{folder}/log"
    history = f"{folder}/team_stats"
    matches = f"{folder}/matches"
    online = f"{folder}/online"
    model = f"{folder}/model"
    ingest.publish(spark, files, log, f"{folder}/quarantine")
    store.backfill(spark, log, history, matches, f"{folder}/dead_letters")
    store.materialize(spark, history, online, start=None)
    training.train_match(spark, matches, history, model, recipe=recipe)
    return serving.score_fixtures(spark, requests, online, model, f"{folder}/answers")


def track_predictions(
    spark: SparkSession, predictions: str, matches: str, feedback: str
) -> DataFrame:
    """Write served predictions joined to actual outcomes, and return monthly metrics per model version."""
    labelled_df = with_outcomes(
        open_table(spark, predictions), open_table(spark, matches)
    )
    return monthly_performance(write_table(labelled_df, feedback))


def calibrate(
    spark: SparkSession, predictions: str, matches: str, calibration: str
) -> DataFrame:
    """Fit and save a calibration exponent per model version on its earliest 80% of labelled predictions.

    The saved table also includes log loss on the remaining 20% before and after calibration.
    Returns the calibrated predictions for both splits.
    """
    labelled_df = stage(
        with_outcomes(open_table(spark, predictions), open_table(spark, matches))
    )
    dataset = stage(
        time_split_per_key(
            labelled_df, ["model_version"], ["predicted_at", "prediction_id"]
        )
    )
    exponents = stage(fit_exponents(dataset.filter(F.col(SPLIT) == TRAIN)))
    calibrated_df = evaluate_predictions(
        calibrated(dataset.withColumnRenamed("log_loss", "served_log_loss"), exponents)
    )
    is_test = F.col(SPLIT) == TEST
    report = calibrated_df.groupBy("model_version", "exponent").agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, F.col("served_log_loss"))).alias("test_log_loss_before"),
        F.avg(F.when(is_test, F.col("log_loss"))).alias("test_log_loss_after"),
    )
    write_table(report, calibration)
    return calibrated_df


def apply_calibration(
    spark: SparkSession, predictions: str, calibration: str, output: str
) -> DataFrame:
    """Apply each model version's saved calibration to its predictions and write the result."""
    return write_table(
        calibrated(open_table(spark, predictions), open_table(spark, calibration)),
        output,
    )


def retrain_on_drift(
    spark: SparkSession,
    predictions: str,
    matches: str,
    history: str,
    model: str,
    monitoring: str,
    least_predictions: int = 20,
    recipe: Recipe = recipes.MATCH_RECIPE,
) -> DataFrame:
    """Retrain the match model when new drift is detected, and promote the challenger if it performs better.

    A drifted month raises an ``alarm`` if it has at least ``least_predictions`` predictions and its excess
    log loss is statistically significant. One training run handles all open alarms, which are then recorded
    under ``monitoring`` so the job can run on a schedule. The challenger is trained in a scratch folder and
    is ``promoted`` only if it beats both the class-prior baseline and the current release on the latest 20%
    of matches. Returns the monthly report with the retraining result for each alarm.
    """
    monthly_metrics = track_predictions(
        spark, predictions, matches, f"{monitoring}/feedback"
    )
    is_significant = F.col("log_loss") - F.col(
        "earlier_log_loss"
    ) > ALARM_STANDARD_ERRORS * F.col("standard_error")
    is_alarm = (
        F.col("drifted")
        & (F.col("prediction_count") >= least_predictions)
        & is_significant
    )
    monthly_report = stage(monthly_metrics.withColumn("alarm", is_alarm))

    handled_alarms = KeyedTable(
        spark, f"{monitoring}/alarms", HANDLED_ALARMS_SCHEMA, _MODEL_MONTH_KEY
    )
    open_alarms = monthly_report.filter("alarm").join(
        handled_alarms.read(), _MODEL_MONTH_KEY, "left_anti"
    )
    if not open_alarms.isEmpty():
        retrain_result = _train_and_promote_challenger(
            spark, matches, history, model, recipe
        )
        handled_alarms.upsert(
            open_alarms.withColumns(
                {name: F.lit(value) for name, value in retrain_result.items()}
            )
        )
    return monthly_report.join(handled_alarms.read(), _MODEL_MONTH_KEY, "left")


def _train_and_promote_challenger(
    spark: SparkSession, matches: str, history: str, model: str, recipe: Recipe
) -> dict:
    """Train a challenger, promote it if it beats the baselines, and return the decision and its metrics."""
    challenger_path = create_scratch_folder(spark, "challenger")
    scored_df = training.train_match(
        spark, matches, history, challenger_path, recipe=recipe
    )
    reports = {
        name: read_report(spark, challenger_path, name)
        for name in (LOSS_REPORT, "odds_baseline")
    }
    test_metrics = reports["odds_baseline"].filter(F.col(SPLIT) == TEST).first()
    baseline_losses = {
        "class_share_log_loss": metrics.class_share_log_loss(scored_df),
        "incumbent_log_loss": None,
    }
    if list_committed_versions(spark, model):
        rescored_df = with_prediction(
            scored_df.filter(F.col(SPLIT) == TEST),
            load_model(spark, model, recipe.signature),
        )
        baseline_losses["incumbent_log_loss"] = metrics.mean_log_loss(rescored_df)

    promoted = all(
        loss is None or test_metrics.log_loss < loss - MIN_IMPROVEMENT
        for loss in baseline_losses.values()
    )
    if promoted:
        save_model(
            spark,
            load_model(spark, challenger_path, recipe.signature),
            model,
            asdict(recipe.boosting),
        )
        write_reports(spark, model, **reports)
    return {
        "promoted": promoted,
        "release": (
            list_committed_versions(spark, model)[-1].number if promoted else None
        ),
        "test_rows": test_metrics.prediction_count,
        "test_log_loss": test_metrics.log_loss,
        "odds_log_loss": test_metrics.odds_log_loss,
        **baseline_losses,
    }
