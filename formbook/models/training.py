"""Shared training steps: fit, evaluate, apply early stopping, save, reload and write reports."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formbook.models.boosting import fit
from formbook.models.ensemble import Ensemble, load_model, save_model
from formbook.models.recipes import Recipe
from formbook.models.scoring import loss_by_round
from formbook.operators.splits import SPLIT, TRAIN
from formbook.session import run_in_parallel
from formbook.sources.tables import open_table, stage, write_table
from formbook.sources.versions import get_current_folder

LOSS_REPORT = "loss_by_round"
# Standard early stopping patience: the number of boosting rounds to wait for the test loss to improve.
EARLY_STOPPING_ROUNDS = 10


def train_and_save(
    df: DataFrame, recipe: Recipe, path: str, patience: int | None = None
) -> Ensemble:
    """Fit on the train split, save the model and its loss report, and return the reloaded model.

    If ``patience`` is set, the model is truncated to its best round. The search for that round stops
    after ``patience`` consecutive rounds with no improvement in test loss.
    """
    spark = df.sparkSession
    model, losses_df = (
        _fit_with_early_stopping(df, recipe, patience)
        if patience
        else _fit_and_evaluate(df, recipe)
    )
    save_model(spark, model, path, asdict(recipe.boosting))
    reloaded_model = load_model(spark, path, recipe.signature)
    if reloaded_model != model:
        raise RuntimeError(
            f"the model read back from {path} differs from the one that was saved"
        )
    write_reports(spark, path, **{LOSS_REPORT: losses_df})
    return reloaded_model


def write_reports(spark: SparkSession, model: str, **reports: DataFrame) -> None:
    """Write small report tables under the model's current version, hidden from readers of its trees."""
    write_tasks = [
        partial(write_table, df, _report_path(spark, model, name))
        for name, df in reports.items()
    ]
    run_in_parallel(spark, *write_tasks)


def read_report(spark: SparkSession, model: str, name: str) -> DataFrame:
    """Read a report saved with a model, such as ``loss_by_round``."""
    return open_table(spark, _report_path(spark, model, name))


def find_best_round(losses: list[Row], patience: int) -> int:
    """Return the round with the lowest test loss, stopping after ``patience`` rounds without improvement."""
    best_row = losses[0]
    for row in losses[1:]:
        if row.boost_round > best_row.boost_round + patience:
            break
        if row.test_log_loss < best_row.test_log_loss:
            best_row = row
    return best_row.boost_round


def _fit_and_evaluate(
    df: DataFrame, recipe: Recipe, init_model: Ensemble | None = None
) -> tuple[Ensemble, DataFrame]:
    model = fit(
        df.filter(F.col(SPLIT) == TRAIN),
        init_model or recipe.signature,
        recipe.label(),
        recipe.boosting,
    )
    return model, loss_by_round(df, model, recipe.label())


def _fit_with_early_stopping(
    df: DataFrame, recipe: Recipe, patience: int
) -> tuple[Ensemble, DataFrame]:
    """Fit half the rounds first, and fit the rest only if early stopping has not triggered."""
    model = None
    for num_rounds in ((recipe.boosting.rounds + 1) // 2, recipe.boosting.rounds):
        model, eval_df = _fit_and_evaluate(
            df, recipe.with_settings(rounds=num_rounds), model
        )
        losses_df = stage(eval_df)
        best_round = find_best_round(sorted(losses_df.collect()), patience)
        if best_round + patience <= num_rounds:
            break
    report_df = losses_df.filter(F.col("boost_round") <= best_round + patience)
    return model.up_to(best_round), report_df.withColumn(
        "is_best", F.col("boost_round") == best_round
    )


def _report_path(spark: SparkSession, model: str, name: str) -> str:
    return f"{get_current_folder(spark, model)}/_reports/{name}"
