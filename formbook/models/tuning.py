"""Hyperparameter tuning on a time-based validation set, with the test set held out from model selection."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from formbook.models.boosting import fit
from formbook.models.ensemble import Ensemble, save_model
from formbook.models.recipes import Recipe
from formbook.models.scoring import loss_by_round
from formbook.models.training import read_report, write_reports
from formbook.operators.splits import SPLIT, TEST, TRAIN, time_split
from formbook.session import run_in_parallel

TUNING_REPORT = "candidates"


def tune_and_save(
    rows: DataFrame, candidates: Sequence[Recipe], path: str
) -> DataFrame:
    """Fit the candidates in parallel, save the best model and return a report covering all candidates.

    The latest 20% of the train split is held out for validation. The first candidate with the lowest
    validation loss is selected, and only that model is evaluated on the test set.
    """
    spark = rows.sparkSession
    test_df = rows.filter(F.col(SPLIT) == TEST)
    tuning_df = time_split(rows.filter(F.col(SPLIT) == TRAIN))
    models, losses = zip(
        *run_in_parallel(
            spark, *(partial(trial, tuning_df, recipe) for recipe in candidates)
        ),
        strict=True
    )
    best_index = min(
        range(len(candidates)), key=lambda index: losses[index].test_log_loss
    )
    test_loss = _final_losses(
        test_df, models[best_index], candidates[best_index]
    ).test_log_loss

    split_sizes = dict(tuning_df.groupBy(SPLIT).count().collect())
    row_counts = {
        "train_rows": split_sizes[TRAIN],
        "validation_rows": split_sizes[TEST],
        "test_rows": test_df.count(),
    }
    report = [
        {
            "candidate": index + 1,
            **asdict(recipe.boosting),
            **row_counts,
            "train_log_loss": candidate_losses.train_log_loss,
            "validation_log_loss": candidate_losses.test_log_loss,
            "is_best": index == best_index,
            "test_log_loss": test_loss if index == best_index else None,
        }
        for index, (recipe, candidate_losses) in enumerate(
            zip(candidates, losses, strict=True)
        )
    ]
    save_model(spark, models[best_index], path, asdict(candidates[best_index].boosting))
    write_reports(
        spark,
        path,
        **{TUNING_REPORT: spark.createDataFrame(pa.Table.from_pylist(report))}
    )
    return read_report(spark, path, TUNING_REPORT)


def trial(rows: DataFrame, recipe: Recipe) -> tuple[Ensemble, Row]:
    """Fit a model on the train split and return it with its train and holdout log losses."""
    model = fit(
        rows.filter(F.col(SPLIT) == TRAIN),
        recipe.signature,
        recipe.label(),
        recipe.boosting,
    )
    return model, _final_losses(rows, model, recipe)


def _final_losses(rows: DataFrame, model: Ensemble, recipe: Recipe) -> Row:
    return loss_by_round(rows, model, recipe.label(), last_only=True).collect()[0]
