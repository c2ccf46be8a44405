"""Training jobs. Each saves a model with its reports, and returns rows scored by the saved model."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features import datasets
from formbook.features.sides import with_match_date
from formbook.features.views import TEAM_TOTALS
from formbook.functions.results import is_decided
from formbook.models import metrics, recipes
from formbook.models.inspection import feature_importance
from formbook.models.recipes import Recipe
from formbook.models.scoring import with_prediction, with_score
from formbook.models.training import train_and_save, write_reports
from formbook.models.tuning import tune_and_save
from formbook.operators.splits import SPLIT, TEST, TRAIN, random_split, time_split
from formbook.schemas import COUNTERS, PINNACLE_ODDS
from formbook.sources.match_files import read_records, valid_records
from formbook.sources.tables import open_table, stage


def train_team(
    spark: SparkSession, history: str, model: str, recipe: Recipe = recipes.TEAM_RECIPE
) -> DataFrame:
    """Train the high-performer classifier on the latest totals of a random 80% of teams."""
    teams = stage(
        datasets.build_team_dataset(TEAM_TOTALS.scan(open_table(spark, history)))
    )
    dataset = random_split(teams, "team_name", seed=recipe.boosting.seed)
    saved_model = train_and_save(dataset, recipe, model)
    counts = teams.agg(
        F.count("*").alias("teams"), F.sum("label").alias("high_performers")
    )
    write_reports(spark, model, team_counts=counts)
    return with_score(dataset, saved_model)


def train_future_performance(
    spark: SparkSession,
    matches: str,
    model: str,
    cutoff: date,
    recipe: Recipe = recipes.FUTURE_PERFORMANCE_RECIPE,
) -> DataFrame:
    """Train a model to predict a team's performance over its next five matches from its running totals.

    Trains on labels known before ``cutoff`` and tests on examples dated on or after it. Examples whose
    label window spans the cutoff are excluded from both sets.
    """
    examples = datasets.build_future_performance_dataset(_read_matches(spark, matches))
    cutoff_date = F.lit(cutoff.isoformat()).cast("date")
    split_expr = F.when(F.col("label_date") < cutoff_date, TRAIN).when(
        F.col("match_date") >= cutoff_date, TEST
    )
    split_df = examples.withColumn(SPLIT, split_expr).dropna(subset=[SPLIT])
    dataset = stage(
        split_df.select("seq", "is_home", "team_name", *COUNTERS, "label", SPLIT)
    )
    return with_score(dataset, train_and_save(dataset, recipe, model))


def train_match(
    spark: SparkSession,
    matches: str,
    history: str,
    model: str,
    patience: int | None = None,
    recipe: Recipe = recipes.MATCH_RECIPE,
) -> DataFrame:
    """Train the result model on the earliest 80% of matches, using both teams' pre-match totals and the odds."""
    dataset = _load_match_examples(spark, matches, history)
    scored_df = stage(
        with_prediction(dataset, train_and_save(dataset, recipe, model, patience))
    )
    write_reports(
        spark, model, odds_baseline=metrics.compare_log_loss_to_odds(scored_df)
    )
    return scored_df


def tune_match(
    spark: SparkSession,
    matches: str,
    history: str,
    model: str,
    depths: Sequence[int] = (3, 4),
    rates: Sequence[float] = (0.05, 0.1),
    leaf_sizes: Sequence[int] = (),
    recipe: Recipe = recipes.MATCH_RECIPE,
) -> DataFrame:
    """Run a hyperparameter grid search for the result model on a validation period, and save the best model."""
    grid = product(depths, rates, leaf_sizes or [recipe.boosting.min_leaf_rows])
    candidates = [
        recipe.with_settings(depth=depth, rate=rate, min_leaf_rows=leaf)
        for depth, rate, leaf in grid
    ]
    return tune_and_save(
        _load_match_examples(spark, matches, history), candidates, model
    )


def train_no_odds(
    spark: SparkSession,
    matches: str,
    model: str,
    recipe: Recipe = recipes.NO_ODDS_RECIPE,
) -> DataFrame:
    """Train a result model on totals and last-five form. Odds are used only as an evaluation baseline."""
    events = _read_matches(spark, matches)
    dataset = time_split(
        stage(
            datasets.build_no_odds_dataset(
                events.filter(is_decided()), events, PINNACLE_ODDS
            )
        )
    )
    scored_df = stage(with_prediction(dataset, train_and_save(dataset, recipe, model)))
    write_reports(
        spark, model, odds_baseline=metrics.compare_log_loss_to_odds(scored_df)
    )
    return scored_df


def train_form(
    spark: SparkSession, files: str, model: str, recipe: Recipe = recipes.FORM_RECIPE
) -> DataFrame:
    """Train a result model on implied probabilities and rolling form, directly from CSV files."""
    events = valid_records(stage(read_records(spark, files)))
    dataset = time_split(stage(datasets.build_form_dataset(events)))
    scored_df = stage(with_prediction(dataset, train_and_save(dataset, recipe, model)))
    holdout_df = scored_df.filter(F.col(SPLIT) == TEST)
    eval_df = holdout_df.select(
        F.col("result").alias("actual"), F.col("prediction").alias("predicted")
    )
    accuracy = eval_df.agg(metrics.accuracy()).scalar()
    write_reports(
        spark,
        model,
        class_counts=metrics.result_distribution(dataset),
        majority_baseline=metrics.majority_baseline(dataset).withColumn(
            "model_accuracy", accuracy
        ),
        class_report=metrics.class_report(eval_df),
        confusion_matrix=metrics.confusion_matrix(eval_df),
        feature_importance=feature_importance(open_table(spark, model)),
    )
    return scored_df


def _load_match_examples(spark: SparkSession, matches: str, history: str) -> DataFrame:
    decided_matches = _read_matches(spark, matches).filter(is_decided())
    return time_split(
        stage(datasets.build_match_dataset(decided_matches, open_table(spark, history)))
    )


def _read_matches(spark: SparkSession, path: str) -> DataFrame:
    return with_match_date(open_table(spark, path))
