"""Calibrate over- and underconfident probabilities with temperature scaling, per model version.

Each served probability is raised to an exponent (the inverse temperature), and the three are renormalized.
Log-loss is convex in the exponent, so its minimum is where the gradient changes sign. Each pass over
the data brackets that point on an evenly spaced grid, for all versions at once.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.probabilities import MIN_PROBABILITY
from formbook.functions.results import select_by_result
from formbook.operators.joins import lookup_join
from formbook.schemas import PROBABILITY_COLUMNS
from formbook.sources.tables import stage

LEAST_EXPONENT, GREATEST_EXPONENT = 0.1, 10.0
TOLERANCE = 1e-6

_SEARCH_INTERVALS = 24
_VERSION_KEY = ["model_version"]


def fit_exponents(train_df: DataFrame) -> DataFrame:
    """Fit the ``exponent`` that minimizes log-loss for each version with at least one non-uniform prediction."""
    log_probs = [F.log(prob) for prob in _clip_probabilities()]
    log_ratios = {
        name: log_prob - select_by_result(F.col("actual"), log_probs)
        for name, log_prob in zip(PROBABILITY_COLUMNS, log_probs, strict=True)
    }
    log_ratios_df = train_df.filter(
        F.greatest(*log_probs) > F.least(*log_probs)
    ).withColumns(log_ratios)
    brackets_df = (
        log_ratios_df.select(*_VERSION_KEY)
        .distinct()
        .withColumn("low", F.lit(LEAST_EXPONENT))
    )
    width = GREATEST_EXPONENT - LEAST_EXPONENT
    while width > 2 * TOLERANCE:
        width /= _SEARCH_INTERVALS
        grid_point = F.explode(F.sequence(F.lit(1), F.lit(_SEARCH_INTERVALS - 1)))
        brackets_df = (
            lookup_join(
                log_ratios_df, stage(brackets_df), _VERSION_KEY, "prediction_id"
            )
            .withColumn("point", grid_point)
            .groupBy(*_VERSION_KEY, "low", "point")
            .agg(
                F.sum(_loss_gradient(F.col("low") + F.col("point") * width)).alias(
                    "slope"
                )
            )
            .groupBy(*_VERSION_KEY)
            .agg((F.max("low") + F.count_if(F.col("slope") < 0) * width).alias("low"))
        )
    return brackets_df.select(
        *_VERSION_KEY, (F.col("low") + width / 2).alias("exponent")
    )


def calibrated(predictions_df: DataFrame, exponents_df: DataFrame) -> DataFrame:
    """Add each prediction's per-version ``exponent`` (default 1) and use it to calibrate the probabilities."""
    joined_df = lookup_join(
        predictions_df,
        exponents_df.select(*_VERSION_KEY, "exponent"),
        _VERSION_KEY,
        "prediction_id",
    )
    powers = [F.pow(prob, "exponent") for prob in _clip_probabilities()]
    total = reduce(operator.add, powers)
    calibrated_probs = {
        name: power / total
        for name, power in zip(PROBABILITY_COLUMNS, powers, strict=True)
    }
    return joined_df.fillna(1.0, ["exponent"]).withColumns(calibrated_probs)


def _clip_probabilities() -> list[Column]:
    floor = F.lit(MIN_PROBABILITY)
    return [
        F.when(F.col(name) < floor, floor).otherwise(F.col(name))
        for name in PROBABILITY_COLUMNS
    ]


def _loss_gradient(exponent: Column) -> Column:
    """Return the per-row log-loss gradient. The probability columns must hold ``log(p) - log(p_actual)``."""
    log_ratios = [F.col(name) for name in PROBABILITY_COLUMNS]
    weights = [F.exp(exponent * log_ratio) for log_ratio in log_ratios]
    return reduce(operator.add, map(operator.mul, weights, log_ratios)) / reduce(
        operator.add, weights
    )
