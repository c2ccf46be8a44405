"""Evaluation of served predictions against actual results: monthly drift and model version comparison."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.probabilities import log_loss, most_probable_result
from formbook.functions.results import select_by_result, is_decided
from formbook.functions.times import utc_date
from formbook.models.metrics import accuracy
from formbook.operators.joins import lookup_join
from formbook.operators.latest import first_row_per_key, last_row_per_key
from formbook.schemas import PROBABILITY_COLUMNS
from formbook.sources.tables import stage

# Flag drift when a month's log-loss exceeds the log-loss over all earlier months by more than this margin.
DRIFT_MARGIN = 0.05


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a non-null event id and all three probabilities between 0 and 1."""
    in_range = reduce(
        operator.and_, (F.col(name).between(0, 1) for name in PROBABILITY_COLUMNS)
    )
    return predictions.filter(F.col("event_id").isNotNull() & in_range)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``log_loss`` columns to predictions labelled with their ``actual`` result."""
    true_class_prob = select_by_result(
        F.col("actual"), [F.col(name) for name in PROBABILITY_COLUMNS]
    )
    return predictions.withColumns(
        {"predicted": most_probable_result(), "log_loss": log_loss(true_class_prob)}
    )


def get_outcomes(events: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the first decided result delivered for each event id, as ``actual``."""
    results = events.filter(is_decided()).select(
        "event_id", "seq", F.col("result").alias("actual"), *extra_cols
    )
    return first_row_per_key(results, ["event_id"], ["seq"]).drop("seq")


def with_outcomes(
    predictions: DataFrame, events: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid predictions and evaluate those with a known outcome, adding the event's ``extra_cols``."""
    valid_predictions = filter_valid_predictions(predictions)
    outcomes = get_outcomes(events, extra_cols)
    joined = lookup_join(
        valid_predictions.distinct(),
        outcomes,
        ["event_id"],
        "prediction_id",
        like=valid_predictions,
    )
    return evaluate_predictions(joined.filter(F.col("actual").isNotNull()))


def monthly_performance(feedback: DataFrame, margin: float = DRIFT_MARGIN) -> DataFrame:
    """Compute monthly accuracy, log-loss with standard error, prior log-loss and a drift flag per model version."""
    count = F.col("prediction_count")
    loss = F.col("log_loss")
    version_window = Window.partitionBy("model_version").orderBy("month_start")
    prior_months = version_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        feedback.groupBy(
            "model_version",
            F.trunc(utc_date("predicted_at"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("prediction_count"),
            accuracy().alias("accuracy"),
            F.avg(loss).alias("log_loss"),
            (F.stddev_pop(loss) / F.sqrt(F.count("*"))).alias("standard_error"),
        )
        .withColumn(
            "earlier_log_loss",
            F.sum(count * loss).over(prior_months) / F.sum(count).over(prior_months),
        )
        .withColumn(
            "drifted",
            F.coalesce(loss - F.col("earlier_log_loss") > margin, F.lit(False)),
        )
    )


def compare_versions(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Compare model versions pairwise on shared events, using each version's latest prediction per event."""
    valid_predictions = filter_valid_predictions(predictions)
    latest = last_row_per_key(
        valid_predictions,
        ["event_id", "model_version"],
        ["predicted_at", "prediction_id"],
    )
    losses = stage(
        evaluate_predictions(latest.join(get_outcomes(events), "event_id")).select(
            "event_id", "model_version", "log_loss"
        )
    )
    left, right = (
        losses.toDF("event_id", f"version_{suffix}", f"loss_{suffix}")
        for suffix in "ab"
    )
    loss_a, loss_b = F.col("loss_a"), F.col("loss_b")
    return (
        left.join(right, "event_id")
        .filter(F.col("version_a") < F.col("version_b"))
        .groupBy("version_a", "version_b")
        .agg(
            F.count("*").alias("shared_events"),
            F.avg(loss_a).alias("log_loss_a"),
            F.avg(loss_b).alias("log_loss_b"),
            F.count_if(loss_a < loss_b).alias("a_better"),
            F.count_if(loss_b < loss_a).alias("b_better"),
        )
    )
