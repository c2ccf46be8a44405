"""Betting backtest of served predictions against bookmaker odds."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.numbers import is_finite
from formbook.functions.probabilities import most_probable_result
from formbook.functions.results import select_by_result
from formbook.functions.times import utc_midnight
from formbook.operators.joins import lookup_join
from formbook.operators.latest import last_row_per_key
from formbook.reports.feedback import filter_valid_predictions, get_outcomes
from formbook.schemas import PINNACLE_ODDS, PROBABILITY_COLUMNS

_RETURN_COLUMNS = ("return_home", "return_draw", "return_away")


def select_value_bets(predictions_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Select a one-unit bet on the result with the highest expected return, if that return exceeds the stake.

    Only each model version's latest prediction before match day is used, so it bets at most once per match.
    """
    has_valid_odds = reduce(
        operator.and_,
        (is_finite(odds_col) & (F.col(odds_col) > 1) for odds_col in PINNACLE_ODDS),
    )
    outcomes_df = get_outcomes(events_df, ["match_date", *PINNACLE_ODDS]).filter(
        has_valid_odds
    )
    joined_df = lookup_join(
        filter_valid_predictions(predictions_df),
        outcomes_df,
        ["event_id"],
        "prediction_id",
    )
    pre_match_df = joined_df.filter(F.col("predicted_at") < utc_midnight("match_date"))
    expected_returns = {
        name: F.col(prob_col) * F.col(odds_col)
        for name, prob_col, odds_col in zip(
            _RETURN_COLUMNS, PROBABILITY_COLUMNS, PINNACLE_ODDS
        )
    }
    won = most_probable_result(_RETURN_COLUMNS) == F.col("actual")
    payout = F.when(
        won,
        select_by_result(
            F.col("actual"), [F.col(odds_col) for odds_col in PINNACLE_ODDS]
        ),
    ).otherwise(0.0)
    return (
        last_row_per_key(
            pre_match_df,
            ["model_version", "event_id"],
            ["predicted_at", "prediction_id"],
        )
        .withColumns(expected_returns)
        .filter(F.greatest(*_RETURN_COLUMNS) > 1)
        .select(
            "model_version",
            "event_id",
            "match_date",
            won.alias("won"),
            (payout - 1).alias("profit"),
        )
    )


def daily_profit(bets_df: DataFrame) -> DataFrame:
    """Compute bet counts, profit, cumulative profit and drawdown per model version and match day."""
    cumulative_window = Window.partitionBy("model_version").orderBy("match_date")
    running_profit = F.col("running_profit")
    return (
        bets_df.groupBy("model_version", "match_date")
        .agg(
            F.count("*").alias("bet_count"),
            F.count_if("won").alias("won_count"),
            F.sum("profit").alias("profit"),
        )
        .withColumn("running_profit", F.sum("profit").over(cumulative_window))
        .withColumn(
            "drawdown",
            F.greatest(F.max(running_profit).over(cumulative_window), F.lit(0.0))
            - running_profit,
        )
        .withColumns(
            {
                name: F.round(name, 4)
                for name in ("profit", "running_profit", "drawdown")
            }
        )
    )
