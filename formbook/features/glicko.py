"""Glicko ratings across all competitions, with calendar years as rating periods.

The formulas follow Glickman, "Parameter estimation in large dynamic paired comparison experiments"
(1999). Matches within a period are independent, so each year needs only two joins and an aggregation.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from formbook.features.elo import START_RATING, get_rated_matches
from formbook.features.sides import explode_raw_sides
from formbook.operators.joins import lookup_join
from formbook.operators.latest import last_row_per_key
from formbook.schemas import build_schema
from formbook.sources.tables import create_empty_df, stage

INITIAL_DEVIATION = 350.0

_Q = math.log(10) / 400
_RATINGS_SCHEMA = build_schema(
    team_name=StringType(),
    rating_year=IntegerType(),
    match_count=LongType(),
    rating=DoubleType(),
    deviation=DoubleType(),
)


def compute_glicko_ratings(
    events: DataFrame, deviation_growth: float = 50.0
) -> DataFrame:
    """Compute each team's rating and deviation at the end of every year in which it played.

    ``deviation_growth`` (Glicko's ``c``) controls how quickly the deviation increases between rating periods.
    """
    team_score = F.when(F.col("is_home"), F.col("score")).otherwise(1 - F.col("score"))
    pairings = stage(
        explode_raw_sides(get_rated_matches(events))
        .groupBy("team_name", "opponent", F.year("match_date").alias("year"))
        .agg(F.count("*").alias("meetings"), F.sum(team_score).alias("score")),
        ["year"],
    )
    update_ratings = _make_yearly_update(deviation_growth)
    latest_ratings = create_empty_df(events.sparkSession, _RATINGS_SCHEMA)
    yearly_ratings = [latest_ratings]
    for (year,) in sorted(pairings.select("year").distinct().collect()):
        updates = update_ratings(pairings.filter(F.col("year") == year), latest_ratings)
        latest_ratings = stage(
            last_row_per_key(
                updates.union(latest_ratings), ["team_name"], ["rating_year"]
            )
        )
        yearly_ratings.append(latest_ratings.filter(F.col("rating_year") == year))
    return reduce(DataFrame.union, yearly_ratings)


def _make_yearly_update(
    deviation_growth: float,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function that computes a year's ratings from its pairings and all teams' latest ratings."""

    def compute_prior(state: Column) -> tuple[Column, Column]:
        inflated_variance = state["deviation"] ** 2 + deviation_growth**2 * (
            F.col("year") - state["rating_year"]
        )
        return F.coalesce(state["rating"], F.lit(START_RATING)), F.least(
            inflated_variance, F.lit(INITIAL_DEVIATION**2)
        )

    (rating, variance), (opp_rating, opp_variance) = compute_prior(
        F.col("own")
    ), compute_prior(F.col("other"))
    weight = _glicko_g(opp_variance)
    match_count = F.col("meetings")
    expected = 1 / (1 + F.exp(-_Q * weight * (rating - opp_rating)))
    information = _Q**2 * F.sum(match_count * weight**2 * expected * (1 - expected))
    weighted_residual = _Q * F.sum(weight * (F.col("score") - match_count * expected))
    new_variance = 1 / (1 / F.max(variance) + information)
    aggregates = [
        F.max("year").alias("rating_year"),
        F.sum(match_count).alias("match_count"),
        (F.max(rating) + new_variance * weighted_residual).alias("rating"),
        F.sqrt(new_variance).alias("deviation"),
    ]
    rating_state = F.struct("rating_year", "rating", "deviation")

    def update_ratings(pairings: DataFrame, latest_ratings: DataFrame) -> DataFrame:
        rating_lookup = latest_ratings.select("team_name", rating_state)
        # Broadcasting would collect all teams' ratings twice for every year.
        join = partial(lookup_join, like=pairings, broadcast=False)
        joined = join(
            pairings, rating_lookup.toDF("opponent", "other"), ["opponent"], "team_name"
        )
        joined = join(
            joined, rating_lookup.toDF("team_name", "own"), ["team_name"], "opponent"
        )
        return joined.groupBy("team_name").agg(*aggregates)

    return update_ratings


def _glicko_g(variance: Column) -> Column:
    """Compute Glicko's ``g`` factor, which downweights results against opponents with uncertain ratings."""
    return 1 / F.sqrt(1 + 3 * _Q**2 * variance / math.pi**2)
