"""Column expressions for home/draw/away probabilities: odds conversion, predicted result and log loss."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numbers import is_finite
from formbook.schemas import PROBABILITY_COLUMNS

# Probabilities are clipped to this lower bound to keep log loss finite for confident wrong predictions.
MIN_PROBABILITY = 1e-15


def implied_probabilities(odds_cols: Sequence[str]) -> list[Column]:
    """Convert decimal odds to probabilities, normalised to remove the bookmaker's margin.

    All probabilities are null unless all odds are finite and positive.
    """
    is_valid = reduce(
        operator.and_, ((F.col(name) > 0) & is_finite(name) for name in odds_cols)
    )
    reciprocals = [F.try_divide(F.lit(1.0), name) for name in odds_cols]
    total = reduce(operator.add, reciprocals)
    return [
        F.when(is_valid, F.try_divide(reciprocal, total)) for reciprocal in reciprocals
    ]


def most_probable_result(
    probability_cols: Sequence[str] = PROBABILITY_COLUMNS,
) -> Column:
    """Return the result with the highest probability, breaking ties in the order H, D, A."""
    home, draw, away = map(F.col, probability_cols)
    max_prob = F.greatest(home, draw, away)
    return (
        F.when(home == max_prob, "H")
        .when(draw == max_prob, "D")
        .when(away == max_prob, "A")
    )


def log_loss(probability: Column) -> Column:
    """Compute log loss from the probability assigned to the actual outcome. Nulls propagate."""
    return F.when(
        probability.isNotNull(),
        0.0 - F.log(F.greatest(probability, F.lit(MIN_PROBABILITY))),
    )
