"""Column expressions that map match results to per-side outcomes, league points and class labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.schemas import RESULTS


def is_decided(result: str = "result") -> Column:
    """Return whether the result is exactly H, D or A, as opposed to null or a status code such as ``ABD``."""
    return F.col(result).isin(*RESULTS)


def select_by_result(result: Column, values: Sequence[Column | str | float]) -> Column:
    """Map H, D and A to the first, second and third value, and anything else to null."""
    home_win, draw, away_win = values
    return (
        F.when(result == "H", home_win)
        .when(result == "D", draw)
        .when(result == "A", away_win)
    )


def result_index(result: Column) -> Column:
    """Encode the result as a fixed class label: 0 for H, 1 for D, 2 for A."""
    return select_by_result(result, (0, 1, 2))


def side_outcome(result: Column, is_home: Column) -> Column:
    """Return W, D or L from the given side's perspective, or null for an undecided match."""
    return F.when(is_home, select_by_result(result, ("W", "D", "L"))).otherwise(
        select_by_result(result, ("L", "D", "W"))
    )


def league_points(outcome: Column) -> Column:
    """Return 3 points for a win, 1 for a draw and 0 for a loss."""
    return F.when(outcome == "W", 3).when(outcome == "D", 1).when(outcome == "L", 0)
