"""Recent form features computed over rolling windows of matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.sides import (
    PLAYED_ORDER,
    TEAM_KEY_COLUMNS,
    pivot_sides,
    explode_team_sides,
)
from formbook.features.totals import (
    cast_to_integers,
    counter_increments,
    running_counters,
)
from formbook.functions.results import is_decided
from formbook.operators.asof import as_of_join
from formbook.operators.windows import SlidingAggregate, with_windows
from formbook.schemas import COUNTERS, FORM_COUNTERS
from formbook.sources.tables import stage

FORM_MATCHES = 5

# Maps each averaged measure's abbreviation to its source column.
MEASURES = {"pts": "points", "gf": "goals_for", "ga": "goals_against"}
ROLLING_MEANS = tuple(f"roll_{abbr}" for abbr in MEASURES)


def compute_rolling_form(
    events: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Return each side of a decided match with the team's mean points and goals over its preceding matches."""
    sides = explode_team_sides(events.filter(is_decided()))
    return with_windows(
        sides,
        TEAM_KEY_COLUMNS,
        PLAYED_ORDER,
        _lagged_rolling_means("roll", window_size),
    )


def compute_fixture_form(
    fixtures: DataFrame, events: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Compute the per-side means that :func:`compute_rolling_form` will return once each fixture is decided."""
    sort_key = F.struct("match_date", "seq").alias("moment")
    means = {
        f"roll_{abbr}": SlidingAggregate(F.avg(name), 1 - window_size, 0)
        for abbr, name in MEASURES.items()
    }
    history = with_windows(
        explode_team_sides(events.filter(is_decided())),
        TEAM_KEY_COLUMNS,
        PLAYED_ORDER,
        means,
    )
    return as_of_join(
        explode_team_sides(fixtures).select(
            "seq", "is_home", *TEAM_KEY_COLUMNS, sort_key
        ),
        stage(history.select(*TEAM_KEY_COLUMNS, sort_key, "is_away", *means)),
        keys=TEAM_KEY_COLUMNS,
        time="moment",
        values=["is_away", *means],
        request_id=["is_home"],
    )


def compute_venue_form(events: DataFrame, window_size: int = FORM_MATCHES) -> DataFrame:
    """Compute the home team's prior home form and the away team's prior away form for each decided match."""
    aggregates = {
        "form_matches": SlidingAggregate(F.count("*"), -window_size, -1),
        **_lagged_rolling_means("form", window_size),
    }
    sides = explode_team_sides(events.filter(is_decided()))
    form = with_windows(
        sides, [*TEAM_KEY_COLUMNS, "is_home"], ["match_date", "seq"], aggregates
    )
    return pivot_sides(cast_to_integers(form, ["form_matches"]), list(aggregates))


def form_sums(window_size: int = FORM_MATCHES) -> dict[str, SlidingAggregate]:
    """Return rolling sums of results and goals over ``window_size`` rows, ending at the current row."""
    increments = counter_increments()
    return {
        name: SlidingAggregate(
            F.sum(increments[name.removeprefix("form_")]), 1 - window_size, 0
        )
        for name in FORM_COUNTERS
    }


def add_totals_and_form(
    sides: DataFrame,
    order: Sequence[str] = PLAYED_ORDER,
    window_size: int = FORM_MATCHES,
) -> DataFrame:
    """Add each team's running counters and rolling form sums, both including the current row."""
    aggregates = {**running_counters(), **form_sums(window_size)}
    return cast_to_integers(
        with_windows(sides, TEAM_KEY_COLUMNS, order, aggregates),
        COUNTERS + FORM_COUNTERS,
    )


def compute_head_to_head(
    events: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Compute the recent head-to-head record before match day for each match between distinct teams.

    Each pair is aggregated from the perspective of the team whose key sorts first. The statistics are
    swapped in the output when that team is playing away.
    """
    pair_keys = ["team_name", "opponent"]
    sides = explode_team_sides(events).filter(F.col("team_name") < F.col("opponent"))
    aggregates = {
        "meetings": SlidingAggregate(F.count("*"), 1 - window_size, 0),
        **form_sums(window_size),
    }
    history = with_windows(
        sides.filter(is_decided()), pair_keys, ["match_date", "seq"], aggregates
    )
    joined = as_of_join(
        sides.select(
            "seq",
            "is_home",
            *pair_keys,
            F.date_sub("match_date", 1).alias("match_date"),
        ),
        history.withColumnRenamed("seq", "last_meeting"),
        keys=pair_keys,
        time="match_date",
        values=["last_meeting", *aggregates],
        request_id=["seq"],
    )

    def select_by_venue(col_if_home: str, col_if_away: str) -> Column:
        return F.when(F.col("is_home"), F.col(col_if_home)).otherwise(
            F.col(col_if_away)
        )

    head_to_head = joined.select(
        "seq",
        "meetings",
        select_by_venue("form_wins", "form_losses").alias("home_team_wins"),
        F.col("form_draws").alias("draws"),
        select_by_venue("form_losses", "form_wins").alias("away_team_wins"),
        select_by_venue("form_goals_for", "form_goals_against").alias(
            "home_team_goals"
        ),
        select_by_venue("form_goals_against", "form_goals_for").alias(
            "away_team_goals"
        ),
    )
    return cast_to_integers(head_to_head.fillna(0), head_to_head.columns[1:])


def _lagged_rolling_means(prefix: str, window_size: int) -> dict[str, SlidingAggregate]:
    return {
        f"{prefix}_{abbr}": SlidingAggregate(F.avg(name), -window_size, -1)
        for abbr, name in MEASURES.items()
    }
