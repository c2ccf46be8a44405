"""Training datasets with point-in-time correct features to prevent data leakage."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.form import (
    FORM_MATCHES,
    MEASURES,
    ROLLING_MEANS,
    compute_fixture_form,
    compute_rolling_form,
    add_totals_and_form,
)
from formbook.features.lookup import get_historical_features
from formbook.features.sides import (
    PLAYED_ORDER,
    TEAM_KEY_COLUMNS,
    pivot_sides,
    explode_team_sides,
)
from formbook.features.totals import (
    get_active_teams,
    cast_to_integers,
    counter_increments,
    running_counters,
)
from formbook.features.views import TEAM_FEATURES, TEAM_TOTALS, FeatureView
from formbook.functions.numbers import nan_to_null
from formbook.functions.probabilities import implied_probabilities
from formbook.functions.results import is_decided
from formbook.operators.windows import SlidingAggregate, with_windows
from formbook.schemas import (
    AVG_ODDS,
    COUNTERS,
    MAX_ODDS,
    PINNACLE_ODDS,
    prefix_home_away,
)
from formbook.sources.tables import stage

# History rows store post-match totals at the match's own timestamp. Offsetting the lookup time
# prevents a match's result from leaking into its features.
LEAKAGE_OFFSET = timedelta(milliseconds=1)
HIGH_WIN_RATE = 0.4

ODDS_SOURCES = {"ps": PINNACLE_ODDS, "avg": AVG_ODDS, "max": MAX_ODDS}
IMPLIED_FEATURES = tuple(
    f"{source}_prob_{result}" for source in ODDS_SOURCES for result in "hda"
)
FORM_DIFFERENCES = tuple(f"form_{abbr}_diff" for abbr in MEASURES)
FORM_FEATURES = IMPLIED_FEATURES + prefix_home_away(ROLLING_MEANS) + FORM_DIFFERENCES


def implied_probability_features() -> list[Column]:
    """Return implied home, draw and away probability columns for each of the three odds sources."""
    columns = [
        column
        for odds in ODDS_SOURCES.values()
        for column in implied_probabilities(odds)
    ]
    return [
        column.alias(name)
        for name, column in zip(IMPLIED_FEATURES, columns, strict=True)
    ]


def build_pre_match_requests(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one feature lookup request per side, timestamped just before match day."""
    lookup_time = F.timestamp_micros(
        F.unix_micros("event_timestamp") - LEAKAGE_OFFSET // timedelta.resolution
    )
    return explode_team_sides(matches).select(
        "seq", *keep, "is_home", *TEAM_KEY_COLUMNS, lookup_time.alias("event_timestamp")
    )


def get_pre_match_features(
    matches: DataFrame,
    history: DataFrame,
    keep: Sequence[str],
    view: FeatureView = TEAM_TOTALS,
) -> DataFrame:
    """Return exactly one row per match: ``seq``, the ``keep`` columns and both teams' features before match day."""
    sides = get_historical_features(
        build_pre_match_requests(matches, keep), history, view, ["seq"]
    )
    return pivot_sides(sides, view.feature_names, keep)


def build_match_dataset(
    matches: DataFrame, history: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the match model's features with ``match_date`` and ``result``, keeping rows with missing values."""
    cleaned_matches = matches.withColumns(
        {name: nan_to_null(name) for name in PINNACLE_ODDS}
    )
    return get_pre_match_features(
        cleaned_matches, history, ["match_date", "result", *PINNACLE_ODDS, *keep]
    )


def build_no_odds_dataset(
    matches: DataFrame, events: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each match with both teams' totals and five-match form, computed from all events before match day."""
    history = stage(TEAM_FEATURES.scan(add_totals_and_form(explode_team_sides(events))))
    return get_pre_match_features(
        matches, history, ["match_date", "result", *keep], TEAM_FEATURES
    )


def build_form_dataset(events: DataFrame) -> DataFrame:
    """Build the form model's features with ``match_date`` and ``result``, dropping rows with missing features."""
    return _build_form_features(
        events, compute_rolling_form(events), ["result"]
    ).dropna(subset=list(FORM_FEATURES))


def build_undecided_form_features(
    events: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the form model's features for matches without an H, D or A result. Unknown features are null."""
    fixtures = events.filter(~is_decided().eqNullSafe(True))
    return _build_form_features(fixtures, compute_fixture_form(fixtures, events), keep)


def build_team_dataset(history: DataFrame) -> DataFrame:
    """Return each active team's latest counters, ``win_rate`` and ``label`` (1 for high performers)."""
    teams = get_active_teams(history).withColumn(
        "win_rate", F.try_divide("wins", "matches_played")
    )
    return teams.withColumn("label", _high_win_rate_label(F.col("win_rate")))


def build_future_performance_dataset(
    events: DataFrame, horizon: int = FORM_MATCHES
) -> DataFrame:
    """Return each side's running counters, labelled by the team's win rate over the next ``horizon`` matches.

    ``label_date`` is the date the label becomes available. Sides with too few subsequent matches are dropped.
    """
    aggregates = {
        **running_counters(),
        "future_wins": SlidingAggregate(
            F.sum(counter_increments()["wins"]), 1, horizon
        ),
        "label_date": SlidingAggregate(F.max("match_date"), horizon, horizon),
    }
    sides = with_windows(
        explode_team_sides(events.filter(is_decided())),
        TEAM_KEY_COLUMNS,
        PLAYED_ORDER,
        aggregates,
    )
    labelled = cast_to_integers(
        sides.filter(F.col("label_date").isNotNull()), [*COUNTERS, "future_wins"]
    )
    return labelled.withColumn(
        "label", _high_win_rate_label(F.col("future_wins") / horizon)
    )


def _build_form_features(
    matches: DataFrame, form: DataFrame, keep: Sequence[str]
) -> DataFrame:
    odds_features = matches.select(
        "seq", "match_date", *keep, *implied_probability_features()
    )
    differences = {
        diff_col: F.col(f"home_{mean_col}") - F.col(f"away_{mean_col}")
        for diff_col, mean_col in zip(FORM_DIFFERENCES, ROLLING_MEANS, strict=True)
    }
    joined = odds_features.join(pivot_sides(form, ROLLING_MEANS), "seq")
    return joined.withColumns(differences).select(
        "seq", "match_date", *FORM_FEATURES, *keep
    )


def _high_win_rate_label(win_rate: Column) -> Column:
    return F.when(win_rate >= HIGH_WIN_RATE, 1).otherwise(0)
