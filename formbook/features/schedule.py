"""Features computed over calendar-day windows.

Sides are pre-aggregated to one row per team and day, so window size is bounded by the number of days
regardless of how many matches a team plays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.features.sides import TEAM_KEY_COLUMNS, pivot_sides, explode_team_sides
from formbook.features.totals import counter_sums
from formbook.operators.joins import lookup_join
from formbook.schemas import COUNTERS

_TEAM_DAY_KEY = [*TEAM_KEY_COLUMNS, "match_date"]


def compute_trailing_days_form(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return each side with its team's counters summed over the ``lookback_days`` before match day."""
    sides = explode_team_sides(events)
    window = (
        Window.partitionBy(*TEAM_KEY_COLUMNS)
        .orderBy(F.unix_date("match_date"))
        .rangeBetween(-lookback_days, -1)
    )
    totals = [
        F.coalesce(F.sum(name).over(window), F.lit(0)).cast("int").alias(name)
        for name in COUNTERS
    ]
    daily_form = (
        sides.groupBy(*_TEAM_DAY_KEY)
        .agg(*counter_sums())
        .select(*_TEAM_DAY_KEY, *totals)
    )
    form = lookup_join(
        sides.select("seq", "is_home", *_TEAM_DAY_KEY), daily_form, _TEAM_DAY_KEY, "seq"
    )
    return form.select("seq", "is_home", *TEAM_KEY_COLUMNS, *COUNTERS)


def rest_days(events: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Return each match with both teams' days since their previous match day and count of recent match days."""
    sides = explode_team_sides(events).select("seq", "is_home", *_TEAM_DAY_KEY)
    window = Window.partitionBy(*TEAM_KEY_COLUMNS).orderBy(F.unix_date("match_date"))
    daily_features = (
        sides.select(*_TEAM_DAY_KEY)
        .distinct()
        .select(
            *_TEAM_DAY_KEY,
            F.datediff("match_date", F.lag("match_date").over(window)).alias(
                "rest_days"
            ),
            F.count("*")
            .over(window.rangeBetween(-lookback_days, -1))
            .cast("int")
            .alias("recent_days"),
        )
    )
    matches = pivot_sides(
        lookup_join(sides, daily_features, _TEAM_DAY_KEY, "seq"),
        ["rest_days", "recent_days"],
    )
    return matches.select(
        "seq",
        "home_rest_days",
        "away_rest_days",
        "home_recent_days",
        "away_recent_days",
    )
