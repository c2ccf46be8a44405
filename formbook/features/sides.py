"""Reshape between one row per match and one row per team per match (a "side")."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from formbook.functions.results import league_points, side_outcome
from formbook.functions.text import team_key
from formbook.functions.times import utc_date, utc_midnight
from formbook.schemas import MATCHES_SCHEMA, SIDES

TEAM_KEY_COLUMNS = ("team_name",)
# Match columns required to derive side rows.
MATCH_RESULT_COLUMNS = (
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "result",
)
# Sort keys for event-time order and arrival order. The home side sorts first if a team plays itself.
PLAYED_ORDER = ("match_date", "seq", "is_away")
ARRIVAL_ORDER = ("seq", "is_away")


def with_team_keys(matches: DataFrame) -> DataFrame:
    """Replace both team names with their normalized keys."""
    return matches.withColumns(
        {f"{side}_team": team_key(f"{side}_team") for side in SIDES}
    )


def to_match_rows(events: DataFrame) -> DataFrame:
    """Convert events to the schema of the offline match table, which stores labels and odds for training."""
    matches = with_team_keys(events).withColumn(
        "event_timestamp", utc_midnight("match_date")
    )
    return matches.select(*MATCHES_SCHEMA.names).to(MATCHES_SCHEMA)


def with_match_date(matches: DataFrame) -> DataFrame:
    """Derive ``match_date``, if absent, from a timestamp or epoch milliseconds so matches can be used as events."""
    if "match_date" in matches.columns:
        return matches
    timestamp = F.col("event_timestamp")
    if matches.schema["event_timestamp"].dataType == LongType():
        timestamp = F.timestamp_millis(timestamp)
    return matches.withColumn("match_date", utc_date(timestamp))


def explode_raw_sides(events: DataFrame) -> DataFrame:
    """Explode each match into one row per team, keeping the match columns and raw team names."""
    is_home = F.col("is_home")

    def get_team_and_opponent_cols(suffix: str) -> tuple[Column, Column]:
        home = F.col(f"home_{suffix}")
        away = F.col(f"away_{suffix}")
        return F.when(is_home, home).otherwise(away), F.when(is_home, away).otherwise(
            home
        )

    team, opponent = get_team_and_opponent_cols("team")
    goals_for, goals_against = get_team_and_opponent_cols("goals")
    side_cols = {
        "is_away": ~is_home,
        "team_name": team,
        "opponent": opponent,
        "goals_for": goals_for,
        "goals_against": goals_against,
        "outcome": side_outcome(F.col("result"), is_home),
        "event_timestamp": utc_midnight("match_date"),
    }
    sides = events.withColumn("is_home", F.explode(F.lit([True, False]))).withColumns(
        side_cols
    )
    return sides.withColumn("points", league_points(F.col("outcome")))


def explode_team_sides(events: DataFrame) -> DataFrame:
    """Apply :func:`explode_raw_sides` with normalized team keys, so spelling variants are grouped together."""
    return explode_raw_sides(with_team_keys(events))


def pivot_sides(
    sides: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per ``seq``, prefixing each side's columns with ``home_`` or ``away_``.

    ``keep`` lists match-level columns, which must have the same value on both sides.
    """
    aggregates = [
        F.max(F.when(F.col("is_home") == (side == "home"), F.col(name))).alias(
            f"{side}_{name}"
        )
        for side in SIDES
        for name in columns
    ]
    # A match's sides are rarely in the same partition, so partial aggregation before the shuffle would not help.
    return (
        sides.select("seq", *keep, "is_home", *columns)
        .repartition("seq")
        .groupBy("seq", *keep)
        .agg(*aggregates)
    )
