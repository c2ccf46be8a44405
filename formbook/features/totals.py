"""Running totals, incremental updates and latest-value lookups for the six team counters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.sides import PLAYED_ORDER, TEAM_KEY_COLUMNS
from formbook.operators.joins import lookup_join
from formbook.operators.latest import last_non_null_values, last_row_per_key
from formbook.operators.windows import RunningAggregate, running_sum, with_windows
from formbook.schemas import COUNTERS, TEAM_STATS_SCHEMA


def counter_increments() -> dict[str, Column]:
    """Return the per-side increment for each counter. Undecided matches still count as played."""
    outcome = F.col("outcome")
    return {
        "matches_played": F.lit(1),
        "wins": outcome.eqNullSafe("W").cast("int"),
        "draws": outcome.eqNullSafe("D").cast("int"),
        "losses": outcome.eqNullSafe("L").cast("int"),
        "goals_for": F.coalesce("goals_for", F.lit(0)),
        "goals_against": F.coalesce("goals_against", F.lit(0)),
    }


def counter_sums(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions that sum each counter's increments, multiplied by ``weight``."""
    return [
        F.sum(increment * weight).cast("int").alias(name)
        for name, increment in counter_increments().items()
    ]


def running_counters() -> dict[str, RunningAggregate]:
    """Return a running-sum window aggregate for each counter."""
    return {
        name: running_sum(increment) for name, increment in counter_increments().items()
    }


def cast_to_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast sums and counts, which Spark widens to long, back to the declared int type."""
    return df.withColumns({name: F.col(name).cast("int") for name in columns})


def add_running_totals(
    sides: DataFrame,
    keys: Sequence[str] = TEAM_KEY_COLUMNS,
    order: Sequence[str] = PLAYED_ORDER,
) -> DataFrame:
    """Add each team's running counters up to and including the current row."""
    return cast_to_integers(
        with_windows(sides, keys, order, running_counters()), COUNTERS
    )


def add_stored_totals(
    df: DataFrame,
    stored_totals: DataFrame,
    sides: DataFrame,
    columns: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Add each team's stored counters to the running totals of ``sides``, treating null stored values as 0."""
    offsets = stored_totals.select(
        *TEAM_KEY_COLUMNS, F.struct(*columns).alias("_stored")
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("_stored")[name], F.lit(0))
        for name in columns
    }
    return (
        lookup_join(df, offsets, TEAM_KEY_COLUMNS, "matches_played", like=sides)
        .withColumns(totals)
        .drop("_stored")
    )


def merge_totals(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum each team's partial totals, ignoring nulls, and keep the latest timestamp."""
    sums = [F.sum(name).cast("int").alias(name) for name in COUNTERS]
    return partials.groupBy(*TEAM_KEY_COLUMNS).agg(
        *sums, F.max("event_timestamp").alias("event_timestamp"), *extra_aggs
    )


def compute_incremental_totals(sides: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Return updated totals for teams with sides newer than their stored row. ``added`` counts the new sides."""
    watermarks = stored_totals.select(
        *TEAM_KEY_COLUMNS, F.col("event_timestamp").alias("_until")
    )
    is_new = F.col("_until").isNull() | (F.col("event_timestamp") > F.col("_until"))
    daily_totals = sides.groupBy(*TEAM_KEY_COLUMNS, "event_timestamp").agg(
        *counter_sums()
    )
    deltas = merge_totals(
        daily_totals.join(watermarks, list(TEAM_KEY_COLUMNS), "left").filter(is_new)
    )
    added_count = F.max("added").cast("long").alias("added")
    partials = deltas.withColumn("added", F.col("matches_played")).unionByName(
        stored_totals, allowMissingColumns=True
    )
    return merge_totals(partials, added_count).filter(F.col("added").isNotNull())


def get_latest_team_rows(history: DataFrame) -> DataFrame:
    """Return the latest history row for each team, breaking same-day ties by the highest counters."""
    return last_row_per_key(
        history.select(*TEAM_STATS_SCHEMA.names), TEAM_KEY_COLUMNS, ["event_timestamp"]
    )


def get_active_teams(history: DataFrame) -> DataFrame:
    """Return the latest non-null value of each counter for teams with at least one match played."""
    latest_counters = last_non_null_values(
        history, TEAM_KEY_COLUMNS, ["event_timestamp"], COUNTERS
    )
    return latest_counters.filter(F.col("matches_played") > 0)
