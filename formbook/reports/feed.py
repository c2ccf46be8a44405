"""Match feed reports: duplicates, late arrivals, results, league standings, odds and coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.sides import (
    MATCH_RESULT_COLUMNS,
    explode_team_sides,
    with_team_keys,
)
from formbook.features.totals import counter_sums
from formbook.functions.numbers import is_finite, nan_to_null
from formbook.functions.records import make_struct
from formbook.functions.results import is_decided
from formbook.operators.latest import first_row_per_key
from formbook.operators.ranges import KeyRanges
from formbook.operators.reshape import aggregate_to_rows
from formbook.operators.sketches import approximate_distinct, approximate_quantiles
from formbook.operators.windows import with_row_number, running_max, with_windows
from formbook.schemas import ALL_ODDS, COUNTERS
from formbook.sources.tables import stage

ODDS_QUANTILE_LEVELS = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first row per event id, adding its row count (``deliveries``) and maximum seq (``last_seq``)."""
    return first_row_per_key(
        events, ["event_id"], ["seq"], deliveries=F.count("*"), last_seq=F.max("seq")
    )


def find_late_events(events: DataFrame) -> DataFrame:
    """Return events that arrived after an event with a later match date, with their lateness in days."""
    arrivals = events.select("seq", "event_id", "match_date")
    with_max_date = with_windows(
        arrivals, [], ["seq"], {"newest_date": running_max(F.col("match_date"))}
    )
    return with_max_date.withColumn(
        "days_late", F.datediff("newest_date", "match_date")
    ).filter("days_late > 0")


def season_goal_means(events: DataFrame) -> DataFrame:
    """Compute mean home and away goals per season over decided matches."""
    means = [
        F.avg(col_name).alias(f"mean_{col_name}")
        for col_name in ("home_goals", "away_goals")
    ]
    return (
        events.filter(is_decided())
        .groupBy("season")
        .agg(F.count("*").alias("match_count"), *means)
    )


def pivot_results_by_year(events: DataFrame) -> DataFrame:
    """Count events per calendar year, with one column per result type."""
    result = F.col("result")
    conditions = {
        "home_wins": result == "H",
        "draws": result == "D",
        "away_wins": result == "A",
        "unplayed": result.isNull(),
        "other_results": ~is_decided(),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return events.groupBy(F.year("match_date").alias("match_year")).agg(*counts)


def season_standings(events: DataFrame) -> DataFrame:
    """Compute league standings per competition and season, deduplicating matches by event id."""
    group_cols = ["country", "league", "season"]
    matches = first_row_per_key(
        events.select("event_id", "seq", *group_cols, *MATCH_RESULT_COLUMNS),
        ["event_id"],
        ["seq"],
    )
    totals = stage(
        explode_team_sides(matches.filter(is_decided()))
        .groupBy(*group_cols, "team_name")
        .agg(*counter_sums(), F.sum("points").cast("int").alias("points"))
    )
    desc_sort_keys = {
        f"_fewer_{name}": -F.col(name) for name in ("points", "wins", "goals_for")
    }
    with_sort_keys = totals.withColumns(desc_sort_keys)
    ranges = KeyRanges.sample(
        with_sort_keys, group_cols, [*desc_sort_keys, "goals_against", "team_name"]
    )
    ranked = with_row_number(with_sort_keys, ranges, "place")
    return ranked.select(
        *group_cols, "team_name", *COUNTERS, "points", F.col("place").cast("int")
    )


def count_missing_odds(events: DataFrame) -> DataFrame:
    """Count missing (null or NaN) and present values per odds column over decided matches."""
    counts = []
    for col_name in ALL_ODDS:
        present_count = F.count(nan_to_null(col_name))
        counts.append(
            make_struct(
                column_name=col_name,
                missing_count=F.count("*") - present_count,
                present_count=present_count,
            )
        )
    return aggregate_to_rows(events.filter(is_decided()), counts)


def estimate_odds_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each odds column's finite, positive values, per year and overall."""
    valid_odds = [
        F.when((F.col(name) > 0) & is_finite(name), F.col(name)).alias(name)
        for name in ALL_ODDS
    ]
    return approximate_quantiles(
        events.select(_year_label(), *valid_odds),
        ALL_ODDS,
        "year_label",
        ODDS_QUANTILE_LEVELS,
    )


def estimate_coverage(events: DataFrame) -> DataFrame:
    """Compute approximate distinct counts of events, teams and pairings, per year and overall."""
    teams = [F.col("home_team"), F.col("away_team")]
    distinct_exprs = {
        "distinct_events": [F.col("event_id")],
        "distinct_teams": teams,
        "distinct_pairings": [F.struct(F.least(*teams), F.greatest(*teams))],
    }
    return approximate_distinct(
        with_team_keys(events).select("*", _year_label()), "year_label", distinct_exprs
    )


def _year_label() -> Column:
    return F.lpad(F.year("match_date").cast("string"), 4, "0").alias("year_label")
