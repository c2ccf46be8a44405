"""Feature store reports: history queries and checks for staleness, online/offline skew and data leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.sides import TEAM_KEY_COLUMNS
from formbook.features.totals import get_latest_team_rows
from formbook.functions.times import utc_date
from formbook.operators.ranges import KeyRanges
from formbook.operators.ranking import top_n_rows
from formbook.operators.windows import (
    with_row_number,
    running_min,
    with_windows_over_ranges,
)
from formbook.schemas import COUNTERS, TEAM_STATS_SCHEMA
from formbook.sources.tables import stage


def build_leaderboard(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top teams by their latest totals: most wins, then most goals for, then fewest against."""
    order_by = [
        F.desc("wins"),
        F.desc("goals_for"),
        F.asc_nulls_last("goals_against"),
        "team_name",
    ]
    return top_n_rows(get_latest_team_rows(history), order_by, limit, "place")


def get_earliest_rows(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest ``limit`` rows of the feature history as a preview."""
    return top_n_rows(
        history.select(*TEAM_STATS_SCHEMA.names),
        ["event_timestamp", *TEAM_KEY_COLUMNS, *COUNTERS],
        limit,
        "row_no",
    )


def get_team_history(history: DataFrame, team: str) -> DataFrame:
    """Return all updates for a team, numbered chronologically, with the last ten flagged."""
    order_by = ["event_timestamp", *COUNTERS]
    team_rows = history.filter(F.col("team_name") == team).select(*order_by)
    # Break ties between duplicate rows with a generated id. Staging keeps it stable across later reads.
    updates = stage(team_rows.withColumn("_copy", F.monotonically_increasing_id()))
    row_count = updates.count()
    ranked = with_row_number(
        updates,
        KeyRanges.sample(updates, [], [*order_by, "_copy"], row_count),
        "row_no",
    )
    return ranked.select(
        "row_no", *order_by, (F.col("row_no") > row_count - 10).alias("in_last_ten")
    )


def compute_freshness(online: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each online row's pending update count and its age as of the latest timestamp in either store."""
    event_ts = F.col("event_timestamp")
    online_ts = F.col("online_timestamp")
    online_timestamps = online.select(
        *TEAM_KEY_COLUMNS, event_ts.alias("online_timestamp")
    )
    update_counts = (
        history.select(*TEAM_STATS_SCHEMA.names)
        .distinct()
        .groupBy(*TEAM_KEY_COLUMNS, event_ts)
        .count()
    )
    team_freshness = stage(
        update_counts.join(online_timestamps, list(TEAM_KEY_COLUMNS), "left")
        .unionByName(online_timestamps, allowMissingColumns=True)
        .groupBy(*TEAM_KEY_COLUMNS, online_ts)
        .agg(
            F.max(event_ts).alias("history_timestamp"),
            F.sum(F.when(event_ts > online_ts, F.col("count")).otherwise(0)).alias(
                "pending_updates"
            ),
        )
    )
    as_of_date = team_freshness.agg(
        F.max(F.greatest(online_ts, "history_timestamp")).alias("now")
    ).select(utc_date("now"))
    age_days = F.datediff(as_of_date.scalar(), utc_date(online_ts))
    return team_freshness.filter(online_ts.isNotNull()).select(
        *TEAM_KEY_COLUMNS,
        online_ts,
        "history_timestamp",
        age_days.alias("age_days"),
        "pending_updates",
    )


def online_offline_skew(online: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each team's online row with its latest offline row to detect training-serving skew."""
    feature_struct = F.struct("event_timestamp", *COUNTERS)
    online_row = F.col("online")
    offline_row = F.col("offline")
    mismatch_count = sum(
        (~online_row[name].eqNullSafe(offline_row[name])).cast("int")
        for name in COUNTERS
    )
    status = (
        F.when(online_row.isNull(), "offline_only")
        .when(offline_row.isNull(), "online_only")
        .when(
            online_row["event_timestamp"] < offline_row["event_timestamp"],
            "online_behind",
        )
        .when(
            online_row["event_timestamp"] > offline_row["event_timestamp"],
            "online_ahead",
        )
        .when(mismatch_count > 0, "conflict")
        .otherwise("equal")
    )
    return (
        online.select(*TEAM_KEY_COLUMNS, feature_struct.alias("online"))
        .join(
            get_latest_team_rows(history).select(
                *TEAM_KEY_COLUMNS, feature_struct.alias("offline")
            ),
            list(TEAM_KEY_COLUMNS),
            "full",
        )
        .select(
            *TEAM_KEY_COLUMNS,
            status.alias("status"),
            F.when(
                online_row.isNotNull() & offline_row.isNotNull(), mismatch_count
            ).alias("differing_counters"),
            (offline_row["matches_played"] - online_row["matches_played"]).alias(
                "played_gap"
            ),
        )
    )


def find_leaking_rows(history: DataFrame) -> DataFrame:
    """Find rows that leak future data: their ``matches_played`` exceeds that of a later row for the same team.

    The history is scanned in reverse chronological order. Timestamp ties are sorted by descending
    count, so a smaller running minimum can only come from a strictly later row.
    """
    played = F.col("matches_played")
    min_later_played = F.col("least_later_played")
    desc_sort_keys = {
        "_earlier": -F.unix_micros("event_timestamp"),
        "_fewer": -played.cast("long"),
    }
    match_counts = (
        history.filter(played.isNotNull())
        .select(*TEAM_KEY_COLUMNS, "event_timestamp", played)
        .withColumns(desc_sort_keys)
    )
    ranges = KeyRanges.sample(match_counts, TEAM_KEY_COLUMNS, list(desc_sort_keys))
    condensed = ranges.condense(match_counts, lambda df: df.distinct())
    return (
        with_windows_over_ranges(
            condensed, ranges, {"least_later_played": running_min(played)}
        )
        .filter(min_later_played < played)
        .select(
            *TEAM_KEY_COLUMNS,
            "event_timestamp",
            played,
            min_later_played,
            (played - min_later_played).alias("excess"),
        )
        .distinct()
    )
