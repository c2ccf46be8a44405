"""Jobs that populate and maintain the offline and online feature stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.form import add_totals_and_form
from formbook.features.sides import (
    TEAM_KEY_COLUMNS,
    to_match_rows,
    explode_team_sides,
    with_match_date,
)
from formbook.features.totals import compute_incremental_totals, add_running_totals
from formbook.features.views import TEAM_FEATURES, TEAM_TOTALS
from formbook.operators.latest import last_row_per_key
from formbook.schemas import FORM_COUNTERS, TEAM_FORM_SCHEMA, TEAM_STATS_SCHEMA
from formbook.session import run_in_parallel
from formbook.sources.keyed_table import KeyedTable, get_online_table
from formbook.sources.message_log import read_log
from formbook.sources.messages import dead_letters, decode_messages, get_valid_events
from formbook.sources.pushes import build_push_payload
from formbook.sources.tables import (
    open_table,
    read_period,
    stage,
    write_by_year,
    write_table,
)
from formbook.sources.versions import write_version

# Default start date (inclusive) for materialization into the online store.
DEFAULT_START_DATE = date(2012, 1, 1)


def backfill(
    spark: SparkSession, log: str, history: str, matches: str, rejects: str
) -> None:
    """Rebuild the feature history and the match table from a single full scan of the message log."""
    decoded_messages = stage(decode_messages(read_log(spark, log)))
    events = get_valid_events(decoded_messages)
    run_in_parallel(
        spark,
        lambda: write_by_year(
            add_running_totals(explode_team_sides(events)).select(
                *TEAM_STATS_SCHEMA.names
            ),
            history,
        ),
        lambda: write_by_year(to_match_rows(events), matches),
        lambda: write_table(dead_letters(decoded_messages), rejects),
    )


def backfill_form(spark: SparkSession, matches: str, history: str) -> DataFrame:
    """Write a feature history containing both running totals and last-five form."""
    sides = add_totals_and_form(
        explode_team_sides(with_match_date(open_table(spark, matches)))
    )
    return write_by_year(
        sides.select("seq", "is_home", *TEAM_STATS_SCHEMA.names, *FORM_COUNTERS),
        history,
    )


def compact(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write a copy of the history deduplicated by team and timestamp. Lookup results are unchanged."""
    history_df = TEAM_TOTALS.scan(open_table(spark, history)).select(
        *TEAM_STATS_SCHEMA.names
    )
    return write_by_year(
        last_row_per_key(
            history_df,
            [*TEAM_KEY_COLUMNS, "event_timestamp"],
            [],
            source_rows=F.count("*"),
        ),
        output,
    )


def import_online(spark: SparkSession, export: str, online: str) -> None:
    """Overwrite the online table from a Parquet export with one row per team."""
    get_online_table(spark, online).replace(TEAM_TOTALS.scan(open_table(spark, export)))


def materialize(
    spark: SparkSession,
    history: str,
    online: str,
    start: date | None = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Upsert each team's latest history row in the date range into the online table.

    ``end`` is exclusive. Existing rows with a higher ``matches_played`` are not overwritten.
    """
    return _materialize_latest(
        TEAM_TOTALS.scan(read_period(spark, history, start, end)),
        get_online_table(spark, online),
    )


def materialize_form(
    spark: SparkSession,
    history: str,
    online: str,
    start: date | None = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Upsert each team's latest totals and last-five form as one online row, using the rules of ``materialize``."""
    history_df = TEAM_FEATURES.scan(read_period(spark, history, start, end))
    return _materialize_latest(
        history_df, get_online_table(spark, online, TEAM_FORM_SCHEMA)
    )


def update_totals(spark: SparkSession, matches: str, online: str) -> DataFrame:
    """Incrementally update each team's online totals with matches dated after its stored row.

    Returns the updated table with the number of new matches per team in ``added``.
    """
    table = get_online_table(spark, online)
    updates = stage(
        compute_incremental_totals(
            explode_team_sides(with_match_date(open_table(spark, matches))),
            table.read(),
        )
    )
    table.upsert(updates)
    return (
        table.read()
        .join(
            updates.select(*TEAM_KEY_COLUMNS, "added"), list(TEAM_KEY_COLUMNS), "left"
        )
        .fillna(0, ["added"])
    )


def export_pushes(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Export the history as JSON Lines push messages for replay into another feature store."""
    push_messages = TEAM_TOTALS.scan(open_table(spark, history)).withColumn(
        "payload", build_push_payload()
    )
    write_version(spark, output, push_messages.select("payload").write.text)
    return push_messages.select(*TEAM_KEY_COLUMNS, "event_timestamp", "payload")


def _materialize_latest(history: DataFrame, table: KeyedTable) -> DataFrame:
    # Wrap the counts in single-field structs so that null compares as the lowest value.
    stored_counts = table.read().select(
        *TEAM_KEY_COLUMNS, F.struct("matches_played").alias("_stored")
    )
    should_upsert = F.col("_stored").isNull() | (
        F.col("_stored") <= F.struct("matches_played")
    )
    table.upsert(
        last_row_per_key(history, TEAM_KEY_COLUMNS, ["event_timestamp"])
        .join(stored_counts, list(TEAM_KEY_COLUMNS), "left")
        .filter(should_upsert)
    )
    return table.read()
