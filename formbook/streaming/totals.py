"""Streaming jobs that incrementally update team totals as matches arrive.

Each team's state is its row in the online table. A micro-batch builds on the stored rows for its teams
using the same operators as the batch jobs, so even a single team's matches are distributed across tasks.
The upsert runs last and commits the batch.
"""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from formbook.features.sides import (
    ARRIVAL_ORDER,
    MATCH_RESULT_COLUMNS,
    TEAM_KEY_COLUMNS,
    explode_team_sides,
)
from formbook.features.totals import (
    add_stored_totals,
    counter_sums,
    merge_totals,
    add_running_totals,
)
from formbook.features.views import TEAM_TOTALS
from formbook.operators.joins import lookup_join
from formbook.operators.latest import last_row_per_key
from formbook.operators.windows import running_max, with_windows
from formbook.schemas import (
    COUNTERS,
    MATCH_EVENTS_SCHEMA,
    TEAM_STATS_SCHEMA,
    build_schema,
)
from formbook.session import run_in_parallel
from formbook.sources.keyed_table import get_online_table
from formbook.sources.message_log import stream_log
from formbook.sources.messages import dead_letters, decode_messages, get_valid_events
from formbook.sources.tables import read_stream
from formbook.streaming.batches import (
    LIVE_TRIGGER_INTERVAL,
    append_batch,
    start_foreach_batch,
)
from formbook.streaming.dedup import deduplicate_batch, with_seen_counts

ON_TIME_TOTALS_SCHEMA = build_schema(
    team_name=StringType(),
    **dict.fromkeys(COUNTERS, IntegerType()),
    late_sides=LongType(),
    newest_date=DateType(),
)


def live_totals(
    spark: SparkSession,
    log: str,
    history: str,
    online: str,
    rejects: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Aggregate message log events in arrival order and write the updates to the offline and online stores.

    Late events are never dropped. They produce higher counters under their original, older timestamp, so
    train on the backfilled history instead of this one to avoid data leakage.
    """
    online_table = get_online_table(spark, online)

    def append_history(events: DataFrame, batch_label: str) -> DataFrame:
        sides_df = explode_team_sides(events)
        updates_df = add_stored_totals(
            add_running_totals(sides_df, order=ARRIVAL_ORDER),
            online_table.rows_for(sides_df),
            sides_df,
        )
        return append_batch(
            updates_df.select(*TEAM_STATS_SCHEMA.names), history, batch_label
        )

    def process_batch(decoded_df: DataFrame, batch_label: str) -> None:
        updates_df, _ = run_in_parallel(
            spark,
            partial(append_history, get_valid_events(decoded_df), batch_label),
            partial(append_batch, dead_letters(decoded_df), rejects, batch_label),
        )
        online_table.upsert(
            last_row_per_key(updates_df, TEAM_KEY_COLUMNS, ["matches_played"]),
            batch_label,
        )

    return start_foreach_batch(
        decode_messages(stream_log(spark, log)),
        process_batch,
        checkpoint,
        every,
        online_table,
    )


def deduplicated_totals(
    spark: SparkSession,
    events: str,
    online: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain totals deduplicated by event ID, no matter how often or how late an event is redelivered."""
    online_table = get_online_table(spark, online)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        sides_df = explode_team_sides(deduplicate_batch(batch_df, "event_id", ["seq"]))
        deltas_df = sides_df.groupBy(*TEAM_KEY_COLUMNS).agg(
            *counter_sums(), F.max("event_timestamp").alias("event_timestamp")
        )
        online_table.upsert(
            merge_totals(
                deltas_df.unionByName(
                    online_table.rows_for(explode_team_sides(batch_df))
                )
            ),
            batch_label,
        )

    stream_df = read_stream(spark, events, MATCH_EVENTS_SCHEMA).select(
        "event_id", "seq", *MATCH_RESULT_COLUMNS
    )
    counted_df = with_seen_counts(stream_df, "event_id")
    return start_foreach_batch(
        counted_df, process_batch, checkpoint, every, online_table, state_partitions
    )


def timely_totals(
    spark: SparkSession,
    events: str,
    online: str,
    late: str,
    checkpoint: str,
    grace_days: int = 30,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain totals that exclude sides dated more than ``grace_days`` before their team's latest match.

    Excluded sides are written to the ``late`` table. Unlike a watermark, the threshold is per team and
    independent of micro-batch boundaries.
    """
    online_table = get_online_table(spark, online, ON_TIME_TOTALS_SCHEMA)
    is_late = F.datediff("newest_date", "match_date") > grace_days

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        sides_df = explode_team_sides(batch_df)
        stored_df = online_table.rows_for(sides_df)
        late_df = append_batch(
            _with_max_seen_date(sides_df, stored_df).filter(is_late), late, batch_label
        )
        online_table.upsert(
            _update_totals_excluding(sides_df, late_df, stored_df), batch_label
        )

    stream_df = read_stream(spark, events, MATCH_EVENTS_SCHEMA).select(
        "event_id", "seq", *MATCH_RESULT_COLUMNS
    )
    return start_foreach_batch(
        stream_df, process_batch, checkpoint, every, online_table
    )


def receive_pushes(
    spark: SparkSession,
    pushes: str,
    history: str,
    online: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Ingest pushed feature updates into the offline and online stores.

    The online store keeps the row with the highest ``matches_played``, so duplicate and late pushes are
    safe. A file that does not match the feature schema fails its batch before either store is written.
    """
    online_table = get_online_table(spark, online)

    def validate_file_schema(path: str) -> None:
        TEAM_TOTALS.check(spark.read.parquet(unquote(path)).schema)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # The stream reads missing columns as nulls, so validate each source file's schema directly.
        run_in_parallel(
            spark,
            *(
                partial(validate_file_schema, path)
                for path in batch_df.agg(F.collect_set("file_path")).first()[0]
            ),
        )
        updates_df = append_batch(
            TEAM_TOTALS.scan(batch_df).select(*TEAM_STATS_SCHEMA.names),
            history,
            batch_label,
        )
        candidates_df = updates_df.unionByName(online_table.rows_for(updates_df))
        online_table.upsert(
            last_row_per_key(
                candidates_df, TEAM_KEY_COLUMNS, ["matches_played", "event_timestamp"]
            ),
            batch_label,
        )

    stream_df = read_stream(spark, pushes, TEAM_STATS_SCHEMA).select(
        "*", "_metadata.file_path"
    )
    return start_foreach_batch(
        stream_df, process_batch, checkpoint, every, online_table
    )


def _with_max_seen_date(sides_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add ``newest_date``, the latest match date seen for the team as of each side's arrival."""
    windowed_df = with_windows(
        sides_df,
        TEAM_KEY_COLUMNS,
        ARRIVAL_ORDER,
        {"_in_batch": running_max(F.col("match_date"))},
    )
    return lookup_join(
        windowed_df,
        stored_df.select(*TEAM_KEY_COLUMNS, "newest_date"),
        TEAM_KEY_COLUMNS,
        "seq",
        like=sides_df,
    ).select(
        *TEAM_KEY_COLUMNS,
        *ARRIVAL_ORDER,
        "event_id",
        "match_date",
        "outcome",
        "goals_for",
        "goals_against",
        F.greatest("newest_date", "_in_batch").alias("newest_date"),
    )


def _update_totals_excluding(
    sides_df: DataFrame, late_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Add all sides to the stored totals and subtract the late ones, which avoids a second sort."""
    sign = F.col("_sign")
    signed_df = sides_df.withColumn("_sign", F.lit(1)).unionByName(
        late_df.withColumn("_sign", F.lit(-1)), allowMissingColumns=True
    )
    deltas_df = signed_df.groupBy(*TEAM_KEY_COLUMNS).agg(
        *counter_sums(sign),
        F.count_if(sign < 0).alias("late_sides"),
        F.max("match_date").alias("newest_date"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*COUNTERS, "late_sides")]
    return (
        deltas_df.unionByName(stored_df)
        .groupBy(*TEAM_KEY_COLUMNS)
        .agg(*sum_exprs, F.max("newest_date").alias("newest_date"))
    )
