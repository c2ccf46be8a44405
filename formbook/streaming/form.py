"""Maintain running totals and last-five form in the online table, one row per team.

Each row also stores the team's last five sides, which seed the next batch's rolling window.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from formbook.features.form import FORM_MATCHES, form_sums
from formbook.features.sides import (
    ARRIVAL_ORDER,
    MATCH_RESULT_COLUMNS,
    PLAYED_ORDER,
    TEAM_KEY_COLUMNS,
    explode_team_sides,
)
from formbook.features.totals import (
    add_stored_totals,
    cast_to_integers,
    counter_increments,
)
from formbook.functions.times import utc_date
from formbook.operators.latest import last_row_per_key
from formbook.operators.windows import running_sum, with_windows
from formbook.schemas import MATCH_EVENTS_SCHEMA, TEAM_FORM_SCHEMA, build_schema
from formbook.sources.batch_folders import batch_label
from formbook.sources.keyed_table import KeyedTable, get_online_table
from formbook.sources.message_log import read_log, stream_log
from formbook.sources.messages import dead_letters, decode_messages, get_valid_events
from formbook.sources.tables import read_stream, stage
from formbook.streaming.batches import (
    LIVE_TRIGGER_INTERVAL,
    append_batch,
    cached,
    start_foreach_batch,
)

_SIDE_SCHEMA = build_schema(
    outcome=StringType(), goals_for=IntegerType(), goals_against=IntegerType()
)
CURRENT_FORM_SCHEMA = StructType(
    [
        *TEAM_FORM_SCHEMA,
        *build_schema(last_seq=LongType(), recent_sides=ArrayType(_SIDE_SCHEMA)),
    ]
)

# Sort position: -5 to -1 for stored sides, and 0 for all sides in the current batch.
_POSITION_COLUMN = "_place"


def live_form(
    spark: SparkSession,
    events: str,
    history: str,
    online: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Update each team's totals and last-five form in arrival order, and append one history row per side."""
    online_table = get_online_table(spark, online, CURRENT_FORM_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        _push_features(batch, ARRIVAL_ORDER, history, online_table, label)

    stream = read_stream(spark, events, MATCH_EVENTS_SCHEMA).select(
        "seq", *MATCH_RESULT_COLUMNS
    )
    return start_foreach_batch(stream, process_batch, checkpoint, every, online_table)


def roll_out_form(
    spark: SparkSession,
    log: str,
    handover: int,
    history: str,
    online: str,
    rejects: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Backfill totals and form from messages with ``seq`` below ``handover``, then stream the rest of the log.

    The backfill processes matches in chronological order, and the stream in arrival order.
    The backfill runs only once, into an empty online table; a restart resumes the stream directly.
    """
    online_table = get_online_table(spark, online, CURRENT_FORM_SCHEMA)

    def process_batch(order_by: Sequence[str], decoded: DataFrame, label: str) -> None:
        append_batch(dead_letters(decoded), rejects, label)
        _push_features(
            get_valid_events(decoded), order_by, history, online_table, label
        )

    if not online_table.version():
        backfill_messages = stage(
            decode_messages(read_log(spark, log).filter(F.col("seq") < handover))
        )
        process_batch(PLAYED_ORDER, backfill_messages, batch_label("backfill", 0))
    stream = decode_messages(stream_log(spark, log).filter(F.col("seq") >= handover))
    return start_foreach_batch(
        stream, partial(process_batch, ARRIVAL_ORDER), checkpoint, every, online_table
    )


def get_cutover_seq(messages: DataFrame, cutover_date: date) -> int:
    """Return the first ``seq`` sent on or after a UTC date, or the next unused ``seq`` if there is none."""
    post_cutover_seq = F.when(
        utc_date("sent_at") >= F.lit(cutover_date.isoformat()).cast("date"),
        F.col("seq"),
    )
    return messages.agg(
        F.coalesce(F.min(post_cutover_seq), F.max("seq") + 1, F.lit(0))
    ).first()[0]


def _push_features(
    events: DataFrame,
    order_by: Sequence[str],
    history: str,
    online_table: KeyedTable,
    label: str,
) -> None:
    """Append each side's features to the history table, then upsert the online table from the written rows."""
    sides = explode_team_sides(events).withColumns(
        {_POSITION_COLUMN: F.lit(0), "side": F.struct(*_SIDE_SCHEMA.names)}
    )
    with cached(online_table.rows_for(sides)) as online_rows:
        exploded_sides = F.posexplode(F.reverse("recent_sides")).alias("age", "side")
        previous_sides = online_rows.select(*TEAM_KEY_COLUMNS, exploded_sides).select(
            *TEAM_KEY_COLUMNS, (-1 - F.col("age")).alias(_POSITION_COLUMN), "side"
        )
        history_rows = append_batch(
            _compute_incremental_features(sides, order_by, previous_sides, online_rows),
            history,
            label,
        )
        combined_sides = history_rows.withColumn(
            _POSITION_COLUMN, F.lit(0)
        ).unionByName(previous_sides, allowMissingColumns=True)
        online_table.upsert(_get_latest_team_rows(combined_sides), label)


def _compute_incremental_features(
    sides: DataFrame,
    order_by: Sequence[str],
    previous_sides: DataFrame,
    online_rows: DataFrame,
) -> DataFrame:
    """Compute features for new sides. Previous sides seed the rolling windows but are not recounted in totals."""
    is_new = F.col(_POSITION_COLUMN) == 0
    combined_sides = sides.unionByName(
        previous_sides.select("*", "side.*"), allowMissingColumns=True
    )
    window_columns = {
        name: running_sum(F.when(is_new, increment))
        for name, increment in counter_increments().items()
    } | form_sums()
    features = cast_to_integers(
        with_windows(
            combined_sides,
            TEAM_KEY_COLUMNS,
            [_POSITION_COLUMN, *order_by],
            window_columns,
        ).filter(is_new),
        list(window_columns),
    )
    return add_stored_totals(features, online_rows, sides).select(
        *TEAM_FORM_SCHEMA.names, *ARRIVAL_ORDER, "side"
    )


def _get_latest_team_rows(sides: DataFrame) -> DataFrame:
    """Return each team's latest row with its last five sides. Spark applies the rank limit before the shuffle."""
    order_by = [_POSITION_COLUMN, "matches_played"]
    recency_rank = F.row_number().over(
        Window.partitionBy(*TEAM_KEY_COLUMNS).orderBy(*map(F.desc, order_by))
    )
    recent_rows = sides.withColumn("_age", recency_rank).filter(
        F.col("_age") <= FORM_MATCHES
    )
    recent_sides = F.sort_array(F.collect_list(F.struct(*order_by, "side")))["side"]
    return last_row_per_key(
        recent_rows, TEAM_KEY_COLUMNS, order_by, recent_sides=recent_sides
    ).withColumnRenamed("seq", "last_seq")
