"""Streaming jobs that serve fixture predictions and evaluate them as match results arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formbook.functions.results import is_decided
from formbook.functions.times import utc_date
from formbook.models.answers import answer_fixtures, explained_answers
from formbook.models.ensemble import MATCH_MODEL, load_model
from formbook.operators.joins import lookup_join
from formbook.reports.feedback import filter_valid_predictions, evaluate_predictions
from formbook.schemas import (
    FIXTURE_REQUESTS_SCHEMA,
    MATCH_EVENTS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    PROBABILITY_COLUMNS,
)
from formbook.sources.keyed_table import KeyedTable, read_online
from formbook.sources.tables import read_stream, stage
from formbook.streaming.batches import (
    LIVE_TRIGGER_INTERVAL,
    append_batch,
    start_foreach_batch,
)
from formbook.streaming.dedup import deduplicate_batch, with_seen_counts


def serve_fixtures(
    spark: SparkSession,
    requests: str,
    online: str,
    model: str,
    answers: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Serve each fixture request exactly once, using the online store as of processing time.

    Each micro-batch reads a consistent snapshot of the store, even during concurrent updates, and logs
    its version as ``store_version``.
    """
    return _start_serving_query(
        spark, answer_fixtures, requests, online, model, answers, checkpoint, every
    )


def serve_explained(
    spark: SparkSession,
    requests: str,
    online: str,
    model: str,
    store: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Serve each fixture request exactly once and log its features and attributions to a prediction store.

    A response and its attributions share a row, so they are written atomically. Reason tags can be
    derived from the store at any time.
    """
    return _start_serving_query(
        spark,
        explained_answers,
        requests,
        online,
        model,
        f"{store}/predictions",
        checkpoint,
        every,
    )


def summarize_daily_responses(answers: DataFrame) -> DataFrame:
    """Return the request count and mean prediction confidence per day and response."""
    return answers.groupBy(
        utc_date("requested_at").alias("request_date"),
        F.coalesce("prediction", "status").alias("answer"),
    ).agg(
        F.count("*").alias("request_count"),
        F.avg(F.greatest(*PROBABILITY_COLUMNS)).alias("mean_confidence"),
    )


def pair_outcomes(
    spark: SparkSession,
    predictions: str,
    events: str,
    feedback: str,
    waiting: str,
    checkpoint: str,
    every: str | None = LIVE_TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each prediction to the feedback table exactly once, as soon as its match has a result.

    Predictions and results may arrive in either order, with unbounded delay. Each event's first result is
    kept in streaming state and emitted in every micro-batch that references the event. Unmatched
    predictions are buffered in ``waiting``.
    """
    pending_table = KeyedTable(
        spark,
        waiting,
        PREDICTION_LOG_SCHEMA,
        ["prediction_id"],
        bucket_by=["event_id"],
        broadcast=False,
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # The batch is a union of predictions and outcomes; only outcome rows have a result.
        has_result = F.col("actual").isNotNull()
        actuals_df = batch_df.filter(has_result).select("event_id", "actual")
        new_df = deduplicate_batch(
            batch_df.filter(~has_result).drop("actual"), "prediction_id"
        )
        pending_df = pending_table.rows_for(actuals_df).withColumn("woken", F.lit(True))
        candidates_df = stage(new_df.unionByName(pending_df, allowMissingColumns=True))
        joined_df = stage(
            lookup_join(
                candidates_df.drop("woken"),
                actuals_df,
                ["event_id"],
                "prediction_id",
                broadcast=False,
            )
        )
        append_batch(
            evaluate_predictions(joined_df.filter(has_result)), feedback, batch_label
        )
        pending_table.upsert(
            joined_df.filter(~has_result),
            batch_label,
            removing=candidates_df.filter("woken"),
        )

    predictions_df = filter_valid_predictions(
        read_stream(spark, predictions, PREDICTION_LOG_SCHEMA)
    )
    results_df = read_stream(spark, events, MATCH_EVENTS_SCHEMA).filter(is_decided())
    outcomes_df = (
        results_df.select("event_id", F.struct("seq", "result").alias("report"))
        .unionByName(predictions_df.select("event_id"), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(F.min("report")["result"].alias("actual"))
        .filter(F.col("actual").isNotNull())
    )
    stream_df = with_seen_counts(predictions_df, "prediction_id").unionByName(
        outcomes_df, allowMissingColumns=True
    )
    return start_foreach_batch(
        stream_df, process_batch, checkpoint, every, pending_table, state_partitions
    )


def _start_serving_query(
    spark: SparkSession,
    respond: Callable[..., DataFrame],
    requests: str,
    online: str,
    model: str,
    answers: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    ensemble = load_model(spark, model, MATCH_MODEL)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        features_df, version = read_online(spark, online)
        responses_df = respond(batch_df, features_df, ensemble, keep=["requested_at"])
        append_batch(
            responses_df.withColumn("store_version", F.lit(version)),
            answers,
            batch_label,
        )

    return start_foreach_batch(
        read_stream(spark, requests, FIXTURE_REQUESTS_SCHEMA),
        process_batch,
        checkpoint,
        every,
    )
