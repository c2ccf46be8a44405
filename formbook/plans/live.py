"""Queries that replay stored tables through the streaming jobs, restarting between input batches."""

from contextlib import ExitStack
from datetime import date
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.jobs import ingest
from formbook.models.explanation import predicted_attributions
from formbook.plans.store import copy_online_store
from formbook.schemas import (
    FORM_COUNTERS,
    MATCH_FEATURES,
    PROBABILITY_COLUMNS,
    TEAM_FORM_SCHEMA,
)
from formbook.sources.folders import create_scratch_folder
from formbook.sources.keyed_table import get_online_table
from formbook.sources.match_files import write_folder
from formbook.sources.tables import open_table, read_table, get_table_path
from formbook.streaming import form, predictions, totals
from formbook.streaming.replay import (
    deliver,
    deliveries,
    replay,
    estimate_state_partitions,
)

_TRIGGER_INTERVAL = "200 milliseconds"


def live_team_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature history that the streaming feature job writes while consuming the message log."""
    return open_table(spark, _replay_log(spark, sf_dir)["history"])


def live_snapshot_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the online table after restarting the streaming feature job halfway through the log."""
    return get_online_table(spark, _replay_log(spark, sf_dir)["online"]).read()


def append_to_live_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the CSV files in batches, resume the streaming job after each, and return the online table."""
    paths = _make_work_paths(spark, "log", "history", "online", "rejects")
    work_dir = create_scratch_folder(spark, "loads")
    for batch_index, files_df in enumerate(
        _read_ordered_batches(spark, sf_dir, "match_files", "file_id")
    ):
        write_folder(files_df, f"{work_dir}/files_{batch_index}")
        ingest.publish(
            spark,
            f"{work_dir}/files_{batch_index}",
            paths["log"],
            f"{work_dir}/quarantine",
        )
        totals.live_totals(spark, **paths, every=None).awaitTermination()
    return get_online_table(spark, paths["online"]).read()


def stream_dedup_team_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute streaming team totals, deduplicating by event id."""
    paths = _make_work_paths(spark, "events", "online")
    state_partitions = estimate_state_partitions(
        read_table(spark, sf_dir, "match_events")
    )
    job = partial(
        totals.deduplicated_totals,
        spark,
        **paths,
        every=None,
        state_partitions=state_partitions,
    )
    replay({paths["events"]: _read_ordered_batches(spark, sf_dir, "match_events")}, job)
    return get_online_table(spark, paths["online"]).read()


def stream_late_policy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute streaming team totals, excluding matches that arrive more than 30 days late for their team."""
    paths = _make_work_paths(spark, "events", "online", "late")
    job = partial(totals.timely_totals, spark, **paths, every=None)
    replay({paths["events"]: _read_ordered_batches(spark, sf_dir, "match_events")}, job)
    return get_online_table(spark, paths["online"], totals.ON_TIME_TOTALS_SCHEMA).read()


def stream_last_five_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream events into the online store and return each team's form over its last five matches by arrival order."""
    paths = _make_work_paths(spark, "events", "history", "online")
    job = partial(form.live_form, spark, **paths, every=None)
    replay({paths["events"]: _read_ordered_batches(spark, sf_dir, "match_events")}, job)
    current_form_df = get_online_table(
        spark, paths["online"], form.CURRENT_FORM_SCHEMA
    ).read()
    return current_form_df.select(
        "team_name", "matches_played", *FORM_COUNTERS, "last_seq"
    )


def backfill_to_live_form(
    spark: SparkSession, sf_dir: str, cutover_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Backfill online totals and form from messages sent before ``cutover_date``, then stream the rest."""
    paths = _make_work_paths(spark, "log", "history", "online", "rejects")
    messages_df = read_table(spark, sf_dir, "match_log")
    cutover_seq = form.get_cutover_seq(messages_df, cutover_date)
    deliver({paths["log"]: messages_df.filter(F.col("seq") < cutover_seq)})
    job = partial(form.roll_out_form, spark, **paths, handover=cutover_seq, every=None)
    replay(
        {
            paths["log"]: _split_by_range(
                messages_df.filter(F.col("seq") >= cutover_seq)
            )
        },
        job,
    )
    return get_online_table(spark, paths["online"], TEAM_FORM_SCHEMA).read()


def stream_push_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the full feature history into a copy of the online store via streaming pushes and return it."""
    paths = _make_work_paths(spark, "pushes", "history")
    online_path = copy_online_store(spark, sf_dir)
    job = partial(totals.receive_pushes, spark, **paths, online=online_path, every=None)
    push_batches = deliveries(
        read_table(spark, sf_dir, "team_stats"), F.unix_seconds("event_timestamp")
    )
    replay({paths["pushes"]: push_batches}, job)
    return get_online_table(spark, online_path).read()


def stream_score_fixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stream of fixture requests and return daily response counts."""
    paths = _make_work_paths(spark, "requests", "answers")
    online_path = get_table_path(sf_dir, "online_stats")
    model_path = get_table_path(sf_dir, "model_trees")
    job = partial(
        predictions.serve_fixtures,
        spark,
        **paths,
        online=online_path,
        model=model_path,
        every=None,
    )
    replay(
        {
            paths["requests"]: _read_ordered_batches(
                spark, sf_dir, "fixture_requests", "request_id"
            )
        },
        job,
    )
    return predictions.summarize_daily_responses(open_table(spark, paths["answers"]))


def stream_explained_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streamed responses from the prediction store with feature attributions for the predicted result."""
    paths = _make_work_paths(spark, "requests", "store")
    online_path = get_table_path(sf_dir, "online_stats")
    model_path = get_table_path(sf_dir, "model_trees")
    job = partial(
        predictions.serve_explained,
        spark,
        **paths,
        online=online_path,
        model=model_path,
        every=None,
    )
    replay(
        {
            paths["requests"]: _read_ordered_batches(
                spark, sf_dir, "fixture_requests", "request_id"
            )
        },
        job,
    )
    predictions_df = open_table(spark, f"{paths['store']}/predictions").withColumn(
        "shares", predicted_attributions()
    )
    attributions = [
        F.col("shares")[index].alias(f"attr_{name}")
        for index, name in enumerate(MATCH_FEATURES)
    ]
    return predictions_df.select(
        "request_id",
        "status",
        *PROBABILITY_COLUMNS,
        "prediction",
        "base_value",
        *attributions,
    )


def stream_outcome_feedback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each served prediction to its match result, regardless of arrival order."""
    paths = _make_work_paths(spark, "predictions", "events", "feedback", "waiting")
    batches_by_path = {
        paths["predictions"]: _read_ordered_batches(
            spark, sf_dir, "prediction_log", "prediction_id"
        ),
        paths["events"]: _read_ordered_batches(spark, sf_dir, "match_events"),
    }
    state_partitions = estimate_state_partitions(
        read_table(spark, sf_dir, "match_events")
    )
    replay(
        batches_by_path,
        partial(
            predictions.pair_outcomes,
            spark,
            **paths,
            every=None,
            state_partitions=state_partitions,
        ),
    )
    feedback_df = open_table(spark, paths["feedback"])
    return feedback_df.select(
        "prediction_id", "event_id", "model_version", "actual", "predicted", "log_loss"
    )


def live_scoring_during_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score fixture requests while the streaming feature job concurrently updates the online store.

    Each request batch races with a message batch, so its responses may use the ``store_version`` from before
    or after that update, depending on timing. Either way, they read a complete snapshot.
    """
    feature_paths = _make_work_paths(spark, "log", "history", "online", "rejects")
    serving_paths = _make_work_paths(spark, "requests", "answers")
    serving_paths.update(
        online=feature_paths["online"], model=get_table_path(sf_dir, "model_trees")
    )
    initial_messages_df, *message_batches = _read_ordered_batches(
        spark, sf_dir, "match_log", parts=3
    )
    initial_requests_df, *request_batches = _read_ordered_batches(
        spark, sf_dir, "fixture_requests", "request_id", parts=3
    )
    deliver(
        {
            feature_paths["log"]: initial_messages_df,
            serving_paths["requests"]: initial_requests_df,
        }
    )
    with ExitStack() as stack:
        feature_query = totals.live_totals(
            spark, **feature_paths, every=_TRIGGER_INTERVAL
        )
        stack.callback(feature_query.stop)
        feature_query.processAllAvailable()
        serving_query = predictions.serve_fixtures(
            spark, **serving_paths, every=_TRIGGER_INTERVAL
        )
        stack.callback(serving_query.stop)
        for messages_df, requests_df in zip_longest(message_batches, request_batches):
            serving_query.processAllAvailable()
            deliver(
                {
                    feature_paths["log"]: messages_df,
                    serving_paths["requests"]: requests_df,
                }
            )
            feature_query.processAllAvailable()
        serving_query.processAllAvailable()
    return open_table(spark, serving_paths["answers"])


def _replay_log(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    paths = _make_work_paths(spark, "log", "history", "online", "rejects")
    job = partial(totals.live_totals, spark, **paths, every=None)
    replay({paths["log"]: _read_ordered_batches(spark, sf_dir, "match_log")}, job)
    return paths


def _make_work_paths(spark: SparkSession, *names: str) -> dict[str, str]:
    work_dir = create_scratch_folder(spark, "stream")
    return {name: f"{work_dir}/{name}" for name in (*names, "checkpoint")}


def _read_ordered_batches(
    spark: SparkSession,
    sf_dir: str,
    table_name: str,
    order_column: str = "seq",
    parts: int = 2,
) -> list[DataFrame]:
    return _split_by_range(read_table(spark, sf_dir, table_name), order_column, parts)


def _split_by_range(
    df: DataFrame, order_column: str = "seq", parts: int = 2
) -> list[DataFrame]:
    """Split into batches range-partitioned on ``order_column``, so micro-batches of any size preserve order."""
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return [
        batch_df.repartitionByRange(num_partitions, order_column)
        for batch_df in deliveries(df, F.col(order_column), parts)
    ]
