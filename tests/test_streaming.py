"""Test streaming jobs with different micro-batch boundaries, replays and failures."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook import cli
from formbook.jobs import ingest, serving
from formbook.plans import live, live_sql
from formbook.plans.serving import explain_predictions, reason_codes
from formbook.plans.serving_sql import SCORE_FIXTURES
from formbook.plans.store import copy_online_store
from formbook.schemas import (
    MATCH_FEATURES,
    MESSAGE_LOG_SCHEMA,
    SIDES,
    TEAM_STATS_SCHEMA,
)
from formbook.sources.keyed_table import KeyedTable, get_online_table
from formbook.sources.message_log import read_log
from formbook.sources.messages import decode_messages, get_valid_events
from formbook.sources.tables import (
    MAX_BYTES_CONF,
    open_table,
    read_table,
    get_table_path,
    write_table,
)
from formbook.streaming import form, predictions, totals
from formbook.streaming.replay import deliver, deliveries
from tests.brute_force import to_team_key, expected_events
from tests.builders import make_event, make_message, make_payload, stats, write
from tests.compare import assert_same_rows, connect_duckdb, collect_rows, query_rows


@pytest.fixture
def at(folder):
    return lambda *names: {name: f"{folder}/{name}" for name in (*names, "checkpoint")}


@pytest.fixture
def thirds(spark, awkward_dir):
    return lambda table, order_by="seq": deliveries(
        read_table(spark, awkward_dir, table), F.expr(order_by), 3
    )


@pytest.fixture
def check(awkward_dir):
    def assert_matches_sql(df, sql):
        expected = query_rows(awkward_dir, sql)
        assert_same_rows(collect_rows(df.select(*expected[0])), expected)

    return assert_matches_sql


@pytest.fixture
def rough_run(spark, monkeypatch):
    """Run a job over three batches; the second fails before its commit, then is retried and replayed."""

    def run(job, paths, input_batches, **options):
        start_query = partial(job, spark, **paths, **options, every=None)
        for batch_id in range(3):
            deliver(
                {
                    paths[source]: batches[batch_id]
                    for source, batches in input_batches.items()
                }
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="space"
                ):
                    patch.setattr(KeyedTable, "_commit", fail)
                    patch.setattr(predictions, "read_online", fail)
                    start_query().awaitTermination()
                start_query().awaitTermination()
                for commit_file in Path(paths["checkpoint"], "commits").glob("*1*"):
                    commit_file.unlink()
            start_query().awaitTermination()

    return run


def fail(*_):
    raise OSError("no space left")


def test_live_totals(spark, at, thirds, rough_run, check):
    paths = at("log", "history", "online", "rejects")
    rough_run(totals.live_totals, paths, {"log": thirds("match_log")})
    history_df = open_table(spark, paths["history"])
    check(history_df, live_sql.LIVE_TEAM_STATS)
    check(
        get_online_table(spark, paths["online"]).read(), live_sql.LIVE_SNAPSHOT_RESTART
    )
    assert history_df.count() // 2 + open_table(spark, paths["rejects"]).count() == 500


def test_restart_reads_only_new_messages_and_counts_late_event(spark, at):
    paths = at("log", "history", "online", "rejects")
    earlier_date = date(2023, 5, 1)
    later_date = date(2023, 5, 2)
    write(
        paths["log"],
        [make_message(1, make_payload(make_event(1, later_date)))],
        MESSAGE_LOG_SCHEMA,
    )
    cli.main(
        ["live-totals", "--once", *(f"--{name}={path}" for name, path in paths.items())]
    )
    write(
        paths["log"],
        [make_message(2, make_payload(make_event(2, earlier_date)))],
        MESSAGE_LOG_SCHEMA,
    )
    restarted_query = totals.live_totals(spark, **paths, every=None)
    restarted_query.awaitTermination()
    assert [progress.numInputRows for progress in restarted_query.recentProgress] == [1]
    expected = [
        stats("alder_town", later_date, 1, 1, 0, 0, 3, 1),
        stats("alder_town", earlier_date, 2, 2, 0, 0, 6, 2),
    ]
    home_team_filter = "team_name = 'alder_town'"
    assert_same_rows(
        collect_rows(open_table(spark, paths["history"]).filter(home_team_filter)),
        expected,
    )
    assert_same_rows(
        collect_rows(
            get_online_table(spark, paths["online"]).read().filter(home_team_filter)
        ),
        expected[1:],
    )


def expected_totals_history(events):
    """Return the expected history of running team totals, processing the events in order."""
    team_totals, history = {}, []
    for event in events:
        for team_side, opponent_side, outcomes in (
            (*SIDES, "HDA"),
            (*SIDES[::-1], "ADH"),
        ):
            team, goals = to_team_key(event[f"{team_side}_team"]), (
                event[f"{side}_goals"] or 0 for side in (team_side, opponent_side)
            )
            deltas = 1, *(event["result"] == result for result in outcomes), *goals
            team_totals[team] = [
                total + delta
                for total, delta in zip(
                    team_totals.get(team, [0] * 6), deltas, strict=True
                )
            ]
            history.append(stats(team, event["match_date"], *team_totals[team]))
    return history


def test_incremental_publishing_matches_full_load_totals(spark, data_dir):
    latest_by_team = {
        row["team_name"]: row
        for row in expected_totals_history(expected_events(data_dir))
    }
    actual_df = live.append_to_live_log(spark, data_dir).withColumn(
        "event_timestamp", F.lit(0)
    )
    assert_same_rows(
        collect_rows(actual_df),
        [{**row, "event_timestamp": 0} for row in latest_by_team.values()],
    )


def test_appended_messages_are_consumed_in_order_in_bounded_batches(
    spark, awkward_dir, at, folder, settings
):
    settings({MAX_BYTES_CONF: "1"})
    paths, files_df = at("log", "history", "online", "rejects"), read_table(
        spark, awkward_dir, "match_files"
    )

    def publish_and_consume(file_id):
        files_df.filter(F.col("file_id") == file_id).write.mode("ignore").parquet(
            f"{folder}/{file_id}.parquet"
        )
        ingest.publish(
            spark, f"{folder}/{file_id}.parquet", paths["log"], f"{folder}/quarantine"
        )
        query = totals.live_totals(spark, **paths, every=None)
        query.awaitTermination()
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    files_df = files_df.withColumn(
        "csv_text", F.repeat(F.concat("csv_text", F.lit("\n")), 2)
    )
    first_batch_sizes, second_batch_sizes, rerun_batch_sizes = map(
        publish_and_consume, (10, 9, 10)
    )
    assert len(first_batch_sizes) > 1 and second_batch_sizes and not rerun_batch_sizes
    events_df = get_valid_events(
        decode_messages(read_log(spark, paths["log"]))
    ).orderBy("seq")
    assert [row.seq for row in events_df.collect()] == list(range(events_df.count()))
    assert_same_rows(
        collect_rows(open_table(spark, paths["history"])),
        expected_totals_history(collect_rows(events_df)),
    )


def test_replay_in_bounded_batches_produces_same_history(
    spark, awkward_dir, settings, check
):
    settings({MAX_BYTES_CONF: "20000"})
    history_df = live.live_team_stats(spark, awkward_dir)
    assert len({Path(file).parent for file in history_df.inputFiles()}) > 2
    check(history_df, live_sql.LIVE_TEAM_STATS)


def test_rejects_log_that_is_not_append_only(spark, awkward_dir, at):
    paths = at("log", "history", "online", "rejects")
    write_table(read_table(spark, awkward_dir, "match_log"), paths["log"])
    with pytest.raises(ValueError, match="only grows"):
        totals.live_totals(spark, **paths)


def test_deduplicated_totals(spark, at, thirds, rough_run, check):
    paths = at("events", "online")
    rough_run(totals.deduplicated_totals, paths, {"events": thirds("match_events")})
    check(
        get_online_table(spark, paths["online"]).read(),
        live_sql.STREAM_DEDUP_TEAM_STATS,
    )


def test_timely_totals(spark, at, thirds, rough_run, check):
    paths = at("events", "online", "late")
    rough_run(totals.timely_totals, paths, {"events": thirds("match_events")})
    check(
        get_online_table(spark, paths["online"], totals.ON_TIME_TOTALS_SCHEMA).read(),
        live_sql.STREAM_LATE_POLICY,
    )
    late_counts_df = (
        open_table(spark, paths["late"])
        .groupBy("team_name")
        .agg(F.count("*").alias("late_sides"))
    )
    check(
        late_counts_df,
        f"SELECT team_name, late_sides FROM ({live_sql.STREAM_LATE_POLICY}) WHERE late_sides > 0",
    )


def test_live_form(spark, at, thirds, rough_run, check):
    paths = at("events", "history", "online")
    rough_run(form.live_form, paths, {"events": thirds("match_events")})
    online_table = get_online_table(spark, paths["online"], form.CURRENT_FORM_SCHEMA)
    check(online_table.read(), live_sql.STREAM_LAST_FIVE_FORM)
    check(open_table(spark, paths["history"]), live_sql.FORM_BY_ARRIVAL)


def test_form_window_includes_matches_before_cutover(
    spark, awkward_dir, at, rough_run, check
):
    paths = at("log", "history", "online", "rejects")
    messages_df = read_table(spark, awkward_dir, "match_log")
    cutover_seq = form.get_cutover_seq(messages_df, date(2025, 7, 1))
    first_batch, *later_batches = deliveries(
        messages_df.filter(F.col("seq") >= cutover_seq), F.col("seq"), 3
    )
    input_batches = {
        "log": [
            first_batch.union(messages_df.filter(F.col("seq") < cutover_seq)),
            *later_batches,
        ]
    }
    rough_run(form.roll_out_form, paths, input_batches, handover=cutover_seq)
    check(
        get_online_table(spark, paths["online"], form.CURRENT_FORM_SCHEMA).read(),
        live_sql.BACKFILL_TO_LIVE_FORM,
    )
    assert (
        open_table(spark, paths["history"]).count() // 2
        + open_table(spark, paths["rejects"]).count()
        == 500
    )
    assert (
        form.get_cutover_seq(messages_df, date(2030, 1, 1))
        == messages_df.agg(F.max("seq")).first()[0] + 1
    )


def test_upserts_out_of_order_pushes(spark, awkward_dir, at, thirds, rough_run, check):
    paths = at("pushes", "history")
    online_path = copy_online_store(spark, awkward_dir)
    unordered_batches = thirds("team_stats", "hash(wins, draws, event_timestamp)")
    rough_run(
        totals.receive_pushes, paths, {"pushes": unordered_batches}, online=online_path
    )
    check(get_online_table(spark, online_path).read(), live_sql.STREAM_PUSH_UPSERT)
    check(open_table(spark, paths["history"]), "FROM team_stats")


@pytest.mark.parametrize("fault", ["wins is missing", "null team_name"])
def test_invalid_push_fails_batch_and_leaves_both_stores_unchanged(
    spark, at, folder, fault
):
    paths = at("history", "online")
    valid_row = stats("alder_town", date(2024, 1, 1), 1, 1)
    start_query = partial(
        totals.receive_pushes,
        spark,
        write(f"{folder}/in box", [valid_row], TEAM_STATS_SCHEMA),
        **paths,
        every=None,
    )
    start_query().awaitTermination()
    push_schema = StructType(
        [field for field in TEAM_STATS_SCHEMA if f"{field.name} is missing" != fault]
    )
    write(
        f"{folder}/in box",
        [{**valid_row, "matches_played": 2}, {**valid_row, "team_name": None}],
        push_schema,
    )
    write(
        f"{folder}/in box",
        [{**valid_row, "team_name": "birch_city"}],
        TEAM_STATS_SCHEMA,
    )
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match=fault):
            start_query().awaitTermination()
    assert collect_rows(get_online_table(spark, paths["online"]).read()) == [valid_row]
    assert collect_rows(open_table(spark, paths["history"])) == [valid_row]


def test_each_request_gets_exactly_one_response(
    spark, awkward_dir, at, thirds, rough_run, check
):
    paths = at("requests", "answers")
    online_path = get_table_path(awkward_dir, "online_stats")
    model_path = get_table_path(awkward_dir, "model_trees")
    input_batches = {"requests": thirds("fixture_requests", "request_id")}
    rough_run(
        predictions.serve_fixtures,
        paths,
        input_batches,
        online=online_path,
        model=model_path,
    )
    check(open_table(spark, paths["answers"]), SCORE_FIXTURES)


def test_streaming_attributions_match_batch_job(spark, awkward_dir, check):
    streamed_df = live.stream_explained_answers(spark, awkward_dir)
    batch_steps = explain_predictions(spark, awkward_dir).collect()
    check(streamed_df, f"SELECT * EXCLUDE (missing_sides) FROM ({SCORE_FIXTURES})")
    batch_attributions = {
        (step.request_id, step.feature): step.attribution for step in batch_steps
    }
    batch_margins = {
        step.request_id: step.running_margin
        for step in batch_steps
        if step.place == len(MATCH_FEATURES)
    }
    for row in streamed_df.collect():
        attributions = [row[f"attr_{name}"] for name in MATCH_FEATURES]
        assert attributions == pytest.approx(
            [batch_attributions.get((row.request_id, name)) for name in MATCH_FEATURES]
        )
        assert (row.base_value and row.base_value + sum(attributions)) == pytest.approx(
            batch_margins.get(row.request_id)
        )


def test_tags_reason_codes_from_streamed_prediction_store(
    spark, awkward_dir, at, thirds, rough_run
):
    paths = at("requests", "store")
    online_path = get_table_path(awkward_dir, "online_stats")
    model_path = get_table_path(awkward_dir, "model_trees")
    input_batches = {"requests": thirds("fixture_requests", "request_id")}
    rough_run(
        predictions.serve_explained,
        paths,
        input_batches,
        online=online_path,
        model=model_path,
    )
    tagged_df = serving.tag_reasons(
        spark, paths["store"], get_table_path(awkward_dir, "reason_tags"), 2
    )
    assert_same_rows(
        collect_rows(tagged_df.drop("map_version")),
        collect_rows(reason_codes(spark, awkward_dir)),
    )


def test_joins_predictions_to_outcomes_regardless_of_arrival_order(
    spark, at, thirds, rough_run, check
):
    paths = at("predictions", "events", "feedback", "waiting")
    first_batch, second_batch, third_batch = thirds("prediction_log", "-prediction_id")
    batches_with_duplicates = [
        first_batch,
        second_batch.union(first_batch),
        third_batch.union(first_batch),
    ]
    input_batches = {
        "predictions": batches_with_duplicates,
        "events": thirds("match_events"),
    }
    rough_run(predictions.pair_outcomes, paths, input_batches)
    check(open_table(spark, paths["feedback"]), live_sql.STREAM_OUTCOME_FEEDBACK)


def test_scoring_during_updates_reads_consistent_snapshots(
    spark, awkward_dir, monkeypatch
):
    tables_by_version = {}
    original_read_online = predictions.read_online

    def spy_read_online(session, path):
        df, version = original_read_online(session, path)
        tables_by_version[version] = get_online_table(session, path)
        return df, version

    monkeypatch.setattr(predictions, "read_online", spy_read_online)
    responses_df = live.live_scoring_during_updates(spark, awkward_dir)
    assert sorted(row.request_id for row in responses_df.collect()) == list(range(300))
    assert not spark.streams.active
    assert len({row.store_version for row in responses_df.collect()}) >= 2
    for version, table in tables_by_version.items():
        actual_df = responses_df.filter(F.col("store_version") == version).drop(
            "store_version", "requested_at"
        )
        with connect_duckdb(awkward_dir) as connection:
            connection.from_arrow(table.read(version).toArrow()).create_view(
                "online_stats", replace=True
            )
            expected = connection.sql(SCORE_FIXTURES).to_arrow_table().to_pylist()
        request_ids = {row.request_id for row in actual_df.collect()}
        assert_same_rows(
            collect_rows(actual_df),
            [row for row in expected if row["request_id"] in request_ids],
        )
