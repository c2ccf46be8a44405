"""Tests for batch job outputs and idempotency."""

import json
from datetime import date
from operator import itemgetter

import pytest

from formbook import cli
from formbook.features.views import SchemaMismatch
from formbook.jobs import ingest, lifecycle, serving, store, training
from formbook.models import recipes
from formbook.models.boosting import fit
from formbook.models.training import LOSS_REPORT, read_report
from formbook.plans import features_sql, ingest_sql, store_sql
from formbook.plans.store import copy_online_store
from formbook.schemas import (
    COUNTERS,
    MATCH_EVENTS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    PROBABILITY_COLUMNS,
    RESULTS,
)
from formbook.sources.keyed_table import get_online_table
from formbook.sources.tables import open_table, read_period, read_table, get_table_path
from formbook.sources.versions import list_committed_versions, get_current_folder
from tests.brute_force import expected_events
from tests.builders import make_event, utc_midnight, write
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, query_rows


def limit_boosting_rounds(recipe):
    """Limit the recipe to a few rounds, for tests that check job outputs rather than model quality."""
    return recipe.with_settings(rounds=3, min_leaf_rows=3)


@pytest.fixture
def source(awkward_dir):
    return lambda name: get_table_path(awkward_dir, name)


def test_backfill_rerun_overwrites_both_tables(spark, source, awkward_dir, folder):
    for _ in range(2):
        output_args = [
            f"--{name}={folder}/{name}" for name in ("history", "matches", "rejects")
        ]
        cli.main(["backfill", "--log", source("match_log"), *output_args])
    matches_df = read_period(spark, f"{folder}/matches")
    assert_matches_sql(
        read_period(spark, f"{folder}/history"),
        awkward_dir,
        store_sql.BACKFILL_TEAM_STATS,
    )
    assert_matches_sql(matches_df, awkward_dir, store_sql.BACKFILL_MATCHES)
    assert matches_df.count() + open_table(spark, f"{folder}/rejects").count() == 500


def test_materialize_is_idempotent(spark, source, awkward_dir):
    online_path = copy_online_store(spark, awkward_dir)
    for _ in range(2):
        cli.main(
            [
                "materialize",
                "--history",
                source("team_stats"),
                "--online",
                online_path,
                "--end=2025-07-01",
            ]
        )
    assert_matches_sql(
        get_online_table(spark, online_path).read(),
        awkward_dir,
        store_sql.MATERIALIZE_ONLINE_STORE,
    )
    with pytest.raises(SchemaMismatch):
        store.materialize(spark, source("team_requests"), online_path)


def test_totals_and_form_are_materialized_into_one_row(
    spark, source, awkward_dir, folder
):
    store.backfill_form(spark, source("match_events"), f"{folder}/history")
    online_df = store.materialize_form(
        spark, f"{folder}/history", f"{folder}/online", start=None
    )
    form_df = online_df.drop(*COUNTERS[1:])
    latest_form_sql = f"""
        SELECT {", ".join(form_df.columns)} FROM ({features_sql.LAST_FIVE_FORM})
        QUALIFY matches_played = max(matches_played) OVER (PARTITION BY team_name)"""
    totals_df = store.materialize(
        spark, f"{folder}/history", f"{folder}/totals", start=None
    )
    assert_same_rows(
        collect_rows(online_df.select(*totals_df.columns)), collect_rows(totals_df)
    )
    assert_matches_sql(form_df, awkward_dir, latest_form_sql)


def test_update_totals_is_idempotent(spark, source, awkward_dir):
    online_path = copy_online_store(spark, awkward_dir)
    first, second = (
        collect_rows(store.update_totals(spark, source("match_events"), online_path))
        for _ in range(2)
    )
    assert any(row["added"] for row in first)
    assert_same_rows(second, [{**row, "added": 0} for row in first])


def test_upsert_matches_is_idempotent_and_order_independent(spark, awkward_dir, folder):
    events_df = read_table(spark, awkward_dir, "match_events")
    table = ingest.open_current_matches(spark, folder)
    for batch_id in (2, 0, 2, 1):
        ingest.upsert_matches(events_df.filter(f"pmod(seq, 3) = {batch_id}"), table)
    expected = query_rows(awkward_dir, ingest_sql.UPSERT_REPUBLISHED_MATCHES)
    assert_same_rows(collect_rows(table.read().select(*expected[0])), expected)


def test_export_pushes_writes_json_lines(spark, source, folder):
    pushes_df = store.export_pushes(spark, source("team_stats"), folder)
    lines = [
        row.value
        for row in spark.read.text(get_current_folder(spark, folder)).collect()
    ]
    assert sorted(lines) == sorted(row.payload for row in pushes_df.collect())
    assert all(json.loads(line)["to"] == "online_and_offline" for line in lines)


def test_validate_routes_each_request_to_valid_or_quarantine_table(
    spark, source, folder
):
    serving.validate(
        spark, source("fixture_requests"), f"{folder}/valid", f"{folder}/quarantine"
    )
    requests_df = open_table(spark, source("fixture_requests"))
    valid_df = open_table(spark, f"{folder}/valid")
    rejected_df = open_table(spark, f"{folder}/quarantine")
    assert dict(valid_df.dtypes)["odds_pinnacle_draw"] == "double"
    assert_same_rows(
        collect_rows(rejected_df.drop("problems")),
        collect_rows(requests_df.join(valid_df, "request_id", "left_anti")),
    )


def test_reason_tags_are_stored_per_map_version(spark, source, folder):
    input_paths = map(source, ("fixture_requests", "online_stats", "model_trees"))
    prediction_count = serving.log_attributions(spark, *input_paths, folder).count()
    tagged_dfs = [
        serving.tag_reasons(spark, folder, source("reason_tags"), version)
        for version in (1, 2)
    ]
    counts = [df.groupBy("map_version").count().collect() for df in tagged_dfs]
    assert counts == [[(1, 3 * prediction_count)], [(2, 3 * prediction_count)]]


def test_run_all_is_idempotent(spark, source, folder):
    def run_pipeline():
        files_path = source("match_files")
        requests_path = source("fixture_requests")
        predictions_df = lifecycle.run_all(
            spark,
            files_path,
            requests_path,
            folder,
            limit_boosting_rounds(recipes.MATCH_RECIPE),
        )
        tables = [
            open_table(spark, f"{folder}/{name}")
            for name in ("log", "team_stats", "matches")
        ]
        return [
            collect_rows(df)
            for df in (
                predictions_df,
                get_online_table(spark, f"{folder}/online").read(),
                *tables,
            )
        ]

    for first, second in zip(run_pipeline(), run_pipeline(), strict=True):
        assert first
        assert_same_rows(second, first)


def test_trained_team_model_scores_requests(spark, source, folder):
    teams = training.train_team(
        spark,
        source("team_stats"),
        f"{folder}/model",
        limit_boosting_rounds(recipes.TEAM_RECIPE),
    ).collect()
    counts = read_report(spark, f"{folder}/model", "team_counts").collect()
    assert counts == [(len(teams), sum(team.label for team in teams))]
    input_paths = source("team_requests"), source("online_stats"), f"{folder}/model"
    scores = (
        serving.score_teams(spark, *input_paths, f"{folder}/scores")
        .filter("NOT cold_start")
        .collect()
    )
    assert scores and all(0 < row.score < 1 for row in scores)


def test_trained_future_performance_model_scores_requests(spark, source, folder):
    recipe = limit_boosting_rounds(recipes.FUTURE_PERFORMANCE_RECIPE)
    model_path = f"{folder}/model"
    training.train_future_performance(
        spark, source("match_events"), model_path, date(2023, 1, 1), recipe
    )
    paths = (
        source("team_requests"),
        source("online_stats"),
        model_path,
        f"{folder}/scores",
    )
    assert (
        serving.score_teams(spark, *paths, recipe.signature.name)
        .filter("score > 0")
        .count()
        > 0
    )


def test_trained_no_odds_model_scores_requests_without_odds(spark, source, folder):
    training.train_no_odds(
        spark,
        source("match_events"),
        f"{folder}/model",
        limit_boosting_rounds(recipes.NO_ODDS_RECIPE),
    )
    requests_df = open_table(spark, source("fixture_requests"))
    online_df = open_table(spark, source("online_form_stats"))
    requests_df.select("request_id", "home_team", "away_team").write.parquet(
        f"{folder}/bare"
    )
    online_df.select(*reversed(online_df.columns)).write.parquet(f"{folder}/reversed")
    input_variants = [
        (source("fixture_requests"), source("online_form_stats")),
        (f"{folder}/bare", f"{folder}/reversed"),
    ]
    shared_paths = f"{folder}/model", f"{folder}/answers"
    with_odds, without_odds = (
        collect_rows(serving.score_without_odds(spark, *input_paths, *shared_paths))
        for input_paths in input_variants
    )
    assert {row["status"] for row in with_odds} == {"ok", "invalid", "not_found"}
    assert_same_rows(without_odds, with_odds)


def test_trained_form_model_forecasts_all_matches_without_results(
    spark, sample_dir, folder
):
    files_path = get_table_path(sample_dir, "match_files")
    model_path = f"{folder}/model"
    training.train_form(
        spark, files_path, model_path, limit_boosting_rounds(recipes.FORM_RECIPE)
    )
    predictions = serving.forecast(
        spark, files_path, model_path, f"{folder}/answers"
    ).collect()
    fixture_key = itemgetter("match_date", "home_team", "away_team")
    pending_matches = [
        match for match in expected_events(sample_dir) if match["result"] not in RESULTS
    ]
    assert sorted(map(fixture_key, predictions)) == sorted(
        map(fixture_key, pending_matches)
    )
    assert {(row.status, row.prediction is None) for row in predictions} == {
        ("ok", False),
        ("incomplete", True),
    }
    prob_sums = [
        sum(row[name] for name in PROBABILITY_COLUMNS)
        for row in predictions
        if row.status == "ok"
    ]
    assert prob_sums == pytest.approx([1] * len(prob_sums))


@pytest.mark.parametrize(("late_result", "fitted"), [("H", [3, 6]), ("A", [3])])
def test_early_stopping_fits_all_rounds_only_if_not_triggered_in_first_half(
    spark, source, folder, monkeypatch, late_result, fitted
):
    requested_rounds = []
    monkeypatch.setattr(
        "formbook.models.training.fit",
        lambda *args: requested_rounds.append(args[-1].rounds) or fit(*args),
    )
    matches = [
        make_event(seq, result="H" if seq < 80 else late_result) for seq in range(100)
    ]
    paths = (
        write(f"{folder}/matches", matches, MATCH_EVENTS_SCHEMA),
        source("team_stats"),
        f"{folder}/model",
    )
    training.train_match(
        spark, *paths, patience=2, recipe=recipes.MATCH_RECIPE.with_settings(rounds=6)
    )
    assert requested_rounds == fitted
    assert read_report(spark, f"{folder}/model", LOSS_REPORT).count() == fitted[-1]


def test_tuning_saves_best_candidate_regardless_of_test_labels(spark, source, folder):
    def run_tuning(name, test_label):
        matches = [
            make_event(seq, result="HHHDA"[seq % 5] if seq < 80 else test_label)
            for seq in range(100)
        ]
        paths = (
            write(f"{folder}/{name}", matches, MATCH_EVENTS_SCHEMA),
            source("team_stats"),
            f"{folder}/model",
        )
        return collect_rows(
            training.tune_match(
                spark,
                *paths,
                rates=(0.01, 0.3),
                recipe=limit_boosting_rounds(recipes.MATCH_RECIPE),
            )
        )

    first = run_tuning("wins", "H")
    second = run_tuning("draws", "D")
    best = min(first, key=lambda row: (row["validation_log_loss"], row["candidate"]))
    assert (
        [row for row in first if row["is_best"]]
        == [row for row in first if row["test_log_loss"]]
        == [best]
    )
    assert (best["train_rows"], best["validation_rows"], best["test_rows"]) == (
        64,
        16,
        20,
    )
    assert (
        json.loads(open_table(spark, f"{folder}/model").first().settings).items()
        <= best.items()
    )
    assert_same_rows(
        *([{**row, "test_log_loss": 0} for row in rows] for rows in (first, second))
    )


def test_form_model_is_saved_with_consistent_reports(spark, source, folder):
    scored_rows = training.train_form(
        spark, source("match_files"), folder, limit_boosting_rounds(recipes.FORM_RECIPE)
    ).collect()
    is_correct = [
        row.result == row.prediction for row in scored_rows if row.data_split == "test"
    ]

    def collect_report(name):
        return read_report(spark, folder, name).collect()

    assert sum(
        row.match_count
        for row in collect_report("class_counts")
        if row.data_split == "all"
    ) == len(scored_rows)
    assert sum(
        row.prediction_count for row in collect_report("confusion_matrix")
    ) == len(is_correct)
    assert collect_report("majority_baseline")[0].model_accuracy == pytest.approx(
        sum(is_correct) / len(is_correct)
    )
    assert collect_report("class_report")[0].accuracy == pytest.approx(
        sum(is_correct) / len(is_correct)
    )
    assert sum(
        row.gain_share for row in collect_report("feature_importance")
    ) == pytest.approx(1)
    assert sorted(row.boost_round for row in collect_report(LOSS_REPORT)) == [1, 2, 3]


def test_new_drift_trains_one_challenger_and_promotes_only_if_better(
    spark, source, folder
):
    odds = {"H": 1.5, "D": 3.0, "A": 6.0}
    events = [
        make_event(n, result="HDA"[n % 3], odds_pinnacle_home=odds["HDA"[n % 3]])
        for n in range(90)
    ]
    matches_path = write(f"{folder}/matches", events, MATCH_EVENTS_SCHEMA)
    model_path = f"{folder}/model"
    monthly_results = []

    def simulate_month(month, p_home, count=20, **overrides):
        metadata = {
            "event_id": "event-0",
            "model_version": "v1",
            "predicted_at": utc_midnight(date(2024, month, 1)),
        }
        probs = {"p_home": p_home, "p_draw": 0.0, "p_away": 1 - p_home}
        rows = [
            {"prediction_id": 100 * month + n, **metadata, **probs}
            for n in range(count)
        ]
        paths = (
            write(f"{folder}/log", rows, PREDICTION_LOG_SCHEMA),
            matches_path,
            source("team_stats"),
            model_path,
            f"{folder}/watch",
        )
        recipe = limit_boosting_rounds(recipes.MATCH_RECIPE).with_settings(**overrides)
        monthly_results[:] = sorted(
            lifecycle.retrain_on_drift(spark, *paths, recipe=recipe).collect()
        )
        return monthly_results[-1].promoted, len(
            list_committed_versions(spark, model_path)
        )

    assert simulate_month(1, 0.9) == (None, 0)
    assert simulate_month(2, 0.7, min_leaf_rows=1_000) == (False, 0)
    assert simulate_month(3, 0.5) == (True, 1)
    assert simulate_month(4, 0.1, count=2) == (None, 1)
    assert simulate_month(5, 0.1, rounds=1) == (False, 1)
    assert simulate_month(6, 0.01, rounds=5) == (True, 2)
    assert [row.release for row in monthly_results] == [None, None, 1, None, None, 2]
    assert (
        monthly_results[4].class_share_log_loss
        > monthly_results[4].test_log_loss
        > monthly_results[4].incumbent_log_loss
    )
    assert monthly_results[5].test_log_loss == pytest.approx(
        max(read_report(spark, model_path, LOSS_REPORT).collect()).test_log_loss
    )


def test_cli_parses_list_and_partition_options():
    path_args = "--matches=a", "--history=b", "--model=c"
    options = cli.build_parser().parse_args(
        ["tune-match", *path_args, "--rates", "0.2", "0.3", "--partitions=500"]
    )
    assert (options.depths, options.rates, options.recipe.boosting.partitions) == (
        (3, 4),
        [0.2, 0.3],
        500,
    )


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in cli.JOBS)], ids=" ".join
)
def test_every_command_has_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert "usage: formbook" in capsys.readouterr().out
