"""Test that training queries at full settings return the expected rows and beat a class-prior baseline on held-out data."""

import math
from collections import Counter
from statistics import correlation, mean

import pytest

from formbook.plans import datasets, training
from formbook.plans.datasets_sql import (
    FUTURE_PERFORMANCE_LABELS,
    MATCH_TRAINING_SET,
    TEAM_LABELS,
)
from formbook.plans.features_sql import LAST_FIVE_FORM
from formbook.plans.lookups_sql import FIXTURE_REQUEST_ERRORS
from formbook.plans.shared_sql import SPLIT_MATCHES, key
from formbook.schemas import ALL_ODDS, PROBABILITY_COLUMNS, RESULTS, SIDES
from tests.brute_force import to_team_key, expected_events
from tests.compare import assert_same_rows, collect_rows, query_rows

pytestmark = pytest.mark.slow


def compute_baseline_log_loss(train_labels, test_labels):
    class_counts = Counter(train_labels)
    return mean(
        -math.log(class_counts[label] / len(train_labels)) for label in test_labels
    )


def get_train_test_results(sample_dir):
    matches = query_rows(sample_dir, f"FROM {SPLIT_MATCHES}")
    return (
        [m["result"] for m in matches if m["data_split"] == split]
        for split in ("train", "test")
    )


def pop_result_loss(rows):
    """Validate and remove each row's probabilities and prediction in place, and return the mean log loss."""
    losses = []
    for row in rows:
        probabilities = [row.pop(name) for name in PROBABILITY_COLUMNS]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert row.pop("prediction", None) in (
            None,
            RESULTS[probabilities.index(max(probabilities))],
        )
        losses.append(-math.log(probabilities[RESULTS.index(row["result"])]))
    return mean(losses)


def pop_binary_loss(rows):
    return mean(
        -math.log(row.pop("score") if row["label"] else 1 - row.pop("score"))
        for row in rows
    )


def test_random_team_split(spark, data_dir):
    splits = dict(datasets.random_team_split(spark, data_dir).collect())
    assert sorted(splits) == sorted(
        team["team_name"] for team in query_rows(data_dir, TEAM_LABELS)
    )
    assert Counter(splits.values()) == {
        "train": 4 * len(splits) // 5,
        "test": math.ceil(len(splits) / 5),
    }


def test_team_model(spark, sample_dir):
    rows = collect_rows(training.train_team_model(spark, sample_dir))
    splits = {"train": [], "test": []}
    for row in rows:
        splits[row.pop("data_split")].append(row)
    labels = ([row["label"] for row in split] for split in splits.values())
    assert len(splits["test"]) == math.ceil(len(rows) / 5)
    assert (
        pop_binary_loss(splits["train"])
        < pop_binary_loss(splits["test"])
        < compute_baseline_log_loss(*labels)
    )
    assert_same_rows(
        rows, query_rows(sample_dir, f"SELECT team_name, label FROM ({TEAM_LABELS})")
    )


def test_future_performance_model(spark, sample_dir):
    rows = collect_rows(training.train_future_performance_model(spark, sample_dir))
    examples_sql = (
        f"SELECT seq, is_home, team_name, label FROM ({FUTURE_PERFORMANCE_LABELS})"
    )
    train = query_rows(sample_dir, f"{examples_sql} WHERE label_date < '2023-01-01'")
    test = query_rows(
        sample_dir,
        f"{examples_sql} JOIN match_events USING (seq) WHERE match_date >= '2023-01-01'",
    )
    assert pop_binary_loss(rows) < compute_baseline_log_loss(
        *([row["label"] for row in split] for split in (train, test))
    )
    assert_same_rows(rows, test)


def test_match_model(spark, sample_dir):
    rows = collect_rows(training.train_match_model(spark, sample_dir))
    train, test = (
        [row for row in rows if row["data_split"] == split]
        for split in ("train", "test")
    )
    assert max(
        pop_result_loss(train), pop_result_loss(test)
    ) < compute_baseline_log_loss(*get_train_test_results(sample_dir))
    expected_sql = f"""
        SELECT seq, result, data_split, home_matches_played, away_matches_played
        FROM ({MATCH_TRAINING_SET}) JOIN {SPLIT_MATCHES} USING (seq)"""
    assert_same_rows(rows, query_rows(sample_dir, expected_sql))


def test_early_stopping(spark, sample_dir):
    loss_curve = sorted(training.train_early_stopping(spark, sample_dir).collect())
    train, test = get_train_test_results(sample_dir)
    best_round = min(loss_curve, key=lambda row: row.test_log_loss)
    assert [row for row in loss_curve if row.is_best] == [best_round]
    assert [row.boost_round for row in loss_curve] == list(
        range(1, min(100, best_round.boost_round + 10) + 1)
    )
    assert {(row.train_rows, row.test_rows) for row in loss_curve} == {
        (len(train), len(test))
    }
    assert 0 < best_round.test_log_loss < compute_baseline_log_loss(train, test)


def test_no_odds_model(spark, sample_dir):
    rows = collect_rows(training.train_no_odds_model(spark, sample_dir))
    assert pop_result_loss(rows) < compute_baseline_log_loss(
        *get_train_test_results(sample_dir)
    )
    expected_sql = f"""
        WITH form AS (
            SELECT team_name, event_timestamp::DATE AS day, arg_max(form_wins, matches_played) AS wins
            FROM ({LAST_FIVE_FORM}) GROUP BY ALL)
        SELECT seq, result, h.wins AS home_form_wins, a.wins AS away_form_wins FROM {SPLIT_MATCHES}
        ASOF LEFT JOIN form h ON h.team_name = {key("home_team")} AND match_date > h.day
        ASOF LEFT JOIN form a ON a.team_name = {key("away_team")} AND match_date > a.day
        WHERE data_split = 'test'"""
    assert_same_rows(rows, query_rows(sample_dir, expected_sql))


def test_form_model(spark, sample_dir):
    labeled_events = [
        event for event in expected_events(sample_dir) if event["result"] in RESULTS
    ]
    goals_by_team, complete_rows = {}, []
    for event in sorted(
        labeled_events, key=lambda e: (e["match_date"], e["file_id"], e["record_no"])
    ):
        is_complete = all((event[odds_column] or 0) > 0 for odds_column in ALL_ODDS)
        for team_side, opponent_side in (SIDES, SIDES[::-1]):
            goal_history = goals_by_team.setdefault(
                to_team_key(event[f"{team_side}_team"]), []
            )
            is_complete &= all(
                any(goals[i] is not None for goals in goal_history[-5:]) for i in (0, 1)
            )
            goal_history.append(
                (event[f"{team_side}_goals"], event[f"{opponent_side}_goals"])
            )
        if is_complete:
            complete_rows.append(
                {name: event[name] for name in ("file_id", "record_no", "result")}
            )
    train = complete_rows[: 4 * len(complete_rows) // 5]
    test = complete_rows[4 * len(complete_rows) // 5 :]
    rows = collect_rows(training.train_form_model(spark, sample_dir))
    assert pop_result_loss(rows) < compute_baseline_log_loss(
        *([row["result"] for row in split] for split in (train, test))
    )
    assert_same_rows(rows, test)


def test_files_to_predictions(spark, sample_dir):
    matches_played = Counter(
        to_team_key(event[f"{side}_team"])
        for event in expected_events(sample_dir)
        for side in SIDES
    )
    invalid_ids = {
        error["request_id"] for error in query_rows(sample_dir, FIXTURE_REQUEST_ERRORS)
    }
    responses = sorted(training.files_to_predictions(spark, sample_dir).collect())
    requests = query_rows(sample_dir, "FROM fixture_requests ORDER BY request_id")
    predicted_vs_implied = []
    for response, request in zip(responses, requests, strict=True):
        counts = [
            matches_played.get(to_team_key(request[f"{side}_team"])) for side in SIDES
        ]
        status = (
            "invalid"
            if request["request_id"] in invalid_ids
            else "not_found" if None in counts else "ok"
        )
        assert response[:4] == (request["request_id"], status, *counts)
        if status != "ok":
            assert response[4:] == (None, None, None)
        elif (home_odds := float(request["odds_pinnacle_home"])) > 0:
            assert sum(response[4:]) == pytest.approx(1)
            predicted_vs_implied.append((response.p_home, 1 / home_odds))
    assert correlation(*zip(*predicted_vs_implied, strict=True)) > 0.5


def test_tuning(spark, sample_dir):
    rows, (train, test) = sorted(
        training.tune_match_model(spark, sample_dir).collect()
    ), get_train_test_results(sample_dir)
    split_sizes = 4 * len(train) // 5, math.ceil(len(train) / 5), len(test)
    param_grid = [(3, 0.05), (3, 0.1), (4, 0.05), (4, 0.1)]
    assert [row[:6] for row in rows] == [
        (trial, *params, *split_sizes)
        for trial, params in enumerate(param_grid, start=1)
    ]
    best_trial = min(rows, key=lambda row: row.validation_log_loss)
    assert [row for row in rows if row.is_best] == [best_trial]
    assert 0 < best_trial.test_log_loss < compute_baseline_log_loss(train, test)


def test_retraining_on_drift(spark, sample_dir):
    monthly_rows = training.drift_triggered_retraining(spark, sample_dir).collect()
    assert (
        0
        < sum(row.alarm for row in monthly_rows)
        < sum(row.drifted for row in monthly_rows)
    )
    assert all((row.promoted is not None) == row.alarm for row in monthly_rows)
    retrain_row = next(row for row in monthly_rows if row.alarm)
    assert retrain_row.class_share_log_loss == pytest.approx(
        compute_baseline_log_loss(*get_train_test_results(sample_dir))
    )
    assert (
        retrain_row.promoted
        and retrain_row.release == 1
        and retrain_row.test_log_loss < retrain_row.class_share_log_loss
    )
