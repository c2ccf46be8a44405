"""Tests for calibrating and comparing served model versions."""

import math
from datetime import date
from itertools import groupby

import pytest

from formbook.jobs import lifecycle
from formbook.plans.evaluation import calibrate_predictions
from formbook.plans.shared_sql import FEEDBACK
from formbook.reports.feedback import compare_versions
from formbook.schemas import (
    MATCH_EVENTS_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    PROBABILITY_COLUMNS,
    RESULTS,
)
from formbook.sources.tables import open_table
from tests.builders import make_event, frame, utc_midnight, write
from tests.compare import assert_same_rows, collect_rows, query_rows


def apply_temperature_scaling(row, exponent):
    powers = [max(row[name], 1e-15) ** exponent for name in PROBABILITY_COLUMNS]
    return [power / sum(powers) for power in powers]


def find_best_exponent(rows):
    def compute_log_loss(exponent):
        return math.fsum(
            -math.log(
                apply_temperature_scaling(row, exponent)[RESULTS.index(row["actual"])]
            )
            for row in rows
        )

    low, high = 0.1, 10.0
    while high - low > 1e-7:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right)
            if compute_log_loss(left) < compute_log_loss(right)
            else (left, high)
        )
    return low


def make_served_prediction(prediction_id, version, *probs, event_id="event-0"):
    metadata = {
        "prediction_id": prediction_id,
        "event_id": event_id,
        "predicted_at": utc_midnight(date(2023, 1, 1)),
    }
    return {
        **metadata,
        "model_version": version,
        **dict(zip(PROBABILITY_COLUMNS, probs, strict=True)),
    }


def test_calibration_matches_reference_ternary_search(spark, data_dir):
    sorted_rows = query_rows(
        data_dir, f"FROM {FEEDBACK} ORDER BY model_version, predicted_at, prediction_id"
    )
    expected = []
    for rows in (
        list(group)
        for _, group in groupby(sorted_rows, lambda row: row["model_version"])
    ):
        train_size = 4 * len(rows) // 5
        exponent = find_best_exponent(rows[:train_size])
        for index, row in enumerate(rows):
            base_fields = {
                name: row[name] for name in ("prediction_id", "model_version", "actual")
            }
            calibration_fields = {
                "data_split": "train" if index < train_size else "test",
                "exponent": exponent,
            }
            expected.append(
                base_fields
                | calibration_fields
                | dict(
                    zip(
                        PROBABILITY_COLUMNS,
                        apply_temperature_scaling(row, exponent),
                        strict=True,
                    )
                )
            )
    assert_same_rows(
        collect_rows(calibrate_predictions(spark, data_dir)), expected, tolerance=5e-6
    )


def test_saved_exponents_are_clamped_default_to_one_and_apply_to_new_predictions(
    spark, folder
):
    probs_by_version = {
        "flat": (0.2, 0.2, 0.2),
        "right": (0.6, 0.3, 0.1),
        "wrong": (0.0, 0.5, 0.5),
    }
    log_rows = [
        make_served_prediction(n, name, *probs_by_version[name])
        for n, name in enumerate([*probs_by_version] * 5)
    ] + [make_served_prediction(99, "lone", 1, 0, 0)]
    paths = write(f"{folder}/log", log_rows, PREDICTION_LOG_SCHEMA), write(
        f"{folder}/events", [make_event(0)], MATCH_EVENTS_SCHEMA
    )
    lifecycle.calibrate(spark, *paths, f"{folder}/saved")
    calibrations = {
        row.model_version: row for row in open_table(spark, f"{folder}/saved").collect()
    }
    exponents = {name: row.exponent for name, row in calibrations.items()}
    assert exponents == pytest.approx(
        {"flat": 1, "right": 10, "wrong": 0.1, "lone": 1}, abs=1e-6
    )
    assert (
        calibrations["right"].test_log_loss_after
        < calibrations["right"].test_log_loss_before
        == pytest.approx(-math.log(0.6))
    )

    new_predictions = [
        make_served_prediction(1, "right", 0.5, 0.25, 0.25),
        make_served_prediction(2, "unseen", 0.5, 0.25, 0.25),
        make_served_prediction(3, "right", 1, None, 0),
    ]
    paths = (
        write(f"{folder}/new", new_predictions, PREDICTION_LOG_SCHEMA),
        f"{folder}/saved",
        f"{folder}/output",
    )
    calibrated_probs = dict(
        lifecycle.apply_calibration(spark, *paths)
        .select("prediction_id", "p_home")
        .collect()
    )
    assert calibrated_probs == pytest.approx({1: 1024 / 1026, 2: 0.5, 3: None})


def test_comparison_plan_size_is_independent_of_version_count(spark):
    events_df = frame(spark, [make_event(0)], MATCH_EVENTS_SCHEMA)
    plan_sizes = []
    for num_versions in (3, 300):
        log_df = frame(
            spark,
            [
                make_served_prediction(n, f"v{n:03}", 1 - n / 300, 0, 0)
                for n in range(num_versions)
            ],
            PREDICTION_LOG_SCHEMA,
        )
        pairs_df = compare_versions(log_df, events_df)
        plan_sizes.append(
            pairs_df._jdf.queryExecution().optimizedPlan().toString().count("#")
        )
        assert (
            pairs_df.filter("a_better = 1 AND b_better = 0").count()
            == num_versions * (num_versions - 1) // 2
        )
    assert plan_sizes[0] == plan_sizes[1]
