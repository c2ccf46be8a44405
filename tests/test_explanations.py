"""Check attributions against brute-force Shapley values and losses against direct tree traversal."""

import math
from itertools import accumulate

import numpy as np
import pytest

from formbook.models.explanation import ATTRIBUTION_COLUMNS, ATTRIBUTION_QUANTILES
from formbook.plans import evaluation, serving
from formbook.plans.datasets_sql import MATCH_TRAINING_SET, TEAM_LABELS
from formbook.plans.lookups_sql import FIXTURE_FEATURES
from formbook.plans.shared_sql import (
    COMPLETE_ONLINE_STATS,
    SPLIT_MATCHES,
    expand_template,
    key,
)
from formbook.schemas import MATCH_FEATURES, PINNACLE_ODDS, RESULTS
from tests.brute_force import build_forest, margin, compute_shapley_values
from tests.compare import assert_same_rows, collect_rows, query_rows


def inputs(row):
    return {
        name: None if row[name] is None else float(row[name]) for name in MATCH_FEATURES
    }


def build_team_join_sql(matches, teams):
    return f"""
        SELECT m.*, {expand_template("h.@ AS home_@")}, {expand_template("a.@ AS away_@")} FROM {matches} m
        JOIN {teams} h ON h.team_name = {key("home_team")}
        JOIN {teams} a ON a.team_name = {key("away_team")}"""


def load_match_forests(data_dir):
    trees = query_rows(data_dir, "FROM model_trees ORDER BY tree_id")
    return {label: build_forest(trees, label) for label in RESULTS}


def get_scorable_fixtures(data_dir):
    return query_rows(
        data_dir, f"FROM ({FIXTURE_FEATURES}) WHERE missing_sides IS NULL"
    )


@pytest.fixture(scope="module")
def forests(awkward_dir):
    return load_match_forests(awkward_dir)


@pytest.fixture(scope="module")
def waterfalls(awkward_dir, forests):
    rows = []
    for request in get_scorable_fixtures(awkward_dir):
        label = max(
            RESULTS, key=lambda result: margin(forests[result], inputs(request))
        )
        steps = sorted(
            compute_shapley_values(forests[label], inputs(request)).items(),
            key=lambda step: -abs(step[1]),
        )
        _, *margins = accumulate(
            (attribution for _, attribution in steps),
            initial=margin(forests[label], {}),
        )
        for rank, ((feature, attribution), running_margin) in enumerate(
            zip(steps, margins, strict=True), start=1
        ):
            step = {
                "feature": feature,
                "attribution": attribution,
                "place": rank,
                "running_margin": running_margin,
            }
            rows.append(
                {"request_id": request["request_id"], "prediction": label, **step}
            )
    return rows


def test_fixture_attributions(spark, awkward_dir, forests):
    expected = []
    for request in get_scorable_fixtures(awkward_dir):
        class_attributions = [
            compute_shapley_values(forests[label], inputs(request)) for label in RESULTS
        ]
        for name, value in inputs(request).items():
            attribution_fields = {
                column: attributions[name]
                for column, attributions in zip(
                    ATTRIBUTION_COLUMNS, class_attributions, strict=True
                )
            }
            feature_fields = {"feature": name, "feature_value": value}
            expected.append(
                {
                    "request_id": request["request_id"],
                    **feature_fields,
                    **attribution_fields,
                }
            )
    assert expected
    assert_same_rows(
        collect_rows(serving.fixture_attributions(spark, awkward_dir)), expected
    )


def test_explain_predictions(spark, awkward_dir, waterfalls):
    assert_same_rows(
        collect_rows(serving.explain_predictions(spark, awkward_dir)), waterfalls
    )


def test_full_size_model_waterfalls_end_at_max_margin(spark, sample_dir):
    forests = load_match_forests(sample_dir).values()
    expected = [
        {
            "request_id": row["request_id"],
            "running_margin": max(margin(f, inputs(row)) for f in forests),
        }
        for row in get_scorable_fixtures(sample_dir)
    ]
    final_steps_df = serving.explain_predictions(spark, sample_dir).filter("place = 15")
    assert_same_rows(
        collect_rows(final_steps_df.select("request_id", "running_margin")), expected
    )


def test_reason_codes(spark, awkward_dir, waterfalls):
    tag_rows = query_rows(awkward_dir, "FROM reason_tags WHERE map_version = 2")
    tags = {(tag["feature"], tag["direction"]): tag["tag_text"] for tag in tag_rows}
    expected = []
    for step in (step for step in waterfalls if step["place"] <= 3):
        direction = "down" if step["attribution"] < 0 else "up"
        base_fields = {
            name: step[name]
            for name in ("request_id", "place", "prediction", "feature")
        }
        expected.append(
            {
                **base_fields,
                "direction": direction,
                "tag_text": tags.get((step["feature"], direction)),
            }
        )
    assert_same_rows(collect_rows(serving.reason_codes(spark, awkward_dir)), expected)


def test_explain_recent_matches(spark, awkward_dir, forests):
    has_odds = expand_template("NOT isnan(@)", PINNACLE_ODDS, " AND ")
    recent_matches_sql = (
        f"(FROM match_events WHERE {has_odds} ORDER BY seq DESC LIMIT 250)"
    )
    expected = [
        {
            "seq": match["seq"],
            "class_label": label,
            "feature": name,
            "feature_value": inputs(match)[name],
            "attribution": attribution,
            "base_value": margin(trees, {}),
        }
        for match in query_rows(
            awkward_dir, build_team_join_sql(recent_matches_sql, f"({TEAM_LABELS})")
        )
        for label, trees in forests.items()
        for name, attribution in compute_shapley_values(trees, inputs(match)).items()
    ]
    assert_same_rows(
        collect_rows(serving.explain_recent_matches(spark, awkward_dir)), expected
    )


def test_attribution_summary(spark, awkward_dir, forests):
    matches = [
        inputs(match)
        for match in query_rows(
            awkward_dir, build_team_join_sql("match_events", COMPLETE_ONLINE_STATS)
        )
    ]
    shapley_values = [compute_shapley_values(forests["H"], match) for match in matches]
    expected = []
    for name in MATCH_FEATURES:
        values, attributions = (
            np.array([row[name] for row in rows], dtype=float)
            for rows in (matches, shapley_values)
        )
        x = values[np.isfinite(values)]
        y = attributions[np.isfinite(values)]
        expected.append(
            {
                "feature": name,
                "match_count": len(matches),
                "mean_abs": np.abs(attributions).mean(),
                **{
                    label: np.quantile(attributions, quantile)
                    for label, quantile in ATTRIBUTION_QUANTILES.items()
                },
                "value_corr": (
                    np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None
                ),
            }
        )
    assert_same_rows(
        collect_rows(serving.attribution_summary(spark, awkward_dir)), expected
    )


def test_learning_curve(spark, awkward_dir):
    trees = query_rows(awkward_dir, "FROM model_trees")
    matches = query_rows(
        awkward_dir,
        f"SELECT t.*, data_split FROM ({MATCH_TRAINING_SET}) t JOIN {SPLIT_MATCHES} USING (seq)",
    )
    expected = []
    for boost_round in {tree["boost_round"] for tree in trees}:
        round_forests, losses = [
            build_forest(trees, label, boost_round) for label in RESULTS
        ], {"train": [], "test": []}
        for match in matches:
            weights = [
                math.exp(margin(forest, inputs(match))) for forest in round_forests
            ]
            losses[match["data_split"]].append(
                -math.log(weights[match["label"]] / sum(weights))
            )
        mean_losses = {
            f"{split}_log_loss": np.mean(values) for split, values in losses.items()
        }
        expected.append({"boost_round": boost_round, **mean_losses})
    assert_same_rows(
        collect_rows(evaluation.learning_curve(spark, awkward_dir)), expected
    )
