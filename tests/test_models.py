import math
import random
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Row
from pyspark.sql import functions as F

from formbook.features.views import SchemaMismatch
from formbook.models import boosting, ensemble, metrics
from formbook.models.answers import answer_fixtures, answer_teams
from formbook.models.boosting import BoostingParams
from formbook.models.ensemble import (
    MATCH_MODEL,
    TEAM_MODEL,
    ModelSignature,
    load_model,
    save_model,
)
from formbook.models.scoring import with_score
from formbook.models.training import find_best_round
from formbook.sources.tables import read_table, get_table_path
from tests.compare import assert_same_rows, collect_rows

TOY_SIGNATURE = ModelSignature("toy", ("x", "y"), ("yes",))
FAST_BOOSTING = BoostingParams(
    rounds=4, depth=3, rate=0.3, row_share=0.8, min_leaf_rows=2
)


@pytest.fixture(scope="module")
def toy_rows(spark):
    rng = random.Random(5)
    values = [None, math.nan, math.inf, -math.inf, 0.0, 2.0, 4.0, 6.0]
    feature_rows = [(rng.choice(values), rng.choice(values)) for _ in range(400)]
    labelled_rows = [
        (x, y, "yes" if (x is None or x > 3) != (y == 2) else "no")
        for x, y in feature_rows
    ]
    return spark.createDataFrame(labelled_rows, "x double, y double, answer string")


def test_converted_booster_scores_match_mllib(spark, toy_rows):
    def with_feature_vector(df):
        return df.withColumn(
            "features", array_to_vector(boosting.dense_features(df, TOY_SIGNATURE))
        )

    train_df = with_feature_vector(toy_rows).withColumn(
        "label", (F.col("answer") == "yes").cast("double")
    )
    booster = FAST_BOOSTING.estimator().fit(train_df)
    on_threshold_df = toy_rows.withColumns({"x": F.col("x") + 1, "y": F.col("y") + 1})
    mllib_df = booster.transform(with_feature_vector(toy_rows.union(on_threshold_df)))
    scored_df = with_score(
        mllib_df, boosting.from_mllib(spark, [booster], TOY_SIGNATURE)
    )
    scores = scored_df.select("score", vector_to_array("probability")[1]).collect()
    assert len(set(scores)) > 4
    assert all(
        actual == pytest.approx(expected, abs=1e-12) for actual, expected in scores
    )


def test_fit_is_deterministic_and_save_load_round_trips(spark, toy_rows, folder):
    model = boosting.fit(toy_rows, TOY_SIGNATURE, F.col("answer"), FAST_BOOSTING)
    assert model == boosting.fit(
        toy_rows.repartition(3), TOY_SIGNATURE, F.col("answer"), FAST_BOOSTING
    )
    save_model(spark, model, folder)
    assert load_model(spark, folder, TOY_SIGNATURE) == model
    for mismatched_signature in (
        replace(TOY_SIGNATURE, features=("y", "x")),
        replace(TOY_SIGNATURE, classes=("no",)),
    ):
        with pytest.raises(SchemaMismatch):
            load_model(spark, folder, mismatched_signature)


def test_fit_on_large_table_is_independent_of_partition_count(spark, settings):
    df = spark.range(130_000).selectExpr(
        "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y", "hash(id, 2) / 4e9 AS z"
    )
    label = F.expr("if(x + y * y > z, 'yes', 'no')")
    model_nodes = []
    for num_partitions in (2, 8):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        model = boosting.fit(
            df.repartition(num_partitions), TOY_SIGNATURE, label, FAST_BOOSTING
        )
        model_nodes.append([node for tree in model.rows for node in tree["nodes"]])
    assert_same_rows(*model_nodes)


def test_fit_rejects_empty_input(toy_rows):
    with pytest.raises(ValueError, match="no rows"):
        boosting.fit(toy_rows.limit(0), TOY_SIGNATURE, F.col("answer"), FAST_BOOSTING)


def test_load_model_rejects_missing_mismatched_and_oversized_models(
    spark, awkward_dir, monkeypatch
):
    path = get_table_path(awkward_dir, "model_trees")
    with pytest.raises(LookupError):
        load_model(spark, path, TOY_SIGNATURE)
    with pytest.raises(SchemaMismatch, match="undeclared"):
        load_model(spark, path, replace(TEAM_MODEL, features=("wins",)))
    monkeypatch.setattr(ensemble, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="nodes"):
        load_model(spark, path, TEAM_MODEL)


def test_missing_counter_defaults_to_zero_for_teams_and_raises_for_fixtures(
    spark, awkward_dir
):
    path = get_table_path(awkward_dir, "model_trees")
    online_df = read_table(spark, awkward_dir, "online_stats")
    missing_wins_df = online_df.select(*reversed(online_df.columns)).drop("wins")
    teams_df = read_table(spark, awkward_dir, "team_requests")
    model = load_model(spark, path, TEAM_MODEL)
    zero_wins_df = online_df.withColumn("wins", F.lit(0))
    assert_same_rows(
        *(
            collect_rows(answer_teams(teams_df, df, model))
            for df in (missing_wins_df, zero_wins_df)
        )
    )
    fixtures_df = read_table(spark, awkward_dir, "fixture_requests")
    with pytest.raises(SchemaMismatch, match="home_wins"):
        answer_fixtures(
            fixtures_df, missing_wins_df, load_model(spark, path, MATCH_MODEL)
        )


@pytest.mark.parametrize(
    ("losses", "best"),
    [([5, 4, 3], 3), ([5, 4, 4, 4], 2), ([5, 6, 4, 7, 7], 3), ([5, 6, 6, 1], 1)],
)
def test_best_round_is_first_minimum_before_early_stopping(losses, best):
    loss_curve = [
        Row(boost_round=round_no, test_log_loss=loss)
        for round_no, loss in enumerate(losses, start=1)
    ]
    assert find_best_round(loss_curve, patience=2) == best


@pytest.mark.parametrize(
    ("train", "test", "expected"),
    [("HHDDA", "DH", ("D", 5, 2, 0.5)), ("", "H", (None, 0, 1, None))],
)
def test_majority_baseline_breaks_ties_alphabetically(spark, train, test, expected):
    matches = [("train", result) for result in train] + [
        ("test", result) for result in test
    ]
    df = spark.createDataFrame(matches, "data_split string, result string")
    assert metrics.majority_baseline(df).collect() == [expected]


def test_class_report_scores_absent_class_as_zero(spark):
    df = spark.createDataFrame(
        [("H", "H"), ("A", "H")], "actual string, predicted string"
    )
    report = {row[0]: row[1:] for row in metrics.class_report(df).collect()}
    assert report["D"] == (0, 0, 0, 0, 0.5)
    assert report["macro"] == pytest.approx((1 / 6, 1 / 3, 2 / 9, 2, 0.5))
