"""Check the physical plan properties that the queries need in order to scale."""

import re

import pytest

from formbook.features.datasets import build_match_dataset
from formbook.models.ensemble import ModelSignature
from formbook.models.scoring import feature_vector
from formbook.plans import (
    datasets,
    evaluation,
    features,
    lookups,
    reports,
    serving,
    store,
)
from formbook.sources.tables import read_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda query: get_executed_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        features.running_team_stats,
        features.rolling_form,
        features.head_to_head,
        lookups.point_in_time_join,
        datasets.time_split,
        reports.late_event_report,
        store.history_leak_audit,
    ],
)
def test_ordered_features_partition_by_block_without_python_udfs(plan, settings, query):
    settings({"spark.sql.shuffle.partitions": "400"})
    plan_text = plan(query)
    assert re.search(
        r"Exchange (hashpartitioning|shufflepartitionidpassthrough)\([^)]*_block",
        plan_text,
    )
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "query",
    [features.team_records, features.implied_probabilities, store.feature_view_scan],
)
def test_projections_use_single_scan_and_no_shuffle(plan, query):
    plan_text = plan(query)
    assert plan_text.count("FileScan") == 1 and "Exchange" not in plan_text


def match_features(spark, folder):
    return build_match_dataset(
        *read_tables(spark, folder, "match_events", "team_stats")
    )


@pytest.mark.parametrize("query", [lookups.point_in_time_join, match_features])
def test_point_in_time_join_scans_requests_once_and_history_twice(
    plan, settings, query
):
    settings({"spark.sql.shuffle.partitions": "200"})
    plan_text = plan(query)
    assert plan_text.count("FileScan") == 3 and "SortMergeJoin" not in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(reports.season_goal_means)
    assert "PushedFilters: [In(result, [A,D,H])]" in plan_text
    assert (
        "ReadSchema: struct<season:int,home_goals:int,away_goals:int,result:string>"
        in plan_text
    )


def test_time_split_avoids_global_sort(plan):
    assert not re.search(
        "Sort|Window|rangepartitioning", plan(evaluation.odds_log_loss)
    )


def test_online_store_is_not_broadcast_above_threshold(plan, settings):
    assert "BroadcastHashJoin" in plan(lookups.online_lookup)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    plan_text = plan(lookups.online_lookup)
    assert "Broadcast" not in plan_text and "_salt" in plan_text


def test_explain_predictions_runs_predict_and_explain_udfs_once(plan):
    udf_nodes = " ".join(
        line
        for line in plan(serving.explain_predictions).splitlines()
        if "EvalPython" in line
    )
    assert (udf_nodes.count("predict("), udf_nodes.count("explain(")) == (1, 1)


def test_feature_vector_casts_to_double_before_building_array(spark):
    df = spark.range(2).selectExpr("cast(id AS int) AS x", "nullif(id, 0) * 7 AS y")
    vectors_df = df.select(
        feature_vector(df, ModelSignature("toy", ("y", "x"), ("H",))).alias("inputs")
    )
    assert "as array<double>" not in get_executed_plan(vectors_df)
    assert vectors_df.dtypes == [("inputs", "array<double>")]
    assert [row.inputs for row in vectors_df.collect()] == [[None, 0.0], [7.0, 1.0]]
