"""Tests for histogram-based boosting on binned blocks, which is used for large tables."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.jobs import lifecycle, training
from formbook.models import binned, boosting, histograms, recipes, trees
from formbook.models.boosting import BoostingParams
from formbook.models.ensemble import ModelSignature, load_model
from formbook.models.scoring import loss_by_round
from formbook.models.training import train_and_save
from formbook.models.trees import Node
from formbook.sources.tables import get_table_path

TOY_SIGNATURE = ModelSignature("toy", ("x", "y", "z"), ("H", "D", "A"))
FAST_BOOSTING = BoostingParams(rounds=2, depth=3, rate=0.3, min_leaf_rows=60)
FAST_MATCH_RECIPE = recipes.MATCH_RECIPE.with_settings(
    rounds=2, depth=2, min_leaf_rows=5
)


def make_toy_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id",
        "if(id % 11 = 0, null, if(id % 13 = 0, double('nan'), hash(id) / 2e9)) AS x",
        "if(id % 17 = 0, double('inf'), if(id % 19 = 0, double('-inf'), hash(id, 1) / 2e9)) AS y",
        "pmod(hash(id, 2), 7) AS z",
        "hash(id, 3) / 1e9 AS luck",
        "if(nanvl(nvl(x, 1), 1) + z / 7 + luck > 1, 'H', if(tanh(y) + luck > 0, 'D', 'A')) AS result",
    )


def fit(df, params=FAST_BOOSTING):
    return boosting.fit(df, TOY_SIGNATURE, F.col("result"), params)


@pytest.fixture
def passes(monkeypatch):
    """Force binned training and record the partition count of each pass over the blocks."""
    partition_counts = []
    original_measure = binned._measure
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    monkeypatch.setattr(
        binned,
        "_measure",
        lambda *args: partition_counts.append(args[0].getNumPartitions())
        or original_measure(*args),
    )
    return partition_counts


def test_binned_trees_match_mllib(spark, monkeypatch):
    df = make_toy_df(spark, 4_001)
    params = replace(FAST_BOOSTING, rounds=6)
    expected = fit(df, params)
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    monkeypatch.setattr(binned, "_ROUNDS_PER_CHECKPOINT", 4)
    model = fit(df, params)
    assert model.signature == expected.signature
    for actual_tree, expected_tree in zip(model.rows, expected.rows, strict=True):
        for node in expected_tree["nodes"]:
            approx_field = "gain" if node["feature"] else "leaf_value"
            node[approx_field] = pytest.approx(node[approx_field], rel=1e-5, abs=1e-5)
        assert actual_tree == expected_tree


def test_large_low_cardinality_table_trains_on_all_rows(spark, monkeypatch):
    monkeypatch.delattr(BoostingParams, "estimator")
    df = spark.range(240_000).selectExpr(
        "id % 3 AS x", "0 AS y", "null AS z", "substr('HDA', x + 1, 1) AS result"
    )
    roots = [tree["nodes"][0] for tree in fit(df).rows]
    assert {(root["feature"], root["cover"]) for root in roots} == {("x", 240_000)}


def test_last_only_loss_matches_final_round_of_full_curve(spark, passes):
    df = make_toy_df(spark, 1_000).withColumn(
        "data_split", F.expr("if(id < 800, 'train', 'test')")
    )
    args = df, fit(df), F.col("result")
    [last_round] = loss_by_round(*args, last_only=True).collect()
    assert tuple(last_round) == pytest.approx(
        tuple(max(loss_by_round(*args).collect())), rel=1e-12
    )


def test_task_count_scales_with_rows_without_changing_model(spark, passes, monkeypatch):
    df = make_toy_df(spark, 3_400)
    binary_signature = replace(TOY_SIGNATURE, classes=("H",))
    expected = boosting.fit(df, binary_signature, F.col("result"), FAST_BOOSTING)
    monkeypatch.setattr(binned, "ROWS_PER_TASK", 200)
    assert (
        boosting.fit(
            df.repartition(19), binary_signature, F.col("result"), FAST_BOOSTING
        )
        == expected
    )
    assert passes[-1] >= 17


def test_all_classes_share_one_pass_per_tree_level(spark, passes):
    model = fit(make_toy_df(spark, 2_000))
    assert len(passes) == FAST_BOOSTING.rounds * FAST_BOOSTING.depth
    assert [tree["nodes"][0]["cover"] for tree in model.rows] == [
        2_000
    ] * FAST_BOOSTING.rounds * len(TOY_SIGNATURE.classes)


def test_scores_tree_with_more_than_256_leaves():
    def build_balanced_tree(low, high):
        middle = (low + high) // 2
        return (
            Node(1, low)
            if middle == low
            else Node(
                1,
                0,
                0,
                middle,
                False,
                build_balanced_tree(low, middle),
                build_balanced_tree(middle, high),
            )
        )

    assert build_balanced_tree(0, 700).leaf_values(
        np.arange(700.0)[None]
    ).tolist() == list(range(700))


def test_challenger_training_limits_rows_per_task(
    spark, awkward_dir, folder, passes, monkeypatch
):
    monkeypatch.setattr(binned, "ROWS_PER_TASK", 100)
    input_paths = get_table_path(awkward_dir, "match_events"), get_table_path(
        awkward_dir, "team_stats"
    )
    result = lifecycle._train_and_promote_challenger(
        spark, *input_paths, folder, FAST_MATCH_RECIPE
    )
    assert result["test_log_loss"] > 0 and 100 * min(passes) >= 4 * (
        result["test_rows"] - 1
    )


def test_early_stopping_resumes_from_first_half_of_rounds(spark, folder, passes):
    df = make_toy_df(spark, 3_000).withColumn(
        "data_split", F.expr("if(id < 2000, 'train', 'test')")
    )
    params = replace(FAST_BOOSTING, rounds=6, depth=1, row_share=0.8)
    saved_model = train_and_save(
        df, recipes.Recipe(TOY_SIGNATURE, params), folder, patience=4
    )
    assert len(passes) == params.rounds and saved_model.boost_rounds[-1] > 3
    assert saved_model == fit(df.filter("data_split = 'train'"), params).up_to(
        saved_model.boost_rounds[-1]
    )


def test_match_model_uses_all_training_rows_and_limits_rows_per_task(
    spark, awkward_dir, folder, passes, monkeypatch
):
    monkeypatch.setattr(binned, "ROWS_PER_TASK", 100)
    input_paths = get_table_path(awkward_dir, "match_events"), get_table_path(
        awkward_dir, "team_stats"
    )
    train_count = (
        training.train_match(spark, *input_paths, folder, recipe=FAST_MATCH_RECIPE)
        .filter("data_split = 'train'")
        .count()
    )
    assert {
        tree["nodes"][0]["cover"]
        for tree in load_model(spark, folder, FAST_MATCH_RECIPE.signature).rows
    } == {train_count}
    assert 100 * min(passes) >= train_count


def test_subsamples_rows_per_tree_and_columns_per_split(spark, passes):
    df = make_toy_df(spark, 5_000)
    params = replace(FAST_BOOSTING, rounds=4, depth=1, row_share=0.8, column_share=0.3)
    model = fit(df, params)
    roots = [tree["nodes"][0] for tree in model.only("A").rows]
    assert [root["cover"] for root in roots] == pytest.approx([4_000] * 4, rel=0.03)
    assert (
        len({root["cover"] for root in roots}) > 1
        and len({root["feature"] for root in roots}) > 1
    )
    assert model == fit(df.repartition(3), params) != fit(df, replace(params, seed=7))


def test_run_all_serves_predictions_from_binned_model(
    spark, awkward_dir, folder, passes
):
    input_paths = get_table_path(awkward_dir, "match_files"), get_table_path(
        awkward_dir, "fixture_requests"
    )
    predictions = (
        lifecycle.run_all(spark, *input_paths, folder, FAST_MATCH_RECIPE)
        .filter("status = 'ok'")
        .collect()
    )
    assert (
        0
        < len(passes)
        <= FAST_MATCH_RECIPE.boosting.rounds * FAST_MATCH_RECIPE.boosting.depth
    )
    assert predictions and all(
        row.p_home + row.p_draw + row.p_away == pytest.approx(1) for row in predictions
    )


@pytest.fixture
def cached(monkeypatch):
    """Force binned training and record the storage level and blocks read by each pass."""
    snapshots, original_measure = [], binned._measure

    def measure_spy(blocks, *args):
        original_measure(blocks, *args)
        snapshots.append((blocks.getStorageLevel(), blocks.collect()))

    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    monkeypatch.setattr(binned, "_measure", measure_spy)
    return snapshots


def test_blocks_are_cached_deserialized_for_every_pass(spark, cached):
    fit(make_toy_df(spark, 500), replace(FAST_BOOSTING, rounds=5, depth=1))
    assert [level.deserialized and level.useDisk for level, _ in cached] == [True] * 5


def test_block_byte_size_is_bounded_for_wide_rows():
    chunk = bytes(22 * 10_000), bytes(2 * 10_000), bytes(4 * 10_000)
    blocks = list(histograms.to_blocks(22, 3, [chunk] * 13))
    assert sum(len(labels) for _, labels, _, _ in blocks) == 130_000
    assert (
        max(
            sum(array.nbytes for array in (*rest, *margins))
            for *rest, margins in blocks
        )
        <= 2_000_000
    )


@pytest.mark.parametrize(("row_share", "row_bytes"), [(1.0, 8), (0.8, 12)])
def test_blocks_include_sampling_keys_only_when_subsampling_rows(
    spark, cached, row_share, row_bytes
):
    params = replace(FAST_BOOSTING, rounds=1, depth=1, row_share=row_share)
    boosting.fit(
        make_toy_df(spark, 500),
        replace(TOY_SIGNATURE, classes=("H",)),
        F.col("result"),
        params,
    )
    [(_, blocks)] = cached
    assert (
        sum(array.nbytes for *rest, margins in blocks for array in (*rest, *margins))
        == 500 * row_bytes
    )


@pytest.mark.parametrize(("classes", "jointly"), [(1, False), (3, False), (3, True)])
@pytest.mark.parametrize("centre", [0, -900, 900])
def test_log_losses_from_margins_match_losses_from_probabilities(
    classes, jointly, centre
):
    rng = np.random.default_rng(0)
    margins = rng.normal(centre, 2, (classes, 200))
    labels = rng.integers(-1, classes, 200, dtype="i4")
    margins[0, :20] -= 2_000
    probs = trees.compute_probabilities(margins, jointly)
    true_class_probs = [
        probs[label, row] if label >= 0 else 1 - probs[0, row]
        for row, label in enumerate(labels)
    ]
    with np.errstate(over="raise", invalid="raise", divide="raise"):
        losses = trees.compute_log_losses(margins, jointly, labels, 1e-15)
    assert losses == pytest.approx(
        -np.log(np.maximum(true_class_probs, 1e-15)), abs=1e-10
    )


def test_classes_with_same_nodes_share_row_to_node_assignment(monkeypatch):
    rng, num_rows = np.random.default_rng(0), 45_000
    bins = rng.integers(32, size=(3, num_rows), dtype="u1")
    labels = rng.integers(3, size=num_rows, dtype="i1")
    block = (
        bins,
        labels,
        rng.integers(2**32, size=num_rows, dtype="u4"),
        list(rng.random((3, num_rows), "f4")),
    )
    histogram_args = [[Node(1, 0.5)], [], [Node(1, -0.25)]], 12_345, 0.8, block
    expected = {
        class_idx: dict(histograms.histograms({class_idx: [()]}, *histogram_args))[
            class_idx
        ].tolist()
        for class_idx in range(3)
    }
    calls = []
    original_node_numbers = histograms._node_numbers
    monkeypatch.setattr(
        histograms,
        "_node_numbers",
        lambda *args: calls.append(args) or original_node_numbers(*args),
    )
    batched = histograms.histograms(
        {class_idx: [()] for class_idx in range(3)}, *histogram_args
    )
    assert {class_idx: sums.tolist() for class_idx, sums in batched} == expected
    assert len(calls) == 1
