"""Check the generic operators against Python reference implementations on inputs with skewed keys."""

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.operators import quantiles, splits
from formbook.operators.asof import as_of_join
from formbook.operators.joins import lookup_join
from formbook.operators.latest import (
    first_row_per_key,
    last_non_null_values,
    last_row_per_key,
)
from formbook.operators.ranges import MAX_BLOCKS, KeyRanges
from formbook.operators.ranking import top_n_rows
from formbook.operators.statistics import describe, distribution_shift, profile
from formbook.operators.windows import (
    SlidingAggregate,
    with_row_number,
    running_max,
    running_min,
    running_sum,
    with_windows_over_ranges,
    with_windows,
)

SERIES_SCHEMA = "key string, step int, value int"


def make_skewed_series(num_rows, seed=1):
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 6 + ["", "a", "b", "c"]
    return [
        (rng.choice(keys), step, rng.choice([None, *range(-5, 9)]))
        for step in range(num_rows)
    ]


def window_columns():
    value = F.col("value")
    return {
        "total": running_sum(value),
        "high": running_max(value),
        "low": running_min(value),
        "before": SlidingAggregate(F.sum(value), -5, -1),
        "after": SlidingAggregate(F.sum(value), 1, 3),
    }


def expected_windows(series):
    expected = {}
    for key in {row[0] for row in series}:
        steps, values = zip(*(row[1:] for row in series if row[0] == key), strict=True)
        for i, step in enumerate(steps):
            cumulative, preceding, following = (
                [value for value in window if value is not None]
                for window in (
                    values[: i + 1],
                    values[max(0, i - 5) : i],
                    values[i + 1 : i + 4],
                )
            )
            expected[step] = (
                sum(cumulative),
                max(cumulative, default=None),
                min(cumulative, default=None),
                sum(preceding) if preceding else None,
                sum(following) if following else None,
            )
    return sorted(expected.items())


def collect_windows(df):
    return sorted((row.step, tuple(row[3:])) for row in df.collect())


@pytest.mark.parametrize("count", [0, 1, 40, 2_000])
def test_windows_match_reference(spark, count):
    series = make_skewed_series(count)
    df = spark.createDataFrame(series, SERIES_SCHEMA)
    result_df = with_windows(df, ["key"], ["step"], window_columns())
    assert collect_windows(result_df) == expected_windows(series)


def test_windows_span_small_and_empty_blocks(spark):
    series = make_skewed_series(2_000)
    ranges = KeyRanges.sample(
        spark.createDataFrame(series, SERIES_SCHEMA), ["key"], ["step"]
    )
    sparse_series = random.Random(2).sample(series, 24)
    sparse_series.sort(key=lambda row: row[1])
    duplicate_cut_ranges = replace(
        ranges, cuts=tuple(cut for cut in ranges.cuts for _ in range(2))
    )
    result_df = with_windows_over_ranges(
        spark.createDataFrame(sparse_series, SERIES_SCHEMA),
        duplicate_cut_ranges,
        window_columns(),
    )
    assert collect_windows(result_df) == expected_windows(sparse_series)


def test_only_hot_keys_are_split_into_balanced_blocks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(90_000).select(
        key.alias("key"), F.lit(date(2020, 1, 1)).alias("day"), "id"
    )
    ranges = KeyRanges.sample(df, ["key"], ["day", "id"])
    block_counts = (
        ranges.with_block(df, "block").groupBy("key", "block").count().collect()
    )
    assert max(row["count"] for row in block_counts) < 90_000 / 8
    assert {row.key for row in block_counts if row.block > 0} == {-1}


def test_blocks_are_ordered_and_capped_with_many_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "100000"})
    df = spark.range(0, 1_500_000, numPartitions=8)
    blocks_df = KeyRanges.sample(df, [], ["id"]).with_block(df, "block")
    block_ids = blocks_df.toArrow()["block"].to_numpy()
    assert set(np.diff(block_ids)) == {0, 1}
    assert block_ids[-1] == pytest.approx(MAX_BLOCKS, rel=0.01)


def test_global_row_numbers_are_contiguous(spark):
    df = spark.range(5_000).select((F.col("id") * 7_919 % 5_000).alias("value"))
    result_df = with_row_number(
        df, KeyRanges.sample(df, [], ["value"]), "place", first=0
    )
    assert sorted(result_df.collect()) == [(n, n) for n in range(5_000)]


def test_as_of_join_matches_reference(spark):
    rng = random.Random(3)
    keys = ["hot"] * 12 + ["a", "b", None]
    times = [None, *range(40)]
    history = [
        tuple(map(rng.choice, (keys, times[::3], [None, 1, 2], [None, 7])))
        for _ in range(300)
    ]
    history += [("hot", 20, 0, None)] * 500
    requests = [
        (n, rng.choice([*keys, "new"]), rng.choice(times + [20] * 30))
        for n in range(900)
    ]

    def lookup_as_of(key, time):
        key_history = [
            row[1:]
            for row in history
            if None not in (key, time, row[1]) and row[0] == key
        ]
        candidates = [row for row in key_history if row[0] <= time]
        return max(
            candidates,
            key=lambda row: [-1 if v is None else v for v in row],
            default=(None,) * 3,
        )

    joined_df = as_of_join(
        spark.createDataFrame(requests, "id int, key string, time int"),
        spark.createDataFrame(history, "key string, time int, x int, y int"),
        keys=["key"],
        time="time",
        values=["x", "y"],
        request_id=["id"],
    )
    assert sorted(joined_df.collect()) == [
        (*request, *lookup_as_of(*request[1:])) for request in requests
    ]


@pytest.mark.parametrize("micros", [20_000_000, 19_999_999])
def test_as_of_join_distributes_identical_timestamps_across_partitions(
    spark, settings, micros
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    requests_df = spark.range(200_000).select(
        "id", F.lit("hot").alias("key"), F.timestamp_micros(F.lit(micros)).alias("time")
    )
    history_df = requests_df.select(
        "key", "time", F.when(F.col("id") == 100_000, 7).alias("x")
    )
    joined_df = as_of_join(
        requests_df,
        history_df,
        keys=["key"],
        time="time",
        values=["x"],
        request_id=["id"],
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id(), "x").count().collect()
    assert {row.x for row in partition_counts} == {7}
    assert max(row["count"] for row in partition_counts) < 200_000 / 5


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_lookup_join_matches_left_join_and_distributes_hot_key(
    spark, settings, threshold
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    join_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 3 > 0, F.col("id") % 500
    )
    df = spark.range(0, 20_000, numPartitions=8).select(join_key.alias("key"), "id")
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 3).alias("value")
    )
    joined_rows = (
        lookup_join(df, lookup_df, ["key"], "id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in joined_rows) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 20_000 / 3


def test_row_per_key_preserves_nulls_and_last_non_null_values_skips_them(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, None), ("b", 1, None), ("b", 1, 0)], SERIES_SCHEMA
    )
    assert sorted(last_row_per_key(df, ["key"], ["step"]).collect()) == [
        ("a", 2, None),
        ("b", 1, 0),
    ]
    assert sorted(last_non_null_values(df, ["key"], ["step"], ["value"]).collect()) == [
        ("a", 5),
        ("b", 0),
    ]
    deduplicated_df = first_row_per_key(df, ["key"], ["step"], copies=F.count("*"))
    assert sorted(deduplicated_df.collect()) == [("a", 1, 5, 2), ("b", 1, None, 2)]


def test_top_n_rows_assigns_distinct_ranks_to_duplicates(spark):
    df = spark.createDataFrame([(1,), (3,), (3,), (2,)], "value int")
    assert top_n_rows(df, [F.desc("value")], 3, "place").collect() == [
        (1, 3),
        (2, 3),
        (3, 2),
    ]


@pytest.mark.parametrize("sortable", [100_000, 10])
@pytest.mark.parametrize(
    ("count", "share"), [(0, 0.8), (1, 0.8), (20, 0.75), (1_000, 0.29), (7, 1.0)]
)
def test_time_split_boundary_can_fall_within_a_day(
    spark, monkeypatch, count, share, sortable
):
    monkeypatch.setattr(splits, "SORTABLE_ROWS", sortable)
    matches = [(date(2020, 1, 1) + timedelta(n % 3), -n) for n in range(count)]
    df = spark.createDataFrame(matches, "match_date date, seq long")
    train_size = count * round(share * 100) // 100
    expected = ["train"] * train_size + ["test"] * (count - train_size)
    assert [
        row.data_split for row in sorted(splits.time_split(df, share).collect())
    ] == expected
    assert [
        row.data_split
        for row in sorted(splits.time_split_with_row_number(df, share).collect())
    ] == expected


def test_random_split_is_exact_and_depends_only_on_keys_and_seed(spark):
    teams_df = spark.range(1_001).select(
        F.format_string("team_%04d", "id").alias("team")
    )

    def get_test_teams(df, seed):
        split_df = splits.random_split(df, "team", seed=seed)
        return {row.team for row in split_df.filter("data_split = 'test'").collect()}

    test_teams = get_test_teams(teams_df, 42)
    assert len(test_teams) == 201
    assert test_teams == get_test_teams(teams_df.repartition(5), 42)
    assert test_teams != get_test_teams(teams_df, 43)
    assert 70 < sum(team < "team_0500" for team in test_teams) < 130


@pytest.mark.parametrize("accuracy", [20, 2_000])
@pytest.mark.parametrize("count", [1, 2, 4, 11, 3_000])
def test_exact_quantiles_match_numpy_at_any_sketch_accuracy(
    spark, monkeypatch, count, accuracy
):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    rng = random.Random(count)
    rows = [
        (rng.gauss(0, 1), rng.choice([0.0, 0.0, 1.0, 2.5]), None) for _ in range(count)
    ]
    df = spark.createDataFrame(rows, "smooth double, tied double, absent double")
    levels = {
        "least": 0.0,
        "low": 0.05,
        "lower": 0.25,
        "middle": 0.5,
        "high": 0.95,
        "most": 1.0,
    }
    actual = {
        row[0]: row[1:]
        for row in quantiles.exact_quantiles(df, df.columns, levels).collect()
    }
    assert set(actual) == {"smooth", "tied"}
    for i, name in enumerate(["smooth", "tied"]):
        assert actual[name] == pytest.approx(
            np.quantile([row[i] for row in rows], [*levels.values()])
        )


def test_describe_includes_all_null_column(spark):
    df = spark.createDataFrame(
        [(float(n), None) for n in range(1, 5)], "a double, b double"
    )
    actual = {row[0]: row[1:] for row in describe(df, ["a", "b"]).collect()}
    assert actual["a"] == pytest.approx(
        (4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)
    )
    assert actual["b"] == (0, *[None] * 7)


def test_profile_counts_empty_strings_but_not_nan(spark):
    df = spark.createDataFrame(
        [("", math.nan), (None, 1.0)], "text string, number double"
    )
    assert profile(df).collect() == [
        ("text", 1, "string", 2, 1),
        ("number", 2, "double", 2, 1),
    ]


def test_distribution_shift_ignores_non_finite_values(spark):
    train = [("train", value, 1.0, None) for value in (1.0, 2.0, 2.0, 3.0, math.inf)]
    test = [("test", value, None, None) for value in (2.0, 4.0, math.nan)]
    df = spark.createDataFrame(
        train + test, "data_split string, a double, b double, c double"
    )
    assert sorted(distribution_shift(df, ["a", "b", "c"]).collect()) == [
        ("a", 4, 2, 2.0, 3.0, 0.5),
        ("b", 5, 0, 1.0, None, None),
        ("c", 0, 0, None, None, None),
    ]
