import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    lengths_to_offsets,
    pack,
    row_sums,
    iter_row_slices,
    unpack,
)
from formbook.llm.components import find_component_roots, find_local_roots
from formbook.llm.frames import bounded_sample
from formbook.llm.prefix_sums import add_prefix_sums

ROWS = st.lists(st.lists(st.integers(0, 2**16 - 1), max_size=6), max_size=8)


@given(ROWS, st.integers(0, 8))
def test_pack_unpack_round_trips_sliced_arrays(rows, skip):
    values = np.array([value for row in rows for value in row], np.uint16)
    offsets, unpacked = unpack(
        pack(lengths_to_offsets([len(row) for row in rows]), values)[skip:], np.uint16
    )
    assert [
        unpacked[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == rows[skip:]
    assert row_sums(offsets, unpacked.astype(int)).tolist() == [
        sum(row) for row in rows[skip:]
    ]


@given(ROWS)
def test_slices_cover_all_rows_within_size_limits(rows):
    chunks = [
        rows[row_slice]
        for row_slice in iter_row_slices(
            lengths_to_offsets([len(row) for row in rows]), 4, 3
        )
    ]
    assert [row for chunk in chunks for row in chunk] == rows
    assert all(
        len(chunk) == 1 or (len(chunk) <= 3 and sum(map(len, chunk)) <= 4)
        for chunk in chunks
    )


def test_prefix_sums_are_exact_with_sorted_balanced_partitions(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key"), "id"
    )
    result_df = add_prefix_sums(df, ["key", "id"], {"before": F.col("id")}).withColumn(
        "task", F.spark_partition_id()
    )
    table = result_df.toArrow()
    expected_ids = sorted(range(30_000), key=lambda n: (n % 1000 if n % 3 else -1, n))
    assert table["id"].to_pylist() == expected_ids
    assert table["before"].to_pylist() == lengths_to_offsets(expected_ids)[:-1].tolist()
    assert np.bincount(table["task"]).max() < 30_000 / 4
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
        .count("Exchange")
        == 1
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    df = spark.range(5_000)
    first, second = (
        bounded_sample(input_df, ["id"], 40).collect()
        for input_df in (df, df.repartition(7))
    )
    assert first == second and len(first) == 40


@pytest.mark.parametrize("shape", ["path", "shuffled path", "hub"])
def test_connected_components_of_path_and_star_graphs(spark, shape):
    nodes = list(range(200))
    if shape == "shuffled path":
        random.Random(2).shuffle(nodes)
    edges = (
        [(199, node) for node in nodes[:-1]]
        if shape == "hub"
        else list(zip(nodes, nodes[1:]))
    )
    edges = [(max(edge), min(edge)) for edge in [*edges, (200, 201)]]
    expected = {**dict.fromkeys(range(1, 200), 0), 201: 200}
    assert (
        dict(
            find_component_roots(
                spark.createDataFrame(edges, "node long, root long")
            ).collect()
        )
        == expected
    )
    assert find_local_roots(202, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(202)
    ]
