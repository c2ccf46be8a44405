import math

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm import neighbours, queries
from formbook.llm.neighbours import (
    SIGNIFICANCE,
    DimensionScan,
    find_nearest_neighbours,
    compute_recall,
    tune_probes,
)
from formbook.llm.vector_index import IndexConfig, build_index
from tests.compare import query_rows
from tests.llm.corpus import with_clashing_columns


def table(spark, rows, element_type=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_neighbours(vectors, query_ids):
    """Map each query ID to all other vector IDs and their cosine similarities, most similar first."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ranked = {}
    for query_id in query_ids:
        cosines = (normalized * normalized[ids == query_id]).sum(axis=1)
        ranked[query_id] = {
            int(ids[i]): cosines[i]
            for i in np.lexsort((ids, -cosines))
            if ids[i] != query_id
        }
    return ranked


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(11)
    points = rng.normal(size=(25, 100))[np.arange(2_000) % 25] + 0.4 * rng.normal(
        size=(2_000, 100)
    )
    points[::3] = points[0] * 2.0 ** (np.arange(667)[:, None] % 160 - 80)
    return dict(enumerate(points.astype(np.float32)))


def test_embedding_neighbours_reaches_90_percent_recall_with_exact_scores(
    spark, sample_dir
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in query_rows(sample_dir, "FROM embeddings")
    }
    ground_truth = brute_force_neighbours(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 50 == 0)
    )
    actual = sorted(queries.embedding_neighbours(spark, sample_dir).collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in ground_truth for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id][row.vec_id], abs=1e-14)
        for row in actual
    )
    assert sum(
        row.vec_id in list(ground_truth[row.query_id])[:5] for row in actual
    ) >= 0.9 * len(actual)


def test_tuned_probes_reach_target_recall_for_new_queries_on_unclustered_data(spark):
    vectors_df = table(
        spark,
        enumerate(
            np.random.default_rng(13).normal(size=(20_000, 48)).astype(np.float32)
        ),
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    exact_df = find_nearest_neighbours(
        index, queries_df, 5, len(index.space.centres), math.inf
    )
    assert (
        compute_recall(find_nearest_neighbours(index, queries_df, 5), exact_df) >= 0.965
    )


def test_parallel_vectors_are_split_across_partitions_and_ties_break_by_lowest_id(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 16)
    vectors_df = table(spark, clustered.items())
    index = build_index(vectors_df, IndexConfig(part_values=100 * 40))
    queries_df = vectors_df.filter("vec_id % 37 = 0")
    exact_df = find_nearest_neighbours(
        index, queries_df, 5, len(index.space.centres), math.inf
    )
    ground_truth = brute_force_neighbours(clustered, range(0, 2_000, 37))
    assert index.parts_of_shelf.max() >= 4
    assert [row.vec_id for row in sorted(exact_df.collect())] == [
        vec_id for ranked in ground_truth.values() for vec_id in list(ranked)[:5]
    ]
    num_probes = tune_probes(index, 5)
    assert num_probes < len(index.space.centres) / 4
    assert (
        compute_recall(
            find_nearest_neighbours(index, queries_df, 5, num_probes), exact_df
        )
        >= 0.9
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_identical_vectors_are_deduplicated_in_index_and_returned_in_id_order(
    spark, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = np.random.default_rng(14)
    unique_vectors = rng.normal(size=(150, 8)).astype(np.float32)
    vectors = {
        vec_id: unique_vectors[rng.integers(150) if vec_id % 3 else 0]
        for vec_id in range(900)
    }
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df)
    assert (
        index.list_sizes.sum()
        == 900 - index.copies.count()
        == len({vector.tobytes() for vector in vectors.values()})
    )
    actual = sorted(
        find_nearest_neighbours(
            index, vectors_df, 5, len(index.space.centres), math.inf
        ).collect()
    )
    assert [row.vec_id for row in actual] == [
        vec_id
        for ranked in brute_force_neighbours(vectors, vectors).values()
        for vec_id in list(ranked)[:5]
    ]


def test_adaptive_pruning_reads_under_half_the_blocks_of_exact_pruning(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(25, 256))[np.arange(2_000) % 25] + rng.normal(
        size=(2_000, 256)
    )
    index = build_index(table(spark, enumerate(points), pa.float64()))
    query_table = (
        index.rows.filter("id < 100").toArrow().append_column("cutoff", [[-2.0] * 100])
    )
    scans = [
        DimensionScan(index.space, query_table, 5, significance)
        for significance in (SIGNIFICANCE, math.inf)
    ]
    adaptive, exact = (scan.run(index.segments.toArrow()) for scan in scans)
    assert len(
        adaptive.join(exact, ["query_id", "id"], join_type="left semi")
    ) >= 0.99 * len(exact)
    assert scans[0].blocks_read < scans[1].blocks_read / 2


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1e200, 0.0]),
        (1, [0.0, 1e-200]),
        (2, [-3.0, 0.0]),
        (2, [-3.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, rows + list(enumerate(invalid, start=10)), pa.float64())
    )
    actual = sorted(
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 5).collect()
    )
    assert actual == [
        (0, 1, 1, 0),
        (0, 2, 2, -1),
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 0, -1),
    ]


def test_empty_input_and_single_vector_return_no_neighbours(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert (
            find_nearest_neighbours(build_index(vectors_df), queries_df, 5).count() == 0
        )
