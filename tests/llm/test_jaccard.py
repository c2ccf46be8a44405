import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formbook.llm import incidence, jaccard, queries, queries_sql
from formbook.llm.arrays import lengths_to_offsets
from formbook.llm.incidence import Similarity
from formbook.llm.jaccard import drop_near_duplicates, jaccard_join
from formbook.llm.sparse_product import count_overlaps
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard(rows, width=5, threshold_pct=75):
    """Return each document's shingle count, component ID and degree, plus each edge's Jaccard similarity."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    edges = {}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(sorted(shingles), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            union := len(shingles[left]) + len(shingles[right]) - overlap
        ):
            edges[left, right] = overlap / union
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return (
        sorted(
            (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
            for doc_id in shingles
        ),
        edges,
    )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(5), []
    for _ in range(12):
        base = generate_words(rng, rng.choice([8, 40, 120]))
        texts += [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(8)]
    revision, template, boilerplate = (
        generate_words(rng, 100),
        generate_words(rng, 60),
        generate_words(rng, 12),
    )
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(25)]
    texts += [
        template + [f"{i}-{j}" for j in range(num_extra)]
        for i in range(6)
        for num_extra in (2, 12)
    ]
    texts += [generate_words(rng, rng.randrange(20)) + boilerplate for _ in range(60)]
    texts += [
        list("abcdefg"),
        list("abcdefgh"),
        list("ABCDEFG"),
        list("abc"),
        list("abc"),
        list("abcd"),
    ]
    rng.shuffle(texts)
    return [
        (i, rng.choice(" \n\x0b").join(words)) for i, words in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("name", ["near_duplicate_groups", "near_duplicate_links"])
def test_near_duplicate_queries_match_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        sample_dir,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 40)])
def test_groups_counts_and_pairs_match_brute_force_with_small_blocks(
    spark, rows, monkeypatch, width, percent
):
    for name, value in {
        "ENTRIES_PER_BLOCK": 5_000,
        "SAMPLE_EVERY": 4,
        "FREQUENT_IN_SAMPLE": 3,
    }.items():
        monkeypatch.setattr(incidence, name, value)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 3)
    monkeypatch.setattr(jaccard, "TRIAL_BLOCKS", 3)
    expected, edges = brute_force_jaccard(rows, width, percent)
    result = jaccard_join(
        with_clashing_columns(documents(spark, rows)), Similarity(width, percent / 100)
    )
    assert sorted(result.groups().collect()) == [row[:3] for row in expected]
    assert sorted(result.link_counts().collect()) == expected

    canonical_ids = dict(result.membership().collect())
    expected_pairs = {
        tuple(sorted((canonical_ids[a], canonical_ids[b]))): score
        for (a, b), score in edges.items()
        if canonical_ids[a] != canonical_ids[b]
    }
    assert sorted(result.pairs().collect()) == sorted(
        (*pair, score) for pair, score in expected_pairs.items()
    )
    assert all(
        (canonical_ids[doc_id], doc_id) in edges
        for doc_id in canonical_ids
        if canonical_ids[doc_id] != doc_id
    )


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    root_ids = [
        doc_id
        for doc_id, _, component_id, _ in brute_force_jaccard(rows)[0]
        if doc_id == component_id
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter([*root_ids, None, None])
    assert set(actual) <= set(docs_df.collect())


def test_large_near_duplicate_group_is_connected_without_scanning_all_tiles(
    spark, monkeypatch
):
    rng = random.Random(6)
    tile_counts = []
    original_tile_plan = jaccard._tile_plan
    base = generate_words(rng, 300)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(
        jaccard,
        "_tile_plan",
        lambda blocks, pairs_df: tile_counts.append(pairs_df.count())
        or original_tile_plan(blocks, pairs_df),
    )
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base, 3)))
            for doc_id in range(1_600)
        ],
    )
    assert {row.component_id for row in jaccard_join(docs_df).groups().collect()} == {0}
    assert sum(tile_counts) < 3 * 1_600 / 16


def test_large_group_includes_sparsely_connected_members(spark, monkeypatch):
    rng = random.Random(14)
    base = generate_words(rng, 100)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, rng.randint(1, 4))))
        for doc_id in range(500)
    ]
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard, "TRIAL_BLOCKS", 4)
    assert sorted(jaccard_join(documents(spark, rows)).groups().collect()) == [
        row[:3] for row in brute_force_jaccard(rows)[0]
    ]


def test_empty_table_and_blank_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    result = jaccard_join(documents(spark, [(1, None), (2, ""), (3, "")]))
    assert sorted(result.link_counts().collect()) == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
    ]


SETS = st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=8)


@given(SETS, SETS, st.sampled_from([1, 9]))
def test_count_overlaps_handles_sparse_and_dense_columns(left, right, copies):
    def to_csr(sets):
        return lengths_to_offsets([len(row) for row in sets]), np.array(
            [column for row in sets for column in row]
        )

    left, right = left + left[:1] * copies, right + right[:1] * copies
    assert count_overlaps(to_csr(left), to_csr(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
