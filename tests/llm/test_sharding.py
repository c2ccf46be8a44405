from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import pytest

from formbook.llm import queries
from formbook.llm.sharding import assign_shards, write_shards
from tests.compare import query_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns


def validate_shards(assignments, rows):
    """Assert that shards are contiguous, have no gaps and cover every row. Return each shard's size in bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded
    )
    sorted_rows = sorted(assignments, key=lambda row: row.offset)
    shard_bytes = Counter()
    row_counts = Counter()
    assert [row.offset for row in sorted_rows] == list(
        accumulate((row.size for row in sorted_rows[:-1]), initial=0)
    )
    assert [row.shard for row in sorted_rows] == sorted(
        row.shard for row in sorted_rows
    )
    for row in sorted_rows:
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        shard_bytes[row.shard] += row.size
    return shard_bytes


def test_balanced_shards_balances_bytes_and_colocates_duplicate_texts(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in query_rows(sample_dir, "FROM documents")
    }
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    shards_by_text = defaultdict(set)
    shard_bytes = validate_shards(assignments, texts.items())
    assert sorted(shard_bytes) == list(range(8))
    assert all(
        abs(size - shard_bytes.total() / 8) <= max(row.size for row in assignments)
        for size in shard_bytes.values()
    )
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


def test_splits_only_duplicate_groups_larger_than_a_shard(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"{doc_id % 997:03}")
        for doc_id in range(9_000)
    ]
    assignments = assign_shards(documents(spark, rows), 7).collect()
    assert all(
        size == pytest.approx(36_000 / 7, rel=0.02)
        for size in validate_shards(assignments, rows).values()
    )
    shard_counts = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert [
        checksum for checksum, num_shards in shard_counts.items() if num_shards > 1
    ] == [crc32(b"hot")]


def test_shards_are_id_ranges_when_duplicate_grouping_is_disabled(spark):
    rows = [(doc_id, "x" * (doc_id % 2)) for doc_id in range(400)]
    assignments = sorted(
        assign_shards(documents(spark, rows), 4, group_copies=False).collect()
    )
    assert [(row.shard, row.slot) for row in assignments] == [
        divmod(doc_id, 100) for doc_id in range(400)
    ]


def test_edge_case_rows_are_assigned_slots_and_written_unchanged(spark, folder):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    validate_shards(assign_shards(docs, 8).collect(), make_edge_case_rows())
    assert Counter(
        row.document for row in write_shards(docs, folder, 3).collect()
    ) == Counter(docs.collect())


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0)
