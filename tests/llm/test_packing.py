import math
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm import queries
from formbook.llm.bin_packing import best_fit_decreasing, pack_bins, reduce_by_dominance
from formbook.llm.packing import assemble_sequences, pack_documents
from formbook.llm.tokens import Vocabulary
from tests.compare import query_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    with_clashing_columns,
)

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 30


def histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


@cache
def fewest_bins(sizes, room=0):
    """Return the minimum number of new bins by exhaustive search, given `room` free capacity in the open bin."""
    bin_counts = (
        fewest_bins(
            sizes[:i] + sizes[i + 1 :], (room if size <= room else CAPACITY) - size
        )
        + (size > room)
        for i, size in enumerate(sizes)
    )
    return min(bin_counts, default=0)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(4, 24), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining_counts = reduce_by_dominance(histogram(sizes))
    remaining_sizes = tuple(
        np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    )
    assert sum(bins.count for bins in fixed_bins) + fewest_bins(
        remaining_sizes
    ) == fewest_bins(tuple(sorted(sizes)))


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed_bins, remaining_counts = reduce_by_dominance(
        histogram([29, 20, 10, 16, 8, 6]) * 10**12
    )
    assert [(bins.items, bins.count) for bins in fixed_bins] == [
        (((29, 1),), 10**12),
        (((20, 1), (10, 1)), 10**12),
        (((16, 1), (8, 1), (6, 1)), 10**12),
    ]
    assert not remaining_counts.any()


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    counts = histogram(sizes)
    assert sorted(
        bins.load for bins in best_fit_decreasing(counts) for _ in range(bins.count)
    ) == sorted(loads)
    packed_sizes = [
        size
        for bins in pack_bins(counts)
        for size, count in bins.items * bins.count
        for _ in range(count)
    ]
    assert sorted(packed_sizes) == sorted(sizes)


def expected_pieces(rows, capacity):
    encoded = [
        (doc_id, reference_token_ids(TOKENIZER_FILE, text, 0)) for doc_id, text in rows
    ]
    return Counter(
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            crc32(ids[start : start + capacity]),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


def validate_sequences(pieces, rows, capacity):
    assert Counter((*row[:4], row.ids_crc32) for row in pieces) == expected_pieces(
        rows, capacity
    )
    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        *offsets, total_length = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets and total_length <= capacity
    return sequences


def test_packed_sequences_covers_all_pieces_with_near_optimal_sequence_count(
    spark, sample_dir
):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in query_rows(sample_dir, "FROM documents")
    ]
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert (
        len(validate_sequences(pieces, rows, 2048))
        <= math.ceil(sum(row.length for row in pieces) / 2048) + 1
    )


def test_packs_and_assembles_edge_case_rows_and_equal_length_documents(spark):
    rows = (
        make_edge_case_rows()
        + [(doc_id, "the same few words") for doc_id in range(3_000)]
        + [(-1, "a " * 63)]
    )
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows)),
        Vocabulary.load(TOKENIZER_FILE, 0),
        64,
    )
    sequences = validate_sequences(packed_df.collect(), rows, 64)
    assembled = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    vocabulary = Vocabulary.load(TOKENIZER_FILE, 0)
    assert pack_documents(documents(spark, []), vocabulary, 8).count() == 0
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), vocabulary, 0)
