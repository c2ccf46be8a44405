"""Tests for tokenization, entropy coding and token files. The corrupt frames are synthetic."""

import json
import random
from functools import cache
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from formbook.llm import queries, rans, tokens
from formbook.llm.token_files import read_token_files, write_token_files
from formbook.llm.tokens import Encoder, Vocabulary
from tests.compare import query_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_words,
    with_clashing_columns,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *"ab Z1.,'\n\t\r\x0b\x1c\x85\xa0é漢Σ",
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
FRAGMENTS += map(chr, (0x301, 0x1680, 0x180E, 0x2003, 0x2029, 0x205F, 0x3000, 0x1F600))


@cache
def encoder(name):
    return Encoder(Vocabulary.load(name, 0).definition, np.dtype("<u4"))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).by_word
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(name, text).tobytes() for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 500)
    for seed in range(4):
        text = " ".join(generate_words(random.Random(seed), 200))
        assert encoder(TOKENIZER_FILES[0]).encode(pa.array([text])).to_pylist() == [
            reference_token_ids(TOKENIZER_FILES[0], text).tobytes()
        ]


def test_per_word_encoding_is_disabled_for_incompatible_tokenizer():
    definition = json.loads(Vocabulary.load(TOKENIZER_FILES[0], 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not Encoder(json.dumps(definition), np.dtype("<u2")).by_word


@pytest.fixture(scope="module")
def coded():
    rng = np.random.default_rng(0)
    sizes = [
        1,
        rans.LANES,
        rans.LANES + 1,
        rans.SEGMENT,
        rans.SEGMENT + 1,
        5 * rans.SEGMENT - 7,
    ]
    blocks = [np.minimum(rng.zipf(1.3, size), 70_000) for size in sizes]
    table = rans.FrequencyTable.from_counts(np.bincount(np.concatenate(blocks)))
    return blocks, table, rans.encode(blocks, table)


def test_blocks_round_trip_in_batch_individually_and_from_checkpoint(coded):
    blocks, table, frames = coded
    assert np.array_equal(rans.decode(frames, table), np.concatenate(blocks))
    for block, frame in zip(blocks, frames, strict=True):
        assert rans.encode([block], table) == [frame]
        assert np.array_equal(rans.decode([frame], table), block)
    assert np.array_equal(
        rans.decode(frames[-1:], table, slice(2, 4)),
        blocks[-1][2 * rans.SEGMENT : 4 * rans.SEGMENT],
    )


def test_encoded_size_is_close_to_entropy_bound(coded):
    blocks, _, frames = coded
    _, counts = np.unique(np.concatenate(blocks), return_counts=True)
    assert (
        sum(map(len, frames)) * 8
        < 1.05 * -(counts * np.log2(counts / counts.sum())).sum()
    )


def test_round_trips_single_and_rare_symbols_and_rejects_missing_symbols():
    for counts, block in (([0, 9], [1] * 99), ([10**15, 1, 0, 1], [1, 3, 0] * 99)):
        table = rans.FrequencyTable.from_counts(np.array(counts))
        assert table.frequencies.sum() == 2**rans.SCALE_BITS
        assert (
            rans.decode(rans.encode([np.array(block)], table), table).tolist() == block
        )
    with pytest.raises(ValueError, match="missing"):
        rans.encode([np.array([2])], table)


def test_decode_detects_corruption_and_mismatched_frequency_table(coded):
    _, table, frames = coded
    for offset in (0, 20, 2_000, -1):
        corrupted = bytearray(frames[-1])
        corrupted[offset] ^= 1
        with pytest.raises(rans.CorruptBlock):
            rans.decode([bytes(corrupted)], table)
    with pytest.raises(rans.CorruptBlock):
        rans.decode(frames, rans.FrequencyTable.from_counts(np.ones(70_001, np.int64)))


def test_token_file_round_trip_returns_all_documents_in_id_order(spark, sample_dir):
    docs = query_rows(sample_dir, "FROM documents ORDER BY doc_id")
    encoded = [reference_token_ids(TOKENIZER_FILES[0], doc["text"], 2) for doc in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect()) == expected
    )


def test_edge_case_rows_round_trip_in_order_and_corrupt_file_fails_checksum(
    spark, folder
):
    rows = make_edge_case_rows() + [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    write_token_files(
        with_clashing_columns(documents(spark, rows)),
        folder,
        Vocabulary.load(TOKENIZER_FILES[0], 2),
    )
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = {
        (doc_id, reference_token_ids(TOKENIZER_FILES[0], text, 2).tobytes())
        for doc_id, text in rows
    }
    assert {(row.doc_id, bytes(row.ids)) for row in actual} == expected

    files = sorted(Path(folder).glob("*/blocks/*.parquet"))
    starts = [
        start
        for file in files
        for start in pq.ParquetFile(file).read()["start"].to_pylist()
    ]
    assert len(files) > 1 and starts == sorted(starts)
    blocks = pq.ParquetFile(files[0]).read()
    pq.write_table(
        blocks.set_column(
            3, "frame", [[frame[:-1] for frame in blocks["frame"].to_pylist()]]
        ),
        files[0],
    )
    files[0].with_name(f".{files[0].name}.crc").unlink()
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, folder).collect()


def test_handles_empty_corpus_and_token_ids_wider_than_16_bits(spark, folder):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0], 70_000)
    write_token_files(documents(spark, []), folder, vocabulary)
    assert read_token_files(spark, folder).count() == 0
    write_token_files(documents(spark, [(1, "so")]), folder, vocabulary)
    assert (
        read_token_files(spark, folder).first().ids
        == reference_token_ids(TOKENIZER_FILES[0], "so", 70_000).tobytes()
    )
