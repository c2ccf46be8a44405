"""Tests for toxicity filtering. The insults and their obfuscated spellings are synthetic test data."""

import random
from collections import Counter
from itertools import product
from unittest.mock import patch
from zlib import crc32

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from formbook.llm import deobfuscation, queries
from formbook.llm.toxicity import (
    THRESHOLD,
    ToxicityTrainingConfig,
    drop_toxic,
    train_toxicity_model,
)
from formbook.llm.words import lowercase_code_points
from tests.compare import query_rows
from tests.llm.corpus import (
    measure_peak_memory_per_byte,
    documents,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)

INSULTS = ("idiot", "loser", "stupid", "trash", "moron")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "5tup!d": "stupid",
    "tr@sh!": "trash!",
    "m o r o n": "moron",
    "s.t.u.p.i.d": "stupid",
    "id-iot": "idiot",
    "looooserrrr": "loser",
    "7 r 4 $ h": "trash",
    "m0000r0n": "moron",
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows, labels = random.Random(8), [], []
    for doc_id in range(500):
        words = generate_words(rng, rng.choice([10, 80, 400])) + rng.sample(
            INSULTS, 0 if doc_id % 5 else 2
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9_000, 0),
        (-7, 0),
        (-7, 0),
        (2, 7),
        (123_456, 1),
    ]
    return documents(spark, rows + make_edge_case_rows()), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*map(with_clashing_columns, corpus))


def scores(spark, model, texts):
    scores_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scores_df.collect())]


def test_toxicity_scores_has_high_recall_and_few_false_positives_on_held_out_documents(
    spark, sample_dir
):
    labelled = query_rows(sample_dir, "FROM documents LEFT JOIN labels USING (doc_id)")
    true_labels = {row["doc_id"]: row["toxic"] for row in labelled}
    actual = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in actual if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )


def test_deobfuscation_restores_words_and_leaves_plain_text_unchanged(model):
    plain_texts = ["", "thing on 2024, (heer) 3.5 | sh!", "щика 漢字", "a\nb"]
    texts = [f"heer {obfuscated} thing" for obfuscated in OBFUSCATIONS] + plain_texts
    expected = [f"heer {word} thing" for word in OBFUSCATIONS.values()] + plain_texts
    assert model.characters.restore(pa.array(texts)).to_pylist() == expected


@hypothesis.settings(deadline=None)
@hypothesis.given(st.text("io1t0 .$", max_size=6))
def test_lattice_search_finds_minimum_cost_path(model, text):
    code_points = lowercase_code_points(pa.array([text]))[1]
    lattice = [[(code_point, 0.0)] for code_point in code_points]
    for position, candidates, costs in zip(
        *deobfuscation._build_lattice(code_points), strict=True
    ):
        lattice[position] = [
            arc
            for arc in zip([*candidates[:-1], None], costs, strict=True)
            if np.isfinite(arc[1])
        ]
    min_costs = {}
    for path in product(*lattice):
        decoded = "".join(chr(code_point) for code_point, _ in path if code_point)[1:-1]
        cost = (
            sum(arc_cost for _, arc_cost in path)
            + model.characters.costs[
                deobfuscation._encode_ngrams(pa.array([decoded]))
            ].sum()
        )
        min_costs[decoded] = min(min_costs.get(decoded, np.inf), cost)
    assert min_costs[
        model.characters.restore(pa.array([text]))[0].as_py()
    ] == pytest.approx(min(min_costs.values()), abs=1e-3)


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.text("ioT1é0  .\n", max_size=20), min_size=1, max_size=3),
    st.integers(1, 9),
)
@hypothesis.example(["T", "T T"], 1)
def test_deobfuscation_is_independent_of_chunk_size(model, texts, chunk_bytes):
    with patch("formbook.llm.words.STRIP_BYTES", chunk_bytes):
        assert model.characters.restore(
            pa.array(texts)
        ) == model.characters._restore_strip(pa.array(texts))


def test_deobfuscation_has_bounded_peak_memory_on_long_text(model):
    assert (
        measure_peak_memory_per_byte(
            model.characters.restore, "the other thing, " * 600_000
        )
        < 6
    )


def test_insults_score_the_same_regardless_of_obfuscation_or_position(spark, model):
    clean = " ".join(generate_words(random.Random(9), 3_000))
    actual = scores(
        spark,
        model,
        [
            clean,
            f"{clean} idiot loser",
            f"{clean} 1d10t l o s e r",
            f"iiidiot L0SER {clean}",
        ],
    )
    assert actual[0] < 0.1
    assert actual[1] == actual[2] == actual[3] > THRESHOLD


def test_drop_toxic_keeps_clean_and_edge_case_rows_unchanged(spark, corpus, model):
    docs = with_clashing_columns(corpus[0])
    expected = [row for row in docs.collect() if row.doc_id not in range(0, 500, 5)]
    assert Counter(drop_toxic(docs, model).collect()) == Counter(expected)
    assert scores(spark, model, [None, "", "123"]) == [0, 0, 0]
    assert max(scores(spark, model, ["a1" * 100_000, "a " * 100_000])) < THRESHOLD


def test_training_on_capped_sample_is_independent_of_partitioning(corpus, settings):
    baseline = train_toxicity_model(*corpus, ToxicityTrainingConfig(max_examples=160))
    settings({"spark.sql.shuffle.partitions": "3"})
    retrained = train_toxicity_model(
        *(df.repartition(5) for df in corpus), ToxicityTrainingConfig(max_examples=160)
    )
    assert baseline.cues.stems.equals(retrained.cues.stems) and np.array_equal(
        baseline.weights, retrained.weights
    )


def test_model_learns_from_few_toxic_examples(spark):
    rng = random.Random(10)
    texts = [
        " ".join(
            generate_words(rng, 60) + rng.sample(INSULTS[:3], 0 if doc_id % 6 else 2)
        )
        for doc_id in range(96)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(36)],
        "doc_id long, toxic int",
    )
    actual = scores(
        spark,
        train_toxicity_model(documents(spark, enumerate(texts)), labels),
        texts[36:],
    )
    assert [score >= THRESHOLD for score in actual] == [i % 6 == 0 for i in range(60)]


def test_score_is_zero_unless_training_data_has_both_classes(spark, corpus):
    docs, labels = corpus
    for training_data in (
        (docs.limit(0), labels.limit(0)),
        (docs, labels.filter("toxic = 1")),
    ):
        assert scores(spark, train_toxicity_model(*training_data), ["idiot loser"]) == [
            0
        ]
