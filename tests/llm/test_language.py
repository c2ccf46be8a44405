import random
import re
from collections import Counter
from dataclasses import replace
from statistics import mean
from unittest.mock import patch
from zlib import crc32

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formbook.llm import language, queries
from formbook.llm.language import (
    LanguageTrainingConfig,
    filter_by_language,
    train_language_model,
)
from formbook.llm.logistic import Ftrl, fit_temperature, softmax
from tests.compare import query_rows
from tests.llm.corpus import (
    SYLLABLES,
    measure_peak_memory_per_byte,
    documents,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    langs = [lang for lang in SYLLABLES for _ in range(30)]
    rows = [
        (doc_id, " ".join(generate_words(rng, 40, lang)), lang)
        for doc_id, lang in enumerate(langs)
    ]
    return documents(
        spark,
        [
            *rows,
            *rows[:5],
            (900, None, "north"),
            (901, "404", "numbers"),
            *make_edge_case_rows(),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(with_clashing_columns(labelled))


def predictions(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_dir
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in query_rows(sample_dir, "FROM documents")
    }
    actual = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in actual
    )
    held_out = [row for row in actual if row.held_out]
    accuracy = mean(row.lang_pred == true_labels[row.doc_id] for row in held_out)
    assert accuracy > 0.99
    assert mean(row.score for row in held_out) == pytest.approx(accuracy, abs=0.05)


def test_texts_without_letters_are_undetermined_and_excluded_from_training(
    spark, model
):
    assert model.languages == tuple(sorted(SYLLABLES))
    assert (
        predictions(spark, model, [None, "", " \n", "12 + 3", "\N{GRINNING FACE}"])
        == [("und", 0.0)] * 5
    )
    assert all(
        lang in model.languages for lang, _ in predictions(spark, model, ["x", "漢字"])
    )


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, model):
    rng = random.Random(4)
    text = " ".join(
        generate_words(rng, 2_000, "north") + generate_words(rng, 200_000, "east")
    )
    single = predictions(spark, model, [text])
    batched = predictions(spark, model, [text, None, "que", text.upper()] * 3)
    assert single[0][0] == "east"
    assert batched[0] == batched[3] == single[0]


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.text("aBé漢€ .1\n", max_size=12), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_ngrams_are_counted_once_regardless_of_chunk_boundaries(texts, chunk_bytes):
    unchunked = language._count_ngrams(pa.array(texts))
    with patch("formbook.llm.words.STRIP_BYTES", chunk_bytes):
        assert all(
            map(np.array_equal, language._count_ngrams(pa.array(texts)), unchunked)
        )
    for text, counts in zip(
        texts, np.split(unchunked.values, unchunked.offsets[1:-1]), strict=True
    ):
        normalized = (
            re.sub(r"[ .1\n]+", " ", f" {text.lower()} ")
            if any(map(str.isalpha, text))
            else ""
        )
        ngrams = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert counts.sum() == ngrams.total() and len(counts) <= len(ngrams)


def test_ngram_counting_has_bounded_peak_memory_on_long_text():
    assert (
        measure_peak_memory_per_byte(
            language._count_ngrams, "the other thing, " * 600_000
        )
        < 10
    )


def test_training_is_independent_of_partitioning(labelled, model, settings):
    settings({"spark.sql.shuffle.partitions": "3"})
    retrained = train_language_model(labelled.repartition(5))
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_duplicates_do_not_count_towards_per_language_sample_quota(spark):
    rng = random.Random(5)
    examples = [
        (" ".join(generate_words(rng, 20, lang)), lang)
        for lang in SYLLABLES
        for _ in range(200)
    ]
    docs = documents(
        spark,
        [
            (doc_id, *example)
            for doc_id, example in enumerate(examples + examples[:1] * 5_000)
        ],
    )
    with patch.object(
        language, "_with_features", wraps=language._with_features
    ) as with_features_spy:
        train_language_model(docs, LanguageTrainingConfig(max_examples=150))
    sample = with_features_spy.call_args.args[0].collect()
    assert Counter(row.label for row in sample) == {0: 50, 1: 50, 2: 50}
    assert len({row.text for row in sample}) == 150


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = train_language_model(
        labelled, replace(LanguageTrainingConfig(), learner=Ftrl(l1=0.1))
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) * 0.8
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_filter_returns_unchanged_rows_for_requested_languages(labelled, model):
    docs = with_clashing_columns(labelled)
    filtered_df = filter_by_language(docs, model, ("east",))
    assert sorted(filtered_df.collect()) == sorted(
        docs.filter("lang = 'east'").collect()
    )


def test_model_trained_without_labels_drops_only_texts_without_letters(spark, labelled):
    for docs in (
        labelled.limit(0),
        labelled.withColumn("lang", F.lit(None).cast("string")),
    ):
        empty_model = train_language_model(docs)
        assert predictions(spark, empty_model, ["words"]) == [("und", 0.0)]
    filtered_df = filter_by_language(
        documents(spark, [(1, "words"), (2, "12"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_training_accepts_single_example_and_rejects_too_many_languages(
    spark, labelled, monkeypatch
):
    assert predictions(
        spark, train_language_model(documents(spark, [(1, "a", "xx")])), ["b"]
    ) == [("xx", 1.0)]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(labelled)
