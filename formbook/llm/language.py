"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded sample with
follow-the-regularised-leader (FTRL): in each epoch, tasks train on their own blocks of the sample and their
states are averaged (McDonald et al. 2010). Scores are calibrated by temperature scaling on held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    offsets_to_row_indices,
    pack,
    row_sums,
    run_offsets,
    unpack,
)
from formbook.llm.frames import constant, ticket
from formbook.llm.logistic import Ftrl, SparseRows, fit_temperature, softmax
from formbook.llm.tasks import (
    group_by_block,
    make_chunked_udf,
    count_codes,
    map_chunks,
    sanitize_text,
)
from formbook.llm.words import pad_with_newlines, is_letter, lower_points, iter_strips
from formbook.sources.folders import short_lived_folders
from formbook.sources.tables import stage

UNDETERMINED = "und"
LONGEST_GRAM = 3
# Limit the size of the broadcast model: with more languages, each gets fewer features.
MAX_LANGUAGES = 256
MAX_WEIGHTS = 2**22

_SLOT_BITS = 20
_CHUNK_BYTES = 2**19
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. ``max_examples`` caps the sample of distinct labelled texts, split evenly by language."""

    max_examples: int = 10_000
    max_features: int = 2**17
    epochs: int = 3
    blocks: int = 4
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class TfIdf:
    """The feature index of each n-gram hash slot (-1 if unused) and each feature's inverse document frequency."""

    feature_of_slot: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, text_count: int, max_features: int) -> TfIdf:
        """Fit on all rows of a single-column DataFrame, keeping the n-grams with the highest document frequency."""
        frequencies = count_codes(
            texts, lambda batch: _count_ngrams(batch).columns, 2**_SLOT_BITS
        )
        seen_slots = np.flatnonzero(frequencies)
        top_slots = seen_slots[
            np.argsort(-frequencies[seen_slots], kind="stable")[:max_features]
        ]
        feature_of_slot = np.full(len(frequencies), -1, np.int32)
        feature_of_slot[top_slots] = np.arange(len(top_slots))
        return cls(
            feature_of_slot,
            (1 + np.log((1 + text_count) / (1 + frequencies[top_slots]))).astype(
                np.float32
            ),
        )

    def weigh(self, counts: SparseRows) -> SparseRows:
        """Convert n-gram counts to L2-normalised TF-IDF vectors with sublinear term frequencies."""
        features = self.feature_of_slot[counts.columns]
        known_indices = np.flatnonzero(features >= 0)
        offsets = np.searchsorted(known_indices, counts.offsets)
        features = features[known_indices]
        values = (
            1 + np.log(counts.values[known_indices], dtype=np.float32)
        ) * self.idf[features]
        norms = np.sqrt(row_sums(offsets, values**2))
        return SparseRows(
            offsets, features, values / np.repeat(norms, np.diff(offsets))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of mostly zero ``weights`` for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    features: TfIdf
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``language`` and its calibrated probability, ``score``.

        Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties go to the language that sorts first. Predictions depend only on the text, so
        duplicate rows get the same result and other columns are ignored.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return_type = "struct<language: string, score: double>"
        return make_chunked_udf(
            lambda texts: broadcast_model.value._predict(texts),
            return_type,
            _CHUNK_BYTES,
        )(sanitize_text(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            counts = _count_ngrams(texts)
            has_ngrams = np.diff(counts.offsets) > 0
            margins = (
                self.features.weigh(counts)
                .times(self.weights)[has_ngrams]
                .astype(np.float64)
            )
            probabilities = softmax(margins / self.temperature)
            label_indices[has_ngrams], scores[has_ngrams] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["language", "score"]
        )


@short_lived_folders()
def train_language_model(
    docs: DataFrame,
    training: LanguageTrainingConfig = LanguageTrainingConfig(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. Return an empty model if there are none.

    Texts are deduplicated in the training sample. The model does not depend on how the input is partitioned.
    """
    labelled = docs.select(
        sanitize_text(text_column).alias("text"), F.col(label_column).alias("language")
    ).filter(F.col("language").isNotNull() & has_letter("text"))
    stats_df = labelled.groupBy("language").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    language_stats = sorted(stats_df.limit(MAX_LANGUAGES + 1).collect())
    distinct_counts = {
        language: n_distinct for language, _, n_distinct in language_stats
    }
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    max_features = min(
        training.max_features, MAX_WEIGHTS // max(len(distinct_counts), 1)
    )
    features = TfIdf.fit(
        labelled.select("text"),
        sum(n_rows for _, n_rows, _ in language_stats),
        max_features,
    )
    if not distinct_counts:
        return LanguageModel((), features, np.zeros((0, 0), np.float32), 1.0)

    examples = stage(
        _with_features(
            _sample_by_language(labelled, distinct_counts, training.max_examples),
            features,
        )
    )
    is_held_out = F.col("rank") % _CALIBRATION_EVERY == 0
    weights = _fit_weights(
        examples.filter(~is_held_out),
        (len(distinct_counts), len(features.idf)),
        training,
    )
    return LanguageModel(
        tuple(distinct_counts),
        features,
        weights,
        _calibrate(examples.filter(is_held_out), weights),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (any by default) with a score of at least ``min_score``.

    All columns are preserved. Texts without letters are always dropped. An empty model keeps all other rows.
    """
    if not model.languages:
        return docs.filter(has_letter(text_column))
    prediction = model.predict(text_column)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["language"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )


def has_letter(text: str) -> Column:
    """Return whether the text contains a Unicode letter in any script."""
    return F.col(text).rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text. A text without letters produces an empty row.

    Each run of ASCII digits, punctuation and whitespace is collapsed to a single space.
    """
    key_type = np.min_scalar_type((len(texts) << _SLOT_BITS) - 1)
    row_has_letter = np.zeros(len(texts), bool)
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for rows, code_points, n_carried in _iter_character_strips(texts):
        starts = run_offsets(rows)[:-1]
        row_has_letter[rows[starts]] |= np.logical_or.reduceat(
            is_letter(code_points), starts
        )
        keys, counts = _merge_counts(
            keys, counts, _ngram_keys(rows.astype(key_type), code_points, n_carried)
        )
    keep_mask = row_has_letter[keys >> _SLOT_BITS]
    row_offsets = np.searchsorted(
        keys[keep_mask], np.arange(len(texts) + 1) << _SLOT_BITS
    )
    return SparseRows(
        row_offsets, keys[keep_mask] & (2**_SLOT_BITS - 1), counts[keep_mask]
    )


def _iter_character_strips(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each strip's row indices, normalised code points and the number carried over from the previous strip."""
    rows = code_points = np.empty(0, np.uint32)
    for offsets, new_code_points in map(
        lower_points, iter_strips(pad_with_newlines(texts))
    ):
        rows = np.concatenate(
            [rows[1 - LONGEST_GRAM :], offsets_to_row_indices(offsets, np.uint32)]
        )
        code_points = np.concatenate([code_points[1 - LONGEST_GRAM :], new_code_points])
        n_carried = len(code_points) - len(new_code_points)
        is_separator = ~is_letter(code_points) & (code_points < 128)
        keep_mask = np.append(
            True, ~(is_separator[1:] & is_separator[:-1] & (rows[1:] == rows[:-1]))
        )
        rows = rows[keep_mask]
        code_points = np.where(is_separator, ord(" "), code_points)[keep_mask]
        yield rows, code_points, n_carried


def _ngram_keys(
    rows: np.ndarray, code_points: np.ndarray, n_carried: int
) -> np.ndarray:
    """Return a packed (row, hash slot) key for each n-gram that ends after the carried-over characters."""
    row_keys = rows << _SLOT_BITS
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for end_offset in range(LONGEST_GRAM):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[end_offset:]
        ) * np.uint32(0x9E3779B1)
        is_valid = rows[end_offset:] == rows[: len(hashes)]
        is_valid[: max(n_carried - end_offset, 0)] = False
        keys.append((row_keys[end_offset:] | hashes >> (32 - _SLOT_BITS))[is_valid])
    return np.concatenate(keys)


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add the occurrences in ``new_keys`` and return the sorted distinct keys with their updated counts."""
    new_keys.sort()
    bounds = run_offsets(new_keys)
    keys = np.concatenate([keys, new_keys[bounds[:-1]]], dtype=np.int64)
    counts = np.append(counts, np.diff(bounds))
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _sample_by_language(
    labelled: DataFrame, distinct_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Return a stratified sample of distinct texts, with a ``label`` index and a 1-based ``rank`` per language.

    ``distinct_counts`` holds the number of distinct texts per language, since duplicates share a sampling hash.
    """
    quota = max(1, max_examples // len(distinct_counts))
    label = (
        F.array_position(
            constant(list(distinct_counts), "array<string>"), F.col("language")
        ).cast("int")
        - 1
    )
    n_distinct = constant(list(distinct_counts.values()), "array<long>")[label]
    candidates = labelled.filter(ticket("text") * n_distinct < 1.2 * quota + 20).select(
        "text", label.alias("label")
    )
    window = Window.partitionBy("label").orderBy(ticket("text"))
    return (
        candidates.distinct()
        .withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= quota)
    )


def _with_features(sample: DataFrame, features: TfIdf) -> DataFrame:
    broadcast_tfidf = sample.sparkSession.sparkContext.broadcast(features)

    def featurize(texts: pa.Array) -> pa.StructArray:
        offsets, columns, values = broadcast_tfidf.value.weigh(_count_ngrams(texts))
        return pa.StructArray.from_arrays(
            [pack(offsets, columns), pack(offsets, values)], ["columns", "values"]
        )

    vector = make_chunked_udf(
        featurize, "struct<columns: binary, values: binary>", _CHUNK_BYTES
    )("text")
    return sample.select("label", "rank", vector.alias("vector")).select(
        "label", "rank", "vector.*"
    )


def _vectors(examples: pa.Table | pa.RecordBatch) -> SparseRows:
    return SparseRows(
        *unpack(examples["columns"], np.int32),
        unpack(examples["values"], np.float32)[1],
    )


def _fit_weights(
    examples: DataFrame, shape: tuple[int, int], training: LanguageTrainingConfig
) -> np.ndarray:
    state = np.zeros((2, *shape), np.float32)
    for _ in range(training.epochs):
        state = _run_epoch(examples, state, training)
    return training.learner.weights(state)


def _run_epoch(
    examples: DataFrame, state: np.ndarray, training: LanguageTrainingConfig
) -> np.ndarray:
    """Train on each block from the same initial state and return the mean of the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_block(block: pa.Table) -> pa.Table:
        interleaved = block.sort_by([("rank", "ascending"), ("label", "ascending")])
        new_state = training.learner.learn(
            broadcast_state.value,
            _vectors(interleaved),
            interleaved["label"].to_numpy(),
        )
        return pa.table({"block": block["block"][:1], "state": [new_state.tobytes()]})

    blocks = group_by_block(
        examples.withColumn("block", F.col("rank") % training.blocks), training.blocks
    )
    states = (
        blocks.applyInArrow(train_block, "block int, state binary")
        .toArrow()
        .sort_by("block")
    )
    broadcast_state.destroy()
    return unpack(states["state"], np.float32)[1].reshape(-1, *state.shape).mean(axis=0)


def _calibrate(held_back: DataFrame, weights: np.ndarray) -> float:
    def compute_margins(rows: pa.RecordBatch) -> pa.RecordBatch:
        margins = _vectors(rows).times(weights).astype(np.float64)
        packed = pack(np.arange(len(rows) + 1) * len(weights), margins.ravel())
        return pa.record_batch(
            {"label": rows["label"], "rank": rows["rank"], "margins": packed}
        )

    scored = map_chunks(
        held_back, "values", compute_margins, "label int, rank int, margins binary"
    ).toArrow()
    scored = scored.sort_by([("rank", "ascending"), ("label", "ascending")])
    margins = unpack(scored["margins"], np.float64)[1].reshape(-1, len(weights))
    return fit_temperature(margins, scored["label"].to_numpy())
