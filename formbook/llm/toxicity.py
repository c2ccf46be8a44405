"""Toxicity scoring on deobfuscated text.

Labelled examples are used to select cues: words and word stems that are significantly overrepresented in
toxic texts. A text is scored by logistic regression on its top few cues and its length, so a long text
neither dilutes a strong signal nor accumulates weak ones. There is no built-in word list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.arrays import offsets_to_row_indices, places, run_offsets
from formbook.llm.deobfuscation import CharacterModel
from formbook.llm.frames import bounded_sample
from formbook.llm.logistic import fit_binary, sigmoid
from formbook.llm.tasks import make_chunked_udf, map_chunks, sanitize_text
from formbook.llm.words import (
    hash_shingles,
    split_words,
    build_word_byte_mask,
    hash_words,
)
from formbook.sources.folders import short_lived_folders
from formbook.sources.tables import stage

THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7, 8)
POOLED_CUES = 3

_MIN_TOXIC_OCCURRENCES = 3
_NUM_FEATURES = 3 + POOLED_CUES
# Z-scores for the lower bound on a cue's toxic rate. The conservative bound keeps spurious words out of the
# top cues, while the optimistic one separates words that never occur in clean texts from those that rarely do.
_CAUTIOUS, _BOLD = 3.0, 1.0
_RIDGE_PENALTY = 0.1
_LETTER_BYTES = build_word_byte_mask(range(ord("a")), range(ord("z") + 1, 128))


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training limits: ``max_examples`` caps the sample (half per label) and ``max_cues`` caps the model size."""

    max_examples: int = 30_000
    max_cues: int = 50_000


@dataclass(frozen=True)
class Cues:
    """Per-cue occurrence counts in toxic and clean examples, plus the baseline toxic rate over all words.

    A cue is a word prefix. A trailing space marks a whole-word match.
    """

    stems: pa.Array
    toxic_uses: np.ndarray
    clean_uses: np.ndarray
    toxic_share: float

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Build one feature row per deobfuscated text.

        The columns are the intercept, log length, top conservative cue strengths and maximum optimistic strength.
        Pass ``labels`` for training examples to exclude each text's own counts (leave-one-out).
        """
        text_ids, word_ids, vocabulary = _distinct_words(texts)
        word_to_cues = np.column_stack(
            [
                pc.index_in(stems, self.stems).fill_null(-1)
                for stems in _extract_stems(vocabulary)
            ]
        )
        matches = np.flatnonzero((word_to_cues.max(axis=1) >= 0)[word_ids])
        match_idx, stem_idx = np.nonzero(word_to_cues[word_ids[matches]] >= 0)
        text_idx = text_ids[matches][match_idx]
        cue_idx = word_to_cues[word_ids[matches][match_idx], stem_idx]
        toxic = self.toxic_uses[cue_idx]
        clean = self.clean_uses[cue_idx]
        if labels is not None:
            _, pair_idx, counts = np.unique(
                text_idx * len(self.stems) + cue_idx,
                return_inverse=True,
                return_counts=True,
            )
            toxic = toxic - counts[pair_idx] * labels[text_idx]
            clean = clean - counts[pair_idx] * (1 - labels[text_idx])
        strengths = np.zeros(len(matches))
        max_optimistic = np.zeros(len(texts))
        np.maximum.at(strengths, match_idx, self._strength(toxic, clean, _CAUTIOUS))
        np.maximum.at(max_optimistic, text_idx, self._strength(toxic, clean, _BOLD))

        order = np.lexsort((-strengths, text_ids[matches]))
        text_idx = text_ids[matches][order]
        rank = places(text_ids[matches][order])
        pooled = np.zeros((len(texts), POOLED_CUES))
        is_top = rank < POOLED_CUES
        pooled[text_idx[is_top], rank[is_top]] = strengths[order][is_top]
        lengths = np.bincount(text_ids, minlength=len(texts))
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(lengths), pooled, max_optimistic]
        )

    def _strength(self, toxic: np.ndarray, clean: np.ndarray, z: float) -> np.ndarray:
        """Return each cue's log-odds increase over the baseline, using the Wilson lower bound on its toxic rate."""
        total = np.maximum(toxic + clean, 1)
        lower_bound = (
            toxic + z * z / 2 - z * np.sqrt(toxic * clean / total + z * z / 4)
        ) / (total + z * z)
        rate = np.maximum(lower_bound, self.toxic_share)
        return np.log(rate / (1 - rate) * (1 - self.toxic_share) / self.toxic_share)


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation model, cue statistics and the regression weights for :meth:`Cues.features`."""

    characters: CharacterModel
    cues: Cues
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic.

        Texts that are null, empty or contain no words score 0, as do all texts if either class was
        missing from the training data. The score depends only on the text, so duplicate rows get the
        same score regardless of other columns.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_chunked_udf(
            lambda texts: broadcast_model.value._score(texts), "double"
        )(sanitize_text(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        features = self.cues.features(self.characters.restore(texts))
        is_scorable = (features[:, 1] > 0) & self.weights.any()
        return pa.array(
            np.where(is_scorable, sigmoid((features * self.weights).sum(axis=1)), 0.0)
        )


@short_lived_folders()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on those labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. Exact and near
    duplicates count once to avoid learning spurious cues. Empty inputs produce a model that scores 0.
    """
    char_model = CharacterModel.fit(docs, text_column)
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sample, sampling_rates = _sample_labels(labels_df, training.max_examples)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = stage(
        _deduplicate_examples(texts.join(F.broadcast(sample), "id"), char_model)
    )
    cues = _find_cues(examples, training.max_cues)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = cues.features(batch["text"], batch["label"].to_numpy())
        return batch.select(["label", "family"]).append_column(
            "features", pa.array(list(features))
        )

    feature_table = map_chunks(
        examples,
        "text",
        extract_features,
        "label int, family long, features array<double>",
    ).toArrow()
    feature_table = feature_table.sort_by(
        [("label", "ascending"), ("family", "ascending")]
    )
    targets = feature_table["label"].to_numpy()
    if len(set(targets)) < 2:
        return ToxicityModel(char_model, cues, np.zeros(_NUM_FEATURES))
    features = np.stack(feature_table["features"].to_numpy())
    ridge = np.array([_RIDGE_PENALTY / 100] + [_RIDGE_PENALTY] * (_NUM_FEATURES - 1))
    return ToxicityModel(
        char_model,
        cues,
        fit_binary(
            features, targets, sampling_rates.max() / sampling_rates[targets], ridge
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns and the original text."""
    return docs.filter(model.score(text_column) < threshold)


def _sample_labels(
    labels_df: DataFrame, max_examples: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of at most ``max_examples`` labelled ids and each label's sampling rate."""
    valid_df = labels_df.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    deduped_df = stage(valid_df.groupBy("id").agg(F.max("label").alias("label")))
    counts = {0: 1, 1: 1} | dict(deduped_df.groupBy("label").count().collect())
    quota = max_examples // 2
    clean, toxic = (
        bounded_sample(
            deduped_df.filter(F.col("label") == label), ["id"], quota, counts[label]
        )
        for label in (0, 1)
    )
    return clean.unionByName(toxic), np.minimum(
        1, quota / np.array([counts[0], counts[1]])
    )


def _deduplicate_examples(
    labelled_df: DataFrame, char_model: CharacterModel
) -> DataFrame:
    """Keep one deobfuscated text per label and ``family``, the shingle MinHash that near duplicates share."""
    broadcast_model = labelled_df.sparkSession.sparkContext.broadcast(char_model)

    def deobfuscate_and_hash(batch: pa.RecordBatch) -> pa.RecordBatch:
        deobfuscated = broadcast_model.value.restore(batch["text"])
        offsets, words = _tokenize(deobfuscated)
        offsets, hashes = hash_shingles(offsets, hash_words(words), 5)
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, offsets_to_row_indices(offsets), hashes.view(np.int64)
        )
        return pa.record_batch(
            {"label": batch["label"], "family": min_hashes, "text": deobfuscated}
        )

    texts = labelled_df.select("label", sanitize_text("text").alias("text"))
    deobfuscated = map_chunks(
        texts, "text", deobfuscate_and_hash, "label int, family long, text string"
    )
    return deobfuscated.groupBy("label", "family").agg(F.min("text").alias("text"))


def _find_cues(examples: DataFrame, max_cues: int) -> Cues:
    """Select the stems whose toxic rate most exceeds the baseline, ranked by z-score."""

    def count_stems(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_ids, word_ids, vocabulary = _distinct_words(batch["text"])
        total = np.bincount(word_ids, minlength=len(vocabulary))
        toxic = np.bincount(
            word_ids[batch["label"].to_numpy()[text_ids] == 1],
            minlength=len(vocabulary),
        )
        # The empty stem matches every word, so its row holds the overall totals.
        stem_arrays = [
            *_extract_stems(vocabulary),
            pc.utf8_slice_codeunits(vocabulary, 0, 0),
        ]
        table = pa.concat_tables(
            pa.table({"stem": stems, "toxic": toxic, "uses": total})
            for stems in stem_arrays
        )
        summed = (
            table.drop_null()
            .group_by("stem", use_threads=False)
            .aggregate([("toxic", "sum"), ("uses", "sum")])
        )
        return pa.record_batch(
            [column.combine_chunks() for column in summed.columns],
            ["stem", "toxic", "uses"],
        )

    partial_counts = map_chunks(
        examples, "text", count_stems, "stem string, toxic long, uses long", 2**22
    )
    toxic, total = F.col("toxic"), F.col("uses")
    stem_counts = partial_counts.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(total).alias("uses")
    )
    frequent_stems = stage(stem_counts.filter(toxic >= _MIN_TOXIC_OCCURRENCES))
    overall = frequent_stems.filter(F.col("stem") == "").first()
    base_rate = (overall.toxic + 1) / (overall.uses + 2) if overall else 0.5
    z_score = (toxic - total * base_rate) / F.sqrt(total * base_rate * (1 - base_rate))
    top_stems = (
        frequent_stems.filter(z_score > 2)
        .orderBy(z_score.desc(), "stem")
        .limit(max_cues)
        .toArrow()
    )
    toxic_counts = top_stems["toxic"].to_numpy()
    return Cues(
        top_stems["stem"].combine_chunks(),
        toxic_counts,
        top_stems["uses"].to_numpy() - toxic_counts,
        base_rate,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
    """Split deobfuscated texts into alphabetic tokens, returning row offsets and tokens."""
    return split_words(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " "),
        _LETTER_BYTES,
    )


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the row and word indices of distinct (text, word) pairs, sorted by row, plus the vocabulary."""
    offsets, words = _tokenize(texts)
    encoded = words.view(pa.string()).dictionary_encode()
    pairs = np.sort(offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy())
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & (2**32 - 1), encoded.dictionary


def _extract_stems(vocabulary: pa.StringArray) -> list[pa.StringArray]:
    """Return each whole word with a trailing space, and its prefix at each stem length (null if too short)."""
    lengths = pc.utf8_length(vocabulary)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(vocabulary, " ", ""), *prefixes]
