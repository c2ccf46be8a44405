"""Detect benchmark contamination in a corpus using a prefix-filtered set containment join.

Each benchmark window is treated as a set of short word shingles. A match requires full containment, so the
prefix filter needs only the window's rarest shingle, and only that shingle is joined with the corpus. Length
and positional filters prune candidates where the window cannot fit, and the rest are verified by exact match.

Document texts are scanned once and never shuffled. A fixed-size prefilter, independent of the benchmark size,
identifies shingles that may occur in the benchmark, and only passages made of those shingles reach the join.
A more saturated prefilter produces more false positives but does not change the result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from formbook.llm.frames import stage_with_row_ids
from formbook.llm.tasks import make_chunked_udf, map_chunks, sanitize_text
from formbook.llm.words import (
    hash_shingles,
    split_words,
    build_word_byte_mask,
    hash_words,
)
from formbook.operators.joins import lookup_join
from formbook.sources.folders import short_lived_folders, create_scratch_folder
from formbook.sources.tables import stage, write_table

SHINGLE_WORDS = 4

# Words are runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = build_word_byte_mask(range(0x30), range(0x3A, 0x61), range(0x7B, 0x80))
# Long passages are split into overlapping chunks, each with this many window start positions.
_STARTS_PER_PASSAGE = 64
_SCAN_SCHEMA = (
    "struct<n_words: long, passages: array<struct<start: long, passage: string>>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching windows of ``window_words`` cover at least ``min_share`` of its words.

    The broadcast prefilter uses ``2**screen_bits`` bytes. It stays selective as long as the benchmark's
    word count is below that size.
    """

    window_words: int = 13
    min_share: float = 0.05
    screen_bits: int = 23

    def __post_init__(self) -> None:
        if not 1 <= self.window_words <= 255:
            raise ValueError(
                f"window_words must lie between 1 and 255, not {self.window_words}"
            )


@dataclass(frozen=True)
class _ShinglePrefilter:
    """Lookup table from a shingle's hash slot to the length of the shortest window containing it, or 0 if none."""

    shortest: np.ndarray
    widths: list[int]
    rule: ContaminationRule

    @classmethod
    def of(cls, windows: DataFrame, rule: ContaminationRule) -> _ShinglePrefilter:
        def compute_slots(batch: pa.RecordBatch) -> pa.RecordBatch:
            offsets, words = split_words(batch["window"], _WORD_BYTES)
            word_hashes, slot_batches = hash_words(words), []
            for width in range(1, SHINGLE_WORDS + 1):
                shingle_offsets, shingle_hashes = hash_shingles(
                    offsets, word_hashes, width
                )
                lengths = np.diff(offsets)[offsets_to_row_indices(shingle_offsets)]
                slot_batch = pa.record_batch(
                    {
                        "slot": _prefilter_slots(shingle_hashes, rule),
                        "length": lengths.astype(np.int16),
                    }
                )
                slot_batches.append(
                    slot_batch.filter(np.minimum(lengths, SHINGLE_WORDS) == width)
                )
            return pa.concat_batches(slot_batches)

        slots = map_chunks(
            windows.select("window"), "window", compute_slots, "slot int, length short"
        )
        table = slots.groupBy("slot").min("length").toArrow()
        min_lengths = np.zeros(2**rule.screen_bits, np.uint8)
        min_lengths[table[0].to_numpy()] = table[1].to_numpy()
        [widths] = windows.agg(
            F.collect_set(F.least("length", F.lit(SHINGLE_WORDS)))
        ).first()
        return cls(min_lengths, sorted(widths) or [SHINGLE_WORDS], rule)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and the candidate passages that may contain a window."""
        offsets, words = split_words(texts, _WORD_BYTES)
        word_hashes = hash_words(words)
        candidates = np.concatenate(
            [self._passages(offsets, word_hashes, width) for width in self.widths],
            axis=1,
        )
        text_idx, starts, lengths = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]
        passage_words = words.take(
            concat_ranges(offsets[text_idx] + starts, lengths)
        ).view(pa.string())
        passage_texts = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), passage_words), " "
        )
        passages = pa.StructArray.from_arrays(
            [starts, passage_texts], ["start", "passage"]
        )
        passages_by_text = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), passages
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), passages_by_text], ["n_words", "passages"]
        )

    def _passages(
        self, word_offsets: np.ndarray, word_hashes: np.ndarray, width: int
    ) -> np.ndarray:
        """Find runs of prefilter hits long enough for a window, and return each chunk's text index, start and length."""
        offsets, shingle_hashes = hash_shingles(word_offsets, word_hashes, width)
        min_lengths = self.shortest[_prefilter_slots(shingle_hashes, self.rule)]
        hit_idx = np.flatnonzero(min_lengths)
        text_idx = np.searchsorted(offsets, hit_idx, "right") - 1
        bounds = run_offsets(text_idx, hit_idx - np.arange(len(hit_idx)))
        text_idx = text_idx[bounds[:-1]]
        run_starts = hit_idx[bounds[:-1]]
        run_lengths = np.minimum(
            np.diff(bounds) + width - 1, np.diff(word_offsets)[text_idx]
        )
        fits_window = (
            np.minimum.reduceat(min_lengths[hit_idx], bounds[:-1]) <= run_lengths
        )

        overlap = self.rule.window_words - 1
        chunk_counts = np.where(
            fits_window,
            np.maximum(1, -((overlap - run_lengths) // _STARTS_PER_PASSAGE)),
            0,
        )
        run_idx = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        chunk_offsets = concat_ranges(0, chunk_counts) * _STARTS_PER_PASSAGE
        starts = run_starts[run_idx] - offsets[text_idx[run_idx]] + chunk_offsets
        return np.stack(
            [
                text_idx[run_idx],
                starts,
                np.minimum(
                    run_lengths[run_idx] - chunk_offsets, _STARTS_PER_PASSAGE + overlap
                ),
            ]
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report which words of each document match a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns the
    id, ``n_words``, ``n_hit``, the ``spans`` of matched words (zero-based ``start``, exclusive ``end``), the
    matched ``items`` (ids as sorted strings), ``contaminated`` and a ``text_hash`` that distinguishes rows
    with the same id.

    A null or empty text has no words, in either input. The ``min_share`` threshold is inclusive. Every row
    is reported, including those with a null or duplicate id. Duplicate items count once, and an item with a
    null id still matches words but is not listed. An empty corpus returns no rows, and an empty benchmark
    produces no matches. Other columns are ignored.
    """
    windows = stage(_build_benchmark_windows(benchmark, rule.window_words))
    prefilter_bc = docs.sparkSession.sparkContext.broadcast(
        _ShinglePrefilter.of(windows, rule)
    )
    scan_col = make_chunked_udf(
        lambda texts: prefilter_bc.value.scan(texts), _SCAN_SCHEMA
    )(sanitize_text(text_column))
    scan_results = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        scan_col.alias("scan"),
    )
    scanned_docs = stage_with_row_ids(scan_results.select("id", "text_hash", "scan.*"))

    passages = scanned_docs.select("row", F.inline("passages"))
    matches = stage(
        _match_windows(
            passages.select("passage").distinct(),
            windows,
            prefilter_bc.value.widths,
            rule.window_words,
        )
    )
    hits = (
        lookup_join(passages, matches, ["passage"], "row")
        .groupBy("row")
        .agg(
            _collect_array_union(
                F.transform("hit", lambda pos: pos + F.col("start"))
            ).alias("hit"),
            _collect_array_union("items").alias("items"),
        )
    )
    hit_positions = F.coalesce("hit", F.array().cast("array<long>"))
    n_hit = F.size(hit_positions).cast("long")
    threshold = Fraction(rule.min_share).limit_denominator(10**6)
    return scanned_docs.join(stage(hits), "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_spans(hit_positions).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (
            (n_hit > 0)
            & (n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator)
        ).alias("contaminated"),
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    scratch_folder = create_scratch_folder(docs.sparkSession, "contaminated")
    with short_lived_folders():
        report = find_contamination(
            docs, benchmark, rule, id_column=id_column, text_column=text_column
        )
        contaminated = write_table(
            report.filter("contaminated").select(id_column, "text_hash").distinct(),
            scratch_folder,
        )
    join_condition = docs[id_column].eqNullSafe(contaminated[id_column]) & (
        F.xxhash64(docs[text_column]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "left_anti")


def _prefilter_slots(hashes: np.ndarray, rule: ContaminationRule) -> np.ndarray:
    return (hashes >> (64 - rule.screen_bits)).astype(np.int32)


def _ngrams(words: Column, width: Column | int) -> Column:
    """Return space-joined n-grams of ``width`` words. A shorter input yields a single n-gram of all its words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )


def _collect_array_union(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct values."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercase_text = F.translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    words = F.col("words")
    windows = items.filter(F.size(words) > 0).select(
        "item",
        F.least(F.size(words), F.lit(window_words)).alias("length"),
        F.explode(_ngrams(words, window_words)).alias("window"),
    )
    return windows.distinct()


def _match_windows(
    passages: DataFrame, windows: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return the matched word positions (``hit``) and benchmark ``items`` for each passage containing a window."""
    tokenized = passages.withColumn("words", F.split("passage", " "))
    corpus_shingles = stage(
        reduce(
            DataFrame.unionByName,
            [_explode_shingles(tokenized, width, window_words) for width in widths],
        )
    )
    context_offset = F.col("lead") - F.col("place")
    within_bounds = (context_offset >= 0) & (
        context_offset + F.col("length") <= F.size("context")
    )
    candidate_text = F.when(
        within_bounds,
        F.array_join(F.slice("context", context_offset + 1, F.col("length")), " "),
    )
    start = F.col("at") - F.col("place")
    occurrences = (
        corpus_shingles.join(
            stage(_select_rarest_shingles(windows, corpus_shingles)), "shingle"
        )
        .filter(candidate_text == F.col("window"))
        .select(
            "passage",
            "window",
            F.sequence(start, start + F.col("length") - 1).alias("hit"),
        )
    )
    return (
        occurrences.join(windows.select("window", "item"), "window")
        .groupBy("passage")
        .agg(
            _collect_array_union("hit").alias("hit"),
            F.collect_set("item").alias("items"),
        )
    )


def _explode_shingles(passages: DataFrame, width: int, window_words: int) -> DataFrame:
    """Return one row per shingle with its position (``at``) and the ``context`` an enclosing window could span.

    ``lead`` is the number of context words before the shingle.
    """
    words = F.col("words")
    max_lead = window_words - width
    lead = F.least("at", F.lit(max_lead))
    return passages.select(
        "passage", words, F.posexplode(_ngrams(words, width)).alias("at", "shingle")
    ).select(
        "passage",
        "at",
        "shingle",
        lead.alias("lead"),
        F.slice(words, F.col("at") - lead + 1, lead + window_words).alias("context"),
    )


def _select_rarest_shingles(
    windows: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Return each window's least frequent ``shingle`` in the corpus and its offset in the window (``place``).

    Windows whose rarest shingle does not occur in the corpus are dropped.
    """
    frequencies = stage(corpus_shingles.groupBy("shingle").count())
    ngrams = _ngrams(F.col("words"), SHINGLE_WORDS)
    distinct_windows = (
        windows.select("window", "length")
        .distinct()
        .withColumn("words", F.split("window", " "))
    )
    window_shingles = stage(
        distinct_windows.select(
            "window", "length", F.posexplode(ngrams).alias("place", "shingle")
        )
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "place"
    )
    rarest = (
        lookup_join(window_shingles, frequencies, ["shingle"], "window")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("prefix"))
    )
    return rarest.filter(F.col("prefix.count") > 0).select(
        "window", "length", "prefix.shingle", "prefix.place"
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge runs of consecutive values in sorted ``positions`` into half-open ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
