"""Deobfuscate text with a noisy-channel model.

The channel models three kinds of obfuscation: symbol substitution (``l0ser``), separators between letters
(``l o s e r``) and repeated characters (``loooser``). Each input character becomes a lattice column whose
arcs keep it, replace it with a letter or drop it. Viterbi search finds the lowest-cost path under the
channel model and a character n-gram language model fitted on the whole corpus.

All paths converge after enough consecutive characters with a single arc. Only the segments around ambiguous
characters therefore need decoding, and the search is vectorized across the segments in a chunk of texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from formbook.llm.arrays import places, run_offsets, iter_row_slices
from formbook.llm.tasks import make_chunked_udf, count_codes, sanitize_text
from formbook.llm.words import is_letter, lowercase_code_points, iter_strips

# The letters that each symbol commonly stands for in leetspeak.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}

# Channel costs are negative natural log probabilities, on the same scale as the language model's.
SUBSTITUTION_COST = 2.5
STRAY_SYMBOL_COST = 4.0
SPACING_COST = 0.5
SPLITTING_COST = 3.0
DOUBLING_COST = 6.0
ELONGATION_COST = 0.1

# The model's alphabet is a word boundary, a to z, and five buckets for all other letters.
ALPHABET_SIZE = 32
CONTEXT_LETTERS = 3
_BOUNDARY = 0
_NUM_CONTEXTS = ALPHABET_SIZE**CONTEXT_LETTERS

_KEEP, _FIRST_READING, _SECOND_READING, _DROP = range(4)
# Ambiguous segments longer than this are split and decoded separately.
_MAX_SEGMENT_LENGTH = 256
_COLUMNS_PER_BATCH = 2**16
# No arc drops a line break, or a space that follows two letters.
_HARD_BOUNDARY_PATTERN = re.compile(rb"\n|(?<=[A-Za-z]{2}) ")


class _Lattice(NamedTuple):
    """Lattice columns around ambiguous characters: their positions, and each arc's output code point and cost."""

    positions: np.ndarray
    points: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model giving the cost of each letter or word boundary, given the word's preceding letters."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_column: str = "text") -> CharacterModel:
        """Fit the model on the n-gram counts of all texts, using interpolated Witten-Bell smoothing."""
        texts = docs.select(sanitize_text(text_column))
        counts = count_codes(
            texts, _encode_ngrams, _NUM_CONTEXTS * ALPHABET_SIZE
        ).reshape((ALPHABET_SIZE,) * (CONTEXT_LETTERS + 1))
        counts.flat[0] = 0
        probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
        for num_marginalized in reversed(range(CONTEXT_LETTERS + 1)):
            ngram_counts = counts.sum(axis=tuple(range(num_marginalized)))
            num_successors = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probs = (ngram_counts + num_successors * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_successors
            )
        costs = -np.log(probs).astype(np.float32).ravel()
        # Additional separators between two words have zero cost.
        costs[0] = 0
        return cls(costs)

    def restored(self, text: Column | str) -> Column:
        """Return a column of lowercased, deobfuscated text. Nulls become empty strings."""
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return make_chunked_udf(lambda texts: model_bc.value.restore(texts), "string")(
            sanitize_text(text)
        )

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Deobfuscate a chunk of texts inside a task. This is the Arrow equivalent of :meth:`restored`."""
        return pc.binary_join_element_wise(
            *map(self._restore_strip, iter_strips(texts, _HARD_BOUNDARY_PATTERN)), ""
        )

    def _restore_strip(self, texts: pa.Array) -> pa.StringArray:
        offsets, code_points = lowercase_code_points(texts)
        lattice = _build_lattice(code_points)
        contexts = _encode_contexts(_encode_symbols(code_points))[lattice.positions]
        run_ids = lattice.positions - np.arange(len(lattice.positions))
        segment_offsets = run_offsets(run_ids, places(run_ids) // _MAX_SEGMENT_LENGTH)
        arcs = np.empty(len(lattice.positions), np.int64)
        for batch_slice in iter_row_slices(segment_offsets, _COLUMNS_PER_BATCH):
            starts = segment_offsets[:-1][batch_slice]
            ends = segment_offsets[1:][batch_slice]
            columns, best_arcs = self._search(lattice, starts, ends, contexts[starts])
            arcs[columns] = best_arcs

        decoded_points = code_points.copy()
        decoded_points[lattice.positions] = lattice.points[np.arange(len(arcs)), arcs]
        dropped_positions = lattice.positions[arcs == _DROP]
        decoded_text = (
            np.delete(decoded_points, dropped_positions).tobytes().decode("utf-32-le")
        )
        bounds = (offsets - np.searchsorted(dropped_positions, offsets)).tolist()
        return pa.array(
            [decoded_text[start + 1 : end - 1] for start, end in pairwise(bounds)],
            pa.string(),
        )

    def _search(
        self,
        lattice: _Lattice,
        column: np.ndarray,
        end: np.ndarray,
        context: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi search on a batch of segments. Return their lattice columns and the best arc for each."""
        cost = np.zeros(len(column), np.float32)
        active = np.arange(len(column))
        backpointers = []
        while len(active):
            path, arc = np.nonzero(np.isfinite(lattice.costs[column[active]]))
            parent = active[path]
            column = column[parent]
            end = end[parent]
            context = context[parent]
            symbol = _encode_symbols(lattice.points[column, arc])
            ngram = context * ALPHABET_SIZE + symbol
            cost = (
                cost[parent]
                + lattice.costs[column, arc]
                + np.where(arc == _DROP, 0, self.costs[ngram])
            )
            context = np.where(
                arc == _DROP,
                context,
                np.where(symbol == _BOUNDARY, 0, ngram % _NUM_CONTEXTS),
            )

            # Keep the lowest-cost path per (column, context) state. A segment's completed paths share one state.
            done = column + 1 == end
            state = column * _NUM_CONTEXTS + np.where(done, 0, context)
            order = np.lexsort((cost, state))
            best = order[run_offsets(state[order])[:-1]]
            backpointers.append((parent[best], column[best], arc[best], done[best]))
            column = column[best] + 1
            end = end[best]
            context = context[best]
            cost = cost[best]
            active = np.flatnonzero(~done[best])

        columns, arcs, path = [], [], active
        for parent, column, arc, done in reversed(backpointers):
            path = np.concatenate([path, np.flatnonzero(done)])
            columns.append(column[path])
            arcs.append(arc[path])
            path = parent[path]
        return np.concatenate(columns), np.concatenate(arcs)


def _build_lattice(code_points: np.ndarray) -> _Lattice:
    substitutions = np.zeros((128, 2), np.uint32)
    for symbol, letters in LEETSPEAK.items():
        substitutions[ord(symbol), : len(letters)] = list(map(ord, letters))
    ascii_codes = np.minimum(code_points, 127).astype(np.uint8)
    letter_mask = is_letter(code_points)
    token_mask = letter_mask | (substitutions[:, 0] > 0).take(ascii_codes)
    is_wordlike, drop_costs = _compute_gap_costs(ascii_codes, letter_mask, token_mask)

    repeat_idx = (
        np.flatnonzero((code_points[1:] == code_points[:-1]) & is_wordlike[1:]) + 1
    )
    is_elongated = (code_points[repeat_idx] == code_points[repeat_idx - 2]) | (
        code_points[repeat_idx] == code_points[repeat_idx + 1]
    )
    drop_costs[repeat_idx] = np.where(is_elongated, ELONGATION_COST, DOUBLING_COST)

    is_leet = is_wordlike & ~letter_mask
    is_ambiguous = is_leet | np.isfinite(drop_costs)
    search_mask = is_ambiguous.copy()
    is_affected = is_ambiguous
    for _ in range(CONTEXT_LETTERS):
        is_affected = np.roll(is_affected & (letter_mask | is_ambiguous), 1)
        search_mask |= is_affected

    positions = np.flatnonzero(search_mask)
    replacements = substitutions[ascii_codes[positions]] * is_leet[positions, None]
    # "!" and "(" are normal punctuation next to a word, so only keeping digits and other symbols is penalized.
    is_penalized = is_leet[positions] & ~np.isin(ascii_codes[positions], list(b"!("))
    costs = [
        is_penalized * STRAY_SYMBOL_COST,
        np.where(replacements > 0, SUBSTITUTION_COST, np.inf),
        drop_costs[positions],
    ]
    return _Lattice(
        positions,
        np.column_stack([code_points[positions], replacements, code_points[positions]]),
        np.column_stack(costs).astype(np.float32),
    )


def _compute_gap_costs(
    ascii_codes: np.ndarray, letter_mask: np.ndarray, token_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the characters that may be part of a word, and the cost of dropping each separator.

    A short gap can be dropped if it separates two single-character tokens or contains no space. A token is
    a candidate word if it contains a letter or is part of a spaced-out sequence; plain numbers are excluded.
    """
    bounds = run_offsets(token_mask)
    starts, lengths = bounds[:-1], np.diff(bounds)

    def any_per_run(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, starts)

    is_token = token_mask[starts]
    is_single_char = is_token & (lengths == 1)
    is_short_gap = ~is_token & (lengths <= 3) & ~any_per_run(ascii_codes < ord(" "))
    is_spacing = is_short_gap & np.roll(is_single_char, 1) & np.roll(is_single_char, -1)
    costs = np.full(len(starts), np.inf, np.float32)
    costs[is_short_gap & ~any_per_run(ascii_codes == ord(" "))] = SPLITTING_COST
    costs[is_spacing] = SPACING_COST
    is_wordlike = is_token & (
        any_per_run(letter_mask) | np.roll(is_spacing, 1) | np.roll(is_spacing, -1)
    )
    return np.repeat(is_wordlike, lengths), np.repeat(costs, lengths)


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to indices in the model's alphabet."""
    symbols = (code_points - (ord("a") - 1)).astype(np.uint8)
    extended_idx = np.flatnonzero(code_points > ord("z"))
    symbols[extended_idx] = 27 + code_points[extended_idx] % (ALPHABET_SIZE - 27)
    return symbols * is_letter(code_points)


def _encode_contexts(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol's context, the preceding letters in the same word, as a single integer."""
    contexts = np.zeros(len(symbols), np.int32)
    prev_symbols = np.ones(len(symbols), np.uint8)
    for distance in range(CONTEXT_LETTERS):
        prev_symbols = np.roll(symbols, distance + 1) * (prev_symbols != _BOUNDARY)
        contexts += prev_symbols * np.int32(ALPHABET_SIZE**distance)
    return contexts


def _encode_ngrams(texts: pa.Array) -> np.ndarray:
    symbols = _encode_symbols(lowercase_code_points(texts)[1])
    return _encode_contexts(symbols) * ALPHABET_SIZE + symbols
