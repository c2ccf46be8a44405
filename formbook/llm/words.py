"""Vectorized character processing, tokenization and word shingling for Arrow text columns."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formbook.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    splitmix64,
    unpack,
)

# Texts whose combined size exceeds this are processed in chunks (strips) to bound intermediate array sizes.
STRIP_BYTES = 5 * 2**18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTER_START_PATTERN = re.compile(rb"[^\x80-\xBF]")


def iter_strips(
    texts: pa.Array, boundary: re.Pattern[bytes] = _CHARACTER_START_PATTERN
) -> Iterator[pa.StringArray]:
    """Split the concatenated texts into chunks at the first ``boundary`` match after every ``STRIP_BYTES``.

    Each chunk has one row per input text, holding the part of that text that falls within the chunk.
    """
    offsets, data = unpack(texts)
    split_offsets, search_start = [0], STRIP_BYTES
    while match := boundary.search(data.data, search_start):
        # Recheck from the start of this text so that a lookbehind cannot match the end of the previous one.
        text_start = offsets[np.searchsorted(offsets, match.start(), "right") - 1]
        if boundary.match(data.data[text_start:], match.start() - text_start):
            split_offsets.append(match.start())
        search_start = max(split_offsets[-1] + STRIP_BYTES, match.start() + 1)
    for start, stop in pairwise([*split_offsets, len(data)]):
        yield pack(offsets.clip(start, stop), data).view(pa.string())


def pad_with_newlines(texts: pa.Array) -> pa.StringArray:
    """Add a leading and a trailing newline to each text."""
    return pc.binary_join_element_wise("\n", texts.cast(pa.string()), "\n", "")


def lower_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and code points of the lowercased texts."""
    lowered = pc.utf8_lower(texts)
    joined = unpack(lowered)[1].tobytes().decode()
    return lengths_to_offsets(pc.utf8_length(lowered).to_numpy()), np.frombuffer(
        joined.encode("utf-32-le"), "<u4"
    )


def lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and code points of the lowercased, newline-padded texts."""
    return lower_points(pad_with_newlines(texts))


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters in any script."""
    return _letter_table().take(code_points)


def build_word_byte_mask(*separators: range) -> np.ndarray:
    """Build a lookup table that is true for every byte outside the separator ranges."""
    return ~np.isin(
        np.arange(256), [byte for byte_range in separators for byte in byte_range]
    )


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Tokenize texts into maximal runs of word bytes, returning row offsets and ASCII-lowercased words."""
    offsets, data = unpack(pc.ascii_lower(texts))
    is_word_byte = word_byte_mask.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = is_word_byte[bounds[:-1]]
    return np.searchsorted(bounds[:-1][is_word], offsets), pack(bounds, data).filter(
        is_word
    )


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_shingles(
    offsets: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row offsets and hashes of ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift - width]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return lengths_to_offsets(counts), splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
    )


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
