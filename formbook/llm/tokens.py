"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most tokenizers never merge across whitespace, and most words recur. Texts are therefore split into words
with vectorised operations, and each distinct word is encoded once. The ids are identical to those from
encoding the full text, which is the fallback for tokenizers that do not support this splitting.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formbook.llm.arrays import lengths_to_offsets, pack, unpack
from formbook.llm.tasks import make_chunked_udf, sanitize_text

# Maximum size of each worker's cache of words and their token ids.
CACHE_BYTES = 2**24

_CHUNK_BYTES = 2**21
_CACHE = pa.schema({"word": pa.string(), "ids": pa.binary()})
# The second-to-last UTF-8 byte of every non-ASCII whitespace character, such as U+00A0, U+2003 and U+3000.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Per-word encoding is enabled only if it matches full-text encoding on these samples.
_PROBES = (
    "It's 3.14, isn't it?  Yes...\n\n\tNo.\r\nNew York, of the U.S.A. a,b www.example.com ",
    " café e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a\N{NO-BREAK SPACE}  b\N{EM SPACE} 漢字 ΟΣ",
    "'s (x) {\n    y;\n}\n",
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(
            definition,
            end_id,
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")


def token_ids(text: Column | str, vocabulary: Vocabulary, id_type: np.dtype) -> Column:
    """Encode text as packed token ids, appending the end-of-document id but no other special tokens.

    Null text is treated as empty.
    """
    # A worker retains the broadcast encoder, including its cache, only while its tasks use it.
    encoder_bc = SparkSession.active().sparkContext.broadcast(
        Encoder(vocabulary.definition, id_type)
    )
    encode_udf = make_chunked_udf(
        lambda texts: encoder_bc.value.encode(texts), "binary", _CHUNK_BYTES
    )
    return F.concat(
        encode_udf(sanitize_text(text)),
        F.lit(np.array([vocabulary.end_id], id_type).tobytes()),
    )


class Encoder:
    """Encodes text columns, caching token ids by word."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._definition = definition.encode()
        self._id_type = id_type
        self._cache = pa.record_batch([[], []], _CACHE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def by_word(self) -> bool:
        """Whether this tokenizer supports per-word encoding."""
        probes = [
            *_PROBES,
            *(
                f"a {token.content} b"
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        return self._encode_words(pa.array(probes)).equals(self._encode_whole(probes))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return (
            self._encode_words(texts)
            if self.by_word
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: Iterable[str]) -> pa.BinaryArray:
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encoded)]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pack(
            offsets, np.fromiter(chain.from_iterable(ids), self._id_type, offsets[-1])
        )

    def _encode_words(self, texts: pa.Array) -> pa.BinaryArray:
        offsets, data = unpack(texts)
        word_offsets = _word_bounds(offsets, data)
        words = pack(word_offsets, data).view(pa.string()).dictionary_encode()
        id_offsets, ids = unpack(self._look_up(words.dictionary).take(words.indices))
        return pack(id_offsets[np.searchsorted(word_offsets, offsets)], ids)

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids for an array of distinct words, encoding only cache misses."""
        word_indices = pc.index_in(self._cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._cache) + np.arange(len(new_words))
        new_entries = pa.record_batch(
            [new_words, self._encode_whole(new_words.to_numpy(zero_copy_only=False))],
            _CACHE,
        )
        self._cache = pa.concat_batches([self._cache, new_entries])
        ids = self._cache["ids"].take(cache_indices)
        while self._cache.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._cache = self._cache[: len(self._cache) // 2]
        return ids


def _word_bounds(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return split offsets between texts, before whitespace, and between a lowercase letter and a period or comma."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    second_prev_byte = data[spaces - 2]
    after_space = (prev_byte <= ord(" ")) | (
        (prev_byte >= 0x80) & np.isin(second_prev_byte, _WIDE_SPACE_BYTES)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[~after_space]] = is_boundary[
        punctuation[after_letter]
    ] = True
    return np.flatnonzero(is_boundary)
