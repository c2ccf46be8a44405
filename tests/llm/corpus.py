"""Builders for small test corpora. All words and edge cases are synthetic."""

import random
import tracemalloc
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from formbook.llm.tokens import Vocabulary

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": ["th", "er", "on", "an", "re", "he", "ing", "sh"],
    "south": ["ción", "ra", "do", "ñe", "que", "lla", "mi", "os"],
    "east": ["щи", "ка", "ло", "ре", "ну", "да", "ви", "мо"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "score",
    "size",
    "block",
    "row",
    "rank",
    "label",
    "words",
    "shard",
    "offset",
    "text_hash",
    "a.b",
)


def generate_words(rng, count, language="north"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return words


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows():
    """Return rows with nulls, blanks, special characters, very long text, and exact and conflicting duplicates."""
    rng = random.Random(1)
    normal_text = " ".join(generate_words(rng, 30))
    texts = [
        None,
        "",
        " \n\t",
        "123 ... 456",
        "x",
        "ÀB Ab aB",
        "a\x00b \N{GRINNING FACE} 漢字",
        "y" * 20_000,
    ]
    texts += [" ".join(generate_words(rng, 60_000)), "la " * 5_000]
    unique_rows = [(9_000 + i, text) for i, text in enumerate(texts)]
    duplicate_id_rows = [
        (-7, normal_text),
        (-7, normal_text),
        (-8, "one text"),
        (-8, "another"),
    ]
    return [*unique_rows, *duplicate_id_rows, (None, normal_text), (None, None)]


def measure_peak_memory_per_byte(func, text):
    """Return the peak NumPy and Python memory usage of ``func`` on one text, per input byte."""
    texts = pa.array([text])
    tracemalloc.start()
    try:
        func(texts)
        return tracemalloc.get_traced_memory()[1] / texts.nbytes
    finally:
        tracemalloc.stop()


def reference_token_ids(name, text, *suffix_ids):
    """Encode the full text with the ``tokenizers`` library and append ``suffix_ids``."""
    return np.array(
        [
            *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            *suffix_ids,
        ],
        "<u4",
    )


@cache
def _tokenizer(name):
    return Tokenizer.from_str(Vocabulary.load(name, 0).definition)
