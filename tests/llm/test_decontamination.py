import random
import re
from collections import Counter

import pytest

from formbook.llm import queries, queries_sql
from formbook.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items):
    ngram_index = {}
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(item_words[start : start + 13], set()).add(item_id)
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids.update(item_ids - {None})
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_ids))),
        20 * len(matched_positions) >= len(words) > 0,
    )


@pytest.fixture(scope="module")
def case():
    rng = random.Random(10)
    long_item = generate_words(rng, 300)
    short_item = generate_words(rng, 13)
    items = [
        (9, long_item),
        (10, long_item[100:120]),
        (11, short_item),
        (11, short_item),
        (None, list("pqrstu")),
        (12, ["la"] * 20),
    ]
    items += [(13, ["ÀB"]), (14, ["x", "7"]), (15, list("vwz")), (16, [])]
    texts = [
        long_item,
        long_item[:12],
        long_item[5:18],
        long_item[50:63] + long_item[200:213],
        short_item * 2,
        short_item[::-1],
        list("opqrstuv"),
    ]
    texts += [
        list("pqrst"),
        ["àb"],
        ["X", "7", "x"],
        list("vw"),
        short_item + ["f"] * 247,
        short_item + ["f"] * 248,
    ]
    for _ in range(40):
        start = rng.randrange(280)
        excerpt = apply_random_edits(
            rng, long_item[start : start + rng.randrange(10, 200)], rng.randrange(4)
        )
        texts.append(
            generate_words(rng, rng.randrange(30))
            + excerpt
            + generate_words(rng, rng.choice([0, 900]))
        )
    rows = [
        (doc_id, rng.choice([" ", ", ", "_\n"]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (0, "clean"),
        (None, " ".join(short_item).title()),
    ]
    return rows, [(item_id, " ".join(words)) for item_id, words in items] + [(17, None)]


def test_benchmark_overlap_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        sample_dir,
        queries_sql.BENCHMARK_OVERLAP,
    )


@pytest.mark.parametrize(("screen_bits", "broadcast"), [(23, "10MB"), (8, "-1")])
def test_report_matches_brute_force_regardless_of_prefilter_saturation(
    spark, case, settings, screen_bits, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rows, items = case
    input_dfs = map(
        with_clashing_columns,
        (documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)),
    )
    actual = Counter(
        (
            *row[:3],
            tuple(pos for span in row.spans for pos in range(*span)),
            tuple(row["items"]),
            row.contaminated,
        )
        for row in find_contamination(
            *input_dfs, ContaminationRule(screen_bits=screen_bits)
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_drop_contaminated_evaluates_each_row_independently(spark, case):
    rows, items = case
    docs_df = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert Counter(clean_df.collect()) == Counter(
        row
        for row in docs_df.collect()
        if not brute_force_contamination(row.text, items)[-1]
    )


def test_empty_tables(spark, case):
    rows, items = case
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert drop_contaminated(
        documents(spark, rows), spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).count() == len(rows)
