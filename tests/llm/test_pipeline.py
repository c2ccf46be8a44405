from collections import Counter

import pytest

import corpus_pipeline
from formbook.llm import queries_sql
from formbook.sources.tables import read_table, stage
from tests.compare import connect_duckdb
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="module")
def steps(spark, sample_dir):
    """Run the pipeline and map each stage name to its (input, output) Arrow tables."""
    docs = read_table(spark, sample_dir, "documents")
    tables_by_stage = {}
    for name, step in corpus_pipeline.STAGES:
        tables_by_stage[name] = (
            docs.toArrow(),
            (docs := stage(step(spark, docs, sample_dir))).toArrow(),
        )
    return tables_by_stage


def ids(table):
    return set(table["doc_id"].to_pylist())


def query_ids(sample_dir, input_table, sql):
    with connect_duckdb(sample_dir) as connection:
        connection.from_arrow(input_table).create_view("documents", replace=True)
        return ids(connection.sql(sql).to_arrow_table())


def test_filters_return_unchanged_rows_and_all_remaining_documents_are_packed(
    spark, sample_dir, steps
):
    *filter_stages, (filtered_docs, pieces) = steps.values()
    for input_table, output_table in filter_stages:
        rows_by_id = {row["doc_id"]: row for row in input_table.to_pylist()}
        assert all(
            rows_by_id.pop(row["doc_id"]) == row for row in output_table.to_pylist()
        )
    assert ids(pieces) == ids(filtered_docs)
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        zip(*pieces.to_pydict().values())
    )


def test_drops_toxic_documents_and_keeps_clean_documents(sample_dir, steps):
    input_table, output_table = steps["toxicity"]
    toxic_ids, clean_ids = (
        query_ids(sample_dir, input_table, f"FROM labels WHERE toxic = {label}")
        for label in (1, 0)
    )
    assert len(toxic_ids - ids(output_table)) >= 0.9 * len(toxic_ids)
    assert len(clean_ids & ids(output_table)) >= 0.99 * len(clean_ids)
    assert len(steps["language"][1]) >= 0.995 * len(output_table)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        (
            "near_duplicates",
            f"FROM ({queries_sql.NEAR_DUPLICATE_GROUPS}) WHERE component_id = doc_id",
        ),
        (
            "decontamination",
            f"FROM ({queries_sql.BENCHMARK_OVERLAP}) WHERE NOT contaminated",
        ),
    ],
    ids=["near_duplicates", "decontamination"],
)
def test_exact_stages_match_reference_sql_on_same_input(sample_dir, steps, name, sql):
    input_table, output_table = steps[name]
    assert (
        ids(input_table) > ids(output_table) == query_ids(sample_dir, input_table, sql)
    )


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, step
):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert step(spark, docs.limit(0), sample_dir).count() == 0
    result_df = step(spark, docs, sample_dir)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    dropped_ids = {
        "language": [9_000, 9_001, 9_002, 9_003, None],
        "near_duplicates": [-7, -8],
    }.get(name, [])
    assert Counter(row.doc_id for row in result_df.collect()) + Counter(
        dropped_ids
    ) == Counter(doc_id for doc_id, _ in make_edge_case_rows())
