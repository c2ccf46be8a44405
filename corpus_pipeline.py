"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except
the last only filters rows, leaving columns and values unchanged.
All stages return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from formbook.llm.decontamination import drop_contaminated
from formbook.llm.jaccard import drop_near_duplicates
from formbook.llm.language import filter_by_language, train_language_model
from formbook.llm.queries import pack_for_training
from formbook.llm.toxicity import drop_toxic, train_toxicity_model
from formbook.session import build_session
from formbook.sources.tables import read_table, stage, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to a corpus language.

    Documents with a null ``lang`` are excluded from training but are still classified and filtered.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per group of exact or near duplicates. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each segment with its IDs and position."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="where the packed pieces are written"
    )
    options = parser.parse_args()
    write_table(run(build_session("corpus pipeline"), options.data), options.output)
