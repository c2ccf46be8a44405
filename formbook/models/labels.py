"""Alphabetical label encoding of results, for tools that require class indices instead of names."""

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.sources.versions import write_version, get_current_folder


def fit_label_indexer(matches_df: DataFrame, path: str) -> None:
    """Fit and save an indexer that encodes the observed results alphabetically, starting at 0."""
    indexer = StringIndexer(
        inputCol="result", outputCol="fitted_index", stringOrderType="alphabetAsc"
    )
    write_version(matches_df.sparkSession, path, indexer.fit(matches_df).save)


def encode_results(matches_df: DataFrame, path: str) -> DataFrame:
    """Add each result's ``fitted_index`` using the saved indexer. Unseen labels raise an error."""
    encoded_df = StringIndexerModel.load(
        get_current_folder(matches_df.sparkSession, path)
    ).transform(matches_df)
    return encoded_df.withColumn("fitted_index", F.col("fitted_index").cast("int"))


def decode_results(encoded_df: DataFrame, path: str) -> DataFrame:
    """Add a ``decoded`` column that maps each ``fitted_index`` back to its result label."""
    [classes] = StringIndexerModel.load(
        get_current_folder(encoded_df.sparkSession, path)
    ).labelsArray
    return encoded_df.withColumn(
        "decoded", F.get(F.lit(list(classes)).cast("array<string>"), "fitted_index")
    )
