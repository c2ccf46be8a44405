"""Queries that build, split and profile training datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features import datasets
from formbook.functions.results import is_decided, result_index
from formbook.functions.times import utc_midnight
from formbook.models.labels import decode_results, encode_results, fit_label_indexer
from formbook.operators import splits
from formbook.operators.statistics import describe, distribution_shift
from formbook.schemas import MATCH_FEATURES
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import read_table, stage, write_table


def team_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's latest non-null counters with a high-performer label."""
    return datasets.build_team_dataset(read_table(spark, sf_dir, "team_stats"))


def match_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the training table of labelled matches with point-in-time team totals and odds."""
    labelled_df = read_table(spark, sf_dir, "match_events").dropna(subset=["result"])
    training_df = datasets.build_match_dataset(
        labelled_df, read_table(spark, sf_dir, "team_stats")
    ).select(
        "seq",
        utc_midnight("match_date").alias("event_timestamp"),
        *MATCH_FEATURES,
        result_index(F.col("result")).alias("label"),
    )
    return write_table(training_df, create_scratch_folder(spark, "training_set"))


def form_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the feature table of implied probabilities, team form and form differences."""
    features_df = datasets.build_form_dataset(
        read_table(spark, sf_dir, "match_events")
    ).drop("match_date")
    return write_table(features_df, create_scratch_folder(spark, "form_features"))


def undecided_match_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the form model's features for matches that have no result yet."""
    return datasets.build_undecided_form_features(
        read_table(spark, sf_dir, "match_events")
    )


def future_performance_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each team row from its next five matches, so the label is not derived from its own features."""
    return datasets.build_future_performance_dataset(
        read_table(spark, sf_dir, "match_events")
    ).select(
        "seq",
        "is_home",
        "team_name",
        "matches_played",
        "wins",
        "future_wins",
        "label",
        "label_date",
    )


def time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the labelled matches chronologically and assign an exact 80/20 train/test split."""
    labelled_df = read_table(spark, sf_dir, "match_events").dropna(subset=["result"])
    return splits.time_split_with_row_number(labelled_df.select("seq", "match_date"))


def random_team_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign teams with at least one match to an exact, reproducible 80/20 train/test split."""
    return splits.random_split(
        stage(team_labels(spark, sf_dir).select("team_name")), "team_name"
    )


def fitted_label_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a label indexer, then return each result's fitted index, decoded label and fixed index."""
    matches_df = read_table(spark, sf_dir, "match_events").filter(is_decided())
    indexer_path = create_scratch_folder(spark, "coding")
    fit_label_indexer(matches_df, indexer_path)
    decoded_df = decode_results(encode_results(matches_df, indexer_path), indexer_path)
    return decoded_df.select(
        "seq",
        "fitted_index",
        "decoded",
        result_index(F.col("result")).alias("fixed_index"),
    )


def training_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the team and match counts after each preparation step, plus the train and test set sizes."""
    events_df = read_table(spark, sf_dir, "match_events")
    step_counts = [
        team_labels(spark, sf_dir).agg(
            F.count("*").alias("teams"),
            F.count_if(F.col("label") == 1).alias("high_performers"),
        ),
        events_df.agg(
            F.count("*").alias("all_matches"),
            F.count("result").alias("labelled"),
            F.count_if(is_decided()).alias("valid_results"),
        ),
        datasets.build_form_dataset(events_df).agg(F.count("*").alias("usable")),
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), step_counts
    )
    train_rows = splits.compute_train_size(F.col("usable"))
    counts_df = union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
    return counts_df.withColumns(
        {"train_rows": train_rows, "test_rows": F.col("usable") - train_rows}
    )


def describe_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for the implied probabilities, rounded to three decimals."""
    decided_df = read_table(spark, sf_dir, "match_events").filter(is_decided())
    summary_df = describe(
        decided_df.select(datasets.implied_probability_features()),
        datasets.IMPLIED_FEATURES,
    )
    return summary_df.withColumns(
        {name: F.bround(name, 3) for name in summary_df.columns[2:]}
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the distribution shift of each match model feature between the train and test periods."""
    return distribution_shift(split_match_dataset(spark, sf_dir), MATCH_FEATURES)


def split_match_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the match model's features for decided matches, with a chronological train/test split."""
    matches_df = splits.time_split(
        read_table(spark, sf_dir, "match_events").filter(is_decided())
    )
    return datasets.build_match_dataset(
        matches_df, read_table(spark, sf_dir, "team_stats"), keep=[splits.SPLIT]
    )
