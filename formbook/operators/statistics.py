"""Column statistics, one output row per input column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from formbook.functions.numbers import is_finite, nan_to_null
from formbook.functions.records import make_struct
from formbook.operators.quantiles import exact_quantiles
from formbook.operators.reshape import aggregate_to_rows
from formbook.operators.splits import SPLIT, TEST, TRAIN
from formbook.operators.windows import running_sum, with_windows
from formbook.sources.tables import create_label_df, stage

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and number of non-null, non-NaN values."""
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        may_be_nan = isinstance(field.dataType, DoubleType | FloatType)
        column_stats.append(
            make_struct(
                column_name=field.name,
                column_no=position,
                data_type=field.dataType.simpleString(),
                row_count=F.count("*"),
                non_null_count=F.count(
                    nan_to_null(field.name) if may_be_nan else field.name
                ),
            )
        )
    return aggregate_to_rows(df, column_stats)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    column_stats = [
        make_struct(
            feature=column,
            value_count=F.count(column),
            mean_value=F.avg(column),
            std_value=F.stddev_samp(column),
            min_value=F.min(column).cast("double"),
            max_value=F.max(column).cast("double"),
        )
        for column in columns
    ]
    return (
        aggregate_to_rows(df, column_stats)
        .join(exact_quantiles(df, columns, QUARTILES, "feature"), "feature", "left")
        .select(
            "feature",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def distribution_shift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the distribution of each feature's finite values between the train and test splits.

    Returns each split's count and mean, and the exact Kolmogorov-Smirnov distance. Rows are aggregated
    to counts per distinct value before sorting.
    """
    splits = (TRAIN, TEST)
    numeric_df = df.select(SPLIT, *(F.col(column).cast("double") for column in columns))
    value_counts_df = stage(
        numeric_df.unpivot(SPLIT, list(columns), "feature", "value")
        .filter(is_finite("value"))
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col(SPLIT) == split).alias(split) for split in splits))
    )
    totals_df = value_counts_df.groupBy("feature").agg(
        *(F.sum(split).alias(f"{split}_size") for split in splits)
    )
    cumulative_counts = {
        f"{split}_so_far": running_sum(F.col(split)) for split in splits
    }
    train_cdf, test_cdf = (
        F.try_divide(f"{split}_so_far", f"{split}_size") for split in splits
    )
    shift_df = (
        with_windows(value_counts_df, ["feature"], ["value"], cumulative_counts)
        .join(F.broadcast(totals_df), "feature")  # one row per column
        .groupBy("feature")
        .agg(
            *(F.sum(split).alias(f"{split}_count") for split in splits),
            *(
                F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(
                    f"{s}_mean"
                )
                for s in splits
            ),
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )
    all_features_df = create_label_df(df.sparkSession, "feature", columns).join(
        shift_df, "feature", "left"
    )
    return all_features_df.fillna(0, [f"{split}_count" for split in splits])
