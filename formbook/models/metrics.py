"""Model evaluation metrics. Each is a single aggregation over any table of results and predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.probabilities import implied_probabilities, log_loss
from formbook.functions.records import make_struct
from formbook.functions.results import select_by_result
from formbook.operators.reshape import aggregate_to_rows, with_overall_group
from formbook.operators.splits import SPLIT, TEST, TRAIN
from formbook.schemas import PINNACLE_ODDS, PROBABILITY_COLUMNS, RESULTS

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count every pair of ``actual`` and ``predicted`` results, including pairs with a count of zero."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    cells = [
        make_struct(
            actual=a,
            predicted=p,
            prediction_count=F.count_if((actual == a) & (predicted == p)),
        )
        for a in RESULTS
        for p in RESULTS
    ]
    return aggregate_to_rows(df, cells, by)


def class_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    A score with a zero denominator is reported as 0.
    """

    def compute_class_scores(label: str) -> Column:
        is_actual = F.col("actual") == label
        is_predicted = F.col("predicted") == label
        tp, support, predicted_count = map(
            F.count_if, (is_actual & is_predicted, is_actual, is_predicted)
        )
        values = (
            _ratio(tp, predicted_count),
            _ratio(tp, support),
            _ratio(2 * tp, support + predicted_count),
        )
        return make_struct(
            class_label=label,
            **dict(zip(_SCORE_COLUMNS, values, strict=True)),
            support=support,
        )

    class_scores = [F.col(label) for label in RESULTS]
    total = F.col("total")
    macro = {
        name: sum(scores[name] for scores in class_scores) / len(class_scores)
        for name in _SCORE_COLUMNS
    }
    weighted = {
        name: _ratio(
            sum(scores[name] * scores["support"] for scores in class_scores), total
        )
        for name in _SCORE_COLUMNS
    }
    averages = [
        make_struct(class_label="macro", **macro, support=total),
        make_struct(class_label="weighted", **weighted, support=total),
    ]
    summary_df = df.groupBy(*by).agg(
        *(compute_class_scores(label).alias(label) for label in RESULTS),
        F.count("*").alias("total"),
        accuracy().alias("accuracy"),
    )
    return summary_df.select(
        *by, F.inline(F.array(*class_scores, *averages)), "accuracy"
    )


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of rows where ``predicted`` equals ``actual``."""
    return F.avg((F.col("actual") == F.col("predicted")).cast("double"))


def result_distribution(matches_df: DataFrame) -> DataFrame:
    """Compute the count and proportion of each result in the train split, the test split and overall."""
    counts_df = with_overall_group(matches_df.groupBy(SPLIT, "result").count(), SPLIT)
    totals_df = counts_df.groupBy(SPLIT, "result").agg(
        F.sum("count").alias("match_count")
    )
    proportion = F.col("match_count") / F.sum("match_count").over(
        Window.partitionBy(SPLIT)
    )
    return totals_df.withColumn("share", F.bround(proportion, 3))


def majority_baseline(matches_df: DataFrame) -> DataFrame:
    """Compute the test accuracy of always predicting the majority training class, breaking ties alphabetically."""

    def count_rows(split: str, result: str | None = None) -> Column:
        return F.count_if(
            (F.col(SPLIT) == split) & ((F.col("result") == result) if result else True)
        )

    majority = F.least(
        *(
            make_struct(
                rarity=-count_rows(TRAIN, r), result=r, hits=count_rows(TEST, r)
            )
            for r in RESULTS
        )
    )
    has_train_rows = count_rows(TRAIN) > 0
    return matches_df.agg(
        F.when(has_train_rows, majority["result"]).alias("majority_result"),
        count_rows(TRAIN).alias("train_rows"),
        count_rows(TEST).alias("test_rows"),
        F.when(has_train_rows, F.try_divide(majority["hits"], count_rows(TEST))).alias(
            "accuracy"
        ),
    )


def odds_log_loss(matches_df: DataFrame) -> DataFrame:
    """Compute the bookmaker's log-loss per split and overall. Matches without valid odds are skipped."""
    losses_df = matches_df.withColumn(
        "loss", _result_log_loss(implied_probabilities(PINNACLE_ODDS))
    )

    def summarize_split(name: str, in_split: Column) -> Column:
        loss = F.when(in_split, F.col("loss"))
        return make_struct(
            data_split=name,
            match_count=F.count_if(in_split),
            rows_used=F.count(loss),
            log_loss=F.avg(loss),
        )

    split_filters = {
        "all": F.lit(True),
        TRAIN: F.col(SPLIT) == TRAIN,
        TEST: F.col(SPLIT) == TEST,
    }
    return aggregate_to_rows(
        losses_df,
        [summarize_split(name, in_split) for name, in_split in split_filters.items()],
    )


def compare_log_loss_to_odds(scored_df: DataFrame, by: str = SPLIT) -> DataFrame:
    """Compute the model's log-loss per group, and compare it with the bookmaker's on matches that have odds."""
    model_loss = _result_log_loss([F.col(name) for name in PROBABILITY_COLUMNS])
    odds_loss = _result_log_loss(implied_probabilities(PINNACLE_ODDS))
    return scored_df.groupBy(by).agg(
        F.count("*").alias("prediction_count"),
        F.avg(model_loss).alias("log_loss"),
        F.count(odds_loss).alias("priced_count"),
        F.avg(F.when(odds_loss.isNotNull(), model_loss)).alias("priced_log_loss"),
        F.avg(odds_loss).alias("odds_log_loss"),
    )


def mean_log_loss(scored_df: DataFrame) -> float | None:
    """Compute the mean log-loss of the predicted probabilities against ``result``."""
    return scored_df.agg(
        F.avg(_result_log_loss([F.col(name) for name in PROBABILITY_COLUMNS]))
    ).first()[0]


def class_share_log_loss(matches_df: DataFrame) -> float | None:
    """Compute the test log-loss of a baseline that always predicts the training class priors."""
    prior_exprs = [
        F.avg((F.col("result") == result).cast("double")) for result in RESULTS
    ]
    priors = matches_df.filter(F.col(SPLIT) == TRAIN).agg(*prior_exprs).first()
    return mean_log_loss(
        matches_df.filter(F.col(SPLIT) == TEST).withColumns(
            dict(zip(PROBABILITY_COLUMNS, map(F.lit, priors)))
        )
    )


def _result_log_loss(probabilities: Sequence[Column]) -> Column:
    return log_loss(select_by_result(F.col("result"), probabilities))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
