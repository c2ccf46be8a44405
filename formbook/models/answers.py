"""Response builders for each prediction request type. Every request produces exactly one row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.datasets import build_undecided_form_features
from formbook.features.fixtures import OK, build_fixture_inputs
from formbook.features.lookup import get_online_features
from formbook.models.ensemble import Ensemble
from formbook.models.explanation import ATTRIBUTION_COLUMNS, with_attributions
from formbook.models.scoring import class_base_value, with_prediction, with_score
from formbook.schemas import PROBABILITY_COLUMNS

COLD_START_SCORE = 0.0
INCOMPLETE = "incomplete"


def answer_teams(requests: DataFrame, online: DataFrame, model: Ensemble) -> DataFrame:
    """Score each requested team. Counter columns missing from the online store default to 0."""
    scored_df = with_score(get_online_features(requests, online), model, absent=0.0)
    is_cold_start = ~F.col("found")
    score = F.when(is_cold_start, COLD_START_SCORE).otherwise(F.col("score"))
    return scored_df.select(
        "request_id",
        "team_name",
        score.alias("score"),
        is_cold_start.alias("cold_start"),
    )


def answer_fixtures(
    requests: DataFrame, online: DataFrame, model: Ensemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Predict each fixture whose ``status`` is ``ok``. A missing counter column raises an error."""
    scored_df = with_prediction(
        build_fixture_inputs(requests, online, model.signature.features), model
    )
    return _format_responses(scored_df, keep, [*PROBABILITY_COLUMNS, "prediction"])


def explained_answers(
    requests: DataFrame, online: DataFrame, model: Ensemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Predict fixtures, adding ``features``, per-class attributions and the predicted class's ``base_value``."""
    explained_df = with_attributions(
        build_fixture_inputs(requests, online, model.signature.features), model
    )
    result_df = explained_df.withColumn(
        "base_value", class_base_value(model, F.col("prediction"))
    )
    return _format_responses(
        result_df,
        keep,
        [
            *PROBABILITY_COLUMNS,
            "prediction",
            "features",
            *ATTRIBUTION_COLUMNS,
            "base_value",
        ],
    )


def forecast_matches(
    events: DataFrame, model: Ensemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Predict each undecided match from its odds and form.

    The form model is trained only on complete rows, so a match with a missing feature is marked ``incomplete``.
    """
    is_complete = F.forall(
        F.array(*model.signature.features), lambda value: value.isNotNull()
    )
    scored_df = with_prediction(build_undecided_form_features(events, keep), model)
    result_df = scored_df.withColumn(
        "status", F.when(is_complete, OK).otherwise(INCOMPLETE)
    )
    return result_df.select(
        "seq",
        "match_date",
        *keep,
        "status",
        *_null_unless_ok([*PROBABILITY_COLUMNS, "prediction"])
    )


def _format_responses(
    scored_df: DataFrame, keep: Sequence[str], result_columns: Sequence[str]
) -> DataFrame:
    return scored_df.select(
        "request_id", *keep, "status", "missing_sides", *_null_unless_ok(result_columns)
    )


def _null_unless_ok(result_columns: Sequence[str]) -> list[Column]:
    return [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in result_columns
    ]
