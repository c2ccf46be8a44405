"""Batch inference jobs: score requests using the online store and a saved model, and explain the predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.features.fixtures import (
    get_scorable_fixtures,
    validate_requests,
    get_request_errors,
    filter_valid_requests,
)
from formbook.models.answers import answer_fixtures, answer_teams, forecast_matches
from formbook.models.ensemble import MATCH_MODEL, NO_ODDS_MODEL, TEAM_MODEL, load_model
from formbook.models.explanation import (
    ATTRIBUTION_COLUMNS,
    get_top_reasons,
    with_attributions,
)
from formbook.models.recipes import FORM_RECIPE
from formbook.schemas import PROBABILITY_COLUMNS, TEAM_FORM_SCHEMA
from formbook.session import run_in_parallel
from formbook.sources.keyed_table import read_online
from formbook.sources.match_files import read_records, valid_records
from formbook.sources.tables import (
    open_table,
    repartition_if_needed,
    stage,
    write_table,
)


def validate(
    spark: SparkSession, requests: str, output: str, quarantine: str
) -> DataFrame:
    """Write valid fixture requests with typed odds, quarantine invalid ones, and return the validation errors."""
    raw_df = open_table(spark, requests)
    validated_df = validate_requests(
        raw_df.withColumn("_sent", F.struct(*raw_df.columns))
    )
    invalid_df = validated_df.filter(F.size("problems") > 0).select(
        "_sent.*", "problems"
    )
    _, quarantined_df = run_in_parallel(
        spark,
        lambda: write_table(filter_valid_requests(validated_df).drop("_sent"), output),
        lambda: write_table(invalid_df, quarantine),
    )
    return get_request_errors(quarantined_df)


def score_teams(
    spark: SparkSession,
    requests: str,
    online: str,
    model: str,
    output: str,
    model_name: str = TEAM_MODEL.name,
) -> DataFrame:
    """Write each requested team's probability of being a high performer, flagging cold starts.

    The ``future_performance`` model predicts this probability for the next five matches.
    """
    features, _ = read_online(spark, online)
    ensemble = load_model(spark, model, replace(TEAM_MODEL, name=model_name))
    return write_table(
        answer_teams(open_table(spark, requests), features, ensemble), output
    )


def score_fixtures(
    spark: SparkSession, requests: str, online: str, model: str, output: str
) -> DataFrame:
    """Write a prediction for each requested fixture, or the reason it could not be scored."""
    features, _ = read_online(spark, online)
    predictions = answer_fixtures(
        open_table(spark, requests), features, load_model(spark, model, MATCH_MODEL)
    )
    return write_table(predictions, output)


def score_without_odds(
    spark: SparkSession, requests: str, online: str, model: str, output: str
) -> DataFrame:
    """Write a prediction for each pair of team names, using only online totals and last-five form."""
    features, _ = read_online(spark, online, TEAM_FORM_SCHEMA)
    predictions = answer_fixtures(
        open_table(spark, requests), features, load_model(spark, model, NO_ODDS_MODEL)
    )
    return write_table(predictions, output)


def forecast(spark: SparkSession, files: str, model: str, output: str) -> DataFrame:
    """Write the form model's prediction for every match in the CSV files that has no result yet."""
    events = valid_records(stage(read_records(spark, files)))
    id_cols = ["event_id", "home_team", "away_team"]
    return write_table(
        forecast_matches(
            events, load_model(spark, model, FORM_RECIPE.signature), id_cols
        ),
        output,
    )


def log_attributions(
    spark: SparkSession, requests: str, online: str, model: str, store: str
) -> DataFrame:
    """Write the features, prediction and attributions of each scorable request to a prediction store."""
    features, _ = read_online(spark, online)
    fixtures = get_scorable_fixtures(
        repartition_if_needed(open_table(spark, requests), "request_id"), features
    )
    attributions = with_attributions(fixtures, load_model(spark, model, MATCH_MODEL))
    output_df = attributions.select(
        "request_id",
        "features",
        *PROBABILITY_COLUMNS,
        "prediction",
        *ATTRIBUTION_COLUMNS,
    )
    return write_table(output_df, f"{store}/predictions")


def tag_reasons(
    spark: SparkSession, store: str, tags: str, map_version: int, top: int = 3
) -> DataFrame:
    """Map the top attributions in a prediction store to reason tags using the given mapping version.

    Tags are stored per version alongside the predictions, so changing the mapping needs no model or rescoring.
    """
    tag_mapping = open_table(spark, tags).filter(F.col("map_version") == map_version)
    reasons = get_top_reasons(
        open_table(spark, f"{store}/predictions"), MATCH_MODEL, tag_mapping, top
    )
    versioned_reasons = reasons.withColumn("map_version", F.lit(map_version))
    return write_table(versioned_reasons, f"{store}/reasons_v{map_version}")
