"""Validate match prediction requests and build model inputs. Errors are returned as data, not raised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.lookup import join_both_teams, filter_complete_teams
from formbook.functions.records import evaluate_once, make_struct
from formbook.functions.text import parse_number
from formbook.schemas import MATCH_FEATURES, PINNACLE_ODDS

OK = "ok"
INVALID = "invalid"
NOT_FOUND = "not_found"


def validate_requests(
    requests: DataFrame, required_odds: Sequence[str] = PINNACLE_ODDS
) -> DataFrame:
    """Parse the required odds as numbers and list each request's validation errors in ``problems``."""
    typed_fields = {name: F.col(name) for name in ("home_team", "away_team")}
    typed_fields |= {
        name: parse_number(F.col(name).cast("string")) for name in required_odds
    }
    errors = [
        F.when(
            F.col("_typed")[name].isNull(),
            make_struct(
                field_name=name,
                problem=F.when(F.col(name).isNull(), "missing").otherwise(
                    "not_a_number"
                ),
                sent_value=F.col(name).cast("string"),
            ),
        )
        for name in typed_fields
    ]
    odds = {name: F.col("_typed")[name] for name in required_odds}
    parsed = requests.withColumn("_typed", evaluate_once(make_struct(**typed_fields)))
    return parsed.withColumns(
        {"problems": F.array_compact(F.array(*errors)), **odds}
    ).drop("_typed")


def filter_valid_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_requests.filter(F.size("problems") == 0).drop("problems")


def get_request_errors(validated_requests: DataFrame) -> DataFrame:
    """Return one row per invalid field in the validated requests."""
    return validated_requests.select("request_id", F.inline("problems"))


def build_fixture_inputs(
    requests: DataFrame, online: DataFrame, features: Sequence[str] = MATCH_FEATURES
) -> DataFrame:
    """Return every request with a ``status``. Requests with status ``ok`` include the model's features.

    Only inputs used by the model are validated, so odds are optional unless listed in ``features``.
    """
    team_features = [
        name.removeprefix("home_") for name in features if name.startswith("home_")
    ]
    joined = join_both_teams(
        requests, filter_complete_teams(online, team_features), "request_id"
    )
    validated = validate_requests(
        joined, [name for name in PINNACLE_ODDS if name in features]
    )
    is_valid = F.size("problems") == 0
    missing_sides = F.col("missing_sides")
    status = (
        F.when(~is_valid, INVALID)
        .when(missing_sides.isNotNull(), NOT_FOUND)
        .otherwise(OK)
    )
    return validated.withColumns(
        {"status": status, "missing_sides": F.when(is_valid, missing_sides)}
    ).drop("problems")


def get_scorable_fixtures(requests: DataFrame, online: DataFrame) -> DataFrame:
    """Return valid requests for which both teams were found, with the match model's features."""
    return build_fixture_inputs(requests, online).filter(F.col("status") == OK)
