"""Point-in-time and online feature retrieval for DataFrames of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.views import TEAM_TOTALS, FeatureView
from formbook.functions.text import team_key
from formbook.operators.asof import as_of_join
from formbook.operators.joins import lookup_join
from formbook.schemas import COUNTERS, SIDES


def get_historical_features(
    requests: DataFrame,
    history: DataFrame,
    view: FeatureView = TEAM_TOTALS,
    request_id: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Join point-in-time features to requests, which must contain the view's key and time columns.

    ``status`` is ``present``, ``missing``, or ``expired`` if the feature row is older than the view's TTL.
    Expired features are set to null, but their ``feature_timestamp`` is preserved.
    """
    joined = as_of_join(
        requests,
        view.scan(history),
        keys=[view.key],
        time=view.time,
        values=view.feature_names,
        request_id=request_id,
    )
    status = F.when(F.col("feature_timestamp").isNull(), "missing")
    if view.ttl:
        age_micros = F.unix_micros(view.time) - F.unix_micros("feature_timestamp")
        status = status.when(age_micros > view.ttl // view.ttl.resolution, "expired")
    masked_features = {
        name: F.when(F.col("status") == "present", F.col(name))
        for name in view.feature_names
    }
    return joined.withColumn("status", status.otherwise("present")).withColumns(
        masked_features
    )


def filter_complete_teams(
    online: DataFrame, features: Sequence[str] = COUNTERS
) -> DataFrame:
    """Return teams whose stored features are all populated. Incomplete rows are treated as missing."""
    feature_cols = [name for name in features if name in online.columns]
    return online.dropna(subset=feature_cols).select("team_name", *feature_cols)


def get_online_features(requests: DataFrame, online: DataFrame) -> DataFrame:
    """Normalize ``team_name`` to its key and join the team's counters, which are all null if any is missing."""
    keyed = requests.withColumn("team_name", team_key("team_name"))
    features = _to_model_inputs(filter_complete_teams(online), "team_name", prefix="")
    return lookup_join(keyed, features, ["team_name"], "request_id").fillna(
        False, ["found"]
    )


def join_both_teams(matches: DataFrame, teams: DataFrame, match_id: str) -> DataFrame:
    """Join home and away team features, listing any unmatched sides in ``missing_sides``."""
    keyed = joined = matches.withColumns(
        {f"_{side}_key": team_key(f"{side}_team") for side in SIDES}
    )
    for side in SIDES:
        join_key = f"_{side}_key"
        features = _to_model_inputs(teams, join_key, prefix=f"{side}_")
        joined = lookup_join(joined, features, [join_key], match_id, like=keyed).drop(
            join_key
        )
    missing_sides = F.concat_ws(
        ",", *(F.when(F.col(f"{side}_found").isNull(), side) for side in SIDES)
    )
    return joined.withColumn("missing_sides", F.nullif(missing_sides, F.lit(""))).drop(
        "home_found", "away_found"
    )


def resolve_names(
    requests: DataFrame, online: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Look up teams by key, falling back to a single-hop alias. ``matched_by`` records the match type.

    Keys and aliases are combined into one lookup table first, so the requests are joined only once.
    """
    teams = online.select("team_name", *COUNTERS)
    by_key = teams.withColumns(
        {"_asked": F.col("team_name"), "matched_by": F.lit("key")}
    )
    alias_keys = aliases.select(F.col("alias_name").alias("_asked"), "team_name")
    by_alias = (
        lookup_join(
            alias_keys,
            teams.withColumn("matched_by", F.lit("alias")),
            ["team_name"],
            "_asked",
        )
        .filter(F.col("matched_by").isNotNull())
        .join(by_key.select("_asked"), "_asked", "left_anti")
    )
    keyed = requests.withColumn("_asked", team_key("team_name")).drop("team_name")
    is_complete = F.forall(F.array(*COUNTERS), lambda counter: counter.isNotNull())
    return (
        lookup_join(keyed, by_key.unionByName(by_alias), ["_asked"], "request_id")
        .withColumns(
            {
                "matched_by": F.coalesce("matched_by", F.lit("none")),
                "found": is_complete,
            }
        )
        .withColumns({name: F.when(F.col("found"), F.col(name)) for name in COUNTERS})
        .drop("_asked")
    )


def find_unresolved_names(
    requests: DataFrame, online: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return requested team keys not found in the online store directly or by alias, with request counts."""
    grouped = requests.dropna(subset=["team_name"]).groupBy(
        team_key("team_name").alias("team_name")
    )
    counts = grouped.agg(
        F.count("*").alias("request_count"),
        F.min("request_id").alias("first_request_id"),
    )
    stored_keys = online.select("team_name")
    alias_targets = lookup_join(
        aliases,
        stored_keys.withColumn("_stored", F.lit(True)),
        ["team_name"],
        "alias_name",
    )
    return counts.join(
        stored_keys.union(alias_targets.filter("_stored").select("alias_name")),
        "team_name",
        "left_anti",
    )


def _to_model_inputs(teams: DataFrame, join_key: str, prefix: str) -> DataFrame:
    """Cast team features to double, add a ``found`` flag and prefix all non-key columns."""
    features = [
        F.col(name).cast("double").alias(prefix + name)
        for name in teams.drop("team_name").columns
    ]
    return teams.select(
        F.col("team_name").alias(join_key),
        F.lit(True).alias(f"{prefix}found"),
        *features,
    )
