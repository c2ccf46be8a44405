"""Central definitions of table schemas and shared column lists."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SIDES = ("home", "away")

# Home win, draw, away win. Probabilities, odds and fixed labels all follow this order.
RESULTS = ("H", "D", "A")
PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")
PINNACLE_ODDS = ("odds_pinnacle_home", "odds_pinnacle_draw", "odds_pinnacle_away")
MAX_ODDS = ("odds_max_home", "odds_max_draw", "odds_max_away")
AVG_ODDS = ("odds_avg_home", "odds_avg_draw", "odds_avg_away")
ALL_ODDS = PINNACLE_ODDS + MAX_ODDS + AVG_ODDS

# A team's cumulative totals, and its rolling totals over recent matches.
COUNTERS = ("matches_played", "wins", "draws", "losses", "goals_for", "goals_against")
FORM_COUNTERS = tuple(f"form_{name}" for name in COUNTERS[1:])


def prefix_home_away(names: tuple[str, ...]) -> tuple[str, ...]:
    """Return all names prefixed with ``home_``, followed by all names prefixed with ``away_``."""
    return tuple(f"{side}_{name}" for side in SIDES for name in names)


MATCH_FEATURES = prefix_home_away(COUNTERS) + PINNACLE_ODDS
NO_ODDS_FEATURES = prefix_home_away(COUNTERS + FORM_COUNTERS)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, preserving argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


MESSAGE_LOG_SCHEMA = build_schema(
    seq=LongType(), msg_key=StringType(), payload=StringType(), sent_at=TimestampType()
)

MATCH_EVENTS_SCHEMA = build_schema(
    seq=LongType(),
    event_id=StringType(),
    match_date=DateType(),
    match_time=StringType(),
    season=IntegerType(),
    country=StringType(),
    league=StringType(),
    home_team=StringType(),
    away_team=StringType(),
    home_goals=IntegerType(),
    away_goals=IntegerType(),
    result=StringType(),
    **dict.fromkeys(ALL_ODDS, DoubleType()),
)

MATCHES_SCHEMA = build_schema(
    seq=LongType(),
    event_id=StringType(),
    event_timestamp=TimestampType(),
    home_team=StringType(),
    away_team=StringType(),
    home_goals=IntegerType(),
    away_goals=IntegerType(),
    result=StringType(),
    **dict.fromkeys(PINNACLE_ODDS + AVG_ODDS, DoubleType()),
)

TEAM_STATS_SCHEMA = build_schema(
    team_name=StringType(),
    **dict.fromkeys(COUNTERS, IntegerType()),
    event_timestamp=TimestampType(),
)

TEAM_FORM_SCHEMA = build_schema(
    team_name=StringType(),
    **dict.fromkeys(COUNTERS + FORM_COUNTERS, IntegerType()),
    event_timestamp=TimestampType(),
)

FIXTURE_REQUESTS_SCHEMA = build_schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    home_team=StringType(),
    away_team=StringType(),
    **dict.fromkeys(PINNACLE_ODDS, StringType()),
)

PREDICTION_LOG_SCHEMA = build_schema(
    prediction_id=LongType(),
    event_id=StringType(),
    model_version=StringType(),
    predicted_at=TimestampType(),
    **dict.fromkeys(PROBABILITY_COLUMNS, DoubleType()),
)

TREE_NODE_SCHEMA = build_schema(
    node_no=IntegerType(),
    feature=StringType(),
    threshold=DoubleType(),
    yes_node=IntegerType(),
    no_node=IntegerType(),
    missing_node=IntegerType(),
    leaf_value=DoubleType(),
    gain=DoubleType(),
    cover=DoubleType(),
)

MODEL_TREES_SCHEMA = build_schema(
    tree_id=LongType(),
    model_name=StringType(),
    boost_round=IntegerType(),
    class_label=StringType(),
    nodes=ArrayType(TREE_NODE_SCHEMA),
)
