"""Reference SQL that computes the expected results of the ingest queries."""

from formbook.plans.shared_sql import expand_template, key
from formbook.schemas import ALL_ODDS

_STRING_FIELDS = (
    "eventId",
    "matchDate",
    "matchTime",
    "country",
    "league",
    "homeTeam",
    "awayTeam",
)
_INTEGER_FIELDS = ("season", "homeGoals", "awayGoals")
_ODDS_FIELDS = tuple(
    f"odds{bookmaker}{outcome}"
    for bookmaker in ("Pinnacle", "Max", "Avg")
    for outcome in ("Home", "Draw", "Away")
)
_JSON_TYPE = "coalesce(json_type(doc, '@'), 'NULL')"
_IS_INVALID_INTEGER = f"""
    {_JSON_TYPE} <> 'NULL' AND ({_JSON_TYPE} NOT LIKE '%BIGINT' OR TRY_CAST(doc ->> '@' AS INT) IS NULL)"""

_VALIDATED_MESSAGES = rf"""(
    SELECT *, CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all({[*_STRING_FIELDS, *_INTEGER_FIELDS, *_ODDS_FIELDS, "result"]}, json_keys(doc)) THEN 'unknown_field'
        WHEN {expand_template(f"{_JSON_TYPE} = 'NULL'", _STRING_FIELDS, " OR ")} THEN 'missing_field'
        WHEN {expand_template(f"{_JSON_TYPE} NOT IN ('NULL', 'VARCHAR')", (*_STRING_FIELDS, "result"), " OR ")}
            OR {expand_template(_IS_INVALID_INTEGER, _INTEGER_FIELDS, " OR ")}
            OR {expand_template(f"{_JSON_TYPE} NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')", _ODDS_FIELDS, " OR ")}
            THEN 'wrong_type'
        WHEN TRY_CAST(doc ->> 'matchDate' AS DATE)::VARCHAR IS DISTINCT FROM (doc ->> 'matchDate')
            THEN 'bad_date'
    END AS reason
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM match_log))"""

LOG_DEAD_LETTERS = f"SELECT seq, msg_key, payload, sent_at, reason FROM {_VALIDATED_MESSAGES} WHERE reason IS NOT NULL"

DECODE_MATCH_LOG = f"""
    SELECT seq, doc ->> 'eventId' AS event_id, (doc ->> 'matchDate')::DATE AS match_date,
        doc ->> 'matchTime' AS match_time, coalesce((doc ->> 'season')::INT, 0) AS season,
        doc ->> 'country' AS country, doc ->> 'league' AS league,
        doc ->> 'homeTeam' AS home_team, doc ->> 'awayTeam' AS away_team,
        (doc ->> 'homeGoals')::INT AS home_goals, (doc ->> 'awayGoals')::INT AS away_goals,
        doc ->> 'result' AS result,
        {", ".join(f"(doc ->> '{field}')::DOUBLE AS {column}" for field, column in zip(_ODDS_FIELDS, ALL_ODDS))}
    FROM {_VALIDATED_MESSAGES} WHERE reason IS NULL"""

DEDUP_MATCH_EVENTS = """
    SELECT event_id, seq, match_date, home_team, away_team, result,
        count(*) OVER copies AS deliveries, max(seq) OVER copies AS last_seq
    FROM match_events WINDOW copies AS (PARTITION BY event_id) QUALIFY seq = min(seq) OVER copies"""

UPSERT_REPUBLISHED_MATCHES = f"""
    SELECT match_date, match_time, home_team, away_team, seq, min(seq) OVER copies AS first_seq,
        event_id, home_goals, away_goals, result
    FROM (
        SELECT * REPLACE ({key("home_team")} AS home_team, {key("away_team")} AS away_team) FROM match_events)
    WINDOW copies AS (PARTITION BY match_date, match_time, home_team, away_team)
    QUALIFY seq = max(seq) OVER copies"""
