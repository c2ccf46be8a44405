"""Reference SQL for the lookup queries."""

from formbook.plans.shared_sql import (
    COMPACTED_HISTORY,
    COUNTER_LIST,
    COMPLETE_ONLINE_STATS,
    expand_template,
    key,
    number,
)
from formbook.schemas import PINNACLE_ODDS

_REQUESTS = f"(SELECT * REPLACE ({key('team_name')} AS team_name) FROM team_requests)"

POINT_IN_TIME_JOIN = f"""
    SELECT request_id, r.team_name, r.event_timestamp, h.event_timestamp AS feature_timestamp, {COUNTER_LIST}
    FROM {_REQUESTS} r ASOF LEFT JOIN {COMPACTED_HISTORY} h
        ON r.team_name = h.team_name AND r.event_timestamp >= h.event_timestamp"""

POINT_IN_TIME_JOIN_TTL = f"""
    SELECT request_id,
        CASE WHEN feature_timestamp IS NULL THEN 'missing'
            WHEN event_timestamp > feature_timestamp + INTERVAL 720 HOURS THEN 'expired'
            ELSE 'present' END AS status,
        feature_timestamp, {expand_template("if(status = 'present', @, NULL) AS @")}
    FROM ({POINT_IN_TIME_JOIN})"""

ONLINE_LOOKUP = f"""
    SELECT request_id, r.team_name, k.team_name IS NOT NULL AS found, {expand_template("@::DOUBLE AS @")}
    FROM {_REQUESTS} r LEFT JOIN {COMPLETE_ONLINE_STATS} k ON r.team_name = k.team_name"""

ALIAS_LOOKUP = f"""
    SELECT request_id,
        CASE WHEN direct.team_name IS NOT NULL THEN 'key' WHEN meant.team_name IS NOT NULL THEN 'alias'
            ELSE 'none' END AS matched_by,
        coalesce(direct.team_name, meant.team_name) AS team_name,
        k.team_name IS NOT NULL AS found, k.matches_played, k.wins
    FROM {_REQUESTS} r
    LEFT JOIN online_stats direct ON r.team_name = direct.team_name
    LEFT JOIN team_aliases a ON r.team_name = a.alias_name
    LEFT JOIN online_stats meant ON a.team_name = meant.team_name
    LEFT JOIN {COMPLETE_ONLINE_STATS} k ON k.team_name = coalesce(direct.team_name, meant.team_name)"""

UNRESOLVED_TEAM_NAMES = f"""
    SELECT r.team_name, count(*) AS request_count, min(request_id) AS first_request_id
    FROM {_REQUESTS} r JOIN ({ALIAS_LOOKUP}) USING (request_id)
    WHERE matched_by = 'none' AND r.team_name IS NOT NULL GROUP BY 1"""

FIXTURE_REQUEST_ERRORS = f"""
    SELECT request_id, field_name, if(sent_value IS NULL, 'missing', 'not_a_number') AS problem, sent_value
    FROM fixture_requests
    UNPIVOT INCLUDE NULLS (sent_value FOR field_name IN (home_team, away_team, {expand_template("@", PINNACLE_ODDS)}))
    WHERE sent_value IS NULL OR (field_name LIKE 'odds%' AND {number("sent_value")} IS NULL)"""

FIXTURE_FEATURES = f"""
    SELECT request_id,
        CASE WHEN h.wins IS NULL AND a.wins IS NULL THEN 'home,away' WHEN h.wins IS NULL THEN 'home'
            WHEN a.wins IS NULL THEN 'away' END AS missing_sides,
        {expand_template("if(missing_sides IS NULL, h.@::DOUBLE, NULL) AS home_@")},
        {expand_template("if(missing_sides IS NULL, a.@::DOUBLE, NULL) AS away_@")},
        {expand_template(f"if(missing_sides IS NULL, {number('@')}, NULL) AS @", PINNACLE_ODDS)}
    FROM fixture_requests
    LEFT JOIN {COMPLETE_ONLINE_STATS} h ON h.team_name = {key("home_team")}
    LEFT JOIN {COMPLETE_ONLINE_STATS} a ON a.team_name = {key("away_team")}
    WHERE request_id NOT IN (SELECT request_id FROM ({FIXTURE_REQUEST_ERRORS}))"""
