"""Reference SQL for the feature store queries."""

from formbook.plans.ingest_sql import DECODE_MATCH_LOG
from formbook.plans.shared_sql import (
    COMPACTED_HISTORY,
    COUNTER_LIST,
    LATEST_STATS,
    LATEST_FIRST,
    MATCH_ORDER,
    MATCH_SIDES,
    expand_template,
    key,
    match_sides_sql,
)
from formbook.schemas import (
    AVG_ODDS,
    MATCH_EVENTS_SCHEMA,
    PINNACLE_ODDS,
    TEAM_STATS_SCHEMA,
)

_COUNTERS_ASC = expand_template("@ NULLS FIRST")

BACKFILL_TEAM_STATS = f"""
    WITH events AS ({DECODE_MATCH_LOG})
    SELECT team_name, {expand_template("(sum(@) OVER so_far)::INT AS @")}, event_timestamp FROM {match_sides_sql("events")}
    WINDOW so_far AS (PARTITION BY team_name ORDER BY {MATCH_ORDER})"""

BACKFILL_MATCHES = f"""
    SELECT seq, event_id, match_date::TIMESTAMPTZ AS event_timestamp, {key("home_team")} AS home_team,
        {key("away_team")} AS away_team, home_goals, away_goals, result, {expand_template("@", PINNACLE_ODDS + AVG_ODDS)}
    FROM ({DECODE_MATCH_LOG})"""

MATERIALIZE_ONLINE_STORE = f"""
    WITH candidates AS (
        FROM team_stats WHERE event_timestamp >= '2012-01-01' AND event_timestamp < '2025-07-01'
        QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY {LATEST_FIRST}) = 1)
    SELECT * EXCLUDE (is_stored)
    FROM (SELECT *, false AS is_stored FROM candidates UNION ALL SELECT *, true FROM online_stats)
    QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY matches_played DESC NULLS LAST, is_stored) = 1
"""

INCREMENTAL_BACKFILL = f"""
    WITH gains AS (
        SELECT team_name, {expand_template("sum(s.@) AS @")}, max(s.event_timestamp) AS latest, count(*) AS added
        FROM {MATCH_SIDES} s LEFT JOIN online_stats o USING (team_name)
        WHERE o.event_timestamp IS NULL OR s.event_timestamp > o.event_timestamp GROUP BY 1)
    SELECT team_name, {expand_template("if(added IS NULL, o.@, coalesce(o.@, 0) + g.@)::INT AS @")},
        coalesce(latest, event_timestamp) AS event_timestamp, coalesce(added, 0) AS added
    FROM online_stats o FULL JOIN gains g USING (team_name)"""

COMPACT_FEATURE_HISTORY = f"SELECT * FROM {COMPACTED_HISTORY}"

FEATURE_VIEW_SCAN = (
    "SELECT team_name, event_timestamp, wins, goals_for, 0 AS form_wins FROM team_stats"
)

PUSH_PAYLOADS = f"""
    SELECT team_name, event_timestamp, json_object(
        'push_source_name', 'team_stats_push_source',
        'df', json_object(
            'team_name', [team_name], {expand_template("'@', [@]")},
            'event_timestamp', [strftime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ')]),
        'to', 'online_and_offline')::VARCHAR AS payload
    FROM team_stats"""

LATEST_TEAM_STATS = f"SELECT * FROM {LATEST_STATS}"

STORE_LEADERBOARD = f"""
    SELECT row_number() OVER (
        ORDER BY wins DESC NULLS LAST, goals_for DESC NULLS LAST, goals_against NULLS LAST, team_name
    )::INT AS place, *
    FROM {LATEST_STATS} QUALIFY place <= 20"""

EARLIEST_HISTORY_ROWS = f"""
    SELECT row_number() OVER (ORDER BY event_timestamp, team_name, {_COUNTERS_ASC})::INT AS row_no, *
    FROM team_stats QUALIFY row_no <= 10"""

TEAM_HISTORY = f"""
    SELECT *, row_no > count(*) OVER () - 10 AS in_last_ten FROM (
        SELECT row_number() OVER (ORDER BY event_timestamp, {_COUNTERS_ASC}) AS row_no,
            event_timestamp, {COUNTER_LIST}
        FROM team_stats WHERE team_name = 'quillhaven_touring_xi')"""

STORE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_no,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count({field.name}) FILTER (typeof({field.name}) <> 'DOUBLE' OR {field.name}::TEXT NOT LIKE '%nan')
            AS non_null_count
    FROM {table}"""
    for table, schema in (
        ("team_stats", TEAM_STATS_SCHEMA),
        ("match_events", MATCH_EVENTS_SCHEMA),
    )
    for position, field in enumerate(schema, start=1)
)

FEATURE_FRESHNESS = """
    SELECT team_name, event_timestamp AS online_timestamp,
        (SELECT max(event_timestamp) FROM team_stats h WHERE h.team_name = o.team_name) AS history_timestamp,
        ((SELECT max(event_timestamp) FROM (FROM team_stats UNION ALL FROM online_stats))::DATE
            - event_timestamp::DATE)::INT AS age_days,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM team_stats) h
            WHERE h.team_name = o.team_name AND h.event_timestamp > o.event_timestamp) AS pending_updates
    FROM online_stats o"""

ONLINE_OFFLINE_SKEW = f"""
    SELECT team_name,
        CASE WHEN served IS NULL THEN 'offline_only' WHEN trained IS NULL THEN 'online_only'
            WHEN served < trained THEN 'online_behind' WHEN served > trained THEN 'online_ahead'
            WHEN differing > 0 THEN 'conflict' ELSE 'equal' END AS status,
        if(served IS NULL OR trained IS NULL, NULL, differing) AS differing_counters, played_gap
    FROM (
        SELECT team_name, o.event_timestamp AS served, h.event_timestamp AS trained,
            {expand_template("(o.@ IS DISTINCT FROM h.@)::INT", glue=" + ")} AS differing,
            h.matches_played - o.matches_played AS played_gap
        FROM online_stats o FULL JOIN {LATEST_STATS} h USING (team_name))"""

HISTORY_LEAK_AUDIT = """
    SELECT *, matches_played - least_later_played AS excess FROM (
        SELECT DISTINCT team_name, event_timestamp, matches_played, min(matches_played) OVER (
            PARTITION BY team_name ORDER BY epoch_us(event_timestamp)
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS least_later_played
        FROM team_stats)
    WHERE least_later_played < matches_played"""
