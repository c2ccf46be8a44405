"""Reference SQL for the streaming queries. Results must not depend on micro-batch boundaries."""

from formbook.plans.ingest_sql import DECODE_MATCH_LOG
from formbook.plans.serving_sql import SCORE_FIXTURES
from formbook.plans.shared_sql import (
    FEEDBACK,
    DEDUPLICATED_EVENTS,
    LATEST_FIRST,
    MATCH_SIDES,
    expand_template,
    match_sides_sql,
)
from formbook.schemas import COUNTERS

LIVE_TEAM_STATS = f"""
    WITH events AS ({DECODE_MATCH_LOG})
    SELECT team_name, {expand_template("(sum(@) OVER so_far)::INT AS @")}, event_timestamp FROM {match_sides_sql("events")}
    WINDOW so_far AS (PARTITION BY team_name ORDER BY seq, NOT is_home)"""

LIVE_SNAPSHOT_RESTART = f"""
    WITH events AS ({DECODE_MATCH_LOG})
    SELECT team_name, {expand_template("sum(@)::INT AS @")}, arg_max(event_timestamp, seq) AS event_timestamp
    FROM {match_sides_sql("events")} GROUP BY team_name"""

STREAM_DEDUP_TEAM_STATS = f"""
    SELECT team_name, {expand_template("sum(@)::INT AS @")}, max(event_timestamp) AS event_timestamp
    FROM {match_sides_sql(DEDUPLICATED_EVENTS)} GROUP BY team_name"""

STREAM_LATE_POLICY = f"""
    SELECT team_name, {expand_template("(sum(@) FILTER (NOT is_late))::INT AS @")},
        count(*) FILTER (is_late) AS late_sides, max(match_date) AS newest_date
    FROM (
        SELECT *, coalesce(match_date + 30 < max(match_date) OVER earlier, false) AS is_late FROM {MATCH_SIDES}
        WINDOW earlier AS (
            PARTITION BY team_name ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY team_name"""

STREAM_LAST_FIVE_FORM = f"""
    SELECT team_name, count(*)::INT AS matches_played,
        {expand_template("(sum(@) FILTER (age <= 5))::INT AS form_@", COUNTERS[1:])}, max(seq) AS last_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY seq DESC, is_home) AS age FROM {MATCH_SIDES})
    GROUP BY team_name"""

FORM_BY_ARRIVAL = f"""
    SELECT team_name, seq, NOT is_home AS is_away, event_timestamp,
        {expand_template("(sum(@) OVER (PARTITION BY team_name ORDER BY seq, NOT is_home))::INT AS @")},
        {expand_template("(sum(@) OVER recent)::INT AS form_@", COUNTERS[1:])}
    FROM {MATCH_SIDES} WINDOW recent AS (PARTITION BY team_name ORDER BY seq, NOT is_home ROWS 4 PRECEDING)"""

BACKFILL_TO_LIVE_FORM = f"""
    WITH events AS (
        SELECT *, coalesce(seq >= (SELECT min(seq) FROM match_log WHERE sent_at >= '2025-07-01'), false) AS is_live
        FROM ({DECODE_MATCH_LOG}))
    SELECT team_name, {expand_template("sum(@)::INT AS @")}, {expand_template("(sum(@) FILTER (age <= 5))::INT AS form_@", COUNTERS[1:])},
        arg_min(event_timestamp, age) AS event_timestamp
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY team_name ORDER BY is_live DESC, if(is_live, NULL, match_date) DESC, seq DESC, is_home) AS age
        FROM {match_sides_sql("events")})
    GROUP BY team_name"""

STREAM_PUSH_UPSERT = f"""
    SELECT * FROM (FROM team_stats UNION ALL FROM online_stats) QUALIFY row_number() OVER (
        PARTITION BY team_name ORDER BY matches_played DESC NULLS LAST, {LATEST_FIRST}) = 1"""

STREAM_SCORE_FIXTURES = f"""
    SELECT requested_at::DATE AS request_date, if(status = 'ok', prediction, status) AS answer,
        count(*) AS request_count, avg(greatest(p_home, p_draw, p_away)) AS mean_confidence
    FROM fixture_requests JOIN ({SCORE_FIXTURES}) USING (request_id) GROUP BY 1, 2"""

STREAM_OUTCOME_FEEDBACK = f"""
    SELECT prediction_id, event_id, model_version, actual, predicted, loss AS log_loss FROM {FEEDBACK}"""
