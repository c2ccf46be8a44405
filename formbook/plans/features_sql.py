"""Reference SQL that computes the expected results of the feature queries."""

from formbook.plans.shared_sql import (
    IS_DECIDED,
    IMPLIED_PROBABILITY_EXPRS,
    MATCH_ORDER,
    MATCH_SIDES,
    expand_template,
    key,
)
from formbook.schemas import COUNTERS

_PREVIOUS_FIVE = "ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING"

TEAM_RECORDS = f"""
    SELECT seq, is_home, if(is_home, home_team, away_team) AS team_name,
        if(is_home, away_team, home_team) AS opponent, scored AS goals_for, conceded AS goals_against,
        CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' WHEN 0 THEN 'L' END AS outcome, points, event_timestamp
    FROM {MATCH_SIDES}"""

RUNNING_TEAM_STATS = f"""
    SELECT seq, is_home, team_name, {expand_template("(sum(@) OVER so_far)::INT AS @")}, event_timestamp FROM {MATCH_SIDES}
    WINDOW so_far AS (PARTITION BY team_name ORDER BY {MATCH_ORDER})"""

SEASON_TEAM_STATS = f"""
    SELECT seq, is_home, team_name, season, {expand_template("(sum(@) OVER so_far)::INT AS @")} FROM {MATCH_SIDES}
    WINDOW so_far AS (PARTITION BY team_name, season ORDER BY {MATCH_ORDER})"""

IMPLIED_PROBABILITIES = f"SELECT seq, {IMPLIED_PROBABILITY_EXPRS} FROM match_events"

ROLLING_FORM = f"""
    SELECT seq, is_home, team_name, avg(points) OVER recent AS roll_pts,
        avg(scored) OVER recent AS roll_gf, avg(conceded) OVER recent AS roll_ga
    FROM {MATCH_SIDES} WHERE {IS_DECIDED}
    WINDOW recent AS (PARTITION BY team_name ORDER BY {MATCH_ORDER} {_PREVIOUS_FIVE})"""

LAST_FIVE_FORM = f"""
    SELECT seq, is_home, team_name, event_timestamp, (row_number() OVER recent)::INT AS matches_played,
        {expand_template("(sum(@) OVER recent)::INT AS form_@", COUNTERS[1:])}
    FROM {MATCH_SIDES} WINDOW recent AS (PARTITION BY team_name ORDER BY {MATCH_ORDER} ROWS 4 PRECEDING)"""

LAST_DAYS_FORM = f"""
    SELECT seq, is_home, team_name, {expand_template("coalesce(sum(@) OVER recent, 0)::INT AS @")} FROM {MATCH_SIDES}
    WINDOW recent AS (
        PARTITION BY team_name ORDER BY match_date
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

VENUE_FORM = f"""
    WITH form AS (
        SELECT seq, is_home, (count(*) OVER recent)::INT AS matches, avg(points) OVER recent AS pts,
            avg(scored) OVER recent AS gf, avg(conceded) OVER recent AS ga
        FROM {MATCH_SIDES} WHERE {IS_DECIDED}
        WINDOW recent AS (PARTITION BY team_name, is_home ORDER BY match_date, seq {_PREVIOUS_FIVE}))
    SELECT seq, {expand_template("h.@ AS home_form_@", ("matches", "pts", "gf", "ga"))},
        {expand_template("a.@ AS away_form_@", ("matches", "pts", "gf", "ga"))}
    FROM form h JOIN form a USING (seq) WHERE h.is_home AND NOT a.is_home"""

REST_DAYS = f"""
    WITH days AS (
        SELECT team_name, match_date, (match_date - lag(match_date) OVER calendar)::INT AS rest,
            count(*) OVER (
                calendar RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)::INT AS recent
        FROM (SELECT DISTINCT team_name, match_date FROM {MATCH_SIDES})
        WINDOW calendar AS (PARTITION BY team_name ORDER BY match_date))
    SELECT seq, h.rest AS home_rest_days, a.rest AS away_rest_days,
        h.recent AS home_recent_days, a.recent AS away_recent_days
    FROM match_events e
    JOIN days h ON h.team_name = {key("home_team")} AND h.match_date = e.match_date
    JOIN days a ON a.team_name = {key("away_team")} AND a.match_date = e.match_date"""

HEAD_TO_HEAD = f"""
    WITH paired AS (SELECT *, {key("if(is_home, away_team, home_team)")} AS opponent FROM {MATCH_SIDES}),
    taken AS (
        SELECT m.seq, {expand_template("coalesce(e.@, 0) AS @")}
        FROM paired m LEFT JOIN (FROM paired WHERE {IS_DECIDED}) e
            ON e.team_name = m.team_name AND e.opponent = m.opponent AND e.match_date < m.match_date
        WHERE m.is_home AND m.team_name <> m.opponent
        QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY e.match_date DESC, e.seq DESC) <= 5)
    SELECT seq, sum(matches_played)::INT AS meetings, sum(wins)::INT AS home_team_wins,
        sum(draws)::INT AS draws, sum(losses)::INT AS away_team_wins,
        sum(goals_for)::INT AS home_team_goals, sum(goals_against)::INT AS away_team_goals
    FROM taken GROUP BY seq"""
