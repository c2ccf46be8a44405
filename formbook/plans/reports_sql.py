"""Reference SQL for the feed reports."""

from formbook.plans.shared_sql import (
    IS_DECIDED,
    DEDUPLICATED_EVENTS,
    expand_template,
    match_sides_sql,
)
from formbook.schemas import ALL_ODDS

LATE_EVENT_REPORT = """
    SELECT *, (newest_date - match_date)::INT AS days_late FROM (
        SELECT seq, event_id, match_date,
            max(match_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS newest_date
        FROM match_events)
    WHERE match_date < newest_date"""

SEASON_GOAL_MEANS = f"""
    SELECT season, count(*) AS match_count, avg(home_goals) AS mean_home_goals,
        avg(away_goals) AS mean_away_goals
    FROM match_events WHERE {IS_DECIDED} GROUP BY season"""

SEASON_STANDINGS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY country, league, season
        ORDER BY points DESC, wins DESC, goals_for DESC, goals_against, team_name)::INT AS place
    FROM (
        SELECT country, league, season, team_name, {expand_template("sum(@)::INT AS @")}, sum(points)::INT AS points
        FROM {match_sides_sql(DEDUPLICATED_EVENTS)} WHERE {IS_DECIDED} GROUP BY ALL)"""

YEAR_RESULT_COUNTS = """
    SELECT year(match_date)::INT AS match_year, result, count(*) AS match_count FROM match_events GROUP BY ALL
"""

YEAR_RESULT_PIVOT = f"""
    SELECT year(match_date)::INT AS match_year, count(*) FILTER (result = 'H') AS home_wins,
        count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'A') AS away_wins,
        count(*) - count(result) AS unplayed, count(result) - count(*) FILTER ({IS_DECIDED}) AS other_results
    FROM match_events GROUP BY 1"""

ODDS_NULL_COUNTS = expand_template(
    f"""
    SELECT '@' AS column_name, count(*) FILTER (@ IS NULL OR isnan(@)) AS missing_count,
        count(*) FILTER (NOT isnan(@)) AS present_count
    FROM match_events WHERE {IS_DECIDED}""",
    ALL_ODDS,
    " UNION ALL ",
)
