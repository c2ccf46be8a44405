import math
from collections import defaultdict

import pytest

from formbook.features import elo
from formbook.plans.features import elo_ratings, glicko_ratings
from formbook.schemas import MATCH_EVENTS_SCHEMA
from tests.builders import make_event, frame
from tests.compare import assert_same_rows, collect_rows, query_rows

GAMES_SQL = """
    SELECT seq, country, league, year(match_date) AS year,
        replace(lower(home_team), ' ', '_') AS home, replace(lower(away_team), ' ', '_') AS away,
        (instr('ADH', result) - 1) / 2 AS score
    FROM match_events WHERE result IN ('H', 'D', 'A') AND home <> away ORDER BY match_date, seq"""


def reference_elo(games):
    ratings, rows = defaultdict(lambda: 1500.0), []
    for game in games:
        home, away = (
            (game["country"], game["league"], game[side]) for side in ("home", "away")
        )
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        change = 20 * (game["score"] - expected)
        prior_ratings = {"home_rating": ratings[home], "away_rating": ratings[away]}
        rows.append(
            {
                "seq": game["seq"],
                **prior_ratings,
                "expected_home": expected,
                "rating_change": change,
            }
        )
        ratings[home] += change
        ratings[away] -= change
    return rows


def glicko_update(rating, deviation, results):
    q = math.log(10) / 400
    information = weighted_residual = 0.0
    for opponent_rating, opponent_deviation, score in results:
        g = (1 + 3 * (q * opponent_deviation / math.pi) ** 2) ** -0.5
        expected = 1 / (1 + 10 ** (-g * (rating - opponent_rating) / 400))
        information += q**2 * g**2 * expected * (1 - expected)
        weighted_residual += g * (score - expected)
    precision = 1 / deviation**2 + information
    return rating + q / precision * weighted_residual, precision**-0.5


def reference_glicko(games):
    latest_ratings, rows = {}, []
    for year in sorted({game["year"] for game in games}):
        prior_ratings = defaultdict(lambda: (1500.0, 350.0))
        for team, (rating, deviation, last_rated_year) in latest_ratings.items():
            prior_ratings[team] = rating, min(
                350, math.sqrt(deviation**2 + 50**2 * (year - last_rated_year))
            )
        results = defaultdict(list)
        for game in (game for game in games if game["year"] == year):
            results[game["home"]].append((*prior_ratings[game["away"]], game["score"]))
            results[game["away"]].append(
                (*prior_ratings[game["home"]], 1 - game["score"])
            )
        for team, team_results in results.items():
            rating, deviation = glicko_update(*prior_ratings[team], team_results)
            latest_ratings[team] = rating, deviation, year
            period = {
                "team_name": team,
                "rating_year": year,
                "match_count": len(team_results),
            }
            rows.append({**period, "rating": rating, "deviation": deviation})
    return rows


def test_elo_matches_reference(spark, data_dir):
    assert_same_rows(
        collect_rows(elo_ratings(spark, data_dir)),
        reference_elo(query_rows(data_dir, GAMES_SQL)),
    )


def test_elo_matches_reference_when_large_competitions_are_chunked(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(elo, "MATCHES_PER_TASK", 40)
    assert_same_rows(
        collect_rows(elo_ratings(spark, awkward_dir)),
        reference_elo(query_rows(awkward_dir, GAMES_SQL)),
    )


def test_assign_match_tasks_isolates_large_competitions_and_drops_string_columns(spark):
    leagues = [f"large {n % 5}" if n % 6 else f"small {n % 50}" for n in range(1_200)]
    events_df = frame(
        spark,
        [make_event(seq, league=league) for seq, league in enumerate(leagues)],
        MATCH_EVENTS_SCHEMA,
    )
    matches_df, num_tasks, _ = elo.assign_match_tasks(elo.get_rated_matches(events_df))
    leagues_by_task = defaultdict(set)
    for row in matches_df.collect():
        leagues_by_task[row.task].add(leagues[row.seq])
    assert (
        max(leagues_by_task) < num_tasks
        and "string" not in dict(matches_df.dtypes).values()
    )
    assert all({f"large {n}"} in leagues_by_task.values() for n in range(5))


def test_reference_glicko_update_reproduces_published_example():
    actual = glicko_update(1500, 200, [(1400, 30, 1), (1550, 100, 0), (1700, 300, 0)])
    assert actual == pytest.approx((1464, 151.4), abs=0.2)


def test_glicko_matches_reference(spark, data_dir):
    assert_same_rows(
        collect_rows(glicko_ratings(spark, data_dir)),
        reference_glicko(query_rows(data_dir, GAMES_SQL)),
    )
