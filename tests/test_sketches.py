"""Check that the approximate reports stay within their documented error bounds."""

import math
from collections import defaultdict

from formbook.plans.reports import approx_feed_coverage, approx_odds_quantiles
from formbook.reports.feed import ODDS_QUANTILE_LEVELS
from formbook.schemas import ALL_ODDS
from tests.brute_force import to_team_key
from tests.compare import query_rows


def events_by_year(data_dir):
    yearly_events = defaultdict(list)
    for event in query_rows(data_dir, "FROM match_events"):
        yearly_events["all"].append(event)
        yearly_events[str(event["match_date"].year)].append(event)
    return yearly_events


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    yearly_events = events_by_year(data_dir)
    report = approx_odds_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in report) == sorted(
        (column, year) for column in ALL_ODDS for year in yearly_events
    )
    for row in report:
        odds = (event[row.column_name] or 0 for event in yearly_events[row.year_label])
        values = sorted(value for value in odds if 0 < value < math.inf)
        assert row.value_count == len(values)
        for name, level in ODDS_QUANTILE_LEVELS.items():
            min_rank = max(1, math.floor((level - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((level + 0.005) * len(values)) + 1)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    yearly_events = events_by_year(data_dir)
    report = approx_feed_coverage(spark, data_dir).collect()
    assert sorted(row.year_label for row in report) == sorted(yearly_events)
    for row in report:
        events = yearly_events[row.year_label]
        team_pairs = {
            frozenset([to_team_key(e["home_team"]), to_team_key(e["away_team"])])
            for e in events
        }
        exact_counts = (
            len({e["event_id"] for e in events}),
            len(frozenset().union(*team_pairs)),
            len(team_pairs),
        )
        assert row.row_count == len(events)
        for approx_count, exact_count in zip(row[2:], exact_counts, strict=True):
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
