"""Property-based tests for invariants that must hold for any input."""

import math
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.features.sides import explode_team_sides
from formbook.features.totals import get_latest_team_rows, add_running_totals
from formbook.models import trees
from formbook.schemas import MATCH_EVENTS_SCHEMA, TREE_NODE_SCHEMA
from tests import brute_force
from tests.builders import TEAM_NAMES, make_event, frame, make_random_tree

FEATURES = ("a", "b", "c", "d", "e", "f")
VALUES = st.sampled_from([0, 1, 2.5, 4, math.inf, math.nan])
GOALS = st.none() | st.integers(0, 9)
MATCHES = st.tuples(
    st.dates(date(2020, 1, 1), date(2020, 1, 4)),
    st.sampled_from(TEAM_NAMES),
    st.sampled_from(TEAM_NAMES),
    st.sampled_from([*"HDAh", None]),
    st.tuples(GOALS, GOALS),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(MATCHES, max_size=80))
def test_totals_reconcile_across_teams(spark, matches):
    events_df = frame(
        spark,
        [make_event(seq, *match) for seq, match in enumerate(matches)],
        MATCH_EVENTS_SCHEMA,
    )
    team_totals = get_latest_team_rows(
        add_running_totals(explode_team_sides(events_df))
    ).collect()
    assert sum(team.matches_played for team in team_totals) == 2 * len(matches)
    assert sum(team.wins - team.losses for team in team_totals) == 0
    assert sum(team.goals_for - team.goals_against for team in team_totals) == 0


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.integers(), st.integers(0, 6), st.tuples(*[VALUES] * len(FEATURES)))
def test_attributions_match_brute_force_shapley_values(seed, depth, values):
    null_fields = dict.fromkeys(TREE_NODE_SCHEMA.names)
    nodes = [
        null_fields | node
        for node in make_random_tree(random.Random(seed), FEATURES, depth)
    ]
    forest = [trees.Node.from_rows(nodes, FEATURES)]
    inputs = np.array(values, dtype=float)[:, None]
    attributions = trees.compute_attributions(
        forest, trees.build_shapley_tables(forest), inputs
    )[:, 0]
    expected = brute_force.compute_shapley_values(
        [{node["node_no"]: node for node in nodes}], dict(zip(FEATURES, values))
    )
    assert attributions == pytest.approx(list(expected.values()), abs=1e-12)
    assert trees.base_margin(forest) + attributions.sum() == pytest.approx(
        trees.margin(forest, inputs)[0]
    )


def test_probabilities_sum_to_one_for_extreme_margins():
    margins = np.array([[1e4, -1e4], [-1e4, -2e4], [0.0, -3e4]])
    for is_joint in (True, False):
        assert trees.compute_probabilities(margins, is_joint).sum(
            axis=0
        ) == pytest.approx([1, 1])
