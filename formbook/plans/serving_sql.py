"""Reference SQL for the scoring and model inspection queries."""

from formbook.plans.lookups_sql import FIXTURE_FEATURES, ONLINE_LOOKUP
from formbook.plans.shared_sql import expand_template, key
from formbook.schemas import COUNTERS, FORM_COUNTERS, MATCH_FEATURES, NO_ODDS_FEATURES

_NODES_TEMPLATE = "(SELECT * EXCLUDE (nodes), unnest(nodes, recursive := true) FROM {})"
_NODES = _NODES_TEMPLATE.format("model_trees")


def _margins_sql(
    model: str,
    inputs_sql: str,
    features: tuple[str, ...],
    trees_table: str = "model_trees",
) -> str:
    """Build SQL that traverses every tree to compute each request's margins. Assumes no missing input values."""
    return f"""(
        WITH RECURSIVE nodes AS (FROM {_NODES_TEMPLATE.format(trees_table)} WHERE model_name = '{model}'), inputs AS {inputs_sql},
        walk AS (
            SELECT request_id, tree_id, node_no FROM inputs, nodes WHERE node_no = 0
            UNION ALL
            SELECT request_id, tree_id,
                if(CASE feature {expand_template("WHEN '@' THEN @", features, " ")} END < threshold, yes_node, no_node)
            FROM walk JOIN nodes USING (tree_id, node_no) JOIN inputs USING (request_id)
            WHERE feature IS NOT NULL)
        SELECT request_id, class_label, sum(leaf_value) AS margin
        FROM walk JOIN nodes USING (tree_id, node_no) GROUP BY 1, 2)"""


def _predictions_sql(margins_sql: str) -> str:
    return f"""(
        SELECT request_id, max(p) FILTER (class_label = 'H') AS p_home,
            max(p) FILTER (class_label = 'D') AS p_draw, max(p) FILTER (class_label = 'A') AS p_away,
            first(class_label ORDER BY p DESC, class_label DESC) AS prediction
        FROM (SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY request_id) AS p FROM {margins_sql})
        GROUP BY 1)"""


SCORE_TEAMS = f"""
    WITH requests AS ({ONLINE_LOOKUP})
    SELECT request_id, team_name, if(found, 1 / (1 + exp(-margin)), 0) AS score, NOT found AS cold_start
    FROM requests LEFT JOIN {_margins_sql("team", "(FROM requests WHERE found)", COUNTERS)} USING (request_id)"""

SCORE_FIXTURES = f"""
    WITH valid AS ({FIXTURE_FEATURES}),
    answers AS {_predictions_sql(_margins_sql("match", "(FROM valid WHERE missing_sides IS NULL)", MATCH_FEATURES))}
    SELECT request_id,
        CASE WHEN valid.request_id IS NULL THEN 'invalid' WHEN missing_sides IS NULL THEN 'ok'
            ELSE 'not_found' END AS status,
        missing_sides, p_home, p_draw, p_away, prediction
    FROM fixture_requests LEFT JOIN valid USING (request_id) LEFT JOIN answers USING (request_id)"""

SCORE_FIXTURES_WITHOUT_ODDS = f"""
    WITH whole AS (FROM online_form_stats WHERE {expand_template("@ IS NOT NULL", COUNTERS + FORM_COUNTERS, " AND ")}),
    named AS (
        SELECT request_id, {expand_template("h.@ AS home_@, a.@ AS away_@", COUNTERS + FORM_COUNTERS)},
            nullif(concat_ws(',', if(h.team_name IS NULL, 'home', NULL), if(a.team_name IS NULL, 'away', NULL)), '')
                AS missing_sides
        FROM fixture_requests LEFT JOIN whole h ON h.team_name = {key("home_team")}
        LEFT JOIN whole a ON a.team_name = {key("away_team")}
        WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
    found AS (FROM named WHERE missing_sides IS NULL),
    answers AS {_predictions_sql(_margins_sql("no_odds", "(FROM found)", NO_ODDS_FEATURES, "no_odds_trees"))}
    SELECT request_id,
        CASE WHEN named.request_id IS NULL THEN 'invalid' WHEN missing_sides IS NULL THEN 'ok'
            ELSE 'not_found' END AS status,
        missing_sides, p_home, p_draw, p_away, prediction
    FROM fixture_requests LEFT JOIN named USING (request_id) LEFT JOIN answers USING (request_id)"""

TREE_TABLE = f"""
    WITH RECURSIVE nodes AS {_NODES},
    family AS (
        SELECT tree_id, 0 AS node_no, NULL::INT AS parent_node, 0 AS node_depth FROM model_trees
        UNION ALL
        SELECT tree_id, unnest([yes_node, no_node]), node_no, node_depth + 1
        FROM family JOIN nodes USING (tree_id, node_no) WHERE feature IS NOT NULL)
    SELECT tree_id, node_no, model_name, boost_round, class_label, parent_node, node_depth,
        feature IS NULL AS is_leaf, feature, threshold, yes_node, no_node, missing_node,
        leaf_value, gain, cover
    FROM family JOIN nodes USING (tree_id, node_no)"""

FEATURE_IMPORTANCE = f"""
    SELECT *, mean_gain / sum(mean_gain) OVER (PARTITION BY model_name) AS gain_share,
        row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC, feature)::INT AS place
    FROM (
        SELECT model_name, feature, count(*) AS split_count, avg(gain) AS mean_gain, avg(cover) AS mean_cover
        FROM {_NODES} WHERE feature IS NOT NULL GROUP BY 1, 2)"""
