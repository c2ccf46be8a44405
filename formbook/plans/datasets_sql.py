"""Reference SQL that computes the expected results of the dataset queries."""

from formbook.plans.features_sql import ROLLING_FORM
from formbook.plans.shared_sql import (
    COMPACTED_HISTORY,
    IS_DECIDED,
    IMPLIED_PROBABILITY_EXPRS,
    LATEST_FIRST,
    MATCH_ORDER,
    MATCH_SIDES,
    SPLIT_MATCHES,
    expand_template,
    key,
)
from formbook.schemas import MATCH_FEATURES, PINNACLE_ODDS

_MEASURES = ("pts", "gf", "ga")

TEAM_LABELS = f"""
    SELECT *, wins / matches_played AS win_rate, if(5 * wins >= 2 * matches_played, 1, 0) AS label FROM (
        SELECT team_name, {expand_template(f"first(@ ORDER BY {LATEST_FIRST}) FILTER (@ IS NOT NULL) AS @")}
        FROM team_stats GROUP BY 1)
    WHERE matches_played > 0"""

MATCH_TRAINING_SET = f"""
    WITH history AS {COMPACTED_HISTORY},
    labelled AS (SELECT *, match_date::TIMESTAMPTZ AS midnight FROM match_events WHERE result IS NOT NULL)
    SELECT seq, midnight AS event_timestamp, {expand_template("h.@ AS home_@")}, {expand_template("a.@ AS away_@")},
        {expand_template("if(isnan(@), NULL, @) AS @", PINNACLE_ODDS)},
        CASE result WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS label
    FROM labelled
    ASOF LEFT JOIN history h ON h.team_name = {key("home_team")} AND midnight - INTERVAL 1 MILLISECOND
        >= h.event_timestamp
    ASOF LEFT JOIN history a ON a.team_name = {key("away_team")} AND midnight - INTERVAL 1 MILLISECOND
        >= a.event_timestamp"""

FORM_FEATURE_TABLE = f"""
    WITH form AS ({ROLLING_FORM})
    SELECT * FROM (
        SELECT seq, {IMPLIED_PROBABILITY_EXPRS}, {expand_template("h.roll_@ AS home_roll_@", _MEASURES)},
            {expand_template("a.roll_@ AS away_roll_@", _MEASURES)},
            {expand_template("h.roll_@ - a.roll_@ AS form_@_diff", _MEASURES)}, result
        FROM match_events JOIN form h USING (seq) JOIN form a USING (seq) WHERE h.is_home AND NOT a.is_home)
    WHERE COLUMNS(*) IS NOT NULL"""

UNDECIDED_MATCH_FEATURES = f"""
    WITH form AS (
        SELECT own.seq, own.is_home, recent.* FROM (FROM {MATCH_SIDES} WHERE ({IS_DECIDED}) IS NOT TRUE) own, LATERAL (
            SELECT avg(points) AS roll_pts, avg(scored) AS roll_gf, avg(conceded) AS roll_ga FROM (
                FROM (FROM {MATCH_SIDES} WHERE {IS_DECIDED}) past
                WHERE past.team_name = own.team_name AND (past.match_date, past.seq) < (own.match_date, own.seq)
                ORDER BY past.match_date DESC, past.seq DESC, past.is_home LIMIT 5)) recent)
    SELECT seq, match_date, {IMPLIED_PROBABILITY_EXPRS}, {expand_template("h.roll_@ AS home_roll_@", _MEASURES)},
        {expand_template("a.roll_@ AS away_roll_@", _MEASURES)}, {expand_template("h.roll_@ - a.roll_@ AS form_@_diff", _MEASURES)}
    FROM match_events JOIN form h USING (seq) JOIN form a USING (seq) WHERE h.is_home AND NOT a.is_home"""

FUTURE_PERFORMANCE_LABELS = f"""
    SELECT * EXCLUDE (label_date), (future_wins >= 2)::INT AS label, label_date FROM (
        SELECT seq, is_home, team_name, (count(*) OVER played)::INT AS matches_played,
            (sum(wins) OVER played)::INT AS wins,
            sum(wins) OVER (played ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)::INT AS future_wins,
            lead(match_date, 5) OVER played AS label_date
        FROM {MATCH_SIDES} WHERE {IS_DECIDED} WINDOW played AS (PARTITION BY team_name ORDER BY {MATCH_ORDER}))
    WHERE label_date IS NOT NULL"""

TIME_SPLIT = """
    SELECT *, if(row_no < 4 * count(*) OVER () // 5, 'train', 'test') AS data_split FROM (
        SELECT seq, match_date, row_number() OVER (ORDER BY match_date, seq) - 1 AS row_no
        FROM match_events WHERE result IS NOT NULL)"""

FITTED_LABEL_INDEX = f"""
    SELECT seq, (dense_rank() OVER (ORDER BY result) - 1)::INT AS fitted_index, result AS decoded,
        (instr('HDA', result) - 1)::INT AS fixed_index
    FROM match_events WHERE {IS_DECIDED}"""

TRAINING_COUNTS = f"""
    WITH team_labels AS ({TEAM_LABELS})
    SELECT *, 4 * usable // 5 AS train_rows, usable - train_rows AS test_rows FROM (
        SELECT (SELECT count(*) FROM team_labels) AS teams,
            (SELECT count(*) FROM team_labels WHERE label = 1) AS high_performers,
            count(*) AS all_matches, count(result) AS labelled, count(*) FILTER ({IS_DECIDED}) AS valid_results,
            (SELECT count(*) FROM ({FORM_FEATURE_TABLE})) AS usable
        FROM match_events)"""

DESCRIBE_FEATURES = f"""
    SELECT feature, count(x) AS value_count, round_even(avg(x), 3) AS mean_value,
        round_even(stddev_samp(x), 3) AS std_value, round_even(min(x), 3) AS min_value,
        {expand_template("round_even(quantile_cont(x, 0.@), 3) AS q@", ("25", "50", "75"))},
        round_even(max(x), 3) AS max_value
    FROM (SELECT {IMPLIED_PROBABILITY_EXPRS} FROM match_events WHERE {IS_DECIDED})
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
    GROUP BY feature"""

FEATURE_DRIFT = f"""
    WITH cells AS (
        SELECT feature, if(isfinite(x), x, NULL) AS x, data_split = 'train' AS train, NOT train AS test FROM (
            SELECT data_split, {expand_template("t.@::DOUBLE AS @", MATCH_FEATURES)}
            FROM ({MATCH_TRAINING_SET}) t JOIN {SPLIT_MATCHES} USING (seq))
        UNPIVOT INCLUDE NULLS (x FOR feature IN ({expand_template("@", MATCH_FEATURES)}))),
    curves AS (
        SELECT *, {expand_template(
            "count(x) FILTER (@) OVER (PARTITION BY feature ORDER BY x)"
            " / nullif(count(x) FILTER (@) OVER (PARTITION BY feature), 0) AS @_share", ("train", "test"))}
        FROM cells)
    SELECT feature, count(x) FILTER (train) AS train_count, count(x) FILTER (test) AS test_count,
        avg(x) FILTER (train) AS train_mean, avg(x) FILTER (test) AS test_mean,
        max(abs(train_share - test_share)) AS ks_distance
    FROM curves GROUP BY feature"""
