"""Reference SQL that computes the expected results of the evaluation queries."""

from formbook.plans.shared_sql import (
    IS_DECIDED,
    FEEDBACK,
    IMPLIED_PROBABILITY_EXPRS,
    SPLIT_MATCHES,
    expand_template,
)
from formbook.schemas import PINNACLE_ODDS, PROBABILITY_COLUMNS

_RESULT_LABELS = "(SELECT unnest(['H', 'D', 'A']) AS label)"
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")

RESULT_DISTRIBUTION = f"""
    SELECT *, round_even(1000 * match_count / sum(match_count) OVER (PARTITION BY data_split), 0) / 1000
        AS share
    FROM (
        SELECT coalesce(data_split, 'all') AS data_split, result, count(*) AS match_count
        FROM {SPLIT_MATCHES} GROUP BY GROUPING SETS ((data_split, result), (result)))"""

ODDS_LOG_LOSS = f"""
    WITH priced AS (
        SELECT data_split, CASE result WHEN 'H' THEN ps_prob_h WHEN 'D' THEN ps_prob_d ELSE ps_prob_a END AS p
        FROM (SELECT *, {IMPLIED_PROBABILITY_EXPRS} FROM {SPLIT_MATCHES}))
    SELECT part AS data_split, count(data_split) AS match_count, count(p) AS rows_used,
        avg(-ln(greatest(p, 1e-15))) FILTER (p IS NOT NULL) AS log_loss
    FROM (SELECT unnest(['all', 'train', 'test']) AS part) LEFT JOIN priced ON part IN ('all', data_split)
    GROUP BY part"""

MAJORITY_BASELINE = f"""
    WITH matches AS {SPLIT_MATCHES},
    majority AS (
        SELECT result FROM matches WHERE data_split = 'train' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    SELECT (FROM majority) AS majority_result, count(*) FILTER (data_split = 'train') AS train_rows,
        count(*) FILTER (data_split = 'test') AS test_rows,
        avg((result = (FROM majority))::INT) FILTER (data_split = 'test') AS accuracy
    FROM matches"""

CONFUSION_MATRIX = f"""
    SELECT model_version, a.label AS actual, p.label AS predicted,
        count(*) FILTER (f.actual = a.label AND f.predicted = p.label) AS prediction_count
    FROM {FEEDBACK} f, {_RESULT_LABELS} a, {_RESULT_LABELS} p GROUP BY 1, 2, 3"""

CLASS_REPORT = f"""
    WITH classes AS (
        SELECT model_version, label AS class_label,
            coalesce(avg((actual = label)::INT) FILTER (predicted = label), 0) AS precision_score,
            coalesce(avg((predicted = label)::INT) FILTER (actual = label), 0) AS recall_score,
            coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
                AS f1_score,
            count(*) FILTER (actual = label) AS support, avg((actual = predicted)::INT) AS accuracy
        FROM {FEEDBACK}, {_RESULT_LABELS} GROUP BY 1, 2)
    SELECT * FROM classes
    UNION ALL
    SELECT model_version, 'macro', {expand_template("avg(@)", _SCORE_COLUMNS)}, sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY 1
    UNION ALL
    SELECT model_version, 'weighted', {expand_template("sum(@ * support) / sum(support)", _SCORE_COLUMNS)},
        sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY 1"""

PREDICTION_FEEDBACK = f"""
    WITH dated AS (SELECT *, date_trunc('month', predicted_at)::DATE AS month_start FROM {FEEDBACK}),
    months AS (
        SELECT model_version, month_start, count(*) AS prediction_count,
            avg((actual = predicted)::INT) AS accuracy, avg(loss) AS log_loss
        FROM dated GROUP BY 1, 2)
    SELECT *, coalesce(log_loss > earlier_log_loss + 0.05, false) AS drifted FROM (
        SELECT *, (
            SELECT avg(loss) FROM dated d
            WHERE d.model_version = m.model_version AND d.month_start < m.month_start) AS earlier_log_loss
        FROM months m)"""

COMPARE_MODEL_VERSIONS = f"""
    WITH latest AS (
        FROM {FEEDBACK} QUALIFY row_number() OVER (
            PARTITION BY model_version, event_id ORDER BY predicted_at DESC, prediction_id DESC) = 1)
    SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_events,
        avg(a.loss) AS log_loss_a, avg(b.loss) AS log_loss_b,
        count(*) FILTER (a.loss < b.loss) AS a_better, count(*) FILTER (b.loss < a.loss) AS b_better
    FROM latest a JOIN latest b ON a.event_id = b.event_id AND a.model_version < b.model_version
    GROUP BY 1, 2"""

SERVED_VERSUS_ODDS = f"""
    WITH priced AS (
        SELECT event_id, {IMPLIED_PROBABILITY_EXPRS},
            -ln(CASE result WHEN 'H' THEN ps_prob_h WHEN 'D' THEN ps_prob_d ELSE ps_prob_a END) AS odds_loss
        FROM match_events WHERE {IS_DECIDED} QUALIFY seq = min(seq) OVER (PARTITION BY event_id))
    SELECT model_version, count(*) AS prediction_count, avg(loss) AS log_loss,
        count(odds_loss) AS priced_count, avg(loss) FILTER (odds_loss IS NOT NULL) AS priced_log_loss,
        avg(odds_loss) AS odds_log_loss
    FROM {FEEDBACK} JOIN priced USING (event_id) GROUP BY 1"""

BETTING_BACKTEST = f"""
    WITH matches AS (FROM match_events WHERE {IS_DECIDED} QUALIFY seq = min(seq) OVER (PARTITION BY event_id)),
    latest AS (
        FROM prediction_log JOIN matches USING (event_id)
        WHERE {expand_template("@ BETWEEN 0 AND 1", PROBABILITY_COLUMNS, " AND ")} AND predicted_at < match_date::TIMESTAMPTZ
            AND {expand_template("isfinite(@) AND @ > 1", PINNACLE_ODDS, " AND ")}
        QUALIFY row_number() OVER (
            PARTITION BY model_version, event_id ORDER BY predicted_at DESC, prediction_id DESC) = 1),
    bets AS (
        FROM (
            SELECT *, unnest(['H', 'D', 'A']) AS pick, unnest([{expand_template("@", PROBABILITY_COLUMNS)}]) AS chance,
                unnest([{expand_template("@", PINNACLE_ODDS)}]) AS odd
            FROM latest)
        WHERE chance * odd > 1
        QUALIFY row_number() OVER (PARTITION BY model_version, event_id ORDER BY chance * odd DESC, pick DESC) = 1),
    days AS (
        SELECT model_version, match_date, count(*) AS bet_count, count(*) FILTER (pick = result) AS won_count,
            sum(if(pick = result, odd - 1, -1)) AS gain,
            sum(sum(if(pick = result, odd - 1, -1))) OVER (PARTITION BY model_version ORDER BY match_date) AS total
        FROM bets GROUP BY 1, 2)
    SELECT * EXCLUDE (gain, total), round(gain, 4) AS profit, round(total, 4) AS running_profit,
        round(greatest(max(total) OVER (PARTITION BY model_version ORDER BY match_date), 0) - total, 4) AS drawdown
    FROM days"""
