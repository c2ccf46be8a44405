"""DuckDB SQL fragments shared by the reference queries. The session time zone must be UTC."""

from formbook.schemas import ALL_ODDS, COUNTERS

COUNTER_LIST = ", ".join(COUNTERS)
LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("event_timestamp", *COUNTERS)
)
MATCH_ORDER = "match_date, seq, NOT is_home"
IS_DECIDED = "result IN ('H', 'D', 'A')"


def expand_template(
    template: str, names: tuple[str, ...] = COUNTERS, glue: str = ", "
) -> str:
    """Substitute each name for every ``@`` in the template and join the results with ``glue``."""
    return glue.join(template.replace("@", name) for name in names)


def key(column: str) -> str:
    return f"replace(lower({column}), ' ', '_')"


def number(column: str) -> str:
    value = rf"TRY_CAST(regexp_replace({column}, '\s', '', 'g') AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({column}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def match_sides_sql(events_sql: str) -> str:
    """Build SQL that expands each match into home and away rows holding each team's counter increments."""

    def side_sql(side: str, opponent: str, win_result: str, loss_result: str) -> str:
        return f"""
            SELECT *, {side == "home"} AS is_home, {key(f"{side}_team")} AS team_name,
                {side}_goals AS scored, {opponent}_goals AS conceded,
                CASE result WHEN '{win_result}' THEN 3 WHEN 'D' THEN 1 WHEN '{loss_result}' THEN 0 END AS points
            FROM {events_sql}"""

    return f"""(
        SELECT *, match_date::TIMESTAMPTZ AS event_timestamp, 1 AS matches_played,
            if(points = 3, 1, 0) AS wins, if(points = 1, 1, 0) AS draws, if(points = 0, 1, 0) AS losses,
            coalesce(scored, 0) AS goals_for, coalesce(conceded, 0) AS goals_against
        FROM ({side_sql("home", "away", "H", "A")} UNION ALL {side_sql("away", "home", "A", "H")}))"""


def _implied_probabilities_sql(prefix: str, odds_source: str) -> str:
    odds_cols = tuple(odds_col for odds_col in ALL_ODDS if odds_source in odds_col)
    has_valid_odds = expand_template("isfinite(@) AND @ > 0", odds_cols, " AND ")
    total_prob = expand_template("1 / @", odds_cols, " + ")
    return ", ".join(
        f"CASE WHEN {has_valid_odds} THEN 1 / {odds_col} / ({total_prob}) END AS {prefix}_prob_{result}"
        for odds_col, result in zip(odds_cols, "hda", strict=True)
    )


IMPLIED_PROBABILITY_EXPRS = ", ".join(
    _implied_probabilities_sql(*pair)
    for pair in (("ps", "pinnacle"), ("avg", "avg"), ("max", "max"))
)
MATCH_SIDES = match_sides_sql("match_events")
DEDUPLICATED_EVENTS = (
    "(FROM match_events QUALIFY seq = min(seq) OVER (PARTITION BY event_id))"
)
LATEST_STATS = f"(FROM team_stats QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY {LATEST_FIRST}) = 1)"
COMPLETE_ONLINE_STATS = (
    f"(FROM online_stats WHERE {expand_template('@ IS NOT NULL', glue=' AND ')})"
)

COMPACTED_HISTORY = f"""(
    SELECT *, count(*) OVER (PARTITION BY team_name, event_timestamp) AS source_rows FROM team_stats
    QUALIFY row_number() OVER (PARTITION BY team_name, event_timestamp ORDER BY {LATEST_FIRST}) = 1)"""

SPLIT_MATCHES = f"""(
    SELECT *, if(5 * row_number() OVER (ORDER BY match_date, seq) <= 4 * count(*) OVER (), 'train', 'test')
        AS data_split
    FROM match_events WHERE {IS_DECIDED})"""

FEEDBACK = f"""(
    SELECT p.*, o.result AS actual,
        CASE WHEN p_home >= p_draw AND p_home >= p_away THEN 'H' WHEN p_draw >= p_away THEN 'D' ELSE 'A' END
            AS predicted,
        -ln(greatest(CASE o.result WHEN 'H' THEN p_home WHEN 'D' THEN p_draw ELSE p_away END, 1e-15)) AS loss
    FROM (SELECT DISTINCT * FROM prediction_log) p
    JOIN (SELECT event_id, arg_min(result, seq) AS result FROM match_events WHERE {IS_DECIDED} GROUP BY 1) o
        USING (event_id)
    WHERE {expand_template("@ BETWEEN 0 AND 1", ("p_home", "p_draw", "p_away"), " AND ")})"""
