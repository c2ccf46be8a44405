"""Brute-force reference implementations for verifying the library on small inputs."""

import csv
import math
import re
from datetime import datetime
from itertools import combinations

from formbook.schemas import ALL_ODDS
from formbook.sources.match_files import HEADERS
from tests.compare import query_rows


def to_team_key(name):
    return name and name.lower().replace(" ", "_")


def parse_csv_records(text):
    """Return the header fields and, for each record, either the parsed event or its rejection reason."""
    header_line, *lines = re.split(r"\r\n|\n", text.removeprefix("\ufeff"))
    header = next(csv.reader([header_line]))
    return header, [
        _typed(dict(zip(header, next(csv.reader([line]))))) for line in lines if line
    ]


def expected_events(data_dir):
    return [
        {"file_id": file["file_id"], "record_no": record_no, **record}
        for file in query_rows(data_dir, "FROM match_files")
        for record_no, record in enumerate(
            parse_csv_records(file["csv_text"])[1], start=1
        )
        if isinstance(record, dict)
    ]


def _typed(raw_record):
    if not set(HEADERS.values()) <= set(raw_record):
        return "incomplete"
    row = {name: raw_record[header] for name, header in HEADERS.items()}
    try:
        match_date = datetime.strptime(row["match_date"], "%d/%m/%Y").date()
    except ValueError:
        return "bad_date"
    if f"{match_date:%d/%m/%Y}" != row["match_date"]:
        return "bad_date"
    numeric_fields = {
        name: _parse_value(int, row[name]) for name in ("home_goals", "away_goals")
    }
    numeric_fields |= {name: _parse_value(float, row[name]) for name in ALL_ODDS}
    season = _parse_value(int, row["season"]) or 0
    return {
        **row,
        **numeric_fields,
        "match_date": match_date,
        "season": season,
        "result": row["result"].strip() or None,
    }


def _parse_value(target_type, text):
    try:
        value = target_type(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def evaluate_tree(nodes, features, node_no=0):
    """Evaluate a tree. Splits on features not in ``features`` use the cover-weighted mean of their children."""
    node = nodes[node_no]
    if node["feature"] is None:
        return node["leaf_value"]
    if node["feature"] not in features:
        children = (node["yes_node"], node["no_node"])
        weighted_sum = sum(
            nodes[child]["cover"] * evaluate_tree(nodes, features, child)
            for child in children
        )
        return weighted_sum / node["cover"]
    value = features[node["feature"]]
    if value is None or math.isnan(value):
        return evaluate_tree(nodes, features, node["missing_node"])
    return evaluate_tree(
        nodes, features, node["yes_node" if value < node["threshold"] else "no_node"]
    )


def build_forest(trees, label, last_round=math.inf):
    selected_trees = (
        tree
        for tree in trees
        if tree["class_label"] == label and tree["boost_round"] <= last_round
    )
    return [
        {node["node_no"]: node for node in tree["nodes"]} for tree in selected_trees
    ]


def margin(trees, features):
    return sum(evaluate_tree(nodes, features) for nodes in trees)


def compute_shapley_values(trees, row):
    """Compute exact Shapley values as a weighted sum over all coalitions of each tree's features."""
    values = dict.fromkeys(row, 0.0)
    for nodes in trees:
        features = sorted({node["feature"] for node in nodes.values()} - {None})
        coalitions = [
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        ]
        coalition_values = {
            subset: evaluate_tree(nodes, {name: row[name] for name in subset})
            for subset in coalitions
        }
        for name in features:
            for subset in (subset for subset in coalitions if name not in subset):
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                values[name] += weight * (
                    coalition_values[subset | {name}] - coalition_values[subset]
                )
    return values
