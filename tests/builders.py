"""Builders for small test tables. All clubs, IDs and invalid values are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formbook import schemas
from formbook.sources.match_files import HEADERS
from formbook.sources.payloads import FIELDS

TEAM_NAMES = [
    *["Quillhaven Touring XI"] * 8,
    *["Alder Town", "ALDER TOWN", "alder_town", "Alder Town "],
    *["", 'Birch, "Old" Boys', "ФК Кедр", "São Elm", "Fir\\\tCity", "Yew" * 100],
]


def utc_midnight(day):
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def make_event(
    seq,
    day=date(2023, 5, 14),
    home="Alder Town",
    away="Birch City",
    result="H",
    goals=(3, 1),
    **overrides,
):
    return {
        "seq": seq,
        "event_id": f"event-{seq}",
        "match_date": day,
        "match_time": "16:00",
        "season": day.year,
        "country": "Testland",
        "league": "League One",
        "home_team": home,
        "away_team": away,
        "home_goals": goals[0],
        "away_goals": goals[1],
        "result": result,
        **dict(zip(schemas.ALL_ODDS, [1.5, 4.0, 6.0] * 3, strict=True)),
        **overrides,
    }


def make_payload(event, **overrides):
    fields = {
        field: event[name]
        for name, field in FIELDS.items()
        if event[name] == event[name]
    }
    return json.dumps({**fields, **overrides}, default=str)


def make_message(seq, payload):
    return {
        "seq": seq,
        "msg_key": None,
        "payload": payload,
        "sent_at": utc_midnight(date(2025, 1, 1)),
    }


def stats(team, day, *counters):
    padded = [*counters, *[0] * (len(schemas.COUNTERS) - len(counters))]
    counters_by_name = dict(zip(schemas.COUNTERS, padded, strict=True))
    return {"team_name": team, **counters_by_name, "event_timestamp": utc_midnight(day)}


def frame(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write(output_dir, rows, schema=None):
    """Append the rows to a directory as a new Parquet file and return the directory path."""
    output_dir = Path(output_dir)
    output_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema and to_arrow_schema(schema))
    pq.write_table(
        table, output_dir / f"part-{len(list(output_dir.iterdir()))}.parquet"
    )
    return str(output_dir)


def make_random_tree(rng, features, max_depth):
    """Return the nodes of a random tree, shuffled. A path may split on the same feature more than once."""
    nodes = []

    def build_subtree(remaining_depth):
        node = {"node_no": len(nodes)}
        nodes.append(node)
        if remaining_depth == 0 or rng.random() < 0.15:
            node.update(leaf_value=rng.uniform(-0.5, 0.5), cover=rng.uniform(1, 20))
            return node
        yes_child = build_subtree(remaining_depth - 1)
        no_child = build_subtree(remaining_depth - 1)
        node.update(
            feature=rng.choice(features),
            threshold=float(rng.randint(1, 4)),
            yes_node=yes_child["node_no"],
            no_node=no_child["node_no"],
            missing_node=rng.choice([yes_child, no_child])["node_no"],
            gain=rng.uniform(1, 9),
            cover=yes_child["cover"] + no_child["cover"],
        )
        return node

    build_subtree(max_depth)
    rng.shuffle(nodes)
    return nodes


def write_edge_case_tables(output_dir):
    """Write tables with few teams and dates, so ties, duplicates, nulls and boundary values often coincide."""
    rng = random.Random(7)
    choice = rng.choice
    days = [
        date(year, 12, 1) + timedelta(n)
        for year in (2011, 2019, 2022)
        for n in (0, 1, 14, 15, 30, 31)
    ]
    days += [date(2025, 6, 30), date(2025, 7, 1)]
    team_keys = [name.lower().replace(" ", "_") for name in TEAM_NAMES]

    def maybe_edge_case(edge_cases, default):
        return choice(edge_cases) if rng.random() < 0.06 else default

    def random_event(seq):
        odds = {
            name: maybe_edge_case(
                [None, math.nan, 0.0, -110.0], round(rng.uniform(1.1, 6), 2)
            )
            for name in schemas.ALL_ODDS
        }
        return make_event(
            seq,
            choice(days),
            choice(TEAM_NAMES),
            choice(TEAM_NAMES),
            choice([*"HHHHDDDAAA", "h", "ABD", None]),
            [choice([None, 0, 1, 2, 5]) for _ in range(2)],
            event_id=choice(
                ["event-hot", *(f"event-{rng.randrange(300)}" for _ in range(3))]
            ),
            season=choice([0, 2019]),
            league=choice(["League One", "League Two"]),
            **odds,
        )

    def random_stats(team):
        row = stats(
            team,
            choice(days),
            *(maybe_edge_case([None], rng.randrange(6)) for _ in schemas.COUNTERS),
        )
        return maybe_edge_case([{**row, **dict.fromkeys(schemas.COUNTERS)}], row)

    def random_timestamp():
        return utc_midnight(choice(days)) + timedelta(
            microseconds=choice([0, 0, 1, -1, -1000])
        )

    def random_requested_team():
        return choice([*TEAM_NAMES, "Quills", "gone", "chain", "Nobody", None])

    def random_fixture_request(request_id):
        edge_cases = [
            None,
            "",
            "NaN",
            "Infinity",
            "2,10",
            "5/2",
            "1e999",
            "1.5d",
            "0x10",
            " 3.\t",
            "-.5E1",
            "0",
        ]
        odds = {
            name: maybe_edge_case(edge_cases, f"{rng.uniform(1, 5):.2f}")
            for name in schemas.PINNACLE_ODDS
        }
        teams = {
            "home_team": random_requested_team(),
            "away_team": random_requested_team(),
        }
        return {
            "request_id": request_id,
            "requested_at": random_timestamp(),
            **teams,
            **odds,
        }

    def random_probability():
        return maybe_edge_case(
            [None, math.nan, 1.5, -0.1], choice([0.0, 0.2, 0.4, 1.0])
        )

    def random_prediction(prediction_id):
        return {
            "prediction_id": prediction_id,
            "event_id": maybe_edge_case(
                [None, "unheard-of"], choice(events)["event_id"]
            ),
            "model_version": choice(["v1", "v2", "v10"]),
            "predicted_at": random_timestamp(),
            **{name: random_probability() for name in schemas.PROBABILITY_COLUMNS},
        }

    def random_csv_file(file_id):
        columns = rng.sample(list(HEADERS), len(HEADERS))
        lines = [",".join(HEADERS[name] for name in columns)]
        for row in rng.sample(events, 40):
            record = {
                **row,
                "match_date": maybe_edge_case(
                    ["31/02/2023", "1/5/2023"], f"{row['match_date']:%d/%m/%Y}"
                ),
            }
            fields = [
                "" if record[name] is None else str(record[name]) for name in columns
            ]
            line = ",".join(
                '"' + text.replace('"', '""') + '"' if "," in text else text
                for text in fields
            )
            lines.append(
                maybe_edge_case(["", lines[0], line[: rng.randrange(len(line))]], line)
            )
        text = choice(["", "\ufeff"]) + choice(["\n", "\r\n"]).join(lines)
        return {"file_id": file_id, "file_name": "season.csv", "csv_text": text}

    events = [random_event(seq) for seq in rng.sample(range(-500, 10**10), 500)]
    payloads = [
        maybe_edge_case(
            [None, " ", "{", "[]", make_payload(e, season="x")], make_payload(e)
        )
        for e in events
    ]
    history = [random_stats(choice([*team_keys, "offline_only"])) for _ in range(400)]
    predictions = [random_prediction(i) for i in range(400)]
    models = [
        ("team", "high", schemas.COUNTERS),
        *(("match", r, schemas.MATCH_FEATURES[1:]) for r in "HDA"),
    ]
    trees = [
        {
            "model_name": name,
            "boost_round": n,
            "class_label": label,
            "nodes": make_random_tree(rng, features, 4),
        }
        for n in range(1, 7)
        for name, label, features in models
    ]
    aliases = {
        "quills": team_keys[0],
        "chain": "quills",
        "gone": "nowhere",
        "alder_town": "",
        "nobody": "nobody",
    }
    edge_case_files = [
        "",
        "\ufeff",
        "<html>\n</html>\n",
        ",".join(HEADERS.values()),
        "Date,Home\n01/01/2020,Ash\n",
    ]
    tables = {
        "match_events": (events, schemas.MATCH_EVENTS_SCHEMA),
        "match_log": (
            [make_message(e["seq"], p) for e, p in zip(events, payloads)],
            schemas.MESSAGE_LOG_SCHEMA,
        ),
        "match_files": (
            [random_csv_file(i) for i in (-3, 9, 10, 200)]
            + [
                {"file_id": n, "file_name": "odd.csv", "csv_text": text}
                for n, text in enumerate(edge_case_files)
            ],
        ),
        "team_stats": (
            history + history[:20] + history[:1] * 200,
            schemas.TEAM_STATS_SCHEMA,
        ),
        "online_stats": (
            [random_stats(team) for team in sorted({*team_keys[:-1], "online_only"})],
            schemas.TEAM_STATS_SCHEMA,
        ),
        "team_aliases": (
            [
                {"alias_name": alias, "team_name": team}
                for alias, team in aliases.items()
            ],
        ),
        "team_requests": (
            [
                {
                    "request_id": n,
                    "team_name": random_requested_team(),
                    "event_timestamp": maybe_edge_case([None], random_timestamp()),
                }
                for n in range(400)
            ],
        ),
        "fixture_requests": (
            [random_fixture_request(i) for i in range(300)],
            schemas.FIXTURE_REQUESTS_SCHEMA,
        ),
        "prediction_log": (
            predictions + predictions[:30] * 3,
            schemas.PREDICTION_LOG_SCHEMA,
        ),
        "model_trees": (
            [{"tree_id": -n, **tree} for n, tree in enumerate(trees)],
            schemas.MODEL_TREES_SCHEMA,
        ),
        "reason_tags": (
            [
                {
                    "feature": name,
                    "direction": direction,
                    "map_version": n,
                    "tag_text": f"{name} {direction} {n}",
                }
                for name in schemas.MATCH_FEATURES
                for direction in ("up", "down")
                for n in (1, 2)
                if rng.random() < 0.7
            ],
        ),
    }
    for message in sorted(tables["match_log"][0], key=lambda message: message["seq"])[
        -25::2
    ]:
        message["sent_at"] = utc_midnight(date(2025, 7, 1))
    form_stats = [
        {
            **random_stats(team),
            **{
                name: maybe_edge_case([None], rng.randrange(6))
                for name in schemas.FORM_COUNTERS
            },
        }
        for team in sorted({*team_keys[:-1]})
    ]
    no_odds_trees = [
        {
            "tree_id": n,
            "model_name": "no_odds",
            "boost_round": n // 3 + 1,
            "class_label": "HDA"[n % 3],
        }
        | {"nodes": make_random_tree(rng, schemas.NO_ODDS_FEATURES, 4)}
        for n in range(12)
    ]
    tables |= {
        "online_form_stats": (form_stats, schemas.TEAM_FORM_SCHEMA),
        "no_odds_trees": (no_odds_trees, schemas.MODEL_TREES_SCHEMA),
    }
    for name, table in tables.items():
        write(f"{output_dir}/{name}.parquet", *table)
    return str(output_dir)
