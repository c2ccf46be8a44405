"""Tests for the JSON message format. The invalid payloads are synthetic."""

import json
import random
from datetime import date

import pytest

from formbook.schemas import MATCH_EVENTS_SCHEMA, MESSAGE_LOG_SCHEMA, TEAM_STATS_SCHEMA
from formbook.sources import message_log
from formbook.sources.messages import (
    dead_letters,
    decode_messages,
    encode_events,
    get_valid_events,
)
from formbook.sources.pushes import build_push_payload
from tests.builders import (
    TEAM_NAMES,
    make_event,
    frame,
    make_message,
    utc_midnight,
    make_payload,
    stats,
)
from tests.compare import assert_same_rows, collect_rows

MATCH_EVENT = make_event(1)
VALID_PAYLOAD = make_payload(MATCH_EVENT)


def test_invalid_payloads_are_dead_lettered_with_first_matching_reason(spark):
    payloads_by_reason = {
        "empty": [None, "", " \n\t"],
        "malformed": [
            *[
                "{not valid json}",
                VALID_PAYLOAD[:-1],
                f"[{VALID_PAYLOAD}]",
                "null",
                "17",
                '"text"',
                VALID_PAYLOAD.replace('"', "'"),
            ],
            *[
                VALID_PAYLOAD + " x",
                VALID_PAYLOAD + VALID_PAYLOAD,
                f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
                VALID_PAYLOAD + "]",
                VALID_PAYLOAD + ",1]",
            ],
            VALID_PAYLOAD.replace("1.5", "NaN"),
        ],
        "unknown_field": [
            make_payload(MATCH_EVENT, report=None),
            make_payload(MATCH_EVENT, EventId="x", eventId=None),
        ],
        "missing_field": ["{}", make_payload(MATCH_EVENT, homeTeam=None, season="x")],
        "wrong_type": [
            *(
                make_payload(MATCH_EVENT, homeGoals=value)
                for value in ("2", 2.0, 2**31, 10**30, True, [1], {})
            ),
            *(
                make_payload(MATCH_EVENT, oddsAvgDraw=value)
                for value in ("3.1", "NaN", False, [])
            ),
            make_payload(MATCH_EVENT, result=1, matchDate="soon"),
            make_payload(MATCH_EVENT, eventId=7),
            VALID_PAYLOAD.replace("1.5", "1e999"),
        ],
        "bad_date": [
            make_payload(MATCH_EVENT, matchDate=d)
            for d in ("", "14/05/2023", "2023-02-30", "2023-5-4")
        ],
    }
    cases = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    expected = [
        {**make_message(seq, payload), "reason": reason}
        for seq, (payload, reason) in enumerate(cases)
    ]
    decoded_df = decode_messages(frame(spark, expected, MESSAGE_LOG_SCHEMA))
    assert_same_rows(collect_rows(dead_letters(decoded_df)), expected)
    assert get_valid_events(decoded_df).isEmpty()


def test_decode_accepts_whitespace_escapes_and_missing_optional_fields(spark):
    required = {
        "awayTeam": "",
        "homeTeam": "São ",
        "league": "L",
        "country": "C",
        "matchTime": "",
    }
    payload = json.dumps(
        {**required, "matchDate": "2024-02-29", "eventId": "e", "oddsMaxDraw": 4},
        indent=2,
    )
    messages_df = frame(
        spark,
        [make_message(5, payload), make_message(5, f"\n{payload} ")],
        MESSAGE_LOG_SCHEMA,
    )
    event, padded_event = collect_rows(get_valid_events(decode_messages(messages_df)))
    assert event == padded_event
    assert {name: value for name, value in event.items() if value is not None} == {
        "seq": 5,
        "event_id": "e",
        "match_date": date(2024, 2, 29),
        "match_time": "",
        "season": 0,
        "country": "C",
        "league": "L",
        "home_team": "São ",
        "away_team": "",
        "odds_max_draw": 4.0,
    }


def test_rejection_reason_ignores_whitespace_field_order_and_number_length(spark):
    rng = random.Random(4)
    valid_fields = [
        (name, json.dumps(value)) for name, value in json.loads(VALID_PAYLOAD).items()
    ]
    extras_by_reason = {
        None: [
            [],
            [("season", "7")],
            [("homeTeam", '"Fir City"')],
            [("result", "null")],
        ],
        "unknown_field": [[("report", "1"), ("report", "1")]],
        "missing_field": [[("league", "null")]],
        "wrong_type": [[("season", '"7"')], [("oddsMaxHome", "-1e999")]],
        "bad_date": [[("matchDate", '"2023-02-30"')]],
    }
    number_variants = {
        "2023": ["2023", "1000000000"],
        "1.5": ["1.5", "1.5" + "0" * 1_500, "15e-1", "12345678901.5"],
    }

    def fuzz_payload(members):
        whitespace = rng.choice([[""], ["", " ", "\n\t"]])
        members = rng.choice([members, rng.sample(members, len(members))])
        fields = [
            (f'"{name}"', ":", rng.choice(number_variants.get(text, [text])))
            for name, text in members
        ]
        tokens = [
            "{",
            *[token for field in fields for token in (",", *field)][1:],
            "}",
            "",
        ]
        return "".join(rng.choice(whitespace) + token for token in tokens)

    cases = [
        (fuzz_payload(valid_fields + extra), reason)
        for reason, extras in extras_by_reason.items()
        for extra in extras
        for _ in range(60)
    ]
    decoded_df = decode_messages(
        frame(
            spark,
            [make_message(seq, payload) for seq, (payload, _) in enumerate(cases)],
            MESSAGE_LOG_SCHEMA,
        )
    )
    assert sorted(decoded_df.select("seq", "reason").collect()) == [
        (seq, case[1]) for seq, case in enumerate(cases)
    ]
    assert {row.odds_avg_home for row in get_valid_events(decoded_df).collect()} == {
        1.5,
        12345678901.5,
    }


def test_duplicate_field_uses_last_value(spark):
    messages_df = frame(
        spark,
        [make_message(1, VALID_PAYLOAD[:-1] + ', "season": 7, "result": null}')],
        MESSAGE_LOG_SCHEMA,
    )
    assert get_valid_events(decode_messages(messages_df)).select(
        "season", "result"
    ).collect() == [(7, None)]


def test_encode_decode_round_trip(spark):
    events = [
        make_event(seq, home=name, odds_max_home=1 / 3e7)
        for seq, name in enumerate(TEAM_NAMES)
    ]
    events.append(make_event(98, away='"\x01' * 20_000))
    events.append(make_event(99, result=None, goals=(None, -(2**31))))
    decoded_df = decode_messages(
        encode_events(frame(spark, events, MATCH_EVENTS_SCHEMA))
    )
    assert_same_rows(collect_rows(get_valid_events(decoded_df)), events, tolerance=0)


def test_kafka_record_round_trip(spark):
    timestamp = utc_midnight(date(2025, 1, 1))
    records = [
        (b"ash", "São".encode(), partition, offset, timestamp, None)
        for offset in (0, 7)
        for partition in (0, 1)
    ]
    headers_type = "array<struct<key: string, value: binary>>"
    schema = f"key binary, value binary, partition int, offset long, timestamp timestamp, headers {headers_type}"
    messages_df = message_log.from_kafka(spark.createDataFrame(records, schema))
    seqs = [row.seq for row in messages_df.collect()]
    assert messages_df.dtypes == frame(spark, [], MESSAGE_LOG_SCHEMA).dtypes
    assert seqs == sorted(set(seqs))
    assert message_log.to_kafka(messages_df).first() == ("ash", "São", [("seq", b"0")])
    republished_df = message_log.to_kafka(messages_df).selectExpr(
        "*", "3 AS partition", "99L AS offset", "now() AS timestamp"
    )
    assert [row.seq for row in message_log.from_kafka(republished_df).collect()] == seqs


def test_build_kafka_options_parses_and_validates_url():
    options = message_log.build_kafka_options(
        "kafka://one:9092,two:9092/matches", "subscribe"
    )
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "matches",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        message_log.build_kafka_options("kafka://one:9092", "subscribe")


def test_push_payload(spark):
    stats_df = frame(
        spark,
        [stats('são_"b"\t', date(2021, 3, 9), 27, None, 4, 6, 51, 33)],
        TEAM_STATS_SCHEMA,
    )
    assert stats_df.select(build_push_payload()).first()[0] == (
        '{"push_source_name":"team_stats_push_source","df":{"team_name":["são_\\"b\\"\\t"],'
        '"matches_played":[27],"wins":[null],"draws":[4],"losses":[6],"goals_for":[51],'
        '"goals_against":[33],"event_timestamp":["2021-03-09T00:00:00Z"]},"to":"online_and_offline"}'
    )
