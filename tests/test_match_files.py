"""Check CSV ingestion against Python's CSV reader. The malformed files are synthetic."""

import json
from datetime import date

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME

from formbook.jobs import ingest
from formbook.plans.ingest import match_file_audit, publish_match_files, typed_events
from formbook.sources import match_files
from formbook.sources.match_files import HEADERS
from formbook.sources.payloads import FIELDS
from formbook.sources.tables import open_table
from tests.brute_force import parse_csv_records, expected_events
from tests.compare import assert_same_rows, collect_rows, query_rows

HEADER = ",".join(HEADERS.values())


def line(match_date="14/05/2023", home="Alder Town", season="2023", goals="3"):
    return f"Testland,League One,{season},{match_date},16:00,{home},Birch City,{goals},1,H,1.5,4,6,,,,1.55,4.1,6.2"


def test_audit_accounts_for_every_record(spark, data_dir):
    expected = []
    for file in query_rows(data_dir, "FROM match_files"):
        header, records = parse_csv_records(file["csv_text"])
        match_dates = [
            record["match_date"] for record in records if isinstance(record, dict)
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "missing_columns": len(set(HEADERS.values()) - set(header)),
                "records": len(records),
                "incomplete": records.count("incomplete"),
                "bad_date": records.count("bad_date"),
                "valid_records": len(match_dates),
                "first_date": min(match_dates, default=None),
                "last_date": max(match_dates, default=None),
            }
        )
    assert_same_rows(collect_rows(match_file_audit(spark, data_dir)), expected)


def test_typed_events_match_reference(spark, data_dir):
    assert_same_rows(
        collect_rows(typed_events(spark, data_dir).drop("event_id")),
        expected_events(data_dir),
    )


def test_every_valid_record_is_published_in_date_order(spark, data_dir):
    events = sorted(
        expected_events(data_dir),
        key=lambda e: (e["match_date"], e["file_id"], e["record_no"]),
    )
    messages = sorted(
        collect_rows(publish_match_files(spark, data_dir)),
        key=lambda row: row["log_position"],
    )
    assert [row.pop("log_position") for row in messages] == list(range(len(events)))
    assert len({row["event_id"] for row in messages}) == len(events)
    for row, event in zip(messages, events, strict=True):
        values = {
            **event,
            "event_id": row.pop("event_id"),
            "match_date": event["match_date"].isoformat(),
        }
        expected_payload = {
            field: values[name]
            for name, field in FIELDS.items()
            if values[name] is not None
        }
        assert json.loads(row.pop("payload")) == expected_payload
        assert row.pop("msg_key") == event["home_team"]
        assert row.items() <= event.items()


def test_republishing_folder_appends_only_new_records(spark, tmp_path):
    input_dir = tmp_path / "down loads"
    log_path = f"{tmp_path}/log"
    quarantine_path = f"{tmp_path}/quarantine"
    (input_dir / "2023").mkdir(parents=True)
    valid_line = line(home='"São, ""B"""', season="2012/13", goals=" 3 ")
    records = [valid_line, line("31/02/2023"), "", "Testland,cut"]
    (input_dir / "2023" / "first half.csv").write_bytes(
        "\r\n".join(["\ufeff" + HEADER, *records]).encode()
    )

    def publish():
        ingest.publish(spark, str(input_dir), log_path, quarantine_path)
        return collect_rows(open_table(spark, log_path).orderBy("seq"))

    [message] = publish()
    payload = json.loads(message["payload"])
    assert (
        payload.items() >= {"homeTeam": 'São, "B"', "season": 0, "homeGoals": 3}.items()
    )
    assert publish() == [message]
    (input_dir / "earlier.csv").write_text(f"{HEADER}\n{line('01/01/2020')}\n")
    first, second = publish()
    (input_dir / "earlier.csv").write_text(
        f"{HEADER}\n{line('01/01/2020')}\n{line('01/01/2020')}\n"
    )
    *unchanged, third = publish()
    assert unchanged == [first, second] and (first, second["seq"], third["seq"]) == (
        message,
        1,
        2,
    )
    assert sorted(
        open_table(spark, quarantine_path).drop("file_id", "load").collect()
    ) == [
        ("2023/first half.csv", 2, "bad_date", records[1]),
        ("2023/first half.csv", 3, "incomplete", records[3]),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    csv_text = "\n".join([HEADER, line(home='"' + 'a,""' * 20_000 + '"')])
    files_df = spark.createDataFrame(
        [(1, "long.csv", csv_text)], "file_id long, file_name string, csv_text string"
    )
    assert match_files.parse_files(files_df).first().home_team == 'a,"' * 20_000


@pytest.mark.parametrize("split_bytes", ["5000", "128MB"])
def test_every_file_is_accounted_for_at_any_split_size(
    spark, tmp_path, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    records = [
        line(f"{date.fromordinal(738_000 + n):%d/%m/%Y}") if n % 9 else ""
        for n in range(900)
    ]
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    small_csv = f"{HEADER}\n{line()}"
    file_contents = {
        "large.csv": "\r\n".join([bom + HEADER, *records, "cut"]),
        "blank first.csv": "\n".join(["", HEADER, *records]),
        "header only.csv": HEADER + "\n" * 20_000,
        "zero.csv": "",
        "mark.csv": bom,
        **dict.fromkeys(
            ["small.csv", "_2023.csv", ".a+b 100%.csv", "_old/2019.csv", "new/_1.csv"],
            small_csv,
        ),
        "_zero.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(text.encode())
    input_dir, log_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("files", "log", "quarantine")
    )

    actual_df = match_files.read_folder(spark, input_dir)
    files_df = spark.createDataFrame(
        list(file_contents.items()), ["file_name", "csv_text"]
    )
    expected_df = match_files.parse_files(
        files_df.selectExpr("xxhash64(file_name) AS file_id", "*")
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert match_files.audit_files(actual_df).count() == len(file_contents)
    ingest.publish(spark, input_dir, log_path, quarantine_path)
    types = [
        type(record)
        for text in file_contents.values()
        for record in parse_csv_records(text)[1]
    ]
    assert [
        open_table(spark, path).count() for path in (log_path, quarantine_path)
    ] == [types.count(dict), types.count(str)]


def test_read_folder_avoids_per_file_jvm_calls(spark, folder, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: calls.append(cmd) or original_send(cmd, **kwargs),
    )

    def count_jvm_calls(num_files):
        files_df = spark.range(num_files).selectExpr(
            "id AS file_id", f"'{HEADER}\\n{line()}' AS csv_text"
        )
        match_files.write_folder(files_df, f"{folder}/{num_files}")
        calls.clear()
        records_df = match_files.read_folder(spark, f"{folder}/{num_files}")
        num_calls = sum(not cmd.startswith(MEMORY_COMMAND_NAME) for cmd in calls)
        assert sorted(records_df.select("file_id", "record_no").collect()) == [
            (i, 1) for i in range(num_files)
        ]
        return num_calls

    baseline_calls = count_jvm_calls(2)
    assert count_jvm_calls(300) < baseline_calls + 100


def test_write_folder_gives_same_records_on_mounted_and_hadoop_filesystems(
    spark, folder, monkeypatch
):
    csv_text = f"{HEADER}\r\n{line(home='São')}"
    rows = [(1, csv_text), (-2, csv_text), (-2, csv_text), (3, ""), (4, None)]
    files_df = spark.createDataFrame(rows, "file_id long, csv_text string").coalesce(1)

    def round_trip(subdir):
        match_files.write_folder(files_df, f"{folder}/{subdir}")
        return collect_rows(
            match_files.read_folder(spark, f"{folder}/{subdir}").drop("file_name")
        )

    mounted_rows = round_trip("direct")
    monkeypatch.setattr(match_files.Folder, "is_mounted", False)
    assert_same_rows(mounted_rows, round_trip("through_hadoop"))
