from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from formbook.jobs import store
from formbook.schemas import TEAM_STATS_SCHEMA
from formbook.sources import keyed_table
from formbook.sources.batch_folders import (
    batch_label,
    compact_batches,
    get_committed_folders,
)
from formbook.sources.folders import (
    Folder,
    get_shared_folder,
    short_lived_folders,
    create_scratch_folder,
)
from formbook.sources.keyed_table import get_online_table, read_online
from formbook.sources.tables import open_table, read_period, write_by_year, write_table
from formbook.streaming.batches import append_batch
from tests.builders import frame, stats, write

DAY = date(2024, 1, 1)


@pytest.fixture
def teams(spark):
    return lambda **match_counts: frame(
        spark,
        [stats(team, DAY, n) for team, n in match_counts.items()],
        TEAM_STATS_SCHEMA,
    )


def collect_matches_played(df):
    pairs = df.select("team_name", "matches_played").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_upserts_are_visible_across_deltas_and_snapshots(
    spark, folder, teams, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    table = get_online_table(spark, folder)
    expected = [{}]
    for changes in (
        {"a": 9, "b": 1},
        {"a": 5},
        {"a": 2, "c": 1},
        {},
        {"b": 7},
        {"d": 1},
    ):
        table.upsert(teams(**changes))
        expected.append(expected[-1] | changes)
    assert [
        collect_matches_played(table.read(version))
        for version in range(table.version() + 1)
    ] == expected
    assert collect_matches_played(table.rows_for(teams(b=0, z=0))) == {"b": 7}


def test_single_key_lookup_and_upsert_access_only_one_bucket(
    spark, folder, teams, settings, monkeypatch
):
    settings({keyed_table.BUCKETS_SETTING: "16"})
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 1)
    table = get_online_table(spark, folder)
    table.replace(teams(**{f"team{i}": 0 for i in range(300)}))
    table.upsert(teams(team7=1))
    [bucket] = (
        path.name for path in Path(folder).glob("output_version=2/key_bucket=*")
    )
    other_bucket_files = {
        file: file.read_bytes()
        for file in Path(folder).rglob("*.parquet")
        if file.parent.name != bucket
    }
    for file in other_bucket_files:
        file.write_bytes(b"made unreadable for the test")
    for count in (2, 3):
        table.upsert(teams(team7=count))
        assert collect_matches_played(table.rows_for(teams(team7=0))) == {
            "team7": count
        }
    assert len(other_bucket_files) == 15
    assert {
        path.name for path in Path(folder).glob("output_version=[34]/key_bucket=*")
    } == {bucket}
    for file, content in other_bucket_files.items():
        file.write_bytes(content)
    assert sorted(collect_matches_played(table.read()).values()) == [0] * 299 + [3]


def test_deleted_keys_do_not_reappear(spark, folder, teams):
    table = get_online_table(spark, folder)
    table.upsert(teams(a=1, b=1, c=1))
    table.upsert(teams(a=2))
    table.upsert(teams(c=2), removing=teams(a=0, z=0))
    assert collect_matches_played(table.read()) == {"b": 1, "c": 2}
    table.upsert(teams(), removing=teams(b=0, c=0))
    assert collect_matches_played(table.read()) == {}


def test_batch_jobs_read_streamed_rows_exactly_once_after_crash_and_compaction(
    spark, folder, teams, monkeypatch
):
    history_path = f"{folder}/history"
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "write_text", None)
        append_batch(teams(a=1), history_path, batch_label("one", 0))
    with pytest.raises(FileNotFoundError):
        open_table(spark, history_path)
    for batch_id, team in enumerate("abcde"):
        append_batch(
            teams(**{team: 1}),
            history_path,
            batch_label("two" if team == "c" else "one", batch_id),
        )
        if team in "bd":
            compact_batches(spark, history_path)
    assert [
        len(folders) for folders in get_committed_folders(spark, history_path)[:2]
    ] == [2, 1]
    compacted_df = store.compact(spark, history_path, f"{folder}/compact")
    assert dict(
        compacted_df.select("team_name", "source_rows").collect()
    ) == dict.fromkeys("abcde", 1)


def test_failed_write_is_not_visible_and_reads_are_snapshot_isolated(
    spark, folder, teams
):
    table = get_online_table(spark, folder)
    table.upsert(teams(a=1), "first")
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="disk on fire"):
        table.upsert(
            teams(a=2).repartition(2).withColumn("wins", F.raise_error("disk on fire")),
            "second",
        )
    assert collect_matches_played(table.read()) == {"a": 1}
    assert table.has_batch("first") and not table.has_batch("second")
    table.replace(teams(b=3))
    assert (
        collect_matches_played(snapshot_df),
        collect_matches_played(table.read()),
    ) == ({"a": 1}, {"b": 3})


def test_writer_expires_only_its_own_superseded_versions(
    spark, folder, teams, monkeypatch
):
    monkeypatch.setattr(keyed_table, "RETENTION_SECONDS", 0)
    get_online_table(spark, folder).replace(teams(a=1))
    table = get_online_table(spark, folder)
    for count in (2, 3, 4):
        table.replace(teams(a=count))
    assert sorted(path.name for path in Path(folder).glob("*=*")) == [
        "output_version=1",
        "output_version=4",
    ]
    assert collect_matches_played(table.read()) == {"a": 4}


def test_read_online_supports_keyed_tables_and_exports(spark, folder, teams):
    get_online_table(spark, f"{folder}/table").upsert(teams(a=1))
    export_path = write(f"{folder}/export", [stats("b", DAY, 2)], TEAM_STATS_SCHEMA)
    snapshots = [read_online(spark, path) for path in (f"{folder}/table", export_path)]
    assert [(collect_matches_played(df), version) for df, version in snapshots] == [
        ({"a": 1}, 1),
        ({"b": 2}, 0),
    ]
    with pytest.raises(ValueError, match="upserts"):
        open_table(spark, f"{folder}/table")


def test_read_period_prunes_year_partitions(spark, folder):
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 6, 1), date(2021, 1, 1)]
    write_by_year(
        frame(spark, [stats(str(day), day, 1) for day in days], TEAM_STATS_SCHEMA),
        folder,
    )
    [file] = Path(folder).glob("*/event_year=2021/*.parquet")
    file.write_bytes(b"made unreadable for the test")
    assert collect_matches_played(read_period(spark, folder, days[1], days[2])) == {
        "2020-01-01": 1
    }


def test_failed_overwrite_keeps_previous_version_and_writes_never_delete_files(
    spark, tmp_path, teams
):
    folder = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not written by the library")
    failing_df = (
        teams(a=0)
        .repartition(2)
        .withColumn("wins", F.raise_error("disk on fire").cast("int"))
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        write_table(failing_df, folder)
    with pytest.raises(FileNotFoundError):
        open_table(spark, folder)
    first_version_df = write_table(teams(a=1), folder)
    with pytest.raises(PySparkException, match="disk on fire"):
        write_table(failing_df, folder)
    write_table(open_table(spark, folder).union(teams(b=2)), folder)
    assert (
        collect_matches_played(first_version_df),
        collect_matches_played(open_table(spark, folder)),
    ) == ({"a": 1}, {"a": 1, "b": 2})
    assert unrelated_file.exists()


def test_overwrite_leaves_no_stale_partitions_and_empty_table_is_readable(
    spark, folder, teams
):
    write_by_year(teams(a=1), folder)
    write_by_year(teams(), folder)
    assert collect_matches_played(read_period(spark, folder)) == {}


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


def test_context_exit_deletes_only_folders_created_inside_it(spark):
    create_scratch_folder(spark, "lifetime-before")
    with short_lived_folders():
        create_scratch_folder(spark, "lifetime-within")
    create_scratch_folder(spark, "lifetime-after")
    remaining_folders = Folder(spark, get_shared_folder(spark)).names("lifetime-*")
    assert [name.split("-")[1] for name in remaining_folders] == ["after", "before"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
