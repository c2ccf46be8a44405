"""Example-based tests for the feature definitions."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from formbook.features import datasets, form
from formbook.features.sides import to_match_rows, explode_team_sides, with_match_date
from formbook.features.totals import add_running_totals
from formbook.features.views import TEAM_FEATURES, TEAM_TOTALS, SchemaMismatch
from formbook.schemas import (
    COUNTERS,
    MATCH_EVENTS_SCHEMA,
    MATCH_FEATURES,
    NO_ODDS_FEATURES,
    TEAM_STATS_SCHEMA,
)
from formbook.sources.tables import read_table
from tests.builders import make_event, frame, stats
from tests.compare import assert_same_rows, collect_rows


def day(offset):
    return date(2023, 5, 1) + timedelta(offset)


def test_running_totals_normalize_team_names_and_count_unplayed_matches(spark):
    events = [
        make_event(1, home="Alder Town", result="H", goals=(2, 0)),
        make_event(2, home="ALDER TOWN", result="A", goals=(0, 1)),
        make_event(3, home="Cedar", away="alder_town", result="D", goals=(1, 1)),
        make_event(4, result=None, goals=(None, None)),
    ]
    totals_df = add_running_totals(
        explode_team_sides(frame(spark, events, MATCH_EVENTS_SCHEMA))
    )
    assert sorted(
        totals_df.filter("team_name = 'alder_town'").select(*COUNTERS).collect()
    ) == [
        (1, 1, 0, 0, 2, 0),
        (2, 1, 0, 1, 2, 1),
        (3, 1, 1, 1, 3, 2),
        (4, 1, 1, 1, 3, 2),
    ]


def test_rolling_form_uses_previous_five_matches(spark):
    events_df = frame(
        spark,
        [make_event(n, day(n), result=r) for n, r in enumerate("HADHHAD")],
        MATCH_EVENTS_SCHEMA,
    )
    points = [
        row.roll_pts
        for row in form.compute_rolling_form(events_df)
        .filter("is_home")
        .orderBy("seq")
        .collect()
    ]
    assert points == [None, 3, 1.5, pytest.approx(4 / 3), 1.75, 2, 1.4]


def test_match_features_exclude_same_day_results(spark):
    events_df = frame(
        spark,
        [make_event(1, day(0)), make_event(2, day(0)), make_event(3, day(1))],
        MATCH_EVENTS_SCHEMA,
    )
    dataset_df = datasets.build_match_dataset(
        events_df, add_running_totals(explode_team_sides(events_df))
    )
    features_df = dataset_df.select(
        "seq", "home_matches_played", "home_wins", "away_losses"
    )
    assert sorted(features_df.collect()) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, 2, 2, 2),
    ]


def test_features_do_not_leak_same_day_or_future_results(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "match_events")
    cutoff = date(2019, 12, 15)
    is_changed = F.col("match_date") >= cutoff
    overrides = {"result": "A", "away_goals": 9}
    modified_df = events_df.withColumns(
        {n: F.when(is_changed, v).otherwise(F.col(n)) for n, v in overrides.items()}
    )

    def collect_features(source_df):
        dataset_df = datasets.build_no_odds_dataset(
            source_df.filter(F.col("match_date") <= cutoff), source_df
        )
        return collect_rows(dataset_df.select("seq", *NO_ODDS_FEATURES))

    assert_same_rows(collect_features(modified_df), collect_features(events_df))


@pytest.mark.parametrize("as_millis", [False, True])
def test_match_table_and_events_produce_same_dataset(spark, awkward_dir, as_millis):
    events_df, history_df = (
        read_table(spark, awkward_dir, name) for name in ("match_events", "team_stats")
    )
    matches_df = to_match_rows(events_df)
    if as_millis:
        matches_df = matches_df.withColumn(
            "event_timestamp", F.unix_millis("event_timestamp")
        )
    dataset_dfs = [
        datasets.build_match_dataset(df, history_df)
        for df in (with_match_date(matches_df), events_df)
    ]
    assert_same_rows(
        *(
            collect_rows(df.select("seq", "match_date", *MATCH_FEATURES))
            for df in dataset_dfs
        )
    )


def test_high_performer_label_requires_40_percent_win_rate(spark):
    records = {"four": (10, 4), "three": (10, 3), "unknown": (10, None), "idle": (0, 0)}
    history_df = frame(
        spark,
        [stats(team, day(0), *record) for team, record in records.items()],
        TEAM_STATS_SCHEMA,
    )
    labels_df = datasets.build_team_dataset(history_df).select("team_name", "label")
    assert dict(labels_df.collect()) == {"four": 1, "three": 0, "unknown": 0}


def test_feature_view_rejects_unknown_features_and_schema_mismatches(spark):
    history_df = frame(spark, [stats("a", day(0), 1)], TEAM_STATS_SCHEMA)
    for unknown_feature in ("team_stats:corners", "other:wins", "wins"):
        with pytest.raises(SchemaMismatch, match="unknown features"):
            TEAM_FEATURES.select([unknown_feature])
    with pytest.raises(
        SchemaMismatch, match="wins is missing; draws is bigint, not int"
    ):
        TEAM_TOTALS.scan(
            history_df.drop("wins").withColumn("draws", F.col("draws").cast("long"))
        )


@pytest.mark.parametrize("column", ["team_name", "event_timestamp"])
def test_feature_view_rejects_null_key_or_timestamp(spark, column):
    history_df = frame(
        spark, [{**stats("a", day(0), 1), column: None}], TEAM_STATS_SCHEMA
    )
    with pytest.raises(PySparkException, match="has a row with a null"):
        TEAM_TOTALS.scan(history_df).select("wins").collect()


def test_feature_default_applies_only_to_missing_columns(spark):
    history_df = frame(spark, [stats("a", day(0), 1)], TEAM_STATS_SCHEMA)
    row = TEAM_FEATURES.scan(
        history_df.withColumn("form_wins", F.lit(None).cast("int"))
    ).first()
    assert (row.form_wins, row.form_draws) == (None, 0)
