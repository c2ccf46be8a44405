"""Elo ratings within each competition.

Each rating depends on all earlier matches in its competition, so competitions run in parallel but their
matches are processed sequentially. Competitions too large for one task are replayed in bounded batches,
with ratings checkpointed between batches. Glicko ratings scale better when competition sizes are highly skewed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.features.sides import with_team_keys
from formbook.functions.records import make_struct
from formbook.functions.results import select_by_result, is_decided
from formbook.operators.joins import lookup_join
from formbook.operators.latest import last_row_per_key
from formbook.operators.ranges import KeyRanges
from formbook.operators.windows import with_row_number, running_sum, with_windows
from formbook.schemas import SIDES
from formbook.session import get_shuffle_partitions
from formbook.sources.folders import create_scratch_folder
from formbook.sources.tables import stage

START_RATING = 1500.0
MATCHES_PER_TASK = 2_000_000

_COMPETITION = ["country", "league"]
_ORDER = ["match_date", "seq"]
_RATED = ["home_rating", "away_rating", "expected_home", "rating_change"]


def get_rated_matches(events: DataFrame) -> DataFrame:
    """Return decided matches between distinct teams, with team keys and the home team's ``score``."""
    matches = with_team_keys(events.filter(is_decided())).filter(
        F.col("home_team") != F.col("away_team")
    )
    return matches.withColumn(
        "score", select_by_result(F.col("result"), (1.0, 0.5, 0.0))
    )


def compute_elo_ratings(events: DataFrame, k_factor: float = 20.0) -> DataFrame:
    """Compute both pre-match ratings and the home team's expected score and rating change per rated match."""
    matches, num_tasks, max_matches = assign_match_tasks(get_rated_matches(events))
    if max_matches <= MATCHES_PER_TASK:
        return _replay_matches(matches, num_tasks, k_factor)
    return _replay_in_batches(stage(matches), num_tasks, k_factor, max_matches)


def assign_match_tasks(matches: DataFrame) -> tuple[DataFrame, int, int]:
    """Return matches with integer IDs and a ``task``, the task count and the largest competition's match count.

    Team IDs are scoped to a competition. Large competitions get a dedicated task, and the rest
    are packed into tasks in descending order of size.
    """
    appearances = matches.select(
        *_COMPETITION, F.explode(F.array("home_team", "away_team")).alias("team")
    )
    teams = stage(
        appearances.groupBy(*appearances.columns)
        .count()
        .withColumn("id", F.monotonically_increasing_id())
    )
    match_count = (F.sum("count") / 2).cast("long")
    competitions = teams.groupBy(*_COMPETITION).agg(
        F.min("id").alias("competition"), match_count.alias("length")
    )
    total, max_matches = (
        value or 1
        for value in competitions.agg(F.sum("length"), F.max("length")).first()
    )

    capacity = min(
        MATCHES_PER_TASK,
        math.ceil(total / get_shuffle_partitions(matches.sparkSession)),
    )
    load = F.least("length", F.lit(capacity))
    with_spare_capacity = competitions.withColumn("spare", capacity - load)
    queued = with_windows(
        with_spare_capacity, [], ["spare", "competition"], {"queued": running_sum(load)}
    )
    tasks = queued.select(
        *_COMPETITION,
        "competition",
        ((F.col("queued") - load) / capacity).cast("int").alias("task"),
    )

    encoded = lookup_join(matches, tasks, _COMPETITION, "seq")
    for side in SIDES:
        team_ids = teams.select(
            *_COMPETITION, F.col("team").alias(f"{side}_team"), F.col("id").alias(side)
        )
        encoded = lookup_join(
            encoded, team_ids, [*_COMPETITION, f"{side}_team"], "seq", like=matches
        )
    initial_ratings = [F.lit(START_RATING).alias(f"{side}_rating") for side in SIDES]
    return (
        encoded.select(
            "task", "competition", *_ORDER, *SIDES, *initial_ratings, "score"
        ),
        math.ceil(total / capacity),
        max_matches,
    )


def _replay_in_batches(
    matches: DataFrame, num_tasks: int, k_factor: float, max_matches: int
) -> DataFrame:
    spark = matches.sparkSession
    ranked = with_row_number(
        matches, KeyRanges.sample(matches, ["competition"], _ORDER), "place", first=0
    )
    batches = stage(
        ranked.withColumn("stretch", F.floor(F.col("place") / MATCHES_PER_TASK)),
        ["stretch"],
    )
    scratch_dir = create_scratch_folder(spark, "elo")
    ratings = None
    for batch_id in range((max_matches - 1) // MATCHES_PER_TASK + 1):
        batch = batches.filter(F.col("stretch") == batch_id)
        if batch_id > 0:
            previous_batch = batches.filter(F.col("stretch") == batch_id - 1).select(
                "competition", *_ORDER, *SIDES
            )
            replayed = previous_batch.join(
                spark.read.parquet(f"{scratch_dir}/stretch={batch_id - 1}"), "seq"
            )
            active_competitions = batch.select("competition").distinct()
            ratings = stage(
                _get_latest_ratings(replayed, ratings).join(
                    active_competitions, "competition", "left_semi"
                )
            )
            batch = _attach_saved_ratings(batch, ratings)
        _replay_matches(batch, num_tasks, k_factor).write.parquet(
            f"{scratch_dir}/stretch={batch_id}"
        )
    return spark.read.parquet(scratch_dir).drop("stretch")


def _get_latest_ratings(
    replayed: DataFrame, previous_ratings: DataFrame | None
) -> DataFrame:
    """Return each team's rating after its latest processed match."""
    change = F.col("rating_change")
    home_update = make_struct(team=F.col("home"), rating=F.col("home_rating") + change)
    away_update = make_struct(team=F.col("away"), rating=F.col("away_rating") - change)
    updates = replayed.select(
        "competition", *_ORDER, F.inline(F.array(home_update, away_update))
    )
    all_ratings = (
        updates if previous_ratings is None else updates.unionByName(previous_ratings)
    )
    return last_row_per_key(all_ratings, ["team"], _ORDER)


def _attach_saved_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Use each team's checkpointed rating, if any, as its initial rating for the batch."""
    for side in SIDES:
        matches = (
            matches.join(
                ratings.select(F.col("team").alias(side), "rating"), side, "left"
            )
            .withColumn(f"{side}_rating", F.coalesce("rating", f"{side}_rating"))
            .drop("rating")
        )
    return matches


def _replay_matches(matches: DataFrame, num_tasks: int, k_factor: float) -> DataFrame:
    """Apply Elo updates in match order, keeping only the current competition's ratings in memory."""
    input_cols = ["competition", *SIDES, "home_rating", "away_rating", "score"]

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_competition, ratings = None, {}
        for batch in batches:
            results = []
            columns = (batch[name].to_numpy().tolist() for name in input_cols)
            for competition, home, away, home_initial, away_initial, score in zip(
                *columns, strict=True
            ):
                if competition != current_competition:
                    current_competition, ratings = competition, {}
                home_rating = ratings.get(home, home_initial)
                away_rating = ratings.get(away, away_initial)
                expected = 1 / (1 + 10 ** ((away_rating - home_rating) / 400))
                change = k_factor * (score - expected)
                ratings[home], ratings[away] = (
                    home_rating + change,
                    away_rating - change,
                )
                results += home_rating, away_rating, expected, change
            yield pa.record_batch(
                [batch["seq"], *np.array(results).reshape(-1, len(_RATED)).T],
                ["seq", *_RATED],
            )

    sorted_matches = matches.repartitionById(num_tasks, "task").sortWithinPartitions(
        "competition", *_ORDER
    )
    schema = ", ".join(["seq long", *(f"{name} double" for name in _RATED)])
    return sorted_matches.select("seq", *input_cols).mapInArrow(rate_partition, schema)
