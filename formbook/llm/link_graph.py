"""Host trust and distrust scores, propagated over the link graph with personalized PageRank.

Trust propagates forward from trusted seeds (Gyöngyi et al. 2004). Distrust propagates backward from blocked
seeds (Krishnan and Raj 2006): a host is penalized for outbound links to bad hosts, not for inbound links from them.

Edges are partitioned and sorted once, with high-degree hosts salted. Each iteration shuffles only the
propagated mass.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.joins import lookup_join
from formbook.operators.ranges import KeyRanges
from formbook.session import get_shuffle_partitions
from formbook.sources.tables import stage

TRUST, DISTRUST = "trust", "distrust"

_WALK_KEY = ["walk", "host"]
_SALTED_WALK_KEY = [*_WALK_KEY, "salt"]


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings. A random walk follows a link with probability ``damping``, or else restarts at a seed.

    Iteration stops once the error in every score is at most ``tolerance``, which should be well below any
    threshold applied to the scores. The iteration count grows at most logarithmically with the number of seeds.
    """

    damping: float = 0.85
    tolerance: float = 2e-4

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "a walk needs a damping from 0 to below 1 and a positive tolerance to end"
            )

    def has_settled(self, residual_mass: float) -> bool:
        """Check whether the residual's future contributions are within tolerance, even if all go to one host."""
        return residual_mass * self.damping / (1 - self.damping) <= self.tolerance


@dataclass(frozen=True)
class _PartitionedGraph:
    """Transitions partitioned by walk, host and salt. ``ways`` is the number of salt buckets for each host."""

    transitions: DataFrame
    ways: Column

    def step(self, frontier: DataFrame, damping: float) -> DataFrame:
        """Propagate the frontier by one hop and return the incoming mass per walk and host."""
        salted = frontier.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), self.ways - 1))
        )
        incoming_mass = F.sum(F.col("mass") * F.col("share") * damping).alias("mass")
        return (
            self.transitions.join(salted, _SALTED_WALK_KEY)
            .groupBy("walk", F.col("next").alias("host"))
            .agg(incoming_mass)
        )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for every ``host`` reached by either walk.

    ``links`` has ``source`` and ``target`` hosts, and ``seeds`` has a ``host`` and its ``walk``. Each score is
    the host's PageRank multiplied by the walk's seed count, so its scale is independent of the number of
    seeds. Links and seeds are deduplicated. Nulls and self-loops are ignored.
    """
    frontier = stage(
        seeds.select(*_WALK_KEY).dropna().distinct().withColumn("mass", F.lit(1.0))
    )
    frontiers = [frontier]
    seed_counts = _mass_by_walk(frontier)
    total_mass = residual_mass = seed_counts
    with _persist_partitioned_graph(_build_transitions(links)) as graph:
        while not all(map(config.has_settled, residual_mass.values())):
            frontiers.append(stage(graph.step(frontiers[-1], config.damping)))
            residual_mass = _mass_by_walk(frontiers[-1])
            total_mass = {
                walk: total + residual_mass[walk] for walk, total in total_mass.items()
            }

    # Walks also restart at dangling nodes, which is equivalent to normalizing the mass to a fixed total.
    def compute_score(walk: str) -> Column:
        host_mass = F.sum(F.when(F.col("walk") == walk, F.col("mass")).otherwise(0.0))
        return (host_mass * seed_counts[walk] / (total_mass[walk] or 1.0)).alias(walk)

    return stage(
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(compute_score(TRUST), compute_score(DISTRUST))
    )


def _build_transitions(links: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``host`` to each ``next`` host, for both walks."""
    source, target = F.col("source"), F.col("target")
    directions = F.array(
        F.struct(
            F.lit(TRUST).alias("walk"), source.alias("host"), target.alias("next")
        ),
        F.struct(
            F.lit(DISTRUST).alias("walk"), target.alias("host"), source.alias("next")
        ),
    )
    edges = stage(
        links.filter(source != target)
        .select(source, target)
        .distinct()
        .select(F.inline(directions))
    )
    transition_probs = stage(
        edges.groupBy(*_WALK_KEY).agg((1 / F.count("*")).alias("share"))
    )
    return stage(lookup_join(edges, transition_probs, _WALK_KEY, "next"))


@contextmanager
def _persist_partitioned_graph(transitions: DataFrame) -> Iterator[_PartitionedGraph]:
    """Salt, partition and persist staged transitions to executor disk. Spark recomputes any lost partitions."""
    num_salts = KeyRanges.sample(transitions, _WALK_KEY, []).blocks_of_key()
    salted = transitions.withColumn("salt", F.pmod(F.hash("next"), num_salts))
    partitioned = salted.repartition(
        get_shuffle_partitions(transitions.sparkSession), *_SALTED_WALK_KEY
    )
    cached = partitioned.sortWithinPartitions(*_SALTED_WALK_KEY).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Downstream plans only see the cache's partitioning once it is materialized.
        cached.count()
        yield _PartitionedGraph(cached, num_salts)
    finally:
        cached.unpersist()


def _mass_by_walk(frontier: DataFrame) -> dict[str, float]:
    sums = [
        F.sum(F.when(F.col("walk") == walk, F.col("mass"))).alias(walk)
        for walk in (TRUST, DISTRUST)
    ]
    return {
        walk: mass or 0.0 for walk, mass in frontier.agg(*sums).first().asDict().items()
    }
