"""URL filtering by explicit allow and block rules, with host reputation as the fallback."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.frames import constant
from formbook.llm.link_graph import (
    DISTRUST,
    TRUST,
    PropagationConfig,
    compute_host_scores,
)
from formbook.operators.joins import lookup_join
from formbook.sources.tables import stage

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, gambling, drug sales, pornography or spam.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_ANCHOR_TARGET_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlPolicy:
    """URL rules, keywords that mark a host as a blocked seed, and the distrust threshold for other hosts.

    A host is blocked if its distrust score is at least ``min_distrust`` and exceeds its trust score.
    """

    rules: Sequence[Rule] = ()
    suspect_words: Sequence[str] = SUSPECT_WORDS
    min_distrust: float = 0.02
    propagation: PropagationConfig = PropagationConfig()


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#`` (empty if absent)."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#`` (empty if absent)."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages: DataFrame,
    policy: UrlPolicy = UrlPolicy(),
    seeds: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule`` and ``verdict``, with its host's ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, the verdict comes from
    scores propagated over the host link graph. Blocked seeds are hosts with a suspect word in their name,
    or with a site-wide block rule and no page allowed by rule. Trusted seeds are the remaining hosts with a
    page allowed by rule. ``seeds`` supplies any number of extra seeds as ``host`` and ``verdict`` columns.
    Scores never override a seed's verdict, and hosts that propagation does not reach are allowed.

    A null or malformed URL gets an empty host and contributes no links. Null HTML contributes none either.
    Every row is classified, including duplicates. Empty input returns no rows, and other columns are ignored.
    """
    url = F.col(url_column)
    targets = F.array_distinct(
        F.transform(
            F.regexp_extract_all(html_column, F.lit(_ANCHOR_TARGET_PATTERN)),
            _ascii_lower,
        )
    )
    url_parts = pages.select(
        F.col(id_column).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        targets.alias("targets"),
    )
    parsed_df = stage(
        url_parts.withColumn("rule", _longest_matching_rule(policy.rules))
    )
    pages_with_host = parsed_df.filter(F.col("host") != "")

    derived_seeds = _derive_seeds(pages_with_host, policy.suspect_words)
    all_seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.unionByName(
            seeds.select(_ascii_lower(F.col("host")).alias("host"), "verdict")
        )
    )
    resolved_seeds = stage(
        all_seeds.dropna()
        .groupBy("host")
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocked"))
    )
    links = pages_with_host.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    )
    walk_seeds = resolved_seeds.select(
        "host", F.when(F.col("blocked"), DISTRUST).otherwise(TRUST).alias("walk")
    )
    host_scores = stage(
        compute_host_scores(links, walk_seeds, policy.propagation).join(
            resolved_seeds, "host", "left"
        )
    )

    trust, distrust = F.col(TRUST), F.col(DISTRUST)
    is_blocked = F.coalesce(
        "blocked", (distrust >= policy.min_distrust) & (distrust > trust)
    )
    scored_df = lookup_join(
        parsed_df.drop("targets"), host_scores, ["host"], "id"
    ).fillna(0.0, [TRUST, DISTRUST])
    return scored_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust,
        distrust,
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule_array = constant(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        dotted_host = F.concat(F.lit("."), "host")
        return dotted_host.endswith(F.concat(F.lit("."), rule["host"])) & F.col(
            "path"
        ).startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def _derive_seeds(pages: DataFrame, suspect_words: Sequence[str]) -> DataFrame:
    """Derive each host's seed verdict from its name and its pages' matched rules (null if there is none)."""
    verdict = F.col("rule.verdict")
    hosts = pages.groupBy("host").agg(
        F.bool_or(verdict == ALLOW).alias("allowed"),
        F.bool_or((verdict == BLOCK) & F.col("rule.path").isin("", "/")).alias(
            "barred"
        ),
    )
    has_suspect_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), constant(list(suspect_words), "array<string>")
    )
    seed_verdict = (
        F.when(has_suspect_word, BLOCK)
        .when(F.col("allowed"), ALLOW)
        .when(F.col("barred"), BLOCK)
    )
    return hosts.select("host", seed_verdict.alias("verdict"))
