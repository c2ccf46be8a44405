"""Tests for URL filtering and link graph scoring. All hosts and links are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import link_graph, queries
from formbook.llm.link_graph import PropagationConfig, compute_host_scores
from formbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    SUSPECT_WORDS,
    Rule,
    UrlPolicy,
    classify_urls,
)
from tests.compare import query_rows
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_url_verdict(url):
    host, path = re.search(
        "://([^/?#]*)([^?#]*)", url if url and "://" in url else "://"
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    fallback_verdict = (
        BLOCK if set(re.split("[^a-z]", host)) & set(SUSPECT_WORDS) else ALLOW
    )
    return (
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else fallback_verdict,
    )


def test_url_verdicts_applies_longest_matching_rule_and_blocks_suspect_hosts(
    spark, sample_dir
):
    expected = sorted(
        (page["page_id"], *expected_url_verdict(page["url"]))
        for page in query_rows(sample_dir, "FROM pages")
    )
    assert (
        sorted(row[:5] for row in queries.url_verdicts(spark, sample_dir).collect())
        == expected
    )


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://A.Example.NET/en/x?q#f",
        "http://notexample.net/en/",
    ]
    urls += [
        "http://net/",
        "http://example.net/EN/",
        "x://Ü.org/fr/a\nb",
        "http://a.com?u=http://b.net/",
        "a://b#c/d",
    ]
    urls += [
        "http://example.com/de",
        "http://example.net:80/",
        "http://a.org/" + "p" * 100_000,
    ]
    rows = [(i % 12 or None, url, None) for i, url in enumerate(urls)] * 2
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA)).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    actual = classify_urls(pages, UrlPolicy(queries.URL_RULES)).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (page_id, *expected_url_verdict(url)) for page_id, url, _ in rows
    )


def test_block_rule_takes_precedence_on_tie_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "")], PAGES_SCHEMA)
    assert (
        classify_urls(
            pages, UrlPolicy([Rule(ALLOW, "org", "/x"), Rule(BLOCK, "org", "/x")])
        )
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(pages.limit(0)).count() == 0


def test_host_scores_match_closed_form_personalized_pagerank(spark):
    rng = random.Random(7)
    num_hosts = 30
    damping = 0.4
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]

    def solve_pagerank(edge_list, seeds):
        transitions = np.zeros((num_hosts, num_hosts))
        restart = np.isin(range(num_hosts), seeds) / len(seeds)
        for source, target in edge_list:
            transitions[target, source] = source != target
        transitions = np.where(
            transitions.any(axis=0),
            transitions / np.maximum(transitions.sum(axis=0), 1),
            restart[:, None],
        )
        return np.linalg.solve(
            np.eye(num_hosts) - damping * transitions, (1 - damping) * restart
        ) * len(seeds)

    links = spark.createDataFrame(
        [tuple(map(str, edge)) for edge in edges] + [("1", None)], ["source", "target"]
    )
    seeds = spark.createDataFrame(
        [("1", "trust"), ("2", "trust"), ("2", "trust"), ("0", "distrust")],
        ["host", "walk"],
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in compute_host_scores(
        links, seeds, PropagationConfig(damping, tolerance=1e-4)
    ).collect():
        actual[int(host)] = scores
    expected = np.column_stack(
        [
            solve_pagerank(edges, [1, 2]),
            solve_pagerank([edge[::-1] for edge in edges], [0]),
        ]
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_propagation_step_does_not_shuffle_links_and_hub_is_split_across_partitions(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    links = spark.range(20_000).selectExpr("'hub' AS source", "string(id) AS target")
    frontier = spark.createDataFrame([("trust", "hub", 1.0)], ["walk", "host", "mass"])
    with link_graph._persist_partitioned_graph(
        link_graph._build_transitions(links)
    ) as graph:
        partition_counts = (
            graph.transitions.filter("host = 'hub'")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(row["count"] for row in partition_counts.collect()) < 10_000
        next_frontier = graph.step(frontier, 0.5)
        assert [row.mass for row in next_frontier.collect()] == pytest.approx(
            [0.5 / 20_000] * 20_000
        )
        plan = next_frontier._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_hosts_linking_to_blocked_host_are_blocked_unless_trust_outweighs_distrust(
    spark,
):
    links = {
        "library": ["paper"],
        "paper": ["casino"],
        "casino": ["victim"],
        "victim": [],
        "stranger": [],
    }
    links |= {"farm": ["casino"], "feeder": ["farm"], "mill": ["CASINO"]}
    rows = [
        (
            page_id,
            f"https://{host}.test/",
            "".join(f"<A class=x HREF='//{target}.test/p'>a</A>" for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    seeds = spark.createDataFrame([("Library.test", ALLOW)], ["host", "verdict"])
    actual = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), seeds=seeds
    ).collect()
    blocked_hosts = {
        row.host.removesuffix(".test") for row in actual if row.verdict == BLOCK
    }
    assert blocked_hosts == {"casino", "farm", "feeder", "mill"}


def collect_host_verdicts(spark, links):
    rows = [
        (
            page_id,
            f"https://{host}/",
            "".join(f'<a href="//{target}/">a</a>' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    verdicts_df = classify_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), UrlPolicy(queries.URL_RULES)
    )
    return {row.host: row for row in verdicts_df.collect()}


def test_isolated_blocked_seeds_do_not_stop_propagation_from_other_seeds(spark):
    links = {
        "feeder.test": ["farm.test"],
        "farm.test": ["casino.test"],
        "casino.test": [],
    }
    feeder = collect_host_verdicts(
        spark, links | {f"idle{i}.net": [] for i in range(1_000)}
    )["feeder.test"]
    assert feeder.verdict == BLOCK
    assert feeder.distrust == pytest.approx(0.85**2 * 1_001 / (1_001 + 0.85 + 0.85**2))


def test_distrust_propagates_through_wide_fan_out_and_fan_in(spark):
    link_farms = {f"farm{i}.test": ["casino.test"] for i in range(30_000)}
    feeder = collect_host_verdicts(
        spark, link_farms | {"feeder.test": list(link_farms), "casino.test": []}
    )["feeder.test"]
    assert feeder.distrust == pytest.approx(0.85**2 / (1 + 0.85 + 0.85**2))


def test_distrust_from_many_seeds_propagates_to_end_of_long_chain(spark):
    seeds = {f"site{i}.net": [] for i in range(1_000)}
    chain = {"hop1.test": list(seeds)} | {
        f"hop{i + 1}.test": [f"hop{i}.test"] for i in range(1, 32)
    }
    last_hop = collect_host_verdicts(spark, seeds | chain)["hop32.test"]
    assert last_hop.verdict == BLOCK
    assert last_hop.distrust == pytest.approx(
        1_000 * 0.85**32 / sum(0.85**step for step in range(33))
    )


@pytest.mark.parametrize("endless", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_propagation_config_that_may_not_converge(endless):
    with pytest.raises(ValueError, match="damping"):
        PropagationConfig(**endless)
