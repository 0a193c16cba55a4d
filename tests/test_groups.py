"""Tests for connected components, clustering, set cover, similarity and surrogate keys against sequential references."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from curbsight.operators import cover
from curbsight.operators.clusters import density_clusters
from curbsight.operators.components import connected_components
from curbsight.operators.cover import greedy_cover
from curbsight.operators.frames import with_group_totals
from curbsight.operators.keys import assign_ids
from curbsight.operators.sightlines import PAIR_KEY
from curbsight.operators.similarity import find_most_similar
from curbsight.plans import geometry_sql as sql
from curbsight.plans.viewpoints import viewpoint_cover
from curbsight.session import spark_settings
from tests.support import make_df, path, rows, query_duckdb


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_greedy_cover(pairs):
    uncovered_by_point, assignments = defaultdict(set), {}
    for address, point in pairs:
        uncovered_by_point[point].add(address)
    while any(uncovered_by_point.values()):
        best_point = max(
            uncovered_by_point,
            key=lambda point: (len(uncovered_by_point[point]), -point),
        )
        assignments |= dict.fromkeys(uncovered_by_point[best_point], best_point)
        uncovered_by_point = {
            point: addresses - uncovered_by_point[best_point]
            for point, addresses in uncovered_by_point.items()
        }
    return assignments


@pytest.mark.parametrize("links_per_task", [250, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1300))]
    edges += [tuple(rng.sample(range(-300, 0), 2)) for _ in range(120)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges + edges[:9]), links_per_task
    )
    assert dict(rows(components_df)) == reference_connected_components(edges)


@pytest.mark.parametrize("pairs_per_task", [250, 10_000])
def test_greedy_cover_matches_sequential_reference(spark, pairs_per_task):
    rng = random.Random(2)
    pairs = {
        (address, address // 2 + rng.randrange(4))
        for address in range(300)
        for _ in range(3)
    }
    pairs |= {(address, 999) for address in range(0, 300, 3)}
    pairs_df = make_df(spark, "addr_gid bigint, req_gid bigint", pairs).selectExpr(
        "*", "req_gid AS locality"
    )
    assert rows(greedy_cover(pairs_df, pairs_per_task)) == sorted(
        reference_greedy_cover(pairs).items()
    )


def test_approx_cover_of_long_tied_chain_runs_only_one_exact_pass(spark, monkeypatch):
    pairs = {
        (address, address + offset) for address in range(1500) for offset in (0, 1)
    }
    weigh_calls = []
    monkeypatch.setattr(
        cover,
        "_weigh",
        lambda remaining, original=cover._weigh: weigh_calls.append(remaining)
        or original(remaining),
    )
    pairs_df = make_df(spark, "addr_gid bigint, req_gid bigint", pairs).selectExpr(
        "*", "req_gid AS locality"
    )
    assignments = rows(greedy_cover(pairs_df, pairs_per_task=250, exact=False))
    assert (
        len(weigh_calls) == 1
        and set(assignments) <= pairs
        and [address for address, _ in assignments] == list(range(1500))
    )
    assert len({point for _, point in assignments}) <= 1.05 * 750


def test_viewpoint_cover_counts_candidates_and_addresses_served(spark, small_sample):
    pairs = rows(
        query_duckdb(
            small_sample, f"SELECT addr_gid, req_gid FROM {sql.STORED_SIGHTLINES}"
        )
    )
    assignments = reference_greedy_cover(pairs)
    candidate_counts = Counter(address for address, _ in pairs)
    served_counts = Counter(assignments.values())
    expected = [
        (address, point, candidate_counts[address], served_counts[point])
        for address, point in sorted(assignments.items())
    ]
    assert rows(viewpoint_cover(spark, small_sample)) == expected
    approx = rows(
        viewpoint_cover(
            spark, small_sample, exact=False, pairs_per_task=len(pairs) // 6
        ),
        *PAIR_KEY,
    )
    assert set(approx) <= set(pairs) and [address for address, _ in approx] == sorted(
        assignments
    )
    assert len({point for _, point in approx}) <= math.ceil(1.1 * len(served_counts))


def test_density_clusters_with_duplicate_points_and_dense_regions(spark):
    rng = random.Random(3)
    points = [
        (float(rng.randrange(150)), float(rng.randrange(150))) for _ in range(220)
    ]
    points += (
        [(400.0, 400.0)] * 4
        + [(500.0, 0.0)] * 3
        + [(rng.random(), 70 + rng.random()) for _ in range(300)]
    )
    neighbors = {
        a: [b for b, other in enumerate(points) if math.dist(point, other) <= 10]
        for a, point in enumerate(points)
    }
    core_labels = reference_connected_components(
        [
            (a, b)
            for a in neighbors
            for b in neighbors[a]
            if min(len(neighbors[a]), len(neighbors[b])) > 3
        ]
    )
    labels = {
        a: min((core_labels[b] for b in neighbors[a] if b in core_labels), default=None)
        for a in neighbors
    }
    expected = [
        (
            a,
            "core" if a in core_labels else "noise" if labels[a] is None else "border",
            labels[a],
        )
        for a in neighbors
    ]
    points_df = make_df(
        spark,
        "gid bigint, px double, py double",
        [(gid, *point) for gid, point in enumerate(points)],
    )
    assert rows(density_clusters(points_df, 10, 3)) == expected


def test_find_most_similar_matches_brute_force(spark):
    def get_trigrams(text):
        padded = [f"  {word.lower()} " for word in re.findall("[A-Za-z0-9]+", text)]
        return {
            word[start : start + 3] for word in padded for start in range(len(word) - 2)
        }

    def find_best_match(text):
        scores = {
            name: len(get_trigrams(text) & get_trigrams(name))
            / (len(get_trigrams(text) | get_trigrams(name)) or 1)
            for name in names
        }
        name = min(scores, key=lambda name: (-scores[name], name))
        return (name, scores[name]) if scores[name] >= 0.3 else (None, None)

    # Generate random strings from a small alphabet so that many names are similar.
    rng = random.Random(4)
    words = [
        "".join(rng.choices("ABE ", k=rng.randint(1, 9)))
        + rng.choice([" ST", " st", ""])
        for _ in range(300)
    ]
    names = {*words[:100], "--"}
    texts = sorted({*words[100:], "", "É", "ZZZ"})
    input_dfs = make_df(spark, "text string", zip(texts)), make_df(
        spark, "name string", zip([*names, None])
    )
    assert rows(find_most_similar(*input_dfs, 0.3)) == [
        (text, *find_best_match(text)) for text in texts
    ]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id * 37 % 1000 AS n", "IF(id % 3 = 0, 0, id % 50) AS city"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        global_df = assign_ids(df, ["n"], start=5)
        per_city_df = assign_ids(df, ["n"], scope=["city"])
    assert rows(global_df, "n", "gid") == [(n, n + 5) for n in range(1000)]
    city_counts = Counter()
    for city, _, gid in rows(per_city_df, "city", "n", "gid"):
        city_counts[city] += 1
        assert gid == city_counts[city]


def test_group_totals_join_splits_skewed_partition(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with spark_settings(spark, settings):
        skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
            "id", "IF(id % 4 = 0, id % 1000, 0) AS key"
        )
        totals_df = with_group_totals(skewed_df, ["key"], size="count(*)")
        assert max(row.size for row in totals_df.collect()) == 45_060
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def make_shifted_boxes(count):
    rng = random.Random(4)
    corners = [(rng.random() * 14, rng.random() * 6) for _ in range(count)]
    fixed_boxes = [
        (23, 0, 40, 5),
        (40, 5, 50, 9),
        (11, 8, 11.01, 8.01),
        (-99, -99, 99, 99),
        (200, 0, 210, 9),
    ]
    return dict(
        enumerate([*((x, y, x + 10, y + 10) for x, y in corners), *fixed_boxes])
    )


def boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
