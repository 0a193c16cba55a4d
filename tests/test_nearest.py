"""Tests for nearest-neighbour and radius searches against a brute-force reference."""

import math
import random

import pytest

from curbsight.operators import nearest
from curbsight.operators.nearest import PointGrid, DistanceTolerance, prune_targets
from curbsight.operators.radius import max_within_radius, radius_join
from tests.support import make_df, rows

PROBES = "probe bigint, name string, px double, py double"
TARGETS = "target bigint, name string, tx double, ty double"


def generate_point_clusters(seed, *clusters):
    """Generate random (id, name, x, y) rows, sampling one lattice per (count, centre, step, size) cluster."""
    rng = random.Random(seed)
    points = [
        (
            rng.choice("AB"),
            centre + step * rng.randint(-size, size),
            step * rng.randint(-size, size),
        )
        for count, centre, step, size in clusters
        for _ in range(count)
    ]
    rng.shuffle(points)
    return [(point_id, *point) for point_id, point in enumerate(points)]


SPARSE_TARGETS = generate_point_clusters(1, (300, 0.0, 30.0, 40), (40, 5e6, 500.0, 30))
# Skewed data: many coincident points, and a cluster far too dense to join pairwise with its probes.
DENSE_TARGETS = generate_point_clusters(
    2, (100, 0.0, 30.0, 40), (700, 90.0, 0.0, 0), (1500, -400.0, 0.01, 400)
)
PROBE_POINTS = [
    *generate_point_clusters(
        3, (150, 0.0, 15.0, 200), (40, -400.0, 0.5, 20), (30, 3e6, 1e5, 200)
    ),
    (-1, "nowhere", 0.0, 0.0),
]


@pytest.fixture(
    params=[0, math.inf],
    ids=["through every size of box", "straight to the smallest boxes"],
)
def far_search(request, monkeypatch):
    monkeypatch.setattr(nearest, "FEW_BOX_TESTS", request.param)


def reference_nearest_targets(probe, targets, max_distance=math.inf):
    """Return (distance, target id) for same-name targets within max_distance of the probe, nearest first."""
    candidates = [
        (math.dist(probe[2:], target[2:]), target[0])
        for target in targets
        if target[1] == probe[1]
    ]
    return sorted(
        (pair for pair in candidates if pair[0] <= max_distance),
        key=lambda pair: (round(pair[0], 6), pair[1]),
    )


@pytest.mark.parametrize(
    ("targets", "k", "limit", "reach"),
    [
        (SPARSE_TARGETS, 1, math.inf, 128.0),
        (SPARSE_TARGETS, 3, math.inf, 8.0),
        (SPARSE_TARGETS, 2, 150.0, 128.0),
        (SPARSE_TARGETS, 1, 900.0, 16.0),
        (SPARSE_TARGETS[:3], 3, math.inf, 128.0),
        (DENSE_TARGETS, 1, math.inf, 128.0),
        (DENSE_TARGETS, 3, 100.0, 128.0),
    ],
    ids=[
        "nearest",
        "three",
        "near limit",
        "far limit",
        "too few",
        "crowds",
        "crowds within limit",
    ],
)
def test_knn_search_matches_brute_force(spark, far_search, targets, k, limit, reach):
    grid = PointGrid(
        make_df(spark, TARGETS, targets), "target", ["name"], k, limit, reach
    )
    expected = [
        (probe[0], rank, target)
        for probe in PROBE_POINTS
        for rank, (_, target) in enumerate(
            reference_nearest_targets(probe, targets, limit)[:k], 1
        )
    ]
    assert rows(
        grid.nearest(make_df(spark, PROBES, PROBE_POINTS), ["probe"]),
        "probe",
        "place",
        "target",
    ) == sorted(expected)


def test_distance_ties_at_six_decimals_resolve_to_lowest_id(spark):
    targets = [
        (2, "A", 5.0, 0.0),
        (1, "A", -5.0000002, 0.0),
        (4, "B", 127.9999999, 0.0),
        (3, "B", -128.0000001, 0.0),
    ]
    probes_df = make_df(
        spark, PROBES, [(1, "A", 0.0, 0.0), (2, "B", 0.0, 0.0), (3, None, 0.0, 0.0)]
    )
    grid = PointGrid(make_df(spark, TARGETS, targets), "target", ["name"])
    result_df = grid.nearest(probes_df, ["probe"], keep_unmatched=True)
    assert rows(result_df, "probe", "target") == [(1, 1), (2, 3), (3, None)]


def test_approximate_search_stays_within_tolerance(spark, far_search):
    grid = PointGrid(make_df(spark, TARGETS, SPARSE_TARGETS), "target", ["name"])
    result_df = grid.nearest(
        make_df(spark, PROBES, PROBE_POINTS), ["probe"], DistanceTolerance(1.1, 10.0)
    )
    matches = {
        probe_id: (dist, target)
        for probe_id, dist, target in rows(result_df, "probe", "dist", "target")
    }
    assert len(matches) == result_df.count() == len(PROBE_POINTS) - 1
    for probe in PROBE_POINTS[:-1]:
        candidates, (dist, target) = (
            reference_nearest_targets(probe, SPARSE_TARGETS),
            matches[probe[0]],
        )
        assert (pytest.approx(dist), target) in candidates
        assert dist <= 1.1 * candidates[0][0] + 10


def test_dense_cluster_adds_no_joins_for_distant_probes(spark, monkeypatch):
    monkeypatch.setattr(nearest, "FEW_BOX_TESTS", 0)
    locations_df = make_df(spark, PROBES, [(1, "A", 6e6, 0.0)]).drop("probe")

    def count_joins(targets):
        result_df = PointGrid(
            make_df(spark, TARGETS, targets), "target", ["name"]
        )._search_boxes(locations_df, 1, nearest.EXACT)
        return result_df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    assert count_joins(
        [
            *SPARSE_TARGETS,
            *((-1 - point_id, *point) for point_id, *point in DENSE_TARGETS),
        ]
    ) <= count_joins(SPARSE_TARGETS)


def test_prune_targets_preserves_nearest_neighbours(spark):
    probes = generate_point_clusters(5, (30, 1500.0, 10.0, 20))
    remaining_targets = rows(
        prune_targets(
            make_df(spark, TARGETS, SPARSE_TARGETS),
            make_df(spark, PROBES, probes),
            ["name"],
        )
    )
    assert len(remaining_targets) < len(SPARSE_TARGETS) / 2
    assert [
        reference_nearest_targets(probe, remaining_targets)[0] for probe in probes
    ] == [reference_nearest_targets(probe, SPARSE_TARGETS)[0] for probe in probes]


@pytest.mark.parametrize("radius", [0.0, 75.0])
def test_radius_join_includes_boundary(spark, radius):
    _, name, x, y = SPARSE_TARGETS[0]
    probes = [*PROBE_POINTS, (-2, name, x + radius, y)]
    joined_df = radius_join(
        make_df(spark, PROBES, probes),
        make_df(spark, TARGETS, SPARSE_TARGETS),
        radius,
        ["name"],
    )
    expected = [
        (probe[0], target, dist)
        for probe in probes
        for dist, target in reference_nearest_targets(probe, SPARSE_TARGETS, radius)
    ]
    assert radius in [dist for *_, dist in expected]
    assert rows(joined_df, "probe", "target") == sorted(pair[:2] for pair in expected)


def test_max_within_radius_matches_brute_force(spark):
    result_df = max_within_radius(
        make_df(spark, PROBES, PROBE_POINTS),
        make_df(spark, TARGETS, DENSE_TARGETS),
        6.0,
        "target",
        ["name"],
    )
    targets_by_probe = {
        probe[0]: [
            target for _, target in reference_nearest_targets(probe, DENSE_TARGETS, 6.0)
        ]
        for probe in PROBE_POINTS
    }
    assert dict(rows(result_df, "probe", "target")) == {
        probe_id: max(target_ids)
        for probe_id, target_ids in targets_by_probe.items()
        if target_ids
    }
