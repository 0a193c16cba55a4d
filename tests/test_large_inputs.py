"""Tests for the query plans that limit shuffle and task size on large tables, using small tables and lowered thresholds."""

import re

import pyarrow.parquet as pq
import pytest

from curbsight.operators import (
    frames,
    integrity,
    nearest,
    pairing,
    polygon_grid,
    radius,
    similarity,
)
from curbsight.sources import scratch
from tests.support import grid_point, grid_box, make_df, rows, written_plans
from tests.test_nearest import (
    PROBE_POINTS,
    PROBES,
    TARGETS,
    SPARSE_TARGETS,
    reference_nearest_targets,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_TASK", 100)


def get_shuffle_partition_counts(plans, column):
    """Return the distinct partition counts the plans request when repartitioning by a column."""
    matches = re.findall(
        rf"hashpartitioning\({column}#[^)]* (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    return set(map(int, matches))


def compute_single_address_anchors(spark):
    """Return anchors for one address with a clear sight line to point 1 and a building blocking nearby point 2."""
    return pairing.Anchors(
        make_df(spark, "addresses", [(1, "1 ELM ST", grid_point(0, 40))]),
        make_df(
            spark,
            "request_points",
            [(1, 1, None, grid_point(0, 0)), (2, 1, None, grid_point(20, 0))],
        ),
        make_df(spark, "streets", [(1, "ELM ST")]),
        make_df(
            spark,
            "buildings",
            [(1, grid_box(-5, 35, 5, 45)), (2, grid_box(8, 18, 12, 22))],
        ),
        3734,
    )


def test_first_search_pass_ranks_without_probe_shuffle_and_respects_cell_range(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "MANY_TARGETS", 0)
    targets = [(1, "A", 456.0, 256.0), (2, "B", 230.0, 256.0), (3, "B", -129.0, 256.0)]
    grid = nearest.PointGrid(make_df(spark, TARGETS, targets), "target", ["name"])
    probes_df = make_df(
        spark, PROBES, [(1, "A", 256.0, 256.0), (2, "nowhere", 0.0, 0.0)]
    )
    with written_plans(spark) as plans:
        result_df = grid.nearest(probes_df, ["probe"], keep_positions=False)
    assert rows(result_df) == [(1, "A", 1, 200.0, 1)]
    assert len(plans) == 1 and not re.search(r"hashpartitioning\([^)]*probe#", plans[0])
    # The nearer target is just too far from this probe's cell to be indexed under it.
    assert rows(
        grid.nearest(make_df(spark, PROBES, [(3, "B", 50.0, 256.0)]), ["probe"]),
        "target",
    ) == [(3,)]


def test_sight_line_hit_counting_excludes_projected_endpoint_columns(spark):
    with written_plans(spark) as plans:
        pairs_df = compute_single_address_anchors(spark).judged_pairs(31.0, 150.0)
    assert rows(pairs_df.selectExpr("req_gid", "is_clear", "round(dist)")) == [
        (1, True, 56.0),
        (2, False, 59.0),
    ]
    hit_count_plans = [plan for plan in plans if "AS hits" in plan]
    assert len(hit_count_plans) == 2 and not re.search(
        r"\b[pt][xy]#", "".join(hit_count_plans)
    )


def test_anchors_bucket_large_buildings_layer_once(spark, monkeypatch):
    monkeypatch.setattr(polygon_grid, "MANY_EDGES", 0)
    with written_plans(spark) as plans:
        assert rows(compute_single_address_anchors(spark).seeds()) == [(1, 1)]
    assert any("curbsight_buckets" in plan for plan in plans)


def test_intermediate_tables_are_stored_compactly(spark):
    (file,) = scratch.materialize(spark.range(100_000, numPartitions=1)).inputFiles()
    column_metadata = (
        pq.read_metadata(file.removeprefix("file://")).row_group(0).column(0)
    )
    assert column_metadata.total_compressed_size < 2 * column_metadata.num_values


def test_long_range_search_repartitions_tiles_into_small_tasks(
    spark, monkeypatch, small_tasks
):
    monkeypatch.setattr(nearest, "FEW_BOX_TESTS", 0)
    grid = nearest.PointGrid(
        make_df(spark, TARGETS, SPARSE_TARGETS), "target", ["name"], k=3
    )
    with written_plans(spark) as plans:
        result_df = grid.nearest(
            make_df(spark, PROBES, PROBE_POINTS), ["probe"], keep_positions=False
        )
    expected = [
        (probe[0], rank, target)
        for probe in PROBE_POINTS
        for rank, (_, target) in enumerate(
            reference_nearest_targets(probe, SPARSE_TARGETS)[:3], 1
        )
    ]
    assert rows(result_df, "probe", "place", "target") == sorted(expected)
    assert min(
        get_shuffle_partition_counts(plans, "_tile_x")
    ) > frames.get_shuffle_partitions(spark)


def test_constraint_audit_avoids_key_broadcast_and_scales_partition_count(
    spark, small_tasks
):
    streets_df = make_df(
        spark,
        "streets",
        [
            (gid, "ELM ST", [[grid_point(0, 0), grid_point(1, 1)]])
            for gid in [7, *range(5000)]
        ],
    )
    points_df = make_df(
        spark,
        "request_points",
        [(gid, gid + 2, None, grid_point(0, 0)) for gid in range(5000)],
    )
    audit = integrity.ConstraintAudit(
        {"streets": streets_df, "request_points": points_df}
    )
    with written_plans(spark) as plans:
        violations_df = audit.summary(
            scratch.materialize(audit.offending_rows())
        ).where("violations > 0")
    assert rows(violations_df, "rule", "violations") == [
        ("foreign_key", 2),
        ("primary_key", 1),
    ]
    assert get_shuffle_partition_counts(plans, "gid") == {
        10
    } and get_shuffle_partition_counts(plans, "street_gid") == {20}
    assert not re.search("BroadcastHashJoin.*LeftAnti", plans[0])


def test_similarity_search_uses_sort_merge_join_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BROADCAST_POSTINGS", 0)
    texts_df = make_df(spark, "text string", [("elm st",), ("OAK",), ("ZZZ",)])
    names_df = make_df(spark, "name string", [("ELM ST",), ("ST ELM",), ("OAK ST",)])
    with written_plans(spark) as plans:
        result_df = scratch.materialize(
            similarity.find_most_similar(texts_df, names_df, 0.3)
        )
    assert rows(result_df) == [
        ("OAK", "OAK ST", 4 / 7),
        ("ZZZ", None, None),
        ("elm st", "ELM ST", 1.0),
    ]
    assert (
        "SortMergeJoin [gram#" in plans[-1]
        and "BroadcastHashJoin [gram#" not in plans[-1]
    )


def test_radius_search_refines_cells_without_rescanning_all_targets(spark):
    targets = [
        (1, "A", 100.0, 100.0),
        (2, "A", 111.0, 100.0),
        *((n, "A", n * 1000.0, 0.0) for n in range(3, 50)),
    ]
    targets_df = scratch.materialize(make_df(spark, TARGETS, targets))
    with written_plans(spark) as plans:
        result_df = radius.max_within_radius(
            make_df(spark, PROBES, [(1, "A", 99.0, 100.0)]),
            targets_df,
            10.0,
            "target",
            ["name"],
        )
    assert rows(result_df, "probe", "target") == [(1, 1)]
    targets_dir = targets_df.inputFiles()[0].split("/")[-2]
    search_plans = [plan for plan in plans if "undecided" in plan]
    assert [targets_dir in plan for plan in search_plans] == [True, False]


def test_intersection_aggregation_partition_count_scales_with_layer_size(
    spark, small_tasks
):
    buildings_df = make_df(
        spark,
        "buildings",
        [(n, grid_box(128 * n + 1, 1, 128 * n + 9, 9)) for n in range(1500)],
    )
    points_df = make_df(
        spark,
        "addresses",
        [(n, "", grid_point(128 * n + 5, 5 + 10 * (n % 2))) for n in range(1500)],
    )
    grid = polygon_grid.PolygonGrid(buildings_df.selectExpr("gid AS shape_gid", "geom"))
    with written_plans(spark) as plans:
        result_df = scratch.materialize(grid.join(points_df))
    assert rows(result_df) == [(n, n) for n in range(0, 1500, 2)]
    assert get_shuffle_partition_counts(plans, "gid") == {12}
