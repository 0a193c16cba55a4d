"""Test the grid-based spatial join against hand-computed cases and brute force on degenerate geometries."""

import math
import random

import pytest

from curbsight.functions.geometry import XY, make_line, make_point
from curbsight.operators import polygon_grid
from curbsight.operators.polygon_grid import PolygonGrid, Segments
from curbsight.operators.spatial_join import spatial_join
from curbsight.operators.zones import clip_to_neighborhoods
from curbsight.plans import geometry_sql as sql
from curbsight.schemas import POINT_TYPE
from curbsight.sources.tables import read_tables
from tests.support import (
    GRID_STEP_DEGREES,
    grid_point,
    grid_box,
    make_df,
    path,
    grid_ring,
    rows,
    query_duckdb,
    values,
    write_tables,
)

POINTS_SCHEMA = f"gid bigint, geom {POINT_TYPE}"
COURTYARD_HOUSE = [[grid_ring(0, 0, 10, 10), grid_ring(3, 3, 7, 7)]]


@pytest.fixture(scope="module")
def jumble(spark, tmp_path_factory):
    """Write random layers on a coarse grid so many geometries share vertices and edges. Some have zero length or area."""
    rng = random.Random(7)

    def random_coords(count, spread):
        x = rng.randrange(-20, 20)
        y = rng.randrange(-20, 20)
        return [
            (8 * (x + rng.randint(0, spread)), 8 * (y + rng.randint(0, spread)))
            for _ in range(count)
        ]

    def random_polygon():
        first, second, third = random_coords(3, rng.choice([1, 3, 12]))
        x, y = first
        with_hole = [
            grid_ring(x, y, x + 64, y + 64),
            grid_ring(x + 8, y + 8, x + 48, y + 48),
        ]
        return rng.choice(
            [
                [path(first, second, third, first)],
                [grid_ring(*first, *second)],
                with_hole,
            ]
        )

    zigzag = path(
        *((8 * i, 16 * (i % 2)) for i in range(-20, 21)),
        (160, -80),
        (-160, -80),
        (-160, 0),
    )
    buildings = [
        (gid, [random_polygon() for _ in range(rng.choice([1, 1, 2]))])
        for gid in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("jumble"),
        buildings=[*buildings, (60, [[zigzag]]), (61, None), (62, buildings[0][1])],
        addresses=[
            (gid, "", grid_point(*random_coords(1, 3)[0])) for gid in range(300)
        ],
        streets=[
            (
                gid,
                "",
                [
                    path(*random_coords(rng.randint(2, 20), gid % 9)),
                    path(*random_coords(2, 1)),
                ],
            )
            for gid in range(80)
        ],
    )


@pytest.mark.parametrize(
    ("cell", "broadcast_edges"),
    [
        (GRID_STEP_DEGREES / 2, 0),
        (16 * GRID_STEP_DEGREES, 0),
        (512 * GRID_STEP_DEGREES, 100_000),
    ],
)
@pytest.mark.parametrize("layer", ["addresses", "streets", "buildings"])
def test_join_matches_brute_force_at_any_cell_size(
    spark, jumble, monkeypatch, layer, cell, broadcast_edges
):
    sql_by_layer = {
        "addresses": sql.points_in_polygons("addresses", "buildings"),
        "streets": sql.segments_intersecting_polygons(
            sql.line_segments("streets"), "buildings"
        ),
        "buildings": sql.intersecting_polygons("buildings", "buildings"),
    }
    monkeypatch.setattr(polygon_grid, "BROADCAST_EDGES", broadcast_edges)
    joined_df = spatial_join(*read_tables(spark, jumble, layer, "buildings"), cell=cell)
    assert rows(joined_df, "gid", "other_gid") == rows(
        query_duckdb(jumble, f"FROM {sql_by_layer[layer]}")
    )


def test_long_segments_find_all_intersections_when_skipping_empty_cells(
    spark, jumble, monkeypatch
):
    monkeypatch.setattr(polygon_grid, "FEW_CELLS", 0)
    rng = random.Random(3)
    endpoints = [
        [
            grid_point(rng.randint(-extent, extent), rng.randint(-extent, extent))
            for extent in (160, 40_000)
        ]
        for _ in range(40)
    ]
    segments = [
        (gid, *start, *end)
        for gid, (start, end) in enumerate(
            [*endpoints, *(pair[::-1] for pair in endpoints)]
        )
    ]
    (buildings_df,) = read_tables(spark, jumble, "buildings")
    segments_df = make_df(
        spark, "gid bigint, x1 double, y1 double, x2 double, y2 double", segments
    )
    grid = PolygonGrid(
        buildings_df.withColumnRenamed("gid", "shape_gid"), 2 * GRID_STEP_DEGREES
    )
    values_sql = ", ".join(
        f"({gid}, {', '.join(f'{value!r}e0' for value in coords)})"
        for gid, *coords in segments
    )
    expected = query_duckdb(
        jumble,
        f"FROM {sql.segments_intersecting_polygons(f'(VALUES {values_sql}) t(gid, x1, y1, x2, y2)', 'buildings')}",
    )
    assert rows(
        grid.join_segments(
            Segments(segments_df, XY("x1", "y1"), XY("x2", "y2")), ["gid"]
        )
    ) == rows(expected)


@pytest.mark.parametrize(
    ("at_most", "join"), [(300, "BroadcastHashJoin"), (math.inf, "SortMergeJoin")]
)
def test_large_layer_is_not_shuffled_for_few_points(
    spark, jumble, monkeypatch, at_most, join
):
    monkeypatch.setattr(polygon_grid, "BROADCAST_EDGES", 0)
    points_df, buildings_df = read_tables(spark, jumble, "addresses", "buildings")
    joined_df = PolygonGrid(buildings_df.withColumnRenamed("gid", "shape_gid")).join(
        points_df, at_most=at_most
    )
    assert join in joined_df._jdf.queryExecution().sparkPlan().toString()
    assert rows(joined_df) == rows(
        query_duckdb(jumble, f"FROM {sql.points_in_polygons('addresses', 'buildings')}")
    )


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    coords = [(1, 1), (0, 5), (10, 10), (3, 5), (5, 5), (11, 5)]
    points_df = make_df(spark, POINTS_SCHEMA, [*enumerate(path(*coords)), (6, None)])
    house_df = make_df(spark, "buildings", [(9, COURTYARD_HOUSE)])
    assert values(spatial_join(points_df, house_df, "semi")) == [0, 1, 2, 3]
    assert values(spatial_join(points_df, house_df, "anti")) == [4, 5, 6]
    assert rows(spatial_join(points_df, house_df, "left"), "gid", "other_gid")[3:5] == [
        (3, 9),
        (4, None),
    ]


def test_polygons_intersect_by_edge_vertex_crossing_or_containment(spark):
    intersecting = [
        grid_box(10, 0, 20, 10),
        grid_box(10, 10, 12, 12),
        grid_box(-5, 1, 15, 2),
        grid_box(1, 1, 2, 2),
        grid_box(-900, -900, 900, 900),
    ]
    disjoint = [grid_box(11, 0, 12, 1), grid_box(4, 4, 6, 6)]
    candidates_df = make_df(spark, "buildings", enumerate(intersecting + disjoint))
    house_df = make_df(spark, "buildings", [(9, COURTYARD_HOUSE)])
    assert values(spatial_join(candidates_df, house_df, "semi")) == list(
        range(len(intersecting))
    )


def test_outlier_vertex_does_not_explode_grid_cell_count(spark):
    sliver = [[[grid_point(0, 0), grid_point(0, 100), (0.0, 0.0), grid_point(0, 0)]]]
    points_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(1, grid_point(5, 50)), (2, grid_point(-5, 50)), (3, (0.0, 0.0))],
    )
    assert values(
        spatial_join(
            points_df,
            make_df(spark, "buildings", [(1, sliver)]),
            "semi",
            cell=16 * GRID_STEP_DEGREES,
        )
    ) == [1, 3]


def test_points_intersect_only_equal_points(spark):
    left_df = make_df(
        spark, POINTS_SCHEMA, [(1, grid_point(0, 0)), (2, grid_point(0, 1)), (3, None)]
    )
    right_df = make_df(spark, POINTS_SCHEMA, [(7, grid_point(0, 0)), (8, None)])
    assert rows(spatial_join(left_df, right_df), "gid", "other_gid") == [(1, 7)]


def test_clipping_duplicates_boundary_features_only_with_fan_out(spark):
    neighborhoods_df = make_df(
        spark,
        "neighborhoods",
        [(1, "West", grid_box(0, 0, 10, 10)), (2, "East", grid_box(10, 0, 20, 10))],
    )
    lines_df = (
        make_df(
            spark,
            "gid bigint, x double, y double",
            [(1, *grid_point(10, 5)), (2, *grid_point(30, 5)), (3, None, 0.0)],
        )
        .withColumn("spot", make_point("x", "y"))
        .select("gid", make_line("spot", "spot").alias("geom"))
    )
    assert values(clip_to_neighborhoods(lines_df, neighborhoods_df)) == [1]
    assert values(clip_to_neighborhoods(lines_df, neighborhoods_df, fan_out=True)) == [
        1,
        1,
    ]
