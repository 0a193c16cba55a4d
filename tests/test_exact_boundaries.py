"""Tests for points and lines within rounding error of an edge, checked against exact rational arithmetic."""

import math
import random

from curbsight.functions.geometry import XY
from curbsight.functions.orientation import (
    compensated_orientation,
    cross_product,
    exact_side,
    sure_side,
)
from curbsight.operators.polygon_grid import PolygonGrid
from curbsight.schemas import POINT_TYPE
from tests.exact_geometry import location, orientation, segment_intersects_polygons
from tests.support import grid_point, make_df, rows

CASE_SCHEMA = f"gid bigint, case_no bigint, geom {POINT_TYPE}, addr_x double, addr_y double, req_x double, req_y double"


def interpolate_with_jitter(rng, a, b, fraction):
    return tuple(
        math.nextafter(u + (v - u) * fraction, 999, steps=rng.randrange(2))
        for u, v in zip(a, b)
    )


def test_orientation_of_nearly_collinear_points(spark):
    rng, triangles = random.Random(1), []
    for case_no in range(3000):
        scales = rng.choices([1e-9, 1, 90], k=2)
        a, b = (
            (rng.uniform(-scale, scale), rng.uniform(-scale, scale)) for scale in scales
        )
        if case_no % 5 == 0:
            b = (a[0] * -4, a[1] * -4)
            p = (a[0] / 1024, a[1] / 1024)
        else:
            p = interpolate_with_jitter(
                rng, a, b, rng.choice([0, 1, rng.uniform(-1, 2)])
            )
        triangles.append((case_no, a, b, p))
    vertices = [XY.of(name) for name in "abp"]
    df = make_df(
        spark, f"number int, a {POINT_TYPE}, b {POINT_TYPE}, p {POINT_TYPE}", triangles
    )
    sides_expr = f"array({exact_side(*vertices)}, {sure_side(*vertices)}, signum({cross_product(*vertices)})) AS sides"
    exact, fast_path, naive = zip(
        *(sides for _, sides in rows(df.selectExpr("number", sides_expr)))
    )
    expected = tuple(orientation(*triangle) for _, *triangle in triangles)
    assert exact == expected != naive
    assert all(
        side in (None, expected_side)
        for side, expected_side in zip(fast_path, expected)
    )


def test_compensated_orientation_resolves_boundary_points_without_exact_fallback(spark):
    rng, triangles = random.Random(3), []
    for case_no in range(3000):
        a, b = (
            (rng.randint(-999, 999) * 2.0**-24, rng.randint(-999, 999) * 2.0**-24)
            for _ in "ab"
        )
        point_on_edge = a, b, tuple(u + (v - u) / 3 for u, v in zip(a, b))
        line_through_vertex = (a[0] - 2e-5, a[1] - 9e-5), (a[0] + 6e-5, a[1] + 27e-5), a
        triangles.append(
            (case_no, *(point_on_edge if case_no % 2 else line_through_vertex))
        )
    vertices = [XY.of(name) for name in "abp"]
    df = make_df(
        spark, f"number int, a {POINT_TYPE}, b {POINT_TYPE}, p {POINT_TYPE}", triangles
    )
    for exprs in compensated_orientation(*vertices, "corrected"):
        df = df.selectExpr("*", *exprs)
    _, compensated, fast_path = zip(
        *rows(df.selectExpr("number", "corrected", sure_side(*vertices)))
    )
    assert compensated == tuple(orientation(*triangle) for _, *triangle in triangles)
    assert set(compensated) == {-1, 0, 1} and fast_path.count(None) > 1500
