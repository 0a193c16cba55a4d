"""Tests for map projections, using reference coordinates and round trips."""

import pytest

from curbsight.functions.geometry import XY
from curbsight.functions.projection import (
    WGS84_SRID,
    Ellipsoid,
    LambertConic,
    PerRowProjection,
    TransverseMercator,
    local_projection,
)
from curbsight.operators.layers import reproject, with_lon_lat, with_projected_xy
from curbsight.schemas import POINT_TYPE
from curbsight.sources.prj import projection_from_prj
from tests.files import NAD83_PRJ, UTM_17_PRJ
from tests.support import grid_box, make_df, grid_ring, rows

# The ellipsoid of the worked examples in Snyder (1987).
CLARKE_1866 = Ellipsoid(6378206.4, 1 - (1 - 0.00676866) ** 0.5)


@pytest.mark.parametrize(
    ("crs", "lon_lat", "expected", "tolerance"),
    [
        (
            LambertConic(23, -96, (33, 45), ellipsoid=CLARKE_1866),
            (-75.0, 35.0),
            (1894410.9, 1564649.5),
            0.1,
        ),
        (
            TransverseMercator(0, -75, 0.9996, ellipsoid=CLARKE_1866),
            (-73.5, 40.5),
            (127106.5, 4484124.4),
            0.1,
        ),
        (
            TransverseMercator(30, -85, 0.9999, 200.0, 700.0),
            (-85.0, 30.0),
            (200.0, 700.0),
            1e-6,
        ),
        (3734, (-81.75, 41.375), (2174335.223, 623276.494), 1e-3),
        (2270, (-120.5, 41 + 40 / 60), (4921259.843, 0.0), 1e-6),
    ],
)
def test_forward_and_inverse_projection_match_reference_coordinates(
    spark, crs, lon_lat, expected, tolerance
):
    projected_df = with_projected_xy(
        make_df(spark, f"geom {POINT_TYPE}", [(lon_lat,)]), crs, XY("x", "y")
    )
    row = with_lon_lat(projected_df, crs, XY("lon", "lat"), XY("x", "y")).first()
    assert (row.x, row.y) == pytest.approx(expected, abs=tolerance)
    assert (row.lon, row.lat) == pytest.approx(lon_lat, abs=1e-11)


@pytest.mark.parametrize("crs", [3734, 2270, 3747])
def test_reprojection_round_trip_preserves_polygons(spark, crs):
    records = [
        (
            1,
            [
                [grid_ring(0, 0, 90, 90), grid_ring(9, 9, 20, 20)],
                *grid_box(500, 0, 900, 70),
            ],
        ),
        (2, None),
    ]
    buildings_df = make_df(spark, "buildings", records)
    round_trip_df = reproject(reproject(buildings_df, WGS84_SRID, crs), crs, WGS84_SRID)
    assert rows(
        round_trip_df.selectExpr("gid", "transform(geom, rings -> size(rings))")
    ) == [(1, [2, 1]), (2, None)]
    before, after = (
        df.selectExpr("inline(flatten(flatten(geom)))").collect()
        for df in (buildings_df, round_trip_df)
    )
    assert [tuple(vertex) for vertex in after] == [
        pytest.approx(tuple(vertex), abs=1e-11) for vertex in before
    ]


def test_per_row_projection_uses_srid_column(spark):
    points_df = make_df(
        spark,
        f"srid int, geom {POINT_TYPE}",
        [(srid, (-81.0, 41.0)) for srid in (3747, 4326, 9999, None)],
    )
    projected_df = with_projected_xy(
        points_df, PerRowProjection("srid", (3747, 4326)), XY("x", "y")
    )
    assert rows(projected_df, "srid", "x") == [
        (3747, 500000.0),
        (4326, -81.0),
        (9999, None),
        (None, None),
    ]


@pytest.mark.parametrize("crs", [9999, WGS84_SRID])
def test_local_projection_rejects_unknown_or_geographic_crs(crs):
    with pytest.raises(ValueError):
        local_projection(crs)


def test_projection_from_prj_matches_srid_lookup():
    assert projection_from_prj(UTM_17_PRJ) == local_projection(3747)


@pytest.mark.parametrize(
    "text",
    [
        NAD83_PRJ,
        UTM_17_PRJ.replace("Transverse_Mercator", "Albers"),
        UTM_17_PRJ.replace("scale_factor", "other"),
    ],
    ids=["not projected", "other method", "missing parameter"],
)
def test_unsupported_prj_is_rejected(text):
    with pytest.raises(ValueError):
        projection_from_prj(text)
