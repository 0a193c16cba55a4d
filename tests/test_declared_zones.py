"""Test shapefiles whose CRS is defined only by a .prj file, and file pruning by header bounding box."""

import math

import pytest

from curbsight.functions.geometry import XY
from curbsight.operators.layers import with_projected_feet
from curbsight.plans import ingest
from curbsight.settings import TRIAL_WINDOW, CitySettings
from curbsight.sources.clustered import BoundingBox
from curbsight.sources.delivery import SHAPEFILE, Delivery
from curbsight.sources.prj import PrjError, get_projections_by_dataset, parse_prj
from curbsight.sources.tables import TableFolder
from tests.exact_geometry import shift_to_wgs84
from tests.files import NAD83_PRJ, OHIO_NORTH_PRJ, UTM_17_PRJ
from tests.support import assert_tables_equal, rows, values
from tests.test_delivery import NULL_SHAPE, encode_point_shape, write_shapefile

NAD27 = (6378206.4, 294.9786982)
WEST = (-8, 160, 176)


def make_geographic_wkt(ellipsoid, datum_shift=None, primem=0, unit=math.radians(1)):
    towgs84 = f",TOWGS84[{','.join(map(str, datum_shift))}]" if datum_shift else ""
    datum = f'DATUM["d",SPHEROID["s",{ellipsoid[0]},{ellipsoid[1]}]{towgs84}]'
    return f'GEOGCS["g (old)",{datum},PRIMEM["p",{primem}],UNIT["u",{unit}]]'


def make_projected_wkt(geographic_wkt, method, unit, **parameters):
    parameters_wkt = ",".join(
        f'PARAMETER["{name}",{value}]' for name, value in parameters.items()
    )
    return f'PROJCS["p",{geographic_wkt},UNIT["u",{unit}],PROJECTION["{method}"],{parameters_wkt}]'


def degrees(whole_degrees, minutes, seconds):
    return math.copysign(
        abs(whole_degrees) + minutes / 60 + seconds / 3600, whole_degrees
    )


# Worked examples from EPSG Guidance Note 7-2: (CRS WKT, point in that CRS, expected longitude and latitude).
EXAMPLES = {
    "jamaica": (
        make_projected_wkt(
            make_geographic_wkt(NAD27, WEST),
            "Lambert_Conformal_Conic_1SP",
            1,
            latitude_of_origin=18,
            central_meridian=-77,
            scale_factor=1,
            false_easting=250000,
            false_northing=150000,
        ),
        (255966.58, 142493.51),
        shift_to_wgs84(degrees(-76, 56, 37.26), degrees(17, 55, 55.80), *NAD27, WEST),
    ),
    "suffolk": (
        make_projected_wkt(
            make_geographic_wkt((6377563.396, 299.32496), (375, -111, 431)),
            "Transverse Mercator",
            1,
            latitude_of_origin=49,
            central_meridian=-2,
            scale_factor=0.9996012717,
            false_easting=400000,
            false_northing=-100000,
        ),
        (577274.99, 69740.50),
        shift_to_wgs84(0.5, 50.5, 6377563.396, 299.32496, (375, -111, 431)),
    ),
    "texas": (
        make_projected_wkt(
            make_geographic_wkt(NAD27, WEST),
            "Lambert_Conformal_Conic_2SP",
            1200 / 3937,
            latitude_of_origin=degrees(27, 50, 0),
            central_meridian=-99,
            standard_parallel_1=degrees(28, 23, 0),
            standard_parallel_2=degrees(30, 17, 0),
            false_easting=2000000,
            false_northing=0,
        ),
        (2963503.91, 254759.80),
        shift_to_wgs84(-96, 28.5, *NAD27, WEST),
    ),
    "turned": (
        make_geographic_wkt((6378135, 298.26), (0, 0, 4.5, 0, 0, 0.554, 0.219)),
        (4, 55),
        (degrees(4, 0, 0.554), degrees(55, 0, 0.090)),
    ),
}
# Deliberately invalid .prj contents, keyed by expected quarantine reason.
INVALID_PRJS = {
    "bad_parameter": OHIO_NORTH_PRJ.replace("41.7", "-40.43333333333333"),
    "missing_parameter": UTM_17_PRJ.replace("central_meridian", "other"),
    "no_datum_shift": make_geographic_wkt(NAD27),
    "no_prj": None,
    "unreadable_prj": UTM_17_PRJ[:40],
    "unsupported_projection": UTM_17_PRJ.replace("Transverse_Mercator", "Albers"),
}


def write_address_shapefile(dataset_dir, wkt, *points, bounds=(0, 0, 0, 0)):
    shapes = [
        *(("here", encode_point_shape(*point)) for point in points),
        ("nowhere", NULL_SHAPE),
    ]
    write_shapefile(dataset_dir / "addresses", shapes, bounds=bounds)
    if wkt:
        (dataset_dir / "addresses.prj").write_text(wkt)


def test_unregistered_crs_matches_epsg_examples_and_supports_measurement(
    spark, tmp_path
):
    grads_case = (
        make_geographic_wkt(
            (6378137, 298.257223563), primem=2.33722917, unit=math.pi / 200
        ),
        (10, 50),
        (11.33722917, 45),
    )
    cases = {"in_grads": grads_case, **EXAMPLES}
    store = TableFolder(spark, tmp_path / "out")
    for name, (wkt, point, *_) in (
        cases | {reason: (wkt, (1, 1)) for reason, wkt in INVALID_PRJS.items()}
    ).items():
        write_address_shapefile(tmp_path / "in" / name, wkt, point)
    actual_rows = rows(
        ingest.import_declared_zones(spark, str(tmp_path / "in"), store.path)
    )
    assert [row[2:5] for row in actual_rows[::2]] == [
        (name == "texas", *(pytest.approx(value, abs=3e-7) for value in case[2]))
        for name, case in cases.items()
    ]
    assert {row[3:] for row in actual_rows[1::2]} == {(None,) * 4}
    assert rows(store.read("import_quarantine"), "dataset", "outcome") == [
        (reason, reason) for reason in INVALID_PRJS
    ]

    ((dataset, crs),) = get_projections_by_dataset(
        store.read("declared_systems")
    ).items()
    imported_df = store.read("imported_addresses").where(
        f"dataset = '{dataset}' AND geom IS NOT NULL"
    )
    projected_df = with_projected_feet(imported_df, CitySettings(crs).crs, XY("x", "y"))
    assert rows(projected_df, "x", "y") == [
        pytest.approx(EXAMPLES["texas"][1], abs=0.02)
    ]


@pytest.mark.parametrize(
    "text", ["", "]]", 'GEOGCS["g"]', NAD83_PRJ.replace("6378137.0", '"far"')]
)
def test_malformed_wkt_raises_prj_error(text):
    with pytest.raises(PrjError):
        parse_prj(text)


def test_windowed_read_matches_filtered_full_import(spark, medium_sample):
    actual_df, full_df = (
        job(spark, medium_sample)
        for job in (ingest.read_delivery_window, ingest.import_shapefiles)
    )
    expected_df = full_df.where(
        BoundingBox(*TRIAL_WINDOW).meets(XY.named("min"), XY.named("max"))
    )
    assert_tables_equal(actual_df, expected_df.drop("pieces", "vertices"))
    assert 0 < expected_df.count() < full_df.count()


def test_prunes_distant_shapefiles_unless_reprojected_bbox_intersects_window(
    spark, tmp_path
):
    # After reprojection, this bounding box's top edge reaches latitude 41.588 mid-edge but is below 41.58 at both corners.
    write_address_shapefile(
        tmp_path / "wide",
        OHIO_NORTH_PRJ,
        (1968500, 700000),
        bounds=(1500000, 600000, 2400000, 700000),
    )
    write_address_shapefile(
        tmp_path / "far", NAD83_PRJ, (-82.5, 41.0), bounds=(-82.6, 40.9, -82.4, 41.1)
    )
    write_address_shapefile(
        tmp_path / "texas", *EXAMPLES["texas"][:2], bounds=EXAMPLES["texas"][1] * 2
    )
    write_address_shapefile(
        tmp_path / "corner", NAD83_PRJ, (-82.0, 41.6), bounds=(-82.0, 41.6) * 2
    )
    write_address_shapefile(tmp_path / "unboxed", NAD83_PRJ, (-82.5, 41.59), (9, 9))
    window = BoundingBox(-83, 41.585, -82, 41.6)
    features_df = Delivery(spark, str(tmp_path)).features([SHAPEFILE], near=window)
    assert set(values(features_df, "dataset")) == {"corner", "unboxed", "wide"}
    assert rows(
        ingest.read_delivery_window(spark, str(tmp_path), window),
        "file_path",
        "record_no",
    ) == [(f"{name}/addresses.shp", 1) for name in ("corner", "unboxed", "wide")]
