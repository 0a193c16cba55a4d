"""Tests for reading directories of raw files, using test files built byte by byte."""

import json
import struct

import pytest

from curbsight.plans import ingest
from curbsight.session import spark_settings
from curbsight.settings import FieldMapping
from curbsight.sources.delivery import GEOJSON, Delivery
from curbsight.sources.shapefile import read_shapefiles
from curbsight.sources.tables import TableFolder
from tests.files import (
    NAD83_PRJ,
    OHIO_NORTH_PRJ,
    UTM_17_PRJ,
    make_feature_line,
    write_geojson,
)
from tests.support import (
    grid_point,
    grid_box,
    path,
    grid_ring,
    rows,
    values,
    write_tables,
)

NULL_SHAPE = struct.pack("<i", 0)


def encode_point_shape(x, y):
    return struct.pack("<i2d", 1, x, y)


def encode_multipart_shape(shape_type, *parts):
    offsets = [sum(map(len, parts[:index])) for index in range(len(parts))]
    coords = [coord for vertices in parts for vertex in vertices for coord in vertex]
    return struct.pack(
        f"<i32x2i{len(offsets)}i{len(coords)}d",
        shape_type,
        len(offsets),
        len(coords) // 2,
        *offsets,
        *coords,
    )


def write_shapefile(stem, records, deleted=(), bounds=(0, 0, 0, 0)):
    """Write a shapefile with a single text field, NAME, from (name, encoded shape) pairs."""
    shp_body = shx_body = dbf_body = b""
    for record_no, (name, shape) in enumerate(records, 1):
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(shape) // 2)
        shp_body += struct.pack(">2i", record_no, len(shape) // 2) + shape
        dbf_body += (b"*" if record_no in deleted else b" ") + name.encode().ljust(12)
    stem.parent.mkdir(parents=True, exist_ok=True)
    for extension, body in ((".shp", shp_body), (".shx", shx_body)):
        header = struct.pack(">i20xi8x", 9994, 50 + len(body) // 2) + struct.pack(
            "<4d32x", *bounds
        )
        stem.with_suffix(extension).write_bytes(header + body)
    dbf_header = struct.pack(
        "<B3xIHH20x11sc4xB15x", 3, len(records), 65, 13, b"NAME", b"C", 12
    )
    stem.with_suffix(".dbf").write_bytes(dbf_header + b"\r" + dbf_body)


@pytest.mark.parametrize("records_per_slice", [2, 100])
def test_record_numbers_are_preserved_across_slices(spark, tmp_path, records_per_slice):
    # The sixth record is intentionally truncated.
    shapes = [
        encode_point_shape(1, 2),
        NULL_SHAPE,
        encode_point_shape(3, 4),
        encode_point_shape(5, 6),
        encode_multipart_shape(3, path((0, 0), (1, 1))),
        b"\5\0\0\0",
    ]
    write_shapefile(
        tmp_path / "town" / "addresses",
        list(zip([" Peña ", "", "c", "d", "e", "f"], shapes)),
        deleted=[3, 4],
    )
    records_df = read_shapefiles(
        Delivery(spark, tmp_path, 4326).files, records_per_slice
    )
    assert rows(records_df, "record_no", "attributes.NAME", "outcome", "kind") == [
        (1, "Peña", "loaded", "point"),
        (2, None, "no_geometry", None),
        (5, "e", "loaded", "lines"),
        (6, "f", "bad_geometry", None),
    ]


def test_invalid_shapefiles_are_quarantined_and_holes_are_assigned_to_shells(
    spark, tmp_path
):
    rings = [
        grid_ring(0, 0, 9, 9),
        grid_ring(20, 0, 29, 9),
        grid_ring(2, 2, 4, 4)[::-1],
    ]
    input_dir = tmp_path / "in box"
    store = TableFolder(spark, tmp_path / "out")
    for dataset in ("sound", "incomplete", "cut", "empty", "unplaced"):
        write_shapefile(
            input_dir / dataset / "buildings",
            [("house", encode_multipart_shape(5, *rings))],
        )
    # Intentionally delete or corrupt these files.
    (input_dir / "incomplete/buildings.dbf").unlink()
    (input_dir / "cut/buildings.shp").write_bytes(
        (input_dir / "cut/buildings.shp").read_bytes()[:-1]
    )
    (input_dir / "empty/buildings.dbf").write_bytes(b"\3")

    srids = {
        "sound/buildings": 4326,
        "sound": 3734,
        "incomplete": 4326,
        "cut": 4326,
        "empty": 4326,
    }
    imported_df = ingest.import_shapefiles(spark, str(input_dir), store.path, srids)
    summary = rows(imported_df, "file_path", "attributes", "pieces", "vertices")
    assert summary == [("sound/buildings.shp", "NAME=house", 2, 15)]
    (building,) = store.read("imported_buildings").collect()
    assert [
        [list(map(tuple, ring)) for ring in polygon] for polygon in building.geom
    ] == [rings[::2], rings[1:2]]
    assert rows(store.read("import_quarantine"), "dataset", "outcome") == [
        ("cut", "truncated"),
        ("empty", "truncated"),
        ("incomplete", "missing_file"),
        ("unplaced", "bad_srid"),
    ]


def test_every_non_blank_geojson_line_gets_an_outcome(spark, tmp_path):
    valid_line = make_feature_line("Point", [1, 2, 99])
    # Synthetic (line, expected outcome) cases, most of them intentionally malformed.
    cases = [
        (f"\N{ZERO WIDTH NO-BREAK SPACE}{valid_line}\r", "loaded"),
        (" \r", None),
        (valid_line[:-1], "bad_json"),
        (valid_line + valid_line, "bad_json"),
        (f"{valid_line},{valid_line}", "bad_json"),
        (f"[{valid_line}]", "bad_json"),
        (valid_line.replace('"', "'"), "bad_json"),
        ("null", "bad_json"),
        ("{}", "no_geometry"),
        (json.dumps({"geometry": None, "properties": None}), "no_geometry"),
        (json.dumps({"geometry": 7}), "bad_geometry"),
        (make_feature_line("MultiPoint", [[1, 2]]), "bad_geometry"),
        (make_feature_line("Point", []), "bad_geometry"),
        (make_feature_line("Point", ["1", "2"]), "bad_geometry"),
        (make_feature_line("Point", [[1, 2]]), "bad_geometry"),
        (make_feature_line("LineString", [[1, 2]]), "bad_geometry"),
        (make_feature_line("MultiLineString", []), "bad_geometry"),
        (make_feature_line("Polygon", [grid_ring(0, 0, 5, 5)[:-1]]), "bad_geometry"),
        (make_feature_line("MultiPolygon", grid_box(0, 0, 5, 5) * 2), "loaded"),
    ]
    truncated_utf8 = '\n{"name": "Peña'.encode()[:-2]
    content = "\n".join(line for line, _ in cases).encode() + truncated_utf8
    files = [
        ("a/x.geojsonl", "a", "x", 4326, content),
        ("b/x.geojsonl", "b", "x", None, b"\n?"),
    ]
    imported_df = ingest.import_dataset_layers(
        spark, write_tables(tmp_path, layer_files=files)
    )
    expected = [
        ("a/x.geojsonl", line_no, outcome)
        for line_no, (_, outcome) in enumerate(cases, 1)
        if outcome
    ]
    expected += [
        ("a/x.geojsonl", len(cases) + 1, "bad_json"),
        ("b/x.geojsonl", 2, "bad_srid"),
    ]
    assert rows(imported_df, "file_path", "line_no", "outcome") == expected


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        make_feature_line("Point", [line_no / 10, 0]) if line_no % 7 else ""
        for line_no in range(1, 301)
    ]
    write_geojson(tmp_path / "big+small town", addresses=lines, streets=lines[:3])
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        features_df = Delivery(spark, tmp_path, layers=["addresses"]).features(
            [GEOJSON]
        )
        assert rows(features_df, "dataset", "record_no", "point.x") == [
            ("big+small town", n, n / 10) for n in range(1, 301) if n % 7
        ]


def test_reloading_a_dataset_replaces_only_its_rows(spark, tmp_path):
    point = make_feature_line("Point", grid_point(0, 0), HOUSE_NO=7)
    store = TableFolder(spark, tmp_path / "out")
    write_geojson(
        tmp_path / "first/a",
        addresses=[point, point, make_feature_line("LineString", path((0, 0), (1, 1)))],
    )
    write_geojson(tmp_path / "first/b", addresses=[point, point], hydrants=[point])
    write_geojson(tmp_path / "second/a", addresses=[point])
    for delivery in ("first", "second"):
        ingest.import_dataset_layers(spark, str(tmp_path / delivery), store.path)
    addresses = rows(
        store.read("imported_addresses"), "dataset", "gid", "attributes.HOUSE_NO"
    )
    assert addresses == [("a", 1, "7"), ("b", 1, "7"), ("b", 2, "7")]
    assert values(store.read("imported_other"), "layer") == ["hydrants"]
    assert rows(store.read("import_counts"), "dataset", "loaded") == [
        ("a", 1),
        ("b", 1),
        ("b", 2),
    ]


def test_field_mappings_and_neighborhoods_apply_per_city(spark, tmp_path):
    neighborhood = make_feature_line("MultiPolygon", grid_box(0, 0, 9, 9))
    street_coords = path((1, 1), (5, 5))
    streets = [
        make_feature_line(
            "LineString", street_coords, st_name="ELM ST", RUE="RUE VERTE"
        ),
        make_feature_line("LineString", street_coords),
        make_feature_line("Point", grid_point(1, 1), st_name="DOT ST"),
    ]
    write_geojson(tmp_path / "in/usual", neighborhoods=[neighborhood], streets=streets)
    write_geojson(
        tmp_path / "in/usual/more",
        neighborhoods=[make_feature_line("MultiPolygon", grid_box(-9, -9, 20, 20))],
    )
    write_geojson(
        tmp_path / "in/special", neighborhoods=[neighborhood], streets=streets[:1]
    )
    write_geojson(
        tmp_path / "in/undrawn",
        streets=streets[:1],
        addresses=[make_feature_line("Point", [2174335.2, 623276.5])],
    )
    store = TableFolder(spark, tmp_path / "out")
    field_mappings = {"special": FieldMapping(street_name=("RUE",))}
    ingest.load_city_layers(
        spark, str(tmp_path / "in"), store.path, city_fields=field_mappings
    )
    loaded = rows(store.read("streets"), "dataset", "gid", "street_name")
    assert loaded == [("special", 1, "RUE VERTE"), ("usual", 1, "ELM ST")]
    assert values(store.read("layers_quarantine"), "outcome") == [
        "null_name",
        "wrong_kind",
    ]


def test_features_are_not_filtered_by_latitude_or_geometry_type(spark, tmp_path):
    def make_square(west, south, side):
        return [
            [
                [west, south],
                [west + side, south],
                [west + side, south + side],
                [west, south + side],
                [west, south],
            ]
        ]

    write_geojson(
        tmp_path / "in/polar",
        neighborhoods=[
            make_feature_line("Polygon", make_square(10, 84, 2), NAME="Cap"),
            make_feature_line("LineString", [[20, 1], [22, 3]]),
        ],
        addresses=[
            make_feature_line("Point", [11, 85.5], HOUSE_NO=1),
            make_feature_line("Polygon", make_square(11, 84.5, 0.25), HOUSE_NO=2),
            make_feature_line("Point", [21, 2], HOUSE_NO=3),
            make_feature_line("Point", [20.5, 2], HOUSE_NO=4),
        ],
        buildings=[
            make_feature_line("Point", [11, 84.5]),
            make_feature_line("Point", [0, 0]),
        ],
    )
    input_dir = str(tmp_path / "in")
    store = TableFolder(spark, tmp_path / "out")
    assert rows(
        ingest.load_neighborhoods(spark, input_dir, store.path), "hood_name", "outcome"
    ) == [("Cap", "loaded")]
    assert rows(store.read("neighborhoods_quarantine"), "record_no", "outcome") == [
        (2, "wrong_kind")
    ]
    retained = rows(
        ingest.load_city_layers(spark, input_dir, store.path), "layer", "record_no"
    )
    assert retained == [
        ("addresses", 1),
        ("addresses", 2),
        ("addresses", 3),
        ("buildings", 1),
    ]
    assert rows(store.read("addresses"), "gid", "address") == [(1, "1  "), (2, "3  ")]


def test_raw_files_are_read_in_slices_and_missing_dbf_records_yield_nulls(
    spark, tmp_path
):
    stem = tmp_path / "in/town/addresses"
    write_shapefile(stem, [(f"n{i}", encode_point_shape(i, 0)) for i in range(3)])
    short_dbf = stem.with_suffix(".dbf").read_bytes() + b"\x1a"
    write_shapefile(stem, [("", encode_point_shape(i, 0)) for i in range(5)])
    stem.with_suffix(".dbf").write_bytes(short_dbf)
    file_rows = [
        (f"town/{file.name}", "town", "addresses", 4326, file.read_bytes())
        for file in stem.parent.iterdir()
    ]
    expected = [(0, "n0"), (1, "n1"), (2, "n2"), (3, None), (4, None)]
    with spark_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        for input_dir in (
            tmp_path / "in",
            write_tables(tmp_path / "table", layer_files=file_rows),
        ):
            assert rows(
                read_shapefiles(Delivery(spark, input_dir, 4326).files, 2),
                "record_no",
                "attributes.NAME",
            ) == [(i + 1, name) for i, name in expected]


def test_shapefile_crs_is_detected_from_prj(spark, tmp_path):
    swapped_prj = (
        OHIO_NORTH_PRJ.replace("_1", "_0").replace("_2", "_1").replace("_0", "_2")
    )
    renamed_prj = swapped_prj.replace("Ohio_North", "Any title")
    prj_by_dataset = {
        "degrees": NAD83_PRJ,
        "feet": renamed_prj.replace(",", " , ").upper(),
        "metres": UTM_17_PRJ,
        "other_foot": OHIO_NORTH_PRJ.replace("0.3048006096012192", "0.3048"),
        "blank": "",
        "incomplete": OHIO_NORTH_PRJ,
    }
    for dataset in [*prj_by_dataset, "bare"]:
        point = {"feet": (1968500, 0), "metres": (500000, 0)}.get(dataset, (1, 2))
        write_shapefile(
            tmp_path / "in" / dataset / "addresses",
            [("a", encode_point_shape(*point)), ("b", NULL_SHAPE)],
        )
    for dataset, prj in prj_by_dataset.items():
        (tmp_path / "in" / dataset / "addresses.prj").write_text(prj)
    # Intentionally corrupt this shapefile.
    (tmp_path / "in/incomplete/addresses.dbf").write_bytes(b"\3")

    store = TableFolder(spark, tmp_path / "out")
    report_df = ingest.import_by_prj(spark, str(tmp_path / "in"), store.path)
    assert rows(
        report_df.selectExpr(
            "* EXCEPT (min_x, min_y, max_x, max_y)",
            "round(min_x, 6)",
            "round(max_y, 6)",
        )
    ) == [
        ("bare/addresses.shp", None, None, "no_prj", None, None, None),
        ("blank/addresses.shp", None, None, "bad_prj", None, None, None),
        ("degrees/addresses.shp", 4326, False, "loaded", 2, 1, 2),
        ("feet/addresses.shp", 3734, True, "loaded", 2, -82.5, 39.666667),
        ("incomplete/addresses.shp", 3734, True, "broken", None, None, None),
        ("metres/addresses.shp", 3747, False, "loaded", 2, -81, 0),
        ("other_foot/addresses.shp", None, None, "bad_prj", None, None, None),
    ]
    assert values(store.read("import_quarantine"), "outcome") == [
        "bad_prj",
        "bad_prj",
        "broken",
        "no_prj",
    ]
    assert set(values(store.read("imported_addresses"), "dataset")) == {
        "degrees",
        "feet",
        "metres",
    }
