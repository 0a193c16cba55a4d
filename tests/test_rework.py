"""Tests for jobs that run on other jobs' output, covering cascading deletes and isolation between cities."""

import json

import pytest

from curbsight.plans import (
    addresses,
    city,
    crawl,
    export,
    ingest,
    maintenance,
    rework,
    streets,
    viewpoints,
)
from curbsight.schemas import PAIRS_TABLE, SchemaError
from curbsight.sources.tables import TableFolder, city_partition_path
from tests.files import make_feature_line, write_geojson
from tests.support import (
    grid_point,
    grid_box,
    path,
    grid_ring,
    rows,
    values,
    write_tables,
)

STORED_TABLES = {
    "addresses": [
        (1, "1 ELM ST", grid_point(5, 25)),
        (2, "1 ELM ST", grid_point(5, 25)),
        (3, "3 OAK ST", grid_point(5, 225)),
    ],
    "addresses_raw": [(70, 7, "ASH", "ST", grid_point(50, 50))],
    "neighborhoods": [(1, "All", grid_box(-50, -50, 400, 400))],
    "buildings": [(1, grid_box(0, 20, 20, 30))],
    "streets": [
        (1, "ELM ST", [path((0, 0), (60, 0))]),
        (2, "OAK ST", [path((0, 200), (9, 200)), path((50, 200), (60, 200))]),
    ],
    # The last point is an orphan: it references a deleted street whose gid is the highest stored gid plus one.
    "request_points": [
        (1, 1, "pano", grid_point(0, 0), "ok"),
        (2, 2, None, grid_point(0, 200)),
        (3, 3, None, grid_point(0, 300)),
    ],
    PAIRS_TABLE: [(1, 1), (1, 2), (2, 3), (3, 2), (1, 9)],
    "screenshots": [(1, 1), (2, 2), (3, 3), (4, 9)],
}
ALL_LINKS = [(1, 1), (2, 2), (3, 3), (4, 9)]


@pytest.mark.parametrize(
    ("job", "pairs", "pictures"),
    [
        (
            addresses.dedupe_addresses,
            [(1, 2), (1, 9), (2, 3), (3, 2)],
            [(1, None), *ALL_LINKS[1:]],
        ),
        (
            addresses.drop_without_building,
            [(1, 1), (1, 2), (1, 9), (3, 2)],
            [(1, 1), (2, 2), (3, None), (4, 9)],
        ),
        (
            addresses.load_addresses,
            [],
            [(screenshot_id, None) for screenshot_id, _ in ALL_LINKS],
        ),
        (streets.split_disjoint_streets, [(1, 1), (1, 2), (1, 9), (3, 2)], ALL_LINKS),
        (streets.create_request_points, [], ALL_LINKS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_in_place_job_introduces_no_incorrect_or_dangling_foreign_keys(
    spark, tmp_path, job, pairs, pictures
):
    data_dir = write_tables(tmp_path, **STORED_TABLES)
    job(spark, data_dir, data_dir)
    store = TableFolder(spark, data_dir)
    assert (
        rows(store.read(PAIRS_TABLE)),
        rows(store.read("screenshots"), "id", "addr_gid"),
    ) == (pairs, pictures)
    assert len(store.versions()) == 1 and 3 not in values(store.read("streets"))


def test_clean_stored_city_updates_five_tables_atomically(spark, tmp_path):
    data_dir = write_tables(tmp_path, **STORED_TABLES)
    assert rows(rework.clean_stored_city(spark, data_dir, data_dir)) == [
        (PAIRS_TABLE, 1, 1, "duplicate"),
        (PAIRS_TABLE, 2, 3, "no_building"),
        ("addresses", 1, None, "duplicate"),
        ("addresses", 3, None, "no_building"),
        ("request_points", 2, None, "split"),
        ("screenshots", 1, 1, "duplicate"),
        ("screenshots", 3, 3, "no_building"),
        ("streets", 2, None, "split"),
    ]
    (version,) = TableFolder(spark, data_dir).versions()
    assert rows(version.read("addresses")) == [(2, "1 ELM ST", grid_point(10, 25))]
    assert values(version.read("streets")) == [1, 4, 5]
    assert rows(version.read("request_points"), "gid", "street_gid") == [(1, 1), (3, 3)]
    assert rows(version.read(PAIRS_TABLE)) == [(1, 2), (1, 9), (3, 2)]
    assert rows(version.read("screenshots"), "id", "addr_gid") == [
        (1, None),
        (2, 2),
        (3, None),
        (4, 9),
    ]


def test_replanning_migrates_crawl_results_to_new_gids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **STORED_TABLES | {"addresses": STORED_TABLES["addresses"][:1]}
    )
    rework.replan_crawled_city(spark, data_dir, data_dir)
    (version,) = TableFolder(spark, data_dir).versions()
    assert rows(version.read("request_points"), "gid", "status", "pano_id") == [
        (4, "ok", "pano"),
        (5, None, None),
    ]
    assert rows(version.read(PAIRS_TABLE)) == [(4, 1), (5, 1)]


def test_replanning_uses_nearest_final_result_within_half_the_spacing(spark, tmp_path):
    # The two new points are the street's endpoints. Fifteen feet is 10.79 grid units north or south.
    crawled_points = [
        (1, 1, "failed", grid_point(0, 0), "error"),
        (3, 1, "tied", grid_point(0, 10.78), "ok"),
        (2, 1, None, grid_point(0, 10.78), "no_imagery"),
        (4, 1, "too far", grid_point(25, -10.8), "ok"),
    ]
    layers = {
        "streets": [(1, "ELM ST", [path((0, 0), (25, 0))])],
        "addresses": STORED_TABLES["addresses"][:1],
    }
    replanned_df = rework.replan_crawled_city(
        spark, write_tables(tmp_path, **layers, request_points=crawled_points)
    )
    assert rows(replanned_df, "n", "old_gid", "status", "pano_id") == [
        (0, 2, "no_imagery", None),
        (1, None, None, None),
    ]


def test_exported_sight_lines_connect_address_to_request_point(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **STORED_TABLES | {PAIRS_TABLE: [(2, 3), (2, 3), (1, 9), (9, 1)]}
    )
    export.export_map_layers(spark, data_dir, data_dir)
    files = tmp_path.glob("versions/*/sightlines_geojson/*.geojsonl")
    (feature,) = (
        json.loads(line) for file in files for line in file.read_text().splitlines()
    )
    assert (
        feature["geometry"]
        == json.loads(
            make_feature_line("LineString", [grid_point(5, 225), grid_point(0, 200)])
        )["geometry"]
    )


def test_export_normalizes_winding_order_and_round_trips_text(spark, tmp_path):
    shell = grid_ring(0, 0, 9, 9)
    hole = grid_ring(2, 2, 4, 4)
    name = 'Peña "Flats"\n\\'
    data_dir = write_tables(
        tmp_path,
        neighborhoods=[(1, name, [[shell, hole]], True), (2, "null", None, None)],
    )
    result_df = export.export_map_layers(spark, data_dir, data_dir)
    assert rows(result_df, "gid", "label", "geometry_type", "vertices") == [
        (1, name, "MultiPolygon", 10),
        (2, "null", None, None),
    ]
    (file,) = tmp_path.glob("versions/*/neighborhoods_geojson/*.geojsonl")
    polygon_feature, null_geom_feature = map(json.loads, file.read_text().splitlines())
    assert polygon_feature == json.loads(
        make_feature_line(
            "MultiPolygon", [[shell[::-1], hole]], gid=1, hood_name=name, finished=True
        )
    )
    assert (
        null_geom_feature["geometry"],
        null_geom_feature["properties"]["finished"],
    ) == (None, None)


def test_city_partition_can_be_read_and_updated_independently(spark, tmp_path):
    for name, y in (("near", 30), ("far", 60)):
        write_geojson(
            tmp_path / "in" / name,
            neighborhoods=[
                make_feature_line(
                    "MultiPolygon", grid_box(-50, -50, 400, 400), NAME="All"
                )
            ],
            streets=[
                make_feature_line(
                    "LineString", path((0, 0), (300, 0)), FULLNAME=f"{name} ST"
                )
            ],
            buildings=[
                make_feature_line("MultiPolygon", grid_box(135, y, 155, y + 10))
            ],
            addresses=[
                make_feature_line(
                    "Point", grid_point(140, y), HOUSE_NO=7, STREET=name, ST_TYPE="ST"
                )
            ],
        )
    store = TableFolder(spark, tmp_path / "out")
    city.prepare_cities_from_files(spark, str(tmp_path / "in"), store.path)
    with pytest.raises(SchemaError, match="many cities"):
        viewpoints.describe_pairs(spark, store.path)

    near_path = city_partition_path(store.path, "near")
    assert (
        rows(viewpoints.describe_pairs(spark, near_path), "address", "street_name")
        == [("7 near ST", "near ST")] * 3
    )
    assert crawl.crawl_worklist(spark, near_path, near_path).count() == 3
    assert set(
        values(maintenance.audit_constraints(spark, near_path), "violations")
    ) == {0}
    # Both cities have three pairs, so the tie is broken alphabetically by name.
    assert rows(rework.rework_one_city(spark, store.path)) == [
        ("far", True, 1, 0, 0, 0, 3, 3, None),
        ("near", False, 1, 1, 3, 3, 0, 0, pytest.approx(58, abs=1)),
    ]
    assert (
        viewpoints.drop_distant_pairs(
            spark, near_path, near_path, max_distance=50
        ).count()
        == 1
    )
    assert (
        values(store.read(PAIRS_TABLE), "dataset"),
        values(store.read("request_points"), "dataset"),
    ) == (["near"], ["near"] * 3)

    ingest.load_city_layers(spark, str(tmp_path / "in"), store.path)
    assert store.read(PAIRS_TABLE).isEmpty() and store.read("request_points").isEmpty()
