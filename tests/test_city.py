"""End-to-end pipeline tests: validation before writes, resuming runs, and isolation between cities."""

import pyarrow.parquet as pq
import pytest

from curbsight.operators.integrity import IntegrityError
from curbsight.operators.spatial_join import spatial_join
from curbsight.plans import city, city_sql, viewpoints
from curbsight.schemas import PAIRS_TABLE, SchemaError
from curbsight.settings import CitySettings
from curbsight.sources.tables import TableFolder, read_tables
from tests.files import make_feature_line, write_geojson
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    grid_point,
    grid_box,
    path,
    rows,
    query_duckdb,
    write_tables,
)


def test_invalid_schema_or_city_name_writes_no_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", streets=make_arrow_table("gid bigint, name string", [])
    )
    with pytest.raises(SchemaError):
        city.prepare_city(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="folder"):
        city.prepare_city(spark, data_dir, str(tmp_path / "out"), "../elsewhere")
    assert not (tmp_path / "out").exists()


def test_constraint_violation_fails_the_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, neighborhoods=[(1, "Twin", grid_box(0, 0, 9, 9)), (2, "Twin", None)]
    )
    with pytest.raises(IntegrityError, match="neighborhoods.hood_name unique"):
        city.prepare_city(spark, data_dir)


def test_overlapping_cities_have_isolated_layers_and_settings(spark, tmp_path):
    layers = {
        "neighborhoods": [
            make_feature_line("MultiPolygon", grid_box(-50, -50, 400, 400), NAME="All")
        ],
        "streets": [
            make_feature_line("LineString", path((0, 0), (300, 0)), FULLNAME="E ELM ST")
        ],
        "buildings": [make_feature_line("MultiPolygon", grid_box(135, 40, 155, 60))],
        "addresses": [
            make_feature_line(
                "Point", grid_point(140, 45), HOUSE_NO=7, STREET="ELM", ST_TYPE="ST #2"
            )
        ],
    }
    wall = make_feature_line("MultiPolygon", grid_box(0, 20, 300, 22))
    write_geojson(tmp_path / "in/open", **layers)
    write_geojson(tmp_path / "in/narrow", **layers)
    write_geojson(
        tmp_path / "in/walled", **layers | {"buildings": [*layers["buildings"], wall]}
    )
    # Deliberately malformed JSON line.
    write_geojson(tmp_path / "in/faulty", **layers | {"streets": ['{"type": "Fea']})

    store = TableFolder(spark, tmp_path / "out")
    for _ in range(2):
        homes_df = city.prepare_cities_from_files(
            spark,
            str(tmp_path / "in"),
            store.path,
            settings={"narrow": CitySettings(radius=0)},
        )
    assert {
        file_path.split("/")[0]: rest
        for file_path, *rest in rows(homes_df, "file_path", "address", "viewpoints")
    } == {
        "open": ["7 ELM ST", 3],
        "narrow": ["7 ELM ST", 1],
        "walled": ["7 ELM ST", 0],
        "faulty": ["7 ELM ST", 0],
    }
    assert len(store.versions()) == 3
    assert rows(store.read("layers_quarantine"), "dataset", "outcome") == [
        ("faulty", "bad_json")
    ]
    assert (
        spark.read.parquet(f"{store.location(PAIRS_TABLE)}/dataset=open").count() == 3
    )
    assert (
        spark.read.parquet(f"{store.location('buildings')}/dataset=walled").count() == 2
    )


def test_generates_zones_for_city_without_land_use_or_neighborhoods(
    spark, small_sample, tmp_path
):
    homes_df = city.prepare_bare_city(
        spark,
        small_sample,
        str(tmp_path),
        settings=CitySettings(addresses_per_zone=100),
    )
    assert_tables_equal(
        homes_df.drop("zone_gid"),
        query_duckdb(small_sample, city_sql.BARE_HOME_VIEWPOINTS),
    )
    addresses_df, zones_df = read_tables(
        spark, str(tmp_path / "city"), "addresses", "neighborhoods"
    )
    assert zones_df.count() > 1
    assert set(rows(homes_df, "gid", "zone_gid")) <= set(
        rows(spatial_join(addresses_df, zones_df), "gid", "other_gid")
    )


def test_falls_back_to_footprint_labels_when_land_use_is_missing(spark, tmp_path):
    footprints = [
        (1, None, grid_box(0, 20, 9, 29)),
        (2, "SHOP", grid_box(20, 20, 29, 29)),
        (3, None, grid_box(200, 20, 209, 29)),
    ]
    layers = {
        "addresses_raw": make_arrow_table(
            "addresses_raw",
            [(n, n, "ELM", "ST", grid_point(n, 25)) for n in (5, 25, 205)],
        ),
        "buildings": make_arrow_table("landuse_raw", footprints),
        "streets": make_arrow_table(
            "streets", [(1, "ELM ST", [path((0, 0), (60, 0))])]
        ),
        "neighborhoods": make_arrow_table(
            "neighborhoods", [(1, "West", grid_box(0, 0, 99, 99))]
        ),
    }
    for name, table in layers.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert rows(city.prepare_city(spark, str(tmp_path)), "address", "viewpoints") == [
        ("5 ELM ST", 2)
    ]


def test_rejects_measurement_crs_in_metres(spark, tmp_path):
    with pytest.raises(ValueError, match="feet"):
        CitySettings(crs=3747)
    with pytest.raises(ValueError, match="feet"):
        viewpoints.drop_distant_pairs(spark, write_tables(tmp_path), crs=3747)
