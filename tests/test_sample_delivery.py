"""Tests for file ingestion jobs on the sample delivery, against a reference reader and brute-force SQL."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from curbsight.plans import city, city_sql, ingest, onboarding
from curbsight.plans import geometry_sql as sql
from curbsight.plans.buildings_sql import BUILDINGS_IN_NEIGHBORHOODS
from curbsight.plans.streets_sql import STREETS_IN_NEIGHBORHOODS
from curbsight.settings import RESIDENTIAL_CLASSES, FieldMapping
from tests.plain_reader import read_features
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    rows,
    query_duckdb,
    write_tables,
)

SHAPE_SCHEMA = "kind string, pieces bigint, vertices bigint"
# Substitutions that replace Ohio's projection parameters in a SQL query with Oregon's.
OREGON_PARAMETERS = {
    "41 + 42 / 60": "44",
    "40 + 26 / 60": "42 + 20 / 60",
    "-82.5": "-120.5",
    "1200 / 3937": "0.3048e0",
}


@pytest.fixture(scope="module")
def features(spark, medium_sample):
    return read_features(medium_sample)


@pytest.fixture(scope="module")
def city_folders(features, tmp_path_factory):
    """Write each dataset's features as tables, using the index in the full feature list as the gid."""

    def make_raw_address_row(gid, label, geom):
        house_number, street_name, suffix = label.split(" ", 2)
        return (
            gid,
            int(house_number) if house_number else None,
            street_name,
            suffix,
            geom,
        )

    layers_by_dataset = defaultdict(lambda: defaultdict(list))
    for gid, feature in enumerate(features):
        if feature.outcome == "loaded":
            layers_by_dataset[feature.file["dataset"]][feature.file["layer"]].append(
                (gid, feature.label, feature.geom)
            )
    return {
        dataset: write_tables(
            tmp_path_factory.mktemp(dataset),
            addresses_raw=[
                make_raw_address_row(*address) for address in layers["addresses"]
            ],
            buildings=[(gid, geom) for gid, _, geom in layers["buildings"]],
            streets=layers["streets"],
            neighborhoods=layers["neighborhoods"],
            landuse_raw=layers["landuse"],
        )
        for dataset, layers in layers_by_dataset.items()
    }


def test_shapefile_import(spark, medium_sample, features):
    def to_expected_row(feature):
        row = (
            *feature.source,
            "|".join(
                f"{name}={value or ''}" for name, value in feature.attributes.items()
            ),
        )
        if not feature.kind:
            return row
        bbox = (agg(coords) for agg in (min, max) for coords in zip(*feature.vertices))
        return *row, feature.kind, feature.pieces, len(feature.vertices), *bbox

    bbox_schema = "min_x double, min_y double, max_x double, max_y double"
    expected = [
        to_expected_row(feature)
        for feature in features
        if feature.source[0].endswith(".shp")
    ]
    schema = f"file_path string, record_no bigint, attributes string, {SHAPE_SCHEMA}, {bbox_schema}"
    assert_tables_equal(
        ingest.import_shapefiles(spark, medium_sample),
        make_arrow_table(schema, expected),
    )


def test_geojson_import(spark, medium_sample, features):
    def to_expected_row(feature):
        geom_fields = (
            (
                feature.kind,
                feature.pieces,
                len(feature.vertices),
                *feature.vertices[0][:2],
            )
            if feature.kind
            else ()
        )
        return *feature.source, feature.outcome, *geom_fields

    expected = [
        to_expected_row(feature)
        for feature in features
        if feature.source[0].endswith(".geojsonl")
    ]
    schema = f"file_path string, line_no bigint, outcome string, {SHAPE_SCHEMA}, x double, y double"
    assert_tables_equal(
        ingest.import_dataset_layers(spark, medium_sample),
        make_arrow_table(schema, expected),
    )


def test_neighborhood_names_are_unique_per_city(spark, medium_sample, features):
    expected, names_by_dataset = [], defaultdict(list)
    for feature in features:
        if feature.file["layer"] == "neighborhoods" and (
            feature.outcome == "no_geometry" or feature.kind == "polygons"
        ):
            name = feature.label
            seen_names = names_by_dataset[feature.file["dataset"]]
            outcome = (
                "null_name"
                if name is None
                else "repeated_name" if name in seen_names else "loaded"
            )
            if outcome == "loaded":
                seen_names.append(name)
            expected.append(
                (
                    *feature.source,
                    name,
                    bool(feature.kind),
                    outcome,
                    len(seen_names) if outcome == "loaded" else None,
                )
            )
    assert rows(ingest.load_neighborhoods(spark, medium_sample)) == expected


def test_layers_are_clipped_to_their_own_city(
    spark, medium_sample, features, city_folders
):
    clip_query = f"""
        SELECT gid FROM addresses_raw SEMI JOIN {sql.points_in_polygons("addresses_raw", "neighborhoods")} USING (gid)
        WHERE addr_num IS DISTINCT FROM 0
        UNION ALL SELECT gid FROM {STREETS_IN_NEIGHBORHOODS} UNION ALL SELECT gid FROM {BUILDINGS_IN_NEIGHBORHOODS}"""
    clipped_features = [
        features[gid]
        for city_dir in city_folders.values()
        for (gid,) in rows(query_duckdb(city_dir, clip_query))
    ]
    expected = sorted(
        (*feature.source, feature.file["layer"], feature.label)
        for feature in clipped_features
    )
    assert rows(ingest.load_city_layers(spark, medium_sample)) == expected


def test_multi_city_run_matches_per_city_runs(
    spark, medium_sample, features, city_folders
):
    oregon_datasets = {
        feature.file["dataset"] for feature in features if feature.file["srid"] == 2270
    }

    def query_home_viewpoints(dataset):
        query = city_sql.HOME_VIEWPOINTS
        for ohio_param, oregon_param in (
            OREGON_PARAMETERS.items() if dataset in oregon_datasets else ()
        ):
            query = query.replace(ohio_param, oregon_param)
        return rows(
            query_duckdb(city_folders[dataset], query), "gid", "address", "viewpoints"
        )

    with ThreadPoolExecutor() as pool:
        expected = [
            (*features[gid].source, *fields)
            for city_rows in pool.map(query_home_viewpoints, city_folders)
            for gid, *fields in city_rows
        ]
    assert rows(city.prepare_cities_from_files(spark, medium_sample)) == sorted(
        expected
    )


def test_inferred_column_mapping_matches_known_mapping(
    spark, medium_sample, city_folders
):
    inferred_mappings = rows(
        onboarding.infer_column_mapping(spark, medium_sample), "target", "source"
    )
    field_mappings = [
        (target, source)
        for target, source in inferred_mappings
        if target != "residential_class"
    ]
    assert all(
        source in getattr(FieldMapping(), target) for target, source in field_mappings
    )
    assert len(field_mappings) >= 0.9 * 6 * len(city_folders)
    inferred_classes = {
        source.strip().upper()
        for target, source in inferred_mappings
        if target == "residential_class"
    }
    assert "RESIDENTIAL" in inferred_classes
    assert inferred_classes <= set(RESIDENTIAL_CLASSES)
