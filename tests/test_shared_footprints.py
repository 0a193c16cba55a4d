"""Tests that the pipeline avoids unnecessary geometry shuffles, using small datasets and lowered thresholds."""

import re

import pytest

from curbsight.operators import cleaning, polygon_grid, tiles, zones
from curbsight.operators.integrity import ConstraintAudit
from curbsight.operators.measures import compute_polygon_measures
from curbsight.plans import city
from curbsight.session import spark_settings
from curbsight.sources.scratch import materialize
from tests.support import (
    grid_point,
    grid_box,
    make_df,
    path,
    grid_ring,
    rows,
    values,
    write_tables,
    written_plans,
)
from tests.test_tiles import generate_random_positions, get_shuffle_keys


@pytest.fixture(scope="module")
def footprints(spark):
    """Return boxes where four tiles meet, plus a duplicate, a hole, nested polygons and a ring wider than a tile."""
    geoms = [
        grid_box(x, y, x + 90, y + 90) for x, y in generate_random_positions(1, 40)
    ]
    geoms += [
        geoms[0],
        None,
        [[grid_ring(-3000, 1000, 3000, 3000), grid_ring(-2000, 1500, 2000, 2500)]],
    ]
    geoms += [grid_box(-1500, 1800, 1500, 1900), grid_box(-2500, 1100, 2500, 1200)]
    geoms += [
        grid_box(-90_000, -9000, -60_000, -8900),
        grid_box(-70_000, -8980, -69_990, -8970),
    ]
    return materialize(make_df(spark, "buildings", enumerate(geoms)))


def test_clip_joins_outlines_only_for_features_with_first_vertex_outside(
    spark, monkeypatch
):
    grid = zones.build_neighborhood_grid(
        make_df(spark, "neighborhoods", [(1, "Square", grid_box(0, 0, 100, 100))])
    )
    geoms = [
        grid_box(5, 5, 9, 9),
        grid_box(100, 5, 120, 9),
        grid_box(-9, 5, 9, 9),
        grid_box(-9, -9, 200, 200),
        grid_box(-9, 5, -5, 9),
        None,
    ]
    buildings_df = make_df(spark, "buildings", [*enumerate(geoms), (None, geoms[0])])
    join_inputs = []
    join_outlines = grid.join_outlines
    monkeypatch.setattr(
        grid,
        "join_outlines",
        lambda df, key: join_inputs.append(df) or join_outlines(df, key),
    )
    monkeypatch.setattr(tiles, "MANY_ROWS", 5)
    assert values(zones.clip(buildings_df, grid)) == [0, 1, 2, 3]
    assert [values(df) for df in join_inputs] == [[2, 3, 4, 5, None]]


def test_deduplicate_by_centroid_matches_polygon_centroids_without_per_ring_shuffle(
    spark,
):
    triangle_with_hole = [
        path((0, 0), (13, 170), (290, 210), (0, 0)),
        grid_ring(60, 100, 70, 130),
    ]
    geoms = [
        [triangle_with_hole],
        [triangle_with_hole, *grid_box(400, 7, 433, 90)],
        [[path((0, 0), (9, 3), (0, 0))]],
        grid_box(5, 5, 5, 5),
        None,
    ]
    buildings_df = materialize(make_df(spark, "buildings", enumerate(geoms)))
    addresses_df = buildings_df.selectExpr("gid", "gid AS building_gid")
    with written_plans(spark) as plans:
        deduped_df = materialize(
            cleaning.deduplicate_by_centroid(addresses_df, buildings_df)
        )
    assert rows(deduped_df, "gid", "geom") == rows(
        compute_polygon_measures(buildings_df), "gid", "centroid"
    )
    assert "_ring_no" not in get_shuffle_keys(plans[0])


def test_audit_shuffles_full_rows_only_for_key_violations(spark):
    streets_df = materialize(
        make_df(
            spark,
            "streets",
            [(1, "ELM ST"), (1, "OAK ST"), (2, "ASH ST"), (None, "FIR ST")],
        )
    )
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans(spark) as plans:
        violations_df = materialize(
            ConstraintAudit({"streets": streets_df})
            .offending_rows()
            .where("rule = 'primary_key'")
        )
    assert values(violations_df, "shared_key") == ['{"gid":1}', '{"gid":1}', None]
    assert "_word" in get_shuffle_keys(plans[0])


def test_cleaning_and_pairing_share_one_footprint_grid(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path,
        addresses_raw=[(1, 5, "ELM", "ST", grid_point(5, 25))],
        buildings=[(1, grid_box(0, 20, 9, 29))],
        streets=[(1, "ELM ST", [path((0, 0), (60, 0))])],
        neighborhoods=[(1, "West", grid_box(0, 0, 99, 99))],
    )
    indexed_layers = []
    ring_chains = polygon_grid.ring_chains
    monkeypatch.setattr(
        polygon_grid,
        "ring_chains",
        lambda layer, cell: indexed_layers.append(layer) or ring_chains(layer, cell),
    )
    assert rows(city.prepare_city(spark, input_dir), "address", "viewpoints") == [
        ("5 ELM ST", 2)
    ]
    assert sum("building_gid" in layer.columns for layer in indexed_layers) == 1
