"""Tests that persisted indexes match unindexed results, limit the data scanned and are never stale."""

import math
import random
import re

import pytest

from curbsight.operators import frames
from curbsight.operators.nearest import PointGrid, TiledPoints
from curbsight.plans import maintenance, viewpoints
from curbsight.sources.indexes import FOOTPRINT_INDEX, VIEWPOINT_INDEX
from curbsight.sources.tables import TableFolder, city_partition_path
from tests.support import grid_point, grid_box, make_df, rows, write_tables

# Address 1 sees many co-located points, and its own street miles away past one building. Two buildings block address 2's street.
REGION_TABLES = {
    "neighborhoods": [(1, "Tarnwick Flats", grid_box(0, 0, 50, 50))],
    "addresses": [
        (1, "1 EAST ST", grid_point(10, 10)),
        (2, "2 NORTH ST", grid_point(20, 20)),
        (3, "3 WEST ST", grid_point(-50_000, 10)),
    ],
    "streets": list(enumerate(["NEAR ST", "EAST ST", "NORTH ST", "WEST ST"])),
    "request_points": [
        (1, 1, None, grid_point(30_000, 10)),
        (2, 2, None, grid_point(20, 30_000)),
        (3, 3, None, grid_point(-50_000, 0)),
        (4, 1, None, grid_point(90_000, 10)),
        (5, 0, None, grid_point(-20, 0)),
        *((gid, 0, None, grid_point(0, 0)) for gid in range(10, 310)),
    ],
    "buildings": [
        (1, grid_box(8000, 0, 8020, 20)),
        *((gid, grid_box(10, 8000, 30, 8020)) for gid in (2, 3)),
    ],
}


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("indexed"), **REGION_TABLES)
    maintenance.index_city(spark, data_dir, data_dir)
    return data_dir


def test_small_input_path_returns_same_rows_with_fewer_jobs_and_restores_conf(
    spark, indexed, monkeypatch
):
    def run_and_count_jobs(job_group):
        spark.sparkContext.setJobGroup(job_group, job_group)
        result = rows(viewpoints.closest_points_in_neighborhood(spark, indexed))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return result, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    original_conf = spark.conf.getAll
    actual, job_count = run_and_count_jobs("small trial")
    assert spark.conf.getAll == original_conf
    monkeypatch.setattr(frames, "FEW_ROWS", 0)
    expected, adaptive_job_count = run_and_count_jobs("large trial")
    assert actual == expected and job_count < adaptive_job_count


def test_in_place_job_rebuilds_indexes_of_modified_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **REGION_TABLES | {"request_points": REGION_TABLES["request_points"][:6]},
    )
    maintenance.index_city(spark, data_dir, data_dir)
    maintenance.cascade_delete_streets(spark, data_dir, data_dir, "gid = 0")
    store = TableFolder(spark, data_dir)
    assert (
        len(store.versions()) == 2
        and store.open_index(FOOTPRINT_INDEX)
        and not store.open_index(VIEWPOINT_INDEX, crs=2270)
    )
    targets_df = store.open_index(VIEWPOINT_INDEX, crs=3734).whole().targets
    assert rows(targets_df.where("search = ''"), "req_gid") == [(1,), (2,), (3,), (4,)]


def test_city_index_is_invalidated_by_full_table_write_but_not_by_other_cities(
    spark, tmp_path
):
    city_store, other_store = (
        TableFolder(spark, city_partition_path(str(tmp_path), name))
        for name in ("one", "other")
    )
    buildings_df = make_df(spark, "buildings", REGION_TABLES["buildings"])
    city_store.publish({"buildings": buildings_df}, indexes={FOOTPRINT_INDEX: {}})
    other_store.publish({"buildings": buildings_df})
    assert city_store.open_index(FOOTPRINT_INDEX) and not other_store.open_index(
        FOOTPRINT_INDEX
    )
    TableFolder(spark, tmp_path).publish(
        {"buildings": buildings_df.selectExpr("*", "'one' AS dataset").limit(1)}
    )
    assert not city_store.open_index(FOOTPRINT_INDEX)


def test_empty_layers_can_be_indexed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **{name: REGION_TABLES[name] for name in ("neighborhoods", "addresses")},
    )
    maintenance.index_city(spark, data_dir, data_dir)
    assert rows(
        viewpoints.closest_points_in_neighborhood(spark, data_dir), "addr_gid", "dist"
    ) == [(1, None), (2, None)]


def test_tile_pruning_retains_every_nearest_neighbor(spark, tmp_path):
    rng = random.Random(1)
    targets = [
        (gid, rng.gauss(0, 9000), rng.gauss(0, 9000), gid % 9) for gid in range(60)
    ]
    probes = [
        (gid, rng.uniform(3000, 5000), rng.uniform(-900, 900), gid % 3)
        for gid in range(80)
    ]
    PointGrid(
        make_df(spark, "id int, tx double, ty double, kind int", targets),
        "id",
        ["kind"],
    ).save(str(tmp_path))
    index = TiledPoints(spark, str(tmp_path))
    probes_df = make_df(spark, "gid int, px double, py double, kind int", probes)
    expected = [
        (
            gid,
            min(
                (math.dist((x, y), target[1:3]), target[0])
                for target in targets
                if target[3] == kind
            )[1],
        )
        for gid, x, y, kind in probes
    ]
    assert (
        rows(index.around(probes_df).nearest(probes_df, ["gid"]), "gid", "id")
        == expected
    )
    assert (
        len(index.tiles_for(probes_df)) < len(list(tmp_path.glob("targets/tile=*"))) / 4
    )
