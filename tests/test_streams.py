"""Streaming results must match batch results regardless of arrival order, micro-batching and restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from curbsight.operators.nearest import PROBE, TARGET, PointGrid
from curbsight.operators.sightlines import footprint_grid
from curbsight.sources.clustered import (
    materialize_spatially_sorted,
    prune_by_batch_bounds,
)
from curbsight.sources.tables import TableFolder
from curbsight.streaming import answers, arrivals
from curbsight.streaming.runner import materialize_sorted_by_key, prune_by_batch_keys
from tests.support import grid_point, grid_box, make_df, rows, values, write_tables

SOURCE_TABLE_BY_STREAM = {
    arrivals.stream_layer_arrivals: "layer_files",
    arrivals.stream_clean_addresses: "addresses_raw",
    arrivals.stream_nearest_points: "addresses",
    answers.stream_crawl_progress: "crawl_results",
    answers.stream_address_imagery: "crawl_results",
}


def test_stream_reads_published_table_and_rejects_replaced_source(spark, tmp_path):
    store = TableFolder(
        spark, write_tables(tmp_path, request_points=[(7, 1, None, grid_point(0, 0))])
    )
    store.publish(
        {
            "addresses": make_df(
                spark,
                "addresses",
                [(1, "1 ELM ST", grid_point(5, 5)), (2, "2 ELM ST", grid_point(9, 9))],
            )
        }
    )
    nearest_df = arrivals.stream_nearest_points(
        spark, store.path, str(tmp_path / "out")
    )
    assert rows(nearest_df, "addr_gid", "req_gid") == [(1, 7), (2, 7)]
    store.publish({"addresses": store.read("addresses")})
    with pytest.raises(ValueError, match="replaced"):
        arrivals.stream_nearest_points(spark, store.path, str(tmp_path / "out"))


def test_prune_by_batch_keys_pushes_down_key_ranges(spark):
    stored_df = materialize_sorted_by_key(
        make_df(spark, "gid bigint", zip([*range(10_000), None])), "gid"
    )
    pruned_df = prune_by_batch_keys(
        stored_df, make_df(spark, "gid bigint", zip([3, 5, 9000, None])), "gid"
    )
    assert values(pruned_df) == [3, 4, 5, 9000, None]
    assert (
        "PushedFilters: [Or("
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_prune_by_batch_bounds_pushes_down_bbox_per_cluster(spark):
    targets_df = spark.range(10_000).selectExpr(
        "id AS gid", "id % 100 / 4D AS tx", "id DIV 100 / 4D AS ty"
    )
    batch_df = make_df(
        spark,
        "px double, py double",
        [(0.25, 0.0), (0.75, 0.0), (20.0, 20.0), (None, None)],
    )
    pruned_df = prune_by_batch_bounds(
        materialize_spatially_sorted(targets_df, TARGET),
        (TARGET, TARGET),
        batch_df,
        PROBE,
        PROBE,
    )
    assert values(pruned_df) == [1, 2, 3, 8080]
    assert (
        "PushedFilters: [Or("
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_batch_join_finds_enclosing_polygon_without_full_scan(spark):
    buildings_df = make_df(
        spark,
        "buildings",
        [(1, grid_box(0, 0, 900, 900)), (2, grid_box(5000, 0, 5010, 10))],
    )
    address_df = make_df(spark, "addresses", [(7, "1 ELM ST", grid_point(450, 450))])
    joined_df = footprint_grid(buildings_df, for_batches=True).join(address_df)
    assert rows(joined_df, "gid", "building_gid") == [(7, 1)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    assert "LessThanOrEqual(_ring_west" in plan


def test_batch_nearest_search_finds_nearby_and_distant_targets(spark):
    targets_df = spark.range(200).selectExpr("id", "id * 100D AS tx", "0D AS ty")
    batch_df = make_df(
        spark,
        "probe int, px double, py double",
        [(1, 130.0, 90.0), (2, 7010.0, 50_000.0), (3, -9e4, 0.0)],
    )
    nearest_df = PointGrid(targets_df, "id", for_batches=True).nearest(
        batch_df, ["probe"], at_most=3
    )
    assert rows(nearest_df, "probe", "id") == [(1, 1), (2, 70), (3, 0)]


def test_layer_arrivals_flag_missing_dbf_and_missing_srid(spark, tmp_path):
    srid_by_file = {
        "a/x.shp": 3734,
        "a/x.shx": 3734,
        "b/x.shp": 3734,
        "b/x.shx": 3734,
        "b/x.dbf": None,
        "c/x.geojsonl": 4326,
    }
    file_records = [
        (name, name[0], "x", srid, b"abc") for name, srid in srid_by_file.items()
    ]
    assert rows(
        arrivals.stream_layer_arrivals(
            spark, write_tables(tmp_path, layer_files=file_records)
        )
    ) == [
        ("a", "x", 2, 6, False, True),
        ("b", "x", 3, 9, True, False),
        ("c", "x", 1, 3, True, True),
    ]
