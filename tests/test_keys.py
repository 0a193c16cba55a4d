"""Tests that surrogate keys are never reused, so stale crawl results and foreign keys cannot match new rows."""

from datetime import UTC, datetime

import pytest

from curbsight.plans import addresses, crawl, ingest, maintenance, streets, viewpoints
from curbsight.schemas import PAIRS_TABLE
from curbsight.sources import filesystem
from curbsight.sources.tables import TableFolder, city_partition_path
from tests.files import make_feature_line, write_geojson
from tests.support import (
    grid_point,
    grid_box,
    make_df,
    path,
    rows,
    values,
    write_tables,
)

NOON = datetime(2023, 3, 1, 12, tzinfo=UTC)
CRAWLED_TABLES = {
    "addresses": [(1, "1 ELM ST", grid_point(5, 25))],
    "addresses_raw": [(1, 7, "ASH", "ST", grid_point(50, 50))],
    "streets": [
        (1, "ELM ST", [path((0, 0), (9, 0)), path((20, 0), (29, 0))]),
        (2, "IN FEET", [[(2174335.0, 623276.0), (2174435.0, 623276.0)]]),
    ],
    # Each table's highest key appears only in a dangling foreign key.
    "request_points": [
        (2, 1, None, grid_point(900, 0)),
        (5, 30, None, grid_point(930, 0)),
    ],
    PAIRS_TABLE: [(2, 1), (5, 50)],
    "crawl_results": [
        (1, 2, "ok", "far away", NOON, NOON),
        (2, 70, "ok", "gone", NOON, NOON),
    ],
}


@pytest.mark.parametrize(
    "job", [streets.create_request_points, viewpoints.plan_viewpoints]
)
def test_stale_crawl_results_are_not_applied_to_new_points(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, **CRAWLED_TABLES)
    job(spark, data_dir, data_dir)
    applied_df = crawl.apply_crawl_results(spark, data_dir, data_dir)
    store = TableFolder(spark, data_dir)
    assert rows(applied_df, "gid", "status") == [
        (gid, None) for gid in (71, 72, 73, 74)
    ]
    assert (
        values(store.read("crawl_results_quarantine"), "reason")
        == ["unknown_point"] * 2
    )
    assert values(store.read("streets")) == (
        [2, 31, 32] if job is viewpoints.plan_viewpoints else [1, 2]
    )
    assert rows(store.read("unmeasurable_streets"), "gid", "reason") == [
        (2, "not_in_degrees")
    ]


def test_keys_are_not_reused_after_rows_and_references_are_deleted(spark, tmp_path):
    data_dir = write_tables(tmp_path, **CRAWLED_TABLES)
    TableFolder(spark, data_dir).publish(
        {PAIRS_TABLE: make_df(spark, PAIRS_TABLE, [(99, 1)])}
    )
    TableFolder(spark, data_dir).publish(
        {name: make_df(spark, name, []) for name in (PAIRS_TABLE, "request_points")}
    )
    write_tables(tmp_path, **CRAWLED_TABLES | {PAIRS_TABLE: [], "request_points": []})
    reopened_store = TableFolder(spark, data_dir)
    assert [
        reopened_store.highest_key(name)
        for name in ("addresses", "streets", "request_points")
    ] == [50, 30, 99]
    assert values(addresses.merge_address_delivery(spark, data_dir, data_dir)) == [
        1,
        51,
    ]


def test_reloading_a_city_assigns_new_keys(spark, tmp_path):
    write_geojson(
        tmp_path / "in/town",
        neighborhoods=[make_feature_line("MultiPolygon", grid_box(0, 0, 9, 9))],
        addresses=[
            make_feature_line("Point", grid_point(house_no, 5), HOUSE_NO=house_no)
            for house_no in (1, 2)
        ],
        streets=[
            make_feature_line("LineString", path((1, 1), (5, 1)), st_name="ELM ST")
        ],
    )
    store = TableFolder(spark, city_partition_path(str(tmp_path / "out"), "town"))
    store.publish(
        {
            name: make_df(spark, name, [(gid, "GONE")])
            for name, gid in (("addresses", 40), ("streets", 7))
        }
    )
    ingest.load_city_layers(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (values(store.read("addresses")), values(store.read("streets"))) == (
        [41, 42],
        [8],
    )


def test_rows_and_high_water_mark_are_published_atomically(
    spark, tmp_path, monkeypatch
):
    def fail_on_commit_marker(
        spark, location, text="", original_create=filesystem.create
    ):
        if location.endswith("_PUBLISHED"):
            raise OSError("stopped")
        original_create(spark, location, text)

    store = TableFolder(spark, city_partition_path(str(tmp_path), "one"))
    points_df = make_df(spark, "request_points", [(8, 3)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "create", fail_on_commit_marker)
        store.publish({"request_points": points_df})
    assert (store.has("request_points"), store.highest_key("request_points")) == (
        False,
        0,
    )
    store.publish({"request_points": points_df})
    assert (store.highest_key("request_points"), store.highest_key("streets")) == (8, 3)


def test_renumbering_keys_remaps_crawl_results(spark, tmp_path):
    data_dir = write_tables(tmp_path, **CRAWLED_TABLES)
    maintenance.renumber_keys(spark, data_dir, data_dir)
    assert rows(crawl.apply_crawl_results(spark, data_dir), "gid", "pano_id") == [
        (1, "far away"),
        (2, None),
    ]
