"""Edge-case tests for sight lines, anchor points and address-to-point pairs on small datasets."""

import pytest
from pyspark.sql import DataFrameWriter

from curbsight.operators import polygon_grid, sightlines
from curbsight.plans import maintenance, nearest, viewpoints
from curbsight.session import spark_settings
from tests.support import grid_point, grid_box, path, rows, values, write_tables


def make_house_footprint(x, y):
    return grid_box(x - 10, y - 10, x + 10, y + 10)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write tables for addresses along Elm Street, which runs east along the southern edge of the map.

    Address 1 has a clear sight line, 2 is blocked by a shed, 3 has a duplicate footprint, 4 has no footprint,
    and the sight line of 5 touches a building corner. 6 is miles from its street, 7 and 8 are mislocated at
    (0, 0), and many units share the coordinates of address 2. Many request points are also coincident.
    """
    return write_tables(
        tmp_path_factory.mktemp("town"),
        neighborhoods=[(1, "Tarnwick Flats", grid_box(150, 0, 1100, 100))],
        streets=[
            (1, "ELM ST", [path((0, 0), (1000, 0))]),
            (2, "FAR RD", [path((1000, 30_000), (1100, 30_000))]),
        ],
        request_points=[
            *((x // 25 + 1, 1, None, grid_point(x, 0)) for x in range(0, 1001, 25)),
            (50, 2, None, grid_point(1000, 30_000)),
            *((gid, 99, None, grid_point(200, 0)) for gid in range(100, 400)),
        ],
        addresses=[
            *(
                (gid, f"{gid} ELM ST", grid_point(200 * gid - 200, 60))
                for gid in range(1, 6)
            ),
            (6, "6 FAR RD", grid_point(1000, 60)),
            *((gid, "7 ELM ST", (0.0, 0.0)) for gid in (7, 8)),
            *(
                (gid, f"2 ELM ST APT {gid}", grid_point(200, 60))
                for gid in range(20, 40)
            ),
        ],
        buildings=[
            *(
                (gid, make_house_footprint(200 * gid - 200, 60))
                for gid in (1, 2, 3, 5, 6)
            ),
            (10, grid_box(197, 20, 203, 25)),
            (11, make_house_footprint(400, 60)),
            (12, [[path((800, 30), (830, 25), (830, 35), (800, 30))]]),
            (13, make_house_footprint(1000, 20_000)),
            (14, None),
        ],
        addr_req_point_join=[
            (1, 1),
            (1, 1),
            (9, 2),
            (17, 3),
            (50, 6),
            (1, 7),
            (1, 8),
            (999, 1),
            (1, 999),
        ],
    )


def test_blocked_anchor_is_dropped_without_fallback(spark, town):
    closest_df = viewpoints.closest_points(spark, town).where("gid <= 7")
    assert rows(closest_df, "gid", "req_gid", "req_gid_on_st") == [
        (1, 1, 1),
        (2, None, None),
        (3, None, None),
        (4, 25, 25),
        (5, None, None),
        (6, 41, None),
        (7, 50, 41),
    ]


def test_long_sight_lines_are_checked_in_segments_of_increasing_length(
    spark, town, monkeypatch
):
    monkeypatch.setattr(polygon_grid, "FEW_CELLS", 0)
    monkeypatch.setattr(sightlines, "FEW_LINES", 0)
    unblocked_df = viewpoints.drop_blocked_pairs(spark, town)
    assert rows(unblocked_df) == [
        (1, 1, 1),
        (1, 7, 0),
        (1, 8, 0),
        (1, 999, None),
        (999, 1, None),
    ]


def test_neighborhood_run_pushes_down_bbox_filters_and_still_checks_long_sight_lines(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        neighborhoods=[(1, "Small", grid_box(0, 0, 50, 50))],
        addresses=[
            (1, "1 EAST ST", grid_point(10, 10)),
            (2, "2 NORTH ST", grid_point(20, 20)),
            (3, "3 EAST ST", grid_point(8000, 10)),
        ],
        streets=[(1, "EAST ST"), (2, "NORTH ST"), (3, "NEAR ST")],
        request_points=[
            (1, 1, None, grid_point(9000, 10)),
            (2, 2, None, grid_point(20, 9000)),
            (3, 3, None, grid_point(0, 0)),
        ],
        buildings=[
            (1, grid_box(9, 9, 11, 11)),
            (2, make_house_footprint(8000, 10)),
            (3, make_house_footprint(20, 8000)),
        ],
    )
    summary_df = maintenance.store_by_location(spark, data_dir, data_dir)
    assert rows(summary_df, "table_name", "row_count") == [
        ("addresses", 3),
        ("buildings", 3),
        ("request_points", 3),
    ]
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = viewpoints.closest_points_in_neighborhood(spark, data_dir, "Small")
    assert rows(result_df, "addr_gid", "req_gid", "req_gid_on_st") == [
        (1, 3, None),
        (2, 3, 2),
    ]
    pruned_scans = [
        scan
        for plan in plans
        for scan in plan.splitlines()
        if "LessThanOrEqual(min_x," in scan
    ]
    assert all(
        any(f"/{table}]" in scan for scan in pruned_scans)
        for table in ("addresses", "buildings")
    )
