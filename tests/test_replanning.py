"""Tests that incremental plan updates match a full recompute and reprocess only the affected addresses."""

import pytest

from curbsight.operators import sightlines
from curbsight.plans.maintenance import index_city
from curbsight.plans.viewpoints import plan_viewpoints, update_pairs_after_edits
from curbsight.plans.viewpoints_sql import PLANNED_VIEWPOINTS
from curbsight.schemas import PAIRS_TABLE
from curbsight.settings import CitySettings
from curbsight.sources.tables import TableFolder
from tests.support import (
    assert_tables_equal,
    grid_point,
    grid_box,
    make_df,
    path,
    rows,
    query_duckdb,
    values,
    write_tables,
)

LOCATION_COLUMNS = ["addr_gid", "street_gid", "piece_no", "n", "x", "y"]


def make_street_row(gid, name, north=0, lot=None):
    east = 2000 * (lot or gid)
    return gid, name, [path((east - 50, north), (east + 50, north))]


def make_blocking_buildings(lot, north=20):
    """Return two building rows that, by default, lie between a lot's address and its street."""
    return [
        (
            10 * lot + n,
            grid_box(
                2000 * lot - 60, north + 3 * n, 2000 * lot + 60, north + 3 * n + 2
            ),
        )
        for n in (0, 1)
    ]


# Each address has its own lot and street. The street of address 1 has two parts, which are assigned gids 9 and 10.
INITIAL_TABLES = {
    "addresses": [
        (lot, f"1 ROAD {lot}", grid_point(2000 * lot, 50)) for lot in range(1, 9)
    ],
    "streets": [
        (1, "ROAD 1", [path((1950, 0), (1995, 0)), path((2005, 0), (2050, 0))]),
        *(
            make_street_row(lot, f"ROAD {lot}" if lot != 7 else "OTHER")
            for lot in range(2, 9)
        ),
    ],
    "buildings": [*make_blocking_buildings(2), *make_blocking_buildings(3, north=500)],
}
UPDATED_TABLES = {
    "addresses": [
        *INITIAL_TABLES["addresses"][:7],
        (20, "2 ROAD 1", grid_point(2040, 30)),
    ],
    "streets": [
        *INITIAL_TABLES["streets"][:3],
        make_street_row(4, "ROAD 4", north=9),
        *INITIAL_TABLES["streets"][5:],
        make_street_row(9, "LANE", north=70, lot=6),
        make_street_row(30, "ROAD 7", north=40_000, lot=7),
    ],
    "buildings": [make_blocking_buildings(2)[0], *make_blocking_buildings(3)],
}


def test_incremental_update_matches_full_plan_and_is_idempotent(spark, tmp_path):
    plan_dir = write_tables(tmp_path / "plan", **INITIAL_TABLES)
    edited_dir = write_tables(tmp_path / "later", **UPDATED_TABLES)
    plan_viewpoints(spark, plan_dir, plan_dir)
    store = TableFolder(spark, plan_dir)
    store.publish(
        {"request_points": store.read("request_points").fillna("ok", "status")}
    )
    previous_max_gid = store.highest_key("request_points")

    changes_df = update_pairs_after_edits(spark, edited_dir, plan_dir)
    full_plan = query_duckdb(edited_dir, PLANNED_VIEWPOINTS)
    assert_tables_equal(
        changes_df.where("change != 'removed'").select(LOCATION_COLUMNS),
        full_plan.select(LOCATION_COLUMNS),
    )
    assert rows(store.read("homes_paired_again")) == [
        *((addr_gid, ["buildings"]) for addr_gid in (2, 3)),
        *((addr_gid, ["points"]) for addr_gid in (4, 5, 6, 7)),
        (20, ["address"]),
    ]
    assert rows(store.read(PAIRS_TABLE)) == rows(
        changes_df.dropna(subset="req_gid"), "req_gid", "addr_gid"
    )
    assert changes_df.where("change = 'kept' AND req_gid != old_req_gid").isEmpty()
    statuses_df = store.read("request_points").selectExpr(
        f"gid > {previous_max_gid} AS is_new", "status"
    )
    assert set(rows(statuses_df)) == {(False, "ok"), (True, None)}
    assert store.read("closest_points").where("gid = 7").first().dist_on_st > 50_000
    assert rows(store.read("streets").where("gid > 8"), "gid", "street_name") == [
        (9, "LANE"),
        (30, "ROAD 7"),
        (31, "ROAD 1"),
        (32, "ROAD 1"),
    ]

    updated_version = store.versions()[0]
    assert (
        update_pairs_after_edits(spark, edited_dir, plan_dir)
        .where("change != 'kept'")
        .isEmpty()
    )
    assert store.read("homes_paired_again").isEmpty()
    for name in ("streets", "request_points", PAIRS_TABLE, "closest_points"):
        assert rows(store.read(name)) == rows(updated_version.read(name))


def test_in_place_edits_are_diffed_against_planned_snapshot(spark, tmp_path):
    plan_dir = write_tables(tmp_path / "plan", **INITIAL_TABLES)
    with pytest.raises(ValueError, match="no plan"):
        update_pairs_after_edits(spark, plan_dir)
    plan_viewpoints(spark, plan_dir, plan_dir)
    with pytest.raises(ValueError, match="these settings"):
        update_pairs_after_edits(spark, plan_dir, settings=CitySettings(radius=50))

    store = TableFolder(spark, plan_dir)
    store.publish(
        {"buildings": make_df(spark, "buildings", UPDATED_TABLES["buildings"])}
    )
    store.publish({"streets": store.read("streets").where("gid != 5")})
    remaining_streets = [row for row in INITIAL_TABLES["streets"] if row[0] != 5]
    edited_dir = write_tables(
        tmp_path / "edited",
        **INITIAL_TABLES
        | {"buildings": UPDATED_TABLES["buildings"], "streets": remaining_streets},
    )
    result_df = update_pairs_after_edits(spark, plan_dir).where("change != 'removed'")
    assert_tables_equal(
        result_df.select(LOCATION_COLUMNS),
        query_duckdb(edited_dir, PLANNED_VIEWPOINTS).select(LOCATION_COLUMNS),
    )
    assert rows(store.read("homes_paired_again"), "addr_gid") == [(2,), (3,), (5,)]


def test_incremental_update_indexes_only_buildings_along_checked_sight_lines(
    spark, tmp_path, monkeypatch
):
    def spy_footprint_grid(buildings, build_grid=sightlines.footprint_grid):
        indexed_gids.update(values(buildings))
        return build_grid(buildings)

    distant_buildings = [
        (1000 + n, grid_box(20 * n, -9000, 20 * n + 9, -8990)) for n in range(500)
    ]
    indexed_gids = set()
    plan_dir = write_tables(
        tmp_path / "plan",
        **INITIAL_TABLES
        | {"buildings": [*INITIAL_TABLES["buildings"], *distant_buildings]},
    )
    edited_dir = write_tables(
        tmp_path / "later",
        **INITIAL_TABLES
        | {
            "buildings": [*UPDATED_TABLES["buildings"], *distant_buildings, (999, None)]
        },
    )
    plan_viewpoints(spark, plan_dir, plan_dir)
    monkeypatch.setattr(sightlines, "footprint_grid", spy_footprint_grid)
    result_df = update_pairs_after_edits(spark, edited_dir, plan_dir).where(
        "change != 'removed'"
    )
    assert_tables_equal(
        result_df.select(LOCATION_COLUMNS),
        query_duckdb(edited_dir, PLANNED_VIEWPOINTS).select(LOCATION_COLUMNS),
    )
    assert indexed_gids == {20, 30, 31}


def test_incremental_update_reads_edited_buildings_from_existing_index(
    spark, tmp_path, monkeypatch
):
    plan_dir = write_tables(tmp_path / "plan", **INITIAL_TABLES)
    plan_viewpoints(spark, plan_dir, plan_dir)
    index_city(spark, plan_dir, plan_dir)
    store = TableFolder(spark, plan_dir)
    store.publish(
        {"buildings": make_df(spark, "buildings", UPDATED_TABLES["buildings"])}
    )
    monkeypatch.setattr(
        sightlines.LazyFootprintGrid,
        "along",
        lambda *_: pytest.fail("buildings were laid out anew"),
    )

    result_df = update_pairs_after_edits(spark, plan_dir).where("change != 'removed'")
    edited_dir = write_tables(
        tmp_path / "edited",
        **INITIAL_TABLES | {"buildings": UPDATED_TABLES["buildings"]},
    )
    assert_tables_equal(
        result_df.select(LOCATION_COLUMNS),
        query_duckdb(edited_dir, PLANNED_VIEWPOINTS).select(LOCATION_COLUMNS),
    )
    assert rows(store.read("homes_paired_again"), "addr_gid") == [(2,), (3,)]
