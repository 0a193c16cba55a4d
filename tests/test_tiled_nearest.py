"""Test that nearest-neighbor search over a large target set shuffles each target about once."""

import math

from curbsight.operators import nearest, tiles
from curbsight.plans.rework import replan_crawled_city
from tests.support import (
    grid_point,
    grid_box,
    make_df,
    path,
    rows,
    write_tables,
    written_plans,
)
from tests.test_nearest import PROBES, TARGETS
from tests.test_tiles import generate_random_positions, get_shuffle_keys


def test_large_target_set_is_partitioned_by_tile_and_unneeded_leaves_are_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "MANY_ROWS", 0)
    positions = [
        *generate_random_positions(1, 60),
        *((900 + n / 100, 900) for n in range(300)),
    ]
    targets = [
        (n, "A" if n % 30 else "B", float(x), float(y))
        for n, (x, y) in enumerate(positions)
    ]
    probes = [
        (n, "AB"[n % 2], 2.0 * x, 2.0 * y)
        for n, (x, y) in enumerate([(451, 451), *generate_random_positions(2, 80)])
    ]
    grid = nearest.PointGrid(make_df(spark, TARGETS, targets), "target", ["name"])
    with written_plans(spark) as plans:
        nearest_df = grid.nearest(
            make_df(spark, PROBES, probes), ["probe"], together=["name"]
        )
    assert rows(nearest_df, "probe", "target") == [
        (
            n,
            min(
                (math.dist(position, target[2:]), target[0])
                for target in targets
                if target[1] == name
            )[1],
        )
        for n, name, *position in probes
    ]
    assert get_shuffle_keys(plans[0]) == {"_tile"} and "_bits" in plans[-1]


def test_replan_carries_over_crawl_results_by_tile(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tiles, "MANY_ROWS", 0)
    data_dir = write_tables(
        tmp_path,
        addresses=[(1, "1 ELM ST", grid_point(0, 40))],
        streets=[(1, "ELM ST", [path((0, 0), (100, 0))])],
        buildings=[(1, grid_box(-5, 35, 5, 45))],
        request_points=[(7, 1, "pano", grid_point(-1, -1), "ok")],
    )
    with written_plans(spark) as plans:
        replanned_df = replan_crawled_city(spark, data_dir)
    assert rows(replanned_df, "n", "old_gid", "status") == [
        (0, 7, "ok"),
        (1, None, None),
    ]
    assert [
        "_tile" in get_shuffle_keys(plan) for plan in plans if "AS _settled" in plan
    ] == [True, True]
