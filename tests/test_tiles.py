"""Test that tile-partitioned joins match untiled joins with fewer shuffles, using a small dataset and lowered thresholds."""

import random
import re

import pytest

from curbsight.operators import frames, polygon_grid, sightlines, tiles
from curbsight.session import shared_setting
from tests.support import grid_point, grid_box, make_df, rows, values, written_plans

SIGHTLINE_SCHEMA = "addr_gid bigint, req_gid bigint, addr_x double, addr_y double, req_x double, req_y double"


def get_shuffle_keys(plan):
    """Return the columns used for hash partitioning in a physical plan."""
    return set(
        re.findall(
            r"(\w+)#", "".join(re.findall(r"Exchange hashpartitioning\([^)]*", plan))
        )
    )


def generate_random_positions(seed, count):
    """Return random positions around the origin of the test grid, where four tiles meet."""
    rng = random.Random(seed)
    return [(rng.randint(-500, 500), rng.randint(-500, 500)) for _ in range(count)]


@pytest.fixture(scope="module")
def crossings(spark):
    """Return a footprint grid, sightlines and expected hits. One building has a ring wider than a tile, and 60 lines share a start point."""
    polygons = [
        grid_box(x, y, x + 40, y + 40) for x, y in generate_random_positions(1, 60)
    ]
    polygons += [
        polygons[0],
        grid_box(-90_000, -9000, -60_000, -8990)
        + grid_box(-70_000, -8980, -69_990, -8970),
    ]
    endpoints = [
        *zip(generate_random_positions(2, 80), generate_random_positions(3, 80)),
        *(((3, 3), end) for end in generate_random_positions(4, 60)),
    ]
    endpoints += [((-69_995, -8960), (-69_995, -9010))]
    records = [
        (gid, gid, *grid_point(*start), *grid_point(*end))
        for gid, (start, end) in enumerate(endpoints)
    ]
    lines = sightlines.materialize_sightlines(
        make_df(spark, SIGHTLINE_SCHEMA, [*records, (999, 999)])
    )
    footprints = sightlines.footprint_grid(
        make_df(spark, "buildings", enumerate(polygons))
    )
    return footprints, lines, rows(sightlines.with_hits(lines, footprints))


def test_sightline_hits_are_counted_per_tile(spark, crossings, monkeypatch):
    footprints, lines, expected = crossings
    monkeypatch.setattr(tiles, "MANY_ROWS", 10)
    monkeypatch.setattr(tiles, "CROWDED_TILE", 50)
    monkeypatch.setattr(polygon_grid, "_SPARSE_PROBES", 0)
    original_conf = spark.conf.getAll
    with written_plans(spark) as plans:
        assert rows(sightlines.with_hits(lines, footprints)) == expected
    (plan,) = (plan for plan in plans if "edge_tests" in plan)
    assert (
        get_shuffle_keys(plan) == {"_tile", "_word"}
        and spark.conf.getAll == original_conf
    )


def test_large_saved_grid_uses_bucketed_scan_without_reshuffling(
    spark, crossings, monkeypatch, tmp_path
):
    footprints, lines, expected = crossings
    monkeypatch.setattr(tiles, "MANY_ROWS", 10)
    footprints.save(str(tmp_path))
    with written_plans(spark) as plans:
        assert (
            rows(
                sightlines.with_hits(
                    lines, polygon_grid.PolygonGrid.load(spark, str(tmp_path))
                )
            )
            == expected
        )
    (plan,) = (plan[: plan.index("/tiles]")] for plan in plans if "edge_tests" in plan)
    assert "hashpartitioning(cell" not in plan and "Bucketed: true" in "".join(plans)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = values(
        frames.bloom_prefilter(
            spark.range(5000),
            make_df(spark, "id int", [(7,), (4242,), (None,)]),
            ["id"],
        ),
        "id",
    )
    assert candidate_ids == [7, 4242]


def test_shared_setting_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    original_conf = spark.conf.getAll
    first_context, second_context = (
        shared_setting(spark, conf_key, "1k") for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1k"
    assert spark.conf.getAll == original_conf
