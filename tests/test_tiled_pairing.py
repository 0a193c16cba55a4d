"""Test tile-partitioned pairing of addresses with viewpoints, and compression of published tables."""

import re

import pyarrow.parquet as pq

from curbsight.operators import pairing, tiles
from curbsight.session import spark_settings
from curbsight.sources.tables import TableFolder
from tests.support import grid_point, grid_box, make_df, rows, written_plans
from tests.test_tiles import generate_random_positions, get_shuffle_keys


def test_viewpoints_are_found_across_tile_boundaries_and_in_skewed_tiles(
    spark, monkeypatch
):
    address_positions = [*generate_random_positions(1, 40), *[(3, 3)] * 30]
    anchors = pairing.Anchors(
        make_df(
            spark,
            "addresses",
            [
                (gid, f"1 ROAD {gid % 2}", grid_point(*position))
                for gid, position in enumerate(address_positions)
            ],
        ),
        make_df(
            spark,
            "request_points",
            [
                (gid, gid % 2, None, grid_point(*position))
                for gid, position in enumerate(generate_random_positions(2, 400))
            ],
        ),
        make_df(spark, "streets", [(0, "ROAD 0"), (1, "ROAD 1")]),
        make_df(
            spark, "buildings", [(gid, grid_box(0, -500, 1, 500)) for gid in (1, 2)]
        ),
        3734,
    )
    expected = rows(anchors.judged_pairs(80.0, 100.0))
    monkeypatch.setattr(tiles, "MANY_ROWS", 100)
    monkeypatch.setattr(tiles, "CROWDED_TILE", 25)
    monkeypatch.setattr(pairing, "_TILE_SIDE", 256.0)
    with written_plans(spark) as plans:
        assert rows(anchors.judged_pairs(80.0, 100.0)) == expected
    assert get_shuffle_keys(plans[0]) == {"_tile"} and {
        is_clear for *_, is_clear in expected
    } == {False, True}


def test_points_are_joined_to_streets_before_coordinate_projection(spark):
    points_df = make_df(spark, "request_points", [(1, 1, None, grid_point(0, 0))])
    streets_df = make_df(spark, "streets", [(1, "ELM")])
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans(spark) as plans:
        pairing.viewpoint_grid(points_df, streets_df, 3734)
    assert not re.search(r"\bt[xy]#", plans[0][plans[0].index("Exchange") :])


def test_published_tables_are_compressed(spark):
    (file_uri,) = (
        TableFolder(spark)
        .replace("numbers", spark.range(100_000, numPartitions=1))
        .inputFiles()
    )
    column_metadata = (
        pq.read_metadata(file_uri.removeprefix("file://")).row_group(0).column(0)
    )
    assert column_metadata.total_compressed_size < 2 * column_metadata.num_values
