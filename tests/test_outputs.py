"""Tests for the side-output tables that jobs publish, against hand-computed expected rows."""

from datetime import UTC, datetime
from decimal import Decimal

from curbsight.plans import crawl, distress, maintenance, streets
from curbsight.schemas import PAIRS_TABLE
from curbsight.sources.tables import TableFolder
from curbsight.streaming import arrivals
from tests.support import grid_point, grid_box, path, rows, values, write_tables

NEIGHBORHOOD_ROWS = [
    (1, "West", grid_box(0, 0, 100, 100), False),
    (2, "East", grid_box(100, 0, 200, 100)),
    (3, "Done", grid_box(0, 200, 9, 209), True),
]
LANE = [path((1, 1), (9, 1))]


def run(spark, tmp_path, job, **tables):
    store = TableFolder(spark, tmp_path / "out")
    return job(spark, write_tables(tmp_path / "in", **tables), store.path), store


def march_date(day):
    return datetime(2023, 3, day, tzinfo=UTC)


def test_worklist_is_partitioned_by_unfinished_neighborhood(spark, tmp_path):
    statuses = {1: None, 2: "error", 3: "ok", 4: None, 5: None}
    worklist_df, store = run(
        spark,
        tmp_path,
        crawl.crawl_worklist,
        neighborhoods=NEIGHBORHOOD_ROWS,
        addresses=[
            (1, "a", grid_point(50, 50)),
            (2, "b", grid_point(150, 50)),
            (3, "c", grid_point(5, 205)),
        ],
        request_points=[
            (gid, 1, None, grid_point(gid, 0), status)
            for gid, status in statuses.items()
        ],
        addr_req_point_join=[(1, 1), (1, 2), (1, 2), (2, 2), (3, 1), (4, 3)],
    )
    assert rows(worklist_df, "req_gid", "hood_gid", "address_count") == [
        (1, 1, 2),
        (2, 2, 1),
    ]
    assert values(
        spark.read.parquet(f"{store.location('crawl_worklist')}/hood_gid=2"), "req_gid"
    ) == [2]


def test_applies_latest_result_and_quarantines_invalid_results(spark, tmp_path):
    results = [
        (1, 1, "ok", "new", march_date(2)),
        (2, 1, "error", None, march_date(1)),
        (3, 2, "error", None, march_date(1)),
    ]
    results += [
        (4, 1, None, None, march_date(3)),
        (5, None, "ok", "p", march_date(1)),
        *[(6, 9, "ok", "p", march_date(1))] * 2,
    ]
    _, store = run(
        spark,
        tmp_path,
        crawl.apply_crawl_results,
        request_points=[(gid, 1, "old", grid_point(gid, 0)) for gid in (1, 2, 3)],
        crawl_results=results,
    )
    stored_points = rows(store.read("request_points"), "gid", "status", "pano_id")
    assert stored_points == [(1, "ok", "new"), (2, "error", "old"), (3, None, "old")]
    quarantined = rows(store.read("crawl_results_quarantine"), "result_id", "reason")
    assert quarantined == [(4, "no_status"), (5, "no_point"), (6, "unknown_point")]


def test_deduplicating_request_points_cascades_to_pairs(spark, tmp_path):
    points = [
        (1, 1, None, grid_point(0, 0)),
        (2, 1, None, grid_point(0, 0)),
        (3, 1, None, grid_point(9, 0)),
    ]
    pairs = [(1, 7), (2, 7), (8, 7)]
    deduped_df, store = run(
        spark,
        tmp_path,
        streets.dedupe_request_points,
        request_points=points,
        addr_req_point_join=pairs,
    )
    assert rows(deduped_df, "gid", "points_removed", "pairs_removed") == [
        (2, 1, 1),
        (3, 0, 0),
    ]
    assert (values(store.read("request_points")), rows(store.read(PAIRS_TABLE))) == (
        [2, 3],
        [(2, 7), (8, 7)],
    )


def test_merged_lines_keep_every_vertex(spark, tmp_path):
    lines = [path((0, 0), (5, 0)), path((9, 9), (5, 0)), path((20, 0), (30, 0))]
    _, store = run(
        spark, tmp_path, streets.merge_street_lines, streets=[(1, "ELM ST", lines)]
    )
    assert rows(store.read("merged_lines"), "first_piece", "geom") == [
        (1, [path((0, 0), (5, 0), (9, 9))]),
        (3, lines[2:]),
    ]


def test_renumber_keys_publishes_old_to_new_key_maps(spark, tmp_path):
    _, store = run(
        spark,
        tmp_path,
        maintenance.renumber_keys,
        addresses=[(30, "b", grid_point(0, 0)), (10, "a", grid_point(0, 0))],
        streets=[(7, "ELM ST", LANE)],
        request_points=[(50, 7, None, grid_point(0, 0))],
        addr_req_point_join=[(50, 30), (50, 1)],
    )
    key_maps = [
        rows(store.read(f"{name}_key_map"))
        for name in ("addresses", "streets", "request_points")
    ]
    assert key_maps == [[(10, 1), (30, 2)], [(7, 1)], [(50, 1)]]
    assert (rows(store.read(PAIRS_TABLE)), rows(store.read("broken_links"))) == (
        [(1, 2)],
        [(PAIRS_TABLE, "addr_gid", "1", 1)],
    )


def test_rejected_addresses_are_stored_with_reason(spark, tmp_path):
    records = [
        (1, grid_point(5, 5)),
        (1, None),
        (1, grid_point(900, 0)),
        (0, grid_point(5, 5)),
        (1, grid_point(55, 55)),
        (1, grid_point(30, 30)),
    ]
    cleaned_df, store = run(
        spark,
        tmp_path,
        arrivals.stream_clean_addresses,
        addresses_raw=[
            (gid, house_number, "ELM", "ST", point)
            for gid, (house_number, point) in enumerate(records)
        ],
        neighborhoods=NEIGHBORHOOD_ROWS,
        landuse_raw=[(1, "INDUSTRIAL", grid_box(50, 50, 60, 60))],
        buildings=[(1, grid_box(0, 0, 9, 9))],
    )
    assert values(cleaned_df, "raw_gid") == [0]
    reasons = ["no_point", "outside", "unnumbered", "non_residential", "no_building"]
    assert rows(store.read("refused_addresses"), "gid", "reason") == list(
        enumerate(reasons, 1)
    )


def test_distress_clusters_label_core_border_and_noise_points(spark, tmp_path):
    x_offsets = [0, 10, 20, 30, 165, 900, 15]
    scores = [Decimal("0.5")] * 6 + [Decimal("0.4999")]
    input_dir = write_tables(
        tmp_path,
        addresses=[(gid, "a", grid_point(x, 0)) for gid, x in enumerate(x_offsets)],
        screenshots=[
            (gid, gid, None, None, None, None, score)
            for gid, score in enumerate(scores)
        ],
    )
    expected = [
        *((gid, "core", 0) for gid in range(4)),
        (4, "border", 0),
        (5, "noise", None),
    ]
    assert rows(distress.distress_clusters(spark, input_dir)) == expected
