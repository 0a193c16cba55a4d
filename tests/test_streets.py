"""Test merging, splitting and sampling of street geometries."""

import random

import pytest
from curbsight.functions.projection import IdentityProjection
from curbsight.operators.layers import collect_parts, explode_parts
from curbsight.operators.measures import interpolate_along_paths, line_lengths
from curbsight.plans import streets, streets_sql
from curbsight.schemas import LINES_TYPE
from curbsight.sources.tables import TableFolder
from tests.support import (
    assert_tables_equal,
    grid_box,
    make_df,
    path,
    rows,
    query_duckdb,
    values,
    write_tables,
)

# Two disjoint pieces of a street in southern Oregon, about 465 and 78 feet long.
LONG_PIECE = [(-123.06976962, 44.033450161), (-123.06979683, 44.032173712)]
SHORT_PIECE = [(-123.06976965, 44.033544754), (-123.06975882, 44.033759762)]


@pytest.fixture(scope="module")
def tangle(spark, tmp_path_factory):
    """Write chains and rings of shuffled, reversed segments, plus random streets with gaps, branches and zero-length segments."""
    rng = random.Random(11)

    def random_street(gid):
        vertices = [(37 * i, rng.randrange(90)) for i in range(rng.randint(2, 12))]
        if gid % 3 == 0:
            vertices.append(vertices[0])
        endpoints = (
            [rng.choices(vertices[:4], k=2) for _ in vertices]
            if gid % 3 == 1
            else list(zip(vertices, vertices[1:]))
        )
        segments = [
            path(*((x, y + 211 * gid) for x, y in pair))[:: rng.choice([1, -1])]
            for pair in endpoints
        ]
        return gid, "ELM ST", rng.sample(segments, len(segments))

    return write_tables(
        tmp_path_factory.mktemp("tangle"),
        streets=[*map(random_street, range(1, 90)), (90, None, None)],
        neighborhoods=[(1, "All", grid_box(0, 0, 500, 20_000))],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streets.merge_street_lines, streets_sql.MERGED_LINES),
        (streets.split_disjoint_streets, streets_sql.REPAIRED_STREETS),
        (streets.street_piece_measures, streets_sql.PIECE_MEASURES),
    ],
    ids=["merge", "split", "measure"],
)
def test_street_jobs_match_brute_force_on_random_streets(spark, tangle, job, statement):
    assert_tables_equal(job(spark, tangle), query_duckdb(tangle, statement))


def test_disjoint_street_is_split_into_one_street_per_piece(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, streets=[(1, "ELM ST", [LONG_PIECE, SHORT_PIECE])]
    )
    for _ in range(2):
        repaired_df = streets.split_disjoint_streets(spark, data_dir, data_dir)
        assert rows(repaired_df, "gid", "street_name", "pieces") == [
            (2, "ELM ST", 1),
            (3, "ELM ST", 1),
        ]


def test_junction_point_is_assigned_to_later_street(spark, tmp_path):
    connected_streets = [
        (1, "ELM ST", [path((0, 0), (20, 0))]),
        (2, "OAK ST", [path((20, 0), (20, 15))]),
    ]
    points_df = streets.create_request_points(
        spark, write_tables(tmp_path, streets=connected_streets)
    )
    assert rows(points_df, "gid", "street_gid", "n") == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 2, 1),
    ]


@pytest.mark.parametrize(
    "parameters", [{"spacing": 0}, {"spacing": float("nan")}, {"crs": 1234}]
)
def test_invalid_parameters_are_rejected_before_any_write(
    spark, tangle, tmp_path, parameters
):
    with pytest.raises(ValueError):
        streets.create_request_points(spark, tangle, str(tmp_path), **parameters)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("fraction", "expected"), [(0, (0, 0)), (0.5, (3, 0.5)), (1, (3, 4))]
)
def test_interpolation_follows_bends_and_ignores_duplicate_vertices(
    spark, fraction, expected
):
    bent_street_df = make_df(
        spark, "streets", [(1, "", [[(0.0, 0.0), (3.0, 0.0), (3.0, 0.0), (3.0, 4.0)]])]
    )
    assert rows(
        interpolate_along_paths(
            bent_street_df.selectExpr("gid", "geom[0] AS path"),
            IdentityProjection(),
            fraction,
        ),
        "x",
        "y",
    ) == [expected]


def test_collect_and_explode_parts_round_trip(spark):
    parts_df = make_df(
        spark,
        f"gid bigint, a {LINES_TYPE}, b {LINES_TYPE}",
        [(1, [LONG_PIECE], [SHORT_PIECE]), (2, None, [LONG_PIECE]), (3,)],
    )
    assert rows(
        explode_parts(collect_parts(parts_df, "a", "b")), "gid", "piece_no"
    ) == [(1, 1), (1, 2), (2, 1)]


def test_large_directory_entry_is_split_across_rows_without_data_loss(
    spark, tangle, tmp_path
):
    (entry,) = streets.collect_streets_by_name(
        spark, tangle, str(tmp_path), vertices_per_row=200
    ).collect()
    piece_counts = values(
        TableFolder(spark, tmp_path)
        .read("street_directory")
        .selectExpr("size(geom) AS size"),
        "size",
    )
    assert len(piece_counts) > 1
    assert sum(piece_counts) == entry.pieces
