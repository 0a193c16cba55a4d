"""Test the cleaning rules that reduce raw address points to one residential address per building."""

from datetime import datetime

import pytest

from curbsight.functions.names import (
    NormalizationRules,
    build_address,
    has_zero_house_number,
)
from curbsight.operators import polygon_grid
from curbsight.operators.measures import compute_polygon_measures
from curbsight.plans import addresses, addresses_sql
from curbsight.schemas import SchemaError
from curbsight.settings import CitySettings
from curbsight.sources.tables import TableFolder
from tests.support import (
    GRID_STEP_DEGREES,
    assert_tables_equal,
    grid_point,
    grid_box,
    make_df,
    path,
    grid_ring,
    rows,
    query_duckdb,
    values,
    write_tables,
)

U_SHAPE = [
    [
        path(
            (0, 0),
            (10, 0),
            (10, 20),
            (20, 20),
            (20, 0),
            (30, 0),
            (30, 30),
            (0, 30),
            (0, 0),
        )
    ]
]


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write a dataset with one raw address for each way to pass or fail the cleaning rules."""
    return write_tables(
        tmp_path_factory.mktemp("town"),
        neighborhoods=[(1, "Centre", grid_box(0, 0, 1000, 100)), (2, "Undrawn", None)],
        landuse_raw=[
            (1, "RESIDENTIAL", grid_box(0, 0, 300, 100)),
            (2, "SHOPS", grid_box(90, 0, 140, 40)),
            (3, None, grid_box(190, 0, 240, 40)),
        ],
        buildings=[
            (1, U_SHAPE),
            *(
                (gid, grid_box(100 * gid - 100, 0, 100 * gid - 80, 20))
                for gid in (2, 3, 4, 5, 20)
            ),
            (6, U_SHAPE),
            (7, U_SHAPE),
        ],
        streets=[(1, "E ELM ST", [path((0, -40), (900, -40))])],
        addresses_raw=[
            (1, 1, "ELM", "ST", grid_point(5, 5)),
            (2, 1, "ELM", "ST UNIT B", grid_point(25, 5)),
            (3, 3, "ELM", "ST", grid_point(105, 5)),
            (4, None, "ELM", None, grid_point(200, 0)),
            (5, 0, "ELM", "ST", grid_point(305, 5)),
            (6, 9, "ELM", "ST", grid_point(423, 5)),
            (7, 11, "ELM", "ST", grid_point(1905, 5)),
            (8, 13, "ELM", "ST", None),
        ],
    )


def test_cleaning_applies_custom_settings(spark, town):
    settings = CitySettings(
        snap_tolerance=5,
        residential_classes=("RESIDENTIAL", "SHOPS"),
        names=NormalizationRules(unit=r" ST\b"),
    )
    cleaned_df = addresses.clean_city_addresses(spark, town, settings=settings)
    assert rows(cleaned_df, "gid", "address") == [
        (2, "1 ELM UNIT B"),
        (3, "3 ELM"),
        (4, " ELM "),
        (6, "9 ELM"),
    ]


def test_filtering_snapping_and_reporting_share_one_building_index(
    spark, town, monkeypatch
):
    indexed_dfs = []
    original_ring_chains = polygon_grid.ring_chains

    def spy_ring_chains(polygons, cell):
        indexed_dfs.append(polygons)
        return original_ring_chains(polygons, cell)

    monkeypatch.setattr(polygon_grid, "ring_chains", spy_ring_chains)
    addresses.clean_city_addresses(spark, town, settings=CitySettings(snap_tolerance=5))
    is_u_shape = f"size(geom[0][0]) = {len(U_SHAPE[0][0])}"
    assert sum(df.where(is_u_shape).count() for df in indexed_dfs) == 1


def test_load_addresses_reports_missing_raw_column(spark, town):
    with pytest.raises(SchemaError, match="HOUSE_NO"):
        addresses.load_addresses(
            spark, town, columns=("HOUSE_NO", "str_name", "str_suffix")
        )


def test_centroids_subtract_holes_and_fall_back_to_boundary_for_zero_area(spark):
    geometries = {
        1: [[grid_ring(0, 0, 4, 4), grid_ring(0, 0, 2, 4)]],
        2: [[grid_ring(0, 0, 2, 2)[::-1]], [grid_ring(10, 0, 12, 6)]],
        3: [[path((0, 0), (8, 4), (2, 1), (0, 0))]],
        4: [[path(*[(5, 5)] * 4)]],
    }
    measures_df = compute_polygon_measures(
        make_df(spark, "buildings", geometries.items())
    )
    assert [
        area / GRID_STEP_DEGREES**2 for _, area in rows(measures_df, "gid", "area")
    ] == [8, 16, 0, 0]
    expected = [
        pytest.approx(centroid, abs=1e-13)
        for centroid in path((3, 2), (8.5, 2.5), (4, 2), (5, 5))
    ]
    assert [
        tuple(centroid) for _, centroid in rows(measures_df, "gid", "centroid")
    ] == expected


def test_name_normalization_is_single_pass_and_case_sensitive(spark):
    expected = {
        "12 E ELM ST UNIT A": ("ELM ST", False),
        "12 N E ST #4 #5": ("E ST #4", False),
        "12A ELM ST": ("12A ELM ST", False),
        "7 e Elm St Apt 2": ("e Elm St Apt 2", True),
        "3 ROUTE 66": ("ROUTE 66", True),
        "5 ELM ST\N{NO-BREAK SPACE}APT É": ("ELM ST\N{NO-BREAK SPACE}APT É", False),
    }
    rules = NormalizationRules()
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    normalized_df = input_df.select(
        "text", rules.match_name("text"), rules.is_doubtful(rules.strip_unit("text"))
    )
    assert {
        text: (name, is_doubtful) for text, name, is_doubtful in normalized_df.collect()
    } == expected


def test_has_zero_house_number_matches_only_a_single_zero(spark):
    raw_df = make_df(
        spark,
        "number string, name string, suffix string",
        [("0", "A"), ("00", "A"), ("10", "A"), (None, "0")],
    )
    addresses_df = raw_df.select(build_address(*raw_df.columns).alias("address"))
    assert values(addresses_df.where(~has_zero_house_number("address")), "address") == [
        " 0 ",
        "00 A ",
        "10 A ",
    ]


def test_merge_address_delivery_is_idempotent(spark, tmp_path):
    older_ts = datetime(2022, 1, 1)
    newer_ts = datetime(2022, 6, 1)
    data_dir = write_tables(
        tmp_path,
        addresses=[
            (10, "1 ELM ST", grid_point(0, 0)),
            (11, "1 ELM ST", grid_point(0, 0)),
            (12, "2 ELM ST", grid_point(50, 0)),
        ],
        addresses_raw=[
            (1, 1, "ELM", "ST", grid_point(100, 0), newer_ts),
            (2, 1, "ELM", "ST", grid_point(5, 0), older_ts),
            (3, 1, "ELM", "ST", grid_point(6, 0), None),
            (4, 1, "ELM", "ST", grid_point(160, 0), newer_ts),
            (5, 1, "ELM", "ST", grid_point(160, 0), newer_ts),
            (6, 2, "ELM", "ST", None, newer_ts),
        ],
    )
    for _ in range(2):
        merged_df = addresses.merge_address_delivery(spark, data_dir, data_dir)
        assert_tables_equal(
            merged_df, query_duckdb(data_dir, addresses_sql.MERGED_ADDRESSES)
        )
    assert rows(merged_df, "gid", "action", "raw_gid") == [
        (10, "updated", 1),
        (11, "updated", 1),
        (12, "kept", None),
        (13, "inserted", 5),
    ]
    store = TableFolder(spark, data_dir)
    assert len(store.versions()) == 1
    assert rows(store.read("addresses_quarantine"), "gid", "reason") == [
        (6, "no_point")
    ]
