"""Test that tile-partitioned address filtering matches the untiled results."""

from curbsight.operators import tiles
from curbsight.operators.cleaning import ResidentialAddressFilter
from curbsight.sources.scratch import materialize
from tests.support import grid_point, grid_box, make_df, rows, values, written_plans
from tests.test_tiles import generate_random_positions, get_shuffle_keys


def test_tiled_address_filter_matches_untiled_with_and_without_skew(spark, monkeypatch):
    address_filter = ResidentialAddressFilter(
        make_df(
            spark,
            "neighborhoods",
            [(1, "Wide", grid_box(-20_000, -400, 20_000, 20_000))],
        ),
        make_df(spark, "landuse_raw", [(1, "SHOP", grid_box(-200, -200, 200, 200))]),
        make_df(
            spark,
            "buildings",
            [
                (gid, grid_box(x, y, x + 90, y + 90))
                for gid, (x, y) in enumerate(generate_random_positions(1, 60))
            ],
        ),
        ["HOME"],
    )
    points = [
        *(grid_point(*position) for position in generate_random_positions(2, 80)),
        *[grid_point(0, 0)] * 50,
        None,
    ]
    addresses_df = make_df(
        spark,
        "addresses",
        [(gid, "1 ELM ST", point) for gid, point in enumerate(points)],
    )
    expected = rows(address_filter.judge(addresses_df))
    monkeypatch.setattr(tiles, "MANY_ROWS", 10)
    with written_plans(spark) as plans, tiles.allow_copartitioned_joins(spark):
        classified_df = materialize(address_filter.judge(addresses_df, by_tile=True))
    assert (
        rows(classified_df) == expected
        and len(set(values(classified_df, "refusal"))) == 5
    )
    assert get_shuffle_keys(plans[0]) == {"_tile"}
    monkeypatch.setattr(tiles, "CROWDED_TILE", 40)
    assert rows(address_filter.judge(addresses_df, by_tile=True)) == expected
