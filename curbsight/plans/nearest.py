"""Read-only nearest-neighbor jobs that find the request points closest to each address.

Distances are in the units of the local coordinate system ``crs``. Distances equal to six decimal places
count as ties, which are broken by the lowest point gid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsight.functions.names import NormalizationRules
from curbsight.operators.nearest import PointGrid, DistanceTolerance
from curbsight.operators.pairing import to_homes, to_viewpoints, with_street_name
from curbsight.operators.sightlines import HOME, VIEWPOINT
from curbsight.operators.visibility import nearest_visible
from curbsight.settings import LOCAL_CRS, MAX_DISTANCE
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import read_tables


def nearest_request_points(
    spark: SparkSession, data_dir: str, k: int = 3, crs: int = LOCAL_CRS
) -> DataFrame:
    """Find the exact ``k`` nearest request points for every address, with no distance limit.

    Returns one row per address and 1-based rank (``place``). Coincident points are ranked separately.
    """
    homes, points = _project_addresses_and_points(
        *read_tables(spark, data_dir, "addresses", "request_points"), crs
    )
    matches = PointGrid(points, "req_gid", k=k).nearest(
        homes, ["addr_gid"], keep_positions=False
    )
    return matches.select("addr_gid", "place", "req_gid", "dist")


def nearest_point_on_street(
    spark: SparkSession,
    data_dir: str,
    crs: int = LOCAL_CRS,
    names: NormalizationRules = NormalizationRules(),
) -> DataFrame:
    """Find each address's nearest point on its own street, which gives a view of the front of the building.

    Street names are matched after stripping units and directional prefixes. Returns every address with its
    ``match_name`` and nearest point, or with nulls if no street of that name has a point.
    """
    addresses, points, streets = read_tables(
        spark, data_dir, "addresses", "request_points", "streets"
    )
    addresses = addresses.withColumn("match_name", names.match_name("address"))
    points = with_street_name(
        points, streets.withColumn("street_name", names.strip_compass("street_name"))
    )
    targets = to_viewpoints(
        points.dropna(subset="street_name"),
        crs,
        "street_gid",
        "street_name AS match_name",
    )
    grid = PointGrid(materialize(targets.drop(*VIEWPOINT)), "req_gid", ["match_name"])
    matches = grid.nearest(
        to_homes(addresses, crs, "match_name").drop(*HOME),
        ["addr_gid"],
        keep_unmatched=True,
    )
    return matches.select("addr_gid", "match_name", "req_gid", "street_gid", "dist")


def approx_nearest_point(
    spark: SparkSession,
    data_dir: str,
    crs: int = LOCAL_CRS,
    factor: float = 1.1,
    margin: float = 10.0,
) -> DataFrame:
    """Find an approximate nearest point for every address, for exploratory analysis of a large region.

    The point is within ``factor`` times the nearest distance, plus ``margin``. ``dist`` is its exact distance.
    """
    homes, points = _project_addresses_and_points(
        *read_tables(spark, data_dir, "addresses", "request_points"), crs
    )
    matches = PointGrid(points, "req_gid").nearest(
        homes, ["addr_gid"], DistanceTolerance(factor, margin), keep_unmatched=True
    )
    return matches.select("addr_gid", "req_gid", "dist")


def nearest_visible_point(
    spark: SparkSession,
    data_dir: str,
    crs: int = LOCAL_CRS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Find each address's nearest point with a clear line of sight, so homes behind others also get a viewpoint.

    Returns every address with that point, or nulls if there is none within ``max_distance``, and the
    number of closer points that were ``skipped`` because they are obstructed.
    """
    return nearest_visible(
        *read_tables(spark, data_dir, "addresses", "request_points", "buildings"),
        crs,
        max_distance,
    )


def _project_addresses_and_points(
    addresses: DataFrame, points: DataFrame, crs: int
) -> tuple[DataFrame, DataFrame]:
    return to_homes(addresses, crs).drop(*HOME), to_viewpoints(points, crs).drop(
        *VIEWPOINT
    )
