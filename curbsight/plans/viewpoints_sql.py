"""DuckDB reference queries for the viewpoint jobs."""

from curbsight.plans import geometry_sql as sql
from curbsight.plans.streets_sql import interpolate_points


def build_pairing_ctes(
    addresses: str = "addresses",
    points: str = "request_points",
    streets: str = "streets",
    buildings: str = "buildings",
) -> str:
    """Build a WITH clause that defines the ``anchors``, ``around`` and ``visible`` CTEs for the given layers."""
    nearest_sightlines = sql.pair_sightlines(
        "(SELECT DISTINCT addr_gid, req_gid FROM winners)", "homes", "spots"
    )
    in_range_sightlines = (
        f"(FROM {sql.pair_sightlines('around', 'homes', 'spots')} WHERE dist <= 150)"
    )
    return f"""
    WITH homes AS MATERIALIZED (SELECT *, {sql.strip_house_number("address")} AS street_name FROM {addresses}),
    spots AS MATERIALIZED (SELECT p.*, street_name FROM {points} p LEFT JOIN {streets} s ON s.gid = street_gid),
    walls AS MATERIALIZED (FROM {buildings}),
    winners AS MATERIALIZED (
        SELECT addr_gid, req_gid, false AS on_street FROM {sql.nearest("homes", "spots")}
        UNION ALL SELECT addr_gid, req_gid, true FROM {sql.nearest("homes", "spots", "a.street_name = p.street_name")}),
    anchors AS MATERIALIZED (
        FROM winners JOIN {sql.with_hits(nearest_sightlines, "walls")} USING (addr_gid, req_gid) WHERE hits <= 1),
    around AS MATERIALIZED (
        SELECT DISTINCT p.gid AS req_gid, addr_gid FROM anchors JOIN {sql.with_projected_xy("spots")} a ON a.gid = req_gid
        JOIN {sql.with_projected_xy("spots")} p ON p.px BETWEEN a.px - 32 AND a.px + 32 AND {sql.distance_feet("a", "p")} <= 31),
    visible AS (FROM {sql.with_hits(in_range_sightlines, "walls")} WHERE hits <= 1)"""


def _closest_points_sql(addresses: str, key_alias: str) -> str:
    return f"""{build_pairing_ctes(addresses)}
    SELECT gid AS {key_alias}, address, overall.req_gid, overall.dist, own.req_gid AS req_gid_on_st, own.dist AS dist_on_st
    FROM homes LEFT JOIN (FROM anchors WHERE NOT on_street) overall ON overall.addr_gid = gid
    LEFT JOIN (FROM anchors WHERE on_street) own ON own.addr_gid = gid"""


def anchors_and_viewpoints_sql(
    points: str = "request_points", buildings: str = "buildings"
) -> str:
    """Build a query for each address's anchors and viewpoint count among the given points."""
    return f"""{build_pairing_ctes(points=points, buildings=buildings)}
    SELECT gid AS addr_gid, overall.req_gid, overall.dist, own.req_gid AS req_gid_on_st, own.dist AS dist_on_st,
           (SELECT count(*) FROM visible v WHERE v.addr_gid = homes.gid) AS viewpoints
    FROM homes LEFT JOIN (FROM anchors WHERE NOT on_street) overall ON overall.addr_gid = gid
    LEFT JOIN (FROM anchors WHERE on_street) own ON own.addr_gid = gid"""


STORED_POINT_VIEWPOINTS = anchors_and_viewpoints_sql()

PLANNED_VIEWPOINTS = f"""{build_pairing_ctes(points=interpolate_points("streets"))}
SELECT addr_gid, street_gid, piece_no, n, req_gid, geom.x AS x, geom.y AS y FROM visible JOIN spots ON gid = req_gid"""

CLOSEST_POINTS = _closest_points_sql("addresses", "gid")

CLOSEST_POINTS_IN_NEIGHBORHOOD = _closest_points_sql(
    f"(FROM addresses SEMI JOIN {sql.points_in_polygons('addresses', sql.TRIAL_NEIGHBORHOOD)} USING (gid))",
    "addr_gid",
)

ANCHOR_PAIRS = f"{build_pairing_ctes()} SELECT DISTINCT addr_gid, req_gid FROM anchors"

PAIRS_WITHIN_RADIUS = f"{build_pairing_ctes()} FROM around"

EXTENDED_PAIRS = f"""{build_pairing_ctes("(FROM addresses ANTI JOIN addr_req_point_join ON addr_gid = gid)")}
SELECT req_gid, addr_gid, true AS added FROM visible UNION ALL SELECT *, false FROM {sql.STORED_PAIRS}"""

NEAR_PAIRS = f"""
SELECT req_gid, addr_gid, dist FROM {sql.STORED_PAIRS} LEFT JOIN {sql.STORED_SIGHTLINES} USING (req_gid, addr_gid)
WHERE dist IS NULL OR dist <= 150"""

SIGHTLINE_HITS = f"""
SELECT req_gid, addr_gid, hits
FROM {sql.STORED_PAIRS} LEFT JOIN {sql.with_hits(sql.STORED_SIGHTLINES)} USING (req_gid, addr_gid)"""

UNBLOCKED_PAIRS = f"FROM ({SIGHTLINE_HITS}) WHERE hits IS NULL OR hits <= 1"

PAIRED_POINTS = """
SELECT gid, street_gid, pano_id, status, geom.x AS x, geom.y AS y
FROM request_points SEMI JOIN addr_req_point_join ON req_gid = gid"""

PAIR_DETAILS = f"""
SELECT req_gid, addr_gid, address, street_name, dist
FROM {sql.STORED_SIGHTLINES} JOIN addresses a ON a.gid = addr_gid JOIN request_points p ON p.gid = req_gid
LEFT JOIN streets s ON s.gid = street_gid"""
