"""DuckDB reference queries for the end-to-end single-city pipeline."""

from curbsight.plans import geometry_sql as sql
from curbsight.plans.addresses_sql import CLEAN_ADDRESSES
from curbsight.plans.buildings_sql import BUILDINGS_IN_NEIGHBORHOODS
from curbsight.plans.streets_sql import STREETS_IN_NEIGHBORHOODS, interpolate_points
from curbsight.plans.viewpoints_sql import build_pairing_ctes

HOME_VIEWPOINTS = f"""
WITH cleaned AS MATERIALIZED (SELECT gid, address, struct_pack(x, y) AS geom FROM ({CLEAN_ADDRESSES})),
roads AS MATERIALIZED (SELECT gid, {sql.strip_directional_prefix("street_name")} AS street_name, geom FROM {STREETS_IN_NEIGHBORHOODS})
FROM ({build_pairing_ctes("cleaned", interpolate_points("roads"), "roads", BUILDINGS_IN_NEIGHBORHOODS)}
    SELECT gid, address, count(req_gid) AS viewpoints, min(dist) AS nearest_ft, max(dist) AS farthest_ft
    FROM homes LEFT JOIN visible ON addr_gid = gid GROUP BY ALL)"""


_NON_RESIDENTIAL_BUILDINGS = (
    f"(FROM buildings WHERE use_class NOT IN {sql.RESIDENTIAL})"
)

BARE_HOME_VIEWPOINTS = f"""
WITH cleaned AS MATERIALIZED (
    SELECT r.gid, {sql.strip_unit(sql.ADDRESS_TEXT)} AS address, building_gid, struct_pack(c.x, c.y) AS geom
    FROM addresses_raw r JOIN {sql.first_intersecting_polygon("addresses_raw", "buildings", "building_gid")} USING (gid)
    ANTI JOIN {sql.points_in_polygons("addresses_raw", _NON_RESIDENTIAL_BUILDINGS)} USING (gid)
    JOIN {sql.centroids("buildings")} c ON c.gid = building_gid
    WHERE addr_num IS DISTINCT FROM 0 QUALIFY r.gid = max(r.gid) OVER (PARTITION BY c.x, c.y)),
roads AS MATERIALIZED (
    SELECT gid, {sql.strip_directional_prefix("street_name")} AS street_name, geom FROM streets
    WHERE street_name IS NOT NULL AND geom IS NOT NULL)
FROM ({build_pairing_ctes("cleaned", interpolate_points("roads"), "roads")}
    SELECT gid, address, building_gid, count(req_gid) AS viewpoints, min(dist) AS nearest_ft
    FROM homes LEFT JOIN visible ON addr_gid = gid GROUP BY ALL)"""
