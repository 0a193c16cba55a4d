"""DuckDB reference queries for the jobs that reprocess a stored city."""

from curbsight.plans import geometry_sql as sql
from curbsight.plans.streets_sql import REPAIRED_STREETS
from curbsight.plans.viewpoints_sql import PLANNED_VIEWPOINTS

ROWS_DELETED_BY_CLEANING = f"""
WITH screened AS (
    SELECT a.gid, c.x, c.y,
           CASE WHEN address LIKE '0 %' THEN 'unnumbered' WHEN veto_gid IS NOT NULL THEN 'non_residential'
                WHEN building_gid IS NULL THEN 'no_building' END AS refusal
    FROM addresses a
    LEFT JOIN {sql.first_intersecting_polygon("addresses", sql.NON_RESIDENTIAL_LAND, "veto_gid")} USING (gid)
    LEFT JOIN {sql.first_intersecting_polygon("addresses", "buildings", "building_gid")} USING (gid)
    LEFT JOIN {sql.centroids("buildings")} c ON c.gid = building_gid),
lost_homes AS MATERIALIZED (
    SELECT gid AS addr_gid, coalesce(refusal, 'duplicate') AS cause FROM screened
    QUALIFY refusal IS NOT NULL OR gid < max(gid) OVER (PARTITION BY refusal, x, y)),
split AS MATERIALIZED (SELECT DISTINCT source_gid FROM ({REPAIRED_STREETS}) WHERE piece_no > 0),
lost_points AS (SELECT gid FROM request_points WHERE street_gid IN (FROM split))
SELECT 'addresses' AS table_name, addr_gid AS row_id, NULL::BIGINT AS addr_gid, cause FROM lost_homes
UNION SELECT 'streets', source_gid, NULL, 'split' FROM split
UNION SELECT 'request_points', gid, NULL, 'split' FROM lost_points
UNION SELECT 'screenshots', id, addr_gid, cause FROM screenshots JOIN lost_homes USING (addr_gid)
UNION SELECT 'addr_req_point_join', req_gid, addr_gid, coalesce(cause, 'split')
FROM addr_req_point_join LEFT JOIN lost_homes USING (addr_gid)
WHERE cause IS NOT NULL OR req_gid IN (FROM lost_points)"""

REPLANNED_POINTS = f"""
WITH planned AS MATERIALIZED (
    SELECT street_gid, piece_no, n, req_gid, x, y, struct_pack(x, y) AS geom, count(*) AS address_count
    FROM ({PLANNED_VIEWPOINTS}) GROUP BY ALL)
SELECT p.street_gid, piece_no, n, req_gid + (SELECT greatest(max(gid), 0) FROM request_points) AS gid, p.x, p.y,
       address_count, old.gid AS old_gid, status, pano_id
FROM {sql.with_projected_xy("planned")} p
LEFT JOIN {sql.with_projected_xy("request_points")} old ON status IN ('ok', 'no_imagery') AND {sql.distance_feet("p", "old")} <= 15
QUALIFY row_number() OVER (PARTITION BY req_gid ORDER BY round({sql.distance_feet("p", "old")}, 6), old.gid) = 1"""
