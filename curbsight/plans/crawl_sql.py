"""DuckDB reference queries for the crawl jobs."""

from curbsight.plans import geometry_sql as sql

_IS_PENDING = "coalesce(status, '') NOT IN ('ok', 'no_imagery')"

POINTS_AFTER_CRAWL = """
WITH deciding AS (
    SELECT *, count(*) OVER (PARTITION BY req_gid) AS attempts
    FROM (SELECT DISTINCT * FROM crawl_results WHERE status IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY req_gid ORDER BY fetched_at DESC, result_id DESC) = 1)
SELECT gid, coalesce(d.status, p.status) AS status, coalesce(d.pano_id, p.pano_id) AS pano_id,
       coalesce(attempts, 0) AS attempts,
       coalesce(d.status, p.status) IS DISTINCT FROM p.status
       OR coalesce(d.pano_id, p.pano_id) IS DISTINCT FROM p.pano_id AS changed
FROM request_points p LEFT JOIN deciding d ON req_gid = gid"""

FINISHED_NEIGHBORHOODS = f"""
SELECT n.gid, hood_name, n.finished AS was_finished, count(DISTINCT p.gid) AS point_count,
       count(DISTINCT p.gid) FILTER ({_IS_PENDING}) AS open_count, point_count > 0 AND open_count = 0 AS finished
FROM neighborhoods n LEFT JOIN {sql.ADDRESS_NEIGHBORHOODS} ON hood_gid = n.gid
LEFT JOIN addr_req_point_join USING (addr_gid) LEFT JOIN request_points p ON p.gid = req_gid
GROUP BY n.gid, hood_name, n.finished"""

CRAWL_WORKLIST = f"""
SELECT req_gid, min(hood_gid) AS hood_gid, street_name, count(DISTINCT addr_gid) AS address_count,
       p.geom.x AS x, p.geom.y AS y
FROM {sql.ADDRESS_NEIGHBORHOODS} JOIN neighborhoods n ON hood_gid = n.gid JOIN addr_req_point_join USING (addr_gid)
JOIN request_points p ON p.gid = req_gid LEFT JOIN streets s ON s.gid = street_gid
WHERE finished IS NOT TRUE AND {_IS_PENDING} GROUP BY ALL"""

SCREENSHOT_WORKLIST = f"""
WITH wanted AS (
    SELECT addr_gid, pano_id FROM addr_req_point_join JOIN request_points ON gid = req_gid
    EXCEPT SELECT addr_gid, pano_id FROM screenshots)
SELECT addr_gid, pano_id, {sql.distance_feet("a", "p")} AS dist,
       IF(dist > 0, (degrees(atan2(a.px - p.px, a.py - p.py)) + 360) % 360, NULL) AS bearing,
       bearing - heading - 360 * floor((bearing - heading + 180) / 360) AS turn
FROM wanted JOIN {sql.with_projected_xy("pano_metadata")} p USING (pano_id) JOIN {sql.with_projected_xy("addresses")} a ON a.gid = addr_gid
WHERE downloaded"""

NEIGHBORHOOD_COVERAGE = f"""
WITH views AS (SELECT addr_gid, pano_id FROM addr_req_point_join JOIN request_points ON gid = req_gid)
SELECT gid AS hood_gid, hood_name, count(addr_gid) AS address_count,
       count(*) FILTER (addr_gid IN (SELECT addr_gid FROM views)) AS paired,
       count(*) FILTER (addr_gid IN (SELECT addr_gid FROM views JOIN pano_metadata USING (pano_id))) AS with_imagery,
       count(*) FILTER (addr_gid IN (SELECT addr_gid FROM screenshots)) AS with_screenshot,
       paired / nullif(address_count, 0) AS coverage
FROM neighborhoods LEFT JOIN {sql.ADDRESS_NEIGHBORHOODS} ON hood_gid = gid GROUP BY gid, hood_name"""
