"""DuckDB reference queries for the exact nearest-point jobs."""

from curbsight.plans import geometry_sql as sql

THREE_NEAREST_POINTS = f"SELECT addr_gid, place, req_gid, dist FROM {sql.nearest('addresses', 'request_points', k=3)}"

NEAREST_POINT_ON_STREET = f"""
WITH homes AS (
    SELECT *, {sql.strip_directional_prefix(sql.strip_house_number(sql.strip_unit("address")))} AS match_name FROM addresses),
spots AS (
    SELECT p.*, {sql.strip_directional_prefix("street_name")} AS match_name
    FROM request_points p JOIN streets s ON s.gid = street_gid)
SELECT homes.gid AS addr_gid, homes.match_name, req_gid, street_gid, dist
FROM homes LEFT JOIN {sql.nearest("homes", "spots", "a.match_name = p.match_name")} ON addr_gid = homes.gid
LEFT JOIN spots ON spots.gid = req_gid"""

NEAREST_VISIBLE_POINT = f"""
WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY addr_gid ORDER BY round(dist, 6), req_gid) AS place
    FROM {sql.with_hits(sql.sightlines("addresses", "request_points", f"{sql.distance_feet('a', 'p')} <= 150"))})
SELECT gid AS addr_gid,
       arg_min(req_gid, place) FILTER (hits <= 1) AS req_gid,
       arg_min(dist, place) FILTER (hits <= 1) AS dist,
       coalesce(min(place) FILTER (hits <= 1) - 1, count(place)) AS skipped
FROM addresses LEFT JOIN candidates ON addr_gid = gid GROUP BY gid"""
