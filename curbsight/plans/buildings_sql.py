"""DuckDB reference queries for the building footprint jobs."""

from curbsight.plans import geometry_sql as sql

BUILDINGS_IN_NEIGHBORHOODS = f"(FROM buildings SEMI JOIN {sql.intersecting_polygons('buildings', 'neighborhoods')} USING (gid))"

BUILDING_OUTCOMES = f"""
SELECT gid, CASE WHEN geom IS NULL THEN 'null_geom'
                 WHEN gid IN (SELECT gid FROM {BUILDINGS_IN_NEIGHBORHOODS}) THEN 'loaded' ELSE 'outside' END AS outcome
FROM buildings"""

BUILDING_CENTROIDS = f"""
WITH centres AS MATERIALIZED (SELECT *, struct_pack(x, y) AS geom FROM {sql.centroids("buildings")})
SELECT gid, x, y, has_area,
       IF(has_area, gid IN (SELECT gid FROM {sql.points_in_polygons("centres", "buildings")} WHERE gid = shape_gid),
          NULL) AS inside
FROM buildings LEFT JOIN centres USING (gid)"""

OVERLAPPING_BUILDINGS = f"""
SELECT a.gid, b.gid AS other_gid, a.geom = b.geom AS identical
FROM {sql.intersecting_polygons("buildings", "buildings")} JOIN buildings a USING (gid) JOIN buildings b ON b.gid = shape_gid
WHERE a.gid != b.gid"""

OVERLAP_GROUPS = f"""
SELECT gid, lowest AS group_gid, count(*) OVER (PARTITION BY lowest) AS group_size
FROM {sql.connected_components("buildings", f"(SELECT gid AS a, other_gid AS b FROM ({OVERLAPPING_BUILDINGS}))")}"""

DEDUPLICATED_BUILDINGS = """
SELECT gid, use_class, count(*) OVER copies - 1 AS removed FROM buildings
WINDOW copies AS (PARTITION BY list_sort(list_distinct(flatten(flatten(geom)))), IF(geom IS NULL, gid, NULL))
QUALIFY gid = max(gid) OVER copies"""

BLOCKING_BUILDINGS = f"""
WITH lines AS MATERIALIZED (FROM {sql.STORED_SIGHTLINES}),
blocked AS MATERIALIZED (
    FROM {sql.segments_intersecting_polygons("lines", "buildings", "addr_gid, req_gid")}
    QUALIFY count(*) OVER (PARTITION BY addr_gid, req_gid) > 1),
seen AS (SELECT addr_gid FROM lines ANTI JOIN blocked USING (addr_gid, req_gid))
SELECT shape_gid AS building_gid, count(*) AS blocked_pairs, count(DISTINCT addr_gid) AS blocked_addresses,
       count(DISTINCT addr_gid) FILTER (addr_gid NOT IN (FROM seen)) AS hidden_addresses
FROM blocked LEFT JOIN {sql.first_intersecting_polygon("addresses", "buildings", "own_gid")} ON gid = addr_gid
WHERE shape_gid IS DISTINCT FROM own_gid GROUP BY shape_gid"""

BUILDINGS_IN_WINDOW = f"""
SELECT b.* FROM {sql.bounding_boxes("buildings")} b, {sql.bounding_boxes(sql.TRIAL_NEIGHBORHOOD)} w
WHERE b.min_x <= w.max_x AND b.max_x >= w.min_x AND b.min_y <= w.max_y AND b.max_y >= w.min_y"""
