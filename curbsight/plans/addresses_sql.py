"""DuckDB reference queries for the address jobs."""

from curbsight.plans import geometry_sql as sql

_FLAT_COLUMNS = "gid, address, geom.x AS x, geom.y AS y"
_NON_RESIDENTIAL_BUILDINGS = (
    f"(FROM buildings WHERE use_class NOT IN {sql.RESIDENTIAL})"
)

LOADED_ADDRESSES = f"""
SELECT gid AS raw_gid, row_number() OVER (ORDER BY raw.gid) AS gid, {sql.ADDRESS_TEXT} AS address,
       geom.x AS x, geom.y AS y
FROM addresses_raw raw SEMI JOIN {sql.points_in_polygons("addresses_raw", "neighborhoods")} USING (gid)
WHERE address NOT LIKE '0 %'"""

ADDRESSES_ON_RESIDENTIAL_LAND = f"""
SELECT {_FLAT_COLUMNS} FROM addresses ANTI JOIN {sql.points_in_polygons("addresses", sql.NON_RESIDENTIAL_LAND)} USING (gid)"""

FOOTPRINT_EXCLUSIONS = f"""
SELECT a.gid, building_gid IS NOT NULL AS removed, building_gid, use_class
FROM addresses a
LEFT JOIN {sql.first_intersecting_polygon("addresses", _NON_RESIDENTIAL_BUILDINGS, "building_gid")} USING (gid)
LEFT JOIN buildings b ON b.gid = building_gid"""

ADDRESSES_IN_BUILDINGS = f"""
SELECT {_FLAT_COLUMNS} FROM addresses SEMI JOIN {sql.points_in_polygons("addresses", "buildings")} USING (gid)"""

ADDRESSES_AT_CENTROIDS = f"""
SELECT a.gid, address, building_gid, coalesce(c.x, geom.x) AS x, coalesce(c.y, geom.y) AS y
FROM addresses a LEFT JOIN {sql.first_intersecting_polygon("addresses", "buildings", "building_gid")} USING (gid)
LEFT JOIN {sql.centroids("buildings")} c ON c.gid = building_gid"""

ADDRESSES_NEAR_BUILDINGS = f"""
WITH gaps AS (
    SELECT gid, shape_gid AS building_gid, 0 AS gap, true AS touching FROM {sql.points_in_polygons("addresses", "buildings")}
    UNION ALL SELECT *, false FROM {sql.wall_distances("addresses", 10)})
SELECT a.gid, address, building_gid, touching, c.x, c.y
FROM addresses a JOIN gaps USING (gid) JOIN {sql.centroids("buildings")} c ON c.gid = building_gid
QUALIFY row_number() OVER (PARTITION BY a.gid ORDER BY round(gap, 6), building_gid, touching DESC) = 1"""

DEDUPLICATED_ADDRESSES = """
SELECT max(gid) AS gid, arg_max(address, gid) AS address, geom.x AS x, geom.y AS y, count(*) AS merged
FROM addresses GROUP BY x, y"""

MATCH_NAMES = rf"""
SELECT 'addresses' AS layer, gid, {sql.strip_unit("address")} AS clean_name,
       {sql.strip_directional_prefix(sql.strip_house_number("clean_name"))} AS match_name,
       regexp_matches(clean_name, '\s([0-9]+|[ABC])$') AS needs_review
FROM addresses
UNION ALL SELECT 'streets', gid, {sql.strip_directional_prefix("street_name")} AS clean_name, clean_name, false FROM streets"""

VALIDATED_RECORDS = f"""
SELECT gid, {sql.ADDRESS_TEXT} AS address, edited_at, hood_gid, building_gid,
       CASE WHEN geom IS NULL THEN 'no_point' WHEN hood_gid IS NULL THEN 'outside' WHEN addr_num = 0 THEN 'unnumbered'
            WHEN veto_gid IS NOT NULL THEN 'non_residential' WHEN building_gid IS NULL THEN 'no_building' END AS refusal
FROM addresses_raw
LEFT JOIN {sql.first_intersecting_polygon("addresses_raw", "neighborhoods", "hood_gid")} USING (gid)
LEFT JOIN {sql.first_intersecting_polygon("addresses_raw", sql.NON_RESIDENTIAL_LAND, "veto_gid")} USING (gid)
LEFT JOIN {sql.first_intersecting_polygon("addresses_raw", "buildings", "building_gid")} USING (gid)"""

CLEAN_ADDRESSES = f"""
SELECT r.gid, {sql.strip_unit("address")} AS address, building_gid, x, y
FROM ({VALIDATED_RECORDS}) r JOIN {sql.centroids("buildings")} c ON c.gid = building_gid
WHERE refusal IS NULL QUALIFY r.gid = max(r.gid) OVER (PARTITION BY x, y)"""

MERGED_ADDRESSES = f"""
WITH records AS (
    SELECT *, {sql.ADDRESS_TEXT} AS address, row_number() OVER (ORDER BY edited_at NULLS FIRST, gid) AS recency
    FROM {sql.with_projected_xy("addresses_raw")} WHERE geom IS NOT NULL),
matches AS (
    SELECT a.gid, r.gid AS raw_gid, r.geom, recency
    FROM {sql.with_projected_xy("addresses")} a JOIN records r USING (address) WHERE {sql.distance_feet("a", "r")} <= 150)
SELECT IF(raw_gid IS NULL, 'kept', 'updated') AS action, gid AS source_gid, gid, raw_gid, address,
       coalesce(m.geom.x, a.geom.x) AS x, coalesce(m.geom.y, a.geom.y) AS y
FROM addresses a LEFT JOIN (FROM matches QUALIFY recency = max(recency) OVER (PARTITION BY gid)) m USING (gid)
UNION ALL
SELECT 'inserted', gid, (SELECT greatest(max(gid), 0) FROM addresses) + row_number() OVER (ORDER BY gid),
       gid, address, geom.x, geom.y
FROM (FROM records WHERE gid NOT IN (SELECT raw_gid FROM matches)
      QUALIFY recency = max(recency) OVER (PARTITION BY address, geom))"""

# Transverse Mercator uses the standard power series in the longitude difference, with the meridian
# arc integrated by Simpson's rule. Accurate to a fraction of a millimetre within the UTM zone.
PROJECTED_ADDRESSES = f"""
WITH terms AS (
    SELECT *, pow({sql.ECCENTRICITY}, 2) AS e2, radians(geom.y) AS lat, radians(geom.x + 81) * cos(lat) AS a,
           pow(tan(lat), 2) AS t, e2 / (1 - e2) * pow(cos(lat), 2) AS c,
           6378137 / sqrt(1 - e2 * pow(sin(lat), 2)) AS normal
    FROM {sql.with_projected_xy("addresses")})
SELECT gid, px AS x_3734, py AS y_3734,
       {sql.OREGON_SOUTH.easting("geom.x", "geom.y")} AS x_2270,
       {sql.OREGON_SOUTH.northing("geom.x", "geom.y")} AS y_2270,
       IF(abs(geom.x + 81) <= 4, 500000 + 0.9996 * normal * (a + (1 - t + c) * pow(a, 3) / 6
            + (5 - 18 * t + t * t + 14 * c - 58 * t * c + 13 * c * c - 64 * t * c * c) * pow(a, 5) / 120
            + (61 - 479 * t + 179 * t * t - t * t * t) * pow(a, 7) / 5040), NULL) AS x_3747,
       IF(abs(geom.x + 81) <= 4, 0.9996 * (6378137 * (1 - e2) * lat / 768
            * list_sum([IF(i IN (0, 256), 1, 2 + 2 * (i % 2)) * pow(1 - e2 * pow(sin(lat * i / 256), 2), -1.5)
                        FOR i IN range(257)])
            + normal * tan(lat) * (a * a / 2 + (5 - t + 9 * c + 4 * c * c) * pow(a, 4) / 24
                + (61 - 58 * t + t * t + 270 * c - 330 * t * c) * pow(a, 6) / 720
                + (1385 - 3111 * t + 543 * t * t - t * t * t) * pow(a, 8) / 40320)), NULL) AS y_3747,
       geom.x AS back_x, geom.y AS back_y
FROM terms"""
