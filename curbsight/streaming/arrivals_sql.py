"""DuckDB reference queries for the final output tables of the layer file and address streams."""

from curbsight.plans import geometry_sql as sql
from curbsight.plans.addresses_sql import VALIDATED_RECORDS

LAYER_MANIFEST = """
SELECT dataset, layer, count(*) AS file_count, sum(octet_length(file_bytes))::BIGINT AS total_bytes,
       list_contains(list(extension), 'geojsonl') OR list_has_all(list(extension), ['shp', 'shx', 'dbf']) AS complete,
       count(*) FILTER (srid IN (4326, 3734, 2270, 3747)) = count(*) AS known_srid
FROM (SELECT *, split_part(file_path, '.', -1) AS extension FROM layer_files) GROUP BY ALL"""

BUILDING_ADDRESSES = f"""
SELECT building_gid, max(gid) AS raw_gid, arg_max(address, gid) AS address, count(*) AS records,
       max(edited_at) AS last_edited_at
FROM ({VALIDATED_RECORDS}) WHERE refusal IS NULL GROUP BY building_gid"""

NEAREST_POINT_VIEWS = f"""
SELECT gid AS addr_gid, req_gid, dist, hits, hits <= 1 AS clear
FROM addresses LEFT JOIN {sql.with_hits(sql.pair_sightlines(sql.nearest("addresses", "request_points")))} ON addr_gid = gid"""
