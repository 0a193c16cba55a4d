"""DuckDB reference queries for the final output tables of the crawl result streams."""

from curbsight.plans import geometry_sql as sql

CRAWL_PROGRESS = f"""
SELECT hood_gid, make_timestamp(epoch_us(fetched_at))::DATE AS crawl_day, count(*) AS results,
       count(*) FILTER (status = 'ok') AS found, count(*) FILTER (status = 'error') AS failed,
       count(*) FILTER (epoch_us(received_at) - epoch_us(fetched_at) > 3600000000) AS late
FROM (SELECT DISTINCT * FROM crawl_results)
LEFT JOIN {sql.first_intersecting_polygon("request_points", "neighborhoods", "hood_gid")} ON gid = req_gid
GROUP BY ALL"""

ADDRESS_IMAGERY = """
SELECT addr_gid, min(fetched_at) AS first_seen_at, first(pano_id ORDER BY fetched_at, result_id) AS first_pano_id,
       count(DISTINCT pano_id) AS panoramas
FROM crawl_results JOIN addr_req_point_join USING (req_gid)
WHERE status = 'ok' AND pano_id IS NOT NULL GROUP BY addr_gid"""
