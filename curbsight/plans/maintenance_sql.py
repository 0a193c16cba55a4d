"""DuckDB reference queries for the maintenance jobs."""

from curbsight.plans import geometry_sql as sql

_KEY_CONSTRAINTS = [
    *(
        (table, "primary_key", "gid")
        for table in (
            "addresses",
            "streets",
            "neighborhoods",
            "buildings",
            "request_points",
        )
    ),
    ("pano_metadata", "primary_key", "pano_id"),
    ("screenshots", "primary_key", "id"),
    ("addr_req_point_join", "primary_key", "req_gid,addr_gid"),
    ("neighborhoods", "unique", "hood_name"),
]
_NOT_NULL_COLUMNS = [
    ("addresses", "address"),
    ("streets", "street_name"),
    ("neighborhoods", "hood_name"),
    ("request_points", "street_gid"),
    *(
        (table, "geom")
        for table in (
            "addresses",
            "streets",
            "buildings",
            "request_points",
            "pano_metadata",
        )
    ),
]
_FOREIGN_KEYS = [
    ("request_points", "street_gid", "gid FROM streets"),
    ("request_points", "pano_id", "pano_id FROM pano_metadata"),
    ("addr_req_point_join", "req_gid", "gid FROM request_points"),
    ("addr_req_point_join", "addr_gid", "gid FROM addresses"),
    ("screenshots", "addr_gid", "gid FROM addresses"),
    ("screenshots", "pano_id", "pano_id FROM pano_metadata"),
]
_CHECKS = [
    *(
        (table, rule, key, f"count(*) - count(DISTINCT ({key}))")
        for table, rule, key in _KEY_CONSTRAINTS
    ),
    *(
        (table, "not_null", column, f"count(*) - count({column})")
        for table, column in _NOT_NULL_COLUMNS
    ),
    *(
        (
            table,
            "foreign_key",
            column,
            f"count({column}) FILTER ({column} NOT IN (SELECT {parent_keys}))",
        )
        for table, column, parent_keys in _FOREIGN_KEYS
    ),
]

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, {count_expr} AS violations FROM {table}"
    for table, rule, column, count_expr in _CHECKS
)

ROWS_DELETED_WITH_STREETS = """
WITH gone_streets AS (SELECT gid FROM streets WHERE street_name IS NULL OR geom IS NULL),
gone_points AS (SELECT gid FROM request_points WHERE street_gid IN (FROM gone_streets))
SELECT 'streets' AS table_name, gid, NULL::BIGINT AS addr_gid FROM gone_streets
UNION ALL SELECT 'request_points', gid, NULL FROM gone_points
UNION ALL SELECT 'addr_req_point_join', req_gid, addr_gid FROM addr_req_point_join
WHERE req_gid IN (FROM gone_points)"""

ROWS_AFFECTED_BY_ADDRESSES = """
WITH gone AS (SELECT gid FROM addresses WHERE address LIKE '0 %')
SELECT 'addresses' AS table_name, gid AS row_id, gid AS addr_gid, 'deleted' AS action FROM gone
UNION ALL SELECT 'addr_req_point_join', req_gid, addr_gid, 'deleted' FROM addr_req_point_join
WHERE addr_gid IN (FROM gone)
UNION ALL SELECT 'screenshots', id, addr_gid, 'unlinked' FROM screenshots WHERE addr_gid IN (FROM gone)"""

PANORAMA_LINKS = """
SELECT table_name, row_id, IF(unlinked, NULL, pano_id) AS pano_id, unlinked FROM (
    SELECT *, coalesce(pano_id IN (SELECT pano_id FROM pano_metadata WHERE NOT downloaded), false) AS unlinked
    FROM (SELECT 'request_points' AS table_name, gid AS row_id, pano_id FROM request_points
          UNION ALL SELECT 'screenshots', id, pano_id FROM screenshots))"""

RENUMBERED_PAIRS = f"""
SELECT old.req_gid AS old_req_gid, old.addr_gid AS old_addr_gid,
       p.serial AS req_gid, a.serial AS addr_gid, s.serial AS street_gid,
       (SELECT count(*) FROM screenshots WHERE screenshots.addr_gid = old.addr_gid) AS screenshot_count
FROM {sql.STORED_PAIRS} old
JOIN (SELECT *, row_number() OVER (ORDER BY gid) AS serial FROM addresses) a ON a.gid = old.addr_gid
JOIN (SELECT *, row_number() OVER (ORDER BY gid) AS serial FROM request_points) p ON p.gid = old.req_gid
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY gid) AS serial FROM streets) s ON s.gid = p.street_gid"""
