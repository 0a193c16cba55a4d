"""DuckDB reference query for the features read back from an export."""

from curbsight.plans import geometry_sql as sql


def _select_features(
    table: str, label_column: str, geometry_type: str, vertices_expr: str
) -> str:
    return f"""
    SELECT '{table}' AS layer, gid, NULL::BIGINT AS req_gid, {label_column} AS label,
           IF(geom IS NULL, NULL, '{geometry_type}') AS geometry_type, len(path) AS vertices, path[1].x, path[1].y
    FROM (SELECT *, IF(geom IS NULL, NULL, {vertices_expr}) AS path FROM {table})"""


EXPORTED_FEATURES = f"""
FROM ({_select_features("addresses", "address", "Point", "[geom]")}
    UNION ALL {_select_features("streets", "street_name", "MultiLineString", "flatten(geom)")}
    UNION ALL {_select_features("buildings", "use_class", "MultiPolygon", "flatten(flatten(geom))")}
    UNION ALL {_select_features("neighborhoods", "hood_name", "MultiPolygon", "flatten(flatten(geom))")}
    UNION ALL {_select_features("request_points", "status", "Point", "[geom]")}
    UNION ALL SELECT 'sightlines', addr_gid, req_gid, NULL, 'LineString', 2, a.geom.x, a.geom.y
    FROM {sql.STORED_PAIRS} JOIN addresses a ON a.gid = addr_gid JOIN request_points p ON p.gid = req_gid
) AS features (layer, gid, req_gid, label, geometry_type, vertices, x, y)"""
