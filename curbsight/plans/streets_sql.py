"""DuckDB reference queries for the street jobs."""

from curbsight.plans import geometry_sql as sql


def _piece_endpoints(streets: str) -> str:
    return f"""(
        SELECT gid, piece_no, unnest([false, true]) AS is_last, unnest([path[1], path[-1]]) AS tip
        FROM {sql.pieces(streets)})"""


def _chain_pieces(streets: str) -> str:
    """Return SQL for each piece with its line's ``first_piece``, its position (``place``) and a ``reversed`` flag.

    Recursively traverses from each piece in both directions while exactly two endpoints meet.
    """
    return f"""(
        WITH RECURSIVE joints AS MATERIALIZED (FROM {_piece_endpoints(streets)} QUALIFY count(*) OVER (PARTITION BY gid, tip) = 2),
        walk(gid, origin, side, hops, piece_no, backwards) AS (
            SELECT gid, piece_no, unnest([1, -1]), 0, piece_no, unnest([false, true]) FROM {sql.pieces(streets)}
            UNION ALL
            SELECT w.gid, origin, side, hops + 1, onward.piece_no, onward.is_last
            FROM walk w
            JOIN joints here ON (here.gid, here.piece_no, here.is_last) = (w.gid, w.piece_no, NOT backwards)
            JOIN joints onward
              ON onward.gid = w.gid AND onward.tip = here.tip AND onward.piece_no NOT IN (w.piece_no, origin))
        SELECT gid, piece_no, origin AS first_piece, side * hops AS place, backwards = (side = 1) AS reversed
        FROM walk QUALIFY row_number() OVER (PARTITION BY gid, piece_no ORDER BY origin, side DESC) = 1)"""


def _orient_pieces(streets: str) -> str:
    return f"""(
        SELECT gid, piece_no, first_piece, place, path AS stored_path, IF(reversed, list_reverse(path), path) AS path,
               max(first_piece) OVER (PARTITION BY gid) > 1 AS broken
        FROM {_chain_pieces(streets)} JOIN {sql.pieces(streets)} USING (gid, piece_no))"""


def interpolate_points(streets: str) -> str:
    """Return SQL for numbered points interpolated every 30 feet along the streets, deduplicated by location."""
    lines = f"""(
        SELECT gid AS street_gid, IF(broken, piece_no, 0) AS line_no,
               flatten(list(IF(broken, stored_path, path) ORDER BY place)) AS path
        FROM {_orient_pieces(streets)} GROUP BY street_gid, line_no)"""
    lon_lat_fields = f"x := {sql.OHIO_NORTH.longitude('px', 'py')}, y := {sql.OHIO_NORTH.latitude('px', 'py')}"
    return f"""(
        WITH lines AS MATERIALIZED (FROM {lines}),
        steps AS MATERIALIZED (
            SELECT *, list_reduce(list(feet) OVER (PARTITION BY street_gid, line_no ORDER BY step),
                                  lambda a, b: a + b) AS upto
            FROM {sql.with_segment_lengths(sql.path_segments("lines"))}),
        marks AS (
            SELECT street_gid, line_no, last_n, unnest(range(last_n + 1)) AS n
            FROM (SELECT street_gid, line_no, ceil(max(upto) / 30)::BIGINT AS last_n FROM steps GROUP BY ALL)),
        between_ends AS (
            SELECT street_gid, line_no, n,
                   px2 + (px1 - px2) * (upto - 30 * n) / feet AS px, py2 + (py1 - py2) * (upto - 30 * n) / feet AS py
            FROM marks JOIN steps USING (street_gid, line_no) WHERE upto > 30 * n
            QUALIFY step = min(step) OVER (PARTITION BY street_gid, line_no, n)),
        placed AS (
            SELECT street_gid, line_no AS piece_no, n, (line_no > 0, street_gid, line_no, n) AS turn,
                   CASE n WHEN 0 THEN path[1] WHEN last_n THEN path[-1] ELSE struct_pack({lon_lat_fields}) END AS geom
            FROM marks JOIN lines USING (street_gid, line_no) LEFT JOIN between_ends USING (street_gid, line_no, n))
        SELECT street_gid, piece_no, n, row_number() OVER (ORDER BY turn) AS gid, geom
        FROM (FROM placed QUALIFY turn = max(turn) OVER (PARTITION BY geom)))"""


def _connected_street_components(streets: str, condition: str = "true") -> str:
    endpoints = f"(FROM {_piece_endpoints(streets)} JOIN {streets} USING (gid))"
    edges = f"(SELECT DISTINCT s.gid AS a, t.gid AS b FROM {endpoints} s JOIN {endpoints} t USING (tip) WHERE {condition})"
    return sql.connected_components(streets, edges)


_STREET_NEIGHBORHOODS = sql.segments_intersecting_polygons(
    sql.line_segments("streets"), "neighborhoods"
)
_STREET_LENGTHS = f"(SELECT gid, sum(feet) AS feet FROM {sql.with_segment_lengths(sql.line_segments('streets'))} GROUP BY gid)"

STREETS_IN_NEIGHBORHOODS = f"(FROM streets SEMI JOIN {_STREET_NEIGHBORHOODS} USING (gid) WHERE street_name IS NOT NULL)"

STREET_OUTCOMES = f"""
SELECT gid, street_name,
       CASE WHEN geom IS NULL THEN 'null_geom' WHEN street_name IS NULL THEN 'null_name'
            WHEN gid IN (SELECT gid FROM {STREETS_IN_NEIGHBORHOODS}) THEN 'loaded' ELSE 'outside' END AS outcome
FROM streets"""

REPAIRED_STREETS = f"""
WITH fragments AS MATERIALIZED (FROM {_orient_pieces("streets")} WHERE broken)
SELECT gid AS source_gid, 0::BIGINT AS piece_no, gid, street_name, len(geom) AS pieces, len(flatten(geom)) AS vertices
FROM streets ANTI JOIN fragments USING (gid)
UNION ALL
SELECT gid, piece_no, (SELECT max(gid) FROM streets) + row_number() OVER (ORDER BY gid, piece_no),
       street_name, 1, len(path)
FROM streets JOIN fragments USING (gid)"""

NEW_REQUEST_POINTS = f"SELECT street_gid, piece_no, n, gid, geom.x AS x, geom.y AS y FROM {interpolate_points('streets')}"

DISTINCT_REQUEST_POINTS = """
SELECT gid, street_gid, geom.x AS x, geom.y AS y, count(*) OVER spot - 1 AS points_removed,
       (coalesce(sum(pairs) OVER spot, 0) - coalesce(pairs, 0))::BIGINT AS pairs_removed
FROM request_points
LEFT JOIN (SELECT req_gid AS gid, count(*) AS pairs FROM addr_req_point_join GROUP BY ALL) USING (gid)
WINDOW spot AS (PARTITION BY geom) QUALIFY gid = max(gid) OVER spot"""

MERGED_LINES = f"""
SELECT gid, first_piece, count(*) AS pieces,
       arg_min(path[1].x, place) AS start_x, arg_min(path[1].y, place) AS start_y,
       arg_max(path[-1].x, place) AS end_x, arg_max(path[-1].y, place) AS end_y,
       IF(bool_or(broken), 'MultiLineString', 'LineString') AS geometry_type
FROM {_orient_pieces("streets")} GROUP BY gid, first_piece"""

PIECE_MEASURES = f"""
WITH steps AS (
    SELECT *, sum(feet) OVER (PARTITION BY gid, piece_no ORDER BY step) AS upto,
           sum(feet) OVER (PARTITION BY gid, piece_no) AS length_ft,
           sum(feet) OVER (PARTITION BY gid) AS street_length_ft
    FROM {sql.with_segment_lengths(sql.line_segments("streets"))})
SELECT gid, piece_no, length_ft, street_length_ft,
       IF(feet = 0, px1, px2 + (px1 - px2) * (upto - length_ft / 2) / feet) AS mid_x,
       IF(feet = 0, py1, py2 + (py1 - py2) * (upto - length_ft / 2) / feet) AS mid_y
FROM steps WHERE upto >= length_ft / 2 QUALIFY step = min(step) OVER (PARTITION BY gid, piece_no)"""

STREET_DIRECTORY = f"""
SELECT shape_gid AS hood_gid, street_name, count(*) AS street_count, sum(len(geom))::BIGINT AS pieces,
       sum(feet) AS length_ft, min(gid) AS first_gid
FROM streets JOIN {_STREET_NEIGHBORHOODS} USING (gid) JOIN {_STREET_LENGTHS} USING (gid)
WHERE street_name IS NOT NULL GROUP BY ALL"""

STREET_NETWORKS = f"""
SELECT gid, lowest AS network_gid, count(*) OVER (PARTITION BY lowest) AS network_size
FROM {_connected_street_components("streets")}"""

NAMED_ROADS = f"""
WITH named AS (SELECT *, {sql.strip_directional_prefix("street_name")} AS road_name FROM streets WHERE street_name IS NOT NULL)
SELECT lowest AS road_gid, road_name, count(*) AS street_count, sum(feet) AS length_ft
FROM {_connected_street_components("named", "s.road_name = t.road_name")}
JOIN named USING (gid) JOIN {_STREET_LENGTHS} USING (gid) GROUP BY ALL"""

STREET_BUILDING_INTERSECTIONS = f"""
SELECT gid AS street_gid, shape_gid AS building_gid, street_name
FROM {sql.segments_intersecting_polygons(sql.line_segments("streets"), "buildings")} JOIN streets USING (gid)"""
