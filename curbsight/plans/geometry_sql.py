"""SQL builders for the DuckDB reference queries that the tests compare job output against.

Each ``*_sql`` module computes the expected results of its sibling job module by brute force: no grid index,
no bounding box search and no code shared with the jobs. Functions take and return parenthesized subqueries or names.
"""

from __future__ import annotations

RESIDENTIAL = "('APARTMENT', 'RESIDENTIAL', 'SENIOR HOUSING')"
ADDRESS_TEXT = "concat(addr_num, ' ', str_name, ' ', str_suffix)"
STORED_PAIRS = "(SELECT DISTINCT req_gid, addr_gid FROM addr_req_point_join)"

ECCENTRICITY = "sqrt(1 - pow(1 - 1 / 298.257222101e0, 2))"


def strip_house_number(text: str) -> str:
    return f"regexp_replace({text}, '^[0-9]+ ', '')"


def strip_unit(text: str) -> str:
    return rf"regexp_replace({text}, '\s+((UNIT|APT|STE)\s+|#)\w+$', '')"


def strip_directional_prefix(text: str) -> str:
    return rf"regexp_replace({text}, '^(NE|NW|SE|SW|N|S|E|W)\s+', '')"


class LambertConformalConic:
    """SQL expressions for the standard forward and inverse Lambert conformal conic projection.

    ``latitudes`` holds the latitude of origin and the two standard parallels, as (degrees, minutes) tuples.
    """

    def __init__(
        self,
        latitudes: list[tuple[int, int]],
        central_meridian: float,
        false_easting: float,
        unit: str,
    ):
        origin_lat, parallel_1, parallel_2 = (
            f"({degrees} + {minutes} / 60)" for degrees, minutes in latitudes
        )
        self.meridian = central_meridian
        self.false_easting = false_easting
        self.n = f"(ln({self._m(parallel_1)} / {self._m(parallel_2)}) / ln({self._t(parallel_1)} / {self._t(parallel_2)}))"
        self.scale = f"(6378137 / ({unit}) * {self._m(parallel_1)} / ({self.n} * pow({self._t(parallel_1)}, {self.n})))"
        self.origin_radius = self._radius(origin_lat)

    def easting(self, lon: str, lat: str) -> str:
        return f"({self.false_easting} + {self._radius(lat)} * sin({self.n} * radians({lon} - ({self.meridian}))))"

    def northing(self, lon: str, lat: str) -> str:
        return f"({self.origin_radius} - {self._radius(lat)} * cos({self.n} * radians({lon} - ({self.meridian}))))"

    def longitude(self, x: str, y: str) -> str:
        return f"({self.meridian} + degrees(atan2({x} - {self.false_easting}, {self.origin_radius} - {y}) / {self.n}))"

    def latitude(self, x: str, y: str) -> str:
        radius = f"sqrt(pow({x} - {self.false_easting}, 2) + pow({self.origin_radius} - {y}, 2))"
        t = f"pow({radius} / {self.scale}, 1 / {self.n})"
        next_estimate = f"pi() / 2 - 2 * atan(t * {self._squeeze('guess')})"
        return f"degrees(list_reduce(list_resize([0.7e0], 12, {t}), lambda guess, t: {next_estimate}))"

    def _radius(self, lat: str) -> str:
        return f"({self.scale} * pow({self._t(lat)}, {self.n}))"

    def _m(self, lat: str) -> str:
        return f"(cos(radians({lat})) / sqrt(1 - pow({ECCENTRICITY} * sin(radians({lat})), 2)))"

    def _t(self, lat: str) -> str:
        return (
            f"(tan(pi() / 4 - radians({lat}) / 2) / {self._squeeze(f'radians({lat})')})"
        )

    def _squeeze(self, angle: str) -> str:
        return f"pow((1 - {ECCENTRICITY} * sin({angle})) / (1 + {ECCENTRICITY} * sin({angle})), {ECCENTRICITY} / 2)"


OHIO_NORTH = LambertConformalConic(
    [(39, 40), (41, 42), (40, 26)], -82.5, 1968500, "1200 / 3937"
)
OREGON_SOUTH = LambertConformalConic(
    [(41, 40), (44, 0), (42, 20)], -120.5, 4921259.843, "0.3048e0"
)


def in_feet(lon: str, lat: str, x_alias: str = "px", y_alias: str = "py") -> str:
    """Return two select expressions that project longitude and latitude to the local CRS, in feet."""
    return f"{OHIO_NORTH.easting(lon, lat)} AS {x_alias}, {OHIO_NORTH.northing(lon, lat)} AS {y_alias}"


def with_projected_xy(points: str) -> str:
    """Add each point's projected coordinates as ``px`` and ``py``."""
    return f"(SELECT *, {in_feet('geom.x', 'geom.y')} FROM {points})"


def distance_feet(a: str, b: str) -> str:
    """Return the Euclidean distance in feet between two rows with projected coordinates."""
    return f"sqrt(({a}.px - {b}.px) * ({a}.px - {b}.px) + ({a}.py - {b}.py) * ({a}.py - {b}.py))"


def path_segments(paths: str) -> str:
    """Explode each ``path`` into one row per segment."""
    return f"""(
        SELECT * EXCLUDE (a, b), a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM (
            SELECT * EXCLUDE (path), unnest(range(1, len(path))) AS step, unnest(path[:-2]) AS a, unnest(path[2:]) AS b
            FROM {paths}))"""


def pieces(streets: str) -> str:
    """Explode each multi-part line into one ``path`` row per part."""
    return f"(SELECT gid, generate_subscripts(geom, 1) AS piece_no, unnest(geom) AS path FROM {streets})"


def line_segments(streets: str) -> str:
    """Explode each multi-part line into one row per segment."""
    return path_segments(pieces(streets))


def ring_segments(polygons: str) -> str:
    """Explode each polygon into one row per ring segment."""
    return path_segments(
        f"""(
        SELECT gid, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS path
        FROM (SELECT gid, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS rings FROM {polygons}))"""
    )


def with_segment_lengths(segments: str) -> str:
    """Add each segment's projected endpoints and its length as ``feet``."""
    return f"""(
        SELECT *, sqrt((px2 - px1) * (px2 - px1) + (py2 - py1) * (py2 - py1)) AS feet
        FROM (SELECT *, {in_feet("x1", "y1", "px1", "py1")}, {in_feet("x2", "y2", "px2", "py2")} FROM {segments}))"""


def bounding_boxes(polygons: str) -> str:
    """Return the bounding box of each row."""
    return f"""(
        SELECT gid, min(v.x) AS min_x, min(v.y) AS min_y, max(v.x) AS max_x, max(v.y) AS max_y
        FROM (SELECT gid, unnest(flatten(flatten(geom))) AS v FROM {polygons}) GROUP BY gid)"""


def segments_intersecting_polygons(
    segments: str, polygons: str, key: str = "gid"
) -> str:
    """Return the distinct ``key`` and ``shape_gid`` pairs where a segment intersects a polygon.

    A segment matches if it intersects a ring, or starts inside the exterior ring and outside every hole.
    """

    def orientation(line: str, x: str, y: str) -> str:
        return f"sign(({line}.x2 - {line}.x1) * ({y} - {line}.y1) - ({line}.y2 - {line}.y1) * ({x} - {line}.x1))"

    bbox_overlap = " AND ".join(
        f"least({a}.{axis}1, {a}.{axis}2) <= greatest({b}.{axis}1, {b}.{axis}2)"
        for axis in "xy"
        for a, b in ("se", "es")
    )
    return f"""(
        SELECT DISTINCT {key}, shape_gid FROM (
            SELECT {key}, shape_gid, s.x1, s.y1, s.x2, s.y2, polygon_no, ring_no,
                   bool_or({bbox_overlap} AND {orientation("s", "e.x1", "e.y1")} * {orientation("s", "e.x2", "e.y2")} <= 0
                                     AND {orientation("e", "s.x1", "s.y1")} * {orientation("e", "s.x2", "s.y2")} <= 0) AS meets,
                   count_if((e.y1 > s.y1) != (e.y2 > s.y1)
                            AND {orientation("e", "s.x1", "s.y1")} = sign(e.y2 - e.y1)) % 2 = 1 AS within
            FROM (SELECT DISTINCT {key}, x1, y1, x2, y2 FROM {segments}) s
            JOIN (SELECT * RENAME (gid AS shape_gid) FROM {bounding_boxes(polygons)}) b
              ON least(s.x1, s.x2) <= max_x AND greatest(s.x1, s.x2) >= min_x
             AND least(s.y1, s.y2) <= max_y AND greatest(s.y1, s.y2) >= min_y
            JOIN (SELECT * RENAME (gid AS shape_gid) FROM {ring_segments(polygons)}) e USING (shape_gid)
            GROUP BY ALL)
        GROUP BY {key}, shape_gid, x1, y1, x2, y2, polygon_no
        HAVING bool_or(meets) OR bool_and(within = (ring_no = 1)))"""


def points_in_polygons(points: str, polygons: str) -> str:
    """Return each point's ``gid`` with the ``shape_gid`` of every polygon that it intersects."""
    return segments_intersecting_polygons(
        f"(SELECT gid, geom.x AS x1, geom.y AS y1, geom.x AS x2, geom.y AS y2 FROM {points})",
        polygons,
    )


def first_intersecting_polygon(points: str, polygons: str, alias: str) -> str:
    """Return the lowest gid among the polygons that each point intersects, as ``alias``."""
    return f"(SELECT gid, min(shape_gid) AS {alias} FROM {points_in_polygons(points, polygons)} GROUP BY gid)"


def intersecting_polygons(left: str, right: str) -> str:
    """Return the pairs in which either polygon's boundary intersects the other polygon."""
    return f"""(
        FROM {segments_intersecting_polygons(ring_segments(left), right)}
        UNION SELECT shape_gid, gid FROM {segments_intersecting_polygons(ring_segments(right), left)})"""


def centroids(polygons: str) -> str:
    """Return ``gid``, centroid ``x`` and ``y``, and ``has_area`` for every polygon row with a geometry."""

    def centroid_expr(axis: str) -> str:
        return f"""origin.{axis} + CASE
            WHEN sum(turn * area) > 0 THEN sum(turn * area_{axis}) / (3 * sum(turn * area))
            WHEN sum(length) > 0 THEN sum(length_{axis}) / (2 * sum(length)) ELSE 0 END AS {axis}"""

    return f"""(
        SELECT gid, {centroid_expr("x")}, {centroid_expr("y")}, sum(turn * area) > 0 AS has_area FROM (
            SELECT gid, origin, sum(wedge) AS area, sum((u1 + u2) * wedge) AS area_x, sum((v1 + v2) * wedge) AS area_y,
                   sum(span) AS length, sum((u1 + u2) * span) AS length_x, sum((v1 + v2) * span) AS length_y,
                   sign(sum(wedge)) * IF(ring_no = 1, 1, -1) AS turn
            FROM (SELECT *, x1 - origin.x AS u1, y1 - origin.y AS v1, x2 - origin.x AS u2, y2 - origin.y AS v2,
                         u1 * v2 - u2 * v1 AS wedge, sqrt(pow(u2 - u1, 2) + pow(v2 - v1, 2)) AS span
                  FROM {ring_segments(polygons)} JOIN (SELECT gid, geom[1][1][1] AS origin FROM {polygons}) USING (gid))
            GROUP BY gid, origin, polygon_no, ring_no)
        GROUP BY gid, origin)"""


def wall_distances(addresses: str, max_distance: float) -> str:
    """Return ``gid``, ``building_gid`` and distance ``gap`` for buildings with a wall within ``max_distance`` feet."""
    return f"""(
        SELECT gid, building_gid,
               min(sqrt(pow(px - px1 - t * (px2 - px1), 2) + pow(py - py1 - t * (py2 - py1), 2))) AS gap
        FROM (SELECT a.gid, e.gid AS building_gid, px, py, px1, py1, px2, py2,
                     IF(feet = 0, 0, least(1, greatest(0,
                        ((px - px1) * (px2 - px1) + (py - py1) * (py2 - py1)) / (feet * feet)))) AS t
              FROM {with_projected_xy(addresses)} a JOIN {with_segment_lengths(ring_segments("buildings"))} e
                ON px BETWEEN least(px1, px2) - {max_distance} AND greatest(px1, px2) + {max_distance}
               AND py BETWEEN least(py1, py2) - {max_distance} AND greatest(py1, py2) + {max_distance})
        GROUP BY ALL HAVING gap <= {max_distance})"""


def sightlines(
    addresses: str, points: str, condition: str = "true", from_prefix: str = ""
) -> str:
    """Return the address and point pairs that satisfy ``condition``, with their connecting segment and ``dist``."""
    return f"""(
        SELECT a.gid AS addr_gid, p.gid AS req_gid, {distance_feet("a", "p")} AS dist,
               a.geom.x AS x1, a.geom.y AS y1, p.geom.x AS x2, p.geom.y AS y2
        FROM {from_prefix} {with_projected_xy(addresses)} a, {with_projected_xy(points)} p WHERE {condition})"""


def nearest(addresses: str, points: str, condition: str = "true", k: int = 1) -> str:
    """Return each address's ``k`` nearest points among those that satisfy ``condition``."""
    return f"""(
        WITH targets AS MATERIALIZED (SELECT * EXCLUDE (geom) FROM {with_projected_xy(points)}),
        probes AS MATERIALIZED (
            SELECT a.* EXCLUDE (geom), list_max(min({distance_feet("a", "p")}, {k})) AS farthest
            FROM {with_projected_xy(addresses)} a, targets p WHERE {condition} GROUP BY ALL)
        SELECT a.gid AS addr_gid, p.gid AS req_gid, {distance_feet("a", "p")} AS dist,
               row_number() OVER (PARTITION BY a.gid ORDER BY round(dist, 6), p.gid)::INT AS place
        FROM probes a, targets p WHERE {condition} AND dist <= farthest + 0.001 QUALIFY place <= {k})"""


def pair_sightlines(
    pairs: str, addresses: str = "addresses", points: str = "request_points"
) -> str:
    """Return the sightlines of the given pairs whose address and point both exist."""
    return sightlines(
        addresses,
        points,
        "a.gid = given.addr_gid AND p.gid = given.req_gid",
        f"{pairs} given,",
    )


def with_hits(lines: str, buildings: str = "buildings") -> str:
    """Return each sightline with the number of buildings that it intersects, as ``hits``."""
    return f"""(
        WITH seen AS MATERIALIZED (FROM {lines})
        SELECT addr_gid, req_gid, dist, count(shape_gid) AS hits
        FROM seen LEFT JOIN {segments_intersecting_polygons("seen", buildings, "addr_gid, req_gid")} USING (addr_gid, req_gid) GROUP BY ALL)"""


def connected_components(nodes: str, edges: str) -> str:
    """Label each ``gid`` with the ``lowest`` gid in its connected component.

    ``edges`` has columns ``a`` and ``b``, and must contain every edge in both directions.
    """
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED (FROM {edges}),
        reached(lowest, gid) AS (
            SELECT gid, gid FROM {nodes} UNION SELECT lowest, b FROM reached JOIN links ON a = gid WHERE b > lowest)
        SELECT gid, min(lowest) AS lowest FROM reached GROUP BY gid)"""


STORED_SIGHTLINES = pair_sightlines(STORED_PAIRS)
ADDRESS_NEIGHBORHOODS = f"(SELECT gid AS addr_gid, shape_gid AS hood_gid FROM {points_in_polygons('addresses', 'neighborhoods')})"
NON_RESIDENTIAL_LAND = f"(FROM landuse_raw WHERE use_class NOT IN {RESIDENTIAL})"
TRIAL_NEIGHBORHOOD = "(FROM neighborhoods WHERE hood_name = 'Tarnwick Flats')"
