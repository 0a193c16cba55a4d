"""Planar geometry expressions for points, edges and polygons.

A point is ``struct<x, y>``. A line geometry is an array of parts, each an array of points. A polygon geometry
is an array of polygons, each an array of closed rings with the shell first. Cross products are computed
relative to a nearby vertex to preserve precision for small geometries in longitude and latitude.

Intersection predicates are exact by default. Passing ``sure_side`` makes them faster, but they then return
null where rounding error could affect the result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsight.functions.formula import norm, point
from curbsight.functions.orientation import (
    OrientationFn,
    cross_product,
    cross_product_error_bound,
    exact_side,
    with_exact_orientation,
)


class XY(NamedTuple):
    """A pair of column names or SQL expressions for the coordinates of a position."""

    x: str
    y: str

    @classmethod
    def of(cls, struct: str) -> XY:
        """Reference the ``x`` and ``y`` fields of a point column."""
        return cls(f"{struct}.x", f"{struct}.y")

    @classmethod
    def named(cls, prefix: str) -> XY:
        """Reference the top-level columns ``<prefix>_x`` and ``<prefix>_y``."""
        return cls(f"{prefix}_x", f"{prefix}_y")

    def shifted(self, offset: str) -> XY:
        """Return this position with ``offset`` added to both coordinates."""
        return XY(f"({self.x} + {offset})", f"({self.y} + {offset})")

    def towards(self, end: XY, fraction: str) -> XY:
        """Linearly interpolate towards ``end``. A ``fraction`` of 1 or more returns exactly ``end``."""
        return XY(
            *(
                f"IF({fraction} >= 1, {b}, {a} + ({b} - {a}) * ({fraction}))"
                for a, b in zip(self, end)
            )
        )

    def alias(self, names: XY) -> list[str]:
        """Return select expressions that alias the coordinates as ``names``."""
        return [f"{value} AS {name}" for value, name in zip(self, names)]


GEOM = XY.of("geom")


def make_point(x: str, y: str) -> Column:
    """Build a point, or null if either coordinate is null."""
    return F.expr(
        f"IF({x} IS NULL OR {y} IS NULL, NULL, {point(f'double({x})', f'double({y})')})"
    )


def make_line(start: str, end: str) -> Column:
    """Build a single-part line between two point columns, or null if either is null."""
    return F.expr(
        f"IF({start} IS NULL OR {end} IS NULL, NULL, array(array({start}, {end})))"
    )


def flatten_vertices(geom: str, depth: int) -> str:
    """Return SQL that flattens a geometry with ``depth`` levels of array nesting into a vertex array."""
    return (
        f"array({geom})"
        if depth == 0
        else "flatten(" * (depth - 1) + geom + ")" * (depth - 1)
    )


def bounds(geom: str, depth: int) -> list[Column]:
    """Return the bounding box as the columns ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    vertices = flatten_vertices(geom, depth)
    return [
        F.expr(f"array_{agg}({vertices}.{axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in "xy"
    ]


def extent(vertices: str) -> str:
    """Return SQL for the longer side of a vertex array's bounding box."""
    width, height = (
        f"array_max({coords}) - array_min({coords})" for coords in XY.of(vertices)
    )
    return f"greatest({width}, {height})"


def segment_extent(a: XY, b: XY) -> str:
    """Return SQL for the longer side of a segment's bounding box."""
    return f"greatest(abs({b.x} - {a.x}), abs({b.y} - {a.y}))"


def bbox_corners(a: XY, b: XY) -> tuple[XY, XY]:
    """Return the south-west and north-east corners of the bounding box of two positions."""
    low, high = (
        XY(f"{func}({a.x}, {b.x})", f"{func}({a.y}, {b.y})")
        for func in ("least", "greatest")
    )
    return low, high


def edges(path: str) -> str:
    """Return SQL for the consecutive vertex pairs of a path, as ``array<struct<x1, y1, x2, y2>>``."""
    slices = ", ".join(
        f"slice({path}.{axis}, {start}, size({path}) - 1)"
        for start in (1, 2)
        for axis in "xy"
    )
    return f"CAST(arrays_zip({slices}) AS array<struct<x1: double, y1: double, x2: double, y2: double>>)"


def distance_sql(a: XY, b: XY) -> str:
    """Return SQL for the Euclidean distance between two positions."""
    return norm(f"{a.x} - {b.x}", f"{a.y} - {b.y}")


def distance(a: XY, b: XY) -> Column:
    """Return the Euclidean distance between two positions."""
    return F.expr(distance_sql(a, b))


def quantize_distance(dist: str) -> Column:
    """Round a distance to integer millionths, so distances equal to six decimal places compare as ties."""
    return F.expr(f"floor({dist} * 1e6 + 0.5D)")


def box_distance(p: XY, low: XY, high: XY) -> Column:
    """Return the minimum distance from ``p`` to a bounding box."""
    return F.expr(
        norm(
            *(
                f"greatest({lo} - {coord}, {coord} - {hi}, 0D)"
                for coord, lo, hi in zip(p, low, high)
            )
        )
    )


def edge_distance(p: XY, a: XY, b: XY) -> Column:
    """Return the minimum distance from ``p`` to the edge from ``a`` to ``b``."""
    dx, dy = f"({b.x} - {a.x})", f"({b.y} - {a.y})"
    return F.expr(f"""CASE
        WHEN ({p.x} - {a.x}) * {dx} + ({p.y} - {a.y}) * {dy} <= 0 THEN {distance_sql(p, a)}
        WHEN ({p.x} - {b.x}) * {dx} + ({p.y} - {b.y}) * {dy} >= 0 THEN {distance_sql(p, b)}
        ELSE abs({cross_product(a, b, p)}) / {norm(dx, dy)} END""")


def on_edge(p: XY, a: XY, b: XY, orient: OrientationFn = exact_side) -> str:
    """Return a SQL predicate for whether ``p`` lies on the edge from ``a`` to ``b``."""
    in_bbox = f"({a.y} - {p.y}) * ({b.y} - {p.y}) <= 0 AND ({a.x} - {p.x}) * ({b.x} - {p.x}) <= 0"
    return f"({in_bbox} AND {orient(a, b, p)} = 0)"


def boxes_overlap(low: XY, high: XY, other_low: XY, other_high: XY) -> str:
    """Return a SQL predicate for whether two boxes, given by south-west and north-east corners, overlap or touch."""
    return (
        f"({low.y} <= {other_high.y} AND {high.y} >= {other_low.y}"
        f" AND {low.x} <= {other_high.x} AND {high.x} >= {other_low.x})"
    )


def line_may_cross_box(a: XY, b: XY, low: XY, high: XY) -> str:
    """Return a SQL prefilter that is false only if the infinite line through ``a`` and ``b`` clearly misses a box."""
    centre = XY(f"({low.x} + {high.x}) * 0.5D", f"({low.y} + {high.y}) * 0.5D")
    width, height = (f"({hi} - {lo} + 1e-12 * abs({hi}))" for lo, hi in zip(low, high))
    threshold = (
        f"0.501D * (abs({b.x} - {a.x}) * {height} + abs({b.y} - {a.y}) * {width})"
    )
    return f"(abs({cross_product(a, b, centre)}) <= {threshold} + {cross_product_error_bound(a, b, centre)})"


def edges_intersect(
    p: XY, q: XY, a: XY, b: XY, orient: OrientationFn = exact_side
) -> str:
    """Return a SQL predicate for whether two edges intersect or touch. Either may have zero length."""
    straddle = f"{orient(p, q, a)} * {orient(p, q, b)} <= 0 AND {orient(a, b, p)} * {orient(a, b, q)} <= 0"
    return f"({boxes_overlap(*bbox_corners(p, q), *bbox_corners(a, b))} AND {straddle})"


def ray_crosses(p: XY, a: XY, b: XY, orient: OrientationFn = exact_side) -> str:
    """Return a SQL predicate for whether a ray cast east from ``p`` crosses the edge. An odd count means inside."""
    return f"(({a.y} > {p.y}) != ({b.y} > {p.y}) AND ({orient(a, b, p)} > 0) = ({b.y} > {a.y}))"


def covers(polygons: str, p: XY) -> Column:
    """Test whether a row's polygons cover ``p``: it lies on a ring, or inside a shell and outside all of its holes."""
    a = XY("edge.x1", "edge.y1")
    b = XY("edge.x2", "edge.y2")
    hit_code = with_exact_orientation(
        lambda orient: f"IF({on_edge(p, a, b, orient)}, 2, int({ray_crosses(p, a, b, orient)}))"
    )
    candidate_edges = (
        f"filter({edges('ring')}, edge -> ({a.y} - {p.y}) * ({b.y} - {p.y}) <= 0)"
    )
    ring_hits = f"transform(rings, ring -> array_remove(transform({candidate_edges}, edge -> {hit_code}), 0))"
    return F.expr(
        f"""exists(transform({polygons}, rings -> {ring_hits}), rings ->
        array_contains(flatten(rings), 2)
        OR NOT array_contains(transform(rings, (crossed, place) -> (size(crossed) % 2 = 1) = (place = 0)), false))"""
    )
