"""Reference implementations of intersection predicates (exact rational arithmetic) and an iterative datum shift."""

import math
from fractions import Fraction
from itertools import pairwise


def orientation(a, b, p):
    """Return 1 if ``p`` is left of the line from ``a`` to ``b``, -1 if it is right of it, and 0 if collinear."""
    (ax, ay), (bx, by), (px, py) = (map(Fraction, point) for point in (a, b, p))
    cross_product = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (cross_product > 0) - (cross_product < 0)


def segments_intersect(p, q, a, b):
    """Return whether segments ``pq`` and ``ab`` share at least one point."""
    for pq_coords, ab_coords in zip(zip(p, q), zip(a, b)):
        if min(pq_coords) > max(ab_coords) or max(pq_coords) < min(ab_coords):
            return False
    return (
        orientation(p, q, a) * orientation(p, q, b) <= 0
        and orientation(a, b, p) * orientation(a, b, q) <= 0
    )


def location(polygons, p):
    """Classify point ``p`` relative to the polygons as ``boundary``, ``inside`` or ``outside``."""

    def is_in_ring(ring):
        straddling_edges = [
            (a, b) if a[1] < b[1] else (b, a)
            for a, b in pairwise(ring)
            if (a[1] > p[1]) != (b[1] > p[1])
        ]
        return (
            sum(orientation(low, high, p) > 0 for low, high in straddling_edges) % 2
            == 1
        )

    if any(
        segments_intersect(p, p, *edge)
        for rings in polygons
        for ring in rings
        for edge in pairwise(ring)
    ):
        return "boundary"
    is_inside = any(
        is_in_ring(shell) and not any(map(is_in_ring, holes))
        for shell, *holes in polygons
    )
    return "inside" if is_inside else "outside"


def segment_intersects_polygons(polygons, p, q):
    """Return whether segment ``pq`` intersects the boundary or interior of any polygon."""
    edges = (edge for rings in polygons for ring in rings for edge in pairwise(ring))
    return (
        any(segments_intersect(p, q, *edge) for edge in edges)
        or location(polygons, p) != "outside"
    )


def shift_to_wgs84(lon, lat, semi_major_axis, inverse_flattening, shift):
    """Return the WGS 84 longitude and latitude of a point at height 0 on an ellipsoid with geocentric offset ``shift``."""
    lon, lat = math.radians(lon), math.radians(lat)
    source_e2, target_e2 = (
        (2 - 1 / inv_f) / inv_f for inv_f in (inverse_flattening, 298.257222101)
    )
    prime_vertical_radius = semi_major_axis / math.sqrt(
        1 - source_e2 * math.sin(lat) ** 2
    )
    x = prime_vertical_radius * math.cos(lat) * math.cos(lon) + shift[0]
    y = prime_vertical_radius * math.cos(lat) * math.sin(lon) + shift[1]
    z = prime_vertical_radius * (1 - source_e2) * math.sin(lat) + shift[2]
    for _ in range(10):
        prime_vertical_radius = 6378137 / math.sqrt(1 - target_e2 * math.sin(lat) ** 2)
        lat = math.atan2(
            z + target_e2 * prime_vertical_radius * math.sin(lat), math.hypot(x, y)
        )
    return math.degrees(math.atan2(y, x)), math.degrees(lat)
