"""Compute lengths, areas, centroids and positions along lines.

Geometries are exploded into edges and summed with built-in aggregates. Unlike higher-order functions
over the nested arrays, this benefits from code generation, and only the partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbsight.functions.formula import norm, point
from curbsight.functions.geometry import XY, distance_sql
from curbsight.functions.projection import IdentityProjection, Projection
from curbsight.operators.frames import aggregate, with_pinned
from curbsight.operators.layers import each_edge, with_projected_feet

_TAIL = XY.named("_tail")
_HEAD = XY.named("_head")
_ORIGIN = XY.named("_origin")
# An area below this fraction of the squared perimeter is treated as rounding error.
_AREA_EPSILON = "1e-15"


def line_lengths(
    lines: DataFrame, crs: int | Projection, key: Sequence[str] = ("gid",)
) -> DataFrame:
    """Return the total ``length`` of all line parts per ``key``, measured in ``crs``. Null geometries are dropped."""
    edges = _edges(lines.selectExpr(*key, "explode(geom) AS _path"), crs)
    return aggregate(edges, key, length=f"sum({distance_sql(_TAIL, _HEAD)})")


def compute_polygon_measures(
    polygons: DataFrame,
    key: Sequence[str] = ("gid",),
    crs: int | Projection = IdentityProjection(),
) -> DataFrame:
    """Return the ``area``, perimeter (``outline``) and ``centroid`` per ``key``, in source coordinates or in ``crs``.

    Holes are subtracted regardless of winding order. The centroid falls back to that of the boundary if the
    area is zero, and to the first vertex if the perimeter is also zero. Null geometries are dropped.
    """
    group_cols = [*key, *_ORIGIN]
    rings = (
        with_projected_feet(
            polygons.select(*key, "geom"), crs, _ORIGIN, XY.of("geom[0][0][0]")
        )
        .selectExpr(*group_cols, "posexplode(geom) AS (_polygon_no, _rings)")
        .selectExpr(
            *group_cols, "_polygon_no", "posexplode(_rings) AS (_ring_no, _path)"
        )
    )
    # Shoelace formula, relative to the first vertex to avoid precision loss on small polygons with large coordinates.
    x1, y1, x2, y2 = (
        f"({coord} - {origin})"
        for endpoint in (_TAIL, _HEAD)
        for coord, origin in zip(endpoint, _ORIGIN)
    )
    cross_product = f"({x1} * {y2} - {x2} * {y1})"
    length = distance_sql(_TAIL, _HEAD)
    ring_sums = aggregate(
        _edges(rings, crs),
        [*group_cols, "_polygon_no", "_ring_no"],
        wedge=f"sum({cross_product})",
        wedge_x=f"sum({cross_product} * ({x1} + {x2}))",
        wedge_y=f"sum({cross_product} * ({y1} + {y2}))",
        outline=f"sum({length})",
        outline_x=f"sum({length} * ({x1} + {x2}))",
        outline_y=f"sum({length} * ({y1} + {y2}))",
    )
    sign = "IF((_ring_no = 0) = (wedge >= 0), 1, -1)"
    totals = aggregate(
        ring_sums,
        group_cols,
        **{name: f"sum({sign} * {name})" for name in ("wedge", "wedge_x", "wedge_y")},
        **{name: f"sum({name})" for name in ("outline", "outline_x", "outline_y")},
    )
    has_area = f"wedge > {_AREA_EPSILON} * outline * outline"

    def centroid_sql(axis: str) -> str:
        return f"""_origin_{axis} + CASE WHEN {has_area} THEN wedge_{axis} / (3 * wedge)
                                         WHEN outline > 0 THEN outline_{axis} / (2 * outline) ELSE 0 END"""

    centroid = point(centroid_sql("x"), centroid_sql("y"))
    return totals.selectExpr(
        *key,
        f"IF({has_area}, wedge / 2, 0) AS area",
        "outline",
        f"{centroid} AS centroid",
    )


def explode_vertices(
    paths: DataFrame, crs: int | Projection, key: Sequence[str]
) -> DataFrame:
    """Explode each ``path`` into one row per vertex, with its cumulative distance along the path.

    ``vertex`` is the source point, ``at_x``, ``at_y`` are its projected coordinates and ``done`` is the cumulative
    distance. ``dx``, ``dy`` and ``step`` describe the outgoing segment, and are null for the last vertex.
    ``key`` must be unique, so that each window partition holds the vertices of a single path.
    """
    path_window = Window.partitionBy(*key).orderBy("_index")
    preceding_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    vertices = paths.selectExpr(
        "* EXCEPT (path)", "posexplode(path) AS (_index, vertex)"
    )
    return (
        with_projected_feet(vertices, crs, XY.named("at"), XY.of("vertex"))
        .withColumns(
            {
                f"d{axis}": F.lead(f"at_{axis}").over(path_window) - F.col(f"at_{axis}")
                for axis in "xy"
            }
        )
        .withColumn("step", F.expr(norm("dx", "dy")))
        .withColumn(
            "done", F.coalesce(F.sum("step").over(preceding_window), F.lit(0.0))
        )
        .drop("_index")
    )


def interpolate_along_paths(
    paths: DataFrame,
    crs: int | Projection,
    fraction: float,
    key: Sequence[str] = ("gid",),
) -> DataFrame:
    """Return the ``length`` of each ``key``'s ``path`` and the projected point ``x``, ``y`` at ``fraction`` of it."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction!r}")
    preceding_vertices = (
        explode_vertices(paths.select(*key, "path").repartition(*key), crs, key)
        .withColumn("length", F.max("done").over(Window.partitionBy(*key)))
        .withColumn("rest", F.col("length") * fraction - F.col("done"))
        .where("rest >= 0 AND NOT step <=> 0")
    )
    position_aggs = {
        axis: f"max_by(at_{axis} + coalesce(d{axis} * try_divide(rest, step), 0), done)"
        for axis in "xy"
    }
    return aggregate(preceding_vertices, key, length="max(length)", **position_aggs)


def _edges(paths: DataFrame, crs: int | Projection) -> DataFrame:
    """Explode each ``_path`` into edges, with their endpoints projected to ``crs``."""
    edges = each_edge(
        with_pinned(paths, _xs=F.col("_path.x"), _ys=F.col("_path.y")),
        XY("_xs", "_ys"),
        _TAIL,
        _HEAD,
    )
    if crs == IdentityProjection():
        return edges
    return with_projected_feet(
        with_projected_feet(edges, crs, _TAIL, _TAIL), crs, _HEAD, _HEAD
    )
