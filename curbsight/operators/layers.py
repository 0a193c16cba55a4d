"""Layer-level geometry transforms: reprojection, exploding multipart geometries and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.geometry import GEOM, XY, flatten_vertices, extent
from curbsight.functions.projection import (
    Projection,
    local_projection,
    projection_in_feet,
    projection,
)
from curbsight.operators.frames import (
    aggregate,
    repartition_if_large,
    with_maybe_among,
    with_pinned,
)
from curbsight.schemas import geometry_depth

# Approximate memory footprint of a hash as a fraction of a full row.
_HASH_WEIGHT = 0.1


def reproject(
    layer: DataFrame, source_crs: int | Projection, target_crs: int | Projection
) -> DataFrame:
    """Reproject ``geom``, of any geometry type, from ``source_crs`` to ``target_crs``."""
    depth = geometry_depth(layer)
    lon_lat_layer = with_pinned(
        layer, geom=projection(source_crs).shape_to_lon_lat("geom", depth)
    )
    return with_pinned(
        lon_lat_layer, geom=projection(target_crs).shape_to_plane("geom", depth)
    ).select(*layer.columns)


def with_projected_xy(
    points: DataFrame, crs: int | Projection, output_cols: XY, input_cols: XY = GEOM
) -> DataFrame:
    """Add each point's projected coordinates as two top-level columns, in the units of ``crs``."""
    return with_pinned(
        points, **dict(zip(output_cols, local_projection(crs).to_plane(*input_cols)))
    )


def with_projected_feet(
    points: DataFrame, crs: int | Projection, output_cols: XY, input_cols: XY = GEOM
) -> DataFrame:
    """Apply :func:`with_projected_xy` for use in distance calculations. ``crs`` must be in feet."""
    return with_projected_xy(points, projection_in_feet(crs), output_cols, input_cols)


def with_lon_lat(
    points: DataFrame, crs: int | Projection, output_cols: XY, input_cols: XY
) -> DataFrame:
    """Add longitude and latitude columns from projected coordinates; the inverse of :func:`with_projected_xy`."""
    return with_pinned(
        points, **dict(zip(output_cols, local_projection(crs).to_lon_lat(*input_cols)))
    )


def with_extent(layer: DataFrame) -> DataFrame:
    """Add ``extent``, the longer side of each geometry's bounding box."""
    return with_pinned(
        layer, extent=F.expr(extent(flatten_vertices("geom", geometry_depth(layer))))
    )


def explode_parts(layer: DataFrame, position_col: str = "piece_no") -> DataFrame:
    """Explode to one row per geometry part, numbered from 1. ``geom`` keeps its type and holds a single part."""
    parts = layer.selectExpr("* EXCEPT (geom)", "posexplode(geom) AS (_index, _part)")
    return parts.selectExpr(
        "* EXCEPT (_index, _part)",
        f"bigint(_index + 1) AS {position_col}",
        "array(_part) AS geom",
    )


def collect_parts(layer: DataFrame, *columns: str) -> DataFrame:
    """Concatenate the parts of several geometry columns of the same type into ``geom``, skipping nulls."""
    column_list = ", ".join(columns)
    return layer.withColumn(
        "geom",
        F.expr(
            f"nvl2(coalesce({column_list}), flatten(array_compact(array({column_list}))), NULL)"
        ),
    )


def each_edge(
    paths: DataFrame, coordinates: XY, tail: XY, head: XY, number: str = "_edge_no"
) -> DataFrame:
    """Explode each path, given as x and y arrays in ``coordinates``, to one row per edge, numbered from 1."""
    return (
        paths.selectExpr("*", f"posexplode({coordinates.x}) AS ({number}, {head.x})")
        .where(f"{number} > 0")
        .selectExpr(
            "*",
            f"get({coordinates.y}, {number}) AS {head.y}",
            f"get({coordinates.x}, {number} - 1) AS {tail.x}",
            f"get({coordinates.y}, {number} - 1) AS {tail.y}",
        )
    )


def deduplicate_geometries(
    layer: DataFrame, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``geom`` and ``by``, returning the minimum gid as ``id_col`` and the row count as ``copies``.

    Downstream joins then process each distinct geometry only once.
    """
    return aggregate(
        layer.where("geom IS NOT NULL"),
        [*by, "geom"],
        **{id_col: "min(gid)"},
        copies="count(*)",
    )


def deduplicate_large_layer(
    layer: DataFrame, row_count: int, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a materialized layer like :func:`deduplicate_geometries`, shuffling only likely duplicates by hash."""
    hashed = layer.where("geom IS NOT NULL").withColumn(
        "_hash", F.xxhash64(*by, "geom")
    )
    hash_counts = aggregate(
        repartition_if_large(hashed.select("_hash"), row_count * _HASH_WEIGHT, "_hash"),
        ["_hash"],
        _rows="count(*)",
    )
    flagged = with_maybe_among(hashed, hash_counts.where("_rows > 1"), ["_hash"])
    unique_rows = flagged.where("NOT _maybe").selectExpr(
        *by, "geom", f"gid AS {id_col}", "1L AS copies"
    )
    return unique_rows.unionByName(
        deduplicate_geometries(flagged.where("_maybe"), id_col, by)
    )


def deduplicate_points(
    points: DataFrame, order_by: Sequence[str] = ("gid",), scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate points with identical coordinates, keeping the last by ``order_by``. ``merged`` is the group size.

    This uses an aggregation, so duplicates are combined map-side before the shuffle.
    """
    other_cols = [
        name for name in points.columns if name not in (*order_by, *scope, "geom")
    ]
    grouped = points.groupBy(
        F.expr("geom.x AS _x"), F.expr("geom.y AS _y"), *scope
    ).agg(
        F.max(F.struct(*order_by, *other_cols, "geom")).alias("_last"),
        F.expr("count(*) AS merged"),
    )
    return grouped.select(*scope, "_last.*", "merged").select(*points.columns, "merged")
